"""Language identification by nearest centroid.

A text is a vector of hashed byte trigrams, weighted by TF-IDF and normalised.
Each language has several centroids, found by spherical k-means over a bounded
sample of its texts, so a language with several registers is not blurred into
one average. The nearest centroid by cosine names the language; a text farther
from every centroid than nearly all known texts of its length is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.sampling import hash_sample

DIMENSIONS = 4096
UNDETERMINED = "und"
# Texts are compared with texts of about their length: a band per power of two trigrams.
_BANDS = 12
# A band with fewer known texts takes the limit of the next shorter one.
_LEAST_KNOWN = 50
_LETTER_OR_NUMERAL = re.compile(r"[^\W\d_]")
# ASCII signs and digits say nothing about a language: they read as spaces.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _has_letter(text: str) -> bool:
    """Whether a letter stands in ``text``; fractions and raised digits are none."""
    return any(found.group().isalpha() for found in _LETTER_OR_NUMERAL.finditer(text))


def _gram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams of the lower-cased words, framed by spaces."""
    raw = text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS_ONLY)
    data = np.frombuffer(b" " + b" ".join(raw.split()) + b" ", np.uint8).astype(np.uint32)
    codes = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    slots = codes * np.uint32(2654435761) >> np.uint32(20)  # 12 bits: DIMENSIONS
    return np.bincount(slots.astype(np.intp), minlength=DIMENSIONS)


def _vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts):
        row[:] = np.log1p(_gram_counts(text)) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _bands(texts: list[str]) -> np.ndarray:
    """The band of length of each text."""
    sizes = [max(1, int(_gram_counts(t).sum())) for t in texts]
    return np.minimum(np.log2(sizes).astype(int), _BANDS - 1)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    reach: np.ndarray  # by band of length, the least similarity that is not rejected

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and the cosine, for each text."""
        cosines = _vectors(texts, self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(texts)), best], 0.0, 1.0)


def _inverse_document_frequency(texts: DataFrame) -> np.ndarray:
    """Over every row of ``texts``: tasks send the counts of their rows, one per slot."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += _gram_counts(text) > 0
            rows += len(batch)
        yield pd.DataFrame({"slot": np.arange(-1, DIMENSIONS), "n": np.insert(seen, 0, rows)})

    counts = (texts.select("text").mapInPandas(count, "slot int, n bigint")
              .groupBy("slot").agg(F.sum("n").alias("n")).toPandas().set_index("slot")["n"])
    total = int(counts.get(-1, 0))
    return np.log((1 + total) / (1 + counts.reindex(range(DIMENSIONS), fill_value=0)
                                 .to_numpy())).astype(np.float32) + 1


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of spherical k-means, started far apart."""
    centres = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        centres.append(vectors[np.max(vectors @ np.array(centres).T, axis=1).argmin()])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[nearest == c].sum(axis=0) for c in range(len(centres))])
        centres = sums[np.linalg.norm(sums, axis=1) > 0]
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return centres


def _reach(texts: list[str], centroids: np.ndarray, idf: np.ndarray,
           rejected: float) -> np.ndarray:
    """Per band, the similarity that the share ``rejected`` of known texts stays below.

    The beginnings of longer texts stand for short ones.
    """
    near: list[list[float]] = [[] for _ in range(_BANDS)]
    for size in (6 << k for k in range(_BANDS)):
        cut = [t[:size] for t in texts if len(t) >= size and _has_letter(t[:size])]
        for at in range(0, len(cut), 512):
            part = cut[at:at + 512]
            cosines = (_vectors(part, idf) @ centroids.T).max(axis=1)
            for band, cosine in zip(_bands(part), cosines):
                near[band].append(float(cosine))
    limits = np.zeros(_BANDS)
    for band, known in enumerate(near):
        limits[band] = (np.quantile(known, rejected) if len(known) >= _LEAST_KNOWN
                        else limits[max(band - 1, 0)])
    return limits


def fit_languages(labelled: DataFrame, *, per_language: int = 1500, centroids: int = 4,
                  rejected: float = 0.001) -> LanguageModel | None:
    """Fit on ``text`` and ``lang``; None without any labelled text that has a letter.

    Document frequencies come from all rows; the centroids from about
    ``per_language`` distinct texts of each language, less a fifth that sets how far from
    them a text of its length may lie: the share ``rejected`` of that fifth is farther.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "text", "lang", F.xxhash64("text").alias("draw"))
    idf = _inverse_document_frequency(usable)
    languages = [r[0] for r in usable.groupBy("lang").count().orderBy("lang").collect()]
    names, centres, known = [], [], []
    for language in languages:
        # Copies count once: they would be drawn all together.
        distinct = usable.where(F.col("lang") == language).dropDuplicates(["draw"])
        texts = hash_sample(distinct, "draw", per_language)
        sample = sorted(t for (t,) in texts.select("text").collect() if _has_letter(t))
        if sample:
            known += sample[4::5]
            learned = [t for i, t in enumerate(sample) if i % 5 != 4]
            centres.append(_cluster(_vectors(learned, idf), centroids))
            names += [language] * len(centres[-1])
    if not names:
        return None
    table = np.vstack(centres)
    return LanguageModel(tuple(names), table, idf, _reach(known, table, idf, rejected))


def identify_languages(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Learns from ``labelled`` (``text``, ``lang``; rows with a null in either are
    left out); only ``text`` enters a prediction. A text that is null or has no
    letter is ``und``, scores 0 and is rejected, as is every text when there is
    nothing to learn from. Options are those of :func:`fit_languages`.
    """
    model = fit_languages(labelled, **options)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True},
                           index=range(len(texts)))
        known = [i for i, t in enumerate(texts) if model and t and _has_letter(t)]
        for at in range(0, len(known), 512):
            rows = known[at:at + 512]
            some = [texts.iloc[i] for i in rows]
            best, cosine = model.nearest(some)
            out.loc[rows, "lang_pred"] = [model.languages[b] for b in best]
            out.loc[rows, "score"] = cosine.astype(float)
            out.loc[rows, "rejected"] = cosine < model.reach[_bands(some)]
        return out

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return (docs.withColumn("__language", predict("text"))
            .select(*[F.col(f"`{c}`") for c in kept], "__language.*"))
