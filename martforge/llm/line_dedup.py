"""Cross-site boilerplate: lines that turn up on many distinct sites.

Every line is hashed; per hash a HyperLogLog sketch of the sites it appears on
merges by aggregation, however often the line occurs. Sketches settle the clear
cases; lines whose estimate lies near the threshold get an exact distinct
count.

A line can also be on many sites because one article was copied there. Copies
are alike as a whole, so the texts around each line are compared by samples of
their byte windows, and copies of one text, edited ones too, count once. Lines on
``min_sites`` sites or more and in as many unlike texts are boilerplate: they are
removed wherever they stand. The lines of copied articles stay, for
near-duplicate removal to judge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.joins import bounded_broadcast
from martforge.session import materialize

# Sketches of 2^12 registers err by about 1.6 %; four times that decides "near".
_LOG_REGISTERS = 12
_NEAR = 0.07
# A text's sample: the smallest hashes of its windows of 24 bytes.
_SAMPLE = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Texts that share more than half of their windows are copies.
_ALIKE = 0.5
# The texts of one line are compared in so many parts first.
_PARTS = 64


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n", -1)


def _line_hash(line: Column) -> Column:
    """Hash of a line without the spaces around it."""
    return F.xxhash64(F.trim(line))


def _word_count(line: Column) -> Column:
    return F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))


def _text_sample(text: str) -> np.ndarray:
    """The smallest distinct hashes of the text's byte windows, in rising order."""
    raw = text.encode("utf-8", "surrogatepass").ljust(24, b"\0")
    eights = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    hashes = ((eights[:-16] * _MIX ^ eights[8:-8]) * _MIX ^ eights[16:]) * _MIX
    hashes = (hashes ^ hashes >> np.uint64(32)) * _MIX
    hashes ^= hashes >> np.uint64(29)
    few = np.unique(hashes[hashes < np.uint64(min(1.0, 4 * _SAMPLE / len(hashes)) * (2**64 - 2**12))])
    return (few if len(few) >= _SAMPLE else np.unique(hashes))[:_SAMPLE]


def _alike(a: frozenset[int], b: frozenset[int]) -> bool:
    both = a & b
    if not both:
        return False
    least = sorted(a | b)[:_SAMPLE]
    return sum(x in both for x in least) > _ALIKE * len(least)


def _unlike_texts(rows: DataFrame, wanted: int) -> DataFrame:
    """Texts of each line that are no copies of each other, ``wanted`` at most.

    Takes and returns ``line``, ``text`` (its hash) and ``sample``, sorted by line
    within partitions. A line that has enough gives one row without a sample.
    """
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        line, kept, enough = None, {}, False

        def result() -> pd.DataFrame:
            found = [(line, 0, None)] if enough else [(line, t, s) for t, (s, _) in kept.items()]
            return pd.DataFrame(found, columns=["line", "text", "sample"])

        for batch in batches:
            for at, text, sample in zip(batch["line"], batch["text"], batch["sample"]):
                if at != line:
                    if line is not None:
                        yield result()
                    line, kept, enough = at, {}, False
                if enough or sample is None:
                    enough = True
                    continue
                mine = frozenset(np.frombuffer(sample, "<u8").tolist())
                if not any(_alike(mine, other) for _, other in kept.values()):
                    kept[text] = sample, mine
                    enough = len(kept) >= wanted
        if line is not None:
            yield result()

    return rows.mapInPandas(pick, "line bigint, text bigint, sample binary")


def _without_copied(lines: DataFrame, seen: DataFrame, docs: DataFrame, wanted: int) -> DataFrame:
    """Those of ``lines`` that stand in ``wanted`` texts or more, copies counted once."""
    @F.pandas_udf("binary")
    def sample(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _text_sample(t).tobytes())

    held = materialize(seen.join(bounded_broadcast(lines), "line").select("line", "text")
                       .distinct(), "line-texts")
    texts = bounded_broadcast(materialize(held.select("text").distinct(), "line-text-hashes"))
    samples = (docs.select(F.xxhash64("text").alias("hash"), F.col("text").alias("content"))
               .join(texts, F.col("hash") == F.col("text"))
               .select("text", sample("content").alias("sample"))
               .groupBy("text").agg(F.min("sample").alias("sample")))
    parts = (held.join(samples, "text")
             .repartition("line", F.pmod("text", F.lit(_PARTS)))
             .sortWithinPartitions("line", "text"))
    few = _unlike_texts(parts, wanted)
    unlike = _unlike_texts(few.repartition("line").sortWithinPartitions("line", "text"), wanted)
    return unlike.where("sample IS NULL").select("line")


def widespread_lines(docs: DataFrame, site: str, min_sites: int, min_words: int,
                     min_bytes: int) -> DataFrame:
    """Hashes (``line``) of the lines on ``min_sites`` distinct sites and in as many unlike texts."""
    def counts(line: Column) -> Column:
        return (_word_count(line) >= min_words) | (F.octet_length(F.trim(line)) >= min_bytes)

    sites = docs.where(F.col(site).isNotNull()).select(
        F.xxhash64(site).alias("site"), F.xxhash64("text").alias("text"),
        F.explode(F.array_distinct(F.transform(F.filter(_lines("text"), counts), _line_hash)))
        .alias("line"))
    # A line seen fewer times than that cannot be on so many sites.
    often = (sites.groupBy("line").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_sites).select("line"))
    seen = materialize(sites.join(bounded_broadcast(materialize(often, "line-often")), "line"),
                       "line-sites")
    spread = materialize(
        seen.groupBy("line").agg(F.hll_sketch_estimate(
            F.hll_sketch_agg("site", F.lit(_LOG_REGISTERS))).alias("sites")), "line-spread")
    clear = spread.where(F.col("sites") > min_sites * (1 + _NEAR)).select("line")
    near = spread.where(F.col("sites").between(min_sites * (1 - _NEAR) - 1,
                                               min_sites * (1 + _NEAR))).select("line")
    counted = (seen.join(bounded_broadcast(near), "line").select("line", "site").distinct()
               .groupBy("line").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_sites).select("line"))
    widespread = materialize(clear.unionByName(counted), "line-widespread")
    return _without_copied(widespread, seen, docs, min_sites)


def remove_boilerplate(docs: DataFrame, *, site: str = "source", min_sites: int = 10,
                       min_words: int = 4, min_bytes: int = 18) -> DataFrame:
    """``docs`` with widespread lines cut from ``text``, plus ``n_removed`` lines.

    Lines of fewer than ``min_words`` words count as boilerplate only from
    ``min_bytes`` bytes of UTF-8 on: languages written without spaces have long
    lines of one word. A text of nothing but boilerplate becomes empty. Rows, their order within texts and all other columns are
    kept; a null text stays null with 0 removed. Rows without a site are not
    counted but are cleaned like the others.
    """
    common = materialize(widespread_lines(docs, site, min_sites, min_words, min_bytes),
                         "line-common")
    lines = docs.select("doc_id", F.xxhash64("text").alias("digest"),
                        F.posexplode(_lines("text")).alias("at", "content"))
    hits = (lines.select("doc_id", "digest", "at",
                         _line_hash(F.col("content")).alias("line"))
            .join(bounded_broadcast(common), "line")
            # Repeated rows give the same positions; one set of them is enough.
            .groupBy("doc_id", "digest").agg(F.collect_set("at").alias("__gone"))
            .withColumnsRenamed({"doc_id": "__id", "digest": "__digest"}))
    joined = docs.join(bounded_broadcast(materialize(hits, "line-hits")),
                       F.col("doc_id").eqNullSafe(F.col("__id"))
                       & (F.xxhash64("text") == F.col("__digest")), "left")
    cut = F.col("__gone").isNotNull()
    rest = F.array_join(F.filter(_lines("text"), lambda line, at:
                                 ~F.array_contains(F.col("__gone"), at)), "\n")
    return joined.select(
        *[F.when(cut, rest).otherwise(F.col("text")).alias("text") if c == "text"
          else F.col(f"`{c}`") for c in docs.columns if c != "n_removed"],
        F.when(cut, F.size("__gone")).otherwise(0).cast("long").alias("n_removed"))
