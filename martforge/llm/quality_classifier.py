"""Quality scores from positive and unlabelled text only.

Trusted good documents are positives; the rest of the web text is unlabelled,
a mixture holding an estimated share of good documents. An additive logistic
model over binned text statistics minimises the non-negative unbiased risk
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
NeurIPS 2017): the risk of the unseen negatives is the unlabelled risk minus
the positives' share of it, held at or above zero so the model cannot overfit
by pushing it negative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.sampling import hash_sample, label_per_document
from martforge.llm.text_stats import RATIOS, with_text_stats


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class BinnedModel:
    """One weight per quantile bin of each statistic, plus a bias."""

    cuts: tuple[tuple[float, ...], ...]
    weights: tuple[tuple[float, ...], ...]
    bias: float

    def score(self) -> Column:
        """The probability of good quality, over columns named as in ``RATIOS``."""
        total = F.lit(self.bias)
        for name, cuts, weights in zip(RATIOS, self.cuts, self.weights):
            term = F
            for cut, weight in zip(cuts, weights):
                term = term.when(F.col(name) <= cut, float(weight))
            total = total + (term.otherwise(float(weights[-1])) if cuts else float(weights[-1]))
        return 1 / (1 + F.exp(-total))

    def logits(self, table: np.ndarray) -> np.ndarray:
        """The log-odds of good quality for rows of the statistics."""
        return self.bias + sum(np.asarray(weights)[np.searchsorted(cuts, column)]
                               for cuts, weights, column in zip(self.cuts, self.weights, table.T))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, *,
                            bins: int = 16, steps: int = 600, rate: float = 0.05,
                            decay: float = 1e-4) -> BinnedModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss by Adam steps."""
    both = np.vstack([positive, unlabelled])
    cuts = [np.unique(np.quantile(col, np.linspace(0, 1, bins + 1)[1:-1])) for col in both.T]
    offsets = np.cumsum([0] + [len(c) + 1 for c in cuts])

    def encode(table: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, col) + o
                         for c, col, o in zip(cuts, table.T, offsets)], axis=1)

    xp, xu = encode(positive), encode(unlabelled)
    w, m, v = (np.zeros(offsets[-1] + 1) for _ in range(3))

    def gradient(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        g = np.bincount(x.ravel(), np.repeat(slope, x.shape[1]), len(w))
        g[-1] = slope.sum()
        return g / len(x)

    for step in range(1, steps + 1):
        sp, su = _sigmoid(w[xp].sum(1) + w[-1]), _sigmoid(w[xu].sum(1) + w[-1])
        # Sigmoid loss: a positive costs 1 - s, a negative costs s.
        negative_risk = su.mean() - prior * sp.mean()
        dp, du = gradient(xp, sp * (1 - sp)), gradient(xu, su * (1 - su))
        if negative_risk >= 0:
            g = -prior * dp + (du - prior * dp)
        else:  # undo the overfit of the negatives' part
            g = -(du - prior * dp)
        g += decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    parts = [tuple(map(float, w[a:b])) for a, b in zip(offsets, offsets[1:])]
    return BinnedModel(tuple(tuple(map(float, c)) for c in cuts), tuple(parts), float(w[-1]))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among the unlabelled ones.

    A model that tells the two apart ranks the half of the rows it was not fitted on.
    Among the documents it ranks highest nearly all are good, so there the unlabelled
    ones are as frequent as the prior says, relative to the positives (Garg et al.,
    "Mixture Proportion Estimation and PU Learning: A Modern Approach", NeurIPS 2021).
    """
    model = fit_positive_unlabelled(positive[::2], unlabelled[::2], 0.5)
    good, mixed = (np.sort(model.logits(rows[1::2] if len(rows) > 1 else rows))
                   for rows in (positive, unlabelled))
    at = np.unique(good)
    share_good = 1 - np.searchsorted(good, at) / len(good)
    share_mixed = 1 - np.searchsorted(mixed, at) / len(mixed)
    noise = np.sqrt(1 / len(good)) + np.sqrt(1 / len(mixed))
    best = np.argmin((share_mixed + noise) / share_good)
    return float(np.clip(share_mixed[best] / share_good[best], 0.01, 0.99))


def score_quality(docs: DataFrame, labels: DataFrame, web: DataFrame | None = None, *,
                  sample: int = 20_000, cut: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``cut`` up) for every document.

    ``labels`` (``doc_id``, ``quality``) holds the rows to learn from. Those
    marked 1 are the positives (at most about ``sample``); about ``sample`` rows
    of ``web`` (by default ``docs``) are the unlabelled text; the class prior is
    the share of 1 among the labels or, if all are 1, estimated from both kinds of text
    (``estimate_prior``). Of conflicting labels 0 counts. A null text counts as empty and gets that text's
    score. Without positives or unlabelled text every score is the prior.
    """
    known = label_per_document(labels, "quality")
    prior = known.agg(F.avg("quality")).first()[0]
    ratios = [F.expr(sql).cast("double").alias(n) for n, sql in RATIOS.items()]

    def table(texts: DataFrame) -> np.ndarray:
        rows = with_text_stats(texts).select(*ratios).toPandas().to_numpy(float)
        return rows[np.lexsort(rows.T)]  # the same order in every run

    scored = with_text_stats(docs).select("doc_id", *ratios)
    score = F.lit(0.5 if prior is None else float(prior))
    if prior is not None:
        trusted = hash_sample(known.where("quality = 1").select("doc_id"), "doc_id", sample)
        # Broadcast is safe: the sample is bounded.
        positive = table(docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id",
                                                            "left_semi"))
        unlabelled = table(hash_sample((docs if web is None else web).select("doc_id", "text"),
                                       "doc_id", sample))
        if len(positive) and len(unlabelled):
            if prior == 1:
                prior = estimate_prior(positive, unlabelled)
            score = fit_positive_unlabelled(positive, unlabelled, float(prior)).score()
    return (scored.select("doc_id", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= cut).cast("int")))
