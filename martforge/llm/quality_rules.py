"""Learned decision lists: readable quality rules found by sequential covering.

From labelled statistics the learner grows one conjunction of threshold tests
at a time (each test chosen by information gain on two thirds of the rows),
prunes its last tests against the remaining third, keeps it while it is
precise there, and removes the rows it covers before growing the next. The
ordered rules become one Spark ``CASE`` expression, so applying them is plain
column arithmetic that anyone can read in the query plan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.sampling import hash_sample, label_per_document
from martforge.llm.text_stats import RATIOS, with_text_stats


@dataclass(frozen=True)
class Rule:
    """All tests must hold: (name of a ratio, ``<=`` or ``>``, threshold)."""

    tests: tuple[tuple[str, str, float], ...]

    def sql(self) -> str:
        return " AND ".join(f"({RATIOS[name]}) {op} {value!r}D" for name, op, value in self.tests)

    def covers(self, table: np.ndarray, names: list[str]) -> np.ndarray:
        hit = np.ones(len(table), bool)
        for name, op, value in self.tests:
            column = table[:, names.index(name)]
            hit &= column <= value if op == "<=" else column > value
        return hit


def _grow(table: np.ndarray, bad: np.ndarray, names: list[str], steps: int) -> Rule | None:
    """Add the test with the best information gain until no good row is covered."""
    inside, tests = np.ones(len(table), bool), []
    while (bad & inside).any() and (~bad & inside).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        before, best = np.log2(p / (p + n)), (1e-9, None, None)
        for j, name in enumerate(names):
            cuts = np.unique(np.quantile(table[inside & bad, j], np.linspace(0, 1, steps)))
            for value in cuts:
                low = table[:, j] <= value
                for op, side in (("<=", low), (">", ~low)):
                    hit = side & inside
                    p1 = (bad & hit).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / hit.sum()) - before)
                        if gain > best[0]:
                            best = (gain, (name, op, float(value)), hit)
        if best[1] is None:
            break
        tests.append(best[1])
        inside = best[2]
    return Rule(tuple(tests)) if tests else None


def _prune(rule: Rule, table: np.ndarray, bad: np.ndarray, names: list[str]) -> tuple[Rule, float]:
    """Drop trailing tests while that does not lower the rule's worth on unseen rows."""
    def worth(r: Rule) -> tuple[float, float]:
        hit = r.covers(table, names)
        p, n = (bad & hit).sum(), (~bad & hit).sum()
        return (p - n) / max(p + n, 1), p / max(p + n, 1)

    best = rule
    for k in range(len(rule.tests) - 1, 0, -1):
        shorter = Rule(rule.tests[:k])
        if worth(shorter)[0] >= worth(best)[0]:
            best = shorter
    return best, worth(best)[1]


def learn_rules(table: np.ndarray, bad: np.ndarray, names: list[str], *, precision: float = 0.9,
                steps: int = 33, seed: int = 11) -> list[Rule]:
    """Ordered rules that single out the ``bad`` rows of a statistics table.

    Learning stops at the first rule whose share of bad rows among those it
    covers in the pruning third is under ``precision``.
    """
    rules: list[Rule] = []
    rng = np.random.default_rng(seed)
    while bad.any():
        held = rng.random(len(bad)) < 1 / 3
        rule = _grow(table[~held], bad[~held], names, steps)
        if rule is None:
            break
        rule, share = _prune(rule, table[held], bad[held], names)
        hit = rule.covers(table, names)
        if share < precision or not hit.any():
            break
        rules.append(rule)
        table, bad = table[~hit], bad[~hit]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True (keep) unless a rule matches; the first matching rule decides."""
    chain = F
    for rule in rules:
        chain = chain.when(F.expr(rule.sql()), False)
    return chain.otherwise(True) if rules else F.lit(True)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Statistics, base checks and the learned verdict for every document.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; of conflicting labels 0 counts). Rules are learned from about ``sample`` labelled
    documents. A document fails the base checks with under 50 words, or when
    more than half of its words lie in three-word windows that repeat. A null
    text counts as empty and so fails; without usable labels only the base
    checks decide. One row per input row; other columns are ignored.
    """
    known = hash_sample(label_per_document(labels, "quality"), "doc_id", sample)
    # Broadcast is safe: the sample is bounded.
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left_semi")
    names = list(RATIOS)
    rows = (with_text_stats(labelled).join(F.broadcast(known), "doc_id")
            .select("quality", *[F.expr(sql).cast("double").alias(n) for n, sql in RATIOS.items()])
            .toPandas())
    table, bad = rows[names].to_numpy(float), (rows["quality"] == 0).to_numpy(bool)
    order = np.lexsort((*table.T, bad))  # the learner sees the same order in every run
    rules = learn_rules(table[order], bad[order], names)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (with_text_stats(docs)
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
