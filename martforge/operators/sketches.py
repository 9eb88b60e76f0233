"""Approximate counting with mergeable summaries.

``frequent_items`` is the Misra-Gries summary: each task keeps at most ``k``
counters over its rows; task summaries are merged by adding counters and
subtracting the (k+1)-th largest total. Every estimate is at most the true
count and at most N/(k+1) below it, so with k = 1000 all items above 1% of N
are found with counts within 0.1% of N. Distinct counts use HyperLogLog
sketches (``hll_sketch_agg``), which merge across days or parts without
rereading rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import materialize

DEFAULT_COUNTERS = 1000


def _summaries(key: str, k: int):
    """Per-task summarizer for ``mapInPandas``.

    Built as a closure so it ships to Python workers by value, without the
    workers importing this package.
    """
    def reduce_counters(counts: pd.Series) -> pd.Series:
        # Misra-Gries reduction: keep at most k counters, lowered by the (k+1)-th.
        if len(counts) <= k:
            return counts
        ordered = counts.sort_values(ascending=False)
        kept = ordered.iloc[:k] - ordered.iloc[k]
        return kept[kept > 0]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[key].dropna()
            rows += len(values)
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counts) > 4 * k:
                counts = reduce_counters(counts)
        counts = reduce_counters(counts)
        # The task's counters, then one row carrying its number of rows.
        yield pd.DataFrame({key: counts.index.astype("int64"),
                            "count": counts.values.astype("int64"),
                            "total": [False] * len(counts)})
        yield pd.DataFrame({key: pd.array([None], dtype="Int64"), "count": [rows],
                            "total": [True]})
    return summarize


def frequent_items(df: DataFrame, key: str, k: int = DEFAULT_COUNTERS) -> tuple[DataFrame, int]:
    """Misra-Gries summary of a BIGINT column, and the number of non-null rows.

    Returns ``(summary, n)``: ``summary`` has (key, count) with count at most
    the true count and at least the true count minus n/(k+1). The rows are
    read once: each task emits at most ``k`` counters plus its row count, and
    the merged summary (at most ``k`` rows per task) is written once to the
    shared checkpoint folder before it is cut.
    """
    per_task = df.select(key).mapInPandas(_summaries(key, k),
                                          f"{key} long, count long, total boolean")
    merged = materialize(per_task.groupBy(key, "total").agg(F.sum("count").alias("count")),
                         "frequent-items")
    n = merged.where(F.col("total")).agg(F.sum("count")).first()[0] or 0
    counters = merged.where(~F.col("total")).select(key, "count")
    # The (k+1)-th largest merged counter is subtracted from all counters (0
    # when there are fewer); a top-(k+1) over the merged summaries finds it.
    top = counters.orderBy(F.col("count").desc()).limit(k + 1).collect()
    lower = top[k]["count"] if len(top) > k else 0
    summary = counters.select(key, (F.col("count") - F.lit(lower)).alias("count")) \
        .where(F.col("count") > 0)
    return summary, int(n)


def heavy_hitters(df: DataFrame, key: str, share: float, k: int = DEFAULT_COUNTERS) -> DataFrame:
    """Keys holding at least ``share`` of the non-null rows, found in one pass.

    Returns every key with at least ``share * N`` rows and none with fewer
    than ``share * N - N/(k+1)``; ``rows`` is a lower estimate within
    N/(k+1) of the truth.
    """
    summary, total = frequent_items(df, key, k)
    slack = total / (k + 1)
    return summary.where(F.col("count") >= F.lit(share * total - slack)).select(
        key, F.col("count").alias("rows"))


def hll_distinct(col: str, lg_k: int = 14):
    """HyperLogLog sketch aggregate of a column (mergeable with hll_union_agg)."""
    return F.hll_sketch_agg(F.col(col), lg_k)
