"""Pick one current version per business key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    Rows with a null in any key are left out. Implemented as an aggregate of
    ``max(struct(order..., rest...))``, so each task first reduces its rows
    per key before the shuffle; a key with many versions costs one row per
    task, not one per version.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(f"`{c}`") for c in [*order, *rest]])
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    best = df.where(cond).groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.`{c}`").alias(c) for c in [*order, *rest]]) \
        .select(*df.columns)
