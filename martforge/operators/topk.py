"""Top-k rows per group, in two phases so a huge group never lands in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", spread_by: str | None = None,
                    buckets: int = 16) -> DataFrame:
    """Keep rows ranked 1..k within each group by ``order`` (a total order).

    When ``spread_by`` names a column, each group is first cut into
    ``buckets`` slices by its hash and the top k of every slice is kept; the
    final ranking then sees at most ``k * buckets`` rows per group.
    """
    if spread_by is not None:
        bucket = F.pmod(F.hash(F.col(spread_by)), F.lit(buckets))
        w_slice = Window.partitionBy(*groups, bucket).orderBy(*order)
        df = df.withColumn("__r", F.row_number().over(w_slice)).where(F.col("__r") <= k) \
            .drop("__r")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")) \
        .where(F.col(rank_col) <= k)
