"""Distributed prefix scan: the running maximum over rows in a fixed order.

Rows are cut into contiguous blocks of the order; each block's maximum is
computed in parallel, the exclusive prefix over block maxima (one row per
block) gives each block the maximum of everything before it, and a window
within the block finishes the scan. No task sees more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_max_before(df: DataFrame, position: str, value: str, out: str,
                       block_rows: int) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``position``.

    ``position`` is a BIGINT order without gaps or repeats (0, 1, 2, ...);
    ``block_rows`` sets the block length.
    """
    block = F.floor(F.col(position) / F.lit(block_rows)).cast("long")
    with_block = df.withColumn("__block", block)
    maxima = with_block.groupBy("__block").agg(F.max(value).alias("__bmax"))
    before = maxima.select(
        "__block",
        F.max("__bmax").over(Window.orderBy("__block").rowsBetween(
            Window.unboundedPreceding, -1)).alias("__prior"))
    inside = Window.partitionBy("__block").orderBy(position).rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per block: the prefix table is bounded by rows / block_rows.
    return (with_block.join(F.broadcast(before), "__block")
            .withColumn(out, F.greatest(F.col("__prior"), F.max(value).over(inside)))
            .drop("__block", "__prior"))
