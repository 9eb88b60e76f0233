"""Distributed global numbering: positions 1..N in a total order.

An unpartitioned ``row_number()`` moves every row into one task. Instead the
rows are range-partitioned on the sort order, sorted within each partition,
and tagged with their partition and position inside it; that tagged table is
written once to the shared checkpoint folder so the range boundaries are
fixed. Per-partition row counts (one row per partition) give each partition's
offset, and a row's number is its offset plus its local position. Each task
handles only its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martforge.session import scratch_dir

_PID = "__pid"
_MID = "__mid"


def global_row_number(df: DataFrame, order: list[Column], name: str,
                      partitions: int | None = None, start: int = 1) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in the given ``order``.

    Rows equal under ``order`` get distinct numbers in an unspecified order.
    The result depends only on the rows and the order, not on how the input
    was split.
    """
    spark = df.sparkSession
    # Without an explicit count, adaptive execution may merge small ranges;
    # it only ever merges neighbouring ranges, so partition order holds.
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    tagged = (ranged.sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    path = scratch_dir(spark, "rownum")
    tagged.write.parquet(path)
    fixed = spark.read.parquet(path)
    counts = fixed.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    # One row per partition: the table is bounded by the partition count.
    numbered = fixed.join(F.broadcast(offsets), _PID)
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return numbered.withColumn(
        name, F.coalesce(F.col("__offset"), F.lit(0)) + local + F.lit(start)
    ).drop(_PID, _MID, "__offset")


def ids_after(df: DataFrame, order_col: str, base: int, name: str) -> DataFrame:
    """Gapless ids ``base + 1, base + 2, ...`` in ascending ``order_col``."""
    return global_row_number(df, [F.col(order_col).asc()], name, start=base + 1)
