"""Running daily sales totals from the sales stream.

Each micro-batch adds its own partial sums per day, stored under the batch's
number; reading adds them up. Late rows of any age therefore update their day,
and a batch that is replayed replaces its own sums.

Distinct records count once. What was counted is kept as fingerprints, sorted by
day, and a batch looks only at those of the days that it brings: a batch of
recent sales skips the history by the statistics of its files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.sinks.store import TableStore
from martforge.streaming.common import file_stream, run_until_caught_up

SUMS = "gold/daily_sales_sums"
COUNTED = "gold/daily_sales_counted"
SALE_COLUMNS = ["sale_id", "customer_id", "product_id", "quantity", "price", "sale_date"]


def _distinct_records(batch: DataFrame) -> DataFrame:
    """Day, fingerprint, units and revenue of each distinct dated record."""
    dated = batch.where(F.col("sale_date").isNotNull()).select(*SALE_COLUMNS).distinct()
    return dated.select(
        F.to_date(F.substring("sale_date", 1, 10)).alias("day"),
        F.md5(F.to_json(F.struct(*SALE_COLUMNS))).alias("record"), "quantity",
        (F.col("quantity") * F.col("price")).alias("revenue"))


def add_totals_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Add the records of a micro-batch that no earlier batch has counted."""
    part = ("d", batch_id + 1)
    records = store.replace_scratch("totals-batch", _distinct_records(batch))
    earlier = [store.read_part(COUNTED, p) for p in store.parts(COUNTED) if p[1] < part[1]]
    fresh = records
    if earlier:
        # One value per calendar day of the batch; the range reaches the scan.
        days = [r["day"] for r in records.select("day").distinct().collect()]
        known = reduce(DataFrame.unionByName, earlier)
        dated = [d for d in days if d is not None]
        of_days = F.col("day").between(min(dated), max(dated)) & F.col("day").isin(dated) \
            if dated else F.lit(False)
        seen = known.where(of_days | F.col("day").isNull() if None in days else of_days)
        fresh = records.join(seen.select("record"), "record", "left_anti")
    store.write_part(COUNTED, part, fresh.select("day", "record", "quantity", "revenue")
                     .sortWithinPartitions("day"))
    store.write_part(SUMS, part, store.read_part(COUNTED, part).groupBy("day").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue")))
    store.clear_scratch()


def daily_totals(store: TableStore) -> DataFrame | None:
    """Per Berlin day: distinct records, units and revenue so far; None before any batch."""
    sums = store.read(SUMS)
    return None if sums is None else sums.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("sales", "units", "revenue")])


def stream_daily_sales_totals(spark: SparkSession, landing: str, schema: T.StructType,
                              store: TableStore, checkpoint: str) -> DataFrame | None:
    """Process all landed sales files; return the totals."""
    run_until_caught_up(file_stream(spark, landing, schema), checkpoint,
                        lambda batch, number: add_totals_batch(store, batch, number))
    return daily_totals(store)
