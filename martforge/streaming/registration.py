"""Sale requests registered continuously as they land.

After micro-batch ``b`` the store holds version ``b + 1`` of the
registrations table (every request seen so far with its status and sale),
computed from version ``b``: requests already registered are skipped, the
rest are validated and accepted ones numbered after the largest sale id
known so far. The accepted sales of batch ``b`` are written to their own
folder of the sales table, keyed by batch id and carrying the request id,
so a replayed batch rewrites the same rows and never appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.plans import registration
from martforge.sinks.store import TableStore
from martforge.streaming.common import file_stream, run_until_caught_up

REGISTRATIONS = "registrations"
SALES = "sales_appended"


def register_batch(store: TableStore, batch: DataFrame, batch_id: int, customer_list: DataFrame,
                   price_list: DataFrame, base_max_sale_id: int) -> None:
    previous = store.read_before(REGISTRATIONS, batch_id + 1)
    fresh = batch.dropDuplicates(["request_id"])
    known_max = base_max_sale_id
    if previous is not None:
        fresh = fresh.join(previous.select("request_id").hint("merge"), "request_id", "left_anti")
        assigned = previous.agg(F.max("sale_id")).first()[0]
        known_max = max(known_max, assigned or 0)
    registered = registration.register_sales(fresh, customer_list, price_list, base=known_max)
    new_sales = registration.new_sales_rows(registered)
    new_sales.write.mode("overwrite").parquet(
        f"{store.append_path(SALES)}/batch={batch_id:08d}")
    merged = registered if previous is None else previous.unionByName(registered)
    store.write_version(REGISTRATIONS, batch_id + 1, merged)


def stream_register_requests(spark: SparkSession, landing: str, schema: T.StructType,
                             customer_list: DataFrame, price_list: DataFrame,
                             sale_records: DataFrame, store: TableStore,
                             checkpoint: str) -> DataFrame:
    """Register every landed request file; return the registrations table."""
    base = registration.max_sale_id(sale_records) or 0
    customers = customer_list.cache()
    prices = price_list.cache()
    run_until_caught_up(
        file_stream(spark, landing, schema), checkpoint,
        lambda df, bid: register_batch(store, df, bid, customers, prices, base))
    customers.unpersist()
    prices.unpersist()
    return store.read(REGISTRATIONS)
