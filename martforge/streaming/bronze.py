"""Bronze customers kept current while customer pulls land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martforge.plans.bronze import bronze_customers
from martforge.plans.erased import without_erased
from martforge.plans.withdrawal import without_withdrawn
from martforge.sinks.store import TableStore
from martforge.streaming.common import file_stream, run_until_caught_up

TABLE = "bronze/customers"


def merge_customer_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of pulls into bronze customers.

    The table after batch ``b`` is version ``b + 1``, computed from version
    ``b``, so a replayed batch rewrites the same version with the same rows.
    Each record keeps the largest pull id it was seen in.
    """
    from martforge.operators.merge import merge_by_hash
    previous = store.read_before(TABLE, batch_id + 1)
    merged = merge_by_hash(previous, without_erased(
        store, bronze_customers(without_withdrawn(store, batch))))
    store.write_version(TABLE, batch_id + 1, merged)


def stream_bronze_customers(spark: SparkSession, landing: str, schema: T.StructType,
                            store: TableStore, checkpoint: str,
                            files_per_batch: int = 3) -> DataFrame:
    """Merge every landed pull file into bronze customers; return the table."""
    stream = file_stream(spark, landing, schema, files_per_batch)
    run_until_caught_up(stream, checkpoint,
                        lambda df, bid: merge_customer_batch(store, df, bid))
    return store.read(TABLE)
