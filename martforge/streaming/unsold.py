"""The unsold-products table kept right while sales stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.sinks.store import TableStore
from martforge.streaming.common import file_stream, run_until_caught_up

TABLE = "gold/unsold_products"


def stream_unsold_products(spark: SparkSession, landing: str, schema: T.StructType,
                           silver_products: DataFrame, store: TableStore,
                           checkpoint: str) -> DataFrame:
    """Start from every product version; drop products as their first sale lands.

    The stream keeps the set of sold product ids as deduplication state, so
    each batch delivers only ids sold for the first time. The table after
    batch ``b`` is version ``b + 1``, computed from version ``b``.
    """
    unsold_columns = ["sku", "product_id", "product", "category", "brand", "model_year",
                      "hash_key", "_load_id"]
    if not store.versions(TABLE):
        store.write_version(TABLE, 0, silver_products.select(*unsold_columns))
    sold = (file_stream(spark, landing, schema).select("product_id")
            .where(F.col("product_id").isNotNull()).dropDuplicates())

    def on_batch(new_ids: DataFrame, batch_id: int) -> None:
        previous = store.read_before(TABLE, batch_id + 1)
        store.write_version(TABLE, batch_id + 1,
                            previous.join(new_ids, "product_id", "left_anti")
                            .select(*unsold_columns))

    run_until_caught_up(sold, checkpoint, on_batch)
    return store.read(TABLE)
