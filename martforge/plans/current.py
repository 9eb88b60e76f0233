"""Current versions: one row per business key out of the kept history.

The current version is the one seen in the latest load, ties broken by the
larger ``hash_key``, so the choice is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martforge.operators.versions import latest_per_key

ORDER = ["_load_id", "hash_key"]


def current_customers(silver_customers: DataFrame) -> DataFrame:
    return latest_per_key(silver_customers, ["customer_id"], ORDER)


def current_products(silver_products: DataFrame) -> DataFrame:
    return latest_per_key(silver_products, ["product_id"], ORDER)


def current_stock_per_warehouse(silver_stock: DataFrame) -> DataFrame:
    """Latest known level of every SKU in every warehouse; nothing deleted."""
    latest = latest_per_key(silver_stock, ["sku", "warehouse_location"], ORDER)
    return latest.select("sku", "warehouse_location", "current_stock", "unit_cost_price",
                         "last_update_timestamp", "_load_id")
