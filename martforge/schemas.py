"""Record fields and schemas of the raw feeds and the layer tables.

Field lists keep the raw names the sources deliver; the content hash is
computed over these names before they are normalised to snake case.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw record fields of each feed, as delivered (load metadata excluded).
CUSTOMER_FIELDS = ["customer_id", "customer", "Email", "gender", "birth_date", "region",
                   "neighborhood"]
PRODUCT_FIELDS = ["product_id", "product", "sk_u", "category", "sub_category", "brand",
                  "model_year"]
STOCK_FIELDS = ["_id", "sku", "warehouse_location", "current_stock", "unit_cost_price",
                "last_update_timestamp"]
SALE_FIELDS = ["sale_id", "customer_id", "product_id", "quantity", "price", "sale_date"]

CUSTOMER_RECORD = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer", T.StringType()),
    T.StructField("Email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
])

PRODUCT_RECORD = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("sk_u", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("model_year", T.LongType()),
])

STOCK_RECORD = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("warehouse_location", T.StringType()),
    T.StructField("current_stock", T.LongType()),
    T.StructField("unit_cost_price", T.DoubleType()),
    T.StructField("last_update_timestamp", T.StringType()),
])

SALE_RECORD = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sale_date", T.StringType()),
])

PRICE_LIST = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

CUSTOMER_LIST = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
])

SALE_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

AUDIT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("execution_time", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("new_rows", T.LongType()),
])
