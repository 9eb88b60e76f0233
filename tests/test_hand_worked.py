"""A small hand-worked case through every layer and the order form.

All rows are made up for the test: two customers with dirty regions, four
products (one pulled twice), three stock documents, six sales including
orphans, and six sale requests covering every outcome.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.plans import bronze, current, gold, registration, silver

PULLED = dt.datetime(2025, 1, 1, 6, 0)


@pytest.fixture(scope="module")
def layers(spark):
    customers = spark.createDataFrame([
        (1, PULLED, 1, "Ada Öztürk", "ada@example.com", "Female", "1990-02-03", "bad HOMBURG", "Nord"),
        (1, PULLED, 2, "Kim Roth", "kim@example.com", "Male", "1990-02-30", "kÖLN", "Süd"),
    ], "pull_id bigint, pulled_at timestamp, customer_id bigint, customer string, Email string, "
       "gender string, birth_date string, region string, neighborhood string")
    products = spark.createDataFrame([
        (1, PULLED, 1, "Kettle", "K-1", "kitchen", "Kettles", "Brim", 2024),
        (1, PULLED, 2, "Lamp", "L-2", "HOME office", "Lamps", "Brim", 2024),
        (1, PULLED, 2, "Lamp", "L-2", "HOME office", "Lamps", "Brim", 2024),
        (1, PULLED, 3, "Fan", "F-3", "home", "Fans", "Brim", 2024),
        (1, PULLED, 4, "Mug", "M-4", "kitchen", "Mugs", "Brim", 2024),
    ], "pull_id bigint, pulled_at timestamp, product_id bigint, product string, sk_u string, "
       "category string, sub_category string, brand string, model_year bigint")
    stock = spark.createDataFrame([
        (1, "a" * 24, "K-1", "WH-1", 10, 9.5, "2025-01-01T00:00:00Z"),
        (1, "b" * 24, "L-2", "WH-1", 3, 3.0, "2025-01-01T00:00:00Z"),
        (1, "c" * 24, "F-3", "WH-2", 7, 1.0, "2025-01-01T00:00:00Z"),
    ], "scan_id bigint, _id string, sku string, warehouse_location string, current_stock bigint, "
       "unit_cost_price double, last_update_timestamp string")
    sales = spark.createDataFrame([
        (1, 1, 1, 2, 10.5, "2025-01-02 10:00:00"), (2, 2, 1, 3, 10.5, "2025-01-02 11:00:00"),
        (3, 1, 2, 5, 4.0, "2025-01-03 10:00:00"), (4, 9, 1, 1, 10.5, "2025-01-03 11:00:00"),
        (5, 2, 9, 1, 1.0, "2025-01-04 10:00:00"), (6, 1, 4, 1, 2.25, "2025-01-04 11:00:00"),
    ], "sale_id bigint, customer_id bigint, product_id bigint, quantity bigint, price double, "
       "sale_date string")
    s_cust = silver.silver_customers(bronze.bronze_customers(customers))
    s_prod = silver.silver_products(bronze.bronze_products(products))
    s_stock = silver.silver_stock(bronze.bronze_stock(stock))
    s_sales = silver.silver_sales(bronze.bronze_sales(sales))
    return {"customers": s_cust, "products": s_prod, "stock": s_stock, "sales": s_sales,
            "raw_sales": sales}


def test_silver_cleaning(layers):
    rows = {r.customer_id: r for r in layers["customers"].collect()}
    assert rows[1].region == "Bad homburg" and rows[2].region == "Köln"
    assert rows[1].birth_date == dt.datetime(1990, 2, 3) and rows[2].birth_date is None
    products = layers["products"].collect()
    assert len(products) == 4
    assert {r.sku: r.category for r in products}["L-2"] == "Home office"


def test_gold_sales_amounts(layers):
    mart = gold.gold_sales(layers["sales"], current.current_customers(layers["customers"]),
                           current.current_products(layers["products"]))
    assert sorted((r.sale_id, r.amount) for r in mart.collect()) == [
        (1, 21.0), (2, 31.5), (3, 20.0), (6, 2.25)]


def test_unsold_products(layers):
    unsold = gold.gold_unsold_products(layers["products"], layers["sales"])
    assert [r.sku for r in unsold.collect()] == ["F-3"]


def test_stock_marts(layers):
    products = current.current_products(layers["products"])
    as_written = gold.gold_stock_as_written(layers["sales"], products, layers["stock"])
    assert sorted((r.sku, r.amount, r.avaliable) for r in as_written.collect()) == [
        ("K-1", 1, 9), ("L-2", 5, -2)]
    totals = gold.gold_stock_totals(layers["sales"], products,
                                    current.current_stock_per_warehouse(layers["stock"]))
    assert sorted((r.sku, r.amount, r.available) for r in totals.collect()) == [
        ("K-1", 6, 4), ("L-2", 5, -2)]


def test_registration_outcomes(spark, layers):
    utc = dt.timezone.utc
    requests = spark.createDataFrame([
        (1, "Ada Öztürk", "Lamp", 2, dt.datetime(2025, 10, 26, 0, 30, tzinfo=utc)),
        (2, "Nobody", "Nothing", 1, dt.datetime(2025, 10, 26, 0, 40, tzinfo=utc)),
        (3, "Kim Roth", "kettle", 1, dt.datetime(2025, 10, 26, 0, 50, tzinfo=utc)),
        (4, None, "Lamp", 1, dt.datetime(2025, 10, 26, 0, 55, tzinfo=utc)),
        (5, "Kim Roth", "Kettle", 0, dt.datetime(2025, 10, 26, 0, 58, tzinfo=utc)),
        (6, "Kim Roth", "Kettle", 1, dt.datetime(2025, 10, 26, 1, 30, tzinfo=utc)),
    ], "request_id bigint, customer_name string, product_name string, quantity bigint, "
       "requested_at timestamp")
    customer_list = spark.createDataFrame([(1, "Ada Öztürk"), (2, "Kim Roth")],
                                          "customer_id bigint, customer_name string")
    price_list = spark.createDataFrame([(1, "Kettle", 10.5), (1, "Kettle", 10.5),
                                        (2, "Lamp", 4.0), (5, "Lamp", 6.0)],
                                       "product_id bigint, product_name string, price double")
    result = registration.register_sales(requests, customer_list, price_list,
                                         layers["raw_sales"])
    rows = {r.request_id: r for r in result.collect()}
    assert [rows[i].status for i in range(1, 7)] == [
        "accepted", "customer_not_found", "product_not_found", "missing_selection",
        "invalid_quantity", "accepted"]
    assert (rows[1].sale_id, rows[1].product_id, rows[1].price, rows[1].sale_date) == (
        7, 2, 4.0, "2025-10-26 02:30:00")
    assert (rows[6].sale_id, rows[6].product_id, rows[6].price, rows[6].sale_date) == (
        8, 1, 10.5, "2025-10-26 02:30:00")
    assert all(rows[i].sale_id is None for i in range(2, 6))
    preview = registration.quote_sales(requests, price_list).where(F.col("request_id") == 1)
    assert preview.first().total_text == "8.00"
