"""The marts follow changes of their sources, and only the months concerned are written."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from martforge.plans import bronze, gold, marts, silver
from martforge.plans.lake import Lake
from martforge.plans.refresh import Refresh, next_run_id
from martforge.session import scratch_dir
from martforge.sinks.store import TableStore
from tests.conftest import assert_same_rows


def month_files(store):
    rows = store.read(marts.SALES).select(marts.MONTH, "_metadata.file_path").distinct().collect()
    files = {}
    for month, path in rows:
        files.setdefault(month, set()).add(path)
    return files


def assert_marts_equal(store, lake):
    for name, expected in ((marts.SALES, lake.gold_sales), (marts.STOCK, lake.gold_stock_totals),
                           (marts.UNSOLD, lake.gold_unsold_products)):
        assert_same_rows(store.read(name).select(*expected.columns).collect(), expected.collect(), name)


def test_changes_rewrite_only_their_months(spark, small_dir):
    lake = Lake(spark, small_dir)
    feeds = lake.feeds
    store = TableStore(spark, scratch_dir(spark, "marts-test"))
    one = lake.gold_sales.groupBy("product_id").count().orderBy("count", "product_id").first()[0]
    # The product is known under a lower-case SKU first, so its old SKU must leave the stock mart.
    lower = F.when(F.col("product_id") == one, F.lower("sk_u")).otherwise(F.col("sk_u"))
    early = Lake(spark, small_dir, product_pulls=feeds.product_pulls.withColumn("sk_u", lower))
    assert all(r["status"] == "SUCCESS" for r in Refresh(early, store, next_run_id(store)).run())
    assert_marts_equal(store, early)
    before = month_files(store)
    latest = feeds.product_pulls.where(F.col("product_id") == one).withColumn("pull_id", F.lit(99))
    later = Lake(spark, small_dir, product_pulls=early.feeds.product_pulls.unionByName(latest))
    Refresh(later, store, next_run_id(store)).run()
    assert_marts_equal(store, later)
    after = month_files(store)
    touched = {r[0] for r in lake.gold_sales.where(F.col("product_id") == one)
               .select(marts.sale_month()).distinct().collect()}
    assert {m for m in after if after[m] != before[m]} == touched
    Refresh(later, store, next_run_id(store)).run()
    assert month_files(store) == after


def test_a_month_without_rows_is_emptied(spark):
    store = TableStore(spark, scratch_dir(spark, "partition-test"))
    rows = spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (3, None)], "n int, m string")
    store.overwrite_partitions("t", rows, "m", None)
    store.overwrite_partitions("t", rows.where("n = 1").withColumn("n", F.lit(5)), "m",
                               ["2024-01", "2024-02", None])
    assert [tuple(r) for r in store.read("t").collect()] == [(5, "2024-01")]
    store.overwrite_partitions("t", rows.where("n = 3"), "m", [None])
    assert sorted((r.n, r.m) for r in store.read("t").collect()) == [(3, None), (5, "2024-01")]


def test_stored_types_stay_and_no_value_is_lost(spark):
    schema = "sale_id bigint, customer_id bigint, product_id bigint, quantity {}, price double, sale_date string"
    big = 2 ** 53 + 1
    loads = [spark.createDataFrame([(big, 1, 1, 3, 1.0, "x")], schema.format("bigint")),
             spark.createDataFrame([(1, 1, 1, 2.7, 1.0, "x"), (2, 1, 1, 4.0, 1.0, "x")],
                                   schema.format("double")),
             spark.createDataFrame([(3, 1, 1, "3 Stück", 1.0, "x"), (4, 1, 1, "5", 1.0, "x")],
                                   schema.format("string"))]
    loose = loads[2].withColumn("quantity", F.col("quantity").cast("variant"))
    store = TableStore(spark, scratch_dir(spark, "types-test"))
    for load in (*loads, loose, *loads[::-1]):
        store.append_unseen("bronze/sales", bronze.bronze_sales(load))
    table = store.read("bronze/sales")
    assert (table.schema["sale_id"].dataType.typeName(), table.schema["quantity"].dataType.typeName()) == (
        "long", "long")
    assert sorted((r.sale_id, r.quantity, r.quantity_other) for r in table.collect()) == [
        (1, None, "2.7"), (2, 4, None), (3, None, "3 Stück"), (4, 5, None), (big, 3, None)]
    clean = silver.silver_sales(table.where("quantity_other IS NULL"))
    assert "quantity_other" not in clean.columns and clean.count() == 3
    merged = TableStore(spark, scratch_dir(spark, "types-test"))
    for load in loads:
        merged.merge_hash("t", bronze.bronze_sales(load))
    assert merged.read("t").schema["quantity"].dataType.typeName() == "long"


def test_sales_mart_is_the_same_however_its_rows_move(spark, small_dir):
    lake = Lake(spark, small_dir)
    sales = lake.silver_sales.withColumn("month", marts.sale_month())
    tables = (sales, lake.current_customers, lake.current_products)
    plain = gold.gold_sales(*tables).collect()
    for hot in ((None, None), ([1], None), ([], [])):
        found = gold.gold_sales(*tables, *hot, spread_by="month")
        assert_same_rows(found.drop("month").collect(), plain)
        # What moves to its month has fingerprints as bytes.
        assert "unhex" in found._jdf.queryExecution().optimizedPlan().toString()


def test_stored_tables_are_compact(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    sales = Lake(spark, small_dir).bronze_sales
    store.append_unseen("sales", sales)
    files = [pq.ParquetFile(f).metadata for f in tmp_path.rglob("*.parquet")]
    codecs = {m.row_group(g).column(0).compression for m in files for g in range(m.num_row_groups)}
    assert codecs == {"ZSTD"}
