"""Refreshes that are interrupted, repeated or fed changed sources."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martforge import jobs
from martforge.functions.casts import strict_double, strict_long
from martforge.functions.dates import parse_instant
from martforge.operators import joins
from martforge.plans import bronze, gold, marts, reports, silver
from martforge.plans.lake import Lake
from martforge.plans.refresh import Refresh, next_run_id
from martforge.session import materialize, scratch_dir
from martforge.sinks.store import TableStore
from tests.conftest import assert_same_rows


class Crash(Exception):
    pass


class CrashingStore(TableStore):
    """Fails instead of making the write that ``writes_left`` counts down to."""

    writes_left: int | None = None

    def _count(self):
        if self.writes_left is not None:
            if self.writes_left == 0:
                self.writes_left = None
                raise Crash
            self.writes_left -= 1

    def replace(self, name, df):
        self._count()
        return super().replace(name, df)

    def append_unseen(self, name, batch, key="hash_key"):
        self._count()
        return super().append_unseen(name, batch, key)

    def write_part(self, name, part, df):
        self._count()
        return super().write_part(name, part, df)

    def overwrite_partitions(self, name, df, column, values):
        self._count()
        return super().overwrite_partitions(name, df, column, values)


def test_second_refresh_brings_changed_attributes(spark, small_dir):
    late = Lake(spark, small_dir)
    early = Lake(spark, small_dir, **{name: getattr(late.feeds, name).where("pull_id <= 6")
                                      for name in ("customer_pulls", "product_pulls")})
    store = TableStore(spark, scratch_dir(spark, "changed-test"))
    for expected, lake in ((1, early), (2, late)):
        assert next_run_id(store) == expected
        assert all(r["status"] == "SUCCESS" for r in Refresh(lake, store, expected).run())
    assert next_run_id(store) == 3
    columns = ["hash_key", "customer", "region", "category", "brand"]
    assert_same_rows(store.read("gold/sales").select(*columns).collect(),
                     late.gold_sales.select(*columns).collect())


def test_marts_trace_back_to_their_source_records(spark, small_dir):
    lake = Lake(spark, small_dir)
    store = TableStore(spark, scratch_dir(spark, "lineage-test"))
    Refresh(lake, store, 1).run()
    lineage = jobs.gold_sales_lineage(spark, small_dir)
    mart = store.read("gold/sales").select("hash_key", "_row_id", "customer_id", "product_id")
    for name in ("customers", "products"):
        one = name[:-1]
        source = store.read(f"bronze/{name}").select(
            f"{one}_id", F.col("hash_key").alias(f"{one}_hash_key"), F.col("_load_id").alias(f"{one}_load_id"))
        lineage = lineage.join(source, [f"{one}_hash_key", f"{one}_load_id"])
    keys = ["hash_key", "_row_id", "customer_id", "product_id"]
    assert_same_rows(lineage.select(*keys).collect(), mart.select(*keys).collect())
    for layer in ("bronze", "silver"):
        for name in ("customers", "products", "stock", "sales"):
            table = store.read(f"{layer}/{name}")
            assert table.where("_row_id IS NULL OR _load_id IS NULL").count() == 0
            assert table.select("_row_id").distinct().count() == table.count()
    assert store.read("gold/unsold_products").where("_row_id IS NULL").count() == 0


def test_new_source_columns_are_kept_and_hashed(spark, small_dir):
    pulls = Lake(spark, small_dir).feeds.customer_pulls
    old = bronze.bronze_customers(pulls)
    new = bronze.bronze_customers(pulls.withColumn(
        "Loyalty", F.when(F.col("customer_id") == 5, "gold")))
    assert "loyalty" in new.columns
    hashes = {r.hash_key for r in old.collect()}
    for r in new.collect():
        assert (r.hash_key in hashes) == (r.loyalty is None)


def test_a_fraction_leaves_other_hashes_alone(spark):
    schema = "sale_id bigint, customer_id bigint, product_id bigint, quantity {}, price double, sale_date string"
    whole = spark.createDataFrame([(1, 1, 1, 3, 2.5, "x")], schema.format("bigint"))
    mixed = spark.createDataFrame([(1, 1, 1, 3.0, 2.5, "x"), (2, 1, 1, 2.7, 2.5, "x")],
                                  schema.format("double"))
    known = bronze.bronze_sales(whole).first().hash_key
    assert [r.hash_key == known for r in bronze.bronze_sales(mixed).orderBy("sale_id").collect()] == \
        [True, False]


def test_strict_rules_by_hand(spark):
    def cast(text, rule, kind):
        frame = spark.createDataFrame([(text,)], "v string")
        return frame.select(rule(F.col("v"), frame.schema["v"].dataType, "v")).first()[0]
    assert cast("9007199254740993", strict_long, "long") == 9007199254740993
    assert cast("9223372036854775807", strict_long, "long") == 2 ** 63 - 1
    assert cast("1.5e3", strict_double, "double") == 1500.0
    for text, rule in (("12D", strict_long), ("12D", strict_double), ("2.7", strict_long), ("", strict_long)):
        with pytest.raises(PySparkException):
            cast(text, rule, "")
    texts = ["2024-07-18T11:37:11Z", "2024-07-28T20:48:02.000Z", "2024-08-18 05:49:14+00:00",
             "12:30", "2024", "2024-07-18 11:37:11", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in frame.orderBy("i").select(parse_instant(F.col("t")).isNotNull()).collect()]
    assert got == [True] * 3 + [False] * 4


def test_failed_sales_cleaning_is_audited(spark):
    store = TableStore(spark, scratch_dir(spark, "audit-test"))
    bad = spark.range(1).select(F.raise_error(F.lit("line one\nline two")).cast("bigint").alias("sale_id"),
                                *[F.lit(1).alias(c) for c in ("customer_id", "product_id", "quantity",
                                                              "price", "sale_date", "hash_key")])
    with pytest.raises(PySparkException):
        jobs.write_silver_sales(store, bad)
    row = store.read_appended("audit/log_execution").first()
    assert (row.status, "line two" in row.message) == ("ERROR", True)


def test_change_feed_by_hand(spark):
    before = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", 3, "y")],
                                   "hash_key string, n int, region string")
    after = spark.createDataFrame([("a", 1, None), ("b", 5, None), ("d", 3, "y")],
                                  "hash_key string, n int, region string")
    got = {r.hash_key: (r.change, r.changed_columns)
           for r in gold.change_feed(before, after).collect()}
    assert got == {"b": ("update", ["n", "region"]), "d": ("insert", None)}


def test_change_feed_is_whole_after_an_interrupted_refresh(spark, small_dir):
    lake = Lake(spark, small_dir)
    store = CrashingStore(spark, scratch_dir(spark, "feed-test"))
    earlier = silver.silver_customers(bronze.bronze_customers(
        lake.feeds.customer_pulls.where("pull_id <= 6")))
    for name, table in (("customers", earlier), ("products", lake.silver_products),
                        ("stock", lake.silver_stock)):
        store.replace(f"silver/{name}", table)
    store.append_unseen(marts.SILVER_SALES, lake.silver_sales.where("sale_date < '2025-01-01'"))
    marts.refresh_marts(store, change_feed=True)
    before = materialize(store.read(marts.SALES).drop(marts.MONTH), "feed-before")
    assert store.read(marts.CHANGES).where("change = 'insert'").count() == before.count()
    store.replace("silver/customers", lake.silver_customers)
    store.append_unseen(marts.SILVER_SALES, lake.silver_sales)
    store.writes_left = 2  # the feed and the months of the mart
    with pytest.raises(Crash):
        marts.refresh_marts(store, change_feed=True)
    marts.refresh_marts(store, change_feed=True)
    expected = gold.change_feed(before, store.read(marts.SALES).drop(marts.MONTH))
    assert {r.change for r in expected.select("change").distinct().collect()} == {"insert", "update"}
    assert_same_rows(store.read(marts.CHANGES).select(*expected.columns).collect(), expected.collect())


class ScratchStore(TableStore):
    """Remembers which intermediate results were written."""

    def replace_scratch(self, label, df):
        self.labels = [*getattr(self, "labels", []), label]
        return super().replace_scratch(label, df)


def test_repeated_refresh_writes_no_further_copy_of_the_sales(spark, small_dir):
    lake = Lake(spark, small_dir)
    store = ScratchStore(spark, scratch_dir(spark, "repeat-test"))
    early = Lake(spark, small_dir, sale_records=lake.feeds.sale_records.where("sale_id % 2 = 0"))
    for run_id, source in enumerate((early, lake, lake), 1):
        refresh = Refresh(source, store, run_id)
        refresh.bronze()
        refresh.silver()
        refresh.silver()  # a further attempt adds nothing
    assert "delivered-sales" not in getattr(store, "labels", [])
    expected = lake.silver_sales
    assert_same_rows(store.read("silver/sales").select(*expected.columns).collect(), expected.collect())


@pytest.mark.parametrize("limit", [joins.DEFAULT_BROADCAST_LIMIT, 0])
def test_sales_keep_the_attributes_of_their_time(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_LIMIT", limit)
    at = lambda month: dt.datetime(2025, month, 1, 12)
    customers = spark.createDataFrame(
        [(1, at(1), 1, "north"), (2, at(3), 1, "SOUTH"), (3, at(5), 1, "south")],
        "pull_id int, pulled_at timestamp, customer_id bigint, region string")
    for name in ("customer", "Email", "gender", "birth_date", "neighborhood"):
        customers = customers.withColumn(name, F.lit(None).cast("string"))
    products = spark.createDataFrame(
        [(1, at(2), 7, "tools", "A", 1), (2, at(4), 7, "tools", "B", 1)],
        "pull_id int, pulled_at timestamp, product_id bigint, category string, brand string, "
        "model_year bigint")
    for name in ("product", "sk_u", "sub_category"):
        products = products.withColumn(name, F.lit(None).cast("string"))
    mart = spark.createDataFrame(
        [(d or "none", 1, 7, d, 1.0, "South", "Tools", "B", 1) for d in
         ("2024-12-31 00:00:00", "2025-03-01 13:00:00", "2025-03-01 12:59:59", "2025-06-01 00:00:00", None)],
        "hash_key string, customer_id bigint, product_id bigint, sale_date string, amount double, "
        "region string, category string, brand string, model_year bigint")
    sales = reports.sales_at_time_of_sale(mart, customers, products)
    # Also where the tables are too large to broadcast, a customer with most sales is.
    assert "BroadcastHashJoin" in sales._jdf.queryExecution().sparkPlan().toString()
    got = {r.hash_key[:19]: (r.region, r.brand, r.restated) for r in sales.collect()}
    assert got == {"2024-12-31 00:00:00": ("North", "A", True), "2025-03-01 13:00:00": ("South", "A", True),
                   "2025-03-01 12:59:59": ("North", "A", True),
                   "2025-06-01 00:00:00": ("South", "B", False), "none": ("South", "B", False)}
    # The same sales, from their records.
    records = mart.select(F.lit(1).alias("sale_id"), "customer_id", "product_id",
                          F.lit(1).alias("quantity"), F.lit(1.0).alias("price"), "sale_date")
    lake = Lake(spark, customer_pulls=customers, product_pulls=products, sale_records=records)
    anew = reports.attributes_at_sale(lake.widened_sales(
        reports.customer_history(customers), reports.product_history(products)))
    assert {r.sale_date or "none": (r.region, r.brand, r.restated) for r in anew.collect()} == got
