"""Streaming micro-batch handlers are safe to replay."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from martforge.plans import registration
from martforge.sinks.store import TableStore
from martforge.streaming.registration import REGISTRATIONS, SALES, register_batch
from martforge.streaming.totals import SUMS, add_totals_batch, daily_totals


def test_replayed_registration_batch_changes_nothing(spark, small_dir):
    requests = spark.read.parquet(f"{small_dir}/sale_requests.parquet")
    customers = spark.read.parquet(f"{small_dir}/customer_list.parquet")
    prices = spark.read.parquet(f"{small_dir}/price_list.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="replay-"))
    first_half = requests.where(F.col("request_id") <= 125)
    second_half = requests.where(F.col("request_id") > 125)
    register_batch(store, first_half, 0, customers, prices, 100)
    register_batch(store, second_half, 1, customers, prices, 100)
    before = sorted(store.read(REGISTRATIONS).collect())
    sales_before = sorted(spark.read.parquet(store.append_path(SALES)).collect())
    # A crash after batch 1 wrote its output: the batch is delivered again.
    register_batch(store, second_half, 1, customers, prices, 100)
    assert sorted(store.read(REGISTRATIONS).collect()) == before
    sales_after = sorted(spark.read.parquet(store.append_path(SALES)).collect())
    assert sales_after == sales_before
    ids = sorted(r.sale_id for r in sales_after)
    assert ids == list(range(101, 101 + len(ids)))
    assert len({r.request_id for r in sales_after}) == len(sales_after)


def test_lists_over_the_limit_are_not_broadcast(spark, monkeypatch):
    # Names made up for the test.
    requests = spark.createDataFrame([(1, "Ana", "Saw", 2), (2, "Bob", "Saw", 1), (3, None, "Saw", 1)],
                                     "request_id bigint, customer_name string, product_name string, quantity bigint")
    customers = spark.createDataFrame([(5, "Ana")], "customer_id bigint, customer_name string")
    prices = spark.createDataFrame([(7, "Saw", 9.5)], "product_id bigint, product_name string, price double")
    monkeypatch.setattr(registration, "NAMES_LIMIT", 0)
    checked = registration.validate_requests(requests, customers, prices)
    assert {r.request_id: r.status for r in checked.collect()} == {
        1: "accepted", 2: "customer_not_found", 3: "missing_selection"}
    # The plan as it ran, with what adaptive execution made of it.
    plan = checked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_daily_totals_count_records_once_and_survive_replays(spark):
    # Sales made up for the test: a repeat in a later batch, one without a date or a price.
    first = [(1, 1, 1, 2, 1.5, "2024-03-01 10:00:00"), (2, 1, 1, 1, 2.0, "2024-03-02 10:00:00"),
             (2, 1, 1, 1, 2.0, "2024-03-02 10:00:00"), (3, 1, 1, 1, 2.0, None)]
    second = [(1, 1, 1, 2, 1.5, "2024-03-01 10:00:00"), (4, 2, 1, 4, None, "2024-03-01 23:00:00"),
              (5, 2, 1, None, 3.0, "2024-03-09 08:00:00")]
    schema = ("sale_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
              "price double, sale_date string")
    batches = [spark.createDataFrame(rows, schema) for rows in (first, [], second)]
    store = TableStore(spark, tempfile.mkdtemp(prefix="totals-"))
    expected = {"2024-03-01": (2, 6, 3.0), "2024-03-02": (1, 1, 2.0), "2024-03-09": (1, None, None)}
    for number in (0, 1, 2, 2, 1):  # the last two are replays
        add_totals_batch(store, batches[number], number)
    assert {str(r.day): (r.sales, r.units, r.revenue) for r in daily_totals(store).collect()} == expected
    stored = store.read(SUMS)
    assert stored.count() == 4  # a row per day and batch
