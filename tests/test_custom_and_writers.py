"""User tables that build on each other, and several writers of one sales table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from martforge.plans import registration, writers
from martforge.session import scratch_dir
from martforge.sinks.store import TableStore
from martforge.sources.feeds import Feeds


def test_only_one_writer_gets_a_block(spark):
    store = TableStore(spark, scratch_dir(spark, "claim-test"))
    with ThreadPoolExecutor(8) as pool:
        claims = list(pool.map(lambda _: writers.claim_blocks(store, 25, 101, block=10), range(8)))
    starts = [start for claim in claims for start in claim]
    assert len(starts) == len(set(starts)) == 24 and min(starts) == 110


class Stopping(TableStore):
    def append(self, name, df):
        super().append(name, df.where("request_id % 3 = 0"))
        raise RuntimeError("stopped")


def test_a_stopped_writer_adds_only_what_is_missing(spark):
    requests = spark.range(40).select(F.col("id").alias("request_id"), F.lit("Ann").alias("customer_name"),
                                      F.lit("Mug").alias("product_name"), F.lit(1).alias("quantity"),
                                      F.current_timestamp().alias("requested_at"))
    people = spark.createDataFrame([(7, "Ann")], "customer_id bigint, customer_name string")
    prices = spark.createDataFrame([(3, "Mug", 2.5)], "product_id bigint, product_name string, price double")
    root = scratch_dir(spark, "writer-test")
    with pytest.raises(RuntimeError, match="stopped"):
        writers.register_as("a", Stopping(spark, root), requests.where("request_id < 30"), people, prices, block=8)
    store, seen = TableStore(spark, root), []
    for rows in (requests.where("request_id < 30"), requests, requests):
        writers.register_as("a", store, rows, people, prices, block=8)
        seen.append({r.request_id: r.sale_id for r in writers.all_sales(store).collect()})
    assert [len(s) for s in seen] == [30, 40, 40] and seen[0].items() <= seen[1].items() == seen[2].items()
    assert len(set(seen[2].values())) == 40 == writers.all_sales(store).count()


def test_names_are_looked_up_once_per_registration(spark, small_dir):
    feeds = Feeds(spark, small_dir)
    registered = registration.register_sales(feeds.sale_requests, feeds.customer_list,
                                             feeds.price_list, base=0)
    assert not [f for f in registered.inputFiles() if "_list" in f]
