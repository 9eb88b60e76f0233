"""Compacting stored tables and erasing customers from them."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from martforge.session import scratch_dir
from martforge.sinks.store import TableStore
from tests.conftest import assert_same_rows


def _numbers(spark, low, high):
    return spark.range(low, high).select(F.col("id").cast("string").alias("hash_key"))


@pytest.mark.parametrize("loads", [3, 6])
def test_compaction_keeps_rows_and_bounds_files(spark, loads):
    store = TableStore(spark, scratch_dir(spark, "compact-test"))
    for k in range(loads):
        store.append_unseen("t", _numbers(spark, 0, 60 * (k + 1) // loads))
    assert store.compact("t", rows_per_file=25) == []
    assert sorted(int(r.hash_key) for r in store.read("t").collect()) == list(range(60))
    assert store.data_files("t") == 3
    before = store.versions("t")
    assert store.compact("t", rows_per_file=25) == [] and store.versions("t") == before
    store.append_unseen("t", _numbers(spark, 50, 70))
    assert store.read("t").count() == 70


def test_folders_of_earlier_processes_are_listed_not_deleted(spark):
    root = scratch_dir(spark, "compact-test")
    TableStore(spark, root).replace("t", _numbers(spark, 0, 5))
    later = TableStore(spark, root)
    later.append_unseen("t", _numbers(spark, 3, 9))
    assert [p.rsplit("/", 1)[1] for p in later.compact("t")] == ["v00000001"]
    assert later.read("t").count() == 9
    assert TableStore(spark, root).read_version("t", 1).count() == 5
    assert later.compact("absent") == []


def test_clustered_files_are_skipped_by_filters_on_each_column(spark):
    # Sales made up for the test; one customer holds a third of them.
    sales = spark.range(40_000).select(
        F.col("id").cast("string").alias("hash_key"),
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.abs(F.xxhash64("id")) % 500).alias("customer_id"),
        F.when(F.col("id") % 50 > 0, F.date_add(F.lit("2024-01-01"), (F.abs(F.xxhash64("id", F.lit(1))) % 700)
                                                .cast("int")).cast("string")).alias("sale_date"))
    store = TableStore(spark, scratch_dir(spark, "cluster-test"))
    store.replace("t", sales.where("id < 30000"))
    store.append_unseen("t", sales)
    by = ("sale_date", "customer_id")
    store.compact("t", rows_per_file=500, cluster_by=by)
    assert_same_rows(store.read("t").collect(), sales.collect(), "clustered")
    spans = store.read("t").groupBy("_metadata.file_path").agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{c}_{f.__name__}") for c in by for f in (F.min, F.max)]
    ).collect()
    assert 60 <= len(spans) <= 80 and max(r.n for r in spans) < 1500
    for column, value in (("customer_id", 123), ("sale_date", "2025-02-03")):
        read = [r for r in spans if r[f"{column}_min"] is not None
                and r[f"{column}_min"] <= value <= r[f"{column}_max"]]
        assert 0 < len(read) <= len(spans) / 3, column
    before = store.versions("t")
    store.compact("t", rows_per_file=500, cluster_by=by)
    assert store.versions("t") == before
    store.replace("empty", sales.limit(0))
    store.compact("empty", cluster_by=by)
    assert store.read("empty").count() == 0


def test_compacting_an_empty_table(spark):
    store = TableStore(spark, scratch_dir(spark, "compact-test"))
    store.replace("t", _numbers(spark, 0, 0))
    store.replace("t", _numbers(spark, 0, 0))
    store.compact("t")
    assert store.read("t").count() == 0 and store.data_files("t") == 1
