"""Operators checked against brute force, exact round trips and their laws."""

from __future__ import annotations

import collections
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martforge import jobs
from martforge.operators import joins
from martforge.operators.components import connected_components
from martforge.operators.merge import collapse_by, merge_by_hash, merge_by_key
from martforge.operators.sequence import global_row_number
from martforge.operators.sketches import frequent_items, heavy_hitters
from martforge.plans.bronze import bronze_products
from martforge.plans.gold import hot_keys
from martforge.plans.lake import Lake
from tests.conftest import assert_same_rows


def test_row_numbers_do_not_depend_on_split(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/sale_records.parquet").select("sale_id", "sale_date")
    order = [F.col("sale_date").desc_nulls_first(), F.col("sale_id").desc_nulls_first()]
    a = global_row_number(sales.repartition(3), order, "n", partitions=2)
    b = global_row_number(sales.repartition(7), order, "n", partitions=5)
    n = sales.count()
    assert sorted(r.n for r in a.collect()) == list(range(1, n + 1))
    # Positions agree except among rows equal in both sort keys.
    ka = {(r.sale_date, r.sale_id, r.n) for r in a.collect()}
    kb = {(r.sale_date, r.sale_id, r.n) for r in b.collect()}
    assert len(ka ^ kb) <= 2 * (n - sales.select("sale_id", "sale_date").distinct().count())
    first = a.orderBy("n").first()
    assert first.sale_date is None or first.sale_date == sales.agg(F.max("sale_date")).first()[0]


def test_sequential_ids_gapless_after_max(spark, small_dir):
    ids = jobs.assign_sequential_ids(spark, small_dir).orderBy("request_id").collect()
    top = spark.read.parquet(f"{small_dir}/sale_records.parquet").agg(F.max("sale_id")).first()[0]
    assert [r.sale_id for r in ids] == list(range(top + 1, top + 1 + len(ids)))


def test_merge_twice_equals_once(spark, small_dir):
    pulls = spark.read.parquet(f"{small_dir}/product_pulls.parquet")
    batch = bronze_products(pulls)
    once = merge_by_hash(None, batch)
    twice = merge_by_hash(merge_by_hash(once, batch), batch)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


records = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "B", None]),
                             st.integers(1, 4)), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                  HealthCheck.function_scoped_fixture])
@given(first=records, second=records)
def test_merge_by_hash_keeps_every_record_once(spark, first, second):
    def table(rows):
        df = spark.createDataFrame(rows, "id bigint, v string, _load_id bigint")
        return df.withColumn("hash_key", F.md5(F.concat_ws("|", "id", F.coalesce("v", F.lit("~")))))
    merged = merge_by_hash(merge_by_hash(None, table(first)), table(second)).collect()
    expected = collections.defaultdict(int)
    for rid, v, load in first + second:
        expected[(rid, v)] = max(expected[(rid, v)], load)
    assert {(r.id, r.v): r._load_id for r in merged} == dict(expected)


def test_merge_by_key_replaces_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "sku string, amount bigint")
    batch = spark.createDataFrame([("b", 20), ("c", 30)], "sku string, amount bigint")
    got = {r.sku: r.amount for r in merge_by_key(target, batch, ["sku"]).collect()}
    assert got == {"a": 1, "b": 20, "c": 30}


def test_frequent_items_bounds_against_exact_counts(spark, odd_dir):
    sales = spark.read.parquet(f"{odd_dir}/sale_records.parquet").repartition(6)
    exact = {r.customer_id: r["count"] for r in
             sales.where("customer_id IS NOT NULL").groupBy("customer_id").count().collect()}
    total = sum(exact.values())
    k = 50
    table, n = frequent_items(sales, "customer_id", k)
    assert n == total
    summary = {r.customer_id: r["count"] for r in table.collect()}
    for key, est in summary.items():
        assert exact[key] - total / (k + 1) <= est <= exact[key]
    hitters = {r.customer_id: r.rows for r in heavy_hitters(sales, "customer_id", 0.01).collect()}
    must = {c for c, n in exact.items() if n >= 0.01 * total}
    never = {c for c, n in exact.items() if n < 0.009 * total}
    assert must <= set(hitters) and not (never & set(hitters))
    assert all(exact[c] - 0.001 * total <= n <= exact[c] for c, n in hitters.items())
    assert 1 in hitters


def test_approx_distinct_within_bounds(spark, small_dir):
    approx = {r.product_id: r.buyers for r in
              jobs.approx_distinct_customers_per_product(spark, small_dir).collect()}
    gold = jobs.gold_sales(spark, small_dir)
    exact = {r.product_id: r.n for r in
             gold.groupBy("product_id").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[p] - exact[p]) <= 0.06 * exact[p] for p in exact)


def test_daily_active_within_bounds(spark, small_dir):
    got = {r.day: (r.customers, r.sales) for r in
           jobs.approx_daily_active_customers(spark, small_dir).collect()}
    sales = spark.read.parquet(f"{small_dir}/sale_records.parquet").where(
        "sale_date IS NOT NULL AND customer_id IS NOT NULL")
    exact = {r.day: (r.c, r.n) for r in sales.groupBy(
        F.to_date(F.substring("sale_date", 1, 10)).alias("day")).agg(
        F.countDistinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for day, (c, n) in exact.items():
        assert got[day][1] == n and abs(got[day][0] - c) <= 0.05 * c


def test_amount_quantiles_rank_within_tolerance(spark, small_dir):
    got = jobs.approx_amount_quantiles(spark, small_dir).collect()
    gold = jobs.gold_sales(spark, small_dir).where("amount IS NOT NULL AND category IS NOT NULL")
    amounts = collections.defaultdict(list)
    for r in gold.select("category", "amount").collect():
        amounts[r.category].append(r.amount)
    for r in got:
        values = sorted(amounts[r.category])
        n = len(values)
        assert r.rows == n
        below = sum(v < r.value for v in values)
        at_most = sum(v <= r.value for v in values)
        assert below - 0.01 * n <= r.q * n <= at_most + 0.01 * n + 1


def test_components_match_union_find(spark):
    rng = random.Random(3)
    # A made-up graph: chains, stars and isolated nodes.
    edges = [(i, i + 1) for i in range(0, 30)] + [(100, j) for j in range(101, 120)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    nodes = sorted({n for e in edges for n in e} | {500, 501})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        ru, rv = find(u), find(v)
        parent[max(ru, rv)] = min(ru, rv)
    expected = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    e = spark.createDataFrame(edges, "u bigint, v bigint")
    n = spark.createDataFrame([(x,) for x in nodes], "node bigint")
    got = {r.node: r.component for r in connected_components(e, n).collect()}
    assert got == expected


def test_export_is_newest_first_with_header(spark, small_dir):
    df = jobs.export_sales_csv(spark, small_dir)
    rows = df.collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/sale_records.parquet").count()
    dates = [r.sale_date for r in rows]
    nulls = [d for d in dates if d is None]
    assert dates[:len(nulls)] == nulls
    rest = dates[len(nulls):]
    assert rest == sorted(rest, reverse=True)


def test_layer_plans_have_no_python_udf(spark, small_dir):
    lake = Lake(spark, small_dir)
    for name in ("silver_customers", "silver_sales", "gold_sales", "gold_stock_totals"):
        text = getattr(lake, name)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_unsold_products_is_an_anti_join(spark, small_dir):
    plan = Lake(spark, small_dir).gold_unsold_products._jdf.queryExecution().executedPlan()
    assert "LeftAnti" in plan.toString()


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    from martforge.plans import reports
    plan = reports.revenue_by_region(Lake(spark, small_dir).gold_sales)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(product_id)]" in text


def test_hot_key_split_join_equals_plain_join(spark, small_dir, monkeypatch):
    import martforge.operators.joins as joins_module

    plain = Lake(spark, small_dir).gold_sales.collect()
    # Forbid broadcasting whole dimensions: the hot-key split must take over.
    original = joins_module.broadcast_within_limit
    orphans, lineage = (job(spark, small_dir).collect()
                        for job in (jobs.orphan_sales, jobs.gold_sales_lineage))
    for module in ("lake", "gold"):
        monkeypatch.setattr(f"martforge.plans.{module}.broadcast_within_limit",
                            lambda tables, bounds=None, limit=None: original(tables, bounds, 0))
    lake = Lake(spark, small_dir)
    split = lake.gold_sales
    assert hot_keys(lake.silver_sales, "customer_id")
    assert sorted(split.collect()) == sorted(plain)
    assert_same_rows(jobs.orphan_sales(spark, small_dir).collect(), orphans)
    assert_same_rows(jobs.gold_sales_lineage(spark, small_dir).collect(), lineage)


def test_sold_and_unsold_partition_the_catalogue(spark, odd_dir):
    lake = Lake(spark, odd_dir)
    products = lake.silver_products.select("hash_key", "product_id")
    unsold = {r.hash_key for r in lake.gold_unsold_products.select("hash_key").collect()}
    sold_ids = {r.product_id for r in lake.silver_sales.select("product_id").distinct().collect()}
    for row in products.collect():
        sold = row.product_id is not None and row.product_id in sold_ids
        assert sold != (row.hash_key in unsold), row


def test_collapse_by_equals_distinct(spark):
    rows = [(1, 2.0, "a"), (1, 2.0, "a"), (1, 0.0, None), (1, -0.0, None), (None, None, "b"),
            (None, None, "b"), (2, float("nan"), "c"), (2, float("nan"), "c")]
    table = spark.createDataFrame(rows, "key bigint, price double, note string")
    assert_same_rows(collapse_by(table, "key").collect(), table.distinct().collect())
    assert {str(r.price) for r in collapse_by(table, "key").collect()} == {"2.0", "0.0", "None", "nan"}


def shuffle_all_joins(monkeypatch):
    """No table counts as small, and no customer or product as frequent."""
    original = joins.broadcast_within_limit
    for module in ("lake", "gold"):
        monkeypatch.setattr(f"martforge.plans.{module}.broadcast_within_limit",
                            lambda tables, bounds=None, limit=None: original(tables, bounds, 0))
    monkeypatch.setattr("martforge.plans.gold.hot_keys", lambda *_: [])


def moves_of(df, column):
    """The keys of the shuffles in a plan whose keys include ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [keys for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan) if f"{column}#" in keys]


def test_sales_meet_their_customers_in_one_move(spark, small_dir, monkeypatch):
    shuffle_all_joins(monkeypatch)
    assert moves_of(Lake(spark, small_dir).gold_sales, "sale_id") == []

def test_lineage_moves_fingerprints_alone(spark, small_dir, monkeypatch):
    shuffle_all_joins(monkeypatch)
    plan = jobs.gold_sales_lineage(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "md5(cast(concat(sales:" in plan.split("Exchange")[0]
    assert "concat(sales:" not in plan.split("Exchange", 1)[1]


def test_segments_pass_over_the_sales_once(spark, small_dir):
    segments = jobs.customer_segments(spark, small_dir)
    assert not any("sale_records" in path for path in segments.inputFiles())
    assert segments.count() == Lake(spark, small_dir).gold_sales.where(
        "sale_date IS NOT NULL").select("customer_id").distinct().count()


def test_unseen_records_are_found_by_packed_fingerprints(spark, small_dir, monkeypatch):
    from martforge.session import scratch_dir
    from martforge.sinks.store import TableStore

    store = TableStore(spark, scratch_dir(spark, "unseen"))
    sales = Lake(spark, small_dir).bronze_sales
    assert store.append_unseen("sales", sales.where("sale_id % 2 = 0")) > 0
    added = []
    monkeypatch.setattr(store, "append_new", lambda name, fresh: added.append(fresh))
    store.append_unseen("sales", sales, fingerprinted=True)
    assert_same_rows(added[0].collect(), sales.where("sale_id % 2 <> 0").collect())
    plan = added[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex(hash_key" in plan.split("Join LeftAnti", 1)[1]
