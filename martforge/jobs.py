"""Runnable jobs: each takes a session and the folder of raw feeds.

Every function reads the feed tables of ``data_dir`` (see
``martforge.sources.feeds``), builds its plan and returns the result as a
DataFrame; jobs that write tables put them in a fresh folder under the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions import capitalize, normalized_names, parse_iso_date
from martforge.functions import content_hash as record_hash
from martforge.operators import sketches
from martforge.operators.sequence import global_row_number
from martforge.plans import analytics, bronze, gold, names, registration, reports
from martforge.plans.custom import TableDefinition
from martforge.plans.refresh import Refresh, next_run_id
from martforge.plans.current import current_customers as pick_current_customers
from martforge.plans.lake import Lake
from martforge.schemas import CUSTOMER_FIELDS, SALE_FIELDS, SALE_RECORD
from martforge.session import scratch_dir
from martforge.sinks.audit import AuditLog
from martforge.sinks.export import export_csv
from martforge.sinks.store import TableStore
from martforge.sources.feeds import Feeds
from martforge.sources.lists import read_customer_list



def newest_first():
    """Sales order of the order form: date text descending with missing dates
    first, then sale id descending."""
    return [F.col("sale_date").desc_nulls_first(), F.col("sale_id").desc_nulls_first()]

SALES_WITH_REQUEST = T.StructType([*SALE_RECORD.fields,
                                   T.StructField("request_id", T.LongType())])

# ---------------------------------------------------------------- bronze


def _written(spark: SparkSession, table: str, df: DataFrame, how: str = "hash",
             key: list[str] | None = None) -> DataFrame:
    """Write ``df`` as ``table`` of a fresh store (merge on hash, upsert on key,
    or replace) and return the table as written."""
    store = TableStore(spark, scratch_dir(spark, table.replace("/", "-")))
    if how == "hash":
        load = "_load_id" if "_load_id" in df.columns else None
        return store.merge_hash(table, df, load_col=load, collapsed=True)
    if how == "key":
        return store.merge_key(table, df, key or [])
    return store.replace(table, df)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct pulled customer record once, with hash and latest pull."""
    return _written(spark, "bronze/customers", Lake(spark, data_dir).bronze_customers)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct pulled product record once, with hash and latest pull."""
    return _written(spark, "bronze/products", Lake(spark, data_dir).bronze_products)


def bronze_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stock document version once, with hash and latest scan."""
    return _written(spark, "bronze/stock", Lake(spark, data_dir).bronze_stock)


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operational sales table, each distinct sale record once."""
    return _written(spark, "bronze/sales", Lake(spark, data_dir).bronze_sales)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all four feeds into bronze tables of a fresh store; rows per table.

    Loading the same feeds again leaves every table and count unchanged.
    """
    store = TableStore(spark, scratch_dir(spark, "bronze"))
    refresh = Refresh(Lake(spark, data_dir), store, next_run_id(store))
    try:
        counts = refresh.bronze_counts()
    finally:
        refresh.release()
    return spark.createDataFrame(list(counts.items()), "table string, rows bigint")


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every raw customer pull row, repeats included."""
    pulls = Feeds(spark, data_dir).customer_pulls
    return pulls.select("pull_id", "customer_id", record_hash(pulls, CUSTOMER_FIELDS)
                        .alias("hash_key"))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw field name to table column name for every column of three feeds."""
    feeds = Feeds(spark, data_dir)
    rows = []
    for source in ("customer_pulls", "product_pulls", "stock_docs"):
        for raw, name in normalized_names(feeds.table(source).columns).items():
            rows.append((source, raw, name))
    return spark.createDataFrame(rows, "source string, raw_name string, column string")


def lineage_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load id and stable row id of every bronze product row."""
    table = bronze.row_ids(Lake(spark, data_dir).bronze_products, "products")
    return table.select("hash_key", "_load_id", "_row_id")


# ---------------------------------------------------------------- silver


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze customers with region capitalised and birth dates parsed."""
    return _written(spark, "silver/customers", Lake(spark, data_dir).silver_customers)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze products with the SKU column renamed and category capitalised."""
    return _written(spark, "silver/products", Lake(spark, data_dir).silver_products)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze sales with the sales schema enforced.

    A value that does not convert fails the job and leaves an ERROR row in the
    load audit of its store.
    """
    return write_silver_sales(TableStore(spark, scratch_dir(spark, "silver-sales")),
                              Lake(spark, data_dir).silver_sales)


def write_silver_sales(store: TableStore, sales: DataFrame) -> DataFrame:
    """Merge cleaned sales into ``silver/sales``; log a failure before raising it."""
    try:
        return store.merge_hash("silver/sales", sales.select(
            "sale_id", "customer_id", "product_id", "quantity", "price", "sale_date", "hash_key"),
            load_col=None, collapsed=True)
    except Exception as error:
        AuditLog(store).log("silver_sales", "ERROR", str(error) or type(error).__name__)
        raise


def silver_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze stock without document ids and with typed update times."""
    return _written(spark, "silver/stock", Lake(spark, data_dir).silver_stock)


def capitalize_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw region spelling, its cleaned form and row count."""
    pulls = Feeds(spark, data_dir).customer_pulls
    return (pulls.where(F.col("region").isNotNull()).groupBy("region")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("region", capitalize(F.col("region")).alias("cleaned"), "rows"))


def parse_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw birth date text, its parsed date (or null) and count."""
    pulls = Feeds(spark, data_dir).customer_pulls
    return (pulls.groupBy("birth_date").agg(F.count(F.lit(1)).alias("rows"))
            .select("birth_date", parse_iso_date(F.col("birth_date")).alias("parsed"), "rows"))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, cleaned version per customer id."""
    return Lake(spark, data_dir).current_customers


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, cleaned version per product id."""
    return Lake(spark, data_dir).current_products


def current_stock_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known stock level of every SKU in every warehouse."""
    return Lake(spark, data_dir).current_stock


def customer_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct version of each customer with first and last pull."""
    lake = Lake(spark, data_dir)
    pulls = lake.feeds.customer_pulls.where(F.col("customer_id").isNotNull())
    seen = (pulls.groupBy(*CUSTOMER_FIELDS)
            .agg(F.min(F.struct("pull_id", "pulled_at")).alias("first"),
                 F.max("pull_id").alias("last_pull")))
    hashed = seen.withColumn("hash_key", record_hash(seen, CUSTOMER_FIELDS))
    current = pick_current_customers(lake.silver_customers).select(
        "customer_id", F.col("hash_key").alias("__current"))
    versions = hashed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
    out = hashed.join(current, "customer_id", "left").join(versions, "customer_id")
    return out.select(
        "customer_id", "hash_key", capitalize(F.col("region")).alias("region"),
        F.col("Email").alias("email"), F.col("first.pull_id").alias("first_pull"),
        "last_pull", F.col("first.pulled_at").alias("first_seen"),
        F.coalesce(F.col("hash_key") == F.col("__current"), F.lit(False)).alias("is_current"),
        "versions")


# ---------------------------------------------------------------- gold


def gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales with current customer and product attributes."""
    return _written(spark, "gold/sales", Lake(spark, data_dir).gold_sales)


def gold_sales_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, row id and source records of every enriched sale, for audits."""
    return Lake(spark, data_dir).sales_lineage(load_id=1)


def gold_stock_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sold, stocked SKU: stock minus the quantity of its latest sale."""
    return _written(spark, "gold/stock", Lake(spark, data_dir).gold_stock_as_written, "key",
                    ["sku"])


def gold_stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU: stock over all warehouses minus all units sold."""
    return _written(spark, "gold/stock", Lake(spark, data_dir).gold_stock_totals, "key",
                    ["sku"])


def gold_unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product version that never sold; the table is replaced in full."""
    return _written(spark, "gold/unsold_products", Lake(spark, data_dir).gold_unsold_products,
                    "replace")


def oversold_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs sold beyond stock, worst first."""
    lake = Lake(spark, data_dir)
    return gold.oversold_skus(lake.gold_stock_totals, lake.current_products)


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale records the enriched mart drops, with the reason, in their own table."""
    lake = Lake(spark, data_dir)
    return _written(spark, "quarantine/orphan_sales",
                    gold.orphan_sales(lake.silver_sales, lake.feeds.customer_pulls,
                                      lake.feeds.product_pulls), "replace")


def duplicate_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids taken by more than one distinct record."""
    sales = Feeds(spark, data_dir).sale_records
    # One aggregation: the whole record as a struct counts distinct records
    # (nulls inside equal), next to the raw row count.
    record = F.struct(*SALE_FIELDS)
    return (sales.groupBy("sale_id")
            .agg(F.countDistinct(record).alias("records"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("records") >= 2).select("sale_id", "records", "rows"))


# ---------------------------------------------------------------- reports


def sales_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units and revenue per product category."""
    return reports.sales_by_category_month(Lake(spark, data_dir).gold_sales)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and buyers per customer region."""
    return reports.revenue_by_region(Lake(spark, data_dir).gold_sales)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products by revenue in each category."""
    return reports.top_products_per_category(Lake(spark, data_dir).gold_sales)


def customer_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: sales, units, revenue, first and last purchase."""
    return reports.customer_lifetime_totals(Lake(spark, data_dir).gold_sales)


def revenue_by_brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue per brand and model year."""
    return reports.revenue_by_brand_year(Lake(spark, data_dir).gold_sales)


def stock_value_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and value at cost per warehouse."""
    return reports.stock_value_by_warehouse(Lake(spark, data_dir).current_stock)


def price_history_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct unit price per product with first and last date."""
    feeds = Feeds(spark, data_dir)
    return reports.price_history_per_product(feeds.sale_records, feeds.price_list)


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold prices against the list price, per product."""
    feeds = Feeds(spark, data_dir)
    return reports.price_drift(feeds.sale_records, feeds.price_list)


def sales_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and hour profile of sales."""
    return reports.sales_by_weekday_hour(Feeds(spark, data_dir).sale_records)


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of first-time buyers and their repeat activity."""
    return reports.repeat_purchase_cohorts(Lake(spark, data_dir).gold_sales)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, blank, distinct and reject counts per column of the raw feeds."""
    feeds = Feeds(spark, data_dir)
    return reports.feed_quality_report({
        "customer_pulls": feeds.customer_pulls, "product_pulls": feeds.product_pulls,
        "stock_docs": feeds.stock_docs, "sale_records": feeds.sale_records})


# ---------------------------------------------------------------- order form


def first_match_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer id the form picks for each distinct name."""
    return registration.customer_lookup(Feeds(spark, data_dir).customer_list)


def first_match_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product id and price the form uses for each distinct name."""
    return registration.product_lookup(Feeds(spark, data_dir).price_list)


def distinct_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price list without repeated rows."""
    return registration.distinct_price_list(Feeds(spark, data_dir).price_list)


def next_sale_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id the next registered sale would receive."""
    return registration.next_sale_id(Feeds(spark, data_dir).sale_records)


def assign_sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless ids after the current maximum for every valid request."""
    feeds = Feeds(spark, data_dir)
    return registration.assign_sequential_ids(feeds.sale_requests, feeds.sale_records)


def local_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Berlin wall-clock text of each request instant."""
    return registration.local_sale_time(Feeds(spark, data_dir).sale_requests)


def quote_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price preview per request."""
    feeds = Feeds(spark, data_dir)
    return registration.quote_sales(feeds.sale_requests, feeds.price_list)


def request_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of rejected requests by reason."""
    feeds = Feeds(spark, data_dir)
    return registration.request_rejection_rates(registration.validate_requests(
        feeds.sale_requests, feeds.customer_list, feeds.price_list))


def correct_rejected_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list entry meant by each requested name that its list lacks."""
    feeds = Feeds(spark, data_dir)
    return names.correct_rejected_names(feeds.sale_requests, feeds.customer_list, feeds.price_list)


def register_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and register every sale request; append accepted sales.

    Accepted sales go to the ``sales`` table of a fresh store (created empty
    with its schema on first use), each with the request id that produced it.
    """
    feeds = Feeds(spark, data_dir)
    store = TableStore(spark, scratch_dir(spark, "register"))
    registered = registration.register_sales(feeds.sale_requests, feeds.customer_list,
                                             feeds.price_list, feeds.sale_records)
    result = store.replace("registrations", registered)
    store.create_append_table_if_absent("sales", SALES_WITH_REQUEST)
    store.append("sales", registration.new_sales_rows(result))
    return result


def sales_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row numbered newest first (null dates first)."""
    sales = Feeds(spark, data_dir).sale_records
    numbered = global_row_number(sales, newest_first(), "position")
    return numbered.select("position", "sale_id", "customer_id", "product_id", "quantity",
                           "price", "sale_date")


def export_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales table newest first to one CSV file; return it read back."""
    sales = Feeds(spark, data_dir).sale_records.select(*SALE_FIELDS)
    folder = scratch_dir(spark, "export")
    path = export_csv(sales, newest_first(), folder, "sales.csv")
    text = T.StructType([T.StructField(c, T.StringType()) for c in SALE_FIELDS])
    return spark.read.schema(text).options(header=True, multiLine=True, escape='"').csv(path)


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the sales table on first use, append the sales, create again."""
    store = TableStore(spark, scratch_dir(spark, "create"))
    store.create_append_table_if_absent("sales", SALE_RECORD)
    store.create_append_table_if_absent("sales", SALE_RECORD)
    store.append("sales", Feeds(spark, data_dir).sale_records.select(*SALE_FIELDS))
    return store.create_append_table_if_absent("sales", SALE_RECORD)


def missing_source_as_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer list from a path that does not exist: an empty table."""
    missing = f"{scratch_dir(spark, 'missing')}/customer.csv"
    return read_customer_list(spark, missing)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze, silver and gold of a fresh store; return its audit rows."""
    store = TableStore(spark, scratch_dir(spark, "refresh"))
    rows = Refresh(Lake(spark, data_dir), store, next_run_id(store)).run()
    return spark.createDataFrame([(r["step"], r["status"], r["message"]) for r in rows],
                                 "step string, status string, message string")


def load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh twice into one store; return the audit table."""
    store = TableStore(spark, scratch_dir(spark, "audit"))
    for _ in range(2):
        Refresh(Lake(spark, data_dir), store, next_run_id(store)).run()
    return AuditLog(store).table().drop("run_id", "new_rows")


def custom_table_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-defined table over the layers: net units per category and month.

    Defined with ``TableDefinition`` (a function of the layer tables, a write
    mode and a key) and written by a refresh of a fresh store.
    """
    lake = Lake(spark, data_dir)
    store = TableStore(spark, scratch_dir(spark, "custom"))
    definition = TableDefinition(
        name="gold/category_month_units", mode="merge_key", key=["category", "month"],
        build=lambda t: reports.sales_by_category_month(t["gold_sales"]).select(
            "category", "month", "units"))
    return definition.write(store, {"gold_sales": lake.gold_sales})


# ---------------------------------------------------------------- analytics


def late_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales inserted after a later-dated sale, with how late they are."""
    return analytics.late_sales_backfill(Feeds(spark, data_dir).sale_records)


def sku_stock_runout(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Days of cover per SKU at the sales rate of the 90 days up to ``as_of``."""
    lake = Lake(spark, data_dir)
    return analytics.sku_stock_runout(lake.gold_stock_totals, lake.silver_sales,
                                      lake.product_dimension, as_of)


def sales_at_time_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales with the attributes that held when each sale was made."""
    lake = Lake(spark, data_dir)
    pulls = lake.feeds.customer_pulls, lake.feeds.product_pulls
    return reports.attributes_at_sale(lake.widened_sales(
        reports.customer_history(pulls[0]), reports.product_history(pulls[1])))


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per SKU, warehouse and scan with the change since the previous scan."""
    return analytics.stock_movements(Feeds(spark, data_dir).stock_docs)


def product_pairs_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together by one customer on one day."""
    return analytics.product_pairs_same_day(Lake(spark, data_dir).gold_sales)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked through shared e-mail addresses."""
    return analytics.customer_identity_groups(Feeds(spark, data_dir).customer_pulls)


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's units per product with weeks of stock cover."""
    lake = Lake(spark, data_dir)
    return analytics.weekly_demand_forecast(lake.silver_sales, lake.product_dimension,
                                            lake.gold_stock_totals)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and spend."""
    return analytics.customer_segments(Lake(spark, data_dir).gold_sales)


def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least 1% of all sale rows, from a one-pass summary."""
    sales = Feeds(spark, data_dir).sale_records
    return sketches.heavy_hitters(sales, "customer_id", 0.01)


def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buying customers per Berlin day from mergeable HLL sketches."""
    sales = Feeds(spark, data_dir).sale_records.where(
        F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull())
    daily = daily_customer_sketches(sales)
    return daily.select("day", F.hll_sketch_estimate("sketch").alias("customers"), "sales")


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Per day: an HLL sketch of customer ids and the exact row count.

    Sketches of several days (or parts of a day) combine with
    ``hll_union_agg`` into the distinct count of their union.
    """
    return sales.groupBy(F.to_date(F.substring("sale_date", 1, 10)).alias("day")).agg(
        sketches.hll_distinct("customer_id").alias("sketch"), F.count(F.lit(1)).alias("sales"))


def approx_distinct_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per product over the enriched sales."""
    gold_rows = Lake(spark, data_dir).gold_sales
    return gold_rows.groupBy("product_id").agg(
        F.hll_sketch_estimate(sketches.hll_distinct("customer_id")).alias("buyers"),
        F.count(F.lit(1)).alias("sales"))


QUANTILES = [0.25, 0.5, 0.75, 0.95, 0.99]


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of line amounts per category."""
    rows = Lake(spark, data_dir).gold_sales.where(
        F.col("amount").isNotNull() & F.col("category").isNotNull())
    per = rows.groupBy("category").agg(
        F.percentile_approx("amount", QUANTILES, 10000).alias("__v"),
        F.count(F.lit(1)).alias("rows"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    pairs = F.transform(qs, lambda q, i: F.struct(
        q.alias("q"), F.element_at("__v", i + 1).alias("value")))
    return per.select("category", "rows", F.inline(pairs)).select("category", "q", "value",
                                                                  "rows")
