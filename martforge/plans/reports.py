"""Reporting jobs over the marts and feeds.

Every report is one aggregate plan; aggregates combine partially on the map
side, so a customer or category holding a large share of rows costs one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions import (capitalize, content_hash, parse_birth_date, parse_instant,
                                 wall_clock_text)
from martforge.operators.joins import hot_key_join
from martforge.operators.topk import top_k_per_group
from martforge.plans.gold import sized_dimensions
from martforge.schemas import CUSTOMER_FIELDS, CUSTOMER_RECORD, PRODUCT_FIELDS, PRODUCT_RECORD

# Columns with the earlier attributes of a sale's customer and product.
HISTORIES = ("customer_history", "product_history")


def sales_by_category_month(gold_sales: DataFrame) -> DataFrame:
    """Monthly units and revenue per category (Berlin-local month of the sale)."""
    month = F.substring("sale_date", 1, 7)
    return (gold_sales.where(F.col("sale_date").isNotNull() & F.col("category").isNotNull())
            .groupBy(month.alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"),
                 F.sum("amount").alias("revenue")))


def revenue_by_region(gold_sales: DataFrame) -> DataFrame:
    """Revenue, buyers and sales per (capitalised, untrimmed) region."""
    return gold_sales.groupBy("region").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("revenue"))


def top_products_per_category(gold_sales: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by revenue in each category."""
    per_product = (gold_sales.where(F.col("category").isNotNull())
                   .groupBy("category", "product_id")
                   .agg(F.sum("amount").alias("revenue"), F.max("product").alias("product")))
    ranked = top_k_per_group(per_product, ["category"],
                             [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()],
                             k, spread_by="product_id")
    return ranked.select("category", "rank", "product_id", "product", "revenue")


def customer_lifetime_totals(gold_sales: DataFrame) -> DataFrame:
    """Per customer: sales, units, revenue, first and last purchase time."""
    return gold_sales.groupBy("customer_id").agg(
        F.max("customer").alias("customer"), F.max("region").alias("region"),
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"),
        F.sum("amount").alias("revenue"), F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"))


def revenue_by_brand_year(gold_sales: DataFrame) -> DataFrame:
    """Yearly revenue per brand (byte-exact) and model year."""
    return (gold_sales.where(F.col("sale_date").isNotNull())
            .groupBy(F.substring("sale_date", 1, 4).alias("year"), "brand", "model_year")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue")))


def stock_value_by_warehouse(stock_levels: DataFrame) -> DataFrame:
    """Units on hand and value at cost per warehouse from the latest levels."""
    return stock_levels.groupBy("warehouse_location").agg(
        F.count(F.lit(1)).alias("skus"), F.sum("current_stock").alias("units"),
        F.sum(F.col("current_stock") * F.col("unit_cost_price")).alias("value"),
        F.max("last_update_timestamp").alias("last_update"))


def distinct_sales(sale_records: DataFrame) -> DataFrame:
    """Each distinct sale record once (all six fields compared, nulls equal)."""
    return sale_records.select("sale_id", "customer_id", "product_id", "quantity", "price",
                               "sale_date").distinct()


def price_history_per_product(sale_records: DataFrame, price_list: DataFrame) -> DataFrame:
    """Each distinct unit price a product sold at, first and last charged."""
    history = (distinct_sales(sale_records)
               .where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
               .groupBy("product_id", "price")
               .agg(F.count(F.lit(1)).alias("sales"), F.min("sale_date").alias("first_date"),
                    F.max("sale_date").alias("last_date")))
    listed = price_list.groupBy("product_id").agg(F.min("price").alias("list_price"))
    return history.join(listed, "product_id", "left").select(
        "product_id", "price", "sales", "first_date", "last_date", "list_price")


def sales_by_weekday_hour(sale_records: DataFrame) -> DataFrame:
    """Local weekday (1 = Monday) and hour profile of distinct sale records."""
    day = F.to_date(F.substring("sale_date", 1, 10))
    return (distinct_sales(sale_records).where(F.col("sale_date").isNotNull())
            .groupBy((F.weekday(day) + 1).cast("int").alias("weekday"),
                     F.substring("sale_date", 12, 2).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units")))


def repeat_purchase_cohorts(gold_sales: DataFrame) -> DataFrame:
    """Monthly first-purchase cohorts and their active buyers in later months."""
    dated = gold_sales.where(F.col("sale_date").isNotNull()).select(
        "customer_id", F.substring("sale_date", 1, 7).alias("month"))
    # A customer's months are few; the sales are read once.
    buyers = dated.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    cohort = F.array_min("months")
    counts = (buyers.select(cohort.alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    # All of a cohort buy in its first month, which gives its size.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(
        Window.partitionBy("cohort"))
    months = F.months_between(F.to_date(F.concat(F.col("month"), F.lit("-01"))),
                              F.to_date(F.concat(F.col("cohort"), F.lit("-01"))))
    return counts.select("cohort", "month", F.round(months).cast("int").alias("offset"),
                         size.alias("size"), "active")


def feed_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (source, column): rows, nulls, blanks, distinct values and rejects.

    One aggregate pass per table. ``bad`` counts texts the cleaning rules
    reject: birth dates that do not parse and update times that do not parse.
    """
    reports = []
    for source, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
            if field.dataType.typeName() == "string":
                aggs.append(F.count(F.when(c.rlike("^[ \t\n\u000B\f\r]*$"), 1))
                            .alias(f"b{i}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"b{i}"))
            aggs.append(F.countDistinct(c).alias(f"d{i}"))
            if field.name == "birth_date":
                bad = c.isNotNull() & parse_birth_date(c).isNull()
            elif field.name == "last_update_timestamp":
                bad = c.isNotNull() & parse_instant(c).isNull()
            else:
                bad = None
            aggs.append((F.count(F.when(bad, 1)) if bad is not None else F.lit(0).cast("long"))
                        .alias(f"x{i}"))
        stats = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(field.name).alias("column"),
                                  F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("blanks"),
                                  F.col(f"d{i}").alias("distinct_values"),
                                  F.col(f"x{i}").alias("bad"))
                         for i, field in enumerate(df.schema.fields)])
        reports.append(stats.select(F.lit(source).alias("source"), F.col("__rows").alias("rows"),
                                    F.inline(rows)))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("source", "column", "rows", "nulls", "blanks", "distinct_values", "bad")



def price_drift(sale_records: DataFrame, price_list: DataFrame) -> DataFrame:
    """Per product: list price against the unit prices it actually sold at.

    Over distinct sale records with a product and a price. ``list_price`` is
    the smallest listed price of the product (the one the order form uses);
    ``drift`` is the mean sold price relative to it, minus one (null without a
    positive list price). ``above`` and ``below`` count sale records charged
    more or less than the list price. Sales are counted per product and price
    first, so the list prices join a table of distinct prices.
    """
    listed = price_list.groupBy("product_id").agg(F.min("price").alias("list_price"))
    sold = (distinct_sales(sale_records)
            .where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
            .groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
            .join(listed, "product_id", "left"))
    per_product = sold.groupBy("product_id").agg(
        F.first("list_price").alias("list_price"), F.sum("n").alias("sales"),
        (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("mean_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.coalesce(F.sum(F.when(F.col("price") > F.col("list_price"), F.col("n"))), F.lit(0))
        .alias("above"),
        F.coalesce(F.sum(F.when(F.col("price") < F.col("list_price"), F.col("n"))), F.lit(0))
        .alias("below"))
    drift = F.when(F.col("list_price") > 0, F.col("mean_price") / F.col("list_price") - 1)
    return per_product.select("product_id", "list_price", "sales", "mean_price", "min_price",
                              "max_price", drift.alias("drift"), "above", "below")


def _history(pulls: DataFrame, key: str, fields: list[str], values: dict[str, Column],
             record: T.StructType, name: str) -> DataFrame:
    """Per ``key``, the changes of its ``values`` in order of pull time: one row, however many sales.

    Of several records in one pull the one with the largest fingerprint counts.
    """
    hashed = pulls.where(F.col(key).isNotNull()).select(
        key, wall_clock_text(F.col("pulled_at")).alias("since"),
        content_hash(pulls, fields, declared=record).alias("hash"),
        F.struct(*[v.alias(n) for n, v in values.items()]).alias("values"))
    picked = hashed.groupBy(key, "since").agg(F.max_by("values", "hash").alias("values"))
    versions = picked.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("since", "values"))).alias("versions"))
    return versions.select(key, F.filter("versions", lambda v, i: ~v["values"].eqNullSafe(
        F.get("versions", i - 1)["values"])).alias(name))


def customer_history(customer_pulls: DataFrame) -> DataFrame:
    """Per customer, the regions it had and since when."""
    return _history(customer_pulls, "customer_id", CUSTOMER_FIELDS,
                    {"region": capitalize(F.col("region"))}, CUSTOMER_RECORD, HISTORIES[0])


def product_history(product_pulls: DataFrame) -> DataFrame:
    """Per product, the categories, brands and model years it had and since when."""
    return _history(product_pulls, "product_id", PRODUCT_FIELDS,
                    {"category": capitalize(F.col("category")), "brand": F.col("brand"),
                     "model_year": F.col("model_year")}, PRODUCT_RECORD, HISTORIES[1])


def sales_at_time_of_sale(gold_sales: DataFrame, customer_pulls: DataFrame,
                          product_pulls: DataFrame) -> DataFrame:
    """The rows of a stored sales mart as ``attributes_at_sale`` shows them."""
    (customers, products), hot = sized_dimensions(
        gold_sales, {"customer_id": customer_history(customer_pulls),
                     "product_id": product_history(product_pulls)}, [customer_pulls, product_pulls])
    with_customers = hot_key_join(gold_sales, customers, "customer_id", hot[0] or [])
    return attributes_at_sale(hot_key_join(with_customers, products, "product_id", hot[1] or []))


def attributes_at_sale(sales: DataFrame) -> DataFrame:
    """Sales with region, category, brand and model year as they stood at the sale.

    ``sales`` are rows of the sales mart with the ``HISTORIES`` of their customer and
    product. The latest record pulled by the sale's wall-clock time counts; before the
    first pull the first one does, and for a sale without a date the last.
    ``restated`` marks rows that differ from the mart's current attributes.
    """
    def then(history: str) -> Column:
        known = F.filter(history, lambda v: F.col("sale_date").isNull()
                         | (v["since"] <= F.col("sale_date")))
        return F.coalesce(F.try_element_at(known, F.lit(-1)),
                          F.try_element_at(F.col(history), F.lit(1)))["values"]

    both = sales.withColumns({"__c": then(HISTORIES[0]), "__p": then(HISTORIES[1])})
    at_sale = {"region": F.col("__c.region"), "category": F.col("__p.category"),
               "brand": F.col("__p.brand"), "model_year": F.col("__p.model_year")}
    same = F.lit(True)
    for name, value in at_sale.items():
        same = same & F.col(name).eqNullSafe(value)
    return both.select("hash_key", "customer_id", "product_id", "sale_date",
                       *[v.alias(n) for n, v in at_sale.items()], "amount",
                       (~same).alias("restated"))
