"""Gold marts: enriched sales, stock availability and unsold products.

Dimensions enter as their current versions, so a customer or product with
history matches each sale once. Dimension joins broadcast the dimension only
after measuring it; a dimension too large for that is joined with its hot
keys (the house account holds a large share of all sales) split off to a
broadcast of just those rows. Aggregations reduce sales per product before
any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.hashing import packed_hash, unpacked_hash
from martforge.operators.joins import broadcast_within_limit, hot_key_join
from martforge.operators.sequence import global_row_number
from martforge.operators.sketches import heavy_hitters

GOLD_SALES_COLUMNS = ["sale_id", "customer_id", "customer", "gender", "region", "sku",
                      "product_id", "product", "category", "sub_category", "brand",
                      "model_year", "quantity", "price", "amount", "sale_date", "hash_key"]


# Where a stored row comes from: its load and its own id.
LINEAGE = ["_load_id", "_row_id"]
# Share of all sales above which a key counts as hot in a dimension join.
HOT_SHARE = 0.01

CUSTOMER_ATTRS = ["customer_id", "customer", "gender", "region"]
PRODUCT_ATTRS = ["product_id", "sku", "product", "category", "sub_category", "brand",
                 "model_year"]


def hot_keys(sales: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding at least ``share`` of the sales rows (at most 1/share keys)."""
    return [r[key] for r in heavy_hitters(sales, key, share).collect()]


def sized_dimensions(sales: DataFrame, tables: dict[str, DataFrame],
                     bounds: list[DataFrame | None] | None = None
                     ) -> tuple[list[DataFrame], list[list | None]]:
    """The tables (join key -> one row per key) ready for joins with ``sales``.

    One job measures them, or the ``bounds`` on their sizes. A small one comes back
    broadcast-hinted, with None for its hot keys; a large one comes with the hot keys of
    the sales to split off.
    """
    sized = broadcast_within_limit(list(tables.values()), bounds)
    return sized, [hot_keys(sales, key) if ready is table else None
                   for (key, table), ready in zip(tables.items(), sized)]


def dimension_tables(sales: DataFrame, customers: DataFrame, products: DataFrame,
                     customer_rows: DataFrame, product_rows: DataFrame
                     ) -> tuple[DataFrame, DataFrame, list[list | None]]:
    """Current customers and products for the sales joins, and the hot keys of each.

    The silver rows that the current versions are picked from bound their size.
    """
    (cust, prod), hot = sized_dimensions(
        sales, {"customer_id": customers.select(*CUSTOMER_ATTRS),
                "product_id": products.select(*PRODUCT_ATTRS)},
        [customer_rows.select(*CUSTOMER_ATTRS), product_rows.select(*PRODUCT_ATTRS)])
    return cust, prod, hot


def gold_sales(silver_sales: DataFrame, customers: DataFrame, products: DataFrame,
               hot_customers: list | None = None, hot_products: list | None = None,
               spread_by: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per sale record with known customer and product (inner joins).

    ``customers`` and ``products`` are the current versions, already hinted
    for broadcast by the caller when their measured size allows. When a
    dimension is too large to broadcast, the caller may name its hot keys;
    their sales then join a broadcast of just those rows. Load and row ids of
    the sales are kept where ``silver_sales`` has them, and so are ``extra`` columns
    of any of the three tables.

    With ``spread_by``, a column of ``silver_sales``, the rows keep it and come
    rebalanced by it. Rows are moved while they are narrow: joins that move sales come
    first, then the rebalancing, then the broadcast joins, all with packed fingerprints.
    """
    lineage = [c for c in LINEAGE if c in silver_sales.columns]
    joins = [(customers, "customer_id", CUSTOMER_ATTRS, hot_customers),
             (products, "product_id", PRODUCT_ATTRS, hot_products)]
    moving = [join for join in joins if join[-1] is not None]
    packed = [c for c in ("hash_key", "_row_id") if c in silver_sales.columns] \
        if moving or spread_by else []
    silver_sales = silver_sales.withColumns({c: packed_hash(c) for c in packed})
    kept = [*lineage, *([spread_by] if spread_by else [])]
    joined = silver_sales.select("sale_id", "customer_id", "product_id", "quantity", "price",
                                 "sale_date", "hash_key", *kept,
                                 *[c for c in extra if c in silver_sales.columns])

    def widened(sales: DataFrame, table: DataFrame, key: str, attributes: list[str],
                hot: list | None) -> DataFrame:
        columns = [*attributes, *[c for c in extra if c in table.columns]]
        return hot_key_join(sales, table.select(*columns), key, hot or [])

    for join in moving:
        joined = widened(joined, *join)
    if spread_by:
        joined = joined.hint("rebalance", spread_by)
    for join in joins:
        if join[-1] is None:
            joined = widened(joined, *join)
    return joined.withColumns({"amount": F.col("quantity") * F.col("price"),
                               **{c: unpacked_hash(c) for c in packed}}) \
        .select(*GOLD_SALES_COLUMNS, *kept, *extra)


def source_records(table: DataFrame, name: str) -> DataFrame:
    """The record behind each current customer or product (``name``), its hash packed."""
    return table.select(f"{name}_id", packed_hash("hash_key").alias(f"{name}_hash_key"),
                        F.col("_load_id").alias(f"{name}_load_id"))


def sales_lineage(sales: DataFrame, customers: DataFrame, products: DataFrame,
                  hot_customers: list | None, hot_products: list | None) -> DataFrame:
    """The source records behind every row of the sales mart.

    ``customers`` and ``products`` are the ``source_records`` of the current versions whose
    attributes the mart shows, with the hot keys of each (see ``sized_dimensions``).
    Sales move with packed fingerprints alone; what follows from these is best added after.
    """
    rows = sales.select("customer_id", "product_id", packed_hash("hash_key"))
    joined = hot_key_join(hot_key_join(rows, customers, "customer_id", hot_customers or []),
                          products, "product_id", hot_products or [])
    hashes = ("hash_key", "customer_hash_key", "product_hash_key")
    return joined.withColumns({c: unpacked_hash(c) for c in hashes}).select(
        "hash_key", "customer_hash_key", "customer_load_id", "product_hash_key", "product_load_id")


def orphan_sales(silver_sales: DataFrame, customer_ids: DataFrame,
                 product_ids: DataFrame) -> DataFrame:
    """Sale records the enriched mart drops, with the first reason that applies.

    ``customer_ids`` / ``product_ids`` hold every id any pulled record has.
    """
    sales = silver_sales.select("hash_key", "sale_id", "customer_id", "product_id")
    (known_c, known_p), hot = sized_dimensions(
        sales, {"customer_id": customer_ids.select("customer_id").distinct()
                .withColumn("__c", F.lit(True)),
                "product_id": product_ids.select("product_id").distinct()
                .withColumn("__p", F.lit(True))},
        [customer_ids.select("customer_id"), product_ids.select("product_id")])
    tagged = hot_key_join(hot_key_join(sales, known_c, "customer_id", hot[0], "left"),
                          known_p, "product_id", hot[1], "left")
    reason = (F.when(F.col("customer_id").isNull(), "null_customer")
              .when(F.col("__c").isNull(), "unknown_customer")
              .when(F.col("product_id").isNull(), "null_product")
              .when(F.col("__p").isNull(), "unknown_product"))
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("hash_key", "sale_id", "customer_id", "product_id", "reason")


def gold_stock_as_written(silver_sales: DataFrame, products: DataFrame,
                          silver_stock: DataFrame) -> DataFrame:
    """Per sold and stocked SKU: stock minus the quantity of a single sale.

    The surviving sale is the one with the largest ``sale_id``, then the
    largest sale ``hash_key``; its quantity is the ``amount``. Sales are
    reduced per product before the joins, so no sale fans out over stock rows.
    """
    last_sale = (silver_sales.where(F.col("product_id").isNotNull())
                 .groupBy("product_id")
                 .agg(F.max(F.struct("sale_id", "hash_key", "quantity")).alias("s")))
    prod = products.select("product_id", "sku", "product", "category", "brand", "model_year")
    per_sku = (last_sale.join(prod, "product_id")
               .groupBy("sku")
               .agg(F.max(F.struct(
                   F.col("s.sale_id"), F.col("s.hash_key"), F.col("s.quantity").alias("amount"),
                   "product_id", "product", "category", "brand", "model_year")).alias("w")))
    stock = (silver_stock.where(F.col("sku").isNotNull()).groupBy("sku")
             .agg(F.max(F.struct("_load_id", "hash_key", "current_stock")).alias("st")))
    joined = per_sku.join(stock, "sku")
    return joined.select(
        "sku", F.col("w.product_id").alias("product_id"), F.col("w.product").alias("product"),
        F.col("w.category").alias("category"), F.col("w.brand").alias("brand"),
        F.col("w.model_year").alias("model_year"), F.col("w.amount").cast("long").alias("amount"),
        F.col("st.current_stock").alias("current_stock"),
        (F.col("st.current_stock") - F.col("w.amount")).cast("long").alias("avaliable"))


def gold_stock_totals(silver_sales: DataFrame, products: DataFrame,
                      stock_levels: DataFrame) -> DataFrame:
    """Per SKU: current stock over all warehouses minus every unit sold."""
    sold = (silver_sales.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.sum("quantity").alias("amount")))
    prod = products.select("product_id", "sku").where(F.col("sku").isNotNull())
    per_sku = sold.join(prod, "product_id").groupBy("sku").agg(F.sum("amount").alias("amount"))
    on_hand = stock_levels.groupBy("sku").agg(F.sum("current_stock").alias("current_stock"))
    return per_sku.join(on_hand, "sku").select(
        "sku", F.col("amount").cast("long").alias("amount"),
        F.col("current_stock").cast("long").alias("current_stock"),
        (F.col("current_stock") - F.col("amount")).cast("long").alias("available"))


def gold_unsold_products(silver_products: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """Every product version whose id no sale carries (null ids count as unsold)."""
    # The distinct sold ids are reduced map-side; adaptive execution turns the
    # anti join into a broadcast once their measured size is known.
    sold_ids = silver_sales.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    unsold = silver_products.join(sold_ids, "product_id", "left_anti")
    return unsold.select("sku", "product_id", "product", "category", "brand", "model_year",
                         "hash_key", "_load_id",
                         *[c for c in ("_row_id",) if c in silver_products.columns])


def oversold_skus(stock_totals: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs whose units sold exceed current stock, worst first."""
    names = (products.where(F.col("sku").isNotNull()).groupBy("sku")
             .agg(F.min(F.struct("product_id", "product", "category")).alias("p")))
    short = (stock_totals.where(F.col("available") < 0)
             .join(names, "sku", "left")
             .select("sku", F.col("p.product").alias("product"),
                     F.col("p.category").alias("category"), "amount", "current_stock",
                     (-F.col("available")).alias("shortfall")))
    ranked = global_row_number(short, [F.col("shortfall").desc(), F.col("sku").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).select(
        "sku", "product", "category", "amount", "current_stock", "shortfall", "rank")


def change_feed(before: DataFrame, after: DataFrame, key: str = "hash_key") -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values.

    Returns ``after``'s columns plus ``change`` (``insert`` or ``update``) and
    ``changed_columns`` in alphabetical order, null for inserts. Both tables
    hold one row per ``key``; nulls are equal.
    """
    values = sorted(c for c in after.columns if c != key and not c.startswith("_"))
    old = before.select(F.col(key).alias("__key"), F.struct(
        *[c for c in values if c in before.columns]).alias("__old"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"__old.{c}")), F.lit(c)) if c in before.columns
               else F.when(F.col(c).isNotNull(), F.lit(c)) for c in values]
    joined = after.join(old, F.col(key) == F.col("__key"), "left")
    changed = joined.withColumn("change", F.when(F.col("__key").isNull(), "insert")
                                .otherwise("update")).withColumn(
        "changed_columns", F.when(F.col("__key").isNotNull(), F.array_compact(F.array(*differs))))
    return changed.where(F.col("changed_columns").isNull() | (F.size("changed_columns") > 0)
                         ).drop("__key", "__old")
