"""Gold marts brought up to date by what changed since they were last written.

The sales mart is stored by month. A refresh compares the customers and products
that the mart shows with the current ones and takes the sales added since. That
tells the months in which some row of the mart differs, and only these are
computed and written again. Units sold are kept as partial sums, one part for each
part of the sales table, so that the stock mart and the unsold products follow
from sums and never from the sales history.

What the marts reflect is recorded last. A refresh that fails on the way is
therefore simply repeated, and writes the same months and parts again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.joins import bounded_broadcast
from martforge.plans import bronze, current, gold
from martforge.plans.erased import with_erased_ids
from martforge.sinks.store import SNAPSHOT, TableStore

SALES, STOCK, UNSOLD = "gold/sales", "gold/stock", "gold/unsold_products"
CHANGES = "gold/sales_changes"
# Customers and products as the sales mart shows them.
SHOWN = {"customers": "gold/shown_customers", "products": "gold/shown_products"}
KEYS = {"customers": "customer_id", "products": "product_id"}
UNITS = "gold/units_sold"
BUILT_FROM = "gold/built_from"
SILVER_SALES = "silver/sales"
MONTH = "sale_month"


@dataclass(frozen=True)
class MartRefresh:
    """What a refresh wrote: rows per mart, and the months of the sales mart (None: all)."""

    rows: dict[str, int]
    months: list[str | None] | None


def _union(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.unionByName(other, allowMissingColumns=True)


def sale_month() -> Column:
    """The year and month of ``sale_date``; null without a date."""
    return F.substring("sale_date", 1, 7)


def of_months(sales: DataFrame, months: list[str | None]) -> DataFrame:
    """Sales of the ``months``. The prefixes reach the scan, which skips blocks by them."""
    dated = [m for m in months if m is not None]
    if not dated:
        return sales.where(F.col("sale_date").isNull() if months else F.lit(False))
    prefix = reduce(Column.__or__, [F.col("sale_date").startswith(m) for m in dated])
    match = prefix & sale_month().isin(dated)
    return sales.where(match | F.col("sale_date").isNull() if None in months else match)


def changed_rows(shown: DataFrame, now: DataFrame, key: str) -> DataFrame:
    """Keys whose row differs between two tables, and the ``columns`` that do.

    ``appeared`` tells that ``shown`` lacks the key.
    """
    def packed(table: DataFrame, name: str) -> DataFrame:
        return table.select(key, F.struct(*[c for c in now.columns if c != key]).alias(name))
    both = packed(shown, "old").join(packed(now, "new"), key, "full_outer")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
               for c in now.columns if c != key]
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        key, F.col("old").isNull().alias("appeared"), F.array_compact(F.array(*differs)).alias("columns"))


def _changes_since(silver_sales: DataFrame, added: DataFrame | None, now: dict[str, DataFrame],
                   changes: dict[str, DataFrame], hot: list[list | None]) -> DataFrame:
    """The change feed of the sales mart (see ``gold.change_feed``), without the earlier mart.

    A sale record never changes, so a row of the mart differs only where its customer or
    product does, and is new if any of the three is. ``silver_sales`` are those the mart
    had been built from, of the months that changed; ``added`` those since.
    """
    tables = []
    for (name, table), keys in zip(now.items(), hot):
        change = changes[name].select(KEYS[name], F.struct("appeared", "columns").alias(f"of_{name}"))
        table = table.join(change, KEYS[name], "left")
        tables.append(F.broadcast(table) if keys is None else table)
    sales = silver_sales.withColumn("added", F.lit(False))
    if added is not None:
        sales = sales.unionByName(added.withColumn("added", F.lit(True)), allowMissingColumns=True)
    of = [f"of_{name}" for name in now]
    rows = gold.gold_sales(sales, *tables, *hot, extra=("added", *of))
    rows = rows.where(reduce(Column.__or__, [F.col("added"), *[F.col(c).isNotNull() for c in of]]))
    new = reduce(Column.__or__, [F.col("added"), *[
        F.coalesce(F.col(f"{c}.appeared"), F.lit(False)) for c in of]])
    columns = F.array_sort(F.concat(*[F.coalesce(F.col(f"{c}.columns"), F.array().cast("array<string>"))
                                      for c in of]))
    return rows.withColumn("change", F.when(new, "insert").otherwise("update")).withColumn(
        "changed_columns", F.when(~new, columns)).drop("added", *of)


def _touched_months(store: TableStore, added: DataFrame | None, dimensions: dict[str, DataFrame],
                    changes: dict[str, DataFrame]) -> list[str | None]:
    """Months in which a row of the sales mart appears, changes or vanishes.

    Rows of known customers and products are in the mart already. Only those of
    customers and products that appear are looked up among all sales.
    """
    def shown(sales: DataFrame) -> DataFrame:
        for name, table in dimensions.items():
            sales = sales.join(table.select(KEYS[name]), KEYS[name], "left_semi")
        return sales.select(sale_month().alias(MONTH))

    parts = [] if added is None else [shown(added)]
    for name, changed in changes.items():
        kinds = {r["appeared"] for r in changed.select("appeared").distinct().collect()}
        if False in kinds:
            ids = bounded_broadcast(changed.where("NOT appeared").select(KEYS[name]))
            parts.append(store.read(SALES).join(ids, KEYS[name], "left_semi").select(MONTH))
        if True in kinds:
            ids = bounded_broadcast(changed.where("appeared").select(KEYS[name]))
            parts.append(shown(store.read(SILVER_SALES).join(ids, KEYS[name], "left_semi")))
    if not parts:
        return []
    # One value per month of the shop's history.
    return [r[MONTH] for r in reduce(DataFrame.unionByName, parts).distinct().collect()]


def _add_units(store: TableStore) -> DataFrame:
    """Units per product for each part of the sales table that has no sums yet; all sums.

    A part's sums have the part's number: writing them twice changes nothing.
    """
    done = set(store.parts(UNITS))
    for part in store.parts(SILVER_SALES):
        if part not in done:
            sales = store.read_part(SILVER_SALES, part).where(F.col("product_id").isNotNull())
            store.write_part(UNITS, part, sales.groupBy("product_id").agg(
                F.sum("quantity").alias("quantity")))
    return store.read(UNITS)


def refresh_marts(store: TableStore, stock_mart: str = "totals",
                  change_feed: bool = False) -> MartRefresh | None:
    """Bring all three marts of ``store`` up to date with its silver tables.

    Does nothing and returns None until all four silver tables exist. With
    ``change_feed``, the rows of the sales mart that this refresh adds or changes
    replace the table ``gold/sales_changes`` (see ``gold.change_feed``).
    """
    tables = {name: store.read(f"silver/{name}") for name in ("customers", "products", "stock", "sales")}
    if any(table is None for table in tables.values()):
        return None
    silver = {name: table.drop("_refresh_id") for name, table in tables.items()}
    silver["customers"] = with_erased_ids(store, silver["customers"])
    now = {"customers": current.current_customers(silver["customers"]).select(*gold.CUSTOMER_ATTRS),
           "products": current.current_products(silver["products"]).select(*gold.PRODUCT_ATTRS)}
    now = {name: store.replace_scratch(f"current-{name}", table) for name, table in now.items()}
    newest, built = store.newest(SILVER_SALES), store.read(BUILT_FROM)
    customers, products, hot = gold.dimension_tables(
        silver["sales"], now["customers"], now["products"], now["customers"], now["products"])

    months, changes = None, None
    if built is not None:
        changes = {name: store.replace_scratch(f"changed-{name}", changed_rows(
            store.read(SHOWN[name]), now[name], KEYS[name])) for name in now}
        months = _touched_months(store, store.read_after(SILVER_SALES, built.first()["sales"]),
                                 {"customers": customers, "products": products}, changes)
    sales = silver["sales"] if months is None else of_months(silver["sales"], months)
    # Row ids follow from the fingerprints: they are made again where the rows are written.
    with_ids = (lambda rows: bronze.row_ids(rows, "sales")) if "_row_id" in sales.columns else (lambda rows: rows)
    mart = with_ids(gold.gold_sales(sales.drop("_row_id").withColumn(MONTH, sale_month()), customers,
                                    products, *hot, spread_by=MONTH))
    if change_feed and built is not None:
        last = built.first()["sales"]
        parts = store.parts(SILVER_SALES)
        if any(kind == SNAPSHOT and number > last for kind, number in parts):
            # A rewritten sales table doesn't tell which sales are new.
            mart = store.replace_scratch("gold-sales", mart)
            feed = gold.change_feed(of_months(store.read(SALES), months).drop(MONTH), mart.drop(MONTH))
            mart = mart.hint("rebalance", MONTH)
        else:
            old, added = ([store.read_part(SILVER_SALES, part).drop("_refresh_id", "_row_id")
                           for part in parts if (part[1] > last) == later] for later in (False, True))
            feed = with_ids(_changes_since(
                of_months(reduce(_union, old), months), reduce(_union, added) if added else None,
                now, changes, hot))
        store.replace(CHANGES, feed)
    if months != []:
        store.overwrite_partitions(SALES, mart, MONTH, months)
    if change_feed and built is None:
        store.replace(CHANGES, store.read(SALES).drop(MONTH).withColumns({
            "change": F.lit("insert"), "changed_columns": F.lit(None).cast("array<string>")}))

    units = _add_units(store)
    if stock_mart == "as_written":
        store.replace(STOCK, gold.gold_stock_as_written(silver["sales"], products, silver["stock"]))
    else:
        store.replace(STOCK, gold.gold_stock_totals(
            units, products, current.current_stock_per_warehouse(silver["stock"])))
    store.replace(UNSOLD, gold.gold_unsold_products(silver["products"], units))
    for name, table in now.items():
        if built is None or not changes[name].isEmpty():
            store.replace(SHOWN[name], table)
    store.replace(BUILT_FROM, store.spark.createDataFrame([(newest,)], "sales bigint"))
    rows = {name: store.rows_written[name] for name in (STOCK, UNSOLD)}
    return MartRefresh({SALES: 0 if months == [] else store.rows_written[SALES], **rows}, months)
