"""The layers of one data folder, wired as lazy DataFrames.

``Lake`` reads the raw feeds of a folder and derives bronze, silver, current
versions and gold from them on first use. Nothing is computed until a job
writes or collects a result, so every job gets one optimised plan with
filters and column pruning pushed to the scans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.joins import broadcast_within_limit
from martforge.operators.merge import LOAD
from martforge.plans import bronze, current, gold, silver
from martforge.sources.feeds import Feeds


class Lake:
    """Bronze, silver, current and gold tables derived from one set of feeds.

    ``given`` replaces feeds of the folder by DataFrames from any source.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, **given: DataFrame):
        self.spark = spark
        self.feeds = Feeds(spark, data_dir, **given)
        self._decided: dict[str, DataFrame] = {}
        self._broadcast: dict[str, bool] = {}

    # bronze
    @cached_property
    def bronze_customers(self) -> DataFrame:
        return bronze.bronze_customers(self.feeds.customer_pulls)

    @cached_property
    def bronze_products(self) -> DataFrame:
        return bronze.bronze_products(self.feeds.product_pulls)

    @cached_property
    def bronze_stock(self) -> DataFrame:
        return bronze.bronze_stock(self.feeds.stock_docs)

    @cached_property
    def bronze_sales(self) -> DataFrame:
        return bronze.bronze_sales(self.feeds.sale_records)

    # silver
    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.bronze_customers)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.bronze_products)

    @cached_property
    def silver_stock(self) -> DataFrame:
        return silver.silver_stock(self.bronze_stock)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver.silver_sales(self.bronze_sales)

    # current versions
    @cached_property
    def current_customers(self) -> DataFrame:
        return current.current_customers(self.silver_customers)

    @cached_property
    def current_products(self) -> DataFrame:
        return current.current_products(self.silver_products)

    @cached_property
    def current_stock(self) -> DataFrame:
        return current.current_stock_per_warehouse(self.silver_stock)

    # dimensions for joins against sales, broadcast when measured small
    def _dimensions(self, names: tuple[str, ...]) -> dict[str, DataFrame]:
        """Current customers / products, hinted for broadcast when they fit.

        One job measures the raw pull columns each is cleaned from (a current
        version table has at most those rows, so that bounds its size); a
        decision is made once per dimension.
        """
        todo = [n for n in names if n not in self._decided]
        if todo:
            tables, bounds = [], []
            for name in todo:
                if name == "customers":
                    tables.append(self.current_customers.select(*gold.CUSTOMER_ATTRS))
                    bounds.append(self.feeds.customer_pulls.select(*gold.CUSTOMER_ATTRS))
                else:
                    tables.append(self.current_products.select(*gold.PRODUCT_ATTRS))
                    bounds.append(self.feeds.product_pulls.select(
                        *[c if c != "sku" else "sk_u" for c in gold.PRODUCT_ATTRS]))
            for name, table, decided in zip(todo, tables,
                                            broadcast_within_limit(tables, bounds)):
                self._decided[name] = decided
                self._broadcast[name] = decided is not table
        return {n: self._decided[n] for n in names}

    @property
    def customer_dimension(self) -> DataFrame:
        return self._dimensions(("customers",))["customers"]

    @property
    def product_dimension(self) -> DataFrame:
        return self._dimensions(("products",))["products"]

    # gold
    @cached_property
    def gold_sales(self) -> DataFrame:
        dims = self._dimensions(("customers", "products"))
        # Which keys are hot shows in the raw records, without their fingerprints.
        raw = self.feeds.sale_records
        hot = {name: (None if self._broadcast[name] else gold.hot_keys(
                   raw.select(F.col(key).cast("long")), key))
               for name, key in (("customers", "customer_id"), ("products", "product_id"))}
        return self._by_customer(
            lambda sales, customers, hot_customers: gold.gold_sales(
                sales, customers, dims["products"], hot_customers, hot["products"]),
            dims["customers"], hot["customers"])

    def _by_customer(self, joined: Callable[[DataFrame, DataFrame, list | None], DataFrame],
                     customers: DataFrame, hot: list | None) -> DataFrame:
        """``joined(sales, customers, hot)``, with the sales moved once to meet their customers.

        Copies of a sale record have the same customer. Where customers are too many to
        broadcast (``hot`` is given), raw records are moved by customer, then collapsed
        and joined where they are. Sales of the ``hot`` customers stay spread out.
        """
        if hot is None:
            return joined(self.silver_sales, customers, None)
        is_hot = F.coalesce(F.col("customer_id").try_cast("long").isin(hot), F.lit(False))
        raw = self.feeds.sale_records
        others = joined(silver.silver_sales(bronze.bronze_sales(
            raw.where(~is_hot), moved_by="customer_id")), customers, [])
        if not hot:
            return others
        few = F.broadcast(customers.where(F.col("customer_id").isin(hot)))
        return others.unionByName(joined(
            silver.silver_sales(bronze.bronze_sales(raw.where(is_hot))), few, None))

    def widened_sales(self, of_customers: DataFrame, of_products: DataFrame) -> DataFrame:
        """The sales mart with the columns of two more tables, one row per customer or product.

        They join the customers and products first, so that the sales are not moved again
        for them. Each table must derive from the pulls, which bound its size.
        """
        tables = {"customer_id": self.current_customers.select(*gold.CUSTOMER_ATTRS)
                  .join(of_customers, "customer_id"),
                  "product_id": self.current_products.select(*gold.PRODUCT_ATTRS)
                  .join(of_products, "product_id")}
        # Which keys are hot shows in the raw records, without their fingerprints.
        keys = self.feeds.sale_records.select(*[F.col(key).cast("long").alias(key) for key in tables])
        sized, hot = gold.sized_dimensions(
            keys, tables, [self.feeds.customer_pulls, self.feeds.product_pulls])
        extra = [c for table in (of_customers, of_products) for c in table.columns if c not in tables]
        return self._by_customer(
            lambda sales, customers, hot_customers: gold.gold_sales(
                sales, customers, sized[1], hot_customers, hot[1], extra=tuple(extra)),
            sized[0], hot[0])

    def sales_lineage(self, load_id: int) -> DataFrame:
        """Load, row id and source records of every row of the sales mart."""
        tables = {"customer_id": gold.source_records(self.current_customers, "customer"),
                  "product_id": gold.source_records(self.current_products, "product")}
        keys = self.feeds.sale_records.select(*[F.col(key).cast("long").alias(key) for key in tables])
        (customers, products), hot = gold.sized_dimensions(keys, tables)
        rows = self._by_customer(
            lambda sales, known, hot_customers: gold.sales_lineage(
                sales, known, products, hot_customers, hot[1]), customers, hot[0])
        stamped = bronze.row_ids(rows.withColumn(LOAD, F.lit(load_id).cast("long")), "sales")
        return stamped.select("hash_key", *gold.LINEAGE, *[c for c in rows.columns if c != "hash_key"])

    @cached_property
    def gold_stock_totals(self) -> DataFrame:
        return gold.gold_stock_totals(self.silver_sales, self.product_dimension,
                                      self.current_stock)

    @cached_property
    def gold_stock_as_written(self) -> DataFrame:
        return gold.gold_stock_as_written(self.silver_sales, self.product_dimension,
                                          self.silver_stock)

    @cached_property
    def gold_unsold_products(self) -> DataFrame:
        return gold.gold_unsold_products(self.silver_products, self.silver_sales)
