"""Access to the landed raw feeds of one data folder.

Each feed is one Parquet table named after it (a file or a folder of files).
Reads are lazy, so filters and column selections of a job reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

FEED_NAMES = ("customer_pulls", "product_pulls", "stock_docs", "sale_records",
              "price_list", "customer_list", "sale_requests")


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The named raw table of ``data_dir``."""
    return spark.read.parquet(feed_path(data_dir, name))


class Feeds:
    """The raw feeds of a job: given DataFrames, or tables of a folder read on first use.

    Any feed can come from elsewhere by name, such as landed API responses
    (``customer_pulls=read_api_json(...)``), a document export or a JDBC scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, **given: DataFrame):
        unknown = given.keys() - set(FEED_NAMES)
        if unknown:
            raise ValueError(f"no such feeds: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.data_dir = data_dir
        self.given = given

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if self.data_dir is None:
            raise ValueError(f"feed {name} was not given, and there is no folder to read it from")
        return read_feed(self.spark, self.data_dir, name)

    @cached_property
    def customer_pulls(self) -> DataFrame:
        return self.table("customer_pulls")

    @cached_property
    def product_pulls(self) -> DataFrame:
        return self.table("product_pulls")

    @cached_property
    def stock_docs(self) -> DataFrame:
        return self.table("stock_docs")

    @cached_property
    def sale_records(self) -> DataFrame:
        return self.table("sale_records")

    @cached_property
    def price_list(self) -> DataFrame:
        return self.table("price_list")

    @cached_property
    def customer_list(self) -> DataFrame:
        return self.table("customer_list")

    @cached_property
    def sale_requests(self) -> DataFrame:
        return self.table("sale_requests")
