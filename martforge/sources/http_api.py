"""HTTP API feeds as a Spark data source: one input partition per URL.

Each URL is fetched by an executor task, so many endpoints (or pages) load in
parallel; a JSON array gives one row per element and a single object one row.
Responses are decoded as they arrive, so their length doesn't matter.
An HTTP error or a malformed body fails the read. Records are typed by the
schema the caller passes; a ``_source`` column names the URL.

    spark.dataSource.register(ApiJsonDataSource)
    df = (spark.read.format("api_json").schema(schema)
          .option("urls", json.dumps(urls)).load())
"""

from __future__ import annotations

import codecs
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from martforge.sources.json_stream import json_records

SOURCE_COLUMN = "_source"
# Bytes read from a response at a time.
_PIECE = 1 << 16


class UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class ApiJsonReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema = schema
        self.urls = json.loads(options.get("urls", "[]"))
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [UrlPartition(u) for u in self.urls]

    def read(self, partition: UrlPartition):
        import urllib.request

        with urllib.request.urlopen(partition.url, timeout=self.timeout) as response:
            status = getattr(response, "status", None) or 200
            if status >= 400:
                raise OSError(f"{partition.url}: HTTP {status}")
            names = [f.name for f in self.schema.fields if f.name != SOURCE_COLUMN]
            body = codecs.iterdecode(iter(lambda: response.read(_PIECE), b""), "utf-8-sig")
            try:
                for record in json_records(body):
                    yield tuple(record.get(n) for n in names) + (partition.url,)
            except ValueError as error:
                raise ValueError(f"{partition.url}: {error}") from error


class ApiJsonDataSource(DataSource):
    """``format("api_json")``: records from a list of JSON endpoints."""

    @classmethod
    def name(cls) -> str:
        return "api_json"

    def schema(self):
        raise ValueError("api_json needs an explicit schema")

    def reader(self, schema: T.StructType) -> ApiJsonReader:
        return ApiJsonReader(schema, dict(self.options))


def read_api(spark: SparkSession, urls: list[str], schema: T.StructType) -> DataFrame:
    """Fetch every URL on the executors and return typed records plus ``_source``."""
    spark.dataSource.register(ApiJsonDataSource)
    full = T.StructType([*schema.fields, T.StructField(SOURCE_COLUMN, T.StringType())])
    return (spark.read.format("api_json").schema(full).option("urls", json.dumps(urls))
            .load())
