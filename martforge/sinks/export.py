"""CSV export of a table in a given order, as one file with a header line.

The rows are range-partitioned and sorted in parallel, checkpointed to the
shared folder so the order is fixed, then written by one task that only
streams the sorted partitions into the single requested file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from martforge.session import checkpoint_root

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def export_csv(df: DataFrame, order: list[Column], folder: str, file_name: str) -> str:
    """Write ``df`` sorted by ``order`` to ``folder/file_name``; returns its path."""
    spark: SparkSession = df.sparkSession
    checkpoint_root(spark)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    staging = f"{folder.rstrip('/')}/_staging"
    ordered.coalesce(1).write.options(**CSV_OPTIONS).mode("errorifexists").csv(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith(
        "part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move the export to {target}")
    fs.delete(src_dir, True)
    return target.toString()
