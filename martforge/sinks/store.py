"""Tables kept as numbered folders under one root.

A table ``name`` lives in ``<root>/<name>/``. A snapshot table gets a new
folder ``v00000001``, ``v00000002``, ... per write, written by one Spark job;
Spark's ``_SUCCESS`` marker commits it, and readers take the newest committed
version. A merge therefore never overwrites the folder it reads from, a
failed write leaves the previous version current, and replaying a write just
adds an identical version.

A fact table of immutable records (sales) instead grows by delta folders
``d00000002``, ... holding only records whose key the table lacks; snapshots
and deltas share one numbering, and readers take the newest committed
snapshot plus the committed deltas numbered after it. Adding a batch costs an anti join on
the key column, not a rewrite of the history, and a replayed batch adds an
empty delta. Plain append folders (the audit log) are written with
``mode('append')``.

A table written by ``overwrite_partitions`` lies in one folder per value of a
column instead. Each write replaces whole partitions and leaves the files of all
others as they are.

Versions and deltas pile up. ``compact`` rewrites a table as one snapshot whose
number of files follows from its rows, then ``remove_superseded`` deletes the
folders it replaces. A store object deletes only folders it wrote itself;
those of earlier processes are listed for whoever owns the storage.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.casts import fit_columns
from martforge.operators.clustering import cluster_rows
from martforge.operators.merge import (
    HASH,
    LOAD,
    merge_by_hash,
    merge_by_key,
    unseen_records,
)
from martforge.session import PARQUET

# The kind of a part that holds a whole table.
SNAPSHOT = _PREFIX = "v"
_DELTA = "d"
_DIGITS = 8
_PARTITIONED = "partitions"
# Rows of one data file of a compacted table.
ROWS_PER_FILE = 2_000_000


class TableStore:
    """Versioned tables under ``root`` (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.rows_written: dict[str, int] = {}
        self._made: set[str] = set()
        self._scratch: set[str] = set()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Committed snapshot versions of a table, oldest first."""
        return self._committed(name, _PREFIX)

    def _committed(self, name: str, prefix: str) -> list[int]:
        fs, p = self._fs(self.table_path(name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            base = status.getPath().getName()
            if status.isDirectory() and base.startswith(prefix) and base[1:].isdigit():
                if fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    found.append(int(base[1:]))
        return sorted(found)

    def _all_numbers(self, name: str, prefix: str) -> list[int]:
        fs, p = self._fs(self.table_path(name))
        if not fs.exists(p):
            return []
        return [int(s.getPath().getName()[1:]) for s in fs.listStatus(p)
                if s.getPath().getName().startswith(prefix)
                and s.getPath().getName()[1:].isdigit()]

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/{_PREFIX}{version:0{_DIGITS}d}"

    def read(self, name: str) -> DataFrame | None:
        """The table's rows, or None when it does not exist.

        A snapshot table reads its newest committed version; a delta table
        reads the union of its committed deltas.
        """
        if self.exists(f"{self.table_path(name)}/{_PARTITIONED}"):
            return self._read_partitioned(name)
        live = self._live(name)
        return self._union([self.spark.read.parquet(p) for p in live])

    @staticmethod
    def _union(parts: list[DataFrame]) -> DataFrame | None:
        if not parts:
            return None
        return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)

    # parts of a table
    def newest(self, name: str) -> int:
        """The number of the newest committed part; 0 without any."""
        return max([0, *self.versions(name), *self.deltas(name)])

    def parts(self, name: str) -> list[tuple[str, int]]:
        """The snapshot and deltas that ``read`` combines, as (kind, number)."""
        base = max([0, *self.versions(name)])
        return [(_PREFIX, base)] * bool(base) + [(_DELTA, d) for d in self.deltas(name) if d > base]

    def _part_path(self, name: str, part: tuple[str, int]) -> str:
        kind, number = part
        return f"{self.table_path(name)}/{kind}{number:0{_DIGITS}d}"

    def read_part(self, name: str, part: tuple[str, int]) -> DataFrame:
        return self.spark.read.parquet(self._part_path(name, part))

    def read_after(self, name: str, number: int) -> DataFrame | None:
        """Rows of the parts written after ``number``; None without any.

        A snapshot written since then counts as new in full.
        """
        fresh = [self.read_part(name, part) for part in self.parts(name) if part[1] > number]
        return self._union(fresh)

    def write_part(self, name: str, part: tuple[str, int], df: DataFrame) -> None:
        """Write ``df`` as exactly ``part``, replacing what an interrupted write left of it."""
        path = self._part_path(name, part)
        df.write.options(**PARQUET).mode("overwrite").parquet(path)
        self._made.add(path)

    # partitioned tables
    def _read_partitioned(self, name: str) -> DataFrame:
        path = f"{self.table_path(name)}/{_PARTITIONED}"
        found = self.spark.read.parquet(path)
        column = found.columns[-1]  # partition values are text, also where they look like dates
        types = T.StructType([T.StructField(f.name, T.StringType() if f.name == column else f.dataType)
                              for f in found.schema.fields])
        return self.spark.read.schema(types).parquet(path)

    def overwrite_partitions(self, name: str, df: DataFrame, column: str,
                             values: list[str | None] | None) -> None:
        """Replace the partitions ``values`` of the text column ``column`` by the rows of ``df``.

        ``df`` holds rows of these partitions alone; one without rows is emptied.
        Without ``values``, ``df`` is the table's first content. Partitions get as
        many files as their size asks for if ``df`` comes rebalanced by ``column``.
        """
        path = f"{self.table_path(name)}/{_PARTITIONED}"
        observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        counts = [F.count_if(F.col(column).eqNullSafe(F.lit(v))).alias(f"of_{i}")
                  for i, v in enumerate(values or [])]
        (df.select(*[c for c in df.columns if c != column], column)
         .observe(observation, F.count(F.lit(1)).alias("rows"), *counts)
         .write.options(**PARQUET).partitionBy(column)
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path))
        found = observation.get
        self.rows_written[name] = int(found["rows"])
        emptied = [v for i, v in enumerate(values or []) if not found[f"of_{i}"]]
        if emptied:
            nothing = df.sparkSession.createDataFrame([], df.drop(column).schema)
            folder_of = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog \
                .ExternalCatalogUtils.getPartitionPathString
            for value in emptied:
                folder = f"{path}/{folder_of(column, value)}"
                if self.exists(folder):
                    nothing.write.options(**PARQUET).mode("overwrite").parquet(folder)

    def deltas(self, name: str) -> list[int]:
        """Committed delta folders of a fact table, oldest first."""
        return self._committed(name, _DELTA)

    def _delta_path(self, name: str, number: int) -> str:
        return f"{self.table_path(name)}/{_DELTA}{number:0{_DIGITS}d}"

    def append_unseen(self, name: str, batch: DataFrame, key: str = HASH,
                      fingerprinted: bool = False) -> int:
        """Add the batch rows whose ``key`` the fact table lacks; returns their count.

        The batch must hold one row per key. Only the key column of the
        existing table is read. ``fingerprinted`` says that the keys are the MD5
        fingerprints of records, which then move packed.
        """
        existing = self.read(name)
        if fingerprinted:
            return self.append_new(name, unseen_records(batch, existing))
        return self.append_new(name, batch if existing is None else batch.join(
            existing.select(key), key, "left_anti"))

    def append_new(self, name: str, fresh: DataFrame) -> int:
        """Add rows that the fact table is known to lack; returns their count."""
        existing = self.read(name)
        if existing is not None:
            fresh = fit_columns(fresh, existing.schema)
        path = self._delta_path(name, self._next_version(name))
        self._made.add(path)
        observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        fresh.observe(observation, F.count(F.lit(1)).alias("rows")) \
            .write.options(**PARQUET).mode("errorifexists").parquet(path)
        added = int(observation.get["rows"])
        self.rows_written[name] = added
        return added

    def _next_version(self, name: str) -> int:
        """One numbering for snapshots and deltas, past any folder ever started."""
        return max([0, *self._all_numbers(name, _PREFIX), *self._all_numbers(name, _DELTA)]) + 1

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's new full content (also when empty).

        The number of rows written is counted by the write job itself
        (``observe``) and kept in ``rows_written[name]``.
        """
        path = self._version_path(name, self._next_version(name))
        self._made.add(path)
        observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")) \
            .write.options(**PARQUET).mode("errorifexists").parquet(path)
        self.rows_written[name] = int(observation.get["rows"])
        return self.spark.read.parquet(path)

    def write_version(self, name: str, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as exactly ``version``, replacing an uncommitted or replayed one.

        Streaming jobs write the state after micro-batch ``b`` as version
        ``b + 1``, computed from version ``b``; replaying a batch rewrites
        the same version from the same input, so replays change nothing.
        """
        path = self._version_path(name, version)
        df.write.options(**PARQUET).mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read_version(self, name: str, version: int) -> DataFrame | None:
        """A committed version, or None."""
        if version not in self.versions(name):
            return None
        return self.spark.read.parquet(self._version_path(name, version))

    def read_before(self, name: str, version: int) -> DataFrame | None:
        """The newest committed version older than ``version``, or None."""
        older = [v for v in self.versions(name) if v < version]
        return self.spark.read.parquet(self._version_path(name, older[-1])) if older else None

    def replace_scratch(self, label: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once under ``_scratch``; read it back."""
        path = f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:12]}"
        self._scratch.add(path)
        df.write.options(**PARQUET).parquet(path)
        return self.spark.read.parquet(path)

    def content(self, name: str) -> str:
        """A digest that differs once the table's rows do; load stamps don't count.

        Unchanged partitions keep their files, so a partitioned table is known by
        the names of its files.
        """
        table = self.read(name)
        if table is None:
            return "absent"
        if not self.parts(name):
            return hashlib.md5("\n".join(sorted(table.inputFiles())).encode()).hexdigest()
        columns = sorted(c for c in table.columns if not c.startswith("_"))
        row = F.xxhash64(*[F.col(f"`{c}`") for c in columns], *[F.isnull(f"`{c}`") for c in columns])
        found = table.select(row.alias("row")).agg(
            F.count("row"), F.bit_xor("row"), F.sum(F.col("row").cast("decimal(38,0)"))).first()
        return ":".join(map(str, [*columns, *found]))

    # upkeep
    def data_files(self, name: str) -> int:
        """Data files stored for a table, those of superseded folders included."""
        fs, p = self._fs(self.table_path(name))
        if not fs.exists(p):
            return 0
        files, found = fs.listFiles(p, True), 0
        while files.hasNext():
            found += files.next().getPath().getName().startswith("part-")
        return found

    def compact(self, name: str, rows_per_file: int = ROWS_PER_FILE,
                cluster_by: tuple[str, ...] = ()) -> list[str]:
        """Rewrite a table as one snapshot of evenly filled files; same rows.

        With ``cluster_by``, rows that are alike in these columns share files, so that
        a filter on any of them skips most files. A table that already has the
        form asked for is left as it is. Returns the
        superseded folders that remain (see ``remove_superseded``). Not for the
        tables of streams that number versions by micro-batch.
        """
        table = self.read(name)
        if table is None or not self.parts(name):
            return []  # partitions are always written whole
        rows = table.count()
        files = max(1, math.ceil(rows / rows_per_file))
        live = self._live(name)
        if cluster_by:
            # An empty file beside the data tells how a snapshot is laid out.
            layout = f"_clustered-{'-'.join(cluster_by)}-{rows_per_file}"
            if len(live) > 1 or not self.exists(f"{live[0]}/{layout}"):
                self.replace(name, cluster_rows(table, list(cluster_by), rows, files))
                self.create_file(f"{self._live(name)[0].removeprefix(self.root + '/')}/{layout}")
        elif len(live) > 1 or len(table.inputFiles()) != files:
            self.replace(name, table.repartition(files))
        return self.remove_superseded(name)

    def _live(self, name: str) -> list[str]:
        """The folders that ``read`` combines."""
        return [self._part_path(name, part) for part in self.parts(name)]

    def remove_superseded(self, name: str) -> list[str]:
        """Delete the table's folders that no read uses; only those this object wrote.

        Returns the others: they were left by earlier processes and may go as
        soon as no running job reads them. Call it between jobs, as a DataFrame
        read from a deleted folder can no longer be computed.
        """
        live = set(self._live(name))
        stored = {self._version_path(name, v) for v in self._all_numbers(name, _PREFIX)} | {
            self._delta_path(name, d) for d in self._all_numbers(name, _DELTA)}
        left = []
        for path in sorted(stored - live):
            if path in self._made:
                self._delete(path)
                self._made.discard(path)
            else:
                left.append(path)
        return left

    def clear_scratch(self) -> None:
        """Delete the intermediate results this object wrote."""
        while self._scratch:
            self._delete(self._scratch.pop())

    def _delete(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.delete(p, True)

    def create_if_absent(self, name: str, df: DataFrame) -> DataFrame:
        """Create the table with ``df``'s rows only if it has no version yet."""
        current = self.read(name)
        return current if current is not None else self.replace(name, df)

    def merge_hash(self, name: str, batch: DataFrame, key: str = HASH,
                   load_col: str | None = LOAD, stamps: tuple[str, ...] = (),
                   collapsed: bool = False) -> DataFrame:
        """Merge ``batch`` on its fingerprint; rows are never deleted."""
        return self.replace(name, merge_by_hash(self.read(name), batch, key, load_col, stamps,
                                                collapsed))

    def merge_key(self, name: str, batch: DataFrame, keys: list[str]) -> DataFrame:
        """Upsert ``batch`` on ``keys``; unmatched rows stay."""
        return self.replace(name, merge_by_key(self.read(name), batch, keys))

    def create_file(self, name: str) -> bool:
        """Create an empty file; False if it exists. Of several callers one succeeds.

        Needs storage that creates files exclusively, as local disks and HDFS do.
        """
        fs, p = self._fs(f"{self.root}/{name}")
        fs.mkdirs(p.getParent())
        if p.toUri().getScheme() in (None, "file"):
            try:
                open(p.toUri().getPath(), "x").close()
                return True
            except FileExistsError:
                return False
        try:
            fs.create(p, False).close()
            return True
        except Py4JJavaError:
            if fs.exists(p):
                return False
            raise

    # append-only tables
    def append_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def append(self, name: str, df: DataFrame) -> None:
        df.write.options(**PARQUET).mode("append").parquet(self.append_path(name))

    def read_appended(self, name: str, schema=None) -> DataFrame | None:
        path = self.append_path(name)
        if not self.exists(path):
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def create_append_table_if_absent(self, name: str, schema) -> DataFrame:
        """Create an empty append-only table with ``schema`` unless it exists."""
        path = self.append_path(name)
        if not self.exists(path):
            self.spark.createDataFrame([], schema).write.options(**PARQUET).mode("ignore").parquet(path)
        return self.spark.read.schema(schema).parquet(path)
