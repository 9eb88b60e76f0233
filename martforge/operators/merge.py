"""Idempotent merges of a batch into a table.

``merge_by_hash`` is the raw-layer load: records are identified by their
content fingerprint, so an identical record collapses into one row, an edited
record becomes a new row and nothing is ever deleted; it is one full outer
join on the fingerprint, so each side is shuffled once. ``merge_by_key`` is
an upsert on a business key: the target rows whose key the batch lacks, plus
the batch. Neither result depends on how often a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from martforge.functions.casts import fit_columns
from martforge.functions.hashing import packed_hash, unpacked_hash

HASH = "hash_key"
LOAD = "_load_id"


def collapse_records(df: DataFrame, key: str = HASH, load_col: str | None = LOAD) -> DataFrame:
    """One row per key within a batch, keeping the largest load stamp.

    Rows with one fingerprint hold the same record, so grouping on every
    column keeps a hash aggregate with partial (map-side) aggregation.
    """
    if load_col is None or load_col not in df.columns:
        return df.distinct()
    group_cols = [c for c in df.columns if c != load_col]
    return df.groupBy(*group_cols).agg(F.max(load_col).alias(load_col)).select(*df.columns)


def collapse_by(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``df``, moved and sorted by ``key``.

    Equal rows share their ``key``, so a join on it needs no further move or sort. One
    sort takes less memory than the hash tables of ``distinct``.
    """
    # Like distinct, this doesn't tell -0.0 from 0.0.
    zeros = {f.name: F.col(f"`{f.name}`") + F.lit(0.0).cast(f.dataType) for f in df.schema.fields
             if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    fields = [F.col(f"`{c}`") for c in [key, *[c for c in df.columns if c != key]]]
    copy = F.row_number().over(Window.partitionBy(*fields).orderBy(fields[0]))
    return df.withColumns(zeros).repartition(fields[0]).withColumn("__copy", copy).where(
        "__copy = 1").drop("__copy")


def align_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with exactly ``columns``; those it lacks are null."""
    have = set(df.columns)
    return df.select(*[(F.col(f"`{c}`") if c in have else F.lit(None)).alias(c) for c in columns])


def unseen_records(batch: DataFrame, target: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` whose MD5 fingerprint ``target`` lacks.

    Both sides are shuffled with packed fingerprints. Columns that follow from a
    record are best added afterwards, so that they don't travel.
    """
    if target is None:
        return batch
    fresh = batch.withColumn(HASH, packed_hash(HASH)).join(
        target.select(packed_hash(HASH)), HASH, "left_anti")
    return fresh.withColumn(HASH, unpacked_hash(HASH)).select(*[f"`{c}`" for c in batch.columns])


def merge_by_hash(target: DataFrame | None, batch: DataFrame, key: str = HASH,
                  load_col: str | None = LOAD, stamps: tuple[str, ...] = (),
                  collapsed: bool = False) -> DataFrame:
    """Merge ``batch`` into ``target`` on the fingerprint ``key``.

    Unmatched target rows stay, new fingerprints are added, and a record seen
    again keeps one row stamped with the larger load id. Columns present on
    only one side are kept, null on the other (additive schema change), and
    a target row keeps its own values for them. The target's columns keep their
    types; what doesn't fit is set aside (see ``fit_columns``). ``stamps`` are further
    columns that, like the load id, keep the larger of the two values.
    ``collapsed`` says the batch already holds one row per key (a bronze or
    silver table does), which saves an aggregation.
    """
    if not collapsed:
        batch = collapse_records(batch, key, load_col)
    if target is None:
        return batch
    batch = fit_columns(batch, target.schema)
    columns = list(dict.fromkeys([*target.columns, *batch.columns]))
    t = align_columns(target, columns).alias("t")
    b = align_columns(batch, columns).alias("b")
    joined = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full_outer")
    out = []
    for c in columns:
        tc, bc = F.col(f"t.`{c}`"), F.col(f"b.`{c}`")
        if c == load_col or c in stamps:
            out.append(F.greatest(tc, bc).alias(c))
        else:
            out.append(F.when(F.col(f"t.{key}").isNotNull(), tc).otherwise(bc).alias(c)
                       if c != key else F.coalesce(tc, bc).alias(c))
    return joined.select(*out)


def merge_by_key(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: a batch row replaces the target row with the same key.

    Target rows whose key the batch lacks stay unchanged. The batch must hold
    at most one row per key.
    """
    if target is None:
        return batch
    batch = fit_columns(batch, target.schema)
    columns = list(dict.fromkeys([*target.columns, *batch.columns]))
    t = align_columns(target, columns)
    b = align_columns(batch, columns)
    kept = t.join(b.select(*keys), keys, "left_anti")
    return kept.unionByName(b).select(*columns)
