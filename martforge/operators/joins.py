"""Joins against dimension-sized tables with a measured broadcast decision.

A side is broadcast only after an aggregate pass has measured the bytes it
would ship (or the bytes of a table known to be at least as large, such as
the raw feed it is derived from); several tables are measured in one job.
Otherwise the join stays a shuffle join; ``hot_key_join`` then routes the
few keys that hold a large share of the rows through a broadcast of just
their dimension rows, so no task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIXED_WIDTH = 8
# Headroom when a raw table stands in for a cleaned one derived from it:
# case mapping can change a character's byte length.
_DERIVED_SLACK = 1.25


def broadcast_limit(df: DataFrame) -> int:
    """The larger of the session's broadcast threshold and 64 MiB."""
    configured = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    try:
        value = int(str(configured).lower().rstrip("b")) if configured else -1
    except ValueError:
        value = -1
    return max(value, DEFAULT_BROADCAST_LIMIT)


def _row_bytes(df: DataFrame):
    width = F.lit(_FIXED_WIDTH * max(1, len(df.columns))).cast("long")
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            width = width + F.coalesce(F.octet_length(col), F.lit(0))
        elif not isinstance(field.dataType, (T.NumericType, T.BooleanType, T.DateType,
                                             T.TimestampType, T.TimestampNTZType)):
            width = width + F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0))
    return width


def payload_bytes(*dfs: DataFrame) -> list[int]:
    """Measured row bytes (8 per value plus text lengths) of each table, one job."""
    parts = [df.agg(F.sum(_row_bytes(df)).alias("bytes")).select(F.lit(i).alias("i"), "bytes")
             for i, df in enumerate(dfs)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    sizes = {r["i"]: int(r["bytes"] or 0) for r in union.collect()}
    return [sizes.get(i, 0) for i in range(len(dfs))]


def broadcast_within_limit(tables: list[DataFrame], bounds: list[DataFrame | None] | None = None,
                           limit: int | None = None) -> list[DataFrame]:
    """Return each table broadcast-hinted when its measured size fits ``limit``.

    ``bounds[i]``, when given, is a table whose size bounds ``tables[i]``'s
    (the raw rows it is cleaned from); measuring it avoids computing the
    derived table twice. Tables over the limit come back unchanged.
    """
    if not tables:
        return []
    bounds = bounds or [None] * len(tables)
    measured = [b if b is not None else t for t, b in zip(tables, bounds)]
    sizes = payload_bytes(*measured)
    limit = broadcast_limit(tables[0]) if limit is None else limit
    out = []
    for table, bound, size in zip(tables, bounds, sizes):
        estimate = size * _DERIVED_SLACK if bound is not None else size
        out.append(F.broadcast(table) if estimate <= limit else table)
    return out


def bounded_broadcast(df: DataFrame, limit: int | None = None,
                      bound: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when its measured size is within ``limit``; else ``df``."""
    return broadcast_within_limit([df], [bound], limit)[0]


def hot_key_join(fact: DataFrame, dim: DataFrame, key: str, hot_keys: list,
                 how: str = "inner") -> DataFrame:
    """Join ``fact`` to a dimension with one row per ``key``, splitting hot keys off.

    Fact rows of the ``hot_keys`` (a handful of keys that hold a large share
    of the rows) join a broadcast of just those dimension rows, so no task
    receives a hot key's rows; at most one dimension row per hot key is
    broadcast. All other rows (null keys included) use a shuffle join.
    """
    if not hot_keys:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot_keys)
    hot = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot.unionByName(cold)
