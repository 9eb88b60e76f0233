"""Bounded, repeatable samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 40


def hash_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows, chosen by a hash of ``key``; all rows when there are no more.

    The choice depends only on the keys, so reruns and retried tasks agree.
    """
    rows = df.count()
    if rows <= limit:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(_SCALE)) < int(_SCALE * (limit / rows)))


def crc_fold(key: str, folds: int):
    """The fold (0 to ``folds`` - 1) of a row: CRC-32 of the key's text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def label_per_document(labels: DataFrame, label: str) -> DataFrame:
    """One row per ``doc_id`` with a ``label`` (0 or 1); of conflicting ones 0 counts."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.min(label).alias(label)))
