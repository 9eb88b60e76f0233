"""Laying rows out so that a filter on any of several columns skips most files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 6
# Rows from which the cuts between ranges are taken. They shape files, not results.
SAMPLE_ROWS = 50_000


def _range_number(col: Column, cuts: list) -> Column:
    """How many of the sorted ``cuts`` are at most ``col``, by binary search; all for a null."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(col < F.lit(cuts[middle]), search(low, middle)).otherwise(search(middle + 1, high))
    return search(0, len(cuts))


def curve_position(df: DataFrame, columns: list[str], rows: int) -> Column:
    """The place of a row on a Z-order curve over ``columns`` of ``df``, which has ``rows`` rows.

    Every column is cut into up to 64 ranges of like numbers of rows. The bits of the
    range numbers are interleaved, so rows near each other on the curve are near in
    every column.
    """
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = df.select(*columns).sample(share, seed=1).collect()
    bits = []
    for place, name in enumerate(columns):
        values = sorted(r[name] for r in sample if r[name] is not None)
        ranges = 1 << _BITS
        cuts = sorted({values[i * len(values) // ranges] for i in range(1, ranges)}) if values else []
        number = _range_number(F.col(name), cuts)
        bits += [F.shiftleft(F.shiftright(number, b).bitwiseAND(1).cast("long"),
                             b * len(columns) + place) for b in range(_BITS)]
    return reduce(Column.bitwiseOR, bits)


def cluster_rows(df: DataFrame, columns: list[str], rows: int, files: int) -> DataFrame:
    """``df`` in up to ``files`` partitions of like size along the curve over ``columns``."""
    placed = df.withColumn("__place", curve_position(df, columns, rows))
    # Rows at one place are told apart by their content, so a frequent value fills several files.
    tie = F.xxhash64(*[F.col(f"`{f.name}`") for f in df.schema.fields
                       if f.dataType.typeName() not in ("map", "variant")])
    return (placed.repartitionByRange(files, "__place", tie).sortWithinPartitions("__place")
            .drop("__place"))
