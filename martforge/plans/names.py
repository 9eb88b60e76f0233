"""The list entry meant by each misspelled name in the sale requests.

A name is compared with few list entries only. Two names at most two edits apart
share one of three segments that the list name is cut into, at a place at most two
characters off (Li, Deng and Feng, "Pass-Join: A Partition-based Method for
Similarity Joins", 2011). Equal segments are found by a join; the edit distance then
decides. No pair within the distance is missed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.session import materialize

MOST_EDITS = 2


@F.pandas_udf(T.StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """Unicode form NFC, lower case, no white space at either end."""
    return names.map(lambda n: unicodedata.normalize("NFC", n).lower().strip(), na_action="ignore")


def _segment(length: Column, number: int) -> tuple[Column, Column]:
    """First place (from 0) and size of a segment of a list name of that length."""
    parts = MOST_EDITS + 1
    first = F.floor(length * number / parts)
    return first, F.floor(length * (number + 1) / parts) - first


def _list_segments(names: DataFrame) -> DataFrame:
    length = F.length("listed")
    cut = []
    for number in range(MOST_EDITS + 1):
        first, size = _segment(length, number)
        cut.append(F.struct(F.lit(number).alias("number"), F.substring(
            F.col("listed"), first + 1, size).alias("segment")))
    return names.select("listed", length.alias("length"), F.inline(F.array(*cut)))


def _name_segments(names: DataFrame) -> DataFrame:
    """Where the segments of list names of any length in reach may stand in a name."""
    length, near = F.length("name"), range(-MOST_EDITS, MOST_EDITS + 1)
    cut = []
    for longer in near:
        for number in range(MOST_EDITS + 1):
            first, size = _segment(length + longer, number)
            for shift in near:
                at = first + shift
                cut.append(F.when(
                    (length + longer >= 0) & (at >= 0) & (at + size <= length),
                    F.struct((length + longer).alias("length"), F.lit(number).alias("number"),
                             F.substring(F.col("name"), at + 1, size).alias("segment"))))
    return names.select("name", F.inline(F.array_distinct(F.array_compact(F.array(*cut)))))


def closest_names(wanted: DataFrame, listed: DataFrame) -> DataFrame:
    """The closest entries of ``listed`` (``name``) for each ``name`` in ``wanted``.

    Names are compared as ``comparable_name`` makes them. Returns all of ``wanted``
    with ``distance``, ``suggestion`` (at that distance the first entry in code point
    order, as listed) and ``candidates`` (entries at that distance). Without an entry
    at most two edits away these are null, null and 0. Null names stay without one.
    """
    entries = materialize(
        listed.where("name IS NOT NULL").groupBy(comparable_name("name").alias("listed"))
        .agg(F.min("name").alias("first"), F.countDistinct("name").alias("entries")), "listed-names")
    asked = wanted.select("name", comparable_name("name").alias("asked"))
    names = asked.where("asked IS NOT NULL").select(F.col("asked").alias("name")).distinct()
    # An entry equal in comparable form is the closest one. Only names without one are
    # compared with others.
    looked_up = materialize(names.join(entries, F.col("name") == F.col("listed"), "left"),
                            "asked-names")
    equal = looked_up.where("listed IS NOT NULL").select(
        "name", F.lit(0).alias("distance"), F.col("first").alias("suggestion"),
        F.col("entries").alias("candidates"))
    others = looked_up.where("listed IS NULL").select("name")
    pairs = (_name_segments(others).join(_list_segments(entries), ["length", "number", "segment"])
             .select("name", "listed").distinct()
             .withColumn("distance", F.levenshtein("name", "listed", MOST_EDITS))
             .where("distance >= 0"))
    near = (pairs.join(entries, "listed").groupBy("name", "distance")
            .agg(F.min("first").alias("suggestion"), F.sum("entries").alias("candidates")))
    best = (equal.unionByName(near).groupBy(F.col("name").alias("asked"))
            .agg(F.min_by(F.struct("distance", "suggestion", "candidates"), "distance").alias("best")))
    return asked.join(best, "asked", "left").select(
        "name", F.col("best.suggestion").alias("suggestion"),
        F.col("best.distance").cast("long").alias("distance"),
        F.coalesce("best.candidates", F.lit(0).cast("long")).alias("candidates"))


def correct_rejected_names(requests: DataFrame, customer_list: DataFrame,
                           price_list: DataFrame) -> DataFrame:
    """A row per field and requested name that its list lacks: what was probably meant.

    ``requests`` counts the requests with that name.
    """
    parts = []
    for field, listed in (("customer_name", customer_list), ("product_name", price_list)):
        entries = listed.select(F.col(field).alias("name"))
        unknown = (requests.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("name"))
                   .agg(F.count(F.lit(1)).alias("requests")).join(entries, "name", "left_anti"))
        parts.append(unknown.join(closest_names(unknown, entries), "name").select(
            F.lit(field).alias("field"), "name", "requests", "suggestion", "distance", "candidates"))
    return parts[0].unionByName(parts[1])
