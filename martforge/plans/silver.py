"""Silver layer: typed, cleaned copies of the bronze tables.

Rows keep the bronze ``hash_key`` and ``_load_id``; nothing is re-hashed, so
rows that differ only before cleaning stay separate. Each rule applies only
when its column exists, so a feed that lacks a column still loads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions import (
    capitalize,
    parse_birth_date,
    parse_instant,
    strict_double,
    strict_long,
)
from martforge.functions.casts import OTHER


def apply_if_present(df: DataFrame, rules: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply ``rules`` (column -> expression) to the columns ``df`` has."""
    present = {c: rule(F.col(f"`{c}`")) for c, rule in rules.items() if c in df.columns}
    return df.withColumns(present) if present else df


def silver_customers(bronze: DataFrame) -> DataFrame:
    """Capitalise ``region``; parse ``birth_date`` to a midnight timestamp."""
    return apply_if_present(bronze, {"region": capitalize, "birth_date": parse_birth_date})


def silver_products(bronze: DataFrame) -> DataFrame:
    """Rename ``sk_u`` to ``sku``; capitalise ``category``."""
    renamed = bronze.withColumnsRenamed({"sk_u": "sku"}) if "sk_u" in bronze.columns else bronze
    return apply_if_present(renamed, {"category": capitalize})


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Enforce the sales types; a value that does not convert fails the job.

    That includes values that bronze had to set aside (``quantity_other``).
    """
    types = {f.name: f.dataType for f in bronze.schema.fields}

    def rule(name: str, cast: Callable) -> Callable[[Column], Column]:
        aside = f"{name}{OTHER}"

        def strict(column: Column) -> Column:
            value = cast(column, types[name], name)
            if aside not in types:
                return value
            return F.when(F.col(aside).isNull(), value).otherwise(
                cast(F.col(aside), T.StringType(), name))
        return strict

    casts = {"price": strict_double, **dict.fromkeys(
        ("sale_id", "customer_id", "product_id", "quantity"), strict_long)}
    return apply_if_present(bronze, {name: rule(name, cast) for name, cast in casts.items()
                                     if name in types}).drop(*[f"{name}{OTHER}" for name in casts])


def silver_stock(bronze: DataFrame) -> DataFrame:
    """Drop the document id; type ``last_update_timestamp`` as an instant."""
    dropped = bronze.drop("_id")
    return apply_if_present(dropped, {"last_update_timestamp": parse_instant})
