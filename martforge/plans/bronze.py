"""Bronze layer: raw records fingerprinted and kept once each.

Every pull (or scan) of a feed is one load. A record's ``hash_key`` is the
fingerprint of its raw fields, so identical records collapse, an edited
record is a second row and nothing is deleted. ``_load_id`` is the latest
load in which the record was seen, so a value that changes and changes back
keeps one row stamped by its latest load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions import content_hash, normalized_names
from martforge.functions.casts import fit_columns
from martforge.functions.hashing import loose_value_sql
from martforge.operators.merge import HASH, LOAD, collapse_by, collapse_records
from martforge.schemas import (CUSTOMER_FIELDS, CUSTOMER_RECORD, PRODUCT_FIELDS, PRODUCT_RECORD,
                               SALE_FIELDS, SALE_RECORD, STOCK_FIELDS, STOCK_RECORD)

# Columns that describe a load, not a record.
LOAD_STAMPS = ("pull_id", "pulled_at", "scan_id")


def fingerprint(raw: DataFrame, fields: list[str], optional: list[str] | None = None,
                load_col: str | None = None) -> DataFrame:
    """Select the record fields (plus the load stamp) and add ``hash_key``."""
    optional = [c for c in (optional or []) if c in raw.columns and c not in fields]
    cols = [F.col(f"`{c}`") for c in [*fields, *optional]]
    if load_col is not None:
        cols.append(F.col(load_col).cast("long").alias(LOAD))
    records = raw.select(*cols)
    return records.withColumn(HASH, content_hash(records, fields, optional))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename raw field names to snake case; fail if two names collide."""
    mapping = normalized_names(df.columns)
    return df.select(*[F.col(f"`{raw}`").alias(name) for raw, name in mapping.items()])


def bronze_table(raw: DataFrame, fields: list[str], load_col: str | None,
                 optional: list[str] | None = None,
                 declared: T.StructType | None = None, moved_by: str | None = None) -> DataFrame:
    """One row per distinct raw record, names normalised, with hash and load.

    Records are collapsed on their raw fields first (nulls equal, byte-exact)
    and fingerprinted afterwards: the fingerprint is a function of the
    fields, so this yields the same rows while hashing each distinct record
    once, and a job that never reads ``hash_key`` skips hashing entirely.
    Columns beyond ``fields`` are kept too (all but load stamps, or only those
    named in ``optional``); a record that leaves them null keeps its old hash.
    Fields have their ``declared`` types, whatever types the source delivers, VARIANT
    included; see ``fit_columns`` for values that don't convert. With ``moved_by``, a field
    of a feed without loads, the rows come ready for a join on it (see ``collapse_by``).
    """
    wanted = {f.name: f.dataType for f in declared.fields} if declared else {}
    raw = raw.withColumns({f.name: F.expr(loose_value_sql(f"`{f.name}`", wanted.get(f.name)))
                           for f in raw.schema.fields if isinstance(f.dataType, T.VariantType)})
    extra = raw.columns if optional is None else optional
    optional = [c for c in extra if c in raw.columns and c not in (*fields, *LOAD_STAMPS)]
    cols = [F.col(f"`{c}`") for c in [*fields, *optional]]
    if load_col is not None:
        cols.append(F.col(load_col).cast("long").alias(LOAD))
    records = raw.select(*cols)
    collapsed = collapse_by(records, moved_by) if moved_by else collapse_records(
        records, HASH, LOAD if load_col else None)
    hashed = collapsed.withColumn(HASH, content_hash(collapsed, fields, optional, declared))
    order = [*fields, *optional, HASH] + ([LOAD] if load_col else [])
    table = hashed.select(*[F.col(f"`{c}`") for c in order])
    return normalize_columns(fit_columns(table, declared) if declared else table)


def bronze_customers(customer_pulls: DataFrame, optional: list[str] | None = None) -> DataFrame:
    return bronze_table(customer_pulls, CUSTOMER_FIELDS, "pull_id", optional, CUSTOMER_RECORD)


def bronze_products(product_pulls: DataFrame) -> DataFrame:
    return bronze_table(product_pulls, PRODUCT_FIELDS, "pull_id", declared=PRODUCT_RECORD)


def bronze_stock(stock_docs: DataFrame) -> DataFrame:
    return bronze_table(stock_docs, STOCK_FIELDS, "scan_id", declared=STOCK_RECORD)


def bronze_sales(sale_records: DataFrame, load_id: int | None = None,
                 moved_by: str | None = None) -> DataFrame:
    """The operational sales table as one load; each distinct record once."""
    table = bronze_table(sale_records, SALE_FIELDS, None, declared=SALE_RECORD, moved_by=moved_by)
    if load_id is not None:
        table = table.withColumn(LOAD, F.lit(load_id).cast("long"))
    return table


def row_ids(df: DataFrame, table: str) -> DataFrame:
    """Add ``_row_id``: a stable text id from the table name and ``hash_key``."""
    return df.withColumn("_row_id", F.md5(F.concat(F.lit(f"{table}:"), F.col(HASH))))
