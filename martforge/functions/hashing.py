"""Content fingerprints of raw records, built from native SQL expressions.

A record's fingerprint is the MD5 (lower-case hex) of its canonical JSON text:
field names sorted by code point, ``", "`` and ``": "`` separators, strings
with every character outside printable ASCII escaped as ``\\uXXXX``
(lower-case hex, surrogate pairs above U+FFFF), nulls written as ``null``,
integers in decimal and doubles in shortest round-trip form. This is the text
Python's ``json.dumps(record, sort_keys=True)`` produces, so fingerprints agree
with records hashed by the source systems. Everything runs inside the JVM; no
Python runs per row. The expression is assembled as SQL text and parsed once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One character ``ch`` escaped as JSON with ASCII-only output: backslash and
# quote, printable ASCII as is, the five short control escapes, other code
# points as \uXXXX, and a surrogate pair above U+FFFF.
_ESCAPE_CHAR = """CASE
  WHEN ch = r'\\' THEN r'\\\\'
  WHEN ch = '"' THEN r'\\"'
  WHEN ascii(ch) BETWEEN 32 AND 126 THEN ch
  WHEN ascii(ch) = 8 THEN r'\\b'
  WHEN ascii(ch) = 9 THEN r'\\t'
  WHEN ascii(ch) = 10 THEN r'\\n'
  WHEN ascii(ch) = 12 THEN r'\\f'
  WHEN ascii(ch) = 13 THEN r'\\r'
  WHEN ascii(ch) < 65536 THEN concat(r'\\u', lpad(lower(hex(ascii(ch))), 4, '0'))
  ELSE concat(r'\\u', lower(hex(55296 + shiftright(ascii(ch) - 65536, 10))),
              r'\\u', lower(hex(56320 + ((ascii(ch) - 65536) & 1023))))
END"""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def json_string_sql(expr: str) -> str:
    """SQL for the JSON string literal of ``expr`` (null stays null).

    Printable-ASCII text takes a fast path of two replacements; only text
    with other characters is split into code points.
    """
    return (f"CASE WHEN {expr} RLIKE '[^ -~]' THEN concat('\"', array_join(transform("
            f"regexp_extract_all({expr}, '(?s)(.)', 1), ch -> {_ESCAPE_CHAR}), ''), '\"') "
            f"ELSE concat('\"', replace(replace({expr}, r'\\', r'\\\\'), '\"', r'\\\"'), '\"') END")


def python_float_sql(expr: str) -> str:
    """SQL for the shortest round-trip text of a double, as Python's ``repr``.

    Plain decimal with at least one fractional digit for 1e-4 <= |x| < 1e16,
    otherwise ``1.5e-05`` / ``1e+16`` style; ``NaN`` and ``Infinity`` as
    Python's JSON writer spells them.
    """
    text = f"CAST({expr} AS STRING)"
    plain = f"regexp_replace(CAST(CAST({expr} AS DECIMAL(38, 20)) AS STRING), '0+$', '')"
    exponent = f"CAST(regexp_extract({text}, 'E(-?[0-9]+)$', 1) AS INT)"
    mantissa = f"regexp_replace(regexp_extract({text}, '^(-?[0-9.]+)E', 1), '[.]0$', '')"
    in_range = f"({expr} = 0 OR (abs({expr}) >= 1e-4 AND abs({expr}) < 1e16))"
    return (f"CASE WHEN isnan({expr}) THEN 'NaN' "
            f"WHEN {expr} = double('inf') THEN 'Infinity' "
            f"WHEN {expr} = double('-inf') THEN '-Infinity' "
            f"WHEN {in_range} AND NOT contains({text}, 'E') THEN {text} "
            f"WHEN {in_range} THEN CASE WHEN endswith({plain}, '.') THEN concat({plain}, '0') "
            f"ELSE {plain} END "
            f"ELSE concat({mantissa}, 'e', CASE WHEN {exponent} < 0 THEN '-' ELSE '+' END, "
            f"CASE WHEN abs({exponent}) < 10 THEN '0' ELSE '' END, "
            f"CAST(abs({exponent}) AS STRING)) END")


# How a value of any type travels where VARIANT can't, as in a grouping key.
LOOSE_VALUE = T.StructType([T.StructField("json", T.StringType()),
                            T.StructField("text", T.StringType())])


def loose_value_sql(expr: str, declared: T.DataType | None = None) -> str:
    """SQL for the JSON text and the plain text of a VARIANT (null for a JSON null)."""
    kind, text = f"schema_of_variant({expr})", f"CAST({expr} AS STRING)"
    number = f"try_variant_get({expr}, '$', 'double')"
    return (f"CASE WHEN {kind} <> 'VOID' THEN named_struct('json', "
            f"CASE WHEN {kind} = 'STRING' THEN {json_string_sql(text)} "
            f"WHEN {kind} IN ('DOUBLE', 'FLOAT') OR {kind} LIKE 'DECIMAL%' "
            f"THEN {_declared_value_sql(number, T.DoubleType(), declared)} "
            f"WHEN {kind} IN ('BIGINT', 'BOOLEAN') THEN {text} ELSE to_json({expr}) END, "
            f"'text', {text}) END")


def json_value_sql(expr: str, dtype: T.DataType) -> str:
    """SQL for the JSON text of one value of the given type (null for null)."""
    if dtype == LOOSE_VALUE:
        return f"{expr}.json"
    if isinstance(dtype, T.StringType):
        return json_string_sql(expr)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return f"CAST({expr} AS STRING)"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return python_float_sql(f"CAST({expr} AS DOUBLE)")
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN {expr} THEN 'true' WHEN NOT {expr} THEN 'false' END"
    # Timestamps, dates and anything else are written as their text, as a
    # JSON writer with a string fallback does.
    return json_string_sql(f"CAST({expr} AS STRING)")


def _declared_value_sql(expr: str, dtype: T.DataType, declared: T.DataType | None) -> str:
    """As ``json_value_sql``; a whole number of a declared integer field has no fraction.

    One fractional value in a load turns its whole column into DOUBLE. The other
    records of the column keep their text, and so their fingerprint.
    """
    value = json_value_sql(expr, dtype)
    if isinstance(declared, T.IntegralType) and isinstance(dtype, (T.FloatType, T.DoubleType)):
        return (f"CASE WHEN {expr} = floor({expr}) AND abs({expr}) < 9007199254740992 "
                f"THEN CAST(CAST({expr} AS BIGINT) AS STRING) ELSE {value} END")
    return value


def record_json_sql(schema: T.StructType, fields: list[str],
                    optional: list[str] | None = None,
                    declared: T.StructType | None = None) -> str:
    """SQL for the canonical JSON text of the record formed by ``fields``.

    ``fields`` always appear, a null written as ``null``. ``optional`` fields
    (columns added to a feed later) appear only when non-null, so records
    that predate them keep their text and fingerprint.
    """
    optional = [f for f in (optional or []) if f not in fields]
    types = {f.name: f.dataType for f in schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields} if declared else {}
    parts = []
    for name in sorted([*fields, *optional]):
        label = json.dumps(name).replace("'", "\\'")
        value = _declared_value_sql(_quote(name), types[name], wanted.get(name))
        if name in optional:
            parts.append(f"concat('{label}: ', {value})")
        else:
            parts.append(f"concat('{label}: ', coalesce({value}, 'null'))")
    return f"concat('{{', concat_ws(', ', {', '.join(parts)}), '}}')"


def json_string(col_name: str) -> Column:
    """JSON string literal of a string column, non-ASCII escaped."""
    return F.expr(json_string_sql(_quote(col_name)))


def python_float_text(col_name: str) -> Column:
    """Shortest round-trip text of a double column, spelled as Python's ``repr``."""
    return F.expr(python_float_sql(_quote(col_name)))


def record_json(df: DataFrame, fields: list[str], optional: list[str] | None = None) -> Column:
    """Canonical JSON text of the record formed by ``fields`` of ``df``."""
    return F.expr(record_json_sql(df.schema, fields, optional))


def packed_hash(column: str) -> Column:
    """A lower-case hex fingerprint as its bytes: half as long to store and to shuffle."""
    return F.unhex(column).alias(column)


def unpacked_hash(column: str) -> Column:
    """The hex text of a fingerprint packed by ``packed_hash``."""
    return F.lower(F.hex(column)).alias(column)


def content_hash(df: DataFrame, fields: list[str], optional: list[str] | None = None,
                 declared: T.StructType | None = None) -> Column:
    """Lower-case hex MD5 of the record's canonical JSON text (UTF-8)."""
    text = record_json_sql(df.schema, fields, optional, declared)
    return F.expr(f"md5(CAST({text} AS BINARY))")
