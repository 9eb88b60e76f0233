"""Numeric casts that never lose a value: one that does not convert fails or is set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:nan|inf|infinity)$"
_WHOLE = r"^[+-]?[0-9]+$"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# Suffix of the column that holds what does not fit a column's type, as text.
OTHER = "_other"


def _to_double(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.NumericType):
        return col.cast("double")
    text = F.trim(col.cast("string"))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _to_long(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, _INTEGRAL):
        return col.cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        number = col.cast("double")
        fits = (number == F.floor(number)) & (number >= -(2.0 ** 63)) & (number < 2.0 ** 63)
        return F.when(fits, number.cast("long"))
    if isinstance(dtype, T.DecimalType):
        return F.when(col == F.floor(col), col.try_cast("long"))
    text = F.trim(col.cast("string"))
    return F.when(text.rlike(_WHOLE), text.try_cast("long"))


def _or_fail(col: Column, converted: Column, kind: str, message: str) -> Column:
    return F.when(col.isNull(), F.lit(None).cast(kind)).when(
        converted.isNull(), F.raise_error(F.concat(F.lit(message), col.cast("string"))).cast(kind)
    ).otherwise(converted)


def strict_double(col: Column, dtype: T.DataType, name: str) -> Column:
    """Cast to DOUBLE; non-numeric text raises an error, nulls stay null."""
    if isinstance(dtype, T.NumericType):
        return col.cast("double")
    return _or_fail(col, _to_double(col, dtype), "double", f"{name}: not a number: ")


def strict_long(col: Column, dtype: T.DataType, name: str) -> Column:
    """Cast to BIGINT; a fraction such as 2.7 or non-numeric text raises an error.

    No rounding or truncation ever happens: text is read as an integer, never
    by way of a double. Nulls stay null.
    """
    if isinstance(dtype, _INTEGRAL):
        return col.cast("long")
    return _or_fail(col, _to_long(col, dtype), "long", f"{name}: not a 64-bit integer: ")


def fit_columns(df: DataFrame, wanted: T.StructType) -> DataFrame:
    """``df`` with the column types of ``wanted``, and no value lost.

    Where a column has another type, values that convert exactly are converted.
    The others leave a null there and stand in ``<column>_other`` as the text they
    arrived as. Columns that ``wanted`` lacks stay as they are.
    """
    types, out, set_aside = {f.name: f.dataType for f in wanted.fields}, {}, {}
    for field in df.schema.fields:
        kind, col = types.get(field.name), F.col(f"`{field.name}`")
        out[field.name] = col
        if kind is None or kind == field.dataType or isinstance(field.dataType, T.NullType):
            continue
        text = col["text"] if isinstance(field.dataType, T.StructType) else col.cast("string")
        given = T.StringType() if isinstance(field.dataType, T.StructType) else field.dataType
        source = text if given != field.dataType else col
        if isinstance(kind, T.StringType):
            out[field.name] = text
            continue
        if isinstance(kind, _INTEGRAL):
            value = _to_long(source, given).try_cast(kind)
        elif isinstance(kind, (T.FloatType, T.DoubleType)):
            value = _to_double(source, given).cast(kind)
        else:
            value = text.try_cast(kind)
        out[field.name] = value
        widens = isinstance(given, _INTEGRAL) and isinstance(kind, (T.LongType, T.DoubleType))
        if not widens:
            other = f"{field.name}{OTHER}"
            earlier = [F.col(f"`{other}`")] if other in df.columns else []
            set_aside[other] = F.coalesce(*earlier, F.when(value.isNull(), text))
    return df.select(*[c.alias(name) for name, c in {**out, **set_aside}.items()])
