"""Lenient casts used when flattening raw records.

Raw feeds are dirty: numbers arrive quoted, flags arrive as text, ids
overflow. Each cast here turns a value it cannot represent into NULL instead
of failing the job, independent of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def to_int(col: Column, source_type: T.DataType | None = None) -> Column:
    """32-bit integer. Fractions truncate toward zero; text that is not a
    number and values out of range give NULL.

    Text goes through a wide decimal first, so ``"1.9"`` becomes 1 while
    ``"3f"`` stays NULL (a plain cast to int rejects the fraction and a cast
    through double would accept the ``f`` suffix).
    """
    if isinstance(source_type, _INTEGRAL):
        return col.try_cast("int")
    return col.try_cast("decimal(38,18)").try_cast("int")


def to_bigint(col: Column, source_type: T.DataType | None = None) -> Column:
    """64-bit integer with the same rules as :func:`to_int`."""
    if isinstance(source_type, _INTEGRAL):
        return col.try_cast("bigint")
    return col.try_cast("decimal(38,18)").try_cast("bigint")


def to_float(col: Column, source_type: T.DataType | None = None) -> Column:
    """32-bit float (precision is lost on purpose, as in the flat tables)."""
    if isinstance(source_type, (T.FloatType, T.DoubleType) + _INTEGRAL):
        return col.try_cast("float")
    return col.try_cast("double").try_cast("float")


def to_boolean(col: Column, source_type: T.DataType | None = None) -> Column:
    """Boolean. An absent flag stays NULL: absent is not false."""
    if isinstance(source_type, T.BooleanType):
        return col
    return col.try_cast("boolean")


def to_string(col: Column, source_type: T.DataType | None = None) -> Column:
    """Text, unchanged: no trimming, no case folding."""
    if isinstance(source_type, T.StringType):
        return col
    return col.cast("string")


def to_double_array(col: Column, source_type: T.DataType | None = None) -> Column:
    """Coordinates, carried whole as ``array<double>``."""
    if isinstance(source_type, T.ArrayType) and isinstance(source_type.elementType, T.DoubleType):
        return col
    return col.try_cast("array<double>")


CASTS = {
    "int": to_int,
    "bigint": to_bigint,
    "float": to_float,
    "boolean": to_boolean,
    "string": to_string,
    "array<double>": to_double_array,
}


def lenient_cast(col: Column, target: str, source_type: T.DataType | None = None) -> Column:
    """Dispatch to the lenient cast for a target type name."""
    return CASTS[target](col, source_type)


def lenient_cast_sql(expr: str, target: str, source_type: T.DataType | None = None) -> str:
    """The same lenient casts as SQL text, for building wide projections in one call."""
    if target == "int" or target == "bigint":
        if isinstance(source_type, _INTEGRAL):
            return f"try_cast({expr} AS {target.upper()})"
        return f"try_cast(try_cast({expr} AS DECIMAL(38,18)) AS {target.upper()})"
    if target == "float":
        if isinstance(source_type, (T.FloatType, T.DoubleType) + _INTEGRAL):
            return f"try_cast({expr} AS FLOAT)"
        return f"try_cast(try_cast({expr} AS DOUBLE) AS FLOAT)"
    if target == "boolean":
        return expr if isinstance(source_type, T.BooleanType) else f"try_cast({expr} AS BOOLEAN)"
    if target == "string":
        return expr if isinstance(source_type, T.StringType) else f"CAST({expr} AS STRING)"
    if target == "array<double>":
        if isinstance(source_type, T.ArrayType) and isinstance(source_type.elementType, T.DoubleType):
            return expr
        return f"try_cast({expr} AS ARRAY<DOUBLE>)"
    raise ValueError(f"no lenient cast to {target}")
