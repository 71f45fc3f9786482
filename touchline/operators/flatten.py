"""Declarative flattening of nested records.

A spec is an ordered list of :class:`Field` entries, each naming a dotted
source path, the output type and the output column. One spec yields both the
read schema for raw JSON (so no inference pass is needed and only the listed
leaves are parsed) and the single ``select`` that flattens a nested frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.casts import lenient_cast, lenient_cast_sql


@dataclass(frozen=True)
class Field:
    """One output column: ``path`` in the nested record, target ``type``, output ``name``."""

    path: str
    type: str
    name: str


def _leaf_read_type(target: str, typed: bool = False) -> T.DataType:
    # Text mode reads every scalar as text and casts afterwards, so quoted
    # numbers and flags survive. Typed mode reads numbers as wide decimals
    # (which also accept quoted numbers), flags as booleans and text as
    # text: Spark parses these without rendering each value back to text,
    # which is many times faster. Coordinates are numbers in both modes.
    if target == "array<double>":
        return T.ArrayType(T.DoubleType())
    if not typed:
        return T.StringType()
    if target in ("int", "bigint", "float"):
        return T.DecimalType(38, 18)
    if target == "boolean":
        return T.BooleanType()
    return T.StringType()


def _alias_paths(path: str, aliases: dict[str, str] | None) -> list[str]:
    out = []
    for src, alt in (aliases or {}).items():
        if path == src or path.startswith(src + "."):
            out.append(alt + path[len(src):])
    return out


def read_schema(spec: list[Field], extra: dict[str, T.DataType] | None = None,
                aliases: dict[str, str] | None = None, typed: bool = False,
                text_paths: frozenset[str] = frozenset()) -> T.StructType:
    """Nested read schema holding exactly the leaves the spec uses.

    ``aliases`` maps a path prefix to another name the same field may carry
    in some files; both names are read. ``typed`` picks the leaf types (see
    :func:`_leaf_read_type`); ``text_paths`` are leaves that hold text in the
    files whatever their output type, and are always read as text.
    """
    tree: dict = {}
    for f in spec:
        for path in [f.path, *_alias_paths(f.path, aliases)]:
            node = tree
            parts = path.split(".")
            for p in parts[:-1]:
                node = node.setdefault(p, {})
                if not isinstance(node, dict):
                    raise ValueError(f"path {path} goes through a leaf")
            node[parts[-1]] = (T.StringType() if f.path in text_paths
                               else _leaf_read_type(f.type, typed))
    for name, dtype in (extra or {}).items():
        tree[name] = dtype

    def build(node: dict) -> T.StructType:
        return T.StructType([
            T.StructField(k, build(v) if isinstance(v, dict) else v, True) for k, v in node.items()
        ])

    return build(tree)


def _resolve(schema: T.StructType, path: str) -> T.DataType | None:
    dtype: T.DataType = schema
    for part in path.split("."):
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    return dtype


def _column(path: str) -> Column:
    parts = path.split(".")
    col = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        col = col.getField(p)
    return col


def field_column(df_schema: T.StructType, f: Field, aliases: dict[str, str] | None = None) -> Column:
    """Flat column for one field; a path absent from the schema gives a typed NULL.

    When the field is present under its own name and under an alias, the
    first non-NULL of the two is taken.
    """
    found = []
    for path in [f.path, *_alias_paths(f.path, aliases)]:
        dtype = _resolve(df_schema, path)
        if dtype is not None:
            found.append(lenient_cast(_column(path), f.type, dtype))
    if not found:
        return F.lit(None).cast(f.type).alias(f.name)
    col = found[0] if len(found) == 1 else F.coalesce(*found)
    return col.alias(f.name)


def _quoted(path: str) -> str:
    return ".".join(f"`{p}`" for p in path.split("."))


def field_sql(df_schema: T.StructType, f: Field, aliases: dict[str, str] | None = None) -> str:
    """SQL text of :func:`field_column` (same resolution and casts)."""
    found = []
    for path in [f.path, *_alias_paths(f.path, aliases)]:
        dtype = _resolve(df_schema, path)
        if dtype is not None:
            found.append(lenient_cast_sql(_quoted(path), f.type, dtype))
    if not found:
        expr = f"CAST(NULL AS {f.type.upper()})"
    elif len(found) == 1:
        expr = found[0]
    else:
        expr = f"coalesce({', '.join(found)})"
    return f"{expr} AS `{f.name}`"


def flatten(df: DataFrame, spec: list[Field], aliases: dict[str, str] | None = None,
            keep: list[str] | None = None) -> DataFrame:
    """Project a nested frame to the spec's flat columns, one row out per row in.

    A NULL parent struct gives NULL leaves and keeps the row. ``keep`` names
    extra top-level columns carried after the spec's columns. The projection
    is built as SQL text and sent in one call, so a wide spec costs one
    round trip to the JVM rather than several per column.
    """
    schema = df.schema
    exprs = [field_sql(schema, f, aliases) for f in spec]
    exprs += [f"`{k}`" for k in (keep or [])]
    return df.selectExpr(*exprs)
