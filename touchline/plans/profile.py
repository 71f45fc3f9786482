"""A profile of the flat event table: how full and how varied each column is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.raw_zone import latest_file_versions
from touchline.plans.etl import flatten_events
from touchline.session import read_table


def _as_text(field: T.StructField) -> Column:
    """A text that is equal for equal values of the column only; negative zero equals zero."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0).cast(field.dataType)
    elif isinstance(field.dataType, T.ArrayType):
        value = F.transform(value, lambda x: x + F.lit(0.0))
    return value.cast("string").alias(field.name)


def profile_columns(table: DataFrame) -> DataFrame:
    """Rows, filled rows and exact number of different values of every column.

    Columns become rows of (name, value), which are counted by value within
    each task before the shuffle and then by name, so neither a column with
    few values nor one with many lands in one task. Works on columns of plain
    values and of number lists.
    """
    n_rows = table.count()
    values = (table.select(*map(_as_text, table.schema.fields))
              .unpivot([], table.columns, "column_name", "value").where("value IS NOT NULL")
              .groupBy("column_name", "value").agg(F.count("*").alias("n")))
    found = values.groupBy("column_name").agg(F.sum("n").alias("n_filled"), F.count("*").alias("n_distinct"))
    names = table.sparkSession.createDataFrame([(name,) for name in table.columns], "column_name string")
    zero = F.lit(0).cast("bigint")
    return (names.join(found, "column_name", "left")
            .select("column_name", F.lit(n_rows).cast("bigint").alias("n_rows"),
                    F.coalesce("n_filled", zero).alias("n_filled"), F.coalesce("n_distinct", zero).alias("n_distinct")))


def flat_event_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of all 145 columns of the flat event table."""
    return profile_columns(flatten_events(latest_file_versions(read_table(spark, tables_dir, "match_event_rows"))))
