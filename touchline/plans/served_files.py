"""Served files of one folder: checked, flattened to one table, the broken ones reported."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.json_text import is_one_json_value
from touchline.session import new_work_dir
from touchline.sources.sinks import write_parquet


def checked_json_files(objects: DataFrame, folder: str) -> DataFrame:
    """Text of each served ``.json`` file whose path starts with ``folder``, and whether it is valid JSON."""
    text = F.col("content").cast("string")
    valid = F.coalesce(F.is_valid_utf8(text), F.lit(False)) & is_one_json_value(text)
    return (objects.where(F.col("path").startswith(folder) & F.col("path").endswith(".json"))
            .select("path", text.alias("text"), valid.alias("valid")))


def write_flat_files(spark: SparkSession, files: DataFrame, flatten: Callable[[DataFrame], DataFrame],
                     target: str | None, rejected: str | None, mode: str) -> DataFrame:
    """Write the flat rows of the valid files to ``target``; returns the written table.

    Paths of files that are not valid JSON are written to ``rejected`` and do
    not stop the others. Without a path, a new work folder is used.
    """
    work = new_work_dir(spark, "served-files")
    target, rejected = target or f"{work}/flat", rejected or f"{work}/rejected"
    write_parquet(flatten(files.where("valid")), target, mode)
    write_parquet(files.where("NOT valid").select("path"), rejected, mode)
    return spark.read.parquet(target)
