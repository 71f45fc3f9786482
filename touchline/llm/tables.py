"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import new_work_dir


def text_digest(text: Column) -> Column:
    """The SHA-256 digest of a text; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents without those whose id and text digest are a row of ``gone`` (doc_id, digest).

    Ids may be null or repeat: other texts under the same id, or without one, stay.
    """
    gone = gone.select(F.col("doc_id").alias("gone_id"), F.col("digest").alias("gone_digest"))
    same = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (text_digest(docs["text"]) == gone["gone_digest"])
    return docs.join(gone, same, "left_anti")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not the steps
    before it, and gives the planner the result's true size.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
