"""Exact duplicates: texts that are equal character by character.

Copies are folded in three steps, each of which groups by the whole text and
not only by its digest: within each task, within salted groups, and then over
the salts of a digest. A text that makes up much of the corpus therefore leaves
each task as one row, and no task receives all of its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import without_rows
from touchline.session import read_table

#: Groups into which the copies of one text are salted.
SALTS = 16

#: The result of ``exact_duplicates`` over a table ``documents`` with unique ids, in plain SQL.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the copies of every text and name the one that stays, the largest id.

    Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256. A null text counts as empty. Rows without an id count in their
    group but stay only if no row of the group has one; rows that repeat both
    id and text stay or go together. Other columns are not read. Different
    texts with one SHA-256 digest, which nobody has ever found, end the job.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    salted = (rows.withColumn("salt", F.spark_partition_id() % SALTS)
              .groupBy("text_sha256", "salt", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    texts = (salted.repartition("text_sha256")
             .groupBy("text_sha256", "text")
             .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    groups = (texts.groupBy("text_sha256")
              .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
                   F.count("*").alias("texts"))
              .where("group_size > 1 OR texts > 1")
              .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size"))
                          .otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("bigint")))
              .drop("texts")
              # copies of one text are spread over tasks again where they meet the result of their group
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt")
    return (rows.select("doc_id", "text_sha256", salt).join(groups, ["text_sha256", "salt"], "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies of every document."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """The documents without those that copy another one exactly."""
    copies = exact_duplicates(docs).where("NOT kept")
    return without_rows(docs, copies.select("doc_id", F.unhex("text_sha256").alias("digest")))
