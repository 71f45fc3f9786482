"""Benchmark passages inside documents, found by a prefix-filtered set join.

An item counts as contained where ``WINDOW`` of its consecutive words stand in
a document in the same order (an item with fewer words: all of them). A window
can only be present where its rarest word is, so one word of each window is
enough to join on: the necessary prefix of its words by rarity. Words are
ranked by how often they occur in all documents. Where such a word is found,
the item is laid over the document at that place; windows that would begin or
end outside the document are left out, and the others are compared word by
word. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import saved, text_digest, without_rows
from touchline.session import read_table

WINDOW = 13
#: A document is contaminated if at least one word in so many is hit.
ONE_WORD_IN = 20

#: What separates words: ASCII other than letters and digits.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """The words of a text, A-Z in lower case."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _GAP)
    return F.filter(parts, lambda word: word != "")


def _windows(items: DataFrame) -> DataFrame:
    """One row per word of each window: item, first (position of the window), at and word (positions in the item).

    Of equal windows of an item only the first one counts, as one is found where the other is.
    """
    length = F.least(F.size("words"), F.lit(WINDOW))
    return (items.withColumn("length", length)
            .withColumn("first", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
            .groupBy("item", "length", F.expr("slice(words, first, length)").alias("window")).agg(F.min("first").alias("first"))
            .select("item", "first", F.posexplode("window").alias("at", "word"))
            .withColumn("at", F.col("at") + F.col("first")))


def _hits() -> Column:
    """Each window of the found items that stands in ``words``, as (item_id, start, length)."""
    return F.expr("""
        flatten(flatten(transform(found, f -> transform(f.shifts, shift -> transform(
            filter(f.firsts, s -> s + shift >= 1 AND s + shift + f.length - 1 <= size(words)
                   AND slice(words, s + shift, f.length) = slice(f.item_words, s, f.length)),
            s -> named_struct('item_id', f.item_id, 'start', s + shift, 'length', f.length))))))""")


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Measure how much of each document stands in benchmark items (item_id, text).

    Returns one row per document: doc_id, n_words, n_hit (words inside an
    occurrence of a window), n_items and item_ids (the items found, sorted as
    strings) and contaminated. Null texts have no words; items without words or
    without an id are never found, rows that repeat an item count once. Rows of
    documents are judged one by one, whatever their id. Other columns are not
    read.
    """
    return _judged(docs, items, id_column, text_column).drop("digest")


def _judged(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The result of ``benchmark_overlap`` with the digest of each text."""
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    items = saved(items.where("item_id IS NOT NULL")
                  .select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words"))
                  .where("size(words) > 0").distinct()
                  .select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words"), "items")
    windows = saved(_windows(items), "windows")

    texts = rows.select(text_digest(F.col("text")).alias("digest"), _words(F.col("text")).alias("words"))
    known = windows.select("word").distinct()
    counts = (texts.select(F.explode("words").alias("word")).join(saved(known, "item-words"), "word", "left_semi")
              .groupBy("word").count())
    rarest = (windows.join(counts, "word", "left").groupBy("item", "first")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")).alias("least"))
              .where("least.count > 0"))
    anchors = saved(rarest.groupBy("item", "least.word", "least.at").agg(F.collect_list("first").alias("firsts")),
                    "anchors")

    # an item's words come once for all places where it is laid over a document
    places = (texts.select("digest", F.posexplode("words").alias("place", "word")).join(anchors, "word")
              .groupBy("digest", "item", "firsts").agg(F.collect_set(F.col("place") + 1 - F.col("at")).alias("shifts")))
    found = (places.join(items, "item")
             .groupBy("digest")
             .agg(F.collect_list(F.struct("item_id", "shifts", "firsts", F.col("words").alias("item_words"),
                                          F.expr(f"least(size(words), {WINDOW})").alias("length"))).alias("found")))
    judged = (rows.select("doc_id", text_digest(F.col("text")).alias("digest"), _words(F.col("text")).alias("words"))
              .join(saved(found, "found"), "digest", "left")
              .select("doc_id", "digest", F.size("words").alias("n_words"), F.coalesce(_hits(), F.array()).alias("hits")))
    covered = F.expr("size(array_distinct(flatten(transform(hits, h -> sequence(h.start, h.start + h.length - 1)))))")
    return (judged.select("doc_id", "digest", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"),
                          F.array_sort(F.array_distinct("hits.item_id")).alias("item_ids"))
            .select("doc_id", "digest", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
                    F.expr(f"n_hit > 0 AND {ONE_WORD_IN} * n_hit >= n_words").alias("contaminated")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        "contaminated")


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated by the benchmark items."""
    return without_rows(docs, _judged(docs, items).where("contaminated").select("doc_id", "digest").distinct())
