"""The best documents for each of a set of items, by a lexical score.

The search is turned round: the items' terms become an inverted index that is
broadcast, and every document's term counts are streamed through it once. Each
task keeps a bounded heap of the best documents per item; the heaps are merged
at the end. Items are taken in blocks, so that an index stays within a size.

The score is a BM25 form in whole numbers: a term that few documents hold
weighs more, and a repeated term counts less each time, the less the longer the
document is.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.session import read_table, ship_library

BEST = 20
#: Bytes of item texts behind one broadcast index.
BLOCK_BYTES = 8 << 20
#: Document scores that a task computes at once.
SCORES_AT_ONCE = 1 << 20

#: Makes terms of a text's bytes: A-Z in lower case, ASCII other than letters and digits to spaces.
_TERM_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if x >= 128 or chr(x).isalnum() else 32 for x in range(256))

#: The result for tables ``documents`` and ``benchmark`` (item_id, text) with unique ids, in plain SQL.
RANKED_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
totals AS (SELECT count(*) AS all_docs, sum(n)::BIGINT AS all_terms FROM lengths),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(all_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, totals GROUP BY term
), asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scores AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * all_docs) // all_terms))))::BIGINT AS score
  FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores QUALIFY rank <= 20
"""


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class Index:
    """For each term, the items that hold it and how often: postings[bounds[t]:bounds[t + 1]]."""

    numbers: dict[bytes, int]
    bounds: np.ndarray
    items: np.ndarray
    times: np.ndarray
    n_items: int

    @classmethod
    def of(cls, texts: list[bytes]) -> Index:
        numbers: dict[bytes, int] = {}
        terms = [[numbers.setdefault(term, len(numbers)) for term in terms_of(text)] for text in texts]
        items = np.repeat(np.arange(len(texts)), [len(x) for x in terms])
        pairs, times = np.unique(np.array([x for found in terms for x in found], np.int64) * len(texts) + items,
                                 return_counts=True)
        bounds = np.searchsorted(pairs, np.arange(len(numbers) + 1) * len(texts))
        return cls(numbers, bounds, pairs % max(len(texts), 1), times, len(texts))


def _counted(texts: pa.Array, numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Document, term and count of each indexed term in some documents, and all documents' numbers of terms."""
    found, owners, lengths = [], [], []
    for k, text in enumerate(texts):
        terms = terms_of(text.as_py() or b"")
        known = [numbers[term] for term in terms if term in numbers]
        found += known
        owners.append(len(known))
        lengths.append(len(terms))
    pairs, counts = np.unique(np.repeat(np.arange(len(owners)), owners) * max(len(numbers), 1) + np.array(found, np.int64),
                              return_counts=True)
    return pairs // max(len(numbers), 1), pairs % max(len(numbers), 1), counts, lengths


def _statistics(index):
    """Documents that hold each term; two more rows count the documents with terms (-1) and their terms (-2)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = index.value.numbers
        held, n_docs, n_terms = np.zeros(len(numbers), np.int64), 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                _, terms, _, lengths = _counted(batch["text"].slice(at, 1000), numbers)
                held += np.bincount(terms, minlength=len(numbers))
                n_docs += np.count_nonzero(lengths)
                n_terms += sum(lengths)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.arange(len(numbers)), [-1, -2])), pa.array(np.append(held, [n_docs, n_terms]))],
            names=["term", "n"])
    return run


def _ranker(index, weights: np.ndarray, n_docs: int, n_terms: int, best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_hand = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(at_hand.n_items)]
        # a score has to reach this to enter an item's heap
        floors = np.ones(at_hand.n_items, np.int64)
        step = max(1, SCORES_AT_ONCE // max(at_hand.n_items, 1))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                ids = batch["doc_id"].slice(at, step).to_pylist()
                docs, terms, counts, lengths = _counted(batch["text"].slice(at, step), at_hand.numbers)
                damping = np.array([12 * (75 + 25 * n * n_docs // n_terms) if n else 0 for n in lengths], np.int64)
                values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + damping[docs]))
                sizes = at_hand.bounds[terms + 1] - at_hand.bounds[terms]
                offsets = np.arange(sizes.sum()) + np.repeat(at_hand.bounds[terms] - (np.cumsum(sizes) - sizes), sizes)
                scores = np.zeros(len(ids) * at_hand.n_items, np.int64)
                np.add.at(scores, np.repeat(docs, sizes) * at_hand.n_items + at_hand.items[offsets],
                          np.repeat(values, sizes) * at_hand.times[offsets])
                scores = scores.reshape(len(ids), at_hand.n_items)
                for doc, item in zip(*map(np.ndarray.tolist, np.nonzero(scores >= floors))):
                    heap, entry = heaps[item], (int(scores[doc, item]), -ids[doc])
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
                    if len(heap) == best:
                        floors[item] = heap[0][0]
        rows = [(item, -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.int64()) for k in range(3)],
                                         names=["item", "doc_id", "score"])
    return run


def _search_block(texts: DataFrame, items: list, best: int) -> DataFrame:
    """The best documents of a bounded number of items, as (item, doc_id, score)."""
    spark = texts.sparkSession
    index = spark.sparkContext.broadcast(Index.of([row["text"].encode() for row in items]))
    counted = texts.select("text").mapInArrow(_statistics(index), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {row["term"]: row["n"] for row in counted.collect()}  # one row per term of the block
    n_docs, n_terms = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(k, 0) + 1)))
                        for k in range(len(index.value.numbers))], np.int64)
    # a row without an id is counted, but cannot be named
    found = (texts.where("doc_id IS NOT NULL")
             .mapInArrow(_ranker(index, weights, n_docs, n_terms, best), "item bigint, doc_id bigint, score bigint"))
    names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(items)],
                                  f"item bigint, item_id {items[0]['kind']}")
    return found.join(F.broadcast(names), "item")


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """Rank the documents (doc_id, text) for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score of the ``best`` documents
    that score above zero, fewer if there are fewer; of equal scores the smaller
    doc_id is first. Null texts have no terms. Documents without an id count in
    the statistics but are not listed; rows that repeat an id are ranked one by
    one. A repeated item row counts once, and another text under the same item_id
    has a ranking of its own. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].cast("binary").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    asked = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    ranked = spark.createDataFrame([], f"item bigint, doc_id bigint, score bigint, item_id {kind}, block int")
    for block in range(blocks):
        rows = (asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                .withColumn("kind", F.lit(kind)).collect())
        if rows:
            ranked = ranked.union(_search_block(texts, rows, best).select("item", "doc_id", "score", "item_id", F.lit(block)))
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
