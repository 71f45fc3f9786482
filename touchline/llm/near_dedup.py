"""Near-duplicate documents: word shingles, similarity sketches, exact confirmation.

Two documents are linked when their sets of word shingles overlap by at least
``SIMILARITY`` of their union. Documents with equal sets are first folded into
one, and each set has a number, in the order of ids. Sketches (see ``shingles``)
are cut into bands; documents that agree in a whole band share a bucket. Within
a bucket everyone is compared with the bucket's smallest number, so a group of
copies costs a number of comparisons in proportion to its size. Buckets whose
documents are not all connected by that are looked through in blocks of bounded
size: pairs that the sketches cannot rule out are compared right there, and only
links between groups that were still apart come back, fewer than there are
documents. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.shingles import band_keys, shingle_sets, sketch
from touchline.llm.tables import saved, text_digest, without_rows
from touchline.session import read_table, ship_library

#: Words of a shingle.
WORDS = 4
#: Least share of the union of two sets that both have, in percent.
SIMILARITY = 80
#: A sketch of BANDS * BAND_SIZE coordinates makes the buckets: a pair at the least
#: similarity shares none of them with a chance of 3 in a million.
BANDS, BAND_SIZE = 32, 5
#: A longer sketch rules pairs out: those that agree in fewer of its first coordinates,
#: or in fewer of all, than a pair at the least similarity does once in a million.
FIRST_COORDINATES, ALL_COORDINATES = 256, 1024
LEAST_OF_FIRST, LEAST_OF_ALL = 173, 757
#: Documents of one bucket that a task compares with each other at once.
BLOCK = 1000

_SKETCHED = "doc_id bigint, digest binary, n_shingles bigint, set_key binary, bands array<bigint>"
_LONG_SKETCHED = "vertex bigint, sketch binary, keys binary, packed binary, n_bytes bigint"


def _sketcher(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = list(shingle_sets(part["text"].to_pylist(), words))
                full = [k for k, x in enumerate(sets) if len(x)]
                rows = sketch([sets[k] for k in full], BANDS * BAND_SIZE)
                digests, bands = [None] * len(sets), [None] * len(sets)
                for k, key in zip(full, band_keys(rows, BANDS)):
                    digests[k] = hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest()
                    bands[k] = key
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["digest"], pa.array([len(x) for x in sets], pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "digest", "n_shingles", "set_key", "bands"])
    return run


def _long_sketcher(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = list(shingle_sets(part["text"].to_pylist(), words))
                rows = sketch(sets, ALL_COORDINATES).astype(np.uint8)
                keys = band_keys(sketch(sets, BANDS * BAND_SIZE), BANDS)
                packed = [codec.compress(text.as_py(), asbytes=True) for text in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["vertex"], *(pa.array([x.tobytes() for x in values], pa.binary()) for values in (rows, keys)),
                     pa.array(packed, pa.binary()), pc.binary_length(part["text"]).cast(pa.int64())],
                    names=["vertex", "sketch", "keys", "packed", "n_bytes"])
    return run


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have enough in common."""
    if 100 * min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILARITY * (len(a) + len(b) - common)


def _confirmer(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = {}
                for side in ("u", "v"):
                    texts.update(zip(part[side].to_pylist(), part[f"{side}_text"].to_pylist()))
                sets = dict(zip(texts, shingle_sets(list(texts.values()), words)))
                linked = [_similar(sets[u], sets[v]) for u, v in zip(part["u"].to_pylist(), part["v"].to_pylist())]
                yield pa.RecordBatch.from_arrays([part["u"], part["v"]], names=["u", "v"]).filter(pa.array(linked))
    return run


def _joining_links(words: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of a bucket, or within one, that join groups which are still apart.

        A pair that shares several buckets is looked at only in its first one.
        """
        bucket, blocks = rows["bucket"].iloc[0], rows["own"].to_numpy()
        within = rows["low"].iloc[0] == rows["high"].iloc[0]
        keys = np.frombuffer(b"".join(rows["keys"]), np.int64).reshape(-1, BANDS)
        marks = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, ALL_COORDINATES)
        first = np.ascontiguousarray(marks[:, :FIRST_COORDINATES])
        ids, component = rows["vertex"].to_numpy(), rows["component"].to_numpy().copy()
        codec, packed, sizes = pa.Codec("zstd"), rows["packed"].to_numpy(), rows["n_bytes"].to_numpy()

        @cache
        def shingles(k: int) -> np.ndarray:
            return next(shingle_sets([codec.decompress(packed[k], int(sizes[k]), asbytes=True)], words))

        links = []
        for k in range(len(rows) - 1):
            other = np.flatnonzero((component[k + 1:] != component[k]) & (within | (blocks[k + 1:] != blocks[k]))) + k + 1
            near = other[np.count_nonzero(first[other] == first[k], axis=1) >= LEAST_OF_FIRST]
            agreeing = np.count_nonzero(marks[near] == marks[k], axis=1)
            near = near[np.argsort(-agreeing, kind="stable")][:np.count_nonzero(agreeing >= LEAST_OF_ALL)]
            near = near[keys[near, (keys[near] == keys[k]).argmax(axis=1)] == bucket]
            for j in near.tolist():
                if component[j] != component[k] and _similar(shingles(k), shingles(j)):
                    component[component == component[j]] = component[k]
                    links.append((min(ids[k], ids[j]), max(ids[k], ids[j])))
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The pairs (u, v) whose full sets are similar enough."""
    for side in ("u", "v"):
        pairs = pairs.join(texts.select(F.col("vertex").alias(side), F.col("text").alias(f"{side}_text")), side)
    return pairs.select("u", "v", "u_text", "v_text").mapInArrow(_confirmer(words), "u bigint, v bigint")


def _text(column: Column) -> Column:
    return F.coalesce(column, F.lit("")).cast("binary")


def near_duplicates(docs: DataFrame, words: int = WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the documents that are linked, directly or through others.

    Returns one row per input row: doc_id, n_shingles (size of its set),
    component_id (smallest id of its group) and kept (whether it is that one).
    A null text counts as empty; texts without words are linked with nothing.
    A row without an id cannot stand for a group: it has no component and is
    kept. Rows that repeat an id are grouped by their own texts. Other columns are
    not read.
    """
    return _grouped(docs, words, id_column, text_column).drop("digest")


def _grouped(docs: DataFrame, words: int = WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The result of ``near_duplicates`` with the digest of each text."""
    ship_library(docs.sparkSession)
    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), text_digest(docs[text_column]).alias("digest"),
                       _text(docs[text_column]).alias("text"))
    everyone = saved(rows.mapInArrow(_sketcher(words), _SKETCHED), "sketches")

    sets = (everyone.where("doc_id IS NOT NULL AND n_shingles > 0")
            .groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))
    # ids can repeat with other texts, the numbers cannot; the smallest of a group has its smallest id
    sets = saved(sets.repartitionByRange("doc_id", "set_key").sortWithinPartitions("doc_id", "set_key")
                 .withColumn("vertex", F.monotonically_increasing_id()), "sets")
    folded = everyone.join(sets, ["doc_id", "set_key"])
    members = folded.select("vertex", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("vertex").alias("first"), F.max("vertex").alias("last"))
    members = saved(members.join(shared.where("first < last").drop("last"), "bucket"), "buckets")

    wanted = (folded.select("vertex", "doc_id", "digest").join(members.select("vertex").distinct(), "vertex", "left_semi")
              .groupBy("vertex").agg(F.min(F.struct("doc_id", "digest")).alias("row"))
              .select("vertex", "row.doc_id", "row.digest"))
    texts = saved(rows.join(wanted, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"]).select("vertex", "text"),
                  "texts")
    pairs = members.where("first < vertex").select(F.col("first").alias("u"), F.col("vertex").alias("v")).distinct()
    links = saved(_confirmed(pairs, texts, words), "links")
    groups = connected_components(links)

    labelled = saved(
        members.join(groups, "vertex", "left")
        .select("bucket", "vertex", F.coalesce("component", "vertex").alias("component")), "labelled")
    mixed = (labelled.groupBy("bucket")
             .agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("size"))
             .where("a < b").select("bucket", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    unsettled = labelled.join(mixed, "bucket")
    sketches = (texts.join(unsettled.select("vertex").distinct(), "vertex", "left_semi").select("vertex", "text")
                .mapInArrow(_long_sketcher(words), _LONG_SKETCHED))
    # each pair of a bucket's blocks meets in one group; a small bucket is one group
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks"))
    blocks = (unsettled.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("bucket", "vertex", "component", "own", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"))
              .join(saved(sketches, "long-sketches"), "vertex"))
    more = blocks.groupBy("bucket", "low", "high").applyInPandas(_joining_links(words), "u bigint, v bigint")
    groups = connected_components(groups.toDF("u", "v").union(more))

    firsts = sets.select(F.col("vertex").alias("component"), F.col("doc_id").alias("component_id"))
    named = (sets.join(groups.join(firsts, "component"), "vertex", "left")
             .select("set_key", F.coalesce("component_id", "doc_id").alias("component_id")))
    return (everyone.select("doc_id", "digest", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "digest", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies of others: the smallest id of each group stays.

    Rows that repeat an id and its text stay or go together; other texts under
    the same id, or without one, are judged on their own. Null texts stay.
    """
    return without_rows(docs, _grouped(docs).where("NOT kept").select("doc_id", "digest").distinct())
