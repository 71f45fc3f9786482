"""How conversations share their first turns: a trie of all conversation prefixes.

Each task inserts its conversations, batch by batch, into a z-fast trie (see
``fat_trie``) and hands on one row per prefix, so a first turn that a third of
all conversations share leaves a task as one row. Spark adds these rows up by
prefix digest. Sums over subtrees need no walk through the levels: each
conversation stands for the nodes of which it is the smallest member, an
unbroken lower end of its path, and what it shares with smaller ones is counted
at the prefixes above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.fat_trie import FatTrie
from touchline.llm.tables import saved
from touchline.session import ship_library

#: A task's trie is handed on and begun anew when it has so many nodes.
NODES_AT_ONCE = 100_000
#: Groups over which the children of one prefix are dealt where they look up their parent.
SALTS = 16

_WORD = r"[^\x20\x09-\x0D]+"
_ROOT = b"\0" * 16
_NODES = "depth bigint, prefix binary, above binary, n_convs bigint, conv_id bigint"


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every prefix of each conversation, the empty one first, and the words up to there."""
    for batch in batches:
        paths = []
        for turns in batch["turns"].to_pylist():
            path = [_ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
            paths.append(path)
        words = [list(accumulate(counts, initial=0)) for counts in batch["words"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))],
            names=["conv_id", "path", "words"])


def _nodes(trie: FatTrie) -> Iterator[pa.RecordBatch]:
    trie.gather()
    rows = []
    for row in trie.expanded():
        rows.append(row)
        if len(rows) == 50_000:
            yield _as_batch(rows)
            rows = []
    yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                                      names=["depth", "prefix", "above", "n_convs", "conv_id"])


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = FatTrie(_ROOT)
    for batch in batches:
        distinct: dict[tuple[bytes, ...], tuple[int, int]] = {}
        for conv_id, path in zip(batch["conv_id"].to_pylist(), map(tuple, batch["path"].to_pylist())):
            count, least = distinct.get(path, (0, conv_id))
            distinct[path] = count + 1, min(least, conv_id)
        trie.insert(distinct)
        if len(trie) >= NODES_AT_ONCE:
            yield from _nodes(trie)
            trie = FatTrie(_ROOT)
    if trie.root.count or len(trie) > 1:
        yield from _nodes(trie)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each prefix's conversation ids, which come in order; only one id is held at a time."""
    prefix, digest, done = None, None, []
    for batch in batches:
        for end, conv_id in zip(batch["prefix"].to_pylist(), batch["conv_id"].to_pylist()):
            if end == prefix:
                digest.update(b",%d" % conv_id)
                continue
            if digest:
                done.append((prefix, digest.hexdigest()))
            prefix, digest = end, hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())],
                                         names=["prefix", "ends_sha256"])
        done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([prefix], pa.binary()), pa.array([digest.hexdigest()])],
                                         names=["prefix", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (a digest of each prefix) and words (how many each prefix has).

    Only digests of the turns are gathered, never their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    told = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"),
                        F.struct("turn", said.alias("said"), F.regexp_count(text, F.lit(_WORD)).alias("words")).alias("told"))
    if conversations is not None:
        told = told.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    return (told.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
            .select("conv_id", F.col("told.said").alias("turns"), F.col("told.words").alias("words"))
            .mapInArrow(_chain, "conv_id bigint, path array<binary>, words array<bigint>"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct prefixes of the conversations with turns (conv_id, turn, role, text).

    A conversation is its turns in order of ``turn``, null first; turns with the
    same number have some fixed order. A null role or text is empty. Rows
    without a conv_id belong to no conversation. ``conversations`` may name more
    of them (conv_id), which then count even without turns. Other columns are
    not read. A conversation's turns have to fit into one row, as digests.

    Returns one row per prefix, the empty one included, with the conversations
    that begin with it as its members: conv_id (smallest member), depth (number
    of turns), parent_conv_id (that of the prefix without the last turn),
    n_convs, n_children (longer prefixes by one turn), n_leaves (prefixes in its
    subtree that nothing follows), saved_tokens (words in its subtree that would
    not be read again if each turn were read once for all conversations) and
    ends_sha256 (digest of the ids that end here, in order, joined by commas).
    """
    ship_library(turns.sparkSession)
    paths = saved(conversation_paths(turns, conversations), "conversation-paths")
    nodes = saved(paths.select("conv_id", "path").mapInArrow(_grow, _NODES)
                  .groupBy("depth", "prefix", "above")
                  .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")), "prefixes")
    children = nodes.where("depth > 0").groupBy(F.col("above").alias("prefix")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))),
                  "prefixes-with-children")

    # the part of its path that a conversation stands for, and whether nothing follows that
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"),
                                       F.max_by("n_children", "depth").alias("below"))
    shared = "CASE WHEN own_from > depth THEN words[own_from - 1] - words[greatest(depth - 1, 0)] ELSE 0 END"
    sums = (paths.join(own, "conv_id", "left")
            .select(F.expr("coalesce(own_from, size(path))").alias("own_from"), F.expr("int(below <=> 0)").alias("leaf"), "words",
                    F.posexplode("path").alias("depth", "prefix"))
            .groupBy("prefix").agg(F.sum("leaf").alias("n_leaves"), F.sum(F.expr(shared)).alias("saved_tokens")))

    ends = (paths.select(F.element_at("path", -1).alias("prefix"), "conv_id")
            .repartition("prefix").sortWithinPartitions("prefix", "conv_id")
            .mapInArrow(_digest_ends, "prefix binary, ends_sha256 string"))

    # a parent with very many children is looked up in several tasks
    parents = (nodes.where("n_children > 0")
               .select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent_conv_id"),
                       F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (nodes.withColumn("salt", F.pmod(F.xxhash64("prefix"), F.lit(SALTS)).cast("int"))
            .join(parents, ["above", "salt"], "left")
            .join(sums, "prefix").join(ends, "prefix", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
