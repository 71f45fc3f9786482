"""Passages that stand in more than one place of a corpus, found with suffix arrays.

A passage is repeated if a string of ``length`` bytes of it begins anywhere
else, in the same text or another one. Such strings share their key: their least
gram (by a hash) with the bytes in front of it or behind it, whichever side has
more, which is over half of the string. Each text is cut into pieces, runs of
strings with one key, and pieces meet in the bucket of their key. Only buckets
whose key was taken at more than one place go on. Equal pieces are folded into one that counts for all, and the
bucket's distinct pieces go through a suffix array (see ``suffixes``), whose
neighbours with long enough common prefixes are the repeated strings.

A bucket with very many distinct pieces is dealt over several arrays; strings
that stay alone in theirs are then compared between the arrays by digest. Texts
are compressed where they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shingles import mix
from touchline.llm.suffixes import sorted_windows, window_classes
from touchline.llm.tables import saved
from touchline.session import read_table, ship_library

LENGTH = 200
#: Bytes of a gram; shorter passages use grams of their own length.
GRAM = 16
#: Distinct pieces of one bucket in one suffix array.
PIECES_PER_ARRAY = 2000
#: Bytes of pieces that share a suffix array, unless one bucket has more.
ARRAY_BYTES = 1 << 18
#: Strings of a text that are looked at together, which bounds memory for very long texts.
STEP = 1 << 18

#: Odd numbers by which the words of a longer string are told apart.
_FACTORS = np.random.default_rng(11).integers(1 << 62, 1 << 63, 64, np.uint64) | np.uint64(1)

_KEY = ["row_a", "row_b"]
_PIECES = "row_a bigint, row_b bigint, bucket bigint, piece bigint, start bigint, stop bigint"
_CUT = "bucket bigint, part bigint, piece bigint, weight bigint, content binary"
_FOUND = "bucket bigint, part bigint, piece bigint, first bigint, last bigint, digest binary"


def _digest(content: bytes, size: int) -> bytes:
    return hashlib.blake2b(content, digest_size=size).digest()


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one number; zeros follow the text."""
    word = np.zeros(len(data) + 8, np.uint64)
    word[:len(data)] = np.frombuffer(data, np.uint8)
    for shift in (1, 2, 4):
        word[:-shift] |= word[shift:] << np.uint64(8 * shift)
    return word


def _hashes(word: np.ndarray, size: int, places: np.ndarray | slice) -> np.ndarray:
    """A hash of the ``size`` bytes that begin at each of the places."""
    if size < 8:
        return mix(word[places] & np.uint64((1 << 8 * size) - 1))
    total = word[size - 8:][places]
    for at in range(0, size - 8, 8):
        total = total + word[at:][places] * _FACTORS[at // 8 % len(_FACTORS)]
    return mix(total)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of strings whose key is taken at one place of the text: keys, first starts and starts behind the last."""
    gram = min(GRAM, length)
    width = length - gram + 1
    half = width // 2
    bits = np.uint64((STEP + length).bit_length())
    for at in range(0, len(text) - length + 1, STEP):
        word = _words(text[at:at + STEP + length - 1])
        count = len(word) - 8 - gram + 1
        # the place in the low bits makes the leftmost of equal grams the least
        ranked = _hashes(word, gram, slice(count)) >> bits << bits | np.arange(count, dtype=np.uint64)
        least = _least_in_windows(ranked, width)
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        stops = np.append(starts[1:], len(least))
        places = (least[starts] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        # strings that begin before a turn hold the bytes in front of the gram, the others those behind it
        turns = np.clip(places - half + 1, starts, stops)
        before, behind = turns > starts, turns < stops
        keys = np.zeros((len(starts), 2), np.uint64)
        keys[before, 0] = _hashes(word, gram + half, places[before] - half)
        keys[behind, 1] = ~_hashes(word, gram + half, places[behind])
        used = np.stack([before, behind], axis=1)
        yield (keys[used].view(np.int64), at + np.stack([starts, turns], axis=1)[used],
               at + np.stack([turns, stops], axis=1)[used])


def pieces_of(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Each run of strings with one key: the key, at how many places it was taken, start and stop."""
    for keys, starts, stops in _runs(text, length):
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(firsts[1:], len(keys))
        yield from zip(keys[firsts].tolist(), (ends - firsts).tolist(), starts[firsts].tolist(),
                       (stops[ends - 1] + length - 1).tolist())


def _key_counter(length: int):
    """How often each key is taken in some texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = [keys for text in batch["text"].slice(at, 500) for keys, _, _ in _runs(text.as_py(), length)]
                keys, times = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times.astype(np.int64))], names=["bucket", "times"])
    return run


def _piece_maker(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, found, digests = [], [], []
                for k, text in enumerate(part["text"]):
                    text = text.as_py()
                    pieces = list(pieces_of(text, length))
                    rows += [k] * len(pieces)
                    found += pieces
                    digests += [_digest(text[start:stop], 8) for _, _, start, stop in pieces]
                bucket, _, start, stop = np.array(found, np.int64).reshape(-1, 4).T
                keys = [part[name].take(pa.array(rows, pa.int64())) for name in _KEY]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(bucket), pa.array(np.frombuffer(b"".join(digests), np.int64)), pa.array(start), pa.array(stop)],
                    names=[*_KEY, "bucket", "piece", "start", "stop"])
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, each with its length in front."""
    codec = pa.Codec("zstd")
    for batch in batches:
        packed = [len(text.as_py()).to_bytes(8, "little") + codec.compress(text.as_py(), asbytes=True)
                  for text in batch["text"]]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(packed, pa.binary()))


def _unpack(packed: bytes) -> bytes:
    return pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            rows = []
            for text, wanted in zip(batch["text"].slice(at, 200), batch["wanted"].slice(at, 200)):
                text = _unpack(text.as_py())
                rows += [{**piece, "content": text[piece["start"]:piece["stop"]]} for piece in wanted.as_py()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[name] for row in rows], kind) for name, kind in
                 [("bucket", pa.int64()), ("part", pa.int64()), ("piece", pa.int64()), ("weight", pa.int64()),
                  ("content", pa.binary())]],
                names=["bucket", "part", "piece", "weight", "content"])


def _repeats(pieces: list[tuple], length: int) -> pa.RecordBatch:
    """Runs of repeated strings in some pieces (bucket, part, piece, weight, content), by their first and last start.

    For pieces of a bucket that has several arrays (its part is not null), each
    distinct string comes as a row of its own as well, with its digest.
    """
    data = b"".join(piece[4] for piece in pieces)
    ends = np.cumsum([len(piece[4]) for piece in pieces])
    begins = np.concatenate([[0], ends[:-1]])
    order = sorted_windows(data, ends, length)
    classes = window_classes(data, order, length)
    owner = np.searchsorted(ends, order, side="right")
    weights = np.array([piece[3] for piece in pieces], np.int64)
    repeated = np.bincount(classes, weights[owner])[classes] >= 2
    places = np.sort(order[repeated])
    owners = np.searchsorted(ends, places, side="right")
    cuts = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (np.diff(owners) != 0)])) if len(places) else places
    lasts = np.append(cuts[1:], len(places))[:len(cuts)] - 1
    rows = [(k, a, b, None) for k, a, b in zip(owners[cuts].tolist(), places[cuts].tolist(), places[lasts].tolist())]

    firsts = np.flatnonzero(np.diff(classes, prepend=-1))
    shared = np.array([piece[1] is not None for piece in pieces])[owner[firsts]]
    for k, place in zip(owner[firsts][shared].tolist(), order[firsts][shared].tolist()):
        rows.append((k, place, place, _digest(data[place:place + length], 16)))
    return pa.RecordBatch.from_arrays(
        [*(pa.array([pieces[row[0]][k] for row in rows], pa.int64()) for k in range(3)),
         *(pa.array([row[k] - int(begins[row[0]]) for row in rows], pa.int64()) for k in (1, 2)),
         pa.array([row[3] for row in rows], pa.binary())],
        names=["bucket", "part", "piece", "first", "last", "digest"])


def _finder(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in zip(*(column.to_pylist() for column in batch.columns)):
                if held and piece[:3] == held[-1][:3]:
                    continue  # rows that repeat id and text bring their pieces again
                if size >= ARRAY_BYTES and piece[:2] != held[-1][:2]:
                    yield _repeats(held, length)
                    held, size = [], 0
                held.append(piece)
                size += len(piece[4])
        if held:
            yield _repeats(held, length)
    return run


def _remover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sizes, removed, kept = [], [], []
            for text, found in zip(part["text"], part["found"]):
                text, runs = _unpack(text.as_py()), []
                for span in sorted((x["start"], x["stop"]) for x in found.as_py() or []):
                    if runs and span[0] <= runs[-1]["stop"]:
                        runs[-1]["stop"] = max(runs[-1]["stop"], span[1])
                    else:
                        runs.append({"start": span[0], "stop": span[1]})
                edges = [0, *(x for run in runs for x in run.values()), len(text)]
                sizes.append(len(text))
                removed.append(runs)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2])))
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])


def _repeated_strings(pieces: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings (first and last start) in each distinct piece."""
    distinct = pieces.groupBy("bucket", "piece").agg(
        F.count("*").alias("weight"), F.min(F.struct(*_KEY, "start", "stop")).alias("place"))
    distinct = saved(distinct.select("bucket", "piece", "weight", "place.*"), "distinct-pieces")
    large = (distinct.groupBy("bucket").count().where(F.col("count") > PIECES_PER_ARRAY)
             .select("bucket", F.ceil(F.col("count") / PIECES_PER_ARRAY).alias("parts")))
    wanted = (distinct.join(large, "bucket", "left")
              .withColumn("part", F.pmod("piece", "parts"))
              .groupBy(*_KEY).agg(F.collect_list(F.struct("bucket", "part", "piece", "weight", "start", "stop")).alias("wanted")))
    cut = texts.join(wanted, _KEY).select("text", "wanted").mapInArrow(_cut_out, _CUT)
    found = saved(cut.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "piece")
                  .mapInArrow(_finder(length), _FOUND), "repeated-strings")
    alone = found.where("digest IS NOT NULL")
    between = alone.groupBy("bucket", "digest").count().where("count > 1")
    return (found.where("digest IS NULL").select("bucket", "piece", "first", "last")
            .union(alone.join(between, ["bucket", "digest"]).select("bucket", "piece", "first", "last")))


def without_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also begins elsewhere.

    Returns one row per input row: doc_id, n_bytes, removed (the removed runs
    of the UTF-8 text, start and stop) and kept (the other bytes). All places of
    a repeated string go, its first one too, and what counts is the text as it
    came. A null text counts as empty. Rows are compared whatever their ids, so
    a repeated row repeats its text; ids may be null. Other columns are not read.
    """
    ship_library(docs.sparkSession)
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(docs[id_column].alias("doc_id"), F.xxhash64(docs[id_column], text).alias("row_a"),
                       F.xxhash64(text, docs[id_column]).alias("row_b"), text.cast("binary").alias("text"))
    pieces = rows.select(*_KEY, "text").mapInArrow(_piece_maker(length), _PIECES)
    keys = rows.select("text").mapInArrow(_key_counter(length), "bucket bigint, times bigint")
    shared = keys.groupBy("bucket").agg(F.sum("times").alias("times")).where("times > 1").select("bucket")
    pieces = saved(pieces.join(shared, "bucket"), "shared-pieces")

    packed = rows.mapInArrow(_pack, rows.schema)
    found = (pieces.join(_repeated_strings(pieces, packed.drop("doc_id"), length), ["bucket", "piece"])
             .groupBy(*_KEY)
             .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"),
                                          (F.col("start") + F.col("last") + length).alias("stop"))).alias("found")))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (packed.join(found, _KEY, "left").select("doc_id", "text", "found")
            .mapInArrow(_remover, f"doc_id {kind}, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as a digest, without passages of 200 bytes that stand elsewhere too."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (sum, run) -> sum + run.stop - run.start)").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
