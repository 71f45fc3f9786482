"""Byte-level BPE: texts to token ids and back, exactly as merging by rank would.

A piece of text is encoded from left to right by its longest matching tokens,
found in the trie of an Aho-Corasick automaton over its bytes. A token may
follow another only if merging their joined bytes would leave that very pair;
where it may not, the search steps back to the next shorter token. Each
position is given up at most once, so the time is linear in the piece's length,
and the one sequence in which all neighbours fit is what the merges produce.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from touchline.llm.remembered import Remembered
from touchline.session import read_table, ship_library

#: Splits a text into the pieces that are encoded one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The file of ranks in a folder of tokenizers.
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces and pairs of tokens whose results a task remembers.
REMEMBERED = 150_000
#: Characters from which on the pieces of a text are not listed at once.
LONG_TEXT = 1 << 20


class ByteBpe:
    """Encoder and decoder for a vocabulary given as rank of each token's bytes.

    Every single byte must be a token. Ids are packed as little-endian unsigned
    32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._packed = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
        self._parts = {rank: self._split(token) for token, rank in ranks.items()}
        self._usable = {token.decode("latin-1"): rank for token, rank in ranks.items()
                        if len(token) == 1 or self._parts[rank]}
        self._longest = max(map(len, self._usable))
        self._matches = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in sorted(self._usable, key=len, reverse=True):
            self._matches.add_word(token)
        self._fits = Remembered(self._neighbours_hold, REMEMBERED)
        self._pieces = Remembered(self._encode_piece, REMEMBERED)
        self._split_text = regex.compile(PIECES)

    @classmethod
    def from_lines(cls, lines: bytes) -> ByteBpe:
        """From the text of a rank file: a token in base64 and its rank on each line."""
        pairs = (line.split() for line in lines.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _split(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a single byte."""
        parts = [token[k:k + 1] for k in range(len(token))]
        own = self.ranks[token]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda k: self.ranks.get(parts[k] + parts[k + 1], own))
            if self.ranks.get(parts[best] + parts[best + 1], own) >= own:
                return None  # no merge leads to this token, so it never occurs
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _neighbours_hold(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of two tokens would leave just these two.

        Undo the latest merges at the border one by one. What then meets there must not merge before them.

        Of equal ranks the leftmost merges first, so a merge within ``right``
        gives way to an equal one across the border, and one within ``left`` does not.
        """
        left, right = pair
        before = len(self.ranks)
        while True:
            across = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            if across is not None and across < before:
                return False
            a, b = self._parts[left], self._parts[right]
            if a and (left > right or not b):
                before, left = left, a[1]
            elif b:
                before, right = right + 1, b[0]
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return self._packed[whole]
        text, n = data.decode("latin-1"), len(data)
        untried = [-1] * n  # by position, the longest length not tried yet
        ids: list[int] = []
        starts: list[int] = []
        at = 0
        while at < n:
            length = untried[at]
            if length < 0:
                length = self._matches.longest_prefix(text[at:at + self._longest])
            while length:
                rank = self._usable.get(text[at:at + length])
                if rank is not None and (not ids or self._fits[ids[-1], rank]):
                    break
                length -= 1
            if length:
                untried[at] = length - 1
                ids.append(rank)
                starts.append(at)
                at += length
            else:
                untried[at] = 0
                ids.pop()
                at = starts.pop()
        return b"".join(map(self._packed.__getitem__, ids))

    def encode(self, text: str) -> bytes:
        """The packed token ids of a text."""
        if len(text) < LONG_TEXT:
            pieces = self._split_text.findall(text)
        else:
            pieces = (found[0] for found in self._split_text.finditer(text))
        return b"".join(map(self._pieces.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))


@functools.lru_cache(maxsize=2)
def _codec(lines: bytes) -> ByteBpe:
    return ByteBpe.from_lines(lines)


def _with_columns(df: DataFrame, ranks: bytes, *steps: tuple[str, str, Callable]) -> DataFrame:
    """Add binary columns, each computed from an earlier one: (source, target, method of the codec)."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for source, target, convert in steps:
                    values = pa.array([convert(codec, x) for x in part[source].to_pylist()], pa.binary())
                    part = part.append_column(target, values)
                yield part

    return df.mapInArrow(run, StructType([*df.schema, *(StructField(step[1], BinaryType()) for step in steps)]))


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


_ENCODE = ("text", "ids", ByteBpe.encode)
_DECODE = ("ids", "decoded", ByteBpe.decode)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    ship_library(docs.sparkSession)
    return docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))


def encode(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts: (doc_id, ids) for each row, ids being packed 32-bit integers.

    Special tokens have no meaning: their strings are encoded as ordinary text.
    A null text counts as empty and has no ids. Null and repeated row ids are
    passed on as they are; other columns are not read.
    """
    return _with_columns(_texts(docs, id_column, text_column), ranks, _ENCODE).select("doc_id", "ids")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add the column ``decoded``, the bytes that the packed ``ids`` of each row stand for."""
    ship_library(tokens.sparkSession)
    return _with_columns(tokens, ranks, _DECODE)


def token_digests(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each text and decode its ids again, in one pass.

    Returns the number of tokens and digests of the packed ids and of the
    decoded bytes. Null texts and ids are treated as in ``encode``.
    """
    return _with_columns(_texts(docs, id_column, text_column), ranks, _ENCODE, _DECODE).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token digests of every document."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_ranks())
