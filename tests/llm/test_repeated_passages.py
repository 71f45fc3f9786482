"""Repeated passages against a count of all strings, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from given_tables import data_dir
from touchline.llm import repeated_passages
from touchline.llm.suffixes import sorted_windows, window_classes
from touchline.session import read_table


def _expected(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(text[k:k + length] for text in texts for k in range(len(text) - length + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if counts[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(1 for k, x in enumerate(gone) if x and (k == 0 or not gone[k - 1]))
        out.append((doc_id, len(text), sum(gone), runs, bytes(x for x, g in zip(text, gone) if not g)))
    return out


def _got(docs, length: int) -> list[tuple]:
    return [(r.doc_id, r.n_bytes, sum(x.stop - x.start for x in r.removed), len(r.removed), bytes(r.kept))
            for r in repeated_passages.without_repeats(docs, length).collect()]


def _odd_rows() -> list[tuple]:
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 8))) for _ in range(60)]
    texts = [" ".join(draw.choice(words) for _ in range(80)) for _ in range(25)]
    shared = " ".join(words)[:90]
    rows = [(k, text) for k, text in enumerate(texts)]
    rows += [(100 + k, text[:draw.randint(0, 200)] + shared + text[200:]) for k, text in enumerate(texts)]
    rows += [(200, None), (201, ""), (202, "short"), (203, "a" * 500), (204, "ab" * 300), (205, "a" * 39 + "b"), (1, texts[1]),
             (1, "another text under the same id " * 2), (None, texts[2]), (None, "without an id, and only here " + words[0])]
    return rows


@pytest.mark.parametrize("pieces_per_array", [2000, 2])
def test_matches_a_count_of_all_strings(spark, monkeypatch, pieces_per_array):
    monkeypatch.setattr(repeated_passages, "PIECES_PER_ARRAY", pieces_per_array)
    rows = _odd_rows()
    docs = spark.createDataFrame([(*row, "x", None) for row in rows], "doc_id bigint, text string, kept string, piece string")
    assert sorted(_got(docs, 40), key=str) == sorted(_expected(rows, 40), key=str)


def test_long_texts_are_cut_into_steps(monkeypatch):
    monkeypatch.setattr(repeated_passages, "STEP", 64)
    text = bytes(random.Random(1).choice(b"abc") for _ in range(1000))
    pieces = list(repeated_passages.pieces_of(text, 20))
    starts = [k for _, _, start, stop in pieces for k in range(start, stop - 19)]
    assert starts == list(range(len(text) - 19))


def test_texts_that_share_a_phrase_only_do_not_meet():
    draw = random.Random(3)

    def made_up(size):
        return bytes(draw.choices(b"abcdefgh ", k=size))

    def keys(text):
        return {key for key, *_ in repeated_passages.pieces_of(text, 200)}

    for _ in range(20):
        phrase = made_up(100)
        first, second = (made_up(300) + phrase + made_up(300) for _ in range(2))
        assert not keys(first) & keys(second)
        assert keys(first) & keys(made_up(50) + first[200:420])


def test_no_documents(spark):
    assert _got(spark.createDataFrame([], "doc_id string, text string"), 40) == []


def test_whole_table(spark):
    docs = read_table(spark, data_dir("odd"), "documents")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(_got(docs, 200), key=str) == sorted(_expected(rows, 200), key=str)


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00a\xff"])
def test_windows_in_order(alphabet):
    draw = random.Random(7)
    for _ in range(200):
        length = draw.choice([1, 3, 8])
        texts = [bytes(draw.choice(alphabet) for _ in range(draw.randint(1, 30))) for _ in range(draw.randint(1, 6))]
        data, ends = b"".join(texts), np.cumsum([len(text) for text in texts])
        order = sorted_windows(data, ends, length)
        found = [data[k:k + length] for k in order.tolist()]
        assert found == sorted(text[k:k + length] for text in texts for k in range(len(text) - length + 1))
        assert len(set(window_classes(data, order, length).tolist())) == len(set(found))
