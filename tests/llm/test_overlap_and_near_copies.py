"""Benchmark overlap and near copies against brute force, and where groups are large or words repeat."""

from __future__ import annotations

import random
import re

import pytest

from given_tables import data_dir
from touchline.llm import benchmark_overlap, near_dedup
from touchline.session import read_table


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def _expected_overlap(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        words = _words(text)
        size = min(len(words), 13)
        for k in range(len(words) - size + 1 if words and item_id is not None else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(item_id))
    sizes = {len(window) for window in windows}
    rows = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= ids
        rows.append((doc_id, len(words), len(hit), len(found), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)))
    return rows


def _same(got, expected) -> bool:
    return sorted(map(tuple, got), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overlap_matches_brute_force(spark, scale):
    docs, items = (read_table(spark, data_dir(scale), name) for name in ("documents", "benchmark"))
    expected = _expected_overlap([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert _same(benchmark_overlap.benchmark_overlap(docs, items).collect(), expected)


def test_overlap_where_words_repeat(spark):
    # Tables of numbers and short cycles, made up for the test, with extra columns of the same names.
    docs = [(1, "0 " * 100_000), (2, "0 1 " * 40 + "end"), (3, "1 0 0 " * 9), (4, "0 " * 12), (None, "0 " * 13)]
    items = [(7, "0 " * 100), (8, "0 1 " * 10), (9, "0 0 1 " * 5), (None, "0")]
    got = benchmark_overlap.benchmark_overlap(spark.createDataFrame([(*row, 1) for row in docs], "doc_id bigint, text string, words int"),
                                              spark.createDataFrame([(*row, 1) for row in items], "item_id bigint, text string, item int"))
    assert _same(got.collect(), _expected_overlap(docs, items))


def test_overlap_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} bigint, text string") for name in ("doc_id", "item_id"))
    assert benchmark_overlap.benchmark_overlap(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in benchmark_overlap.benchmark_overlap(docs, items.limit(0)).collect()] == [(1, 2, 0, 0, [], False)]


def _component(sets: list[set]) -> list[int]:
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if label[a] != label[b] and sets[a] and sets[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((label[a], label[b]))
                    label = [low if x == high else x for x in label]
    return label


def test_many_variants_of_one_text(spark, monkeypatch):
    """Few of the pairs are links; what the search in buckets returns stays below the number of texts."""
    monkeypatch.setattr(near_dedup, "BLOCK", 200)
    draw = random.Random(5)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for k in range(600):
        copy = list(base)
        for place in draw.sample(range(200), 5):
            copy[place] = f"x{k}y{place}"
        texts.append(" ".join(copy))
    sets = [{tuple(words[k:k + 4]) for k in range(len(words) - 3)} for words in (text.split() for text in texts)]
    counted = []
    components = near_dedup.connected_components

    def counting(links):
        counted.append(links.count())
        return components(links)

    monkeypatch.setattr(near_dedup, "connected_components", counting)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[k] for k in range(600)] == _component(sets)
    n_pairs_of_blocks, n_buckets = 6, near_dedup.BANDS
    assert counted[1] < 600 * n_pairs_of_blocks + 600 * n_buckets


def test_near_copies_of_every_tenth_document(spark):
    """All links of the documents with an id divisible by 10, found by comparing each with all others."""
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text))
        sets[doc_id] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    links = [(a, b) for a in sets if a % 10 == 0 and sets[a] for b in sets
             if a != b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(links) > 5 and all(got[a] == got[b] for a, b in links)
