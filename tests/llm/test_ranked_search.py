"""Ranked search against SQL on whole tables, and on small made-up rows."""

from __future__ import annotations

import pytest

from given_tables import data_dir, duck_views
from touchline.llm import ranked_search


@pytest.mark.parametrize("block_bytes", [8 << 20, 2000])
def test_matches_sql(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    got = ranked_search.documents_for_benchmark(spark, data_dir("sf0.001")).collect()
    expected = duck_views("sf0.001").execute(ranked_search.RANKED_SEARCH_SQL).fetchall()
    assert len(expected) > 200 and sorted(map(tuple, got)) == sorted(expected)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(3, "Red fish!", 1), (2, "red FISH", 1), (2, "red", 1), (None, "red fish", 1), (5, None, 1), (6, "", 1), (7, "blue", 1),
         (8, "stone " * 5000, 1)], "doc_id bigint, text string, score int")
    items = spark.createDataFrame([("a", "red fish"), ("a", "red fish"), ("b", "Blue"), ("b", "stone"), ("c", None), (None, "blue")],
                                  "item_id string, text string")
    got = [(r.item_id, r.rank, r.doc_id) for r in ranked_search.ranked_search(docs, items).collect()]
    assert sorted(got, key=str) == sorted([("a", 1, 2), ("a", 2, 3), ("a", 3, 2), ("b", 1, 7), ("b", 1, 8), (None, 1, 7)], key=str)
    assert [r.rank for r in ranked_search.ranked_search(docs, items.where("item_id = 'a'"), best=1).collect()] == [1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "red")], "item_id bigint, text string")
    assert ranked_search.ranked_search(docs, items.limit(0)).collect() == []
    assert ranked_search.ranked_search(docs.limit(0), items).collect() == []
