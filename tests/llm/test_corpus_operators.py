"""The corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import itertools
import random

import pytest
import tiktoken

from given_tables import data_dir, duck_views
from touchline.llm import (
    benchmark_overlap,
    byte_bpe,
    exact_dedup,
    html_text,
    licences,
    near_dedup,
    personal_data,
    secrets,
    toxicity,
    url_rules,
)

DOCS = "doc_id bigint, text string, keep_id string, kept string"
LONG = "word " * 30_000


def _words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, long and repeated texts, a repeated row, and extra columns whose names clash."""
    texts = [None, "", "same text here now", "same text here now", LONG, LONG, " \t\n"]
    rows = [(k, text, "x", None) for k, text in enumerate(texts)] + [(2, texts[2], "x", None), (None, "no id", "x", None)]
    return spark.createDataFrame(rows, DOCS)


def test_exact_copies(spark, odd_docs):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(odd_docs).collect()}
    assert got == {(0, 1, 2, False), (1, 1, 2, True), (2, 3, 3, False), (3, 3, 3, True), (4, 5, 2, False),
                   (5, 5, 2, True), (6, 6, 1, True), (None, None, 1, True)}
    kept = exact_dedup.keep_one_copy(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 3, 5, 6]


def test_only_the_copied_or_contaminated_rows_go(spark):
    passage = " ".join(_words(20, 3))
    docs = spark.createDataFrame([(None, "a copy"), (1, "a copy"), (None, "only here"), (2, "a copy"), (1, "other text"),
                                  (None, None)], "doc_id bigint, text string")
    kept = [(None, "only here"), (2, "a copy"), (1, "other text"), (None, None)]
    assert sorted(map(tuple, exact_dedup.keep_one_copy(docs).collect()), key=str) == sorted(kept, key=str)
    docs = spark.createDataFrame([(None, passage), (None, "clean"), (3, passage), (3, "clean too"), (None, None)],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(7, passage)], "item_id bigint, text string")
    left = benchmark_overlap.without_contaminated(docs, items).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(None, "clean"), (3, "clean too"), (None, None)], key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exact_copies_match_sql(spark, scale):
    got = exact_dedup.document_copies(spark, data_dir(scale)).collect()
    expected = duck_views(scale).execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_near_copies_match_brute_force(spark):
    base = _words(120, 1)
    texts = []
    for k in range(60):  # copies with more and more words changed
        draw, copy = random.Random(k), list(base)
        for place in draw.sample(range(120), k // 8):
            copy[place] = f"new{k}x{place}"
        texts.append(" ".join(copy))
    texts += [" ".join(_words(50, k)) for k in range(2, 20)] + ["a b", "A  b", "a", "", None]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, words=4).collect()}
    assert got == {k: (len(sets[k]), label[k], label[k] == k) for k in range(len(texts))}


def test_near_copies_of_odd_rows(spark, odd_docs):
    got = near_dedup.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {(r.doc_id, r.component_id) for r in got} == {
        (0, 0), (1, 1), (2, 2), (3, 2), (4, 4), (5, 4), (6, 6), (None, None)}


def test_near_copies_under_a_repeated_id(spark):
    texts = [_words(60, k) for k in range(4)]
    rows = [(k, " ".join(text)) for k, text in enumerate(texts)] + [(9, " ".join([*text, "end"])) for text in texts]
    docs = spark.createDataFrame([*rows, (9, "only here")], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect())
    assert got == [(0, 0), (1, 1), (2, 2), (3, 3), (9, 0), (9, 1), (9, 2), (9, 3), (9, 9)]
    kept = near_dedup.keep_one_of_each_group(docs).collect()
    assert sorted(map(tuple, kept)) == [*rows[:4], (9, "only here")]


def test_benchmark_overlap(spark):
    item = _words(20, 3)
    docs = spark.createDataFrame([
        (1, " ".join(_words(30, 4) + item[2:16] + _words(30, 5))), (2, " ".join(item[:12])), (3, "Short, ITEM!"), (4, None),
        (5, " ".join(_words(600, 6) + item))], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "short item"), (9, ""), (10, None), (7, " ".join(item))],
                                  "item_id bigint, text string")
    got = {r.doc_id: tuple(r)[1:] for r in benchmark_overlap.benchmark_overlap(docs, items).collect()}
    assert got == {1: (74, 14, 1, ["7"], True), 2: (12, 0, 0, [], False), 3: (2, 2, 1, ["8"], True),
                   4: (0, 0, 0, [], False), 5: (620, 20, 1, ["7"], False)}


def test_tokens_equal_those_of_the_tokenizer_library():
    codec = byte_bpe.ByteBpe.from_lines(byte_bpe.read_ranks())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=codec.ranks, special_tokens={})
    draw = random.Random(5)
    for _ in range(3000):
        letters = draw.choice(["the ing", "aeiou", "你好\U0001f600x", " \n\t", "012=-_", "ABCabc'st"])
        text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 60)))
        ids = codec.encode(text)
        assert list(memoryview(ids).cast("I")) == other.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_secrets_are_placed(spark):
    # invented credentials
    text = "é password = 'abcDEF123456' and AKIAABCDEFGHIJKLMN, 0123456789abcdef0 token=short"
    found = secrets.find_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).collect()
    assert [(s.kind, text[s.start:s.end]) for s in found[0].spans] == [
        ("assign", "password = 'abcDEF123456"), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef0")]
    assert found[1].spans == []


def test_random_strings_are_told_from_structured_ones(spark):
    # invented strings
    draw = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = ["".join(draw.choice(letters) for _ in range(40)) + "a1" for _ in range(20)] + ["zzzz1111" * 6] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    random_ones = {r.doc_id for r in secrets.find_secrets(docs).collect() if r.spans}
    assert len(random_ones & set(range(20))) >= 17 and not random_ones & set(range(20, 40))


def test_personal_data_is_found_by_format_and_context(spark):
    # invented addresses and numbers
    texts = [f"ö contact address: user{k}@example.org end" for k in range(12)]
    texts += ["contact address: 88431-77 end", "ip 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, +49 (30) 123-4567", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert got[0] == [("email", "user0@example.org")]
    assert got[12] == [("context", "88431-77")]
    assert got[13] == [("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert got[14] == []


def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    chain = toxicity.train_on(docs, labels.where("doc_id % 4 > 0"))
    held = toxicity.toxicity(docs, chain).join(labels.where("doc_id % 4 = 0").withColumnRenamed("toxic", "label"), "doc_id")
    rows = held.collect()
    toxic = [r for r in rows if r.label == 1]
    assert sum(r.toxic for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.toxic for r in rows if r.label == 0) <= 0.02 * (len(rows) - len(toxic))


def test_toxicity_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert toxicity.without_toxic(odd_docs, labels).count() == odd_docs.count()


def test_url_rules(spark):
    urls = ["http://A.example.org/es/1?x", "https://example.org/en/12", "ftp://example.org", "http://notexample.org/es/", None,
            "no scheme", "http://x.com/de/#a", "http://x.net/?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = spark.createDataFrame(url_rules.WEB_RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
                   2: ("example.org", "", None, "allow"), 3: ("notexample.org", "/es/", "org/", "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("x.com", "/de/", "com/de/", "block"),
                   7: ("x.net", "/", None, "allow")}


def test_main_text_of_pages():
    model = html_text.train([])
    page = ("<body><nav><p>Home</p></nav><article><h1>A &amp; B</h1><p>One\n <b>two<br>three<p>Four</p>"
            "<div class='comments'><p>Reader</p></div></article><script>var x='<p>';</script><footer>Legal</footer>")
    assert html_text.main_text(page, model) == "A & B\n\nOne two three\n\nFour"
    closed = "<body><article><p>One</p><svg class='x' /><p>Two</p><svg/><p>Three</p></article></body>"
    assert html_text.main_text(closed, model) == "One\n\nTwo\n\nThree"
    assert html_text.main_text("", model) == "" and html_text.main_text("<p", model) == ""


def test_pages_that_mark_their_article_are_learnt_from(spark, tmp_path):
    plain = [(k, f"u{k}", f"<body><div class=box><p>Text {k}</p></div></body>") for k in range(400)]
    marked = [(k, f"u{k}", f"<body><article><center><p>Text {k}</p></center></article></body>") for k in range(400, 420)]
    pages = spark.createDataFrame(plain + marked, "page_id bigint, url string, html string").coalesce(1)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(html_text.training_pages(pages)) == [html for _, _, html in marked]
    texts = {row.page_id: row.text for row in html_text.page_texts(spark, str(tmp_path)).collect()}
    assert len(texts) == 420 and all(texts[k] == f"Text {k}" for k in range(400, 420))


def test_licence_notices():
    plain = [" ".join(_words(12, k)) for k in range(200)] + ["the terms of this work are under discussion"]
    model = licences.train(plain)
    text = "Some words\nLicensed under the Apache License, Version 2.0.\nthis work is hard\nReleased under the MIT License."
    assert [x[0] for x in licences.find_notices(text, model)] == ["apache", "mit"]
    assert licences.find_notices("", model) == []


def test_licence_notices_over_several_lines_and_in_short():
    model = licences.train([" ".join(_words(12, k)) for k in range(200)])
    notice = (" * This program is free software: you can redistribute it and/or modify\n"
              " * it under the terms of the GNU General Public License as published by\n"
              " * the Free Software Foundation, either version 3 of the License, or")
    text = f"/*\n * A tool that works under the sea.\n *\n{notice}\n * (at your option) any later version.\n */\nint main"
    assert [(x[0], text[x[1]:x[2]]) for x in licences.find_notices(text, model)] == [("gpl", notice)]
    twice = "Released under\nthe MIT License.\nReleased under\nthe MIT License."
    assert [(x[0], twice[x[1]:x[2]]) for x in licences.find_notices(twice, model)] == [("mit", twice[:31])] * 2
    short = {"Licensed under the GNU General Public License v3.0": ["gpl"], "The MIT License (MIT)": ["mit"],
             "SPDX-License-Identifier: GPL-2.0-only": ["gpl"], "SPDX-License-Identifier: BSD-2-Clause": ["bsd"],
             "BSD-2-Clause": ["bsd"], "free of charge": [], "under the terms of the": []}
    assert {line: [x[0] for x in licences.find_notices(line, model)] for line in short} == short


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, near_dedup.near_duplicates, secrets.find_secrets,
                                      personal_data.find_personal_data])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).collect() == []
