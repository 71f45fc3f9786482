"""URL rules against a plain version, and licence notices worded in their own way."""

from __future__ import annotations

import random

import pytest

from given_tables import data_dir
from touchline.llm import licences, url_rules
from touchline.session import read_table


def _judged(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.index(x) for x in "/?#" if x in rest), default=len(rest))
        host = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), h + p, verdict) for h, p, verdict in url_rules.WEB_RULES
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, None, "allow"))
    return host, path, best[1], best[2]


@pytest.mark.parametrize("prefix", [8, 0])
def test_urls_match_a_plain_version(spark, monkeypatch, prefix):
    monkeypatch.setattr(url_rules, "DIGEST_PREFIX", prefix)  # with 0, all are candidates and digests alone decide
    given = [r.url for r in read_table(spark, data_dir("odd"), "pages").select("url").collect()]
    made_up = ["https://www.Example.org/es/1", "http://example.org/en/12?x=/es/", "x://example.org", "//org/", "https://a.com/de/", "com/fr/",
               "https://notexample.org/es/", "https://x.com/fr/#a", None, "", "a://b://c.org/"]
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(given + made_up)], "page_id bigint, url string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(
        pages, spark.createDataFrame(url_rules.WEB_RULES, "host string, path string, verdict string")).collect()}
    assert got == {k: _judged(url) for k, url in enumerate(given + made_up)}


@pytest.fixture(scope="module")
def classifier():
    draw = random.Random(3)
    words = "der die und mit the of and license plate version work public code file terms software general under".split()
    return licences.train([" ".join(draw.choice(words) for _ in range(10)) for _ in range(300)])


@pytest.mark.parametrize("line, family", [
    ("covered by the terms of the MIT licence, see the file for details", "mit"),
    ("made available under the BSD licence by its authors", "bsd"),
    ("You may use this under the Apache License if you like.", "apache"),
    ("wir gehen mit der license plate zum work", None), ("the general public likes this work", None), ("", None)])
def test_notices_in_other_words(classifier, line, family):
    found = licences.find_notices(f"first line\n{line}\nlast line", classifier)
    assert [(x[0], x[1], x[2]) for x in found] == ([(family, 11, 11 + len(line))] if family else [])


def test_odd_texts(spark, classifier):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "Released under the MIT License.", "x")],
                                 "doc_id bigint, text string, families string")
    assert [(r.doc_id, r.families) for r in licences.scan(docs, classifier).collect()] == [(1, []), (1, []), (None, ["mit"])]
    assert licences.scan(docs.limit(0), classifier).collect() == []
    assert len(licences.training_texts(docs)) == 2


def test_judging_many_lines_equals_judging_each(classifier):
    draw = random.Random(4)
    words = ["mit", "license", "gnu", "public", "the", "bsd", "cc", "by", "unseen", "released", "under"]
    lines = [[draw.choice(words) for _ in range(draw.randint(1, 6))] for _ in range(60)]
    judged = classifier.judge(lines)
    for first in range(len(lines)):
        for last in range(first, min(first + licences.JUDGED_LINES, len(lines))):
            together = [word for line in lines[first:last + 1] for word in line]
            telling = not classifier.weights.keys().isdisjoint({*together, *(f"{a} {b}" for a, b in zip(together, together[1:]))})
            best = int(classifier.probabilities(together).argmax()) if telling else len(licences.FAMILIES)
            assert judged[first].get(last - first + 1) == (licences.FAMILIES[best] if best < len(licences.FAMILIES) else None)
