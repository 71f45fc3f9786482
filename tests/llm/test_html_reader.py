"""The tag reader and the model of page texts, on small made-up pages."""

from __future__ import annotations

import itertools
import time

import pytest

from touchline.llm import html_text
from touchline.llm.html_text import Element, Page, parse


def _texts(source: str) -> list[str]:
    return [" ".join("".join(pieces).split()) for _, pieces in parse(source).blocks if "".join(pieces).strip()]


@pytest.mark.parametrize("source, texts", [
    ("<p title=it's>One<p>Two<p>Isn't it<p>Four", ["One", "Two", "Isn't it", "Four"]),
    ('<p class="a"">Two</p><p>x', ["Two", "x"]),
    ('<p title="a > b">One</p>', ["One"]),
    ("<p title='a > \"b'>One</p>", ["One"]),
    ('<p title = "x>y" hidden>One', ["One"]),
    ("<p =x>One</p><p title=>Two</p>", ["One", "Two"]),
    ('<p title="never closed>One</p><p>Two</p>', ["One", "Two"]),
    ("1 < 2 <3 &lt;b> a<-b", ["1 < 2 <3 <b> a<-b"]),
    ("One<!-- <p>no</p> -->two<!-->three<!doctype x><?php 1 ?></ p>four", ["Onetwothreefour"]),
    ("<script>if (a < b) '</scripts>'</script >One", ["One"]),
    ("One<br/>two</p></div>three<p>four <b", ["One two", "three", "four"]),
    ("", []),
])
def test_tags(source, texts):
    assert _texts(source) == texts


@pytest.mark.parametrize("piece, more", [
    ("<a ", ""), ("<div>", "</span>"), ("<b>", "<div></div>"), ("<p x='", ""), ('<p x="', "<i y='"), ("<", ">"), ("<!--", ""),
    ("<li><b>", "</p>"), ("<a =", " "), ("</", "")])
def test_time_grows_with_the_page(piece, more):
    def seconds(n):
        source, start = piece * n + more * n, time.perf_counter()
        parse(source)
        return time.perf_counter() - start

    assert min(seconds(64_000) for _ in range(3)) < 6 * min(seconds(16_000) for _ in range(3)) + 0.2


def test_all_text_in_a_link_counts_as_linked():
    page = parse("<div><a href=x><b><i><u><s><em>here</em></s></u></i></b></a></div>")
    assert [(x.length, x.linked) for x in page.elements if x.length] == [(4, 4)]


def test_marginals_match_full_enumeration():
    model = html_text.train([])
    page = Page([Element("html", -1), Element("body", 0), Element("div", 1, "main"), Element("p", 2, length=150), Element("p", 2, length=9),
                 Element("div", 1, "rest"), Element("ul", 5, length=30, linked=30)])
    shares = [0.0] * len(page.elements)
    total = 0.0
    for states in itertools.product((False, True), repeat=len(page.elements)):
        if states[0]:
            continue
        weight = 1.0
        for k, element in enumerate(page.elements):
            if k:
                chance = model._chance(states[element.parent], element)
                weight *= chance if states[k] else 1 - chance
                weight *= (model.shapes[states[k], element.shape()] + 1) / (model.shapes[states[k], None] + 6)
        total += weight
        for k, state in enumerate(states):
            shares[k] += weight * state
    assert model.marginals(page) == pytest.approx([share / total for share in shares])


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (1, "u", "", "x"), (None, None, "<article><p>Some text of an article.</p></article>", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = [tuple(r) for r in html_text.extract(pages, html_text.train([])).collect()]
    assert got == [(1, "u", "", 0), (1, "u", "", 0), (None, None, "Some text of an article.", 24)]
    assert html_text.extract(pages.limit(0), html_text.train([])).collect() == []
