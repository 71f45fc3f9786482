"""Secrets and personal data of known formats, against Python's own regular expressions."""

from __future__ import annotations

import random
import re

import pytest

from touchline.llm import personal_data, secrets

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _plain_personal(text: str) -> list[tuple]:
    rules = (("email", EMAIL, lambda m: True),
             ("ip", IP, lambda m: all(int(part) <= 255 for part in m[0].split("."))),
             ("card", CARD, lambda m: 13 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
             ("phone", PHONE, lambda m: 9 <= len(_digits(m[0])) <= 15))
    return [(kind, m.start(), m.end()) for kind, rule, fits in rules for m in rule.finditer(text) if fits(m)]


def _plain_secrets(text: str) -> list[tuple]:
    rules = (("assign", ASSIGN, lambda m: len(m[1]) >= 12), ("access", ACCESS, lambda m: len(m[0]) >= 18),
             ("hex", HEX, lambda m: len(m[0]) >= 16))
    return [(kind, m.start(), m.end()) for kind, rule, fits in rules for m in rule.finditer(text) if fits(m)]


@pytest.mark.parametrize("operator, plain, kinds, pieces", [
    (personal_data.find_personal_data, _plain_personal, personal_data.BASE_KINDS,
     ["a", "b.c", "@", "x@y.org", ".", "-", " ", "+", "(", ")", "1", "25", "255", "256", "10.0.0.1", "4111 1111 1111 1111",
      "4111111111111111", "+49 30 1234567", "é", "\U0001f600", "\n", "%"]),
    (secrets.find_secrets, _plain_secrets, secrets.BASE_KINDS,
     ["password", "Token", "api_key", "apikey", "SECRET", "=", ":", " ", "'", '"', "abcDEF123456", "AKIA", "AKIAABCDEFGHIJ",
      "XYZ9", "0123456789abcdef", "ff", "é", "\U0001f600", "\n", "/", "."]),
])
def test_known_formats_match_a_plain_search(spark, operator, plain, kinds, pieces):
    # made-up credentials and personal data
    draw = random.Random(11)
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 25))) for _ in range(1500)] + [None, "", "x " * 50_000]
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id bigint, text string, spans string")
    found = {r.doc_id: sorted((s.kind, s.start, s.end) for s in r.spans if s.kind in kinds) for r in operator(docs).collect()}
    assert found == {k: sorted(plain(text or "")) for k, text in enumerate(texts)}


def test_context_is_whole_words_of_any_length(spark):
    # made-up addresses: the long words differ only at their start, so only one of them introduces addresses
    tail = "z" * 100
    texts = [f"one{tail} is user{k}@example.org" for k in range(12)] + [f"one{tail} is 88431-77", f"two{tail} is 99531-66"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[12] == [("context", "88431-77")] and found[13] == []


def test_copies_and_repeated_ids_keep_their_own_spans(spark):
    # made-up addresses
    texts = [f"contact address: user{k}@example.org" for k in range(12)]
    copies = [(1, "contact address: 88431-77")] * 3 + [(None, "contact address: 88431-77"), (1, "nothing")]
    docs = spark.createDataFrame([*((k + 10, text) for k, text in enumerate(texts)), *copies], "doc_id bigint, text string")
    found = sorted(len(r.spans) for r in personal_data.find_personal_data(docs).where("doc_id = 1 OR doc_id IS NULL").collect())
    assert found == [0, 1, 1, 1, 1]
