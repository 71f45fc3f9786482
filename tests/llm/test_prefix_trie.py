"""The prefix trie against a plain dictionary of prefixes, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from touchline.llm import prefix_trie
from touchline.llm.fat_trie import FatTrie, two_fattest


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every prefix with its members, children and sums, straight from the definition."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for prefix, ids in members.items():
        below = [other for other in members if other[:len(prefix)] == prefix]
        children = [other for other in below if len(other) == len(prefix) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below)]
        tokens = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(prefix))
        rows.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children), len(leaves),
                     tokens, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _conversations(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(seed)
    out: dict[int, list[tuple[str, str]]] = {0: [("user", "hi")] * 9, 1: []}
    for conv_id in range(2, n):
        turns = out[draw.randrange(conv_id)]
        turns = turns[:draw.randint(0, len(turns))]
        out[conv_id] = turns + [(draw.choice(["user", ""]), draw.choice(["", "a b", "b  c d\n"])) for _ in range(draw.choice([0, 1, 2, 9]))]
    return out


@pytest.mark.parametrize("nodes_at_once", [100_000, 20])
def test_matches_plain_prefixes(spark, monkeypatch, nodes_at_once):
    monkeypatch.setattr(prefix_trie, "NODES_AT_ONCE", nodes_at_once)
    conversations = _conversations(150, 3)
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation", "x")],
                                  "conv_id bigint, turn bigint, role string, text string, depth string")
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = [tuple(row) for row in prefix_trie.prefix_trie(turns, named).collect()]
    assert sorted(got, key=str) == sorted(expected_nodes(conversations), key=str)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie.prefix_trie(turns).collect() == []


def test_two_fattest():
    assert [two_fattest(low, high) for low, high in [(-1, 0), (0, 1), (0, 9), (8, 11), (4, 7)]] == [0, 1, 8, 10, 6]


def test_paths_leave_the_trie_where_they_should():
    draw = random.Random(2)
    for _ in range(300):
        paths = [b"".join(draw.choice([b"a", b"b"]) for _ in range(draw.randint(0, 12))) for _ in range(draw.randint(1, 12))]
        trie = FatTrie(b"")
        for k, path in enumerate(paths):
            trie.insert({tuple(path[:d] for d in range(len(path) + 1)): (1, k)})
        trie.gather()
        got = {(prefix, count, least) for _, prefix, _, count, least in trie.expanded()}
        prefixes = {path[:d] for path in paths for d in range(len(path) + 1)}
        assert got == {(p, sum(x.startswith(p) for x in paths), min(k for k, x in enumerate(paths) if x.startswith(p)))
                       for p in prefixes}
