"""Graph, rating, sequence and sketch operators against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.operators.graph import connected_components, pagerank_dense, pagerank_groups
from touchline.operators.sequence import previous_value
from touchline.plans.networks import replay_elo, solve_expected_threat
from touchline.plans.sketches import top_keys


def _power_pagerank(nodes, edges, d=0.85, iters=2000):
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    out = {v: 0.0 for v in nodes}
    for s, _, w in edges:
        out[s] += w
    for _ in range(iters):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for s, t, w in edges:
            nxt[t] += d * r[s] * w / out[s]
        r = nxt
    return r


def test_pagerank_matches_power_iteration():
    rng = random.Random(3)
    nodes = list(range(1, 9))
    edges = [(rng.choice(nodes), rng.choice(nodes), rng.randint(1, 5)) for _ in range(20)]
    edges = [e for e in edges if e[0] != 8]  # node 8 has no out-edges
    nodes_arr = np.array(sorted({s for s, _, _ in edges} | {t for _, t, _ in edges}))
    exact = pagerank_dense(nodes_arr, np.array([e[0] for e in edges]), np.array([e[1] for e in edges]),
                           np.array([e[2] for e in edges], dtype=float))
    brute = _power_pagerank(list(nodes_arr), edges)
    assert np.allclose(exact, [brute[v] for v in nodes_arr], atol=1e-10)
    assert abs(exact.sum() - 1) < 1e-12


def test_pagerank_per_group(spark):
    rows = [(1, 10, 1, 2, 3), (1, 10, 2, 1, 1), (1, 10, 2, 3, 2), (2, 20, 5, 6, 1)]
    edges = spark.createDataFrame(rows, "match_id long, team_id long, src long, dst long, w long")
    got = pagerank_groups(edges, ["match_id", "team_id"], "src", "dst", "w").collect()
    by_graph: dict = {}
    for r in got:
        by_graph.setdefault((r["match_id"], r["team_id"]), {})[r["player_id"]] = r["pagerank"]
    assert set(by_graph[(1, 10)]) == {1, 2, 3} and set(by_graph[(2, 20)]) == {5, 6}
    brute = _power_pagerank([1, 2, 3], [(1, 2, 3), (2, 1, 1), (2, 3, 2)])
    for v, p in by_graph[(1, 10)].items():
        assert abs(p - brute[v]) < 1e-10


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (4, 4), (3, 1)], "src long, dst long")
    comp = dict(connected_components(edges).collect())
    assert comp == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 4: 4}


def test_elo_replay_by_hand():
    games = pd.DataFrame({"match_id": [2, 1], "match_datetime": pd.to_datetime(["2020-01-02", "2020-01-01"]),
                          "home_id": [1, 1], "away_id": [3, 2], "home_score": [0, 2], "away_score": [0, 1]})
    out = replay_elo(games).set_index("team_id")
    # Match 1 first: equal ratings, home wins, +-10.
    r1, r2 = 1510.0, 1490.0
    e1 = 1 / (1 + 10 ** ((1500 - r1) / 400))
    assert abs(out.loc[2, "rating"] - r2) < 1e-9
    assert abs(out.loc[1, "rating"] - (r1 + 20 * (0.5 - e1))) < 1e-9
    assert abs(out.loc[3, "rating"] - (1500 + 20 * (0.5 - (1 - e1)))) < 1e-9
    assert out.loc[1, "n_matches"] == 2 and out.loc[1, "last_match_id"] == 2


def test_expected_threat_fixed_point():
    # Two zones on the grid: zone 0 moves to zone 1 half the time; zone 1 only shoots.
    zs = pd.DataFrame({"zone_x": [0, 0], "zone_y": [0, 1], "shots": [0, 10], "goals": [0, 5], "moves": [10, 0]})
    mv = pd.DataFrame({"zone_x": [0, 0], "zone_y": [0, 0], "end_x": [0, 0], "end_y": [1, 0], "n": [5, 5]})
    xt = solve_expected_threat(zs, mv)
    # xt1 = 0.5; xt0 = 0.5 * xt1 + 0.5 * xt0 -> xt0 = xt1.
    assert abs(xt[1] - 0.5) < 1e-9 and abs(xt[0] - 0.5) < 1e-6
    assert np.all(xt[2:] == 0)


def test_previous_value_matches_window_lag(spark):
    rng = random.Random(5)
    rows = []
    for key in (1, 2):
        idx = sorted(rng.sample(range(1, 400), 120))
        rows += [(key, i, None if rng.random() < 0.1 else rng.randint(0, 10_000)) for i in idx]
    df = spark.createDataFrame(rows, "k long, i long, v long")
    got = previous_value(df, ["k"], "i", "v", "prev", block=16).select("k", "i", "prev")
    w = Window.partitionBy("k").orderBy("i")
    want = df.select("k", "i", F.lag("v").over(w).alias("prev"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_top_keys_is_exact_under_skew(spark):
    rng = random.Random(11)
    # One key holds a third of all rows; the rest spread thinly.
    values = [7] * 3000 + [rng.randint(100, 5000) for _ in range(6000)] + [42] * 400 + [43] * 399
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "player_id long").repartition(8)
    got = top_keys(df, "player_id", k=5, keep_per_partition=3).collect()
    counts = pd.Series(values).value_counts()
    exact = counts.sort_values(ascending=False, kind="mergesort")
    assert got[0]["player_id"] == 7 and got[0]["n"] == 3000
    assert {r["player_id"] for r in got[:3]} == {7, 42, 43}
    for r in got:
        assert r["n"] == counts[r["player_id"]]
    assert got[-1]["n"] >= exact.iloc[4]
