"""Reports without a SQL statement of their result, checked by brute force on the test tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from given_tables import data_dir, duck_views
from touchline.operators.raw_zone import latest_file_versions
from touchline.plans import etl, networks, profile, sketches
from touchline.plans.sql_common import RAW_EVENTS_CTE
from touchline.session import read_table

SCALES = ["sf0.01", "odd"]


def _raw(con, cols: str) -> pd.DataFrame:
    return con.execute("WITH " + RAW_EVENTS_CTE + f" SELECT {cols} FROM raw_events e").df()


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_players_within_five_percent(spark, scale):
    con = duck_views(scale)
    exact = dict(con.execute("WITH " + RAW_EVENTS_CTE + r""",
        cur AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_id
                ORDER BY delivered_at DESC, last_updated DESC, source_path DESC) = 1)
        SELECT cur.competition.competition_id, count(DISTINCT e.player.id)
        FROM raw_events e JOIN cur ON cur.match_id = e.match_id GROUP BY 1""").fetchall())
    got = dict(sketches.approx_distinct_players(spark, data_dir(scale)).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("scale", SCALES)
def test_pass_length_quantiles_rank_error(spark, scale):
    con = duck_views(scale)
    p = _raw(con, "e.team.id AS team_id, e.pass.length AS len, e.\"type\".name AS t")
    p = p[(p.t == "Pass") & p.len.notna()]
    for r in sketches.pass_length_quantiles(spark, data_dir(scale)).collect():
        lens = np.sort(p[p.team_id == r["team_id"]].len.to_numpy())
        n = len(lens)
        assert r["n_passes"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = np.nonzero(np.isclose(lens, v, rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_top_players_by_touches(spark, scale):
    con = duck_views(scale)
    counts = _raw(con, "e.player.id AS pid").dropna().pid.value_counts()
    got = sketches.approx_top_players_by_touches(spark, data_dir(scale)).collect()
    assert len(got) == min(20, len(counts))
    twentieth = counts.sort_values(ascending=False).iloc[len(got) - 1]
    must = set(counts[counts >= 1.02 * twentieth].index)
    ids = {r["player_id"] for r in got}
    assert must <= ids
    for r in got:
        assert abs(r["n"] - counts[r["player_id"]]) <= 0.01 * counts[r["player_id"]]


@pytest.mark.parametrize("scale", SCALES)
def test_pagerank_sums_to_one_per_graph(spark, scale):
    rows = networks.pass_network_pagerank(spark, data_dir(scale)).toPandas()
    sums = rows.groupby(["match_id", "team_id"]).pagerank.sum()
    assert np.allclose(sums.to_numpy(), 1.0)
    assert (rows.pagerank > 0).all()


@pytest.mark.parametrize("scale", SCALES)
def test_elo_matches_sequential_replay(spark, scale):
    con = duck_views(scale)
    games = con.execute(r"""
        WITH cur AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_id
                     ORDER BY delivered_at DESC, last_updated DESC, source_path DESC) = 1)
        SELECT match_id, coalesce(try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S.%g'),
                                  try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S'),
                                  try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M')) AS match_datetime,
               home_team.home_team_id AS home_id, away_team.away_team_id AS away_id, home_score, away_score
        FROM cur WHERE match_status = 'available' AND home_score IS NOT NULL AND away_score IS NOT NULL""").df()
    games = games[games.match_datetime.notna()].sort_values(["match_datetime", "match_id"])
    ratings, n, last = {}, {}, {}
    for g in games.itertuples():
        ra, rb = ratings.get(g.home_id, 1500.0), ratings.get(g.away_id, 1500.0)
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        sa = 1.0 if g.home_score > g.away_score else 0.5 if g.home_score == g.away_score else 0.0
        ratings[g.home_id], ratings[g.away_id] = ra + 20 * (sa - ea), rb + 20 * ((1 - sa) - (1 - ea))
        for t in (g.home_id, g.away_id):
            n[t] = n.get(t, 0) + 1
            last[t] = g.match_id
    got = {r["team_id"]: r for r in networks.team_elo_ratings(spark, data_dir(scale)).collect()}
    assert set(got) == set(ratings)
    for t, r in got.items():
        assert math.isclose(r["rating"], ratings[t], abs_tol=1e-9)
        assert r["n_matches"] == n[t] and r["last_match_id"] == last[t]


@pytest.mark.parametrize("scale", SCALES)
def test_expected_threat_grid_shape(spark, scale):
    rows = networks.expected_threat_grid(spark, data_dir(scale)).collect()
    assert len(rows) == 96
    assert {(r["zone_x"], r["zone_y"]) for r in rows} == {(x, y) for x in range(12) for y in range(8)}
    assert all(0.0 <= r["xt"] <= 1.0 for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_expected_threat_by_brute_force(spark, scale):
    con = duck_views(scale)
    ev = _raw(con, "e.\"type\".name AS t, e.location AS loc, e.pass.end_location AS pend, "
                   "e.pass.outcome IS NULL AS done, e.carry.end_location AS cend, "
                   "coalesce(e.shot.outcome.name = 'Goal', false) AS goal")

    def arr(v):
        return list(v) if isinstance(v, (list, tuple, np.ndarray)) else None

    def zone(p):
        if p is None or len(p) < 2 or not (0 <= p[0] <= 120 and 0 <= p[1] <= 80):
            return None
        return min(int(p[0] // 10), 11), min(int(p[1] // 10), 7)

    shots = np.zeros((12, 8))
    goals = np.zeros((12, 8))
    moves = np.zeros((12, 8))
    trans = np.zeros((12, 8, 12, 8))
    for r in ev.itertuples():
        z = zone(arr(r.loc))
        if z is None:
            continue
        if r.t == "Shot":
            shots[z] += 1
            goals[z] += r.goal
        end = None
        if r.t == "Pass" and r.done:
            end = zone(arr(r.pend))
        elif r.t == "Carry":
            end = zone(arr(r.cend))
        if end is not None:
            moves[z] += 1
            trans[z][end] += 1
    tot = shots + moves
    s = np.divide(shots, tot, out=np.zeros_like(tot), where=tot > 0)
    m = np.divide(moves, tot, out=np.zeros_like(tot), where=tot > 0)
    g = np.divide(goals, shots, out=np.zeros_like(shots), where=shots > 0)
    t = np.divide(trans, moves[:, :, None, None], out=np.zeros_like(trans), where=moves[:, :, None, None] > 0)
    xt = np.zeros((12, 8))
    while True:
        nxt = s * g + m * np.einsum("abcd,cd->ab", t, xt)
        if np.max(np.abs(nxt - xt)) <= 1e-12:
            xt = nxt
            break
        xt = nxt
    got = {(r["zone_x"], r["zone_y"]): r["xt"] for r in networks.expected_threat_grid(spark, data_dir(scale)).collect()}
    for (x, y), v in got.items():
        assert abs(v - xt[x, y]) < 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_threat_added_by_brute_force(spark, scale):
    grid = {(r["zone_x"], r["zone_y"]): r["xt"] for r in networks.expected_threat_grid(spark, data_dir(scale)).collect()}
    moves = _raw(duck_views(scale), "e.player.id AS player, e.\"type\".name AS kind, e.location AS a, "
                 "CASE WHEN e.\"type\".name = 'Carry' THEN e.carry.end_location "
                 "WHEN e.\"type\".name = 'Pass' AND e.pass.outcome IS NULL THEN e.pass.end_location END AS b")
    expected = {}
    for player, kind, *ends in moves.dropna().itertuples(index=False):
        if all(len(p) >= 2 and 0 <= p[0] <= 120 and 0 <= p[1] <= 80 for p in ends):
            start, end = (grid[min(int(p[0] // 10), 11), min(int(p[1] // 10), 7)] for p in ends)
            sums = expected.setdefault(int(player), [0, 0, 0.0, 0.0])
            sums[kind == "Carry"] += 1
            sums[2 + (kind == "Carry")] += end - start
    got = {r[0]: r[1:] for r in networks.player_threat_added(spark, data_dir(scale)).collect()}
    assert set(got) == set(expected)
    assert all(got[player] == pytest.approx(sums, abs=1e-9) for player, sums in expected.items())


@pytest.mark.parametrize("scale", SCALES)
def test_profile_by_pandas(spark, scale):
    flat = etl.flatten_events(latest_file_versions(read_table(spark, data_dir(scale), "match_event_rows")))
    rows = flat.toPandas()
    got = {r[0]: r[1:] for r in profile.flat_event_profile(spark, data_dir(scale)).collect()}
    assert len(got) == 145
    for name in flat.columns:
        filled = rows[name].dropna()
        assert got[name] == (len(rows), len(filled), len({tuple(v) if isinstance(v, (list, np.ndarray)) else v for v in filled}))


def test_profile_of_odd_values(spark):
    table = spark.createDataFrame([(0.0, [1.0, -0.0], "a"), (-0.0, [1.0, 0.0], "A"), (None, [], "a ")],
                                  "x double, points array<double>, name string")
    assert sorted(map(tuple, profile.profile_columns(table).collect())) == [
        ("name", 3, 3, 3), ("points", 3, 3, 2), ("x", 3, 2, 1)]
    assert sorted(map(tuple, profile.profile_columns(table.limit(0)).collect())) == [
        ("name", 0, 0, 0), ("points", 0, 0, 0), ("x", 0, 0, 0)]
