"""Expected points, on/off impact, broken links and similar players on small made-up rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.plans.chances import deserved_standings, goal_chances
from touchline.plans.integrity import LAKE_INTEGRITY_REPORT_FIELDS, check_links
from touchline.plans.similarity import most_similar

MATCH = ("match_id long, source_path string, match_status string, home_score long, away_score long, "
         "home_team struct<home_team_id: long>, away_team struct<away_team_id: long>, "
         "competition struct<competition_id: long>, season struct<season_id: long>")


def test_goal_chances_equal_all_outcomes(spark):
    shots = [0.1, 0.5, 0.0, 1.0, 0.25]
    want = [0.0] * (len(shots) + 1)
    for scored in itertools.product([0, 1], repeat=len(shots)):
        want[sum(scored)] += np.prod([p if s else 1 - p for p, s in zip(shots, scored)])
    row = spark.createDataFrame([(shots,), ([],)], "shots array<double>").select(goal_chances(F.col("shots"))).collect()
    assert row[0][0] == pytest.approx(want) and row[1][0] == [1.0]


def test_deserved_points_of_one_match(spark):
    matches = spark.createDataFrame([
        (1, "m", "available", 0, 1, (10,), (20,), (1,), (1,)),
        (2, "m", "available", 0, 0, (10,), (20,), (1,), (1,)),  # no event file
    ], MATCH)
    events = spark.createDataFrame([
        (1, 1, ("Shot",), (10,), (0.5,)), (1, 5, ("Shot",), (10,), (0.9,)),  # the second is in a shoot-out
        (1, 1, ("Pass",), (20,), None), (1, 1, ("Shot",), (20,), (None,)),
    ], "match_id long, period long, type struct<name: string>, team struct<id: long>, shot struct<provider_xg: double>")
    rows = {r["team_id"]: r for r in deserved_standings(matches, events).collect()}
    assert rows[10]["matches"] == rows[20]["matches"] == 1
    assert (rows[10]["points"], rows[20]["points"]) == (0, 3)
    assert rows[10]["expected_points"] == pytest.approx(0.5 * 3 + 0.5) and rows[20]["expected_points"] == pytest.approx(0.5)
    assert (rows[10]["expected_rank"], rows[20]["expected_rank"]) == (1, 2)


def test_broken_links_are_written_with_their_ids(spark, tmp_path):
    events = spark.createDataFrame([
        ("e/1.json", 1, "a", ("Pass",), (10,), (100,), None, None, ("b",)),
        ("e/1.json", 1, "b", ("Shot",), (30,), (101,), None, ("a",), None),  # team 30 does not play
        ("e/1.json", 1, "c", ("Shot",), (20,), None, None, ("b",), None),  # the key pass is a shot
        ("e/1.json", 1, "d", ("Substitution",), (20,), (100,), ((102,),), None, None),  # 102 is on no sheet
        ("e/2.json", 2, "a", ("Pass",), (99,), (999,), None, None, None),  # neither a record nor a sheet
    ], "source_path string, match_id long, id string, type struct<name: string>, team struct<id: long>, "
       "player struct<id: long>, substitution struct<replacement: struct<id: long>>, shot struct<key_pass_id: string>, "
       "pass struct<assisted_shot_id: string>")
    assert {f.split(".")[0] for f in LAKE_INTEGRITY_REPORT_FIELDS} <= set(events.columns)
    matches = spark.createDataFrame([(1, "m", "available", 0, 1, (10,), (20,), (1,), (7,))], MATCH)
    lineups = spark.createDataFrame([(1, 100), (1, 101)], "match_id long, player_id long")
    seasons = spark.createDataFrame([(1, 8)], "competition_id long, season_id long")
    target = str(tmp_path / "broken")
    counts = {r["link"]: (r["n_checked"], r["n_failed"])
              for r in check_links(events, matches, lineups, seasons, target).collect()}
    assert counts == {"match": (2, 1), "sheet": (2, 1), "team": (4, 1), "player": (3, 0), "replacement": (1, 1),
                      "key_pass": (2, 1), "assisted_shot": (1, 0), "season": (1, 1)}
    broken = {(r["link"], r["match_id"], r["id"], r["missing"]) for r in spark.read.parquet(target).collect()}
    assert broken == {("match", 2, None, "2"), ("sheet", 2, None, "2"), ("team", 1, "b", "30"),
                      ("replacement", 1, "d", "102"), ("key_pass", 1, "c", "b"), ("season", 1, None, "1/7")}


def test_links_of_empty_tables(spark, tmp_path):
    events = spark.createDataFrame([], "source_path string, match_id long, id string, type struct<name: string>, "
                                       "team struct<id: long>, player struct<id: long>, "
                                       "substitution struct<replacement: struct<id: long>>, "
                                       "shot struct<key_pass_id: string>, pass struct<assisted_shot_id: string>")
    rows = check_links(events, spark.createDataFrame([], MATCH), spark.createDataFrame([], "match_id long, player_id long"),
                       spark.createDataFrame([], "competition_id long, season_id long"), str(tmp_path / "broken")).collect()
    assert len(rows) == 8 and all((r["n_checked"], r["n_failed"]) == (0, 0) for r in rows)


def test_blocks_do_not_change_who_is_similar(spark):
    rng = np.random.default_rng(4)
    rows = [(player, sorted(rng.choice(12, size=4, replace=False).tolist()), rng.integers(1, 5, 4).tolist()) for player in range(40)]
    rows += [(100, rows[0][1], [2 * n for n in rows[0][2]]), (101, [77], [3])]  # a doubled profile, and one of its own
    profiles = spark.createDataFrame(rows, "player_id long, zones array<long>, counts array<long>")
    vectors = {p: dict(zip(z, n)) for p, z, n in rows}

    def cosine(a, b):
        dot = sum(n * vectors[b].get(z, 0) for z, n in vectors[a].items())
        return round(dot / np.sqrt(sum(n * n for n in vectors[a].values())) / np.sqrt(sum(n * n for n in vectors[b].values())), 9)

    want = {(a, rank, b) for a in vectors
            for rank, (_, b) in enumerate(sorted((-cosine(a, b), b) for b in vectors if b != a and cosine(a, b) > 0)[:3], 1)}
    for block in (7, 1000):
        got = {(r["player_id"], r["rank"], r["other_id"]) for r in most_similar(profiles, k=3, block=block).collect()}
        assert got == want
