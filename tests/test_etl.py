"""The events and matches ETL jobs on hand-written JSON files."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from touchline.plans import etl

# Event records made up for the test; field values are invented.
GOLDEN_EVENTS = [
    {"id": "e-1", "index": 1, "period": 1, "timestamp": "00:00:00.000",
     "type": {"id": 1, "name": "Half Start"}, "unlisted": {"x": 1}},
    {"id": "e-2", "index": 2, "period": 1, "timestamp": "00:01:02.345", "minute": 1, "second": 2,
     "duration": 1.25, "location": [60.0, 40.0], "type": {"id": 2, "name": "Pass"},
     "team": {"id": 10, "name": "Northside"}, "player": {"id": "7", "name": "Zoë Ñandú"},
     "under_pressure": True,
     "pass": {"length": 42.5, "angle": -0.25, "end_location": [101.0, 30.0], "backheel": True,
              "cross": False, "assisted_shot_id": "e-3", "recipient": {"id": 9, "name": "Sam Vale"}}},
    {"id": "e-3", "index": 3, "period": 1, "location": [101, 30], "type": {"id": 3, "name": "Shot"},
     "shot": {"statsbomb_xg": 0.1, "key_pass_id": "e-2", "end_location": [120.0, 38.0, 1.5],
              "outcome": {"id": 4, "name": "Goal"}}},
    {"id": "e-4", "index": 4, "period": 2, "type": {"id": 4, "name": "50/50"},
     "50_50": {"outcome": {"id": 5, "name": "Won"}}, "pass": None},
]

# Match records made up for the test.
GOLDEN_MATCHES = [
    {"match_id": 1001, "match_date": "2021-03-04", "kick_off": "20:45:00.000", "match_week": 3,
     "season": {"season_id": 20, "season_name": "2020/2021"},
     "competition": {"competition_id": 1, "competition_name": "Coast League", "country_name": "Arden"},
     "competition_stage": {"id": 1, "name": "Regular Season"},
     "home_team": {"home_team_id": 10, "home_team_name": "Northside", "home_team_gender": "female",
                   "home_team_group": None, "country": {"id": 5, "name": "Arden"}},
     "away_team": {"away_team_id": 11, "away_team_name": "Southbank", "away_team_gender": "female",
                   "away_team_group": "B", "country": {"id": 6, "name": "Belmar"}},
     "home_score": 2, "away_score": 0, "referee": {"id": 30, "name": "Alex Reed"},
     "stadium": {"id": 40, "name": "Harbour Park ", "country": {"id": 5, "name": "Arden"}}},
    {"match_id": 1002, "match_date": "2021-03-05", "kick_off": None, "home_score": 0, "away_score": 0},
]


def _write(path: str, data) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        if isinstance(data, str):
            f.write(data)
        else:
            json.dump(data, f, ensure_ascii=False)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="touchline-etl-")


def test_events_etl_golden_file(spark, scratch):
    _write(f"{scratch}/events/1001.json", GOLDEN_EVENTS)
    out = etl.events_etl(spark, f"{scratch}/events", f"{scratch}/pq/events")
    assert len(out.columns) == 145
    assert "unlisted" not in out.columns
    cols = out.columns
    # Positions and names from the flat event table definition.
    assert cols[0] == "id" and cols[21] == "50_50_id" and cols[69] == "backheel_pass"
    assert cols[75] == "pass_endlocation" and cols[104] == "shot_key_pass_id" and cols[113] == "shot_exg"
    assert cols[144] == "under_pressure"
    types = dict(out.dtypes)
    assert types["index"] == "int" and types["duration"] == "float" and types["location"] == "array<double>"
    assert types["shot_key_pass_id"] == "int" and types["backheel_pass"] == "boolean"
    rows = {r["id"]: r for r in out.collect()}
    assert len(rows) == 4
    assert rows["e-1"]["under_pressure"] is None
    assert rows["e-2"]["pass_cross"] is False and rows["e-2"]["backheel_pass"] is True
    assert rows["e-2"]["player_id"] == 7 and rows["e-2"]["player"] == "Zoë Ñandú"
    assert rows["e-2"]["timestamp"] == "00:01:02.345" and rows["e-2"]["pass_assisted_shot_id"] == "e-3"
    assert rows["e-3"]["shot_key_pass_id"] is None
    assert abs(rows["e-3"]["shot_exg"] - 0.10000000149011612) < 1e-12
    assert rows["e-3"]["location"] == [101.0, 30.0] and rows["e-3"]["shot_endlocation"] == [120.0, 38.0, 1.5]
    assert rows["e-4"]["50_50_id"] == 5 and rows["e-4"]["pass_length"] is None
    assert rows["e-4"]["goalkeeper_type"] is None


def test_events_etl_refuses_existing_target(spark, scratch):
    _write(f"{scratch}/events/1001.json", GOLDEN_EVENTS)
    etl.events_etl(spark, f"{scratch}/events", f"{scratch}/pq/events")
    with pytest.raises(Exception):
        etl.events_etl(spark, f"{scratch}/events", f"{scratch}/pq/events")
    again = etl.events_etl(spark, f"{scratch}/events", f"{scratch}/pq/events", mode="overwrite")
    assert again.count() == 4


def test_events_etl_keeps_text_links_when_asked(spark, scratch):
    _write(f"{scratch}/events/1001.json", GOLDEN_EVENTS)
    out = etl.events_etl(spark, f"{scratch}/events", f"{scratch}/pq", string_links=True, lineage=True)
    row = out.where("id = 'e-3'").first()
    assert row["shot_key_pass_id"] == "e-2" and row["source_file"] == "1001.json"


def test_matches_etl_golden_file(spark, scratch):
    _write(f"{scratch}/matches/1/20.json", GOLDEN_MATCHES)
    _write(f"{scratch}/matches/top.json", [{"match_id": -1}])
    out = etl.matches_etl(spark, f"{scratch}/matches/*/*", f"{scratch}/pq/matches")
    assert len(out.columns) == 30 and out.columns[-1] == "match_datetime"
    assert "match_date" not in out.columns and "kick_off" not in out.columns
    rows = {r["match_id"]: r for r in out.collect()}
    assert set(rows) == {1001, 1002}
    assert rows[1001]["match_datetime"].strftime("%Y-%m-%d %H:%M:%S") == "2021-03-04 20:45:00"
    assert rows[1001]["stadium_name"] == "Harbour Park "
    assert rows[1002]["match_datetime"] is None and rows[1002]["referee_id"] is None


def _physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_events_from_deliveries_keeps_every_latest_row(spark):
    from given_tables import data_dir, duck_views

    out = etl.events_etl_from_deliveries(spark, data_dir("odd"))
    expected = duck_views("odd").execute(
        "SELECT count(*) FROM match_event_rows e JOIN (SELECT source_path, max(delivered_at) AS l "
        "FROM match_event_rows GROUP BY 1) x ON e.source_path = x.source_path AND e.delivered_at = x.l"
    ).fetchone()[0]
    assert out.count() == expected and len(out.columns) == 145


def test_files_with_unfitting_values_are_read_whatever_their_names(spark, tmp_path):
    # Two events a file, made up for the test; a text as period does not fit its type.
    names = {"a b.json": "x", "x[1].json": "x", "e{1,2}*.json": "x", "c+d%20.json": 1, "plain.json": 2}
    (tmp_path / "events").mkdir()
    for name, period in names.items():
        events = [{"id": "e1", "period": period}, {"id": "e2", "period": 1}]
        (tmp_path / "events" / name).write_text(json.dumps(events))
    (tmp_path / "events" / "empty.json").write_text("")
    flat = etl.events_etl(spark, str(tmp_path / "events"), str(tmp_path / "flat"), lineage=True)
    got = {(r["source_file"], r["id"]): r["period"] for r in flat.collect()}
    assert got == {(name, "e1"): None if period == "x" else period for name, period in names.items()} | {
        (name, "e2"): 1 for name in names}
