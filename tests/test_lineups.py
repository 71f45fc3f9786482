"""Team sheets from lineup files made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from touchline.plans.lineups import lineups_etl


def test_flat_lineups(spark, tmp_path):
    players = [{"player_id": 1, "player_name": " Zoë  Ñandú ", "jersey_number": 9},
               {"player_id": "2", "player_name": "李", "jersey_number": "x"},
               {"player_id": 2**40, "player_name": None}]
    teams = [{"team_id": 10, "team_name": "North", "lineup": players + players[:1]},
             {"team_id": 11, "team_name": "South", "lineup": []}, {"team_id": 12, "team_name": "None"}]
    files = {"data/lineups/7.json": json.dumps(teams), "data/lineups/b/x.json": json.dumps(teams[:1]),
             "data/lineups/8.json": "", "data/lineups/9.json": json.dumps(teams)[:-5], "data/lineups/6.json": "[]",
             "data/lineups/5.JSON": json.dumps(teams), "data/events/4.json": json.dumps(teams)}
    (spark.createDataFrame([(p, bytearray(t.encode())) for p, t in files.items()], "path string, content binary")
     .write.parquet(str(tmp_path / "source_objects.parquet")))
    target, rejected = str(tmp_path / "flat"), str(tmp_path / "rejected")
    got = [tuple(r) for r in lineups_etl(spark, str(tmp_path), target, rejected).collect()]
    sheet = [(10, "North", 1, " Zoë  Ñandú ", 9), (10, "North", 2, "李", None), (10, "North", None, None, None),
             (10, "North", 1, " Zoë  Ñandú ", 9)]
    assert sorted(got, key=repr) == sorted([(m, *row) for m in (7, None) for row in sheet], key=repr)
    assert {r[0] for r in spark.read.parquet(rejected).collect()} == {"data/lineups/8.json", "data/lineups/9.json"}
    with pytest.raises(AnalysisException):
        lineups_etl(spark, str(tmp_path), target, rejected)
