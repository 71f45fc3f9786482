"""The current-match table and the match history under batched, repeated deliveries; the models."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import functions as F

from given_tables import data_dir
from touchline.plans import etl, models
from touchline.operators.raw_zone import load_raw_events
from touchline.session import read_table


def _rows(df, key="match_id"):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_upsert_in_batches_and_twice_gives_the_same_table(spark):
    records = read_table(spark, data_dir("odd"), "match_records")
    whole_root = tempfile.mkdtemp(prefix="touchline-upsert-")
    whole = etl.current_match_table(etl.upsert_match_deliveries(spark, whole_root, records))
    batched_root = tempfile.mkdtemp(prefix="touchline-upsert-")
    years = sorted(r[0] for r in records.select(F.year("delivered_at")).distinct().collect())
    # Apply deliveries newest first, one year at a time, then the last batch again.
    for y in reversed(years):
        etl.upsert_match_deliveries(spark, batched_root, records.where(F.year("delivered_at") == y))
    last = etl.upsert_match_deliveries(spark, batched_root, records.where(F.year("delivered_at") == years[0]))
    assert _rows(etl.current_match_table(last)) == _rows(whole)
    assert whole.count() == records.select("match_id").distinct().count()


def test_history_merge_is_idempotent(spark, tmp_path):
    records = read_table(spark, data_dir("odd"), "match_records")
    early = F.year("delivered_at") < 2018
    direct = etl.merge_match_history(spark, str(tmp_path / "direct"), records)
    # The later deliveries arrive first, and twice.
    for batch in (records.where(~early), records.where(~early), records.where(early)):
        merged = etl.merge_match_history(spark, str(tmp_path / "merged"), batch)
    key = ["match_id", "valid_from"]
    assert sorted(map(tuple, merged.orderBy(key).collect())) == sorted(map(tuple, direct.orderBy(key).collect()))
    # Repeating a delivery never adds a state: at most one state per delivery time and match.
    assert direct.groupBy("match_id", "valid_from").count().where("count > 1").count() == 0


def test_pass_model_beats_base_rate_on_held_out_matches(spark):
    d = data_dir("sf0.1")
    path = tempfile.mkdtemp(prefix="touchline-model-") + "/model"
    scored = models.pass_completion_model(spark, d, model_path=path)
    feats = models.pass_features(load_raw_events(spark, d, ["type.name", "location", "pass.end_location",
                                                            "pass.outcome", "pass.length", "pass.angle",
                                                            "pass.height.name", "pass.body_part.name",
                                                            "pass.type.name", "play_pattern.name",
                                                            "under_pressure"]))
    assert scored.where(F.col("match_id") % 5 != 0).count() == 0
    assert scored.where((F.col("p_complete") < 0) | (F.col("p_complete") > 1)).count() == 0
    assert scored.count() == feats.where(F.col("match_id") % 5 == 0).count()
    ratio = models.log_loss(scored, feats, "p_complete") / models.baseline_log_loss(feats)
    assert ratio <= 0.97


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_each_shot_is_scored_by_a_model_of_other_matches(spark, scale, tmp_path):
    d = data_dir(scale)
    scored = models.shot_goal_model(spark, d, model_path=str(tmp_path / "models"))
    features = models.shot_features(load_raw_events(spark, d, models.SHOT_GOAL_MODEL_FIELDS))
    rows = scored.collect()
    assert sorted((r["match_id"], r["id"]) for r in rows) == sorted(map(tuple, features.select("match_id", "id").collect()))
    assert all(0.0 <= r["p_goal"] <= 1.0 for r in rows)
    assert sorted(p.name for p in (tmp_path / "models").iterdir()) == [f"group-{g}" for g in range(5)]
    if len(rows) >= 500:  # fewer say little about a model
        ratio = models.log_loss(scored, features, "p_goal") / models.baseline_log_loss(features, tuple(range(5)))
        assert ratio <= 0.97


def test_player_roles_cover_each_player_once(spark):
    from touchline.plans.models import cluster_roles, player_profiles

    events = load_raw_events(spark, data_dir("sf0.01"), ["player.id", "minute", "second", "type.name", "location"])
    profiles = player_profiles(events)
    roles = cluster_roles(profiles, k=4).collect()
    players = {r[0] for r in events.where("player.id is not null").select("player.id").distinct().collect()}
    assert len(roles) == len(players) and {r["player_id"] for r in roles} == players
    assert {r["role"] for r in roles} <= {0, 1, 2, 3}
    assert all(r["minutes"] >= 1 and r["per90_pass"] >= 0 for r in roles)
