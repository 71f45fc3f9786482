"""Learned models over events: shot goal probability, pass completion, player roles.

Models are Spark ML pipelines (feature encoding, assembly, then logistic
regression or k-means), trained distributed over the training matches and
saved to the shared work folder. Matches form five groups by id. Passes are
scored in the group of ids divisible by 5 by a model of the others; shots are
few, so each group is scored by a model of its own, trained on the other four.
"""

from __future__ import annotations

import functools
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import events as ev
from touchline.operators.raw_zone import load_raw_events
from touchline.session import new_work_dir

GOAL_X, GOAL_Y = 120.0, 40.0
POST_HALF_WIDTH = 4.0


GROUPS = 5


def match_group(match_id) -> F.Column:
    """Group of a match, 0 to 4; files whose name is no id are in group 0."""
    return F.coalesce(F.pmod(match_id, F.lit(GROUPS)), F.lit(0))


def is_held_out(match_id) -> F.Column:
    return match_group(match_id) == 0


def _flag(col) -> F.Column:
    return F.coalesce(col, F.lit(False)).cast("double")


def _text(col) -> F.Column:
    return F.coalesce(col, F.lit("none"))


def shot_features(events: DataFrame) -> DataFrame:
    """Shots with a two-element location, their label and model features."""
    loc = F.col("location")
    shots = events.where(ev.is_shot() & (F.size(loc) == 2))
    x, y = F.element_at(loc, 1), F.element_at(loc, 2)
    dx, dy = F.lit(GOAL_X) - x, F.abs(F.lit(GOAL_Y) - y)
    dist = F.sqrt(dx * dx + dy * dy)
    # Angle subtended by the goal mouth from the shot location.
    a1 = F.atan2(F.lit(GOAL_Y + POST_HALF_WIDTH) - y, dx)
    a2 = F.atan2(F.lit(GOAL_Y - POST_HALF_WIDTH) - y, dx)
    return shots.select(
        "match_id", "id",
        ev.is_shot_goal().cast("double").alias("label"),
        x.alias("x"), y.alias("y"), dist.alias("distance"), F.abs(a1 - a2).alias("goal_angle"),
        F.log1p(dist).alias("log_distance"),
        _text(F.col("shot.body_part.name")).alias("body_part"),
        _text(F.col("shot.technique.name")).alias("technique"),
        _text(F.col("shot.type.name")).alias("shot_type"),
        _text(F.col("play_pattern.name")).alias("play_pattern"),
        _flag(F.col("shot.first_time")).alias("first_time"),
        _flag(F.col("under_pressure")).alias("under_pressure"))


def pass_features(events: DataFrame) -> DataFrame:
    """Passes with start and end location, their completion label and model features."""
    loc, end = F.col("location"), F.col("pass.end_location")
    passes = events.where(ev.is_pass() & loc.isNotNull() & end.isNotNull())
    x, y = F.element_at(loc, 1), F.element_at(loc, 2)
    ex, ey = F.element_at(end, 1), F.element_at(end, 2)
    return passes.select(
        "match_id", "id",
        F.col("pass.outcome").isNull().cast("double").alias("label"),
        x.alias("x"), y.alias("y"), ex.alias("end_x"), ey.alias("end_y"),
        (ex - x).alias("dx"), (ey - y).alias("dy"),
        F.coalesce(F.col("pass.length"), F.sqrt((ex - x) ** 2 + (ey - y) ** 2)).alias("length"),
        F.coalesce(F.col("pass.angle"), F.atan2(ey - y, ex - x)).alias("angle"),
        _text(F.col("pass.height.name")).alias("height"),
        _text(F.col("pass.body_part.name")).alias("body_part"),
        _text(F.col("pass.type.name")).alias("pass_type"),
        _text(F.col("play_pattern.name")).alias("play_pattern"),
        _flag(F.col("under_pressure")).alias("under_pressure"))


def _classifier(numeric: list[str], categorical: list[str], penalty: float) -> Pipeline:
    indexed, encoded = [f"{c}_ix" for c in categorical], [f"{c}_oh" for c in categorical]
    return Pipeline(stages=[
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + encoded, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=penalty, elasticNetParam=0.0),
    ])


def _stored(features: DataFrame, name: str) -> DataFrame:
    """The features written once, so that training does not derive them from the events in every pass."""
    path = new_work_dir(features.sparkSession, name) + "/features"
    features.write.parquet(path)
    return features.sparkSession.read.parquet(path)


def fit_and_score(features: DataFrame, group: int, classifier: Pipeline, out_col: str, model_path: str) -> DataFrame:
    """Train on the matches of the other groups, save the fitted pipeline, score the matches of ``group``."""
    held_out = match_group(F.col("match_id")) == group
    model = classifier.fit(features.where(~held_out))
    model.write().overwrite().save(model_path)
    return model.transform(features.where(held_out)).select("match_id", "id", vector_to_array("probability")[1].alias(out_col))


SHOT_NUMERIC = ["x", "y", "distance", "goal_angle", "log_distance", "first_time", "under_pressure"]
SHOT_CATEGORICAL = ["body_part", "technique", "shot_type", "play_pattern"]
#: Goals are rare and the features overlap, so weights are held close to zero.
SHOT_PENALTY = 0.1


# Event fields the report reads.
SHOT_GOAL_MODEL_FIELDS = [
    "type.name", "location", "shot.outcome.name", "shot.body_part.name", "shot.technique.name",
    "shot.type.name", "play_pattern.name", "shot.first_time", "under_pressure",
]


def shot_goal_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Goal probability of each shot, from a model that saw no match of the shot's group.

    The fitted models are saved as ``<model_path>/group-<n>``.
    """
    model_path = model_path or new_work_dir(spark, "shot-model") + "/models"
    features = _stored(shot_features(load_raw_events(spark, tables_dir, SHOT_GOAL_MODEL_FIELDS)), "shots")
    classifier = _classifier(SHOT_NUMERIC, SHOT_CATEGORICAL, SHOT_PENALTY)
    return functools.reduce(DataFrame.unionByName, (
        fit_and_score(features, group, classifier, "p_goal", f"{model_path}/group-{group}") for group in range(GROUPS)))


PASS_NUMERIC = ["x", "y", "end_x", "end_y", "dx", "dy", "length", "angle", "under_pressure"]
PASS_CATEGORICAL = ["height", "body_part", "pass_type", "play_pattern"]
PASS_PENALTY = 0.001


# Event fields the report reads.
PASS_COMPLETION_MODEL_FIELDS = [
    "type.name", "location", "pass.end_location", "pass.outcome", "pass.length", "pass.angle",
    "pass.height.name", "pass.body_part.name", "pass.type.name", "play_pattern.name",
    "under_pressure",
]


def pass_completion_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Completion probability of each held-out pass from a model trained on the other matches."""
    model_path = model_path or new_work_dir(spark, "pass-model") + "/model"
    features = _stored(pass_features(load_raw_events(spark, tables_dir, PASS_COMPLETION_MODEL_FIELDS)), "passes")
    return fit_and_score(features, 0, _classifier(PASS_NUMERIC, PASS_CATEGORICAL, PASS_PENALTY), "p_complete", model_path)


def log_loss(scored: DataFrame, labels: DataFrame, p_col: str) -> float:
    """Mean log loss of predictions against labels (joined on match and id)."""
    eps = 1e-15
    p = F.least(F.greatest(F.col(p_col), F.lit(eps)), F.lit(1 - eps))
    j = scored.join(labels.select("match_id", "id", "label"), ["match_id", "id"])
    return j.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]


def baseline_log_loss(features: DataFrame, groups: tuple[int, ...] = (0,)) -> float:
    """Log loss on the rows of some groups of giving each the base rate of the groups other than its own."""
    counts = {r["g"]: (r["n"], r["hits"]) for r in features.groupBy(match_group(F.col("match_id")).alias("g"))
              .agg(F.count("*").alias("n"), F.sum("label").alias("hits")).collect()}
    n_all, hits_all = (sum(values) for values in zip(*counts.values()))
    loss = scored = 0
    for n, hits in (counts[g] for g in groups if g in counts):
        rate = (hits_all - hits) / (n_all - n)
        loss -= hits * math.log(rate) + (n - hits) * math.log(1 - rate)
        scored += n
    return loss / scored

# ---------------------------------------------------------------- roles


ROLE_ACTIONS = ["Pass", "Ball Receipt*", "Carry", "Pressure", "Ball Recovery", "Duel", "Clearance",
                "Interception", "Block", "Dribble", "Shot", "Goal Keeper", "Foul Committed", "Miscontrol"]


def player_profiles(events: DataFrame) -> DataFrame:
    """Per-90-minute counts of each action type per player, plus pitch position.

    Minutes played in a match are taken as the span between the player's
    first and last event (at least one minute).
    """
    acting = events.where(ev.player_id().isNotNull())
    minute = F.col("minute") + F.col("second") / 60.0
    spans = (acting.groupBy("match_id", ev.player_id().alias("player_id"))
             .agg(F.greatest(F.max(minute) - F.min(minute), F.lit(1.0)).alias("minutes")))
    minutes = spans.groupBy("player_id").agg(F.sum("minutes").alias("minutes"))
    typed = acting.select(ev.player_id().alias("player_id"), ev.type_name().alias("type_name"),
                          F.get("location", F.lit(0)).alias("x"), F.get("location", F.lit(1)).alias("y"))
    counts = (typed.groupBy("player_id")
              .agg(*[F.count(F.when(F.col("type_name") == a, 1)).alias(f"n_{i}") for i, a in enumerate(ROLE_ACTIONS)],
                   F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y")))
    prof = counts.join(minutes, "player_id")
    per90 = [(F.col(f"n_{i}") * 90.0 / F.col("minutes")).alias(f"p90_{i}") for i in range(len(ROLE_ACTIONS))]
    return prof.select("player_id", "minutes", F.coalesce("mean_x", F.lit(60.0)).alias("mean_x"),
                       F.abs(F.coalesce("mean_y", F.lit(40.0)) - 40.0).alias("width"), *per90)


def cluster_roles(profiles: DataFrame, k: int = 6, seed: int = 7, model_path: str | None = None,
                  min_minutes: float = 30.0) -> DataFrame:
    """Group player profiles into ``k`` roles with k-means on standardised features.

    The roles are learned from players with ``min_minutes`` or more, whose
    profiles are steady (from all players when fewer than ``k`` have them);
    every player gets the nearest role.
    """
    feats = [c for c in profiles.columns if c.startswith("p90_")] + ["mean_x", "width"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="role", k=k, seed=seed, maxIter=50),
    ])
    steady = profiles.where(F.col("minutes") >= min_minutes)
    model = pipe.fit(steady if steady.count() >= k else profiles)
    if model_path:
        model.write().overwrite().save(model_path)
    out = model.transform(profiles)
    return out.select("player_id", F.col("role").cast("int").alias("role"), "minutes", "mean_x", "width",
                      *[F.col(f"p90_{i}").alias(f"per90_{a.lower().replace(' ', '_').replace('*', '')}")
                        for i, a in enumerate(ROLE_ACTIONS)])


# Event fields the report reads.
PLAYER_ROLE_CLUSTERS_FIELDS = [
    "player.id", "minute", "second", "type.name", "location",
]


def player_role_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players grouped into playing roles from their per-90-minute action profiles."""
    path = new_work_dir(spark, "roles") + "/model"
    return cluster_roles(player_profiles(load_raw_events(spark, tables_dir, PLAYER_ROLE_CLUSTERS_FIELDS)), model_path=path)
