"""Per-match event reports: team and player summaries, shots, passes, possessions.

Every report reads the raw-zone view of the event deliveries (latest version
of each file, rows repeated inside a file counted once) and aggregates with
built-in expressions, so the work stays in whole-stage code generation and
each grouping is partially aggregated before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import events as ev
from touchline.operators.raw_zone import load_raw_events
from touchline.plans.sql_common import CARD_SQL, GOAL_SQL, RAW_EVENTS_CTE

# ---------------------------------------------------------------- team / match


def summarise_team_matches(events: DataFrame) -> DataFrame:
    """One row per (match, acting team): events, passes, shots, goals, xG, fouls, cards."""
    return (events
            .where(ev.team_id().isNotNull())
            .groupBy("match_id", ev.team_id().alias("team_id"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 ev.count_if(ev.is_pass()).alias("passes"),
                 ev.count_if(ev.is_completed_pass()).alias("completed_passes"),
                 ev.count_if(ev.is_shot()).alias("shots"),
                 ev.count_if(ev.is_goal()).alias("goals"),
                 F.coalesce(F.sum(F.when(ev.is_shot(), ev.xg())), F.lit(0.0)).alias("xg"),
                 ev.count_if(ev.is_type("Foul Committed")).alias("fouls"),
                 ev.count_if(ev.is_card()).alias("cards")))


# Event fields the report reads.
TEAM_MATCH_SUMMARY_FIELDS = [
    "type.name", "team.id", "pass.outcome", "shot.outcome.name", "shot.provider_xg",
    "foul_committed.card", "bad_behaviour.card",
]


def team_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's events in each match: passes, completion, shots, goals, xG, fouls, cards."""
    return summarise_team_matches(load_raw_events(spark, tables_dir, TEAM_MATCH_SUMMARY_FIELDS))


TEAM_MATCH_SUMMARY_SQL = "WITH " + RAW_EVENTS_CTE + rf"""
SELECT match_id, e.team.id AS team_id, count(*) AS n_events,
       count(*) FILTER (WHERE e."type".name = 'Pass') AS passes,
       count(*) FILTER (WHERE e."type".name = 'Pass' AND e.pass.outcome IS NULL) AS completed_passes,
       count(*) FILTER (WHERE e."type".name = 'Shot') AS shots,
       count(*) FILTER (WHERE {GOAL_SQL}) AS goals,
       coalesce(sum(e.shot.provider_xg) FILTER (WHERE e."type".name = 'Shot'), 0.0) AS xg,
       count(*) FILTER (WHERE e."type".name = 'Foul Committed') AS fouls,
       count(*) FILTER (WHERE {CARD_SQL}) AS cards
FROM raw_events e WHERE e.team.id IS NOT NULL
GROUP BY ALL
"""

# ---------------------------------------------------------------- player / match


def summarise_player_matches(events: DataFrame) -> DataFrame:
    """One row per (match, player) acting in it."""
    return (events
            .where(ev.player_id().isNotNull())
            .groupBy("match_id", ev.player_id().alias("player_id"))
            .agg(F.min(ev.team_id()).alias("team_id"),
                 F.count(F.lit(1)).alias("n_events"),
                 ev.count_if(ev.is_pass()).alias("passes"),
                 ev.count_if(ev.is_completed_pass()).alias("completed_passes"),
                 ev.count_if(ev.is_shot()).alias("shots"),
                 ev.count_if(ev.is_shot() & ev.is_shot_goal()).alias("goals"),
                 F.coalesce(F.sum(ev.xg()), F.lit(0.0)).alias("xg"),
                 ev.count_if(ev.is_pass() & F.coalesce(F.col("pass.goal_assist"), F.lit(False)))
                 .alias("assists")))


# Event fields the report reads.
PLAYER_MATCH_STATS_FIELDS = [
    "player.id", "team.id", "type.name", "pass.outcome", "shot.outcome.name", "shot.provider_xg",
    "pass.goal_assist",
]


def player_match_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's events, passes, shots, goals, xG and assists in each match."""
    return summarise_player_matches(load_raw_events(spark, tables_dir, PLAYER_MATCH_STATS_FIELDS))


PLAYER_MATCH_STATS_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT match_id, e.player.id AS player_id, min(e.team.id) AS team_id, count(*) AS n_events,
       count(*) FILTER (WHERE e."type".name = 'Pass') AS passes,
       count(*) FILTER (WHERE e."type".name = 'Pass' AND e.pass.outcome IS NULL) AS completed_passes,
       count(*) FILTER (WHERE e."type".name = 'Shot') AS shots,
       count(*) FILTER (WHERE e."type".name = 'Shot' AND e.shot.outcome.name = 'Goal') AS goals,
       coalesce(sum(e.shot.provider_xg), 0.0) AS xg,
       count(*) FILTER (WHERE e."type".name = 'Pass' AND e.pass.goal_assist) AS assists
FROM raw_events e WHERE e.player.id IS NOT NULL
GROUP BY ALL
"""

# ---------------------------------------------------------------- shots


def shots_table(events: DataFrame) -> DataFrame:
    """One row per shot with place, target, xG, outcome and key pass."""
    loc = F.col("location")
    end = F.col("shot.end_location")
    return (events.where(ev.is_shot())
            .select("match_id", "id",
                    ev.team_id().alias("team_id"),
                    ev.player_id().alias("player_id"),
                    "period", "minute", "second",
                    F.try_element_at(loc, F.lit(1)).alias("x"),
                    F.try_element_at(loc, F.lit(2)).alias("y"),
                    F.try_element_at(end, F.lit(1)).alias("end_x"),
                    F.try_element_at(end, F.lit(2)).alias("end_y"),
                    F.try_element_at(end, F.lit(3)).alias("end_z"),
                    ev.xg().cast("double").alias("xg"),
                    F.col("shot.outcome.name").alias("outcome"),
                    F.col("shot.body_part.name").alias("body_part"),
                    F.col("shot.type.name").alias("shot_type"),
                    ev.is_shot_goal().alias("is_goal"),
                    F.col("shot.key_pass_id").cast("string").alias("key_pass_id")))


# Event fields the report reads.
SHOT_EVENTS_FIELDS = [
    "type.name", "team.id", "player.id", "period", "minute", "second", "location",
    "shot.end_location", "shot.provider_xg", "shot.outcome.name", "shot.body_part.name",
    "shot.type.name", "shot.key_pass_id",
]


def shot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shot table: one row per shot."""
    return shots_table(load_raw_events(spark, tables_dir, SHOT_EVENTS_FIELDS))


SHOT_EVENTS_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT match_id, id, e.team.id AS team_id, e.player.id AS player_id, period, minute, second,
       e.location[1] AS x, e.location[2] AS y,
       e.shot.end_location[1] AS end_x, e.shot.end_location[2] AS end_y, e.shot.end_location[3] AS end_z,
       CAST(e.shot.provider_xg AS DOUBLE) AS xg, e.shot.outcome.name AS outcome,
       e.shot.body_part.name AS body_part, e.shot."type".name AS shot_type,
       coalesce(e.shot.outcome.name = 'Goal', false) AS is_goal,
       CAST(e.shot.key_pass_id AS VARCHAR) AS key_pass_id
FROM raw_events e WHERE e."type".name = 'Shot'
"""


def summarise_shots_by_play_pattern(events: DataFrame) -> DataFrame:
    return (events.where(ev.is_shot())
            .groupBy(ev.team_id().alias("team_id"), F.col("play_pattern.name").alias("play_pattern"))
            .agg(F.count(F.lit(1)).alias("shots"),
                 ev.count_if(ev.is_shot_goal()).alias("goals"),
                 F.coalesce(F.sum(ev.xg()), F.lit(0.0)).alias("xg"),
                 ev.count_if(F.col("shot.type.name") == "Penalty").alias("penalties")))


# Event fields the report reads.
SHOTS_BY_PLAY_PATTERN_FIELDS = [
    "type.name", "team.id", "play_pattern.name", "shot.outcome.name", "shot.provider_xg",
    "shot.type.name",
]


def shots_by_play_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots, goals, xG and penalties per team and phase of play."""
    return summarise_shots_by_play_pattern(load_raw_events(spark, tables_dir, SHOTS_BY_PLAY_PATTERN_FIELDS))


SHOTS_BY_PLAY_PATTERN_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT e.team.id AS team_id, e.play_pattern.name AS play_pattern, count(*) AS shots,
       count(*) FILTER (WHERE e.shot.outcome.name = 'Goal') AS goals,
       coalesce(sum(e.shot.provider_xg), 0.0) AS xg,
       count(*) FILTER (WHERE e.shot."type".name = 'Penalty') AS penalties
FROM raw_events e WHERE e."type".name = 'Shot'
GROUP BY ALL
"""


def calibrate_xg(events: DataFrame, bins: int = 10) -> DataFrame:
    """Supplied xG against actual goal rate in equal-width probability bins."""
    shots = events.where(ev.is_shot() & ev.xg().isNotNull())
    b = F.greatest(F.least(F.floor(ev.xg() * bins), F.lit(bins - 1)), F.lit(0)).cast("int")
    return (shots.groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("shots"),
                 ev.count_if(ev.is_shot_goal()).alias("goals"),
                 F.avg(ev.xg()).alias("mean_xg"))
            .withColumn("goal_rate", F.col("goals") / F.col("shots")))


# Event fields the report reads.
XG_CALIBRATION_FIELDS = [
    "type.name", "shot.provider_xg", "shot.outcome.name",
]


def xg_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied expected goals against actual goal rates in ten bins."""
    return calibrate_xg(load_raw_events(spark, tables_dir, XG_CALIBRATION_FIELDS))


XG_CALIBRATION_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT CAST(greatest(least(floor(e.shot.provider_xg * 10), 9), 0) AS INTEGER) AS bin,
       count(*) AS shots, count(*) FILTER (WHERE e.shot.outcome.name = 'Goal') AS goals,
       avg(e.shot.provider_xg) AS mean_xg,
       (count(*) FILTER (WHERE e.shot.outcome.name = 'Goal'))::DOUBLE / count(*) AS goal_rate
FROM raw_events e WHERE e."type".name = 'Shot' AND e.shot.provider_xg IS NOT NULL
GROUP BY ALL
"""

# ---------------------------------------------------------------- passes


def completed_pass_network(events: DataFrame) -> DataFrame:
    """Completed passes between each passer and recipient of a team in each match."""
    passes = events.where(ev.is_completed_pass() & ev.player_id().isNotNull()
                          & F.col("pass.recipient.id").isNotNull())
    return (passes.groupBy("match_id", ev.team_id().alias("team_id"),
                           ev.player_id().alias("passer_id"),
                           F.col("pass.recipient.id").alias("recipient_id"))
            .agg(F.count(F.lit(1)).alias("passes"),
                 F.avg(F.col("pass.length")).alias("mean_length")))


# Event fields the report reads.
PASS_NETWORK_FIELDS = [
    "type.name", "pass.outcome", "player.id", "pass.recipient.id", "team.id", "pass.length",
]


def pass_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed-pass counts and mean length per passer, recipient, team and match."""
    return completed_pass_network(load_raw_events(spark, tables_dir, PASS_NETWORK_FIELDS))


PASS_NETWORK_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT match_id, e.team.id AS team_id, e.player.id AS passer_id, e.pass.recipient.id AS recipient_id,
       count(*) AS passes, avg(e.pass.length) AS mean_length
FROM raw_events e
WHERE e."type".name = 'Pass' AND e.pass.outcome IS NULL
  AND e.player.id IS NOT NULL AND e.pass.recipient.id IS NOT NULL
GROUP BY ALL
"""


def pass_completion_under_pressure(events: DataFrame) -> DataFrame:
    passes = events.where(ev.is_pass() & ev.player_id().isNotNull())
    pressure = F.coalesce(F.col("under_pressure"), F.lit(False))
    return (passes.groupBy(ev.player_id().alias("player_id"), pressure.alias("under_pressure"))
            .agg(F.count(F.lit(1)).alias("passes"),
                 ev.count_if(ev.is_completed_pass()).alias("completed"))
            .withColumn("completion", F.col("completed") / F.col("passes")))


# Event fields the report reads.
PRESSURE_PASS_COMPLETION_FIELDS = [
    "type.name", "player.id", "under_pressure", "pass.outcome",
]


def pressure_pass_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's pass completion under pressure and without it."""
    return pass_completion_under_pressure(load_raw_events(spark, tables_dir, PRESSURE_PASS_COMPLETION_FIELDS))


PRESSURE_PASS_COMPLETION_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT e.player.id AS player_id, coalesce(e.under_pressure, false) AS under_pressure,
       count(*) AS passes, count(*) FILTER (WHERE e.pass.outcome IS NULL) AS completed,
       (count(*) FILTER (WHERE e.pass.outcome IS NULL))::DOUBLE / count(*) AS completion
FROM raw_events e WHERE e."type".name = 'Pass' AND e.player.id IS NOT NULL
GROUP BY ALL
"""

# ---------------------------------------------------------------- possessions


def summarise_possessions(events: DataFrame) -> DataFrame:
    """One row per (match, possession): team, period, span, size, duration, shot ending.

    The possession's team and period come from its first event (smallest
    index). Shot-taking teams are gathered as a set (at most a few ids), so a
    single aggregation pass answers whether the possession team shot.
    """
    agg = (events.groupBy("match_id", "possession")
           .agg(F.min_by(F.struct(F.col("possession_team.id").alias("team_id"),
                                  F.col("period").alias("period")), F.col("index")).alias("first"),
                F.min("index").alias("first_index"),
                F.max("index").alias("last_index"),
                F.count(F.lit(1)).alias("n_events"),
                F.coalesce(F.sum("duration"), F.lit(0.0)).alias("duration_s"),
                F.collect_set(F.when(ev.is_shot(), ev.team_id())).alias("shot_teams")))
    team = F.col("first.team_id")
    return agg.select(
        "match_id", "possession", team.alias("team_id"), F.col("first.period").alias("period"),
        "first_index", "last_index", "n_events", "duration_s",
        F.coalesce(F.array_contains(F.col("shot_teams"), team), F.lit(False)).alias("ended_in_shot"))


# Event fields the report reads.
POSSESSION_SUMMARY_FIELDS = [
    "possession", "possession_team.id", "period", "index", "duration", "type.name", "team.id",
]


def possession_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team, span, length, duration and shot ending of each possession."""
    return summarise_possessions(load_raw_events(spark, tables_dir, POSSESSION_SUMMARY_FIELDS))


POSSESSION_SUMMARY_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT match_id, possession,
       arg_min(e.possession_team.id, e."index") AS team_id,
       arg_min(e.period, e."index") AS period,
       min(e."index") AS first_index, max(e."index") AS last_index, count(*) AS n_events,
       coalesce(sum(e.duration), 0.0) AS duration_s,
       coalesce(bool_or(e."type".name = 'Shot' AND e.team.id = first_team), false) AS ended_in_shot
FROM (SELECT *, arg_min(possession_team.id, "index") OVER (PARTITION BY match_id, possession) AS first_team
      FROM raw_events) e
GROUP BY ALL
"""

def possession_shares(events: DataFrame) -> DataFrame:
    """Possessions and possession time per team and match, with each team's share of the match's time.

    Built on the possession summary (one row per possession); the share
    divides by the match total over the few team rows of each match.
    """
    per_team = (summarise_possessions(events)
                .groupBy("match_id", "team_id")
                .agg(F.count(F.lit(1)).alias("possessions"), F.sum("duration_s").alias("possession_s")))
    total = F.sum("possession_s").over(Window.partitionBy("match_id"))
    return per_team.withColumn("share", F.try_divide(F.col("possession_s"), total))


# Event fields the report reads.
TEAM_POSSESSION_SHARE_FIELDS = POSSESSION_SUMMARY_FIELDS


def team_possession_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's possessions, possession time and share of possession time in each match."""
    return possession_shares(load_raw_events(spark, tables_dir, TEAM_POSSESSION_SHARE_FIELDS))


TEAM_POSSESSION_SHARE_SQL = "WITH p AS (" + POSSESSION_SUMMARY_SQL + r"""),
t AS (SELECT match_id, team_id, count(*) AS possessions, sum(duration_s) AS possession_s FROM p GROUP BY ALL)
SELECT match_id, team_id, possessions, possession_s,
       possession_s / nullif(sum(possession_s) OVER (PARTITION BY match_id), 0) AS share
FROM t
"""

# ---------------------------------------------------------------- substitutions


def substitutions(events: DataFrame) -> DataFrame:
    return (events.where(ev.is_type("Substitution"))
            .select("match_id", "id", ev.team_id().alias("team_id"), "period", "minute", "second",
                    ev.player_id().alias("player_off_id"),
                    F.col("substitution.replacement.id").alias("player_on_id"),
                    F.col("substitution.outcome.name").alias("reason")))


# Event fields the report reads.
SUBSTITUTION_TIMELINE_FIELDS = [
    "type.name", "team.id", "period", "minute", "second", "player.id",
    "substitution.replacement.id", "substitution.outcome.name",
]


def substitution_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every substitution with its time, the players leaving and entering, and the reason."""
    return substitutions(load_raw_events(spark, tables_dir, SUBSTITUTION_TIMELINE_FIELDS))


SUBSTITUTION_TIMELINE_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT match_id, id, e.team.id AS team_id, period, minute, second,
       e.player.id AS player_off_id, e.substitution.replacement.id AS player_on_id,
       e.substitution.outcome.name AS reason
FROM raw_events e WHERE e."type".name = 'Substitution'
"""
