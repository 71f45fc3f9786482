"""Chains of completed passes that lead up to a shot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.datetime import clock_ms
from touchline.operators import events as ev
from touchline.operators.raw_zone import load_raw_events
from touchline.plans.sql_common import RAW_EVENTS_CTE


def chains_before_shots(events: DataFrame) -> DataFrame:
    """One row per shot with the unbroken run of its team's completed passes directly before it.

    Passes and shots of a possession are cut into runs: a row goes on with the
    run of the row before it if that is a completed pass of the same team. So a
    shot always ends its run, and everything else in the run is its chain. The
    windows and groups hold one possession of one period, a short list.
    """
    possession = ["match_id", "period", "possession"]
    order = Window.partitionBy(*possession).orderBy("index", "id")
    rows = (events.where(ev.is_pass() | ev.is_shot())
            .select(*possession, "index", "id", ev.team_id().alias("team_id"), ev.is_shot().alias("is_shot"),
                    ev.is_completed_pass().alias("completed"), F.col("pass.length").alias("length"),
                    clock_ms(F.col("timestamp")).alias("clock_ms"), ev.is_shot_goal().alias("is_goal")))
    goes_on = F.lag("completed").over(order) & (F.lag("team_id").over(order) == F.col("team_id"))
    runs = (rows.withColumn("starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(order)))

    def of_shot(column: str):
        return F.max(F.when(F.col("is_shot"), F.col(column)))

    is_pass = ~F.col("is_shot")
    first = F.min_by(F.when(is_pass, F.struct("id", "clock_ms")), F.when(is_pass, F.struct("index", "id")))
    return (runs.groupBy(*possession, "run")
            .agg(of_shot("id").alias("shot_id"), of_shot("team_id").alias("team_id"),
                 F.count(F.when(is_pass, 1)).alias("n_passes"),
                 F.coalesce(F.sum(F.when(is_pass, F.col("length"))), F.lit(0.0)).alias("pass_distance"),
                 first.alias("first"), of_shot("clock_ms").alias("shot_ms"), of_shot("is_goal").alias("is_goal"))
            .where(F.col("shot_id").isNotNull())
            .select("match_id", "shot_id", "team_id", "n_passes", "pass_distance",
                    F.col("first.id").alias("first_pass_id"),
                    ((F.col("shot_ms") - F.col("first.clock_ms")) / 1000).alias("duration_s"), "is_goal"))


# Event fields the report reads.
PASS_SEQUENCE_CHAINS_FIELDS = [
    "period", "possession", "index", "type.name", "team.id", "timestamp", "pass.outcome", "pass.length",
    "shot.outcome.name",
]


def pass_sequence_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain of passes that led up to each shot: number, distance and duration."""
    return chains_before_shots(load_raw_events(spark, tables_dir, PASS_SEQUENCE_CHAINS_FIELDS))


PASS_SEQUENCE_CHAINS_SQL = "WITH " + RAW_EVENTS_CTE + r""",
e AS (
  SELECT match_id, id, e.team.id AS team_id, e."type".name = 'Shot' AS is_shot, e.pass.outcome IS NULL AS completed,
         e.pass.length AS length, epoch(TRY_CAST("timestamp" AS TIME)) AS clock,
         coalesce(e.shot.outcome.name = 'Goal', false) AS is_goal, period, possession,
         row_number() OVER (PARTITION BY match_id, period, possession ORDER BY "index", id) AS n
  FROM raw_events e WHERE e."type".name IN ('Pass', 'Shot')
), s AS (
  SELECT s.*, (SELECT coalesce(max(b.n), 0) FROM e b
               WHERE b.match_id = s.match_id AND b.period = s.period AND b.possession = s.possession AND b.n < s.n
                 AND (b.is_shot OR NOT b.completed OR b.team_id <> s.team_id)) AS broken_at
  FROM e s WHERE s.is_shot
)
SELECT s.match_id, s.id AS shot_id, s.team_id, count(p.id) AS n_passes, coalesce(sum(p.length), 0.0) AS pass_distance,
       arg_min(p.id, p.n) AS first_pass_id, s.clock - min_by(p.clock, p.n) AS duration_s, s.is_goal
FROM s LEFT JOIN e p ON p.match_id = s.match_id AND p.period = s.period AND p.possession = s.possession
                    AND p.n > s.broken_at AND p.n < s.n
GROUP BY s.match_id, s.id, s.team_id, s.is_goal, s.clock
"""
