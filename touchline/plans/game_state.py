"""How teams shoot and score while leading, level and trailing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.datetime import clock_ms
from touchline.operators import events as ev
from touchline.operators.raw_zone import load_raw_events
from touchline.plans.sql_common import GOAL_SQL, RAW_EVENTS_CTE


def summarise_game_states(events: DataFrame) -> DataFrame:
    """Minutes, shots, goals and expected goals of each team in each state of play.

    At every event each team of the match is leading, level or trailing by
    the goals before it. An event stands for the time since the one before it
    in its period. Penalty shoot-outs are left out.
    """
    order = ["index", "id"]
    before = Window.partitionBy("source_path", "period").orderBy(*order)
    played = (events.where(F.col("period").between(1, 4))
              .select("source_path", "period", *order, clock_ms(F.col("timestamp")).alias("ms"),
                      ev.team_id().alias("acting"), ev.is_shot().alias("is_shot"), ev.is_goal().alias("is_goal"),
                      ev.xg().cast("double").alias("xg"))
              .withColumn("spent", F.col("ms") - F.lag("ms", 1, 0).over(before)))
    teams = played.where("acting IS NOT NULL").select("source_path", F.col("acting").alias("team_id")).distinct()
    earlier = (Window.partitionBy("source_path", "team_id").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    own = F.col("acting") == F.col("team_id")
    lead = F.coalesce(F.sum(F.when(F.col("is_goal"), F.when(own, 1).when(~own, -1))).over(earlier), F.lit(0))
    state = F.when(lead > 0, "leading").when(lead < 0, "trailing").otherwise("level")
    return (played.join(teams, "source_path").withColumn("state", state)
            .groupBy("team_id", "state")
            .agg((F.coalesce(F.sum("spent"), F.lit(0)) / 60_000).alias("minutes"),
                 ev.count_if(own & F.col("is_shot")).alias("shots"),
                 ev.count_if(own & F.col("is_goal")).alias("goals"),
                 F.coalesce(F.sum(F.when(own, F.col("xg"))), F.lit(0.0)).alias("xg")))


# Event fields the report reads.
TEAM_GAME_STATE_FIELDS = [
    "period", "index", "timestamp", "type.name", "team.id", "shot.outcome.name", "shot.provider_xg",
]


def team_game_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's time, shots and goals while leading, level and trailing, over all matches."""
    return summarise_game_states(load_raw_events(spark, tables_dir, TEAM_GAME_STATE_FIELDS))


TEAM_GAME_STATE_SQL = "WITH " + RAW_EVENTS_CTE + rf""",
t AS (
  SELECT source_path, period, epoch_ms(TRY_CAST("timestamp" AS TIME)) AS ms, e.team.id AS acting,
         coalesce(e."type".name = 'Shot', false) AS is_shot, {GOAL_SQL} AS is_goal, e.shot.provider_xg AS xg,
         row_number() OVER (PARTITION BY source_path ORDER BY "index", id) AS n
  FROM raw_events e WHERE period BETWEEN 1 AND 4
), spent AS (
  SELECT *, ms - lag(ms, 1, 0) OVER (PARTITION BY source_path, period ORDER BY n) AS spent FROM t
), goals AS (SELECT source_path, n, acting FROM t WHERE is_goal AND acting IS NOT NULL),
sides AS (SELECT DISTINCT source_path, acting AS team_id FROM t WHERE acting IS NOT NULL),
scored AS (
  SELECT s.*, team_id,
         (SELECT count(*) FILTER (WHERE g.acting = team_id) - count(*) FILTER (WHERE g.acting <> team_id)
          FROM goals g WHERE g.source_path = s.source_path AND g.n < s.n) AS lead
  FROM spent s JOIN sides USING (source_path)
)
SELECT team_id, CASE WHEN lead > 0 THEN 'leading' WHEN lead < 0 THEN 'trailing' ELSE 'level' END AS state,
       coalesce(sum(spent), 0) / 60000.0 AS minutes,
       count(*) FILTER (WHERE acting = team_id AND is_shot) AS shots,
       count(*) FILTER (WHERE acting = team_id AND is_goal) AS goals,
       coalesce(sum(xg) FILTER (WHERE acting = team_id), 0.0) AS xg
FROM scored GROUP BY ALL
"""
