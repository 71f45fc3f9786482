"""What chances were worth: credit for the attacks behind them, and the points they deserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import events as ev
from touchline.operators.raw_zone import load_current_matches, load_raw_events, played
from touchline.plans.match_results import team_sides
from touchline.plans.sql_common import PLAYED_MATCHES_CTE, RAW_EVENTS_CTE

# ---------------------------------------------------------------- credit for attacks


def attack_credit(events: DataFrame) -> DataFrame:
    """Expected goals of the attacks each player took part in, and of those they only helped to build.

    An attack is a team's part of a possession with at least one shot; it is
    worth the chance that any of its shots scores. Events are first reduced to
    one row per player and attack, so the window that spreads an attack's worth
    over its players holds one row for each of them.
    """
    shot_misses = F.when(ev.is_shot(), 1 - F.coalesce(ev.xg(), F.lit(0.0)))
    direct = ev.is_shot() | (ev.is_pass() & F.col("pass.assisted_shot_id").isNotNull())
    parts = (events.where(ev.team_id().isNotNull())
             .groupBy("match_id", "possession", ev.team_id().alias("team_id"), ev.player_id().alias("player_id"))
             .agg(F.product(shot_misses).alias("misses"), F.max(direct).alias("direct")))
    attack = Window.partitionBy("match_id", "possession", "team_id")
    worth = (parts.withColumn("xg", 1 - F.product("misses").over(attack))
             .where(F.col("player_id").isNotNull() & F.col("xg").isNotNull()))
    return (worth.groupBy("player_id")
            .agg(F.count("*").alias("attacks"), F.sum("xg").alias("xg_chain"),
                 F.sum(F.when(F.col("direct"), 0.0).otherwise(F.col("xg"))).alias("xg_buildup")))


# Event fields the report reads.
PLAYER_XG_CHAIN_FIELDS = [
    "possession", "type.name", "team.id", "player.id", "shot.provider_xg", "pass.assisted_shot_id",
]


def player_xg_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players credited with the expected goals of the attacks they took part in."""
    return attack_credit(load_raw_events(spark, tables_dir, PLAYER_XG_CHAIN_FIELDS))


PLAYER_XG_CHAIN_SQL = "WITH " + RAW_EVENTS_CTE + r""",
e AS (
  SELECT match_id, possession, e.team.id AS team_id, e.player.id AS player_id, e."type".name AS kind,
         coalesce(e.shot.provider_xg, 0) AS xg, e."pass".assisted_shot_id AS assisted
  FROM raw_events e WHERE e.team.id IS NOT NULL
), attacks AS (
  SELECT match_id, possession, team_id, 1 - product(1 - xg) AS xg FROM e WHERE kind = 'Shot' GROUP BY ALL
), parts AS (
  SELECT match_id, possession, team_id, player_id,
         bool_or(coalesce(kind = 'Shot' OR (kind = 'Pass' AND assisted IS NOT NULL), false)) AS direct
  FROM e WHERE player_id IS NOT NULL GROUP BY ALL
)
SELECT p.player_id, count(*) AS attacks, sum(a.xg) AS xg_chain,
       coalesce(sum(a.xg) FILTER (WHERE NOT p.direct), 0) AS xg_buildup
FROM parts p JOIN attacks a ON p.match_id IS NOT DISTINCT FROM a.match_id AND p.team_id = a.team_id
                           AND p.possession IS NOT DISTINCT FROM a.possession
GROUP BY p.player_id
"""

# ---------------------------------------------------------------- expected points


def goal_chances(shots: Column) -> Column:
    """Chances of 0, 1, 2 ... goals from an array of independent shots' chances."""
    none = F.array(F.lit(0.0))

    def add_shot(chances: Column, p: Column) -> Column:
        return F.zip_with(F.concat(chances, none), F.concat(none, chances), lambda same, one_less: same * (1 - p) + one_less * p)

    return F.aggregate(shots, F.array(F.lit(1.0)), add_shot)


def _deserved_points(own: Column, other: Column) -> Column:
    """Three times the chance of more goals than the opponent, plus that of equally many."""
    def points(p: Column, goals: Column) -> Column:
        fewer = F.aggregate(F.slice(other, F.lit(1), goals), F.lit(0.0), lambda total, q: total + q)
        return p * (3 * fewer + F.coalesce(F.get(other, goals), F.lit(0.0)))

    return F.aggregate(F.transform(own, points), F.lit(0.0), lambda total, p: total + p)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def deserved_standings(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Standings of each competition season by the points that the teams' chances deserved.

    Only played matches with events count. A match's shots are gathered into
    one row, some dozens at most; every other event only proves that the
    match has events.
    """
    shot = F.when(ev.is_shot() & F.col("period").between(1, 4) & ev.team_id().isNotNull(),
                  F.struct(ev.team_id().alias("team_id"), F.coalesce(ev.xg(), F.lit(0.0)).alias("xg")))
    shots = events.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(F.collect_list(shot).alias("shots"))

    def of(team: str) -> Column:
        return F.transform(F.filter("shots", lambda s: s["team_id"] == F.col(team)), lambda s: s["xg"])

    teams = F.struct(F.col("home_team.home_team_id").alias("home"), F.col("away_team.away_team_id").alias("away"))
    sides = (team_sides(played(matches).withColumn("teams", teams),
                        ["teams", F.col("competition.competition_id").alias("competition_id"),
                         F.col("season.season_id").alias("season_id")])
             .withColumn("other_id", F.when(F.col("is_home"), F.col("teams.away")).otherwise(F.col("teams.home")))
             .join(shots, "match_id")
             .withColumn("own", of("team_id")).withColumn("other", of("other_id")))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    table = (sides.groupBy("competition_id", "season_id", "team_id")
             .agg(F.count("*").alias("matches"),
                  F.sum(F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)).alias("points"),
                  F.sum(_deserved_points(goal_chances(F.col("own")), goal_chances(F.col("other")))).alias("expected_points"),
                  F.sum(_total(F.col("own"))).alias("xg_for"), F.sum(_total(F.col("other"))).alias("xg_against")))
    # Sums that differ by rounding alone share a rank. A season has few teams, so the window is small.
    better = F.expr("count(*) OVER (PARTITION BY competition_id, season_id ORDER BY expected_points DESC "
                    "RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9D PRECEDING)")
    return table.withColumn("expected_rank", (better + 1).cast("int"))


# Event fields the report reads.
EXPECTED_POINTS_TABLE_FIELDS = ["period", "type.name", "team.id", "shot.provider_xg"]


def expected_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings of every competition season as the matches' chances deserved."""
    return deserved_standings(load_current_matches(spark, tables_dir),
                              load_raw_events(spark, tables_dir, EXPECTED_POINTS_TABLE_FIELDS))


EXPECTED_POINTS_TABLE_SQL = "WITH RECURSIVE " + RAW_EVENTS_CTE + "," + PLAYED_MATCHES_CTE + r""",
sides AS (
  SELECT match_id, competition.competition_id AS competition_id, season.season_id AS season_id,
         unnest([{'t': home_team.home_team_id, 'o': away_team.away_team_id, 'f': home_score, 'a': away_score},
                 {'t': away_team.away_team_id, 'o': home_team.home_team_id, 'f': away_score, 'a': home_score}]) AS s
  FROM played_matches WHERE match_id IN (SELECT match_id FROM raw_events)
), shots AS (
  SELECT match_id, e.team.id AS team_id, coalesce(e.shot.provider_xg, 0) AS xg,
         row_number() OVER (PARTITION BY match_id, e.team.id ORDER BY id) AS n
  FROM raw_events e WHERE e."type".name = 'Shot' AND period BETWEEN 1 AND 4
), dist AS (
  SELECT match_id, s.t AS team_id, 0::BIGINT AS n, 0 AS goals, 1.0::DOUBLE AS p FROM sides
  UNION ALL
  SELECT d.match_id, d.team_id, d.n + 1, d.goals + g.g, sum(d.p * CASE g.g WHEN 1 THEN x.xg ELSE 1 - x.xg END)
  FROM dist d JOIN shots x ON x.match_id = d.match_id AND x.team_id = d.team_id AND x.n = d.n + 1, (VALUES (0), (1)) g(g)
  GROUP BY ALL
), final AS (
  SELECT match_id, team_id, goals, p FROM dist
  QUALIFY n = max(n) OVER (PARTITION BY match_id, team_id)
), deserved AS (
  SELECT a.match_id, a.team_id, b.team_id AS other_id,
         sum(a.p * b.p * CASE WHEN a.goals > b.goals THEN 3 WHEN a.goals = b.goals THEN 1 ELSE 0 END) AS points
  FROM final a JOIN final b ON a.match_id = b.match_id AND a.team_id <> b.team_id GROUP BY ALL
), total AS (SELECT match_id, team_id, sum(xg) AS xg FROM shots GROUP BY ALL),
t AS (
  SELECT competition_id, season_id, s.t AS team_id, count(*) AS matches,
         sum(CASE WHEN s.f > s.a THEN 3 WHEN s.f = s.a THEN 1 ELSE 0 END) AS points, sum(d.points) AS expected_points,
         sum(coalesce(f.xg, 0)) AS xg_for, sum(coalesce(a.xg, 0)) AS xg_against
  FROM sides JOIN deserved d ON d.match_id = sides.match_id AND d.team_id = s.t
  LEFT JOIN total f ON f.match_id = sides.match_id AND f.team_id = s.t
  LEFT JOIN total a ON a.match_id = sides.match_id AND a.team_id = s.o
  GROUP BY ALL
)
SELECT t.*, 1 + (SELECT count(*) FROM t u WHERE u.competition_id = t.competition_id AND u.season_id = t.season_id
                   AND u.expected_points > t.expected_points + 1e-9) AS expected_rank
FROM t
"""
