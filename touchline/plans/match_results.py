"""Results-based reports from match records: standings, form, head-to-head,
home advantage, and the team, referee and stadium dimensions.

All of them start from each match's current record (one row per match) and
split it into one row per team side with ``inline`` over a two-element
array, so the table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.datetime import match_datetime
from touchline.functions.text import trim_outer
from touchline.operators.raw_zone import load_current_matches, played
from touchline.plans.sql_common import CURRENT_MATCHES_CTE, PLAYED_MATCHES_CTE


def team_sides(matches: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (match, side): team_id, goals_for, goals_against, is_home."""
    extra = extra or []
    home = F.struct(F.col("home_team.home_team_id").alias("team_id"),
                    F.col("home_score").alias("goals_for"),
                    F.col("away_score").alias("goals_against"),
                    F.lit(True).alias("is_home"))
    away = F.struct(F.col("away_team.away_team_id").alias("team_id"),
                    F.col("away_score").alias("goals_for"),
                    F.col("home_score").alias("goals_against"),
                    F.lit(False).alias("is_home"))
    return matches.select("match_id", *extra, F.inline(F.array(home, away)))


def _result_points(gf, ga):
    return F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)


def standings(matches: DataFrame) -> DataFrame:
    """League table per competition season from played matches."""
    sides = team_sides(played(matches), [
        F.col("competition.competition_id").alias("competition_id"),
        F.col("season.season_id").alias("season_id")])
    gf, ga = F.col("goals_for"), F.col("goals_against")
    table = (sides.groupBy("competition_id", "season_id", "team_id")
             .agg(F.count(F.lit(1)).alias("played"),
                  F.count(F.when(gf > ga, 1)).alias("won"),
                  F.count(F.when(gf == ga, 1)).alias("drawn"),
                  F.count(F.when(gf < ga, 1)).alias("lost"),
                  F.sum(gf).alias("goals_for"),
                  F.sum(ga).alias("goals_against"))
             .withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
             .withColumn("points", F.col("won") * 3 + F.col("drawn")))
    # One row per team of a season, so the ranking window is small.
    w = Window.partitionBy("competition_id", "season_id").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc())
    return table.withColumn("rank", F.rank().over(w).cast("int"))


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings of every competition season."""
    return standings(load_current_matches(spark, tables_dir))


_SIDES_SQL = r""",
sides AS (
  SELECT match_id, competition.competition_id AS competition_id, season.season_id AS season_id,
         home_team.home_team_id AS team_id, home_score AS gf, away_score AS ga, true AS is_home
  FROM played_matches
  UNION ALL
  SELECT match_id, competition.competition_id, season.season_id,
         away_team.away_team_id, away_score, home_score, false
  FROM played_matches
)"""

LEAGUE_TABLE_SQL = "WITH " + PLAYED_MATCHES_CTE + _SIDES_SQL + r""",
t AS (
  SELECT competition_id, season_id, team_id, count(*) AS played,
         count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
         count(*) FILTER (WHERE gf < ga) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against
  FROM sides GROUP BY ALL
)
SELECT *, goals_for - goals_against AS goal_diff, won * 3 + drawn AS points,
       CAST(rank() OVER (PARTITION BY competition_id, season_id
                         ORDER BY won * 3 + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER) AS rank
FROM t
"""


def rolling_form(matches: DataFrame, window: int = 5) -> DataFrame:
    """Each team's points per played match and over that match and its previous ones.

    The window is per team, ordered by kick-off; a team's matches are few
    (one row per match played), so the partition stays small.
    """
    m = played(matches).withColumn("match_datetime", match_datetime(F.col("match_date"), F.col("kick_off")))
    m = m.where(F.col("match_datetime").isNotNull())
    sides = team_sides(m, ["match_datetime"])
    pts = _result_points(F.col("goals_for"), F.col("goals_against")).cast("int")
    w = (Window.partitionBy("team_id").orderBy("match_datetime", "match_id")
         .rowsBetween(-(window - 1), Window.currentRow))
    return (sides.select("team_id", "match_id", "match_datetime", pts.alias("points"))
            .withColumn("form_points", F.sum("points").over(w).cast("int"))
            .withColumn("matches_in_form", F.count(F.lit(1)).over(w).cast("int")))


def team_form_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's points per match and its form over that match and its four before."""
    return rolling_form(load_current_matches(spark, tables_dir))


_KICKOFF_SQL = r"""coalesce(try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S.%g'),
                  try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M'))"""

TEAM_FORM_ROLLING_SQL = "WITH " + PLAYED_MATCHES_CTE + rf""",
m AS (SELECT *, {_KICKOFF_SQL} AS match_datetime FROM played_matches),
sides AS (
  SELECT home_team.home_team_id AS team_id, match_id, match_datetime,
         CASE WHEN home_score > away_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END AS points
  FROM m WHERE match_datetime IS NOT NULL
  UNION ALL
  SELECT away_team.away_team_id, match_id, match_datetime,
         CASE WHEN away_score > home_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END
  FROM m WHERE match_datetime IS NOT NULL
)
SELECT team_id, match_id, match_datetime, CAST(points AS INTEGER) AS points,
       CAST(sum(points) OVER w AS INTEGER) AS form_points, CAST(count(*) OVER w AS INTEGER) AS matches_in_form
FROM sides
WINDOW w AS (PARTITION BY team_id ORDER BY match_datetime, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def summarise_head_to_head(matches: DataFrame) -> DataFrame:
    p = played(matches)
    h, a = F.col("home_team.home_team_id"), F.col("away_team.away_team_id")
    hs, as_ = F.col("home_score"), F.col("away_score")
    home_is_a = h < a
    a_goals = F.when(home_is_a, hs).otherwise(as_)
    b_goals = F.when(home_is_a, as_).otherwise(hs)
    pairs = p.select(F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"),
                     a_goals.alias("ag"), b_goals.alias("bg"))
    return (pairs.groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count(F.when(F.col("ag") > F.col("bg"), 1)).alias("a_wins"),
                 F.count(F.when(F.col("ag") < F.col("bg"), 1)).alias("b_wins"),
                 F.count(F.when(F.col("ag") == F.col("bg"), 1)).alias("draws"),
                 F.sum("ag").alias("a_goals"), F.sum("bg").alias("b_goals")))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results between every pair of teams that met."""
    return summarise_head_to_head(load_current_matches(spark, tables_dir))


HEAD_TO_HEAD_SQL = "WITH " + PLAYED_MATCHES_CTE + r""",
p AS (
  SELECT least(home_team.home_team_id, away_team.away_team_id) AS team_a,
         greatest(home_team.home_team_id, away_team.away_team_id) AS team_b,
         CASE WHEN home_team.home_team_id < away_team.away_team_id THEN home_score ELSE away_score END AS ag,
         CASE WHEN home_team.home_team_id < away_team.away_team_id THEN away_score ELSE home_score END AS bg
  FROM played_matches
)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ag > bg) AS a_wins,
       count(*) FILTER (WHERE ag < bg) AS b_wins, count(*) FILTER (WHERE ag = bg) AS draws,
       sum(ag) AS a_goals, sum(bg) AS b_goals
FROM p GROUP BY ALL
"""


def measure_home_advantage(matches: DataFrame) -> DataFrame:
    p = played(matches)
    hs, as_ = F.col("home_score"), F.col("away_score")
    n = F.count(F.lit(1))
    return (p.groupBy(F.col("competition.competition_id").alias("competition_id"),
                      F.col("season.season_id").alias("season_id"))
            .agg(n.alias("matches"),
                 (F.count(F.when(hs > as_, 1)) / n).alias("home_win_share"),
                 (F.count(F.when(hs == as_, 1)) / n).alias("draw_share"),
                 (F.count(F.when(hs < as_, 1)) / n).alias("away_win_share"),
                 F.avg(hs.cast("double")).alias("mean_home_goals"),
                 F.avg(as_.cast("double")).alias("mean_away_goals")))


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home wins, draws, away wins and mean goals per competition season."""
    return measure_home_advantage(load_current_matches(spark, tables_dir))


HOME_ADVANTAGE_SQL = "WITH " + PLAYED_MATCHES_CTE + r"""
SELECT competition.competition_id AS competition_id, season.season_id AS season_id, count(*) AS matches,
       (count(*) FILTER (WHERE home_score > away_score))::DOUBLE / count(*) AS home_win_share,
       (count(*) FILTER (WHERE home_score = away_score))::DOUBLE / count(*) AS draw_share,
       (count(*) FILTER (WHERE home_score < away_score))::DOUBLE / count(*) AS away_win_share,
       avg(home_score::DOUBLE) AS mean_home_goals, avg(away_score::DOUBLE) AS mean_away_goals
FROM played_matches GROUP BY ALL
"""

# ---------------------------------------------------------------- dimensions


def _most_frequent(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``, the most frequent non-NULL ``value`` (ties: smallest by code point)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(
        F.min_by(F.col(value), F.struct((-F.col("n")).alias("neg"), F.col(value).alias("v"))).alias(value))


def build_team_dimension(matches: DataFrame) -> DataFrame:
    home = matches.select("match_id",
                          F.col("home_team.home_team_id").alias("team_id"),
                          trim_outer(F.col("home_team.home_team_name")).alias("team_name"),
                          trim_outer(F.col("home_team.home_team_gender")).alias("gender"),
                          trim_outer(F.col("home_team.country.name")).alias("country_name"))
    away = matches.select("match_id",
                          F.col("away_team.away_team_id").alias("team_id"),
                          trim_outer(F.col("away_team.away_team_name")).alias("team_name"),
                          trim_outer(F.col("away_team.away_team_gender")).alias("gender"),
                          trim_outer(F.col("away_team.country.name")).alias("country_name"))
    sides = home.unionByName(away).where(F.col("team_id").isNotNull())
    n = sides.groupBy("team_id").agg(F.countDistinct("match_id").alias("n_matches"))
    out = n
    for col in ("team_name", "gender", "country_name"):
        out = out.join(_most_frequent(sides, "team_id", col), "team_id", "left")
    return out.select("team_id", "team_name", "gender", "country_name", "n_matches")


def team_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team table: clean name, gender, country and number of matches per team."""
    return build_team_dimension(load_current_matches(spark, tables_dir))


def _most_frequent_sql(src: str, key: str, value: str) -> str:
    return (f"(SELECT {key}, arg_min({value}, (-n, {value})) AS {value} FROM "
            f"(SELECT {key}, {value}, count(*) AS n FROM {src} WHERE {value} IS NOT NULL GROUP BY ALL) "
            f"GROUP BY {key})")


TEAM_DIMENSION_SQL = "WITH " + CURRENT_MATCHES_CTE + r""",
s AS (
  SELECT match_id, home_team.home_team_id AS team_id,
         regexp_replace(home_team.home_team_name, '^\s+|\s+$', '', 'g') AS team_name,
         regexp_replace(home_team.home_team_gender, '^\s+|\s+$', '', 'g') AS gender,
         regexp_replace(home_team.country.name, '^\s+|\s+$', '', 'g') AS country_name
  FROM current_matches
  UNION ALL
  SELECT match_id, away_team.away_team_id,
         regexp_replace(away_team.away_team_name, '^\s+|\s+$', '', 'g'),
         regexp_replace(away_team.away_team_gender, '^\s+|\s+$', '', 'g'),
         regexp_replace(away_team.country.name, '^\s+|\s+$', '', 'g')
  FROM current_matches
)
SELECT n.team_id, a.team_name, b.gender, c.country_name, n.n_matches
FROM (SELECT team_id, count(DISTINCT match_id) AS n_matches FROM s WHERE team_id IS NOT NULL GROUP BY team_id) n
LEFT JOIN """ + _most_frequent_sql("s", "team_id", "team_name") + r""" a USING (team_id)
LEFT JOIN """ + _most_frequent_sql("s", "team_id", "gender") + r""" b USING (team_id)
LEFT JOIN """ + _most_frequent_sql("s", "team_id", "country_name") + r""" c USING (team_id)
"""


def build_referee_dimension(matches: DataFrame) -> DataFrame:
    refs = matches.where(F.col("referee.id").isNotNull()).select(
        "match_id", F.col("referee.id").alias("referee_id"),
        F.col("referee.name").alias("name"), F.col("referee.country.name").alias("country"))
    n = refs.groupBy("referee_id").agg(F.countDistinct("match_id").alias("n_matches"))
    out = (n.join(_most_frequent(refs, "referee_id", "name"), "referee_id", "left")
           .join(_most_frequent(refs, "referee_id", "country"), "referee_id", "left"))
    return out.select("referee_id", "name", "country", "n_matches")


def referee_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referee table: name, country and matches refereed."""
    return build_referee_dimension(load_current_matches(spark, tables_dir))


REFEREE_DIMENSION_SQL = "WITH " + CURRENT_MATCHES_CTE + r""",
s AS (SELECT match_id, referee.id AS referee_id, referee.name AS name, referee.country.name AS country
      FROM current_matches WHERE referee.id IS NOT NULL)
SELECT n.referee_id, a.name, b.country, n.n_matches
FROM (SELECT referee_id, count(DISTINCT match_id) AS n_matches FROM s GROUP BY referee_id) n
LEFT JOIN """ + _most_frequent_sql("s", "referee_id", "name") + r""" a USING (referee_id)
LEFT JOIN """ + _most_frequent_sql("s", "referee_id", "country") + r""" b USING (referee_id)
"""


def build_stadium_dimension(matches: DataFrame) -> DataFrame:
    st = matches.where(F.col("stadium.id").isNotNull()).select(
        "match_id", F.col("stadium.id").alias("stadium_id"),
        trim_outer(F.col("stadium.name")).alias("name"), F.col("stadium.country.name").alias("country"))
    n = st.groupBy("stadium_id").agg(F.countDistinct("match_id").alias("n_matches"))
    out = (n.join(_most_frequent(st, "stadium_id", "name"), "stadium_id", "left")
           .join(_most_frequent(st, "stadium_id", "country"), "stadium_id", "left"))
    return out.select("stadium_id", "name", "country", "n_matches")


def stadium_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stadium table: trimmed name, country and matches hosted."""
    return build_stadium_dimension(load_current_matches(spark, tables_dir))


STADIUM_DIMENSION_SQL = "WITH " + CURRENT_MATCHES_CTE + r""",
s AS (SELECT match_id, stadium.id AS stadium_id, regexp_replace(stadium.name, '^\s+|\s+$', '', 'g') AS name,
             stadium.country.name AS country
      FROM current_matches WHERE stadium.id IS NOT NULL)
SELECT n.stadium_id, a.name, b.country, n.n_matches
FROM (SELECT stadium_id, count(DISTINCT match_id) AS n_matches FROM s GROUP BY stadium_id) n
LEFT JOIN """ + _most_frequent_sql("s", "stadium_id", "name") + r""" a USING (stadium_id)
LEFT JOIN """ + _most_frequent_sql("s", "stadium_id", "country") + r""" b USING (stadium_id)
"""
