"""Event reports that need match context: competition, season, referee, scores.

Events are tagged with their match's current record by joining on
``match_id``. The match side has one row per match; it is broadcast only
after its row count is checked, otherwise the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import events as ev
from touchline.operators.joins import maybe_broadcast
from touchline.operators.raw_zone import (
    load_current_matches,
    load_raw_events,
    match_competition,
)
from touchline.plans.sql_common import (
    CARD_SQL,
    CURRENT_MATCHES_CTE,
    GOAL_SQL,
    RAW_EVENTS_CTE,
)


def with_competition(events: DataFrame, matches: DataFrame, how: str = "inner") -> DataFrame:
    """Tag events with competition_id and season_id of their match's current record."""
    return events.join(maybe_broadcast(match_competition(matches)), "match_id", how)


def total_player_seasons(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches, goals, xG and assists per (competition, season, player)."""
    tagged = with_competition(events.where(ev.player_id().isNotNull()), matches)
    return (tagged.groupBy("competition_id", "season_id", ev.player_id().alias("player_id"))
            .agg(F.countDistinct("match_id").alias("matches"),
                 ev.count_if(ev.is_shot_goal()).alias("goals"),
                 F.sum(ev.xg()).alias("xg"),
                 ev.count_if(F.coalesce(F.col("pass.goal_assist"), F.lit(False))).alias("assists")))


# Event fields the report reads.
PLAYER_SEASON_TOTALS_FIELDS = [
    "player.id", "shot.outcome.name", "shot.provider_xg", "pass.goal_assist",
]


def player_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's matches, goals, expected goals and assists per competition season."""
    return total_player_seasons(load_raw_events(spark, tables_dir, PLAYER_SEASON_TOTALS_FIELDS),
                                load_current_matches(spark, tables_dir))


PLAYER_SEASON_TOTALS_SQL = "WITH " + RAW_EVENTS_CTE + "," + CURRENT_MATCHES_CTE + r"""
SELECT m.competition.competition_id AS competition_id, m.season.season_id AS season_id,
       e.player.id AS player_id, count(DISTINCT e.match_id) AS matches,
       count(*) FILTER (WHERE e.shot.outcome.name = 'Goal') AS goals,
       sum(e.shot.provider_xg) AS xg,
       count(*) FILTER (WHERE e.pass.goal_assist) AS assists
FROM raw_events e JOIN current_matches m ON m.match_id = e.match_id
WHERE e.player.id IS NOT NULL
GROUP BY ALL
"""


def rank_top_scorers(totals: DataFrame, top: int = 10) -> DataFrame:
    """Players ranked by goals within each competition season; ties at the cut are kept.

    The window runs over per-player totals (one row per player and season),
    not over events.
    """
    w = Window.partitionBy("competition_id", "season_id").orderBy(F.col("goals").desc())
    return (totals.where(F.col("goals") >= 1)
            .select("competition_id", "season_id", "player_id", "goals",
                    F.rank().over(w).cast("int").alias("rank"))
            .where(F.col("rank") <= top))


# Event fields the report reads.
TOP_SCORERS_FIELDS = [
    "type.name", "shot.key_pass_id", "player.id", "shot.outcome.name", "pass.recipient.id",
    "pass.assisted_shot_id",
]


def top_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best goal scorers of each competition season, ties kept."""
    return rank_top_scorers(player_season_totals(spark, tables_dir))


TOP_SCORERS_SQL = "WITH " + RAW_EVENTS_CTE + "," + CURRENT_MATCHES_CTE + r""",
goals AS (
  SELECT m.competition.competition_id AS competition_id, m.season.season_id AS season_id,
         e.player.id AS player_id, count(*) FILTER (WHERE e.shot.outcome.name = 'Goal') AS goals
  FROM raw_events e JOIN current_matches m ON m.match_id = e.match_id
  WHERE e.player.id IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT competition_id, season_id, player_id, goals,
         CAST(rank() OVER (PARTITION BY competition_id, season_id ORDER BY goals DESC) AS INTEGER) AS rank
  FROM goals WHERE goals >= 1) WHERE rank <= 10
"""


def link_shot_assists(events: DataFrame) -> DataFrame:
    """Shots joined to the event their key-pass id names in the same file."""
    shots = events.where(ev.is_shot() & F.col("shot.key_pass_id").isNotNull()).select(
        "source_path", "match_id", F.col("id").alias("shot_id"),
        F.col("shot.key_pass_id").alias("pass_id"),
        ev.player_id().alias("shooter_id"), ev.is_shot_goal().alias("is_goal"))
    passes = events.select(
        "source_path", F.col("id").alias("pass_id"), ev.player_id().alias("passer_id"),
        F.col("pass.recipient.id").alias("recipient_id"),
        F.col("pass.assisted_shot_id").alias("assisted_shot_id"))
    linked = shots.join(passes, ["source_path", "pass_id"], "inner")
    return linked.select(
        "match_id", "shot_id", "pass_id", "passer_id", "recipient_id", "shooter_id", "is_goal",
        F.coalesce(F.col("assisted_shot_id") == F.col("shot_id"), F.lit(False)).alias("consistent"))


def shot_assist_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shot linked to the pass that set it up, checked in both directions."""
    return link_shot_assists(load_raw_events(spark, tables_dir, TOP_SCORERS_FIELDS))


SHOT_ASSIST_LINKS_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT s.match_id, s.id AS shot_id, p.id AS pass_id, p.player.id AS passer_id,
       p.pass.recipient.id AS recipient_id, s.player.id AS shooter_id,
       coalesce(s.shot.outcome.name = 'Goal', false) AS is_goal,
       coalesce(p.pass.assisted_shot_id = s.id, false) AS consistent
FROM raw_events s JOIN raw_events p ON p.source_path = s.source_path AND p.id = s.shot.key_pass_id
WHERE s."type".name = 'Shot'
"""


def count_cards_by_interval(events: DataFrame) -> DataFrame:
    from touchline.functions.datetime import fifteen_minute_interval

    return (events.where(ev.is_card())
            .groupBy(fifteen_minute_interval(F.col("minute")).alias("interval"),
                     ev.card_name().alias("card"))
            .agg(F.count(F.lit(1)).alias("n")))


# Event fields the report reads.
CARDS_BY_INTERVAL_FIELDS = [
    "minute", "foul_committed.card", "bad_behaviour.card",
]


def cards_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards shown per fifteen-minute interval of play and card colour."""
    return count_cards_by_interval(load_raw_events(spark, tables_dir, CARDS_BY_INTERVAL_FIELDS))


CARDS_BY_INTERVAL_SQL = "WITH " + RAW_EVENTS_CTE + rf"""
SELECT CAST(least(floor(minute / 15), 6) AS INTEGER) AS "interval",
       coalesce(e.foul_committed.card.name, e.bad_behaviour.card.name) AS card, count(*) AS n
FROM raw_events e WHERE {CARD_SQL}
GROUP BY ALL
"""


def count_goal_timing(events: DataFrame) -> DataFrame:
    from touchline.functions.datetime import fifteen_minute_interval

    return (events.where(ev.is_goal())
            .groupBy("period", fifteen_minute_interval(F.col("minute")).alias("interval"))
            .agg(F.count(F.lit(1)).alias("goals"),
                 ev.count_if(ev.is_own_goal_for()).alias("own_goals")))


# Event fields the report reads.
GOAL_TIMING_FIELDS = [
    "period", "minute", "type.name", "shot.outcome.name",
]


def goal_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals per period and fifteen-minute interval of play."""
    return count_goal_timing(load_raw_events(spark, tables_dir, GOAL_TIMING_FIELDS))


GOAL_TIMING_SQL = "WITH " + RAW_EVENTS_CTE + rf"""
SELECT period, CAST(least(floor(minute / 15), 6) AS INTEGER) AS "interval", count(*) AS goals,
       count(*) FILTER (WHERE e."type".name = 'Own Goal For') AS own_goals
FROM raw_events e WHERE {GOAL_SQL}
GROUP BY ALL
"""


def catalogue_event_types(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.col("type.id").alias("type_id"), F.col("type.name").alias("type_name"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("match_id").alias("n_matches")))


# Event fields the report reads.
EVENT_TYPE_CATALOG_FIELDS = [
    "type.id", "type.name",
]


def event_type_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event types with their names, event counts and match counts."""
    return catalogue_event_types(load_raw_events(spark, tables_dir, EVENT_TYPE_CATALOG_FIELDS))


EVENT_TYPE_CATALOG_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT e."type".id AS type_id, e."type".name AS type_name, count(*) AS n_events,
       count(DISTINCT match_id) AS n_matches
FROM raw_events e GROUP BY ALL
"""


def count_zone_events(events: DataFrame, cell: float = 20.0, max_x: int = 5, max_y: int = 3) -> DataFrame:
    loc = F.col("location")
    x, y = ev.location_xy(loc)
    return (events.where(ev.on_pitch(loc))
            .groupBy(ev.team_id().alias("team_id"), ev.type_name().alias("type_name"),
                     F.least(F.floor(x / cell), F.lit(max_x)).cast("int").alias("zone_x"),
                     F.least(F.floor(y / cell), F.lit(max_y)).cast("int").alias("zone_y"))
            .agg(F.count(F.lit(1)).alias("n")))


# Event fields the report reads.
ZONE_EVENT_COUNTS_FIELDS = [
    "location", "team.id", "type.name",
]


def zone_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's events of each type per zone of a six by four pitch grid."""
    return count_zone_events(load_raw_events(spark, tables_dir, ZONE_EVENT_COUNTS_FIELDS))


ZONE_EVENT_COUNTS_SQL = "WITH " + RAW_EVENTS_CTE + r"""
SELECT e.team.id AS team_id, e."type".name AS type_name,
       CAST(least(floor(e.location[1] / 20), 5) AS INTEGER) AS zone_x,
       CAST(least(floor(e.location[2] / 20), 3) AS INTEGER) AS zone_y, count(*) AS n
FROM raw_events e
WHERE len(e.location) = 2 AND e.location[1] BETWEEN 0 AND 120 AND e.location[2] BETWEEN 0 AND 80
GROUP BY ALL
"""


def reconcile_scores(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches whose recorded score differs from the goals in their events."""
    goals = (events.where(ev.is_goal())
             .groupBy("match_id", ev.team_id().alias("team_id"))
             .agg(F.count(F.lit(1)).alias("goals")))
    files = events.select("match_id").distinct()
    recs = (matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
            .select("match_id", "home_score", "away_score",
                    F.col("home_team.home_team_id").alias("home_id"),
                    F.col("away_team.away_team_id").alias("away_id"))
            .join(files, "match_id", "left_semi"))
    per_match = goals.groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.struct("team_id", "goals"))).alias("by_team"))
    out = recs.join(per_match, "match_id", "left").select(
        "match_id", "home_score", "away_score",
        F.coalesce(F.try_element_at(F.col("by_team"), F.col("home_id")), F.lit(0)).cast("bigint")
        .alias("event_home_goals"),
        F.coalesce(F.try_element_at(F.col("by_team"), F.col("away_id")), F.lit(0)).cast("bigint")
        .alias("event_away_goals"))
    return out.where((F.col("event_home_goals") != F.col("home_score"))
                     | (F.col("event_away_goals") != F.col("away_score")))


# Event fields the report reads.
SCORE_RECONCILIATION_FIELDS = [
    "type.name", "shot.outcome.name", "team.id",
]


def score_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose recorded score disagrees with the goals found in their events."""
    return reconcile_scores(load_raw_events(spark, tables_dir, SCORE_RECONCILIATION_FIELDS), load_current_matches(spark, tables_dir))


SCORE_RECONCILIATION_SQL = "WITH " + RAW_EVENTS_CTE + "," + CURRENT_MATCHES_CTE + rf""",
g AS (SELECT match_id, e.team.id AS team_id, count(*) AS goals FROM raw_events e WHERE {GOAL_SQL} GROUP BY ALL),
r AS (
  SELECT m.match_id, m.home_score, m.away_score,
         coalesce((SELECT goals FROM g WHERE g.match_id = m.match_id AND g.team_id = m.home_team.home_team_id), 0) AS event_home_goals,
         coalesce((SELECT goals FROM g WHERE g.match_id = m.match_id AND g.team_id = m.away_team.away_team_id), 0) AS event_away_goals
  FROM current_matches m
  WHERE m.home_score IS NOT NULL AND m.away_score IS NOT NULL
    AND m.match_id IN (SELECT match_id FROM raw_events)
)
SELECT * FROM r WHERE event_home_goals <> home_score OR event_away_goals <> away_score
"""


def rate_referee_cards(events: DataFrame, matches: DataFrame) -> DataFrame:
    cards = (events.groupBy("match_id").agg(ev.count_if(ev.is_card()).alias("cards")))
    refs = matches.where(F.col("referee.id").isNotNull()).select(
        "match_id", F.col("referee.id").alias("referee_id"))
    return (refs.join(cards, "match_id", "inner")
            .groupBy("referee_id")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("cards").alias("cards"))
            .withColumn("cards_per_match", F.col("cards") / F.col("matches")))


# Event fields the report reads.
REFEREE_CARD_RATES_FIELDS = [
    "foul_committed.card", "bad_behaviour.card",
]


def referee_card_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches and cards per referee, from match records joined to event files."""
    return rate_referee_cards(load_raw_events(spark, tables_dir, REFEREE_CARD_RATES_FIELDS), load_current_matches(spark, tables_dir))


REFEREE_CARD_RATES_SQL = "WITH " + RAW_EVENTS_CTE + "," + CURRENT_MATCHES_CTE + rf""",
c AS (SELECT match_id, count(*) FILTER (WHERE {CARD_SQL}) AS cards FROM raw_events e GROUP BY match_id)
SELECT m.referee.id AS referee_id, count(*) AS matches, sum(c.cards)::BIGINT AS cards,
       sum(c.cards)::DOUBLE / count(*) AS cards_per_match
FROM current_matches m JOIN c ON c.match_id = m.match_id
WHERE m.referee.id IS NOT NULL
GROUP BY ALL
"""


def cover_competitions(seasons: DataFrame, events: DataFrame, matches: DataFrame) -> DataFrame:
    per_match_events = events.groupBy("match_id").agg(F.count(F.lit(1)).alias("n_ev"))
    m = (match_competition(matches)
         .join(per_match_events, "match_id", "left")
         .groupBy("competition_id", "season_id")
         .agg(F.count(F.lit(1)).alias("matches"),
              F.count("n_ev").alias("matches_with_events"),
              F.coalesce(F.sum("n_ev"), F.lit(0)).alias("events")))
    return (seasons.select("competition_id", "season_id", "competition_name", "season_name")
            .join(m, ["competition_id", "season_id"], "left")
            .select("competition_id", "season_id", "competition_name", "season_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("matches", "matches_with_events", "events")]))


def competition_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, matches with event files, and events for every competition season."""
    from touchline.session import read_table

    return cover_competitions(read_table(spark, tables_dir, "competition_seasons"),
                              load_raw_events(spark, tables_dir, []),
                              load_current_matches(spark, tables_dir))


COMPETITION_COVERAGE_SQL = "WITH " + RAW_EVENTS_CTE + "," + CURRENT_MATCHES_CTE + r""",
pe AS (SELECT match_id, count(*) AS n FROM raw_events GROUP BY match_id),
m AS (
  SELECT cm.competition.competition_id AS competition_id, cm.season.season_id AS season_id,
         count(*) AS matches, count(pe.n) AS matches_with_events, coalesce(sum(pe.n), 0) AS events
  FROM current_matches cm LEFT JOIN pe ON pe.match_id = cm.match_id GROUP BY ALL
)
SELECT s.competition_id, s.season_id, s.competition_name, s.season_name,
       coalesce(m.matches, 0) AS matches, coalesce(m.matches_with_events, 0) AS matches_with_events,
       coalesce(m.events, 0)::BIGINT AS events
FROM competition_seasons s LEFT JOIN m USING (competition_id, season_id)
"""
