"""Links between the event, lineup, match and competition tables, checked before they are published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import events as ev
from touchline.operators.joins import maybe_broadcast
from touchline.operators.raw_zone import latest_file_versions, load_current_matches, load_raw_events, with_match_id
from touchline.plans.sql_common import CURRENT_MATCHES_CTE, RAW_EVENTS_CTE
from touchline.session import new_work_dir, read_table

LINKS = ["match", "sheet", "team", "player", "replacement", "key_pass", "assisted_shot", "season"]

# One row per match holds two teams and some fifty players, half a kilobyte.
BROADCAST_MATCHES = 100_000


def linked_ids(events: DataFrame) -> DataFrame:
    """The ids by which events refer to other rows."""
    return events.select("source_path", "match_id", "id", ev.type_name().alias("kind"),
                         ev.team_id().alias("team"), ev.player_id().alias("player"),
                         F.col("substitution.replacement.id").alias("replacement"),
                         F.col("shot.key_pass_id").alias("key_pass"), F.col("pass.assisted_shot_id").alias("assisted_shot"))


def broken_links(ids: DataFrame, files: DataFrame, matches: DataFrame, lineups: DataFrame, seasons: DataFrame) -> DataFrame:
    """Every link that leads nowhere: its kind, the row it stands in, and the id that was not found.

    ``ids`` come from :func:`linked_ids`, and ``files`` has their files and match
    ids once each. Events meet one row per match for their people and, for links
    between events, only the passes and shots of their own file.
    """
    def row(link: str, value: Column) -> Column:
        return F.struct(F.lit(link).alias("link"), value.cast("string").alias("missing"))

    sheets = lineups.groupBy("match_id").agg(F.collect_set("player_id").alias("players"))
    teams = matches.select("match_id", F.array("home_team.home_team_id", "away_team.away_team_id").alias("teams"))
    per_match = maybe_broadcast(teams.join(sheets, "match_id", "full"), BROADCAST_MATCHES)

    def unless_in(link: str, known: str) -> Column:
        found = F.coalesce(F.array_contains(known, F.col(link)), F.lit(False))
        return F.when(F.col(known).isNotNull() & F.col(link).isNotNull() & ~found, row(link, F.col(link)))

    people = (ids.join(per_match, "match_id")
              .select("source_path", "match_id", "id", F.inline(F.array_compact(F.array(
                  unless_in("team", "teams"), unless_in("player", "players"), unless_in("replacement", "players"))))))

    def event_link(link: str, kind: str) -> DataFrame:
        targets = ids.where(F.col("kind") == kind).select("source_path", F.col("id").alias(link)).distinct()
        return (ids.where(F.col(link).isNotNull()).join(targets, ["source_path", link], "left_anti")
                .select("source_path", "match_id", "id", F.inline(F.array(row(link, F.col(link))))))

    def file_link(link: str, known: DataFrame) -> DataFrame:
        return (files.where(F.col("match_id").isNotNull()).join(known.select("match_id"), "match_id", "left_anti")
                .select("source_path", "match_id", F.lit(None).cast("string").alias("id"),
                        F.inline(F.array(row(link, F.col("match_id"))))))

    pair = ["competition_id", "season_id"]
    season = (_seasons_of(matches).join(seasons.select(*pair), pair, "left_anti")
              .select("source_path", "match_id", F.lit(None).cast("string").alias("id"),
                      F.inline(F.array(row("season", F.concat_ws("/", *pair))))))
    return (people.unionByName(event_link("key_pass", "Pass")).unionByName(event_link("assisted_shot", "Shot"))
            .unionByName(file_link("match", matches)).unionByName(file_link("sheet", lineups)).unionByName(season))


def _seasons_of(matches: DataFrame) -> DataFrame:
    return (matches.select("source_path", "match_id", F.col("competition.competition_id").alias("competition_id"),
                           F.col("season.season_id").alias("season_id"))
            .where("competition_id IS NOT NULL AND season_id IS NOT NULL"))


def check_links(events: DataFrame, matches: DataFrame, lineups: DataFrame, seasons: DataFrame, target: str) -> DataFrame:
    """Write all broken links under ``target`` and count the checked and failed ones of each kind.

    The ids are read from the events once and stored in the work folder; what
    was checked is counted per file, without another look at the links.
    """
    spark = events.sparkSession
    work = new_work_dir(spark, "links")
    linked_ids(events).write.parquet(f"{work}/ids")
    ids = spark.read.parquet(f"{work}/ids")
    by_event = ["team", "player", "replacement", "key_pass", "assisted_shot"]
    ids.groupBy("source_path", "match_id").agg(*(F.count(c).alias(c) for c in by_event)).write.parquet(f"{work}/files")
    files = spark.read.parquet(f"{work}/files")
    broken_links(ids, files, matches, lineups, seasons).write.parquet(target)

    known = files.join(matches.select("match_id", F.lit(1).alias("has_record")), "match_id", "left") \
        .join(lineups.select("match_id", F.lit(1).alias("has_sheet")).distinct(), "match_id", "left")
    has_record, has_sheet = F.col("has_record").isNotNull(), F.col("has_sheet").isNotNull()
    n = {"match": F.col("match_id").isNotNull().cast("bigint"), "sheet": F.col("match_id").isNotNull().cast("bigint"),
         "team": F.when(has_record, F.col("team")), "player": F.when(has_sheet, F.col("player")),
         "replacement": F.when(has_sheet, F.col("replacement")),
         "key_pass": F.col("key_pass"), "assisted_shot": F.col("assisted_shot")}
    checked = known.select(F.inline(F.array(*(F.struct(F.lit(k).alias("link"), v.alias("n_checked")) for k, v in n.items()))))
    season = _seasons_of(matches).select(F.lit("season").alias("link"), F.lit(1).cast("bigint").alias("n_checked"))
    failed = spark.read.parquet(target).groupBy("link").agg(F.count("*").alias("n_failed"))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, LINKS))).alias("link"), F.lit(0).cast("bigint").alias("n_checked"))
    return (checked.unionByName(season).unionByName(every).groupBy("link").agg(F.sum("n_checked").alias("n_checked"))
            .join(failed, "link", "left").select("link", "n_checked", F.coalesce("n_failed", F.lit(0)).alias("n_failed")))


# Event fields the report reads.
LAKE_INTEGRITY_REPORT_FIELDS = [
    "type.name", "team.id", "player.id", "substitution.replacement.id", "shot.key_pass_id", "pass.assisted_shot_id",
]


def lake_integrity_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Checked and broken links of each kind; the broken ones are written as a table of their own."""
    return check_links(load_raw_events(spark, tables_dir, LAKE_INTEGRITY_REPORT_FIELDS),
                       load_current_matches(spark, tables_dir),
                       with_match_id(latest_file_versions(read_table(spark, tables_dir, "match_lineups"))),
                       read_table(spark, tables_dir, "competition_seasons"),
                       target or new_work_dir(spark, "broken-links") + "/links")


LAKE_INTEGRITY_REPORT_SQL = "WITH " + RAW_EVENTS_CTE + "," + CURRENT_MATCHES_CTE + r""",
l AS (
  SELECT TRY_CAST(regexp_extract(source_path, '([^/]*)\.[^.]*$', 1) AS BIGINT) AS match_id, player_id FROM match_lineups x
  WHERE delivered_at = (SELECT max(delivered_at) FROM match_lineups y WHERE y.source_path = x.source_path)
), f AS (SELECT DISTINCT source_path, match_id FROM raw_events WHERE match_id IS NOT NULL),
e AS (
  SELECT source_path, match_id, id, e."type".name AS kind, e.team.id AS team, e.player.id AS player,
         e.substitution.replacement.id AS replacement, e.shot.key_pass_id AS key_pass, e."pass".assisted_shot_id AS assisted
  FROM raw_events e
), teams AS (
  SELECT match_id, home_team.home_team_id AS team FROM current_matches
  UNION SELECT match_id, away_team.away_team_id FROM current_matches
), links AS (
  SELECT 'match' AS link, match_id IN (SELECT match_id FROM match_records) AS found FROM f
  UNION ALL SELECT 'sheet', match_id IN (SELECT match_id FROM l) FROM f
  UNION ALL SELECT 'team', EXISTS (SELECT 1 FROM teams t WHERE t.match_id = e.match_id AND t.team = e.team)
  FROM e WHERE team IS NOT NULL AND match_id IN (SELECT match_id FROM match_records)
  UNION ALL SELECT 'player', EXISTS (SELECT 1 FROM l WHERE l.match_id = e.match_id AND l.player_id = e.player)
  FROM e WHERE player IS NOT NULL AND match_id IN (SELECT match_id FROM l)
  UNION ALL SELECT 'replacement', EXISTS (SELECT 1 FROM l WHERE l.match_id = e.match_id AND l.player_id = e.replacement)
  FROM e WHERE replacement IS NOT NULL AND match_id IN (SELECT match_id FROM l)
  UNION ALL SELECT 'key_pass', EXISTS (SELECT 1 FROM e p WHERE p.source_path = e.source_path AND p.id = e.key_pass AND p.kind = 'Pass')
  FROM e WHERE key_pass IS NOT NULL
  UNION ALL SELECT 'assisted_shot', EXISTS (SELECT 1 FROM e s WHERE s.source_path = e.source_path AND s.id = e.assisted AND s.kind = 'Shot')
  FROM e WHERE assisted IS NOT NULL
  UNION ALL SELECT 'season', EXISTS (SELECT 1 FROM competition_seasons s WHERE s.competition_id = c.competition.competition_id
                                       AND s.season_id = c.season.season_id)
  FROM current_matches c WHERE c.competition.competition_id IS NOT NULL AND c.season.season_id IS NOT NULL
)
SELECT k.link, count(found) AS n_checked, count(*) FILTER (WHERE NOT found) AS n_failed
FROM (VALUES ('match'), ('sheet'), ('team'), ('player'), ('replacement'), ('key_pass'), ('assisted_shot'), ('season')) k(link)
LEFT JOIN links USING (link) GROUP BY k.link
"""
