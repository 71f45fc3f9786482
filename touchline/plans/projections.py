"""Single-step jobs: each runs one building block of the pipelines over the delivery tables.

They expose the individual steps (flattening, lenient casts, kick-off text
and timestamps, listing selection, raw-zone paths, fetching served bytes) as
queries of their own, so each step can be inspected and checked on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.casts import to_boolean, to_float, to_int, to_string
from touchline.functions.datetime import concat_date_time as concat_text
from touchline.functions.datetime import parse_wall_clock_utc
from touchline.functions.paths import source_url as url_of
from touchline.functions.paths import target_path as raw_path_of
from touchline.operators.raw_zone import latest_file_versions
from touchline.plans import etl, sync
from touchline.session import read_table

DEFAULT_SOURCE_URI = "https://source.example/data-repository/main"


def _latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_file_versions(read_table(spark, tables_dir, "match_event_rows"))


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 145 flat event columns of every raw-zone event row (no write)."""
    return etl.flatten_events(_latest_events(spark, tables_dir))


def flatten_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31-column match projection of every raw-zone match record."""
    return etl.flatten_matches(etl.raw_zone_matches(read_table(spark, tables_dir, "match_records")))


def derive_and_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-column flat match table: kick-off timestamp appended, its text parts dropped."""
    return etl.flat_matches(etl.raw_zone_matches(read_table(spark, tables_dir, "match_records")))


def location_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five coordinate columns of the flat event table, carried whole."""
    flat = flatten_events(spark, tables_dir)
    return flat.select("id", "location", "carry_end_location", "pass_endlocation", "shot_endlocation",
                       "goalkeeper_end_location")


def _as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    # Values as they arrive in raw files: text, cast leniently afterwards.
    return df.select("source_path", "id", *[F.col(c).cast("string").alias(c.replace(".", "_")) for c in cols])


def cast_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counters read as text and cast to 32-bit integers (fractions truncate, junk gives NULL)."""
    cols = ["index", "period", "possession", "minute", "second", "team.id", "player.id"]
    t = _as_text(_latest_events(spark, tables_dir), cols)
    return t.select("source_path", "id", *[to_int(F.col(c.replace(".", "_"))).alias(c.replace(".", "_"))
                                           for c in cols])


def cast_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durations, pass geometry and expected goals read as text and cast to 32-bit floats."""
    cols = ["duration", "pass.angle", "pass.length", "shot.provider_xg"]
    t = _as_text(_latest_events(spark, tables_dir), cols)
    return t.select("source_path", "id", *[to_float(F.col(c.replace(".", "_"))).alias(c.replace(".", "_"))
                                           for c in cols])


def cast_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event flags read as text and cast to booleans; an absent flag stays NULL."""
    cols = ["counterpress", "off_camera", "out", "under_pressure", "pass.cross", "shot.first_time"]
    t = _as_text(_latest_events(spark, tables_dir), cols)
    return t.select("source_path", "id", *[to_boolean(F.col(c.replace(".", "_"))).alias(c.replace(".", "_"))
                                           for c in cols])


def cast_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names kept as text, unchanged (no trimming or case change)."""
    ev = _latest_events(spark, tables_dir)
    return ev.select("source_path", "id", to_string(F.col("team.name")).alias("team_name"),
                     to_string(F.col("player.name")).alias("player_name"),
                     to_string(F.col("type.id")).alias("type_id_text"))


def concat_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match record's date and kick-off joined by a space; NULL if either is missing."""
    m = read_table(spark, tables_dir, "match_records")
    return m.select("match_id", "delivered_at", "match_date", "kick_off",
                    concat_text(F.col("match_date"), F.col("kick_off")).alias("date_time_text"))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined date-time text parsed as a zone-less (UTC) timestamp; malformed text gives NULL."""
    c = concat_date_time(spark, tables_dir)
    return c.select("match_id", "delivered_at", "date_time_text",
                    parse_wall_clock_utc(F.col("date_time_text")).alias("match_datetime"))


def select_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the latest commit that the sync takes: JSON blobs under the prefix."""
    snapshots = read_table(spark, tables_dir, "repo_tree_snapshots")
    return sync.select_json_files(sync.commit_listing(snapshots))


def target_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-zone path of every selected file of the latest commit."""
    return select_json_files(spark, tables_dir).select("path", raw_path_of(F.col("path")).alias("target_path"))


def source_url(spark: SparkSession, tables_dir: str, base_uri: str = DEFAULT_SOURCE_URI) -> DataFrame:
    """Source location of every selected file of the latest commit under a base URI."""
    return select_json_files(spark, tables_dir).select("path", url_of(F.col("path"), base_uri).alias("url"))


# ---------------------------------------------------------------- reference queries

SELECT_JSON_FILES_SQL = sync.MANIFEST_SNAPSHOT_SQL

TARGET_PATH_SQL = "WITH " + sync.SELECTED_FILES_SQL + r"""
SELECT path, 'raw/' || CASE WHEN starts_with(path, 'data/') THEN substr(path, 6) ELSE path END AS target_path
FROM selected
"""

CONCAT_DATE_TIME_SQL = r"""
SELECT match_id, delivered_at, match_date, kick_off, match_date || ' ' || kick_off AS date_time_text
FROM match_records
"""

PARSE_TIMESTAMP_SQL = r"""
SELECT match_id, delivered_at, match_date || ' ' || kick_off AS date_time_text,
       coalesce(try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S.%g'),
                try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S'),
                try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M')) AS match_datetime
FROM match_records
"""

FLATTEN_MATCHES_SQL = "SELECT " + etl.MATCH_PROJECTION_SQL + " FROM " + etl.LATEST_MATCH_FILES_SQL

DERIVE_AND_DROP_SQL = "SELECT * EXCLUDE (match_date, kick_off), " + r"""
       coalesce(try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S.%g'),
                try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S'),
                try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M')) AS match_datetime
FROM (""" + FLATTEN_MATCHES_SQL + ")"
