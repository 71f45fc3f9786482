"""The ETL jobs: raw event and match files to flat Parquet tables, and the
match tables kept current from repeated deliveries.

- :func:`events_etl` reads a folder of whole-file event JSON with the event
  spec's schema (no inference pass) and writes the 145-column flat table.
- :func:`matches_etl` reads match files two folder levels below a root and
  writes the 30-column flat match table with the kick-off timestamp.
- The ``*_from_deliveries`` variants run the same projections over the
  delivery tables (one row per record per file version).

Both flattening steps are a single projection: no shuffle between scan and
write, and the kick-off timestamp is a native expression, so no Python
worker runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.datetime import match_datetime as kickoff_timestamp
from touchline.operators.event_spec import EVENT_PATH_ALIASES, EVENT_TEXT_PATHS, event_spec
from touchline.operators.flatten import flatten, read_schema
from touchline.operators.joins import maybe_broadcast
from touchline.operators.match_spec import FLAT_MATCH_COLUMNS, MATCH_SPEC
from touchline.operators.partitioning import spread_if_narrow
from touchline.operators.raw_zone import (
    current_match_records,
    latest_file_versions,
    match_competition,
    with_match_id,
)
from touchline.session import new_work_dir, read_table
from touchline.sources.json_files import read_flattened
from touchline.sources.sinks import write_parquet

# ---------------------------------------------------------------- events


def flatten_events(df: DataFrame, string_links: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Nested event records to the 145 flat event columns, one row per record."""
    return flatten(df, event_spec(string_links), EVENT_PATH_ALIASES, keep=keep)


def events_etl(spark: SparkSession, source_dir: str, target: str, mode: str = "errorifexists",
               string_links: bool = False, lineage: bool = False, parse_mode: str = "PERMISSIVE") -> DataFrame:
    """Event JSON folder to the flat event Parquet table; returns the written table.

    The reader is given the event spec's schema, so no inference pass runs
    and only the listed leaves are parsed (see :func:`read_flattened` for
    the fast typed read and its exact text fallback). With ``lineage`` a
    ``source_file`` column (the file name, whose stem is the match id) is
    appended.
    """
    flat = read_flattened(spark, source_dir, event_spec(string_links), EVENT_PATH_ALIASES, parse_mode,
                          "source_file" if lineage else None, EVENT_TEXT_PATHS)
    write_parquet(flat, target, mode)
    return spark.read.parquet(target)


def events_etl_from_deliveries(spark: SparkSession, tables_dir: str, target: str | None = None,
                               mode: str = "errorifexists") -> DataFrame:
    """The flat event table written from the event delivery table."""
    target = target or new_work_dir(spark, "events") + "/flat"
    rows = read_table(spark, tables_dir, "match_event_rows")
    flat = flatten_events(spread_if_narrow(latest_file_versions(rows), rows))
    write_parquet(flat, target, mode)
    return spark.read.parquet(target)


def events_by_season_partition(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write flat events partitioned by competition and season; rows written per partition.

    Events are tagged with their match's current record (NULL when the
    match has none). A rerun replaces only the partitions it writes.
    """
    target = target or new_work_dir(spark, "events-by-season") + "/flat"
    rows = with_match_id(latest_file_versions(read_table(spark, tables_dir, "match_event_rows")))
    comp = match_competition(current_match_records(read_table(spark, tables_dir, "match_records")))
    tagged = rows.join(maybe_broadcast(comp), "match_id", "left")
    flat = flatten_events(tagged, keep=["competition_id", "season_id"])
    # Cluster rows of a partition together so each task writes few files; the
    # rebalance hint lets adaptive execution split a competition season that
    # holds a large share of the rows over several writing tasks.
    write_parquet(flat.hint("rebalance", "competition_id", "season_id"), target, "overwrite",
                  partition_by=["competition_id", "season_id"])
    written = spark.read.parquet(target)
    return (written.groupBy("competition_id", "season_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("competition_id").cast("bigint"), F.col("season_id").cast("bigint"), "n_rows"))


EVENTS_BY_SEASON_PARTITION_SQL = r"""
WITH r AS (
  SELECT e.source_path,
         TRY_CAST(regexp_replace(regexp_extract(e.source_path, '[^/]*$'), '\.[^.]*$', '') AS BIGINT) AS match_id
  FROM match_event_rows e
  JOIN (SELECT source_path, max(delivered_at) AS latest FROM match_event_rows GROUP BY source_path) l
    ON e.source_path = l.source_path AND e.delivered_at = l.latest
), cur AS (
  SELECT * FROM match_records
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY delivered_at DESC, last_updated DESC, source_path DESC) = 1
)
SELECT cur.competition.competition_id AS competition_id, cur.season.season_id AS season_id, count(*) AS n_rows
FROM r LEFT JOIN cur ON cur.match_id = r.match_id
GROUP BY ALL
"""


# Validation rules, checked in this order; the first failing rule names the row.
_TIMESTAMP_SHAPE = r"^\d{2}:\d{2}:\d{2}\.\d{3}$"


def validation_reason(period, minute, second, timestamp, location):
    """First failing shape rule of an event row, or NULL when it passes."""
    x, y = F.element_at(location, 1), F.element_at(location, 2)
    bad_location = location.isNotNull() & (
        (F.size(location) != 2) | ~F.coalesce(x.between(0, 120) & y.between(0, 80), F.lit(False)))
    return (F.when(~F.coalesce(period.between(1, 5), F.lit(False)), F.lit("period"))
            .when(~F.coalesce(minute.between(0, 150), F.lit(False)), F.lit("minute"))
            .when(~F.coalesce(second.between(0, 59), F.lit(False)), F.lit("second"))
            .when(~F.coalesce(timestamp.rlike(_TIMESTAMP_SHAPE), F.lit(False)), F.lit("timestamp"))
            .when(bad_location, F.lit("location")))


def event_validation_quarantine(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Check raw-zone event rows against shape rules; quarantine the failures.

    Failing rows are written whole (all delivered columns plus ``reason``) to
    a quarantine table and passing rows to the flat event table; the rules
    are deterministic, so the two writes split the rows exactly. The returned
    frame lists the failing rows as written.
    """
    root = target_root or new_work_dir(spark, "validation")
    rows = latest_file_versions(read_table(spark, tables_dir, "match_event_rows"))
    classified = rows.withColumn("reason", validation_reason(
        F.col("period"), F.col("minute"), F.col("second"), F.col("timestamp"), F.col("location")))
    write_parquet(classified.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    write_parquet(flatten_events(classified.where(F.col("reason").isNull())), f"{root}/flat")
    failed = spark.read.parquet(f"{root}/quarantine")
    return failed.select("source_path", "id", "index", "reason")


EVENT_VALIDATION_QUARANTINE_SQL = r"""
WITH r AS (
  SELECT e.* FROM match_event_rows e
  JOIN (SELECT source_path, max(delivered_at) AS latest FROM match_event_rows GROUP BY source_path) l
    ON e.source_path = l.source_path AND e.delivered_at = l.latest
), c AS (
  SELECT source_path, id, "index",
         CASE WHEN NOT coalesce(period BETWEEN 1 AND 5, false) THEN 'period'
              WHEN NOT coalesce(minute BETWEEN 0 AND 150, false) THEN 'minute'
              WHEN NOT coalesce(second BETWEEN 0 AND 59, false) THEN 'second'
              WHEN NOT coalesce(regexp_full_match("timestamp", '\d{2}:\d{2}:\d{2}\.\d{3}'), false) THEN 'timestamp'
              WHEN location IS NOT NULL AND (len(location) <> 2
                   OR NOT coalesce(location[1] BETWEEN 0 AND 120 AND location[2] BETWEEN 0 AND 80, false))
                THEN 'location'
         END AS reason
  FROM r
)
SELECT * FROM c WHERE reason IS NOT NULL
"""

# ---------------------------------------------------------------- matches


def flatten_matches(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nested match records to the 31-column match projection."""
    return flatten(df, MATCH_SPEC, keep=keep)


def derive_match_datetime(flat: DataFrame, strict: bool = False) -> DataFrame:
    """Append ``match_datetime`` and drop the date and kick-off text it is made of."""
    return (flat.withColumn("match_datetime", kickoff_timestamp(F.col("match_date"), F.col("kick_off"), strict))
            .drop("match_date", "kick_off"))


def flat_matches(df: DataFrame, strict: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Nested match records to the 30-column flat match table."""
    return derive_match_datetime(flatten_matches(df, keep=keep), strict)


def matches_etl(spark: SparkSession, source_glob: str, target: str, mode: str = "errorifexists",
                strict: bool = False, parse_mode: str = "PERMISSIVE") -> DataFrame:
    """Match JSON files (e.g. ``<root>/*/*``) to the flat match Parquet table; returns it.

    A glob two levels below the root reads ``<root>/<competition>/<season>.json``
    and not files lying directly in the root; folder names do not become
    columns. ``strict=True`` fails on a malformed date or kick-off instead of
    leaving the timestamp NULL.
    """
    flat = derive_match_datetime(read_flattened(spark, source_glob, MATCH_SPEC, mode=parse_mode), strict)
    write_parquet(flat, target, mode)
    return spark.read.parquet(target)


def raw_zone_matches(records: DataFrame) -> DataFrame:
    """Match records of the latest version of each match file."""
    return latest_file_versions(records)


def preview_matches(records: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows of the 31-column match projection by match id."""
    return (flatten_matches(raw_zone_matches(records))
            .orderBy("match_id", "season_id", "competition_id")
            .limit(n))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rows of the match projection by match id."""
    return preview_matches(read_table(spark, tables_dir, "match_records"))


# The 31 projected match columns written out by hand, as an independent
# statement of the projection for the reference queries.
MATCH_PROJECTION_SQL = r"""
  TRY_CAST(match_id AS INTEGER) AS match_id, match_date, kick_off, TRY_CAST(match_week AS INTEGER) AS match_week,
  TRY_CAST(season.season_id AS INTEGER) AS season_id, season.season_name AS season_name,
  TRY_CAST(competition.competition_id AS INTEGER) AS competition_id,
  competition.competition_name AS competition_name, competition.country_name AS competition_country,
  TRY_CAST(competition_stage.id AS INTEGER) AS competition_stage_id, competition_stage.name AS competition_stage_name,
  TRY_CAST(home_team.home_team_id AS INTEGER) AS home_team_id, home_team.home_team_name AS home_team_name,
  home_team.home_team_gender AS home_team_gender, home_team.home_team_group AS home_team_group,
  TRY_CAST(home_team.country.id AS INTEGER) AS home_team_country_id, home_team.country.name AS home_team_country,
  TRY_CAST(away_team.away_team_id AS INTEGER) AS away_team_id, away_team.away_team_name AS away_team_name,
  away_team.away_team_gender AS away_team_gender, away_team.away_team_group AS away_team_group,
  TRY_CAST(away_team.country.id AS INTEGER) AS away_team_country_id, away_team.country.name AS away_team_country,
  TRY_CAST(home_score AS INTEGER) AS home_score, TRY_CAST(away_score AS INTEGER) AS away_score,
  TRY_CAST(referee.id AS INTEGER) AS referee_id, referee.name AS referee_name,
  TRY_CAST(stadium.id AS INTEGER) AS stadium_id, stadium.name AS stadium_name,
  TRY_CAST(stadium.country.id AS INTEGER) AS stadium_country_id, stadium.country.name AS stadium_country_name"""

LATEST_MATCH_FILES_SQL = r"""
  (SELECT m.* FROM match_records m
   JOIN (SELECT source_path, max(delivered_at) AS latest FROM match_records GROUP BY source_path) l
     ON m.source_path = l.source_path AND m.delivered_at = l.latest)"""

PREVIEW_SQL = "SELECT " + MATCH_PROJECTION_SQL + " FROM " + LATEST_MATCH_FILES_SQL + r"""
ORDER BY match_id, season_id, competition_id LIMIT 20
"""


def match_datetimes(records: DataFrame) -> DataFrame:
    """Kick-off timestamp of every match record, every version."""
    return records.select("match_id", "delivered_at", "match_date", "kick_off",
                          kickoff_timestamp(F.col("match_date"), F.col("kick_off")).alias("match_datetime"))


def match_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match record's date and kick-off text combined into one timestamp."""
    return match_datetimes(read_table(spark, tables_dir, "match_records"))


MATCH_DATETIME_SQL = r"""
SELECT match_id, delivered_at, match_date, kick_off,
       coalesce(try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S.%g'),
                try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S'),
                try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M')) AS match_datetime
FROM match_records
"""


def matches_from_deliveries(spark: SparkSession, tables_dir: str, target: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """The flat match table written from the match delivery table (raw-zone rows)."""
    target = target or new_work_dir(spark, "matches") + "/flat"
    flat = flat_matches(raw_zone_matches(read_table(spark, tables_dir, "match_records")))
    write_parquet(flat, target, mode)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- current matches


_UPSERT_ORDER = ("delivered_at", "last_updated", "source_path")


def _versions(root: str, spark: SparkSession) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete snapshot of a versioned table, or None when there is none."""
    vs = _versions(root, spark)
    return spark.read.parquet(f"{root}/v={vs[-1]}") if vs else None


def upsert_match_deliveries(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """Merge delivered match records into the current match table stored at ``root``.

    The table keeps the winning raw record of each match with its delivery
    ordering; the merge picks per ``match_id`` the record with the latest
    ``delivered_at``, then greater ``last_updated``, then greater
    ``source_path``. The result is written as a new numbered snapshot, and
    readers take the highest complete one, so a crashed merge leaves the
    previous table in place and reapplying a batch changes nothing.
    """
    existing = read_current_table(spark, root)
    incoming = deliveries.select(*[F.col(c) for c in deliveries.columns])
    merged_input = incoming if existing is None else existing.unionByName(incoming)
    merged = current_match_records(merged_input)
    vs = _versions(root, spark)
    nxt = (vs[-1] + 1) if vs else 0
    merged.write.mode("overwrite").parquet(f"{root}/v={nxt}")
    return spark.read.parquet(f"{root}/v={nxt}")


def current_match_table(current: DataFrame) -> DataFrame:
    """Flat columns of current match records plus their last_updated and source_path."""
    return flat_matches(current, keep=["last_updated", "source_path"]).select(
        *FLAT_MATCH_COLUMNS, "last_updated", "source_path")


def matches_upsert_latest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge every delivered match file into one current match table."""
    root = root or new_work_dir(spark, "current-matches")
    stored = upsert_match_deliveries(spark, root, read_table(spark, tables_dir, "match_records"))
    return current_match_table(stored)


_TRACKED = ("home_score", "away_score", "match_date", "kick_off", "match_status", "referee_id")


_DELIVERY_KEY = ["match_id", "delivered_at", "source_path"]


def delivered_states(records: DataFrame) -> DataFrame:
    """The tracked values of each delivered match record."""
    return records.withColumn("referee_id", F.col("referee.id")).select(*_DELIVERY_KEY, *_TRACKED)


def version_history(states: DataFrame) -> DataFrame:
    """Change history of each match record: one row per period in which it stayed the same.

    Rows of a match are ordered by delivery time and file; a state starts at
    the first row and wherever a tracked value differs from the previous row
    (NULL equals NULL). ``states`` holds each delivery once. Windows are per
    match over its deliveries, a short list per match.
    """
    w = Window.partitionBy("match_id").orderBy("delivered_at", "source_path")
    prev = F.struct(*[F.lag(c).over(w).alias(c) for c in _TRACKED])
    cur = F.struct(*[F.col(c) for c in _TRACKED])
    first = F.row_number().over(w) == 1
    starts = (states.withColumn("__start", first | ~cur.eqNullSafe(prev))
              .where(F.col("__start")))
    ws = Window.partitionBy("match_id").orderBy("delivered_at", "source_path")
    return starts.select(
        "match_id", F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(ws).alias("valid_to"),
        F.lead("delivered_at").over(ws).isNull().alias("is_current"),
        *_TRACKED)


MATCHES_UPSERT_LATEST_SQL = r"""
WITH cur AS (
  SELECT * FROM match_records
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY delivered_at DESC, last_updated DESC, source_path DESC) = 1
), p AS (SELECT """ + MATCH_PROJECTION_SQL + r""", last_updated, source_path FROM cur)
SELECT * EXCLUDE (match_date, kick_off, last_updated, source_path),
       coalesce(try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S.%g'),
                try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M:%S'),
                try_strptime(match_date || ' ' || kick_off, '%Y-%m-%d %H:%M')) AS match_datetime,
       last_updated, source_path
FROM p
"""


def merge_match_history(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """Merge delivered match records into the history stored at ``root``; returns the history.

    Stored are the tracked values of every delivery, not only of those that
    started a state, so a delivery that arrives late splits a state
    correctly. Each merge writes a new numbered snapshot, and readers take
    the highest complete one: a crashed merge leaves the previous history in
    place, and applying a batch twice changes nothing.
    """
    stored = read_current_table(spark, root)
    rows = delivered_states(deliveries)
    merged = rows if stored is None else stored.unionByName(rows)
    version = (_versions(root, spark) or [-1])[-1] + 1
    merged.dropDuplicates(_DELIVERY_KEY).write.mode("overwrite").parquet(f"{root}/v={version}")
    return version_history(spark.read.parquet(f"{root}/v={version}"))


def match_version_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Change history of each match record, kept in a table that deliveries are merged into."""
    root = root or new_work_dir(spark, "match-history")
    return merge_match_history(spark, root, read_table(spark, tables_dir, "match_records"))


MATCH_VERSION_HISTORY_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (match_id, delivered_at, source_path)
         match_id, delivered_at, source_path, home_score, away_score, match_date, kick_off, match_status,
         referee.id AS referee_id
  FROM match_records
), l AS (
  SELECT *, row_number() OVER w AS rn,
         lag((home_score, away_score, match_date, kick_off, match_status, referee_id)) OVER w AS prev
  FROM r WINDOW w AS (PARTITION BY match_id ORDER BY delivered_at, source_path)
), s AS (
  SELECT * FROM l
  WHERE rn = 1 OR prev IS DISTINCT FROM (home_score, away_score, match_date, kick_off, match_status, referee_id)
)
SELECT match_id, delivered_at AS valid_from,
       lead(delivered_at) OVER w AS valid_to, lead(delivered_at) OVER w IS NULL AS is_current,
       home_score, away_score, match_date, kick_off, match_status, referee_id
FROM s WINDOW w AS (PARTITION BY match_id ORDER BY delivered_at, source_path)
"""
