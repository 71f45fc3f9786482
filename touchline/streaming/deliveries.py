"""Structured Streaming jobs over event deliveries.

Event rows arrive as a file stream (one file per delivery in a raw zone, or
the delivery table read as a stream). Each job is a streaming query with a
checkpoint: after a restart it resumes from the last committed micro-batch,
and every micro-batch writes its results under its own batch id, so a
replayed batch overwrites exactly what it wrote before (exactly-once
output). State that must outlive a batch lives in Parquet tables in the
job's state folder, partitioned by a hash bucket of the file path, so each
batch reads only the buckets its own files fall in.

The unit of delivery is a file version: all rows of one
(``source_path``, ``delivered_at``) arrive in the same micro-batch, as they
do when each delivery is one file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.paths import match_id_from_path
from touchline.operators import events as ev
from touchline.session import new_work_dir, ship_library, table_path

BUCKETS = 64


def _bucket(col: str = "source_path") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def _buckets_of(batch: DataFrame) -> list[int]:
    """Path buckets of a batch's files, at most ``BUCKETS``; as plain values they prune the state's folders."""
    return [r["bucket"] for r in batch.select(_bucket().alias("bucket")).distinct().collect()]


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet event deliveries under ``path`` (a folder, or a single file) as a stream.

    The schema is taken from the existing files' footers, so the stream does
    not infer it per batch.
    """
    ship_library(spark)
    schema = spark.read.parquet(path).schema
    source = path
    if _is_file(spark, path):
        # A file stream watches a folder or a glob; a one-file glob watches this file.
        source = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_completion(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def _existing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    # An explicit schema also reads a table whose batches so far wrote no rows.
    return spark.read.schema(schema).parquet(path)


def _write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing a previous attempt."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *(extra_partitions or []))
     .parquet(path))


@dataclass
class StreamJob:
    """Locations of one streaming job: its checkpoint and its state/output folder."""

    checkpoint: str
    state: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamJob:
        root = new_work_dir(spark, name)
        return cls(root + "/checkpoint", root + "/state")

# ---------------------------------------------------------------- delivery hour counts


def count_delivery_hours(spark: SparkSession, source: DataFrame, job: StreamJob) -> DataFrame:
    """Rows and file versions per clock hour of delivery, from a stream of event rows.

    Each batch writes partial counts per (hour, file version); the per-window
    totals sum the partials and count distinct file versions, so a version
    split over batches is still one file. A window is emitted to the
    ``complete`` table once the stream has moved past its end or has ended
    itself, and again if rows for it come later: its highest batch replaces the
    earlier ones.
    Partials are stored by day, and a batch reads only its own days and the
    last day before, which holds the windows that were still open.
    """
    partials = f"{job.state}/partials"
    complete = f"{job.state}/complete"
    partial_schema = ("window_start timestamp_ntz, source_path string, delivered_at timestamp_ntz, n_rows bigint, "
                      "day date, batch_id int")
    complete_schema = "window_start timestamp_ntz, window_end timestamp_ntz, n_rows bigint, n_files bigint, batch_id int"

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = (batch.groupBy(F.date_trunc("hour", F.col("delivered_at")).alias("window_start"),
                              "source_path", "delivered_at")
                .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("day", F.to_date("window_start")))
        last_day = _existing(spark, partials, partial_schema).where(F.col("batch_id") < batch_id).agg(F.max("day")).first()[0]
        days = {r["day"] for r in batch.select(F.to_date("delivered_at").alias("day")).distinct().collect()}
        _write_batch(part, partials, batch_id, ["day"])
        written = _existing(spark, partials, partial_schema).where(F.col("day").isin([*days, *filter(None, [last_day])]))
        horizon = written.agg(F.max("delivered_at")).first()[0]
        emit(_hour_totals(written).where(F.col("window_end") <= F.lit(horizon)), batch_id)

    def emit(totals: DataFrame, batch_id: int) -> None:
        done = _existing(spark, complete, complete_schema).where(F.col("batch_id") < batch_id)
        _write_batch(totals.join(done, ["window_start", "n_rows", "n_files"], "left_anti"), complete, batch_id)

    run_to_completion(source.select("source_path", "delivered_at"), handle, job.checkpoint)
    written = _existing(spark, partials, partial_schema)
    last = written.agg(F.max("batch_id").alias("batch_id"), F.max("day").alias("day")).first()
    if last["day"]:
        # The next batch of a later run looks at this day again and takes the place of these rows.
        emit(_hour_totals(written.where(F.col("day") == last["day"])), last["batch_id"] + 1)
    return _hour_totals(_existing(spark, partials, partial_schema))


def _hour_totals(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("window_start")
            .agg(F.sum("n_rows").alias("n_rows"),
                 F.countDistinct("source_path", "delivered_at").alias("n_files"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "n_rows", "n_files"))


def stream_delivery_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed event rows and files per hour of delivery."""
    src = stream_source(spark, table_path(tables_dir, "match_event_rows"))
    return count_delivery_hours(spark, src, StreamJob.fresh(spark, "hour-counts"))

# ---------------------------------------------------------------- first sighting of events


SEEN_SCHEMA = ("source_path string, id string, first_delivered timestamp_ntz, type_name string, "
               "bucket int, batch_id int")


def dedupe_event_stream(spark: SparkSession, source: DataFrame, job: StreamJob) -> DataFrame:
    """Each (file, event id) once, with its earliest delivery.

    A batch passes on the keys not seen before, looked up only in the path
    buckets its own files fall in. Files are read by modification time, so an
    older delivery can come later: it is then appended too, and the result
    takes the earliest. The log of passed-on rows is the state; it only grows.
    """
    seen_path = f"{job.state}/seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = (batch.groupBy("source_path", "id")
                 .agg(F.min_by(F.struct(F.col("delivered_at").alias("first_delivered"),
                                        F.col("type.name").alias("type_name")),
                               F.col("delivered_at")).alias("f"))
                 .select("source_path", "id", "f.first_delivered", "f.type_name")
                 .withColumn("bucket", _bucket()))
        seen = (_existing(spark, seen_path, SEEN_SCHEMA)
                .where((F.col("batch_id") < batch_id) & F.col("bucket").isin(_buckets_of(batch)))
                .groupBy("bucket", "source_path", "id").agg(F.min("first_delivered").alias("seen_at")))
        new = (first.join(seen, ["bucket", "source_path", "id"], "left")
               .where(F.col("seen_at").isNull() | (F.col("first_delivered") < F.col("seen_at"))).drop("seen_at"))
        _write_batch(new, seen_path, batch_id, ["bucket"])

    run_to_completion(source.select("source_path", "id", "delivered_at", "type"), handle, job.checkpoint)
    return (_existing(spark, seen_path, SEEN_SCHEMA).groupBy("source_path", "id")
            .agg(F.min("first_delivered").alias("first_delivered"),
                 F.min_by("type_name", "first_delivered").alias("type_name")))


def stream_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event of each file passed on once, at its first delivery."""
    src = stream_source(spark, table_path(tables_dir, "match_event_rows"))
    return dedupe_event_stream(spark, src, StreamJob.fresh(spark, "event-dedup"))

# ---------------------------------------------------------------- live score


VERSION_SCHEMA = ("source_path string, delivered_at timestamp_ntz, team_id bigint, goals bigint, "
                  "bucket int, batch_id int")


def live_scores(spark: SparkSession, source: DataFrame, job: StreamJob) -> DataFrame:
    """Goals per match and team, where a new delivery of a file replaces the earlier one.

    State is keyed by file: each batch writes, for every file version it
    holds, the goals of each team acting in it (rows repeated in the file
    counted once), and then the scores of the batch's own files, from the latest
    version of each seen so far. In the score table a match's highest batch
    replaces its earlier ones.
    """
    versions_path = f"{job.state}/file_versions"
    scores_path = f"{job.state}/scores"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select("source_path", "delivered_at", "id", ev.team_id().alias("team_id"),
                             ev.is_goal().alias("is_goal"))
                .dropDuplicates(["source_path", "delivered_at", "id"]))
        per_version = (rows.where(F.col("team_id").isNotNull())
                       .groupBy("source_path", "delivered_at", "team_id")
                       .agg(F.count(F.when(F.col("is_goal"), 1)).alias("goals"))
                       .withColumn("bucket", _bucket()))
        _write_batch(per_version, versions_path, batch_id, ["bucket"])
        versions = (_existing(spark, versions_path, VERSION_SCHEMA)
                    .where(F.col("bucket").isin(_buckets_of(batch)))
                    .join(batch.select("source_path").distinct(), "source_path", "left_semi"))
        current_scores(versions).write.mode("overwrite").parquet(f"{scores_path}/batch_id={batch_id}")

    run_to_completion(source.select("source_path", "delivered_at", "id", "team", "type", "shot"),
                      handle, job.checkpoint)
    return current_scores(_existing(spark, versions_path, VERSION_SCHEMA))


def current_scores(file_versions: DataFrame) -> DataFrame:
    """Score per (match, team) from the latest version of each file."""
    latest = file_versions.groupBy("source_path").agg(F.max("delivered_at").alias("delivered_at"))
    cur = file_versions.join(latest, ["source_path", "delivered_at"], "left_semi")
    return (cur.groupBy(match_id_from_path(F.col("source_path")).alias("match_id"), "team_id")
            .agg(F.sum("goals").alias("goals")))


def stream_live_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live score per match and team while event files stream in."""
    src = stream_source(spark, table_path(tables_dir, "match_event_rows"))
    return live_scores(spark, src, StreamJob.fresh(spark, "live-score"))

# ---------------------------------------------------------------- reference queries

STREAM_DELIVERY_HOUR_COUNTS_SQL = r"""
SELECT date_trunc('hour', delivered_at) AS window_start,
       date_trunc('hour', delivered_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_rows, count(DISTINCT (source_path, delivered_at)) AS n_files
FROM match_event_rows GROUP BY 1
"""

STREAM_EVENT_DEDUP_SQL = r"""
SELECT source_path, id, min(delivered_at) AS first_delivered, arg_min("type".name, delivered_at) AS type_name
FROM match_event_rows GROUP BY source_path, id
"""

STREAM_LIVE_SCORE_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (e.source_path, e.id) e.*,
         TRY_CAST(regexp_replace(regexp_extract(e.source_path, '[^/]*$'), '\.[^.]*$', '') AS BIGINT) AS match_id
  FROM match_event_rows e
  JOIN (SELECT source_path, max(delivered_at) AS latest FROM match_event_rows GROUP BY source_path) l
    ON e.source_path = l.source_path AND e.delivered_at = l.latest
)
SELECT match_id, e.team.id AS team_id,
       count(*) FILTER (WHERE coalesce(e.shot.outcome.name = 'Goal', false)
                           OR coalesce(e."type".name = 'Own Goal For', false)) AS goals
FROM r e WHERE e.team.id IS NOT NULL GROUP BY ALL
"""
