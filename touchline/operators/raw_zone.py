"""The raw-zone view of delivered files.

Event and match files are delivered again when they change, and a later
delivery of a path replaces the earlier one in the raw zone. The delivery
tables hold every version, so most analytics first reduce them:

- :func:`latest_file_versions` keeps, per ``source_path``, only the rows of
  its latest ``delivered_at``. The per-file maximum is a small aggregate
  (one row per file, partially aggregated before its shuffle); it is joined
  back as a left-semi join, broadcast when its size is checked to be small
  and a shuffle join otherwise (adaptive execution splits a skewed file).
- :func:`raw_zone_events` also drops rows repeated inside a file version and
  adds the match id, the integer stem of the event file's name.
- :func:`current_match_records` picks each match's newest record across all
  versions of all match files, with a partial aggregate rather than a window,
  so a match listed many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.paths import match_id_from_path
from touchline.operators.joins import maybe_broadcast
from touchline.session import read_table

FILE_KEY = "source_path"
VERSION_KEY = "delivered_at"


def latest_file_versions(df: DataFrame, file_key: str = FILE_KEY,
                         version_key: str = VERSION_KEY) -> DataFrame:
    """Rows of the latest version of each file (all other versions dropped)."""
    latest = df.groupBy(file_key).agg(F.max(version_key).alias(version_key))
    return df.join(maybe_broadcast(latest), [file_key, version_key], "left_semi")


def dedupe_file_rows(df: DataFrame, id_key: str = "id") -> DataFrame:
    """One row per (file, version, id): exact copies inside a version count once."""
    return df.dropDuplicates([FILE_KEY, VERSION_KEY, id_key])


def with_match_id(df: DataFrame) -> DataFrame:
    """Add ``match_id``, the integer stem of ``source_path``."""
    return df.withColumn("match_id", match_id_from_path(F.col(FILE_KEY)))


KEYS = ("source_path", "delivered_at", "id")


def prune_nested(df: DataFrame, paths: list[str]) -> DataFrame:
    """Keep only the listed (dotted) leaf paths, rebuilding structs around them.

    A query that reads ``pass.outcome`` gets a ``pass`` struct holding only
    ``outcome``, so the scan reads that leaf alone and later shuffles carry
    only what the query uses. Rebuilt structs are never NULL themselves: a
    missing parent reads as a struct of NULL leaves, so queries test leaves.
    """
    tree: dict = {}
    for path in [*KEYS, *paths]:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            nxt = node.setdefault(part, {})
            if nxt is None:
                break
            node = nxt
        else:
            node[parts[-1]] = None

    def build(prefix: str, node: dict):
        return F.struct(*[
            (F.col(prefix + name) if sub is None else build(prefix + name + ".", sub)).alias(name)
            for name, sub in node.items()])

    return df.select(*[
        (F.col(f"`{name}`") if sub is None else build(f"`{name}`.", sub)).alias(name)
        for name, sub in tree.items()])


def raw_zone_events(events: DataFrame, dedupe: bool = True, paths: list[str] | None = None) -> DataFrame:
    """Event rows as the raw zone holds them, with ``match_id``.

    Latest version of each file only; with ``dedupe`` a row repeated inside
    the file counts once. With ``paths`` only those leaves are kept; since
    repeated rows are exact copies, the dedupe is then a hash ``distinct``
    over the narrow projection rather than a sort-based aggregate carrying
    every payload struct.
    """
    latest = latest_file_versions(events)
    if paths is not None:
        latest = prune_nested(latest, paths)
        if dedupe:
            latest = latest.distinct()
    elif dedupe:
        latest = dedupe_file_rows(latest)
    return with_match_id(latest)


def load_raw_events(spark, tables_dir: str, paths: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Raw-zone events from the ``match_event_rows`` delivery table (see :func:`raw_zone_events`)."""
    return raw_zone_events(read_table(spark, tables_dir, "match_event_rows"), dedupe=dedupe, paths=paths)


MATCH_ORDER = ("delivered_at", "last_updated", "source_path")


def current_match_records(records: DataFrame) -> DataFrame:
    """Each match's current record: latest ``delivered_at``, then greater
    ``last_updated``, then greater ``source_path``.

    Returns the record's columns, one row per ``match_id``.
    """
    cols = [c for c in records.columns if c != "match_id"]
    order = F.struct(*[F.col(c) for c in MATCH_ORDER])
    best = records.groupBy("match_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("r"))
    return best.select("match_id", *[F.col("r").getField(c).alias(c) for c in cols])


def load_current_matches(spark, tables_dir: str) -> DataFrame:
    """Current match records from the ``match_records`` delivery table."""
    return current_match_records(read_table(spark, tables_dir, "match_records"))


def played(matches: DataFrame) -> DataFrame:
    """Current records of played matches: status 'available' and both scores present."""
    return matches.where((F.col("match_status") == "available")
                         & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def match_competition(matches: DataFrame) -> DataFrame:
    """(match_id, competition_id, season_id) of current records."""
    return matches.select(
        "match_id",
        F.col("competition.competition_id").alias("competition_id"),
        F.col("season.season_id").alias("season_id"))
