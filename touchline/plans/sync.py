"""Incremental sync of a source file tree into the raw zone.

The source is listed as a tree of ``(path, type, sha)`` entries (one commit
of ``repo_tree_snapshots``, or a directory listed and hashed by tasks). The
sync keeps JSON blobs under a plain text prefix, compares their hashes with
the manifest saved by the previous run (a left-anti join), copies the new
and changed files to the raw zone inside tasks, and only then saves the next
manifest. A file whose copy fails keeps its previous manifest hash (or stays
out of the manifest), so the next run retries it and nothing else.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.hashing import git_blob_sha
from touchline.functions.json_text import is_one_json_value
from touchline.functions.paths import is_selected_json, parent_folder, target_path
from touchline.operators.joins import join_in_place, maybe_broadcast
from touchline.session import new_work_dir, read_table
from touchline.sources.files import copy_files, list_files_with_hashes, write_objects
from touchline.sources.json_files import read_json_documents
from touchline.sources.openers import Opener
from touchline.sources.manifest import (
    load_manifest,
    load_manifest_json,
    save_manifest,
    save_manifest_json,
    snapshot_versions,
)

DEFAULT_PREFIX = "data"

# ---------------------------------------------------------------- listings


def latest_commit(snapshots: DataFrame) -> DataFrame:
    """One row: the commit with the greatest ``committed_at``."""
    return snapshots.agg(F.max_by("commit_sha", "committed_at").alias("commit_sha"))


def commit_listing(snapshots: DataFrame, commit: DataFrame | None = None) -> DataFrame:
    """Entries ``(path, type, sha, size)`` of one commit (default: the latest)."""
    commit = latest_commit(snapshots) if commit is None else commit
    # One row by construction, so broadcasting it is safe.
    return (snapshots.join(F.broadcast(commit), "commit_sha", "left_semi")
            .select("path", "type", "sha", "size"))


def select_json_files(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Blobs whose path starts with ``prefix`` (plain text) and ends with ``.json``, with their hash.

    A listing may hold a path more than once if it has a column ``place``: the
    last of the path's blobs counts. A column ``n_bytes`` is passed on.
    """
    columns = ["sha", *(c for c in ("n_bytes",) if c in listing.columns)]
    selected = listing.where(is_selected_json(F.col("type"), F.col("path"), prefix))
    if "place" in listing.columns:
        selected = (selected.groupBy("path").agg(F.max_by(F.struct(*columns), "place").alias("entry"))
                    .select("path", "entry.*"))
    return selected.select("path", *columns)


def changed_against(selected: DataFrame, manifest: DataFrame) -> DataFrame:
    """Selected files that the manifest lacks or records with another hash."""
    return selected.join(manifest.select("path", "sha"), ["path", "sha"], "left_anti")


def next_manifest_snapshot(selected: DataFrame) -> DataFrame:
    """Next manifest from a listing alone: every selected path with its listed hash."""
    return selected.select("path", "sha")


def _tables(spark: SparkSession, tables_dir: str):
    """The source listings and the saved manifest, which is empty before the first sync."""
    try:
        manifest = read_table(spark, tables_dir, "synced_manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        manifest = spark.createDataFrame([], "path string, sha string")
    return read_table(spark, tables_dir, "repo_tree_snapshots"), manifest


def changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected JSON files of the latest commit that are new or changed against the manifest."""
    snapshots, manifest = _tables(spark, tables_dir)
    return changed_against(select_json_files(commit_listing(snapshots)), manifest)


SELECTED_FILES_SQL = r"""
latest AS (SELECT arg_max(commit_sha, committed_at) AS commit_sha FROM repo_tree_snapshots),
selected AS (
  SELECT path, sha FROM repo_tree_snapshots
  WHERE commit_sha = (SELECT commit_sha FROM latest)
    AND "type" = 'blob' AND starts_with(path, 'data') AND ends_with(path, '.json')
)"""

CHANGED_FILES_SQL = "WITH " + SELECTED_FILES_SQL + r"""
SELECT s.path, s.sha FROM selected s
WHERE NOT EXISTS (SELECT 1 FROM synced_manifest m WHERE m.path = s.path AND m.sha = s.sha)
"""


def changed_file_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of new or changed selected files at the latest commit (0 when none)."""
    return changed_files(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_changed"))


CHANGED_FILE_COUNT_SQL = "WITH " + SELECTED_FILES_SQL + r"""
SELECT count(*) AS n_changed FROM selected s
WHERE NOT EXISTS (SELECT 1 FROM synced_manifest m WHERE m.path = s.path AND m.sha = s.sha)
"""


def manifest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next manifest from the latest listing: every selected file with its hash."""
    snapshots = read_table(spark, tables_dir, "repo_tree_snapshots")
    return next_manifest_snapshot(select_json_files(commit_listing(snapshots)))


MANIFEST_SNAPSHOT_SQL = "WITH " + SELECTED_FILES_SQL + "\nSELECT path, sha FROM selected\n"


def classify_drift(selected: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every selected or manifest path as new, changed, unchanged or deleted."""
    s = selected.select("path", F.col("sha").alias("listed_sha"))
    m = manifest.select("path", F.col("sha").alias("manifest_sha"))
    both = s.join(m, "path", "full_outer")
    status = (F.when(F.col("manifest_sha").isNull(), F.lit("new"))
              .when(F.col("listed_sha").isNull(), F.lit("deleted"))
              .when(F.col("listed_sha") == F.col("manifest_sha"), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return both.select("path", status.alias("status"), "listed_sha", "manifest_sha")


def manifest_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path of the latest listing and the saved manifest, classified."""
    snapshots, manifest = _tables(spark, tables_dir)
    return classify_drift(select_json_files(commit_listing(snapshots)), manifest)


MANIFEST_DRIFT_SQL = "WITH " + SELECTED_FILES_SQL + r"""
SELECT coalesce(s.path, m.path) AS path,
       CASE WHEN m.sha IS NULL THEN 'new' WHEN s.sha IS NULL THEN 'deleted'
            WHEN s.sha = m.sha THEN 'unchanged' ELSE 'changed' END AS status,
       s.sha AS listed_sha, m.sha AS manifest_sha
FROM selected s FULL OUTER JOIN synced_manifest m ON m.path = s.path
"""


def tree_stats(snapshots: DataFrame) -> DataFrame:
    """Files, bytes and JSON files per folder in each commit."""
    blobs = snapshots.where(F.col("type") == "blob")
    return (blobs.groupBy("commit_sha", parent_folder(F.col("path")).alias("folder"))
            .agg(F.max("committed_at").alias("committed_at"),
                 F.count(F.lit(1)).alias("n_files"),
                 F.sum("size").alias("n_bytes"),
                 F.count(F.when(F.col("path").endswith(".json"), 1)).alias("n_json")))


def listing_tree_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per folder in each commit of the source tree."""
    return tree_stats(read_table(spark, tables_dir, "repo_tree_snapshots"))


LISTING_TREE_STATS_SQL = r"""
SELECT commit_sha, coalesce(regexp_extract(path, '^(.*)/[^/]*$', 1), '') AS folder,
       max(committed_at) AS committed_at, count(*) AS n_files, sum(size) AS n_bytes,
       count(*) FILTER (WHERE ends_with(path, '.json')) AS n_json
FROM repo_tree_snapshots WHERE "type" = 'blob'
GROUP BY ALL
"""


def replay_commits(snapshots: DataFrame, manifest: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Replay the sync over every commit in time order, counting changes per commit.

    With every copy succeeding, the manifest a commit is compared with is the
    previous commit's selection (the saved manifest for the first commit).
    So the replay is one join of each commit's selection with its
    predecessor's, for all commits at once, instead of a loop of syncs.
    """
    commits = snapshots.groupBy("commit_sha").agg(F.max("committed_at").alias("committed_at"))
    w = Window.orderBy("committed_at", "commit_sha")
    # One row per commit: a small table, ordered in one partition. The first
    # commit's predecessor is the saved manifest, keyed by the empty text
    # (never a commit id).
    order = commits.select("commit_sha", "committed_at",
                           F.coalesce(F.lag("commit_sha").over(w), F.lit("")).alias("prev_commit"))
    order = maybe_broadcast(order)
    sel = (snapshots.where(is_selected_json(F.col("type"), F.col("path"), prefix))
           .select("commit_sha", "path", "sha"))
    cur = sel.join(order, "commit_sha")
    states = (sel.select(F.col("commit_sha").alias("prev_commit"), "path", F.col("sha").alias("prev_sha"))
              .unionByName(manifest.select(F.lit("").alias("prev_commit"), "path",
                                           F.col("sha").alias("prev_sha"))))
    prev_state = (states.join(order.select(F.col("commit_sha").alias("for_commit"), "prev_commit"),
                              "prev_commit")
                  .select("for_commit", "path", "prev_sha"))
    both = (cur.select(F.col("commit_sha").alias("for_commit"), "path", "sha")
            .join(prev_state, ["for_commit", "path"], "full_outer"))
    counts = both.groupBy("for_commit").agg(
        F.count("sha").alias("n_selected"),
        F.count(F.when(F.col("sha").isNotNull() & F.col("prev_sha").isNull(), 1)).alias("n_new"),
        F.count(F.when(F.col("sha").isNotNull() & F.col("prev_sha").isNotNull()
                       & (F.col("sha") != F.col("prev_sha")), 1)).alias("n_changed"),
        F.count(F.when(F.col("sha").isNull() & F.col("prev_sha").isNotNull(), 1)).alias("n_dropped"))
    return (order.join(counts, order["commit_sha"] == counts["for_commit"], "left")
            .select("commit_sha", "committed_at",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                      for c in ("n_selected", "n_new", "n_changed", "n_dropped")]))


def sync_replay_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change counts of a sync replayed over every listed commit in order."""
    snapshots, manifest = _tables(spark, tables_dir)
    return replay_commits(snapshots, manifest)


SYNC_REPLAY_COMMITS_SQL = r"""
WITH c AS (
  SELECT commit_sha, max(committed_at) AS committed_at FROM repo_tree_snapshots GROUP BY commit_sha
), o AS (SELECT *, lag(commit_sha) OVER (ORDER BY committed_at, commit_sha) AS prev_commit FROM c),
sel AS (
  SELECT commit_sha, path, sha FROM repo_tree_snapshots
  WHERE "type" = 'blob' AND starts_with(path, 'data') AND ends_with(path, '.json')
), prev AS (
  SELECT o.commit_sha AS for_commit, s.path, s.sha FROM o JOIN sel s ON s.commit_sha = o.prev_commit
  UNION ALL
  SELECT o.commit_sha, m.path, m.sha FROM o, synced_manifest m WHERE o.prev_commit IS NULL
)
SELECT o.commit_sha, o.committed_at,
       (SELECT count(*) FROM sel s WHERE s.commit_sha = o.commit_sha) AS n_selected,
       (SELECT count(*) FROM sel s WHERE s.commit_sha = o.commit_sha
          AND NOT EXISTS (SELECT 1 FROM prev p WHERE p.for_commit = o.commit_sha AND p.path = s.path)) AS n_new,
       (SELECT count(*) FROM sel s JOIN prev p ON p.for_commit = o.commit_sha AND p.path = s.path
          WHERE s.commit_sha = o.commit_sha AND p.sha <> s.sha) AS n_changed,
       (SELECT count(*) FROM prev p WHERE p.for_commit = o.commit_sha
          AND NOT EXISTS (SELECT 1 FROM sel s WHERE s.commit_sha = o.commit_sha AND s.path = p.path)) AS n_dropped
FROM o
"""

# ---------------------------------------------------------------- served bytes


def served_hashes(objects: DataFrame) -> DataFrame:
    """Git blob id and length of each served object, computed before any join
    so only ``(path, sha, n_bytes)`` moves through the shuffle, not the bytes."""
    return objects.select("path", git_blob_sha(F.col("content")).alias("content_sha"),
                          F.length("content").cast("bigint").alias("n_bytes"))


def verify_hashes(listing: DataFrame, objects: DataFrame) -> DataFrame:
    """Served bytes checked against the hashes of a listing's blobs."""
    blobs = listing.where(F.col("type") == "blob").select("path", F.col("sha").alias("listed_sha"))
    served = served_hashes(objects).withColumn("served", F.lit(True))
    j = blobs.join(served, "path", "left")
    return j.select("path", "listed_sha",
                    F.coalesce(F.col("served"), F.lit(False)).alias("served"),
                    "content_sha", "n_bytes",
                    F.when(F.col("served").isNotNull(), F.col("content_sha") == F.col("listed_sha"))
                    .alias("matches"))


def file_hash_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bytes the source serves checked against the latest commit's hashes."""
    snapshots = read_table(spark, tables_dir, "repo_tree_snapshots")
    objects = read_table(spark, tables_dir, "source_objects")
    return verify_hashes(commit_listing(snapshots), objects)


FILE_HASH_VERIFY_SQL = r"""
WITH latest AS (SELECT arg_max(commit_sha, committed_at) AS commit_sha FROM repo_tree_snapshots),
b AS (SELECT path, sha AS listed_sha FROM repo_tree_snapshots
      WHERE commit_sha = (SELECT commit_sha FROM latest) AND "type" = 'blob'),
o AS (SELECT path, lower(sha1(encode('blob ' || octet_length(content)::VARCHAR) || '\x00'::BLOB || content)) AS h,
             octet_length(content) AS n FROM source_objects)
SELECT b.path, b.listed_sha, o.path IS NOT NULL AS served, o.h AS content_sha, o.n AS n_bytes,
       CASE WHEN o.path IS NULL THEN NULL ELSE o.h = b.listed_sha END AS matches
FROM b LEFT JOIN o ON o.path = b.path
"""


def check_json_validity(objects: DataFrame) -> DataFrame:
    """Whether each served ``.json`` object is UTF-8 text holding exactly one JSON value."""
    js = objects.where(F.col("path").endswith(".json"))
    text = F.col("content").cast("string")
    valid = F.coalesce(F.is_valid_utf8(text), F.lit(False)) & is_one_json_value(text)
    first = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    top = F.when(first == "{", "object").when(first == "[", "array").otherwise("scalar")
    return (js.select("path", valid.alias("valid"), top.alias("top"), F.length("content").alias("n"))
            .select("path", "valid", F.when(F.col("valid"), F.col("top")).alias("top_level"),
                    F.col("n").cast("bigint").alias("n_bytes")))


RAW_JSON_VALIDITY_SQL = r"""
WITH t AS (SELECT path, content, try(decode(content)) AS txt FROM source_objects WHERE ends_with(path, '.json'))
SELECT path, coalesce(json_valid(txt) AND length(trim(txt)) > 0, false) AS valid,
       CASE WHEN coalesce(json_valid(txt) AND length(trim(txt)) > 0, false)
            THEN CASE json_type(txt::JSON) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'scalar' END
       END AS top_level,
       octet_length(content) AS n_bytes
FROM t
"""


def raw_json_validity(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Served JSON files checked for validity; invalid ones listed in a quarantine table."""
    checked = check_json_validity(read_table(spark, tables_dir, "source_objects"))
    quarantine = quarantine or new_work_dir(spark, "json-quarantine") + "/invalid"
    checked.where(~F.col("valid")).select("path", "n_bytes").write.mode("overwrite").parquet(quarantine)
    return checked

# ---------------------------------------------------------------- copying


def transfer(changed: DataFrame, objects: DataFrame, raw_root: str, status_path: str) -> DataFrame:
    """Copy each changed file to ``<raw_root>/<target_path>``; one status row per file.

    The tasks that read the served bytes write them, so contents are never
    shuffled; only status rows are joined with the change set. The copy runs
    once: its status rows are stored under ``status_path``, so later actions never
    write the files again. Task retries rewrite the same bytes through an atomic
    rename.
    """
    spark = changed.sparkSession
    with_target = changed.select("path", "sha", target_path(F.col("path")).alias("target_path"))
    served = join_in_place(objects.select("path", "content"), with_target.select("path", "target_path"), "path")
    write_objects(served, raw_root).write.parquet(f"{status_path}/served")
    written = spark.read.parquet(f"{status_path}/served").drop("target_path")
    not_served = F.when(F.col("ok").isNull(), F.lit("not served")).otherwise(F.col("error"))
    (with_target.join(written, "path", "left")
     .select("path", "target_path", F.coalesce("ok", F.lit(False)).alias("ok"), "n_bytes", "written_sha",
             not_served.alias("error"), "sha")
     .write.parquet(f"{status_path}/all"))
    return spark.read.parquet(f"{status_path}/all")


def transfer_files(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    """Copy the latest commit's change set into the raw zone and report each file."""
    work = new_work_dir(spark, "transfer")
    raw_root = raw_root or work + "/raw-zone"
    objects = read_table(spark, tables_dir, "source_objects")
    status = transfer(changed_files(spark, tables_dir), objects, raw_root, work + "/status")
    return status.select("path", "target_path", "ok", "n_bytes", "written_sha")


@dataclass
class SyncResult:
    """Outcome of one sync run."""

    status: DataFrame
    n_changed: int
    manifest_version: int


def run_sync(listing: DataFrame, objects: DataFrame, state_root: str, raw_root: str,
             prefix: str = DEFAULT_PREFIX, manifest_json: str | None = None) -> SyncResult:
    """One incremental sync of a listing into the raw zone.

    Steps: load the previous manifest (empty if none); select JSON files and
    find the changed ones; copy them (failures reported, others continue);
    then save the next manifest, in which a file not copied keeps its
    previous hash or stays absent. Paths deleted at the source leave the
    manifest; their raw copies stay.
    """
    spark = listing.sparkSession
    manifest_root = f"{state_root}/manifest"
    prev = load_manifest(spark, manifest_root)
    selected = select_json_files(listing, prefix)
    changed = changed_against(selected, prev)
    # Each attempt has a folder of its own, so a run that died can be repeated.
    status = transfer(changed, objects, raw_root, f"{state_root}/runs/{uuid.uuid4().hex}/status")
    version = save_manifest(next_manifest(selected, prev, status), manifest_root)
    if manifest_json:
        save_manifest_json(load_manifest(spark, manifest_root), manifest_json)
    out = status.select("path", "sha", "target_path", F.col("ok").alias("copied"), "n_bytes")
    return SyncResult(out, out.count(), version)


def next_manifest(selected: DataFrame, previous: DataFrame, status: DataFrame) -> DataFrame:
    """Manifest after a copy: listed hashes, but a file not copied keeps its previous one or stays absent."""
    failed = status.where(~F.col("ok")).select("path")
    return (selected.join(failed, "path", "left_anti")
            .unionByName(previous.join(failed, "path", "left_semi")))


def read_tree_document(spark: SparkSession, path: str) -> DataFrame:
    """Entries ``(path, type, sha, n_bytes, place)`` of a tree document: one JSON object with an array ``tree``.

    ``place`` is an entry's place in the array. Raises ``ValueError`` when the
    document has no such array.
    """
    document = read_json_documents(spark, path, "tree array<struct<path: string, type: string, sha: string, size: bigint>>")
    if document.where(F.col("tree").isNotNull()).isEmpty():
        raise ValueError(f"{path} has no array 'tree'")
    return (document.select(F.posexplode("tree").alias("place", "entry"))
            .select("entry.path", "entry.type", "entry.sha", F.col("entry.size").alias("n_bytes"), "place"))


def sync_source_tree(spark: SparkSession, source_root: str, raw_root: str, manifest_json: str,
                     tree_document: str | None = None, prefix: str = DEFAULT_PREFIX, open_source: Opener | None = None,
                     pause: float = 1.0) -> DataFrame:
    """One whole sync of a source into the raw zone; one status row per new or changed file.

    The source is a folder or an http(s) address. The tree document names its
    files and hashes; without one the folder is listed and hashed. Files that
    the JSON manifest lacks (all of them when there is no manifest) or holds
    with another hash are copied by tasks, see
    :func:`touchline.sources.files.copy_files`, and a file that fails is reported
    and does not stop the others. A manifest that is not one whole JSON object
    stops the run before anything is copied. The manifest is replaced only
    after the copy, so a run that died can simply be repeated.
    """
    previous = load_manifest_json(spark, manifest_json)
    work = new_work_dir(spark, "source-sync")
    listing = (read_tree_document(spark, tree_document) if tree_document
               else list_files_with_hashes(spark, source_root).withColumn("type", F.lit("blob")))
    # Stored, so that the copy and the manifest go by the same listing.
    select_json_files(listing, prefix).write.parquet(f"{work}/selected")
    selected = spark.read.parquet(f"{work}/selected")
    changed = changed_against(selected, previous).withColumn("target_path", target_path(F.col("path")))
    (copy_files(changed, source_root, raw_root, open_source, pause=pause).join(selected.select("path", "sha"), "path")
     .select("path", "sha", "target_path", "ok", "n_bytes", "written_sha", "error", "status", "attempts")
     .write.parquet(f"{work}/status"))
    status = spark.read.parquet(f"{work}/status")
    save_manifest_json(next_manifest(selected.select("path", "sha"), previous, status), manifest_json)
    return status


def start_state(manifest: DataFrame, state_root: str) -> None:
    """Seed a sync state folder with a manifest saved elsewhere, unless it has one of its own."""
    if not snapshot_versions(manifest.sparkSession, f"{state_root}/manifest"):
        save_manifest(manifest, f"{state_root}/manifest")


def incremental_sync(spark: SparkSession, tables_dir: str, state_root: str | None = None,
                     raw_root: str | None = None) -> DataFrame:
    """Sync the latest commit's new or changed JSON files into the raw zone.

    A new state folder starts from the saved manifest; later runs on it go on
    from their own. The result lists every changed path with its copy status.
    """
    snapshots, manifest = _tables(spark, tables_dir)
    work = new_work_dir(spark, "sync")
    state_root = state_root or work + "/state"
    raw_root = raw_root or work + "/raw-zone"
    start_state(manifest, state_root)
    objects = read_table(spark, tables_dir, "source_objects")
    return run_sync(commit_listing(snapshots), objects, state_root, raw_root).status


def sync_retry_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sync twice over the same listing and source; report the second run.

    The second run starts from the manifest the first saved, so it attempts
    exactly the files whose copy failed in the first run.
    """
    snapshots, manifest = _tables(spark, tables_dir)
    work = new_work_dir(spark, "sync-retry")
    state_root, raw_root = work + "/state", work + "/raw-zone"
    start_state(manifest, state_root)
    objects = read_table(spark, tables_dir, "source_objects")
    listing = commit_listing(snapshots)
    run_sync(listing, objects, state_root, raw_root)
    second = run_sync(listing, objects, state_root, raw_root)
    return second.status.select("path", "copied")


def manifest_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the manifest as one JSON object and load it back."""
    path = new_work_dir(spark, "manifest-json") + "/synced_files.json"
    save_manifest_json(read_table(spark, tables_dir, "synced_manifest"), path)
    return load_manifest_json(spark, path)


MANIFEST_ROUNDTRIP_SQL = "SELECT path, sha FROM synced_manifest"
