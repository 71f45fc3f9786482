"""File access from executors: listing trees, reading and writing bytes.

Paths are URIs understood by ``pyarrow.fs`` (local paths, ``file:``,
``hdfs://``, ``s3://``, ``gs://`` when the matching filesystem is
available); files can also be copied from web addresses. Listing and byte
transfer run inside Spark tasks: the driver never sees file contents, and
they never pass through a shuffle.
"""

from __future__ import annotations

import contextlib
import hashlib
import posixpath
import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.hashing import git_blob_sha_bytes
from touchline.session import checkpoint_root, qualified_path, ship_library
from touchline.sources.openers import Answer, Opener, address_of, is_web, opener_for

_READ_CHUNK = 1 << 20
#: Entries of a folder that a task hands on at once.
_LISTED_AT_ONCE = 10_000


def filesystem(uri: str):
    """``(pyarrow filesystem, path inside it)`` for a URI or a plain local path."""
    from pyarrow import fs

    if "://" not in uri:
        if uri.startswith("file:"):
            uri = uri[len("file:"):]
        return fs.LocalFileSystem(), uri
    if uri.startswith("file://"):
        return fs.LocalFileSystem(), uri[len("file://"):]
    return fs.FileSystem.from_uri(uri)


def _list_level(batches: Iterator[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs

    filesys, base = filesystem(root)
    base = base.rstrip("/")
    kinds = {pafs.FileType.Directory: True, pafs.FileType.File: False}
    for batch in batches:
        for rel in batch["rel"]:
            target = base if rel == "" else base + "/" + rel
            infos = filesys.get_file_info(pafs.FileSelector(target, recursive=False))
            for at in range(0, len(infos), _LISTED_AT_ONCE):
                rows = [(info.path[len(base) + 1:] if info.path.startswith(base + "/") else info.base_name,
                         kinds[info.type], None if kinds[info.type] else info.size)
                        for info in infos[at:at + _LISTED_AT_ONCE] if info.type in kinds]
                yield pd.DataFrame(rows, columns=["rel", "is_dir", "n_bytes"]).astype({"n_bytes": "Int64"})


def list_tree(spark: SparkSession, root: str, parallelism: int | None = None) -> DataFrame:
    """Every file below ``root``, level by level: ``(path, n_bytes)``, path relative to root.

    Each level's folders are listed by Spark tasks; files of that level are
    kept and its sub-folders become the next frontier. Hidden names and
    names starting with ``_`` are included, as are empty files; folders are
    not rows.
    """
    checkpoint_root(spark)
    ship_library(spark)
    root = qualified_path(spark, root)
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    schema = "rel string, is_dir boolean, n_bytes bigint"
    frontier = spark.createDataFrame([("",)], "rel string")
    levels: list[DataFrame] = []
    while True:
        found = (frontier.repartition(parallelism)
                 .mapInPandas(lambda it: _list_level(it, root), schema))
        # Reliable checkpoint in the shared folder: each level is listed once
        # and later levels do not replay the listing lineage.
        found = found.checkpoint(eager=True)
        levels.append(found.where(~F.col("is_dir")).select(F.col("rel").alias("path"), "n_bytes"))
        frontier = found.where(F.col("is_dir")).select("rel")
        if frontier.limit(1).count() == 0:
            break
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def deal_by_size(files: DataFrame, parts: int | None = None) -> DataFrame:
    """Deal files (path, n_bytes) to tasks so that a very large one does not share its task with many others.

    A file with more than a task's share of all bytes has a task of its own,
    and there are fewer such files than shares; the others are dealt by hash.
    Files of unknown size count as small. ``files`` is read three times, so it
    should be stored.
    """
    parts = parts or files.sparkSession.sparkContext.defaultParallelism
    share = (files.agg(F.sum("n_bytes")).first()[0] or 0) / parts
    is_large = F.coalesce(F.col("n_bytes") > share, F.lit(False))
    # fewer than ``parts`` rows, so numbering them in one task is safe
    large = files.where(is_large).withColumn("task", F.row_number().over(Window.orderBy(F.desc("n_bytes"), "path")) + parts - 1)
    small = files.where(~is_large).withColumn("task", F.pmod(F.hash("path"), F.lit(parts)))
    return small.unionByName(large).repartitionById(2 * parts, "task").drop("task")


def _hash_files(batches: Iterator[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    filesys, base = filesystem(root)
    base = base.rstrip("/")
    for batch in batches:
        shas = []
        for rel, size in zip(batch["path"], batch["n_bytes"]):
            h = hashlib.sha1()
            h.update(b"blob %d\x00" % int(size))
            with filesys.open_input_stream(base + "/" + rel) as f:
                while True:
                    chunk = f.read(_READ_CHUNK)
                    if not chunk:
                        break
                    h.update(chunk)
            shas.append(h.hexdigest())
        yield batch.assign(sha=shas)


def list_files_with_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Files below ``root`` with byte size and Git blob id, hashed inside tasks.

    Files are streamed through SHA-1 in chunks, so memory does not grow with
    file size, and dealt to tasks by size.
    """
    root = qualified_path(spark, root)
    return (deal_by_size(list_tree(spark, root))
            .mapInPandas(lambda it: _hash_files(it, root), "path string, n_bytes bigint, sha string"))


def _put(filesys, dest: str, chunks: Iterable[bytes]) -> None:
    """Write ``dest`` whole: a retried task never leaves a half-written file behind."""
    folder, name = posixpath.split(dest)
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    # Stores that keep a content type take it from here; others ignore it.
    metadata = {"Content-Type": "application/json"} if name.endswith(".json") else None
    filesys.create_dir(folder, recursive=True)
    try:
        with filesys.open_output_stream(tmp, metadata=metadata) as out:
            for chunk in chunks:
                out.write(chunk)
        filesys.move(tmp, dest)
    except BaseException:
        with contextlib.suppress(OSError):
            filesys.delete_file(tmp)
        raise


def _statuses(batch: pd.DataFrame, write: Callable[[tuple], tuple[int, str]]) -> pd.DataFrame:
    """One status row per file; ``write`` returns its bytes and Git blob id or raises ``OSError``."""
    rows = []
    for file in batch.itertuples(index=False):
        try:
            rows.append((True, *write(file), None))
        except OSError as error:
            rows.append((False, None, None, str(error) or type(error).__name__))
    status = pd.DataFrame(rows, columns=["ok", "n_bytes", "written_sha", "error"])
    return pd.concat([batch[["path", "target_path"]].reset_index(drop=True),
                      status.astype({"n_bytes": "Int64"})], axis=1)


def _write_objects(batches: Iterator[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    filesys, base = filesystem(root)

    def write(file) -> tuple[int, str]:
        if file.content is None:
            raise FileNotFoundError("not served")
        data = bytes(file.content)
        _put(filesys, f"{base.rstrip('/')}/{file.target_path}", [data])
        return len(data), git_blob_sha_bytes(data)

    for batch in batches:
        yield _statuses(batch, write)


WRITE_STATUS_SCHEMA = ("path string, target_path string, ok boolean, n_bytes bigint, "
                       "written_sha string, error string")


def write_objects(objects: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` unchanged to ``<root>/<target_path>``, in the tasks that read the rows.

    Input columns: ``path``, ``target_path``, ``content`` (binary; NULL when
    the source did not serve the file). Returns one status row per input
    row. A failing file is reported and does not stop the others. The
    result is lazy: run it once (for example by writing it to a status
    table) so files are not written again by a second action.
    """
    spark = objects.sparkSession
    ship_library(spark)
    root = qualified_path(spark, root)
    return (objects.select("path", "target_path", "content")
            .mapInPandas(lambda it: _write_objects(it, root), WRITE_STATUS_SCHEMA))


COPY_STATUS_SCHEMA = WRITE_STATUS_SCHEMA + ", status int, attempts int"

#: Web statuses that say the source is only busy for now.
PASSING_STATUSES = frozenset({503})


def _asked(open_source: Opener, address: str, tries: int, pause: float) -> tuple[Answer, int]:
    """The last answer for an address, and how often it was asked for."""
    for attempt in range(1, tries + 1):
        answer = open_source(address)
        if answer.status not in PASSING_STATUSES or attempt == tries:
            return answer, attempt
        time.sleep(pause)
    raise ValueError("a file has to be tried at least once")


def _copy_files(batches: Iterator[pd.DataFrame], source_root: str, root: str, open_source: Opener | None, tries: int,
                pause: float) -> Iterator[pd.DataFrame]:
    open_source = open_source or opener_for(source_root)
    filesys, base = filesystem(root)
    asked: list[tuple[int | None, int]] = []

    def write(file) -> tuple[int, str]:
        asked.append((None, 1))
        answer, attempts = _asked(open_source, address_of(source_root, file.path), tries, pause)
        asked[-1] = (answer.status, attempts)
        if answer.body is None:
            raise OSError(f"answered with status {answer.status}")
        digest = hashlib.sha1(b"blob %d\x00" % answer.size)

        def chunks() -> Iterator[bytes]:
            n_read = 0
            while chunk := answer.body.read(_READ_CHUNK):
                digest.update(chunk)
                n_read += len(chunk)
                yield chunk
            if n_read != answer.size:
                raise OSError(f"{n_read} bytes came instead of {answer.size}")

        with contextlib.closing(answer.body):
            _put(filesys, f"{base.rstrip('/')}/{file.target_path}", chunks())
        return answer.size, digest.hexdigest()

    for batch in batches:
        asked.clear()
        rows = _statuses(batch, write)
        yield rows.assign(status=pd.array([x[0] for x in asked], "Int32"), attempts=[x[1] for x in asked])


def copy_files(files: DataFrame, source_root: str, root: str, open_source: Opener | None = None, tries: int = 2,
               pause: float = 1.0) -> DataFrame:
    """Copy ``<source_root>/<path>`` unchanged to ``<root>/<target_path>`` for each row, inside tasks.

    ``source_root`` is a folder on a file system or an http(s) address;
    ``open_source`` replaces the opener chosen by its scheme. The bytes go to
    the raw zone in pieces, so no file is held whole and none passes through a
    shuffle. With a column ``n_bytes`` the files are dealt to tasks by size. A
    busy source (status 503) is asked again after ``pause`` seconds, ``tries``
    times in all. Returns the same status rows as :func:`write_objects`, with the
    last web status (NULL for a file system and when no answer came) and the
    number of attempts; like there the result is lazy: run it once.
    """
    spark = files.sparkSession
    ship_library(spark)
    root = qualified_path(spark, root)
    source_root = source_root if is_web(source_root) else qualified_path(spark, source_root)
    dealt = (deal_by_size(files.select("path", "target_path", "n_bytes")) if "n_bytes" in files.columns
             else files.repartition(spark.sparkContext.defaultParallelism, "path"))
    return (dealt.select("path", "target_path")
            .mapInPandas(lambda it: _copy_files(it, source_root, root, open_source, tries, pause), COPY_STATUS_SCHEMA))
