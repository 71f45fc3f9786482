"""Session-level helpers: where jobs may write scratch data.

Jobs that write intermediate files (raw-zone copies, manifests, model files,
streaming checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh temporary folder, so a cluster run never writes to a machine-local
path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``). When neither is set and the session
    runs in local mode, a temporary folder is created and registered; on a
    cluster an unset folder is an error, because executors on other machines
    could not see a local path.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        sc = spark.sparkContext
        jdir = sc._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        root = tempfile.mkdtemp(prefix="touchline-checkpoint-")
        spark.conf.set(_CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/touchline/{name}-{uuid.uuid4().hex[:12]}"
    fs, hadoop_path = hadoop_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def hadoop_filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as an object of its own."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that Python tasks use the file system that Spark uses.

    A path without a scheme is on the cluster's default file system, which
    need not be the local one.
    """
    fs, hadoop_path = hadoop_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def table_path(tables_dir: str, name: str) -> str:
    """Location of one of the given Parquet tables inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read a given table by name (column pruning and filters push down)."""
    ship_library(spark)
    return spark.read.parquet(table_path(tables_dir, name))


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python on executors (``mapInPandas``, ``applyInPandas``,
    pandas UDFs) unpickle functions of this package there. The package is
    zipped once per application, stored in the shared checkpoint folder and
    added with ``addPyFile``, as ``--py-files`` would; a deployment that
    installs the package on executors loses nothing by it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    target = new_work_dir(spark, "pylib") + "/touchline.zip"
    from touchline.sources.files import filesystem

    filesys, path = filesystem(qualified_path(spark, target))
    with filesys.open_output_stream(path) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
