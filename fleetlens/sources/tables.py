"""Typed access to an export root.

An export root holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files, optionally partitioned by
``capture_date``).  Reads always use the declared schema from
:mod:`fleetlens.schemas`.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLES


def table_path(root: str, table: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{table}.parquet")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one exported table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(root, table))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getFileStatus(where).isDirectory()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    In local mode only, when none is set, a fresh temporary folder is set on
    the SparkContext (as tests do); on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    if sc.master.startswith("local"):
        import tempfile

        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(base)
        return sc.getCheckpointDir() or base
    raise RuntimeError(
        "no shared folder for written results: set spark.checkpoint.dir "
        "(or SparkContext.setCheckpointDir) to a folder every executor can reach")


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """A folder for written results below the shared checkpoint folder.

    ``name`` gives a stable location (a rerun finds its earlier output and
    checkpoint); without it every call gets a fresh folder.
    """
    leaf = name or f"run-{uuid.uuid4().hex[:12]}"
    return posixpath.join(checkpoint_root(spark).rstrip("/"), "fleetlens", leaf)


def stable_name(*parts: str) -> str:
    """A folder name derived from its inputs, so the same job over the same root reuses it."""
    import hashlib

    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{parts[0]}-{digest}"


def new_run_path(base: str) -> str:
    """A folder for one run's output below ``base``: ``run=<UTC time>-<id>``.

    Jobs that replace a table write each run to a folder of its own and never
    delete earlier runs; the newest run folder is the current table.
    """
    import datetime as _dt

    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return posixpath.join(base.rstrip("/"), f"run={stamp}-{uuid.uuid4().hex[:8]}")


def read_current(spark: SparkSession, base: str, table: str = "") -> DataFrame:
    """The table that the newest finished run below ``base`` wrote, or one of its tables."""
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(base, "run=*", table, "_SUCCESS"))
    system = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = [marker.getPath().getParent().toString() for marker in system.globStatus(markers)]
    return spark.read.parquet(max(finished))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    from pyspark.sql.utils import AnalysisException

    try:
        spark.read.format("binaryFile").load(posixpath.join(path, "_SUCCESS")).limit(1).count()
        return True
    except AnalysisException:
        return False
