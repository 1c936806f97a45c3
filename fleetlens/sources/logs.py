"""Cluster logs: read every node's text log, filter by time or pattern, write extracts.

Logs are UTF-16 text with CR LF line ends.  They are read as one-column CSV
(``read.text`` ignores the encoding), with a separator and quote that never
occur, so each line is one row.  Timed lines carry ``::yyyy/MM/dd-HH:mm:ss.SSS``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.named_files import file_name, write_named_files
from fleetlens.sources.tables import new_run_path, stable_name, table_path, work_dir

_TIME = r"::(\d{4})/(\d{2})/(\d{2})-(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"


def read_cluster_log(spark: SparkSession, path_glob: str, encoding: str = "UTF-16LE",
                     line_sep: str = "\r\n") -> DataFrame:
    """Lines of every node's log with the node name, line text and parsed time (NULL if none)."""
    raw = spark.read.csv(path_glob, schema="line string", sep="\u0001", quote="",
                         encoding=encoding, lineSep=line_sep, header=False)
    path = F.col("_metadata.file_path")
    node = F.regexp_extract(path, r"([^/\\]+?)(\.[^./\\]*)?$", 1)
    return raw.select(node.alias("node"), path.alias("path"),
                      F.regexp_replace("line", "^﻿", "").alias("line"), line_time("line").alias("time"))


def line_time(line: str) -> Column:
    """The time after a line's first ``::`` marker; NULL without one or if no such time exists."""
    ts = F.regexp_replace(F.regexp_extract(line, _TIME, 0), _TIME, "$1-$2-$3 $4")
    return F.when(ts != "", ts).try_cast("timestamp_ntz")


def cluster_log_from(spark: SparkSession, root: str) -> DataFrame:
    """Exported lines of every clustered node's log with their parsed time."""
    return spark.read.parquet(table_path(root, "cluster_log")).withColumn("time", line_time("line"))


def cluster_log_window_from(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Exported log lines of a half-open time range; by default the last day before the latest capture."""
    lines = cluster_log_from(spark, root)
    end = end or lines.agg(F.max("captured_at")).first()[0]
    return cluster_log_window(lines, start or (end - dt.timedelta(days=1) if end else None), end)


def cluster_log_matches_from(spark: SparkSession, root: str, pattern: str = "<SQL Server>") -> DataFrame:
    """Exported log lines of one cluster resource."""
    return cluster_log_matches(cluster_log_from(spark, root), pattern)


def cluster_log_window(lines: DataFrame, start, end) -> DataFrame:
    """Lines with a time in the half-open range ``[start, end)``; untimed lines are dropped."""
    return lines.where((F.col("time") >= F.lit(start).cast("timestamp_ntz"))
                       & (F.col("time") < F.lit(end).cast("timestamp_ntz")))


def cluster_log_matches(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines matching a pattern without case (for example one cluster resource's name)."""
    return lines.where(F.col("line").rlike("(?i)" + pattern))


def write_log_extracts(lines: DataFrame, folder: str, log: Sequence[str] = ("server_name", "file_name")) -> DataFrame:
    """Write one UTF-8 file per input log below a new folder, its lines sorted by time.

    Lines at one time keep their order in the log where ``line_number`` tells it.  Returns one row per log: its
    columns, the ``extract`` written, and its ``lines``, ``first_time`` and ``last_time``.
    """
    named = lines.withColumn("file", file_name(*log, ending=".txt"))
    order = ["time", *(c for c in ["line_number"] if c in lines.columns)]
    write_named_files(named.withColumnRenamed("line", "text"), folder, *order)
    return named.groupBy(*log, F.concat(F.lit(folder.rstrip("/") + "/"), "file").alias("extract")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def write_log_extracts_from(spark: SparkSession, root: str) -> DataFrame:
    """Write the last day of every exported cluster log to a file of its own and list the files."""
    return write_log_extracts(cluster_log_window_from(spark, root), new_run_path(work_dir(spark, stable_name("log_extracts", root))))
