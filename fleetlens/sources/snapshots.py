"""Typed, filtered reads of exported snapshot tables with rejection of broken rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import TABLES
from fleetlens.sources.tables import read_table

# Columns every exported row must carry; a row missing one is rejected.
REQUIRED = {
    "servers": ("server_name", "captured_at", "ms_ticks", "sqlserver_start_time", "cpu_count"),
    "master_files": ("server_name", "captured_at", "database_id", "file_id", "type",
                     "physical_name", "size"),
    "file_stats": ("server_name", "captured_at", "database_id", "file_id", "sample_ms",
                   "num_of_reads", "num_of_writes", "num_of_bytes_read", "num_of_bytes_written",
                   "io_stall_read_ms", "io_stall_write_ms", "io_stall"),
    "wait_stats": ("server_name", "captured_at", "wait_type", "waiting_tasks_count",
                   "wait_time_ms", "signal_wait_time_ms"),
    "sessions": ("server_name", "captured_at", "session_id", "login_name", "status"),
    "requests": ("server_name", "captured_at", "session_id", "request_id", "blocking_session_id",
                 "status", "command"),
    "sql_texts": ("server_name", "captured_at", "sql_handle", "text"),
    "backup_sets": ("server_name", "backup_set_id", "media_set_id", "database_name", "type",
                    "backup_start_date", "backup_finish_date", "first_lsn", "last_lsn"),
    "backup_media": ("server_name", "media_set_id", "family_sequence_number",
                     "physical_device_name"),
    "sql_logins": ("server_name", "captured_at", "name", "type", "sid", "modify_date"),
    "ring_buffers": ("server_name", "captured_at", "ring_buffer_type", "timestamp", "record"),
    "xe_events": ("server_name", "captured_at", "file_name", "file_offset", "object_name",
                  "timestamp_utc", "event_data"),
}

# The time column a range applies to; history tables have no capture time.
TIME_COLUMN = {"backup_sets": "backup_start_date", "backup_media": None}


def _broken(table: str) -> F.Column:
    bad = F.lit(False)
    for c in REQUIRED[table]:
        bad = bad | F.col(c).isNull()
    return bad


def read_snapshots(spark: SparkSession, root: str, table: str,
                   servers: Iterable[str] | None = None, start=None, end=None,
                   rejected: bool = False) -> DataFrame:
    """Rows of one exported table for chosen servers and the half-open range ``[start, end)``.

    Server and time filters reach the Parquet scan.  Rows missing a required
    column are rejected; ``rejected=True`` returns those instead.
    """
    df = read_table(spark, root, table)
    if servers is not None:
        df = df.where(F.col("server_name").isin(list(servers)))
    tcol = TIME_COLUMN.get(table, "captured_at")
    if tcol and start is not None:
        df = df.where(F.col(tcol) >= F.lit(start).cast("timestamp_ntz"))
    if tcol and end is not None:
        df = df.where(F.col(tcol) < F.lit(end).cast("timestamp_ntz"))
    bad = _broken(table)
    return df.where(bad) if rejected else df.where(~bad)


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per exported table and server: accepted and rejected rows and the time span covered."""
    parts = []
    for table in TABLES:
        df = read_table(spark, root, table)
        tcol = TIME_COLUMN.get(table, "captured_at")
        t = F.col(tcol) if tcol else F.lit(None).cast("timestamp_ntz")
        parts.append(df.groupBy("server_name").agg(
            F.count_if(~_broken(table)).alias("accepted"),
            F.count_if(_broken(table)).alias("rejected"),
            F.min(t).alias("first_time"), F.max(t).alias("last_time"))
            .select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_snapshots_from(spark: SparkSession, root: str, table: str = "file_stats",
                        servers: Iterable[str] | None = None, start=None, end=None) -> DataFrame:
    return read_snapshots(spark, root, table, servers, start, end)
