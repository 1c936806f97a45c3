"""Archive volatile snapshot rows once each, partitioned by capture date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlens.sources.tables import read_table, stable_name, work_dir


def archive_snapshot(rows: DataFrame, archive: str, keys: Sequence[str]) -> DataFrame:
    """Append snapshot rows whose full key is not archived yet; return the archive.

    The archive is partitioned by ``capture_date``; only the partitions of the
    incoming capture dates are read for the anti-join, so a rerun over the
    same or an overlapping export adds nothing.
    """
    spark = rows.sparkSession
    new = rows.dropDuplicates(list(keys)).withColumn("capture_date", F.to_date("captured_at"))
    try:
        existing = spark.read.parquet(archive)
    except AnalysisException:
        existing = None
    if existing is not None:
        dates = [r[0] for r in new.select("capture_date").distinct().collect()]
        seen = existing.where(F.col("capture_date").isin(dates)).select(*keys)
        new = new.join(seen, list(keys), "left_anti")
    # Dealt by date first, so each run adds few files to a date; a large date is split.
    new.hint("rebalance", "capture_date").write.mode("append").partitionBy("capture_date").parquet(archive)
    return spark.read.parquet(archive)


WAIT_KEY = ("server_name", "captured_at", "wait_type")


def archive_snapshot_from(spark: SparkSession, root: str) -> DataFrame:
    """Archive the export's wait statistics (kept under the shared checkpoint folder)."""
    out = archive_snapshot(read_table(spark, root, "wait_stats"),
                           work_dir(spark, stable_name("wait_stats_archive", root)), WAIT_KEY)
    return out.select("server_name", "captured_at", "capture_date", "wait_type",
                      "waiting_tasks_count", "wait_time_ms", "max_wait_time_ms",
                      "signal_wait_time_ms")
