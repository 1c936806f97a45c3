"""Append arriving per-file I/O counter rows to a minute-stamped history, once each.

The history is partitioned by ``capture_date``.  Each micro-batch quarantines
rows with a NULL key or a negative cumulative counter, keeps one row per sample
(the earliest arrival), and anti-joins against the history partitions of the
batch's dates, so a batch replayed after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlens.functions.columns import trunc_minute
from fleetlens.schemas import FILE_STATS
from fleetlens.sources.streams import stream_table
from fleetlens.sources.tables import committed, stable_name, work_dir

SAMPLE_KEY = ("server_name", "database_id", "file_id", "captured_at")
CUMULATIVE = ("sample_ms", "num_of_reads", "num_of_bytes_read", "io_stall_read_ms",
              "num_of_writes", "num_of_bytes_written", "io_stall_write_ms", "io_stall",
              "io_stall_queued_read_ms", "io_stall_queued_write_ms")
HISTORY_COLUMNS = ("server_name", "database_id", "file_id", "captured_at", "minute",
                   "capture_date", "loaded_at", *CUMULATIVE, "size_on_disk_bytes")


def _read_or_none(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_batch(batch: DataFrame, batch_id: int, history: str, quarantine: str) -> None:
    """Write one micro-batch: bad rows to quarantine, new samples to the history."""
    spark = batch.sparkSession
    bad = F.lit(False)
    for k in SAMPLE_KEY:
        bad = bad | F.col(k).isNull()
    for c in CUMULATIVE:
        bad = bad | F.coalesce(F.col(c) < 0, F.lit(False))
    tagged = batch.withColumn("_bad", bad)
    # A replayed batch finds its quarantine folder already committed and leaves it as is.
    held = f"{quarantine.rstrip('/')}/batch_id={batch_id}"
    if not committed(spark, held):
        tagged.where("_bad").drop("_bad").write.mode("append").parquet(held)
    good = tagged.where(~F.col("_bad")).drop("_bad")
    others = [c for c in FILE_STATS.fieldNames() if c not in SAMPLE_KEY]
    first = good.groupBy(*SAMPLE_KEY).agg(
        F.min_by(F.struct(*others), "loaded_at").alias("_r")).select(*SAMPLE_KEY, "_r.*")
    rows = first.withColumn("minute", trunc_minute("captured_at")) \
        .withColumn("capture_date", F.to_date("captured_at")).select(*HISTORY_COLUMNS)
    existing = _read_or_none(spark, history)
    if existing is not None:
        dates = [r[0] for r in rows.select("capture_date").distinct().collect()]
        seen = existing.where(F.col("capture_date").isin(dates)).select(*SAMPLE_KEY)
        rows = rows.join(seen, list(SAMPLE_KEY), "left_anti")
    rows.hint("rebalance", "capture_date").write.mode("append").partitionBy("capture_date").parquet(history)


def ingest_file_stats(stream: DataFrame, history: str, quarantine: str, checkpoint: str,
                      available_now: bool = True, interval: str = "1 minute"):
    """Start the ingestion query; with ``available_now`` it drains what has arrived and stops."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: append_batch(df, bid, history, quarantine))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()


def ingest_file_stats_from(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the export's file-stats rows into a history kept under the shared checkpoint folder.

    Rerunning resumes from the checkpoint: rows already ingested are not added again.
    """
    base = work_dir(spark, stable_name("file_stats_history", root))
    query = ingest_file_stats(stream_table(spark, root, "file_stats"),
                              f"{base}/history", f"{base}/quarantine", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/history").select(*HISTORY_COLUMNS)
