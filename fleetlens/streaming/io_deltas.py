"""File I/O deltas and drive minute figures as two chained streaming queries.

Stage one turns the counter stream into per-file deltas with a stateful
processor.  Samples that the watermark hasn't passed wait in a map from
stretches of time to their samples, so neither a long backlog nor a file with
very many samples has to fit in memory: a stretch is read, sorted and worked
off at a time.  A sample is final once the watermark passes it, because every
later accepted row is at or after the watermark; out-of-order samples within the
bound take their place in the sequence before any delta is emitted.  Stage two
reads the delta table as a stream and aggregates one-minute tumbling windows per drive.

Times carry no zone.  They are read as UTC, so no clock change merges or splits hours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from fleetlens.functions.columns import as_utc, div0, div_half_up, from_utc, trunc_minute, zoneless_seconds
from fleetlens.functions.shipping import ship_by_value
from fleetlens.operators.storage import COUNTERS, DELTA_COLUMNS, FILE, MB, latest_files
from fleetlens.streaming.state import state_on_disk

ship_by_value(__name__)

_CNT = [c for c, _ in COUNTERS]
_OUT = [o for _, o in COUNTERS]

RAW_DELTA = T.StructType(
    [T.StructField("server_name", T.StringType()), T.StructField("database_id", T.IntegerType()),
     T.StructField("file_id", T.IntegerType()), T.StructField("captured_at", T.TimestampNTZType()),
     T.StructField("prev_at", T.TimestampNTZType())]
    + [T.StructField(o, T.LongType()) for o in _OUT])

#: Milliseconds of samples that one entry of the state holds.
STRETCH_MS = 6 * 3_600_000
#: A waiting sample is one row of integers: its time in microseconds, then the counters.
_WIDTH = 1 + len(_CNT)


class FileDeltas(StatefulProcessor):
    """Deltas between a file's consecutive samples, in order of time."""

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "stretch long", "samples binary")
        self.last = handle.getValueState("last", "sample binary")

    def _samples(self, stretch: int) -> np.ndarray:
        held = self.waiting.getValue((stretch,))
        return np.frombuffer(held[0] if held else b"", np.int64).reshape(-1, _WIDTH)

    def _wake_at(self, samples: np.ndarray) -> None:
        """Come back once the watermark has passed the earliest of these samples."""
        self.handle.registerTimer(int(samples[:, 0].min()) // 1000 + 1)

    def handleInputRows(self, key, rows, timerValues):
        watermark = timerValues.getCurrentWatermarkInMs()
        for pdf in rows:
            new = np.column_stack([pdf["captured_at"].to_numpy(dtype="datetime64[us]").astype(np.int64),
                                   *[pdf[c].to_numpy(dtype=np.int64) for c in _CNT]])
            new = new[new[:, 0] // 1000 >= watermark]
            stretches = new[:, 0] // 1000 // STRETCH_MS
            for stretch in np.unique(stretches).tolist():
                both = np.concatenate([self._samples(stretch), new[stretches == stretch]])
                _, first = np.unique(both[:, 0], return_index=True)
                self.waiting.updateValue((stretch,), (both[first].tobytes(),))
            if len(new):
                self._wake_at(new)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        watermark = timerValues.getCurrentWatermarkInMs()
        for stretch in sorted(k[0] for k in self.waiting.keys()):
            samples = self._samples(stretch)
            final = samples[:, 0] // 1000 < watermark
            if final.all():
                self.waiting.removeKey((stretch,))
            elif final.any():
                self.waiting.updateValue((stretch,), (samples[~final].tobytes(),))
            if final.any():
                yield from self._deltas(key, samples[final])
            if not final.all():
                self._wake_at(samples[~final])
                break

    def _deltas(self, key, samples: np.ndarray):
        last = self.last.get()
        if last:
            before = np.frombuffer(last[0], np.int64).reshape(1, _WIDTH)
            samples = np.concatenate([before, samples[samples[:, 0] != before[0, 0]]])
        self.last.update((samples[-1].tobytes(),))
        now, before = samples[1:], samples[:-1]
        # A counter that fell was reset by a restart: no delta across it.
        kept = (now[:, 1:] >= before[:, 1:]).all(1)
        if kept.any():
            change = (now - before)[kept, 1:]
            yield pd.DataFrame({"server_name": key[0], "database_id": key[1], "file_id": key[2],
                                "captured_at": pd.to_datetime(now[kept, 0], unit="us"),
                                "prev_at": pd.to_datetime(before[kept, 0], unit="us"),
                                **{o: change[:, i] for i, o in enumerate(_OUT)}})


def stream_io_deltas(stream: DataFrame, master_files: DataFrame,
                     lateness: str = "10 minutes") -> DataFrame:
    """The per-file counter deltas of :func:`fleetlens.operators.storage.file_io_deltas`,
    computed incrementally from a counter stream with a lateness bound."""
    timed = stream.select(*FILE, "captured_at", *_CNT) \
        .withColumn("_event", as_utc("captured_at")).withWatermark("_event", lateness)
    raw = timed.groupBy(*FILE).transformWithStateInPandas(FileDeltas(), RAW_DELTA, "Append", "EventTime")
    deltas = raw.withColumn("minute", trunc_minute("captured_at")) \
        .withColumn("prev_minute", trunc_minute("prev_at")) \
        .withColumn("interval_s", zoneless_seconds("minute") - zoneless_seconds("prev_minute"))
    drives = latest_files(master_files).select(*FILE, "drive")
    return deltas.join(drives, list(FILE), "left").select(*DELTA_COLUMNS)


def stream_drive_io(delta_stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Drive minute figures over one-minute tumbling windows of the delta stream.

    A window is emitted once, after the watermark passes its end; values are
    those of :func:`fleetlens.operators.storage.drive_io_history`.
    """
    timed = delta_stream.where(F.col("drive").isNotNull()) \
        .withColumn("_minute", as_utc("minute")) \
        .withWatermark("_minute", lateness)
    agg = timed.groupBy(F.window("_minute", "1 minute").alias("w"), "server_name", "drive").agg(
        F.max("interval_s").alias("interval_s"),
        F.sum("reads").alias("reads"), F.sum("writes").alias("writes"),
        F.sum("bytes_read").alias("_br"), F.sum("bytes_written").alias("_bw"),
        F.sum("stall_read_ms").alias("_sr"), F.sum("stall_write_ms").alias("_sw"),
        F.sum("stall_ms").alias("_s"))
    return agg.select(
        "server_name", "drive", from_utc("w.start").alias("window_start"),
        "interval_s", "reads", "writes",
        div_half_up("_br", str(MB), 2, 12).alias("read_mb"),
        div_half_up("_bw", str(MB), 2, 12).alias("write_mb"),
        div_half_up("_br", f"interval_s * {MB}", 2, 12).alias("read_mb_per_s"),
        div_half_up("_bw", f"interval_s * {MB}", 2, 12).alias("write_mb_per_s"),
        div0("_sr", "reads").alias("read_latency_ms"),
        div0("_sw", "writes").alias("write_latency_ms"),
        div0("_s", F.col("reads") + F.col("writes")).alias("latency_ms"))


def run_to_table(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute"):
    """Append a streaming result to a Parquet table with a checkpoint; returns the query."""
    writer = df.writeStream.format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    with state_on_disk(df.sparkSession):
        return writer.start()
