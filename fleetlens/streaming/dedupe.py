"""Ring-buffer records deduplicated across overlapping captures, as a stream.

A record (server, buffer type, tick, text) is buffered in state from its first
appearance with the set of captures that hold it, so a row delivered twice counts once.  Once
the watermark passes first appearance + lateness the record is emitted once
and its state dropped, so state holds only records younger than the bound.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetlens.functions.columns import as_utc
from fleetlens.functions.shipping import ship_by_value

ship_by_value(__name__)

RECORD_KEY = ("server_name", "ring_buffer_type", "timestamp", "record")
STATE = T.StructType([T.StructField("first_us", T.LongType()),
                      T.StructField("captures", T.ArrayType(T.LongType()))])
OUT = T.StructType([T.StructField("server_name", T.StringType()),
                    T.StructField("ring_buffer_type", T.StringType()),
                    T.StructField("timestamp", T.LongType()),
                    T.StructField("record", T.StringType()),
                    T.StructField("first_captured_at", T.TimestampNTZType()),
                    T.StructField("captures", T.LongType())])


def _lateness_ms(lateness: str) -> int:
    n, unit = lateness.split()
    scale = {"second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
    return int(n) * scale[unit.rstrip("s")]


def _make_dedupe(late_ms: int):
    def dedupe(key, pdfs, state):
        if state.hasTimedOut:
            first_us, captures = state.get
            state.remove()
            yield pd.DataFrame([(*key, pd.Timestamp(first_us, unit="us"), len(captures))],
                               columns=[f.name for f in OUT.fields])
            return
        captures = set(state.get[1] if state.exists else ())
        for pdf in pdfs:
            captures.update(pdf["captured_at"].astype("datetime64[us]").astype("int64").tolist())
        first_us = min(captures)
        state.update((first_us, sorted(captures)))
        state.setTimeoutTimestamp(max(first_us // 1000 + late_ms, state.getCurrentWatermarkMs()) + 1)
    return dedupe


def dedupe_captures_stream(stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Streaming form of :func:`fleetlens.operators.ring.dedupe_captures`.

    Equals the batch result whenever every repeat of a record arrives within
    ``lateness`` of its first appearance; a later repeat reappears as a new row.
    """
    timed = stream.select(*RECORD_KEY, "captured_at") \
        .withColumn("_event", as_utc("captured_at")).withWatermark("_event", lateness)
    return timed.groupBy(*RECORD_KEY).applyInPandasWithState(
        _make_dedupe(_lateness_ms(lateness)), OUT, STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
