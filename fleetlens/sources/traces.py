"""Server traces: definitions, event classes and the rows of the default trace."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trace_catalog(traces: DataFrame) -> DataFrame:
    """Trace definitions: status, path, size and file limits, start, last event, event count."""
    return traces.select("server_name", "id", "status", "is_default", "path", "max_size",
                         "max_files", "start_time", "last_event_time", "event_count")


def trace_event_classes(trace_events: DataFrame, trace_categories: DataFrame) -> DataFrame:
    """Event class id and name with its category (the category list is a fixed dictionary)."""
    cats = trace_categories.select("category_id", F.col("name").alias("category_name"))
    return trace_events.join(cats, "category_id").select(
        "trace_event_id", F.col("name").alias("event_name"), "category_id", "category_name")


def default_trace_rows(traces: DataFrame, trace_rows: DataFrame, path: str | None = None,
                       classes: Iterable[int] | None = None) -> DataFrame:
    """Rows of each server's default trace, or of one named trace file, optionally by class."""
    if path is not None:
        rows = trace_rows.where(F.col("path") == path)
    else:
        default = traces.where(F.col("is_default")).select(
            "server_name", F.col("id").alias("trace_id"))
        rows = trace_rows.join(default, ["server_name", "trace_id"], "left_semi")
    if classes is not None:
        rows = rows.where(F.col("event_class").isin(list(classes)))
    return rows
