"""Streaming reads of exported tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLES
from fleetlens.sources.tables import is_folder, table_path


def stream_table(spark: SparkSession, root: str, table: str, max_bytes: int = 64 << 30) -> DataFrame:
    """Stream one exported table below ``root``, stored as one file or as a folder of part files.

    Micro-batches take files up to about ``max_bytes``, in arrival order.
    """
    path = table_path(root, table)
    reader = spark.readStream.schema(TABLES[table]).option("maxBytesPerTrigger", max_bytes)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def read_table_stream(spark: SparkSession, source_dir: str, table: str,
                      glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table as they arrive in ``source_dir``.

    ``glob`` restricts the files picked up (for instance one export file per
    table in a shared folder).  The declared schema is always used.
    """
    reader = spark.readStream.schema(TABLES[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)
