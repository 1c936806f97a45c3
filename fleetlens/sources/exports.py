"""Catalog lists of an export: one row per server and capture holds each list's entries.

The exports ``activity_exports``, ``catalog_exports`` and ``settings_exports``
keep many small server tables as lists of structs.  These readers turn one list
into rows; only that list's column is read from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import K
from fleetlens.sources.tables import table_path

ACTIVITY, CATALOG, SETTINGS = "activity_exports", "catalog_exports", "settings_exports"


def list_rows(spark: SparkSession, root: str, export: str, name: str) -> DataFrame:
    """Every entry of a list with the server and capture it belongs to."""
    return spark.read.parquet(table_path(root, export)).select(*K, F.inline(name))


def latest_rows(spark: SparkSession, root: str, export: str, name: str) -> DataFrame:
    """The entries of each server's latest capture; servers' older captures are left out."""
    lists = spark.read.parquet(table_path(root, export)).select(*K, name)
    return lists.groupBy("server_name").agg(F.max_by(name, "captured_at").alias(name)) \
        .select("server_name", F.inline(name))
