"""Readers and writers for exported telemetry."""

from fleetlens.sources.tables import read_table, table_path, work_dir

__all__ = ["read_table", "table_path", "work_dir"]
