"""Declared schemas of the exported telemetry tables.

Nothing is inferred: every read goes through one of these ``StructType``s, so a
file whose column has the wrong type fails fast instead of silently changing a
report.  Times are zoneless (``timestamp_ntz``) server-local wall time, except
``xe_events.timestamp_utc``.
"""

from pyspark.sql import types as T

S, I, L, B, BIN, TS, D = (T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(),
                          T.BinaryType(), T.TimestampNTZType(), T.DoubleType())
LSN = T.DecimalType(25, 0)


def struct(*fields):
    """Nullable ``StructType`` from ``(name, type)`` pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SERVERS = struct(
    ("server_name", S), ("captured_at", TS), ("instance_name", S), ("product_version", S),
    ("sqlserver_start_time", TS), ("ms_ticks", L), ("cpu_count", I), ("buffer_pool_mb", L),
    ("is_clustered", B), ("is_hadr_enabled", B), ("availability_group", S), ("collation", S),
    ("collector_session_id", I), ("workload", S))

MASTER_FILES = struct(
    ("server_name", S), ("captured_at", TS), ("database_id", I), ("file_id", I), ("type", I),
    ("name", S), ("physical_name", S), ("size", L), ("max_size", L), ("growth", L),
    ("is_percent_growth", B))

FILE_STATS = struct(
    ("server_name", S), ("captured_at", TS), ("loaded_at", TS), ("database_id", I), ("file_id", I),
    ("sample_ms", L), ("num_of_reads", L), ("num_of_bytes_read", L), ("io_stall_read_ms", L),
    ("num_of_writes", L), ("num_of_bytes_written", L), ("io_stall_write_ms", L), ("io_stall", L),
    ("io_stall_queued_read_ms", L), ("io_stall_queued_write_ms", L), ("size_on_disk_bytes", L))

WAIT_STATS = struct(
    ("server_name", S), ("captured_at", TS), ("wait_type", S), ("waiting_tasks_count", L),
    ("wait_time_ms", L), ("max_wait_time_ms", L), ("signal_wait_time_ms", L))

SESSIONS = struct(
    ("server_name", S), ("captured_at", TS), ("session_id", I), ("login_time", TS), ("host_name", S),
    ("program_name", S), ("client_interface_name", S), ("login_name", S),
    ("original_login_name", S), ("nt_domain", S), ("nt_user_name", S), ("status", S),
    ("is_user_process", B), ("group_id", I), ("transaction_isolation_level", I),
    ("last_request_start_time", TS), ("open_transaction_count", I))

REQUESTS = struct(
    ("server_name", S), ("captured_at", TS), ("session_id", I), ("request_id", I),
    ("start_time", TS), ("status", S), ("command", S), ("database_id", I), ("user_id", I),
    ("blocking_session_id", I), ("wait_type", S), ("wait_time", L), ("last_wait_type", S),
    ("wait_resource", S), ("open_transaction_count", I), ("transaction_id", L),
    ("percent_complete", D), ("estimated_completion_time", L), ("cpu_time", L),
    ("total_elapsed_time", L), ("reads", L), ("writes", L), ("logical_reads", L),
    ("transaction_isolation_level", I), ("sql_handle", BIN), ("statement_start_offset", I),
    ("statement_end_offset", I), ("plan_handle", BIN))

SQL_TEXTS = struct(
    ("server_name", S), ("captured_at", TS), ("sql_handle", BIN), ("dbid", I), ("objectid", I),
    ("text", S))

BACKUP_SETS = struct(
    ("backup_set_id", L), ("server_name", S), ("media_set_id", L), ("database_name", S),
    ("recovery_model", S), ("type", S), ("is_copy_only", B), ("backup_size", L),
    ("backup_start_date", TS), ("backup_finish_date", TS), ("first_lsn", LSN), ("last_lsn", LSN),
    ("database_backup_lsn", LSN))

BACKUP_MEDIA = struct(
    ("media_set_id", L), ("server_name", S), ("family_sequence_number", I),
    ("physical_device_name", S), ("device_type", I))

SQL_LOGINS = struct(
    ("server_name", S), ("captured_at", TS), ("name", S), ("type", S), ("sid", BIN),
    ("password_hash", BIN), ("is_disabled", B), ("is_policy_checked", B),
    ("is_expiration_checked", B), ("create_date", TS), ("modify_date", TS))

RING_BUFFERS = struct(
    ("server_name", S), ("captured_at", TS), ("ring_buffer_type", S), ("timestamp", L),
    ("record", S))

XE_EVENTS = struct(
    ("server_name", S), ("captured_at", TS), ("file_name", S), ("file_offset", L),
    ("object_name", S), ("package_guid", S), ("timestamp_utc", TS), ("event_data", S))

TABLES = {
    "servers": SERVERS, "master_files": MASTER_FILES, "file_stats": FILE_STATS,
    "wait_stats": WAIT_STATS, "sessions": SESSIONS, "requests": REQUESTS, "sql_texts": SQL_TEXTS,
    "backup_sets": BACKUP_SETS, "backup_media": BACKUP_MEDIA, "sql_logins": SQL_LOGINS,
    "ring_buffers": RING_BUFFERS, "xe_events": XE_EVENTS,
}

# Snapshot identity: every join, group and window over snapshot tables includes it.
K = ("server_name", "captured_at")
