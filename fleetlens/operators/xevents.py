"""Extended events: loading exported event files and typed tables per event kind.

Exported event rows can be read twice (in the same or a later capture), so
every report starts from distinct events keyed by ``(server_name, file_name,
file_offset)``.  The event kind (``object_name``) is a plain column, so the
filter on it reaches the Parquet scan before any XML is parsed; each kind is
then parsed once with a minimal schema of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import top_n
from fleetlens.functions.xml import (
    event_entry_sql, event_nested_sql, event_spec, event_text_sql, event_value_sql, parse_xml,
    sql_literal, typed, typed_sql, xml_time,
)
from fleetlens.sources.named_files import file_name, write_named_files
from fleetlens.sources.tables import new_run_path, read_table, stable_name, work_dir

EVENT_KEY = ("server_name", "file_name", "file_offset")

# Package GUIDs of the two event packages that ship with the server.
DEFAULT_PACKAGES = {
    "655FD93F-3364-40D5-B2BA-330F7FFB6491": "sqlserver",
    "BD97CC63-3F38-4922-AA93-607BD12E78B2": "sqlos",
}

# Event kinds kept by the look-back and system-health reports by default.
DEFAULT_RECENT_NAMES = ("xml_deadlock_report", "sp_server_diagnostics_component_result")


def distinct_events(xe_events: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """One row per event, from its earliest capture; optionally only some event kinds.

    The aggregation (``min_by`` on the capture time) combines map-side, so a
    repeated read is dropped before the shuffle when both copies share a task.
    """
    rows = xe_events if names is None else xe_events.where(F.col("object_name").isin(list(names)))
    first = rows.groupBy(*EVENT_KEY).agg(
        F.min_by(F.struct("object_name", "package_guid", "timestamp_utc", "event_data"),
                 "captured_at").alias("_e"),
        F.min("captured_at").alias("first_captured_at"))
    return first.select(*EVENT_KEY, "first_captured_at", "_e.*")


def _packages(spark: SparkSession, packages) -> DataFrame:
    if packages is None or isinstance(packages, Mapping):
        items = (packages or DEFAULT_PACKAGES).items()
        # A fixed dictionary of a few rows: safe to broadcast.
        return F.broadcast(spark.createDataFrame(
            [(g.upper(), n) for g, n in items], "_guid string, package_name string"))
    return packages.select(F.upper("guid").alias("_guid"), F.col("name").alias("package_name"))


def load_xe_events(xe_events: DataFrame, packages=None) -> DataFrame:
    """Distinct events with their package name (GUIDs match without case; unknown gives NULL)."""
    events = distinct_events(xe_events)
    pk = _packages(xe_events.sparkSession, packages)
    out = events.join(pk, F.upper(events["package_guid"]) == pk["_guid"], "left")
    return out.select(*EVENT_KEY, "first_captured_at", "object_name", "package_name",
                      "timestamp_utc", "event_data")


def write_event_table(events: DataFrame, path: str, time_col: str = "timestamp_utc") -> None:
    """Write an event table partitioned by event date to a new folder.

    Rows are dealt by date first, so a date has few files; a large date is split.
    """
    events.withColumn("event_date", F.to_date(time_col)).hint("rebalance", "event_date") \
        .write.partitionBy("event_date").parquet(path)


def recent_xe_events(xe_events: DataFrame, as_of, days: int = 2,
                     names: Iterable[str] = DEFAULT_RECENT_NAMES, packages=None) -> DataFrame:
    """Events of the given kinds strictly newer than ``as_of − days`` (UTC); later events stay."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    rows = xe_events.where(F.col("object_name").isin(list(names)) & (F.col("timestamp_utc") > cutoff))
    return load_xe_events(rows, packages).select(
        *EVENT_KEY, "object_name", "package_name", "timestamp_utc", "event_data")


# Typed tables ---------------------------------------------------------------

def xe_typed(xe_events: DataFrame, object_name: str, fields: list[tuple[str, object, str]],
             value_spec: dict | None = None, keep_xml: bool = False,
             extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct events of one kind with typed fields.

    ``fields`` lists ``(column, source, type)`` where the source is a data
    entry name (its value), ``name.text`` (its label), ``@action_name``
    (an action's value) or a function from the parsed column's name to SQL.
    All fields are projected in one ``selectExpr``.
    """
    events = distinct_events(xe_events, [object_name])
    nested = value_spec is not None
    parsed = events.select(*EVENT_KEY, "event_data", *extra,
                           parse_xml("event_data", event_spec(value_spec)).alias("_p"))
    at = "`_p`.`_timestamp`"
    exprs = [f"CASE WHEN {at} RLIKE '[+-][0-9]{{2}}:[0-9]{{2}}$' THEN timestampadd(MICROSECOND, "
             f"unix_micros(try_cast({at} AS TIMESTAMP)), TIMESTAMP_NTZ'1970-01-01 00:00:00') "
             f"ELSE try_cast(regexp_replace({at}, 'Z$', '') AS timestamp_ntz) END AS event_timestamp_utc"]
    for name, src, dtype in fields:
        if callable(src):
            v = src("_p")
        elif src.startswith("@"):
            v = event_value_sql("_p", src[1:], "action")
        elif src.endswith(".text"):
            v = event_text_sql("_p", src[: -len(".text")])
        else:
            v = event_value_sql("_p", src, nested=nested)
        exprs.append(typed_sql(v, dtype, name))
    return parsed.selectExpr(*EVENT_KEY, *exprs, *(["event_data"] if keep_xml else []), *extra)


def xe_errors(xe_events: DataFrame) -> DataFrame:
    """Reported errors: number, severity, state, category, destination, flags and message."""
    return xe_typed(xe_events, "error_reported", [
        ("error_number", "error_number", "int"), ("severity", "severity", "int"),
        ("state", "state", "int"), ("user_defined", "user_defined", "boolean"),
        ("category", "category", "int"), ("category_desc", "category.text", "string"),
        ("destination", "destination", "string"),
        ("destination_desc", "destination.text", "string"),
        ("is_intercepted", "is_intercepted", "boolean"), ("message", "message", "string"),
    ], keep_xml=True)


def xe_error_daily(errors: DataFrame) -> DataFrame:
    """Per server, day, error number and severity: how many reports, the first and last report
    time, and the message of the first report in file order.

    Reads the typed error table of :func:`xe_errors`; the aggregation combines
    map-side, so an error repeated millions of times moves as one row per task.
    Events without a readable time fall on a NULL day.
    """
    return errors.groupBy(
        "server_name", F.to_date("event_timestamp_utc").alias("day"), "error_number", "severity"
    ).agg(F.count(F.lit(1)).alias("events"),
          F.min("event_timestamp_utc").alias("first_utc"),
          F.max("event_timestamp_utc").alias("last_utc"),
          F.min_by("message", F.struct("file_name", "file_offset")).alias("first_message"))


def xe_scheduler_health(xe_events: DataFrame) -> DataFrame:
    """Scheduler health events: CPU, idle, user and kernel time, faults, working set and memory."""
    return xe_typed(xe_events, "scheduler_monitor_system_health_ring_buffer_recorded", [
        ("id", "id", "int"), ("process_utilization", "process_utilization", "int"),
        ("system_idle", "system_idle", "int"), ("user_mode_time", "user_mode_time", "bigint"),
        ("kernel_mode_time", "kernel_mode_time", "bigint"),
        ("page_faults", "page_faults", "bigint"),
        ("working_set_delta", "working_set_delta", "bigint"),
        ("memory_utilization", "memory_utilization", "int"),
    ])


def _many(names: str, dtype: str) -> list[tuple[str, str, str]]:
    return [(n, n, dtype) for n in names.split()]


def xe_auto_stats(xe_events: DataFrame) -> DataFrame:
    """Automatic statistics updates: database, object, index, job, status, sampling and outcome."""
    return xe_typed(xe_events, "auto_stats", [
        *_many("database_id index_id job_id job_type status max_dop retries last_error count",
               "int"),
        *_many("object_id sample_percentage duration", "bigint"),
        ("job_type_desc", "job_type.text", "string"), ("status_desc", "status.text", "string"),
        *_many("statistics_list database_name", "string"),
        *_many("incremental async success", "boolean")])


def xe_memory_broker(xe_events: DataFrame) -> DataFrame:
    """Memory broker events: pool, ratio, target, rate, allocations, broker and notification.

    The source spells one field ``currently_predicated``; it is read under that name.
    """
    return xe_typed(xe_events, "memory_broker_ring_buffer_recorded", [
        *_many("id pool_metadata_id memory_ratio rate", "int"),
        *_many("timestamp delta_time new_target overall", "bigint"),
        ("currently_predicted", "currently_predicated", "bigint"),
        *_many("currently_allocated previously_allocated", "bigint"),
        *_many("broker notification", "string")])


def xe_managed_backup(xe_events: DataFrame) -> DataFrame:
    """Managed backup operational events: database, stage, summary, activity and message."""
    return xe_typed(xe_events, "SSMBackup2WAOperationalXevent", [
        *_many("database_id current_stage", "int"),
        ("current_stage_desc", "current_stage.text", "string"),
        *_many("database_name summary activityId message", "string"),
        ("event_sequence", "@event_sequence", "bigint"),
        ("attach_activity_id", "@attach_activity_id", "string")])


def xe_logger(xe_events: DataFrame) -> DataFrame:
    """Logger events: payload, activity id and message with two actions."""
    return xe_typed(xe_events, "loggerEvent", [
        *_many("specificData activityId message", "string"),
        ("event_sequence", "@event_sequence", "bigint"),
        ("attach_activity_id", "@attach_activity_id", "string")])


def xe_commit_abort_stats(xe_events: DataFrame) -> DataFrame:
    """Transaction commit, rollback and abort counts, recovery flags and version store size."""
    return xe_typed(xe_events, "tx_commit_abort_stats", [
        *_many("database_id current_abort_count", "int"),
        *_many("is_adr_enabled is_adr_disabled_by_design is_adr_disabled_by_traceflag", "boolean"),
        *_many("tx_non_adr_count tx_commit_count short_tx_rollback_count long_tx_rollback_count "
               "adr_tx_rollback_count nest_aborted_count savepoint_aborted_count "
               "nest_id_from_off_row_count lr_btree_count lr_heap_count lr_blob_count "
               "updates_on_top_aborted_rows_count tx_rollback_count persisted_version_store_kb "
               "tx_started_long_time_ago multiple_version_from_nest_tran is_elastic_pool_db "
               "is_mtvc_enabled do_only_lr_count is_mtvc_within_db_enabled", "bigint")])


def xe_login_protocols(xe_events: DataFrame) -> DataFrame:
    """The protocol of each login-protocol event (nothing is counted)."""
    return xe_typed(xe_events, "login_protocol_count", [("protocol", "protocol", "string")])


def xe_cardinality_usage(xe_events: DataFrame) -> DataFrame:
    """Cardinality estimator choice counters."""
    return xe_typed(xe_events, "cardinality_estimation_version_usage", _many(
        "default_ce_count legacy_ce_from_queryhint_count default_ce_from_queryhint_count "
        "conflict_in_ce_request_count legacy_ce_from_dbscopedconfig_count "
        "legacy_ce_from_global_tf_count legacy_ce_from_session_tf_count "
        "ce_atleast120_from_global_tf_count ce_atleast120_from_session_tf_count", "int"))


def xe_query_store(xe_events: DataFrame) -> DataFrame:
    """Query Store diagnostics: query and plan counts, memory, state, capture and cleanup policy."""
    return xe_typed(xe_events, "query_store_db_diagnostics", [
        *_many("database_id query_count queries_used_last_hour queries_used_last_day "
               "undecided_query_count query_text_count plan_count plans_used_last_hour "
               "plans_used_last_day db_state_actual db_state_desired "
               "query_store_read_only_reason flush_interval_seconds interval_length_minutes "
               "max_size_mb stale_query_threshold_days max_plans_per_query "
               "undecided_queries_window_duration_minutes capture_policy_mode "
               "capture_policy_execution_count capture_policy_stale_threshold_hours "
               "size_based_cleanup_mode size_based_cleanup_percent_trigger "
               "size_based_cleanup_percent_target wait_stats_capture_mode "
               "fast_path_optimization_mode", "int"),
        *_many("context_settings_memory_usage_kb runtime_stats_memory_usage_kb "
               "pending_persistance_memory_usage_kb current_stmt_hash_map_size_kb "
               "max_stmt_hash_map_size_kb current_buffered_items_size_kb "
               "max_buffered_items_size_kb max_memory_available_kb "
               "capture_policy_total_compile_cpu_ms capture_policy_total_execution_cpu_ms "
               "pending_message_count messaging_memory_used_mb "
               "messaging_discarded_message_count messaging_internal_max_threshold", "bigint"),
        *[(f"{n}_desc", f"{n}.text", "string") for n in (
            "capture_policy_mode", "size_based_cleanup_mode", "wait_stats_capture_mode",
            "fast_path_optimization_mode")]])


def xe_memory_changes(xe_events: DataFrame) -> DataFrame:
    """Server memory changes: direction and new size in MB."""
    return xe_typed(xe_events, "server_memory_change", [
        ("memory_change", "memory_change", "int"),
        ("memory_change_desc", "memory_change.text", "string"),
        ("new_memory_size_mb", "new_memory_size_mb", "int")])


def xe_sequence_usage(xe_events: DataFrame) -> DataFrame:
    """Sequence function use, with the database id taken from an action."""
    return xe_typed(xe_events, "sequence_function_used", [
        ("execution_details", "execution_details", "string"),
        ("database_id", "@database_id", "int")])


def xe_checkpoint_stats(xe_events: DataFrame) -> DataFrame:
    """Recovery checkpoint statistics: dirty pages, lock contention, recovery estimates, LSNs."""
    return xe_typed(xe_events, "recovery_checkpoint_stats", [
        *_many("database_id dirty_page_mgr_config target_recovery_time_sec", "int"),
        *_many("dirty_page_count dirty_page_read_time_ms dirty_page_target_time_ms "
               "dplist_lock_backoffs_per_min dplist_lock_collisions_per_min "
               "dplist_lock_spins_per_collision recovery_data_read_time_estimate_ms "
               "recovery_log_bytes recovery_log_read_time_estimate_ms recovery_log_target_time_ms "
               "recovery_time_estimate_sec recovery_writer_group_queued_ios", "bigint"),
        ("is_acceptlog_mode", "is_acceptlog_mode", "boolean"),
        *_many("current_lsn current_oldest_page_lsn database_name", "string")])


# Server-diagnostics component results -----------------------------------------

_ENTRY = {"@description": None, "@value": None}
DIAGNOSTICS_VALUE = {
    "system": {f"@{a}": None for a in (
        "spinlockBackoffs", "sickSpinlockType", "sickSpinlockTypeAfterAv", "latchWarnings",
        "isAccessViolationOccurred", "writeAccessViolationCount", "totalDumpRequests",
        "intervalDumpRequests", "nonYieldingTasksReported", "pageFaults",
        "systemCpuUtilization", "sqlCpuUtilization", "BadPagesDetected", "BadPagesFixed",
        "LastBadPageAddress")},
    "resource": {"@lastNotification": None, "@outOfMemoryExceptions": None,
                 "@isAnyPoolOutOfMemory": None, "@processOutOfMemoryPeriod": None,
                 "memoryReport": {"@name": None, "entry": _ENTRY}},
    "queryProcessing": {f"@{a}": None for a in (
        "maxWorkers", "workersCreated", "workersIdle", "tasksCompletedWithinInterval",
        "pendingTasks", "oldestPendingTaskWaitingTime", "hasUnresolvableDeadlockOccurred",
        "hasDeadlockedSchedulersOccurred", "trackingNonYieldingScheduler")},
    "ioSubsystem": {"@ioLatchTimeouts": None, "@intervalLongIos": None, "@totalLongIos": None},
}


def _diag(path: str):
    return lambda p: event_nested_sql(p, "data", path)


def _state_fields():
    return [("component", "component", "int"), ("component_desc", "component.text", "string"),
            ("state", "state", "int"), ("state_desc", "state.text", "string")]


def xe_diagnostic_states(xe_events: DataFrame) -> DataFrame:
    """Health state of every server-diagnostics component result."""
    return xe_typed(xe_events, "sp_server_diagnostics_component_result", _state_fields(),
                    DIAGNOSTICS_VALUE)


def _component(xe_events: DataFrame, desc: str, fields) -> DataFrame:
    t = xe_typed(xe_events, "sp_server_diagnostics_component_result",
                 _state_fields() + fields, DIAGNOSTICS_VALUE)
    return t.where(F.col("component_desc") == desc)


def _snake(name: str) -> str:
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i and (not name[i - 1].isupper() or
                                   (i + 1 < len(name) and name[i + 1].islower())):
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


def xe_diagnostic_system(xe_events: DataFrame) -> DataFrame:
    """SYSTEM component results: spinlocks, latch warnings, dumps, CPU and bad pages."""
    longs = ("spinlockBackoffs", "latchWarnings", "writeAccessViolationCount",
             "totalDumpRequests", "intervalDumpRequests", "nonYieldingTasksReported",
             "pageFaults", "systemCpuUtilization", "sqlCpuUtilization", "BadPagesDetected",
             "BadPagesFixed")
    fields = [(_snake(a), _diag(f"system/@{a}"), "bigint") for a in longs]
    fields += [("sick_spinlock_type", _diag("system/@sickSpinlockType"), "string"),
               ("is_access_violation_occurred", _diag("system/@isAccessViolationOccurred"),
                "boolean"),
               ("last_bad_page_address", _diag("system/@LastBadPageAddress"), "string")]
    t = _component(xe_events, "SYSTEM", fields)
    return t.select(
        *EVENT_KEY, "event_timestamp_utc", "state", "state_desc", "spinlock_backoffs",
        "sick_spinlock_type", "latch_warnings", "is_access_violation_occurred",
        "write_access_violation_count", "total_dump_requests", "interval_dump_requests",
        "non_yielding_tasks_reported", "page_faults", "system_cpu_utilization",
        "sql_cpu_utilization", F.col("bad_pages_detected"), F.col("bad_pages_fixed"),
        "last_bad_page_address")


def xe_diagnostic_queries(xe_events: DataFrame) -> DataFrame:
    """QUERY_PROCESSING component results: workers, tasks, oldest pending wait, deadlock flags."""
    longs = ("maxWorkers", "workersCreated", "workersIdle", "tasksCompletedWithinInterval",
             "pendingTasks", "oldestPendingTaskWaitingTime")
    fields = [(_snake(a), _diag(f"queryProcessing/@{a}"), "bigint") for a in longs]
    fields += [(_snake(a), _diag(f"queryProcessing/@{a}"), "boolean") for a in
               ("hasUnresolvableDeadlockOccurred", "hasDeadlockedSchedulersOccurred")]
    fields.append(("tracking_non_yielding_scheduler",
                   _diag("queryProcessing/@trackingNonYieldingScheduler"), "string"))
    t = _component(xe_events, "QUERY_PROCESSING", fields)
    return t.select(*EVENT_KEY, "event_timestamp_utc", "state", "state_desc",
                    *[f[0] for f in fields])


def xe_diagnostic_io(xe_events: DataFrame) -> DataFrame:
    """IO_SUBSYSTEM component results with latch timeouts and long-I/O counts."""
    fields = [(_snake(a), _diag(f"ioSubsystem/@{a}"), "int")
              for a in ("ioLatchTimeouts", "intervalLongIos", "totalLongIos")]
    return _component(xe_events, "IO_SUBSYSTEM", fields)


# Memory-report entries of the RESOURCE component, by report and entry description.
PROCESS_COUNTS = ("Available Physical Memory", "Available Virtual Memory",
                  "Available Paging File", "Working Set", "Percent of Committed Memory in WS",
                  "Page Faults", "System physical memory high", "System physical memory low",
                  "Process physical memory low", "Process virtual memory low")
MEMORY_MANAGER = ("VM Reserved", "VM Committed", "Locked Pages Allocated",
                  "Large Pages Allocated", "Emergency Memory", "Emergency Memory In Use",
                  "Target Committed", "Current Committed", "Pages Allocated", "Pages Reserved",
                  "Pages Free", "Pages In Use", "Page Alloc Potential", "NUMA Growth Phase",
                  "Last OOM Factor", "Last OS Error")


def _report_entry(report: str, description: str):
    """SQL reading one entry of a named memory report in a RESOURCE component result."""
    def get(p: str) -> str:
        res = f"get(get({event_entry_sql(p, 'data')}.`value`, 0).`resource`, 0)"
        rep = f"get(filter({res}.`memoryReport`, r -> r.`_name` = {sql_literal(report)}), 0)"
        return (f"get(filter({rep}.`entry`, x -> x.`_description` = "
                f"{sql_literal(description)}), 0).`_value`")
    return get


def xe_diagnostic_resource(xe_events: DataFrame) -> DataFrame:
    """RESOURCE component results: memory notification, out-of-memory flags and memory reports.

    Each named memory-report entry becomes a column (bigint); an entry
    absent from an event is NULL.
    """
    fields = [("last_notification", _diag("resource/@lastNotification"), "string")]
    fields += [(_snake(a), _diag(f"resource/@{a}"), "int") for a in
               ("outOfMemoryExceptions", "isAnyPoolOutOfMemory", "processOutOfMemoryPeriod")]
    for report, names in (("Process/System Counts", PROCESS_COUNTS),
                          ("Memory Manager", MEMORY_MANAGER)):
        for n in names:
            col = n.lower().replace(" ", "_").replace("/", "_")
            fields.append((col, _report_entry(report, n), "bigint"))
    return _component(xe_events, "RESOURCE", fields).drop("component", "component_desc")


# Deadlocks, waits -------------------------------------------------------------

_ENTITIES = (("&quot;", '"'), ("&apos;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"))


def _unescape(col: F.Column) -> F.Column:
    for ent, ch in _ENTITIES:
        col = F.replace(col, F.lit(ent), F.lit(ch))
    return col


def deadlock_reports(xe_events: DataFrame, utc_offset_hours: int = 0) -> DataFrame:
    """Per deadlock event: shifted time, the ``<deadlock>`` subtree as written, and the first
    process's database.

    The subtree is cut from the event text, entities still escaped, so it
    parses as XML on its own; parsing it into a string would unescape the SQL
    text inside it.
    """
    events = distinct_events(xe_events, ["xml_deadlock_report"])
    xml = F.regexp_extract("event_data", r"(?s)(<deadlock[\s>].*</deadlock>)", 1)
    first_proc = F.regexp_extract("_x", r"(?s)<process-list>\s*<process\b([^>]*)>", 1)
    db = F.regexp_extract(first_proc, r"""\bcurrentdbname\s*=\s*["']([^"']*)["']""", 1)
    out = events.select(
        *EVENT_KEY,
        F.expr(f"timestampadd(HOUR, {int(utc_offset_hours)}, timestamp_utc)").alias("event_time"),
        F.when(xml != "", xml).alias("_x"))
    return out.select(*EVENT_KEY, "event_time", F.col("_x").alias("deadlock_xml"),
                      F.when(F.col("_x").isNotNull() & first_proc.rlike("currentdbname"),
                             _unescape(db)).alias("db_name"))


def xe_wait_summary(xe_events: DataFrame) -> DataFrame:
    """Per server, day and wait type: count and duration totals of wait-info events."""
    t = xe_typed(xe_events, "wait_info", [
        ("wait_type", "wait_type.text", "string"), ("duration", "duration", "bigint"),
        ("signal_duration", "signal_duration", "bigint")], extra=("timestamp_utc",))
    return t.groupBy("server_name", F.to_date("timestamp_utc").alias("day"), "wait_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum("duration").alias("total_duration_ms"),
        F.sum("signal_duration").alias("total_signal_ms"),
        F.max("duration").alias("max_duration_ms"))


def system_health_events(xe_events: DataFrame, names: Iterable[str] = DEFAULT_RECENT_NAMES,
                         n: int = 10, buffer_events: DataFrame | None = None) -> DataFrame:
    """Newest ``n`` file events of the given kinds per server, plus ``n`` buffer events, tagged.

    ``buffer_events`` are events exploded from an in-memory ring target (see
    :func:`explode_xe_buffer`); without them only file events are returned.
    Repeated events stay, as both sources may hold the same event.
    """
    rows = xe_events.where(F.col("object_name").isin(list(names)))
    # Ranked by key and time first, so that only the XML of the newest events is moved.
    times = rows.groupBy(*EVENT_KEY).agg(F.max("timestamp_utc").alias("timestamp_utc"))
    newest = top_n(times, ["server_name"], [F.col("timestamp_utc").desc(), *map(F.col, EVENT_KEY)], n, "_rn")
    files = load_xe_events(rows.join(newest, list(EVENT_KEY), "left_semi")).select(
        "server_name", F.lit("event_file").alias("source_name"),
        F.col("object_name").alias("event_name"), F.col("package_name").alias("event_package"),
        F.col("timestamp_utc").alias("event_timestamp"), "event_data")
    if buffer_events is None:
        return files
    buf = top_n(buffer_events, ["server_name"], [F.col("event_timestamp").desc()], n, "_rn") \
        .select("server_name", F.lit("ring_buffer").alias("source_name"), "event_name",
                "event_package", "event_timestamp", "event_data")
    return buf.unionByName(files)


_EVENT_FRAGMENT = r"(?s)<event\b[^>]*?(?:/>|>.*?</event>)"


def explode_xe_buffer(xe_sessions: DataFrame, xe_targets: DataFrame,
                      session: str = "system_health") -> DataFrame:
    """One row per event held in a session's in-memory ring target.

    The event elements are cut from the target XML as text (each keeps its
    own escaping) and exploded; name, package and time come from each event's
    own attributes.
    """
    s = xe_sessions.where(F.col("name") == session).select(
        "server_name", F.col("address").alias("event_session_address"),
        F.col("name").alias("session_name"))
    t = xe_targets.where(F.col("target_name") == "ring_buffer")
    rows = t.join(s, ["server_name", "event_session_address"])
    ex = rows.select("server_name", "session_name", "event_session_address", F.posexplode(
        F.regexp_extract_all("target_data", F.lit(_EVENT_FRAGMENT), 0)).alias("event_no",
                                                                             "event_data"))
    head = parse_xml("event_data", {"@name": None, "@package": None, "@timestamp": None})
    return ex.select("server_name", "session_name", "event_session_address", "event_no",
                     head.getField("_name").alias("event_name"),
                     head.getField("_package").alias("event_package"),
                     xml_time(head.getField("_timestamp")).alias("event_timestamp"), "event_data")


def event_summary(xe_events: DataFrame) -> DataFrame:
    """Per server and event kind: distinct events, time span, and events whose XML is malformed."""
    events = distinct_events(xe_events)
    bad = F.from_xml("event_data", "_corrupt_record STRING").getField("_corrupt_record")
    return events.groupBy("server_name", "object_name").agg(
        F.count(F.lit(1)).alias("events"), F.min("timestamp_utc").alias("first_utc"),
        F.max("timestamp_utc").alias("last_utc"),
        F.count_if(bad.isNotNull()).alias("unparsed"))


SHREDDED_TABLES = {
    "xe_errors": (xe_errors, "event_timestamp_utc"),
    "deadlock_reports": (deadlock_reports, "event_time"),
    "xe_diagnostic_states": (xe_diagnostic_states, "event_timestamp_utc"),
    "xe_scheduler_health": (xe_scheduler_health, "event_timestamp_utc"),
    "xe_wait_summary": (xe_wait_summary, "day"),
}


def shred_xe_events(xe_events: DataFrame, out_root: str) -> DataFrame:
    """The whole shredding job: one typed table per event kind, each partitioned by event date.

    Every run writes its tables below a new ``out_root/run=<time>-<id>``
    folder (the newest run is current; nothing earlier is deleted), so a rerun
    over the same input writes the same rows.  Returns the per-server, per-kind
    summary of what was read.
    """
    run = new_run_path(out_root)
    for name, (build, time_col) in SHREDDED_TABLES.items():
        write_event_table(build(xe_events), f"{run}/{name}", time_col)
    return event_summary(xe_events)


def deadlock_graph_files(xe_events: DataFrame, out_root: str) -> DataFrame:
    """Write each deadlock graph to a file of its own, which a desktop deadlock viewer opens.

    Files are called ``<server>_<event file>_<offset>.xdl`` and land below a new
    ``out_root/run=<time>-<id>`` folder; the result lists them with the event
    each came from and its length in characters.
    """
    folder = new_run_path(out_root)
    graphs = deadlock_reports(xe_events).where(F.col("deadlock_xml").isNotNull()) \
        .withColumn("file", file_name("server_name", "file_name", "file_offset", ending=".xdl"))
    write_named_files(graphs.withColumnRenamed("deadlock_xml", "text"), folder)
    return graphs.select(*EVENT_KEY, "event_time", F.concat(F.lit(folder + "/"), "file").alias("graph_file"),
                         F.length("deadlock_xml").alias("chars"))


# Saved server-diagnostics results -------------------------------------------------

def diagnostics_from_events(xe_events: DataFrame) -> DataFrame:
    """Server-diagnostics result rows rebuilt from component-result events.

    Each component-result event carries one row of a diagnostics run:
    component name, state and its XML payload.  The payload is cut from the
    event text as written (entities still escaped) so it parses on its own.
    """
    t = xe_typed(xe_events, "sp_server_diagnostics_component_result", [
        ("component_type", "component_type", "string"),
        ("component_desc", "component.text", "string"),
        ("state", "state", "int"), ("state_desc", "state.text", "string")],
        DIAGNOSTICS_VALUE, keep_xml=True)
    payload = F.regexp_extract(
        "event_data", r'(?s)<data name="data">\s*<value>(.*)</value>\s*</data>', 1)
    return t.select(
        "server_name", F.col("event_timestamp_utc").alias("create_time"), "component_type",
        F.lower("component_desc").alias("component_name"), "state", "state_desc",
        F.when(payload != "", payload).alias("data"))


def _diag_rows(diagnostics: DataFrame, component: str, spec: dict):
    rows = diagnostics.where(F.col("component_name") == component)
    return rows.select("server_name", "create_time", "state", "state_desc",
                       parse_xml("data", spec).alias("_p"))


def diagnostic_system(diagnostics: DataFrame) -> DataFrame:
    """The ``system`` component: spinlocks, latch warnings, access violations, dumps, CPU, bad pages."""
    spec = DIAGNOSTICS_VALUE["system"]
    rows = _diag_rows(diagnostics, "system", spec)
    ints = [a[1:] for a in spec if a[1:] not in
            ("sickSpinlockType", "sickSpinlockTypeAfterAv", "LastBadPageAddress",
             "isAccessViolationOccurred")]
    p = F.col("_p")
    return rows.select(
        "server_name", "create_time", "state", "state_desc",
        *[typed(p.getField(f"_{a}"), "bigint").alias(_snake(a)) for a in ints],
        *[p.getField(f"_{a}").alias(_snake(a)) for a in
          ("sickSpinlockType", "sickSpinlockTypeAfterAv", "LastBadPageAddress")],
        typed(p.getField("_isAccessViolationOccurred"), "boolean")
        .alias("is_access_violation_occurred")).orderBy(F.col("create_time").desc())


def diagnostic_resource(diagnostics: DataFrame) -> DataFrame:
    """The ``resource`` component: notification, out-of-memory flags and memory-report entries."""
    spec = DIAGNOSTICS_VALUE["resource"]
    rows = _diag_rows(diagnostics, "resource", spec)
    p = F.col("_p")

    def entry(report, description):
        rep = F.get(F.filter(p.getField("memoryReport"),
                             lambda r: r.getField("_name") == F.lit(report)), 0)
        return F.get(F.filter(rep.getField("entry"),
                              lambda e: e.getField("_description") == F.lit(description)),
                     0).getField("_value")

    cols = [p.getField("_lastNotification").alias("last_notification")]
    cols += [typed(p.getField(f"_{a}"), "int").alias(_snake(a)) for a in
             ("outOfMemoryExceptions", "isAnyPoolOutOfMemory", "processOutOfMemoryPeriod")]
    for report, names in (("Process/System Counts", PROCESS_COUNTS),
                          ("Memory Manager", MEMORY_MANAGER)):
        cols += [typed(entry(report, n), "bigint").alias(n.lower().replace(" ", "_"))
                 for n in names]
    return rows.select("server_name", "create_time", "state", "state_desc", *cols)


def diagnostic_queries(diagnostics: DataFrame) -> DataFrame:
    """The ``query_processing`` component: workers, tasks, oldest pending wait, deadlock flags."""
    spec = DIAGNOSTICS_VALUE["queryProcessing"]
    rows = _diag_rows(diagnostics, "query_processing", spec)
    p = F.col("_p")
    flags = ("hasUnresolvableDeadlockOccurred", "hasDeadlockedSchedulersOccurred")
    return rows.select(
        "server_name", "create_time", "state", "state_desc",
        *[typed(p.getField(a.replace("@", "_")), "boolean" if a[1:] in flags else "bigint")
          .alias(_snake(a[1:])) for a in spec if a != "@trackingNonYieldingScheduler"],
        p.getField("_trackingNonYieldingScheduler").alias("tracking_non_yielding_scheduler"))


DISK_ATTRS = (("name", "string"), ("avgRead", "decimal(10,2)"), ("avgWrite", "decimal(10,2)"),
              ("avgTransfer", "decimal(10,2)"), ("reads", "bigint"), ("writes", "bigint"),
              ("totalBytes", "bigint"), ("avgReadStall", "int"), ("avgWriteStall", "int"))


def diagnostic_io(diagnostics: DataFrame) -> DataFrame:
    """The ``io_subsystem`` component: state, long-I/O counters and the first disk's attributes."""
    spec = {**DIAGNOSTICS_VALUE["ioSubsystem"], "disk": {f"@{a}": None for a, _ in DISK_ATTRS}}
    rows = _diag_rows(diagnostics, "io_subsystem", spec)
    p = F.col("_p")
    disks = p.getField("disk")
    cols = [typed(p.getField(f"_{a}"), "int").alias(_snake(a))
            for a in ("ioLatchTimeouts", "intervalLongIos", "totalLongIos")]
    for a, t in DISK_ATTRS:
        first = F.get(F.filter(F.transform(disks, lambda d: d.getField(f"_{a}")),
                               lambda v: v.isNotNull()), 0)
        cols.append((first if t == "string" else typed(first, t)).alias(f"disk_{_snake(a)}"))
    return rows.select("server_name", "create_time", "state", "state_desc", *cols) \
        .orderBy(F.col("create_time").desc())


def diagnostic_events(diagnostics: DataFrame) -> DataFrame:
    """The ``events`` component: one row per event in its ring-buffer target."""
    rows = diagnostics.where(F.col("component_name") == "events")
    ex = rows.select("server_name", "create_time", F.posexplode(
        F.regexp_extract_all("data", F.lit(_EVENT_FRAGMENT), 0)).alias("event_no", "event_data"))
    head = parse_xml("event_data", {"@name": None, "@package": None, "@timestamp": None})
    return ex.select("server_name", "create_time", "event_no",
                     head.getField("_name").alias("event_name"),
                     head.getField("_package").alias("event_package"),
                     xml_time(head.getField("_timestamp")).alias("event_timestamp"), "event_data")


# Entry points over an export root. ----------------------------------------------

def _xe(spark, root):
    return read_table(spark, root, "xe_events")


def load_xe_events_from(spark: SparkSession, root: str) -> DataFrame:
    """Load, deduplicate and write the event table partitioned by event date; return it."""
    out = new_run_path(work_dir(spark, stable_name("xe_event_table", root)))
    write_event_table(load_xe_events(_xe(spark, root)), out)
    return spark.read.parquet(out).drop("event_date")


def recent_xe_events_from(spark: SparkSession, root: str, as_of=None, days: int = 2) -> DataFrame:
    """Look back ``days`` from ``as_of`` (by default the newest event in the export)."""
    xe = _xe(spark, root)
    if as_of is None:
        as_of = xe.agg(F.max("timestamp_utc")).first()[0] or "1970-01-01 00:00:00"
    return recent_xe_events(xe, as_of, days)


def shred_xe_events_from(spark: SparkSession, root: str) -> DataFrame:
    return shred_xe_events(_xe(spark, root), work_dir(spark, stable_name("xe_tables", root)))


def deadlock_graph_files_from(spark: SparkSession, root: str) -> DataFrame:
    return deadlock_graph_files(_xe(spark, root),
                                work_dir(spark, stable_name("deadlock_graphs", root)))


def _diagnostics(spark, root):
    return diagnostics_from_events(_xe(spark, root))


def diagnostic_system_from(spark: SparkSession, root: str) -> DataFrame:
    return diagnostic_system(_diagnostics(spark, root))


def diagnostic_resource_from(spark: SparkSession, root: str) -> DataFrame:
    return diagnostic_resource(_diagnostics(spark, root))


def diagnostic_queries_from(spark: SparkSession, root: str) -> DataFrame:
    return diagnostic_queries(_diagnostics(spark, root))


def diagnostic_io_from(spark: SparkSession, root: str) -> DataFrame:
    return diagnostic_io(_diagnostics(spark, root))


def diagnostic_events_from(spark: SparkSession, root: str) -> DataFrame:
    return diagnostic_events(_diagnostics(spark, root))


def _typed_from(build):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return build(_xe(spark, root))
    run.__name__ = f"{build.__name__}_from"
    run.__doc__ = build.__doc__
    return run


xe_errors_from = _typed_from(xe_errors)
deadlock_reports_from = _typed_from(deadlock_reports)
xe_diagnostic_states_from = _typed_from(xe_diagnostic_states)
xe_diagnostic_io_from = _typed_from(xe_diagnostic_io)
xe_diagnostic_queries_from = _typed_from(xe_diagnostic_queries)
xe_diagnostic_system_from = _typed_from(xe_diagnostic_system)
xe_diagnostic_resource_from = _typed_from(xe_diagnostic_resource)
xe_scheduler_health_from = _typed_from(xe_scheduler_health)
xe_wait_summary_from = _typed_from(xe_wait_summary)
xe_auto_stats_from = _typed_from(xe_auto_stats)
xe_memory_broker_from = _typed_from(xe_memory_broker)
xe_managed_backup_from = _typed_from(xe_managed_backup)
xe_logger_from = _typed_from(xe_logger)
xe_commit_abort_stats_from = _typed_from(xe_commit_abort_stats)
xe_login_protocols_from = _typed_from(xe_login_protocols)
xe_cardinality_usage_from = _typed_from(xe_cardinality_usage)
xe_query_store_from = _typed_from(xe_query_store)
xe_memory_changes_from = _typed_from(xe_memory_changes)
xe_sequence_usage_from = _typed_from(xe_sequence_usage)
xe_checkpoint_stats_from = _typed_from(xe_checkpoint_stats)


def xe_target_catalog(xe_sessions: DataFrame, xe_targets: DataFrame,
                      session: str | None = None, target: str | None = None) -> DataFrame:
    """Every event target with its session (NULL if none) and its file path, if it writes files."""
    s = xe_sessions.select("server_name", F.col("address").alias("event_session_address"),
                           F.col("name").alias("session_name"))
    t = xe_targets
    if target is not None:
        t = t.where(F.col("target_name") == target)
    out = s.join(t, ["server_name", "event_session_address"], "right")
    if session is not None:
        out = out.where(F.col("session_name") == session)
    file_name = parse_xml("target_data", {"File": {"@name": None}})
    return out.select("server_name", "session_name", "target_name",
                      F.get(file_name.getField("File"), 0).getField("_name").alias("file_path"))


def xe_error_daily_from(spark: SparkSession, root: str) -> DataFrame:
    return xe_error_daily(xe_errors_from(spark, root))
