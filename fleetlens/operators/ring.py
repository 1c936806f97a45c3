"""Ring-buffer records: wall times, record numbering and typed tables per buffer type.

A ring buffer is an overwritten log of ``(type, tick, XML record)``; ticks are
milliseconds since the machine booted, so a record's wall time is the capture
time shifted by ``tick − ms_ticks``.  Every typed table filters on
``ring_buffer_type`` before parsing (the filter reaches the Parquet scan), then
parses each record once with a minimal schema of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.xml import (
    parse_xml, typed, typed_sql, xcount_sql, xfirst, xfirst_sql, xwhere_sql,
)
from fleetlens.schemas import K
from fleetlens.sources.tables import read_table


def _server_ticks(servers: DataFrame) -> DataFrame:
    return servers.select(*K, "ms_ticks").dropDuplicates(list(K))


def _record_order():
    return [F.col("timestamp").desc(), F.col("ring_buffer_type"), F.col("record")]


def ring_records(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
    """Every record of each capture with its wall time, numbered newest first.

    ``event_time`` = capture time + ((tick − ms_ticks) div 1000) seconds, the
    quotient truncated toward zero.  Records whose capture has no servers row
    are dropped.
    """
    rows = ring_buffers.join(_server_ticks(servers), list(K))
    w = Window.partitionBy(*K).orderBy(*_record_order())
    rid = typed(xfirst(parse_xml("record", {"@id": None}), "@id"), "int")
    event_time = F.expr("timestampadd(SECOND, div(timestamp - ms_ticks, 1000), captured_at)")
    return rows.select(*K, F.row_number().over(w).alias("row_num"), "ring_buffer_type",
                       "timestamp", event_time.alias("event_time"), rid.alias("record_id"),
                       "record")


def ring_typed(ring_buffers: DataFrame, servers: DataFrame, ring_type: str, spec: dict,
               fields: list[tuple[str, object, str]]) -> DataFrame:
    """Records of one type with typed payload fields.

    ``fields`` lists ``(column, path or SQL builder, type)``; a path is read
    as its first occurrence and converted with ``try_cast``, so a missing or
    non-numeric field is NULL on its own and malformed XML nulls them all.
    ``type_row_num`` numbers the records of a capture newest first.
    """
    rows = ring_buffers.where(F.col("ring_buffer_type") == ring_type)
    recs = ring_records(rows, servers)
    w = Window.partitionBy(*K).orderBy(*_record_order())
    parsed = recs.select(*K, F.row_number().over(w).alias("type_row_num"), "event_time",
                         "record_id", "timestamp", parse_xml("record", spec).alias("_p"))
    exprs = [typed_sql(path("_p") if callable(path) else xfirst_sql("_p", path), dtype, name)
             for name, path, dtype in fields]
    return parsed.selectExpr(*K, "type_row_num", "event_time", "record_id", *exprs)


def _kb_to(col: str, div: int) -> F.Column:
    return (F.col(col) / F.lit(float(div))).cast("double")


def _pct(num: str, den: str) -> F.Column:
    return (F.when(F.col(num).isNull() | F.col(den).isNull(), F.lit(None).cast("double"))
            .when(F.col(den) > 0, 100.0 * F.col(num) / F.col(den)).otherwise(F.lit(0.0)))


# RING_BUFFER_RESOURCE_MONITOR ----------------------------------------------

_EFFECT = {"@type": None, "@state": None, "#text": None}
RESOURCE_MONITOR_SPEC = {
    "@id": None,
    "ResourceMonitor": {"Notification": None, "IndicatorsProcess": None, "IndicatorsSystem": None,
                        "IndicatorsPool": None, "NodeId": None, "Effect": _EFFECT},
    "MemoryNode": {"@id": None, "TargetMemory": None, "ReservedMemory": None,
                   "CommittedMemory": None},
    "MemoryRecord": {"MemoryUtilization": None, "TotalPhysicalMemory": None,
                     "AvailablePhysicalMemory": None},
}


def _effect(kind: str, part: str):
    return lambda p: xwhere_sql(p, "ResourceMonitor/Effect", "@type", kind, part)


def ring_resource_monitor(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
    """Memory-pressure notifications with node and machine memory, in KB, MB and GB."""
    rm, mn, mr = "ResourceMonitor", "MemoryNode", "MemoryRecord"
    t = ring_typed(ring_buffers, servers, "RING_BUFFER_RESOURCE_MONITOR", RESOURCE_MONITOR_SPEC, [
        ("notification", f"{rm}/Notification", "string"),
        ("indicators_process", f"{rm}/IndicatorsProcess", "int"),
        ("indicators_system", f"{rm}/IndicatorsSystem", "int"),
        ("indicators_pool", f"{rm}/IndicatorsPool", "int"),
        ("node_id", f"{rm}/NodeId", "int"),
        ("lowpm_state", _effect("APPLY_LOWPM", "_state"), "string"),
        ("lowpm_value", _effect("APPLY_LOWPM", "_VALUE"), "bigint"),
        ("highpm_state", _effect("APPLY_HIGHPM", "_state"), "string"),
        ("highpm_value", _effect("APPLY_HIGHPM", "_VALUE"), "bigint"),
        ("revert_highpm_state", _effect("REVERT_HIGHPM", "_state"), "string"),
        ("revert_highpm_value", _effect("REVERT_HIGHPM", "_VALUE"), "bigint"),
        ("target_kb", f"{mn}/TargetMemory", "bigint"),
        ("reserved_kb", f"{mn}/ReservedMemory", "bigint"),
        ("committed_kb", f"{mn}/CommittedMemory", "bigint"),
        ("memory_utilization", f"{mr}/MemoryUtilization", "int"),
        ("total_physical_kb", f"{mr}/TotalPhysicalMemory", "bigint"),
        ("available_physical_kb", f"{mr}/AvailablePhysicalMemory", "bigint"),
    ])
    return t.select(
        *K, "type_row_num", "event_time", "record_id", "notification", "indicators_process",
        "indicators_system", "indicators_pool", "node_id", "lowpm_state", "lowpm_value",
        "highpm_state", "highpm_value", "revert_highpm_state", "revert_highpm_value", "target_kb",
        "reserved_kb", "committed_kb", _kb_to("target_kb", 1024).alias("target_mb"),
        _kb_to("committed_kb", 1024).alias("committed_mb"), "memory_utilization",
        "total_physical_kb", "available_physical_kb",
        _kb_to("total_physical_kb", 1024).alias("total_physical_mb"),
        _kb_to("available_physical_kb", 1024).alias("available_physical_mb"),
        _kb_to("total_physical_kb", 1048576).alias("total_physical_gb"),
        _pct("committed_kb", "target_kb").alias("committed_pct_of_target"),
        _pct("available_physical_kb", "total_physical_kb").alias("available_pct_of_physical"),
        _pct("committed_kb", "total_physical_kb").alias("committed_pct_of_physical"))


# RING_BUFFER_SCHEDULER_MONITOR ---------------------------------------------

SCHEDULER_MONITOR_SPEC = {"@id": None, "SchedulerMonitorEvent": {"SystemHealth": {
    "ProcessUtilization": None, "SystemIdle": None, "MemoryUtilization": None,
    "UserModeTime": None, "KernelModeTime": None, "PageFaults": None, "WorkingSetDelta": None}}}
_SH = "SchedulerMonitorEvent/SystemHealth"


def ring_scheduler_monitor(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
    """Scheduler-monitor CPU and memory figures with derived milliseconds and shares.

    Kernel and user times are in 100 ns units, so ``div 10000`` gives ms.
    """
    t = ring_typed(ring_buffers, servers, "RING_BUFFER_SCHEDULER_MONITOR", SCHEDULER_MONITOR_SPEC, [
        ("process_utilization", f"{_SH}/ProcessUtilization", "int"),
        ("system_idle", f"{_SH}/SystemIdle", "int"),
        ("memory_utilization", f"{_SH}/MemoryUtilization", "int"),
        ("user_mode_time", f"{_SH}/UserModeTime", "bigint"),
        ("kernel_mode_time", f"{_SH}/KernelModeTime", "bigint"),
        ("page_faults", f"{_SH}/PageFaults", "bigint"),
        ("working_set_delta", f"{_SH}/WorkingSetDelta", "bigint"),
    ])
    u, k = F.col("user_mode_time"), F.col("kernel_mode_time")

    def div(c):
        return F.call_function("div", c, F.lit(10000)).cast("long")

    share = F.when(u.isNull() | k.isNull(), F.lit(None).cast("double")) \
        .when(u + k == 0, F.lit(0.0)).otherwise(100.0 * u / (u + k))
    return t.select(
        *K, "type_row_num", "event_time", "record_id", "process_utilization", "system_idle",
        "memory_utilization", "user_mode_time", "kernel_mode_time", "page_faults",
        "working_set_delta", div(u).alias("user_ms"), div(k).alias("kernel_ms"),
        div(u + k).alias("total_cpu_ms"), share.alias("user_pct_of_cpu"),
        (F.col("working_set_delta") / 1024.0).alias("working_set_delta_mb"),
        (F.lit(100) - F.col("system_idle")).cast("int").alias("activity_pct"))


# RING_BUFFER_SECURITY_CACHE -------------------------------------------------

_ENTRIES = {"EntriesCount": None, "EntriesInserted": None, "EntriesRemoved": None}
_ACR = {"NumStores": None, "TotalEntriesCount": None, "MaxEntriesPerStore": None,
        "MaxEntriesStoreName": None}
TOKEN_STORES = (("SecContextToken", "sec_context_token"), ("LoginToken", "login_token"),
                ("UserToken", "user_token"), ("TokenPerm", "token_perm"),
                ("TokenAudit", "token_audit"))
ACR_STORES = (("SecCtxtACRUserStore", "sec_ctxt_acr_user_store"),
              ("ACRUserStore", "acr_user_store"))
SECURITY_CACHE_SPEC = {
    "@id": None,
    "TokenAndPermUserStore": {"@pages_kb": None, **{s: _ENTRIES for s, _ in TOKEN_STORES}},
    "ACRCacheStores": {"@pages_kb": None, **{s: _ACR for s, _ in ACR_STORES}},
}


def ring_security_cache(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
    """Token and access-check cache counters, with totals and cache size.

    Totals cover the user, login and security-context token stores only; a
    NULL term makes its total NULL.
    """
    tp, acr = "TokenAndPermUserStore", "ACRCacheStores"
    fields = [("token_pages_kb", f"{tp}/@pages_kb", "int")]
    for elem, name in TOKEN_STORES:
        fields += [(f"{name}_count", f"{tp}/{elem}/EntriesCount", "int"),
                   (f"{name}_inserted", f"{tp}/{elem}/EntriesInserted", "int"),
                   (f"{name}_removed", f"{tp}/{elem}/EntriesRemoved", "int")]
    fields.append(("acr_pages_kb", f"{acr}/@pages_kb", "int"))
    for elem, name in ACR_STORES:
        fields += [(f"{name}_num_stores", f"{acr}/{elem}/NumStores", "int"),
                   (f"{name}_total_entries", f"{acr}/{elem}/TotalEntriesCount", "int"),
                   (f"{name}_max_entries_per_store", f"{acr}/{elem}/MaxEntriesPerStore", "int"),
                   (f"{name}_max_entries_store_name", f"{acr}/{elem}/MaxEntriesStoreName",
                    "string")]
    t = ring_typed(ring_buffers, servers, "RING_BUFFER_SECURITY_CACHE", SECURITY_CACHE_SPEC, fields)

    def total(suffix):
        return (F.col(f"user_token_{suffix}").cast("long") + F.col(f"login_token_{suffix}")
                + F.col(f"sec_context_token_{suffix}"))

    kb = F.col("token_pages_kb").cast("long") + F.col("acr_pages_kb")
    return t.select(*K, "type_row_num", "event_time", "record_id", *[f[0] for f in fields],
                    total("count").alias("total_token_entries"),
                    total("inserted").alias("total_inserted"),
                    total("removed").alias("total_removed"),
                    kb.alias("total_cache_kb"), (kb / 1024.0).alias("total_cache_mb"))


# RING_BUFFER_EXCEPTION ------------------------------------------------------

_FRAMES = {"frame": {"@id": None, "#text": None}}
EXCEPTION_SPEC = {"@id": None, "Exception": {"Task": {"@address": None}, "Error": None,
                                             "Severity": None, "State": None,
                                             "UserDefined": None, "Origin": None},
                  "Stack": _FRAMES}


def _frame(i: int):
    return lambda p: xwhere_sql(p, "Stack/frame", "@id", str(i), "_VALUE")


def ring_exceptions(ring_buffers: DataFrame, servers: DataFrame,
                    messages: DataFrame | None = None, language_id: int = 1033) -> DataFrame:
    """Exceptions with error, severity, state, message text and the first five stack frames.

    ``messages`` is an optional message catalogue (``message_id, language_id,
    text``); without one, ``message`` is NULL.
    """
    t = ring_typed(ring_buffers, servers, "RING_BUFFER_EXCEPTION", EXCEPTION_SPEC, [
        ("error", "Exception/Error", "int"), ("severity", "Exception/Severity", "int"),
        ("state", "Exception/State", "int"), ("user_defined", "Exception/UserDefined", "int"),
        ("origin", "Exception/Origin", "int"), ("task_address", "Exception/Task/@address", "string"),
        *[(f"frame_{i}", _frame(i), "string") for i in range(5)],
        ("frame_count", lambda p: xcount_sql(p, "Stack/frame"), "int"),
    ])
    if messages is None:
        t = t.withColumn("message", F.lit(None).cast("string"))
    else:
        msg = messages.where(F.col("language_id") == language_id).select(
            F.col("message_id").alias("error"), F.col("text").alias("message")
        ).dropDuplicates(["error"])
        t = t.join(msg, "error", "left")
    return t.select(*K, "type_row_num", "event_time", "record_id", "error", "severity", "state",
                    "user_defined", "origin", "task_address", "message",
                    *[f"frame_{i}" for i in range(5)], "frame_count")


# RING_BUFFER_CONNECTIVITY ---------------------------------------------------

CONNECTIVITY_FIELDS = (
    ("RecordType", "record_type", "string"), ("RecordSource", "record_source", "string"),
    ("Spid", "spid", "int"), ("SniConnectionId", "sni_connection_id", "string"),
    ("OSError", "os_error", "int"), ("SniConsumerError", "sni_consumer_error", "int"),
    ("State", "state", "int"), ("RemoteHost", "remote_host", "string"),
    ("RemotePort", "remote_port", "int"), ("LocalHost", "local_host", "string"),
    ("LocalPort", "local_port", "int"))
TDS_FIELDS = (("TdsInputBufferError", "tds_input_buffer_error"),
              ("TdsOutputBufferError", "tds_output_buffer_error"),
              ("TdsInputBufferBytes", "tds_input_bytes"))
CONNECTIVITY_SPEC = {"@id": None, "ConnectivityTraceRecord": {
    **{e: None for e, _, _ in CONNECTIVITY_FIELDS}, "RecordTime": None,
    "TdsBuffersInformation": {e: None for e, _ in TDS_FIELDS}}}


def ring_connectivity(ring_buffers: DataFrame, input_error: int = 10054,
                      utc_offset_hours: int = 0) -> DataFrame:
    """Connectivity records with a given input-buffer error, with record time shifted to local time.

    Every capture's copy of a record counts (repeats across captures stay).
    """
    rows = ring_buffers.where(F.col("ring_buffer_type") == "RING_BUFFER_CONNECTIVITY")
    p = F.col("_p")
    c = "ConnectivityTraceRecord"
    parsed = rows.select(*K, "timestamp", parse_xml("record", CONNECTIVITY_SPEC).alias("_p"))
    raw = xfirst(p, f"{c}/RecordTime")
    rt = F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"),
                raw.try_cast("timestamp_ntz"))
    out = parsed.select(
        *K, "timestamp", rt.alias("_rt"),
        *[(typed(xfirst(p, f"{c}/{e}"), t) if t != "string" else xfirst(p, f"{c}/{e}")).alias(n)
          for e, n, t in CONNECTIVITY_FIELDS],
        *[typed(xfirst(p, f"{c}/TdsBuffersInformation/{e}"), "int").alias(n) for e, n in TDS_FIELDS])
    out = out.where(F.col("tds_input_buffer_error") == input_error)
    out = out.withColumn("record_time",
                         F.expr(f"timestampadd(HOUR, {int(utc_offset_hours)}, _rt)"))
    return out.select(*K, "timestamp", "record_time",
                      *[n for _, n, _ in CONNECTIVITY_FIELDS[:2]], "spid", "sni_connection_id",
                      "os_error", "sni_consumer_error", "state", "remote_host", "remote_port",
                      "local_host", "local_port", *[n for _, n in TDS_FIELDS])


# Scheduler-monitor CPU history ----------------------------------------------

def cpu_load_history(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
    """Server CPU history: engine CPU, idle and other processes, to the millisecond, newest first.

    A record seen in several overlapping captures appears once, from its
    earliest capture; the aggregation that picks it combines map-side.
    """
    return cpu_records(ring_buffers, servers).orderBy(F.col("record_id").desc(),
                                                      F.col("server_name"))


def cpu_records(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
    """The rows of :func:`cpu_load_history` without its final ordering, for reports that
    aggregate them (a global sort there would only add a range shuffle)."""
    rows = ring_buffers.where((F.col("ring_buffer_type") == "RING_BUFFER_SCHEDULER_MONITOR")
                              & F.col("record").contains("SystemHealth"))
    rows = rows.join(_server_ticks(servers), list(K))
    p = parse_xml("record", SCHEDULER_MONITOR_SPEC)
    parsed = rows.select(
        "server_name", "captured_at", "timestamp", "ms_ticks",
        typed(xfirst(p, "@id"), "int").alias("record_id"), p.alias("_p"))
    parsed = parsed.where(F.col("record_id").isNotNull())
    first = parsed.groupBy("server_name", "record_id", "timestamp").agg(
        F.min_by(F.struct("captured_at", "ms_ticks",
                          typed(xfirst(F.col("_p"), f"{_SH}/ProcessUtilization"), "int")
                          .alias("sql_cpu"),
                          typed(xfirst(F.col("_p"), f"{_SH}/SystemIdle"), "int")
                          .alias("system_idle")), "captured_at").alias("_r"))
    out = first.select(
        "server_name", "record_id", "timestamp",
        F.expr("timestampadd(MILLISECOND, timestamp - _r.ms_ticks, _r.captured_at)")
        .alias("event_time"),
        F.col("_r.sql_cpu").alias("sql_cpu"), F.col("_r.system_idle").alias("system_idle"))
    out = out.withColumn("other_cpu", (F.lit(100) - F.col("sql_cpu") - F.col("system_idle"))
                         .cast("int"))
    return out


def dedupe_captures(ring_buffers: DataFrame) -> DataFrame:
    """One row per record across overlapping captures, with its earliest capture and capture count."""
    return ring_buffers.groupBy("server_name", "ring_buffer_type", "timestamp", "record").agg(
        F.min("captured_at").alias("first_captured_at"),
        F.count_distinct("captured_at").alias("captures"))


# The other buffer types: field lists only --------------------------------------

def _simple(ring_type: str, spec: dict, fields: list[tuple[str, object, str]]):
    def build(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
        return ring_typed(ring_buffers, servers, ring_type, spec, fields)
    return build


def _leaves(parent: str, names: dict[str, str], dtype: str):
    return [(col, f"{parent}/{elem}", dtype) for elem, col in names.items()]


_MBC = "MemoryBrokerClerk"
_ring_memory_clerks = _simple(
    "RING_BUFFER_MEMORY_BROKER_CLERKS",
    {"@id": None, _MBC: {e: None for e in (
        "Name", "TotalPages", "SimulatedPages", "PeriodicFreedPages", "InternalFreedPages",
        "SimulationBenefit", "InternalBenefit", "ExternalBenefit", "ValueOfMemory")}},
    [("clerk_name", f"{_MBC}/Name", "string"),
     *_leaves(_MBC, {"TotalPages": "total_pages", "SimulatedPages": "simulated_pages",
                     "PeriodicFreedPages": "periodic_freed_pages",
                     "InternalFreedPages": "internal_freed_pages"}, "bigint"),
     *_leaves(_MBC, {"SimulationBenefit": "simulation_benefit",
                     "InternalBenefit": "internal_benefit", "ExternalBenefit": "external_benefit",
                     "ValueOfMemory": "value_of_memory"}, "decimal(20,10)")])


def ring_memory_clerks(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
    """Memory-broker clerks: page counts, benefits and sizes in MB (pages × 8 ÷ 1024)."""
    t = _ring_memory_clerks(ring_buffers, servers)
    return t.withColumn("total_mb", F.col("total_pages") * 8 / 1024.0) \
        .withColumn("simulated_mb", F.col("simulated_pages") * 8 / 1024.0)


_MB = "MemoryBroker"
# Labels of the memory broker pool and broker codes.
BROKER_POOLS = {"1": "Small Pool (<8KB)", "2": "Large Pool (>8KB)", "3": "Shared Pool"}
BROKER_NAMES = {"MEMORYBROKER_FOR_HASHED_DATA_PAGES": "Hashed Data Pages (Index/Page Cache)",
                "MEMORYBROKER_FOR_CACHE": "General Cache",
                "MEMORYBROKER_FOR_QUERY_EXEC": "Query Execution",
                "MEMORYBROKER_FOR_STEAL": "Stolen Memory",
                "MEMORYBROKER_FOR_RESERVED": "Reserved Memory"}
_ring_memory_broker = _simple(
    "RING_BUFFER_MEMORY_BROKER",
    {"@id": None, _MB: {e: None for e in (
        "DeltaTime", "Pool", "MemoryRatio", "Rate", "Broker", "Notification", "NewTarget",
        "Overall", "CurrentlyPredicted", "CurrentlyAllocated", "PreviouslyAllocated")}},
    [*_leaves(_MB, {"DeltaTime": "delta_time", "Pool": "pool", "MemoryRatio": "memory_ratio",
                    "Rate": "rate"}, "int"),
     *_leaves(_MB, {"Broker": "broker", "Notification": "notification"}, "string"),
     *_leaves(_MB, {"NewTarget": "new_target", "Overall": "overall",
                    "CurrentlyPredicted": "currently_predicted",
                    "CurrentlyAllocated": "currently_allocated",
                    "PreviouslyAllocated": "previously_allocated"}, "bigint")])


def _label(col: str, labels: dict[str, str], default) -> F.Column:
    out = default
    for code, name in labels.items():
        out = F.when(F.col(col).cast("string") == code, name).otherwise(out)
    return out


def ring_memory_broker(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
    """Memory-broker targets and allocations with pool and broker labels and MB values."""
    t = _ring_memory_broker(ring_buffers, servers)
    return t.select(
        "*", _label("pool", BROKER_POOLS, F.lit("Unknown Pool")).alias("pool_label"),
        _label("broker", BROKER_NAMES, F.col("broker")).alias("broker_label"),
        *[(F.col(c) / 1024.0).alias(f"{c}_mb") for c in  # broker values are KB
          ("new_target", "overall", "currently_predicted", "currently_allocated",
           "previously_allocated")],
        (F.col("currently_allocated") - F.col("previously_allocated")).alias("allocation_change"))


_XB = "XE_BufferStateRecord"
_xb_fields = {"@id": None, "@address": None, "SessionHandle": None, "BufferMgr": None,
              "OldState": None, "NewState": None}
ring_xe_buffer_state = _simple(
    "RING_BUFFER_XE_BUFFER_STATE", {"@id": None, _XB: _xb_fields},
    [("buffer_id", f"{_XB}/@id", "int"), ("buffer_address", f"{_XB}/@address", "string"),
     *_leaves(_XB, {"SessionHandle": "session_handle", "BufferMgr": "buffer_manager",
                    "OldState": "old_state", "NewState": "new_state"}, "string")])
ring_xe_buffer_state.__doc__ = "Extended-event buffer state changes: buffer, session, old and new state."

ring_hobt_schema = _simple(
    "RING_BUFFER_HOBT_SCHEMAMGR",
    {"@id": None, "operation": {"@action": None, "@dbid": None, "@version": None},
     "hobt": {"@id": None, "@type": None}},
    [("action", "operation/@action", "string"), ("database_id", "operation/@dbid", "int"),
     ("version", "operation/@version", "bigint"), ("hobt_id", "hobt/@id", "string"),
     ("hobt_type", "hobt/@type", "string")])
ring_hobt_schema.__doc__ = "Heap and B-tree schema-manager actions: database, version, hobt id and type."

_SC = "Scheduler"
ring_scheduler = _simple(
    "RING_BUFFER_SCHEDULER",
    {"@id": None, _SC: {"@address": None, **{e: None for e in (
        "Action", "TickCount", "SourceWorker", "TargetWorker", "WorkerSignalTime",
        "DiskIOCompleted", "TimersExpired", "NextTimeout", "ReturnCode")}}},
    [("scheduler_address", f"{_SC}/@address", "string"),
     *_leaves(_SC, {"Action": "action", "SourceWorker": "source_worker",
                    "TargetWorker": "target_worker", "ReturnCode": "return_code"}, "string"),
     *_leaves(_SC, {"TickCount": "tick_count", "WorkerSignalTime": "worker_signal_time",
                    "DiskIOCompleted": "disk_io_completed", "TimersExpired": "timers_expired"},
              "bigint"),
     (("next_timeout", f"{_SC}/NextTimeout", "int"))])
ring_scheduler.__doc__ = "Scheduler actions: ticks, source and target worker, I/O completed, timers."

_QM = "QueryMemoryBufferPoolReserve"
ring_query_memory = _simple(
    "RING_BUFFER_QE_MEM_BUFF_POOL_RESERVE",
    {"@id": None, _QM: {e: None for e in ("CountReserved", "Outstanding", "Operation", "Result")},
     "Stack": _FRAMES},
    [*_leaves(_QM, {"CountReserved": "count_reserved", "Outstanding": "outstanding"}, "int"),
     *_leaves(_QM, {"Operation": "operation", "Result": "result"}, "string"),
     *[(f"frame_{i}", _frame(i), "string") for i in range(5)],
     ("frame_count", lambda p: xcount_sql(p, "Stack/frame"), "int")])
ring_query_memory.__doc__ = "Query-memory buffer-pool reservations with their first five stack frames."

_HT = "HostTask"
_ring_clr_tasks = _simple(
    "RING_BUFFER_CLRHOSTTASK",
    {"@id": None, "Action": None, _HT: {f"@{a}": None for a in (
        "address", "state", "abortState", "clrTask", "threadAffinityCount", "leaveRuntimeCount",
        "nonYieldingCount", "threadId", "hresult")}},
    [("action", "Action", "string"),
     *[(c, f"{_HT}/@{a}", "string") for a, c in (("address", "task_address"),
                                                  ("state", "task_state"),
                                                  ("abortState", "abort_state"),
                                                  ("clrTask", "clr_task"))],
     *[(c, f"{_HT}/@{a}", "int") for a, c in (("threadAffinityCount", "thread_affinity_count"),
                                               ("leaveRuntimeCount", "leave_runtime_count"),
                                               ("nonYieldingCount", "non_yielding_count"),
                                               ("threadId", "thread_id"),
                                               ("hresult", "hresult"))]])


def ring_clr_tasks(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
    """CLR host task events; the result code as a number and as ``0x`` + 8 hex digits."""
    t = _ring_clr_tasks(ring_buffers, servers)
    masked = F.col("hresult").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return t.withColumn("hresult_hex", F.when(
        F.col("hresult").isNotNull(), F.concat(F.lit("0x"), F.lpad(F.hex(masked), 8, "0"))))


# Prefix of the XE engine build-result message in Russian-language server logs.
XE_ENGINE_RESULT_PREFIX = "Результат модуля построения XE Engine: "
# Message level keywords, tried in this order; English and Russian stems.
XE_LOG_LEVELS = (("ERROR", ("error", "ошибк")), ("WARNING", ("warning", "предупрежд")),
                 ("SUCCESS", ("success", "успеш")))


def ring_xe_log(ring_buffers: DataFrame, servers: DataFrame) -> DataFrame:
    """XE log messages with the engine result code and a level by keyword (else INFO)."""
    t = ring_typed(ring_buffers, servers, "RING_BUFFER_XE_LOG",
                   {"@id": None, "XE_LogRecord": {"@message": None}},
                   [("message", "XE_LogRecord/@message", "string")])
    msg = F.col("message")
    code = F.when(msg.contains(XE_ENGINE_RESULT_PREFIX), F.replace(
        F.replace(msg, F.lit(XE_ENGINE_RESULT_PREFIX), F.lit("")), F.lit("."), F.lit(""))
        .try_cast("int"))
    level = F.lit("INFO")
    for name, words in reversed(XE_LOG_LEVELS):
        hit = F.lit(False)
        for w in words:
            hit = hit | F.lower(msg).contains(w)
        level = F.when(hit, name).otherwise(level)
    return t.withColumn("engine_result_code", code).withColumn("message_level", level)


# Entry points over an export root.

def _rs(spark, root):
    return read_table(spark, root, "ring_buffers"), read_table(spark, root, "servers")


def ring_records_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_records(*_rs(spark, root))


def ring_resource_monitor_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_resource_monitor(*_rs(spark, root))


def ring_scheduler_monitor_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_scheduler_monitor(*_rs(spark, root))


def ring_security_cache_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_security_cache(*_rs(spark, root))


def ring_exceptions_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_exceptions(*_rs(spark, root))


def ring_connectivity_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_connectivity(read_table(spark, root, "ring_buffers"))


def cpu_load_daily(history: DataFrame, busy_pct: int = 80, accuracy: int = 10000) -> DataFrame:
    """Per server and day of the CPU history: records, average, 95th percentile and peak of the
    engine's CPU, average and peak of other processes, and the records whose total CPU was at
    or over ``busy_pct``.

    Reads the rows of :func:`cpu_load_history` (one per record, about one a minute).
    The percentile is Spark's mergeable quantile sketch (rank error at most
    ``1/accuracy`` of the day's records); every figure combines map-side.
    """
    total = F.col("sql_cpu") + F.col("other_cpu")
    return history.groupBy("server_name", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.round(F.avg("sql_cpu"), 2).alias("avg_sql_cpu"),
        F.percentile_approx("sql_cpu", 0.95, accuracy).alias("p95_sql_cpu"),
        F.max("sql_cpu").alias("max_sql_cpu"),
        F.round(F.avg("other_cpu"), 2).alias("avg_other_cpu"),
        F.max("other_cpu").alias("max_other_cpu"),
        F.count_if(total >= busy_pct).alias("busy_records"))


def cpu_load_daily_from(spark: SparkSession, root: str) -> DataFrame:
    return cpu_load_daily(cpu_records(*_rs(spark, root)))


def cpu_load_history_from(spark: SparkSession, root: str) -> DataFrame:
    return cpu_load_history(*_rs(spark, root))


def dedupe_captures_from(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_captures(read_table(spark, root, "ring_buffers"))


def ring_memory_clerks_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_memory_clerks(*_rs(spark, root))


def ring_memory_broker_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_memory_broker(*_rs(spark, root))


def ring_xe_buffer_state_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_xe_buffer_state(*_rs(spark, root))


def ring_hobt_schema_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_hobt_schema(*_rs(spark, root))


def ring_scheduler_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_scheduler(*_rs(spark, root))


def ring_query_memory_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_query_memory(*_rs(spark, root))


def ring_clr_tasks_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_clr_tasks(*_rs(spark, root))


def ring_xe_log_from(spark: SparkSession, root: str) -> DataFrame:
    return ring_xe_log(*_rs(spark, root))
