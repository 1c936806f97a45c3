"""Typed ring-buffer and event tables, field by field; all XML is made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from fleetlens.operators import ring, xevents
from fleetlens.schemas import RING_BUFFERS, SERVERS, XE_EVENTS
from tests.test_ring_xevents import C, event, rb, servers

# Table, event, then its fields by type: int, bigint, boolean, text, and those that have a label, too.
EVENTS = [
    (xevents.xe_auto_stats, "auto_stats",
     "database_id index_id job_id job_type status max_dop retries last_error count",
     "object_id sample_percentage duration", "incremental async success", "statistics_list database_name",
     "job_type status"),
    (xevents.xe_scheduler_health, "scheduler_monitor_system_health_ring_buffer_recorded",
     "id process_utilization system_idle memory_utilization",
     "user_mode_time kernel_mode_time page_faults working_set_delta", "", "", ""),
    (xevents.xe_memory_broker, "memory_broker_ring_buffer_recorded",
     "id pool_metadata_id memory_ratio rate",
     "timestamp delta_time new_target overall currently_allocated previously_allocated", "", "broker notification", ""),
    (xevents.xe_managed_backup, "SSMBackup2WAOperationalXevent",
     "database_id current_stage", "", "", "database_name summary activityId message", "current_stage"),
    (xevents.xe_logger, "loggerEvent", "", "", "", "specificData activityId message", ""),
    (xevents.xe_commit_abort_stats, "tx_commit_abort_stats",
     "database_id current_abort_count",
     "tx_non_adr_count tx_commit_count short_tx_rollback_count long_tx_rollback_count adr_tx_rollback_count "
     "nest_aborted_count savepoint_aborted_count nest_id_from_off_row_count lr_btree_count lr_heap_count lr_blob_count "
     "updates_on_top_aborted_rows_count tx_rollback_count persisted_version_store_kb tx_started_long_time_ago "
     "multiple_version_from_nest_tran is_elastic_pool_db is_mtvc_enabled do_only_lr_count is_mtvc_within_db_enabled",
     "is_adr_enabled is_adr_disabled_by_design is_adr_disabled_by_traceflag", "", ""),
    (xevents.xe_login_protocols, "login_protocol_count", "", "", "", "protocol", ""),
    (xevents.xe_cardinality_usage, "cardinality_estimation_version_usage",
     "default_ce_count legacy_ce_from_queryhint_count default_ce_from_queryhint_count conflict_in_ce_request_count "
     "legacy_ce_from_dbscopedconfig_count legacy_ce_from_global_tf_count legacy_ce_from_session_tf_count "
     "ce_atleast120_from_global_tf_count ce_atleast120_from_session_tf_count", "", "", "", ""),
    (xevents.xe_query_store, "query_store_db_diagnostics",
     "database_id query_count queries_used_last_hour queries_used_last_day undecided_query_count query_text_count "
     "plan_count plans_used_last_hour plans_used_last_day db_state_actual db_state_desired query_store_read_only_reason "
     "flush_interval_seconds interval_length_minutes max_size_mb stale_query_threshold_days max_plans_per_query "
     "undecided_queries_window_duration_minutes capture_policy_mode capture_policy_execution_count "
     "capture_policy_stale_threshold_hours size_based_cleanup_mode size_based_cleanup_percent_trigger "
     "size_based_cleanup_percent_target wait_stats_capture_mode fast_path_optimization_mode",
     "context_settings_memory_usage_kb runtime_stats_memory_usage_kb pending_persistance_memory_usage_kb "
     "current_stmt_hash_map_size_kb max_stmt_hash_map_size_kb current_buffered_items_size_kb max_buffered_items_size_kb "
     "max_memory_available_kb capture_policy_total_compile_cpu_ms capture_policy_total_execution_cpu_ms "
     "pending_message_count messaging_memory_used_mb messaging_discarded_message_count messaging_internal_max_threshold",
     "", "", "capture_policy_mode size_based_cleanup_mode wait_stats_capture_mode fast_path_optimization_mode"),
    (xevents.xe_memory_changes, "server_memory_change", "memory_change new_memory_size_mb", "", "", "", "memory_change"),
    (xevents.xe_checkpoint_stats, "recovery_checkpoint_stats",
     "database_id dirty_page_mgr_config target_recovery_time_sec",
     "dirty_page_count dirty_page_read_time_ms dirty_page_target_time_ms dplist_lock_backoffs_per_min "
     "dplist_lock_collisions_per_min dplist_lock_spins_per_collision recovery_data_read_time_estimate_ms "
     "recovery_log_bytes recovery_log_read_time_estimate_ms recovery_log_target_time_ms recovery_time_estimate_sec "
     "recovery_writer_group_queued_ios", "is_acceptlog_mode", "current_lsn current_oldest_page_lsn database_name", ""),
]


def entry(name, value, label="", kind="data"):
    text = f"<text>{label}</text>" if label else ""
    return f'<{kind} name="{name}"><value>{value}</value>{text}</{kind}>'


@pytest.mark.parametrize("table, name, ints, longs, flags, texts, labels", EVENTS, ids=[e[1] for e in EVENTS])
def test_every_field_of_an_event(spark, table, name, ints, longs, flags, texts, labels):
    numbers = {f: i for i, f in enumerate(ints.split(), 1)} | {f: 5_000_000_000 + i for i, f in enumerate(longs.split())}
    want = numbers | {f: i % 2 == 0 for i, f in enumerate(flags.split())} | {f: f"the {f}" for f in texts.split()}
    labelled = {f: f"label of {f}" for f in labels.split()}
    whole = {f: entry(f, str(v).lower() if v in (True, False) and f in flags else v, labelled.get(f)) for f, v in want.items()}
    # The second event lacks its last field, has a number that is none, and repeats all others with another value.
    last, bad = list(want)[-1], next(iter(numbers), None)
    odd = {f: entry(f, "n/a", labelled.get(f)) if f == bad else x for f, x in whole.items() if f != last}
    rows = [event(1, name, "".join(whole.values())), event(2, name, "".join(odd.values()) + "".join(entry(f, 77) for f in odd)),
            event(3, "another_event", "".join(whole.values()))]
    got = {r.file_offset: r.asDict() for r in table(spark.createDataFrame(rows, XE_EVENTS)).collect()}
    want |= {f"{f}_desc": label for f, label in labelled.items()}
    assert set(got) == {1, 2}
    assert {f: got[1][f] for f in want} == want
    assert {f: got[2][f] for f in want} == want | {last: None} | ({bad: None} if bad else {})


def test_event_fields_from_actions_and_under_another_name(spark):
    action = entry("event_sequence", 5_000_000_000, kind="action") + entry("attach_activity_id", "A-1", kind="action")
    rows = [event(1, "loggerEvent", action), event(2, "SSMBackup2WAOperationalXevent", action),
            event(3, "sequence_function_used", entry("execution_details", "d") + entry("database_id", 9) + entry("database_id", 7, kind="action")),
            event(4, "memory_broker_ring_buffer_recorded", entry("currently_predicated", 12))]
    xe = spark.createDataFrame(rows, XE_EVENTS)
    for table in (xevents.xe_logger, xevents.xe_managed_backup):
        r = table(xe).first()
        assert (r.event_sequence, r.attach_activity_id, r.message) == (5_000_000_000, "A-1", None)
    r = xevents.xe_sequence_usage(xe).first()
    assert (r.execution_details, r.database_id) == ("d", 7)
    assert xevents.xe_memory_broker(xe).first().currently_predicted == 12


STACK = '<Stack><frame id="0">0xA</frame><frame id="2">0xC</frame><frame id="2">0xD</frame><frame id="9">0xE</frame></Stack>'
FRAMES = {"frame_0": "0xA", "frame_1": None, "frame_2": "0xC", "frame_3": None, "frame_4": None, "frame_count": 4}
# Table, buffer type, a record with a missing, a repeated and a non-numeric field, and its values.
RECORDS = [
    (ring.ring_memory_clerks, "MEMORY_BROKER_CLERKS",
     "<MemoryBrokerClerk><Name>Pool</Name><TotalPages>256</TotalPages><TotalPages>9</TotalPages><SimulatedPages>x</SimulatedPages>"
     "<SimulationBenefit>0.25</SimulationBenefit><InternalBenefit>1.5</InternalBenefit><ValueOfMemory>0.0000000001</ValueOfMemory>"
     "<PeriodicFreedPages>3</PeriodicFreedPages><InternalFreedPages>5000000000</InternalFreedPages></MemoryBrokerClerk>",
     {"clerk_name": "Pool", "total_pages": 256, "simulated_pages": None, "simulation_benefit": Decimal("0.25"),
      "internal_benefit": Decimal("1.5"), "external_benefit": None, "value_of_memory": Decimal("0.0000000001"),
      "periodic_freed_pages": 3, "internal_freed_pages": 5_000_000_000, "total_mb": 2, "simulated_mb": None}),
    (ring.ring_resource_monitor, "RESOURCE_MONITOR",
     "<ResourceMonitor><Notification>RESOURCE_MEMPHYSICAL_LOW</Notification><IndicatorsProcess>1</IndicatorsProcess>"
     "<IndicatorsSystem>2</IndicatorsSystem><IndicatorsPool>x</IndicatorsPool><NodeId>3</NodeId><NodeId>4</NodeId>"
     '<Effect type="APPLY_LOWPM" state="EFFECT_ON" reversed="0">7</Effect><Effect type="APPLY_HIGHPM" state="EFFECT_OFF">x</Effect>'
     '</ResourceMonitor><MemoryNode id="0"><TargetMemory>2097152</TargetMemory><CommittedMemory>1048576</CommittedMemory></MemoryNode>'
     "<MemoryRecord><MemoryUtilization>90</MemoryUtilization><TotalPhysicalMemory>4194304</TotalPhysicalMemory>"
     "<AvailablePhysicalMemory>1048576</AvailablePhysicalMemory></MemoryRecord>",
     {"notification": "RESOURCE_MEMPHYSICAL_LOW", "indicators_process": 1, "indicators_system": 2, "indicators_pool": None,
      "node_id": 3, "lowpm_state": "EFFECT_ON", "lowpm_value": 7, "highpm_state": "EFFECT_OFF", "highpm_value": None,
      "revert_highpm_state": None, "revert_highpm_value": None, "target_kb": 2097152, "reserved_kb": None,
      "committed_kb": 1048576, "target_mb": 2048, "committed_mb": 1024, "memory_utilization": 90, "total_physical_mb": 4096,
      "available_physical_mb": 1024, "total_physical_gb": 4, "committed_pct_of_target": 50, "available_pct_of_physical": 25,
      "committed_pct_of_physical": 25}),
    (ring.ring_memory_broker, "MEMORY_BROKER",
     "<MemoryBroker><DeltaTime>5</DeltaTime><Pool>3</Pool><Broker>MEMORYBROKER_FOR_OTHERS</Broker><Notification>GROW</Notification>"
     "<MemoryRatio>x</MemoryRatio><NewTarget>2048</NewTarget><NewTarget>1</NewTarget><Rate>-4</Rate>"
     "<CurrentlyAllocated>1024</CurrentlyAllocated><PreviouslyAllocated>3072</PreviouslyAllocated></MemoryBroker>",
     {"delta_time": 5, "pool": 3, "broker": "MEMORYBROKER_FOR_OTHERS", "broker_label": "MEMORYBROKER_FOR_OTHERS",
      "notification": "GROW", "memory_ratio": None, "new_target": 2048, "new_target_mb": 2, "overall": None, "overall_mb": None,
      "rate": -4, "currently_predicted": None, "allocation_change": -2048}),
    (ring.ring_xe_buffer_state, "XE_BUFFER_STATE",
     '<XE_BufferStateRecord id="12" address="0x1"><SessionHandle>0x2</SessionHandle><BufferMgr>0x3</BufferMgr>'
     "<OldState>FREE</OldState><OldState>FULL</OldState></XE_BufferStateRecord>",
     {"buffer_id": 12, "buffer_address": "0x1", "session_handle": "0x2", "buffer_manager": "0x3", "old_state": "FREE",
      "new_state": None}),
    (ring.ring_hobt_schema, "HOBT_SCHEMAMGR",
     '<operation action="Get" dbid="x" version="5000000000"/><hobt id="0x7"/><hobt id="0x8" type="HoBt"/>',
     {"action": "Get", "database_id": None, "version": 5_000_000_000, "hobt_id": "0x7", "hobt_type": None}),
    (ring.ring_scheduler, "SCHEDULER",
     '<Scheduler address="0x1"><Action>SCHEDULER_SWITCH</Action><TickCount>5000000000</TickCount><SourceWorker>0x2</SourceWorker>'
     "<TargetWorker>0x3</TargetWorker><TargetWorker>0x4</TargetWorker><WorkerSignalTime>6</WorkerSignalTime>"
     "<DiskIOCompleted>x</DiskIOCompleted><NextTimeout>8</NextTimeout><ReturnCode>0</ReturnCode></Scheduler>",
     {"scheduler_address": "0x1", "action": "SCHEDULER_SWITCH", "tick_count": 5_000_000_000, "source_worker": "0x2",
      "target_worker": "0x3", "worker_signal_time": 6, "disk_io_completed": None, "timers_expired": None, "next_timeout": 8,
      "return_code": "0"}),
    (ring.ring_exceptions, "EXCEPTION",
     '<Exception><Task address="0x5"/><Error>1205</Error><Error>1</Error><Severity>x</Severity><State>2</State>'
     f"<UserDefined>0</UserDefined></Exception>{STACK}",
     {"error": 1205, "severity": None, "state": 2, "user_defined": 0, "origin": None, "task_address": "0x5", "message": None}
     | FRAMES),
    (ring.ring_query_memory, "QE_MEM_BUFF_POOL_RESERVE",
     "<QueryMemoryBufferPoolReserve><CountReserved>4</CountReserved><CountReserved>5</CountReserved><Operation>Reserve</Operation>"
     f"<Outstanding>x</Outstanding></QueryMemoryBufferPoolReserve>{STACK}",
     {"count_reserved": 4, "operation": "Reserve", "result": None, "outstanding": None} | FRAMES),
    (ring.ring_clr_tasks, "CLRHOSTTASK",
     '<Action>Create</Action><Action>Exit</Action><HostTask address="0x1" state="RUNNING" abortState="NONE" clrTask="0x2" '
     'threadAffinityCount="1" leaveRuntimeCount="x" threadId="7" hresult="0"/>',
     {"action": "Create", "task_address": "0x1", "task_state": "RUNNING", "abort_state": "NONE", "clr_task": "0x2",
      "thread_affinity_count": 1, "leave_runtime_count": None, "non_yielding_count": None, "thread_id": 7, "hresult": 0,
      "hresult_hex": "0x00000000"}),
]


@pytest.mark.parametrize("table, kind, body, want", RECORDS, ids=[r[1] for r in RECORDS])
def test_every_field_of_a_ring_record(spark, table, kind, body, want):
    rows = [rb(f"RING_BUFFER_{kind}", 2, f'<Record id="41">{body}</Record>'), rb(f"RING_BUFFER_{kind}", 1, "<Record"),
            rb("RING_BUFFER_OTHER", 3, f'<Record id="42">{body}</Record>')]
    got, broken = [r.asDict() for r in table(spark.createDataFrame(rows, RING_BUFFERS), servers(spark)).orderBy("type_row_num").collect()]
    assert got["record_id"] == 41 and {f: got[f] for f in want} == want
    assert all(broken[f] in (None, 0) for f in want if not f.endswith("_label"))


def test_levels_and_result_codes_of_event_engine_messages(spark):
    messages = {"Warning: an error was found": ("ERROR", None), "A warning": ("WARNING", None), "Успешно": ("SUCCESS", None),
                "Результат модуля построения XE Engine: 15.": ("INFO", 15), "Результат модуля построения XE Engine: x.": ("INFO", None)}
    rows = [rb("RING_BUFFER_XE_LOG", i, f'<Record id="{i}"><XE_LogRecord message="{m}"/></Record>') for i, m in enumerate(messages)]
    got = ring.ring_xe_log(spark.createDataFrame(rows, RING_BUFFERS), servers(spark)).collect()
    assert {r.message: (r.message_level, r.engine_result_code) for r in got} == messages


def test_connectivity_errors_in_local_time(spark):
    def record(error, time):
        return rb("RING_BUFFER_CONNECTIVITY", 1, '<Record id="1"><ConnectivityTraceRecord><RecordType>ConnectionClose</RecordType>'
                  f"<Spid>61</Spid><OSError>x</OSError><RemoteHost>10.0.0.1</RemoteHost><RemotePort>80</RemotePort><RecordTime>{time}"
                  f"</RecordTime><TdsBuffersInformation><TdsInputBufferError>{error}</TdsInputBufferError><TdsInputBufferBytes>0"
                  "</TdsInputBufferBytes></TdsBuffersInformation></ConnectivityTraceRecord></Record>")
    rows = [record(10054, "2026-03-02T22:30:00.250"), record(10054, "not a time"), record(0, "2026-03-02T22:30:00.250")]
    got = ring.ring_connectivity(spark.createDataFrame(rows, RING_BUFFERS), utc_offset_hours=3).collect()
    assert {r.record_time for r in got} == {dt.datetime(2026, 3, 3, 1, 30, 0, 250_000), None} and len(got) == 2
    r = got[0]
    assert (r.record_type, r.spid, r.os_error, r.remote_host, r.remote_port, r.local_port, r.tds_input_bytes,
            r.tds_output_buffer_error) == ("ConnectionClose", 61, None, "10.0.0.1", 80, None, 0, None)


def test_cpu_history_counts_a_record_once(spark):
    later = C + dt.timedelta(hours=1)
    both = servers(spark).union(spark.createDataFrame(
        [("s1", later, "i", "16", C, 3_700_000, 8, 1, False, False, None, "c", 60, None)], SERVERS))
    record = ("<Record id='{}'><SchedulerMonitorEvent><SystemHealth><ProcessUtilization>35</ProcessUtilization><SystemIdle>{}"
              "</SystemIdle></SystemHealth></SchedulerMonitorEvent></Record>")
    kind = "RING_BUFFER_SCHEDULER_MONITOR"
    rows = [("s1", at, kind, 90_500, record.format(3, 60)) for at in (later, C)] + [rb(kind, 99_000, record.format(4, "x"))]
    got = ring.cpu_load_history(spark.createDataFrame(rows, RING_BUFFERS), both).collect()
    assert [(r.record_id, r.event_time, r.sql_cpu, r.system_idle, r.other_cpu) for r in got] == [
        (4, C - dt.timedelta(seconds=1), 35, None, None), (3, C - dt.timedelta(seconds=9.5), 35, 60, 5)]


def test_every_field_of_system_and_query_diagnostics(spark):
    system = {"spinlockBackoffs": 1, "latchWarnings": 3, "writeAccessViolationCount": 4, "totalDumpRequests": 5,
              "intervalDumpRequests": 6, "nonYieldingTasksReported": 7, "pageFaults": 5_000_000_000, "systemCpuUtilization": 9,
              "sqlCpuUtilization": "x", "BadPagesDetected": 11}
    queries = {"maxWorkers": 512, "workersCreated": 40, "workersIdle": 8, "tasksCompletedWithinInterval": 5_000_000_000,
               "pendingTasks": "x", "hasUnresolvableDeadlockOccurred": 0, "hasDeadlockedSchedulersOccurred": 1,
               "trackingNonYieldingScheduler": "0x0"}

    def result(offset, component, tag, values):
        fields = " ".join(f'{k}="{v}"' for k, v in values.items())
        return event(offset, "sp_server_diagnostics_component_result", entry("component", offset, component)
                     + entry("state", 1, "CLEAN") + entry("data", f"<{tag} {fields}/>"))
    xe = spark.createDataFrame([
        result(1, "SYSTEM", "system", system | {"sickSpinlockType": "none", "isAccessViolationOccurred": 1, "LastBadPageAddress": "0x0"}),
        result(2, "QUERY_PROCESSING", "queryProcessing", queries)], XE_EVENTS)
    seen = xevents.diagnostics_from_events(xe)
    for table in (xevents.xe_diagnostic_system(xe), xevents.diagnostic_system(seen)):
        r, = table.collect()
        assert (r.state_desc, r.spinlock_backoffs, r.latch_warnings, r.write_access_violation_count, r.total_dump_requests,
                r.interval_dump_requests, r.non_yielding_tasks_reported, r.page_faults, r.system_cpu_utilization,
                r.sql_cpu_utilization, r.bad_pages_detected, r.bad_pages_fixed) == \
            ("CLEAN", 1, 3, 4, 5, 6, 7, 5_000_000_000, 9, None, 11, None)
        assert (r.sick_spinlock_type, r.is_access_violation_occurred, r.last_bad_page_address) == ("none", True, "0x0")
    for table in (xevents.xe_diagnostic_queries(xe), xevents.diagnostic_queries(seen)):
        r, = table.collect()
        assert (r.max_workers, r.workers_created, r.workers_idle, r.tasks_completed_within_interval, r.pending_tasks,
                r.oldest_pending_task_waiting_time, r.has_unresolvable_deadlock_occurred, r.has_deadlocked_schedulers_occurred,
                r.tracking_non_yielding_scheduler) == (512, 40, 8, 5_000_000_000, None, None, False, True, "0x0")


def test_resource_and_event_diagnostics(spark):
    resource = ('<resource lastNotification="RESOURCE_MEM_STEADY" outOfMemoryExceptions="2" isAnyPoolOutOfMemory="x">'
                '<memoryReport name="Process/System Counts" unit="Value"><entry description="Page Faults" value="5000000000"/>'
                '<entry description="Page Faults" value="1"/></memoryReport><memoryReport name="Memory Manager" unit="KB">'
                '<entry description="VM Reserved" value="x"/><entry description="Pages Free" value="8"/></memoryReport></resource>')
    ring_target = ('<events><session><RingBufferTarget><event name="a" package="p" timestamp="2026-03-02T10:00:00.5Z"><data name="x">'
                   '<value>1</value></data></event><event name="b" package="q" timestamp="never"></event></RingBufferTarget></session></events>')
    seen = spark.createDataFrame(
        [("s1", C, 2, "resource", 1, "clean", resource), ("s1", C, 5, "events", 0, "unknown", ring_target), ("s1", C, 5, "events", 0, "unknown", None)],
        "server_name string, create_time timestamp_ntz, component_type int, component_name string, state int, state_desc string, data string")
    r, = xevents.diagnostic_resource(seen).collect()
    assert (r.last_notification, r.out_of_memory_exceptions, r.is_any_pool_out_of_memory, r.process_out_of_memory_period,
            r.page_faults, r.working_set, r.vm_reserved, r.pages_free) == \
        ("RESOURCE_MEM_STEADY", 2, None, None, 5_000_000_000, None, None, 8)
    got = sorted((r.event_name, r.event_package, r.event_timestamp) for r in xevents.diagnostic_events(seen).collect())
    assert got == [("a", "p", dt.datetime(2026, 3, 2, 10, 0, 0, 500_000)), ("b", "q", None)]
