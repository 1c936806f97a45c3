"""Ring-buffer records and extended events parsed from small made-up XML."""

import datetime as dt

from fleetlens.operators import ring, xevents
from fleetlens.schemas import RING_BUFFERS, SERVERS, XE_EVENTS

C = dt.datetime(2026, 3, 2, 10, 0)


def servers(spark):
    return spark.createDataFrame([("s1", C, "i", "16", C, 100_000, 8, 1, False, False, None, "c",
                                   60, None)], SERVERS)


def rb(typ, tick, record):
    return ("s1", C, typ, tick, record)


def test_record_time_truncates_toward_zero(spark):
    rows = [rb("RING_BUFFER_X", 100_000 - 1999, "<Record id='4'/>"),
            rb("RING_BUFFER_X", 100_000 + 1999, "<Record id='x'/>"),
            rb("RING_BUFFER_X", 100_000, "<Record id='5'")]
    out = ring.ring_records(spark.createDataFrame(rows, RING_BUFFERS), servers(spark)) \
        .orderBy("row_num").collect()
    assert [(r.row_num, r.record_id) for r in out] == [(1, None), (2, None), (3, 4)]
    assert out[2].event_time == C - dt.timedelta(seconds=1)
    assert out[0].event_time == C + dt.timedelta(seconds=1)


def test_scheduler_monitor_fields_fail_alone(spark):
    rec = ("<Record id='7'><SchedulerMonitorEvent><SystemHealth><ProcessUtilization>35"
           "</ProcessUtilization><ProcessUtilization>99</ProcessUtilization><SystemIdle>x"
           "</SystemIdle><UserModeTime>30000</UserModeTime><KernelModeTime>10000</KernelModeTime>"
           "</SystemHealth></SchedulerMonitorEvent></Record>")
    rows = [rb("RING_BUFFER_SCHEDULER_MONITOR", 1, rec),
            rb("RING_BUFFER_SCHEDULER_MONITOR", 2, rec[:60])]
    out = ring.ring_scheduler_monitor(spark.createDataFrame(rows, RING_BUFFERS), servers(spark)) \
        .orderBy("type_row_num").collect()
    broken, good = out
    assert broken.process_utilization is None and broken.record_id is None
    assert (good.process_utilization, good.system_idle, good.user_ms, good.total_cpu_ms) == \
        (35, None, 3, 4)
    assert good.user_pct_of_cpu == 75.0 and good.activity_pct is None


def test_clr_result_code_hex(spark):
    rec = "<Record id='1'><Action>x</Action><HostTask hresult='-2147024809'/></Record>"
    out = ring.ring_clr_tasks(spark.createDataFrame([rb("RING_BUFFER_CLRHOSTTASK", 1, rec)],
                                                    RING_BUFFERS), servers(spark)).first()
    assert (out.hresult, out.hresult_hex) == (-2147024809, "0x80070057")


def test_security_cache_null_term_nulls_total(spark):
    rec = ("<Record id='1'><TokenAndPermUserStore pages_kb='10'><SecContextToken><EntriesCount>1"
           "</EntriesCount></SecContextToken><LoginToken><EntriesCount>2</EntriesCount>"
           "</LoginToken><UserToken><EntriesCount>3</EntriesCount></UserToken>"
           "</TokenAndPermUserStore><ACRCacheStores pages_kb='1014'/></Record>")
    r = ring.ring_security_cache(spark.createDataFrame(
        [rb("RING_BUFFER_SECURITY_CACHE", 1, rec)], RING_BUFFERS), servers(spark)).first()
    assert (r.total_token_entries, r.total_inserted, r.total_cache_kb, r.total_cache_mb) == \
        (6, None, 1024, 1.0)


def event(offset, name, body, ts="2026-03-02T10:00:00.123Z", guid="655fd93f-3364-40d5-b2ba-330f7ffb6491",
          captured=C):
    xml = f'<event name="{name}" package="p" timestamp="{ts}">{body}</event>'
    return ("s1", captured, "f.xel", offset, name, guid, dt.datetime(2026, 3, 2, 10), xml)


def test_error_fields_missing_repeated_and_bad(spark):
    body = ('<data name="severity"><value>x</value></data>'
            '<data name="state"><value>3</value></data><data name="state"><value>4</value></data>'
            '<data name="category"><value>2</value><text>SERVER</text></data>'
            '<data name="user_defined"><value>1</value></data>'
            '<data name="message"><value>a &amp; b</value></data>')
    rows = [event(1, "error_reported", body), event(1, "error_reported", body,
                                                    captured=C + dt.timedelta(hours=1)),
            ("s1", C, "f.xel", 2, "error_reported", "0", C, "<event name='error_reported'")]
    out = {r.file_offset: r for r in
           xevents.xe_errors(spark.createDataFrame(rows, XE_EVENTS)).collect()}
    assert set(out) == {1, 2}
    r = out[1]
    assert (r.severity, r.state, r.category, r.category_desc, r.user_defined, r.message,
            r.error_number) == (None, 3, 2, "SERVER", True, "a & b", None)
    assert r.event_timestamp_utc == dt.datetime(2026, 3, 2, 10, 0, 0, 123000)
    assert out[2].state is None and out[2].event_data.startswith("<event")


def test_load_events_packages_and_first_capture(spark):
    rows = [event(1, "wait_info", "", captured=C + dt.timedelta(hours=1)), event(1, "wait_info", ""),
            event(2, "wait_info", "", guid="00000000-0000-0000-0000-000000000000")]
    out = {r.file_offset: r for r in
           xevents.load_xe_events(spark.createDataFrame(rows, XE_EVENTS)).collect()}
    assert (out[1].package_name, out[1].first_captured_at) == ("sqlserver", C)
    assert out[2].package_name is None


def test_deadlock_subtree_stays_escaped(spark):
    body = ('<data name="xml_report"><value><deadlock><process-list>'
            '<process id="p1" currentdbname="o&apos;neil"><inputbuf>a &lt; b</inputbuf></process>'
            '<process id="p2" currentdbname="other"/></process-list></deadlock></value></data>')
    rows = [event(1, "xml_deadlock_report", body), event(2, "xml_deadlock_report", "")]
    out = {r.file_offset: r for r in
           xevents.deadlock_reports(spark.createDataFrame(rows, XE_EVENTS), 3).collect()}
    assert out[1].deadlock_xml.startswith("<deadlock>") and "a &lt; b" in out[1].deadlock_xml
    assert out[1].db_name == "o'neil"
    assert out[1].event_time == dt.datetime(2026, 3, 2, 13)
    assert out[2].deadlock_xml is None and out[2].db_name is None


def test_diagnostic_components(spark):
    def comp(offset, name, payload):
        return event(offset, "sp_server_diagnostics_component_result",
                     f'<data name="component"><value>1</value><text>{name}</text></data>'
                     f'<data name="state"><value>2</value><text>WARNING</text></data>'
                     f'<data name="data"><value>{payload}</value></data>')
    rows = [comp(1, "IO_SUBSYSTEM", '<ioSubsystem ioLatchTimeouts="4" totalLongIos="x"/>'),
            comp(2, "RESOURCE", '<resource outOfMemoryExceptions="1"><memoryReport name="Memory '
                                'Manager"><entry description="VM Reserved" value="2048"/>'
                                '</memoryReport></resource>')]
    xe = spark.createDataFrame(rows, XE_EVENTS)
    io = xevents.xe_diagnostic_io(xe).first()
    assert (io.state_desc, io.io_latch_timeouts, io.total_long_ios) == ("WARNING", 4, None)
    res = xevents.xe_diagnostic_resource(xe).first()
    assert (res.out_of_memory_exceptions, res.vm_reserved, res.vm_committed) == (1, 2048, None)
    diag = xevents.diagnostics_from_events(xe)
    assert xevents.diagnostic_io(diag).first().io_latch_timeouts == 4


def test_wait_summary_groups_null_type(spark):
    def w(offset, text, dur):
        label = f"<text>{text}</text>" if text else ""
        return event(offset, "wait_info",
                     f'<data name="wait_type"><value>1</value>{label}</data>'
                     f'<data name="duration"><value>{dur}</value></data>')
    rows = [w(1, "LCK_M_X", 10), w(2, "LCK_M_X", 30), w(3, None, 5)]
    out = {r.wait_type: r for r in xevents.xe_wait_summary(
        spark.createDataFrame(rows, XE_EVENTS)).collect()}
    assert (out["LCK_M_X"].events, out["LCK_M_X"].total_duration_ms,
            out["LCK_M_X"].max_duration_ms, out["LCK_M_X"].total_signal_ms) == (2, 40, 30, None)
    assert out[None].events == 1


def test_event_summary_counts_malformed(spark):
    rows = [event(1, "wait_info", ""), ("s1", C, "f.xel", 2, "wait_info", "0", C, "<event name=")]
    r = xevents.event_summary(spark.createDataFrame(rows, XE_EVENTS)).first()
    assert (r.events, r.unparsed) == (2, 1)
