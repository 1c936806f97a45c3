"""Audits, transactions, counters, traces and cluster logs on small made-up tables.

All names, accounts, SIDs and log lines below are made up for the test.
"""

import datetime as dt
import os

from fleetlens.operators import activity, catalogs, counters, xevents
from fleetlens.sources import logs, traces

C = dt.datetime(2026, 3, 2, 10, 0)


def test_orphaned_users_by_sid(spark):
    princ = spark.createDataFrame(
        [("s1", 5, 1, 1, b"\x01", "u1", "S", "SQL_USER", None, "INSTANCE"),
         ("s1", 5, 2, 1, b"\x02", "u2", "S", "SQL_USER", None, "INSTANCE"),
         ("s1", 5, 3, 1, b"\x03", "r1", "R", "DATABASE_ROLE", None, "NONE")],
        "server_name string, database_id int, principal_id int, hasdbaccess int, sid binary,"
        " name string, type string, type_desc string, default_schema_name string,"
        " authentication_type_desc string")
    logins = spark.createDataFrame([("s1", b"\x01"), ("s2", b"\x02")],
                                   "server_name string, sid binary")
    dbs = spark.createDataFrame([("s1", 5, "app")], "server_name string, database_id int, name string")
    out = catalogs.orphaned_users(princ, logins, dbs).collect()
    assert [(r.user_name, r.sid, r.database_name) for r in out] == [("u2", "0x02", "app")]


def test_job_plan_doubles_quotes(spark):
    jobs = spark.createDataFrame([("s1", "it's", True), ("s1", "off", False)],
                                 "server_name string, name string, enabled boolean")
    r = catalogs.job_toggle_plan(jobs).collect()
    assert len(r) == 1 and "N'it''s', @enabled = 0;" in r[0].disable_statement


def test_service_account_rules(spark):
    services = spark.createDataFrame(
        [("s1", "SQL Server (MSSQLSERVER)", "corp\\svc", "Running"),
         ("s1", "SQL Server Agent (MSSQLSERVER)", "NT Service\\SQLSERVERAGENT", "Running"),
         ("s2", "SQL Server (X)", "corp\\gmsa$", "Stopped"),
         ("s3", "SQL Server (APP)", "corp\\svc", "Running")],
        "server_name string, servicename string, service_account string, state string")
    servers = spark.createDataFrame(
        [("s1", C, False, False, None), ("s2", C, True, False, "X"), ("s3", C, False, False, "APP")],
        "server_name string, captured_at timestamp_ntz, is_clustered boolean,"
        " is_hadr_enabled boolean, instance_name string")
    got = {(r.server_name, r.servicename): r.action for r in
           catalogs.service_account_audit(services, servers).collect()}
    assert got[("s1", "SQL Server (MSSQLSERVER)")] == "use NT SERVICE\\MSSQLSERVER"
    assert got[("s1", "SQL Server Agent (MSSQLSERVER)")] == "OK"
    assert got[("s2", "SQL Server (X)")] == "OK"
    assert got[("s3", "SQL Server (APP)")] == "use NT SERVICE\\MSSQL$APP"
    stopped = catalogs.stopped_services(services, r"gmsa\$").collect()
    assert [r.server_name for r in stopped] == ["s2"]


def test_instance_settings_defaults(spark):
    reg = spark.createDataFrame(
        [("s1", "HKLM\\Software\\Microsoft\\MSSQLServer\\MSSQLServer\\SuperSocketNetLib\\Tcp",
          "Enabled", "1"),
         ("s1", "HKLM\\Software\\Microsoft\\MSSQLServer\\MSSQLServer\\Parameters", "SQLArg1",
          "-eD:\\logs\\ERRORLOG")],
        "server_name string, key_path string, value_name string, value string")
    r = catalogs.instance_settings(reg).first()
    assert (r.tcp_enabled, r.error_log_count, r.error_log_size_kb, r.error_log_path) == \
        ("1", "6", "Unlimited", "D:\\logs\\ERRORLOG")


def test_sensitive_settings(spark):
    cfg = spark.createDataFrame([("s1", "xp_cmdshell", "d", 1, 1, True, True, 16390),
                                 ("s1", "max server memory (MB)", "d", 1, 1, True, True, 1544)],
                                "server_name string, name string, description string, value long,"
                                " value_in_use long, is_dynamic boolean, is_advanced boolean,"
                                " configuration_id int")
    assert [r.name for r in catalogs.sensitive_settings(cfg).collect()] == ["xp_cmdshell"]


def test_tempdb_usage_null_without_tasks(spark):
    cols = ("user_objects_alloc_page_count long, user_objects_dealloc_page_count long,"
            " internal_objects_alloc_page_count long, internal_objects_dealloc_page_count long")
    sess = spark.createDataFrame([("s1", C, 51, 256, 0, 128, 0), ("s1", C, 52, 1, 0, 1, 0)],
                                 "server_name string, captured_at timestamp_ntz, session_id int, "
                                 + cols)
    tasks = spark.createDataFrame([("s1", C, 51, 128, 0, 0, 0)],
                                  "server_name string, captured_at timestamp_ntz, session_id int, "
                                  + cols)
    got = {r.session_id: (r.user_objects_mb, r.internal_objects_mb) for r in
           activity.tempdb_usage(sess, tasks).collect()}
    assert got == {51: (3, 1), 52: (None, None)}


def test_counter_labels_and_rates(spark):
    rows = [("s1", C, "SQLServer:SQL Statistics   ", "Batch Requests/sec  ", "", 272696320, 100),
            ("s1", C + dt.timedelta(seconds=10), "SQLServer:SQL Statistics   ",
             "Batch Requests/sec  ", "", 272696320, 150),
            ("s1", C, "SQLServer:X", "Odd", "", 7, 1)]
    pc = spark.createDataFrame(rows, "server_name string, captured_at timestamp_ntz,"
                               " object_name string, counter_name string, instance_name string,"
                               " cntr_type int, cntr_value long")
    cat = {r.counter_name: r.cntr_type_desc for r in counters.perf_counter_catalog(pc).collect()}
    assert cat == {"Batch Requests/sec": "PERF_COUNTER_BULK_COUNT", "Odd": "Unknown type: 7"}
    vals = [r.value for r in counters.perf_counter_values(pc).where("kind = 'per_second'")
            .orderBy("captured_at").collect()]
    assert vals == [None, 5.0]


def test_default_trace_rows(spark):
    tr = spark.createDataFrame([("s1", 1, True), ("s1", 2, False)],
                               "server_name string, id int, is_default boolean")
    rows = spark.createDataFrame([("s1", 1, 20, "a"), ("s1", 2, 20, "b"), ("s1", 1, 21, "c")],
                                 "server_name string, trace_id int, event_class int, path string")
    assert [r.path for r in traces.default_trace_rows(tr, rows, classes=[20]).collect()] == ["a"]


def test_cluster_log_utf16_window_and_extract(spark, tmp_path):
    lines = ["0000.0001::2026/03/02-19:00:00.000 INFO [RES] SQL Server <AG1>: online",
             "0000.0002::2026/03/02-19:14:59.999 WARN [RES] sql server <ag1>: slow",
             "0000.0003::2026/03/02-19:15:00.000 INFO [RES] SQL Server <AG1>: done",
             "no time here"]
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "node1.log").write_bytes("\r\n".join(lines).encode("utf-16-le"))
    read = logs.read_cluster_log(spark, str(folder / "*.log"))
    win = logs.cluster_log_window(read, "2026-03-02 19:00:00", "2026-03-02 19:15:00")
    got = logs.cluster_log_matches(win, r"SQL Server <AG1>").collect()
    assert [r.line[:9] for r in got] == ["0000.0001", "0000.0002"]
    assert got[0].node == "node1"
    out = str(tmp_path / "extracts")
    assert [r.lines for r in logs.write_log_extracts(win, out, ["node"]).collect()] == [2]
    assert os.listdir(out) == ["node1.txt"]
    assert open(os.path.join(out, "node1.txt"), encoding="utf-8").read().startswith("0000.0001")


def test_target_catalog_and_buffer_events(spark):
    sessions = spark.createDataFrame([("s1", b"\x01", "system_health")],
                                     "server_name string, address binary, name string")
    targets = spark.createDataFrame(
        [("s1", b"\x01", "event_file", "g", "<EventFileTarget><File name='D:\\x.xel'/></EventFileTarget>"),
         ("s1", b"\x01", "ring_buffer", "g",
          "<RingBufferTarget><event name='a' package='p' timestamp='2026-03-02T10:00:00Z'/>"
          "<event name='b' package='p' timestamp='2026-03-02T10:00:01Z'><data name='x'>"
          "<value>1 &lt; 2</value></data></event></RingBufferTarget>"),
         ("s1", b"\x09", "event_file", "g", "<EventFileTarget/>")],
        "server_name string, event_session_address binary, target_name string,"
        " target_package_guid string, target_data string")
    cat = {(r.session_name, r.target_name): r.file_path for r in
           xevents.xe_target_catalog(sessions, targets).collect()}
    assert cat[("system_health", "event_file")] == "D:\\x.xel"
    assert (None, "event_file") in cat
    ev = xevents.explode_xe_buffer(sessions, targets).orderBy("event_no").collect()
    assert [r.event_name for r in ev] == ["a", "b"] and "1 &lt; 2" in ev[1].event_data
