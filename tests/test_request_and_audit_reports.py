"""Values of the request, sizing and permission reports on small made-up exports."""

import datetime as dt
import os

from fleetlens.operators import activity, catalog_reports, health, xevents
from fleetlens.plans import logins
from fleetlens.schemas import MASTER_FILES, REQUESTS, SERVERS, SESSIONS, SQL_LOGINS, SQL_TEXTS, XE_EVENTS
from fleetlens.sources.tables import read_current
from tests.test_fleet_reports import rows

AT = dt.datetime(2026, 3, 2, 10)
KEY = {"server_name": "s", "captured_at": AT}
SERVER = {**KEY, "collector_session_id": 60, "cpu_count": 2, "buffer_pool_mb": 8192}


def made_up_requests(spark, *given):
    base = {**KEY, "request_id": 0, "database_id": 7, "sql_handle": b"h", "statement_start_offset": 4,
            "statement_end_offset": -1, "cpu_time": 1500, "total_elapsed_time": 180000, "logical_reads": 1, "reads": 100,
            "writes": 28, "estimated_completion_time": 60000, "command": "SELECT", "wait_resource": ""}
    return rows(spark, REQUESTS, *[{**base, **g} for g in given])


def texts(spark):
    return rows(spark, SQL_TEXTS, {**KEY, "sql_handle": b"h", "text": "a\u0001b"})


def test_long_transactions_keep_writers_and_maintenance(spark):
    requests = made_up_requests(
        spark, {"session_id": 51, "transaction_id": 1}, {"session_id": 52, "transaction_id": 2},
        {"session_id": 53, "transaction_id": 3}, {"session_id": 60, "transaction_id": 1},
        {"session_id": 20, "transaction_id": 9, "command": "BACKUP LOG"})
    old, young = AT - dt.timedelta(minutes=6), AT - dt.timedelta(minutes=5)
    transactions = spark.createDataFrame(
        [("s", AT, 1, 1, old), ("s", AT, 2, 2, old), ("s", AT, 3, 4, young)],
        "server_name string, captured_at timestamp_ntz, transaction_id long, transaction_type int, "
        "transaction_begin_time timestamp_ntz")
    databases = spark.createDataFrame([("s", 7, "shop")], "server_name string, database_id long, name string")
    got = activity.long_transactions(requests, rows(spark, SERVERS, SERVER, SERVER), transactions, texts(spark), databases)
    assert {(r.session_id, r.database_name, r.batch_text, r.elapsed_min, r.left_min) for r in got.collect()} == \
        {(51, "shop", "a?b", 3, 1), (20, "shop", "a?b", 3, 1)}


def test_running_requests_show_text_progress_grant_and_page(spark):
    requests = made_up_requests(spark, {"session_id": 51, "wait_type": "PAGELATCH_EX", "wait_resource": "2:1:8088", "plan_handle": b"p"},
                                {"session_id": 60})
    grants = spark.createDataFrame(
        [("s", AT, 51, 0, 10, 5, AT, AT + dt.timedelta(seconds=2), None)],
        "server_name string, captured_at timestamp_ntz, session_id long, request_id long, requested_memory_kb long, "
        "granted_memory_kb long, request_time timestamp_ntz, grant_time timestamp_ntz, wait_time_ms long")
    tempdb = spark.createDataFrame([("s", AT, 51, 3, 4)], "server_name string, captured_at timestamp_ntz, session_id long, "
                                   "user_objects_mb long, internal_objects_mb long")
    sessions = rows(spark, SESSIONS, {**KEY, "session_id": 51, "login_name": "ann", "transaction_isolation_level": 2})
    plan = '<ShowPlanXML><StmtSimple StatementSubTreeCost="0.25"/></ShowPlanXML>'
    plans = spark.createDataFrame([("s", AT, b"p", plan)], "server_name string, captured_at timestamp_ntz, "
                                  "plan_handle binary, query_plan string")
    [r] = activity.running_requests(requests, sessions, texts(spark), rows(spark, SERVERS, SERVER), grants, tempdb, plans).collect()
    assert (r.query_plan, r.plan_cost) == (plan, 0.25)
    assert (r.batch_text, r.statement, r.page_kind, r.isolation_level) == ("a?b", "b", "PFS", "ReadCommitted")
    assert (r.cpu_s, r.io_mb, r.grant_wait_ms, r.user_objects_mb) == (1.5, 1.0, 2000, 3)
    assert r.expected_finish == AT + dt.timedelta(minutes=1)


def test_health_checks(spark):
    counter = spark.createDataFrame(
        [("s", AT, "SQLServer:Buffer Manager  ", "Page life expectancy  ", 599), ("s", AT, "SQLServer:Buffer Node", "Page life expectancy", 1)],
        "server_name string, captured_at timestamp_ntz, object_name string, counter_name string, cntr_value long")
    servers = rows(spark, SERVERS, SERVER)
    [page] = health.page_life_check(servers, counter).collect()
    assert (page.required_ple_s, page.page_life_expectancy_s, page.status) == (600, 599, "low")
    file = {**KEY, "database_id": 2, "file_id": 1, "type": 0, "physical_name": "d:\\t", "size": 128, "max_size": -1,
            "growth": 10, "is_percent_growth": True}
    files = rows(spark, MASTER_FILES, file, {**file, "file_id": 3, "captured_at": AT - dt.timedelta(days=1)},
                 {**file, "file_id": 2, "type": 1, "database_id": 7})
    [audit] = health.sizing_audit(servers, files).collect()
    assert (audit.tempdb_data_files, audit.recommended_tempdb_files, audit.recommended_maxdop) == (1, 2, 1)
    databases = spark.createDataFrame([("s", 7, "FULL", "ONLINE", "LOG_BACKUP")], "server_name string, database_id long, "
                                      "recovery_model_desc string, state_desc string, log_reuse_wait_desc string")
    [log] = health.log_file_space(files, databases).collect()
    assert (log.recovery_model, log.log_reuse_wait, log.size_mb, log.max_size, log.growth) == \
        ("FULL", "LOG_BACKUP", 1.0, "Unlimited", "10 %")


def test_scripts_create_windows_logins_and_list_grants(spark):
    login = {**KEY, "sid": b"\x01", "is_disabled": False}
    given = rows(spark, SQL_LOGINS, {**login, "name": "D]x\\ann", "type": "U"},
                 {**login, "name": "bob", "type": "S", "password_hash": b"\x02", "is_disabled": True,
                  "is_policy_checked": True, "is_expiration_checked": False})
    grants = spark.createDataFrame([("s", "bob", 2, "", "GRANT ALTER TRACE TO [bob];")],
                                   "server_name string, login string, section int, database_name string, line string")
    scripts = {r.login: r.script.split("\n")[1:] for r in logins.permission_scripts(given, grants).collect()}
    assert scripts == {"D]x\\ann": ["CREATE LOGIN [D]]x\\ann] FROM WINDOWS;"], "bob": [
        "CREATE LOGIN [bob] WITH PASSWORD = 0x02 HASHED, SID = 0x01, CHECK_EXPIRATION = OFF, CHECK_POLICY = ON;",
        "ALTER LOGIN [bob] DISABLE;", "GRANT ALTER TRACE TO [bob];"]}


def test_newest_events_of_a_server_and_the_look_back(spark):
    def event(n, hours, captured=0):
        return {"server_name": "s", "captured_at": AT + dt.timedelta(hours=captured), "file_name": "f", "file_offset": n,
                "object_name": "xml_deadlock_report", "timestamp_utc": AT - dt.timedelta(hours=hours), "event_data": f"<e{n}/>"}
    events = rows(spark, XE_EVENTS, event(1, 1), event(1, 1, 5), event(2, 48), event(3, 47), event(4, 100))
    assert {r.event_data for r in xevents.system_health_events(events, n=2).collect()} == {"<e1/>", "<e3/>"}
    recent = xevents.recent_xe_events(events, AT)
    assert sorted(r.file_offset for r in recent.collect()) == [1, 3]


def test_a_second_run_replaces_the_current_tables(spark, data_dir, tmp_path):
    from fleetlens.sources.tables import read_table
    root = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        plan = logins.login_sync(spark, read_table(spark, root, "sql_logins"), read_table(spark, root, "servers"), f"{tmp_path}/plan")
        xevents.shred_xe_events(read_table(spark, root, "xe_events"), f"{tmp_path}/events")
        errors = xevents.xe_errors(read_table(spark, root, "xe_events"))
        assert sorted(read_current(spark, f"{tmp_path}/plan").collect()) == sorted(plan.collect())
        assert read_current(spark, f"{tmp_path}/events", "xe_errors").count() == errors.count()


def test_reports_over_exported_lists_find_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for report in ("long_transactions", "running_requests", "log_file_space", "page_life_check", "sizing_audit",
                   "login_permissions", "permission_scripts", "system_health_events", "xe_target_catalog"):
        assert getattr(catalog_reports, f"{report}_from")(spark, root).count() > 0, report
    assert catalog_reports.page_life_check_from(spark, root).where("page_life_expectancy_s is not null").count() > 0
    assert catalog_reports.permission_scripts_from(spark, root).where("script like '%ADD MEMBER%'").count() > 0
