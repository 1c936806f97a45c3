"""Locks, transactions, task waits, procedures and plans on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators import activity, counters, transactions

MON, TUE, WED = (dt.datetime(2026, 3, day, 12) for day in (2, 3, 4))
K = "server_name string, captured_at timestamp_ntz, "
LOCKS = K + ("request_session_id long, resource_database_id long, resource_associated_entity_id long, "
             "resource_type string, resource_description string, request_mode string, request_status string")


def table(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


def test_catalog_in_force_is_the_newest_before_a_row(spark):
    rows = table(spark, K + "n int", ("a", MON, 1), ("a", TUE, 2), ("a", WED, 3), ("b", MON, 4), ("c", MON, 5))
    catalogs = table(spark, K.rstrip(", "), ("a", TUE), ("a", TUE), ("b", WED), ("b", TUE))
    got = {r.n: r.catalog_at for r in transactions.in_force(rows, catalogs).collect()}
    assert got == {1: TUE, 2: TUE, 3: TUE, 4: TUE, 5: None}


def locks_of(spark, locks, transactions_=()):
    catalogs = table(spark, K.rstrip(", "), ("a", MON), ("a", TUE))
    return {r.entity: r for r in transactions.lock_details(
        transactions.in_force(table(spark, LOCKS, *locks), catalogs),
        table(spark, K + "database_id long, hobt_id long, object_id long", ("a", MON, 5, 900, 70), ("a", TUE, 5, 901, 70)),
        table(spark, K + "database_id long, object_id long, name string", ("a", MON, 5, 70, "Orders"),
              ("a", TUE, 5, 70, "OrdersNew"), ("a", TUE, 6, 70, "Other")),
        table(spark, K + "database_id long, name string", ("a", MON, 5, "Sales"), ("a", TUE, 5, "Sales")),
        table(spark, K + "session_id long, transaction_begin_time timestamp_ntz, transaction_id long, name string, "
              "is_user_transaction boolean", *transactions_),
        table(spark, K + "session_id int, login_name string, host_name string", ("a", WED, 51, "app", "web1")),
        table(spark, K + "session_id long, auth_scheme string, most_recent_sql_handle binary", ("a", WED, 51, "SQL", b"h")),
        table(spark, K + "sql_handle binary, text string", ("a", MON, b"h", "UPDATE Orders"), ("a", WED, b"h", "UPDATE Orders"),
              ("a", WED, b"x", "SELECT 1"))).withColumn("entity", F.concat_ws(":", "resource_type", "request_mode")).collect()}


def test_every_lock_keeps_its_row_and_finds_names_in_an_older_catalog(spark):
    got = locks_of(spark, [
        ("a", WED, 51, 5, 901, "KEY", "(1)", "X", "GRANT"), ("a", WED, 51, 5, 70, "OBJECT", "", "IX", "GRANT"),
        ("a", WED, 51, 5, 0, "DATABASE", "", "S", "GRANT"), ("a", WED, 60, 5, 900, "PAGE", "1:9", "U", "WAIT"),
        ("a", MON, 51, 5, 900, "RID", "1:9:2", "X", "GRANT")],
        [("a", WED, 51, TUE, 8, "late", True), ("a", WED, 51, MON, 9, "early", True)])
    assert {k: (r.object_id, r.object_name, r.database_name) for k, r in got.items()} == {
        "KEY:X": (70, "OrdersNew", "Sales"), "OBJECT:IX": (70, "OrdersNew", "Sales"), "DATABASE:S": (None, None, "Sales"),
        "PAGE:U": (None, None, "Sales"),  # that partition is gone from Tuesday's catalog
        "RID:X": (70, "Orders", "Sales")}
    r = got["KEY:X"]
    assert (r.last_sql, r.login_name, r.host_name, r.transaction_id, r.transaction_name, r.transaction_begin_time,
            r.auth_scheme) == ("UPDATE Orders", "app", "web1", 9, "early", MON, "SQL")
    assert (got["PAGE:U"].last_sql, got["PAGE:U"].login_name, got["PAGE:U"].transaction_id) == (None, None, None)


def test_transactions_show_name_type_and_age(spark):
    schema = K + ("transaction_id long, session_id long, name string, transaction_begin_time timestamp_ntz, "
                  "transaction_type int, transaction_state int, is_user_transaction boolean")
    rows = table(spark, schema, ("a", WED, 7, 51, "t", WED - dt.timedelta(minutes=5, seconds=1), 1, 2, True),
                 ("a", WED, 8, None, "ghost", TUE, 3, 99, False))
    got = [tuple(r)[2:] for r in transactions.active_transactions(
        transactions.in_force(rows, table(spark, K.rstrip(", "), ("a", MON))),
        table(spark, K + "transaction_id long, database_id long", ("a", WED, 7, 5), ("a", WED, 7, 2), ("a", WED, 8, 5)),
        table(spark, K + "session_id int, login_name string, host_name string, program_name string", ("a", WED, 51, "app", "h", "p")),
        table(spark, K + "database_id long, name string", ("a", MON, 5, "Sales"))).orderBy("transaction_id", "database_id").collect()]
    began = WED - dt.timedelta(minutes=5, seconds=1)
    assert got == [(7, 2, None, 51, "app", "h", "p", "t", began, 6, "Read/write", "Active", True),
                   (7, 5, "Sales", 51, "app", "h", "p", "t", began, 6, "Read/write", "Active", True),
                   (8, 5, "Sales", None, None, None, None, "ghost", TUE, 1440, "System", None, False)]


def test_longest_wait_of_each_task(spark):
    schema = K + ("waiting_task_address binary, session_id long, exec_context_id long, wait_type string, "
                  "wait_duration_ms long, blocking_session_id long, resource_description string")
    lock = "keylock hobtid=9 dbid=8 id=lock1 mode=X associatedObjectId=72"
    got = {(bytes(r.waiting_task_address), r.exec_context_id): tuple(r)[5:] for r in transactions.longest_task_waits(table(
        spark, schema, ("a", MON, b"1", 51, 0, "CXPACKET", 10, None, "port"), ("a", MON, b"1", 51, 0, "LCK_M_X", 30, 61, lock),
        ("a", MON, b"1", 51, 0, "LCK_M_X", 30, None, lock), ("a", MON, b"1", 51, 0, "LCK_M_X", 30, 60, lock),
        ("a", MON, b"2", 51, 1, "PAGELATCH_EX", 5, None, "2:1:88"), ("a", MON, b"3", 52, 0, "WRITELOG", 1, None, None))).collect()}
    assert got == {(b"1", 0): ("LCK_M_X", 30, 60, lock, None, 72, 4), (b"2", 1): ("PAGELATCH_EX", 5, None, "2:1:88", 88, None, 1),
                   (b"3", 0): ("WRITELOG", 1, None, None, None, None, 1)}


PLAN = '<ShowPlanXML><StmtSimple StatementSubTreeCost="1.5"/><StmtSimple Id="2" StatementSubTreeCost="2"/></ShowPlanXML>'


def test_procedures_average_and_keep_extremes(spark):
    measures = ["elapsed_time", "worker_time", "logical_reads", "physical_reads", "logical_writes"]
    columns = [f"{k}_{m}" for m in measures for k in ("total", "last", "min", "max") if (k, m) not in
               (("min", "elapsed_time"), ("max", "elapsed_time"))]
    schema = ("server_name string, database_id long, object_id long, type_desc string, sql_handle binary, plan_handle binary, "
              "cached_time timestamp_ntz, last_execution_time timestamp_ntz, execution_count long, "
              + ", ".join(f"{c} long" for c in columns))
    values = list(range(100, 100 + len(columns)))
    stats = table(spark, schema, ("a", 5, 70, "P", b"2", b"p1", MON, TUE, 7, *values), ("a", 5, 70, "P", b"1", b"p2", MON, TUE, 0, *values),
                  ("a", 32767, 1, "P", b"9", b"p3", MON, TUE, 1, *values))
    args = (table(spark, K + "sql_handle binary, text string", ("a", MON, b"1", "one;"), ("a", MON, b"2", "two;"), ("a", TUE, b"2", "two;")),
            table(spark, K + "plan_handle binary, query_plan string", ("a", MON, b"p1", "<old/>"), ("a", TUE, b"p1", PLAN), ("a", MON, b"p2", "broken <")),
            table(spark, "server_name string, database_id long, object_id long, name string", ("a", 5, 70, "GetOrders"), ("a", 32767, 1, "hidden")),
            table(spark, "server_name string, database_id long, name string", ("a", 5, "Sales")))
    got = {bytes(r.plan_handle): r for r in counters.procedure_stats(stats, *args).collect()}
    one, two, own = got[b"p1"], got[b"p2"], got[b"p3"]
    given = dict(zip(columns, values))
    assert all(one[f"avg_{m}"] == given[f"total_{m}"] // 7 and two[f"avg_{m}"] is None for m in measures)
    assert all(one[c] == v for c, v in given.items() if not c.startswith("total"))
    assert (one.database_name, one.object_name, one.procedure_text, one.texts_left_out) == ("Sales", "GetOrders", "one;two;", 0)
    assert (one.query_plan, one.plan_cost, two.query_plan, two.plan_cost) == (PLAN, 3.5, "broken <", None)
    assert (own.database_name, own.object_name, own.procedure_text, own.query_plan) == ("ResourceDB", None, None, None)
    short = counters.procedure_texts(stats, args[0], limit=5).where("object_id = 70").first()
    assert (short.procedure_text, short.texts_left_out) == ("one;", 1)


def test_plans_are_looked_up_by_server_and_handle(spark):
    plans = table(spark, K + "plan_handle binary, query_plan string", ("a", MON, b"p", PLAN), ("b", TUE, b"p", "<new/>"))
    wanted = table(spark, "server_name string, plan_handle binary", ("a", b"p"), ("a", b"p"), ("a", b"q"), ("a", None))
    assert [(r.server_name, r.plan_cost) for r in activity.newest_plans(plans, wanted).collect()] == [("a", 3.5)]
