"""Session, request and blocking reports on small made-up snapshots."""

import datetime as dt

from fleetlens.operators import activity
from fleetlens.schemas import REQUESTS, SERVERS, SESSIONS, SQL_TEXTS

C = dt.datetime(2026, 3, 2, 10, 0)


def req(sid, rid=0, blocker=0, wait_type=None, resource="", handle=None, start=0, end=-1,
        cpu=0, est=0):
    return ("s1", C, sid, rid, C - dt.timedelta(minutes=1), "running", "SELECT", 5, 1, blocker,
            wait_type, 0, "", resource, 0, 0, 0.0, est, cpu, 61000, 1, 2, 3, 2, handle, start,
            end, None)


def ses(sid, login="app", status="running", login_time=C):
    return ("s1", C, sid, login_time, "host", "prog", "iface", login, login, "dom", "usr",
            status, sid > 50, 2, 2, C, 0)


def test_statement_cut_by_utf16_offsets(spark):
    h = b"\x01"
    texts = spark.createDataFrame([("s1", C, h, 5, 0, "\U0001F600;abc;z\x07")], SQL_TEXTS)
    reqs = spark.createDataFrame([req(51, handle=h, start=6, end=10),
                                  req(52, handle=h, start=6, end=-1),
                                  req(53, handle=h, start=10, end=6),
                                  req(54, handle=None)], REQUESTS)
    got = {r.session_id: (r.statement, r.batch_text) for r in
           activity.request_statements(reqs, texts).collect()}
    assert got[51][0] == "abc"
    assert got[52][0] == "abc;z?"
    assert got[53][0] == ""
    assert got[54] == (None, None)
    assert got[51][1] == "\U0001F600;abc;z?"


def test_page_kinds(spark):
    pages = ["1", "8088", "2", "511232", "3", "511233", "9", None]
    rows = [req(51 + i, wait_type="PAGELATCH_EX",
                resource=None if p is None else f"2:1:{p}") for i, p in enumerate(pages)]
    out = activity.wait_resource_pages(spark.createDataFrame(rows, REQUESTS)).orderBy("session_id")
    assert [r.page_kind for r in out.collect()] == ["PFS", "PFS", "GAM", "GAM", "SGAM", "SGAM",
                                                   "other", None]
    assert out.first().database_id == 2


def test_uptime_text(spark):
    start = C - dt.timedelta(minutes=1501)
    row = ("s1", C, "i", "16", start, 1, 8, 1, False, False, None, "c", 60, None)
    r = activity.server_uptime(spark.createDataFrame([row, row], SERVERS)).collect()
    assert [(x.uptime_minutes, x.uptime_text) for x in r] == [(1501, "1d 1h 1m")]


def test_blocking_chains_heads_depths_cycles(spark):
    rows = [req(52, blocker=51), req(53, blocker=52), req(54), req(60, blocker=61),
            req(61, blocker=60), req(70, blocker=-2)]
    sessions = spark.createDataFrame([ses(s) for s in (51, 52, 53, 54, 60, 61, 70)], SESSIONS)
    out = {r.session_id: r for r in
           activity.blocking_chains(spark.createDataFrame(rows, REQUESTS), sessions).collect()}
    assert set(out) == {52, 53, 60, 61, 70}
    assert (out[52].head_session_id, out[52].depth, out[52].head_is_idle) == (51, 1, True)
    assert (out[53].head_session_id, out[53].depth) == (51, 2)
    assert out[60].in_cycle and out[60].head_session_id is None and out[60].depth == 2
    assert (out[70].head_session_id, out[70].depth, out[70].in_cycle) == (None, 0, False)
    assert out[52].head_login == "app"


def test_blocking_report_idle_head(spark):
    rows = [req(52, blocker=51), req(53, blocker=52), req(54)]
    sessions = spark.createDataFrame([ses(s) for s in (51, 52, 53, 54)], SESSIONS)
    out = {r.session_id: r for r in
           activity.blocking_report(spark.createDataFrame(rows, REQUESTS), sessions).collect()}
    assert set(out) == {51, 52, 53}
    assert [s for s, r in out.items() if r.is_head_blocker] == [51]
    assert out[51].is_idle


def test_user_requests_rounding_and_text(spark):
    h = b"\x02"
    texts = spark.createDataFrame([("s1", C, h, 5, 0, "a\r\nb"), ("s1", C, h, 5, 0, "a\r\nb")],
                                  SQL_TEXTS)
    reqs = spark.createDataFrame([req(51, handle=h, cpu=5), req(52, handle=h, cpu=9),
                                  req(40, handle=h), req(53)], REQUESTS)
    lt = C + dt.timedelta(seconds=29, microseconds=999000)
    sessions = spark.createDataFrame([ses(51, login_time=lt), ses(52), ses(40)], SESSIONS)
    out = activity.user_requests(reqs, sessions, texts).collect()
    assert [r.session_id for r in out] == [52, 51]
    assert out[1].request_text == "ab"
    assert out[1].login_time_min == C + dt.timedelta(minutes=1)


def stored(spark, folder, rows, schema):
    """Rows read from a small file, which Spark would broadcast in a join."""
    path = str(folder / f"{len(schema)}.parquet")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def plan_that_ran(df):
    """The rows, and the plan as adaptive execution left it."""
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_texts_and_sessions_of_requests_are_not_broadcast(spark, tmp_path):
    h = b"\x02"
    texts = stored(spark, tmp_path, [("s1", C, h, 5, 0, "a")], SQL_TEXTS)
    reqs = stored(spark, tmp_path, [req(51, handle=h, cpu=5), req(52, handle=h, cpu=9)], REQUESTS)
    sessions = stored(spark, tmp_path, [ses(51), ses(52)], SESSIONS)
    for report in (activity.user_requests(reqs, sessions, texts), activity.request_status(reqs, sessions, texts),
                   activity.session_overview(sessions, reqs, texts), activity.request_statements(reqs, texts)):
        rows, plan = plan_that_ran(report)
        assert sorted(r.session_id for r in rows) == [51, 52]
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_top_blocker_requests_are_ranked_without_a_broadcast(spark, tmp_path):
    h = b"\x02"
    texts = stored(spark, tmp_path, [("s1", C, h, 5, 0, "a")], SQL_TEXTS)
    reqs = stored(spark, tmp_path, [req(51, handle=h, cpu=5), req(52, blocker=51, handle=h, cpu=9),
                                    req(53, blocker=52, handle=h, cpu=7), req(54, blocker=52, handle=h)], REQUESTS)
    sessions = stored(spark, tmp_path, [ses(s) for s in (51, 52, 53, 54)], SESSIONS)
    rows, plan = plan_that_ran(activity.top_blocker_requests(reqs, sessions, texts))
    assert [(r.session_id, r.rank, r.blocked_count) for r in rows] == [(52, 1, 2), (51, 2, 1)]
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_top_blockers_ties_and_ranks(spark):
    rows = [req(60, blocker=55), req(61, blocker=55), req(62, blocker=52), req(63, blocker=53),
            req(64, blocker=40)]
    out = activity.top_blockers(spark.createDataFrame(rows, REQUESTS), n=2).orderBy("rank")
    assert [(r.rank, r.session_id, r.blocked_count) for r in out.collect()] == [(1, 55, 2),
                                                                              (2, 52, 1)]
