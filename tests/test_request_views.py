"""Statements ranked from request snapshots.

All rows are small made-up snapshots built here.
"""

import datetime as dt

from fleetlens.operators import counters
from fleetlens.schemas import REQUESTS, SESSIONS, SQL_TEXTS

C1 = dt.datetime(2026, 3, 2, 10, 0)
C2 = C1 + dt.timedelta(minutes=1)
START = dt.datetime(2026, 3, 2, 9, 50, 30)


def req(sid, cap=C1, rid=0, start=START, blocker=0, wait_type=None, wait=0, resource="",
        tran=0, db=5, handle=None, cpu=0, elapsed=0, reads=0, writes=0, iso=2):
    return ("s1", cap, sid, rid, start, "suspended", "SELECT", db, 1, blocker, wait_type, wait,
            None, resource, 1, tran, 0.0, 0, cpu, elapsed, reads, writes, reads * 10, iso, handle,
            0, -1, None)


def ses(sid, cap=C1, login="app", host="h1"):
    return ("s1", cap, sid, C1, host, "prog", "iface", login, login, "dom", "usr", "running",
            True, 2, 2, C1, 1)


def test_top_statements_rank_cpu_per_server_and_cut_the_statement(spark):
    h, g = b"\x21", b"\x22"
    batch = "\U0001F600;SELECT 1;SELECT 2"      # the emoji is two UTF-16 units

    def stmt(sid, cap, handle, start, end, cpu, server="s1"):
        r = list(req(sid, cap, handle=handle, cpu=cpu, elapsed=2 * cpu, reads=1))
        r[0], r[25], r[26] = server, start, end
        return tuple(r)

    rows = [stmt(51, C1, h, 6, 21, 100), stmt(51, C2, h, 6, 21, 400),    # one run, latest 400
            stmt(52, C2, h, 6, 21, 50),
            stmt(53, C2, h, 24, -1, 300),
            stmt(54, C2, g, 0, -1, 10),
            stmt(55, C2, g, 0, -1, 999, server="s2")]
    texts = [("s1", C1, h, 5, None, batch), ("s1", C2, h, 5, None, batch),
             ("s1", C2, g, 5, None, "x\x07y"), ("s2", C2, g, 5, None, "z")]
    out = counters.top_statements(spark.createDataFrame(rows, REQUESTS),
                                  spark.createDataFrame(texts, SQL_TEXTS), n=2).collect()
    got = sorted((r.server_name, r.rank, r.executions, r.total_cpu_ms, r.avg_cpu_ms, r.statement)
                 for r in out)
    assert got == [("s1", 1, 2, 450, 225, "SELECT 1"), ("s1", 2, 1, 300, 300, "SELECT 2"),
                   ("s2", 1, 1, 999, 999, "z")]


def test_blocking_episodes_break_on_a_capture_without_blocking(spark):
    from fleetlens.operators import activity
    from fleetlens.schemas import SERVERS

    caps = [C1 + dt.timedelta(minutes=i) for i in range(5)]
    servers = [("s1", c, "i", "16", C1, 1, 8, 1, False, False, None, "c", 60, None) for c in caps]
    rows = [req(60, caps[0], blocker=70, wait=10), req(61, caps[0], blocker=70, wait=50),
            req(60, caps[1], blocker=70, wait=20),
            req(62, caps[2]),                                     # 70 blocks nobody here
            req(60, caps[3], blocker=70, wait=5),
            req(63, caps[4], blocker=80, wait=7), req(64, caps[4], blocker=64, wait=9)]
    sessions = [ses(70, c) for c in caps[:2]] + \
        [("s1", caps[3], 70, C2, "h1", "prog", "iface", "app", "app", "dom", "usr", "running",
          True, 2, 2, C1, 1)]                                     # id 70 reused by a new login
    out = activity.blocking_episodes(spark.createDataFrame(rows, REQUESTS),
                                     spark.createDataFrame(servers, SERVERS),
                                     spark.createDataFrame(sessions, SESSIONS)).collect()
    got = sorted((r.blocking_session_id, r.first_captured_at, r.captures, r.max_blocked_requests,
                  r.max_wait_ms, r.login_time) for r in out)
    assert got == [(70, caps[0], 2, 2, 50, C1), (70, caps[3], 1, 1, 5, C2),
                   (80, caps[4], 1, 1, 7, None)]


def test_login_activity_counts_sessions_hosts_and_peak(spark):
    from fleetlens.operators import security

    def s(sid, cap, login, host, login_time=C1, user=True):
        r = list(ses(sid, cap, login=login, host=host))
        r[3], r[12] = login_time, user
        return tuple(r)

    later = C1 + dt.timedelta(minutes=30)
    rows = [s(51, C1, "app", "h1"), s(52, C1, "app", "h2"), s(52, C1, "app", "h2"),   # repeat
            s(51, C2, "app", "h1"),
            s(51, C2 + dt.timedelta(hours=1), "app", "h1", login_time=later),      # id reused
            s(60, C1, None, "h3"), s(1, C1, "sa", None, user=False)]
    out = {r.login_name: r for r in security.login_activity(
        spark.createDataFrame(rows, SESSIONS)).collect()}
    assert set(out) == {"app", None}
    a = out["app"]
    assert (a.sessions, a.max_concurrent, a.hosts, a.first_seen) == (3, 2, 2, C1)
    assert (out[None].sessions, out[None].hosts) == (1, 1)


def test_idle_sessions_with_open_transactions_and_what_they_block(spark):
    from fleetlens.operators import activity

    def s(sid, status, trans, last_start):
        r = list(ses(sid))
        r[11], r[16], r[15] = status, trans, last_start
        return tuple(r)

    sessions = [s(70, "sleeping", 2, C1 - dt.timedelta(minutes=42, seconds=30)),
                s(70, "sleeping", 2, C1 - dt.timedelta(minutes=42, seconds=30)),   # repeat
                s(71, "running", 1, C1), s(72, "Sleeping", 0, C1), s(73, "sleeping", 1, None)]
    rows = [req(80, blocker=70), req(81, blocker=70), req(82, blocker=71)]
    out = {r.session_id: r for r in activity.idle_open_transactions(
        spark.createDataFrame(sessions, SESSIONS), spark.createDataFrame(rows, REQUESTS)).collect()}
    assert set(out) == {70, 73}
    assert (out[70].idle_minutes, out[70].blocked_requests, out[70].open_transaction_count) == \
        (43, 2, 2)
    assert (out[73].idle_minutes, out[73].blocked_requests) == (None, 0)


def test_server_restarts_from_start_time_changes(spark):
    from fleetlens.operators import activity
    from fleetlens.schemas import SERVERS

    def snap(minutes, start):
        return ("s1", C1 + dt.timedelta(minutes=minutes), "i", "16", start, 1, 8, 1, False, False,
                None, "c", 60, None)

    s0, s1 = C1 - dt.timedelta(days=2, minutes=30), C1 + dt.timedelta(minutes=12, seconds=5)
    rows = [snap(0, s0), snap(10, s0), snap(10, s0), snap(20, s1), snap(30, s1)]
    out = activity.server_restarts(spark.createDataFrame(rows, SERVERS)).collect()
    assert [(r.detected_at, r.previous_captured_at, r.new_start_time, r.uptime_before_minutes)
            for r in out] == [(C1 + dt.timedelta(minutes=20), C1 + dt.timedelta(minutes=10), s1,
                               2 * 1440 + 30 + 12)]
