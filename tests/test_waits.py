import datetime as dt
import os
from decimal import Decimal

from fleetlens.operators import waits
from tests.oracle import assert_same

T0 = dt.datetime(2026, 3, 2, 10, 0)
SQL_DIR = os.path.join(os.path.dirname(waits.__file__))


def _waits(spark, rows):
    return spark.createDataFrame(
        [("s1", T0 if len(r) < 5 else r[4], r[0], r[1], r[2], 0, r[3]) for r in rows],
        "server_name string, captured_at timestamp_ntz, wait_type string, waiting_tasks_count long,"
        " wait_time_ms long, max_wait_time_ms long, signal_wait_time_ms long")


def test_row_crossing_threshold_stays(spark):
    df = _waits(spark, [("A", 1, 60, 0), ("B", 1, 30, 0), ("C", 1, 6, 0), ("D", 1, 4, 0)])
    got = [r.wait_type for r in waits.wait_pareto(df).orderBy("rank").collect()]
    assert got == ["A", "B", "C"]


def test_exactly_threshold_before_excludes_next(spark):
    df = _waits(spark, [("A", 1, 60, 0), ("B", 1, 35, 0), ("C", 1, 5, 0)])
    assert [r.wait_type for r in waits.wait_pareto(df).orderBy("rank").collect()] == ["A", "B"]


def test_benign_and_zero_count_dropped_and_rounding(spark):
    df = _waits(spark, [("SLEEP_TASK", 5, 900, 0), ("Z", 0, 500, 0), ("A", 3, 1005, 5),
                        ("B", 1, 1, 1)])
    rows = {r.wait_type: r for r in waits.wait_pareto(df).collect()}
    assert set(rows) == {"A"}
    a = rows["A"]
    assert a.wait_s == Decimal("1.01") and a.signal_s == Decimal("0.01")
    assert a.percentage == Decimal("99.90")
    assert a.avg_wait_s == Decimal("0.3350")


def test_ties_broken_by_name(spark):
    df = _waits(spark, [("B", 1, 50, 0), ("A", 1, 50, 0)])
    assert [r.wait_type for r in waits.wait_pareto(df).orderBy("rank").collect()] == ["A", "B"]


def test_zero_total_snapshot_gives_nothing(spark):
    df = _waits(spark, [("A", 1, 0, 0)])
    assert waits.wait_pareto(df).count() == 0


def test_interval_drops_restart_and_counts_new_types_from_zero(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    df = _waits(spark, [("A", 1, 100, 0, t1), ("A", 2, 150, 0, t2), ("B", 1, 10, 0, t2),
                        ("A", 1, 5, 0, t3)])
    out = waits.wait_interval_pareto(df).collect()
    assert {(r.captured_at, r.wait_type, str(r.wait_s)) for r in out} == {
        (t2, "A", "0.05"), (t2, "B", "0.01")}


def test_signal_share(spark):
    df = _waits(spark, [("A", 1, 100, 20), ("SLEEP_TASK", 1, 100, 0)])
    r = waits.signal_wait_share(df).collect()[0]
    assert (r.total_wait_ms, r.signal_wait_ms, str(r.signal_pct), r.over_limit) == (200, 20, "10.00", False)


def test_wait_pareto_matches_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sql = open(os.path.join(SQL_DIR, "wait_pareto.sql")).read()
    assert_same(waits.wait_pareto_from(spark, root), sql, root)


def test_daily_waits_sum_intervals_skip_restarts_and_benign(spark):
    day2 = T0 + dt.timedelta(days=1)
    c = [T0, T0 + dt.timedelta(hours=1), day2, day2 + dt.timedelta(hours=1)]
    rows = [("A", 1, 100, 10, c[0]), ("B", 1, 50, 0, c[0]), ("WAITFOR", 1, 1000, 0, c[0]),
            ("A", 3, 400, 40, c[1]), ("B", 2, 150, 0, c[1]), ("WAITFOR", 2, 9000, 0, c[1]),
            ("A", 4, 900, 90, c[2]), ("B", 2, 150, 0, c[2]), ("C", 1, 100, 0, c[2]),
            ("A", 1, 10, 0, c[3]), ("B", 3, 999, 0, c[3])]       # A fell: a restart
    out = {(r.day.day, r.wait_type): r for r in waits.wait_daily(_waits(spark, rows)).collect()}
    # Day 1 has one interval (c0 -> c1): A 300 ms, B 100 ms; WAITFOR is benign.
    assert (out[(2, "A")].rank, out[(2, "A")].wait_s, out[(2, "A")].percentage) == \
        (1, Decimal("0.30"), Decimal("75.00"))
    assert (out[(2, "B")].rank, out[(2, "B")].signal_s) == (2, Decimal("0.00"))
    # Day 2: c1 -> c2 counts (A 500, C new from 0: 100, B idle); c2 -> c3 is a restart.
    assert (out[(3, "A")].wait_s, out[(3, "A")].intervals, out[(3, "C")].wait_s) == \
        (Decimal("0.50"), 1, Decimal("0.10"))
    assert (3, "B") not in out and (2, "WAITFOR") not in out


def test_wait_categories_first_match_wins(spark):
    names = ["LCK_M_X", "PAGEIOLATCH_SH", "PAGELATCH_EX", "LATCH_EX", "HADR_THROTTLE_LOG_RATE_GOVERNOR",
             "HADR_SYNC_COMMIT", "CXPACKET", "WRITELOG", "SOS_SCHEDULER_YIELD", "SOME_NEW_WAIT"]
    df = spark.createDataFrame([(n,) for n in names], "wait_type string")
    got = {r.wait_type: r.c for r in
           df.selectExpr("wait_type", f"{waits.wait_category_sql()} AS c").collect()}
    assert got == {"LCK_M_X": "Lock", "PAGEIOLATCH_SH": "Buffer IO", "PAGELATCH_EX": "Buffer Latch",
                   "LATCH_EX": "Latch", "HADR_THROTTLE_LOG_RATE_GOVERNOR": "Log Rate Governor",
                   "HADR_SYNC_COMMIT": "Replication", "CXPACKET": "Parallelism",
                   "WRITELOG": "Tran Log IO", "SOS_SCHEDULER_YIELD": "CPU", "SOME_NEW_WAIT": "Other"}
