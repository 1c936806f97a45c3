"""Daily CPU figures on a small made-up CPU history, against numpy."""

import datetime as dt

import numpy as np

from fleetlens.operators import ring

T0 = dt.datetime(2026, 3, 2, 0, 0)


def test_daily_cpu_matches_brute_force(spark):
    rnd = np.random.default_rng(9)
    sql = rnd.integers(0, 100, size=500)
    other = rnd.integers(0, 20, size=500)
    rows = [("s1", i, i, T0 + dt.timedelta(minutes=3 * i), int(a), 0, int(b))
            for i, (a, b) in enumerate(zip(sql, other))]
    df = spark.createDataFrame(rows, "server_name string, record_id int, timestamp long, "
                                     "event_time timestamp_ntz, sql_cpu int, system_idle int, "
                                     "other_cpu int")
    out = {r.day: r for r in ring.cpu_load_daily(df, busy_pct=80).collect()}
    days = np.array([(T0 + dt.timedelta(minutes=3 * i)).date() for i in range(500)])
    for day, r in out.items():
        s, o = sql[days == day], other[days == day]
        assert r.records == len(s)
        assert r.avg_sql_cpu == round(float(s.mean()), 2)
        assert r.p95_sql_cpu == int(np.quantile(s, 0.95, method="inverted_cdf"))
        assert (r.max_sql_cpu, r.max_other_cpu) == (int(s.max()), int(o.max()))
        assert r.busy_records == int(((s + o) >= 80).sum())
    assert sum(r.records for r in out.values()) == 500
