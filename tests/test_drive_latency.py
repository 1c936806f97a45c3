"""Daily drive latency figures on small made-up per-file deltas."""

import datetime as dt

import numpy as np

from fleetlens.operators import storage

D0 = dt.datetime(2026, 3, 2, 0, 0)
SCHEMA = ("server_name string, database_id int, file_id int, captured_at timestamp_ntz, "
          "minute timestamp_ntz, prev_minute timestamp_ntz, interval_s long, drive string, "
          "reads long, writes long, bytes_read long, bytes_written long, stall_read_ms long, "
          "stall_write_ms long, stall_ms long")


def delta(minute, reads, stall_r, writes=0, stall_w=0, file_id=1, drive="D", day=0):
    m = D0 + dt.timedelta(days=day, minutes=minute)
    return ("s1", 5, file_id, m, m, m - dt.timedelta(minutes=1), 60, drive, reads, writes, 0, 0,
            stall_r, stall_w, stall_r + stall_w)


def test_percentiles_are_nearest_rank_of_minute_latencies(spark):
    rnd = np.random.default_rng(3)
    lat = rnd.integers(1, 500, size=300)
    rows = [delta(i, 2, int(2 * v)) for i, v in enumerate(lat)]
    # A second file on the same drive and minute: the minute's latency is a ratio of sums.
    rows.append(delta(0, 2, 2 * 1000, file_id=2))
    rows += [delta(400, 0, 0, writes=4, stall_w=8),                  # no reads: write side only
             delta(5, 1, 7, drive=None), delta(1, 3, 30, day=1)]     # no drive; next day
    out = {r.day: r for r in storage.drive_latency_daily(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    day0 = out[D0.date()]
    per_minute = np.array([float(v) for v in lat], dtype=float)
    per_minute[0] = (2 * lat[0] + 2000) / 4
    want50, want95 = np.quantile(per_minute, [0.5, 0.95], method="inverted_cdf")
    assert (day0.read_p50_ms, day0.read_p95_ms) == (round(want50, 2), round(want95, 2))
    assert day0.read_max_ms == round(per_minute.max(), 2)
    assert day0.minutes == 301 and day0.reads == 602 and day0.writes == 4
    assert day0.read_latency_ms == (2 * int(lat.sum()) + 2000) // 602
    assert (day0.write_p50_ms, day0.write_max_ms, day0.write_latency_ms) == (2.0, 2.0, 2)
    day1 = out[(D0 + dt.timedelta(days=1)).date()]
    assert (day1.minutes, day1.read_p95_ms, day1.write_p50_ms) == (1, 10.0, None)
