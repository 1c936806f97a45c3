"""Per-database daily I/O shares on small made-up per-file deltas."""

import datetime as dt
from decimal import Decimal

from fleetlens.operators import storage
from tests.test_drive_latency import SCHEMA

D0 = dt.datetime(2026, 3, 2, 0, 0)


def delta(db, minute, reads, writes, bytes_read, stall, day=0, server="s1"):
    m = D0 + dt.timedelta(days=day, minutes=minute)
    return (server, db, 1, m, m, m - dt.timedelta(minutes=1), 60, "D", reads, writes, bytes_read,
            0, stall, 0, stall)


def test_shares_of_the_server_day(spark):
    rows = [delta(5, 0, 1, 0, 1 << 20, 1), delta(5, 1, 1, 1, 0, 1), delta(6, 0, 3, 0, 2 << 20, 1),
            delta(7, 0, 0, 0, 0, 0, day=1)]                          # an idle day: no shares
    out = {(r.day.day, r.database_id): r for r in storage.database_io_share(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    a, b, idle = out[(2, 5)], out[(2, 6)], out[(3, 7)]
    assert (a.reads, a.writes, a.read_mb, a.stall_ms, a.latency_ms) == (2, 1, Decimal("1.00"), 2, 0)
    assert (a.stall_share_pct, b.stall_share_pct) == (Decimal("66.67"), Decimal("33.33"))
    assert (a.bytes_share_pct, b.bytes_share_pct) == (Decimal("33.33"), Decimal("66.67"))
    assert (idle.stall_share_pct, idle.bytes_share_pct, idle.latency_ms) == (None, None, 0)
