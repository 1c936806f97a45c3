"""Backup schedule gaps and full-backup growth on small made-up backup histories."""

import datetime as dt
from decimal import Decimal

from fleetlens.operators import backups
from fleetlens.schemas import BACKUP_SETS

D0 = dt.datetime(2026, 3, 2, 0, 0)
MB = 1 << 20


def bset(bid, typ, minutes, size=MB, db="db1", copy_only=False, seconds=10):
    start = D0 + dt.timedelta(minutes=minutes)
    return (bid, "s1", bid, db, "FULL", typ, copy_only, size, start,
            start + dt.timedelta(seconds=seconds), Decimal(bid), Decimal(bid), Decimal(0))


def test_gaps_per_kind_skip_copy_only_and_first(spark):
    rows = [bset(1, "L", 0), bset(2, "L", 30), bset(3, "L", 150),         # 120 min late
            bset(4, "L", 100, copy_only=True),                             # not scheduled
            bset(5, "D", 0), bset(6, "D", 1500), bset(7, "D", 3001),       # 1500 ok, 1501 late
            bset(8, "L", 0, db="db2"), bset(9, "L", 61, db="db2"),
            bset(10, "L", 61, db="db2")]                                   # same start: 0
    out = backups.backup_gaps(spark.createDataFrame(rows, BACKUP_SETS)).collect()
    got = sorted((r.database_name, r.backup_type, r.prev_backup_set_id, r.backup_set_id,
                  r.gap_minutes, r.limit_minutes) for r in out)
    assert got == [("db1", "Full", 6, 7, 1501, 1500), ("db1", "Transaction Log", 2, 3, 120, 60),
                   ("db2", "Transaction Log", 8, 9, 61, 60)]


def test_full_backup_growth_exact_half_up(spark):
    rows = [bset(1, "D", 0, size=MB),
            bset(2, "D", 1440, size=3 * MB, seconds=2),
            bset(3, "D", 2880, size=3 * MB - 5243, seconds=0),   # shrinks a little
            bset(4, "I", 100, size=99 * MB),
            bset(5, "D", 50, size=7, db="db2"), bset(6, "D", 60, size=0, db="db2"),
            bset(7, "D", 70, size=5, db="db2")]
    out = {r.backup_set_id: r for r in backups.full_backup_growth(
        spark.createDataFrame(rows, BACKUP_SETS)).collect()}
    assert set(out) == {1, 2, 3, 5, 6, 7}
    assert (out[1].size_mb, out[1].growth_mb, out[1].growth_pct) == (Decimal("1.00"), None, None)
    assert (out[2].growth_mb, out[2].growth_pct, out[2].mb_per_s) == \
        (Decimal("2.00"), Decimal("200.00"), Decimal("1.50"))
    # -5243 bytes is -0.005000...4 MB: rounds away from zero to -0.01.
    assert (out[3].growth_mb, out[3].mb_per_s) == (Decimal("-0.01"), None)
    assert (out[3].size_mb, out[3].growth_pct) == (Decimal("2.99"), Decimal("-0.17"))
    assert (out[6].growth_pct, out[7].growth_pct) == (Decimal("-100.00"), None)


def test_log_volume_per_day_with_longest_gap(spark):
    rows = [bset(1, "L", 0, size=MB), bset(2, "L", 15, size=MB // 2),
            bset(3, "L", 90, size=3), bset(4, "L", 60, size=MB, copy_only=True),
            bset(5, "L", 1440 + 30, size=2 * MB), bset(6, "D", 10, size=99 * MB)]
    out = {r.day.day: r for r in backups.log_backup_volume_daily(
        spark.createDataFrame(rows, BACKUP_SETS)).collect()}
    assert (out[2].log_backups, out[2].log_mb, out[2].max_gap_minutes) == \
        (3, Decimal("1.50"), 75)
    # The next day's first log backup is measured from the previous day's last one.
    assert (out[3].log_backups, out[3].log_mb, out[3].max_gap_minutes) == \
        (1, Decimal("2.00"), 1440 + 30 - 90)
