"""File fill forecast on small made-up size histories, against numpy's least squares."""

import datetime as dt

import numpy as np

from fleetlens.operators import storage
from fleetlens.schemas import FILE_STATS, MASTER_FILES

T0 = dt.datetime(2026, 3, 2, 0, 0)


def sample(file_id, hours, size):
    at = T0 + dt.timedelta(hours=hours)
    return ("s1", at, at, 5, file_id, 0, 0, 0, 0, 0, 0, 0, 0, None, None, size)


def catalogue(file_id, max_pages):
    return ("s1", T0, 5, file_id, 0, f"f{file_id}", f"D:\\f{file_id}.mdf", 1, max_pages, 1, False)


def test_slope_and_days_left(spark):
    rnd = np.random.default_rng(5)
    hours = np.sort(rnd.choice(np.arange(0, 24 * 20), size=60, replace=False))
    sizes = (10 ** 9 + 5 * 10 ** 7 * hours / 24 + rnd.integers(-10 ** 6, 10 ** 6, size=60)).astype(int)
    rows = [sample(1, int(h), int(v)) for h, v in zip(hours, sizes)]
    rows.append(rows[0])                                                # a repeated sample
    rows += [sample(2, 0, 500), sample(2, 24, 400), sample(2, 48, None)]  # shrinking file
    rows += [sample(3, 0, 100), sample(3, 24, 300)]                     # unlimited file
    rows += [sample(4, 0, 8192 * 10), sample(4, 24, 8192 * 12)]         # already over its limit
    master = [catalogue(1, 1_000_000), catalogue(2, 100), catalogue(3, -1), catalogue(4, 10)]
    out = {r.file_id: r for r in storage.file_fill_forecast(
        spark.createDataFrame(rows, FILE_STATS), spark.createDataFrame(master, MASTER_FILES)
    ).collect()}
    slope = np.polyfit(hours / 24.0, sizes.astype(float), 1)[0]
    one = out[1]
    assert one.samples == 60 and one.size_bytes == int(sizes[-1])
    assert abs(one.growth_bytes_per_day - slope) <= 1
    left = 1_000_000 * 8192 - int(sizes[-1])
    assert abs(one.days_to_max_size - left / slope) <= 0.051
    assert (out[2].growth_bytes_per_day, out[2].days_to_max_size) == (-100, None)
    assert (out[3].max_size_bytes, out[3].days_to_max_size) == (None, None)
    assert out[4].days_to_max_size == 0.0


def test_database_growth_sums_first_and_last_sizes_of_its_files(spark):
    from decimal import Decimal

    mb = 1 << 20
    rows = [sample(1, 1, 10 * mb), sample(1, 20, 12 * mb), sample(1, 20, 12 * mb),  # repeat
            sample(2, 2, 5 * mb), sample(2, 3, None), sample(2, 23, 5 * mb - 1),
            sample(1, 25, 12 * mb)]                                               # next day
    out = {r.day.day: r for r in storage.database_growth_daily(
        spark.createDataFrame(rows, FILE_STATS)).collect()}
    first = out[2]
    assert (first.files, first.first_mb, first.last_mb, first.growth_mb) == \
        (2, Decimal("15.00"), Decimal("17.00"), Decimal("2.00"))
    assert (out[3].files, out[3].growth_mb) == (1, Decimal("0.00"))
