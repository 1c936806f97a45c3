"""File I/O reports on small made-up counter samples."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators import storage
from fleetlens.schemas import FILE_STATS, MASTER_FILES

T0 = dt.datetime(2026, 3, 2, 10, 0, 5)


def sample(minute, reads=0, stall_r=0, writes=0, stall_w=0, server="s1", file_id=1, db=5,
           bytes_read=0, size=None, loaded=None):
    at = T0 + dt.timedelta(minutes=minute)
    return (server, at, loaded or at, db, file_id, minute * 60000, reads, bytes_read, stall_r,
            writes, 0, stall_w, stall_r + stall_w, None, None, size)


def files(spark, rows=None):
    rows = rows or [("s1", T0, 5, 1, 0, "data", "d:\\data\\a.mdf", 1, 1, 1, False),
                    ("s1", T0, 5, 2, 1, "log", "L:\\log\\a.ldf", 1, 1, 1, False)]
    return spark.createDataFrame(rows, MASTER_FILES)


def test_deltas_drop_restart_interval_and_first_sample(spark):
    fs = spark.createDataFrame([sample(0, 100), sample(1, 160), sample(2, 5), sample(3, 25)],
                               FILE_STATS)
    got = storage.file_io_deltas(fs, files(spark)).orderBy("captured_at").collect()
    assert [r.reads for r in got] == [60, 20]
    assert {r.drive for r in got} == {"D"}
    assert all(r.interval_s == 60 for r in got)


def test_deltas_ignore_arrival_order_and_repeats(spark):
    rows = [sample(2, 30), sample(0, 10), sample(1, 20), sample(1, 20)]
    fs = spark.createDataFrame(rows, FILE_STATS)
    got = storage.file_io_deltas(fs, files(spark)).orderBy("captured_at").collect()
    assert [(r.reads, r.minute.minute, r.prev_minute.minute) for r in got] == [(10, 1, 0),
                                                                             (10, 2, 1)]


def test_file_without_catalogue_row_has_null_drive(spark):
    fs = spark.createDataFrame([sample(0, 1, file_id=9), sample(1, 2, file_id=9)], FILE_STATS)
    assert storage.file_io_deltas(fs, files(spark)).first().drive is None


def test_drive_latency_is_ratio_of_sums(spark):
    fs = spark.createDataFrame(
        [sample(0, 0, 0, file_id=1), sample(1, 1, 100, file_id=1),
         sample(0, 0, 0, file_id=3), sample(1, 99, 99, file_id=3)], FILE_STATS)
    mf = files(spark, [("s1", T0, 5, f, 0, "x", "D:\\x", 1, 1, 1, False) for f in (1, 3)])
    r = storage.drive_io_history(storage.file_io_deltas(fs, mf)).first()
    assert (r.reads, r.read_latency_ms, r.write_latency_ms, r.latency_ms) == (100, 1, 0, 1)


def test_io_latency_between_guards_on_all_operations(spark):
    fs = spark.createDataFrame([sample(0, 0, 0), sample(5, 4, 10), sample(9, 8, 20)], FILE_STATS)
    out = storage.io_latency_between(fs, files(spark), T0 + dt.timedelta(minutes=1),
                                     T0 + dt.timedelta(minutes=6)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.reads, r.read_latency_ms, r.write_latency_ms, r.latency_ms, r.physical_name) == \
        (4, 2, 0, 2, "d:\\data\\a.mdf")


def test_io_latency_between_skips_system_databases_and_same_sample(spark):
    fs = spark.createDataFrame([sample(0, 0, 0, db=1), sample(5, 4, 10, db=1), sample(0, 5, 5)],
                               FILE_STATS)
    out = storage.io_latency_between(fs, files(spark), T0 + dt.timedelta(minutes=1),
                                     T0 + dt.timedelta(minutes=6))
    assert out.count() == 0


def test_breaches_by_file_type(spark):
    fs = spark.createDataFrame(
        [sample(0, 0, 0, 0, 0, file_id=1), sample(1, 10, 100, 10, 10, file_id=1),
         sample(0, 0, 0, 0, 0, file_id=2), sample(1, 0, 0, 10, 30, file_id=2)], FILE_STATS)
    mf = files(spark)
    got = {r.file_id: r.breach for r in
           storage.io_latency_breaches(storage.file_io_deltas(fs, mf), mf).collect()}
    assert got == {1: "data_read", 2: "log_write"}


def test_growth_daily(spark):
    fs = spark.createDataFrame([sample(0, size=100), sample(1, size=None), sample(2, size=80),
                                sample(2, size=80)], FILE_STATS)
    r = storage.file_growth_daily(fs).first()
    assert (r.samples, r.first_bytes, r.last_bytes, r.growth_bytes) == (2, 100, 80, -20)


def test_trim_drops_oldest_tenth_rounded_up(spark):
    rows = [sample(m, m) for m in range(11)] + [sample(m, m, server="s2") for m in range(3)]
    fs = spark.createDataFrame(rows, FILE_STATS)
    out = storage.trim_history(fs, {"s1": 25.0, "s2": 1.0}, max_mb=20, bucket_minutes=3)
    kept = sorted((r.server_name, r.num_of_reads) for r in out.collect())
    assert kept == [("s1", m) for m in range(2, 11)] + [("s2", m) for m in range(3)]


def test_per_database_status(spark):
    mf = files(spark, [("s1", T0, 5, 1, 0, "a", "D:\\a", 1, 1, 1, False),
                       ("s1", T0, 6, 1, 0, "b", "D:\\b", 1, 1, 1, False)])
    bad = list(sample(0, 1))
    bad[4] = 7
    fs = spark.createDataFrame([sample(0, 1), tuple(bad)], FILE_STATS)
    got = {r.database_id: (r.rows, r.status) for r in
           storage.per_database_status(mf, fs).collect()}
    assert got == {5: (1, "rejected: 1"), 6: (0, "OK")}


def test_deltas_plan_shuffles_samples_once(spark, data_dir):
    """Only one exchange carries every sample; the rest carry per-day or per-file summaries."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = storage.file_io_deltas_from(spark, f"{data_dir}/sf0.001")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in plan
    lines = plan.split("\n")
    raw_exchanges = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" not in line:
            continue
        for below in lines[i + 1:]:
            if "Aggregate" in below or "Exchange" in below:
                break
            if "FileScan parquet" in below:
                raw_exchanges += "num_of_reads" in below
                break
    assert raw_exchanges == 1
