"""Streaming jobs against their batch twins, on small made-up counter samples."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from fleetlens.operators import ring, storage
from fleetlens.schemas import FILE_STATS, MASTER_FILES, RING_BUFFERS
from fleetlens.sources.streams import read_table_stream
from fleetlens.streaming import dedupe, ingest, io_deltas

T0 = dt.datetime(2026, 3, 2, 10, 0, 5)


def sample(minute, reads, file_id=1, server="s1", db=5, loaded=0):
    at = T0 + dt.timedelta(minutes=minute)
    return (server, at, at + dt.timedelta(minutes=loaded), db, file_id, minute * 60000, reads,
            reads * 10, reads, reads, reads, reads, 2 * reads, None, None, 1)


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, FILE_STATS).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_deltas_equal_batch_across_restart(spark, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    master = spark.createDataFrame([("s1", T0, 5, 1, 0, "a", "E:\\a.mdf", 1, 1, 1, False)],
                                   MASTER_FILES)
    first = [sample(0, 10), sample(2, 30), sample(1, 20), sample(1, 20)]
    second = [sample(4, 50), sample(3, 40), sample(5, 2), sample(6, 9), sample(-20, 1)]
    write_batch(spark, src, "b1", first)
    write_batch(spark, src, "b2", second)

    def run():
        stream = spark.readStream.schema(FILE_STATS).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(src)
        q = io_deltas.run_to_table(io_deltas.stream_io_deltas(stream, master), out, ck)
        q.awaitTermination()

    run()
    # Restart from the checkpoint after more input has arrived; the last file moves the
    # watermark past every sample (its own file has one sample, so it gives no delta).
    write_batch(spark, src, "b3", [sample(90, 1, file_id=2)])
    run()
    got = spark.read.parquet(out)
    accepted = spark.createDataFrame(first + second[:-1], FILE_STATS)
    want = storage.file_io_deltas(accepted, master)
    assert got.count() == want.count() == 5
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert {r.drive for r in got.collect()} == {"E"}


def test_a_backlog_is_worked_off_in_stretches(spark, tmp_path, monkeypatch):
    """Days of one file's samples in no order, in a zone whose clocks change on the way."""
    monkeypatch.setattr(io_deltas, "STRETCH_MS", 600_000)
    minutes = list(range(0, 30 * 1440, 7))
    rows = [sample(m, m % 5000, file_id=1) for m in minutes]
    random.Random(1).shuffle(rows)
    write_batch(spark, str(tmp_path / "src"), "b1", rows + rows[:50])
    write_batch(spark, str(tmp_path / "src"), "b2", [sample(60 * 1440 + k, 1, file_id=2) for k in (0,)])
    master = spark.createDataFrame([("s1", T0, 5, 1, 0, "a", "E:\\a.mdf", 1, 1, 1, False)], MASTER_FILES)
    want = storage.file_io_deltas(spark.createDataFrame(rows, FILE_STATS), master)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        stream = spark.readStream.schema(FILE_STATS).option("recursiveFileLookup", "true").parquet(str(tmp_path / "src"))
        io_deltas.run_to_table(io_deltas.stream_io_deltas(stream, master), str(tmp_path / "o"), str(tmp_path / "ck")) \
            .awaitTermination()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = spark.read.parquet(str(tmp_path / "o"))
    assert got.count() == want.count() > 6000
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_stream_drive_windows_equal_batch(spark, tmp_path):
    master = spark.createDataFrame([("s1", T0, 5, f, 0, "a", "E:\\a", 1, 1, 1, False)
                                    for f in (1, 2)], MASTER_FILES)
    rows = [sample(m, 10 * m, file_id=f) for m in range(5) for f in (1, 2)]
    deltas = storage.file_io_deltas(spark.createDataFrame(rows, FILE_STATS), master)
    src = str(tmp_path / "deltas")
    deltas.write.parquet(src)
    end = deltas.limit(1).withColumn("minute", F.lit(T0 + dt.timedelta(days=1))) \
        .withColumn("server_name", F.lit("end"))
    end.write.mode("append").parquet(src)
    stream = spark.readStream.schema(deltas.schema).parquet(src)
    q = io_deltas.run_to_table(io_deltas.stream_drive_io(stream), str(tmp_path / "o"),
                               str(tmp_path / "ck"))
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "o")).withColumnRenamed("window_start", "minute")
    want = storage.drive_io_history(deltas)
    assert got.count() == want.count() == 4
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_ingest_once_each_with_quarantine_and_replay(spark, tmp_path):
    src = str(tmp_path / "src")
    bad_key = list(sample(3, 3))
    bad_key[3] = None
    negative = list(sample(4, 4))
    negative[6] = -1
    write_batch(spark, src, "b1", [sample(0, 1), sample(1, 2, loaded=5), sample(1, 2, loaded=1),
                                   tuple(bad_key), tuple(negative)])
    write_batch(spark, src, "b2", [sample(1, 2, loaded=9), sample(2, 3)])
    hist, quar = str(tmp_path / "h"), str(tmp_path / "q")

    def run(ck):
        stream = spark.readStream.schema(FILE_STATS).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(src)
        ingest.ingest_file_stats(stream, hist, quar, ck).awaitTermination()
        return spark.read.parquet(hist)

    h = run(str(tmp_path / "ck"))
    assert h.count() == 3
    assert h.where("minute(captured_at) = 1").first().loaded_at == T0 + dt.timedelta(minutes=2)
    assert spark.read.parquet(quar).count() == 2
    assert run(str(tmp_path / "ck")).count() == 3
    # A replay of every batch (lost checkpoint) must not double anything.
    assert run(str(tmp_path / "ck2")).count() == 3
    assert "capture_date" in h.columns and h.where(F.col("minute").isNull()).count() == 0


def test_dedupe_stream_equals_batch(spark, tmp_path):
    c = [T0 + dt.timedelta(minutes=10 * i) for i in range(3)]
    rows = [("s1", c[0], "T", 1, "<Record id='1'/>"), ("s1", c[1], "T", 1, "<Record id='1'/>"),
            ("s1", c[1], "T", 2, "<Record id='2'/>"), ("s1", c[2], "T", 2, "<Record id='2'/>"),
            ("s1", c[2], "T", 3, "<Record id='3'/>")]
    rows += [rows[1], rows[3]]  # delivered twice
    src = str(tmp_path / "rb")
    df = spark.createDataFrame(rows, RING_BUFFERS)
    # A restart from the checkpoint between the two halves, and repeats of the first in the second.
    for part in (rows[:3], rows[1:], [("end", T0 + dt.timedelta(days=2), "T", 0, "x")]):
        spark.createDataFrame(part, RING_BUFFERS).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(RING_BUFFERS).parquet(src)
        q = io_deltas.run_to_table(dedupe.dedupe_captures_stream(stream), str(tmp_path / "o"),
                                   str(tmp_path / "ck"))
        q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "o"))
    want = ring.dedupe_captures(df)
    assert got.count() == want.count() == 3
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_stream_reader_picks_one_table_from_an_export_folder(spark, data_dir):
    s = read_table_stream(spark, os.path.join(data_dir, "sf0.001"), "file_stats",
                          "file_stats.parquet")
    assert s.isStreaming and s.schema == FILE_STATS
