"""What jobs leave on disk: named text files and few files per date.  All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import xevents
from fleetlens.schemas import WAIT_STATS, XE_EVENTS
from fleetlens.sources import archive, logs, named_files

T = dt.datetime(2026, 3, 2, 10)


def contents(folder):
    return {name: open(os.path.join(folder, name), encoding="utf-8").read() for name in os.listdir(folder)}


def test_one_sorted_extract_per_log(spark, tmp_path):
    minutes = [5, 1, None, 3, 3]
    rows = [(s, f, i, f"{s}{m} д", T + dt.timedelta(minutes=m) if m else None)
            for s in ("a", "b\\\\x") for f in ("c.log", "d.log") for i, m in enumerate(minutes)]
    lines = spark.createDataFrame(rows, "server_name string, file_name string, line_number long, line string, time timestamp_ntz") \
        .repartition(7).where("time is not null")
    listed = logs.write_log_extracts(lines, f"file://{tmp_path}/out").collect()
    found = contents(tmp_path / "out")
    assert len(found) == 4 and found["a_c.log.txt"] == "a1 д\na3 д\na3 д\na5 д\n"
    assert {os.path.basename(r.extract): (r.lines, r.first_time.minute, r.last_time.minute) for r in listed} == \
        dict.fromkeys(found, (4, 1, 5))


def test_names_stay_apart(spark):
    names = spark.createDataFrame([("a/b",), ("a_b",), ("a b",), ("Сервер",)], "n string") \
        .select(named_files.file_name("n", ending=".x")).collect()
    assert len({r[0] for r in names}) == 4 and {"a_b.x", "Сервер.x"} < {r[0] for r in names}


def test_a_failed_job_leaves_no_file(spark, tmp_path):
    rows = spark.range(40).select(F.col("id").cast("string").alias("file"), F.when(
        F.col("id") == 33, F.raise_error(F.lit("broken row"))).otherwise("text").alias("text"))
    with pytest.raises(Exception, match="broken row"):
        named_files.write_named_files(rows, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists() or os.listdir(tmp_path / "out") == []


def test_a_writer_that_fails_removes_its_files(tmp_path):
    def broken():
        yield "a", "one"
        yield "b", "two"
        raise RuntimeError

    with pytest.raises(RuntimeError):
        named_files.NamedTextWriter(str(tmp_path)).write(broken())
    assert os.listdir(tmp_path) == []


def test_each_deadlock_graph_is_one_whole_file(spark, tmp_path):
    graph = '<deadlock>\n<process-list><process id="p1" currentdbname="db"/></process-list>\n</deadlock>'
    event = f'<event name="xml_deadlock_report" timestamp="2026-03-02T10:00:00Z"><data name="xml_report"><value>{graph}</value></data></event>'
    names = XE_EVENTS.fieldNames()
    rows = [{"server_name": "s", "file_name": "f.xel", "file_offset": i, "object_name": "xml_deadlock_report", "package_guid": "g",
             "event_data": event, "captured_at": T, "timestamp_utc": T} for i in (1, 1, 2)]
    got = xevents.deadlock_graph_files(spark.createDataFrame([tuple(r[n] for n in names) for r in rows], XE_EVENTS), str(tmp_path))
    files = {os.path.basename(r.graph_file): r for r in got.collect()}
    assert set(files) == {"s_f.xel_1.xdl", "s_f.xel_2.xdl"}
    for r in files.values():
        text = open(r.graph_file, encoding="utf-8").read()
        assert text.count("\n") == 3 and "</process-list>" in text and len(text) == r.chars + 1


def files_per_date(folder, column):
    return {d: len([f for f in os.listdir(os.path.join(folder, d)) if f.endswith(".parquet")])
            for d in os.listdir(folder) if d.startswith(column)}


def test_writes_add_one_file_per_date(spark, tmp_path):
    names = WAIT_STATS.fieldNames()
    rows = [tuple({"server_name": "s", "captured_at": T + dt.timedelta(days=i % 5), "wait_type": f"W{i}"}.get(n, i) for n in names)
            for i in range(200)]
    waits = spark.createDataFrame(rows, WAIT_STATS).repartition(8)
    archive.archive_snapshot(waits, str(tmp_path / "waits"), archive.WAIT_KEY)
    assert files_per_date(tmp_path / "waits", "capture_date") == {f"capture_date=2026-03-0{d}": 1 for d in range(2, 7)}
    again = archive.archive_snapshot(waits, str(tmp_path / "waits"), archive.WAIT_KEY)
    assert again.count() == 200
    xevents.write_event_table(waits.withColumn("timestamp_utc", F.col("captured_at")), str(tmp_path / "events"))
    assert set(files_per_date(tmp_path / "events", "event_date").values()) == {1}


def test_event_times_with_an_offset_become_utc(spark):
    names = XE_EVENTS.fieldNames()
    event = '<event name="tx_commit_abort_stats" timestamp="{}"/>'
    rows = [tuple({"server_name": "s", "file_name": "f", "file_offset": i, "object_name": "e", "package_guid": "g",
                   "event_data": event.format(t), "captured_at": T, "timestamp_utc": T}[n] for n in names)
            for i, t in enumerate(["2026-03-02T13:00:00.5+03:00", "2026-03-02T10:00:00.500Z", "never"])]
    got = xevents.xe_typed(spark.createDataFrame(rows, XE_EVENTS), "e", []).orderBy("file_offset").collect()
    at = T + dt.timedelta(milliseconds=500)
    assert [r.event_timestamp_utc for r in got] == [at, at, None]
