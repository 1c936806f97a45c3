"""Reports over the exported catalog lists, and exports stored as folders; small made-up rows."""

import datetime as dt
import os

import duckdb
import pytest

from fleetlens.operators import catalog_reports, locks, ring
from fleetlens.operators.activity import statement_text
from fleetlens.sources.exports import latest_rows, list_rows
from fleetlens.sources.logs import cluster_log_from
from fleetlens.sources.streams import stream_table
from fleetlens.streaming.ingest import ingest_file_stats_from

AT = dt.datetime(2026, 3, 2)


def test_lists_become_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    sql = f"FROM '{root}/catalog_exports.parquet'"
    assert list_rows(spark, root, "catalog_exports", "databases").count() == \
        duckdb.sql(f"SELECT sum(len(databases)) {sql}").fetchall()[0][0]
    last = duckdb.sql(f"SELECT sum(len(d)) FROM (SELECT arg_max(databases, captured_at) d {sql} GROUP BY server_name)")
    assert latest_rows(spark, root, "catalog_exports", "databases").count() == last.fetchall()[0][0]


def test_a_lock_with_many_waiters_counts_once(spark):
    rows = [("s", AT, "KEY", "GRANT", 7, 5, 900)] + [("s", AT, "KEY", "WAIT", i, 5, 900) for i in range(10, 50)] + \
        [("s", AT, "OBJECT", "GRANT", 8, 5, 77), ("s", AT, "PAGE", "GRANT", 8, 5, 900), ("s", AT, "RID", "GRANT", 8, 5, 1)]
    held = catalog_reports.held_locks(
        spark.createDataFrame(rows, "server_name string, captured_at timestamp_ntz, resource_type string, request_status "
                              "string, request_session_id long, resource_database_id long, resource_associated_entity_id long"),
        spark.createDataFrame([("s", 5, 900, 77)], "server_name string, database_id long, hobt_id long, object_id long"))
    assert [(r.session_id, r.locks) for r in locks.top_lock_sessions(held).collect()] == [(8, 3), (7, 1)]
    assert {(r.rsc_objid, r.rsc_type) for r in held.collect()} == {(77, "KEY"), (77, "OBJECT"), (77, "PAGE"), (None, "RID")}


@pytest.mark.parametrize("start,end,want", [(0, -1, "a🙂b"), (4, -1, "�b"), (0, 2, "a�"), (2, 4, "🙂"), (4, 4, "�")])
def test_a_statement_cut_inside_an_emoji(spark, start, end, want):
    row = spark.createDataFrame([("a🙂b", start, end)], "text string, s int, e int")
    assert row.select(statement_text("text", "s", "e")).first()[0] == want


def test_memory_broker_labels_and_megabytes(spark):
    record = ("<Record id='4'><MemoryBroker><Pool>2</Pool><Broker>MEMORYBROKER_FOR_RESERVED</Broker>"
              "<NewTarget>2048</NewTarget><Overall>x</Overall></MemoryBroker></Record>")
    rings = spark.createDataFrame([("s", AT, "RING_BUFFER_MEMORY_BROKER", 5, record)], ring_schema())
    servers = spark.createDataFrame([("s", AT, 10)], "server_name string, captured_at timestamp_ntz, ms_ticks long")
    row = ring.ring_memory_broker(rings, servers).first()
    assert (row.pool_label, row.broker_label) == ("Large Pool (>8KB)", "Reserved Memory")
    assert (row.new_target_mb, row.overall_mb) == (2.0, None)


def ring_schema():
    from fleetlens.schemas import RING_BUFFERS
    return RING_BUFFERS


def test_cluster_log_times(spark, data_dir):
    rows = cluster_log_from(spark, os.path.join(data_dir, "sf0.01"))
    first = rows.where("line_number = 1 and server_name = 'sqlhub-core01'").first()
    assert first.time == dt.datetime(2026, 3, 2, 0, 7, 53, 376000)


def test_an_export_of_part_files_streams_like_one_file(spark, data_dir, tmp_path):
    one = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{one}/file_stats.parquet").repartition(3).write.parquet(f"{tmp_path}/file_stats.parquet")
    assert stream_table(spark, str(tmp_path), "file_stats").isStreaming
    same = ["server_name", "database_id", "file_id", "captured_at", "num_of_reads"]
    parts, whole = (sorted(map(tuple, ingest_file_stats_from(spark, root).select(*same).collect()))
                    for root in (str(tmp_path), one))
    assert parts == whole and len(whole) > 1000
