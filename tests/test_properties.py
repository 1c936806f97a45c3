"""Property checks on made-up counter and wait samples."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators import storage, waits
from fleetlens.schemas import FILE_STATS, MASTER_FILES, WAIT_STATS

T0 = dt.datetime(2026, 3, 2, 23, 50)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=1000), min_size=2, max_size=30),
       st.randoms(use_true_random=False))
def test_deltas_sum_to_last_minus_first_without_resets(spark, steps, rnd):
    reads, total = [], 0
    for s in steps:
        total += s
        reads.append(total)
    rows = [("s1", T0 + dt.timedelta(minutes=i), T0, 5, 1, i, r, r, r, r, r, r, 2 * r, None, None,
             None) for i, r in enumerate(reads)]
    rnd.shuffle(rows)
    rows += rows[: len(rows) // 3]
    master = spark.createDataFrame([("s1", T0, 5, 1, 0, "a", "D:\\a", 1, 1, 1, False)], MASTER_FILES)
    out = storage.file_io_deltas(spark.createDataFrame(rows, FILE_STATS), master)
    got = out.selectExpr("sum(reads) AS s", "count(*) AS n").first()
    assert (got.s, got.n) == (reads[-1] - reads[0], len(reads) - 1)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D", "SLEEP_TASK"]),
                          st.integers(0, 5), st.integers(0, 10_000)), min_size=1, max_size=12,
                unique_by=lambda t: t[0]))
def test_another_server_never_changes_a_servers_ranking(spark, rows):
    def table(servers):
        return spark.createDataFrame([(s, T0, w, n, ms, 0, ms // 3) for s in servers
                                      for w, n, ms in rows], WAIT_STATS)
    alone = waits.wait_pareto(table(["s1"])).collect()
    both = waits.wait_pareto(table(["s1", "s2"])).where("server_name = 's1'").collect()
    assert sorted(alone) == sorted(both)


def test_reports_of_one_server_do_not_depend_on_other_servers(spark, data_dir, tmp_path):
    """Each per-server report gives a server the same rows whether or not other servers'
    rows are in the export."""
    import os

    from pyspark.sql import functions as F

    from fleetlens.operators import activity, backups, counters, ring, security, xevents
    from fleetlens.sources.tables import read_table
    from tests.oracle import rows_of

    root = os.path.join(data_dir, "sf0.01")
    tables = ["wait_stats", "file_stats", "master_files", "requests", "sessions", "servers",
              "sql_texts", "backup_sets", "ring_buffers", "xe_events"]
    server = read_table(spark, root, "servers").select(F.min("server_name")).first()[0]
    alone = str(tmp_path / "alone")
    for t in tables:
        read_table(spark, root, t).where(F.col("server_name") == server) \
            .write.parquet(f"{alone}/{t}.parquet")
    reports = [waits.wait_daily_from, storage.database_io_share_from,
               storage.drive_latency_daily_from, activity.blocking_episodes_from,
               security.login_activity_from, counters.top_statements_from,
               backups.full_backup_growth_from, backups.backup_gaps_from,
               storage.file_fill_forecast_from, waits.wait_category_daily_from,
               ring.cpu_load_daily_from, xevents.xe_error_daily_from]
    for report in reports:
        full = report(spark, root).where(F.col("server_name") == server)
        single = report(spark, alone)
        assert rows_of(full.toPandas(), full.columns) == rows_of(single.toPandas(), full.columns), \
            report.__name__
