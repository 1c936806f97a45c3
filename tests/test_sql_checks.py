"""Each query with an SQL file beside its code must give the same rows in DuckDB."""

import glob
import os

import pytest

import fleetlens
from fleetlens.operators import (
    access, activity, backups, catalog_reports, incidents, security, storage, waits, xevents,
)
from fleetlens.plans import logins
from fleetlens.sources import archive
from fleetlens.streaming import ingest
from tests.oracle import assert_same

QUERIES = {
    "wait_pareto": waits.wait_pareto_from,
    "signal_wait_share": waits.signal_wait_share_from,
    "wait_interval_pareto": waits.wait_interval_pareto_from,
    "wait_daily": waits.wait_daily_from,
    "wait_category_daily": waits.wait_category_daily_from,
    "file_io_deltas": storage.file_io_deltas_from,
    "drive_io_history": storage.drive_io_history_from,
    "database_io_share": storage.database_io_share_from,
    "io_latency_between": storage.io_latency_between_from,
    "file_growth_daily": storage.file_growth_daily_from,
    "database_growth_daily": storage.database_growth_daily_from,
    "server_uptime": activity.server_uptime_from,
    "server_restarts": activity.server_restarts_from,
    "server_catalog": activity.server_catalog_from,
    "replica_peers": activity.replica_peers_from,
    "activity_counts": activity.activity_counts_from,
    "client_programs": activity.client_programs_from,
    "top_blockers": activity.top_blockers_from,
    "blocking_episodes": activity.blocking_episodes_from,
    "idle_open_transactions": activity.idle_open_transactions_from,
    "completion_forecast": activity.completion_forecast_from,
    "sql_text_catalog": activity.sql_text_catalog_from,
    "wait_resource_pages": activity.wait_resource_pages_from,
    "last_full_backup": backups.last_full_backup_from,
    "nth_full_backup": backups.nth_full_backup_from,
    "log_chain_breaks": backups.log_chain_breaks_from,
    "backup_history": backups.backup_history_from,
    "log_restore_chain": backups.log_restore_chain_from,
    "point_in_time_restore": backups.point_in_time_restore_from,
    "effective_access": access.effective_access_from,
    "incident_windows": incidents.incident_windows_from,
    "backup_gaps": backups.backup_gaps_from,
    "full_backup_growth": backups.full_backup_growth_from,
    "log_backup_volume_daily": backups.log_backup_volume_daily_from,
    "xe_scheduler_health": xevents.xe_scheduler_health_from,
    "xe_wait_summary": xevents.xe_wait_summary_from,
    "xe_errors": xevents.xe_errors_from,
    "xe_error_daily": xevents.xe_error_daily_from,
    "xe_diagnostic_states": xevents.xe_diagnostic_states_from,
    "user_requests": activity.user_requests_from,
    "top_blocker_requests": activity.top_blocker_requests_from,
    "request_status": activity.request_status_from,
    "session_overview": activity.session_overview_from,
    "io_latency_breaches": storage.io_latency_breaches_from,
    "per_database_status": storage.per_database_status_from,
    "login_drift": security.login_drift_from,
    "login_activity": security.login_activity_from,
    "login_password_plan": logins.login_password_plan_from,
    "login_state_plan": logins.login_state_plan_from,
    "login_create_plan": logins.login_create_plan_from,
    "login_sync": logins.login_sync_from,
    "trim_history": storage.trim_history_from,
    "archive_snapshot": archive.archive_snapshot_from,
    "ingest_file_stats": ingest.ingest_file_stats_from,
    "procedure_stats": catalog_reports.procedure_stats_from,
    "longest_task_waits": catalog_reports.longest_task_waits_from,
    "active_transactions": catalog_reports.active_transactions_from,
    "lock_details": catalog_reports.lock_details_from,
}

SQL_FILES = {os.path.basename(p)[:-4]: p for p in glob.glob(
    os.path.join(os.path.dirname(fleetlens.__file__), "**", "*.sql"), recursive=True)}


def test_every_sql_file_has_a_query():
    assert set(SQL_FILES) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(SQL_FILES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_its_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    with open(SQL_FILES[name]) as fh:
        sql = fh.read()
    assert_same(QUERIES[name](spark, root), sql, root)
