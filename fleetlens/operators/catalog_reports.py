"""The security, settings, lock and transaction reports over the exported catalog lists.

Catalog and settings reports show each server's latest capture; lock and
transaction reports show every capture.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import activity, catalogs, counters, health, locks, transactions, xevents
from fleetlens.plans import logins
from fleetlens.schemas import K
from fleetlens.sources import traces
from fleetlens.sources.exports import ACTIVITY, CATALOG, SETTINGS, latest_rows, list_rows
from fleetlens.sources.tables import read_table, table_path


def _catalog(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [latest_rows(spark, root, CATALOG, name) for name in names]


def orphaned_users_from(spark: SparkSession, root: str) -> DataFrame:
    """Database users whose SID matches no login of their server."""
    return catalogs.orphaned_users(*_catalog(spark, root, "db_principals", "server_principals", "databases"))


def user_role_logins_from(spark: SparkSession, root: str) -> DataFrame:
    """Every database user with its roles and login."""
    return catalogs.user_role_logins(*_catalog(
        spark, root, "db_principals", "db_role_members", "server_principals", "databases"))


def guest_access_from(spark: SparkSession, root: str) -> DataFrame:
    """Whether the guest user may enter each user database."""
    return catalogs.guest_access(*_catalog(spark, root, "db_principals", "databases"))


def assembly_inventory_from(spark: SparkSession, root: str) -> DataFrame:
    """CLR assemblies with owner and permission set."""
    return catalogs.assembly_inventory(*_catalog(spark, root, "assemblies", "db_principals", "databases"))


def sensitive_settings_from(spark: SparkSession, root: str) -> DataFrame:
    """Configured and running values of security-relevant options."""
    return catalogs.sensitive_settings(latest_rows(spark, root, SETTINGS, "configurations"))


def service_account_audit_from(spark: SparkSession, root: str) -> DataFrame:
    """Service accounts of every server against the account rules."""
    return catalogs.service_account_audit(latest_rows(spark, root, SETTINGS, "services"),
                                          read_table(spark, root, "servers"))


def stopped_services_from(spark: SparkSession, root: str, account: str = ".*") -> DataFrame:
    """Services that aren't running, of accounts that match a pattern (all by default)."""
    return catalogs.stopped_services(latest_rows(spark, root, SETTINGS, "services"), account)


def instance_settings_from(spark: SparkSession, root: str) -> DataFrame:
    """Network, error-log and start-up settings from the registry, one row per server."""
    return catalogs.instance_settings(latest_rows(spark, root, SETTINGS, "registry_values"))


def job_toggle_plan_from(spark: SparkSession, root: str) -> DataFrame:
    """Statements that disable and enable each enabled agent job."""
    return catalogs.job_toggle_plan(latest_rows(spark, root, SETTINGS, "jobs"))


def explode_xe_buffer_from(spark: SparkSession, root: str, session: str = "system_health") -> DataFrame:
    """Events held in the ring target of an event session at each server's latest capture."""
    return xevents.explode_xe_buffer(latest_rows(spark, root, SETTINGS, "xe_sessions"),
                                     latest_rows(spark, root, SETTINGS, "xe_targets"), session)


def held_locks(lock_rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Granted locks as (server, capture, req_spid, rsc_dbid, rsc_objid, rsc_type).

    Key, page and row locks name a partition, which leads to its object; the
    object is NULL where the catalog doesn't know it, and for database locks.
    """
    objects = partitions.select("server_name", F.col("database_id").alias("rsc_dbid"),
                                F.col("hobt_id").alias("entity"), "object_id")
    granted = lock_rows.where("request_status = 'GRANT'").select(
        *K, F.col("request_session_id").alias("req_spid"), F.col("resource_database_id").alias("rsc_dbid"),
        F.col("resource_associated_entity_id").alias("entity"), F.col("resource_type").alias("rsc_type"))
    return granted.join(objects, ["server_name", "rsc_dbid", "entity"], "left").select(
        *K, "req_spid", "rsc_dbid", F.when(F.col("rsc_type") == "OBJECT", F.col("entity"))
        .otherwise(F.col("object_id")).alias("rsc_objid"), "rsc_type")


def _locks(spark: SparkSession, root: str) -> DataFrame:
    return held_locks(list_rows(spark, root, ACTIVITY, "locks"), latest_rows(spark, root, CATALOG, "partitions"))


def top_lock_sessions_from(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that hold the most locks at each capture."""
    return locks.top_lock_sessions(_locks(spark, root))


def top_locked_objects_from(spark: SparkSession, root: str) -> DataFrame:
    """The most-locked objects of user databases at each capture."""
    return locks.top_locked_objects(_locks(spark, root).where("rsc_objid is not null"))


def hot_object_requests_from(spark: SparkSession, root: str) -> DataFrame:
    """Requests of the sessions that lock the most-locked objects the most."""
    requests, sessions, texts = map(partial(read_table, spark, root), ("requests", "sessions", "sql_texts"))
    return locks.hot_object_requests(_locks(spark, root).where("rsc_objid is not null"), requests, sessions, texts)


def _dated(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Entries of an activity list with the catalog capture in force at their time."""
    return transactions.in_force(list_rows(spark, root, ACTIVITY, name),
                                 spark.read.parquet(table_path(root, CATALOG)).select(*K))


def lock_details_from(spark: SparkSession, root: str) -> DataFrame:
    """Every lock of every capture with its object, mode, last SQL, login, host and transaction."""
    names = [list_rows(spark, root, CATALOG, name) for name in ("partitions", "objects", "databases")]
    return transactions.lock_details(
        _dated(spark, root, "locks"), *names, list_rows(spark, root, ACTIVITY, "transactions"),
        read_table(spark, root, "sessions"), list_rows(spark, root, ACTIVITY, "connections"),
        read_table(spark, root, "sql_texts"))


def active_transactions_from(spark: SparkSession, root: str) -> DataFrame:
    """Open transactions of every capture per database, with owner, age and labels."""
    return transactions.active_transactions(
        _dated(spark, root, "transactions"), list_rows(spark, root, ACTIVITY, "database_transactions"),
        read_table(spark, root, "sessions"), list_rows(spark, root, CATALOG, "databases"))


def longest_task_waits_from(spark: SparkSession, root: str) -> DataFrame:
    """The longest wait of every task that waits at a capture, parallel ones included."""
    return transactions.longest_task_waits(list_rows(spark, root, ACTIVITY, "waiting_tasks"))


def procedure_stats_from(spark: SparkSession, root: str) -> DataFrame:
    """Averages and extremes of every procedure cached at each server's latest capture."""
    return counters.procedure_stats(
        latest_rows(spark, root, SETTINGS, "proc_stats"), read_table(spark, root, "sql_texts"),
        list_rows(spark, root, SETTINGS, "query_plans"), *_catalog(spark, root, "objects", "databases"))


def oldest_transactions_from(spark: SparkSession, root: str) -> DataFrame:
    """The oldest open transactions at each capture that aren't read-only."""
    return transactions.oldest_transactions(list_rows(spark, root, ACTIVITY, "transactions"))


def tempdb_usage_from(spark: SparkSession, root: str) -> DataFrame:
    """Tempdb space that each session holds at each capture."""
    return activity.tempdb_usage(list_rows(spark, root, ACTIVITY, "session_space"),
                                 list_rows(spark, root, ACTIVITY, "task_space"))


def perf_counter_catalog_from(spark: SparkSession, root: str) -> DataFrame:
    """Performance counters of every capture with their type in words."""
    return counters.perf_counter_catalog(list_rows(spark, root, ACTIVITY, "perf_counters"))


def perf_counter_values_from(spark: SparkSession, root: str) -> DataFrame:
    """Rates, averages and plain values of the performance counters between captures."""
    return counters.perf_counter_values(list_rows(spark, root, ACTIVITY, "perf_counters"))


def trace_catalog_from(spark: SparkSession, root: str) -> DataFrame:
    """Trace definitions of every server."""
    return traces.trace_catalog(latest_rows(spark, root, SETTINGS, "traces"))


def trace_event_classes_from(spark: SparkSession, root: str) -> DataFrame:
    """Trace event classes with their categories, over all servers."""
    events, categories = (latest_rows(spark, root, SETTINGS, name).drop("server_name").distinct()
                          for name in ("trace_events", "trace_categories"))
    return traces.trace_event_classes(events, categories)


def default_trace_rows_from(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every server's default trace; a row read at several captures counts once."""
    rows = list_rows(spark, root, SETTINGS, "trace_rows").drop("captured_at").distinct()
    return traces.default_trace_rows(latest_rows(spark, root, SETTINGS, "traces"), rows)


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def long_transactions_from(spark: SparkSession, root: str) -> DataFrame:
    """Requests in old writing transactions, and backups, restores and shrinks, at each capture."""
    requests, servers, texts = _tables(spark, root, "requests", "servers", "sql_texts")
    return activity.long_transactions(requests, servers, list_rows(spark, root, ACTIVITY, "transactions"), texts,
                                      latest_rows(spark, root, CATALOG, "databases"))


def running_requests_from(spark: SparkSession, root: str) -> DataFrame:
    """User requests of every capture with their text, plan, progress, waits, memory grant and tempdb use."""
    return activity.running_requests(*_tables(spark, root, "requests", "sessions", "sql_texts", "servers"),
                                     list_rows(spark, root, ACTIVITY, "memory_grants"), tempdb_usage_from(spark, root),
                                     list_rows(spark, root, SETTINGS, "query_plans"))


def log_file_space_from(spark: SparkSession, root: str) -> DataFrame:
    """Size, limit and growth of every log file, with its database's recovery model and reuse wait."""
    return health.log_file_space(read_table(spark, root, "master_files"), latest_rows(spark, root, CATALOG, "databases"))


def page_life_check_from(spark: SparkSession, root: str) -> DataFrame:
    """Page life expectancy of every capture against what its buffer pool needs."""
    return health.page_life_check(read_table(spark, root, "servers"), list_rows(spark, root, ACTIVITY, "perf_counters"))


def sizing_audit_from(spark: SparkSession, root: str) -> DataFrame:
    """Tempdb files, parallelism and cost threshold of every server against the sizing rules."""
    return health.sizing_audit(*_tables(spark, root, "servers", "master_files"),
                               latest_rows(spark, root, SETTINGS, "configurations"))


def login_permissions_from(spark: SparkSession, root: str) -> DataFrame:
    """Direct server and database grants of every login."""
    return catalogs.login_permissions(*_catalog(
        spark, root, "server_principals", "server_role_members", "server_permissions", "db_principals",
        "db_role_members", "db_permissions", "databases", "objects", "schemas"))


def permission_scripts_from(spark: SparkSession, root: str) -> DataFrame:
    """One script per login that creates it and grants what it holds."""
    return logins.permission_scripts(read_table(spark, root, "sql_logins"), login_permissions_from(spark, root))


def system_health_events_from(spark: SparkSession, root: str) -> DataFrame:
    """The newest events of each server's event files and of its in-memory ring target."""
    return xevents.system_health_events(read_table(spark, root, "xe_events"),
                                        buffer_events=explode_xe_buffer_from(spark, root))


def xe_target_catalog_from(spark: SparkSession, root: str) -> DataFrame:
    """Event targets of each server's latest capture with their session and file."""
    return xevents.xe_target_catalog(latest_rows(spark, root, SETTINGS, "xe_sessions"),
                                     latest_rows(spark, root, SETTINGS, "xe_targets"))
