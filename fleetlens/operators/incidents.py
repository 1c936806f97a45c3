"""Incidents: signals of trouble on one server that lie close together in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.xevents import distinct_events, xe_typed
from fleetlens.sources.tables import read_table

SIGNALS = ("restarts", "deadlocks", "severe_errors", "failed_checks", "blocked_requests")


def incident_windows(xe_events: DataFrame, servers: DataFrame, requests: DataFrame,
                     gap_minutes: int = 10, utc_offset_hours: int = 3) -> DataFrame:
    """Restarts, deadlocks, severe errors, failed health checks and blocking, grouped into incidents.

    A signal belongs to the same incident as the one before it on its server if it
    comes at most ``gap_minutes`` later.  Event times are UTC and are shifted to the
    server's time by ``utc_offset_hours``.  Signals of one moment are summed before
    they are put in order.
    """
    local = F.expr(f"timestampadd(HOUR, {int(utc_offset_hours)}, timestamp_utc)")

    def signal(rows: DataFrame, kind: str, at, n=F.lit(1)) -> DataFrame:
        return rows.select("server_name", at.alias("at"), *[
            (n if s == kind else F.lit(0)).cast("long").alias(s) for s in SIGNALS])

    starts = servers.select("server_name", "sqlserver_start_time").distinct()
    first = servers.groupBy("server_name").agg(F.min("sqlserver_start_time").alias("first_start"))
    restarts = starts.join(first, "server_name").where("sqlserver_start_time > first_start")
    errors = xe_typed(xe_events, "error_reported", [("severity", "severity", "int")], extra=("timestamp_utc",))
    checks = xe_typed(xe_events, "sp_server_diagnostics_component_result",
                      [("state_desc", "state.text", "string")], extra=("timestamp_utc",))
    blocked = requests.where("blocking_session_id != 0").groupBy("server_name", "captured_at").agg(
        F.count_distinct("session_id", "request_id").alias("n"))
    signals = signal(restarts, "restarts", F.col("sqlserver_start_time"))
    for more in (signal(distinct_events(xe_events, ["xml_deadlock_report"]), "deadlocks", local),
                 signal(errors.where("severity >= 20"), "severe_errors", local),
                 signal(checks.where("state_desc = 'ERROR'"), "failed_checks", local),
                 signal(blocked, "blocked_requests", F.col("captured_at"), F.col("n"))):
        signals = signals.unionByName(more)
    moments = signals.groupBy("server_name", "at").agg(*[F.sum(s).alias(s) for s in SIGNALS])
    return moments.groupBy("server_name", F.session_window("at", f"{int(gap_minutes)} minutes")).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"),
        *[F.sum(s).alias(s) for s in SIGNALS]).drop("session_window")


def incident_windows_from(spark: SparkSession, root: str) -> DataFrame:
    return incident_windows(*[read_table(spark, root, t) for t in ("xe_events", "servers", "requests")])
