"""Wait statistics: where a server spends its time waiting.

``wait_stats`` holds cumulative totals since service start per server, capture
and wait type.  The reports rank wait types per snapshot (or per interval
between captures) and keep the ones that make up the first 95% of the
non-benign wait time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import div_half_up
from fleetlens.schemas import K
from fleetlens.sources.tables import read_table

# Wait types that are almost never a problem (idle, background and sleep
# waits).  These 76 names are excluded from the ranking by default.
BENIGN_WAITS = (
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR", "BROKER_TASK_STOP", "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER", "CHECKPOINT_QUEUE", "CHKPT", "CLR_AUTO_EVENT", "CLR_MANUAL_EVENT",
    "CLR_SEMAPHORE", "CXCONSUMER", "DBMIRROR_DBM_EVENT", "DBMIRROR_EVENTS_QUEUE",
    "DBMIRROR_WORKER_QUEUE", "DBMIRRORING_CMD", "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE",
    "EXECSYNC", "FSAGENT", "FT_IFTS_SCHEDULER_IDLE_WAIT", "FT_IFTSHC_MUTEX", "HADR_CLUSAPI_CALL",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "HADR_LOGCAPTURE_WAIT", "HADR_NOTIFICATION_DEQUEUE",
    "HADR_TIMER_TASK", "HADR_WORK_QUEUE", "KSOURCE_WAKEUP", "LAZYWRITER_SLEEP", "LOGMGR_QUEUE",
    "MEMORY_ALLOCATION_EXT", "ONDEMAND_TASK_QUEUE", "PARALLEL_REDO_DRAIN_WORKER",
    "PARALLEL_REDO_LOG_CACHE", "PARALLEL_REDO_TRAN_LIST", "PARALLEL_REDO_WORKER_SYNC",
    "PARALLEL_REDO_WORKER_WAIT_WORK", "PREEMPTIVE_OS_FLUSHFILEBUFFERS",
    "PREEMPTIVE_XE_GETTARGETSTATE", "PWAIT_ALL_COMPONENTS_INITIALIZED",
    "PWAIT_DIRECTLOGCONSUMER_GETNEXT", "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP", "QDS_ASYNC_QUEUE",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP", "QDS_SHUTDOWN_QUEUE",
    "REDO_THREAD_PENDING_WORK", "REQUEST_FOR_DEADLOCK_SEARCH", "RESOURCE_QUEUE",
    "SERVER_IDLE_CHECK", "SLEEP_BPOOL_FLUSH", "SLEEP_DBSTARTUP", "SLEEP_DCOMSTARTUP",
    "SLEEP_MASTERDBREADY", "SLEEP_MASTERMDREADY", "SLEEP_MASTERUPGRADED", "SLEEP_MSDBSTARTUP",
    "SLEEP_SYSTEMTASK", "SLEEP_TASK", "SLEEP_TEMPDBSTARTUP", "SNI_HTTP_ACCEPT",
    "SOS_WORK_DISPATCHER", "SP_SERVER_DIAGNOSTICS_SLEEP", "SQLTRACE_BUFFER_FLUSH",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "SQLTRACE_WAIT_ENTRIES", "VDI_CLIENT_OTHER",
    "WAIT_FOR_RESULTS", "WAITFOR", "WAITFOR_TASKSHUTDOWN", "WAIT_XTP_RECOVERY",
    "WAIT_XTP_HOST_WAIT", "WAIT_XTP_OFFLINE_CKPT_NEW_LOG", "WAIT_XTP_CKPT_CLOSE",
    "XE_DISPATCHER_JOIN", "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
)

# Each wait type links to its public description under this prefix.
HELP_URL_PREFIX = "https://www.sqlskills.com/help/waits/"

PARETO_COLUMNS = (
    "rank", "wait_type", "wait_s", "resource_s", "signal_s", "waiting_tasks_count", "percentage",
    "avg_wait_s", "avg_resource_s", "avg_signal_s", "help_url",
)


def _rank_and_cut(waits: DataFrame, snapshot: list[str], threshold: int, benign: Iterable[str],
                  url_prefix: str) -> DataFrame:
    """Rank wait types within each snapshot and keep the first ``threshold`` percent.

    One shuffle on the snapshot key feeds both windows: the snapshot total and
    the running sum of the rows ranked before each row.  The cut is decided in
    integers: a row stays while 100 × (sum before it) < threshold × total.
    """
    rows = waits.where(~F.col("wait_type").isin(list(benign)) & (F.col("waiting_tasks_count") != 0))
    by_snapshot = Window.partitionBy(*snapshot)
    ranked = Window.partitionBy(*snapshot).orderBy(F.col("wait_time_ms").desc(), F.col("wait_type"))
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows
            .withColumn("_total", F.sum("wait_time_ms").over(by_snapshot))
            .withColumn("rank", F.row_number().over(ranked))
            .withColumn("_before", F.coalesce(F.sum("wait_time_ms").over(before), F.lit(0)))
            .where((F.col("_before").cast("decimal(38,0)") * 100)
                   < (F.col("_total").cast("decimal(38,0)") * threshold)))
    ms, sig, n = "wait_time_ms", "signal_wait_time_ms", "waiting_tasks_count"
    res = f"{ms} - {sig}"
    return rows.select(
        *snapshot,
        "rank", "wait_type",
        div_half_up(ms, "1000", 2, 16).alias("wait_s"),
        div_half_up(res, "1000", 2, 16).alias("resource_s"),
        div_half_up(sig, "1000", 2, 16).alias("signal_s"),
        F.col(n).cast("long").alias("waiting_tasks_count"),
        div_half_up(f"{ms} * 100", "_total", 2, 5).alias("percentage"),
        div_half_up(ms, f"{n} * 1000", 4, 16).alias("avg_wait_s"),
        div_half_up(res, f"{n} * 1000", 4, 16).alias("avg_resource_s"),
        div_half_up(sig, f"{n} * 1000", 4, 16).alias("avg_signal_s"),
        F.concat(F.lit(url_prefix), F.col("wait_type")).alias("help_url"),
    )


def wait_pareto(wait_stats: DataFrame, threshold: int = 95, benign: Iterable[str] = BENIGN_WAITS,
                url_prefix: str = HELP_URL_PREFIX) -> DataFrame:
    """Per snapshot, the wait types making up the first ``threshold``% of non-benign wait time.

    Wait types are ranked by wait time (ties by name); the row that crosses
    the threshold stays.  Seconds are ``decimal(16,2)``, the share
    ``decimal(5,2)`` and per-wait averages ``decimal(16,4)``, all rounded half
    up from exact values.
    """
    return _rank_and_cut(wait_stats, list(K), threshold, benign, url_prefix)


def wait_interval_pareto(wait_stats: DataFrame, threshold: int = 95,
                         benign: Iterable[str] = BENIGN_WAITS,
                         url_prefix: str = HELP_URL_PREFIX) -> DataFrame:
    """The same ranking over the waits accrued between consecutive captures of a server.

    Each capture is paired with the server's previous capture; counters
    become current minus previous (a wait type new in the later capture counts
    from 0).  An interval in which any wait type's count or time falls (a
    service restart) is dropped whole.
    """
    diff = wait_intervals(wait_stats)
    out = _rank_and_cut(diff, [*K, "prev_captured_at"], threshold, benign, url_prefix)
    return out.select(*K, "prev_captured_at", *PARETO_COLUMNS)


def wait_intervals(wait_stats: DataFrame) -> DataFrame:
    """Per server, each pair of consecutive captures and wait type: the waits accrued between
    them (current minus previous; a wait type new in the later capture counts from 0).

    An interval in which any wait type's count or time falls (a service
    restart) is dropped whole.
    """
    snaps = wait_stats.select(*K).distinct()
    order = Window.partitionBy("server_name").orderBy("captured_at")
    pairs = snaps.withColumn("prev_captured_at", F.lag("captured_at").over(order))
    # One shuffle on (server, wait type): each row looks back at the same wait
    # type's previous row, which only counts if it is from the previous capture.
    per_type = Window.partitionBy("server_name", "wait_type").orderBy("captured_at")
    lagged = wait_stats.select(
        *K, "wait_type", "waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms",
        F.lag("captured_at").over(per_type).alias("_p_at"),
        F.lag("waiting_tasks_count").over(per_type).alias("_p_n"),
        F.lag("wait_time_ms").over(per_type).alias("_p_ms"),
        F.lag("signal_wait_time_ms").over(per_type).alias("_p_sig"))
    diff = lagged.join(pairs, list(K)).where(F.col("prev_captured_at").isNotNull())
    same = F.col("_p_at") == F.col("prev_captured_at")
    p_n = F.when(same, F.col("_p_n")).otherwise(0)
    p_ms = F.when(same, F.col("_p_ms")).otherwise(0)
    p_sig = F.when(same, F.col("_p_sig")).otherwise(0)
    fell = (F.col("waiting_tasks_count") < p_n) | (F.col("wait_time_ms") < p_ms)
    diff = diff.select(
        *K, "prev_captured_at", "wait_type",
        (F.col("waiting_tasks_count") - p_n).alias("waiting_tasks_count"),
        (F.col("wait_time_ms") - p_ms).alias("wait_time_ms"),
        (F.col("signal_wait_time_ms") - p_sig).alias("signal_wait_time_ms"),
        fell.alias("_fell"))
    interval = Window.partitionBy(*K)
    diff = diff.withColumn("_fell", F.max("_fell").over(interval)).where(~F.col("_fell")) \
        .drop("_fell")
    return diff


def wait_daily(wait_stats: DataFrame, benign: Iterable[str] = BENIGN_WAITS) -> DataFrame:
    """Per server, day and wait type: the waits accrued over the day's capture intervals, ranked
    by wait time, with seconds and the share of the day's non-benign wait time.

    An interval belongs to the day of its later capture; intervals spanning a
    restart are left out.  Benign wait types and types that did not wait that
    day give no row.  Seconds are ``decimal(18,2)``, the share ``decimal(5,2)``,
    rounded half up from exact values.
    """
    diff = wait_intervals(wait_stats).where(~F.col("wait_type").isin(list(benign)))
    per_day = diff.groupBy("server_name", F.to_date("captured_at").alias("day"), "wait_type").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum("waiting_tasks_count").alias("waiting_tasks_count"),
        F.sum("wait_time_ms").alias("wait_time_ms"),
        F.sum("signal_wait_time_ms").alias("signal_wait_time_ms")).where("wait_time_ms > 0")
    day = Window.partitionBy("server_name", "day")
    ranked = per_day.withColumn("_total", F.sum("wait_time_ms").over(day)).withColumn(
        "rank", F.row_number().over(day.orderBy(F.col("wait_time_ms").desc(), "wait_type")))
    return ranked.select(
        "server_name", "day", "rank", "wait_type", "intervals", "waiting_tasks_count",
        div_half_up("wait_time_ms", "1000", 2, 18).alias("wait_s"),
        div_half_up("signal_wait_time_ms", "1000", 2, 18).alias("signal_s"),
        div_half_up("wait_time_ms * 100", "_total", 2, 5).alias("percentage"))


# Wait categories as the server's documentation groups wait types for query-store
# wait statistics, as SQL LIKE patterns; the first category with a matching
# pattern wins, and anything else is "Other".
WAIT_CATEGORIES = (
    ("CPU", ("SOS_SCHEDULER_YIELD",)),
    ("Worker Thread", ("THREADPOOL",)),
    ("Lock", ("LCK_M_%",)),
    ("Latch", ("LATCH_%",)),
    ("Buffer Latch", ("PAGELATCH_%",)),
    ("Buffer IO", ("PAGEIOLATCH_%",)),
    ("Compilation", ("RESOURCE_SEMAPHORE_QUERY_COMPILE",)),
    ("SQL CLR", ("CLR%", "SQLCLR%")),
    ("Mirroring", ("DBMIRROR%",)),
    ("Transaction", ("XACT%", "DTC%", "TRAN_MARKLATCH_%", "MSQL_XACT_%", "TRANSACTION_MUTEX")),
    ("Idle", ("SLEEP_%", "LAZYWRITER_SLEEP", "SQLTRACE_BUFFER_FLUSH",
              "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "SQLTRACE_WAIT_ENTRIES", "FT_IFTS_SCHEDULER_IDLE_WAIT",
              "XE_DISPATCHER_WAIT", "REQUEST_FOR_DEADLOCK_SEARCH", "LOGMGR_QUEUE", "ONDEMAND_TASK_QUEUE",
              "CHECKPOINT_QUEUE", "XE_TIMER_EVENT")),
    ("Preemptive", ("PREEMPTIVE_%",)),
    ("Tran Log IO", ("LOGMGR", "LOGBUFFER", "LOGMGR_RESERVE_APPEND", "LOGMGR_FLUSH",
                     "LOGMGR_PMM_LOG", "CHKPT", "WRITELOG")),
    ("Network IO", ("ASYNC_NETWORK_IO", "NET_WAITFOR_PACKET", "PROXY_NETWORK_IO",
                    "EXTERNAL_SCRIPT_NETWORK_IOF")),
    ("Parallelism", ("CXPACKET", "CXCONSUMER", "EXCHANGE", "HT%", "BMP%", "BP%")),
    ("Memory", ("RESOURCE_SEMAPHORE", "CMEMTHREAD", "CMEMPARTITIONED", "EE_PMOLOCK",
                "MEMORY_ALLOCATION_EXT", "RESERVED_MEMORY_ALLOCATION_EXT", "MEMORY_GRANT_UPDATE")),
    ("User Wait", ("WAITFOR", "WAIT_FOR_RESULTS", "BROKER_RECEIVE_WAITFOR")),
    ("Service Broker", ("BROKER_%",)),
    ("Tracing", ("TRACEWRITE", "SQLTRACE_LOCK", "SQLTRACE_FILE_BUFFER", "SQLTRACE_FILE_WRITE_IO_COMPLETION",
                 "SQLTRACE_FILE_READ_IO_COMPLETION", "SQLTRACE_PENDING_BUFFER_WRITERS",
                 "SQLTRACE_SHUTDOWN", "QUERY_TRACEOUT", "TRACE_EVTNOTIF")),
    ("Full Text Search", ("FT_RESTART_CRAWL", "FULLTEXT GATHERER", "MSSEARCH", "FT_METADATA_MUTEX",
                          "FT_IFTSHC_MUTEX", "FT_IFTSISM_MUTEX", "FT_IFTS_RWLOCK",
                          "FT_COMPROWSET_RWLOCK", "FT_MASTER_MERGE", "FT_PROPERTYLIST_CACHE",
                          "FT_MASTER_MERGE_COORDINATOR", "PWAIT_RESOURCE_SEMAPHORE_FT_PARALLEL_QUERY_SYNC")),
    ("Other Disk IO", ("ASYNC_IO_COMPLETION", "IO_COMPLETION", "BACKUPIO", "WRITE_COMPLETION",
                       "IO_QUEUE_LIMIT", "IO_RETRY")),
    ("Log Rate Governor", ("LOG_RATE_GOVERNOR", "POOL_LOG_RATE_GOVERNOR",
                           "HADR_THROTTLE_LOG_RATE_GOVERNOR", "INSTANCE_LOG_RATE_GOVERNOR")),
    ("Replication", ("SE_REPL_%", "REPL_%", "HADR_%", "PWAIT_HADR_%", "REPLICA_WRITES",
                     "FCB_REPLICA_WRITE", "FCB_REPLICA_READ", "PWAIT_HADRSIM")),
)


def wait_category_sql(col: str = "wait_type") -> str:
    """The SQL ``CASE`` that names the category of a wait type (see ``WAIT_CATEGORIES``)."""
    arms = []
    for name, patterns in WAIT_CATEGORIES:
        tests = " OR ".join(f"{col} LIKE '{p}'" for p in patterns)
        arms.append(f"WHEN {tests} THEN '{name}'")
    return "CASE " + " ".join(arms) + " ELSE 'Other' END"


def wait_category_daily(wait_stats: DataFrame, benign: Iterable[str] = BENIGN_WAITS) -> DataFrame:
    """Per server, day and wait category: the waits accrued over the day's capture intervals,
    with seconds, signal seconds and the category's share of the day's non-benign wait time.

    Intervals are those of :func:`wait_intervals` (restarts left out), each
    belonging to the day of its later capture.  Shares are rounded half up
    from exact values; categories that did not wait that day give no row.
    """
    diff = wait_intervals(wait_stats).where(~F.col("wait_type").isin(list(benign)))
    per_day = diff.groupBy("server_name", F.to_date("captured_at").alias("day"),
                           F.expr(wait_category_sql()).alias("category")).agg(
        F.count_distinct("wait_type").alias("wait_types"),
        F.sum("waiting_tasks_count").alias("waiting_tasks_count"),
        F.sum("wait_time_ms").alias("wait_time_ms"),
        F.sum("signal_wait_time_ms").alias("signal_wait_time_ms")).where("wait_time_ms > 0")
    day = Window.partitionBy("server_name", "day")
    return per_day.withColumn("_total", F.sum("wait_time_ms").over(day)).select(
        "server_name", "day", "category", "wait_types", "waiting_tasks_count",
        div_half_up("wait_time_ms", "1000", 2, 18).alias("wait_s"),
        div_half_up("signal_wait_time_ms", "1000", 2, 18).alias("signal_s"),
        div_half_up("wait_time_ms * 100", "_total", 2, 5).alias("percentage"))


def signal_wait_share(wait_stats: DataFrame, limit_pct: float = 15) -> DataFrame:
    """Signal wait (time spent waiting for CPU after the resource was free) as a share of all waits.

    Over every wait type of a snapshot, benign ones included.  A share above
    ``limit_pct`` suggests CPU pressure.
    """
    agg = wait_stats.groupBy(*K).agg(F.sum("wait_time_ms").alias("total_wait_ms"),
                                     F.sum("signal_wait_time_ms").alias("signal_wait_ms"))
    pct = div_half_up("signal_wait_ms * 100", "total_wait_ms", 2, 5)
    return agg.select(
        *K, "total_wait_ms", "signal_wait_ms", pct.alias("signal_pct"),
        F.when(pct.isNotNull(), pct > F.lit(limit_pct)).alias("over_limit"))


def wait_pareto_from(spark: SparkSession, root: str) -> DataFrame:
    return wait_pareto(read_table(spark, root, "wait_stats"))


def wait_interval_pareto_from(spark: SparkSession, root: str) -> DataFrame:
    return wait_interval_pareto(read_table(spark, root, "wait_stats"))


def wait_daily_from(spark: SparkSession, root: str) -> DataFrame:
    return wait_daily(read_table(spark, root, "wait_stats"))


def wait_category_daily_from(spark: SparkSession, root: str) -> DataFrame:
    return wait_category_daily(read_table(spark, root, "wait_stats"))


def signal_wait_share_from(spark: SparkSession, root: str) -> DataFrame:
    return signal_wait_share(read_table(spark, root, "wait_stats"))
