"""Servers, sessions and requests at each capture.

All snapshot tables share the key ``(server_name, captured_at)``; every join
here includes it, because session, request and database ids repeat across
servers and over time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import idiv, minutes_between, round_to_minute, top_n
from fleetlens.schemas import K
from fleetlens.sources.tables import read_table
from fleetlens.functions.shipping import ship_by_value

ship_by_value(__name__)

SESSION = (*K, "session_id")
REQUEST = (*K, "session_id", "request_id")


def in_merge_join(rows: DataFrame) -> DataFrame:
    """``rows``, to be joined by a sort-merge join instead of a broadcast.

    Whether Spark broadcasts a table depends on its size on disk.  Exports repeat
    themselves and compress to a small part of their size in memory, so a few MB
    on disk can fill the driver and every executor.
    """
    return rows.hint("merge")


def batch_texts(sql_texts: DataFrame) -> DataFrame:
    """One batch text per (server, capture, handle); repeated export rows count once."""
    return in_merge_join(sql_texts.select(*K, "sql_handle", "text").dropDuplicates([*K, "sql_handle"]))


def texts_of_handles(sql_texts: DataFrame, handles: DataFrame) -> DataFrame:
    """One text per (server, handle) that ``handles`` names, whichever capture showed it first.

    Only the wanted texts are compared, so the many others don't move.
    """
    key = ["server_name", "sql_handle"]
    return sql_texts.join(handles.select(*key).distinct(), key, "left_semi").groupBy(*key).agg(
        F.min(F.struct("captured_at", "text"))["text"].alias("text"))


# Servers -------------------------------------------------------------------

def server_uptime(servers: DataFrame) -> DataFrame:
    """Per server snapshot: service start and the time since, in minutes and as ``Nd Nh Nm``."""
    snaps = servers.select(*K, "sqlserver_start_time").dropDuplicates(list(K))
    mins = minutes_between("sqlserver_start_time", "captured_at")
    out = snaps.withColumn("uptime_minutes", mins.cast("long"))
    m = F.col("uptime_minutes")
    text = F.format_string("%dd %dh %dm", idiv(m, F.lit(1440)), idiv(m % 1440, F.lit(60)), m % 60)
    return out.withColumn("uptime_text", text)


SERVER_SETTINGS = ("instance_name", "product_version", "availability_group", "workload",
                   "cpu_count", "buffer_pool_mb", "is_clustered", "is_hadr_enabled", "collation")


def server_catalog(servers: DataFrame) -> DataFrame:
    """One row per server: latest settings, capture span, captures and restarts seen."""
    agg = servers.groupBy("server_name").agg(
        F.max_by(F.struct(*SERVER_SETTINGS), "captured_at").alias("_s"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
        F.count_distinct("captured_at").alias("captures"),
        (F.count_distinct("sqlserver_start_time") - 1).alias("restarts"))
    return agg.select("server_name", "_s.*", "first_captured_at", "last_captured_at",
                      "captures", "restarts")


def latest_servers(servers: DataFrame) -> DataFrame:
    """Each server's row from its latest capture."""
    cols = [c for c in servers.columns if c not in ("server_name", "captured_at")]
    return servers.groupBy("server_name").agg(
        F.max_by(F.struct("captured_at", *cols), "captured_at").alias("_s")
    ).select("server_name", "_s.*")


def replica_peers(servers: DataFrame) -> DataFrame:
    """Each server's peer replicas: other servers whose latest capture names the same group."""
    latest = latest_servers(servers).where(F.col("availability_group").isNotNull()) \
        .select("server_name", "availability_group")
    peers = latest.select(F.col("server_name").alias("peer_name"), "availability_group")
    return latest.join(peers, "availability_group").where(
        F.col("server_name") != F.col("peer_name")).select(
        "server_name", "availability_group", "peer_name")


def activity_counts(sessions: DataFrame, requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Per capture: sessions, running sessions and requests (0 when a table has none)."""
    snaps = servers.select(*K).distinct()
    s = sessions.groupBy(*K).agg(F.count(F.lit(1)).alias("sessions"),
                                 F.count_if(F.col("status") == "running").alias("running_sessions"))
    r = requests.groupBy(*K).agg(F.count(F.lit(1)).alias("requests"))
    out = snaps.join(s, list(K), "left").join(r, list(K), "left")
    return out.select(*K, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                            for c in ("sessions", "running_sessions", "requests")])


# Sessions and requests -----------------------------------------------------

USER_REQUEST_COLUMNS = (
    "server_name", "captured_at", "session_id", "request_id", "database_id",
    "blocking_session_id", "wait_type", "login", "total_elapsed_time", "host_name",
    "client_interface_name", "session_status", "login_time_min", "program_name",
    "start_time_min", "wait_time", "cpu_time", "wait_resource", "request_status", "user_id",
    "open_transaction_count", "percent_complete", "command", "request_text")


def user_requests(requests: DataFrame, sessions: DataFrame, sql_texts: DataFrame,
                  min_session_id: int = 51, more: tuple[str, ...] = ()) -> DataFrame:
    """Every user request beside its session and batch text, highest CPU first.

    ``more`` names further columns of ``requests`` to return after the others.

    Requests without a batch text or without a session row are dropped.  CR
    and LF are removed from the text; login and start times are rounded to the
    nearest minute.  Texts are joined last, so that they move as little as possible.
    """
    req = requests.where(F.col("session_id") >= min_session_id).select(
        *REQUEST, "database_id", "blocking_session_id", "wait_type", "total_elapsed_time",
        F.col("status").alias("request_status"), "start_time", "wait_time", "cpu_time",
        "wait_resource", "user_id", "open_transaction_count", "percent_complete", "command",
        "sql_handle", *more)
    ses = sessions.select(*SESSION, F.col("original_login_name").alias("login"), "host_name",
                          "client_interface_name", F.col("status").alias("session_status"),
                          "login_time", "program_name")
    out = req.join(in_merge_join(ses), list(SESSION)).join(batch_texts(sql_texts), [*K, "sql_handle"])
    out = out.withColumn("request_text", F.translate("text", "\r\n", "")) \
        .withColumn("login_time_min", round_to_minute("login_time")) \
        .withColumn("start_time_min", round_to_minute("start_time"))
    return out.select(*USER_REQUEST_COLUMNS, *more).orderBy(F.col("cpu_time").desc())


def client_programs(sessions: DataFrame) -> DataFrame:
    """Distinct client programs, interfaces, domains and users at each capture, with session counts."""
    keys = [*K, "program_name", "client_interface_name", "nt_domain", "nt_user_name"]
    return sessions.groupBy(*keys).agg(F.count_distinct("session_id").alias("sessions"))


# Control characters 1-8, 11, 12 and 14-31 are shown as '?'; tab, LF and CR stay.
_CONTROL = "[\\x{01}-\\x{08}\\x{0B}\\x{0C}\\x{0E}-\\x{1F}]"


def request_statements(requests: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """The statement each request is running, cut from its batch by UTF-16 byte offsets.

    Offsets count bytes of the UTF-16 text, while Spark strings count code
    points, so the cut is made on the UTF-16LE bytes and decoded back.  The end
    offset is inclusive; -1 means to the end of the batch.
    """
    req = requests.select(*REQUEST, "statement_start_offset", "statement_end_offset", "sql_handle")
    out = req.join(batch_texts(sql_texts), [*K, "sql_handle"], "left")
    return out.select(
        *REQUEST, "statement_start_offset", "statement_end_offset",
        F.regexp_replace("text", _CONTROL, "?").alias("batch_text"),
        statement_text("text", "statement_start_offset", "statement_end_offset")
        .alias("statement"))


def statement_text(text: str, start_offset: str, end_offset: str) -> F.Column:
    """The statement cut from a batch text by UTF-16 byte offsets (end inclusive, -1 = to the
    end), with control characters shown as '?'; NULL without a text."""
    units = F.encode(text, "UTF-16LE")
    start = idiv(start_offset, F.lit(2))
    end = F.when(F.col(end_offset) == -1, F.lit(None)).otherwise(idiv(end_offset, F.lit(2)))
    length_bytes = F.when(end.isNull(), F.octet_length(units)).otherwise((end - start + 1) * 2)
    # An offset may cut a surrogate pair in half; the half that is left becomes U+FFFD.
    part, unknown = F.substring(units, start * 2 + 1, length_bytes), F.lit(b"\xfd\xff")
    part = F.when(F.substring(part, 2, 1).between(F.lit(b"\xdc"), F.lit(b"\xdf")),
                  F.concat(unknown, F.substring(part, F.lit(3), F.octet_length(part)))).otherwise(part)
    part = F.when(F.substring(part, -1, 1).between(F.lit(b"\xd8"), F.lit(b"\xdb")),
                  F.concat(F.substring(part, F.lit(1), F.octet_length(part) - 2), unknown)).otherwise(part)
    cut = F.when(length_bytes <= 0, F.lit("")).otherwise(F.decode(part, "UTF-16LE"))
    return F.when(F.col(text).isNotNull(), F.regexp_replace(cut, _CONTROL, "?"))


def completion_forecast(requests: DataFrame) -> DataFrame:
    """Expected finish of every request reporting a completion estimate (whole seconds)."""
    rows = requests.where(F.col("estimated_completion_time") > 0)
    finish = F.expr("timestampadd(MILLISECOND, estimated_completion_time, captured_at)")
    rows = rows.withColumn("_f", finish)
    trunc = F.expr("timestampadd(MICROSECOND, -pmod(timestampdiff(MICROSECOND, "
                   "TIMESTAMP_NTZ'1970-01-01 00:00:00', _f), 1000000), _f)")
    return rows.select(*REQUEST, "command", "percent_complete", "start_time",
                       "estimated_completion_time",
                       idiv("total_elapsed_time", F.lit(60000)).cast("long").alias("elapsed_min"),
                       trunc.alias("expected_finish"))


def request_status(requests: DataFrame, sessions: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Every request with its blocker, batch text, session origin, timings and I/O."""
    ses = sessions.select(*SESSION, "host_name", "program_name", "login_name")
    out = requests.join(in_merge_join(ses), list(SESSION), "left") \
        .join(batch_texts(sql_texts), [*K, "sql_handle"], "left")
    return out.select(
        *REQUEST, "blocking_session_id", (F.col("blocking_session_id") != 0).alias("blocked"),
        "status", "command", "database_id", "text", "host_name", "program_name", "login_name",
        idiv("total_elapsed_time", F.lit(1000)).cast("long").alias("elapsed_s"),
        idiv("cpu_time", F.lit(1000)).cast("long").alias("cpu_s"),
        (F.col("reads") + F.col("logical_reads")).alias("total_reads"), "writes")


def top_blockers(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` user sessions blocking the most requests at each capture (ties: lower id)."""
    counts = requests.where(F.col("blocking_session_id") > 50).groupBy(
        *K, F.col("blocking_session_id").alias("session_id")).agg(
        F.count(F.lit(1)).alias("blocked_count"))
    ranked = top_n(counts, list(K), [F.col("blocked_count").desc(), F.col("session_id")], n)
    return ranked.select(*K, "rank", "session_id", "blocked_count")


def blocking_episodes(requests: DataFrame, servers: DataFrame, sessions: DataFrame) -> DataFrame:
    """How long each session kept blocking others: runs of consecutive captures of its server
    in which it blocked at least one request.

    Captures are numbered per server (from the server snapshots and the
    requests); a blocker's run breaks at the first capture in which it blocks
    nobody.  A blocker is a session id with its login time (from the session
    snapshot, the earliest if repeated), so a reused id starts a new run.  Per
    run: first and last capture, number of captures, most requests blocked at
    once and the longest wait among them.  Blocked rows are summed map-side per
    (capture, blocker) first, so the windows see one row per blocker and capture.
    """
    blocked = requests.where((F.col("blocking_session_id") > 0)
                             & (F.col("blocking_session_id") != F.col("session_id")))
    per_cap = blocked.groupBy(*K, "blocking_session_id").agg(
        F.count(F.lit(1)).alias("blocked"), F.max("wait_time").alias("max_wait"))
    captures = servers.select(*K).unionByName(requests.select(*K)).distinct()
    numbered = captures.withColumn("_no", F.row_number().over(
        Window.partitionBy("server_name").orderBy("captured_at")))
    logins = sessions.groupBy(*K, F.col("session_id").alias("blocking_session_id")).agg(
        F.min("login_time").alias("login_time"))
    rows = per_cap.join(numbered, list(K)).join(logins, [*K, "blocking_session_id"], "left")
    blocker = ["server_name", "blocking_session_id", "login_time"]
    run = F.col("_no") - F.row_number().over(Window.partitionBy(*blocker).orderBy("_no"))
    return rows.withColumn("_run", run).groupBy(*blocker, "_run").agg(
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
        F.count(F.lit(1)).alias("captures"), F.max("blocked").alias("max_blocked_requests"),
        F.max("max_wait").alias("max_wait_ms")).drop("_run")


def idle_open_transactions(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Sleeping sessions that hold open transactions at a capture: who they are, how long
    since their last request started (whole minutes), and how many requests they block.

    Such a session holds its locks while doing nothing, a common cause of long
    blocking.  Blocked requests are counted map-side per (capture, blocker)
    before the join, so a session blocking thousands moves as one row per task.
    """
    idle = sessions.where((F.lower(F.col("status")) == "sleeping")
                          & (F.col("open_transaction_count") > 0)).select(
        *SESSION, "login_name", "host_name", "program_name", "login_time",
        "last_request_start_time", "open_transaction_count").distinct()
    blocked = requests.where(F.col("blocking_session_id") > 0).groupBy(
        *K, F.col("blocking_session_id").alias("session_id")).agg(
        F.count(F.lit(1)).alias("blocked_requests"))
    out = idle.join(blocked, list(SESSION), "left")
    return out.select(
        *SESSION, "login_name", "host_name", "program_name", "login_time",
        "last_request_start_time",
        minutes_between("last_request_start_time", "captured_at").cast("long")
        .alias("idle_minutes"),
        "open_transaction_count",
        F.coalesce("blocked_requests", F.lit(0)).cast("long").alias("blocked_requests"))


def server_restarts(servers: DataFrame) -> DataFrame:
    """Every service restart seen in the server snapshots: the capture that first shows a new
    start time, the previous capture, the old and new start times, and how long the service
    had run before (whole minutes from the old start to the new one).

    One start time per capture (the latest if a capture repeats with different
    values); the window runs over each server's captures, a few per minute at
    most, after that map-side aggregation.
    """
    caps = servers.groupBy(*K).agg(F.max("sqlserver_start_time").alias("start_time"))
    w = Window.partitionBy("server_name").orderBy("captured_at")
    rows = caps.select(*K, "start_time",
                       F.lag("captured_at").over(w).alias("previous_captured_at"),
                       F.lag("start_time").over(w).alias("previous_start_time"))
    restarted = rows.where(F.col("previous_start_time").isNotNull()
                           & (F.col("start_time") != F.col("previous_start_time")))
    return restarted.select(
        "server_name", F.col("captured_at").alias("detected_at"), "previous_captured_at",
        "previous_start_time", F.col("start_time").alias("new_start_time"),
        minutes_between("previous_start_time", "start_time").cast("long")
        .alias("uptime_before_minutes"))


def top_blocker_requests(requests: DataFrame, sessions: DataFrame, sql_texts: DataFrame,
                         n: int = 10) -> DataFrame:
    """The user-request detail of the requests run by each capture's top blocking sessions."""
    chosen = requests.join(in_merge_join(top_blockers(requests, n)), list(SESSION))
    return user_requests(chosen, sessions, sql_texts, more=("rank", "blocked_count"))


def session_overview(sessions: DataFrame, requests: DataFrame, sql_texts: DataFrame,
                     login: str | None = None, host: str | None = None) -> DataFrame:
    """Every session, idle or not, with its newest request and that request's text; newest login first."""
    ses = sessions
    if login is not None:
        ses = ses.where(F.lower(F.rtrim("login_name")) == login.rstrip(" ").lower())
    if host is not None:
        ses = ses.where(F.lower(F.rtrim("host_name")) == host.rstrip(" ").lower())
    newest = requests.groupBy(*SESSION).agg(F.max_by(
        F.struct("request_id", "command", F.col("status").alias("request_status"),
                 "blocking_session_id", "sql_handle"), "request_id").alias("_r")) \
        .select(*SESSION, "_r.*")
    out = ses.join(in_merge_join(newest), list(SESSION), "left") \
        .join(batch_texts(sql_texts), [*K, "sql_handle"], "left")
    return out.select(*SESSION, "login_name", "host_name", "program_name", "status", "login_time",
                      "is_user_process", "request_id", "command", "request_status",
                      "blocking_session_id", "text").orderBy(F.col("login_time").desc())


def wait_resource_pages(requests: DataFrame) -> DataFrame:
    """Page id and kind (PFS, GAM, SGAM or other) behind every page-latch wait.

    The page number is the integer after the last ``:`` of the wait resource;
    the database is the integer before its first ``:``.
    """
    rows = requests.where(F.col("wait_type").startswith("PAGELATCH_")
                          | F.col("wait_type").startswith("PAGEIOLATCH_"))
    res = F.trim(F.col("wait_resource"))
    body = F.regexp_replace(res, r"^[A-Za-z_]+:\s*", "")
    page = F.trim(F.substring_index(res, ":", -1)).try_cast("bigint")
    page = F.when(F.instr(res, ":") > 0, page)
    db = F.trim(F.substring_index(body, ":", 1))
    db = F.when(F.instr(body, ":") > 0, db.try_cast("int"))
    return rows.select(*REQUEST, "wait_type", "wait_resource", db.alias("database_id"),
                       page.alias("page_id")).withColumn("page_kind", page_kind(F.col("page_id")))


def page_kind(page: F.Column) -> F.Column:
    """What a page of this number holds: PFS, GAM, SGAM or other."""
    return (F.when(page.isNull(), F.lit(None))
            .when((page == 1) | (page % 8088 == 0), "PFS")
            .when((page == 2) | (page % 511232 == 0), "GAM")
            .when((page == 3) | (page % 511232 == 1), "SGAM")
            .otherwise("other"))


def sql_text_catalog(sql_texts: DataFrame) -> DataFrame:
    """One batch text per server and handle, from its latest capture, with first and last seen.

    A single aggregation: ``min_by`` over (latest capture first, then smallest
    text) picks the row, and combines map-side before the shuffle.
    """
    newest_first = F.struct(
        (-F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', captured_at)"))
        .alias("t"), F.col("text").alias("x"))
    agg = sql_texts.groupBy("server_name", "sql_handle").agg(
        F.min_by(F.struct("dbid", "objectid", "text"), newest_first).alias("_r"),
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
        F.count_distinct("captured_at").alias("captures"))
    return agg.select("server_name", "sql_handle", "_r.*", "first_seen", "last_seen", "captures")


# Blocking chains -----------------------------------------------------------

CHAIN_SCHEMA = T.StructType([
    T.StructField("server_name", T.StringType()), T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("session_id", T.IntegerType()), T.StructField("request_id", T.IntegerType()),
    T.StructField("blocking_session_id", T.IntegerType()),
    T.StructField("head_session_id", T.IntegerType()), T.StructField("depth", T.IntegerType()),
    T.StructField("in_cycle", T.BooleanType()), T.StructField("head_is_idle", T.BooleanType()),
])


def _walk_capture(pdf: pd.DataFrame) -> pd.DataFrame:
    """Follow blocking edges within one capture (one server at one moment)."""
    waits_on: dict[int, int] = {}
    with_request = set(pdf["session_id"].tolist())
    for s, b in zip(pdf["session_id"], pdf["blocking_session_id"]):
        if b is not None and b > 0 and b != s:
            waits_on[s] = min(b, waits_on.get(s, b))
    out = []
    for row in pdf.itertuples(index=False):
        b = row.blocking_session_id
        if b is None or b == 0:
            continue
        head, depth, cycle, idle = None, 0, False, None
        if b > 0:
            seen, cur = set(), row.session_id
            while True:
                if cur in seen:
                    cycle, head = True, None
                    break
                seen.add(cur)
                nxt = waits_on.get(cur)
                if nxt is None:
                    head = cur
                    break
                cur, depth = nxt, depth + 1
            idle = None if head is None else head not in with_request
        out.append((row.server_name, row.captured_at, row.session_id, row.request_id, b, head,
                    depth, cycle, idle))
    return pd.DataFrame(out, columns=[f.name for f in CHAIN_SCHEMA.fields])


def blocking_chains(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """For every blocked request, the head of its blocking chain and the chain's depth.

    One group per capture (one server at one moment, so its size is bounded
    by the sessions a server can hold); the walk itself is a small pandas
    helper.  A walk that returns to a visited session is a cycle.  Negative
    blockers (orphaned or unknown owners) end the chain at once.
    """
    req = requests.select(*REQUEST, "blocking_session_id")
    # Captures in which nobody is blocked have no chains to walk.
    req = req.join(req.where("blocking_session_id != 0").select(*K).distinct(), list(K), "left_semi")
    walked = req.groupBy(*K).applyInPandas(_walk_capture, CHAIN_SCHEMA)
    logins = sessions.select(*K, F.col("session_id").alias("head_session_id"),
                             F.col("login_name").alias("head_login")).dropDuplicates(
        [*K, "head_session_id"])
    return walked.join(logins, [*K, "head_session_id"], "left").select(
        *REQUEST, "blocking_session_id", "head_session_id", "depth", "in_cycle", "head_is_idle",
        "head_login")


def blocking_report(requests: DataFrame, sessions: DataFrame,
                    include_unblocked: bool = False) -> DataFrame:
    """Each request of a blocked or blocking session beside its direct blocker.

    A blocker without a request of its own is idle: its last request start
    stands in for the wait, and it is reported through its session row.
    ``is_head_blocker`` marks sessions that block others while waiting on
    nobody.  Negative blocker ids are labelled (orphaned, deferred, unknown).
    """
    ses = sessions.select(*SESSION, "login_name", "host_name", "program_name", "status",
                          "transaction_isolation_level", "last_request_start_time")
    blockers = requests.where(F.col("blocking_session_id") > 0).select(
        *K, F.col("blocking_session_id").alias("session_id")).distinct()
    waiting = requests.groupBy(*SESSION).agg(
        F.max(F.col("blocking_session_id") > 0).alias("_waits"))
    involved = requests.select(*SESSION).unionByName(blockers).distinct()
    if not include_unblocked:
        blocked_sessions = requests.where(F.col("blocking_session_id") != 0).select(*SESSION)
        involved = involved.join(blocked_sessions.unionByName(blockers).distinct(),
                                 list(SESSION), "left_semi")
    req = requests.select(*SESSION, "request_id", "blocking_session_id", "wait_type", "wait_time",
                          "wait_resource", "command", "database_id",
                          F.col("status").alias("request_status"))
    rows = involved.join(req, list(SESSION), "left").join(ses, list(SESSION), "left") \
        .join(waiting, list(SESSION), "left")
    blk = ses.select(*K, F.col("session_id").alias("blocking_session_id"),
                     F.col("login_name").alias("blocker_login"),
                     F.col("host_name").alias("blocker_host"),
                     F.col("program_name").alias("blocker_program"),
                     F.col("transaction_isolation_level").alias("blocker_isolation"))
    rows = rows.join(blk, [*K, "blocking_session_id"], "left")
    rows = rows.join(blockers.withColumn("_blocks", F.lit(True)), list(SESSION), "left")
    idle = F.col("request_id").isNull()
    wait_ms = F.when(idle, F.expr(
        "timestampdiff(MILLISECOND, last_request_start_time, captured_at)")).otherwise(
        F.col("wait_time"))
    head = F.coalesce("_blocks", F.lit(False)) & ~F.coalesce("_waits", F.lit(False))
    label = (F.when(F.col("blocking_session_id") == -2, "orphaned distributed transaction")
             .when(F.col("blocking_session_id") == -3, "deferred recovery transaction")
             .when(F.col("blocking_session_id") == -4, "owner not yet known"))
    return rows.select(
        *SESSION, "request_id", "login_name", "host_name", "program_name",
        F.col("status").alias("session_status"), "request_status", "command", "database_id",
        "wait_type", wait_ms.alias("wait_ms"), "wait_resource", "transaction_isolation_level",
        "blocking_session_id", label.alias("blocker_kind"), "blocker_login", "blocker_host",
        "blocker_program", "blocker_isolation", idle.alias("is_idle"),
        head.alias("is_head_blocker"))


MAINTENANCE = ("BACKUP DATABASE", "RESTORE DATABASE", "BACKUP LOG", "RESTORE LOG", "AUTOSHRINK")


def users_own(requests: DataFrame, servers: DataFrame) -> tuple[DataFrame, F.Column]:
    """The requests joined with their capture's collector, and which of them users run."""
    collector = servers.select(*K, "collector_session_id").dropDuplicates(list(K))
    return requests.join(collector, list(K), "left"), (F.col("session_id") > 50) & (
        F.col("session_id") != F.coalesce("collector_session_id", F.lit(-1)))


def long_transactions(requests: DataFrame, servers: DataFrame, transactions: DataFrame,
                      sql_texts: DataFrame, databases: DataFrame, minutes: int = 5) -> DataFrame:
    """User requests in a read/write or distributed transaction more than ``minutes`` minute
    boundaries old, and every backup, restore or automatic shrink, oldest transaction first."""
    rows, of_user = users_own(requests, servers)
    begun = transactions.select(*K, "transaction_id", "transaction_type", "transaction_begin_time")
    age = minutes_between("transaction_begin_time", "captured_at")
    rows = rows.join(begun, [*K, "transaction_id"], "left").where(
        (of_user & F.col("transaction_type").isin(1, 4) & (age > minutes))
        | F.upper("command").isin(*MAINTENANCE))
    names = databases.select("server_name", "database_id", F.col("name").alias("database_name"))
    rows = rows.join(batch_texts(sql_texts), [*K, "sql_handle"], "left") \
        .join(names, ["server_name", "database_id"], "left")
    return rows.select(
        *REQUEST, "database_id", "database_name", "command",
        F.regexp_replace("text", _CONTROL, "?").alias("batch_text"), "status", "percent_complete",
        idiv("total_elapsed_time", F.lit(60000)).alias("elapsed_min"),
        idiv("estimated_completion_time", F.lit(60000)).alias("left_min"), "start_time",
        "transaction_id", "transaction_begin_time").orderBy("transaction_begin_time")


# Entry points over an export root.

def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def server_uptime_from(spark: SparkSession, root: str) -> DataFrame:
    return server_uptime(*_t(spark, root, "servers"))


def server_catalog_from(spark: SparkSession, root: str) -> DataFrame:
    return server_catalog(*_t(spark, root, "servers"))


def replica_peers_from(spark: SparkSession, root: str) -> DataFrame:
    return replica_peers(*_t(spark, root, "servers"))


def activity_counts_from(spark: SparkSession, root: str) -> DataFrame:
    return activity_counts(*_t(spark, root, "sessions", "requests", "servers"))


def user_requests_from(spark: SparkSession, root: str) -> DataFrame:
    return user_requests(*_t(spark, root, "requests", "sessions", "sql_texts"))


def client_programs_from(spark: SparkSession, root: str) -> DataFrame:
    return client_programs(*_t(spark, root, "sessions"))


def request_statements_from(spark: SparkSession, root: str) -> DataFrame:
    return request_statements(*_t(spark, root, "requests", "sql_texts"))


def completion_forecast_from(spark: SparkSession, root: str) -> DataFrame:
    return completion_forecast(*_t(spark, root, "requests"))


def request_status_from(spark: SparkSession, root: str) -> DataFrame:
    return request_status(*_t(spark, root, "requests", "sessions", "sql_texts"))


def blocking_episodes_from(spark: SparkSession, root: str) -> DataFrame:
    return blocking_episodes(*_t(spark, root, "requests", "servers", "sessions"))


def idle_open_transactions_from(spark: SparkSession, root: str) -> DataFrame:
    return idle_open_transactions(*_t(spark, root, "sessions", "requests"))


def server_restarts_from(spark: SparkSession, root: str) -> DataFrame:
    return server_restarts(*_t(spark, root, "servers"))


def top_blockers_from(spark: SparkSession, root: str) -> DataFrame:
    return top_blockers(*_t(spark, root, "requests"))


def top_blocker_requests_from(spark: SparkSession, root: str) -> DataFrame:
    return top_blocker_requests(*_t(spark, root, "requests", "sessions", "sql_texts"))


def session_overview_from(spark: SparkSession, root: str) -> DataFrame:
    return session_overview(*_t(spark, root, "sessions", "requests", "sql_texts"))


def wait_resource_pages_from(spark: SparkSession, root: str) -> DataFrame:
    return wait_resource_pages(*_t(spark, root, "requests"))


def sql_text_catalog_from(spark: SparkSession, root: str) -> DataFrame:
    return sql_text_catalog(*_t(spark, root, "sql_texts"))


def blocking_chains_from(spark: SparkSession, root: str) -> DataFrame:
    return blocking_chains(*_t(spark, root, "requests", "sessions"))


def blocking_report_from(spark: SparkSession, root: str) -> DataFrame:
    return blocking_report(*_t(spark, root, "requests", "sessions"))


# Labels of the transaction isolation level codes.
ISOLATION_LEVELS = {0: "Unspecified", 1: "ReadUncommitted", 2: "ReadCommitted",
                    3: "RepeatableRead", 4: "Serializable", 5: "Snapshot"}


def isolation_label(col: str) -> F.Column:
    out = F.lit(None).cast("string")
    for code, name in ISOLATION_LEVELS.items():
        out = F.when(F.col(col) == code, name).otherwise(out)
    return out


def running_requests(requests: DataFrame, sessions: DataFrame, sql_texts: DataFrame,
                     servers: DataFrame, memory_grants: DataFrame, tempdb: DataFrame,
                     query_plans: DataFrame) -> DataFrame:
    """User requests other than the collector's own: batch and statement, progress, CPU, I/O,
    wait, page kind, isolation, memory grant, tempdb use and query plan.

    ``tempdb`` is the result of :func:`tempdb_usage`.  ``plan_cost`` adds up the
    estimated costs of the plan's statements; plan and cost are NULL where no
    plan was exported.  Sorted by elapsed time, then
    logical reads, both descending.
    """
    rows, of_user = users_own(requests, servers)
    ses = sessions.select(*SESSION, "login_name", "host_name", "program_name",
                          F.col("transaction_isolation_level").alias("_s_iso"))
    grants = memory_grants.select(
        *REQUEST, "requested_memory_kb", "granted_memory_kb", F.coalesce("wait_time_ms", F.expr(
            "timestampdiff(MILLISECOND, request_time, grant_time)")).alias("grant_wait_ms"))
    out = rows.where(of_user).join(in_merge_join(ses), list(SESSION), "left") \
        .join(batch_texts(sql_texts), [*K, "sql_handle"], "left") \
        .join(grants, list(REQUEST), "left").join(tempdb, list(SESSION), "left")
    out = out.join(newest_plans(query_plans, rows), ["server_name", "plan_handle"], "left")
    iso = F.when(F.col("transaction_isolation_level") > 0, F.col("transaction_isolation_level")) \
        .otherwise(F.col("_s_iso"))
    page = F.trim(F.substring_index("wait_resource", ":", -1)).try_cast("bigint")
    on_page = F.col("wait_type").rlike("^PAGE(IO)?LATCH_") & F.col("wait_resource").contains(":")
    return out.withColumn("_iso", iso).select(
        *REQUEST, "login_name", "host_name", "program_name", "status", "command", "database_id",
        F.regexp_replace("text", _CONTROL, "?").alias("batch_text"),
        statement_text("text", "statement_start_offset", "statement_end_offset").alias("statement"),
        "percent_complete", F.when(F.col("estimated_completion_time") > 0, F.expr(
            "timestampadd(MILLISECOND, estimated_completion_time, captured_at)")).alias("expected_finish"),
        (F.col("cpu_time") / 1000.0).alias("cpu_s"),
        (F.col("total_elapsed_time") / 1000.0).alias("elapsed_s"), "logical_reads", "reads", "writes",
        ((F.col("reads") + F.col("writes")) * 8 / 1024.0).alias("io_mb"),
        "wait_type", "last_wait_type", "wait_time", "wait_resource",
        F.when(on_page, page_kind(page)).alias("page_kind"), "blocking_session_id",
        isolation_label("_iso").alias("isolation_level"), "requested_memory_kb", "granted_memory_kb",
        "grant_wait_ms", "user_objects_mb", "internal_objects_mb", "query_plan", "plan_cost").orderBy(
        F.col("elapsed_s").desc(), F.col("logical_reads").desc())


def newest_plans(query_plans: DataFrame, handles: DataFrame) -> DataFrame:
    """The newest exported plan per (server, handle) that ``handles`` names, with its estimated cost."""
    key = ["server_name", "plan_handle"]
    plans = query_plans.join(handles.select(*key).distinct(), key, "left_semi").groupBy(*key).agg(
        F.max(F.struct("captured_at", "query_plan"))["query_plan"].alias("query_plan"))
    costs = F.regexp_extract_all("query_plan", F.lit(r'<Stmt[^>]*\bStatementSubTreeCost="([^"]*)"'), F.lit(1))
    total = F.aggregate(costs, F.lit(0.0), lambda held, cost: held + F.coalesce(cost.try_cast("double"), F.lit(0.0)))
    return plans.withColumn("plan_cost", F.when(F.size(costs) > 0, total))


def tempdb_usage(session_space: DataFrame, task_space: DataFrame) -> DataFrame:
    """Per session, tempdb MB held by user and internal objects (session plus task allocations).

    NULL when the session has no task rows: task usage is aggregated per
    session before the join, as (alloc − dealloc) × 8 div 1024.
    """
    cols = ["user_objects_alloc_page_count", "user_objects_dealloc_page_count",
            "internal_objects_alloc_page_count", "internal_objects_dealloc_page_count"]
    tasks = task_space.groupBy(*SESSION).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    out = session_space.join(tasks, list(SESSION), "left")

    def mb(kind):
        held = (F.col(f"{kind}_objects_alloc_page_count") + F.col(f"_t_{kind}_objects_alloc_page_count")
                - F.col(f"{kind}_objects_dealloc_page_count")
                - F.col(f"_t_{kind}_objects_dealloc_page_count"))
        return idiv(held * 8, F.lit(1024)).cast("long")

    return out.select(*SESSION, mb("user").alias("user_objects_mb"),
                      mb("internal").alias("internal_objects_mb"))
