"""Logins across replicas: what differs between each server and its peers.

Replicas of one availability group should hold the same SQL logins (same SID,
password hash, state and policy flags).  :func:`login_drift` lines up every
peer login with the local login of the same name; the plans in
:mod:`fleetlens.plans.logins` turn the differences into statements.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import hex0x
from fleetlens.operators.activity import replica_peers
from fleetlens.sources.tables import read_table

# Logins left out of replica comparison by default: the built-in administrator and
# the service accounts that run monitoring and the synchronisation itself.
EXCLUDED_LOGINS = ("sa", "zabbix_mssql", "SqldbaTest", "Sqldba", "LoginsSync")


def normalized(col) -> F.Column:
    """Login names compare without case and without trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def current_sql_logins(sql_logins: DataFrame, exclude: Iterable[str] = EXCLUDED_LOGINS) -> DataFrame:
    """SQL logins (type S) of each server's latest login capture, minus system and excluded names."""
    latest = sql_logins.groupBy("server_name").agg(F.max("captured_at").alias("captured_at"))
    rows = sql_logins.join(latest, ["server_name", "captured_at"], "left_semi")
    skip = [e.lower() for e in exclude]
    return rows.where((F.col("type") == "S") & ~F.col("name").startswith("##")
                      & ~normalized("name").isin(skip)).withColumn("_norm", normalized("name"))


def login_drift(sql_logins: DataFrame, servers: DataFrame,
                exclude: Iterable[str] = EXCLUDED_LOGINS) -> DataFrame:
    """Each peer replica's SQL login beside the local login of the same name.

    Peers are the other servers of the same availability group in their
    latest capture.  Local-only logins do not appear; a peer login missing
    locally has NULL local columns.  ``max_peer_modify_date`` is the newest
    peer change of that name seen from this server.
    """
    logins = current_sql_logins(sql_logins, exclude).select(
        "server_name", "_norm", "name", hex0x("sid").alias("sid"),
        hex0x("password_hash").alias("hash"), F.col("is_disabled").alias("disabled"),
        F.col("is_policy_checked").alias("policy"),
        F.col("is_expiration_checked").alias("expiration"), "modify_date")
    peers = replica_peers(servers).select("server_name", F.col("peer_name").alias("peer_server"))
    peer_logins = logins.select(F.col("server_name").alias("peer_server"), "_norm",
                                *[F.col(c).alias(f"peer_{c}") for c in
                                  ("name", "sid", "hash", "disabled", "policy", "expiration",
                                   "modify_date")])
    local = logins.select("server_name", "_norm",
                          *[F.col(c).alias(f"local_{c}") for c in
                            ("name", "sid", "hash", "disabled", "policy", "expiration",
                             "modify_date")])
    rows = peers.join(peer_logins, "peer_server").join(local, ["server_name", "_norm"], "left")
    newest = Window.partitionBy("server_name", "_norm")
    rows = rows.withColumn("max_peer_modify_date", F.max("peer_modify_date").over(newest))
    return rows.select(
        "server_name", "peer_server", F.col("peer_name").alias("peer_login"),
        F.col("local_name").alias("local_login"), "peer_sid", "local_sid", "peer_hash",
        "local_hash", "peer_disabled", "local_disabled", "peer_policy", "local_policy",
        "peer_expiration", "local_expiration", "peer_modify_date", "local_modify_date",
        "max_peer_modify_date")


def login_activity(sessions: DataFrame) -> DataFrame:
    """Per server, day and login: the user sessions seen, from how many hosts and programs,
    the most at once, and when the login was first and last seen that day.

    A session is its id with its login time, so a reused id counts again.
    Distinct counts are planned by Spark as an aggregation on the login and
    the counted value first, so a login with very many sessions spreads over
    many tasks.
    """
    rows = sessions.where(F.col("is_user_process"))
    day = ["server_name", F.to_date("captured_at").alias("day"), "login_name"]
    per_day = rows.groupBy(*day).agg(
        F.count_distinct("session_id", "login_time").alias("sessions"),
        F.count_distinct("host_name").alias("hosts"),
        F.count_distinct("program_name").alias("programs"),
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"))
    at_once = rows.groupBy("server_name", "captured_at", "login_name").agg(
        F.count_distinct("session_id").alias("_n")).groupBy(*day).agg(
        F.max("_n").alias("max_concurrent"))
    at_once = at_once.withColumnRenamed("login_name", "_login")
    # A login without a name is still a login: match names NULL-safely.
    same = (F.col("login_name").eqNullSafe(F.col("_login")))
    return per_day.join(at_once, ["server_name", "day"]).where(same).select(
        "server_name", "day", "login_name", "sessions", "max_concurrent", "hosts", "programs",
        "first_seen", "last_seen")


def login_activity_from(spark: SparkSession, root: str) -> DataFrame:
    return login_activity(read_table(spark, root, "sessions"))


def login_drift_from(spark: SparkSession, root: str) -> DataFrame:
    return login_drift(read_table(spark, root, "sql_logins"), read_table(spark, root, "servers"))


def replica_links(servers: DataFrame, linked_servers: DataFrame) -> DataFrame:
    """Each peer replica with the linked-server name to reach it by.

    The link is the shortest linked-server name of the local server that
    starts with the peer's name (ties: the smallest name), else the peer's own
    name.  Candidates are only the local server's own links, so the join is
    bounded by links per server.
    """
    peers = replica_peers(servers)
    links = linked_servers.select("server_name", F.col("name").alias("link"))
    cand = peers.join(links, "server_name", "left").withColumn(
        "link", F.when(F.upper("link").startswith(F.upper("peer_name")), F.col("link")))
    best = cand.groupBy("server_name", "availability_group", "peer_name").agg(
        F.min_by("link", F.when(F.col("link").isNotNull(),
                                F.struct(F.length("link"), F.col("link")))).alias("_link"))
    return best.select("server_name", "availability_group", "peer_name",
                       F.coalesce("_link", "peer_name").alias("link_name"))
