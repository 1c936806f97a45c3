"""Locks: most-locked objects, sessions holding the most locks, and their requests.

The reports take a list of held locks, one row each
(``req_spid, rsc_dbid, rsc_objid, rsc_type``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import top_n
from fleetlens.operators.activity import SESSION, in_merge_join, user_requests
from fleetlens.schemas import K

OBJECT = ("rsc_dbid", "rsc_objid", "rsc_type")


def top_lock_sessions(lock_info: DataFrame, n: int = 10) -> DataFrame:
    """Per capture, the ``n`` sessions holding the most locks (ties: lower session id)."""
    c = lock_info.groupBy(*K, F.col("req_spid").alias("session_id")).agg(
        F.count(F.lit(1)).alias("locks"))
    return top_n(c, list(K), [F.col("locks").desc(), F.col("session_id")], n)


def top_locked_objects(lock_info: DataFrame, n: int = 10, min_database_id: int = 5) -> DataFrame:
    """Per capture, the ``n`` most-locked (database, object, resource type) in user databases."""
    c = lock_info.where(F.col("rsc_dbid") >= min_database_id).groupBy(*K, *OBJECT).agg(
        F.count(F.lit(1)).alias("locks"))
    return top_n(c, list(K), [F.col("locks").desc(), *map(F.col, OBJECT)], n)


def hot_object_requests(lock_info: DataFrame, requests: DataFrame, sessions: DataFrame,
                        sql_texts: DataFrame | None, database_id: int | None = None,
                        n: int = 10) -> DataFrame:
    """Request detail of the ``n`` sessions that lock the ``n`` most-locked objects the most.

    Objects match on database and object together.  Without batch texts the
    requests are reported without text.
    """
    locks = lock_info if database_id is None else lock_info.where(F.col("rsc_dbid") == database_id)
    objs = top_locked_objects(locks, n).select(*K, *OBJECT)
    on_hot = locks.join(objs, [*K, *OBJECT], "left_semi")
    sess = top_lock_sessions(on_hot, n).select(*K, "session_id", F.col("rank").alias("lock_rank"),
                                               "locks")
    chosen = requests.join(in_merge_join(sess), list(SESSION))
    if sql_texts is not None:
        return user_requests(chosen, sessions, sql_texts, more=("lock_rank", "locks"))
    return chosen.join(in_merge_join(sessions.select(*SESSION, "login_name", "host_name")), list(SESSION)).select(
        *SESSION, "request_id", "command", "status", "wait_type", "wait_resource", "cpu_time", "login_name",
        "host_name", "lock_rank", "locks")
