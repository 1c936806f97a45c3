"""Open transactions, locks and task waits at every capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import minutes_between, top_n
from fleetlens.operators.activity import texts_of_handles
from fleetlens.schemas import K

# Labels of transaction type and state codes.
TRANSACTION_TYPES = {1: "Read/write", 2: "Read-only", 3: "System", 4: "Distributed"}
TRANSACTION_STATES = {0: "Not initialized", 1: "Initialized, not started", 2: "Active",
                      3: "Ended", 4: "Commit initiated", 5: "Prepared, awaiting resolution",
                      6: "Committed", 7: "Rolling back", 8: "Rolled back"}


def _label(col: str, labels: dict) -> F.Column:
    out = F.lit(None).cast("string")
    for code, name in labels.items():
        out = F.when(F.col(col) == code, name).otherwise(out)
    return out


def in_force(rows: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Add ``catalog_at``: the newest catalog capture of the server at or before each row.

    Catalogs are captured less often than activity.  Rows older than a server's
    first catalog get that one; rows of a server without any have NULL.
    ``catalogs`` holds (server_name, captured_at).
    """
    taken = catalogs.select("server_name", F.col("captured_at").alias("catalog_at")).distinct()
    moments = rows.select(*K).distinct().withColumn("wanted", F.lit(True))
    line = moments.unionByName(taken.withColumn("captured_at", F.col("catalog_at")), allowMissingColumns=True)
    server = Window.partitionBy("server_name")
    found = F.coalesce(F.max("catalog_at").over(server.orderBy("captured_at")), F.min("catalog_at").over(server))
    return rows.join(line.select(*K, "wanted", found.alias("catalog_at")).where("wanted").drop("wanted"), list(K))


def _of_catalog(table: DataFrame, **columns: str) -> DataFrame:
    """Catalog rows under the name of their capture, with columns renamed (new=old)."""
    return table.select("server_name", F.col("captured_at").alias("catalog_at"),
                        *[F.col(old).alias(new) for new, old in columns.items()])


def active_transactions(transactions: DataFrame, database_transactions: DataFrame,
                        sessions: DataFrame, databases: DataFrame) -> DataFrame:
    """One row per open transaction and database it touches, with owner, age in minutes and
    labels, oldest first.

    ``transactions`` has ``catalog_at`` (see :func:`in_force`), which finds the
    database's name.  Transactions of system work have no session and no owner;
    codes without a label give NULL.
    """
    touched = transactions.join(database_transactions.select(*K, "transaction_id", "database_id"),
                                [*K, "transaction_id"])
    owners = sessions.select(*K, "session_id", "login_name", "host_name", "program_name").distinct()
    names = _of_catalog(databases, database_id="database_id", database_name="name")
    return touched.join(owners, [*K, "session_id"], "left") \
        .join(names, ["server_name", "catalog_at", "database_id"], "left").select(
            *K, "transaction_id", "database_id", "database_name", "session_id", "login_name",
            "host_name", "program_name", F.col("name").alias("transaction_name"),
            "transaction_begin_time",
            minutes_between("transaction_begin_time", "captured_at").cast("long").alias("duration_minutes"),
            _label("transaction_type", TRANSACTION_TYPES).alias("transaction_type"),
            _label("transaction_state", TRANSACTION_STATES).alias("transaction_state"),
            "is_user_transaction").orderBy("transaction_begin_time")


def oldest_transactions(transactions: DataFrame, n: int = 30) -> DataFrame:
    """Per capture, the ``n`` oldest transactions that are not read-only."""
    rows = transactions.where(F.col("transaction_type") != 2)
    return top_n(rows, list(K), [F.col("transaction_begin_time"), F.col("transaction_id")], n)


def longest_task_waits(waiting_tasks: DataFrame) -> DataFrame:
    """The longest wait of each waiting task per capture, with the page or object it waits for.

    A task can wait for several others at once; ``waits`` counts these.  Equal
    waits go to the lower blocker id.  ``page_id`` is the page of a latch or
    page lock, ``object_id`` the entity that a lock names.
    """
    longest = F.min(F.struct((-F.col("wait_duration_ms")).alias("_order"), F.col("blocking_session_id").isNull(),
                             "blocking_session_id", "wait_type", "resource_description"))
    tasks = waiting_tasks.groupBy(*K, "waiting_task_address", "session_id", "exec_context_id").agg(
        longest.alias("w"), F.count(F.lit(1)).alias("waits"))
    resource = F.col("w.resource_description")
    page = F.when(F.col("w.wait_type").startswith("PAGE"), F.regexp_extract(resource, r"^\d+:\d+:(\d+)", 1)) \
        .when(F.col("w.wait_type").startswith("LCK"), F.regexp_extract(resource, r"\bpageid=(\d+)", 1))
    entity = F.when(F.col("w.wait_type").startswith("LCK"), F.regexp_extract(resource, r"\bassociatedObjectId=(\d+)", 1))
    return tasks.select(*K, "waiting_task_address", "session_id", "exec_context_id", "w.wait_type",
                        (-F.col("w._order")).alias("wait_duration_ms"), "w.blocking_session_id",
                        "w.resource_description", page.try_cast("bigint").alias("page_id"),
                        entity.try_cast("bigint").alias("object_id"), "waits")


def lock_details(locks: DataFrame, partitions: DataFrame, objects: DataFrame, databases: DataFrame,
                 transactions: DataFrame, sessions: DataFrame, connections: DataFrame,
                 sql_texts: DataFrame) -> DataFrame:
    """Every lock with its object, mode, the session's last SQL, login, host and transaction.

    ``locks`` has ``catalog_at`` (see :func:`in_force`): names come from the
    catalog in force at the lock's capture.  Key, page and row locks name a
    partition, which leads to its object; database locks have none.  What isn't
    known is NULL, and no lock is left out.  A session with several open
    transactions shows its oldest.
    """
    catalog = ["server_name", "catalog_at", "database_id"]
    rows = locks.select(
        *K, "catalog_at", F.col("request_session_id").alias("session_id"),
        F.col("resource_database_id").alias("database_id"), F.col("resource_associated_entity_id").alias("entity"),
        "resource_type", "resource_description", "request_mode", "request_status")
    rows = rows.join(_of_catalog(partitions, database_id="database_id", entity="hobt_id", partition_object="object_id"),
                     [*catalog, "entity"], "left") \
        .withColumn("object_id", F.when(F.col("resource_type") == "OBJECT", F.col("entity"))
                    .when(F.col("resource_type") != "DATABASE", F.col("partition_object"))) \
        .join(_of_catalog(objects, database_id="database_id", object_id="object_id", object_name="name"),
              [*catalog, "object_id"], "left") \
        .join(_of_catalog(databases, database_id="database_id", database_name="name"), catalog, "left")
    # What belongs to a session is gathered once per session, not once per lock.
    session = [*K, "session_id"]
    holders = rows.select(*session).distinct()
    oldest = transactions.groupBy(*session).agg(F.min(F.struct(
        "transaction_begin_time", "transaction_id", F.col("name").alias("transaction_name"), "is_user_transaction")).alias("t"))
    last = connections.select(*session, "auth_scheme", F.col("most_recent_sql_handle").alias("sql_handle")) \
        .join(holders, session, "left_semi")
    texts = texts_of_handles(sql_texts, last).withColumnRenamed("text", "last_sql")
    holders = holders.join(sessions.select(*session, "login_name", "host_name").distinct(), session, "left") \
        .join(oldest, session, "left").join(last, session, "left").join(texts, ["server_name", "sql_handle"], "left") \
        .select(*session, "login_name", "host_name", "last_sql", "auth_scheme", "t.*")
    return rows.join(holders, session, "left").select(
        *session, "database_id", "database_name", "object_id", "object_name", "resource_type", "resource_description",
        "request_mode", "request_status", "last_sql", "login_name", "host_name", "transaction_id", "transaction_name",
        "transaction_begin_time", "is_user_transaction", "auth_scheme")
