"""Login synchronisation plans built from :func:`fleetlens.operators.security.login_drift`.

For every local login the source is the newest peer (latest peer modify
date, ties to the smallest peer server name).  A local login is only changed
when that peer changed it later.  A comparison involving NULL counts as no
difference.  In statements ``]`` in names is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import hex0x, quote_name
from fleetlens.operators.security import login_drift, normalized
from fleetlens.sources.tables import new_run_path, read_table, stable_name, work_dir


def _newest_peer(drift: DataFrame) -> DataFrame:
    w = Window.partitionBy("server_name", "_norm").orderBy(
        F.col("peer_modify_date").desc(), F.col("peer_server"))
    return drift.withColumn("_norm", normalized("peer_login")) \
        .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _differs(a: str, b: str) -> F.Column:
    return F.coalesce(F.col(a) != F.col(b), F.lit(False))


def _on_off(col: str) -> F.Column:
    return F.when(F.col(col), "ON").otherwise("OFF")


def _local_source(drift: DataFrame) -> DataFrame:
    src = _newest_peer(drift.where(F.col("local_login").isNotNull()))
    return src.where(F.coalesce(F.col("local_modify_date") < F.col("peer_modify_date"),
                                F.lit(False)))


def login_password_plan(drift: DataFrame) -> DataFrame:
    """Password and policy changes that bring each local login in line with its newest peer."""
    src = _local_source(drift).where(
        _differs("peer_hash", "local_hash") | _differs("peer_policy", "local_policy")
        | _differs("peer_expiration", "local_expiration"))
    name = quote_name("local_login")
    stmt = F.concat(
        F.lit("ALTER LOGIN ["), name, F.lit("] WITH CHECK_EXPIRATION = OFF, CHECK_POLICY = OFF; "),
        F.lit("ALTER LOGIN ["), name, F.lit("] WITH PASSWORD = "), F.col("peer_hash"),
        F.lit(" HASHED; ALTER LOGIN ["), name, F.lit("] WITH CHECK_EXPIRATION = "),
        _on_off("peer_expiration"), F.lit(", CHECK_POLICY = "), _on_off("peer_policy"), F.lit(";"))
    return src.select("server_name", F.col("local_login").alias("login"),
                      F.col("peer_server").alias("source_peer"), "peer_hash", "peer_policy",
                      "peer_expiration", "peer_modify_date", stmt.alias("statement"))


def login_state_plan(drift: DataFrame) -> DataFrame:
    """Enable or disable actions that copy the newest peer's login state to the local login."""
    src = _local_source(drift).where(_differs("peer_disabled", "local_disabled"))
    stmt = F.concat(F.lit("ALTER LOGIN ["), quote_name("local_login"), F.lit("] "),
                    F.when(F.col("peer_disabled"), "DISABLE").otherwise("ENABLE"), F.lit(";"))
    return src.select("server_name", F.col("local_login").alias("login"),
                      F.col("peer_server").alias("source_peer"),
                      F.col("peer_disabled").alias("disable"), stmt.alias("statement"))


def login_create_plan(drift: DataFrame) -> DataFrame:
    """Create actions, keeping SID, hash and policy flags, for logins that exist only on peers."""
    src = _newest_peer(drift.where(F.col("local_login").isNull()))
    stmt = F.concat(
        F.lit("CREATE LOGIN ["), quote_name("peer_login"), F.lit("] WITH PASSWORD = "),
        F.col("peer_hash"), F.lit(" HASHED, SID = "), F.col("peer_sid"),
        F.lit(", DEFAULT_DATABASE = [master], DEFAULT_LANGUAGE = [us_english], "
              "CHECK_EXPIRATION = "), _on_off("peer_expiration"), F.lit(", CHECK_POLICY = "),
        _on_off("peer_policy"), F.lit(";"))
    return src.select("server_name", F.col("peer_login").alias("login"),
                      F.col("peer_server").alias("source_peer"), "peer_sid",
                      stmt.alias("statement"))


def login_sync_plan(drift: DataFrame, step_id: int = 0) -> DataFrame:
    """One ordered plan per server: password/policy (step 1), state (2), creates (3).

    ``step_id`` 0 keeps all steps, otherwise only that one.  ``seq`` numbers a
    server's actions by step, then login in code-point order.
    """
    parts = [(1, login_password_plan), (2, login_state_plan), (3, login_create_plan)]
    plan = None
    for step, build in parts:
        if step_id not in (0, step):
            continue
        p = build(drift).select("server_name", F.lit(step).alias("step"), "login", "source_peer",
                                "statement")
        plan = p if plan is None else plan.unionByName(p)
    w = Window.partitionBy("server_name").orderBy("step", F.col("login").cast("binary"))
    return plan.withColumn("seq", F.row_number().over(w)).select(
        "server_name", "seq", "step", "login", "source_peer", "statement")


def login_sync(spark: SparkSession, sql_logins: DataFrame, servers: DataFrame, plan_path: str,
               step_id: int = 0) -> DataFrame:
    """The whole synchronisation job: compare every replica with its peers and write the plan.

    Every run writes a new version of the plan below ``plan_path``
    (``run=<time>-<id>``).  The newest is the current plan, which
    :func:`fleetlens.sources.tables.read_current` reads; older ones stay for audit.  A rerun over the same input writes the same
    rows.  No statement is executed.
    """
    out = new_run_path(plan_path)
    login_sync_plan(login_drift(sql_logins, servers), step_id).write.parquet(out)
    return spark.read.parquet(out)


def _drift(spark, root):
    return login_drift(read_table(spark, root, "sql_logins"), read_table(spark, root, "servers"))


def login_password_plan_from(spark: SparkSession, root: str) -> DataFrame:
    return login_password_plan(_drift(spark, root))


def login_state_plan_from(spark: SparkSession, root: str) -> DataFrame:
    return login_state_plan(_drift(spark, root))


def login_create_plan_from(spark: SparkSession, root: str) -> DataFrame:
    return login_create_plan(_drift(spark, root))


def login_sync_from(spark: SparkSession, root: str) -> DataFrame:
    return login_sync(spark, read_table(spark, root, "sql_logins"),
                      read_table(spark, root, "servers"),
                      work_dir(spark, stable_name("login_sync", root)))


# Accounts audited by default: the built-in administrator.
ADMIN_ACCOUNTS = ("sa",)


def admin_login_audit(sql_logins: DataFrame, accounts=ADMIN_ACCOUNTS) -> DataFrame:
    """For each server and listed account, the action due or why it is skipped.

    Uses each server's latest login capture.  An enabled account is due for a
    password rotation; a disabled one is skipped; a missing one is reported
    absent.  Names match without case.  The account list is expanded per
    server as an array, so no join with the list is needed.
    """
    latest = sql_logins.groupBy("server_name").agg(F.max("captured_at").alias("captured_at"))
    current = sql_logins.join(latest, ["server_name", "captured_at"], "left_semi")
    wanted = latest.select("server_name", F.explode(F.array(
        *[F.lit(a) for a in accounts])).alias("account"))
    found = current.select("server_name", normalized("name").alias("_n"), "name", "is_disabled",
                           "create_date", "modify_date").dropDuplicates(["server_name", "_n"])
    out = wanted.join(found, (wanted.server_name == found.server_name)
                      & (normalized(wanted.account) == found._n), "left").drop(found.server_name)
    action = (F.when(F.col("name").isNull(), "skip: absent")
              .when(F.col("is_disabled"), "skip: already disabled")
              .otherwise("rotate password"))
    return out.select("server_name", "account", F.col("name").alias("login_name"), "is_disabled",
                      "create_date", "modify_date", action.alias("action"))


def permission_scripts(sql_logins: DataFrame, grants: DataFrame | None = None) -> DataFrame:
    """One ordered create-and-grant script per login of each server's latest capture.

    The script re-creates a SQL login with its hash and SID and a Windows login or
    group by its name, disables it if it is disabled, then lists its grants (``grants``: ``server_name, login,
    section, database_name, line``) with databases in name order.  Lines are
    ordered in one array sort per login, which is bounded by that login's grants.
    """
    latest = sql_logins.groupBy("server_name").agg(F.max("captured_at").alias("captured_at"))
    cur = sql_logins.join(latest, ["server_name", "captured_at"], "left_semi").where(
        F.col("type").isin("S", "U", "G") & ~F.col("name").startswith("##"))
    name = quote_name("name")
    create = F.concat(F.lit("CREATE LOGIN ["), name, F.lit("] WITH PASSWORD = "),
                      F.coalesce(hex0x("password_hash"), F.lit("NULL")), F.lit(" HASHED, SID = "),
                      hex0x("sid"), F.lit(", CHECK_EXPIRATION = "), _on_off("is_expiration_checked"),
                      F.lit(", CHECK_POLICY = "), _on_off("is_policy_checked"), F.lit(";"))
    create = F.when(F.col("type") == "S", create).otherwise(
        F.concat(F.lit("CREATE LOGIN ["), name, F.lit("] FROM WINDOWS;")))
    header = F.concat(F.lit("-- Login: "), F.col("name"), F.lit(" (scripted from capture "),
                      F.date_format("captured_at", "yyyy-MM-dd HH:mm:ss"), F.lit(")"))
    def line(section: int, text: F.Column) -> F.Column:
        return F.struct(F.lit(section).alias("section"), F.lit("").alias("database_name"),
                        F.lit(0).alias("n"), text.alias("line"))

    disable = F.when(F.col("is_disabled"),
                     F.concat(F.lit("ALTER LOGIN ["), name, F.lit("] DISABLE;")))
    lines = cur.select("server_name", F.col("name").alias("login"), F.explode(F.array(
        line(0, header), line(1, create), line(2, disable))).alias("l"))
    lines = lines.select("server_name", "login", "l.*").where(F.col("line").isNotNull())
    if grants is not None:
        g = grants.select("server_name", "login", (F.col("section") + 3).alias("section"),
                          "database_name", F.lit(0).alias("n"), "line")
        lines = lines.unionByName(g.join(cur.select("server_name", F.col("name").alias("login")),
                                         ["server_name", "login"], "left_semi"))
    return lines.groupBy("server_name", "login").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("section", "database_name", "n", "line"))),
        lambda x: x["line"]), "\n").alias("script"))


def admin_login_audit_from(spark: SparkSession, root: str) -> DataFrame:
    return admin_login_audit(read_table(spark, root, "sql_logins"))
