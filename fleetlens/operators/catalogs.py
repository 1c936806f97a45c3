"""Security and configuration audits over exported catalog tables.

Catalog tables carry one copy per database, with a ``database_id`` column;
all joins include the server and the database.  Plans are tables of
statements for a person to review; nothing is executed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import hex0x, quote_literal, quote_name

DB = ("server_name", "database_id")

# Server options whose configured and running values matter for security.
SENSITIVE_OPTIONS = (
    "Ad Hoc Distributed Queries", "clr enabled", "clr strict security",
    "cross db ownership chaining", "Database Mail XPs", "default trace enabled",
    "Ole Automation Procedures", "remote access", "remote admin connections",
    "scan for startup procs", "xp_cmdshell",
)

SYSTEM_DATABASES = ("master", "msdb", "tempdb")


def orphaned_users(db_principals: DataFrame, server_principals: DataFrame,
                   databases: DataFrame) -> DataFrame:
    """Database users with instance or Windows authentication whose SID matches no login."""
    users = db_principals.where(F.upper("authentication_type_desc").isin("INSTANCE", "WINDOWS"))
    logins = server_principals.select("server_name", "sid")
    out = users.join(logins, ["server_name", "sid"], "left_anti")
    names = databases.select(*DB, F.col("name").alias("database_name"))
    return out.join(names, list(DB), "left").select(
        *DB, "database_name", F.col("name").alias("user_name"), "type_desc",
        "authentication_type_desc", hex0x("sid").alias("sid"))


def user_role_logins(db_principals: DataFrame, db_role_members: DataFrame,
                     server_principals: DataFrame, databases: DataFrame) -> DataFrame:
    """Every non-role database principal with each direct role and its mapped login."""
    users = db_principals.where(F.col("type") != "R").select(
        *DB, "principal_id", F.col("name").alias("user_name"), "type_desc", "sid")
    roles = db_principals.where(F.col("type") == "R").select(
        *DB, F.col("principal_id").alias("role_principal_id"), F.col("name").alias("role_name"))
    members = db_role_members.select(*DB, "role_principal_id",
                                     F.col("member_principal_id").alias("principal_id"))
    logins = server_principals.select("server_name", "sid", F.col("name").alias("login_name"))
    out = users.join(members, [*DB, "principal_id"], "left") \
        .join(roles, [*DB, "role_principal_id"], "left").join(logins, ["server_name", "sid"], "left")
    names = databases.select(*DB, F.col("name").alias("database_name"))
    return out.join(names, list(DB), "left").select(
        *DB, "database_name", "user_name", "type_desc", "role_name", "login_name")


def guest_access(db_principals: DataFrame, databases: DataFrame) -> DataFrame:
    """The guest user's access flag in every database except master, msdb and tempdb."""
    guest = db_principals.where(F.col("name") == "guest").select(*DB, "hasdbaccess")
    dbs = databases.where(~F.col("name").isin(list(SYSTEM_DATABASES))).select(
        *DB, F.col("name").alias("database_name"))
    return dbs.join(guest, list(DB)).select(*DB, "database_name",
                                            F.col("hasdbaccess").alias("guest_has_access"))


def assembly_inventory(assemblies: DataFrame, db_principals: DataFrame,
                       databases: DataFrame) -> DataFrame:
    """CLR assemblies per database with owner, CLR name and permission set."""
    owners = db_principals.select(*DB, "principal_id", F.col("name").alias("owner"))
    dbs = databases.select(*DB, F.col("name").alias("database_name"))
    return dbs.join(assemblies, list(DB)).join(owners, [*DB, "principal_id"], "left").select(
        *DB, "database_name", F.col("name").alias("assembly_name"), "clr_name",
        "permission_set_desc", "owner")


def sensitive_settings(configurations: DataFrame,
                       names: Iterable[str] = SENSITIVE_OPTIONS) -> DataFrame:
    """Configured and running values of security-relevant options."""
    return configurations.where(F.col("name").isin(list(names))).select(
        "server_name", "name", "description", F.col("value").alias("configured_value"),
        "value_in_use", "is_dynamic", "is_advanced", "configuration_id") \
        .orderBy("server_name", "name")


def service_account_audit(services: DataFrame, servers: DataFrame) -> DataFrame:
    """First matching account rule per engine, agent and full-text launcher service, else OK.

    Clustered or Always On servers need managed service accounts
    (``domain\\name$``) for engine and agent; standalone servers need that or
    the service's virtual account, which differs between default and named
    instances.  Names match without case.
    """
    srv = servers.groupBy("server_name").agg(F.max_by(F.struct(
        "is_clustered", "is_hadr_enabled", "instance_name"), "captured_at").alias("_s")) \
        .select("server_name", "_s.*")
    rows = services.join(srv, "server_name", "left")
    name, acct = F.col("servicename"), F.col("service_account")
    engine = name.ilike("SQL Server (%)")
    agent = name.ilike("SQL Server Agent (%)")
    managed = acct.rlike(r"\\[^\\]*\$$")
    ha = F.coalesce(F.col("is_clustered"), F.lit(False)) | F.coalesce(F.col("is_hadr_enabled"),
                                                                     F.lit(False))
    named = F.col("instance_name").isNotNull() & (F.upper("instance_name") != "MSSQLSERVER")
    up = F.upper(acct)
    action = (
        F.when((engine | agent) & ~managed & ha, "use a group managed service account")
        .when(engine & ~managed & ~ha & ~named & (up != "NT SERVICE\\MSSQLSERVER"),
              "use NT SERVICE\\MSSQLSERVER")
        .when(agent & ~managed & ~ha & ~named & (up != "NT SERVICE\\SQLSERVERAGENT"),
              "use NT SERVICE\\SQLSERVERAGENT")
        .when(engine & ~managed & ~ha & named & ~up.startswith("NT SERVICE\\MSSQL$"),
              F.concat(F.lit("use NT SERVICE\\MSSQL$"), F.col("instance_name")))
        .when(agent & ~managed & ~ha & named & ~up.startswith("NT SERVICE\\SQLAGENT$"),
              F.concat(F.lit("use NT SERVICE\\SQLAGENT$"), F.col("instance_name")))
        .when(name.ilike("SQL Full-text Filter Daemon Launcher (%)")
              & (up != "NT SERVICE\\MSSQLFDLAUNCHER"), "use NT SERVICE\\MSSQLFDLauncher")
        .otherwise("OK"))
    return rows.select("server_name", "is_clustered", "is_hadr_enabled", "servicename",
                       "service_account", action.alias("action"))


def stopped_services(services: DataFrame, account_pattern: str) -> DataFrame:
    """Services across the fleet that run under an account matching the pattern and are not running."""
    return services.where(F.col("service_account").rlike("(?i)" + account_pattern)
                          & ~F.coalesce(F.col("state").rlike("(?i)^running$"), F.lit(False)))


# Registry values read per instance: (key path suffix, value name) -> setting.
REGISTRY_SETTINGS = {
    ("SuperSocketNetLib\\Tcp", "Enabled"): "tcp_enabled",
    ("SuperSocketNetLib\\Np", "Enabled"): "named_pipes_enabled",
    ("SuperSocketNetLib\\Sm", "Enabled"): "shared_memory_enabled",
    ("SuperSocketNetLib\\Np", "PipeName"): "pipe_name",
    ("SuperSocketNetLib\\Tcp\\IPAll", "TcpPort"): "tcp_port",
    ("SuperSocketNetLib\\Tcp\\IPAll", "TcpDynamicPorts"): "tcp_dynamic_ports",
    ("SuperSocketNetLib", "HideInstance"): "hide_instance",
    ("MSSQLServer", "NumErrorLogs"): "error_log_count",
    ("MSSQLServer", "ErrorLogSizeInKb"): "error_log_size_kb",
    ("MSSQLServer\\Parameters", "SQLArg1"): "error_log_path",
}


def instance_settings(registry_values: DataFrame) -> DataFrame:
    """Exported registry values as one row per server (values stay text).

    A missing error-log count is 6 and a missing error-log size is ``Unlimited``.
    """
    mapping = F.create_map(*[x for (path, value), col in REGISTRY_SETTINGS.items()
                             for x in (F.lit(f"{path}|{value}".lower()), F.lit(col))])
    suffix = F.regexp_extract(F.regexp_replace(F.lower("key_path"), r"\\+$", ""),
                              r"(supersocketnetlib(\\[a-z]+)*|mssqlserver(\\parameters)?)$", 1)
    keyed = registry_values.withColumn(
        "setting", mapping[F.concat(suffix, F.lit("|"), F.lower("value_name"))])
    wide = keyed.where(F.col("setting").isNotNull()).groupBy("server_name").pivot(
        "setting", sorted(REGISTRY_SETTINGS.values())).agg(F.first("value"))
    return wide.withColumn("error_log_count", F.coalesce("error_log_count", F.lit("6"))) \
        .withColumn("error_log_size_kb", F.coalesce("error_log_size_kb", F.lit("Unlimited"))) \
        .withColumn("error_log_path", F.regexp_replace("error_log_path", r"^-e", ""))


def job_toggle_plan(jobs: DataFrame) -> DataFrame:
    """A disable and an enable statement for each enabled agent job (quotes doubled)."""
    enabled = jobs.where(F.col("enabled"))

    def call(flag: int) -> F.Column:
        return F.concat(F.lit("EXEC msdb.dbo.sp_update_job @job_name = N'"),
                        quote_literal("name"), F.lit(f"', @enabled = {flag};"))

    return enabled.select("server_name", F.col("name").alias("job_name"),
                          call(0).alias("disable_statement"), call(1).alias("enable_statement"))


def _grant(target: F.Column, grantee: str) -> F.Column:
    """A permission as a statement; the option to grant it on stands at the end."""
    onward = F.col("state_desc") == "GRANT_WITH_GRANT_OPTION"
    return F.concat(F.when(onward, "GRANT").otherwise(F.col("state_desc")), F.lit(" "), "permission_name", target,
                    F.lit(" TO ["), quote_name(grantee), F.when(onward, "] WITH GRANT OPTION;").otherwise("];"))


def login_permissions(server_principals: DataFrame, server_role_members: DataFrame,
                      server_permissions: DataFrame, db_principals: DataFrame,
                      db_role_members: DataFrame, db_permissions: DataFrame,
                      databases: DataFrame, objects: DataFrame, schemas: DataFrame,
                      login: str | None = None) -> DataFrame:
    """Direct grants of every login, as statement lines grouped into sections.

    Server roles, server permissions other than CONNECT SQL, and in every
    online user database: the mapped user (matched by name), its roles,
    database permissions and object or schema permissions.
    """
    logins = server_principals.where(F.col("type").isin("S", "U", "G"))
    if login is not None:
        logins = logins.where(F.lower("name") == login.lower())
    lg = logins.select("server_name", F.col("principal_id").alias("member_principal_id"),
                       F.col("name").alias("login"))
    roles = server_principals.select("server_name", F.col("principal_id").alias("role_principal_id"),
                                     F.col("name").alias("role"))
    srv_roles = server_role_members.join(lg, ["server_name", "member_principal_id"]) \
        .join(roles, ["server_name", "role_principal_id"]).select(
        "server_name", "login", F.lit(1).alias("section"), F.lit("").alias("database_name"),
        F.concat(F.lit("ALTER SERVER ROLE ["), quote_name("role"), F.lit("] ADD MEMBER ["),
                 quote_name("login"), F.lit("];")).alias("line"))
    perms = server_permissions.where(F.col("type") != "COSQ").join(
        lg.withColumnRenamed("member_principal_id", "grantee_principal_id"),
        ["server_name", "grantee_principal_id"]).select(
        "server_name", "login", F.lit(2).alias("section"), F.lit("").alias("database_name"),
        _grant(F.lit(""), "login").alias("line"))
    online = databases.where((F.col("database_id") > 4) & (F.col("state") == 0)).select(
        *DB, F.col("name").alias("database_name"))
    names = lg.select("server_name", "login", F.lower("login").alias("_n"))
    users = db_principals.where(F.col("type").isin("S", "U", "G")).join(online, list(DB)) \
        .withColumn("_n", F.lower("name")).join(names, ["server_name", "_n"]).select(
        *DB, "database_name", "login", F.col("principal_id").alias("user_id"),
        F.col("name").alias("user_name"))
    create_user = users.select("server_name", "login", F.lit(3).alias("section"), "database_name",
                               F.concat(F.lit("USE ["), quote_name("database_name"),
                                        F.lit("]; CREATE USER ["), quote_name("user_name"),
                                        F.lit("] FOR LOGIN ["), quote_name("login"),
                                        F.lit("];")).alias("line"))
    droles = db_principals.where(F.col("type") == "R").select(
        *DB, F.col("principal_id").alias("role_principal_id"), F.col("name").alias("role"))
    db_roles = db_role_members.join(users.withColumnRenamed("user_id", "member_principal_id"),
                                    [*DB, "member_principal_id"]) \
        .join(droles, [*DB, "role_principal_id"]).select(
        "server_name", "login", F.lit(4).alias("section"), "database_name",
        F.concat(F.lit("USE ["), quote_name("database_name"), F.lit("]; ALTER ROLE ["),
                 quote_name("role"), F.lit("] ADD MEMBER ["), quote_name("user_name"),
                 F.lit("];")).alias("line"))
    grants = db_permissions.join(users.withColumnRenamed("user_id", "grantee_principal_id"),
                                 [*DB, "grantee_principal_id"])
    obj = objects.select(*DB, F.col("object_id").alias("major_id"), "schema_id",
                         F.col("name").alias("object_name"))
    sch = schemas.select(*DB, "schema_id", F.col("name").alias("schema_name"))
    g1 = grants.where(F.col("class") == 1).join(obj, [*DB, "major_id"], "left") \
        .join(sch, [*DB, "schema_id"], "left").withColumn(
        "target", F.concat(F.lit(" ON ["), quote_name("schema_name"), F.lit("].["),
                           quote_name("object_name"), F.lit("]")))
    g3 = grants.where(F.col("class") == 3).join(
        sch.withColumnRenamed("schema_id", "major_id"), [*DB, "major_id"], "left").withColumn(
        "target", F.concat(F.lit(" ON SCHEMA::["), quote_name("schema_name"), F.lit("]")))
    g0 = grants.where(F.col("class") == 0).withColumn("target", F.lit(""))
    db_grants = None
    for part in (g0, g1, g3):
        p = part.select("server_name", "login", F.lit(5).alias("section"), "database_name",
                        F.concat(F.lit("USE ["), quote_name("database_name"), F.lit("]; "),
                                 _grant(F.col("target"), "user_name")).alias("line"))
        db_grants = p if db_grants is None else db_grants.unionByName(p)
    out = srv_roles
    for part in (perms, create_user, db_roles, db_grants):
        out = out.unionByName(part)
    return out.where(F.col("line").isNotNull()).dropDuplicates()
