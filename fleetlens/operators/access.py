"""Which roles a login really holds, directly or through other roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.exports import CATALOG
from fleetlens.sources.tables import checkpoint_root, table_path

# Server-level memberships stand beside those of databases, whose ids start at 1.
SERVER_SCOPE = 0
SCOPE = ("server_name", "scope")


def reachable_roles(memberships: DataFrame) -> DataFrame:
    """Every role that holds members, with the roles it reaches and the fewest memberships to each.

    ``memberships`` has ``server_name, scope, member, role``.  Each step joins the
    paths found so far end to end, so their length doubles; cycles add no shorter
    path and end the search.  Ordinary members aren't part of it, only roles.
    """
    checkpoint_root(memberships.sparkSession)
    parents = memberships.select(*SCOPE, F.col("role").alias("member")).distinct()
    paths = memberships.join(parents, [*SCOPE, "member"], "left_semi").select(
        *SCOPE, F.col("member").alias("start"), "role", F.lit(1).alias("length")).distinct().checkpoint()
    found = None
    while True:
        now = paths.agg(F.count("*"), F.sum("length")).first()
        if now == found or now[0] == 0:
            return paths
        found = now
        onward = paths.select(*SCOPE, F.col("start").alias("role"), F.col("role").alias("next"),
                              F.col("length").alias("more"))
        joined = paths.join(onward, [*SCOPE, "role"]).select(
            *SCOPE, "start", F.col("next").alias("role"), (F.col("length") + F.col("more")).alias("length"))
        paths = paths.union(joined).groupBy(*SCOPE, "start", "role").agg(F.min("length").alias("length")).checkpoint()


def effective_access(catalog_exports: DataFrame) -> DataFrame:
    """Every server and database role each login reaches, with the fewest memberships in between.

    Uses each server's latest capture that lists logins.  Server roles have no
    ``database_id``; in a database the login acts as the users with its SID.  A
    membership in an unknown role leads onward, but that role gives no row.
    """
    lists = ("server_principals", "server_role_members", "db_principals", "db_role_members")
    latest = catalog_exports.where(F.size("server_principals") > 0).groupBy("server_name").agg(
        F.max_by(F.struct(*lists), "captured_at").alias("c")).select("server_name", "c.*")
    principals, server_members, users, db_members = (latest.select("server_name", F.inline(name)) for name in lists)
    logins = principals.where(F.col("type").isin("S", "U", "G")).select(
        "server_name", F.col("principal_id").alias("login_id"), F.col("name").alias("login"), "sid")
    scope = F.lit(SERVER_SCOPE).cast("long")
    acts_as = logins.select("server_name", scope.alias("scope"), "login_id", "login",
                            F.col("login_id").alias("member")).unionByName(
        users.where(F.col("type") != "R").join(logins, ["server_name", "sid"]).select(
            "server_name", F.col("database_id").alias("scope"), "login_id", "login",
            F.col("principal_id").alias("member")))
    ids = (F.col("member_principal_id").alias("member"), F.col("role_principal_id").alias("role"))
    memberships = server_members.select("server_name", scope.alias("scope"), *ids).unionByName(
        db_members.select("server_name", F.col("database_id").alias("scope"), *ids))
    role = (F.col("principal_id").alias("role"), F.col("name").alias("role_name"))
    roles = principals.where("type = 'R'").select("server_name", scope.alias("scope"), *role).unionByName(
        users.where("type = 'R'").select("server_name", F.col("database_id").alias("scope"), *role))
    direct = acts_as.join(memberships, [*SCOPE, "member"]).drop("member")
    inherited = direct.withColumnRenamed("role", "start").join(reachable_roles(memberships), [*SCOPE, "start"])
    who = [*SCOPE, "login_id", "login", "role"]
    held = direct.select(*who, F.lit(1).alias("depth")).unionByName(
        inherited.select(*who, (F.col("length") + 1).alias("depth")))
    return held.groupBy(*who).agg(F.min("depth").alias("depth")).join(roles, [*SCOPE, "role"]).select(
        "server_name", "login_id", "login", F.nullif("scope", scope).alias("database_id"),
        F.col("role").alias("role_id"), "role_name", "depth")


def effective_access_from(spark: SparkSession, root: str) -> DataFrame:
    return effective_access(spark.read.parquet(table_path(root, CATALOG)))


#: What each fixed database role grants on its whole database.
FIXED_ROLES = {"db_datareader": ["SELECT"], "db_datawriter": ["INSERT", "UPDATE", "DELETE"],
               "db_owner": ["SELECT", "INSERT", "UPDATE", "DELETE", "EXECUTE"]}
PERMISSIONS = FIXED_ROLES["db_owner"]


def object_access(catalog_exports: DataFrame) -> DataFrame:
    """Which database user may read, change or run which object, at each server's latest capture.

    Permissions reach a user directly or through roles, and hold for an object, its
    schema or the whole database; one denial at any level outweighs all grants.
    Whole-database and schema grants meet the objects only after denials have been
    gathered per user, so each user, object and permission is compared once.
    """
    names = ("server_principals", "schemas", "objects", "db_principals", "db_role_members", "db_permissions")
    latest = catalog_exports.groupBy("server_name").agg(
        F.max_by(F.struct(*names), "captured_at").alias("c")).select("server_name", "c.*")
    logins, schemas, objects, principals, members, permissions = (latest.select("server_name", F.inline(n)) for n in names)
    scope = F.col("database_id").alias("scope")
    users = principals.where("type <> 'R'").select("server_name", scope, F.col("principal_id").alias("user_id"),
                                                   F.col("name").alias("user_name"), "sid")
    memberships = members.select("server_name", scope, F.col("member_principal_id").alias("member"),
                                 F.col("role_principal_id").alias("role"))
    direct = users.select(*SCOPE, "user_id").join(memberships.withColumnRenamed("member", "user_id"), [*SCOPE, "user_id"])
    through = direct.withColumnRenamed("role", "start").join(reachable_roles(memberships), [*SCOPE, "start"])
    acts_as = users.select(*SCOPE, "user_id", F.col("user_id").alias("holder")).union(
        direct.select(*SCOPE, "user_id", "role")).union(through.select(*SCOPE, "user_id", "role")).distinct()
    fixed = F.create_map(*[x for role, held in FIXED_ROLES.items() for x in (F.lit(role), F.array(*map(F.lit, held)))])
    given = permissions.where(F.col("permission_name").isin(PERMISSIONS) & (
        F.col("class").isin(0, 3) | (F.col("class") == 1) & (F.col("minor_id") == 0))).select(
            "server_name", scope, F.col("grantee_principal_id").alias("holder"), "class",
            F.when(F.col("class") == 0, 0).otherwise(F.col("major_id")).alias("target"), "permission_name",
            (F.col("state_desc") == "DENY").alias("denied")) \
        .where("denied is not null").unionByName(principals.where("type = 'R'").select(
            "server_name", scope, F.col("principal_id").alias("holder"), F.lit(0).alias("class"), F.lit(0).cast("long").alias("target"),
            F.explode(fixed[F.col("name")]).alias("permission_name"), F.lit(False).alias("denied")))
    held = acts_as.join(given, [*SCOPE, "holder"]).groupBy(*SCOPE, "user_id", "class", "target", "permission_name") \
        .agg(F.max("denied").alias("denied"))
    things = objects.select("server_name", scope, "object_id", "schema_id", F.col("name").alias("object_name"),
                            (F.col("type") == "P").alias("runs")).join(
        schemas.select("server_name", scope, "schema_id", F.col("name").alias("schema_name")), [*SCOPE, "schema_id"], "left")
    levels = things.select("*", F.explode(F.array(
        F.struct(F.lit(0).alias("class"), F.lit(0).cast("long").alias("target")),
        F.struct(F.lit(3).alias("class"), F.col("schema_id").alias("target")),
        F.struct(F.lit(1).alias("class"), F.col("object_id").alias("target")))).alias("l")).select("*", "l.*").drop("l")
    allowed = held.join(levels, [*SCOPE, "class", "target"]).where((F.col("permission_name") == "EXECUTE") == F.col("runs")) \
        .groupBy(*SCOPE, "user_id", "object_id", "schema_name", "object_name", "permission_name") \
        .agg(F.max("denied").alias("denied")).where("not denied")
    owners = logins.where("type <> 'R'").groupBy("server_name", "sid").agg(F.min("name").alias("login"))
    return allowed.join(users.join(owners, ["server_name", "sid"], "left"), [*SCOPE, "user_id"]).select(
        "server_name", F.col("scope").alias("database_id"), "user_id", "user_name", "login", "object_id", "schema_name",
        "object_name", "permission_name")


def object_access_from(spark: SparkSession, root: str) -> DataFrame:
    """The access review of every server's users and objects."""
    return object_access(spark.read.parquet(table_path(root, CATALOG)))
