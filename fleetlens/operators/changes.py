"""What changed on servers between exports, and what differs between replicas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.schemas import K
from fleetlens.sources.exports import CATALOG, SETTINGS
from fleetlens.sources.tables import read_table, table_path

#: Watched lists: the export that holds each, what identifies an item, and its fields.
WATCHED = {
    "configurations": (SETTINGS, ["configuration_id"], ["value", "value_in_use"]),
    "services": (SETTINGS, ["servicename"], ["service_account", "state"]),
    "jobs": (SETTINGS, ["job_id"], ["name", "enabled"]),
    "databases": (CATALOG, ["database_id"], ["name", "state_desc", "recovery_model_desc"]),
    "server_principals": (CATALOG, ["principal_id"], ["name", "sid", "is_disabled"]),
    "server_permissions": (CATALOG, ["grantee_principal_id", "type"], ["state_desc"]),
    "server_role_members": (CATALOG, ["role_principal_id", "member_principal_id"], ["member"]),
    "db_role_members": (CATALOG, ["database_id", "role_principal_id", "member_principal_id"], ["member"]),
}


def _text(name: str) -> Column:
    """A field as text; a membership has no fields but is there."""
    if name == "member":
        return F.lit("true")
    return F.lower(F.hex(name)) if name == "sid" else F.col(name).cast("string")


def change_history(settings_exports: DataFrame, catalog_exports: DataFrame) -> DataFrame:
    """One row per field of a watched item that differs between two exports of a server in a row.

    An absent item has NULL in all fields.  ``item`` joins what identifies it by
    ``/``; values are text.  Each item is compared with its own earlier state, so
    no two catalogs are ever held or joined as a whole.
    """
    exports = {SETTINGS: settings_exports, CATALOG: catalog_exports}
    line = Window.partitionBy("server_name").orderBy("captured_at")
    own = Window.partitionBy("server_name", "item").orderBy("captured_at")
    out = None
    for name, (export, keys, fields) in WATCHED.items():
        times = exports[export].select(*K).distinct().select(
            *K, F.lag("captured_at").over(line).alias("before"), F.lead("captured_at").over(line).alias("after"))
        items = exports[export].select(*K, F.inline(name)).select(
            *K, F.concat_ws("/", *[F.col(k).cast("string") for k in keys]).alias("item"),
            F.array(*map(_text, fields)).alias("now")).distinct()
        seen = items.join(times, list(K)).select(
            "*", F.lag(F.struct("captured_at", "now")).over(own).alias("last"), F.lead("captured_at").over(own).alias("next"))
        nothing = F.lit(None).cast("array<string>")
        came = F.when(F.col("before").isNotNull(), F.struct(
            F.col("before").alias("prev_captured_at"), "captured_at",
            F.when(F.col("last.captured_at") == F.col("before"), F.col("last.now")).alias("old"), F.col("now").alias("new")))
        # Gone from the next export: that is where the change shows.
        went = F.when(F.col("after").isNotNull() & ~F.col("next").eqNullSafe(F.col("after")), F.struct(
            F.col("captured_at").alias("prev_captured_at"), F.col("after").alias("captured_at"), F.col("now").alias("old"),
            nothing.alias("new")))
        changes = seen.select("server_name", "item", F.explode(F.array_compact(F.array(came, went))).alias("c")) \
            .select("server_name", "item", "c.*", F.posexplode(F.array(*map(F.lit, fields))).alias("at", "field")) \
            .select("server_name", "prev_captured_at", "captured_at", F.lit(name).alias("item_type"), "item", "field",
                    F.get("old", F.col("at")).alias("old_value"), F.get("new", F.col("at")).alias("new_value")) \
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        out = changes if out is None else out.unionByName(changes)
    return out


def _latest(export: DataFrame, *names: str) -> DataFrame:
    return export.groupBy("server_name").agg(F.max_by(F.struct(*names), "captured_at").alias("e")).select("server_name", "e.*")


def failover_readiness(servers: DataFrame, settings_exports: DataFrame, catalog_exports: DataFrame) -> DataFrame:
    """Items that differ between the replicas of an availability group, one row per replica.

    Compares options, agent jobs, Windows logins, members of server roles and
    server permissions of the latest exports, by name without case or trailing
    spaces, as ids differ between servers.  A missing item has a NULL value.
    """
    settings = _latest(settings_exports, "configurations", "jobs")
    catalog = _latest(catalog_exports, "server_principals", "server_role_members", "server_permissions")
    replicas = servers.groupBy("server_name").agg(F.max_by("availability_group", "captured_at").alias("availability_group")) \
        .where("availability_group is not null").join(settings.select("server_name"), "server_name", "left_semi") \
        .join(catalog.select("server_name"), "server_name", "left_semi")

    def items(rows: DataFrame, kind: str, names: list[str], value: Column) -> DataFrame:
        item = F.concat_ws(" / ", *[F.lower(F.rtrim(n)) for n in names])
        return rows.select("server_name", F.lit(kind).alias("item_type"), item.alias("item"), value.cast("string").alias("value"))

    def named(name: str) -> DataFrame:
        return principals.select("server_name", F.col("principal_id").alias(f"{name}_principal_id"), F.col("name").alias(name))

    principals = catalog.select("server_name", F.inline("server_principals"))
    members = catalog.select("server_name", F.inline("server_role_members")) \
        .join(named("role"), ["server_name", "role_principal_id"]).join(named("member"), ["server_name", "member_principal_id"])
    permissions = catalog.select("server_name", F.inline("server_permissions")) \
        .join(named("grantee"), ["server_name", "grantee_principal_id"])
    found = items(settings.select("server_name", F.inline("configurations")), "configurations", ["name"], F.col("value_in_use")) \
        .union(items(settings.select("server_name", F.inline("jobs")), "jobs", ["name"], F.col("enabled"))) \
        .union(items(principals.where("type in ('U', 'G')"), "server_principals", ["name"], F.col("is_disabled"))) \
        .union(items(members, "server_role_members", ["role", "member"], F.lit("true"))) \
        .union(items(permissions, "server_permissions", ["grantee", "permission_name"], F.col("state_desc")))
    key = ["availability_group", "item_type", "item"]
    found = found.groupBy("server_name", "item_type", "item").agg(F.min("value").alias("value")).join(replicas, "server_name")
    sizes = replicas.groupBy("availability_group").agg(F.count("*").alias("replicas"))
    differing = found.groupBy(*key).agg(F.count("value").alias("n"), F.min("value").alias("a"), F.max("value").alias("b")) \
        .join(sizes, "availability_group").where("n > 0 and (n < replicas or a <> b)").select(*key)
    return differing.join(replicas, "availability_group").join(found, [*key, "server_name"], "left") \
        .select(*key, "server_name", "value")


def _export(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def change_history_from(spark: SparkSession, root: str) -> DataFrame:
    """Every change of options, services, jobs, databases, logins, memberships and permissions."""
    return change_history(_export(spark, root, SETTINGS), _export(spark, root, CATALOG))


def failover_readiness_from(spark: SparkSession, root: str) -> DataFrame:
    """What a failover would change: differences between the replicas of each availability group."""
    return failover_readiness(read_table(spark, root, "servers"), _export(spark, root, SETTINGS), _export(spark, root, CATALOG))
