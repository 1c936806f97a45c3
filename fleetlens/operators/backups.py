"""Backup history: recent backups, last full backups, restore chains and chain breaks.

LSNs are exact 25-digit decimals (``decimal(25,0)``): they overflow a long and
lose digits in a double, so they are only ever compared and subtracted as
decimals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import div_half_up, idiv, quote_literal, quote_name, top_n
from fleetlens.functions.shipping import ship_by_value
from fleetlens.sources.tables import read_table

ship_by_value(__name__)

DB = ("server_name", "database_name")

# Labels of the backup type codes.
BACKUP_TYPES = {"D": "Full", "I": "Differential", "L": "Transaction Log"}


def _duration_ms() -> F.Column:
    return F.expr("timestampdiff(MILLISECOND, backup_start_date, backup_finish_date)")


def _type_label(col: str = "type") -> F.Column:
    label = F.lit(None).cast("string")
    for code, name in BACKUP_TYPES.items():
        label = F.when(F.col(col) == code, name).otherwise(label)
    return label


def backup_history(backup_sets: DataFrame, backup_media: DataFrame,
                   types: Sequence[str] = ("D", "I", "L"), n: int = 100) -> DataFrame:
    """The newest ``n`` backup-and-device rows of each server.

    One row per media family; ordered newest start first, then earliest
    finish, backup id and family.  ``time_taken`` shows the duration modulo
    24 h as ``HH:mm:ss.fff``; ``duration_ms`` keeps the full length.
    """
    rows = backup_sets.where(F.col("type").isin(list(types))).join(
        backup_media.select("server_name", "media_set_id", "family_sequence_number",
                            "physical_device_name"), ["server_name", "media_set_id"])
    ranked = top_n(rows, ["server_name"],
                   [F.col("backup_start_date").desc(), F.col("backup_finish_date"),
                    F.col("backup_set_id"), F.col("family_sequence_number")], n, "_rn")
    ms = _duration_ms()
    day_ms = F.pmod(ms, F.lit(86_400_000))
    taken = F.format_string("%02d:%02d:%02d.%03d", idiv(day_ms, F.lit(3_600_000)),
                            idiv(day_ms % 3_600_000, F.lit(60_000)),
                            idiv(day_ms % 60_000, F.lit(1000)), day_ms % 1000)
    return ranked.select(
        "server_name", "database_name", "recovery_model", "physical_device_name",
        "family_sequence_number", "backup_set_id",
        idiv("backup_size", F.lit(1_000_000)).cast("long").alias("size_mb"),
        taken.alias("time_taken"), ms.alias("duration_ms"), "backup_start_date",
        "backup_finish_date", _type_label().alias("backup_type"), "is_copy_only")


def last_full_backup(backup_sets: DataFrame) -> DataFrame:
    """Per database: latest start and latest finish of full backups, each taken on its own."""
    return backup_sets.where(F.col("type") == "D").groupBy(*DB).agg(
        F.max("backup_start_date").alias("last_backup_start_date"),
        F.max("backup_finish_date").alias("last_backup_finish_date"))


def nth_full_backup(backup_sets: DataFrame, offset: int = 1) -> DataFrame:
    """Per database, the full backup ``offset`` places back (0 is the newest).

    Candidates are full backups taken in FULL recovery that are not
    copy-only, ordered newest first (ties: higher backup id first).
    """
    fulls = backup_sets.where((F.col("type") == "D") & (F.col("recovery_model") == "FULL")
                              & ~F.col("is_copy_only"))
    w = Window.partitionBy(*DB).orderBy(F.col("backup_start_date").desc(),
                                        F.col("backup_set_id").desc())
    picked = fulls.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == offset + 1)
    return picked.select(
        *DB, "backup_set_id",
        F.col("backup_start_date").alias("full_backup_start_date"),
        F.col("backup_finish_date").alias("full_backup_finish_date"),
        F.col("first_lsn").alias("full_backup_first_lsn"),
        F.col("last_lsn").alias("full_backup_last_lsn"))


def device_list(backup_media: DataFrame) -> DataFrame:
    """Per media set, its devices as ``DISK = N'path'`` in family order, joined by ', '.

    A media set has at most a few dozen families, so collecting them per set is bounded.
    """
    item = F.struct("family_sequence_number",
                    F.concat(F.lit("DISK = N'"), quote_literal("physical_device_name"), F.lit("'"))
                    .alias("d"))
    return backup_media.groupBy("server_name", "media_set_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["d"]), ", ")
        .alias("devices"))


def log_restore_chain(backup_sets: DataFrame, backup_media: DataFrame, offset: int = 1,
                      target_name: str | None = None) -> DataFrame:
    """Per database, the log backups to restore after its ``offset``-th full backup, oldest first.

    Logs in FULL recovery that start after the base full backup and end past
    its last LSN.  Each gets one ``RESTORE LOG`` statement listing all of its
    media families.  Databases without a base give no rows.
    """
    base = nth_full_backup(backup_sets, offset).select(
        *DB, F.col("full_backup_start_date").alias("_b_start"),
        F.col("full_backup_last_lsn").alias("_b_lsn"))
    logs = backup_sets.where((F.col("type") == "L") & (F.col("recovery_model") == "FULL"))
    chain = logs.join(base, list(DB)).where(
        (F.col("backup_start_date") > F.col("_b_start")) & (F.col("last_lsn") > F.col("_b_lsn")))
    w = Window.partitionBy(*DB).orderBy("backup_start_date", "backup_set_id")
    chain = chain.withColumn("seq", F.row_number().over(w))
    chain = chain.join(device_list(backup_media), ["server_name", "media_set_id"], "left")
    target = F.lit(target_name) if target_name is not None else F.col("database_name")
    stmt = F.concat(F.lit("RESTORE LOG ["), quote_name(target), F.lit("] FROM "),
                    F.col("devices"), F.lit(" WITH NORECOVERY, STATS = 5"))
    return chain.select(
        *DB, "seq", "backup_set_id",
        F.col("backup_start_date").alias("log_backup_start_date"),
        F.col("backup_finish_date").alias("log_backup_finish_date"),
        stmt.alias("restore_statement"),
        idiv("backup_size", F.lit(1_000_000)).cast("long").alias("size_mb"),
        _duration_ms().alias("duration_ms"), "is_copy_only",
        F.col("first_lsn").cast("string").alias("first_lsn"),
        F.col("last_lsn").cast("string").alias("last_lsn"))


STEP = ("backup_set_id", "type", "backup_start_date", "backup_finish_date", "media_set_id")
STEP_SCHEMA = ("server_name string, database_name string, step int, backup_set_id long, type string, "
               "backup_start_date timestamp_ntz, backup_finish_date timestamp_ntz, media_set_id long")


def _follow_logs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The log backups that continue each database's chain, from rows sorted by database and first LSN.

    Of the logs that start at or before the LSN reached so far, the one reaching
    furthest comes next.  It is known once a log starts beyond that LSN, so only
    the best log so far is held, however long a database's history is.
    """
    database, best, open_chain = None, None, False
    reached = step = None

    def take() -> tuple:
        return (*database, step, *(getattr(best, c) for c in STEP))

    for rows in batches:
        taken = []
        for log in rows.itertuples(index=False):
            if (log.server_name, log.database_name) != database:
                if best is not None:
                    taken.append(take())
                database, best, open_chain = (log.server_name, log.database_name), None, True
                reached, step = log.base_lsn, log.base_steps + 1
            if best is not None and log.first_lsn > reached:
                taken.append(take())
                reached, step, open_chain, best = best.last_lsn, step + 1, not best.past_target, None
            if not open_chain:
                continue
            if log.first_lsn > reached:
                open_chain = False
            elif log.last_lsn > reached and (best is None or (log.last_lsn, log.backup_set_id)
                                             > (best.last_lsn, best.backup_set_id)):
                best = log
        yield pd.DataFrame(taken, columns=["server_name", "database_name", "step", *STEP])
    if best is not None:
        yield pd.DataFrame([take()], columns=["server_name", "database_name", "step", *STEP])


def point_in_time_restore(backup_sets: DataFrame, backup_media: DataFrame,
                          target="2026-03-08 12:00:00") -> DataFrame:
    """The backups that bring every database back to ``target``, in restore order.

    Step 1 is the last regular full backup finished by then, followed by its last
    differential, if any, and by log backups that continue without a gap up to the
    first one started at or after the target.  ``reaches_target`` tells whether the
    chain gets that far.  Databases without such a full backup give no rows.
    """
    at = F.lit(target).cast("timestamp_ntz")
    newest = F.struct("backup_finish_date", "backup_set_id")
    done = backup_sets.where(F.col("backup_finish_date") <= at)
    full = done.where((F.col("type") == "D") & ~F.col("is_copy_only")).groupBy(*DB).agg(
        F.max_by(F.struct(*STEP, "first_lsn", "last_lsn"), newest).alias("full"))
    diff = done.where(F.col("type") == "I").join(
        full.select(*DB, F.col("full.first_lsn").alias("database_backup_lsn")),
        [*DB, "database_backup_lsn"]).groupBy(*DB).agg(
        F.max_by(F.struct(*STEP, "first_lsn", "last_lsn"), newest).alias("diff"))
    base = full.join(diff, list(DB), "left")
    first_steps = base.select(*DB, F.posexplode(F.array_compact(F.array("full", "diff")))).select(
        *DB, (F.col("pos") + 1).alias("step"), *[f"col.{c}" for c in STEP])
    start = base.select(*DB, F.coalesce("diff.last_lsn", "full.last_lsn").alias("base_lsn"),
                        F.when(F.col("diff").isNull(), 1).otherwise(2).alias("base_steps"))
    logs = backup_sets.where(F.col("type") == "L").join(start, list(DB)) \
        .where(F.col("last_lsn") > F.col("base_lsn")).select(
        *DB, *STEP, "first_lsn", "last_lsn", "base_lsn", "base_steps",
        (F.col("backup_start_date") >= at).alias("past_target"))
    chain = logs.repartition(*DB).sortWithinPartitions(*DB, "first_lsn").mapInPandas(_follow_logs, STEP_SCHEMA)
    devices = backup_media.groupBy("server_name", "media_set_id").agg(F.transform(
        F.array_sort(F.collect_set(F.struct("family_sequence_number", "physical_device_name"))),
        lambda d: d["physical_device_name"]).alias("devices"))
    past = (F.col("type") == "L") & (F.col("backup_start_date") >= at)
    return first_steps.unionByName(chain) \
        .withColumn("reaches_target", F.max(past).over(Window.partitionBy(*DB))) \
        .join(devices, ["server_name", "media_set_id"], "left").select(
        *DB, "step", "backup_set_id", "type", "backup_start_date", "backup_finish_date",
        F.coalesce("devices", F.array().cast("array<string>")).alias("devices"), "reaches_target")


def log_chain_breaks(backup_sets: DataFrame) -> DataFrame:
    """Log backups whose first LSN does not continue the previous log backup of the database.

    Copy-only logs are left out; the first log of a database is never a break.
    ``gap`` is negative when the two overlap.
    """
    logs = backup_sets.where((F.col("type") == "L") & ~F.col("is_copy_only"))
    w = Window.partitionBy(*DB).orderBy("backup_start_date", "backup_set_id")
    logs = logs.select(*DB, "backup_set_id", "backup_start_date", "first_lsn",
                       F.lag("backup_set_id").over(w).alias("prev_backup_set_id"),
                       F.lag("last_lsn").over(w).alias("prev_last_lsn"))
    breaks = logs.where(F.col("prev_last_lsn").isNotNull()
                        & (F.col("first_lsn") != F.col("prev_last_lsn")))
    return breaks.select(
        *DB, "backup_set_id", "prev_backup_set_id", "backup_start_date", "prev_last_lsn",
        "first_lsn",
        (F.col("first_lsn") - F.col("prev_last_lsn")).cast("decimal(26,0)").alias("gap"))


# Longest expected time between two regular backups of one kind, in minutes:
# full backups daily (with an hour of slack), differentials twice a day, logs hourly.
BACKUP_INTERVAL_LIMITS = {"D": 1500, "I": 720, "L": 60}


def _regular(backup_sets: DataFrame, types: Sequence[str]) -> DataFrame:
    """Backups of the given kinds that belong to the schedule (copy-only backups do not)."""
    return backup_sets.where(F.col("type").isin(list(types)) & ~F.col("is_copy_only"))


def backup_gaps(backup_sets: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Regular backups that started later after the previous backup of the same kind and
    database than that kind's limit allows: a missed or late schedule.

    ``gap_minutes`` is the whole minutes between the two starts.  The first
    backup of a kind is never a gap.  One window per (database, kind): a
    database's backup history is metadata, a few rows per hour at most.
    """
    limits = dict(BACKUP_INTERVAL_LIMITS if limits is None else limits)
    limit = F.lit(None).cast("int")
    for kind, minutes in limits.items():
        limit = F.when(F.col("type") == kind, F.lit(minutes)).otherwise(limit)
    w = Window.partitionBy(*DB, "type").orderBy("backup_start_date", "backup_set_id")
    rows = _regular(backup_sets, list(limits)).select(
        *DB, "type", "backup_set_id", "backup_start_date",
        F.lag("backup_set_id").over(w).alias("prev_backup_set_id"),
        F.lag("backup_start_date").over(w).alias("prev_backup_start_date"))
    gap = idiv(F.expr("timestampdiff(MICROSECOND, prev_backup_start_date, backup_start_date)"),
               F.lit(60_000_000))
    rows = rows.withColumn("gap_minutes", gap.cast("long")).withColumn("limit_minutes", limit)
    return rows.where(F.col("gap_minutes") > F.col("limit_minutes")).select(
        *DB, _type_label().alias("backup_type"), "prev_backup_set_id", "backup_set_id",
        "prev_backup_start_date", "backup_start_date", "gap_minutes", "limit_minutes")


def full_backup_growth(backup_sets: DataFrame) -> DataFrame:
    """Each regular full backup of a database beside the one before it: size, growth in MB
    and percent, duration and throughput.

    MB are 2^20 bytes, rounded half up to two places from exact values; growth
    is NULL for a database's first full backup, the percentage also when the
    previous size is 0, and throughput when the backup took no time.
    """
    w = Window.partitionBy(*DB).orderBy("backup_start_date", "backup_set_id")
    rows = _regular(backup_sets, ["D"]).select(
        *DB, "backup_set_id", "backup_start_date", "backup_size",
        F.lag("backup_size").over(w).alias("prev_size"), _duration_ms().alias("duration_ms"))
    mb = 1 << 20
    return rows.select(
        *DB, "backup_set_id", "backup_start_date",
        div_half_up("backup_size", str(mb), 2, 18).alias("size_mb"),
        div_half_up("backup_size - prev_size", str(mb), 2, 18).alias("growth_mb"),
        div_half_up("(backup_size - prev_size) * 100", "prev_size", 2, 12).alias("growth_pct"),
        "duration_ms",
        div_half_up("backup_size * 1000", f"duration_ms * {mb}", 2, 18).alias("mb_per_s"))


def log_backup_volume_daily(backup_sets: DataFrame) -> DataFrame:
    """Per database and day: regular log backups, their total size in MB (2^20 bytes, half up)
    and the longest gap between two of them that day, in whole minutes: how much log a
    database writes, for sizing log space and backup storage.

    A backup belongs to the day it started; the gap of a day's first backup is
    measured from the previous day's last one.
    """
    w = Window.partitionBy(*DB).orderBy("backup_start_date", "backup_set_id")
    logs = _regular(backup_sets, ["L"]).select(
        *DB, "backup_start_date", "backup_size",
        F.lag("backup_start_date").over(w).alias("_prev"))
    gap = idiv(F.expr("timestampdiff(MICROSECOND, _prev, backup_start_date)"), F.lit(60_000_000))
    per_day = logs.groupBy(*DB, F.to_date("backup_start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("log_backups"), F.sum("backup_size").alias("_bytes"),
        F.max(gap).cast("long").alias("max_gap_minutes"))
    return per_day.select(*DB, "day", "log_backups",
                          div_half_up("_bytes", str(1 << 20), 2, 18).alias("log_mb"),
                          "max_gap_minutes")


def backup_history_from(spark: SparkSession, root: str) -> DataFrame:
    return backup_history(read_table(spark, root, "backup_sets"),
                          read_table(spark, root, "backup_media"))


def last_full_backup_from(spark: SparkSession, root: str) -> DataFrame:
    return last_full_backup(read_table(spark, root, "backup_sets"))


def nth_full_backup_from(spark: SparkSession, root: str) -> DataFrame:
    return nth_full_backup(read_table(spark, root, "backup_sets"))


def log_restore_chain_from(spark: SparkSession, root: str) -> DataFrame:
    return log_restore_chain(read_table(spark, root, "backup_sets"),
                             read_table(spark, root, "backup_media"))


def log_chain_breaks_from(spark: SparkSession, root: str) -> DataFrame:
    return log_chain_breaks(read_table(spark, root, "backup_sets"))


def backup_gaps_from(spark: SparkSession, root: str) -> DataFrame:
    return backup_gaps(read_table(spark, root, "backup_sets"))


def full_backup_growth_from(spark: SparkSession, root: str) -> DataFrame:
    return full_backup_growth(read_table(spark, root, "backup_sets"))


def log_backup_volume_daily_from(spark: SparkSession, root: str) -> DataFrame:
    return log_backup_volume_daily(read_table(spark, root, "backup_sets"))


def point_in_time_restore_from(spark: SparkSession, root: str) -> DataFrame:
    return point_in_time_restore(read_table(spark, root, "backup_sets"), read_table(spark, root, "backup_media"))
