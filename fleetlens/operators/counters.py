"""Performance counters and cached procedure statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import idiv, top_n
from fleetlens.operators.activity import newest_plans, statement_text, texts_of_handles
from fleetlens.schemas import K
from fleetlens.sources.tables import read_table

# Counter type codes and their names.
COUNTER_TYPES = {65792: "PERF_COUNTER_RAWCOUNT", 537003264: "PERF_COUNTER_LARGE_RAWCOUNT",
                 272696320: "PERF_COUNTER_BULK_COUNT", 272696576: "PERF_AVERAGE_BULK",
                 1073874176: "PERF_COUNTER_COUNTER", 1073939712: "PERF_100NSEC_TIMER"}

# How each counter type turns into a value: raw, a rate per second between two
# samples, an average over its base counter, a base, or a busy percentage.
COUNTER_KINDS = {65792: "raw", 537003264: "raw", 272696320: "per_second",
                 272696576: "average", 1073874176: "per_second", 1073939712: "percent_time",
                 1073939459: "base"}

SERIES = ("server_name", "object_name", "counter_name", "instance_name")


def perf_counter_catalog(perf_counters: DataFrame) -> DataFrame:
    """Counter names right-trimmed and type codes labelled (``Unknown type: n`` otherwise)."""
    label = F.concat(F.lit("Unknown type: "), F.col("cntr_type").cast("string"))
    for code, name in COUNTER_TYPES.items():
        label = F.when(F.col("cntr_type") == code, name).otherwise(label)
    return perf_counters.select(
        *K, F.rtrim("object_name").alias("object_name"), F.rtrim("counter_name").alias("counter_name"),
        label.alias("cntr_type_desc"), F.rtrim("instance_name").alias("instance_name"),
        F.col("cntr_value").alias("counter_value"))


def perf_counter_values(perf_counters: DataFrame, kinds: dict[int, str] | None = None) -> DataFrame:
    """Counter values by kind.

    ``raw`` is the value itself; ``per_second`` is Δvalue ÷ Δseconds between a
    series' consecutive samples; ``percent_time`` is Δvalue (100 ns units) ÷
    Δtime × 100; ``average`` is Δvalue ÷ Δbase, where the base counter is the
    one named ``<counter> base`` of the same object and instance.
    """
    kinds = kinds or COUNTER_KINDS
    kind = F.lit(None).cast("string")
    for code, name in kinds.items():
        kind = F.when(F.col("cntr_type") == code, name).otherwise(kind)
    rows = perf_counter_catalog(perf_counters).join(
        perf_counters.select(*K, F.rtrim("object_name").alias("object_name"),
                             F.rtrim("counter_name").alias("counter_name"),
                             F.rtrim("instance_name").alias("instance_name"), "cntr_type"),
        [*K, "object_name", "counter_name", "instance_name"]).withColumn("kind", kind)
    w = Window.partitionBy(*SERIES).orderBy("captured_at")
    rows = rows.withColumn("_dv", F.col("counter_value") - F.lag("counter_value").over(w)) \
        .withColumn("_ds", F.expr("timestampdiff(MICROSECOND, lag(captured_at) OVER "
                                  "(PARTITION BY server_name, object_name, counter_name, "
                                  "instance_name ORDER BY captured_at), captured_at)") / 1e6)
    base = rows.where(F.col("kind") == "base").select(
        *K, "object_name", "instance_name",
        F.lower(F.regexp_replace("counter_name", r"(?i)\s*base$", "")).alias("_base_of"),
        F.col("_dv").alias("_db"))
    rows = rows.withColumn("_base_of", F.lower(F.regexp_replace(
        "counter_name", r"(?i)\s*\(ms\)$", ""))).join(
        base, [*K, "object_name", "instance_name", "_base_of"], "left")
    value = (F.when(F.col("kind") == "raw", F.col("counter_value").cast("double"))
             .when(F.col("kind") == "per_second", F.try_divide("_dv", "_ds"))
             .when(F.col("kind") == "percent_time", F.try_divide(F.col("_dv"), F.col("_ds") * 1e7)
                   * 100)
             .when(F.col("kind") == "average", F.try_divide("_dv", "_db")))
    return rows.where(F.col("kind") != "base").select(
        *K, "object_name", "counter_name", "instance_name", "cntr_type_desc", "kind",
        value.alias("value"))


#: Characters of cached text that one procedure shows at most.
TEXT_LIMIT = 1_000_000


def procedure_texts(proc_stats: DataFrame, sql_texts: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    """The cached texts of each procedure joined in handle order, and how many exceed ``limit``.

    One procedure can have very many cache entries: a running length picks the
    texts that fit before any are gathered, so no value grows without bound.
    """
    procedure = ["server_name", "database_id", "object_id"]
    entries = proc_stats.select(*procedure, "sql_handle").distinct()
    texts = entries.join(texts_of_handles(sql_texts, entries), ["server_name", "sql_handle"])
    length = F.sum(F.length("text").cast("long")).over(Window.partitionBy(*procedure).orderBy("sql_handle"))
    fits = texts.withColumn("fits", length <= limit)
    shown = F.array_sort(F.collect_list(F.when(F.col("fits"), F.struct("sql_handle", "text"))))
    return fits.groupBy(*procedure).agg(
        F.array_join(F.transform(shown, lambda t: t["text"]), "").alias("procedure_text"),
        F.count(F.when(~F.col("fits"), 1)).alias("texts_left_out"))


def procedure_stats(proc_stats: DataFrame, sql_texts: DataFrame, query_plans: DataFrame,
                    objects: DataFrame, databases: DataFrame) -> DataFrame:
    """Per cached procedure and plan: average elapsed time, CPU, reads and writes as integers
    beside the last, smallest and largest values, with text, plan and plan cost.

    Times are in microseconds.  Database 32767 holds the engine's own
    procedures, whose names no catalog lists.  Averages are NULL for a
    procedure that hasn't finished yet; a missing plan or text is NULL.
    """
    n, procedure = F.col("execution_count"), ["server_name", "database_id", "object_id"]
    measures = ["elapsed_time", "worker_time", "logical_reads", "physical_reads", "logical_writes"]
    names = databases.select("server_name", "database_id", F.col("name").alias("database_name"))
    objects = objects.select(*procedure, F.col("name").alias("object_name"))
    out = proc_stats.join(names, ["server_name", "database_id"], "left").join(objects, procedure, "left") \
        .join(newest_plans(query_plans, proc_stats), ["server_name", "plan_handle"], "left") \
        .join(procedure_texts(proc_stats, sql_texts), procedure, "left")
    own = F.col("database_id") == 32767
    kept = [f"{kind}_{m}" for m in measures for kind in ("last", "min", "max") if f"{kind}_{m}" in proc_stats.columns]
    return out.select(
        "server_name", "database_id", F.when(own, "ResourceDB").otherwise(F.col("database_name")).alias("database_name"),
        "object_id", F.when(~own, F.col("object_name")).alias("object_name"), "type_desc", "plan_handle", "cached_time",
        "last_execution_time", "execution_count",
        *[F.when(n > 0, idiv(f"total_{m}", n)).alias(f"avg_{m}") for m in measures], *kept,
        "procedure_text", "texts_left_out", "query_plan", "plan_cost")


STATEMENT = ("server_name", "sql_handle", "statement_start_offset", "statement_end_offset")


def top_statements(requests: DataFrame, sql_texts: DataFrame, n: int = 20) -> DataFrame:
    """Per server, the ``n`` statements seen using the most CPU, with executions, CPU, elapsed
    time, reads and writes, and the statement cut from its batch.

    A statement is a batch handle with its start and end offsets.  Request
    counters are cumulative, so one execution of a statement (session,
    request, start time) counts with its latest sample.  Totals are summed
    map-side per statement, only the top ``n`` per server survive each task
    before the per-server ranking, and only their texts are looked up.
    """
    cols = ["cpu_time", "total_elapsed_time", "reads", "writes", "logical_reads"]
    runs = requests.where(F.col("sql_handle").isNotNull()).groupBy(
        *STATEMENT, "session_id", "request_id", "start_time").agg(
        F.max("captured_at").alias("last_seen"), *[F.max(c).alias(c) for c in cols])
    per_stmt = runs.groupBy(*STATEMENT).agg(
        F.count(F.lit(1)).alias("executions"), F.max("last_seen").alias("last_seen"),
        *[F.sum(c).alias(c) for c in cols])
    top = top_n(per_stmt, ["server_name"],
                [F.col("cpu_time").desc(), F.hex("sql_handle"), F.col("statement_start_offset"),
                 F.col("statement_end_offset")], n)
    texts = sql_texts.join(top.select("server_name", "sql_handle").distinct(),
                           ["server_name", "sql_handle"], "left_semi") \
        .groupBy("server_name", "sql_handle").agg(
            F.min(F.struct("captured_at", "text"))["text"].alias("text"))
    out = top.join(texts, ["server_name", "sql_handle"], "left")
    e = F.col("executions")
    return out.select(
        "server_name", "rank", "sql_handle", "statement_start_offset", "statement_end_offset",
        "executions", "last_seen", F.col("cpu_time").alias("total_cpu_ms"),
        idiv("cpu_time", e).alias("avg_cpu_ms"),
        idiv("total_elapsed_time", e).alias("avg_elapsed_ms"),
        F.col("reads").alias("total_reads"), F.col("writes").alias("total_writes"),
        F.col("logical_reads").alias("total_logical_reads"),
        statement_text("text", "statement_start_offset", "statement_end_offset")
        .alias("statement"))


def top_statements_from(spark: SparkSession, root: str) -> DataFrame:
    """The top-CPU statements of each server from the request snapshots and batch texts."""
    return top_statements(read_table(spark, root, "requests"), read_table(spark, root, "sql_texts"))
