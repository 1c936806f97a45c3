"""Health checks against sizing and memory guidelines.

The guidelines: page life expectancy of at least 300 s per 4 GB of buffer
pool; tempdb data files equal to the core count up to 8 (above 40 cores, a
quarter of the cores rounded to a multiple of 4); max degree of parallelism
min(cores ÷ 4, 16) for OLTP and cores ÷ 2 for OLAP; cost threshold 50.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import idiv
from fleetlens.operators.activity import latest_servers
from fleetlens.operators.storage import current_files
from fleetlens.schemas import K

# Limit codes of a file's maximum size.
UNLIMITED = -1
TWO_TB = 268435456


def log_file_space(master_files: DataFrame, databases: DataFrame | None = None,
                   file_space: DataFrame | None = None) -> DataFrame:
    """Per log file (type 1) of its latest catalogue capture: size, limit, growth step and space.

    Sizes are in 8 KB pages: MB = pages ÷ 128, GB = pages ÷ 131072.  Recovery
    model, state and log reuse wait come from ``databases`` and used/free space
    from ``file_space`` (``used_pages``) when given; otherwise they are NULL.
    """
    logs = current_files(master_files).where(F.col("type") == 1)
    out = logs.select(
        "server_name", "database_id", "file_id", F.col("name").alias("file_name"),
        "physical_name", (F.col("size") / 128.0).alias("size_mb"),
        (F.col("size") / 131072.0).alias("size_gb"),
        F.when(F.col("max_size") == UNLIMITED, "Unlimited")
        .when(F.col("max_size") == TWO_TB, "2 TB Limited")
        .otherwise(F.format_string("%.2f MB", F.col("max_size") / 128.0)).alias("max_size"),
        F.when(F.col("is_percent_growth"), F.format_string("%d %%", F.col("growth")))
        .otherwise(F.format_string("%.2f MB", F.col("growth") / 128.0)).alias("growth"))
    if databases is not None:
        dbs = databases.select("server_name", "database_id",
                               F.col("recovery_model_desc").alias("recovery_model"),
                               F.col("state_desc").alias("state"),
                               F.col("log_reuse_wait_desc").alias("log_reuse_wait"))
        out = out.join(dbs, ["server_name", "database_id"], "left")
    else:
        out = out.select("*", *[F.lit(None).cast("string").alias(c)
                                for c in ("recovery_model", "state", "log_reuse_wait")])
    if file_space is not None:
        used = file_space.select("server_name", "database_id", "file_id", "used_pages")
        out = out.join(used, ["server_name", "database_id", "file_id"], "left")
    else:
        out = out.withColumn("used_pages", F.lit(None).cast("long"))
    return out.withColumn("used_mb", F.col("used_pages") / 128.0) \
        .withColumn("free_mb", F.col("size_mb") - F.col("used_mb")).drop("used_pages")


def page_life_check(servers: DataFrame, perf_counters: DataFrame | None = None) -> DataFrame:
    """Page life expectancy against 300 s per 4 GB of buffer pool, per server snapshot.

    ``required_ple_s`` follows from the buffer pool size; the observed value
    comes from the ``Page life expectancy`` counter in ``perf_counters`` when
    given (``status`` is ``no data`` without it).
    """
    snaps = servers.select(*K, "buffer_pool_mb").dropDuplicates(list(K))
    out = snaps.withColumn("required_ple_s", (F.col("buffer_pool_mb") / 4096.0 * 300).cast("long"))
    if perf_counters is not None:
        ple = perf_counters.where(
            (F.rtrim("counter_name") == "Page life expectancy")
            & F.rtrim("object_name").endswith("Buffer Manager")).groupBy(*K).agg(
            F.min("cntr_value").alias("page_life_expectancy_s"))
        out = out.join(ple, list(K), "left")
    else:
        out = out.withColumn("page_life_expectancy_s", F.lit(None).cast("long"))
    ple = F.col("page_life_expectancy_s")
    return out.withColumn("status", F.when(ple.isNull(), "no data")
                          .when(ple < F.col("required_ple_s"), "low").otherwise("ok"))


def recommended_tempdb_files(cores) -> F.Column:
    """min(cores, 8); above 40 cores a quarter of the cores rounded down to a multiple of 4."""
    c = F.col(cores) if isinstance(cores, str) else cores
    return F.when(c > 40, idiv(idiv(c, F.lit(4)), F.lit(4)) * 4).otherwise(F.least(c, F.lit(8)))


def sizing_audit(servers: DataFrame, master_files: DataFrame,
                 configurations: DataFrame | None = None) -> DataFrame:
    """Fleet settings against the sizing rules, one row per server from its latest capture.

    Tempdb data files (database 2, type 0) are counted in the latest catalogue.
    Parallelism and cost threshold are compared when ``configurations``
    (``server_name, name, value_in_use``) is given.
    """
    srv = latest_servers(servers).select("server_name", "cpu_count", "workload", "buffer_pool_mb")
    tempdb = current_files(master_files).where((F.col("database_id") == 2) & (F.col("type") == 0)) \
        .groupBy("server_name").agg(F.count(F.lit(1)).alias("tempdb_data_files"))
    out = srv.join(tempdb, "server_name", "left").withColumn(
        "tempdb_data_files", F.coalesce("tempdb_data_files", F.lit(0)).cast("long"))
    cores = F.col("cpu_count")
    out = out.withColumn("recommended_tempdb_files", recommended_tempdb_files(cores)) \
        .withColumn("recommended_maxdop",
                    F.greatest(F.lit(1), F.when(F.upper("workload") == "OLAP", idiv(cores, F.lit(2)))
                               .otherwise(F.least(idiv(cores, F.lit(4)), F.lit(16)))))
    if configurations is not None:
        cfg = configurations.groupBy("server_name").pivot(
            "name", ["max degree of parallelism", "cost threshold for parallelism"]).agg(
            F.max("value_in_use"))
        cfg = cfg.withColumnRenamed("max degree of parallelism", "maxdop") \
            .withColumnRenamed("cost threshold for parallelism", "cost_threshold")
        out = out.join(cfg, "server_name", "left")
    else:
        out = out.withColumn("maxdop", F.lit(None).cast("long")) \
            .withColumn("cost_threshold", F.lit(None).cast("long"))
    findings = F.array_compact(F.array(
        F.when(F.col("tempdb_data_files") != F.col("recommended_tempdb_files"),
               F.format_string("tempdb files %d, recommended %d", "tempdb_data_files",
                               "recommended_tempdb_files")),
        F.when(F.col("maxdop") != F.col("recommended_maxdop"),
               F.format_string("maxdop %d, recommended %d", "maxdop", "recommended_maxdop")),
        F.when(F.col("cost_threshold") != 50,
               F.format_string("cost threshold %d, recommended 50", "cost_threshold"))))
    return out.withColumn("findings", findings).withColumn("ok", F.size("findings") == 0)
