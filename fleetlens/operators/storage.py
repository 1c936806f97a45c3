"""File I/O: counter deltas, drive history, latency between two moments, breaches, growth.

``file_stats`` holds cumulative counters per database file, sampled about once
a minute.  Only differences between consecutive samples of one file mean
anything, so everything here starts from :func:`file_io_deltas`: one window
over each file's samples, ordered by sample time.  The window is partitioned by
file, so a hot server spreads over all of its files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import div0, div_half_up, epoch_micros, trunc_minute, zoneless_seconds
from fleetlens.sources.tables import read_table, work_dir

FILE = ("server_name", "database_id", "file_id")

# The seven cumulative counters that deltas are taken of, with their output names.
COUNTERS = (
    ("num_of_reads", "reads"), ("num_of_writes", "writes"), ("num_of_bytes_read", "bytes_read"),
    ("num_of_bytes_written", "bytes_written"), ("io_stall_read_ms", "stall_read_ms"),
    ("io_stall_write_ms", "stall_write_ms"), ("io_stall", "stall_ms"),
)

DELTA_COLUMNS = ("server_name", "database_id", "file_id", "captured_at", "minute", "prev_minute",
                 "interval_s", "drive", *(out for _, out in COUNTERS))

MB = 1048576


def current_files(master_files: DataFrame) -> DataFrame:
    """The files in each server's latest catalogue capture; files dropped before it are left out."""
    latest = master_files.groupBy("server_name").agg(F.max("captured_at").alias("captured_at"))
    return latest_files(master_files.join(latest, ["server_name", "captured_at"], "left_semi"))


def latest_files(master_files: DataFrame) -> DataFrame:
    """Each file's row from its latest catalogue capture: physical name, type and drive.

    An aggregate with ``max_by``, so it combines map-side before the shuffle.
    """
    latest = master_files.groupBy(*FILE).agg(
        F.max_by(F.struct("physical_name", "type", "name", "size", "max_size", "growth",
                          "is_percent_growth"), "captured_at").alias("_f"))
    return latest.select(*FILE, "_f.*").withColumn(
        "drive", F.upper(F.substring("physical_name", 1, 1)))


def file_io_deltas(file_stats: DataFrame, master_files: DataFrame) -> DataFrame:
    """Per file, the change of seven counters since its previous sample.

    Samples are ordered by ``captured_at`` whatever their arrival order; exact
    repeats count once; a file's first sample gives no row; an interval in
    which any counter falls (a service restart) is dropped.  ``drive`` is the
    upper-cased first letter of the path in the file's latest catalogue row.

    A file's history is split into day buckets, so even a file holding a large
    share of all samples spreads over many tasks: one shuffle of the samples by
    (file, day) feeds the repeat check and the in-bucket deltas, and a small
    per-day summary (the last sample of each day, aggregated map-side from the
    scan) supplies the previous sample of each day's first row.
    """
    cols = [c for c, _ in COUNTERS]
    samples = file_stats.select(*FILE, "captured_at", *cols) \
        .withColumn("_day", F.to_date("captured_at"))
    in_day = Window.partitionBy(*FILE, "_day").orderBy("captured_at")
    samples = samples.withColumn(
        "_new", F.coalesce(F.lag("captured_at").over(in_day) != F.col("captured_at"),
                           F.lit(True))).where("_new").drop("_new")
    lagged = samples.select(
        *FILE, "_day", "captured_at", *cols,
        F.lag("captured_at").over(in_day).alias("_prev_at"),
        *[F.lag(c).over(in_day).alias(f"_p_{c}") for c in cols])
    # Built from the scan, not from the shuffled rows: repeats are exact copies, and the
    # aggregate combines map-side, so only one row per (file, day, task) is shuffled.
    last_of_day = file_stats.groupBy(*FILE, F.to_date("captured_at").alias("_day")).agg(
        F.max_by(F.struct("captured_at", *cols), "captured_at").alias("_last"))
    by_file = Window.partitionBy(*FILE).orderBy("_day")
    drives = latest_files(master_files).select(*FILE, "drive")
    # The drive rides on the small per-day table, so the delta rows never move again.
    carry = last_of_day.select(*FILE, "_day", F.lag("_last").over(by_file).alias("_carry")) \
        .join(drives, list(FILE), "left")
    first_rows = F.col("_prev_at").isNull()
    lagged = lagged.join(carry, [*FILE, "_day"], "left").select(
        *FILE, "captured_at", "drive", *cols,
        F.when(first_rows, F.col("_carry.captured_at")).otherwise(F.col("_prev_at"))
        .alias("_prev_at"),
        *[F.when(first_rows, F.col(f"_carry.{c}")).otherwise(F.col(f"_p_{c}")).alias(f"_p_{c}")
          for c in cols])
    fell = F.lit(False)
    for c in cols:
        fell = fell | (F.col(c) < F.col(f"_p_{c}"))
    deltas = lagged.where(F.col("_prev_at").isNotNull() & ~fell).select(
        *FILE, "captured_at", "drive",
        trunc_minute("captured_at").alias("minute"),
        trunc_minute("_prev_at").alias("prev_minute"),
        *[(F.col(c) - F.col(f"_p_{c}")).alias(out) for c, out in COUNTERS])
    deltas = deltas.withColumn(
        "interval_s", zoneless_seconds("minute") - zoneless_seconds("prev_minute"))
    return deltas.select(*DELTA_COLUMNS)


def drive_io_history(deltas: DataFrame) -> DataFrame:
    """Per server, drive and minute: operations, MB, MB/s and latency.

    Latency is a ratio of sums (total stall ÷ total operations), never a mean
    of per-file ratios; integer division truncates and gives 0 when idle.
    """
    agg = deltas.where(F.col("drive").isNotNull()).groupBy("server_name", "drive", "minute").agg(
        F.max("interval_s").alias("interval_s"),
        F.sum("reads").alias("reads"), F.sum("writes").alias("writes"),
        F.sum("bytes_read").alias("_br"), F.sum("bytes_written").alias("_bw"),
        F.sum("stall_read_ms").alias("_sr"), F.sum("stall_write_ms").alias("_sw"),
        F.sum("stall_ms").alias("_s"))
    return agg.select(
        "server_name", "drive", "minute", "interval_s", "reads", "writes",
        div_half_up("_br", str(MB), 2, 12).alias("read_mb"),
        div_half_up("_bw", str(MB), 2, 12).alias("write_mb"),
        div_half_up("_br", f"interval_s * {MB}", 2, 12).alias("read_mb_per_s"),
        div_half_up("_bw", f"interval_s * {MB}", 2, 12).alias("write_mb_per_s"),
        div0("_sr", "reads").alias("read_latency_ms"),
        div0("_sw", "writes").alias("write_latency_ms"),
        div0("_s", F.col("reads") + F.col("writes")).alias("latency_ms"))


def drive_latency_daily(deltas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per server, drive and day: active minutes, operations, the day's latency as a ratio of
    sums, and the median, 95th percentile and worst of the per-minute read and write latency.

    A minute's latency is its stall over its operations (minutes without
    reads, or without writes, do not count for that side).  Percentiles come
    from Spark's mergeable quantile sketch: the returned minute is within
    ``1/accuracy`` of the day's minutes of the exact rank, and a drive-day
    never gathers its minutes in one place.  Minutes are summed map-side per
    (drive, minute) first, so a busy drive spreads over its minutes.
    """
    per_min = deltas.where(F.col("drive").isNotNull()).groupBy(
        "server_name", "drive", "minute").agg(
        F.sum("reads").alias("reads"), F.sum("writes").alias("writes"),
        F.sum("stall_read_ms").alias("_sr"), F.sum("stall_write_ms").alias("_sw"))
    r_lat = F.when(F.col("reads") > 0, F.col("_sr") / F.col("reads"))
    w_lat = F.when(F.col("writes") > 0, F.col("_sw") / F.col("writes"))
    q = F.array(F.lit(0.5), F.lit(0.95))
    per_day = per_min.groupBy("server_name", "drive", F.to_date("minute").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"), F.sum("reads").alias("reads"),
        F.sum("writes").alias("writes"), F.sum("_sr").alias("_sr"), F.sum("_sw").alias("_sw"),
        F.percentile_approx(r_lat, q, accuracy).alias("_rq"), F.max(r_lat).alias("_rmax"),
        F.percentile_approx(w_lat, q, accuracy).alias("_wq"), F.max(w_lat).alias("_wmax"))
    return per_day.select(
        "server_name", "drive", "day", "minutes", "reads", "writes",
        div0("_sr", "reads").alias("read_latency_ms"), div0("_sw", "writes").alias("write_latency_ms"),
        F.round(F.col("_rq")[0], 2).alias("read_p50_ms"), F.round(F.col("_rq")[1], 2)
        .alias("read_p95_ms"), F.round("_rmax", 2).alias("read_max_ms"),
        F.round(F.col("_wq")[0], 2).alias("write_p50_ms"), F.round(F.col("_wq")[1], 2)
        .alias("write_p95_ms"), F.round("_wmax", 2).alias("write_max_ms"))


def database_io_share(deltas: DataFrame) -> DataFrame:
    """Per server, day and database: operations, MB read and written, stall, latency, and the
    database's share of the server's I/O stall and bytes that day.

    Shares are percentages rounded half up from exact values (NULL when the
    server did nothing that day).  Deltas are summed map-side per (server,
    day, database) first; the day totals are a window over those few rows.
    """
    per_db = deltas.groupBy("server_name", F.to_date("minute").alias("day"), "database_id").agg(
        F.sum("reads").alias("reads"), F.sum("writes").alias("writes"),
        F.sum("bytes_read").alias("_br"), F.sum("bytes_written").alias("_bw"),
        F.sum("stall_ms").alias("stall_ms"))
    day = Window.partitionBy("server_name", "day")
    per_db = per_db.withColumn("_bytes", F.col("_br") + F.col("_bw")) \
        .withColumn("_day_stall", F.sum("stall_ms").over(day)) \
        .withColumn("_day_bytes", F.sum("_bytes").over(day))
    return per_db.select(
        "server_name", "day", "database_id", "reads", "writes",
        div_half_up("_br", str(MB), 2, 18).alias("read_mb"),
        div_half_up("_bw", str(MB), 2, 18).alias("write_mb"), "stall_ms",
        div0("stall_ms", F.col("reads") + F.col("writes")).alias("latency_ms"),
        div_half_up("stall_ms * 100", "_day_stall", 2, 5).alias("stall_share_pct"),
        div_half_up("_bytes * 100", "_day_bytes", 2, 5).alias("bytes_share_pct"))


def io_latency_between(file_stats: DataFrame, master_files: DataFrame, before, after,
                       min_database_id: int = 5) -> DataFrame:
    """Per file, I/O between the samples in force at two moments, worst combined latency first.

    ``before`` is each file's latest sample at or before the first moment and
    ``after`` its latest at or before the second.  Both are found by one
    aggregation (``max_by``) that combines map-side.  Files that lack either
    sample, whose two samples are the same, or that did nothing, give no row.
    """
    b, a = F.lit(before).cast("timestamp_ntz"), F.lit(after).cast("timestamp_ntz")
    vals = ["captured_at", "sample_ms", "num_of_reads", "num_of_writes", "num_of_bytes_read",
            "num_of_bytes_written", "io_stall_read_ms", "io_stall_write_ms", "io_stall",
            "size_on_disk_bytes"]
    rows = file_stats.where((F.col("captured_at") <= a) & (F.col("database_id") >= min_database_id))
    pick = rows.groupBy(*FILE).agg(
        F.max_by(F.struct(*vals), F.when(F.col("captured_at") <= b, F.col("captured_at")))
        .alias("b"),
        F.max_by(F.struct(*vals), "captured_at").alias("a"))
    pick = pick.where(F.col("b").isNotNull() & (F.col("b.captured_at") != F.col("a.captured_at")))

    def d(c):
        return F.col(f"a.{c}") - F.col(f"b.{c}")

    out = pick.select(
        *FILE,
        d("size_on_disk_bytes").alias("size_change_bytes"),
        d("num_of_reads").alias("reads"), d("num_of_writes").alias("writes"),
        div_half_up(d("num_of_bytes_read"), F.lit(MB), 2, 12).alias("read_mb"),
        div_half_up(d("num_of_bytes_written"), F.lit(MB), 2, 12).alias("write_mb"),
        d("sample_ms").alias("elapsed_ms"),
        div0(d("io_stall_read_ms"), d("num_of_reads")).alias("read_latency_ms"),
        div0(d("io_stall_write_ms"), d("num_of_writes")).alias("write_latency_ms"),
        div0(d("io_stall"), d("num_of_reads") + d("num_of_writes")).alias("latency_ms"),
        (d("num_of_reads") + d("num_of_writes") + d("io_stall")).alias("_activity"))
    out = out.where(F.col("_activity") != 0).drop("_activity")
    files = latest_files(master_files).select(*FILE, "physical_name", "type")
    return out.join(files, list(FILE), "left").select(
        *FILE, "physical_name", "type", "size_change_bytes", "reads", "writes", "read_mb",
        "write_mb", "elapsed_ms", "read_latency_ms", "write_latency_ms", "latency_ms",
    ).orderBy(F.col("latency_ms").desc(), *FILE)


def io_latency_breaches(deltas: DataFrame, master_files: DataFrame, log_ms: int = 2,
                        data_ms: int = 5) -> DataFrame:
    """Files whose latency over the whole history exceeds the guide limits.

    Log files breach on write latency above ``log_ms``; data files on read or
    write latency above ``data_ms``.  Latency is Σstall div Σoperations.
    """
    per_file = deltas.groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("intervals"),
        div0(F.sum("stall_read_ms"), F.sum("reads")).alias("read_latency_ms"),
        div0(F.sum("stall_write_ms"), F.sum("writes")).alias("write_latency_ms"))
    typed = per_file.join(latest_files(master_files).select(*FILE, "type"), list(FILE))
    r_hi = F.col("read_latency_ms") > data_ms
    w_hi = F.col("write_latency_ms") > data_ms
    breach = (F.when((F.col("type") == 1) & (F.col("write_latency_ms") > log_ms), "log_write")
              .when((F.col("type") == 0) & r_hi & w_hi, "data_read_write")
              .when((F.col("type") == 0) & r_hi, "data_read")
              .when((F.col("type") == 0) & w_hi, "data_write"))
    return typed.withColumn("breach", breach).where(F.col("breach").isNotNull()).select(
        *FILE, "type", "intervals", "read_latency_ms", "write_latency_ms", "breach")


def file_growth_daily(file_stats: DataFrame) -> DataFrame:
    """Per file and day: on-disk size at the first and last sample of the day, and the growth."""
    rows = file_stats.where(F.col("size_on_disk_bytes").isNotNull()).withColumn(
        "day", F.to_date("captured_at"))
    agg = rows.groupBy(*FILE, "day").agg(
        F.count_distinct("captured_at").alias("samples"),
        F.min_by("size_on_disk_bytes", "captured_at").alias("first_bytes"),
        F.max_by("size_on_disk_bytes", "captured_at").alias("last_bytes"))
    return agg.withColumn("growth_bytes", F.col("last_bytes") - F.col("first_bytes"))


def file_fill_forecast(file_stats: DataFrame, master_files: DataFrame) -> DataFrame:
    """Per file: how fast its on-disk size grows (least-squares bytes per day over its whole
    history) and, at that pace, how many days are left until it reaches its maximum size.

    The slope is Spark's ``regr_slope`` aggregate, which combines map-side, so
    a file's history never gathers in one place.  The limit comes from the
    file's latest catalogue row (``max_size`` in 8 KB pages; -1 is unlimited
    and gives no forecast).  A file that is not growing gives no forecast; a
    file already at its limit gives 0 days.
    """
    day_us = 86_400_000_000
    # One point per sample (a repeated sample counts once; the larger size if copies
    # differ).  This first aggregation shuffles by (file, sample time), so even a file
    # holding a large share of all samples spreads over many tasks; the fit below then
    # moves one partial row per file and task.
    points = file_stats.where(F.col("size_on_disk_bytes").isNotNull()) \
        .groupBy(*FILE, "captured_at").agg(F.max("size_on_disk_bytes").alias("_bytes")) \
        .withColumn("_day", epoch_micros("captured_at") / F.lit(day_us))
    fit = points.groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("captured_at").alias("first_sample"), F.max("captured_at").alias("last_sample"),
        F.max_by("_bytes", "captured_at").alias("size_bytes"),
        F.regr_slope(F.col("_bytes").cast("double"), "_day").alias("_slope"))
    files = latest_files(master_files).select(
        *FILE, "drive", "type",
        F.when(F.col("max_size") > 0, F.col("max_size") * 8192).alias("max_size_bytes"))
    out = fit.join(files, list(FILE), "left")
    left = F.col("max_size_bytes") - F.col("size_bytes")
    days = F.when(F.col("max_size_bytes").isNull(), F.lit(None)) \
        .when(left <= 0, F.lit(0.0)) \
        .when(F.col("_slope") > 0, left / F.col("_slope"))
    return out.select(
        *FILE, "drive", "type", "samples", "first_sample", "last_sample", "size_bytes",
        F.round("_slope", 0).cast("long").alias("growth_bytes_per_day"), "max_size_bytes",
        F.round(days, 1).alias("days_to_max_size"))


def database_growth_daily(file_stats: DataFrame) -> DataFrame:
    """Per server, database and day: files sampled, on-disk size at the day's first and last
    samples summed over the database's files, and the growth, in MB (2^20 bytes, half up).

    Built on :func:`file_growth_daily`, whose per-file aggregation combines
    map-side, so the database rollup only sees one row per file and day.
    """
    per_db = file_growth_daily(file_stats).groupBy("server_name", "database_id", "day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("first_bytes").alias("_first"),
        F.sum("last_bytes").alias("_last"), F.sum("growth_bytes").alias("_growth"))
    mb = str(MB)
    return per_db.select(
        "server_name", "database_id", "day", "files",
        div_half_up("_first", mb, 2, 18).alias("first_mb"),
        div_half_up("_last", mb, 2, 18).alias("last_mb"),
        div_half_up("_growth", mb, 2, 18).alias("growth_mb"))


def per_database_status(master_files: DataFrame, file_stats: DataFrame,
                        min_database_id: int = 5) -> DataFrame:
    """For every user database of each catalogue capture, OK or how many file-stats rows were rejected.

    A file-stats row of that database and capture is rejected when one of its
    core counters is NULL or its file is not in that capture's catalogue.
    Every database is reported, including those with no rows at all.
    """
    key = ["server_name", "captured_at", "database_id"]
    cat = master_files.where(F.col("database_id") >= min_database_id)
    dbs = cat.select(*key).distinct()
    known = cat.select(*key, "file_id").distinct().withColumn("_known", F.lit(True))
    core = ["sample_ms", "num_of_reads", "num_of_writes", "num_of_bytes_read",
            "num_of_bytes_written"]
    null_counter = F.lit(False)
    for c in core:
        null_counter = null_counter | F.col(c).isNull()
    rows = file_stats.select(*key, "file_id", *core).join(known, [*key, "file_id"], "left")
    rejected = null_counter | F.col("_known").isNull()
    counts = rows.groupBy(*key).agg(F.count_if(rejected).alias("_bad"),
                                    F.count_if(~rejected).alias("rows"))
    out = dbs.join(counts, key, "left")
    bad = F.coalesce("_bad", F.lit(0))
    return out.select(
        *key, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.when(bad == 0, "OK").otherwise(F.concat(F.lit("rejected: "), bad.cast("string")))
        .alias("status"))


def trim_history(file_stats: DataFrame, sizes, max_mb: float = 20, percent: int = 10,
                 bucket_minutes: int = 60) -> DataFrame:
    """Drop the oldest ``percent`` of each over-budget server's rows, rounded up; keep the rest.

    ``sizes`` maps server name to its history size in MB (a dict or a
    DataFrame of ``server_name, size_mb``); servers absent from it are within
    budget.  Rows are ordered by ``captured_at, database_id, file_id,
    loaded_at``.

    No window ever spans a whole server: rows are counted per time bucket
    (map-side partial counts), a running sum over the few buckets of each
    server finds the bucket holding the cut, and only that one bucket is
    numbered row by row.
    """
    spark = file_stats.sparkSession
    if isinstance(sizes, Mapping):
        sizes = spark.createDataFrame([(k, float(v)) for k, v in sizes.items()],
                                      "server_name string, size_mb double")
    over = sizes.where(F.col("size_mb") > max_mb).select("server_name").distinct()
    bucket_us = bucket_minutes * 60_000_000
    rows = file_stats.withColumn("_bucket", F.expr(
        "div(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', captured_at), "
        f"{bucket_us})"))
    counts = rows.join(over, "server_name", "left_semi").groupBy("server_name", "_bucket") \
        .agg(F.count(F.lit(1)).alias("_n"))
    per_server = Window.partitionBy("server_name")
    upto = per_server.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.select(
        "server_name", "_bucket", "_n",
        F.sum("_n").over(upto).alias("_cum"),
        F.expr(f"div(sum(_n) OVER (PARTITION BY server_name) * {int(percent)} + 99, 100)")
        .alias("_drop"))
    # Buckets wholly before the cut go; the bucket holding it is trimmed row by row.
    plan = counts.select(
        "server_name", "_bucket",
        F.when(F.col("_cum") <= F.col("_drop"), F.lit("drop"))
        .when(F.col("_cum") - F.col("_n") < F.col("_drop"), F.lit("cut"))
        .alias("_action"),
        (F.col("_drop") - (F.col("_cum") - F.col("_n"))).alias("_k"))
    plan = plan.where(F.col("_action").isNotNull())
    tagged = rows.join(plan, ["server_name", "_bucket"], "left")
    keep = tagged.where(F.col("_action").isNull()).drop("_action", "_k", "_bucket")
    cut = tagged.where(F.col("_action") == "cut")
    w = Window.partitionBy("server_name", "_bucket").orderBy(
        "captured_at", "database_id", "file_id", "loaded_at")
    cut = cut.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > F.col("_k")) \
        .drop("_action", "_k", "_bucket", "_rn")
    return keep.unionByName(cut).select(*file_stats.columns)


# Entry points over an export root.

def file_io_deltas_from(spark: SparkSession, root: str) -> DataFrame:
    return file_io_deltas(read_table(spark, root, "file_stats"),
                          read_table(spark, root, "master_files"))


def drive_io_history_from(spark: SparkSession, root: str) -> DataFrame:
    return drive_io_history(file_io_deltas_from(spark, root))


def database_io_share_from(spark: SparkSession, root: str) -> DataFrame:
    return database_io_share(file_io_deltas_from(spark, root))


def drive_latency_daily_from(spark: SparkSession, root: str) -> DataFrame:
    return drive_latency_daily(file_io_deltas_from(spark, root))


def io_latency_breaches_from(spark: SparkSession, root: str) -> DataFrame:
    return io_latency_breaches(file_io_deltas_from(spark, root),
                               read_table(spark, root, "master_files"))


def io_latency_between_from(spark: SparkSession, root: str, before=None, after=None,
                            min_database_id: int = 5) -> DataFrame:
    """Between two moments; by default the second half of the user databases' history."""
    fs = read_table(spark, root, "file_stats")
    if before is None or after is None:
        lo, hi = fs.where(F.col("database_id") >= min_database_id) \
            .agg(F.min("captured_at"), F.max("captured_at")).first()
        if lo is None:
            before = after = "1970-01-01 00:00:00"
        else:
            after = after or hi
            before = before or (lo + (hi - lo) / 2)
    return io_latency_between(fs, read_table(spark, root, "master_files"), before, after,
                              min_database_id)


def file_fill_forecast_from(spark: SparkSession, root: str) -> DataFrame:
    return file_fill_forecast(read_table(spark, root, "file_stats"),
                              read_table(spark, root, "master_files"))


def database_growth_daily_from(spark: SparkSession, root: str) -> DataFrame:
    return database_growth_daily(read_table(spark, root, "file_stats"))


def file_growth_daily_from(spark: SparkSession, root: str) -> DataFrame:
    return file_growth_daily(read_table(spark, root, "file_stats"))


def per_database_status_from(spark: SparkSession, root: str) -> DataFrame:
    return per_database_status(read_table(spark, root, "master_files"),
                               read_table(spark, root, "file_stats"))


def trim_history_from(spark: SparkSession, root: str, sizes: Mapping[str, float] | None = None,
                      max_mb: float = 20, percent: int = 10) -> DataFrame:
    """Trim the servers whose given history size is over budget; the result goes to a new folder."""
    fs = read_table(spark, root, "file_stats")
    out = work_dir(spark)
    trim_history(fs, sizes or {}, max_mb, percent).write.parquet(out)
    return spark.read.parquet(out)
