"""Workload by statement shape: what a fleet runs, whatever literals its statements carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.activity import batch_texts, statement_text
from fleetlens.schemas import K
from fleetlens.sources.tables import read_table

# The parts of a statement, in the order in which they are tried at each position:
# comments, string literals, names in brackets, plain names, numbers, anything else.
PARTS = (r"--[^\n]*+|(?s:/\*.*?(?:\*/|\z))|[Nn]?'[^']*+(?:'|\z)|\[[^\]]*+(?:\]|\z)"
         r"|[\p{L}_@#$][\p{L}0-9_@#$]*+|[0-9]++(?:\.[0-9]++)?|(?s:.)")

# Statement texts hold no control characters below 9, so these can stand for a string
# literal and for characters inside bracketed names while the rest is tidied up.
LITERAL, NATIONAL = "\u0001", "\u0002"
NAME_CHARACTERS, NAME_MARKS = " \t\r\n,()?", "\u0003\u0004\u0005\u0006\u0007\u0008\u000b\u000c"


def statement_shape(statement: str) -> Column:
    """A statement without comments, literals, spare white space and case.

    A quote doubled inside a literal splits it into two parts side by side; they
    count as one literal.
    """
    def replace(part: Column) -> Column:
        return (F.when(part.startswith("--") | part.startswith("/*"), " ")
                .when(part.startswith("'"), LITERAL)
                .when(part.rlike("^[Nn]'"), NATIONAL + LITERAL)
                .when(part.startswith("["), F.translate(part, NAME_CHARACTERS, NAME_MARKS))
                .when(part.rlike("^[0-9]"), "?").otherwise(part))

    out = F.array_join(F.transform(F.regexp_extract_all(statement, F.lit(PARTS), F.lit(0)), replace), "")
    for pattern, by in ((f"{NATIONAL}?{LITERAL}+", "?"), (r"[ \t\r\n]+", " "), (" ?([,()]) ?", "$1"),
                        (r"\?(?:,\?)+", "?")):
        out = F.regexp_replace(out, pattern, by)
    return F.translate(F.lower(F.trim(out)), NAME_MARKS, NAME_CHARACTERS)


def workload_by_shape(requests: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Executions, servers, statements, CPU, elapsed time, reads and writes per statement shape.

    An execution counts once, with its latest figures.  Executions are summed per
    batch and offsets before texts are joined, and per statement before shapes are made.
    """
    totals = {"cpu_ms": "cpu_time", "elapsed_ms": "total_elapsed_time", "logical_reads": "logical_reads",
              "writes": "writes"}
    batch = (*K, "sql_handle", "statement_start_offset", "statement_end_offset")
    latest = requests.groupBy("server_name", "session_id", "request_id", "start_time").agg(F.max_by(
        F.struct("captured_at", *batch[2:], *totals.values()), "captured_at").alias("r")).select("server_name", "r.*")
    runs = latest.groupBy(*batch).agg(F.count("*").alias("executions"),
                                      *[F.sum(c).alias(name) for name, c in totals.items()])
    sums = [F.sum(c).alias(c) for c in ("executions", *totals)]
    statements = runs.join(batch_texts(sql_texts), [*K, "sql_handle"]).withColumn(
        "statement", statement_text("text", *batch[3:])).groupBy("server_name", "statement").agg(*sums)
    return statements.withColumn("shape", statement_shape("statement")).groupBy("shape").agg(
        sums[0], F.count_distinct("server_name").alias("servers"),
        F.count_distinct(F.sha2("statement", 256)).alias("statements"), *sums[1:])


def workload_by_shape_from(spark: SparkSession, root: str) -> DataFrame:
    return workload_by_shape(read_table(spark, root, "requests"), read_table(spark, root, "sql_texts"))
