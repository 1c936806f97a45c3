"""Exact duplicates found by a stateful stream over content digests.

A stream keeps one entry per digest in a disk-backed state store and never
expires it: how many documents had that content, the document that stays, and
where its text lies.  New arrivals only touch the entries of their own digests,
so a growing corpus is deduplicated without rereading what came before.
Wherever a digest was met more than once the full texts are compared with the
retained one, so two contents that share a digest stay apart.
"""

from __future__ import annotations

import contextlib
import posixpath
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import SPACE
from fleetlens.sources.tables import work_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Each partition's store would otherwise reserve megabytes of disk ahead of use.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str | Column) -> Column:
    """The compared form of a text: every run of white space is one space; NULL is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of a block."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def store(docs: DataFrame, path: str, text: str = "text",
          digest: Callable[[Column], Column] = sha256) -> None:
    """Append documents to the table at ``path`` that the stream watches.

    Each row holds the whole document as one struct, so its columns can have
    any name, with the digest of its text.  ``load`` names this call and ``row``
    numbers its rows, so the two tell all rows of the table apart.
    """
    docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                F.lit(uuid.uuid4().hex).alias("load"), F.monotonically_increasing_id().alias("row"),
                digest(normalised(text)).alias("digest")).write.mode("append").parquet(path)


def update_index(spark: SparkSession, table: str, index: str, id_col: str = "doc_id",
                 batch_bytes: int = 1 << 40) -> DataFrame:
    """Take everything new in ``table`` into the digest state kept below ``index``.

    Returns one row per digest seen so far: ``digest``, ``size``, and ``keep``
    (the smallest id with the row and file that hold the retained text; rows
    without an id come last).  Repeating the call after more documents were
    stored, or after a failure, goes on from the saved state.
    """
    stored = spark.read.parquet(table)
    stream = spark.readStream.schema(stored.schema).option("maxBytesPerTrigger", batch_bytes) \
        .parquet(table).select("digest", F.struct(
            F.col(f"doc.`{id_col}`").isNull().alias("unnamed"), F.col(f"doc.`{id_col}`").alias("id"),
            "load", "row", F.input_file_name().alias("file")).alias("keep"))
    state = stream.groupBy("digest").agg(F.min("keep").alias("keep"), F.count("*").alias("size"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(posixpath.join(index, "changes", f"batch={batch}"))

    with settings(spark, STATE_SETTINGS):
        state.writeStream.outputMode("update").trigger(availableNow=True) \
            .option("checkpointLocation", posixpath.join(index, "state")) \
            .foreachBatch(write).start().awaitTermination()
    # An entry's size only grows and its retained row only gets smaller.
    return spark.read.parquet(posixpath.join(index, "changes")).groupBy("digest") \
        .agg(F.min("keep").alias("keep"), F.max("size").alias("size"))


def _kept() -> Column:
    """Whether a row is the one that its content's entry keeps."""
    return (F.col("row") == F.col("keep.row")) & (F.col("load") == F.col("keep.load"))


def confirmed(stored: DataFrame, entries: DataFrame, id_col: str, text: str,
              digest: Callable[[Column], Column]) -> DataFrame:
    """Every stored row with the entry of its content: compares full texts where a digest repeats."""
    own = F.struct(F.col(f"doc.`{id_col}`").isNull().alias("unnamed"),
                   F.col(f"doc.`{id_col}`").alias("id"), "load", "row", F.lit("").alias("file"))
    hits = stored.join(entries.where("size > 1").select("digest", "keep"), "digest")
    # Equal texts are merged before rows move, so a large group of copies stays small.
    contents = hits.groupBy(normalised(F.col(f"doc.`{text}`")).alias("content")) \
        .agg(F.max(_kept()).alias("retained"))
    others = contents.where("not retained").select(digest(F.col("content")).alias("digest")) \
        .distinct().checkpoint()
    rows = stored.join(entries, "digest")
    if others.isEmpty():
        return rows
    shared = stored.join(others, "digest", "left_semi") \
        .withColumn("content", normalised(F.col(f"doc.`{text}`")))
    apart = shared.groupBy("content").agg(F.min(own).alias("keep"), F.count("*").alias("size"))
    return rows.join(others, "digest", "left_anti").unionByName(
        shared.join(apart, "content").select(*rows.columns))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Every document (struct ``doc``) with ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal when they are identical after replacing each run of white
    space by one space; NULL equals an empty text.  Of equal texts the smallest
    id stays, of rows that repeat it exactly one, and rows without an id only
    if no other has that text.
    """
    spark = docs.sparkSession
    table, index = posixpath.join(folder := work_dir(spark), "documents"), posixpath.join(folder, "index")
    store(docs, table, text, digest)
    entries = update_index(spark, table, index, id_col)
    rows = confirmed(spark.read.parquet(table), entries, id_col, text, digest)
    return rows.select("doc", F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"),
                       _kept().alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document, with its own columns, of every group of equal texts."""
    return exact_duplicates(docs, id_col, text).where("kept").select("doc.*")


def exact_duplicates_from(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the document that stays for its text, and how many share that text."""
    docs = spark.read.parquet(posixpath.join(root, "documents.parquet")).select("doc_id", "text")
    return exact_duplicates(docs).select(
        "doc.doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
