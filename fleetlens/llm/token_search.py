"""Count and find tokens in a stored corpus.

Each shard answers from its bit planes alone; its ids are never put back in
order.  Only counts or places leave a task.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value
from fleetlens.llm.token_store import MISSING, SHARD, WaveletMatrix

ship_by_value(__name__)

#: Places in one batch of a task's result.
BATCH = 100_000


def count_tokens(spark: SparkSession, path: str, tokens: Iterable[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in all shards below ``path``: ``token`` and ``count``.

    A token that occurs nowhere counts 0, and one that is asked for twice has one row.
    """
    wanted = sorted(set(tokens))

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = WaveletMatrix(row["planes"], row["n_tokens"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted, pa.int64()), pa.array([shard.rank(t) for t in wanted], pa.int64())], ["token", "count"])

    found = spark.read.schema(SHARD).parquet(path).select("n_tokens", "planes").mapInArrow(count, "token long, count long")
    return spark.createDataFrame([(t,) for t in wanted], "token long") \
        .join(found.groupBy("token").agg(F.sum("count").alias("count")), "token", "left") \
        .select("token", F.coalesce("count", F.lit(0)).alias("count"))


def find_tokens(spark: SparkSession, path: str, tokens: Iterable[int], id_col: str = "doc_id") -> DataFrame:
    """Every occurrence of ``tokens``: the document's id (NULL if it has none), ``token``, and its
    ``position`` among the ids of that document, from 0."""
    wanted = sorted(set(tokens))

    def find(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = WaveletMatrix(row["planes"], row["n_tokens"])
                names, sizes = (np.frombuffer(row[c], "<i8") for c in ("doc_ids", "doc_sizes"))
                ends = np.cumsum(sizes)
                for token in wanted:
                    places = shard.places(token)
                    for at in np.split(places, range(BATCH, len(places), BATCH)):
                        doc = np.searchsorted(ends, at, "right")
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names[doc], mask=names[doc] == MISSING), pa.array(np.full(len(at), token, np.int64)),
                             pa.array(at - (ends - sizes)[doc])], ["id", "token", "position"])

    return spark.read.schema(SHARD).parquet(path).select("n_tokens", "doc_ids", "doc_sizes", "planes") \
        .mapInArrow(find, "id long, token long, position long").withColumnRenamed("id", id_col)
