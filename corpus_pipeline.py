"""Prepare a text corpus for training: filter, deduplicate, mix and encode it, stage by stage.

Every stage takes the session, the documents that the stage before it left, and
the folder of the exported tables.  It returns the documents that go on, with
the columns of the table ``documents``; the last one adds their token ids.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import bpe, exact_dedup, mixing, simhash, toxicity
from fleetlens.llm.boosted_trees import held_out
from fleetlens.sources.tables import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a network trained on the labelled ones doesn't find toxic."""
    labels = spark.read.parquet(posixpath.join(root, "labels.parquet")).where(~held_out())
    return toxicity.drop_toxic(docs, labels)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose texts differ at most in white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group connected by SimHash fingerprints within three bits."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them: 150% of all words, sources weighted 5, 2, 1."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the exported documents; each stage's result is written and read again."""
    docs, folder = spark.read.parquet(posixpath.join(root, "documents.parquet")), work_dir(spark)
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
