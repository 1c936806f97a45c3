"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id",
                    text: str = "text", size: int = 20_000) -> DataFrame:
    """At most ``size`` rows (label, text), half of them for each label where both have enough.

    Rows are drawn by a hash of their id, so reruns agree.  The drawn ids are
    few whatever the corpus holds, and travel to the texts instead of the texts
    travelling to them.  Labels other than 0 and 1, and rows without an id, are
    left out.
    """
    rows = labels.select(F.col(id_col).alias("of"), F.col(label).cast("int").alias("label")) \
        .where("of is not null and label in (0, 1)")
    draw = F.xxhash64(F.lit(5), "of")
    halves = [rows.where(F.col("label") == value).orderBy(draw).limit(size // 2) for value in (0, 1)]
    drawn = F.broadcast(halves[0].union(halves[1]).dropDuplicates(["of"]))
    return docs.select(F.col(id_col).alias("of"), F.col(text).alias("text")) \
        .join(drawn, "of").select("label", "text")
