"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics come from byte counts over whole Arrow batches.  Trees are grown on
binned values from a bounded sample of labelled documents and flattened into
arrays, so a batch of documents walks all trees level by level in numpy.
"""

from __future__ import annotations

import posixpath
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value
from fleetlens.llm import texts
from fleetlens.llm.sampling import labelled_sample

ship_by_value(__name__)

#: Labelled documents that training reads at most.
SAMPLE = 20_000
TREES, DEPTH, BINS, RATE, MIN_ROWS = 80, 4, 32, 0.2, 3


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text (float32); all zero for a NULL or empty text."""
    raw, at = texts.utf8_bytes(column)
    words = texts.split_words(column)

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return sums[at[1:]] - sums[at[:-1]]

    n_bytes, n_words = np.diff(at), np.diff(words.first)
    upper, digit = (raw - np.uint8(65)) < 26, (raw - np.uint8(48)) < 10
    text_of = np.repeat(np.arange(len(column)), n_words)
    codes = words.array().dictionary_encode().indices.to_numpy()
    distinct = np.bincount(np.unique(text_of << 32 | codes) >> 32, minlength=len(column))
    sizes = np.diff(words.offsets)
    last = words.data[words.offsets[1:] - 1] if len(sizes) else np.empty(0, np.uint8)
    wordwise = [np.bincount(text_of, w, len(column)) for w in (
        sizes, sizes.astype(float) ** 2, sizes == 1, last == 46, (last - np.uint8(33)) < 6, last == 42)]
    lines = count(raw == 10) + (n_bytes > 0)
    bytewise = [count(m) for m in (
        upper, digit, raw == 124, raw == 33, (raw - np.uint8(35)) < 4, raw == 42, raw == 44, raw >= 128, raw == 64,
        (raw == 60) | (raw == 62) | (raw == 123) | (raw == 125))]
    per_word, per_byte = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
    return np.column_stack([np.log1p(n_words), n_words / np.maximum(lines, 1), distinct / per_word,
                            *(w / per_word for w in wordwise), *(b / per_byte for b in bytewise)]).astype(np.float32)


class Forest(NamedTuple):
    """Trees as arrays: node ``i`` of a tree has children ``2i + 1`` and ``2i + 2``."""

    start: float
    feature: np.ndarray  # (trees, inner nodes)
    limit: np.ndarray  # go right above it
    value: np.ndarray  # (trees, leaves)

    def logit(self, rows: np.ndarray) -> np.ndarray:
        out, each = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            out += value[node - len(feature)]
        return out

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(rows)))


def grow(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost trees on the logistic loss; splits are chosen from histograms of binned values."""
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(width)] \
        if n else [np.empty(0)] * width
    binned = np.column_stack([np.searchsorted(e, rows[:, j], "left") for j, e in enumerate(edges)])
    share = (labels.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    logit, inner = np.full(n, start), (1 << DEPTH) - 1
    trees = []
    for _ in range(TREES if 0 < labels.sum() < n else 0):
        chance = 1 / (1 + np.exp(-logit))
        slope, bend = labels - chance, chance * (1 - chance) + 1e-6
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, nodes = (1 << level) - 1, 1 << level
            spot = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            size = nodes * width * BINS
            sums = [np.bincount(spot.ravel(), np.repeat(w, width), size).reshape(nodes, width, BINS).cumsum(2)
                    for w in (slope, bend, np.ones(n))]
            (g, h, c), (gt, ht, ct) = sums, (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (h + 1) + (gt - g) ** 2 / (ht - h + 1) - gt ** 2 / (ht + 1)
            gain[(c < MIN_ROWS) | (ct - c < MIN_ROWS)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for i, b in enumerate(best):
                j, k = divmod(int(b), BINS)
                if gain[i, j, k] > 1e-6 and k < len(edges[j]):
                    feature[first + i], limit[first + i] = j, edges[j][k]
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > limit[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        logit += value[leaf]
        trees.append((feature, limit, value))
    parts = [np.array([t[i] for t in trees]).reshape(len(trees), size) for i, size in enumerate(
        (inner, inner, inner + 1))]
    return Forest(start, parts[0].astype(np.int64), parts[1], parts[2])


def train(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text: str = "text",
          sample: int = SAMPLE) -> Forest:
    """Fit on at most ``sample`` labelled documents; the statistics are computed where the texts are."""
    def run(batches):
        for batch in batches:
            for part in texts.slices(batch, "text"):
                rows = statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.array(list(rows), pa.list_(pa.float32()))], ["label", "row"])

    found = labelled_sample(docs, labels, label, id_col, text, sample) \
        .mapInArrow(run, "label int, row array<float>").toPandas()
    rows = np.array(found["row"].tolist(), np.float32) if len(found) else np.zeros((0, 1), np.float32)
    return grow(rows, found["label"].to_numpy(float))


def score(docs: DataFrame, forest: Forest, text: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col`` (0 to 1, replacing a column of that name); an empty or NULL text gets one too."""
    @F.arrow_udf("double")
    def run(column: pa.Array) -> pa.Array:
        parts = [forest.score(statistics(p.column(0)))
                 for p in texts.slices(pa.RecordBatch.from_arrays([column], ["text"]), "text")]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn(score_col, run(F.col(text)))


def held_out(id_col: str = "doc_id", folds: int = 5):
    """Whether a document is kept from training: one in ``folds`` by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def quality_scores_from(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; labels of held-out documents are never read."""
    docs = spark.read.parquet(posixpath.join(root, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(posixpath.join(root, "labels.parquet")).where(~held_out())
    scored = score(docs, train(docs, labels, "quality"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
