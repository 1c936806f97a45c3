"""Near-duplicate texts by 64-bit SimHash fingerprints that differ in few bits.

Fingerprints within three bits are found through the binary Golay code.  A
fingerprint is cut into three segments; of three differing bits, at most one
segment can hold two or more, so in some pair of segments each has at most
one.  Every 23-bit word lies within three bits of exactly one codeword.  A word
one bit away from another therefore has its own nearest codeword within four
bits of the other, and each word has at most six codewords that near.  So every
fingerprint is filed under the codeword indices near both segments of each
pair, and meets its partners where one of the two is filed under its nearest.
Pairs that meet are compared bit by bit.

Equal fingerprints are one entry, and a crowded key yields links that connect
its fingerprints rather than all their pairs, so large groups of copies cost no
more than their rows.
"""

from __future__ import annotations

import itertools
import posixpath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value
from fleetlens.llm import texts
from fleetlens.llm.components import connected_components

ship_by_value(__name__)

#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
MAX_BITS = 3
#: Entries of one key beyond which its links are found by search instead of by offset.
CROWDED = 64


def fingerprints(column: pa.Array, words: int) -> np.ndarray:
    """SimHash of every text: a bit is 1 if over half the hashes of its shingles have it set."""
    import xxhash

    raw, at = texts.utf8_bytes(column)
    space = (raw == 32) | ((raw - np.uint8(9)) < 5)
    lowered = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    lowered[space] = 32
    inside = ~space
    begins = inside.copy()
    begins[1:] &= space[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, at)
    # Keep one space after each word: word i then begins at its letters before it plus i.
    lengths = np.diff(np.append(np.concatenate([[0], np.cumsum(inside)])[starts], inside.sum()))
    ends = np.cumsum(lengths + 1) - 1
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
    letters = np.ones(len(joined), bool)
    letters[ends] = False
    joined[letters] = lowered[inside]
    opens = ends - lengths
    n_words = np.diff(first)
    n_shingles = np.where(n_words > words, n_words - words + 1, np.minimum(n_words, 1))
    total = int(n_shingles.sum())
    out = np.zeros(len(column), np.uint64)
    if not total:
        return out
    shingle_at = np.concatenate([[0], np.cumsum(n_shingles)])
    begin = np.arange(total) + np.repeat(first[:-1] - shingle_at[:-1], n_shingles)
    end = begin + np.repeat(np.minimum(n_words, words), n_shingles) - 1
    data, of = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([of(data[a:b], 42) for a, b in zip(opens[begin].tolist(), ends[end].tolist())],
                      np.uint64)
    full = np.flatnonzero(n_shingles)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, shingle_at[full], axis=0, dtype=np.int32)
    major = ones * 2 > n_shingles[full][:, None]
    out[full] = np.packbits(major, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - 11
    return word


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and per remainder the (up to six) error patterns of at
    most four bits that lead to a codeword, fewest bits first, filled up with -1."""
    upper = np.array([_remainder(m << 11) for m in range(1 << 12)], np.int32)
    patterns = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in itertools.combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            patterns[_remainder(word)].append(word)
    return upper, np.array([p + [-1] * (6 - len(p)) for p in patterns], np.int32)


def filing_keys(prints: np.ndarray, upper: np.ndarray, patterns: np.ndarray):
    """Rows (position in ``prints``, key, filed under nearest codewords) for every fingerprint."""
    near = []
    for start, length in SEGMENTS:
        word = (prints >> np.uint64(start) & np.uint64((1 << length) - 1)).astype(np.int32)
        errors = patterns[upper[word >> 11] ^ word & 0x7FF]
        near.append(np.where(errors < 0, -1, (word[:, None] ^ errors) >> 11))
    rows, keys, nearest = [], [], []
    for number, (a, b) in enumerate(itertools.combinations(near, 2)):
        for i, j in itertools.product(range(6), repeat=2):
            found = np.flatnonzero((a[:, i] >= 0) & (b[:, j] >= 0))
            rows.append(found)
            keys.append(number << 24 | a[found, i] << 12 | b[found, j])
            nearest.append(np.full(len(found), i == j == 0))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(nearest)


def _spanning(prints: np.ndarray, max_bits: int):
    """Links that connect all fingerprints of one key that chains of close pairs connect."""
    left = prints
    while len(left):
        ready, left = [left[0]], left[1:]
        while ready and len(left):
            one = ready.pop()
            close = np.bitwise_count(left ^ one) <= max_bits
            for other in left[close]:
                yield one, other
            ready.extend(left[close])
            left = left[~close]


def close_pairs(keys: np.ndarray, prints: np.ndarray, nearest: np.ndarray, max_bits: int):
    """Links between fingerprints that share a key; rows must be sorted by key."""
    size = np.diff(np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)))
    crowded = np.repeat(size > CROWDED, size)
    found = [np.array(list(_spanning(np.unique(group), max_bits)), np.uint64).reshape(-1, 2)
             for group in np.split(prints[crowded], np.cumsum(size[size > CROWDED])[:-1])
             if len(group)]
    keys, prints, nearest = keys[~crowded], prints[~crowded], nearest[~crowded]
    at = np.arange(len(keys))
    for step in range(1, CROWDED):
        at = at[at < len(keys) - step]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        close = (nearest[at] | nearest[at + step]) & (
            np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits)
        found.append(np.stack([prints[at[close]], prints[at[close] + step]], 1))
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.uint64)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct values of the long column ``fingerprint``.

    Every two fingerprints within ``max_bits`` (3 at most) are connected by a
    chain of links, and every link joins two that are that close.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the segments find up to {MAX_BITS} differing bits")

    def file(batches):
        upper, patterns = golay_tables()
        for batch in batches:
            for part in (batch.slice(i, 20_000) for i in range(0, len(batch), 20_000)):
                values = part.column(0).to_numpy().view(np.uint64)
                rows, keys, nearest = filing_keys(values, upper, patterns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.astype(np.int32)), pa.array(values[rows].view(np.int64)),
                     pa.array(nearest)], ["key", "fingerprint", "nearest"])

    def link(batches):
        rest = None
        for batch in itertools.chain(batches, [None]):
            # A key's rows may go on in the next batch: keep its last key back.
            if batch is not None:
                keys, values, near = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
                values = values.view(np.uint64)
                if rest is not None:
                    keys, values, near = (np.concatenate(p) for p in zip(rest, (keys, values, near)))
                cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
                rest = keys[cut:], values[cut:], near[cut:]
                keys, values, near = keys[:cut], values[:cut], near[:cut]
            elif rest is None:
                return
            else:
                keys, values, near = rest
            if len(keys):
                pairs = close_pairs(keys, values, near, max_bits).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())],
                                                 ["a", "b"])

    filed = prints.select("fingerprint").mapInArrow(file, "key int, fingerprint long, nearest boolean")
    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 3,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: the id, its ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that chains of fingerprints within
    ``max_bits`` reach.  A text with fewer than ``words`` words is one shingle;
    a NULL, empty or blank text has fingerprint 0 and is linked like any other.
    Rows without an id take part but never name a group.
    """
    def compute(batches):
        for batch in batches:
            for part in texts.slices(batch, "text", 2 << 20):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(fingerprints(part.column("text"), words).view(np.int64))],
                    ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    # Written once: the fingerprints are read several times below.
    marked = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")) \
        .mapInArrow(compute, f"id {kind}, fingerprint long").checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected_components(close_fingerprints(distinct, max_bits))
    # Only linked fingerprints need a group; the others name themselves.
    linked = groups.join(distinct, F.col("node") == F.col("fingerprint")) \
        .select("fingerprint", "label", "least")
    named = linked.groupBy("label").agg(F.min("least").alias("group_least"))
    of_print = distinct.join(linked.join(named, "label").select("fingerprint", "group_least"),
                             "fingerprint", "left") \
        .select("fingerprint", F.coalesce("group_least", "least").alias("component_id"))
    return marked.join(of_print, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 3,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id, with its own columns, of every near-duplicate group.

    Documents are told apart by id and text, so ids may repeat; rows that repeat
    both stay or go together.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.xxhash64(text).alias("text"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("key"))
    groups = near_duplicates(whole.select("key", F.col(f"doc.`{text}`").alias("text")), "key", "text",
                             words, max_bits)
    first = groups.where(F.col("key") == F.col("component_id")).select(F.col("key").alias("first"))
    return whole.join(first, F.col("key").eqNullSafe(F.col("first")), "left_semi").select("doc.*")


def near_duplicates_from(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    docs = spark.read.parquet(posixpath.join(root, "documents.parquet"))
    return near_duplicates(docs).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
