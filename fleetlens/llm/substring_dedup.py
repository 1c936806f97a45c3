"""Passages that earlier documents already hold, found from fixed-block anchors.

Words are cut into non-overlapping blocks of a fixed length in every document;
these are the anchors.  A passage of ``window`` words that occurs in two
documents contains a whole anchor of either, so every rolling run of that
length in the other document is looked up among the anchors.  Around each hit
the repeat is extended as far as the documents agree: a word belongs to it if a
window over it begins with the same words in a document with a smaller id.

Documents are dealt to portions of bounded size, and each portion sends a run
once however often it holds it.  What travels are sorted arrays of hashes, one
per pair of portion and bucket, so a passage found in very many documents costs
each portion one entry and is never spread into pairs of documents.
"""

from __future__ import annotations

import hashlib
import posixpath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value
from fleetlens.llm import texts

ship_by_value(__name__)

WINDOW = 13
#: Bytes of text that one portion holds on average.
PORTION_BYTES = 12 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)
#: A document without an id comes after all others.
NO_ID = (1 << 63) - 1
PAYLOAD = "bucket int, portion int, first binary, second binary"


def pack(values: np.ndarray) -> bytes:
    """Compress ascending unsigned integers: differences, one plane of bytes after the other."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.uint32) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd"), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel(), dtype=kind)


def runs_at(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words that begin at each position."""
    out = np.zeros(len(at), np.uint64)
    for i in range(length):
        out = (out ^ hashes[at + i]) * MIX
        out ^= out >> np.uint64(29)
    return out


def within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class Portion:
    """The documents of one portion with hashes of their words."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        # Anchors of this length: every window holds a whole one wherever it begins.
        self.window, self.anchor, self.buckets = window, (window + 1) // 2, buckets
        self.ids = pc.fill_null(table.column("id").combine_chunks(), NO_ID).to_numpy(zero_copy_only=False)
        self.words = texts.split_words(table.column("text").combine_chunks())
        self.first = self.words.first
        coded = self.words.array().dictionary_encode()
        self.codes = coded.indices.to_numpy()
        digests = b"".join(hashlib.blake2b(w, digest_size=16).digest() for w in coded.dictionary.to_pylist())
        #: Two independent 64-bit hashes of every distinct word.
        self.hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        self.doc = np.repeat(np.arange(len(self.ids)), np.diff(self.first))

    def begins(self, length: int) -> np.ndarray:
        """Where a run of ``length`` words inside one document begins."""
        ends = self.doc[length - 1:]
        return np.flatnonzero(self.doc[: len(ends)] == ends)

    def keys(self, at: np.ndarray) -> np.ndarray:
        """Bucket and 32-bit hash of the anchor-long runs at these positions, as one number."""
        run = runs_at(self.hashes[:, 0][self.codes], at, self.anchor)
        return (run >> np.uint64(32)) % np.uint64(self.buckets) << np.uint64(32) | run & LOW

    def by_bucket(self, keys: np.ndarray) -> list[np.ndarray]:
        """Sorted keys, cut into the buckets' 32-bit hashes."""
        cuts = np.searchsorted(keys, np.arange(1, self.buckets, dtype=np.uint64) << np.uint64(32))
        return [part.astype(np.uint32) for part in np.split(keys, cuts)]

    def candidates(self, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that hold a run found as an anchor elsewhere: where they begin and their hashes."""
        at = self.begins(self.anchor)
        hit = np.zeros(len(self.codes) + 1, np.int64)
        hit[at[within(self.keys(at), live)] + 1] = 1
        hits = np.cumsum(hit)
        begin = self.begins(self.window)
        begin = begin[hits[begin + self.window - self.anchor + 1] > hits[begin]]
        return begin, np.stack([runs_at(self.hashes[:, k][self.codes], begin, self.window) for k in (0, 1)], 1)

    def distinct(self, begin: np.ndarray, hashes: np.ndarray):
        """Distinct windows in order of bucket and hash: their hashes, smallest document id,
        bucket bounds, and the number of the distinct window at each position."""
        bucket = hashes[:, 0] % np.uint64(self.buckets)
        order = np.lexsort((hashes[:, 1], hashes[:, 0], bucket))
        ordered = hashes[order]
        new = np.append(True, (ordered[1:] != ordered[:-1]).any(1))[: len(order)]
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        least = np.full(int(new.sum()), NO_ID)
        np.minimum.at(least, number, self.ids[self.doc[begin]])
        bounds = np.searchsorted(bucket[order][new], np.arange(self.buckets + 1, dtype=np.uint64))
        return ordered[new], least, bounds, number

    def kept(self, removed: np.ndarray) -> pa.Array:
        """The words that stay of every document, joined by one space."""
        stay = np.flatnonzero(~removed)
        sizes = np.diff(self.words.offsets)[stay]
        last = np.append(self.doc[stay][1:] != self.doc[stay][:-1], True)[: len(stay)]
        ends = np.cumsum(sizes + ~last)
        letters = np.ones(int(ends[-1]) if len(ends) else 0, bool)
        letters[ends[~last] - 1] = False
        data = np.full(len(letters), 32, np.uint8)
        data[letters] = self.words.data[np.repeat(~removed, np.diff(self.words.offsets))]
        upto = np.concatenate([[0], ends])[np.searchsorted(self.doc[stay], np.arange(len(self.ids) + 1))]
        return pa.Array.from_buffers(pa.large_string(), len(self.ids), [
            None, pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _payload(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    columns = zip(*rows) if rows else [()] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "portion", "first", "second"])


def _live(found: pa.Table) -> np.ndarray:
    """Keys of the live runs that a portion was told of, ascending."""
    rows = sorted((b, f) for b, f, s in zip(*(found.column(c).to_pylist() for c in ("bucket", "first", "second")))
                  if s is None)
    return np.concatenate([np.empty(0, np.uint64)] + [
        unpack(f).astype(np.uint64) | np.uint64(b << 32) for b, f in rows])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                      window: int = WINDOW, portion_bytes: int = PORTION_BYTES) -> DataFrame:
    """Every document without the passages that a document with a smaller id holds.

    Words are separated by white space and compared unchanged.  A word goes if
    some window of ``window`` words over it also begins in a document with a
    smaller id, judged on the texts as given.  Returns the id, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by one space.  NULL
    texts have no words; rows that share an id keep what only they share; rows
    without an id come after all others.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    portions = max(-(-size // portion_bytes), 2 * spark.sparkContext.defaultParallelism)
    dealt = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")) \
        .withColumn("portion", F.pmod(F.xxhash64("id", "text"), F.lit(portions)).cast("int"))

    def look_up(key, table):
        """Send each distinct run once: all rolling runs, and the anchors among them."""
        it = Portion(table, window, portions)
        at = it.begins(it.anchor)
        keys = it.keys(at)
        anchors = np.unique(keys[(at - it.first[it.doc[at]]) % it.anchor == 0])
        order = np.argsort(keys, kind="stable")
        keys, doc = keys[order], it.doc[at[order]]
        again = keys[1:] == keys[:-1]
        # Runs that several documents of this portion hold need no other portion.
        several = np.unique(keys[1:][again & (doc[1:] != doc[:-1])])
        runs = keys[np.append(True, ~again)[: len(keys)]]
        parts = zip(*(it.by_bucket(k) for k in (runs, anchors, several)))
        return _payload([(b, key[0].as_py(), pack(r), _join(pack(a), pack(s)))
                         for b, (r, a, s) in enumerate(parts) if len(r)])

    def meet(key, table):
        """Runs of one bucket that are an anchor somewhere and stand in two documents or more."""
        runs = [unpack(r) for r in table.column("first").to_pylist()]
        anchors, several = zip(*(map(unpack, _split(s)) for s in table.column("second").to_pylist()))
        every = np.sort(np.concatenate(runs))
        shared = np.union1d(every[1:][every[1:] == every[:-1]], np.concatenate(several))
        live = np.intersect1d(shared, np.concatenate(anchors))
        told = ((p, live[within(live, r)]) for p, r in zip(table.column("portion").to_pylist(), runs))
        return _payload([(key[0].as_py(), p, pack(found), None) for p, found in told if len(found)])

    def extend(key, table, found):
        """Send the windows around live runs with the smallest id that holds each."""
        if not len(table):
            return _payload([])
        it = Portion(table, window, portions)
        hashes, least, bounds, _ = it.distinct(*it.candidates(_live(found)))
        return _payload([(b, key[0].as_py(), hashes[a:z].tobytes(), pa.compress(least[a:z].tobytes(), "zstd", asbytes=True))
                         for b, (a, z) in enumerate(zip(bounds, bounds[1:])) if z > a])

    def earliest(key, table):
        """Tell each portion which of its windows begin in an earlier document of another one."""
        hashes = [np.frombuffer(h, np.uint64).reshape(-1, 2) for h in table.column("first").to_pylist()]
        least = [np.frombuffer(pa.decompress(i, 8 * len(h), "zstd"), np.int64)
                 for i, h in zip(table.column("second").to_pylist(), hashes)]
        every, ids = np.concatenate(hashes), np.concatenate(least)
        order = np.lexsort((ids, every[:, 1], every[:, 0]))
        new = np.append(True, (every[order][1:] != every[order][:-1]).any(1))
        first = np.empty(len(order), np.int64)
        first[order] = ids[order][new][np.cumsum(new) - 1]
        earlier = np.split(first < ids, np.cumsum([len(h) for h in hashes])[:-1])
        return _payload([(key[0].as_py(), p, len(e).to_bytes(8, "little"), np.packbits(e).tobytes())
                         for p, e in zip(table.column("portion").to_pylist(), earlier)])

    def cut(key, table, found):
        if not len(table):
            return out_schema.empty_table()
        it = Portion(table, window, portions)
        begin, hashes = it.candidates(_live(found))
        _, least, bounds, number = it.distinct(begin, hashes)
        earlier = np.zeros(len(least), bool)
        for b, n, bits in zip(*(found.column(c).to_pylist() for c in ("bucket", "first", "second"))):
            if bits is not None:
                earlier[bounds[b]: bounds[b + 1]] = np.unpackbits(
                    np.frombuffer(bits, np.uint8), count=int.from_bytes(n, "little"))
        begin = begin[earlier[number] | (it.ids[it.doc[begin]] > least[number])]
        cover = np.zeros(len(it.codes) + 1, np.int64)
        np.add.at(cover, begin, 1)
        np.add.at(cover, begin + window, -1)
        removed = np.cumsum(cover[:-1]) > 0
        gone = np.bincount(it.doc[removed], minlength=len(it.ids))
        return pa.table([table.column("id"), pa.array(np.diff(it.first)), pa.array(gone), it.kept(removed)],
                        schema=out_schema)

    out_schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                            ("kept", pa.string())])
    by_portion = dealt.groupBy("portion")
    live = by_portion.applyInArrow(look_up, PAYLOAD).groupBy("bucket").applyInArrow(meet, PAYLOAD)
    told = by_portion.cogroup(live.groupBy("portion")).applyInArrow(extend, PAYLOAD) \
        .groupBy("bucket").applyInArrow(earliest, PAYLOAD)
    return by_portion.cogroup(live.union(told).groupBy("portion")).applyInArrow(
        cut, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def _join(a: bytes, b: bytes) -> bytes:
    return len(a).to_bytes(8, "little") + a + b


def _split(data: bytes) -> tuple[bytes, bytes]:
    size = 8 + int.from_bytes(data[:8], "little")
    return data[8:size], data[size:]


def unique_passages_from(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document an earlier one already holds, and a digest of the rest."""
    docs = spark.read.parquet(posixpath.join(root, "documents.parquet"))
    return repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
