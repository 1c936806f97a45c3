"""Phrases whose words occur together far more often than apart, counted by an index per shard.

Each shard of the corpus is one bidirectional FM-index over word ids: its
positions sorted by the words that follow, and again by the words that precede.
The occurrences of a phrase are an interval in both orders.  Adding a word on
the left splits the interval by the words in front of it (a Burrows-Wheeler
step), adding one on the right does the same in the other order; so all phrases
up to a given length come out with their counts, and no text is scanned per
phrase.  Counts are summed across shards.

Most phrases are rare, and shuffling their words would move more than the
texts.  A first pass therefore adds up the counts of all phrases by a 40-bit hash
alone, and marks what reaches the least count in a bit table of fixed size.  The
second pass spells out marked phrases only.  Hashes or bits that collide let a
rare phrase through, which its exact count then drops.  Hash and count travel in
one number, sorted, which compresses to about half.
"""

from __future__ import annotations

import posixpath
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value
from fleetlens.llm import texts
from fleetlens.llm.substring_dedup import runs_at

ship_by_value(__name__)

#: Bytes of text in one index; a longer text stays whole.
SHARD_BYTES = 2 << 20
#: Bits of the table that marks frequent phrases.
MARKS = 1 << 26
#: Bits of a number that hold the count of a phrase in one shard; those above hold its hash.
COUNT_BITS = 24
PHRASE = 3


def stable_order(values: np.ndarray) -> np.ndarray:
    """Positions that sort integers from 0 on, equal ones in order; packed with their values where both fit."""
    width = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + width > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values.astype(np.int64) << width | np.arange(len(values))) & (1 << width) - 1


class Intervals(NamedTuple):
    """Phrases of one length: where their rows begin in both orders, and how many they are."""

    following: np.ndarray
    preceding: np.ndarray
    count: np.ndarray


class WordIndex:
    """A bidirectional FM-index over word ids from 1 on, with 0 between pieces and at both ends."""

    def __init__(self, ids: np.ndarray, depth: int = PHRASE):
        self.ids, self.depth = ids, depth
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(ids))])

    @cached_property
    def by_following(self) -> np.ndarray:
        return self._order(self.ids, self.depth, 1)

    @cached_property
    def _left(self) -> tuple[np.ndarray, np.ndarray]:
        """The word before each row, and the row of that word (the LF mapping)."""
        symbols = np.roll(self.ids, 1)[self.by_following]
        return symbols, self._rows(symbols)

    @cached_property
    def _right(self) -> tuple[np.ndarray, np.ndarray]:
        """The same for the word behind, in the other order."""
        symbols = np.roll(self.ids, -1)[self._order(self.ids, self.depth, -1)]
        return symbols, self._rows(symbols)

    @staticmethod
    def _order(ids: np.ndarray, depth: int, step: int) -> np.ndarray:
        """Positions sorted by the ``depth`` words from each on, rightwards or leftwards."""
        width = int(ids.max(initial=1)).bit_length()
        at_once, order = 63 // width, None
        for end in range(depth, 0, -at_once):
            key = np.zeros(len(ids), np.int64)
            for k in range(max(end - at_once, 0), end):
                key = key << width | np.roll(ids, -step * k)
            order = np.argsort(key) if order is None else order[np.argsort(key[order], kind="stable")]
        return order

    @staticmethod
    def _rows(symbols: np.ndarray) -> np.ndarray:
        rows = np.empty(len(symbols), np.int64)
        rows[stable_order(symbols)] = np.arange(len(symbols))
        return rows

    def words(self) -> Intervals:
        start, count = self.starts[1:-1], np.diff(self.starts)[1:]
        return Intervals(start, start, count)

    def _extend(self, start: np.ndarray, other: np.ndarray, count: np.ndarray, symbols: np.ndarray, rows: np.ndarray):
        """Split intervals by the word beside them: starts in both orders and sizes of the new ones."""
        number = np.repeat(np.arange(len(start)), count)
        before = np.cumsum(count) - count
        at = np.arange(len(number)) + np.repeat(start - before, count)
        pair = number * len(self.starts) + symbols[at]
        order = stable_order(pair)
        new = np.flatnonzero(np.append(True, np.diff(pair[order]) != 0)[: len(order)])
        first, size = order[new], np.diff(np.append(new, len(order)))
        number, symbol = np.divmod(pair[first], len(self.starts))
        # In the other order, a phrase's rows are sorted by exactly the word that was added.
        smaller = np.cumsum(size) - size - before[number]
        kept = symbol > 0
        return rows[at[first]][kept], (other[number] + smaller)[kept], size[kept]

    def extend_left(self, phrases: Intervals) -> Intervals:
        """All phrases with one more word in front, sorted by the shorter phrase."""
        return Intervals(*self._extend(phrases.following, phrases.preceding, phrases.count, *self._left))

    def extend_right(self, phrases: Intervals) -> Intervals:
        """All phrases with one more word behind, sorted by the shorter phrase."""
        back, ahead, count = self._extend(phrases.preceding, phrases.following, phrases.count, *self._right)
        return Intervals(ahead, back, count)

    def phrases(self, longest: int = PHRASE):
        """Every phrase of 1 to ``longest`` words: its length, a position where each occurs, and counts."""
        found = self.words()
        for length in range(1, longest + 1):
            if length > 1:
                found = self.extend_right(found) if length % 2 else self.extend_left(found)
            yield length, self.by_following[found.following], found.count


def split_pieces(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-cased words (A-Z only) of all texts, the text of each, and where a new piece begins."""
    raw, at = texts.utf8_bytes(column)
    kind = np.zeros(256, np.uint8)
    kind[[9, 32]] = 1
    kind[[*b".,;:!?", *range(10, 14)]] = 2
    kinds = kind[raw]
    inside = kinds == 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = inside[heads]
    ends[heads[1:] - 1] = inside[heads[1:] - 1]
    starts = np.flatnonzero(begins)
    sizes = np.flatnonzero(ends) + 1 - starts
    letters = raw[inside]
    letters = letters + ((letters - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)
    piece = np.searchsorted(np.flatnonzero(kinds == 2), starts)
    text = np.searchsorted(at, starts, "right") - 1
    new = np.append(True, (piece[1:] != piece[:-1]) | (text[1:] != text[:-1]))[: len(starts)]
    return texts.binary_array(np.append(0, np.cumsum(sizes)), letters), text, new


class Shard:
    """The index of one run of texts; words of different groups are different words."""

    def __init__(self, table: pa.Table):
        import xxhash

        column, groups = (pa.concat_arrays(table.column(c).chunks) for c in ("text", "group"))
        words, text, new = split_pieces(column)
        words, groups = words.dictionary_encode(), groups.dictionary_encode()
        self.spelled, self.groups = words.dictionary, groups.dictionary
        pairs = groups.indices.to_numpy()[text].astype(np.int64) * max(len(self.spelled), 1) + words.indices.to_numpy()
        coded = pa.array(pairs).dictionary_encode()
        self.pairs = coded.dictionary.to_numpy()
        at = np.arange(len(text)) + np.cumsum(new)
        ids = np.zeros(int(at[-1]) + 2 if len(at) else 2, np.int32)
        ids[at] = coded.indices.to_numpy() + 1
        self.index = WordIndex(ids)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.spelled.to_pylist()], np.uint64)
        names = np.array([xxhash.xxh64_intdigest(g, 1) for g in self.groups.to_pylist()], np.uint64)
        group, word = np.divmod(self.pairs, max(len(hashes), 1))
        self.hashes = np.append(np.uint64(0), hashes[word] ^ names[group] if len(hashes) else hashes)[ids]

    def hashed(self, at: np.ndarray, length: int) -> np.ndarray:
        """A hash of the phrases that begin at these positions, the same in every shard."""
        return runs_at(self.hashes, at, length).view(np.int64)

    def spell(self, at: np.ndarray, length: int) -> tuple[pa.Array, pa.Array]:
        """Groups and space-joined words of the phrases that begin at these positions."""
        pairs = [self.pairs[self.index.ids[at + k] - 1] for k in range(length)]
        words = [self.spelled.take(pa.array(p % len(self.spelled))).cast(pa.string()) for p in pairs]
        return self.groups.take(pa.array(pairs[0] // len(self.spelled))), pc.binary_join_element_wise(*words, " ")


def _shards(batches):
    """Gather texts until they fill an index."""
    held, size = [], 0
    for batch in batches:
        for part in texts.slices(batch, "text", SHARD_BYTES):
            held.append(part)
            size += pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
            if size >= SHARD_BYTES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def phrase_counts(docs: DataFrame, text: str = "text", group: str = "lang", least: int = 10) -> DataFrame:
    """Counts of all phrases of one to three words that occur ``least`` times in their group.

    Returns ``group``, ``phrase``, ``length`` and ``count``; the phrase "" of
    length 0 holds the number of all words of the group.
    """
    rows = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(group, F.lit("und")).alias("group"))

    most = (1 << COUNT_BITS) - 1

    def hashes(batches):
        for table in _shards(batches):
            shard = Shard(table)
            for length, at, count in shard.index.phrases():
                coded = shard.hashed(at, length) & ~most | np.minimum(count, most)
                yield pa.RecordBatch.from_arrays([pa.array(np.sort(coded))], ["coded"])
            del shard
            pa.default_memory_pool().release_unused()

    of = F.shiftright("coded", COUNT_BITS)
    slot = F.col("of").bitwiseAND(MARKS - 1)
    # Each shard has combined its counts already: combining them again before they move only takes memory.
    marks = rows.mapInArrow(hashes, "coded long").repartition(of) \
        .groupBy(of.alias("of")).agg(F.sum(F.col("coded").bitwiseAND(most)).alias("count")) \
        .where(F.col("count") >= min(least, most)).groupBy(F.shiftright(slot, 5).alias("word")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), slot.bitwiseAND(31).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(MARKS // 32, np.int32)
    table[marks.column("word").to_numpy()] = marks.column("bits").to_numpy()
    marked = docs.sparkSession.sparkContext.broadcast(table)

    def spelled(batches):
        for table in _shards(batches):
            shard = Shard(table)
            for length, at, count in shard.index.phrases():
                if length == 1:
                    total = pa.table([shard.spell(at, 1)[0], pa.array(count)], ["group", "count"]) \
                        .group_by("group").aggregate([("count", "sum")])
                    yield from _rows(total["group"].combine_chunks(), pa.array([""] * len(total)), total["count_sum"])
                place = shard.hashed(at, length) >> COUNT_BITS & MARKS - 1
                kept = (marked.value[place >> 5] >> (place & 31) & 1).astype(bool)
                yield from _rows(*shard.spell(at[kept], length), pa.array(count[kept]))
            del shard
            pa.default_memory_pool().release_unused()

    phrase = F.substring_index("key", "\n", -1)
    return rows.mapInArrow(spelled, "key string, count long").repartition("key").groupBy("key").agg(F.sum("count").alias("count")) \
        .where((F.col("count") >= least) | F.endswith("key", F.lit("\n"))).select(
            F.expr("left(key, length(key) - length(substring_index(key, '\\n', -1)) - 1)").alias("group"), phrase.alias("phrase"),
            F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("length"), "count")


def _rows(groups: pa.Array, phrases: pa.Array, counts):
    """Phrases under one key with their group; no phrase holds the line break between the two."""
    keys = pc.binary_join_element_wise(groups.cast(pa.string()), phrases, "\n")
    yield from pa.table([keys, counts], ["key", "count"]).to_batches()


def collocations(docs: DataFrame, text: str = "text", group: str = "lang", least: int = 10, inside: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each group by how much their parts belong together.

    Texts are lower-cased (A-Z) and split at punctuation and line breaks; no
    phrase crosses a split.  A phrase that occurs ``a`` times is cut into two
    parts that occur ``l`` and ``r`` times; its ``score`` is the millionfold of
    ``a * a / (l * r)``, rounded down, for the cut that scores lowest.  A phrase
    inside a longer one that occurs at least ``inside`` percent as often is left
    out.  NULL texts have no words, a NULL group is ``und``, and repeated rows
    count each time.  Returns ``group``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the group) and ``score``.
    """
    counts = phrase_counts(docs, text, group, least).checkpoint()
    words = F.split("phrase", " ")
    phrases = counts.where("length > 1").withColumn("words", words).withColumnRenamed("count", "a")
    cuts = phrases.select("group", "phrase", "length", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"), "words") \
        .select("group", "phrase", "length", "a", "cut",
                F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
                F.array_join(F.slice("words", F.col("cut") + 1, F.col("length")), " ").alias("rest"))
    # Every part occurs at least as often as its phrase, so it is among the counts.
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.where("length > 0").select("group", F.col("phrase").alias(part), F.col("count").alias(name)),
                         ["group", part])
    big = lambda *names: [F.col(n).cast("decimal(19,0)") for n in names]
    a, l, r = big("a", "l", "r")
    # No part is rarer than the phrase, so the quotient never passes a million.
    score = F.call_function("div", (a * a).cast("decimal(31,0)") * F.lit(1_000_000), (l * r).cast("decimal(38,0)")).cast("long")
    best = cuts.withColumn("score", score).groupBy("group", "phrase", "length", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("c")).select("group", "phrase", "length", "a", "c.l", "c.r", "c.score")
    inner = phrases.where("length > 2").select("group", "a", F.explode(F.array(
        F.array_join(F.slice("words", 1, 2), " "), F.array_join(F.slice("words", 2, 2), " "))).alias("phrase")) \
        .groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    alone = best.join(inner, ["group", "phrase"], "left") \
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("length = 0").select("group", F.col("count").alias("n"))
    return alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .join(totals, "group").select("group", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_from(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    docs = spark.read.parquet(posixpath.join(root, "documents.parquet"))
    return collocations(docs).select(F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"),
                                     "phrase", "a", "l", "r", "n", "score")
