"""Near-duplicate texts by the Jaccard similarity of their word shingles, found through SetSketch registers.

Every element of a set draws exponential waiting times, and a register keeps
the exponent of the shortest one, on a fine exponential scale.  Sketches of
parts merge by taking maxima, two registers agree about as often as the sets
overlap, and the counts of larger, smaller and equal registers give the joint
likelihood of any similarity.

* Equal sets become one node, so copies cost no more than their rows.
* Bands of registers are keys.  Nodes that share a key are compared by the
  likelihood of their registers; what may reach the wanted similarity is linked.
* Nodes that chains of such links connect are compared on their full sets, and
  only links confirmed there join documents.

A crowded key or chain is cut into blocks, and every pair of blocks is compared
in a task of its own.  A task sends links that connect its nodes, not all their
pairs, so the links grow with the documents and not with their pairs.
"""

from __future__ import annotations

import itertools
import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value
from fleetlens.llm import texts
from fleetlens.llm.components import connected_components
from fleetlens.llm.substring_dedup import runs_at

ship_by_value(__name__)

#: Ratio of neighbouring register values: close to 1, so registers of unlike sets rarely agree.
BASE = 1.001
#: Waiting times are divided by this, which keeps the registers of single elements above zero.
RATE = 20.0
#: Registers of a sketch: 24 bands of 5 miss a pair at a similarity of 0.85 once in a million.
BAND, BANDS = 5, 24
REGISTERS = BAND * BANDS
#: Standard deviations that an estimate may lie below the wanted similarity.
MARGIN = 5.0
#: Sketches, and elements of sets, that one block holds.
BLOCK_SKETCHES, BLOCK_ELEMENTS = 2048, 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits look independent."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of every text's shingles, ascending, end to end, and where each text's begin.

    Words are lower-cased (A-Z only).  Fewer than ``words`` words are one
    shingle; a text without words has none.
    """
    import xxhash

    raw, at = texts.utf8_bytes(column)
    lowered = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    split = texts.split_words(pa.Array.from_buffers(pa.large_binary(), len(column), [
        None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(lowered)]).cast(pa.large_string()))
    coded = split.array().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    hashes = hashes[coded.indices.to_numpy()] if len(hashes) else hashes
    n_words, out, of = np.diff(split.first), [], []
    for length in range(1, words + 1):
        here = np.flatnonzero(n_words >= words if length == words else n_words == length)
        runs = n_words[here] - length + 1
        begin = np.arange(runs.sum()) + np.repeat(split.first[here] - (np.cumsum(runs) - runs), runs)
        out.append(mixed(runs_at(hashes, begin, length)))
        of.append(np.repeat(here, runs))
    out, of = np.concatenate(out), np.concatenate(of)
    order = np.lexsort((out, of))
    out, of = out[order], of[order]
    new = np.append(True, (out[1:] != out[:-1]) | (of[1:] != of[:-1]))[: len(out)]
    return out[new], np.searchsorted(of[new], np.arange(len(column) + 1))


def sketches(elements: np.ndarray, first: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """One row of registers (16 bits each) per set; ``first`` says where each set's elements begin.

    An element's arrivals form one random stream over all registers; it is
    followed until it can't lower any register of its set.
    """
    count = len(first) - 1
    least = np.full(count * registers, np.inf)
    owner, live = np.repeat(np.arange(count), np.diff(first)), elements
    passed = np.zeros(len(elements))
    for step in itertools.count(1):
        if not len(live):
            break
        draw = mixed(live + np.uint64(step * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        chance = ((draw >> np.uint64(20)).astype(float) + 0.5) / float(1 << 44)
        passed -= np.log(chance) / registers
        register = ((draw & np.uint64(0xFFFFF)) * np.uint64(registers) >> np.uint64(20)).astype(np.int64)
        np.minimum.at(least, owner * registers + register, passed)
        if step < 8 or step % 16 == 0:
            going = passed < least.reshape(count, registers).max(1)[owner]
            live, owner, passed = live[going], owner[going], passed[going]
    full = np.isfinite(least)
    values = np.zeros(len(least))
    values[full] = np.floor(1 - np.log(least[full] / RATE) / np.log(BASE))
    return np.clip(values, 0, 65535).astype(np.uint16).reshape(count, registers)


def _slope(jaccard, u, v, larger, smaller, equal):
    """Derivative of the joint log-likelihood of register counts at a similarity; sets of relative
    sizes ``u`` and ``v``."""
    c = (BASE - 1) / BASE
    a, b = u - v * jaccard, v - u * jaccard
    pa_, pb = -np.log1p(-a * c) / np.log(BASE), -np.log1p(-b * c) / np.log(BASE)
    da, db = c / np.log(BASE) / (1 - a * c), c / np.log(BASE) / (1 - b * c)
    with np.errstate(divide="ignore", invalid="ignore"):
        return (np.where(equal > 0, equal * (v * da + u * db) / (1 - pa_ - pb), 0)
                - np.where(larger > 0, larger * v * da / pa_, 0) - np.where(smaller > 0, smaller * u * db / pb, 0))


def jaccard_estimate(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """The most likely similarity of one sketch to each of many, given the sizes of their sets."""
    u, v = size / (size + sizes), sizes / (size + sizes)
    larger, smaller = (one > many).sum(1), (one < many).sum(1)
    low, high = np.zeros(len(many)), np.minimum(u / v, v / u)
    for _ in range(40):
        middle = (low + high) / 2
        rising = _slope(middle, u, v, larger, smaller, many.shape[1] - larger - smaller) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2


def likely(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely similarity is ``least`` or more: the likelihood, which has one peak, still rises there."""
    u, v = size / (size + sizes), sizes / (size + sizes)
    fits = np.minimum(u / v, v / u) > least
    larger, smaller = (one > many).sum(1), (one < many).sum(1)
    u, v = np.where(fits, u, 0.5), np.where(fits, v, 0.5)
    return fits & (_slope(least, u, v, larger, smaller, many.shape[1] - larger - smaller) >= 0)


def spanning(count: int, close: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever chains of close items connect; ``close`` compares one with many."""
    left, links = np.arange(count), []
    while len(left):
        ready, left = [int(left[0])], left[1:]
        while ready and len(left):
            one = ready.pop()
            near = close(one, left)
            found = left[near].tolist()
            links.extend((one, other) for other in found)
            ready.extend(found)
            if found:
                left = left[~near]
    return links


def close_sketches(values: np.ndarray, sizes: np.ndarray, least: float) -> list[tuple[int, int]]:
    return spanning(len(values), lambda one, left: likely(values[one], values[left], sizes[one], sizes[left], least))


def close_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning links between sets whose intersection is ``percent`` of their union or more."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    held = np.zeros(int(codes.max(initial=0)) + 1, np.int32)

    def close(one, left):
        # Sets of too different sizes can't be that similar.
        near = np.minimum(sizes[left], sizes[one]) * 100 >= np.maximum(sizes[left], sizes[one]) * percent
        some = left[near]
        if len(some):
            mine = codes[first[one]: first[one] + sizes[one]]
            held[mine] = 1
            ends = np.cumsum(sizes[some])
            at = np.arange(ends[-1]) + np.repeat(first[some] - ends + sizes[some], sizes[some])
            both = np.add.reduceat(held[codes[at]], ends - sizes[some])
            held[mine] = 0
            near[near] = 100 * both >= percent * (sizes[one] + sizes[some] - both)
        return near

    return spanning(len(sets), close)


def in_blocks(rows: DataFrame, group: str, weight: Column, limit: int) -> DataFrame:
    """Deal the rows of every group to tasks of bounded size: adds ``cell``, a hash of the group and
    a pair of its blocks.  Every two rows of a group meet in a cell; groups of one row are left out."""
    sizes = rows.groupBy(group).agg(F.sum(weight).alias("_weight"), F.min("node").alias("_a"), F.max("node").alias("_b")) \
        .where("_a < _b").select(group, F.ceil(F.col("_weight") / limit).cast("int").alias("_blocks"))
    mine = F.pmod(F.xxhash64("node", group), F.col("_blocks"))
    every = F.when(F.col("_blocks") <= 2, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_blocks") - 1))
    # With two blocks, one task holds both.
    return rows.join(sizes, group).withColumn("_mine", mine).withColumn("_other", F.explode(every)) \
        .where("_blocks <= 2 or _other != _mine") \
        .withColumn("cell", F.when(F.col("_blocks") <= 2, F.xxhash64(group)).otherwise(
            F.xxhash64(group, F.least("_mine", "_other"), F.greatest("_mine", "_other")))) \
        .drop("_blocks", "_mine", "_other")


def _cells(batches) -> Iterator[pa.RecordBatch]:
    """The rows of each cell in turn; rows are sorted by cell and a cell may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0].column("cell")[0].as_py() != cells[a]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)


def _links_in_cells(rows: DataFrame, find: Callable[[pa.RecordBatch], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) between nodes that ``find`` sees in each cell."""
    def link(batches):
        nodes = []
        for cell in _cells(batches):
            if len(cell) > 1:
                names = cell.column("node").to_numpy()
                nodes.extend((names[a], names[b]) for a, b in find(cell))
            if len(nodes) > 10_000:
                yield _pairs(nodes)
                nodes = []
        yield _pairs(nodes)

    return rows.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(link, "a long, b long").distinct()


def _pairs(nodes: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(nodes, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0].copy()), pa.array(table[:, 1].copy())], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 85) -> DataFrame:
    """One row per document: the id, ``n_shingles`` (distinct shingles), ``component_id`` and ``kept``.

    Documents are linked where the intersection of their shingle sets is
    ``percent`` of their union or more.  ``component_id`` is the smallest id
    that chains of links reach, and ``kept`` marks the document that has it.  A
    text with fewer than ``words`` words is one shingle; NULL, empty and blank
    texts have none and stay alone.  Rows without an id take part but never name a group.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    margin = MARGIN * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    least = percent / 100 - margin

    def measure(batches):
        import xxhash

        for batch in batches:
            for part in texts.slices(batch, "text", 2 << 20):
                elements, first = shingle_sets(part.column("text"), words)
                data = memoryview(elements).cast("B")
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("mark"), pa.array(np.diff(first).astype(np.int64)),
                    pa.array([xxhash.xxh3_128_digest(data[8 * a: 8 * b]) for a, b in zip(first, first[1:])], pa.binary()),
                    pa.array([row.tobytes() for row in sketches(elements, first)], pa.binary())],
                    ["id", "mark", "n_shingles", "digest", "registers"])

    # The mark finds a document's text again; the row number tells equal marks apart.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.xxhash64(id_col, text).alias("mark"))
    marked = rows.mapInArrow(measure, f"id {kind}, mark long, n_shingles long, digest binary, registers binary") \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    nodes = marked.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("id").alias("least"),
                                                                 F.count("*").alias("copies")).checkpoint()

    def band_keys(batches):
        for batch in batches:
            names = batch.column("node").to_numpy()
            table = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(len(names), -1)
            table = table.astype(np.uint64)
            keys = np.stack([mixed(runs_at(table.ravel(), np.arange(len(names)) * REGISTERS + BAND * b, BAND) + np.uint64(b))
                             for b in range(BANDS)], 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, BANDS)), pa.array(keys.ravel().view(np.int64))],
                                             ["node", "key"])

    of_node = marked.join(nodes.select("node"), F.col("row") == F.col("node"), "left_semi") \
        .select(F.col("row").alias("node"), "n_shingles", "registers", "mark", "digest")
    keyed = of_node.select("node", "registers").mapInArrow(band_keys, "node long, key long")
    # Registers travel only to keys that several nodes share.
    met = in_blocks(keyed, "key", F.lit(1), BLOCK_SKETCHES).select("node", "cell") \
        .join(of_node.select("node", "n_shingles", "registers"), "node")

    def by_sketch(cell):
        values = np.frombuffer(b"".join(cell.column("registers").to_pylist()), np.uint16).reshape(len(cell), -1)
        return close_sketches(values, cell.column("n_shingles").to_numpy(), least)

    chains = connected_components(_links_in_cells(met, by_sketch))
    chained = in_blocks(chains.join(of_node.select("node", "n_shingles", "mark", "digest"), "node"), "label",
                        F.col("n_shingles"), BLOCK_ELEMENTS)

    def full_sets(batches):
        import xxhash

        for batch in batches:
            for part in texts.slices(batch, "text", 2 << 20):
                elements, first = shingle_sets(part.column("text"), words)
                data = memoryview(elements).cast("B")
                sets = [data[8 * a: 8 * b] for a, b in zip(first, first[1:])]
                # Another text may have the same mark.
                own = np.array([xxhash.xxh3_128_digest(s) == d for s, d in zip(sets, part.column("digest").to_pylist())], bool)
                yield pa.RecordBatch.from_arrays([
                    part.column("node").filter(pa.array(own)), part.column("cell").filter(pa.array(own)),
                    pa.array([bytes(s) for s, o in zip(sets, own) if o], pa.binary())], ["node", "cell", "elements"])

    wanted = chained.select("node", "cell", "mark", "digest").join(rows.select("mark", "text"), "mark") \
        .select("node", "cell", "digest", "text")

    def by_set(cell):
        return close_sets([np.frombuffer(s, np.uint64) for s in cell.column("elements").to_pylist()], percent)

    links = _links_in_cells(wanted.mapInArrow(full_sets, "node long, cell long, elements binary"), by_set)
    linked = connected_components(links).join(nodes, "node").select("digest", "label", "least", "copies")
    named = linked.groupBy("label").agg(F.min("least").alias("component"))
    # Sets that occur once and have no links name themselves.
    groups = linked.join(named, "label").select("digest", "component").union(
        nodes.where("copies > 1").join(linked, "digest", "left_anti").select("digest", "least"))
    component = F.coalesce("component", "id")
    return marked.select("id", "n_shingles", "digest").join(groups, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.col("component").isNull()).alias("kept"))


def near_duplicates_from(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, 85% in common."""
    return near_duplicates(spark.read.parquet(posixpath.join(root, "documents.parquet")))
