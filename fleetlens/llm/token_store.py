"""Token ids of a corpus in compressed shards that answer queries without being unpacked.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane
of bits per binary digit of the ids, highest digit first, each plane in the
order that sorts the digits before it.  Counting ones up to a position (rank)
and finding the k-th one (select) on those planes gives any token, the number
of times an id occurs, and where.  Every shard is one compressed file written
by Spark, so a lost executor leaves no half-written shard behind.
"""

from __future__ import annotations

import os
import posixpath
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value
from fleetlens.llm import texts
from fleetlens.llm.bpe import PATTERN
from fleetlens.sources.tables import work_dir

ship_by_value(__name__)

TOKENIZER = "byte_bpe_50k.json"
#: Ids after which a shard ends; a longer document still stays in one shard.
SHARD_TOKENS = 2_000_000
CACHE = 400_000
SHARD = ("part int, shard int, n_tokens long, doc_ids binary, doc_sizes binary, digits int, "
         "planes array<binary>")


def pack_planes(ids: np.ndarray) -> list[bytes]:
    """The bit planes of a wavelet matrix over ``ids``, highest digit first, each compressed."""
    digits = int(ids.max(initial=0)).bit_length() or 1
    ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
    planes = []
    for digit in reversed(range(digits)):
        ones = (ids & ids.dtype.type(1 << digit)) != 0
        planes.append(pa.compress(np.packbits(ones, bitorder="little"), "zstd", asbytes=True))
        ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
    return planes


class WaveletMatrix:
    """Queries over the planes of one shard of ``size`` ids."""

    BLOCK = 512

    def __init__(self, planes: list[bytes], size: int):
        self.size = size
        self.bits = [np.frombuffer(pa.decompress(p, (size + 7) // 8, "zstd"), np.uint8) for p in planes]
        # Ones before each block of 512 positions, so a rank reads one block only.
        self.sums = [np.concatenate([[0], np.cumsum(np.add.reduceat(
            np.bitwise_count(b).astype(np.int64), np.arange(0, len(b), self.BLOCK // 8)))])
            if len(b) else np.zeros(1, np.int64) for b in self.bits]
        self.zeros = [size - int(s[-1]) for s in self.sums]

    def _ones(self, level: int, position: int) -> int:
        """Ones of a plane before ``position``."""
        block = position // self.BLOCK
        rest = self.bits[level][block * self.BLOCK // 8: position // 8]
        count = int(self.sums[level][block]) + int(np.bitwise_count(rest).sum())
        if position % 8:
            count += (int(self.bits[level][position // 8]) & ((1 << position % 8) - 1)).bit_count()
        return count

    def _step(self, level: int, position: int, one: bool) -> int:
        ones = self._ones(level, position)
        return self.zeros[level] + ones if one else position - ones

    def access(self, position: int) -> int:
        """The id at ``position``."""
        token = 0
        for level, bits in enumerate(self.bits):
            one = bool(bits[position // 8] >> position % 8 & 1)
            position = self._step(level, position, one)
            token = token << 1 | one
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.bits)):
            one = bool(token >> len(self.bits) - 1 - level & 1)
            start, end = self._step(level, start, one), self._step(level, end, one)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (the whole shard by default)."""
        if token >> len(self.bits):
            return 0
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def select(self, token: int, k: int) -> int:
        """The position of occurrence ``k`` (from 0) of ``token``."""
        if not 0 <= k < self.rank(token):
            raise IndexError(k)
        position = self._range(token, self.size)[0] + k
        for level in reversed(range(len(self.bits))):
            one = bool(token >> len(self.bits) - 1 - level & 1)
            nth = position - self.zeros[level] if one else position
            low, high = 0, self.size
            while low < high:  # the first position after the nth such bit
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > nth:
                    high = middle
                else:
                    low = middle + 1
            position = low
        return position

    def places(self, token: int) -> np.ndarray:
        """The positions of all occurrences of ``token``, in order."""
        if token >> len(self.bits):
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(token, self.size))
        for level in reversed(range(len(self.bits))):
            one = token >> len(self.bits) - 1 - level & 1
            bits = np.unpackbits(self.bits[level], count=self.size, bitorder="little")
            at = np.flatnonzero(bits == one)[at - self.zeros[level] if one else at]
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order: undo the planes from the last to the first."""
        kind = np.uint16 if len(self.bits) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for level in reversed(range(len(self.bits))):
            ones = np.unpackbits(self.bits[level], count=self.size, bitorder="little").astype(bool)
            before = np.empty_like(ids)
            before[~ones] = ids[: self.zeros[level]]
            before[ones] = ids[self.zeros[level]:] | kind(1 << len(self.bits) - 1 - level)
            ids = before
        return ids.astype(np.uint32)


def byte_characters() -> dict[int, int]:
    """Byte value to the character that stands for it in byte-level vocabularies: visible Latin-1
    characters stand for themselves, the other bytes for characters from 256 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in visible)
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(others)}


class UnitTokenizer:
    """Ids of whole texts by a byte-level tokenizer file.

    Texts are cut where no match of the split pattern crosses; the tokenizer's
    model encodes each distinct piece once and the ids are remembered.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.characters = self.tokenizer.model, byte_characters()
        self.find = regex.compile(PATTERN).findall
        self.known: dict[bytes, bytes] = {}

    def _encode(self, unit: bytes) -> bytes:
        plain = (unit[1:] if unit[:1] == b" " else unit).isalpha()
        matches = (unit,) if plain else map(str.encode, self.find(unit.decode()))
        return array("I", [token.id for match in matches for token in self.model.tokenize(
            match.decode("latin-1").translate(self.characters))]).tobytes()

    def _ids_of(self, distinct: list[bytes]) -> list[bytes]:
        if len(self.known) > CACHE:
            self.known.clear()
        get, put = self.known.get, self.known.setdefault
        return [get(u) or put(u, self._encode(u)) for u in distinct]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end and where each text's ids begin."""
        data, bounds = texts.per_unit(texts.split_units(column), self._ids_of)
        return data.view("<u4"), bounds // 4


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text: str = "text",
                 tokenizer_dir: str | None = None, end_id: int = 0) -> None:
    """Encode every text, end each with ``end_id``, and write shards in ascending id order to ``path``.

    NULL texts count as empty and hold ``end_id`` alone.  Documents without an
    id come first; repeated ids stay next to each other.
    """
    file = posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)

    def pack(batches):
        from pyspark import TaskContext

        part, shard, held, size = TaskContext.get().partitionId(), 0, [], 0
        tokenizer = texts.kept_in_worker(file, lambda: UnitTokenizer(file))

        def close():
            ids = np.concatenate([h[0] for h in held])
            planes = pack_planes(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(ids)]),
                pa.array([pc.fill_null(pa.concat_arrays([h[2] for h in held]), MISSING)
                          .to_numpy(zero_copy_only=False).tobytes()], pa.binary()),
                pa.array([np.concatenate([h[1] for h in held]).astype("<i8").tobytes()], pa.binary()),
                pa.array([len(planes)], pa.int32()),
                pa.array([planes], pa.list_(pa.binary()))],
                ["part", "shard", "n_tokens", "doc_ids", "doc_sizes", "digits", "planes"])

        for batch in batches:
            for piece in texts.slices(batch, "text"):
                ids, at = tokenizer.encode(piece.column("text"))
                held.append((np.insert(ids, at[1:], end_id), np.diff(at) + 1, piece.column("id")))
                size += len(held[-1][0])
                if size >= SHARD_TOKENS:
                    yield close()
                    held, size, shard = [], 0, shard + 1
        if held:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(pack, SHARD) \
        .write.option("maxRecordsPerFile", 1).option("compression", "uncompressed").parquet(path)


#: Stands for a document without an id inside a shard.
MISSING = -(1 << 63)


def read_shards(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document, read from the shards: the id, ``start`` (ids of all documents before
    it), ``n_tokens`` with the end id, and ``ids_crc32`` of its ids as little-endian 32-bit integers."""
    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["planes"], row["n_tokens"]).tokens().astype("<u4")
                sizes = np.frombuffer(row["doc_sizes"], "<i8")
                ends = np.cumsum(sizes)
                names = np.frombuffer(row["doc_ids"], "<i8")
                raw = memoryview(ids).cast("B")
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(sizes), pa.int32()),
                    pa.array([row["shard"]] * len(sizes), pa.int32()),
                    pa.array(names, mask=names == MISSING), pa.array(ends - sizes), pa.array(sizes),
                    pa.array([zlib.crc32(raw[4 * a: 4 * b])
                              for a, b in zip((ends - sizes).tolist(), ends.tolist())], pa.int64())],
                    ["part", "shard", "id", "at", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD).parquet(path)
    docs = shards.mapInArrow(
        unpack, "part int, shard int, id long, at long, n_tokens long, ids_crc32 long")
    # Offsets in two steps: shards within their part, then the few totals of the parts.
    sizes = shards.select("part", "shard", "n_tokens")
    before = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("_part_at"))
    starts = sizes.withColumn("_shard_at", before).drop("n_tokens").join(parts, "part")
    return docs.join(starts, ["part", "shard"]).select(
        F.col("id").alias(id_col), (F.col("_part_at") + F.col("_shard_at") + F.col("at")).alias("start"),
        "n_tokens", "ids_crc32")


def token_store_from(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to shards in the shared folder and report what they hold."""
    path = posixpath.join(work_dir(spark), "token-shards")
    write_shards(spark.read.parquet(posixpath.join(root, "documents.parquet")), path)
    return read_shards(spark, path)
