"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Every prefix of a byte string has exactly one valid encoding, and a sequence of
tokens is a valid encoding exactly when every adjacent pair is.  So it is
enough to store, for each prefix, the last token of its encoding: the next
prefix tries the tokens ending there and takes the one that its predecessor
allows.  Time is linear in the length, appending never changes earlier entries,
and after an edit only the entries up to the point where old and new agree
again are recomputed.
"""

from __future__ import annotations

import base64
import hashlib
import os
import posixpath
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value
from fleetlens.llm import texts

ship_by_value(__name__)

#: The split pattern of the rank files; each match is encoded separately.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Entries kept in a worker's caches before they start anew.
CACHE = 200_000
#: Above every rank: no step joins these parts.
NEVER = 1 << 31


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank (which is also the id) from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixBpe:
    """Encoder of single pattern matches for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick

        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.reach = max(map(len, ranks))
        #: Finds the tokens ending at every position; one character stands for one byte.
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.edges: dict[int, tuple[list, list] | None] = {}

    def merges(self, data: bytes):
        """Encode by definition, one step at a time: join the adjacent pair of lowest rank, leftmost first.

        Yields the parts before each step with the rank of that step (NEVER at the end).
        """
        parts = [data[i: i + 1] for i in range(len(data))]
        while True:
            ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks, default=NEVER)
            yield parts, best
            if best == NEVER:
                return
            i = ranks.index(best)
            parts[i: i + 2] = [parts[i] + parts[i + 1]]

    def edge_parts(self, token: int) -> tuple[list, list] | None:
        """The first and the last part of a token while it is being joined, each with the rank
        of the step that takes the part up; None if joining never gives this token."""
        if token not in self.edges:
            first, last = [], []
            for parts, rank in self.merges(self.bytes_of[token]):
                for side, part in ((first, parts[0]), (last, parts[-1])):
                    if side and side[-1][0] == part:
                        side.pop()
                    side.append((part, rank))
            self.edges[token] = (first, last) if len(first[-1][0]) == len(self.bytes_of[token]) else None
        return self.edges[token]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` may stand after ``before`` (-1: at the start) in an encoding:
        no step joins a part across their border before both tokens are complete."""
        if len(self.pairs) > CACHE:
            self.pairs.clear()
        known = self.pairs[before << 32 | token] = self._follows(before, token)
        return known

    def _follows(self, before: int, token: int) -> bool:
        right = self.edge_parts(token)
        if right is None or before < 0:
            return right is not None
        left, right = self.edge_parts(before)[1], right[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_ends and across <= b_ends and across != NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: list[int]) -> None:
        """Add to ``last`` the last token of every prefix of ``data`` beyond those it already has."""
        done = len(last)
        base = max(0, done - self.reach + 1)
        known, follows, add = self.pairs.get, self.follows, last.append
        for at, (token, length) in self.finder.iter(data[base:].decode("latin-1")):
            end = base + at + 1
            if end > done:
                before = last[end - length - 1] if end > length else -1
                fits = known(before << 32 | token)
                if follows(before, token) if fits is None else fits:
                    add(token)
                    done = end
        if len(last) != len(data):
            raise ValueError("the vocabulary lacks single bytes of this text")

    def encode(self, data: bytes) -> list[int]:
        """Ids of one pattern match; a match that is itself a token is that token."""
        whole = self.ranks.get(data)
        return [whole] if whole is not None else PrefixTable(self, data).tokens()


class PrefixTable:
    """The last token of every byte prefix of one growing or edited string."""

    def __init__(self, bpe: PrefixBpe, data: bytes = b""):
        self.bpe, self.data, self.last = bpe, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; entries of earlier prefixes stay as they are."""
        self.data += data
        self.bpe.extend(self.data, self.last)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of ``[start, stop)``; returns how many entries were recomputed.

        An entry depends on as many entries before it as the longest token has
        bytes; once that many agree with the old ones, all later ones do too.
        """
        old, moved, reach = self.last, stop - start - len(data), self.bpe.reach
        self.data = self.data[:start] + data + self.data[stop:]
        self.last, end = old[:start], start + len(data)
        while end < len(self.data):
            begin, end = end, min(end + reach, len(self.data))
            self.bpe.extend(self.data[:end], self.last)
            if end - begin == reach and self.last[begin:] == old[begin + moved: end + moved]:
                self.last += old[end + moved:]
                return end - start
        self.bpe.extend(self.data, self.last)
        return end - start

    def tokens(self) -> list[int]:
        """The encoding of the whole string, walked back from its last token."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.bpe.bytes_of[out[-1]])
        return out[::-1]


class TextEncoder:
    """Ids of whole texts: pattern matches are encoded once and remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.bpe, self.find = PrefixBpe(ranks), regex.compile(PATTERN).findall
        self.units: dict[bytes, bytes] = {}
        self.matches: dict[str, list[int]] = {}
        self.token_bytes = pa.array([self.bpe.bytes_of.get(i, b"")
                                     for i in range(max(ranks.values()) + 1)], pa.binary())

    def unit(self, unit: bytes) -> bytes:
        ids: list[int] = []
        text = unit.decode()
        plain = (unit[1:] if unit[:1] == b" " else unit).isalpha()
        for match in (text,) if plain else self.find(text):
            known = self.matches.get(match)
            if known is None:
                if len(self.matches) > CACHE:
                    self.matches.clear()
                known = self.matches[match] = self.bpe.encode(match.encode())
            ids += known
        return array("I", ids).tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end and where each text's ids begin."""
        def ids_of(distinct: list[bytes]) -> list[bytes]:
            if len(self.units) > CACHE:
                self.units.clear()
            get, put = self.units.get, self.units
            return [get(u) or put.setdefault(u, self.unit(u)) for u in distinct]

        data, bounds = texts.per_unit(texts.split_units(column), ids_of)
        return data.view("<u4"), bounds // 4

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, end to end, and where each token's bytes begin."""
        return texts.flat_bytes(self.token_bytes.take(pa.array(ids)))


def _rank_path(folder: str | None) -> str:
    return posixpath.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def encode_documents(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None,
                     ids: str = "token_ids") -> DataFrame:
    """Add the array column ``ids`` with the token ids of ``text``; all other columns stay.

    A NULL or empty text gets an empty array.  A column already called ``ids``
    is replaced.  ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR.
    """
    path = _rank_path(tokenizer_dir)

    @F.arrow_udf("array<int>")
    def run(column: pa.Array) -> pa.Array:
        encoder = texts.kept_in_worker(path, lambda: TextEncoder(read_ranks(path)))
        out = []
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        for part in texts.slices(batch, "text"):
            flat, at = encoder.encode(part.column(0))
            out.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat.astype(np.int32))))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(ids, run(F.col(text)))


def round_trip(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
               tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text, decode its ids, and return digests of both.

    One row per input row: the id, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by commas) and ``decoded_sha256`` (of the decoded bytes).  NULL
    counts as an empty text, which has no tokens.
    """
    path = _rank_path(tokenizer_dir)

    def run(batches):
        encoder = texts.kept_in_worker(path, lambda: TextEncoder(read_ranks(path)))
        decimal = pa.array([b",%d" % i for i in range(len(encoder.token_bytes))], pa.binary())
        sha = hashlib.sha256
        for batch in batches:
            for part in texts.slices(batch, "text"):
                ids, at = encoder.encode(part.column("text"))
                said, said_at = texts.flat_bytes(decimal.take(pa.array(ids)))
                back, back_at = encoder.decode(ids)
                said, said_at, back, back_at = memoryview(said), said_at[at], memoryview(back), back_at[at]
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(np.diff(at)),
                    pa.array([sha(said[a + 1 if b > a else a: b]).hexdigest()
                              for a, b in zip(said_at[:-1].tolist(), said_at[1:].tolist())]),
                    pa.array([sha(back[a:b]).hexdigest()
                              for a, b in zip(back_at[:-1].tolist(), back_at[1:].tolist())]),
                ], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumnRenamed("id", id_col)


def round_trip_from(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded with the multilingual vocabulary."""
    return round_trip(spark.read.parquet(posixpath.join(root, "documents.parquet")))
