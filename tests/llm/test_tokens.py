"""Encoders against their public libraries, exact round trips, and queries on packed shards."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import bpe, token_store

PIECES = ["a", "th", "é", "日本", " ", "  ", "\n", "\t", "'s", "1", "23", "!", "==", "\x1c", "\x85", "　", "🙂",
          "<|endoftext|>", "the ing", "аб", "\r\n", " " * 9, "​", "﻿", "x×y"]


@pytest.fixture(scope="module")
def strings():
    draw = random.Random(5)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(3000)] + ["a" * 5000, " " * 999]


@pytest.fixture(scope="module")
def encoder():
    return bpe.TextEncoder(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS)))


def test_prefix_encoding_equals_the_library(encoder, strings):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=encoder.bpe.ranks, special_tokens={})
    ids, at = encoder.encode(pa.array(strings))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [library.encode_ordinary(s) for s in strings]
    assert bytes(encoder.decode(ids)[0]) == "".join(strings).encode()


def test_edits_recompute_only_their_surroundings(encoder):
    draw = random.Random(6)
    for _ in range(300):
        data = "".join(draw.choices(PIECES, k=60)).encode()
        start = draw.randint(0, len(data))
        stop = min(len(data), start + draw.randint(0, 9))
        table = bpe.PrefixTable(encoder.bpe, data)
        table.replace(start, stop, b" new")
        assert table.last == bpe.PrefixTable(encoder.bpe, data[:start] + b" new" + data[stop:]).last
    table = bpe.PrefixTable(encoder.bpe, b"some words here " * 500)
    assert table.replace(100, 101, b"x") < 1000


def test_encoding_odd_rows(odd_docs, no_docs):
    coded = bpe.encode_documents(odd_docs, ids="score").select("doc_id", "score").collect()
    assert all(r.score == [] for r in coded if r.doc_id in (3, 4)) and len(coded) == odd_docs.count()
    texts = odd_docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    got = bpe.round_trip(odd_docs).select("doc_id", "decoded_sha256").collect()
    assert sorted(map(str, texts)) == sorted(str(r).replace("decoded_sha256", "sha2(coalesce(text, ), 256)") for r in got)
    assert bpe.round_trip(no_docs).count() == 0


def test_wavelet_matrix_answers_like_the_plain_array():
    ids = np.random.default_rng(1).zipf(1.4, 4000).astype(np.uint32) % 50_000
    packed = token_store.WaveletMatrix(token_store.pack_planes(ids), len(ids))
    assert (packed.tokens() == ids).all()
    assert [packed.access(i) for i in range(0, 4000, 97)] == ids[::97].tolist()
    for token in (1, 2, int(ids[-1]), 49_999, 1 << 20):
        places = np.flatnonzero(ids == token)
        assert packed.rank(token) == len(places) and packed.rank(token, 1000) == (places < 1000).sum()
        assert [packed.select(token, k) for k in range(min(9, len(places)))] == places[:9].tolist()
    with pytest.raises(IndexError):
        packed.select(49_999, 10_000)


def test_shards_hold_the_library_ids_in_order(spark, strings, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER))
    library.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(strings)), "doc_id long, text string").repartition(4)
    token_store.write_shards(docs, f"file://{tmp_path}/shards")
    want, start = [], 0
    for i, coded in enumerate(library.encode_batch(strings, add_special_tokens=False)):
        ids = np.array([*coded.ids, 0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.read_shards(spark, f"file://{tmp_path}/shards").collect())) == want
    token_store.write_shards(odd_docs, f"file://{tmp_path}/odd")
    odd = token_store.read_shards(spark, f"file://{tmp_path}/odd").collect()
    assert len(odd) == odd_docs.count() and {r.n_tokens for r in odd if r.doc_id in (3, 4)} == {1}
