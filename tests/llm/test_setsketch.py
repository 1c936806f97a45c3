"""Near duplicates by shingle sets against all pairs; all texts are made up for the tests."""

import os
import random
import re

import duckdb
import numpy as np
import pytest

from fleetlens.llm import setsketch


def shingles(text, n=5):
    said = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(said[i: i + n]) for i in range(max(1, len(said) - n + 1))) if said else frozenset()


def components(sets, percent=85):
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets, key=lambda i: len(sets[i]))
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            if not sets[i] or 100 * len(sets[i]) < percent * len(sets[j]):
                break
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: root(i) for i in sets}


def rows(sets):
    label = components(sets)
    return {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_match_all_pairs(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM '{root}/documents.parquet'").fetchall())
    got = list(map(tuple, setsketch.near_duplicates_from(spark, root).collect()))
    assert len(got) == len(texts) and set(got) == rows({i: shingles(t) for i, t in texts.items()})


@pytest.fixture(scope="module")
def edited():
    """Many copies of one text, each with its own number of changed words."""
    draw = random.Random(3)
    base = [f"word{draw.randint(0, 5000)}" for _ in range(400)]
    texts = {}
    for i in range(300):
        said = list(base)
        for _ in range(draw.randint(0, 20)):
            said[draw.randrange(400)] = f"new{draw.randint(0, 10**6)}"
        texts[i] = " ".join(said)
    return texts


@pytest.mark.parametrize("block", [1 << 20, 64])
def test_a_crowded_group_is_searched_whole(spark, edited, monkeypatch, block):
    monkeypatch.setattr(setsketch, "BLOCK_SKETCHES", block)
    monkeypatch.setattr(setsketch, "BLOCK_ELEMENTS", block * 400)
    docs = spark.createDataFrame(list(edited.items()), "doc_id long, text string")
    got = set(map(tuple, setsketch.near_duplicates(docs).collect()))
    want = rows({i: shingles(t) for i, t in edited.items()})
    assert got == want and 1 < len({r[2] for r in want}) < 300


def test_groups_of_odd_rows(odd_docs, no_docs):
    got = setsketch.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    same = [(r.doc_id, r.component_id, r.kept) for r in got if r.n_shingles == 1 and r.component_id == 1]
    assert sorted(same, key=str) == [(1, 1, True), (1, 1, True), (2, 1, False), (6, 1, False), (None, 1, False)]
    assert {(r.doc_id, r.component_id, r.kept) for r in got if not r.n_shingles} == {
        (3, 3, True), (4, 4, True), (5, 5, True), (None, None, True)}
    assert setsketch.near_duplicates(no_docs).count() == 0


def test_sketches_merge_and_estimate():
    draw = np.random.default_rng(5)
    pool = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    one, two = pool[:2000], pool[300:]
    sketch = lambda *sets: setsketch.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 2048)
    a, b, both = sketch(one, two, np.union1d(one, two))
    assert (np.maximum(a, b) == both).all()
    found = setsketch.jaccard_estimate(a, np.stack([a, b]), 2000, np.array([2000, 2700]))
    np.testing.assert_allclose(found, [1, 1700 / 3000], atol=0.04)
    for least in (0.5, 0.65):
        assert setsketch.likely(a, b[None], 2000, np.array([2700]), least)[0] == (found[1] >= least)
