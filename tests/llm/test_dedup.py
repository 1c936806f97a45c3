"""Exact, near and passage deduplication against brute force over small tables."""

import hashlib
import os
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetlens.llm import exact_dedup, simhash, substring_dedup
from fleetlens.llm.components import connected_components


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(root):
    return dict(duckdb.sql(f"SELECT doc_id, text FROM '{root}/documents.parquet'").fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exact_duplicates_match_brute_force(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in documents(root).items()}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    want = {(i, min(groups[t]), len(groups[t]), min(groups[t]) == i, hashlib.sha256(t.encode()).hexdigest())
            for i, t in texts.items()}
    assert set(map(tuple, exact_dedup.exact_duplicates_from(spark, root).collect())) == want


def test_exact_duplicates_of_odd_rows(odd_docs, no_docs):
    got = exact_dedup.exact_duplicates(odd_docs).select("doc.doc_id", "doc.text", "keep_id", "group_size", "kept").collect()
    assert len(got) == odd_docs.count()
    same = [r for r in got if r.keep_id == 1 and r.group_size == 4]
    assert len(same) == 4 and sum(r.kept for r in same) == 1  # ids 1, 1 again, 2 and none
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got if not r.text} == {(3, 3, 3), (4, 3, 3), (None, 3, 3)}
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.schema == odd_docs.schema and left.count() == odd_docs.count() - 5
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_texts_with_one_digest_stay_apart(odd_docs):
    """A digest that is the same for all texts makes them collide."""
    short = lambda text: F.when(text.isNotNull(), F.lit(b"x"))
    columns = ["doc.doc_id", "doc.text", "keep_id", "group_size", "kept"]
    got, want = (exact_dedup.exact_duplicates(odd_docs, digest=d).select(*columns).collect()
                 for d in (short, exact_dedup.sha256))
    key = lambda r: tuple(map(str, r))
    counted = lambda rows: sorted(map(key, (r[:4] for r in rows)))
    assert counted(got) == counted(want) and sum(r.kept for r in got) == sum(r.kept for r in want)


def test_index_goes_on_from_its_state(spark, odd_docs, tmp_path):
    table, index = f"file://{tmp_path}/docs", f"file://{tmp_path}/index"
    exact_dedup.store(odd_docs.where("doc_id > 1"), table)
    before = exact_dedup.update_index(spark, table, index)
    first = {bytes(r.digest): (r.keep.id, r.size) for r in before.collect()}
    exact_dedup.store(odd_docs.where("doc_id = 1"), table)
    after = {bytes(r.digest): (r.keep.id, r.size) for r in exact_dedup.update_index(spark, table, index).collect()}
    key = hashlib.sha256(b"one two three four").digest()
    assert first[key] == (2, 1) and after[key] == (1, 3)
    assert {k: v for k, v in after.items() if k in first and k != key} == {k: v for k, v in first.items() if k != key}


def test_one_row_stays_of_documents_stored_at_two_times(spark, tmp_path):
    table, index = f"file://{tmp_path}/docs", f"file://{tmp_path}/index"
    for doc in (2, 1, 3):
        exact_dedup.store(spark.createDataFrame([(doc, "a b"), (10 * doc, f"own {doc}")], "doc_id long, text string").coalesce(1), table)
        entries = exact_dedup.update_index(spark, table, index)
    rows = exact_dedup.confirmed(spark.read.parquet(table), entries, "doc_id", "text", exact_dedup.sha256)
    kept = rows.where((F.col("row") == F.col("keep.row")) & (F.col("load") == F.col("keep.load"))).select("doc.doc_id").collect()
    assert sorted(r[0] for r in kept) == [1, 10, 20, 30]


def fingerprint(text, n=3):
    said = [re.sub(rb"[A-Z]", lambda m: m[0].lower(), w.encode()) for w in words(text)]
    runs = [b" ".join(said[i: i + n]) for i in range(max(1, len(said) - n + 1))] if said else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    ids, label = list(prints), {i: i for i in prints}
    values = np.array([prints[i] for i in ids], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    changed = True
    while changed:
        changed = False
        for k, i in enumerate(ids):
            least = min(label[ids[j]] for j in np.flatnonzero(near[k]))
            changed, label[i] = changed or least < label[i], min(least, label[i])
    return label


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_near_duplicates_match_brute_force(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    prints = {i: fingerprint(t) for i, t in documents(root).items()}
    label = components(prints)
    got = {tuple(r) for r in simhash.near_duplicates_from(spark, root).collect()}
    assert got == {(i, f"{p:016x}", label[i]) for i, p in prints.items()}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {(r.doc_id, r.component_id) for r in got if r.fingerprint == 0} == {(3, 3), (4, 3), (5, 3), (None, 3)}
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and 6 not in [r.doc_id for r in left.collect()]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_golay_keys_find_every_pair_within_three_bits():
    draw = np.random.default_rng(4)
    base = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << draw.choice(64, k, False).astype(np.uint64))
                      for k in draw.integers(1, 6, 300)])
    # One crowded group: all within two bits of one fingerprint.
    crowd = np.array([base[0] ^ np.uint64(1 << i | 1 << j) for i in range(40) for j in range(i)], np.uint64)
    prints = np.unique(np.concatenate([base, base ^ flips, crowd]))
    rows, keys, nearest = simhash.filing_keys(prints, *simhash.golay_tables())
    order = np.argsort(keys, kind="stable")
    links = simhash.close_pairs(keys[order], prints[rows][order], nearest[order], 3)
    assert (np.bitwise_count(links[:, 0] ^ links[:, 1]) <= 3).all()
    parent = {int(p): int(p) for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links.tolist():
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    label = components({int(p): int(p) for p in prints})
    assert all(root(p) == root(l) for p, l in label.items())
    assert len({root(p) for p in parent}) == len(set(label.values()))
    assert len(links) < 100 * len(prints)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def without_repeats(texts, window=13):
    first, out = {}, set()
    for i in sorted(texts):
        for j in range(len(words(texts[i])) - window + 1):
            first.setdefault(tuple(words(texts[i])[j: j + window]), i)
    for i, t in texts.items():
        said, gone = words(t), set()
        for j in range(len(said) - window + 1):
            if first[tuple(said[j: j + window])] < i:
                gone.update(range(j, j + window))
        out.add((i, len(said), len(gone), " ".join(w for k, w in enumerate(said) if k not in gone)))
    return out


def test_passages_match_brute_force(spark, data_dir):
    texts = documents(os.path.join(data_dir, "sf0.001"))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size in (1 << 30, 20_000):  # few and many portions
        got = substring_dedup.repeated_passages(docs, portion_bytes=size)
        assert set(map(tuple, got.collect())) == without_repeats(texts)


def test_passages_of_odd_rows(odd_docs, no_docs):
    got = {(r.doc_id, r.n_words): (r.n_removed, r.kept) for r in substring_dedup.repeated_passages(odd_docs).collect()}
    assert got[7, 22][0] == 0 and got[8, 23] == (20, "other tail words")
    assert got[3, 0] == got[4, 0] == got[5, 0] == (0, "")
    assert got[9, 30_000][0] == 0
    assert substring_dedup.repeated_passages(no_docs).count() == 0
