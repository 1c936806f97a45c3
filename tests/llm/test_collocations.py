"""Phrases against counts of every word sequence; all texts are made up for the tests."""

import os
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from fleetlens.llm import collocations


def brute_force(rows, least, inside, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        longer = Counter()
        for p, a in f.items():
            if len(p) == 3:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], a), max(longer[p[1:]], a)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (longer[p] >= least and 100 * longer[p] >= inside * a):
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_phrases_match_counts_of_all_sequences(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = duckdb.sql(f"SELECT text, lang FROM '{root}/documents.parquet'").fetchall()
    got = sorted(map(tuple, collocations.collocations_from(spark, root).collect()))
    assert got == brute_force(rows, 10, 50, 2000) and got


def test_several_shards_add_up(spark, data_dir, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(collocations, "MARKS", 1 << 10)  # nearly every bit is set
    rows = duckdb.sql(f"SELECT text, lang FROM '{data_dir}/sf0.001/documents.parquet'").fetchall()
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = collocations.collocations(docs, least=4, inside=80, top=300)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4, 80, 300)


def test_phrases_of_odd_rows(odd_docs, odd_rows, no_docs):
    got = collocations.collocations(odd_docs, least=2, top=50)
    assert sorted(map(tuple, got.collect())) == brute_force([(r[1], r[2]) for r in odd_rows], 2, 50, 50)
    assert collocations.collocations(no_docs).count() == 0


def test_intervals_give_counts_and_positions():
    ids = np.random.default_rng(1).integers(0, 6, 500).astype(np.int32)
    ids[[0, -1]] = 0
    index = collocations.WordIndex(ids, depth=5)
    for length, at, count in index.phrases(5):
        want = Counter(tuple(ids[i: i + length]) for i in range(len(ids) - length + 1) if ids[i: i + length].all())
        assert {tuple(ids[p: p + length]): n for p, n in zip(at, count)} == want and len(at) == len(want)
