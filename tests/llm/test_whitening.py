"""Whitened embeddings against numpy's eigenvectors and exact integers; all vectors are made up for the tests."""

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, n int"


def expected(vectors):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return x, n, sums, centred, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_a_plain_eigensolver(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    table = pq.read_table(os.path.join(root, "embeddings.parquet")).to_pydict()
    given = {i: v for i, v in zip(table["vec_id"], table["embedding"])
             if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    ids = sorted(given)
    x, n, sums, centred, values, axes = expected([given[i] for i in ids])
    got = whitening.whitened_embeddings_from(spark, root).orderBy("vec_id", "component").toPandas()
    assert got.vec_id.tolist() == np.repeat(ids, 32).tolist() and set(got.n) == {n}
    deviation = [sum(int(n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    assert got.deviation.tolist() == np.repeat(deviation, 32).tolist()
    np.testing.assert_allclose(got.explained[:32], values[:32] / values.sum(), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    white = got.whitened.to_numpy().reshape(-1, 32)
    want = centred @ axes[:, :32] / np.sqrt(values[:32])
    np.testing.assert_allclose(white * np.sign((white * want).sum(0)), want, atol=1e-6)


@pytest.mark.parametrize("values", [
    [9, 9, 9, 5, 5, 1, 1, 1], [1e8, 1e4, 1, 1e-4, 1e-6, 0, 0, 0], [3] * 8, range(8), [0] * 8])
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(8, 8)))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix, 6)
    scale = max(values) or 1
    np.testing.assert_allclose(found, sorted(map(float, values), reverse=True)[:6], atol=1e-13 * scale * 8)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12 * scale * 8)


def test_merged_moments_equal_those_of_all_rows():
    rows = np.random.default_rng(2).integers(0, 50, (400, 5)) + 10**6
    whole, merged = whitening.Moments.of(rows), whitening.Moments.of(rows[:7]).merge(whitening.Moments.of(rows[7:]))
    assert merged.n == 400 and (merged.sums == whole.sums).all()
    np.testing.assert_allclose(merged.products, whole.products, rtol=1e-12)


def test_odd_vectors(spark):
    """NULLs, broken entries, repeated rows and ids, constant dimensions and clashing column names."""
    nan, inf = float("nan"), float("inf")
    vectors = [(1, [1.0, 0.0, 2.0]), (1, [1.0, 0.0, 2.0]), (2, [0.5, 1.0, 2.0]), (None, [0.0, 0.5, 2.0]), (3, None),
               (4, []), (5, [1.0, None, 1.0]), (6, [nan, 1.0, 1.0]), (7, [1.0, inf, 1.0]), (8, [1.0, 1.0]), (9, [1e30] * 3)]
    table = spark.createDataFrame([(*v, "x", 7) for v in vectors], SCHEMA).repartition(3)
    got = whitening.whiten(table).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == sorted((i, c) for i in (0, 1, 1, 2) for c in (1, 2, 3))
    assert {r.n for r in got} == {4} and all((r.whitened is None) == (r.component == 3) for r in got)
    alone = whitening.whiten(table.where("vec_id = 2")).collect()
    assert [(r.component, r.whitened, r.deviation, r.explained) for r in alone] == [(c, None, 0, 0.0) for c in (1, 2, 3)]
    assert whitening.whiten(table.where("vec_id = 3")).count() == whitening.whiten(table.limit(0)).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    table = spark.createDataFrame([(1, [6e7, 0.0]), (2, [-6e7, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.deviation for r in whitening.whiten(table).collect()}
    assert got[1] is None and got[2] is None and got[3] == 2 * 64 ** 2 * 2


def test_wide_vectors_set_the_dimension():
    whole, rows = whitening.fixed_point(pa.array([[1.0], [1.0, 2.0], None]))
    assert whole.tolist() == [False, True, False] and rows.tolist() == [[1_000_064, 1_000_128]]
