"""Whitening against numpy's eigenvectors of the exact covariance."""

import numpy as np
import pytest

from sifter.llm.whitening import solve_rows, triangular_factor, whiten_vectors


def test_solving_by_halves():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(50, 70))
    factor = triangular_factor(rows[:, :].T @ rows, 1.0)
    assert np.allclose(solve_rows(rows, factor) @ factor, rows)


def check(spark, vectors, components=4):
    """Compare with a direct computation; returns the rows by (vec_id, component)."""
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n int")
    got = {(r.vec_id, r.component): r for r in whiten_vectors(table, components=components).collect()}
    fine = {i: v for i, v in enumerate(vectors) if v is not None and None not in v and np.isfinite(v).all()}
    size = max(map(len, fine.values()))
    x = {i: np.floor(256 * np.array([*v, *[0.0] * (size - len(v))])).astype(int) for i, v in fine.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert set(got) == {(i, c) for i in fine for c in range(1, min(components, size) + 1)}
    for c in range(min(components, size)):
        rows = [got[i, c + 1] for i in x]
        assert all(r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums)) for r in rows)
        if values[c] > 1e-9:
            expected = np.array([(x[i] - sums / n) @ axes[:, c] for i in x]) / values[c] ** 0.5
            found = np.array([r.whitened for r in rows])
            assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-7)
            assert rows[0].explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
            assert rows[0].identity_error < 1e-9
        else:
            assert all(r.whitened is None and not r.explained for r in rows)
    return got


def test_embeddings_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(300, 20)) * np.linspace(3, 0.1, 20) + 5).tolist()
    odd = [None, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] * 20, [-0.0] * 20]
    check(spark, rows + rows[:1] * 400 + odd)


def test_dependent_few_and_equal_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-50, 50, size=(200, 3)) / 4.0
    dependent = np.hstack([base, base[:, :1] + base[:, 1:2], np.ones((200, 1))]).tolist()
    check(spark, dependent, components=5)
    check(spark, [[1.0, 2.0, 3.0], [2.0, 2.0, 5.0]])
    check(spark, [[1.0, 2.0]] * 3)
    check(spark, [[1.0, 2.0, 0.0], [1.0], [4.0, 4.0]])


def test_huge_entries_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (None, [3.0, 1.0])], "vec_id long, embedding array<double>")
    rows = whiten_vectors(table).collect()
    assert len(rows) == 6 and any(r.deviation is None for r in rows)
    assert whiten_vectors(table.where("vec_id > 5")).collect() == []
    empty = spark.createDataFrame([(1, [])], "vec_id long, embedding array<double>")
    assert whiten_vectors(empty).collect() == []
