"""Whitening against a direct eigen-decomposition, also of degenerate vectors."""

from __future__ import annotations

import numpy as np
import pytest

from actuarium.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def whitened(spark, rows, **options):
    found = whitening.whiten(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(4), **options)
    return sorted(map(tuple, found.collect()), key=lambda r: r[:2])


def plain(rows, k):
    """Rows of (vec_id, component, n, deviation, |whitened|, explained)."""
    x = np.array([np.floor(64 * np.array(v)).astype(int) + 1_000_000 for _, v in rows])
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    w = np.abs((x - total / n) @ vectors[:, :k] / np.sqrt(values[:k]))
    return sorted((i, c + 1, n, int(((n * x[r] - total) ** 2).sum()), w[r, c], values[c] / values.sum())
                  for r, (i, _) in enumerate(rows) for c in range(k))


def same(found, want):
    assert [r[:4] for r in found] == [r[:4] for r in want]
    assert [abs(r[4]) for r in found] == pytest.approx([r[4] for r in want], abs=1e-7)
    assert [r[5] for r in found] == pytest.approx([r[5] for r in want], rel=1e-7)
    assert max(r[6] for r in found) < 1e-7


def test_equals_an_eigen_decomposition_and_leaves_odd_vectors_out(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * [9, 5, 3, 2, 1, 0.5] + 40).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]
    odd = [(2000, None), (2001, []), (2002, [1.0]), (2003, [None] * 6), (2004, [float("nan")] * 6), (2005, [float("inf")] * 6)]
    same(whitened(spark, rows + odd, components=4), plain(rows, 4))


def test_directions_without_variance_are_no_components(spark):
    rng = np.random.default_rng(2)
    flat = rng.normal(size=(200, 2)).round(1) * 10
    rows = [(i, [a, 7.0, b, a]) for i, (a, b) in enumerate(flat.tolist())]
    same(whitened(spark, rows), plain(rows, 2))
    few = [(i, v) for i, (_, v) in enumerate(rows[:2])]
    same(whitened(spark, few), plain(few, 1))


def test_nothing_to_whiten(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []


def test_deviation_beyond_64_bits_is_null():
    model = whitening.Whitening(10 ** 6, np.array([0]), np.eye(1), np.ones(1), 1.0)
    assert whitening._squares(np.array([[1000], [10 ** 4]]), model).to_pylist() == [10 ** 18, None]
