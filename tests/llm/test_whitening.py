"""Whitened embeddings against plain exact sums."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from pairtrend.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string, x int"


def test_whitened_vectors_agree_with_exact_sums(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((700, 20)) @ rng.standard_normal((20, 20)) * 0.3 - 2
    data = [(i, row.tolist(), "clash", 1) for i, row in enumerate(np.concatenate([vectors, vectors[:150]]))]
    odd = [None, [], [1.0, None] * 10, [float("nan")] * 20, [float("-inf")] * 20, [1.0, 2.0]]
    table = spark.createDataFrame(data + [(2000 + i, row, None, None) for i, row in enumerate(odd)]
                                  + [(None, data[0][1], None, None)], SCHEMA).repartition(5)
    x = {i: [math.floor(64 * c) + 1_000_000 for c in row] for i, row, *_ in data}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    covariance = np.array([[float(Fraction(sum((n * row[i] - sums[i]) * (n * row[j] - sums[j]) for row in fit), n ** 3))
                            for j in range(20)] for i in range(20)])
    values = np.linalg.eigvalsh(covariance)[::-1]
    found = whitening.whitened(table).collect()
    assert len(found) == 16 * len(data) and {row.vec_id for row in found} == set(x)
    scores = np.zeros((len(data), 16))
    for row in found:
        scores[row.vec_id, row.component - 1] = row.whitened
        assert row.n == n and row.deviation == sum((n * a - s) ** 2 for a, s in zip(x[row.vec_id], sums))
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    once = scores[[next(i for i in x if tuple(x[i]) == row) for row in fit]]
    assert np.allclose(once.T @ once / n, np.eye(16), atol=1e-8) and np.allclose(once.mean(axis=0), 0, atol=1e-9)
    # Each component is an eigenvector: the covariance with the entries is its variance along one axis.
    axes = (np.array(fit) - np.array(sums) / n).T @ once / n / np.sqrt(values[:16])
    assert np.allclose(covariance @ axes, axes * values[:16], atol=1e-6)


def test_tables_without_variance_give_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], None, 1) for i in range(4)], SCHEMA)
    assert whitening.whitened(same).count() == 0
    assert whitening.whitened(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 0.0], None, 1) for i in range(4)], SCHEMA)
    assert [row.component for row in whitening.whitened(line).collect()] == [1] * 4


def test_bit_planes_multiply_entries_of_any_width():
    rng = np.random.default_rng(5)
    for most in (1, 9, 1 << 40, 1 << 61):
        x = np.column_stack([rng.integers(-most, most, 130), np.full(130, 7), rng.integers(0, 3, 130)])
        least = x.min(axis=0)
        widths = np.array([int(b - a).bit_length() for a, b in zip(least.tolist(), x.max(axis=0).tolist())])
        shared = whitening.shared_bits(whitening.bit_planes(x, least, widths))
        rest = (x - least).astype(object)
        assert (whitening.products(shared, widths, len(x)) == rest.T @ rest).all()
