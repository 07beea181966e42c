"""Whitened vectors against covariances in exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from teebox.llm.whitening import squared_sums, whiten

SCHEMA = "vec_id bigint, embedding array<double>, component string"


def by_fractions(vectors):
    """Distinct whole vectors, their mean and their covariances."""
    xs = sorted({tuple(math.floor(256 * c) for c in v) for v in vectors})
    n, d = len(xs), len(xs[0])
    mean = [Fraction(sum(x[i] for x in xs), n) for i in range(d)]
    cov = [[sum((x[i] - mean[i]) * (x[j] - mean[j]) for x in xs) / n for j in range(d)] for i in range(d)]
    return xs, mean, np.array([[float(c) for c in row] for row in cov])


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_rows_match_exact_covariances(spark, scale):
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(200, 6)) * [5, 4, 3, 2, 1, 1] * scale).tolist()
    rows = [(i, v, "") for i, v in enumerate(vectors + vectors[:50])]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    xs, mean, cov = by_fractions(vectors)
    values = np.linalg.eigvalsh(cov)[::-1]
    assert len(found) == 250 * 4 and {r["n"] for r in found} == {len(xs)}
    assert {r["identity_error"] for r in found} and found[0]["identity_error"] < 1e-9
    white = np.zeros((250, 4))
    for r in found:
        white[r["vec_id"], r["component"] - 1] = r["whitened"]
        x = [math.floor(256 * c) for c in rows[r["vec_id"]][1]]
        exact = sum((len(xs) * (a - m)) ** 2 for a, m in zip(x, mean))
        assert r["deviation"] == (exact if exact < 2**63 else None)
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / cov.trace(), rel=1e-9)
    # The first 200 rows are the distinct vectors.
    assert np.abs(np.cov(white[:200].T, bias=True) - np.eye(4)).max() < 1e-9
    x = np.array([[math.floor(256 * c) for c in v] for v in vectors], float) - [float(m) for m in mean]
    axes = np.linalg.eigh(cov)[1][:, ::-1][:, :4]
    assert np.abs(np.abs(x @ axes / np.sqrt(values[:4])) - np.abs(white[:200])).max() < 1e-6


def test_odd_rows(spark):
    """Unusable rows go; short vectors are filled up; rows without an id stay."""
    rows = [(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [3.0], None), (3, None, ""), (4, [None, 1.0], ""),
            (5, [math.nan, 1.0], ""), (6, [1.0, -math.inf], ""), (7, [2.0, 2.0], "")]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (7, 1), (7, 2)]
    assert {r["n"] for r in found} == {3}


def test_nothing_to_fit(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0], ""), (2, [1.0], "")], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [], "")], SCHEMA)).collect() == []


@pytest.mark.parametrize("bits", [10, 40, 55])
def test_squares_are_exact(bits):
    values = np.random.default_rng(2).integers(-(2**bits), 2**bits, (500, 3))
    assert squared_sums(values).tolist() == [sum(int(v) ** 2 for v in column) for column in values.T]
