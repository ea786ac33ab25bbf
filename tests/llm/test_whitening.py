"""Eigenpairs against the library's own solver, and whitening against a plain
computation with exact numbers."""

from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from tickwise.llm.spectrum import count_above, leading_eigenpairs, tridiagonal
from tickwise.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def symmetric(values):
    q, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))
    return q @ np.diag(np.asarray(values, float)) @ q.T


@pytest.mark.parametrize(
    "values",
    [
        np.arange(40.0),
        [5, 5, 5, 3, 1, 1, 0, 0],
        [1 + 1e-13, 1, 1 - 1e-13, 0.5],
        [1e12, 1e3, 1, 1e-3],
        [0, 0, 0],
        [7],
        [4, 2],
    ],
)
def test_leading_eigenpairs(values):
    matrix = symmetric(values)
    wanted = min(len(values), 6)
    got, vectors = leading_eigenpairs(matrix, 6)
    size = max(1.0, np.abs(matrix).max())
    assert np.allclose(got, sorted(values, reverse=True)[:wanted], atol=1e-12 * size * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * got).max() <= 1e-11 * size


def test_counts_follow_the_spectrum():
    values = np.array([9, 4, 4, 1, -2.0])
    counts = count_above(*tridiagonal(symmetric(values)), np.array([-3, 0, 2, 5, 10.0]))
    assert counts.tolist() == [5, 4, 3, 1, 0]


def test_whiten_odd_and_repeated_vectors(spark):
    rng = np.random.default_rng(1)
    table = {k: [float(x) for x in rng.standard_normal(5).astype(np.float32)] for k in range(40)}
    table |= {40: table[3], 41: table[3], 42: None, 43: [], 44: [1.0, None, 0.0, 0.0, 0.0], 45: [nan, 0.0, 0.0, 0.0, 0.0]}
    table |= {46: [inf, 0.0, 0.0, 0.0, 0.0], 47: [1.0, 2.0]}
    rows = whiten(spark.createDataFrame([(k, v, "x") for k, v in table.items()], SCHEMA), 3).collect()
    usable = {k: [floor(64 * c) + 1_000_000 for c in table[k]] for k in range(42)}
    fit = {tuple(x) for x in usable.values()}
    sums = [sum(column) for column in zip(*fit)]
    assert len(rows) == 42 * 3 and {r.n for r in rows} == {len(fit)}
    for r in rows:
        assert r.deviation == sum((len(fit) * x - s) ** 2 for x, s in zip(usable[r.vec_id], sums))
    centred = np.array([[float(x - Fraction(s, len(fit))) for x, s in zip(v, sums)] for v in sorted(fit)])
    covariance = centred.T @ centred / len(fit)
    values, vectors = np.linalg.eigh(covariance)
    for component in (1, 2, 3):
        own = {r.vec_id: r for r in rows if r.component == component}
        expected = np.array([[float(x - Fraction(s, len(fit))) for x, s in zip(usable[k], sums)] for k in own])
        expected = expected @ vectors[:, -component] / np.sqrt(values[-component])
        got = np.array([r.whitened for r in own.values()])
        assert np.allclose(got, expected) or np.allclose(got, -expected)
        assert own[3].explained == pytest.approx(values[-component] / np.trace(covariance))
        assert own[3].whitened == own[40].whitened
    assert max(r.identity_error for r in rows) < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_fewer_vectors_than_dimensions(spark):
    rows = [(1, [1.0, 0.0, 0.0], "x"), (2, [0.0, 1.0, 0.0], "x")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.vec_id, r.component) for r in got} == {(1, 1), (2, 1)}
    assert sorted(r.whitened for r in got) == pytest.approx([-1, 1])
