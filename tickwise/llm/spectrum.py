"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

The signs of the pivots in an LDLᵀ factorization of ``V - s I`` tell how many
eigenvalues of V lie above s. Bisecting on that count isolates every wanted
eigenvalue in an interval of its own; Rayleigh quotient iteration, which converges
cubically, then finds the pair, and the interval's counts certify its number. The
matrix is brought to tridiagonal form once, so that a count costs one pass over its
diagonal.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of an orthogonally similar tridiagonal matrix,
    by Householder reflections."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        column = a[k + 1 :, k].copy()
        column[0] += np.copysign(np.linalg.norm(column), column[0])
        size = np.linalg.norm(column)
        if size == 0:
            continue
        u = column / size
        rest = a[k + 1 :, k + 1 :]
        p = rest @ u
        p -= (u @ p) * u
        rest -= 2 * (np.outer(u, p) + np.outer(p, u))
        a[k + 1 :, k] -= 2 * u * (u @ a[k + 1 :, k])
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the
    LDLᵀ factorization of the shifted tridiagonal matrix."""
    largest = np.max(np.abs(diagonal), initial=0) + np.max(np.abs(off), initial=0)
    least = max(np.finfo(float).tiny, _EPS * _EPS * largest)
    above = np.zeros(len(shifts), int)
    pivot = np.ones(len(shifts))
    for k, entry in enumerate(diagonal):
        pivot = entry - shifts - (off[k - 1] ** 2 / pivot if k else 0.0)
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        above += pivot > 0
    return above


def _solve(matrix: np.ndarray, shift: float, v: np.ndarray, nudge: float) -> np.ndarray:
    """Solve ``(matrix - shift I) w = v``, next to the shift where it is singular."""
    identity = np.eye(len(matrix))
    try:
        w = np.linalg.solve(matrix - shift * identity, v)
    except np.linalg.LinAlgError:
        w = np.linalg.solve(matrix - (shift + nudge) * identity, v)
    return w / np.linalg.norm(w)


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """The eigenpair that inverse iteration from ``shift`` and then Rayleigh
    quotient iteration reach, orthogonal to the columns of ``found``."""

    def clear(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found @ (found.T @ v)
            v /= np.linalg.norm(v)
        return v

    v = clear(np.random.default_rng(found.shape[1]).standard_normal(len(matrix)))
    for _ in range(3):
        v = clear(_solve(matrix, shift, v, tolerance))
    value = float(v @ matrix @ v)
    for _ in range(10):
        if np.linalg.norm(matrix @ v - value * v) <= tolerance:
            break
        v = clear(_solve(matrix, value, v, tolerance))
        value = float(v @ matrix @ v)
    return value, v


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their
    unit eigenvectors as columns. Equal eigenvalues get an orthonormal basis."""
    size = len(matrix)
    wanted = min(wanted, size)
    diagonal, off = tridiagonal(matrix)
    reach = float(np.max(np.abs(matrix).sum(axis=1), initial=0)) or 1.0
    tolerance = 8 * size * _EPS * reach
    number = np.arange(1, wanted + 1)
    # Eigenvalue i lies in (low, high]: at least i lie above low, fewer above high.
    low, high = np.full(wanted, -2 * reach), np.full(wanted, 2 * reach)

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        enough = count_above(diagonal, off, middle) >= number[which]
        low[which] = np.where(enough, middle, low[which])
        high[which] = np.where(enough, high[which], middle)

    def crowded() -> np.ndarray:
        inside = count_above(diagonal, off, low) - count_above(diagonal, off, high)
        return np.flatnonzero((inside > 1) & (high - low > tolerance))

    while len(shared := crowded()):
        halve(shared)
    values, vectors = np.zeros(wanted), np.zeros((size, 0))
    for i in range(wanted):
        while True:
            value, v = _iterate(matrix, (low[i] + high[i]) / 2, vectors, tolerance)
            certain = low[i] - tolerance <= value <= high[i] + tolerance
            if certain or high[i] - low[i] <= tolerance:
                break
            for _ in range(4):
                halve(np.array([i]))
        values[i], vectors = value, np.column_stack([vectors, v])
    return values, vectors
