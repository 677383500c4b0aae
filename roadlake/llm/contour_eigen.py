"""The largest eigenvalues of a small symmetric matrix by contour integration (FEAST).

The spectrum is halved until every interval holds few eigenvalues, as counted by
the inertia of the shifted matrix.  In each interval a quadrature of complex
shifted solves along a circle projects a few vectors onto the wanted eigenspace,
and Rayleigh-Ritz extracts the pairs.  An interval is only done when it gave as
many pairs as it was counted to hold, so none is missed.
"""

from __future__ import annotations

import numpy as np

INTERVAL_SIZE = 8
NODES = 8
ROUNDS = 60


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are smaller than ``shift``: the negative pivots of matrix - shift (Sylvester's law).

    Pivots are single entries or, where the diagonal is small, pairs, which always have one negative sign.
    """
    rest, below = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        on = int(np.argmax(size.diagonal()))
        i, j = np.unravel_index(np.argmax(size - np.diag(size.diagonal())), size.shape)
        if size[on, on] == 0 == size[i, j]:
            break
        pivots = [on] if size[on, on] >= 0.64 * size[i, j] else [i, j]
        others = np.delete(np.arange(len(rest)), pivots)
        block, beside = rest[np.ix_(pivots, pivots)], rest[np.ix_(others, pivots)]
        below += int(block[0, 0] < 0) if len(pivots) == 1 else 1
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(block, beside.T)
        rest = (rest + rest.T) / 2
    return below


def _in_interval(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie from ``low`` to ``high``."""
    d, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 - places))
    accuracy = 50 * d * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    size = min(d, 2 * count + 4)
    vectors = np.random.default_rng(7).standard_normal((d, size))
    for _ in range(ROUNDS):
        projected = sum(w * (radius * t * np.linalg.solve((centre + radius * t) * np.eye(d) - matrix, vectors)).real
                        for t, w in zip(turns, weights))
        basis = np.linalg.qr(projected)[0]
        values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ mixes
        error = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        found = (values >= low) & (values < high) & (error <= accuracy)
        if found.sum() == count:
            return vectors[:, found]
    raise ArithmeticError(f"found {found.sum()} of {count} eigenvalues from {low} to {high}")


def largest_eigenpairs(matrix: np.ndarray, k: int, least: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues up to ``least`` times the matrix's size count as zero and are left out.
    """
    top = np.abs(matrix).sum(axis=1).max(initial=0) * (1 + 1e-9)
    if not top:
        return np.zeros(0), np.zeros((len(matrix), 0))
    below = {x: eigenvalues_below(matrix, x) for x in (least * top, top)}
    intervals, found = [(least * top, top)], []
    while intervals and sum(x.shape[1] for x in found) < k:
        low, high = intervals.pop()
        count = below[high] - below[low]
        if count > INTERVAL_SIZE and high - low > 1e-9 * top:
            middle = (low + high) / 2
            below[middle] = eigenvalues_below(matrix, middle)
            intervals += [(low, middle), (middle, high)]
        elif count:
            found.append(_in_interval(matrix, low, high, count))
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # Once more over all intervals together, so that vectors beside a border are orthogonal too.
    basis = np.linalg.qr(np.hstack(found))[0]
    values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:k], (basis @ mixes)[:, ::-1][:, :k]
