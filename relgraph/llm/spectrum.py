"""Leading eigenvectors of a symmetric matrix by slicing its spectrum.

``V - shift`` is factored into ``L D L'``.  By Sylvester's law, D has as many negative
eigenvalues as V has below the shift.  Halving an interval by such counts isolates the
eigenvalue with a given number.  Rayleigh quotient iteration, which converges cubically, then
finds it to the last digits, and two more counts certify that it is the one with that number.
"""

from __future__ import annotations

import numpy as np

#: Below this share of a column's largest entry a diagonal entry is no stable pivot (Bunch and Kaufman).
_STABLE = (1 + 17 ** 0.5) / 8


def count_below(matrix: np.ndarray, shift: float) -> int:
    """The number of eigenvalues below ``shift``, from the signs of D's blocks of one or two rows."""
    a = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(a):
        size = 1
        column = np.abs(a[1:, 0])
        if len(column) and abs(a[0, 0]) < _STABLE * (most := column.max()):
            r = int(column.argmax()) + 1
            other = np.delete(np.abs(a[:, r]), r).max()
            if abs(a[0, 0]) * other < _STABLE * most ** 2:
                size = 1 if abs(a[r, r]) >= _STABLE * other else 2
                order = np.arange(len(a))
                order[[size - 1, r]] = order[[r, size - 1]]
                a = a[np.ix_(order, order)]
        if size == 2:
            below += 1  # such a block has one eigenvalue of each sign
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            below += int(a[0, 0] < 0)
            a = a[1:, 1:] - (np.outer(a[1:, 0], a[0, 1:] / a[0, 0]) if a[0, 0] else 0)
    return below


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues, falling, and unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from zero are left out.  Equal ones get vectors at
    right angles, which then are one choice of many.
    """
    size, scale = len(matrix), np.abs(matrix).sum(1).max(initial=0)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    exact = 4 * size * np.finfo(float).eps * scale  # what rounding may add to an eigenvalue
    for number in range(min(most, size)):
        low, high = -scale - exact, scale + exact
        vector = None
        while vector is None:
            # Eigenvalues from low to high: those with a lower number lie above, all others below.
            middle = (low + high) / 2
            if size - count_below(matrix, middle) > number:
                low = middle
            else:
                high = middle
            if high <= 10 * exact:
                return values, vectors
            alone = count_below(matrix, high) - count_below(matrix, low) == 1
            if alone or high - low <= exact:
                vector = _rayleigh(matrix, (low + high) / 2, vectors, low - exact, high + exact)
                if vector is None and high - low <= exact:
                    raise ArithmeticError("no eigenvector found for an isolated eigenvalue")
        value = vector @ matrix @ vector
        if value <= 10 * exact:
            break
        if size - count_below(matrix, value + exact) > number or size - count_below(matrix, value - exact) <= number:
            raise ArithmeticError(f"eigenvalue {number + 1} is not where the counts place it")
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, low: float, high: float) -> np.ndarray | None:
    """A unit eigenvector at right angles to those found, or None if its eigenvalue isn't from low to high."""
    identity = np.eye(len(matrix))
    vector, best, least = np.random.default_rng(found.shape[1]).normal(size=len(matrix)), None, np.inf
    for turn in range(50):
        try:
            solved = np.linalg.solve(matrix - shift * identity, vector)
        except np.linalg.LinAlgError:
            solved = np.full(len(matrix), np.inf)
        if not np.isfinite(solved).all():  # the shift is an eigenvalue to the last digit
            shift += 4 * np.finfo(float).eps * max(abs(low), abs(high))
            continue
        vector = solved / np.linalg.norm(solved)
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        image = matrix @ vector
        value = vector @ image
        left = np.linalg.norm(image - value * vector)
        if turn > 3 and left >= least / 2:
            break
        if left < least:
            best, least = vector, left
        if turn:  # the first steps keep to the middle of the interval
            shift = value
    return best if best is not None and low <= best @ matrix @ best <= high else None
