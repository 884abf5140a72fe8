"""The leading eigenpairs of a symmetric matrix, isolated by slicing its spectrum.

The factors of ``A - s I`` tell how many eigenvalues of ``A`` lie below ``s``:
as many as their block diagonal has negative eigenvalues.  Bisection on
``s`` thus isolates the i-th eigenvalue, Rayleigh quotient iteration finds it to
double precision, and two more counts prove that it is the i-th.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Bunch and Kaufman's bound on the growth of a pivoted factorisation.
PIVOT = (1 + 17 ** 0.5) / 8
STEPS = 12


class Eigenpairs(NamedTuple):
    values: np.ndarray  # falling
    vectors: np.ndarray  # one row each


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` are less than ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(rest):
        size = 1
        if len(rest) > 1:
            column = np.abs(rest[1:, 0])
            far = int(column.argmax()) + 1
            most = column[far - 1]
            if abs(rest[0, 0]) < PIVOT * most:
                row = np.abs(rest[far])
                corner, row[far] = row[far], 0
                if abs(rest[0, 0]) * row.max() < PIVOT * most ** 2:
                    size = 1 if corner >= PIVOT * row.max() else 2
                    order = np.arange(len(rest))
                    order[[size - 1, far]] = order[[far, size - 1]]
                    rest = rest[np.ix_(order, order)]
        block, side = rest[:size, :size], rest[size:, :size]
        # A block of two is chosen only where it is indefinite.
        below += 1 if size == 2 else int(block[0, 0] < 0)
        rest = rest[size:, size:] - (side @ np.linalg.solve(block, side.T) if side.any() else 0)
    return below


def _towards(matrix: np.ndarray, shift: float, vector: np.ndarray, found: list[np.ndarray], unit: float) -> np.ndarray:
    """One step of inverse iteration, kept at right angles to the vectors ``found``."""
    try:
        vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        vector = np.linalg.solve(matrix - (shift + unit) * np.eye(len(matrix)), vector)
    vector /= np.abs(vector).max()
    for _ in range(2):
        for other in found:
            vector = vector - (other @ vector) * other
    return vector / np.linalg.norm(vector)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> Eigenpairs:
    """The ``count`` greatest eigenvalues, falling, with unit eigenvectors.

    Of a multiple eigenvalue, any orthonormal vectors are given.  Raises
    ArithmeticError if a count doesn't confirm an eigenvalue's number.
    """
    size = len(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0)) or 1.0
    unit = reach * np.finfo(float).eps
    above = {-2 * reach: size, 2 * reach: 0}

    def count_above(shift: float) -> int:
        if shift not in above:
            above[shift] = size - count_below(matrix, shift)
        return above[shift]

    random = np.random.default_rng(0)
    values, vectors = [], []
    for number in range(1, min(count, size) + 1):
        while True:
            low = max(s for s, n in above.items() if n >= number)
            high = min(s for s, n in above.items() if n < number)
            middle = (low + high) / 2
            close = high - low <= 64 * unit
            if close or (above[low] == number and above[high] == number - 1):
                vector = random.standard_normal(size)
                for _ in range(3):
                    vector = _towards(matrix, middle, vector, vectors, unit)
                value = vector @ matrix @ vector
                for _ in range(0 if close else STEPS):
                    vector = _towards(matrix, value, vector, vectors, unit)
                    before, value = value, vector @ matrix @ vector
                    if abs(value - before) <= unit:
                        break
                if close or low <= value <= high:
                    break
            count_above(middle)
        slack = 1024 * size * unit
        if count_above(value + slack) >= number or count_above(value - slack) < number:
            raise ArithmeticError(f"eigenvalue {number} is not confirmed")
        values.append(value)
        vectors.append(vector)
    return Eigenpairs(np.array(values), np.array(vectors).reshape(-1, size))
