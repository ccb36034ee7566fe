"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections turn the matrix into a tridiagonal one, bisection on Sturm
counts finds its leading eigenvalues, and inverse iteration their vectors. Vectors
of eigenvalues that lie close together are kept at right angles as they are iterated.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the largest are one cluster.
CLUSTER = 1e-3
ITERATIONS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the orthogonal matrix that leads back."""
    a, size = np.array(matrix, float), len(matrix)
    back = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        back[:, k + 1 :] -= 2 * np.outer(back[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), back


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares, count = np.concatenate([[0.0], off**2]), np.zeros(len(values), int)
    pivot = np.ones(len(values))
    for d, square in zip(diagonal, squares, strict=True):
        pivot = d - values - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The largest eigenvalues, falling, each halved down to the precision of a double."""
    size = len(diagonal)
    around = np.concatenate([[0.0], np.abs(off)]) + np.concatenate([np.abs(off), [0.0]])
    wanted = size - np.arange(min(most, size))
    low = np.full(len(wanted), (diagonal - around).min())
    high = np.full(len(wanted), (diagonal + around).max())
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_eigen(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues above rounding error, falling, and unit eigenvectors as columns."""
    size = len(matrix)
    if not size or not np.any(matrix):
        return np.empty(0), np.empty((size, 0))
    diagonal, off, back = tridiagonal(matrix)
    values = leading_values(diagonal, off, most)
    noise = size * np.finfo(float).eps * max(values[0], 0)
    values = values[values > noise]
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors, draw, first = np.empty((size, len(values))), np.random.default_rng(0), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * values[0]:
            first = k
        near, vector = vectors[:, first:k], draw.standard_normal(size)
        # Moved by less than a rounding error, so that the shifted matrix can be solved.
        shifted = whole - (value + (k - first + 1) * noise / size) * np.eye(size)
        for _ in range(ITERATIONS):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values, back @ vectors
