"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor ``U`` of ``A - shift * I`` shares the eigenvectors of ``A``, with eigenvalue 1 for those
above the shift and -1 for those below. ``(U + I) / 2`` is therefore a projector onto an invariant subspace. ``A`` is
restricted to that subspace and to its complement, and each is split recursively down to individual eigenvectors. The
polar factor is computed with the QR-based dynamically weighted Halley (QDWH) iteration.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 12
_MAX_SHIFTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the orthogonal matrix nearest to a nonzero square matrix. Six iterations suffice unless it is singular."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON
    for _ in range(_MAX_ITERATIONS):
        a, b, c = _halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))[0]
        previous = factor
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound = min(
            lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2), 1.0
        )
        if lower_bound > 1 - 10 * _EPSILON and np.linalg.norm(
            factor - previous
        ) < np.cbrt(_EPSILON):
            break
    return factor


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the iteration weights that map singular values in ``[lower_bound, 1]`` closest to 1."""
    gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    a = (
        np.sqrt(1 + gamma)
        + np.sqrt(
            8
            - 4 * gamma
            + 8 * (2 - lower_bound**2) / (lower_bound**2 * np.sqrt(1 + gamma))
        )
        / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues of a symmetric matrix, descending, and their unit eigenvectors as columns.

    Subspaces containing none of them are not split further. Each vector's largest-magnitude entry is made positive.
    """
    size, rng = len(matrix), np.random.default_rng(0)
    scale = np.abs(matrix).max(initial=0) or 1.0
    tolerance = 10 * np.sqrt(size) * _EPSILON * np.linalg.norm(matrix / scale)
    eigenvectors = []
    pending = [(matrix / scale, np.eye(size))]
    while len(eigenvectors) < min(count, size):
        block, basis = pending.pop()
        if (
            np.linalg.norm(block - np.trace(block) / len(block) * np.eye(len(block)))
            <= tolerance
        ):
            eigenvectors.extend(basis.T)
        else:
            for subspace in _split_spectrum(block, tolerance, rng):
                restricted = subspace.T @ block @ subspace
                pending.append(((restricted + restricted.T) / 2, basis @ subspace))
    sign_normalized = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors[:count]
    ]
    vectors = np.reshape(sign_normalized, (len(sign_normalized), size)).T
    return np.minimum.accumulate((vectors * (matrix @ vectors)).sum(axis=0)), vectors


def _split_spectrum(
    matrix: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the two non-empty invariant subspaces below and above a shift.

    The median of the diagonal usually bisects the spectrum. If it falls outside the spectrum or on an eigenvalue,
    random shifts are tried, close enough to the mean eigenvalue to guarantee eigenvalues on both sides.
    """
    size, identity = len(matrix), np.eye(len(matrix))
    mean = np.trace(matrix) / size
    radius = np.linalg.norm(matrix - mean * identity) / size / 2
    for shift in [
        np.median(np.diag(matrix)),
        *(mean + radius * rng.uniform(-1, 1, _MAX_SHIFTS)),
    ]:
        sign = polar_factor(matrix - shift * identity)
        projector = (sign + sign.T) / 4 + identity / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            initial_basis = np.linalg.qr(projector @ rng.standard_normal((size, rank)))[
                0
            ]
            above, below = np.hsplit(
                np.linalg.qr(projector @ initial_basis, "complete")[0], [rank]
            )
            if np.linalg.norm(below.T @ matrix @ above) <= tolerance:
                return below, above
    raise np.linalg.LinAlgError("no shift splits the spectrum")
