"""Leading eigenvectors of a symmetric matrix, by polar decompositions.

The orthogonal polar factor of a symmetric matrix has eigenvalue 1 where the
matrix has positive ones and -1 where it has negative ones. Shifting the matrix
first thus gives the projector onto all eigenvectors above the shift. Its range
and the rest are invariant, so each is treated alone, down to single vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by dynamically weighted Halley steps in QR form."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # below the smallest singular value of x, unless that is zero to working precision
    steps_left = 2  # once all singular values are near 1; each step then triples the right digits
    while steps_left:
        steps_left -= 1 - low < 1e-6
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        alpha = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(n)]))
        x = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:n] @ q[n:].T
        low = min(low * (alpha + beta * square) / (1 + gamma * square), 1 - EPS)
    return (x + x.T) / 2


def _split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the invariant subspaces above and below some shift; neither is empty."""
    n = len(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    # Some eigenvalues lie on each side of their mean. If one lies on it, a shift beside it is needed.
    for step in (0, 1, -1, 3, -3, 7, -7):
        projector = (polar_factor(a - (middle + step * 0.01 * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < n and np.linalg.norm(projector @ projector - projector) < 1e-10:
            basis, _ = np.linalg.qr(projector @ rng.standard_normal((n, rank)))
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            return basis[:, :rank], basis[:, rank:]
    raise ArithmeticError("no shift separates the eigenvalues")


def leading_eigenvectors(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues in falling order, and their unit eigenvectors as columns.

    Eigenvalues that are equal to working precision get some orthonormal basis.
    """
    rng = np.random.default_rng(0)
    alike = 4 * EPS * len(a) * np.linalg.norm(a)

    def descend(part: np.ndarray, basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        n = len(part)
        if wanted <= 0:
            return []
        if n == 1 or np.linalg.norm(part - np.trace(part) / n * np.eye(n)) <= alike:
            return list(basis.T)
        above, below = _split(part, rng)
        found = descend(above.T @ part @ above, basis @ above, wanted)
        return found + descend(below.T @ part @ below, basis @ below, wanted - above.shape[1])

    vectors = np.array(descend(a, np.eye(len(a)), count)).T
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], vectors[:, order]
