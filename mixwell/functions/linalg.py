"""Small dense linear algebra for covariance matrices, in numpy.

These run on one d x d matrix at a time (d is the vector length, a few
dozen at most): inside a pandas UDF over a model table, or on the driver
for the K matrices of a model being fitted.  Nothing here touches points.
"""

from __future__ import annotations

import math

import numpy as np

# Eigenvalue cutoff factor: an eigenvalue counts only when it is above
# 1e6 * machine epsilon * the largest absolute eigenvalue.
CUTOFF_FACTOR = 1e6 * 2.220446049250313e-16


def cutoff(eigenvalues: np.ndarray) -> float:
    """The eigenvalue cutoff epsilon for one symmetric matrix."""
    if eigenvalues.size == 0:
        return 0.0
    return CUTOFF_FACTOR * float(np.max(np.abs(eigenvalues)))


def as_matrix(rows) -> np.ndarray | None:
    """A list of rows as a square float matrix, or None when not square."""
    if rows is None:
        return None
    rows = list(rows)
    n = len(rows)
    if n == 0:
        return None
    out = np.empty((n, n), dtype=float)
    for i, r in enumerate(rows):
        if r is None or len(r) != n:
            return None
        out[i] = np.asarray(r, dtype=float)
    return out


def symmetric_from_lower(m: np.ndarray) -> np.ndarray:
    low = np.tril(m)
    return low + np.tril(m, -1).T


def factor(sigma: np.ndarray) -> dict:
    """Eigen-factor a symmetric matrix under the cutoff.

    Returns the kept eigenvectors (as rows) and eigenvalues, the rank, the
    log pseudo-determinant, the largest eigenvalue, the smallest one, the
    cutoff and ``log_det``, the log of the plain determinant (-inf when it
    is not positive).
    """
    lam, vec = np.linalg.eigh(sigma)
    eps = cutoff(lam)
    keep = lam > eps
    kept = lam[keep]
    log_pdet = float(np.sum(np.log(kept))) if kept.size else 0.0
    sign, logdet = np.linalg.slogdet(sigma)
    return {
        "evecs": vec[:, keep].T.copy(),
        "evals": kept.copy(),
        "rank": int(kept.size),
        "log_pdet": log_pdet,
        "max_eigenvalue": float(lam[-1]),
        "min_eigenvalue": float(lam[0]),
        "max_abs_eigenvalue": float(np.max(np.abs(lam))),
        "eps": eps,
        "log_det": float(logdet) if sign > 0 else -math.inf,
    }


def cholesky_like(sigma: np.ndarray) -> np.ndarray:
    """A matrix A with A A^T = sigma, also for singular PSD sigma."""
    lam, vec = np.linalg.eigh(sigma)
    lam = np.where(lam > cutoff(lam), lam, 0.0)
    return vec * np.sqrt(lam)


def gaussian_entropy(d: int, log_det: float) -> float:
    """Differential entropy of a d-dimensional Gaussian from ln det."""
    return 0.5 * (d * (math.log(2.0 * math.pi) + 1.0) + log_det)
