"""Single-Gaussian operators over any DataFrame of vectors.

``mean`` and ``cov`` follow the usual conventions: a missing mean is the
zero vector; a scalar ``cov`` is c * I, a vector is a diagonal and a
matrix is used as given (only its lower triangle is read).  The
dimension comes from the mean, else from ``cov``, else it is 1; with
d = 1 a plain numeric column is accepted and each value is a point.

The matrix is factored once on the driver (it is d x d); the per-row
arithmetic is column expressions, so rows never leave the JVM.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixwell.functions import linalg
from mixwell.functions.vectors import LN_2PI, sq_norm, vsub


def parameters(mean=None, cov=1.0) -> tuple[np.ndarray, np.ndarray]:
    """The (mean vector, covariance matrix) the arguments stand for."""
    c = np.asarray(cov, dtype=float)
    if mean is not None:
        mu = np.atleast_1d(np.asarray(mean, dtype=float))
        d = mu.size
    elif c.ndim >= 1:
        d = c.shape[0]
        mu = np.zeros(d)
    else:
        d, mu = 1, np.zeros(1)
    if c.ndim == 0:
        sigma = float(c) * np.eye(d)
    elif c.ndim == 1:
        if c.size != d:
            raise ValueError(f"diagonal covariance has {c.size} entries for dimension {d}")
        sigma = np.diag(c)
    else:
        if c.shape != (d, d):
            raise ValueError(f"covariance of shape {c.shape} for dimension {d}")
        sigma = linalg.symmetric_from_lower(c)
    if not np.all(np.isfinite(sigma)):
        raise ValueError("covariance has a non-finite entry")
    f = linalg.factor(sigma)
    if f["max_abs_eigenvalue"] == 0.0:
        raise ValueError("covariance is all zero")
    if f["min_eigenvalue"] < -f["eps"]:
        raise ValueError("covariance is not positive semidefinite")
    return mu, sigma


def _vector(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    return F.col(col) if isinstance(dtype, T.ArrayType) else F.array(F.col(col).cast("double"))


def _terms(df: DataFrame, col: str, mean, cov):
    mu, sigma = parameters(mean, cov)
    f = linalg.factor(sigma)
    y = vsub(_vector(df, col), F.array(*[F.lit(float(v)) for v in mu]))
    projections = []
    for i in range(f["rank"]):
        v = f["evecs"][i]
        p = None
        for j in range(mu.size):
            t = F.element_at(y, j + 1) * F.lit(float(v[j]))
            p = t if p is None else p + t
        projections.append(p / F.lit(float(np.sqrt(f["evals"][i]))))
    dist = F.lit(0.0)
    for p in projections:
        dist = dist + p * p
    return y, dist, mu.size, f


def mahalanobis_sq(df: DataFrame, col: str = "features", mean=None, cov=1.0, out: str = "distance_sq") -> DataFrame:
    """Add the squared distance (x - mu)^T Sigma^+ (x - mu) of each row."""
    _, dist, _, _ = _terms(df, col, mean, cov)
    return df.withColumn(out, dist)


def log_density(df: DataFrame, col: str = "features", mean=None, cov=1.0, out: str = "log_density") -> DataFrame:
    """Add the Gaussian log-density: -1/2 (d ln 2 pi + ln pdet Sigma + m)."""
    _, dist, d, f = _terms(df, col, mean, cov)
    return df.withColumn(out, F.lit(-0.5) * (F.lit(d * LN_2PI + f["log_pdet"]) + dist))


def density(df: DataFrame, col: str = "features", mean=None, cov=1.0, out: str = "density") -> DataFrame:
    """Add the Gaussian density (0 where the exponential underflows)."""
    return log_density(df, col, mean, cov, "_ld").withColumn(out, F.exp("_ld")).drop("_ld")


def off_support_sq(df: DataFrame, col: str = "features", mean=None, cov=1.0, out: str = "off_support_sq") -> DataFrame:
    """Add the squared length of x - mu outside the covariance's support."""
    y, _, d, f = _terms(df, col, mean, cov)
    resid = []
    for j in range(d):
        r = F.element_at(y, j + 1)
        for i in range(f["rank"]):
            v = f["evecs"][i]
            p = None
            for a in range(d):
                t = F.element_at(y, a + 1) * F.lit(float(v[a]))
                p = t if p is None else p + t
            r = r - p * F.lit(float(v[j]))
        resid.append(r)
    return df.withColumn(out, sq_norm(F.array(*resid)))


def gaussian_entropy(df: DataFrame, by: list[str], col: str = "features") -> DataFrame:
    """Per group: n_points, rank, and the entropy of the fitted Gaussian by
    pseudo-determinant (``entropy_pdet``) and plain determinant (``entropy_det``)."""
    from mixwell.functions.moments import group_moments
    from mixwell.plans.point_reports import entropy_of_groups

    src = df.select(*by, _vector(df, col).alias("features"))
    return entropy_of_groups(group_moments(src, by), by)


def entropy(mean=None, cov=1.0, pseudo: bool = True) -> float:
    """Differential entropy of one Gaussian given by its parameters."""
    mu, sigma = parameters(mean, cov)
    f = linalg.factor(sigma)
    return linalg.gaussian_entropy(mu.size, f["log_pdet"] if pseudo else f["log_det"])
