"""Missing elements of points, filled in with their expected values under a mixture.

Under one Gaussian the missing elements M of a point, given the observed ones O,
have the mean mu_M + S_MO S_OO+ (x_O - mu_O).  Under a mixture these means are
averaged with the responsibilities for x_O.  The matrices depend only on which
elements are missing, so points with the same gaps share them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixwell.functions import linalg
from mixwell.functions.vectors import LN_2PI, is_finite
from mixwell.operators.models import valid_components
from mixwell.operators.points import latest_rows
from mixwell.session import ship_package
from mixwell.sources.tables import dims

#: Largest number of vector elements that meet a model in one task.
SLICE_VALUES = 4_000_000

FILLED = "model_id long, point_id long, n_missing int, features array<double>"


def incomplete_points(points: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Current points of the right length with a null, NaN or infinite element, as null.

    Returns ``point_id``, ``dataset_id``, ``dim`` and ``features``.
    """
    latest = latest_rows(points, ["point_id", "dataset_id", "features"]).join(dims(datasets_df), "dataset_id")
    known = F.transform("features", lambda x: F.when(is_finite(x), x))
    gaps = latest.where(F.size("features") == F.col("dim")).withColumn("features", known)
    return gaps.where(F.exists("features", lambda x: x.isNull())).select("point_id", "dataset_id", "dim", "features")


def given_observed(x: np.ndarray, missing: np.ndarray, weights: np.ndarray, means: np.ndarray, covs: np.ndarray):
    """What each component says about points that share their ``missing`` elements.

    Returns the log of weight times density of the observed elements (point,
    component), the expected missing elements (component, point, element) and
    their covariance given the observed ones (component, element, element).
    """
    seen = ~missing
    terms = np.empty((len(x), len(weights)))
    fills = np.empty((len(weights), len(x), int(missing.sum())))
    spread = np.empty((len(weights), fills.shape[2], fills.shape[2]))
    for k, (weight, mean, cov) in enumerate(zip(weights, means, covs, strict=True)):
        log_weight = math.log(weight) if weight > 0 else -math.inf
        fills[k], terms[:, k], spread[k] = mean[missing], log_weight, cov[np.ix_(missing, missing)]
        if seen.any():
            f = linalg.factor(cov[np.ix_(seen, seen)])
            away = x[:, seen] - mean[seen]
            along = away @ f["evecs"].T
            across = cov[np.ix_(missing, seen)] @ f["evecs"].T
            fills[k] += (along / f["evals"]) @ across.T
            spread[k] -= (across / f["evals"]) @ across.T
            distance = (along * along) @ (1 / f["evals"])
            terms[:, k] -= 0.5 * (seen.sum() * LN_2PI + f["log_pdet"] + distance)
    return terms, fills, spread


def expected_values(x: np.ndarray, missing: np.ndarray, weights: np.ndarray, means: np.ndarray, covs: np.ndarray) -> np.ndarray:
    """Expected values of the ``missing`` elements of points that share their gaps."""
    terms, fills, _ = given_observed(x, missing, weights, means, covs)
    share = np.exp(terms - terms.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    return np.einsum("nk,knm->nm", share, fills)


def same_gaps(x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of rows with NaN in the same places: the row numbers and those places."""
    patterns, which = np.unique(np.isnan(x), axis=0, return_inverse=True)
    for i, missing in enumerate(patterns):
        yield np.flatnonzero(which.reshape(-1) == i), missing


def slice_matrices(points: pa.Table, components: pa.Table):
    """The vectors of a slice, and its model's id, weights, means and covariances."""
    rows = sorted(components.to_pylist(), key=lambda r: r["component"])
    x = points.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return x.reshape(points.num_rows, -1), rows[0]["model"], *(np.array([r[c] for r in rows], dtype=float) for c in ("weight", "mean", "sigma"))


def _fill(points: pa.Table, components: pa.Table) -> pa.Table:
    """All points of a slice, filled in under its model."""
    if not components.num_rows or not points.num_rows:
        return pa.table({"model_id": pa.array([], pa.int64()), "point_id": pa.array([], pa.int64()),
                         "n_missing": pa.array([], pa.int32()), "features": pa.array([], pa.list_(pa.float64()))})
    x, model, weights, means, covs = slice_matrices(points, components)
    n_missing = np.isnan(x).sum(axis=1).astype(np.int32)
    for same, missing in list(same_gaps(x)):
        x[np.ix_(same, np.flatnonzero(missing))] = expected_values(x[same], missing, weights, means, covs)
    ends = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
    return pa.table({
        "model_id": np.full(len(x), model),
        "point_id": points.column("point_id"),
        "n_missing": n_missing,
        "features": pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel())),
    })


def meet_models(points: DataFrame, comps: DataFrame, work, schema: str) -> DataFrame:
    """Points under every model of their point set, by ``work(points, components)``.

    They meet in slices of bounded size, so one point set may hold most points.
    """
    ship_package(points.sparkSession)
    parts = points.groupBy("dataset_id").agg(F.ceil(F.sum(F.col("dim").cast("long")) / SLICE_VALUES).cast("int").alias("parts"))
    model_ids = comps.select("model_id", "dataset_id").distinct().join(parts, "dataset_id")
    sliced = points.join(model_ids, "dataset_id").withColumn("slice", F.expr("cast(pmod(xxhash64(point_id), parts) as int)"))
    copied = comps.join(parts, "dataset_id").withColumn("slice", F.explode(F.expr("sequence(0, parts - 1)")))
    left = sliced.select("model_id", "slice", "point_id", "features").groupBy("model_id", "slice")
    right = copied.select(F.col("model_id").alias("model"), F.col("slice").alias("part"), "component", "weight", "mean", "sigma")
    return left.cogroup(right.groupBy("model", "part")).applyInArrow(work, schema)


def impute_missing(points: DataFrame, models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Every incomplete point, filled in under every valid model of its point set.

    Returns ``model_id``, ``point_id``, ``n_missing`` and ``features``.  Observed
    elements stay as they are.  A point with nothing observed gets the mixture's
    mean.  Complete points, those of the wrong length and those of an unknown
    point set have no row.
    """
    gaps = incomplete_points(points, datasets_df)
    return meet_models(gaps, valid_components(models_df, datasets_df), _fill, FILLED)
