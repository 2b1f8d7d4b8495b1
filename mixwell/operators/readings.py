"""Single readings that the other readings of the same point contradict.

The density of one element given the others is that of the whole point over that
of the others.  With the inverse P of a component's covariance and the distance y
from its mean, the element j given the others is normal with mean x_j - (P y)_j / P_jj
and variance 1 / P_jj.  So one inverse serves all elements.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixwell.functions import linalg
from mixwell.functions.vectors import LN_2PI
from mixwell.operators.imputation import meet_models, slice_matrices
from mixwell.operators.models import valid_components

#: Points that are scored at a time.
ROWS = 4096

READINGS = "model_id long, point_id long, element int, value double, expected double, log_density double"


def _log_sum(terms: np.ndarray) -> np.ndarray:
    """Log of the sum of exponentials over the first axis."""
    top = terms.max(axis=0)
    return top + np.log(np.exp(terms - top).sum(axis=0))


def reading_densities(x: np.ndarray, weights: np.ndarray, means: np.ndarray, covs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-density and expected value of every element of every point, given its other elements."""
    n, d = x.shape
    whole, others, expected = np.empty((len(weights), n)), np.empty((len(weights), n, d)), np.empty((len(weights), n, d))
    with np.errstate(divide="ignore"):
        log_weights = np.log(weights)
    for k, (mean, cov) in enumerate(zip(means, covs, strict=True)):
        f = linalg.factor(cov)
        inverse = (f["evecs"].T / f["evals"]) @ f["evecs"]
        own, y = np.diag(inverse), x - mean
        pull = y @ inverse
        along = y @ f["evecs"].T
        whole[k] = log_weights[k] - 0.5 * (d * LN_2PI + f["log_pdet"] + (along * along) @ (1 / f["evals"]))
        others[k] = whole[k][:, None] + 0.5 * (LN_2PI - np.log(own) + pull * pull / own)
        expected[k] = x - pull / own
    rest = _log_sum(others)
    return _log_sum(whole)[:, None] - rest, (np.exp(others - rest) * expected).sum(axis=0)


def implausible_readings(usable: DataFrame, models_df: DataFrame, datasets_df: DataFrame, below: float = -10.0) -> DataFrame:
    """Readings whose log-density, given the others of their point, is under ``below``.

    Returns ``model_id``, ``point_id``, ``element`` from 0, ``value``, ``expected``
    and ``log_density``, for every valid model of more than one dimension whose
    covariances all have full rank.
    """

    def find(points: pa.Table, components: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int32, float, float, float))]
        if points.num_rows and components.num_rows:
            x, model, *mixture = slice_matrices(points, components)
            ids = points.column("point_id").to_numpy()
            for start in range(0, len(x), ROWS):
                part = x[start : start + ROWS]
                density, expected = reading_densities(part, *mixture)
                row, element = np.nonzero(density < below)
                at = row, element
                found.append((np.full(len(row), model), ids[start + row], element.astype(np.int32), part[at], expected[at], density[at]))
        names = [field.split()[0] for field in READINGS.split(", ")]
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    comps = valid_components(models_df, datasets_df).where("dim > 1")
    full = comps.groupBy("model_id").agg(F.min(F.col("rank") - F.col("dim")).alias("lost")).where("lost = 0")
    return meet_models(usable, comps.join(full, "model_id", "left_semi"), find, READINGS)
