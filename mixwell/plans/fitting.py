"""Fitting jobs: EM from sampled or stored starts, one or many fits at once.

A fit's input is a keyed point table ``_key, <id>, features``; several
fits (point sets, seeds, requests) share one EM pass per iteration.
Results come back as small DataFrames of model rows.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixwell.operators.sampling import sample_rows
from mixwell.plans.em import FitResult, FitSettings, Mixture, fit_many, identity_start, model_rows

MODEL_FIELDS = [
    T.StructField("component", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.ArrayType(T.DoubleType()))),
]
FIT_FIELDS = MODEL_FIELDS + [
    T.StructField("iterations", T.IntegerType()),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
]
FIT_SCHEMA = T.StructType(FIT_FIELDS)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType()),
        T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
    ]
)


def sampled_starts(points: DataFrame, k: int, seed=1, id_col: str = "point_id",
                   tie_cols: list[str] | None = None) -> tuple[dict, dict]:
    """Starting models per ``_key`` from k hash-sampled points each.

    ``seed`` is an int or a column name holding each key's seed.  Returns
    (starts, counts): keys with fewer than k rows get no start.
    """
    seed_arg = F.col(seed) if isinstance(seed, str) else seed
    s = sample_rows(points, k, seed_arg, id_col, ["_key"], tie_cols)
    got: dict = {}
    for r in s.select("_key", "rank", "features").collect():
        got.setdefault(r["_key"], []).append((r["rank"], r["features"]))
    starts, counts = {}, {}
    for key, rows in got.items():
        counts[key] = len(rows)
        if len(rows) >= k:
            rows.sort()
            starts[key] = identity_start(np.array([f for _, f in rows], dtype=float))
    return starts, counts


def fit_rows(res: FitResult) -> list[dict]:
    """Output rows of one successful fit (empty for a failed one)."""
    if res.status != "ok":
        return []
    out = []
    for r in model_rows(res.model):
        r.update(iterations=res.iterations, log_likelihood=res.log_likelihood, converged=res.converged)
        out.append(r)
    return out


def fit_frame(spark: SparkSession, res: FitResult | None) -> DataFrame:
    """The fitted model as rows; a failed fit has none, and the log says why."""
    if res is None:
        logging.getLogger(__name__).warning("fit failed: fewer points than components, or none asked for")
    elif res.status != "ok":
        logging.getLogger(__name__).warning("fit failed: %s", res.message)
    rows = fit_rows(res) if res is not None else []
    return spark.createDataFrame([tuple(r[f.name] for f in FIT_FIELDS) for r in rows], FIT_SCHEMA)


def history_frame(spark: SparkSession, res: FitResult | None) -> DataFrame:
    rows = [] if res is None or res.status != "ok" else [(int(t), float(ll), g) for t, ll, g in res.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def fit_points(points: DataFrame, k: int, seed: int = 1, id_col: str = "point_id",
               settings: FitSettings | None = None, tie_cols: list[str] | None = None,
               start: Mixture | None = None) -> FitResult | None:
    """Fit one point set (``id_col, features``) from a hashed sample or ``start``.

    Returns None when there are fewer than k points (or k < 1).  The input is
    computed once, and kept for the sample and the fit.  Missing elements are
    NaN; the sample takes complete points only.
    """
    if start is None and k < 1:
        return None
    keyed = points.withColumn("_key", F.lit(0).cast("long")).withColumn("_group", F.lit(0).cast("long"))
    if start is not None:
        return fit_many(keyed, {0: start}, settings or FitSettings())[0]
    keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        complete = keyed.where(~F.exists("features", F.isnan))
        start = sampled_starts(complete, k, seed, id_col, tie_cols)[0].get(0)
        return fit_many(keyed, {0: start}, settings or FitSettings())[0] if start is not None else None
    finally:
        keyed.unpersist()


def mixture_from_rows(rows) -> Mixture:
    """A model from rows with component, weight, mean and cov (or sigma)."""
    rows = sorted(rows, key=lambda r: r["component"])
    covs = [r["sigma"] if "sigma" in r and r["sigma"] is not None else r["cov"] for r in rows]
    return Mixture(
        weights=np.array([r["weight"] for r in rows], dtype=float),
        means=np.array([r["mean"] for r in rows], dtype=float),
        covs=np.array(covs, dtype=float),
    )