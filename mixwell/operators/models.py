"""Stored mixture models: validation, covariance matrices and factors.

A model is a set of rows ``(model_id, component, dataset_id, weight, mean,
cov_type, cov | variances)``.  Its covariance matrices are factored once
per component (eigen-decomposition under the cutoff); every density score
then needs only the kept eigenvectors, eigenvalues and the log
pseudo-determinant, which travel to executors with the small model table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixwell.functions import linalg
from mixwell.functions.vectors import LN_2PI, all_finite, diagonal_matrix, symmetric_from_lower
from mixwell.session import ship_package

FACTOR_TYPE = T.StructType(
    [
        T.StructField("evecs", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("evals", T.ArrayType(T.DoubleType())),
        T.StructField("rank", T.IntegerType()),
        T.StructField("log_pdet", T.DoubleType()),
        T.StructField("max_eigenvalue", T.DoubleType()),
        T.StructField("min_eigenvalue", T.DoubleType()),
        T.StructField("max_abs_eigenvalue", T.DoubleType()),
        T.StructField("eps", T.DoubleType()),
        T.StructField("log_det", T.DoubleType()),
    ]
)


def _factor_one(m) -> dict:
    mat = linalg.as_matrix(m) if m is not None else None
    if mat is None or not np.all(np.isfinite(mat)):
        return {k: None for k in FACTOR_TYPE.fieldNames()}
    f = linalg.factor(mat)
    f["evecs"] = [list(r) for r in f["evecs"]]
    f["evals"] = list(f["evals"])
    return f


def _factor_batches(batches):
    """Eigen-factor the ``sigma`` of every row (null fields when unusable)."""
    names = FACTOR_TYPE.fieldNames()
    for pdf in batches:
        facs = [_factor_one(m) for m in pdf["sigma"]]
        for name in names:
            pdf[name] = pd.Series([f[name] for f in facs], index=pdf.index, dtype=object)
        yield pdf


def with_factors(df: DataFrame) -> DataFrame:
    """Add the factor columns of FACTOR_TYPE for the ``sigma`` column.

    Runs as ``mapInPandas`` over the model table (a few rows per model).
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + FACTOR_TYPE.fields)
    return df.mapInPandas(_factor_batches, schema)


def _sigma(d: F.Column) -> F.Column:
    """The component's d x d matrix from whichever parameter its type uses."""
    full = symmetric_from_lower(F.col("cov"))
    diag = diagonal_matrix(F.col("variances"))
    spher = diagonal_matrix(F.array_repeat(F.element_at("variances", 1), d))
    return (
        F.when(F.col("cov_type") == "full", full)
        .when(F.col("cov_type") == "diag", diag)
        .when(F.col("cov_type") == "spherical", spher)
    )


def _shape_ok(d: F.Column) -> F.Column:
    full = (
        F.col("cov").isNotNull()
        & (F.size("cov") == d)
        & F.coalesce(F.forall("cov", lambda r: r.isNotNull() & (F.size(r) == d)), F.lit(False))
    )
    diag = F.col("variances").isNotNull() & (F.size("variances") == d)
    spher = F.col("variances").isNotNull() & (F.size("variances") == 1)
    return F.coalesce(
        F.when(F.col("cov_type") == "full", full)
        .when(F.col("cov_type") == "diag", diag)
        .when(F.col("cov_type") == "spherical", spher)
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def _entries_finite() -> F.Column:
    full = F.coalesce(F.forall("cov", lambda r: all_finite(r)), F.lit(False))
    return F.when(F.col("cov_type") == "full", full).otherwise(all_finite(F.col("variances")))


def model_components(models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Distinct component rows with ``dim``, per-row checks, Σ and its factor."""
    rows = models_df.dropDuplicates()
    cat = datasets_df.select("dataset_id", F.col("dim").cast("int").alias("dim"))
    r = rows.join(cat, "dataset_id", "left")
    d = F.col("dim")
    r = (
        r.withColumn("shape_ok", d.isNotNull() & _shape_ok(d))
        .withColumn("entries_ok", F.col("shape_ok") & _entries_finite())
        .withColumn("sigma", F.when(F.col("entries_ok"), _sigma(d)))
    )
    # The model table is small and read by several steps of a job: factor
    # it once and keep it (equal plans share the cached copy).
    return with_factors(r.drop("created_at")).persist(StorageLevel.MEMORY_AND_DISK)


def validate_components(comps: DataFrame) -> DataFrame:
    """Per model_id: its status, the first rule it breaks, or ``ok``."""
    w = F.col("weight")
    d = F.col("dim")
    g = comps.groupBy("model_id").agg(
        F.min("dataset_id").alias("dataset_id"),
        F.min("cov_type").alias("cov_type"),
        F.size(F.collect_set("dataset_id")).alias("n_datasets"),
        F.size(F.collect_set("cov_type")).alias("n_types"),
        F.max(F.when(d.isNull(), 1).otherwise(0)).alias("no_dataset"),
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("component")).alias("n_components"),
        F.min("component").alias("min_c"),
        F.max("component").alias("max_c"),
        F.max(F.when(F.isnan(w) | (F.abs(w) == float("inf")) | (w < 0), 1).otherwise(0)).alias("bad_w"),
        F.sum(w).alias("w_sum"),
        F.max(
            F.when(F.col("mean").isNull() | (F.size("mean") != d) | ~all_finite(F.col("mean")), 1).otherwise(0)
        ).alias("bad_mean"),
        F.max(F.when(~F.col("shape_ok"), 1).otherwise(0)).alias("bad_shape"),
        F.max(F.when(~F.col("entries_ok"), 1).otherwise(0)).alias("non_finite"),
        F.max(F.when(F.col("max_abs_eigenvalue") == 0, 1).otherwise(0)).alias("zero_cov"),
        F.max(F.when(F.col("min_eigenvalue") < -F.col("eps"), 1).otherwise(0)).alias("not_psd"),
    )
    status = (
        F.when((F.col("no_dataset") == 1) | (F.col("n_datasets") > 1) | (F.col("n_types") > 1), "unknown_dataset")
        .when(F.col("n_rows") > F.col("n_components"), "duplicate_component")
        .when((F.col("min_c") != 0) | (F.col("max_c") != F.col("n_components") - 1), "bad_numbering")
        .when((F.col("bad_w") == 1) | (F.abs(F.col("w_sum") - 1.0) > 1e-9) | F.isnan("w_sum"), "bad_weights")
        .when(F.col("bad_mean") == 1, "bad_mean")
        .when(F.col("bad_shape") == 1, "bad_shape")
        .when(F.col("non_finite") == 1, "non_finite")
        .when(F.col("zero_cov") == 1, "zero_covariance")
        .when(F.col("not_psd") == 1, "not_psd")
        .otherwise("ok")
    )
    return g.select(
        "model_id",
        "dataset_id",
        "cov_type",
        F.col("n_rows").cast("int").alias("n_components"),
        status.alias("status"),
    )


def validate_models(models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Status of every stored model: ``ok`` or the first rule it breaks."""
    return validate_components(model_components(models_df, datasets_df))


def valid_components(models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Factored components of valid models only.

    Columns: model_id, dataset_id, cov_type, component, weight, log_weight,
    mean, sigma, dim, evecs, evals, rank, log_pdet, max_eigenvalue, log_det.
    """
    comps = model_components(models_df, datasets_df)
    status = validate_components(comps).where(F.col("status") == "ok").select("model_id")
    v = comps.join(status, "model_id", "left_semi")
    log_w = F.when(F.col("weight") > 0, F.log(F.col("weight"))).otherwise(F.lit(float("-inf")))
    return v.select(
        "model_id",
        "dataset_id",
        "cov_type",
        "component",
        "weight",
        log_w.alias("log_weight"),
        "mean",
        "sigma",
        "dim",
        "evecs",
        "evals",
        "rank",
        "log_pdet",
        "max_eigenvalue",
        "log_det",
    )


def component_factors(models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Rank, log pseudo-determinant and largest eigenvalue per component."""
    return valid_components(models_df, datasets_df).select(
        "model_id", "component", "rank", "log_pdet", "max_eigenvalue"
    )


def model_component_entropy(models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Differential entropy of every component, by pseudo- and plain determinant."""
    c = valid_components(models_df, datasets_df)
    base = F.col("dim") * F.lit(0.5 * (LN_2PI + 1.0))
    return c.select(
        "model_id",
        "component",
        "rank",
        (base + 0.5 * F.col("log_pdet")).alias("entropy_pdet"),
        (base + 0.5 * F.col("log_det")).alias("entropy_det"),
    )


def packed_models(components: DataFrame) -> DataFrame:
    """One row per model with its components packed in component order.

    ``comps`` is an array of structs (component, log_weight, mean, evecs,
    inv_evals, log_pdet); the packing groups K rows of the small model
    table, never any points.
    """
    inv = F.transform("evals", lambda x: F.lit(1.0) / x)
    c = components.select(
        "model_id",
        "dataset_id",
        "dim",
        F.struct(
            F.col("component"),
            F.col("log_weight"),
            F.col("mean"),
            F.col("evecs"),
            inv.alias("inv_evals"),
            F.col("log_pdet"),
        ).alias("c"),
    )
    return c.groupBy("model_id", "dataset_id", "dim").agg(F.array_sort(F.collect_list("c")).alias("comps"))
