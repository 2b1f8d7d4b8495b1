"""Density, likelihood and assignment of points under stored models.

Points meet models through a join on ``dataset_id`` with the model side
broadcast after a size check, so the point table is never shuffled, even
when one point set holds a large share of the rows.  All arithmetic is in
Spark SQL expressions, in log space: a far point gets a large negative
log-density, never -inf, and mixture log-likelihoods use log-sum-exp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixwell.functions.vectors import LN_2PI, dot, sq_norm, vsub
from mixwell.operators.models import packed_models, valid_components


def projections(y: Column, evecs: Column) -> Column:
    """Coordinates of y along each kept eigenvector."""
    return F.transform(evecs, lambda v: dot(v, y))


def distance_sq(proj: Column, evals: Column) -> Column:
    """Squared distance under the pseudo-inverse: sum of p_i^2 / lambda_i."""
    return F.aggregate(F.zip_with(proj, evals, lambda p, lam: p * p / lam), F.lit(0.0), lambda a, x: a + x)


def distance_sq_inv(proj: Column, inv_evals: Column) -> Column:
    return F.aggregate(F.zip_with(proj, inv_evals, lambda p, w: p * p * w), F.lit(0.0), lambda a, x: a + x)


def log_density_of(dim: Column, log_pdet: Column, dist_sq: Column) -> Column:
    """-1/2 (d ln 2 pi + ln pdet + m), with the full d even at lower rank."""
    return F.lit(-0.5) * (dim * F.lit(LN_2PI) + log_pdet + dist_sq)


def off_support(y: Column, proj: Column, evecs: Column, dim: Column) -> Column:
    """Squared length of the part of y orthogonal to the kept eigenvectors."""
    resid = F.transform(
        F.sequence(F.lit(0), dim - 1),
        lambda j: F.element_at(y, j + 1)
        - F.aggregate(
            F.zip_with(proj, evecs, lambda p, v: p * F.element_at(v, j + 1)), F.lit(0.0), lambda a, x: a + x
        ),
    )
    return sq_norm(resid)


def point_component_pairs(usable: DataFrame, components: DataFrame) -> DataFrame:
    """Every usable point with every valid component meant for its point set."""
    comp = components.select(
        "model_id", "dataset_id", "cov_type", "component", "weight", "log_weight", "mean",
        "evecs", "evals", "rank", "log_pdet",
    )
    pts = usable.select("point_id", "dataset_id", "dim", "features")
    return pts.join(comp, "dataset_id")


def component_scores(usable: DataFrame, components: DataFrame, with_support: bool = False) -> DataFrame:
    """Per (model, component, point): distance_sq and log_density."""
    pairs = point_component_pairs(usable, components)
    y = vsub(F.col("features"), F.col("mean"))
    pairs = pairs.withColumn("y", y).withColumn("proj", projections(F.col("y"), F.col("evecs")))
    pairs = pairs.withColumn("distance_sq", distance_sq(F.col("proj"), F.col("evals")))
    pairs = pairs.withColumn(
        "log_density", log_density_of(F.col("dim"), F.col("log_pdet"), F.col("distance_sq"))
    )
    if with_support:
        pairs = pairs.withColumn("off_support_sq", off_support(F.col("y"), F.col("proj"), F.col("evecs"), F.col("dim")))
    return pairs.drop("proj", "y")


def mahalanobis_sq(usable: DataFrame, models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    c = valid_components(models_df, datasets_df)
    return component_scores(usable, c).select("model_id", "component", "point_id", "distance_sq")


def log_density(usable: DataFrame, models_df: DataFrame, datasets_df: DataFrame, cov_types=("full",)) -> DataFrame:
    c = valid_components(models_df, datasets_df).where(F.col("cov_type").isin(*cov_types))
    return component_scores(usable, c).select("model_id", "component", "point_id", "log_density")


def density(usable: DataFrame, models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    return log_density(usable, models_df, datasets_df).select(
        "model_id", "component", "point_id", F.exp("log_density").alias("density")
    )


def diagonal_density(usable: DataFrame, models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    return log_density(usable, models_df, datasets_df, ("diag", "spherical")).select(
        "model_id", "component", "point_id", "log_density", F.exp("log_density").alias("density")
    )


def singular_density(usable: DataFrame, models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Scores under full models that have a rank-deficient component."""
    c = valid_components(models_df, datasets_df).where(F.col("cov_type") == "full")
    singular = c.where(F.col("rank") < F.col("dim")).select("model_id").distinct()
    c = c.join(singular, "model_id", "left_semi")
    return component_scores(usable, c, with_support=True).select(
        "model_id", "component", "point_id", "rank", "log_density", "off_support_sq"
    )


def mixture_terms(comps: Column, x: Column, dim: Column) -> Column:
    """l_k = ln w_k + ln N(x; mu_k, Sigma_k) for every packed component."""

    def term(c):
        y = vsub(x, c["mean"])
        m = distance_sq_inv(projections(y, c["evecs"]), c["inv_evals"])
        return c["log_weight"] + log_density_of(dim, c["log_pdet"], m)

    return F.transform(comps, term)


def score_with_packed(points: DataFrame, packed: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Score points under packed models joined on ``key``.

    Adds ``responsibilities``, ``log_likelihood`` and ``cluster`` computed
    from the same per-component terms in one projection.  ``points`` needs
    ``features``; ``packed`` needs ``key``, ``model_id``, ``dim``, ``comps``.
    """
    j = points.join(packed, key)
    j = j.withColumn("_l", mixture_terms(F.col("comps"), F.col("features"), F.col("dim")))
    j = j.withColumn("_m", F.array_max("_l"))
    j = j.withColumn(
        "log_likelihood",
        F.col("_m") + F.log(F.aggregate("_l", F.lit(0.0), lambda a, v: a + F.exp(v - F.col("_m")))),
    )
    j = j.withColumn("responsibilities", F.transform("_l", lambda v: F.exp(v - F.col("log_likelihood"))))
    j = j.withColumn("cluster", (F.array_position("_l", F.col("_m")) - 1).cast("int"))
    return j.drop("_l", "_m", "comps")


def score_and_label(usable: DataFrame, models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Responsibilities, log-likelihood and cluster of every usable point
    under every valid model of its point set.

    Models of fewer than WIDE_DIM dimensions are scored by column
    expressions in the JVM; wider ones by numpy in Arrow batches.
    """
    from mixwell.operators.wide_scoring import WIDE_DIM, fits_in_tasks, score_wide
    from mixwell.plans.fitting import mixture_from_rows

    comps = valid_components(models_df, datasets_df)
    extra = [c for c in ("segment", "observed_at") if c in usable.columns]
    pass_cols = ["point_id", "dataset_id", "features"] + extra
    pts = usable.select("point_id", "dataset_id", "dim", "features", *extra)
    wide_rows = (
        comps.where(F.col("dim") >= WIDE_DIM)
        .select("model_id", "dataset_id", "component", "weight", "mean", "sigma")
        .collect()
    )
    by_model: dict = {}
    for r in wide_rows:
        by_model.setdefault(int(r["model_id"]), []).append(r.asDict())
    wide = {mid: (rows[0]["dataset_id"], mixture_from_rows(rows)) for mid, rows in by_model.items()}
    if not wide or not fits_in_tasks(wide):
        packed = packed_models(comps).drop("dim")
        return score_with_packed(pts, packed)
    narrow = packed_models(comps.where(F.col("dim") < WIDE_DIM)).drop("dim")
    out_cols = pass_cols[:1] + ["model_id"] + pass_cols[1:] + ["dim", "responsibilities", "log_likelihood", "cluster"]
    a = score_with_packed(pts, narrow).select(*out_cols)
    b = score_wide(pts, wide, pass_cols).join(
        comps.select("model_id", "dim").distinct(), "model_id"
    ).select(*out_cols)
    return a.unionByName(b)


def total_log_likelihood(usable: DataFrame, models_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Sum of point log-likelihoods per valid model (0 with no points)."""
    scored = score_and_label(usable, models_df, datasets_df)
    sums = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("log_likelihood").alias("ll")
    )
    valid = valid_components(models_df, datasets_df).select("model_id").distinct()
    return valid.join(sums, "model_id", "left").select(
        "model_id",
        F.coalesce("n_points", F.lit(0).cast("bigint")).alias("n_points"),
        F.coalesce("ll", F.lit(0.0)).alias("log_likelihood"),
    )
