"""Reports over stored models and the usable points they are meant for.

Each function takes the Spark session and the data folder, reads the
tables it needs and returns a DataFrame.  The heavy lifting is in
``operators``: points meet the (broadcast, size-checked) model table on
``dataset_id`` without shuffling the points.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwell.operators import models as M
from mixwell.operators import points as P
from mixwell.operators import readings as R
from mixwell.operators import scoring as S
from mixwell.operators.imputation import impute_missing
from mixwell.operators.runs import state_runs
from mixwell.sources import tables as tb


def _inputs(spark: SparkSession, root: str, columns: list[str] | None = None):
    """Usable points (only the named extra columns), models and catalogue."""
    ds = tb.datasets(spark, root)
    mdl = tb.models(spark, root)
    usable = P.usable_points(tb.points(spark, root), ds, columns or [])
    return usable, mdl, ds


def validate_models(spark: SparkSession, root: str) -> DataFrame:
    """Status of every stored model: ok, or the first rule it breaks."""
    return M.validate_models(tb.models(spark, root), tb.datasets(spark, root))


def component_factors(spark: SparkSession, root: str) -> DataFrame:
    """Rank, log pseudo-determinant and top eigenvalue of every valid component."""
    return M.component_factors(tb.models(spark, root), tb.datasets(spark, root))


def model_component_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Entropy of every valid component by pseudo- and plain determinant."""
    return M.model_component_entropy(tb.models(spark, root), tb.datasets(spark, root))


def mahalanobis_sq(spark: SparkSession, root: str) -> DataFrame:
    """Squared pseudo-inverse distance of every usable point from every valid component."""
    return S.mahalanobis_sq(*_inputs(spark, root))


def log_density(spark: SparkSession, root: str) -> DataFrame:
    """Log-density of usable points under components of valid full models."""
    return S.log_density(*_inputs(spark, root))


def density(spark: SparkSession, root: str) -> DataFrame:
    """Density (not in log space) under components of valid full models."""
    return S.density(*_inputs(spark, root))


def diagonal_density(spark: SparkSession, root: str) -> DataFrame:
    """Log-density and density under valid diagonal and spherical models."""
    return S.diagonal_density(*_inputs(spark, root))


def singular_density(spark: SparkSession, root: str) -> DataFrame:
    """Scores under full models with a rank-deficient component."""
    return S.singular_density(*_inputs(spark, root))


def score_and_label_points(spark: SparkSession, root: str) -> DataFrame:
    """Responsibilities, log-likelihood and cluster in one pass."""
    return S.score_and_label(*_inputs(spark, root)).select(
        "model_id", "point_id", "dataset_id", "features", "responsibilities", "log_likelihood", "cluster"
    )


def responsibilities(spark: SparkSession, root: str) -> DataFrame:
    """E-step: posterior probability of each component for every usable point."""
    return S.score_and_label(*_inputs(spark, root)).select("model_id", "point_id", "responsibilities")


def score_points(spark: SparkSession, root: str) -> DataFrame:
    """Mixture log-likelihood of every usable point under every valid model."""
    return S.score_and_label(*_inputs(spark, root)).select("model_id", "point_id", "log_likelihood")


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Hard cluster (most responsible component) of every usable point."""
    return S.score_and_label(*_inputs(spark, root)).select("model_id", "point_id", "cluster")


def total_log_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Summed log-likelihood of each point set under each valid model."""
    return S.total_log_likelihood(*_inputs(spark, root))


MSTEP_SCHEMA = (
    "model_id long, component int, w double, n_points long, mean array<double>, "
    "cov array<array<double>>, ll double"
)


def model_pass(usable: DataFrame, mdl: DataFrame, ds: DataFrame, hard: bool = False):
    """One scoring pass of every valid model over its point set's usable points.

    Returns (models, sums) keyed by model_id; see ``em_pass``.  The points
    are read once, grouped by point set; only sums reach the driver.
    """
    from mixwell.plans.em import em_pass
    from mixwell.plans.fitting import mixture_from_rows

    comps = M.valid_components(mdl, ds).select("model_id", "dataset_id", "component", "weight", "mean", "sigma").collect()
    by_model: dict = {}
    for r in comps:
        by_model.setdefault(int(r["model_id"]), []).append(r.asDict())
    models = {mid: mixture_from_rows(rows) for mid, rows in by_model.items()}
    groups = {mid: int(rows[0]["dataset_id"]) for mid, rows in by_model.items()}
    if not models:
        return models, {}
    pts = usable.select(F.col("dataset_id").alias("_group"), "features")
    return models, em_pass(pts, models, groups, hard=hard)


def _moment_rows(models: dict, sums: dict) -> list:
    rows = []
    for mid, s in sums.items():
        if s["n"] == 0:
            continue
        m = models[mid]
        for j in range(m.k):
            s0 = float(s["s0"][j])
            mean = cov = None
            if s0 > 0:
                delta = s["s1"][j] / s0
                mean = [float(v) for v in m.means[j] + delta]
                c = s["s2"][j] / s0 - np.outer(delta, delta)
                cov = [[float(v) for v in row] for row in 0.5 * (c + c.T)]
            rows.append((mid, j, s0, int(s["n"]), mean, cov, float(s["ll"])))
    return rows


def m_step_moments(usable: DataFrame, mdl: DataFrame, ds: DataFrame) -> DataFrame:
    """Per (model, component): n_soft (``w``), N, weighted mean and cov, and LL.

    All valid models are scored in one EM pass over the usable points.
    """
    models, sums = model_pass(usable, mdl, ds)
    return usable.sparkSession.createDataFrame(_moment_rows(models, sums), MSTEP_SCHEMA)


def mixture_weights(spark: SparkSession, root: str) -> DataFrame:
    """M-step weights: mean responsibility per component."""
    m = m_step_moments(*_inputs(spark, root))
    return m.select("model_id", "component", F.col("w").alias("n_soft"), (F.col("w") / F.col("n_points")).alias("weight"))


def weighted_means(spark: SparkSession, root: str) -> DataFrame:
    """M-step means: responsibility-weighted average vector per component."""
    m = m_step_moments(*_inputs(spark, root))
    return m.select("model_id", "component", F.col("w").alias("n_soft"), "mean")


def weighted_covariances(spark: SparkSession, root: str) -> DataFrame:
    """M-step covariances about the new means, population divisor."""
    m = m_step_moments(*_inputs(spark, root))
    return m.select("model_id", "component", "cov")


def em_step(spark: SparkSession, root: str, reg_covar: float = 0.0) -> DataFrame:
    """One EM iteration from every valid model, with the input model's LL."""
    m = m_step_moments(*_inputs(spark, root))
    cov = F.col("cov")
    if reg_covar:
        cov = F.transform(
            cov, lambda row, i: F.transform(row, lambda v, j: F.when(i == j, v + F.lit(reg_covar)).otherwise(v))
        )
    return m.select(
        "model_id",
        "component",
        (F.col("w") / F.col("n_points")).alias("weight"),
        "mean",
        cov.alias("cov"),
        F.col("ll").alias("log_likelihood"),
    )


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Points per component by hard label and by summed responsibility.

    One pass over the usable points gives both counts for every model.
    """
    usable, mdl, ds = _inputs(spark, root)
    models, sums = model_pass(usable, mdl, ds)
    rows = []
    for mid, m in models.items():
        s = sums.get(mid)
        for j in range(m.k):
            n_hard = int(round(s["n_hard"][j])) if s else 0
            n_soft = float(s["s0"][j]) if s else 0.0
            rows.append((mid, j, n_hard, n_soft))
    return spark.createDataFrame(rows, "model_id long, component int, n_hard long, n_soft double")


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Count, centre and population covariance of each hard cluster.

    One pass with one-hot weights on the most likely component; sums are
    taken around the component's model mean, so large offsets keep their
    precision.
    """
    usable, mdl, ds = _inputs(spark, root)
    models, sums = model_pass(usable, mdl, ds, hard=True)
    moments = {(r[0], r[1]): r for r in _moment_rows(models, sums)}
    rows = []
    for mid, m in models.items():
        for j in range(m.k):
            r = moments.get((mid, j))
            if r is None or r[2] == 0:
                rows.append((mid, j, 0, None, None))
            else:
                rows.append((mid, j, int(round(r[2])), r[4], r[5]))
    return spark.createDataFrame(
        rows, "model_id long, component int, n_points long, mean array<double>, cov array<array<double>>"
    )


def loglik_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 5% and 50% quantiles of point log-likelihood per model.

    ``percentile_approx`` keeps a bounded sketch per model (relative rank
    error 1/accuracy), so a huge point set costs no more memory.
    """
    scored = S.score_and_label(*_inputs(spark, root))
    q = F.percentile_approx("log_likelihood", [0.01, 0.05, 0.5], accuracy)
    return scored.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_points"), q.alias("q")).select(
        "model_id", "n_points", F.col("q")[0].alias("q01"), F.col("q")[1].alias("q05"), F.col("q")[2].alias("q50")
    )


def low_likelihood_points(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k least likely usable points per valid model (ties by point_id)."""
    scored = S.score_and_label(*_inputs(spark, root)).select("model_id", "point_id", "log_likelihood")
    w = Window.partitionBy("model_id").orderBy(F.col("log_likelihood"), F.col("point_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("model_id", F.col("rank").cast("int"), "point_id", "log_likelihood")
    )


def compare_model_labels(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of hard labels between every pair of valid models of a point set."""
    usable, mdl, ds = _inputs(spark, root)
    valid = M.validate_models(mdl, ds).where(F.col("status") == "ok").select("model_id", "dataset_id")
    a, b = valid.alias("a"), valid.alias("b")
    pairs = a.join(b, (F.col("a.dataset_id") == F.col("b.dataset_id")) & (F.col("a.model_id") < F.col("b.model_id"))).select(
        F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b"), F.col("a.dataset_id").alias("dataset_id")
    )
    labels = S.score_and_label(usable, mdl, ds).select("model_id", "point_id", "cluster")
    la = labels.join(pairs, labels["model_id"] == pairs["model_a"]).select(
        "model_a", "model_b", "point_id", F.col("cluster").alias("ca")
    )
    lb = labels.select(F.col("model_id").alias("model_b"), "point_id", F.col("cluster").alias("cb"))
    agree = la.join(lb, ["model_b", "point_id"]).groupBy("model_a", "model_b").agg(
        F.count(F.when(F.col("ca") == F.col("cb"), 1)).alias("n_agree")
    )
    n = usable.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_points"))
    out = pairs.join(n, "dataset_id", "left").join(agree, ["model_a", "model_b"], "left")
    np_ = F.coalesce("n_points", F.lit(0).cast("bigint"))
    return out.select(
        "model_a",
        "model_b",
        np_.alias("n_points"),
        F.coalesce("n_agree", F.lit(0).cast("bigint")).alias("n_agree"),
        F.when(np_ > 0, F.coalesce("n_agree", F.lit(0)) / np_).alias("agreement"),
    )


def normalised_segment(col: str = "segment"):
    """Site code trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def _one_model(spark: SparkSession, root: str, model_id: int, columns: list[str]):
    usable, mdl, ds = _inputs(spark, root, columns)
    return S.score_and_label(usable, mdl.where(F.col("model_id") == model_id), ds)


def segment_cluster_counts(spark: SparkSession, root: str, model_id: int = 7001) -> DataFrame:
    """Sites against hard clusters of one model: points per (site, cluster)."""
    scored = _one_model(spark, root, model_id, ["segment"])
    return scored.groupBy(normalised_segment().alias("segment"), "cluster").agg(F.count(F.lit(1)).alias("n_points"))


def weekly_likelihood_drift(spark: SparkSession, root: str, model_id: int = 7001, threshold: float = -25.0) -> DataFrame:
    """Mean point log-likelihood per observation week under a fixed model."""
    scored = _one_model(spark, root, model_id, ["observed_at"])
    return scored.groupBy(F.date_trunc("week", "observed_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("log_likelihood").alias("mean_log_likelihood"),
        F.count(F.when(F.col("log_likelihood") < threshold, 1)).alias("n_below"),
    )


def impute_missing_features(spark: SparkSession, root: str) -> DataFrame:
    """Points with missing elements, filled in under every valid model of their point set."""
    return impute_missing(tb.points(spark, root), tb.models(spark, root), tb.datasets(spark, root))


def implausible_readings(spark: SparkSession, root: str) -> DataFrame:
    """Single readings that the other readings of their point contradict, under every valid model."""
    return R.implausible_readings(*_inputs(spark, root))


def site_state_timeline(spark: SparkSession, root: str) -> DataFrame:
    """When each site changed from one cluster to another, and how long it stayed, under every valid model."""
    scored = S.score_and_label(*_inputs(spark, root, ["segment", "observed_at"]))
    return state_runs(scored.withColumn("segment", normalised_segment()), ["model_id", "segment"], "cluster", "observed_at", "point_id")
