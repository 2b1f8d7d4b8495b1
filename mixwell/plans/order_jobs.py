"""Clustering jobs over the shared order, event and embedding tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.functions.linalg import factor
from mixwell.functions.moments import group_moments
from mixwell.functions.vectors import LN_2PI, all_finite
from mixwell.operators.wide_scoring import score_under
from mixwell.plans.em import FitSettings
from mixwell.plans.fitting import fit_frame, fit_points
from mixwell.plans.point_reports import entropy_of_groups
from mixwell.sources import tables as tb


def order_points_of(lineitem: DataFrame) -> DataFrame:
    """Three scaled features per order: quantity/50, value/1e5, discount*50.

    The scaling keeps the covariance well conditioned, so no feature falls
    below the eigenvalue cutoff.  Orders with a missing or non-finite
    feature are left out.
    """
    g = lineitem.groupBy(F.col("l_orderkey").alias("id")).agg(
        (F.sum("l_quantity") / 50.0).alias("a"),
        (F.sum("l_extendedprice") / 100000.0).alias("b"),
        (F.avg("l_discount") * 50.0).alias("c"),
    )
    f = F.array("a", "b", "c")
    return g.select("id", f.alias("features")).where(all_finite(F.col("features")))


def order_points(spark: SparkSession, root: str) -> DataFrame:
    """The order point set built from line items."""
    return order_points_of(tb.lineitem(spark, root))


def order_segments(spark: SparkSession, root: str, k: int = 3, seed: int = 1, order: int = 6,
                   max_iter: int = 1000) -> DataFrame:
    """Three order segments: size, weight and centre of each fitted component."""
    pts = order_points(spark, root)
    res = fit_points(pts, k, seed, "id", FitSettings(order, max_iter, 0.0))
    if res is None or res.status != "ok":
        return spark.createDataFrame([], "cluster int, n_orders long, weight double, mean array<double>")
    m = res.model
    return spark.createDataFrame(
        [(j, res.sizes[j], float(m.weights[j]), [float(v) for v in m.means[j]]) for j in range(m.k)],
        "cluster int, n_orders long, weight double, mean array<double>",
    )


def priority_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Entropy of the order features within each order priority."""
    pts = order_points(spark, root)
    o = tb.orders(spark, root).select(F.col("o_orderkey").alias("id"), "o_orderpriority")
    j = pts.join(o, "id")
    mom = group_moments(j, ["o_orderpriority"])
    return entropy_of_groups(mom, ["o_orderpriority"], F.lit(3)).withColumnRenamed("n_points", "n_orders")


def event_points(spark: SparkSession, root: str) -> DataFrame:
    ev = tb.events(spark, root).select("event_id", "value")
    return ev.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf")))


def event_value_density(spark: SparkSession, root: str) -> DataFrame:
    """1-D standard-normal scoring of event values; finite in log space."""
    ev = event_points(spark, root).dropDuplicates(["event_id", "value"])
    ld = F.lit(-0.5) * (F.lit(LN_2PI) + F.col("value") * F.col("value"))
    return ev.select("event_id", "value", ld.alias("log_density"), F.exp(ld).alias("density"))


def event_value_fit(spark: SparkSession, root: str, k: int = 2, seed: int = 1, order: int = 6,
                    max_iter: int = 1000) -> DataFrame:
    """Two-component mixture of the one-dimensional event values."""
    pts = event_points(spark, root).select("event_id", "value", F.array("value").alias("features"))
    res = fit_points(pts, k, seed, "event_id", FitSettings(order, max_iter, 0.0), tie_cols=["value"])
    return fit_frame(spark, res)


def embedding_points(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings as double vectors of the most common length, finite only."""
    e = tb.embeddings(spark, root).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("features")
    )
    e = e.where(F.col("features").isNotNull() & all_finite(F.col("features")))
    common = (
        e.groupBy(F.size("features").alias("d")).agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.col("c").desc(), F.col("d")).limit(1)
    )
    return e.join(F.broadcast(common), F.size("features") == F.col("d")).drop("c")


def embedding_entropy_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Entropy within each label; covariances are singular with few points."""
    pts = embedding_points(spark, root)
    return entropy_of_groups(group_moments(pts, ["label"]), ["label"])


def embedding_label_gaussians(spark: SparkSession, root: str) -> DataFrame:
    """One Gaussian per label; predict the most responsible label per row.

    The per-label moments come from the distributed moments kernel; the
    label model (one component per label, d x d each) is small, so rows
    are scored against it with numpy in Arrow batches, using the
    pseudo-inverse and pseudo-determinant for the singular covariances.
    """
    import numpy as np

    from mixwell.operators.wide_scoring import score_wide
    from mixwell.plans.em import Mixture

    pts = embedding_points(spark, root)
    train = pts.where(F.col("label").isNotNull())
    mom = sorted(group_moments(train, ["label"]).collect(), key=lambda r: r["label"])
    schema = "vec_id long, label int, predicted int, log_likelihood double"
    if not mom:
        return spark.createDataFrame([], schema)
    total = float(sum(r["n"] for r in mom))
    labels = [int(r["label"]) for r in mom]
    model = Mixture(
        weights=np.array([r["n"] / total for r in mom]),
        means=np.array([r["mean"] for r in mom], dtype=float),
        covs=np.array([r["cov"] for r in mom], dtype=float),
    )
    src = pts.select("vec_id", "label", F.lit(0).cast("long").alias("dataset_id"), "features")
    scored = score_wide(src, {0: (0, model)}, ["vec_id", "label"])
    lookup = F.array(*[F.lit(v) for v in labels])
    return scored.select(
        "vec_id", "label", F.element_at(lookup, F.col("cluster") + 1).alias("predicted"), "log_likelihood"
    )


def score_wide_vectors(spark: SparkSession, root: str, k: int = 10, seed: int = 1, order: int = 6,
                       max_iter: int = 1000) -> DataFrame:
    """Fit a mixture to the embeddings, then score and label every one of them.

    With fewer points than dimensions in a component its covariance is
    singular.  The fit goes on with the pseudo-inverse, and ``rank`` tells how
    many directions of the point's cluster have any spread.  Too few points for
    ``k`` components give no rows.
    """
    pts = embedding_points(spark, root).select("vec_id", "features")
    res = fit_points(pts, k, seed, "vec_id", FitSettings(order, max_iter, 0.0))
    if res is None or res.status != "ok":
        return fit_frame(spark, res).selectExpr("0L as vec_id", "log_likelihood", "component as cluster", "0 as rank")
    ranks = F.array(*[F.lit(factor(c)["rank"]) for c in res.model.covs])
    scored = score_under(pts, res.model, ["vec_id"])
    return scored.select("vec_id", "log_likelihood", "cluster", F.get(ranks, F.col("cluster")).alias("rank"))
