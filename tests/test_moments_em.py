"""Moments, EM and sampling against brute-force numpy versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixwell.functions.moments import group_moments
from mixwell.operators import sampling as SM
from mixwell.plans.em import FitSettings, Mixture, identity_start, packed_rows, prepare_points
from mixwell.plans.fitting import fit_points


def _frame(spark, x, parts=4):
    return spark.createDataFrame(
        [(i, [float(v) for v in row]) for i, row in enumerate(x)], "point_id long, features array<double>"
    ).repartition(parts)


def test_group_moments_keep_precision_at_large_offset(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2)) + 1e9
    got = group_moments(_frame(spark, x, 7), []).collect()[0]
    y = x - x.mean(axis=0)
    assert np.allclose(got["mean"], x.mean(axis=0), rtol=0, atol=1e-6)
    assert np.allclose(np.array(got["cov"]), y.T @ y / len(x), atol=1e-6)


def test_group_moments_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3))
    a = group_moments(_frame(spark, x, 1), []).collect()[0]
    b = group_moments(_frame(spark, x, 9), []).collect()[0]
    assert np.allclose(a["cov"], b["cov"], atol=1e-12)
    assert a["n"] == b["n"] == 300


def numpy_em(x, start: Mixture, order=6, max_iter=1000):
    """EM written straight from the formulas, with densities in log space."""
    def log_terms(m):
        d = x.shape[1]
        out = np.zeros((len(x), m.k))
        for j in range(m.k):
            diff = x - m.means[j]
            inv = np.linalg.inv(m.covs[j])
            q = np.einsum("ij,jk,ik->i", diff, inv, diff)
            out[:, j] = math.log(m.weights[j]) - 0.5 * (d * math.log(2 * math.pi) + math.log(np.linalg.det(m.covs[j])) + q)
        return out

    def total(lt):
        mx = lt.max(1, keepdims=True)
        return mx[:, 0] + np.log(np.exp(lt - mx).sum(1))

    m = start
    lt = log_terms(m)
    ll = [float(total(lt).sum())]
    t = 0
    while True:
        r = np.exp(lt - total(lt)[:, None])
        nk = r.sum(0)
        means = (r.T @ x) / nk[:, None]
        covs = np.stack([((x - means[j]) * r[:, j:j + 1]).T @ (x - means[j]) / nk[j] for j in range(m.k)])
        m = Mixture(nk / len(x), means, covs)
        lt = log_terms(m)
        ll.append(float(total(lt).sum()))
        t += 1
        if ll[-1] - ll[-2] <= (ll[1] - ll[0]) * 10.0 ** (-order) or t >= max_iter:
            return m, t, ll


def test_fit_matches_numpy_em_on_planted_blobs(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0.0, 0.0, 0.0], [8.0, 8.0, 0.0], [0.0, 9.0, 9.0]])
    x = np.concatenate([rng.normal(size=(60, 3)) + c for c in centres])
    pts = _frame(spark, x, 5)
    start = identity_start(np.array([x[0], x[60], x[120]]))
    res = fit_points(pts, 3, settings=FitSettings(6, 1000, 0.0), start=start)
    m, t, ll = numpy_em(x, start)
    assert res.status == "ok"
    assert res.iterations == t
    assert res.log_likelihood == pytest.approx(ll[-1], rel=1e-9)
    assert np.allclose(res.model.means, m.means, atol=1e-6)
    assert np.allclose(res.model.covs, m.covs, atol=1e-6)
    gains = [g for _, _, g in res.history if g is not None]
    assert all(g >= -1e-6 for g in gains)


def test_fit_with_too_few_points_returns_nothing(spark):
    pts = _frame(spark, np.zeros((2, 2)), 1)
    assert fit_points(pts, 3) is None


def test_fit_fails_when_component_collapses(spark):
    # two identical points and a starting centre far from both: its responsibility
    # underflows to zero, so the fit must fail naming the component
    x = np.array([[0.0, 0.0], [0.0, 0.0], [0.1, 0.0]])
    start = identity_start(np.array([[0.0, 0.0], [1e6, 1e6]]))
    res = fit_points(_frame(spark, x, 1), 2, settings=FitSettings(), start=start)
    assert res.status == "failed" and "component 1" in res.message


def test_sample_points_ignore_partitioning_and_order(spark):
    df = spark.createDataFrame([(i, 1, [float(i)]) for i in range(200)], "point_id long, dataset_id long, features array<double>")
    a = [tuple(r) for r in SM.sample_points(df.repartition(1), 3, 1).orderBy("rank").collect()]
    b = [tuple(r) for r in SM.sample_points(df.repartition(13).orderBy("features"), 3, 1).orderBy("rank").collect()]
    assert a == b and len(a) == 3


def test_sample_gaussian_moments(spark):
    mu = [1.0, -2.0]
    cov = [[2.0, 0.6], [0.6, 1.0]]
    n = 200_000
    x = np.array([r["features"] for r in SM.sample_gaussian(spark, n, mu, cov, seed=3).collect()])
    assert np.all(np.abs(x.mean(0) - mu) < 5 * np.sqrt(np.diag(cov) / n))
    assert np.all(np.abs(np.var(x, axis=0) - np.diag(cov)) < 5 * np.diag(cov) * math.sqrt(2 / n))
    again = np.array([r["features"] for r in SM.sample_gaussian(spark, 1000, mu, cov, seed=3, partitions=3).collect()])
    assert np.array_equal(again, x[:1000])


def test_passes_start_no_needless_tasks(spark):
    """A shuffle may leave many small partitions; each pass would start a task for all of them."""
    points = _frame(spark, np.random.default_rng(5).normal(size=(500, 2)), 60).withColumn("_group", F.lit(0))
    cached = prepare_points(points)
    try:
        assert cached.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        rows = packed_rows(cached)
        assert rows.getNumPartitions() == 1 and sum(r[1] for r in rows.collect()) == 500
    finally:
        cached.unpersist()
