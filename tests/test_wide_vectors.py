"""Wide and singular mixtures, and points with gaps, against plain numpy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixwell.functions.linalg import CUTOFF_FACTOR
from mixwell.operators.imputation import impute_missing
from mixwell.plans import order_jobs
from mixwell.plans.em import FitSettings, Mixture, factor_mixture, identity_start, log_terms
from mixwell.plans.fitting import fit_points


def plain_terms(x, m):
    """Log-density of each component by eigenvalues, one component at a time."""
    out = np.zeros((len(x), m.k))
    for j in range(m.k):
        values, vectors = np.linalg.eigh(m.covs[j])
        keep = values > CUTOFF_FACTOR * np.abs(values).max()
        along = (x - m.means[j]) @ vectors[:, keep]
        out[:, j] = math.log(m.weights[j]) - 0.5 * (
            m.d * math.log(2 * math.pi) + np.log(values[keep]).sum() + (along**2 / values[keep]).sum(axis=1)
        )
    return out


def total(terms):
    top = terms.max(axis=1)
    return top + np.log(np.exp(terms - top[:, None]).sum(axis=1))


@pytest.mark.parametrize("d", [1, 3, 32, 64])
def test_stacked_scoring_equals_one_component_at_a_time(d):
    rng = np.random.default_rng(d)
    spread = [rng.normal(size=(d, rank)) for rank in (d, max(d // 2, 1), 1)]
    means = 1e6 + 5 * rng.normal(size=(3, d))
    m = Mixture(np.array([0.5, 0.3, 0.2]), means, np.array([a @ a.T for a in spread]))
    x = np.vstack([mean + rng.normal(size=(40, a.shape[1])) @ a.T for mean, a in zip(means, spread)])
    own = np.repeat(np.arange(3), 40)
    # Beyond a component's own points, only its support counts, and rounding is relative.
    got, want = log_terms(x, factor_mixture(m)), plain_terms(x, m)
    assert np.allclose(got[np.arange(120), own], want[np.arange(120), own], rtol=1e-6, atol=1e-5)
    assert np.allclose(got, want, rtol=1e-5, atol=1e-4)


def test_fit_goes_on_when_every_covariance_is_singular(spark):
    """Twelve points in each of two groups, in 32 dimensions."""
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(size=(12, 32)), 4 + rng.normal(size=(12, 32))])
    start = identity_start(x[[0, 12]])
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point_id long, features array<double>")
    fit = fit_points(points, 2, start=start, settings=FitSettings())
    m, history = start, []
    while True:
        terms = plain_terms(x, m)
        history.append(float(total(terms).sum()))
        gains = np.diff(history)
        if len(gains) and gains[-1] <= gains[0] * 1e-6:
            break
        r = np.exp(terms - total(terms)[:, None])
        n = r.sum(axis=0)
        means = r.T @ x / n[:, None]
        covs = np.array([(r[:, j, None] * (x - means[j])).T @ (x - means[j]) / n[j] for j in range(2)])
        m = Mixture(n / len(x), means, covs)
    assert fit.status == "ok" and fit.iterations == len(gains)
    assert fit.log_likelihood == pytest.approx(history[-1], rel=1e-9)
    assert all(np.linalg.matrix_rank(c, hermitian=True) == 11 for c in fit.model.covs)
    assert np.allclose(fit.model.means, m.means)


def test_every_embedding_is_scored(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    points = order_jobs.embedding_points(spark, root)
    got = {r["vec_id"]: r for r in order_jobs.score_wide_vectors(spark, root).collect()}
    x = {r["vec_id"]: r["features"] for r in points.select("vec_id", "features").collect()}
    assert got.keys() == x.keys()
    fit = fit_points(points.select("vec_id", "features"), 10, 1, "vec_id", FitSettings())
    ids = sorted(x)
    terms = plain_terms(np.array([x[i] for i in ids]), fit.model)
    assert np.allclose([got[i]["log_likelihood"] for i in ids], total(terms), rtol=1e-6)
    assert [got[i]["cluster"] for i in ids] == terms.argmax(axis=1).tolist()
    ranks = [int((np.linalg.eigvalsh(c) > CUTOFF_FACTOR * np.linalg.eigvalsh(c)[-1]).sum()) for c in fit.model.covs]
    assert [got[i]["rank"] for i in ids] == [ranks[got[i]["cluster"]] for i in ids]


def test_missing_elements_get_their_expected_values(spark, monkeypatch):
    monkeypatch.setattr("mixwell.operators.imputation.SLICE_VALUES", 40)
    rng = np.random.default_rng(11)
    a = rng.normal(size=(2, 4, 4))
    weights, means, covs = np.array([0.25, 0.75]), rng.normal(size=(2, 4)), a @ a.transpose(0, 2, 1)
    covs[1] = np.outer([1, 2, 0, 1], [1, 2, 0, 1])  # rank one, and one element without spread
    nan, inf = float("nan"), float("inf")
    vectors = [[None] * 4, [nan, 1.0, 2.0, inf], [0.5, None, 1.0, 2.0], [1.0, 2.0, 3.0, 4.0], [None, 1.0], None, [None, 0.0, -inf, 0.0]]
    vectors += [[float(v) if rng.random() < 0.6 else None for v in rng.normal(size=4)] for _ in range(60)]
    rows = [(i, 1, v, f"2026-01-01 00:00:{i % 60:02d}") for i, v in enumerate(vectors)]
    rows += [(2, 1, [None, 9.0, 9.0, 9.0], "2025-01-01 00:00:00"), (900, 2, [None] * 4, "2026-01-01 00:00:00")]
    points = spark.createDataFrame(rows, "point_id long, dataset_id long, features array<double>, at string")
    points = points.withColumn("arrived_at", F.col("at").cast("timestamp_ntz"))
    datasets = spark.createDataFrame([(1, 4)], "dataset_id long, dim int")
    models = spark.createDataFrame(
        [(5, k, 1, float(weights[k]), means[k].tolist(), "full", covs[k].tolist(), None, None) for k in range(2)],
        "model_id long, component int, dataset_id long, weight double, mean array<double>, cov_type string, "
        "cov array<array<double>>, variances array<double>, created_at timestamp",
    )
    got = {r["point_id"]: r for r in impute_missing(points, models, datasets).collect()}
    gaps = {i: np.array([nan if e is None or not math.isfinite(e) else e for e in v]) for i, v in enumerate(vectors) if v and len(v) == 4}
    gaps = {i: v for i, v in gaps.items() if np.isnan(v).any()}
    assert got.keys() == gaps.keys()
    for i, v in gaps.items():
        m, o = np.isnan(v), ~np.isnan(v)
        terms, fills = np.log(weights), means[:, m].copy()
        if o.any():
            part = [Mixture(np.ones(1), means[k : k + 1, o], covs[k : k + 1][:, o][:, :, o]) for k in range(2)]
            for k in range(2):
                own = part[k].covs[0]
                inverse = np.linalg.pinv(own, rcond=CUTOFF_FACTOR, hermitian=True)
                values = np.linalg.eigvalsh(own)
                values = values[values > CUTOFF_FACTOR * np.abs(values).max()]
                away = v[o] - means[k, o]
                terms[k] -= 0.5 * (o.sum() * math.log(2 * math.pi) + np.log(values).sum() + away @ inverse @ away)
                fills[k] += covs[k][np.ix_(m, o)] @ inverse @ away
        share = np.exp(terms - terms.max())
        want = v.copy()
        want[m] = share @ fills / share.sum()
        assert got[i]["n_missing"] == m.sum() and got[i]["model_id"] == 5
        assert np.allclose(got[i]["features"], want, rtol=1e-7, atol=1e-9)
