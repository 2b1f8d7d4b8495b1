"""Fits of points with missing elements, against plain numpy."""

import math

import numpy as np

from mixwell.plans import fit_jobs


def plain_step(x, weights, means, covs):
    """Log-likelihood of the observed elements, and the next model, one point at a time."""
    k, d = means.shape
    total, s0, s1, s2 = 0.0, np.zeros(k), np.zeros((k, d)), np.zeros((k, d, d))
    for row in x:
        o, m = np.flatnonzero(~np.isnan(row)), np.flatnonzero(np.isnan(row))
        terms, full, rest = np.zeros(k), np.tile(row, (k, 1)), np.zeros((k, d, d))
        for j in range(k):
            seen = covs[j][np.ix_(o, o)]
            away = row[o] - means[j][o]
            terms[j] = math.log(weights[j]) - 0.5 * (
                len(o) * math.log(2 * math.pi) + np.linalg.slogdet(seen)[1] + away @ np.linalg.solve(seen, away)
            )
            across = covs[j][np.ix_(m, o)] @ np.linalg.inv(seen)
            full[j][m] = means[j][m] + across @ away
            rest[j][np.ix_(m, m)] = covs[j][np.ix_(m, m)] - across @ covs[j][np.ix_(o, m)]
        top = terms.max()
        ll = top + math.log(np.exp(terms - top).sum())
        total += ll
        share = np.exp(terms - ll)
        s0 += share
        s1 += share[:, None] * full
        s2 += share[:, None, None] * (full[:, :, None] * full[:, None, :] + rest)
    means = s1 / s0[:, None]
    return total, s0 / len(x), means, s2 / s0[:, None, None] - means[:, :, None] * means[:, None, :]


def frames(spark, x):
    rows = [(i, 1, [None if math.isnan(v) else float(v) for v in row]) for i, row in enumerate(x)]
    # A point with nothing observed, one without a vector, one of the wrong length, and infinite elements.
    rows += [(1000, 1, [None, math.nan, math.inf]), (1001, 1, None), (1002, 1, [1.0])]
    points = spark.createDataFrame(rows, "point_id long, dataset_id long, features array<double>").selectExpr("*", "0 as arrived_at")
    return points, spark.createDataFrame([(1, 3)], "dataset_id long, dim int")


def sample(rng):
    spread = rng.normal(size=(2, 3, 3))
    return np.vstack([6 * g + rng.normal(size=(60, 3)) @ spread[g] for g in range(2)])


def test_fit_uses_every_observed_element(spark):
    rng = np.random.default_rng(4)
    x = sample(rng)
    x[rng.random(x.shape) < 0.2] = np.nan
    x = x[~np.isnan(x).all(axis=1)]
    points, datasets = frames(spark, x)
    first = fit_jobs.fit_incomplete(points, datasets, 1, 2, max_iter=1).orderBy("component").collect()
    got = fit_jobs.fit_incomplete(points, datasets, 1, 2, order=4).orderBy("component").collect()
    assert got[0].converged and got[0].log_likelihood > first[0].log_likelihood
    model = [np.array([getattr(r, c) for r in first]) for c in ("weight", "mean", "cov")]
    totals = []
    for _ in range(got[0].iterations):
        total, *following = plain_step(x, *model)
        totals.append(total)
        last, model = model, following
    assert (np.diff(totals) > -1e-9).all()
    assert math.isclose(first[0].log_likelihood, totals[0], rel_tol=1e-9)
    assert math.isclose(got[0].log_likelihood, totals[-1], rel_tol=1e-9)
    for name, want in zip(("weight", "mean", "cov"), last, strict=True):
        assert np.allclose(np.array([getattr(r, name) for r in got]), want, rtol=1e-6, atol=1e-8)


def test_complete_points_give_the_usual_fit(spark):
    points, datasets = frames(spark, sample(np.random.default_rng(5)))
    got = fit_jobs.fit_incomplete(points, datasets, 1, 2).orderBy("component").collect()
    usual = fit_jobs.fit_points(points.where("point_id < 1000"), 2)
    assert got[0].iterations == usual.iterations
    assert np.allclose([r.mean for r in got], usual.model.means)


def test_too_few_complete_points_give_no_model(spark):
    x = np.array([[1.0, 2.0, 3.0], [np.nan, 1.0, 2.0], [2.0, np.nan, 1.0]])
    assert not fit_jobs.fit_incomplete(*frames(spark, x), 1, 2).collect()
