"""Density, factor and mixture scoring against closed forms and numpy."""

import math

import numpy as np
import pytest

from mixwell.functions import linalg
from mixwell.operators import scoring as S
from mixwell.plans.em import Mixture, mixture_scores, factor_mixture
from mixwell.plans.labels import label_with


def test_one_dimensional_density_example(spark):
    m = Mixture(np.array([1.0]), np.array([[2.5]]), np.array([[[0.5]]]))
    pts = spark.createDataFrame([(i, [0.5 * i]) for i in range(10)], "id long, features array<double>")
    got = {r["id"]: math.exp(r["log_likelihood"]) for r in label_with(pts, m).collect()}
    assert got[5] == pytest.approx(0.56418958, abs=1e-8)
    assert got[0] == pytest.approx(0.00108914, abs=1e-8)


def test_factor_cutoff_and_pseudo_determinant():
    sigma = 2.0 * np.array([[1.0, 1.0], [1.0, 1.0]])
    f = linalg.factor(sigma)
    assert f["rank"] == 1
    assert f["log_pdet"] == pytest.approx(math.log(4.0))
    assert f["log_det"] == -math.inf or f["log_det"] < -20


def test_singular_scores_follow_pseudo_inverse(spark):
    # made-up points for a rank-one covariance s^2 [[1,1],[1,1]] with s^2 = 2
    m = Mixture(np.array([1.0]), np.array([[0.0, 0.0]]), np.array([2.0 * np.ones((2, 2))]))
    pts = spark.createDataFrame([(1, [1.0, 3.0]), (2, [-2.0, 5.0])], "id long, features array<double>")
    for r in label_with(pts, m).collect():
        y1, y2 = (1.0, 3.0) if r["id"] == 1 else (-2.0, 5.0)
        dist = (y1 + y2) ** 2 / (4 * 2.0)
        want = -0.5 * (2 * math.log(2 * math.pi) + math.log(4.0) + dist)
        assert r["log_likelihood"] == pytest.approx(want, rel=1e-12)


def test_far_point_finite_and_tie_takes_lowest(spark):
    m = Mixture(np.array([0.5, 0.5]), np.array([[-1.0, 0.0], [1.0, 0.0]]), np.array([np.eye(2), np.eye(2)]))
    pts = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1000.0, 1000.0])], "id long, features array<double>")
    rows = {r["id"]: r for r in label_with(pts, m).collect()}
    assert rows[1]["cluster"] == 0
    assert math.isfinite(rows[2]["log_likelihood"])
    assert sum(rows[2]["responsibilities"]) == pytest.approx(1.0, abs=1e-12)


def test_column_path_agrees_with_numpy_kernel(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(4, 4))
    m = Mixture(np.array([0.2, 0.3, 0.5]), rng.normal(size=(3, 4)) * 3,
                np.stack([a @ a.T + np.eye(4), np.eye(4) * 2, np.diag([1.0, 2.0, 3.0, 0.0])]))
    x = rng.normal(size=(50, 4)) * 4
    pts = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, features array<double>")
    got = sorted((r["id"], r["log_likelihood"], r["cluster"], r["responsibilities"]) for r in label_with(pts, m).collect())
    ll, resp, _ = mixture_scores(x, factor_mixture(m))
    for i, g_ll, g_c, g_r in got:
        assert g_ll == pytest.approx(ll[i], rel=1e-10)
        assert g_c == int(np.argmax(resp[i]))
        assert np.allclose(g_r, resp[i], atol=1e-12)


def test_component_scores_full_rank_quadratic_form(spark):
    from mixwell.operators.models import packed_models

    sigma = [[2.0, 0.3], [0.3, 1.0]]
    comps = spark.createDataFrame(
        [(1, 7, "full", 0, 1.0, 0.0, [1.0, -1.0], sigma, 2)],
        "model_id long, dataset_id long, cov_type string, component int, weight double, log_weight double, "
        "mean array<double>, sigma array<array<double>>, dim int",
    )
    from mixwell.operators.models import with_factors

    comps = with_factors(comps)
    pts = spark.createDataFrame([(5, 7, 2, [0.5, 2.0])], "point_id long, dataset_id long, dim int, features array<double>")
    r = S.component_scores(pts, comps).collect()[0]
    y = np.array([0.5 - 1.0, 2.0 + 1.0])
    want = float(y @ np.linalg.inv(np.array(sigma)) @ y)
    assert r["distance_sq"] == pytest.approx(want, rel=1e-12)
    assert packed_models(comps).count() == 1
