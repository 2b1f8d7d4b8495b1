"""Agreement between seeds and the choice of K, against plain numpy."""

import math
from itertools import combinations

import numpy as np
import pytest

from mixwell.plans import fit_jobs, model_choice
from mixwell.plans.em import FitSettings
from mixwell.plans.model_choice import adjusted_rand_index, choose_k, lowest, seed_agreement
from test_wide_vectors import plain_terms


def rand_index(a, b):
    """Adjusted Rand index by looking at all pairs of points."""
    pairs = list(combinations(range(len(a)), 2))
    same_a, same_b = (np.array([v[i] == v[j] for i, j in pairs]) for v in (a, b))
    chance = same_a.sum() * same_b.sum() / len(pairs)
    most = (same_a.sum() + same_b.sum()) / 2
    return ((same_a & same_b).sum() - chance) / (most - chance) if most != chance else 1.0


def shared(a, b):
    table = np.zeros((max(a) + 1, max(b) + 1), dtype=object)
    for i, j in zip(a, b):
        table[i, j] += 1
    return table


def test_agreement_counts_pairs_and_ignores_numbering():
    rng = np.random.default_rng(4)
    for k in (1, 2, 5):
        a, b = rng.integers(0, k, 60).tolist(), rng.integers(0, 3, 60).tolist()
        assert adjusted_rand_index(shared(a, b)) == pytest.approx(rand_index(a, b), abs=1e-12)
        assert adjusted_rand_index(shared(a, [k - 1 - v for v in a])) == 1.0
    assert adjusted_rand_index(np.array([[1]], dtype=object)) == 1.0


def points_of(spark, x, dataset_id=1):
    rows = [(dataset_id, i, v.tolist()) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "dataset_id long, point_id long, features array<double>").repartition(5)


def test_seeds_are_compared_by_the_labels_of_their_fits(spark):
    rng = np.random.default_rng(0)
    x = np.vstack([c + rng.normal(size=(30, 2)) for c in ([0, 0], [3, 0], [0, 4])])
    points = points_of(spark, x)
    got = {(r["seed_a"], r["seed_b"]): r for r in seed_agreement(points, 3, range(1, 5), FitSettings()).collect()}
    assert set(got) == set(combinations(range(1, 5), 2))
    labels = {}
    for seed in range(1, 5):
        fit = model_choice.fit_many(
            points.selectExpr("0L as _group", "features"),
            {0: model_choice.sampled_starts(points.selectExpr("0L as _key", "point_id", "features"), 3, seed)[0][0]},
        )[0]
        labels[seed] = plain_terms(x, fit.model).argmax(axis=1).tolist(), fit.log_likelihood
    for (a, b), r in got.items():
        assert r["agreement"] == pytest.approx(rand_index(labels[a][0], labels[b][0]), abs=1e-12)
        assert (r["log_likelihood_a"], r["log_likelihood_b"]) == pytest.approx((labels[a][1], labels[b][1]), rel=1e-9)
    assert seed_agreement(points, 91, range(1, 5), FitSettings()).count() == 0
    # Equal points leave a component without spread, so no fit remains.
    assert seed_agreement(points_of(spark, np.ones((9, 2))), 2, range(1, 4), FitSettings()).count() == 0


def test_k_is_chosen_by_the_lowest_criterion(spark):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(size=(120, 2)), [8, 1] + rng.normal(size=(90, 2))])
    few, flat = np.array([[0.0], [1.0]]), np.full((20, 1), 3.0)
    points = points_of(spark, x).union(points_of(spark, few, 2)).union(points_of(spark, flat, 3))
    datasets = spark.createDataFrame([(1, 2), (2, 1), (3, 1), (4, 5)], "dataset_id long, dim int")
    got = {(r["dataset_id"], r["k"]): r for r in choose_k(points, datasets, largest=4).collect()}
    assert set(got) == {(i, k) for i in (1, 2, 3, 4) for k in (1, 2, 3, 4)}
    assert {k for (i, k), r in got.items() if i == 1 and r["chosen"]} == {2}
    one = got[1, 1]
    centred = x - x.mean(axis=0)
    cov = centred.T @ centred / len(x)
    ll = -0.5 * len(x) * (2 * math.log(2 * math.pi) + math.log(np.linalg.det(cov)) + 2)
    assert one["log_likelihood"] == pytest.approx(ll, rel=1e-9)
    assert one["n_params"] == 5 and got[1, 3]["n_params"] == 2 + 6 + 9
    assert one["bic"] == pytest.approx(5 * math.log(len(x)) - 2 * ll, rel=1e-9)
    assert [got[2, k]["status"] for k in (3, 4)] == ["too_few_points"] * 2
    assert {got[3, k]["status"] for k in (1, 2, 3, 4)} == {"failed"}
    assert {got[4, k]["status"] for k in (1, 2, 3, 4)} == {"too_few_points"}
    assert all(r["bic"] is None and r["chosen"] is None for r in got.values() if r["status"] != "ok")


def test_nearly_equal_criteria_choose_the_smaller_k():
    assert lowest({1: 100.0, 2: 100.0 - 1e-9, 3: 101.0}) == 1
    assert lowest({2: -5.0, 3: -5.1}) == 3
    assert lowest({}) is None


def test_choice_fits_as_a_single_fit_does(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    single = fit_jobs.fit_mixture(spark, root).collect()[0]["log_likelihood"]
    chosen = model_choice.select_k_by_bic(spark, root).where("dataset_id = 101 and k = 3").collect()[0]
    assert chosen["log_likelihood"] == pytest.approx(single, rel=1e-9)
