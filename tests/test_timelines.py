"""Runs of equal states and implausible readings, against plain loops."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from mixwell.operators.readings import reading_densities
from mixwell.operators.runs import state_runs
from mixwell.plans import model_reports


def plain_runs(rows):
    """Runs of (site, at, id, state) rows, in order."""
    out = set()
    for site, own in itertools.groupby(sorted(rows), lambda r: r[0]):
        for n, (state, run) in enumerate(itertools.groupby(own, lambda r: r[3])):
            run = list(run)
            out.add((site, n + 1, state, run[0][1], run[-1][1], len(run)))
    return out


@pytest.mark.parametrize("piece", ["minute", "hour", "year"])
def test_runs_go_on_across_pieces_of_time(spark, piece):
    rng = np.random.default_rng(1)
    start = dt.datetime(2026, 1, 5)
    # One site holds most rows, many times are equal, and states last for a while.
    rows = [
        ("a" if i % 4 else "b", start + dt.timedelta(minutes=int(m)), i, int(m) // 90 % 3 if m % 7 else 0)
        for i, m in enumerate(rng.integers(0, 600, 400))
    ] + [("c", start, 1000, 2)]
    df = spark.createDataFrame([*rows, (None, start, 1001, 1), ("c", None, 1002, 1)], "site string, at timestamp, id long, state int")
    assert {tuple(r) for r in state_runs(df, ["site"], "state", "at", "id", piece).select(
        "site", "run_no", "state", "started_at", "ended_at", "n_points").collect()} == plain_runs(rows)
    assert not state_runs(df.limit(0), ["site"], "state", "at", "id", piece).collect()


def test_site_timeline_covers_every_labelled_point(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    scored = model_reports.S.score_and_label(*model_reports._inputs(spark, root, ["segment", "observed_at"])).where("segment is not null")
    rows = [((r.model_id, r.segment.strip().lower()), r.observed_at, r.point_id, r.cluster) for r in scored.collect()]
    got = model_reports.site_state_timeline(spark, root)
    assert got.columns == ["model_id", "segment", "run_no", "cluster", "started_at", "ended_at", "n_points"]
    assert {((r[0], r[1]), *r[2:]) for r in got.collect()} == plain_runs(rows)


def likelihood(x, weights, means, covs):
    terms = [
        math.log(w) - 0.5 * (len(x) * math.log(2 * math.pi) + np.linalg.slogdet(c)[1] + (x - m) @ np.linalg.solve(c, x - m))
        for w, m, c in zip(weights, means, covs, strict=True)
    ]
    return max(terms) + math.log(sum(math.exp(t - max(terms)) for t in terms))


@pytest.mark.parametrize("d", [2, 5])
def test_reading_density_is_a_difference_of_likelihoods(d):
    rng = np.random.default_rng(d)
    factors = rng.normal(size=(3, d, d))
    weights, means, covs = np.array([0.5, 0.3, 0.2]), rng.normal(size=(3, d)), factors @ factors.transpose(0, 2, 1) + 0.1 * np.eye(d)
    x = 3 * rng.normal(size=(20, d))
    density, expected = reading_densities(x, weights, means, covs)
    for i, j in itertools.product(range(20), range(d)):
        o = [e for e in range(d) if e != j]
        parts = weights, means[:, o], covs[:, o][:, :, o]
        assert math.isclose(density[i, j], likelihood(x[i], weights, means, covs) - likelihood(x[i, o], *parts), rel_tol=1e-7, abs_tol=1e-7)
        share = [math.exp(likelihood(x[i, o], *(p[k : k + 1] for p in parts)) - likelihood(x[i, o], *parts)) for k in range(3)]
        fills = [means[k, j] + covs[k, j, o] @ np.linalg.solve(parts[2][k], x[i, o] - means[k, o]) for k in range(3)]
        assert math.isclose(expected[i, j], float(np.dot(share, fills)), rel_tol=1e-7, abs_tol=1e-7)


def test_implausible_readings_of_the_feed(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    usable, models, datasets = model_reports._inputs(spark, root)
    comps = model_reports.M.valid_components(models, datasets).where("dim > 1").collect()
    want = {}
    by_set = {}
    for p in usable.collect():
        by_set.setdefault(p.dataset_id, []).append(p)
    for model in {c.model_id for c in comps}:
        own = sorted((c for c in comps if c.model_id == model), key=lambda c: c.component)
        if any(c["rank"] < c.dim for c in own) or own[0].dataset_id not in by_set:
            continue
        points = by_set[own[0].dataset_id]
        mixture = (np.array([c[name] for c in own], dtype=float) for name in ("weight", "mean", "sigma"))
        density, _ = reading_densities(np.array([p.features for p in points]), *mixture)
        want |= {(model, points[i].point_id, j): density[i, j] for i, j in zip(*np.nonzero(density < -10), strict=True)}
    got = {(r.model_id, r.point_id, r.element): r.log_density for r in model_reports.implausible_readings(spark, root).collect()}
    assert want and got.keys() == want.keys()
    assert all(math.isclose(got[key], want[key], rel_tol=1e-9) for key in want)
