"""Moments of date ranges from stored summaries, against numpy over the points themselves."""

import math
import os
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from mixwell.functions import moments
from mixwell.functions.linalg import CUTOFF_FACTOR
from mixwell.plans.moment_store import date_range_moments, range_moments, refresh_summaries, stored_summaries
from mixwell.plans.sql import load

SCHEMA = "dataset_id long, segment string, point_id long, features array<double>, observed_at timestamp_ntz"


def plain_ranges(rows, n_days):
    """Moments of each range from all its points at once."""
    groups = defaultdict(lambda: defaultdict(list))
    for dataset_id, segment, _, features, at in rows:
        groups[dataset_id, segment][at.date()].append(features)
    out = {}
    for key, days in groups.items():
        for end in days:
            for n in n_days:
                x = np.array([v for day, vs in days.items() if end - timedelta(n) < day <= end for v in vs])
                y = x - x.mean(axis=0)
                out[(*key, end, n)] = len(x), x.mean(axis=0), y.T @ y / len(x)
    return out


def check(got, want):
    assert len(got) == len(want)
    for r in got:
        n, mean, cov = want[r["dataset_id"], r["segment"], r["end_date"], r["n_days"]]
        assert r["n_points"] == n
        assert np.allclose(r["mean"], mean, rtol=1e-12, atol=1e-9)
        assert np.allclose(r["cov"], cov, rtol=1e-6, atol=1e-7 * max(1.0, np.abs(cov).max()))
        values = np.linalg.eigvalsh(np.array(r["cov"]))
        kept = values[values > CUTOFF_FACTOR * np.abs(values).max()]
        assert r["rank"] == len(kept)
        assert r["entropy_pdet"] == pytest.approx(0.5 * (len(values) * (math.log(2 * math.pi) + 1) + np.log(kept).sum()), rel=1e-9)


def made_up(n=400):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(n):
        own, day = int(rng.integers(1, 4)), int(rng.integers(0, 40)) ** 2 // 30
        x = (1e9 if own == 1 else 0.0) + rng.normal(size=own)
        rows.append((own, [None, "a", "b"][i % 3], i, x.tolist(), datetime(2026, 1, 5, 23, 59) + timedelta(day)))
    return rows


@pytest.mark.parametrize("held", [10, 4_000_000])
def test_ranges_equal_moments_of_the_points(spark, tmp_path, monkeypatch, held):
    monkeypatch.setattr(moments, "HELD_VALUES", held)
    rows = made_up()
    refresh_summaries(spark.createDataFrame(rows, SCHEMA).repartition(7), str(tmp_path))
    check(range_moments(stored_summaries(spark, str(tmp_path)), (1, 7, 28)).collect(), plain_ranges(rows, (1, 7, 28)))


def test_only_touched_dates_are_renewed(spark, tmp_path):
    rows, path = made_up(), str(tmp_path)

    def files():
        return {(folder, f) for folder, _, names in os.walk(f"{path}/summaries") for f in names if f.endswith(".parquet")}

    refresh_summaries(spark.createDataFrame(rows, SCHEMA), path)
    first = files()
    assert refresh_summaries(spark.createDataFrame(rows[::-1], SCHEMA), path) == []
    assert files() == first
    # One point moves to another date, another is corrected, and a date loses all its points.
    moved, corrected = rows[0], next(r for r in rows if r[4].date() != rows[0][4].date())
    gone = next(r[4].date() for r in rows if r[4].date() not in (moved[4].date(), corrected[4].date()))
    changed = [r for r in rows if r not in (moved, corrected) and r[4].date() != gone]
    changed += [(*moved[:4], datetime(2026, 3, 30)), (*corrected[:3], [v + 1 for v in corrected[3]], corrected[4])]
    touched = {moved[4].date(), corrected[4].date(), date(2026, 3, 30)}
    assert set(refresh_summaries(spark.createDataFrame(changed, SCHEMA), path)) == touched
    assert len(first - files()) == 2 and len(files() - first) == 3
    check(range_moments(stored_summaries(spark, path), (1, 7)).collect(), plain_ranges(changed, (1, 7)))
    refresh_summaries(spark.createDataFrame([], SCHEMA), path)
    assert range_moments(stored_summaries(spark, path), (1,)).count() == 0
