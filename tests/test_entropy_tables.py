"""Per-site entropy of stored points against a direct numpy computation."""

import math

import numpy as np
import pytest

from helpers import duck
from mixwell.plans.sql import load


def test_priority_entropy_matches_numpy(spark, data_dir):
    from mixwell.plans import order_jobs

    root = f"{data_dir}/sf0.001"
    pts = dict(duck(root, load("order_points"), ["lineitem"]))
    pri = duck(root, f"SELECT o_orderkey, o_orderpriority FROM read_parquet('{root}/orders.parquet')", [])
    groups: dict = {}
    for key, p in pri:
        if key in pts:
            groups.setdefault(p, []).append(pts[key])
    got = {r["o_orderpriority"]: r for r in order_jobs.priority_entropy(spark, root).collect()}
    assert set(got) == set(groups)
    for p, xs in groups.items():
        x = np.array(xs)
        c = np.cov(x.T, bias=True)
        sign, logdet = np.linalg.slogdet(c)
        assert got[p]["n_orders"] == len(x)
        assert got[p]["rank"] == 3
        assert got[p]["entropy_det"] == pytest.approx(0.5 * (3 * (math.log(2 * math.pi) + 1) + logdet), rel=1e-9)
