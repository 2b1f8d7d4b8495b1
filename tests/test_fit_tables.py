"""The flagship fit on stored points against a numpy EM from the same start."""

import numpy as np
import pytest

from helpers import duck
from mixwell.plans.em import identity_start
from mixwell.plans.sql import load
from test_moments_em import numpy_em


def test_event_value_fit_matches_numpy_em(spark, data_dir):
    from mixwell.plans import order_jobs

    root = f"{data_dir}/sf0.001"
    rows = duck(root, f"SELECT event_id, value FROM read_parquet('{root}/events.parquet') "
                      "WHERE value IS NOT NULL AND isfinite(value) "
                      "ORDER BY md5('1:' || CAST(event_id AS VARCHAR)), event_id, value", [])
    x = np.array([[v] for _, v in rows])
    start = identity_start(np.array([[rows[0][1]], [rows[1][1]]]))
    m, t, ll = numpy_em(x, start)
    got = sorted(order_jobs.event_value_fit(spark, root).collect(), key=lambda r: r["component"])
    assert got[0]["iterations"] == t
    assert got[0]["log_likelihood"] == pytest.approx(ll[-1], rel=1e-8)
    for j, r in enumerate(got):
        assert r["mean"][0] == pytest.approx(m.means[j][0], rel=1e-6)
        assert r["cov"][0][0] == pytest.approx(m.covs[j][0][0], rel=1e-6)
