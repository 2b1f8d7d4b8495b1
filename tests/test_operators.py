"""Single-Gaussian operators and text-point reading on made-up inputs."""

import math
import tempfile

import numpy as np
import pytest

from mixwell.operators import gaussian as G
from mixwell.sources.text_points import read_points


def test_scalar_column_density_example(spark):
    df = spark.createDataFrame([(0.5 * i,) for i in range(10)], "x double")
    got = {r["x"]: r["density"] for r in G.density(df, "x", mean=2.5, cov=0.5).collect()}
    assert got[2.5] == pytest.approx(0.56418958, abs=1e-8)
    assert got[0.0] == pytest.approx(0.00108914, abs=1e-8)


def test_default_parameters():
    mu, sigma = G.parameters()
    assert mu.tolist() == [0.0] and sigma.tolist() == [[1.0]]
    mu, sigma = G.parameters(cov=[2.0, 3.0])
    assert mu.tolist() == [0.0, 0.0] and sigma.tolist() == [[2.0, 0.0], [0.0, 3.0]]


def test_defaults_spherical_and_diagonal(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    d0 = G.mahalanobis_sq(df, mean=[0.0, 0.0], cov=1.0).collect()[0]["distance_sq"]
    d1 = G.mahalanobis_sq(df, mean=[0.0, 0.0], cov=[1.0, 4.0]).collect()[0]["distance_sq"]
    assert d0 == pytest.approx(5.0)
    assert d1 == pytest.approx(1.0 + 1.0)


def test_singular_covariance_ignores_off_support(spark):
    s2 = 0.7
    cov = s2 * np.array([[1.0, 1.0], [1.0, 1.0]])
    df = spark.createDataFrame([([1.0, -3.0],), ([2.0, 2.0],)], "features array<double>")
    out = G.off_support_sq(G.log_density(df, cov=cov), cov=cov).collect()
    for r in out:
        y1, y2 = r["features"]
        m = (y1 + y2) ** 2 / (4 * s2)
        assert r["log_density"] == pytest.approx(-0.5 * (2 * math.log(2 * math.pi) + math.log(2 * s2) + m))
        assert r["off_support_sq"] == pytest.approx((y1 - y2) ** 2 / 2, abs=1e-9)


def test_bad_covariances_are_rejected():
    with pytest.raises(ValueError):
        G.parameters([0.0, 0.0], [[1.0, 0.0], [0.0, -1.0]])
    with pytest.raises(ValueError):
        G.parameters([0.0, 0.0], [[0.0, 0.0], [0.0, 0.0]])
    with pytest.raises(ValueError):
        G.parameters([0.0, 0.0], [1.0, 2.0, 3.0])


def test_entropy_forms_agree_at_full_rank(spark):
    cov = [[2.0, 0.5], [0.5, 1.0]]
    assert G.entropy(cov=cov) == pytest.approx(G.entropy(cov=cov, pseudo=False))
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 2)) @ np.linalg.cholesky(np.array(cov)).T
    df = spark.createDataFrame([("a", [float(v) for v in r]) for r in x], "g string, features array<double>")
    row = G.gaussian_entropy(df, ["g"]).collect()[0]
    c = np.cov(x.T, bias=True)
    assert row["entropy_pdet"] == pytest.approx(0.5 * (2 * (math.log(2 * math.pi) + 1) + math.log(np.linalg.det(c))))
    assert row["rank"] == 2


def test_read_points_keeps_every_line(spark):
    path = tempfile.mkdtemp(prefix="pts-") + "/data.txt"
    # made-up point file with one malformed line
    with open(path, "w") as f:
        f.write("1.0, 2.0, 3.0\n4,5,6\nbad,line\n")
    rows = read_points(spark, path).orderBy("line_id").collect()
    assert [r["features"] for r in rows] == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0], None]
