"""Fit requests: validation statuses and equal results for equal arguments."""

import tempfile

import duckdb

from mixwell.plans import fit_jobs


def test_request_statuses(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="requests-")
    got = fit_jobs.run_fit_requests(spark, root, out).collect()
    by_id: dict = {}
    for r in got:
        by_id.setdefault(r["request_id"], []).append(r)
    reqs = duckdb.sql(f"select * from read_parquet('{root}/fit_requests.parquet')").fetchall()
    cols = [c[0] for c in duckdb.sql(f"describe select * from read_parquet('{root}/fit_requests.parquet')").fetchall()]
    reqs = [dict(zip(cols, r)) for r in reqs]
    known = {r[0] for r in duckdb.sql(f"select dataset_id from read_parquet('{root}/vector_datasets.parquet')").fetchall()}
    assert set(by_id) == {r["request_id"] for r in reqs}
    args = {}
    for r in reqs:
        rows = by_id[r["request_id"]]
        status = rows[0]["status"]
        assert all(x["status"] == status for x in rows)
        if r["dataset_id"] not in known:
            assert status == "unknown_dataset"
        elif r["n_clusters"] < 1:
            assert status == "bad_k"
        if status == "ok":
            assert sorted(x["component"] for x in rows) == list(range(r["n_clusters"]))
        else:
            assert len(rows) == 1 and rows[0]["component"] is None
        key = tuple(r[c] for c in cols if c not in ("request_id", "output_path", "requested_at"))
        result = sorted((x["component"], x["log_likelihood"]) for x in rows)
        if key in args and status == "ok":
            assert args[key] == result
        args[key] = result
