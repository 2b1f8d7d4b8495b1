"""Plain text files and saved reports, whatever the number of splits they are read in."""

import numpy as np
import pytest

from mixwell.cli import main
from mixwell.plans import text_jobs
from mixwell.sources.report_in import numbered_lines, read_report

SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(params=[1, 9])
def splits(request, spark):
    """Read a file of a given size in one or in nine splits."""

    def use(size):
        spark.conf.set(SPLIT, str(-(-size // request.param)))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        return request.param

    before = spark.conf.get(SPLIT), spark.conf.get("spark.sql.files.openCostInBytes")
    yield use
    spark.conf.set(SPLIT, before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def test_lines_are_numbered_over_splits(spark, tmp_path, splits):
    lines = [f"line {k}" * (k % 7) + "\r" * (k % 3 == 0) for k in range(2000)]
    path = tmp_path / "lines.txt"
    path.write_bytes("\n".join(lines).encode())
    count = splits(path.stat().st_size)
    read = numbered_lines(spark, str(path))
    assert count == 1 or spark.read.text(str(path)).rdd.getNumPartitions() >= 8
    assert [tuple(r) for r in read.orderBy("line_no").collect()] == list(enumerate(lines, 1))


def test_report_comes_back_as_it_was_written(spark, data_dir, tmp_path, splits):
    text_jobs.write_cluster_report(spark, f"{data_dir}/sf0.001", out=str(tmp_path))
    report = tmp_path / "report.txt"
    splits(report.stat().st_size)
    lines = [[float(x) for x in line.split(",")] for line in report.read_text().splitlines()]
    k, d = len(lines[0]), len(lines[1])
    got = text_jobs.import_report(spark, str(report), str(tmp_path / "in")).orderBy("line_no").collect()
    first = 1 + k * (1 + d)
    assert [r["line_no"] for r in got] == list(range(first + 1, len(lines) + 1))
    assert [[*r["features"], r["cluster"]] for r in got] == lines[first:]
    model = spark.read.parquet(str(tmp_path / "in/model")).orderBy("component").collect()
    assert [r["weight"] for r in model] == lines[0]
    assert [[r["mean"], *r["cov"]] for r in model] == [lines[1 + j * (1 + d) : 1 + (j + 1) * (1 + d)] for j in range(k)]
    for r in got[:50]:
        density = 0.0
        for c in model:
            away, cov = np.array(r["features"]) - c["mean"], np.array(c["cov"])
            density += c["weight"] * np.exp(-0.5 * away @ np.linalg.inv(cov) @ away) / np.sqrt(np.linalg.det(2 * np.pi * cov))
        assert r["log_likelihood"] == pytest.approx(np.log(density), rel=1e-9)


def test_saved_numbers_and_labels_are_taken_as_they_are(spark, tmp_path):
    path = tmp_path / "old.txt"
    path.write_text("0.5,0.5\n0, 1e-05\n1,0\n0 ,1\n4,4.0E0\n1,0\n0,1\n4, 4, 0\n4, 4, 0\n")
    model, points = read_report(spark, str(path))
    assert model.means.tolist() == [[0.0, 1e-05], [4.0, 4.0]]
    assert [tuple(r) for r in points.orderBy("line_no").collect()] == [(8, [4.0, 4.0], 0), (9, [4.0, 4.0], 0)]
    path.write_text("0.5,0.5\n0,0\n1,0\n")
    with pytest.raises(ValueError, match="not complete"):
        read_report(spark, str(path))
    path.write_text("")
    assert text_jobs.import_report(spark, str(path), str(tmp_path / "none")).count() == 0
    assert spark.read.parquet(str(tmp_path / "none/model")).count() == 0


def test_command_line_job_does_not_depend_on_splits(spark, tmp_path, splits, capsys):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(size=(80, 2)), 9 + rng.normal(size=(80, 2))]).round(6)
    # Made-up faults: blank lines, a header, a wrong count, a carriage return inside a line.
    lines = ["a,b", "", "1,2,3", "1,2\r3,4", " \t", "nan,1"] + [f"{a}, {b}\r" for a, b in x.tolist()] + ["", ""]
    path, out = tmp_path / "points.txt", tmp_path / "out"
    path.write_bytes("\n".join(lines).encode())
    splits(path.stat().st_size)
    for _ in range(2):  # the second run replaces the first
        main([str(path), "2", str(out)])
    assert "iterations=" in capsys.readouterr().out
    got = spark.read.parquet(str(out / "labels")).orderBy("line_id").collect()
    assert [r["line_id"] for r in got] == list(range(7, 167))
    assert np.array_equal([r["features"] for r in got], x)
    labels = [r["cluster"] for r in got]
    assert len(set(labels[:80])) == len(set(labels[80:])) == 1 and labels[0] != labels[-1]
    report = (out / "report.txt").read_text().splitlines()
    assert len(report) == 7 + 160
    assert [int(line.split(", ")[-1]) for line in report[7:]] == labels
    reasons = {r["line_no"]: r["reason"] for r in spark.read.parquet(str(out / "quarantine")).collect()}
    assert reasons == {1: "bad_token", 2: "blank", 3: "wrong_count", 4: "wrong_count", 5: "blank", 6: "bad_token", 167: "blank"}
    with pytest.raises(SystemExit):
        main([str(path), "500", str(tmp_path / "none")])
    assert not (tmp_path / "none").exists()
