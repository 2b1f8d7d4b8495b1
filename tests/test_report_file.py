"""The combined text report: one file, every line in its place."""

from mixwell.plans import text_jobs
from mixwell.sources.text_out import write_report


def test_lines_keep_their_places(spark, tmp_path):
    rows = spark.range(5000).selectExpr("id + 1 as line_no", "concat('line ', id + 1) as line")
    path = str(tmp_path / "report.txt")
    write_report(rows.repartition(7, "line"), path)
    with open(path) as f:
        assert f.read().splitlines() == [f"line {k}" for k in range(1, 5001)]
    write_report(rows.limit(0), path)
    with open(path) as f:
        assert f.read() == ""


def test_cluster_report(spark, data_dir, tmp_path):
    table = text_jobs.write_cluster_report(spark, f"{data_dir}/sf0.001", out=str(tmp_path))
    rows = sorted((r["line_no"], r["line"]) for r in table.collect())
    assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
    with open(tmp_path / "report.txt") as f:
        assert f.read().splitlines() == [line for _, line in rows]
    weights = [float(x) for x in rows[0][1].split(", ")]
    assert abs(sum(weights) - 1) < 1e-9
    # Point lines end with the number of a component.
    assert {int(rows[-1][1].split(", ")[-1])} <= set(range(len(weights)))
