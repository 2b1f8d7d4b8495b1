"""Jobs that must survive a stop: resumable EM, day merges, text output."""

import os
import tempfile
from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F

from mixwell.functions.ordering import number_rows
from mixwell.plans import fit_jobs
from mixwell.sources.text_out import write_lines


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[key])


def test_resumed_fit_equals_uninterrupted(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    state = tempfile.mkdtemp(prefix="resume-")
    full = fit_jobs.fit_mixture(spark, root).collect()
    stopped = fit_jobs.resume_fit_after_stop(spark, root, state_path=state, stop_after=2).collect()
    assert stopped == []
    resumed = fit_jobs.resume_fit_after_stop(spark, root, state_path=state).collect()
    assert len(resumed) == len(full) == 3
    for a, b in zip(sorted(full), sorted(resumed)):
        assert a["iterations"] == b["iterations"]
        assert abs(a["log_likelihood"] - b["log_likelihood"]) <= 1e-9 * abs(a["log_likelihood"])
    history = spark.read.parquet(
        sorted(os.path.join(state, d) for d in os.listdir(state) if d.startswith("v"))[-1]
    ).select("iteration").collect()
    its = [r[0] for r in history]
    assert its == sorted(set(its))


def test_text_output_keeps_every_partition(spark):
    df = spark.range(0, 120, numPartitions=12).select(F.col("id"), F.concat_ws(", ", F.col("id"), F.lit(0)).alias("line"))
    out = tempfile.mkdtemp(prefix="text-")
    write_lines(df, f"{out}/t")
    back = spark.read.text(f"{out}/t").collect()
    assert len(back) == 120
    numbered = number_rows(df, ["id"], start=5, name="line_no").collect()
    assert sorted(r["line_no"] for r in numbered) == list(range(5, 125))
    assert all(r["line_no"] == r["id"] + 5 for r in numbered)


def test_label_table_merge_inserts_updates_deletes_once(spark):
    from mixwell.plans.label_table import merge_labels
    from mixwell.plans.state import VersionedTable

    table = VersionedTable(spark, tempfile.mkdtemp(prefix="labels-"))
    first = spark.createDataFrame([(1, 10, 0), (1, 11, 1), (1, 12, 2)], "model_id long, point_id long, cluster int")
    assert merge_labels(spark, first, table, "a") == {"inserted": 3, "updated": 0, "deleted": 0}
    # point 12 became unusable, point 11 moved to cluster 0, point 13 arrived
    second = spark.createDataFrame([(1, 10, 0), (1, 11, 0), (1, 13, 1)], "model_id long, point_id long, cluster int")
    assert merge_labels(spark, second, table, "b") == {"inserted": 1, "updated": 1, "deleted": 1}
    assert merge_labels(spark, second, table, "c") == {"inserted": 0, "updated": 0, "deleted": 0}
    assert table.tags() == ["a", "b"]
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 10, 0), (1, 11, 0), (1, 13, 1)]


def _copy_with_more_points(spark, root, folder, more):
    """A data folder with the catalogue and the first week's points of ``root``, and some rows twice under new ids."""
    points = spark.read.parquet(f"{root}/points.parquet").where("dataset_id = 101 and arrived_at < '2026-01-12'")
    if more:
        late = points.where("pmod(point_id, 3) = 0").withColumn("point_id", F.col("point_id") + 10**9)
        points = points.union(late.withColumn("features", F.transform("features", lambda x: x * 1.5 + 1)))
    points.write.parquet(f"{folder}/points.parquet")
    spark.read.parquet(f"{root}/vector_datasets.parquet").write.parquet(f"{folder}/vector_datasets.parquet")
    return folder


def test_equal_points_have_rank_zero(spark):
    from mixwell.functions.moments import group_moments

    rows = [("a", [0.1, 0.7])] * 3 + [("b", [0.1, 0.2]), ("b", [0.3, 0.2])]
    df = spark.createDataFrame(rows, "g string, features array<double>").repartition(5)
    got = {r["g"]: r["cov"] for r in group_moments(df, ["g"]).collect()}
    assert got["a"] == [[0.0, 0.0], [0.0, 0.0]] and got["b"][0][0] > 0


def test_line_breaks_end_no_number(spark):
    from mixwell.sources.point_text import NUMBER_PATTERN

    texts = spark.createDataFrame([("1",), ("1\r",), ("1\n",), ("1\u0085",)], "t string")
    assert [r[0] for r in texts.select(F.col("t").rlike(NUMBER_PATTERN)).collect()] == [True, False, False, False]


def test_daily_models_of_changed_days_are_replaced(spark, tmp_path):
    """Days are returned once each, also after rows of an early day arrive later."""
    draw = np.random.default_rng(1)
    rows = [
        (i, 1, "a", (9 * (i % 2) + draw.normal(size=2)).tolist(), datetime(2026, 1, 5 + i // 60, 12), datetime(2026, 1, 5 + i // 60, 13))
        for i in range(180)
    ]
    late = [(900 + i, 1, "a", [float(i), 1.0], rows[70][4], rows[70][5]) for i in range(3)]
    schema = "point_id long, dataset_id long, segment string, features array<double>, observed_at timestamp_ntz, arrived_at timestamp_ntz"
    for folder, points in (("before", rows), ("after", rows + late)):
        spark.createDataFrame(points, schema).write.parquet(str(tmp_path / folder / "points.parquet"))
        spark.createDataFrame([(1, 2)], "dataset_id long, dim int").write.parquet(str(tmp_path / folder / "vector_datasets.parquet"))

    def refit(folder, state):
        table = fit_jobs.daily_warm_refit(spark, str(tmp_path / folder), 1, 2, state_path=str(tmp_path / state))
        return sorted(map(tuple, table.collect()))

    before, after = refit("before", "state"), refit("after", "state")
    days = [(date(2026, 1, day), component) for day in (5, 6, 7) for component in (0, 1)]
    assert [r[:2] for r in before] == [r[:2] for r in after] == days
    assert before[:2] == after[:2] and before[2] != after[2]
    for a, b in zip(after, refit("after", "fresh"), strict=True):
        assert np.allclose(a[3], b[3]) and np.allclose(a[4], b[4]) and a[5] == b[5]
