"""Daily summaries of site groups, from which the moments of any date range follow.

The store is a table of one mergeable summary for each group and date, in a
folder for each date.  A list of dates with a digest of their points tells which
dates have changed; only these are summarised again.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.functions import linalg
from mixwell.functions.moments import Summary, group_summaries
from mixwell.operators import points as P
from mixwell.plans.point_reports import normalised_segment, row_digest
from mixwell.plans.state import VersionedTable
from mixwell.session import data_tag, job_folder, ship_package
from mixwell.sources import tables as tb

GROUP = ["dataset_id", "segment"]
STORED = "dataset_id long, segment string, w double, n long, mean array<double>, m2 array<double>, day date"
RANGES = (
    "dataset_id long, segment string, end_date date, n_days int, n_points long, mean array<double>, "
    "cov array<array<double>>, rank int, entropy_pdet double"
)


def refresh_summaries(points: DataFrame, path: str) -> list:
    """Bring the store at ``path`` up to date with the usable ``points``; returns the renewed dates.

    ``points`` has ``dataset_id``, ``segment``, ``point_id``, ``features`` and
    ``observed_at``.  Other dates' files stay as they are.  A date that has lost
    all its points leaves the list, so its summaries no longer count.
    """
    spark = points.sparkSession
    points = points.select(*GROUP, "point_id", "features", F.to_date("observed_at").alias("day"))
    listed = VersionedTable(spark, f"{path}/dates")
    old = listed.read()
    before = {r["day"]: r["digest"] for r in old.collect()} if old is not None else {}
    now = {r["day"]: r["digest"] for r in points.groupBy("day").agg(row_digest(points).alias("digest")).collect()}
    renewed = sorted(day for day, digest in now.items() if before.get(day) != digest)
    if renewed:
        summaries = group_summaries(points.where(F.col("day").isin(renewed)), [*GROUP, "day"])
        by_day = summaries.repartition("day").write.partitionBy("day").mode("overwrite")
        by_day.option("partitionOverwriteMode", "dynamic").parquet(f"{path}/summaries")
    if now != before:
        listed.write(spark.createDataFrame(sorted(now.items()), "day date, digest string").coalesce(1), "dates")
    return renewed


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The current summary of every group and date of the store."""
    days = VersionedTable(spark, f"{path}/dates").read()
    if days is None or days.isEmpty():
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(f"{path}/summaries").join(days.select("day"), "day", "left_semi")


def range_moments(summaries: DataFrame, n_days: tuple[int, ...]) -> DataFrame:
    """Moments of the ``n_days`` dates up to each date on which a group has points.

    Reads summaries only.  A group's dates pass by in order, and a task keeps
    those of the longest range.
    """
    ship_package(summaries.sparkSession)
    longest = max(n_days)

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, recent = None, deque()
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if (r["dataset_id"], r["segment"]) != group:
                    group, recent = (r["dataset_id"], r["segment"]), deque()
                recent.appendleft((r["day"], r["w"], r["n"], np.array(r["mean"]), np.array(r["m2"])))
                while (r["day"] - recent[-1][0]).days >= longest:
                    recent.pop()
                total, days = Summary(0.0, 0, *recent[0][3:]), list(recent)
                for length in sorted(n_days):
                    while days and (r["day"] - days[0][0]).days < length:
                        total.merge(Summary(*days.pop(0)[1:]))
                    cov = total.m2.reshape(len(total.mean), -1) / total.w
                    f = linalg.factor(cov)
                    entropy = linalg.gaussian_entropy(len(cov), f["log_pdet"])
                    rows.append((*group, r["day"], length, total.n, total.mean.tolist(), cov.tolist(), f["rank"], entropy))
            if rows:
                columns = list(zip(*rows, strict=True))
                types = [batch.schema.field("dataset_id").type, pa.string(), pa.date32(), pa.int32(), pa.int64(),
                         pa.list_(pa.float64()), pa.list_(pa.list_(pa.float64())), pa.int32(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=[f.split()[0] for f in RANGES.split(", ")],
                )

    by_group = summaries.repartition(*GROUP).sortWithinPartitions(*GROUP, "day")
    return by_group.mapInArrow(slide, RANGES)


def date_range_moments(spark: SparkSession, root: str, n_days: tuple[int, ...] = (1, 7, 28), path: str | None = None) -> DataFrame:
    """Mean, covariance and entropy of every site group over ranges of dates.

    The summaries are kept between runs over the same tables; points that have
    come, moved or gone since renew only their dates.
    """
    path = path or job_folder(spark, f"date_moments/{data_tag(root)}")
    usable = P.usable_points(tb.points(spark, root), tb.datasets(spark, root), ["segment", "observed_at"])
    refresh_summaries(usable.withColumn("segment", normalised_segment()), path)
    return range_moments(stored_summaries(spark, path), n_days)
