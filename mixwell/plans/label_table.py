"""A maintained labels table: the current hard cluster of every usable point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.operators import points as P
from mixwell.operators import scoring as S
from mixwell.plans.state import VersionedTable
from mixwell.session import data_tag, job_folder
from mixwell.sources import tables as tb

KEY = ["model_id", "point_id"]


def merge_labels(spark: SparkSession, current: DataFrame, table: VersionedTable, tag: str) -> dict:
    """Merge ``current`` labels into ``table`` by (model_id, point_id).

    Inserts labels of new points, updates changed clusters and deletes
    labels whose point is no longer usable.  When nothing changes no new
    version is written, so a rerun leaves the table as it was.  Returns
    the counts of inserted, updated and deleted rows.
    """
    old = table.read()
    new = current.select(*KEY, F.col("cluster").alias("_new"))
    if old is None:
        n = new.count()
        table.write(new.select(*KEY, F.col("_new").alias("cluster")), tag)
        return {"inserted": n, "updated": 0, "deleted": 0}
    o = old.select(*KEY, F.col("cluster").alias("_old"))
    diff = o.join(new, KEY, "full_outer").select(
        F.count(F.when(F.col("_old").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull() & (F.col("_old") != F.col("_new")), 1)).alias("updated"),
        F.count(F.when(F.col("_new").isNull(), 1)).alias("deleted"),
    ).collect()[0].asDict()
    if any(diff.values()):
        merged = (
            o.join(new, KEY, "full_outer")
            .where(F.col("_new").isNotNull())
            .select(*KEY, F.col("_new").alias("cluster"))
        )
        table.write(merged, tag)
    return diff


def upsert_assignments(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bring the labels table up to date with the usable points and valid models."""
    ds = tb.datasets(spark, root)
    usable = P.usable_points(tb.points(spark, root), ds, [])
    labels = S.score_and_label(usable, tb.models(spark, root), ds).select(*KEY, "cluster")
    table = VersionedTable(spark, target or job_folder(spark, f"labels/{data_tag(root)}"))
    n = len(table.versions())
    merge_labels(spark, labels, table, f"run{n + 1:06d}")
    return table.read().select(*KEY, "cluster")
