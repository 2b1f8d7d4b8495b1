"""Runs: longest stretches of consecutive rows in the same state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixwell.session import Scratch


def state_runs(rows: DataFrame, keys: list[str], state: str, at: str, tie: str, piece: str = "hour") -> DataFrame:
    """Every run of each group of ``keys``, with rows in the order of ``at``, then ``tie``.

    Returns the keys, ``run_no`` from 1, ``state``, ``started_at``, ``ended_at`` and
    ``n_points``.  Rows with a null key or time are left out.

    One group may hold most rows.  So runs are found in each ``piece`` of time by
    itself; then only one row for each piece tells which runs go on from the last one.
    """
    known = rows.dropna(subset=[*keys, at]).select(*keys, state, at, tie, F.date_trunc(piece, at).alias("piece"))
    order = Window.partitionBy(*keys, "piece").orderBy(at, tie)
    known = known.withColumn("new", F.coalesce(F.lag(state).over(order) != F.col(state), F.lit(True)).cast("long"))
    known = known.withColumn("nth", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = known.groupBy(*keys, "piece", "nth").agg(
        F.first(state).alias(state), F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count("*").alias("n_points")
    )
    runs = Scratch(rows.sparkSession, "runs").store(runs, "pieces")

    ends = runs.groupBy(*keys, "piece").agg(
        F.count("*").alias("n"), F.min_by(state, "nth").alias("first"), F.max_by(state, "nth").alias("last")
    )
    order = Window.partitionBy(*keys).orderBy("piece")
    ends = ends.withColumn("goes_on", F.coalesce(F.lag("last").over(order) == F.col("first"), F.lit(False)).cast("long"))
    so_far = F.sum(F.col("n") - F.col("goes_on")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    ends = ends.select(*keys, "piece", (so_far - F.col("n")).alias("before"))
    numbered = runs.join(ends, [*keys, "piece"]).withColumn("run_no", F.col("before") + F.col("nth"))
    return numbered.groupBy(*keys, "run_no").agg(
        F.first(state).alias(state),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_points").alias("n_points"),
    )
