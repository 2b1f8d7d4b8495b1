"""Cleaning and describing the point feed.

The feed is an append log: a point_id can arrive again as an exact
re-delivery or with corrected features.  The current row of a point is
its latest arrival.  A point is *usable* when that row belongs to a
catalogued point set and holds exactly ``dim`` finite numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixwell.functions.vectors import all_finite, normalise_zeros
from mixwell.sources.tables import dims

POINT_COLUMNS = ["point_id", "dataset_id", "segment", "features", "observed_at", "arrived_at"]


def latest_rows(points: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest-arrived row of every point_id, columns unchanged.

    An aggregate with map-side partial aggregation: each task keeps one
    row per point_id it sees, so re-deliveries never reach the shuffle.
    Rows equal in (point_id, arrived_at) are identical, so ties are moot.
    ``columns`` limits the carried columns so the scan reads only those.
    """
    cols = columns or POINT_COLUMNS
    row = F.struct(*[F.col(c) for c in cols])
    return (
        points.groupBy("point_id")
        .agg(F.max_by(row, F.col("arrived_at")).alias("r"))
        .select("r.*")
    )


def usability(rows: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Add ``dim`` and a ``problem`` column classifying each row.

    ``problem`` is null for a usable row, else one of ``unknown_dataset``,
    ``null_features``, ``wrong_length`` or ``non_finite``.
    """
    d = dims(datasets_df)
    j = rows.join(d, "dataset_id", "left")
    problem = (
        F.when(F.col("dim").isNull(), F.lit("unknown_dataset"))
        .when(F.col("features").isNull(), F.lit("null_features"))
        .when(F.size("features") != F.col("dim"), F.lit("wrong_length"))
        .when(~all_finite(F.col("features")), F.lit("non_finite"))
    )
    return j.withColumn("problem", problem)


def clean_points(points: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """One current, well-formed vector per point_id: the usable points."""
    return (
        usability(latest_rows(points), datasets_df)
        .where(F.col("problem").isNull())
        .select(*POINT_COLUMNS)
    )


def usable_points(points: DataFrame, datasets_df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Usable points with their dimension: ``point_id, dataset_id, dim, ...``.

    ``columns`` names the feed columns to keep (point_id, dataset_id and
    features are always kept); the rest are pruned from the scan.
    """
    cols = POINT_COLUMNS if columns is None else list(
        dict.fromkeys(["point_id", "dataset_id", "features"] + list(columns))
    )
    return (
        usability(latest_rows(points, cols), datasets_df)
        .where(F.col("problem").isNull())
        .select(*cols, "dim")
    )


def describe_points(points: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Per point set: raw rows, current points and why points are unusable."""
    raw = points.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))
    latest = usability(latest_rows(points), datasets_df.select("dataset_id", "dim"))
    length = F.when(F.col("features").isNotNull(), F.size("features"))
    per = latest.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(F.when(F.col("problem").isNull(), 1)).alias("n_usable"),
        F.count(F.when(F.col("problem") == "null_features", 1)).alias("n_null"),
        F.count(F.when(F.col("problem") == "wrong_length", 1)).alias("n_wrong_length"),
        F.count(F.when(F.col("problem") == "non_finite", 1)).alias("n_non_finite"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )
    cat = datasets_df.select("dataset_id", F.col("dim").cast("int").alias("dim"))
    out = cat.join(raw, "dataset_id", "left").join(per, "dataset_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "dataset_id",
        "dim",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_points", zero).alias("n_points"),
        F.coalesce("n_usable", zero).alias("n_usable"),
        F.coalesce("n_null", zero).alias("n_null"),
        F.coalesce("n_wrong_length", zero).alias("n_wrong_length"),
        F.coalesce("n_non_finite", zero).alias("n_non_finite"),
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


def duplicate_vectors(usable: DataFrame) -> DataFrame:
    """Groups of two or more usable points with equal features."""
    return (
        usable.select("dataset_id", "point_id", normalise_zeros(F.col("features")).alias("features"))
        .groupBy("dataset_id", "features")
        .agg(F.count(F.lit(1)).alias("n_points"), F.min("point_id").alias("min_point_id"))
        .where(F.col("n_points") >= 2)
        .select("dataset_id", "min_point_id", "features", "n_points")
    )


def approx_distinct_vectors(usable: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact point count and a HyperLogLog++ estimate of distinct vectors.

    Vectors are hashed (after folding -0.0 into 0.0) and the sketch runs on
    the hash, so the aggregate state per point set is a few kilobytes
    however large or skewed the set is.
    """
    h = F.xxhash64(normalise_zeros(F.col("features")))
    return usable.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.approx_count_distinct(h, rsd).alias("approx_distinct"),
    )


def merge_day(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert one batch of point rows into a target keyed by point_id.

    A row replaces the target's row when its arrived_at is later; merging
    the same rows again changes nothing.
    """
    rows = batch.select(*POINT_COLUMNS)
    if target is not None:
        rows = target.select(*POINT_COLUMNS).unionByName(rows)
    return latest_rows(rows)
