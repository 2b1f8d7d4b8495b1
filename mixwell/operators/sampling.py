"""Repeatable sampling: starting points for EM and draws from Gaussians.

Everything random is a hash of (seed, row id, ...), never of row order or
partitioning, so a seed names the same rows on any cluster.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwell.functions import linalg
from mixwell.functions.vectors import identity_matrix


def sample_order(seed, id_col: str) -> Column:
    """Lower-case hex MD5 of '<seed>:<id>' (compared as text).

    ``seed`` is an integer, or a Column holding a per-row seed.
    """
    s = seed.cast("string") if isinstance(seed, Column) else F.lit(str(int(seed)))
    return F.md5(F.concat(s, F.lit(":"), F.col(id_col).cast("string")))


def sample_rows(df: DataFrame, k: int, seed=1, id_col: str = "point_id",
                by: list[str] | None = None, tie_cols: list[str] | None = None) -> DataFrame:
    """The first k rows per group in hash order, with ``rank`` 1..k.

    Written as ``row_number() <= k`` so Spark plans a window group limit:
    each task keeps only its k best rows per group before the shuffle,
    which keeps a hot group as cheap as any other.
    """
    by = by or []
    order = [F.col("_h"), F.col(id_col)] + [F.col(c) for c in (tie_cols or [])]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return (
        df.withColumn("_h", sample_order(seed, id_col))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .drop("_h")
    )


def sample_points(usable: DataFrame, k: int = 3, seed: int = 1) -> DataFrame:
    """Exactly k usable points per point set (all of them when fewer)."""
    return sample_rows(usable, k, seed, "point_id", ["dataset_id"]).select(
        "dataset_id", F.col("rank").cast("int"), "point_id", "features"
    )


def init_model(usable: DataFrame, k: int = 3, seed: int = 1) -> DataFrame:
    """Starting model per point set: sampled means, identity covariances,
    equal weights, and a ``twin`` flag for components sharing a mean."""
    s = sample_points(usable, k, seed)
    counts = s.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    s = s.join(counts, "dataset_id").where(F.col("_n") >= k)
    key = F.transform("features", lambda x: x + F.lit(0.0))
    twins = s.groupBy("dataset_id", key.alias("_f")).agg(F.count(F.lit(1)).alias("_c"))
    s = s.withColumn("_f", key).join(twins, ["dataset_id", "_f"])
    return s.select(
        "dataset_id",
        (F.col("rank") - 1).cast("int").alias("component"),
        F.lit(1.0 / k).alias("weight"),
        F.col("features").alias("mean"),
        identity_matrix(F.size("features")).alias("cov"),
        (F.col("_c") > 1).alias("twin"),
    )


def _uniform(seed: int, id_col: Column, j: Column, stream: int) -> Column:
    """A uniform in (0, 1) from 53 bits of a hash of (seed, id, j, stream)."""
    h = F.xxhash64(F.lit(int(seed)), id_col, j, F.lit(stream))
    bits = F.shiftrightunsigned(h, 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def _normals(seed: int, sid: Column, d: int) -> Column:
    """d independent standard normals per row by Box-Muller on hashed uniforms."""
    idx = F.sequence(F.lit(0), F.lit(d - 1))
    return F.transform(
        idx,
        lambda j: F.sqrt(F.lit(-2.0) * F.log(_uniform(seed, sid, j, 1)))
        * F.cos(F.lit(2.0 * math.pi) * _uniform(seed, sid, j, 2)),
    )


def _affine(z: Column, a: np.ndarray, mu: np.ndarray) -> Column:
    """mu + A z with A and mu given as literals."""
    terms = []
    for i in range(a.shape[0]):
        s = F.lit(float(mu[i]))
        for j in range(a.shape[1]):
            if a[i, j] != 0.0:
                s = s + F.lit(float(a[i, j])) * F.element_at(z, j + 1)
        terms.append(s)
    return F.array(*terms)


def sample_gaussian(spark: SparkSession, n: int, mean, cov, seed: int = 1, partitions: int | None = None) -> DataFrame:
    """n draws from N(mean, cov) as ``sample_id, features``.

    Draw i depends only on (seed, i): mu + A z with A A^T = cov (an
    eigen-square-root, so singular cov works) and z from Box-Muller.
    """
    mu = np.asarray(mean, dtype=float)
    sig = np.asarray(cov, dtype=float)
    a = linalg.cholesky_like(sig)
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    z = _normals(seed, F.col("id"), mu.size)
    return ids.select(F.col("id").alias("sample_id"), _affine(z, a, mu).alias("features"))


def sample_mixture(spark: SparkSession, n: int, weights, means, covs, seed: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """n draws from a mixture: a component by weight, then its Gaussian."""
    w = np.asarray(weights, dtype=float)
    cum = np.cumsum(w) / w.sum()
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    u = _uniform(seed, F.col("id"), F.lit(-1), 0)
    comp = F.lit(len(w) - 1)
    for k in range(len(w) - 2, -1, -1):
        comp = F.when(u < F.lit(float(cum[k])), F.lit(k)).otherwise(comp)
    d = len(means[0])
    z = _normals(seed, F.col("id"), d)
    draws = None
    for k in range(len(w)):
        a = linalg.cholesky_like(np.asarray(covs[k], dtype=float))
        expr = _affine(z, a, np.asarray(means[k], dtype=float))
        draws = F.when(F.col("component") == k, expr) if draws is None else draws.when(F.col("component") == k, expr)
    return ids.select(F.col("id").alias("sample_id"), comp.cast("int").alias("component"), "id").select(
        "sample_id", "component", draws.alias("features")
    )
