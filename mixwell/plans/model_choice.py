"""Which clustering to trust: agreement between seeds, and the number of components."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.operators import points as P
from mixwell.operators.sampling import sample_rows
from mixwell.plans.em import FitSettings, Mixture, arrow_vectors, factor_mixture, fit_many, gather_rows, identity_start, log_terms
from mixwell.plans.fitting import sampled_starts
from mixwell.session import ship_package
from mixwell.sources import tables as tb

#: Two values of BIC closer than this, relatively, count as equal.
SAME_BIC = 1e-9


def shared_labels(points: DataFrame, models: dict[int, Mixture]) -> DataFrame:
    """For each pair of models, how many points get label ``i`` from one and ``j`` from the other.

    All models label a batch of points together, in one pass; a task hands on one
    table of counts.  Returns ``a``, ``b`` (keys with a < b), ``i``, ``j``, ``n``.
    """
    ship_package(points.sparkSession)
    factors = {key: factor_mixture(m) for key, m in models.items()}

    def count(batches):
        counts: dict[tuple[int, int], np.ndarray] = defaultdict(lambda: np.zeros(0, np.int64))
        for batch in batches:
            offsets, lengths, values = arrow_vectors(batch)
            if not len(lengths):
                continue
            x = gather_rows(offsets, values, np.arange(len(lengths)), int(lengths[0]))
            labels = {key: np.argmax(log_terms(x, f), axis=1) for key, f in factors.items()}
            for a, b in combinations(sorted(factors), 2):
                size = factors[a]["k"] * factors[b]["k"]
                both = np.bincount(labels[a] * factors[b]["k"] + labels[b], minlength=size)
                counts[a, b] = counts[a, b] + both if len(counts[a, b]) else both
        for (a, b), both in counts.items():
            i, j = np.divmod(np.arange(len(both), dtype=np.int32), np.int32(factors[b]["k"]))
            yield pa.RecordBatch.from_pydict({"a": np.full(len(both), a), "b": np.full(len(both), b), "i": i, "j": j, "n": both})

    counts = points.select("features").mapInArrow(count, "a long, b long, i int, j int, n long")
    return counts.groupBy("a", "b", "i", "j").agg(F.sum("n").alias("n"))


def adjusted_rand_index(shared: np.ndarray) -> float:
    """Agreement of two labellings from their table of shared points: 1 if equal, about 0 if unrelated."""

    def pairs(counts) -> int:
        return sum(int(m) * (int(m) - 1) // 2 for m in counts)

    together, a, b = pairs(shared.ravel()), pairs(shared.sum(axis=1)), pairs(shared.sum(axis=0))
    every = pairs([shared.sum()])
    chance = a * b / every if every else 0.0
    most = (a + b) / 2
    return (together - chance) / (most - chance) if most != chance else 1.0


def seed_agreement(points: DataFrame, k: int, seeds, settings: FitSettings) -> DataFrame:
    """Fit ``points`` (``point_id``, ``features``) once for each seed and compare all pairs of results.

    The fits share every pass over the points.  Returns ``seed_a`` < ``seed_b``,
    their final log-likelihoods, and ``agreement``, the adjusted Rand index of the
    labels, which doesn't depend on how components are numbered.  Seeds whose fit
    fails take no part.
    """
    spark = points.sparkSession
    points = points.select("point_id", "features").persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        per_seed = points.withColumn("_key", F.explode(F.array(*[F.lit(int(s)).cast("long") for s in seeds])))
        starts, _ = sampled_starts(per_seed, k, "_key", "point_id")
        group = points.withColumn("_group", F.lit(0).cast("long"))
        fits = fit_many(group, starts, settings, groups=dict.fromkeys(starts, 0)) if starts else {}
        fits = {seed: fit for seed, fit in fits.items() if fit.status == "ok"}
        if len(fits) > 1:
            tables = {pair: np.zeros((k, k), dtype=object) for pair in combinations(sorted(fits), 2)}
            for r in shared_labels(points, {seed: fit.model for seed, fit in fits.items()}).collect():
                tables[r["a"], r["b"]][r["i"], r["j"]] = r["n"]
            rows = [(a, b, fits[a].log_likelihood, fits[b].log_likelihood, adjusted_rand_index(t)) for (a, b), t in tables.items()]
    finally:
        points.unpersist()
    return spark.createDataFrame(
        rows, "seed_a long, seed_b long, log_likelihood_a double, log_likelihood_b double, agreement double"
    )


def seed_stability(spark: SparkSession, root: str, dataset_id: int = 101, k: int = 3, seeds=range(1, 9),
                   order: int = 6, max_iter: int = 1000) -> DataFrame:
    """How far fits of one point set from several seeds agree (see :func:`seed_agreement`)."""
    usable = P.usable_points(tb.points(spark, root), tb.datasets(spark, root), [])
    return seed_agreement(usable.where(F.col("dataset_id") == dataset_id), k, seeds, FitSettings(order, max_iter, 0.0))


def information_criterion(log_likelihood: float, n: int, k: int, d: int) -> tuple[int, float]:
    """Free parameters of a full-covariance mixture, and its BIC on ``n`` points."""
    free = (k - 1) + k * d + k * d * (d + 1) // 2
    return free, free * math.log(n) - 2.0 * log_likelihood


def lowest(values: dict[int, float]) -> int | None:
    """The key of the lowest value; of nearly equal ones the smallest key."""
    best = None
    for k in sorted(values):
        if best is None or values[k] < values[best] - SAME_BIC * max(abs(values[k]), abs(values[best])):
            best = k
    return best


def choose_k(points: DataFrame, datasets_df: DataFrame, largest: int = 6, seed: int = 1,
             settings: FitSettings | None = None) -> DataFrame:
    """Fit every point set with 1 to ``largest`` components and compare them by BIC.

    ``points`` has ``dataset_id``, ``point_id`` and ``features``.  All fits of all
    point sets share every pass, and one sample gives all starting points.
    Returns a row for each ``dataset_id`` and ``k``: ``status`` (``ok``, ``failed``
    or ``too_few_points``) and for ok rows ``log_likelihood``, ``n_params``, ``bic``
    and whether this k is ``chosen``, being the one with the lowest BIC.
    """
    spark = points.sparkSession
    points = points.select("dataset_id", "point_id", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["dataset_id"]: r["count"] for r in points.groupBy("dataset_id").count().collect()}
        drawn: dict[int, list] = defaultdict(list)
        for r in sample_rows(points, largest, seed, "point_id", ["dataset_id"]).orderBy("rank").collect():
            drawn[r["dataset_id"]].append(r["features"])
        keys = [(own, k) for own, rows in sorted(drawn.items()) for k in range(1, min(largest, len(rows)) + 1)]
        starts = {i: identity_start(np.array(drawn[own][:k], dtype=float)) for i, (own, k) in enumerate(keys)}
        groups = {i: own for i, (own, _) in enumerate(keys)}
        grouped = points.withColumnRenamed("dataset_id", "_group")
        fits = fit_many(grouped, starts, settings or FitSettings(), groups=groups) if starts else {}
    finally:
        points.unpersist()
    found = {keys[i]: fit for i, fit in fits.items()}
    rows = []
    for own, d in tb.dims(datasets_df).orderBy("dataset_id").collect():
        scores = {
            k: (found[own, k].log_likelihood, *information_criterion(found[own, k].log_likelihood, sizes[own], k, d))
            for k in range(1, largest + 1)
            if (own, k) in found and found[own, k].status == "ok"
        }
        best = lowest({k: s[2] for k, s in scores.items()})
        for k in range(1, largest + 1):
            status = "ok" if k in scores else "failed" if (own, k) in found else "too_few_points"
            rows.append((own, k, status) + ((*scores[k], k == best) if k in scores else (None,) * 4))
    return spark.createDataFrame(
        rows, "dataset_id long, k int, status string, log_likelihood double, n_params long, bic double, chosen boolean"
    )


def select_k_by_bic(spark: SparkSession, root: str) -> DataFrame:
    """The number of clusters of every point set, from 1 to 6 (see :func:`choose_k`)."""
    ds = tb.datasets(spark, root)
    return choose_k(P.usable_points(tb.points(spark, root), ds, []), ds)
