"""Weighted mean and covariance per group, exact for large offsets.

A group's summary is its total weight, its number of rows, its mean and
the weighted sum of outer products around that mean.  Two summaries
merge with the parallel update of Chan, Golub and LeVeque, so
coordinates near 1e9 with unit spread keep their precision.

Tasks summarise their own rows.  What they hold is bounded: with many
groups they hand summaries on early.  Summaries of one group are then
merged in sorted order, one at a time, first by slices of tasks and then
as a whole, so that neither a hot group nor many tasks burden one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixwell.session import ship_package

#: Most numbers that a task holds in summaries or in outer products at a time.
HELD_VALUES = 4_000_000
#: Slices of tasks whose summaries are merged first.
MERGE_SLICES = 1024

SUMMARY_FIELDS = [
    T.StructField("w", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("m2", T.ArrayType(T.DoubleType())),
]


class Summary:
    """Running weighted moments of one group."""

    __slots__ = ("w", "n", "mean", "m2")

    def __init__(self, w: float, n: int, mean: np.ndarray, m2: np.ndarray):
        self.w, self.n, self.mean, self.m2 = float(w), int(n), mean, m2

    def merge(self, other: Summary) -> None:
        self.n += other.n
        if other.w <= 0:
            return
        if self.w <= 0:
            self.w, self.mean, self.m2 = other.w, other.mean, other.m2
            return
        w = self.w + other.w
        delta = other.mean - self.mean
        self.mean = self.mean + delta * (other.w / w)
        self.m2 = self.m2 + other.m2 + np.outer(delta, delta).ravel() * (self.w * other.w / w)
        self.w = w


def summarise(x: np.ndarray, w: np.ndarray, starts: np.ndarray) -> Iterator[Summary]:
    """Summaries of consecutive groups of rows, which begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(x)))
    total = np.add.reduceat(w, starts)
    known = np.where(total > 0, total, 1.0)[:, None]
    # Offsets from one row: equal rows give exactly that row and no spread.
    first = x[starts]
    mean = first + np.add.reduceat((x - np.repeat(first, sizes, axis=0)) * w[:, None], starts) / known
    y = x - np.repeat(mean, sizes, axis=0)
    for k, (at, size) in enumerate(zip(starts, sizes, strict=True)):
        own = y[at : at + size]
        yield Summary(total[k], size, mean[k], ((own * w[at : at + size, None]).T @ own).ravel())


def _batch(keys: pa.Schema, held: dict[tuple, Summary]) -> pa.RecordBatch:
    """Summaries as rows, with their group keys in the columns of ``keys``."""
    columns = [pa.array([k[i] for k in held], f.type) for i, f in enumerate(keys)]
    columns += [pa.array([s.w for s in held.values()]), pa.array([s.n for s in held.values()])]
    columns += [pa.array([getattr(s, part) for s in held.values()], pa.list_(pa.float64())) for part in ("mean", "m2")]
    return pa.RecordBatch.from_arrays(columns, names=[*keys.names, "w", "n", "mean", "m2"])


def _rows_of(batch: pa.RecordBatch, names: list[str]) -> list[tuple]:
    return list(zip(*(batch.column(n).to_pylist() for n in names), strict=True))


def _fold(keys: list[str]):
    """Summaries of a task's rows, by group."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Summary] = {}
        values = 0
        for batch in batches:
            schema = pa.schema([batch.schema.field(k) for k in keys])
            group = np.zeros(batch.num_rows, dtype=np.int64)
            lists = batch.column("_x")
            for column in [*(batch.column(k) for k in keys), pa.compute.list_value_length(lists)]:
                codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
                group = np.unique(group * (codes.max(initial=0) + 1) + codes, return_inverse=True)[1]
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            names = _rows_of(batch.select(keys).take(pa.array(order[starts])), keys) if keys else [()] * len(starts)
            offsets, numbers = np.asarray(lists.offsets), lists.values.to_numpy(zero_copy_only=False)
            weights = batch.column("_wt").to_numpy(zero_copy_only=False)
            sizes = np.diff(offsets)[order[starts]]
            for d in np.unique(sizes):
                # All groups of one dimension, as one matrix.
                own = np.flatnonzero(sizes == d)
                ends = np.append(starts, len(order))[own + 1]
                rows = np.concatenate([order[a:b] for a, b in zip(starts[own], ends, strict=True)])
                x = numbers[offsets[rows][:, None] + np.arange(d)]
                begin = np.concatenate([[0], np.cumsum(ends - starts[own])[:-1]])
                for g, summary in zip(own, summarise(x, weights[rows], begin), strict=True):
                    if names[g] in held:
                        held[names[g]].merge(summary)
                    else:
                        held[names[g]] = summary
                        values += int(d * (d + 1))
            if values > HELD_VALUES:
                yield _batch(schema, held)
                held, values = {}, 0
        if held:
            yield _batch(schema, held)

    return fold


def _merge(keys: list[str]):
    """One summary for each run of rows with equal keys."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field(k) for k in keys])
            done: dict[tuple, Summary] = {}
            parts = [(np.asarray(c.offsets), c.values.to_numpy()) for c in (batch.column("mean"), batch.column("m2"))]
            for i, (w, n, *key) in enumerate(_rows_of(batch, ["w", "n", *keys])):
                summary = Summary(w, n, *(v[o[i] : o[i + 1]].copy() for o, v in parts))
                if tuple(key) == current:
                    running.merge(summary)
                else:
                    if running is not None:
                        done[current] = running
                    current, running = tuple(key), summary
            if done:
                yield _batch(schema, done)
        if running is not None:
            yield _batch(schema, {current: running})

    return merge


def group_summaries(df: DataFrame, keys: list[str], features: str = "features", weight: str | None = None) -> DataFrame:
    """Mergeable summaries per group: ``keys``, ``w``, ``n``, ``mean`` and ``m2``.

    ``m2`` is the weighted sum of outer products around the mean, row by row.
    Every row of a group must have the same vector length.
    """
    ship_package(df.sparkSession)
    wt = F.col(weight).cast("double") if weight else F.lit(1.0)
    src = df.select(*keys, F.col(features).alias("_x"), wt.alias("_wt"))
    schema = T.StructType([f for f in src.schema.fields if f.name in keys] + SUMMARY_FIELDS)
    part = F.pmod(F.spark_partition_id(), F.lit(MERGE_SLICES)).alias("_part")
    return merge_summaries(merge_summaries(src.mapInArrow(_fold(keys), schema).select("*", part), [*keys, "_part"]), keys)


def merge_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """One summary for each distinct ``keys``."""
    ship_package(summaries.sparkSession)
    summaries = summaries.select(*keys, "w", "n", "mean", "m2")
    together = summaries.repartition(*keys).sortWithinPartitions(*keys) if keys else summaries.coalesce(1)
    return together.mapInArrow(_merge(keys), summaries.schema)


def group_moments(df: DataFrame, keys: list[str], features: str = "features", weight: str | None = None) -> DataFrame:
    """Weighted count, mean and population covariance per group.

    Returns keys, ``w`` (total weight), ``n`` (rows), ``mean`` and ``cov``
    (d rows of d); mean and cov are null for a group of zero weight.
    Every row of a group must have the same vector length.
    """
    s = group_summaries(df, keys, features, weight)
    d = F.size("mean")
    cov = F.transform(F.sequence(F.lit(0), d - 1), lambda i: F.transform(F.slice("m2", i * d + 1, d), lambda v: v / F.col("w")))
    return s.select(*keys, "w", "n", *[F.when(F.col("w") > 0, v).alias(name) for name, v in (("mean", F.col("mean")), ("cov", cov))])
