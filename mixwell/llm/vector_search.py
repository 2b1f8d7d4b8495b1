"""Exact nearest vectors by inner product, from an impact-ordered index.

Vectors are integers.  In a block of vectors, every dimension's values are
sorted into posting segments of equal quantised value.  A query walks through
the segments of all dimensions by falling impact (its own value times that of
the segment), so that the largest contributions are summed first.  It stops
once the bounds prove that few vectors can still reach the best scores, or once
more summing would take longer than scoring those that can.  All of these are
then scored exactly, so nothing is lost wherever it stops.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.session import ship_package
from mixwell.sources.tables import table

#: Vectors in an indexed block, and queries that meet it at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 8192
#: Posting segments of a dimension.
SEGMENTS = 16
#: Stretches of impact between two checks, and how many of them cost as much as
#: scoring the whole block: a posting takes about ten times as long to add as to score.
CHECKS, WORTHWHILE = 40, 4


class ImpactIndex:
    """Posting segments of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        n, d = vectors.shape
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.largest = float(np.abs(self.vectors).max(initial=0.0))
        self.whole = vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.rows = order.T.ravel()
        self.values = np.take_along_axis(self.vectors, order, axis=0).T.ravel()
        cuts = np.linspace(0, n, min(SEGMENTS, n) + 1).astype(np.int64)
        self.dims = np.repeat(np.arange(d), len(cuts) - 1)
        self.starts = (np.arange(d)[:, None] * n + cuts[:-1]).ravel()
        self.ends = (np.arange(d)[:, None] * n + cuts[1:]).ravel()
        self.low, self.high = self.values[self.starts], self.values[self.ends - 1]

    def possible(self, query: np.ndarray, other: np.ndarray, k: int) -> np.ndarray:
        """The vectors that can be among the ``k`` best, by the segments of highest impact."""
        n = len(self.ids)
        weight = query[self.dims]
        impact = np.maximum(weight * self.high, weight * self.low)
        order = np.argsort(-impact, kind="stable")
        stretches = [part for part in np.array_split(order, CHECKS) if len(part)]
        total, missing = np.zeros(n), np.full(n, len(query))
        left = np.flatnonzero(other)
        for part in stretches[:WORTHWHILE]:
            rows = np.concatenate([self.rows[self.starts[s] : self.ends[s]] for s in part])
            values = np.concatenate([weight[s] * self.values[self.starts[s] : self.ends[s]] for s in part])
            total += np.bincount(rows, values, n)
            missing -= np.bincount(rows, minlength=n)
            # Nothing that is still missing has more impact than the last segment.
            bound = total + missing * impact[part[-1]]
            best = left[np.argsort(-total[left])[: 4 * k]] if len(left) <= 4 * k else left[np.argpartition(-total[left], 4 * k)[: 4 * k]]
            if len(best) >= k:
                floor = np.sort(self.vectors[best] @ query)[-k]
                left = left[bound[left] >= floor]
            if len(left) <= n // 64 + 4 * k:
                break
        return left

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than ``own``."""
        other = self.ids != own
        # Doubles hold these sums exactly below 2**53; larger ones take Python's integers.
        if self.largest * float(np.abs(query.astype(np.float64)).max(initial=0.0)) * len(query) < 2**53:
            numbers = query.astype(np.float64)
            left = self.possible(numbers, other, k)
            vectors = self.vectors if 2 * len(left) > len(other) else self.vectors[left]
            scores = vectors @ numbers
            scores = (scores[left] if len(scores) > len(left) else scores).astype(np.int64)
        else:
            left = np.flatnonzero(other)
            scores = (self.whole[left].astype(object) @ query.astype(object)).astype(np.int64)
        if len(scores) > k:
            near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            left, scores = left[near], scores[near]
        top = np.lexsort((self.ids[left], -scores))[:k]
        return self.ids[left][top], scores[top]


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Both tables have ``vec_id`` and ``vector``, an array of integers.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id, and a query is never its own neighbour.  Null vectors and those with null
    elements take no part; only vectors as long as the query are compared.
    Repeated rows count once.

    Vectors are indexed in blocks, which meet the queries in blocks.  Each
    meeting returns at most ``k`` rows per query.
    """
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", F.col("vector").cast("array<long>").alias("vector"), F.size("vector").alias("dim"))
        return df.where("vec_id is not null and dim > 0 and not exists(vector, x -> x is null)").distinct()

    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
        parts = df.groupBy("dim").agg(F.ceil(F.count("*") / size).alias("parts"))
        return df.join(parts, "dim").withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)")), parts

    indexed, index_parts = blocks(usable(vectors), BLOCK_VECTORS)
    asked, query_parts = blocks(usable(queries), BLOCK_QUERIES)

    def meet(df: DataFrame, others: DataFrame, is_query: bool) -> DataFrame:
        others = others.select("dim", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
        own, other = ("other", "part") if is_query else ("part", "other")
        return df.join(others, "dim").select(
            "dim", F.col(own).alias("i"), F.col(other).alias("j"), F.lit(is_query).alias("is_query"), "vec_id", "vector"
        )

    def search(rows: pa.Table) -> pa.Table:
        ids = rows.column("vec_id").to_numpy()
        matrix = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        query = rows.column("is_query").to_numpy()
        out: list[tuple[int, int, int]] = []
        if (~query).any():
            index = ImpactIndex(ids[~query], matrix[~query])
            for own, q in zip(ids[query].tolist(), matrix[query], strict=True):
                found, scores = index.search(q, own, k)
                out += zip([own] * len(found), found.tolist(), scores.tolist(), strict=True)
        a, b, c = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.int64())})

    met = meet(indexed, query_parts, False).union(meet(asked, index_parts, True))
    # A fixed number of partitions: the rows are few bytes but much work, so they must not be put together.
    met = met.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "dim", "i", "j")
    found = met.groupBy("dim", "i", "j").applyInArrow(search, "query_id long, vec_id long, score long")
    # A query has k rows from each block; aggregates keep the best of them.
    best = F.expr(f"slice(array_sort(collect_list(struct(-score as s, vec_id))), 1, {int(k)})")
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "x"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", (-F.col("x.s")).alias("score"))


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """Embeddings as integers, floor(256 x); those with a null or non-finite element go."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return embeddings.where(finite).select("vec_id", scaled.alias("vector"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for each one whose id is divisible by 50."""
    vectors = scaled_vectors(table(spark, root, "embeddings"))
    return nearest_vectors(spark, vectors, vectors.where("vec_id % 50 = 0"))
