"""Hard negatives by inner product: vectors of another label that score almost like the positives.

Vectors meet the anchors in slices of bounded size.  A slice is cut into buckets
of similar length.  In a bucket every coordinate has its own sorted list of the
normalised values.  A score of at least some floor confines the angle between an
anchor and a vector, and so each coordinate to a range.  The ranges of the
anchor's largest coordinates are looked up in their lists and intersected; only
what is left is scored, exactly.  The floor rises with every bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwell.session import ship_package
from mixwell.sources.tables import table

#: Vectors and anchors that meet in one task, and vectors in a bucket.
SLICE, BUCKET = 8192, 1024
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: Slack of the ranges for rounding, in radians.
SLACK = 1e-6


class Bucket:
    """Integer vectors of similar length, with one sorted list for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.longest = ids, labels, float(lengths.max(initial=0.0))
        self.every = np.arange(len(ids))
        # Doubles hold these sums exactly below 2**53; larger ones take Python's integers.
        largest = float(np.abs(vectors.astype(np.float64)).max(initial=0.0))
        self.exact = largest * largest * max(vectors.shape[1], 1) < 2**53
        self.vectors = vectors.astype(np.float64 if self.exact else object)
        self.units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, length: float, floor: float) -> np.ndarray:
        """Rows that may score ``floor`` or more with the anchor."""
        if floor <= 0:
            return self.every
        reach = floor / max(length * self.longest, 1e-300)
        if reach > 1 + SLACK:
            return self.every[:0]
        spread = np.arccos(min(reach, 1.0)) + SLACK
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angle = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.where(angle + spread < np.pi, np.cos(np.minimum(angle + spread, np.pi)), -1) - SLACK
        high = np.where(angle > spread, np.cos(np.maximum(angle - spread, 0)), 1) + SLACK
        spans = [
            (np.searchsorted(self.sorted[:, d], a), np.searchsorted(self.sorted[:, d], b, side="right"))
            for d, a, b in zip(focus, low, high, strict=True)
        ]
        first = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        if spans[first][1] - spans[first][0] == len(self.ids):
            return self.every
        rows = self.order[slice(*spans[first]), focus[first]]
        values = self.units[np.ix_(rows, focus)]
        return rows[((values >= low) & (values <= high)).all(axis=1)]

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products of some rows with the anchor."""
        vectors = self.vectors if rows is self.every else self.vectors[rows]
        if self.exact and float(np.abs(anchor).max(initial=0)) * self.longest * len(anchor) < 2**53:
            return (vectors @ anchor.astype(np.float64)).astype(np.int64)
        return (vectors.astype(object) @ anchor.astype(object)).astype(np.int64)


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """The vectors in buckets of falling length."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return [
        Bucket(ids[part], labels[part], vectors[part], lengths[part])
        for part in (order[k : k + BUCKET] for k in range(0, len(order), BUCKET))
    ]


class Best:
    """The ``k`` highest scores so far within limits; ties go to the smaller id."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> float:
        """What a new row must score to be among the best."""
        return max(self.low, float(self.scores[-1])) if len(self.scores) == self.k else self.low

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.floor) & (scores <= self.high)
        if fits.any():
            ids, scores = np.append(self.ids, ids[fits]), np.append(self.scores, scores[fits])
            top = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[top], scores[top]


def usable(df: DataFrame) -> DataFrame:
    """Distinct rows that have an id, a label and a vector without nulls."""
    df = df.select("vec_id", "label", F.col("vector").cast("array<long>").alias("vector"))
    df = df.where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    return df.distinct().withColumn("dim", F.size("vector"))


def meet(vectors: DataFrame, anchors: DataFrame, keys: list[str]) -> DataFrame:
    """Anchors and vectors with equal ``keys``, dealt in slices ``i`` and ``j`` of bounded size.

    The sizes hold for any number of rows with one key.
    """

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count("*") / SLICE).cast("int").alias(name))

    vector_parts, anchor_parts = parts(vectors, "n_j"), parts(anchors, "n_i")
    counts = vector_parts.join(anchor_parts, keys)

    def dealt(df: DataFrame, own: str, other: str, is_anchor: bool) -> DataFrame:
        bounds = F.col("bounds") if is_anchor else F.lit(None).cast("array<long>")
        df = df.join(counts, keys).withColumn(own, F.expr(f"pmod(xxhash64(vec_id), n_{own})").cast("int"))
        df = df.withColumn(other, F.explode(F.expr(f"sequence(0, n_{other} - 1)")))
        return df.select(*keys, "i", "j", F.lit(is_anchor).alias("is_anchor"), "vec_id", "label", "vector", bounds.alias("bounds"))

    met = dealt(anchors, "i", "j", True).union(dealt(vectors, "j", "i", False))
    # A fixed number of partitions: the rows are few bytes but much work, so they must not be put together.
    return met.repartition(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "i", "j")


FOUND = "anchor_id long, nth int, vec_id long, score long"


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = rows.column("vector").combine_chunks().flatten().to_numpy()
    ids = rows.column("vec_id").to_numpy()
    return ids, rows.column("label").to_numpy(), values.reshape(len(ids), len(values) // max(len(ids), 1))


def _search(rows: pa.Table, make, same_label: bool) -> pa.Table:
    """What every anchor of a slice looks for, found among the slice's vectors."""
    is_anchor = rows.column("is_anchor")
    asked, indexed = rows.filter(is_anchor), rows.filter(pa.compute.invert(is_anchor))
    parts = buckets(*_arrays(indexed))
    out: list[tuple[np.ndarray, ...]] = []
    for own, label, anchor, bounds in zip(*_arrays(asked), asked.column("bounds").to_pylist(), strict=True):
        wanted: list[Best] = make(bounds)
        length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        for part in parts:
            floor = min(w.floor for w in wanted)
            near = part.candidates(anchor, length, floor)
            scores = part.scores(near, anchor)
            near, scores = near[scores >= floor], scores[scores >= floor]
            fits = ((part.labels[near] == label) == same_label) & (part.ids[near] != own)
            if fits.any():
                for w in wanted:
                    w.add(part.ids[near[fits]], scores[fits])
        for nth, w in enumerate(wanted):
            out.append((np.full(len(w.ids), own), np.full(len(w.ids), nth, np.int32), w.ids, w.scores))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, t) for t in (np.int64, np.int32, np.int64, np.int64)]
    return pa.table(dict(zip(("anchor_id", "nth", "vec_id", "score"), columns, strict=True)))


def hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The best-scoring wrong answers for every anchor and each of its positives.

    Both tables have ``vec_id``, ``label`` and ``vector``, an array of integers.  A
    score is the inner product with the anchor; higher ones come first, ties by
    smaller id.  An anchor's positives are its best rows of the same label.  Its
    negatives for a positive are the best rows of other labels that score from
    ``percent[0]`` to ``percent[1]`` hundredths of the positive.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or element take no part, only vectors of
    equal dimension meet, and repeated rows count once.  An anchor without
    positives, or a positive without negatives, gives no rows.
    """
    ship_package(spark)
    low, high = percent
    vectors, anchors = usable(vectors), usable(anchors)

    def find_positives(rows: pa.Table) -> pa.Table:
        return _search(rows, lambda bounds: [Best(positives)], True)

    def find_negatives(rows: pa.Table) -> pa.Table:
        return _search(rows, lambda bounds: [Best(negatives, low * p / 100, high * p / 100) for p in bounds], False)

    own = anchors.withColumn("bounds", F.lit(None).cast("array<long>"))
    found = meet(vectors, own, ["dim", "label"]).groupBy("dim", "label", "i", "j").applyInArrow(find_positives, FOUND)
    order = [F.desc("score"), F.col("vec_id")]
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))
    found = found.withColumn("at", rank).where(F.col("at") <= positives)
    # At most `positives` rows of an anchor are gathered here.
    best = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("at", "vec_id", "score"))).alias("positive")).checkpoint()

    asked = anchors.join(best, anchors.vec_id == best.anchor_id).withColumn("bounds", F.col("positive.score"))
    found = meet(vectors, asked, ["dim"]).groupBy("dim", "i", "j").applyInArrow(find_negatives, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "nth").orderBy(*order))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives).join(best, "anchor_id")
    positive = F.get("positive", F.col("nth"))
    return found.select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives from ``embeddings`` for each row whose id is divisible by 100.

    Components count as floor(256 x).  A seventh of the labels are moved on by one,
    so that some negatives lie as close as positives do.
    """
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    rows = table(spark, root, "embeddings").where(finite).where("label is not null")
    rows = rows.select(
        "vec_id",
        F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )
    return hard_negatives(spark, rows, rows.where("vec_id % 100 = 0"))
