"""Benchmark passages in training documents, found with spaced seeds.

A seed is the hash of some words of a short window; the other positions are
ignored, so a replaced word there changes nothing.  Seeds of the benchmark are
taken at every word, and so are those of the documents.  Where two agree, the
document is compared word by word with the whole benchmark item around the hit.

Everything is a built-in DataFrame function.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.session import fresh_folder
from mixwell.sources.tables import table

#: Word positions that a seed reads.  No position is in all masks, so that one
#: replaced word never hides an item, not even one of SPAN words.
MASKS = ((2, 6, 7, 8, 9), (0, 1, 3, 4, 9), (1, 2, 3, 5, 7))
SPAN = 10
#: Seeds that are broadcast at a time (24 bytes each); a larger benchmark takes several passes.
SEEDS_PER_PASS = 1_000_000


def _words(text: str) -> Column:
    """Lower-case words of a text, whatever separates them."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def _seeds() -> Column:
    """Hashes of the masked windows of ``codes``, each with its first position."""

    def at(i: Column) -> Column:
        return F.array(*(F.xxhash64(F.lit(k), *(F.get("codes", i + p) for p in m)) for k, m in enumerate(MASKS)))

    last = F.size("codes") - SPAN
    return F.when(last >= 0, F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), at)))


def _probes(df: DataFrame, key: str) -> DataFrame:
    """One row per seed: ``key``, ``seed`` and the word it starts at."""
    coded = df.select(key, F.transform(_words("text"), lambda w: F.xxhash64(w)).alias("codes"))
    seeds = coded.select(key, F.posexplode(_seeds()).alias("k", "seed"))
    return seeds.select(key, "seed", F.floor(F.col("k") / len(MASKS)).cast("int").alias("at"))


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, percent: int = 50) -> DataFrame:
    """Benchmark items that documents hold, wholly or in good part.

    A document leaks an item when, laid over each other at some offset, at
    least ``percent`` hundredths of the item's words agree.  Returns ``doc_id``,
    ``item_id``, ``start`` (word of the document where the item begins, negative
    if its beginning is missing), ``n_same`` and ``n_words`` of the item, for the
    best offset of each pair.

    A pair is compared if they share a seed.  Items of 15 words always do with up
    to three words replaced, and in 96 of 100 cases with four; shorter items and
    those with more replaced words may be missed more often, longer ones less.

    Null and empty texts match nothing, and neither do items of fewer than ten
    words, which ordinary text may hold by chance.  Items that occur several
    times in ``benchmark`` count once.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    folder = fresh_folder(spark, "decontamination")
    index = _probes(items, "item_id").withColumnRenamed("at", "item_at").distinct()
    index.write.parquet(folder)
    index = spark.read.schema(index.schema).parquet(folder)
    passes = max(1, -(-index.count() // SEEDS_PER_PASS))
    probes = _probes(docs, "doc_id")
    hits = [
        probes.join(F.broadcast(index.where(F.pmod("seed", F.lit(passes)) == k)), "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start"))
        .distinct()
        for k in range(passes)
    ]
    hits = reduce(DataFrame.union, hits).distinct()
    found = (
        docs.join(hits, "doc_id")
        .withColumn("words", _words("text"))
        .drop("text")
        .join(items.withColumn("item", _words("text")).drop("text"), "item_id")
    )
    same = F.size(F.filter(F.sequence(F.lit(0), F.size("item") - 1), lambda i: _at("words", i + F.col("start")) == F.get("item", i)))
    found = found.select("doc_id", "item_id", "start", same.alias("n_same"), F.size("item").alias("n_words"))
    best = F.max(F.struct("n_same", F.expr("-start"), "n_words")).alias("best")
    found = found.where(F.col("n_same") * 100 >= F.col("n_words") * percent).groupBy("doc_id", "item_id").agg(best)
    return found.select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("start"), F.col("best.n_same"), F.col("best.n_words")
    )


def _at(array: str, i: Column) -> Column:
    """The element at ``i``, or null outside the array."""
    return F.when(i >= 0, F.get(array, i))


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(find_leaks(spark, docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Which rows of ``documents`` hold which rows of ``benchmark``."""
    return find_leaks(spark, table(spark, root, "documents"), table(spark, root, "benchmark"))
