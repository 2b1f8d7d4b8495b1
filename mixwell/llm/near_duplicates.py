"""Groups of near-duplicate documents: an exact Jaccard join on word n-grams.

The join is a T-occurrence search: which indexed documents occur in at least T
of the inverted lists of a document's shingles?  The short lists are merged
with a heap that skips ahead.  The long ones (shared passages, common origins)
are never merged, only probed: they tell which documents can still reach T.

Spark deals the search out.  Documents with equal shingle sets count once.
Min-hash keys bring together every two documents that can reach the
similarity, and each document is first searched against the smallest document
of its keys.  That settles groups of copies with one link each.  Where a key
still holds documents of different groups, these are searched against all
others with that key, in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.llm.components import connected_components
from mixwell.llm.words import column_hashes, mix, row_windows, slices, window_hashes
from mixwell.session import fresh_folder, ship_package
from mixwell.sources.tables import table

#: Each key joins ROWS min-hashes; two sets of similarity 0.75 share none of the keys
#: once in 4 * 10**7 pairs, and two of similarity 0.8 once in 10**10.
KEYS, ROWS = 32, 3
#: Documents indexed, and documents searched, in one block.
BLOCK_DOCS = 1024

_SEEDS = mix(np.arange(1, 2 * KEYS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams.

    Letters A-Z count as a-z.  A text with fewer words is one single shingle.
    """
    words, offsets = column_hashes(column, lower=True)
    windows = window_hashes(words, width)
    out = []
    for i, j in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        if j - i >= width:
            out.append(np.unique(windows[i : j - width + 1]))
        else:
            out.append(window_hashes(words[i:j], j - i) if j > i else windows[:0])
    return out


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit digest of the set and the min-hash keys of each document."""
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column(1), width)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        full = np.flatnonzero(sizes)
        keys = np.zeros((len(sets), KEYS), dtype=np.uint64)
        digest = np.zeros((2, len(sets)), dtype=np.uint64)
        if len(full):
            joined = np.concatenate([sets[k] for k in full])
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            for k in range(2):
                digest[k, full] = np.add.reduceat(mix(joined ^ _SEEDS[k]), starts)
            for k in range(KEYS * ROWS):
                least = np.minimum.reduceat((joined ^ _SEEDS[2 * k]) * _SEEDS[2 * k + 1], starts)
                keys[full, k // ROWS] = mix(keys[full, k // ROWS] + least + np.uint64(k))
        flat = pa.array(keys.reshape(-1).view(np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * KEYS), flat)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest), lists],
            ["doc_id", "n_shingles", "high", "low", "keys"],
        )


class ShingleIndex:
    """Inverted lists over a block of documents."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        codes = np.concatenate(sets)
        order = np.argsort(codes, kind="stable")
        codes, self.owners = codes[order], np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]) != 0)
        self.last = np.append(self.first[1:], len(codes))
        self.codes = codes[self.first]
        self.long = self.last - self.first > max(16, len(sets) // 32)

    def search(self, queries: list[np.ndarray], percent: int) -> Iterator[tuple[int, list[int]]]:
        """For each searched set, the documents whose similarity reaches ``percent``."""
        sizes = np.array([len(q) for q in queries])
        codes, asker = np.concatenate(queries), np.repeat(np.arange(len(queries)), sizes)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        at, asker = at[known], asker[known]
        is_long = self.long[at]
        seen = self._probe_long(at[is_long], asker[is_long], len(queries))
        at, asker = at[~is_long], asker[~is_long]
        cuts = np.searchsorted(asker, np.arange(len(queries) + 1))
        # The overlap that two sets of these sizes need: |a & b| >= t * |a | b|.
        missing = -(-percent * (sizes[:, None] + self.sizes[None, :]) // (100 + percent)) - seen
        for q in np.flatnonzero((missing <= np.diff(cuts)[:, None]).any(axis=1)).tolist():
            found = np.flatnonzero(missing[q] <= 0).tolist()
            short = [self.owners[self.first[k] : self.last[k]].tolist() for k in at[cuts[q] : cuts[q + 1]]]
            least = max(1, int(missing[q].min()))
            found += [d for d, n in _merge_skip(short, least) if 0 < missing[q, d] <= n]
            yield q, found

    def _probe_long(self, at: np.ndarray, asker: np.ndarray, n: int) -> np.ndarray:
        """In how many of its long lists each searched set meets each document.

        The lists are laid out as bitmaps and probed for all sets at once, some
        thousand lists at a time.
        """
        seen = np.zeros((n, len(self.sizes)), dtype=np.float32)
        lists, column = np.unique(at, return_inverse=True)
        for i in range(0, len(lists), 2048):
            part = lists[i : i + 2048]
            bits = np.zeros((len(part), len(self.sizes)), dtype=np.float32)
            for k, j in enumerate(part.tolist()):
                bits[k, self.owners[self.first[j] : self.last[j]]] = 1
            asked = np.zeros((n, len(part)), dtype=np.float32)
            here = (column >= i) & (column < i + 2048)
            asked[asker[here], column[here] - i] = 1
            seen += asked @ bits
        return seen.astype(np.int64)


def _merge_skip(lists: list[list[int]], least: int) -> Iterator[tuple[int, int]]:
    """Numbers in at least ``least`` of the sorted lists, with their counts."""
    heap = [(postings[0], k, 0) for k, postings in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) >= least:
        top, popped = heap[0][0], []
        while heap and heap[0][0] == top:
            popped.append(heapq.heappop(heap))
        if len(popped) >= least:
            yield top, len(popped)
            goal = top + 1
        else:
            # Numbers before the next frontier can't be in enough lists any more.
            while heap and len(popped) < least - 1:
                popped.append(heapq.heappop(heap))
            if not heap:
                return
            goal = heap[0][0]
        for _, k, i in popped:
            i = bisect_left(lists[k], goal, i)
            if i < len(lists[k]):
                heapq.heappush(heap, (lists[k][i], k, i))


def _search_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between searched and indexed documents, for rows sorted by block.

    Small blocks are searched together: what is found across them is a link too.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column(0).to_numpy()
        cuts = np.append(np.flatnonzero(np.diff(block)) + 1, len(block))
        at = 0
        if held and len(block) and held[-1].column(0)[-1].as_py() != block[0] and sum(map(len, held)) >= BLOCK_DOCS:
            yield _links(held, percent)
            held = []
        for cut in cuts.tolist():
            # The last run may go on in the next batch.
            if cut < len(block) and sum(map(len, held)) + cut - at >= BLOCK_DOCS:
                yield _links([*held, batch.slice(at, cut - at)], percent)
                held, at = [], cut
        held.append(batch.slice(at))
    if held:
        yield _links(held, percent)


def _links(rows: list[pa.RecordBatch], percent: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(rows)
    docs = table.column("doc_id").to_pylist()
    groups = table.column("group").to_pylist()
    sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in table.column("shingles")]
    indexed = table.column("indexed").to_numpy()
    known, asked = np.flatnonzero(indexed).tolist(), np.flatnonzero(~indexed).tolist()
    found: set[tuple[int, int]] = set()
    if known and asked:
        for q, hits in ShingleIndex([sets[k] for k in known]).search([sets[k] for k in asked], percent):
            own, others = asked[q], [known[h] for h in hits]
            # One link to each other group is enough to join the groups.
            found |= {*{groups[h]: (docs[own], docs[h]) for h in others if groups[h] != groups[own]}.values()}
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Link documents whose shingle sets are similar and group what is linked.

    Two documents link when the Jaccard similarity of their sets of distinct
    ``width``-word shingles is at least ``percent`` hundredths.  Returns, for
    every document, ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links.  Null and empty texts and those without words
    have no shingles and link with nothing.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    ship_package(spark)
    folder = fresh_folder(spark, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    sketch_schema = "doc_id long, n_shingles long, high long, low long, keys array<long>"
    sketches = saved(docs.mapInArrow(lambda b: _sketch(b, width), sketch_schema), "sketches")
    distinct = sketches.where("n_shingles > 0").groupBy("high", "low")
    distinct = saved(distinct.agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")), "distinct")

    keyed = distinct.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    shared = shared.where("centre < last").select("key", "centre")
    members = saved(keyed.join(shared, "key"), "members")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    wanted = members.select("doc_id").distinct()
    sets = saved(docs.join(wanted, "doc_id", "left_semi").mapInArrow(shingles, "doc_id long, shingles binary"), "sets")

    def search(places: DataFrame) -> DataFrame:
        """Search the blocks that ``places`` (block, doc_id, group, indexed) describes."""
        return (
            places.join(sets, "doc_id")
            .select("block", "doc_id", "group", "indexed", "shingles")
            .repartition("block")
            .sortWithinPartitions("block")
            .mapInArrow(lambda rows: _search_blocks(rows, percent), "a long, b long")
        )

    # First each document against the smallest one of its keys.
    pairs = members.where("doc_id <> centre").select("doc_id", "centre").distinct()
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)))
    sizes = pairs.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("parts"))
    pairs = pairs.join(sizes, "centre").withColumn("block", F.xxhash64("centre", F.expr("part % parts")))
    places = pairs.select("block", "doc_id", F.col("doc_id").alias("group"), F.lit(False).alias("indexed")).union(
        pairs.select("block", F.col("centre").alias("doc_id"), F.col("centre").alias("group"), F.lit(True)).distinct()
    )
    links = saved(search(places), "centre_links")

    # Then, where a key still joins several groups, all but the group of its
    # smallest document against everything with that key.
    group = links.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("group"))
    grouped = members.join(group, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    open_keys = grouped.groupBy("key").agg(
        F.min(F.struct("doc_id", "group"))["group"].alias("main"),
        F.count("*").alias("n"),
        F.max("group").alias("last"),
        F.min("group").alias("first"),
        F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"),
    )
    open_keys = open_keys.where("first < last").groupBy("who", "n").agg(F.min(F.struct("key", "main")).alias("k"))
    open_keys = open_keys.select("k.key", "k.main", F.ceil(F.col("n") / BLOCK_DOCS).alias("parts"))
    rest = grouped.join(open_keys, "key").select(
        "key",
        "doc_id",
        "group",
        "parts",
        F.expr("group <> main").alias("searched"),
        F.expr("pmod(xxhash64(doc_id), parts)").alias("part"),
    )
    every = F.explode(F.expr("sequence(0, parts - 1)")).alias("other")
    searched = rest.where("searched").select("key", "doc_id", "group", "part", every)
    places = searched.select(F.xxhash64("key", "part", "other").alias("block"), "doc_id", "group", F.lit(False).alias("indexed"))
    places = places.union(
        rest.select("key", "doc_id", "group", "part", every).select(
            F.xxhash64("key", "other", "part").alias("block"), "doc_id", "group", F.lit(True)
        )
    )
    links = links.union(saved(search(places), "other_links"))

    components = connected_components(links).withColumnRenamed("node", "first_id")
    first = distinct_ids(sketches).join(components, "first_id", "left")
    return (
        sketches.select("doc_id", "n_shingles", "high", "low")
        .join(first, ["high", "low"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def distinct_ids(sketches: DataFrame) -> DataFrame:
    """The smallest document of every non-empty shingle set."""
    return sketches.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("first_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``: five-word shingles, similarity 0.75."""
    return near_duplicates(spark, table(spark, root, "documents"))
