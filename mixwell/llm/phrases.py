"""Collocations: phrases whose words occur together far more often than apart.

Phrases are mined as relations of occurrences.  A relation holds, for each chunk of
text, which frequent phrase starts at which place; places are in text order, and
pieces are separated by empty ones.  Merging a relation with itself at adjacent
places gives the occurrences of phrases one word longer.  These are counted over
all chunks, and occurrences of rare ones are dropped before the next extension.
A chunk only learns which of its own phrases are frequent, so no task and no
broadcast ever holds the phrases of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwell.llm.words import LOWER, slices, text_bytes
from mixwell.session import Scratch, ship_package
from mixwell.sources.tables import table

#: Bytes of text in a chunk; a longer text is a chunk by itself.
CHUNK_BYTES = 20 << 20
#: Chunks that a task may number, and bits for the phrases of a chunk.
CHUNKS_PER_TASK, CODE_BITS = 1 << 12, 30
#: Rows of counts that a task hands on at a time.
COUNTS_PER_BATCH = 100_000
#: Twice the score of a phrase whose parts never occur apart.
SCALE = 2_000_000

#: Bytes that end a piece, and those that only end a word.
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_SEPARATOR = _BREAK.copy()
_SEPARATOR[list(b" \t")] = True


def _places(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-case words of some texts, the text and the place of each.

    Places count words; a new piece or text skips one.
    """
    data, bounds = text_bytes(text)
    inside = ~_SEPARATOR[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = ~inside[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(inside & edge[:-1])
    edge[1:-1] = ~inside[1:]
    edge[bounds] = True
    lengths = np.flatnonzero(inside & edge[1:]) + 1 - starts
    # Without the separators, words follow each other directly.
    letters = LOWER[data[inside]]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    owner = np.searchsorted(bounds, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(_BREAK[data]), starts)
    new = (np.diff(piece) > 0) | (np.diff(owner) > 0)
    return words, owner, np.arange(len(starts)) + np.concatenate([[0], np.cumsum(new)])[: len(starts)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of single words.

    A row is a ``chunk``: the number of its ``places``, the code at each (-1: none)
    and the ``groups`` that the codes stand for.
    """
    context = TaskContext.get()
    number = context.partitionId() * CHUNKS_PER_TASK if context else 0

    def relation(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        nonlocal number
        together = pa.Table.from_batches(rows).combine_chunks()
        words, owner, place = _places(together.column("text").combine_chunks() if together.num_rows else pa.array([], pa.string()))
        langs = together.column("lang").combine_chunks().dictionary_encode()
        coded = words.dictionary_encode()
        key = langs.indices.to_numpy()[owner].astype(np.int64) << 32 | coded.indices.to_numpy()
        group = pa.array(key).dictionary_encode()
        code, keys = group.indices.to_numpy(), group.dictionary.to_numpy()
        codes = np.full(int(place[-1]) + 1 if len(place) else 0, -1, dtype=np.int32)
        codes[place] = code
        groups = pa.StructArray.from_arrays(
            [
                langs.dictionary.take(pa.array(keys >> 32)).cast(pa.string()),
                coded.dictionary.take(pa.array(keys & 0xFFFFFFFF)).cast(pa.string()),
                pa.array(np.bincount(code, minlength=len(keys))),
            ],
            names=["lang", "word", "n"],
        )
        number += 1
        return _row(number - 1, codes, groups)

    waiting: list[pa.RecordBatch] = []
    size = 0
    for part in slices(batches, "text"):
        n = int(text_bytes(part.column("text"))[1][-1])
        if waiting and size + n > CHUNK_BYTES:
            yield relation(waiting)
            waiting, size = [], 0
        waiting.append(part)
        size += n
    if waiting:
        yield relation(waiting)


def _packed(codes: np.ndarray) -> bytes:
    """Codes as compressed bytes, first bytes first: most codes are small."""
    return pa.compress(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    raw = pa.decompress(packed, decompressed_size=4 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, n).T).view("<i4").reshape(n)


def _row(chunk: int, codes: np.ndarray, groups: pa.Array) -> pa.RecordBatch:
    """A chunk's row of a relation."""
    columns = [
        pa.array([chunk]),
        pa.array([len(codes)]),
        pa.array([_packed(codes)]),
        pa.ListArray.from_arrays(pa.array([0, len(groups)], pa.int32()), groups),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["chunk", "places", "codes", "groups"])


def _extended(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge of a relation with itself at adjacent places.

    Returns the places where a longer phrase starts, and the two phrases it joins
    there as ``left << 32 | right``.
    """
    at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    pairs = codes[at].astype(np.int64)
    pairs <<= 32
    pairs |= codes[at + 1]
    return at, pairs


def _rows(batches: Iterator[pa.RecordBatch], *lists: str) -> Iterator[tuple[np.ndarray, ...]]:
    """Number, codes and some lists of each chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            chunk, places, codes = (batch.column(name)[i].as_py() for name in ("chunk", "places", "codes"))
            yield chunk, _unpacked(codes, places), *(batch.column(n)[i].values.to_numpy() for n in lists)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each longer phrase of a chunk occurs there.

    The phrases come sorted, and their codes number them in this order.
    """
    for chunk, codes, groups in _rows(batches, "groups"):
        pairs, n = np.unique(_extended(codes)[1], return_counts=True)
        for k in range(0, len(pairs), COUNTS_PER_BATCH):
            part = pairs[k : k + COUNTS_PER_BATCH]
            columns = {
                "here": (chunk << CODE_BITS) + np.arange(k, k + len(part)),
                "left": groups[part >> 32],
                "right": groups[part & 0xFFFFFFFF],
                "n": n[k : k + COUNTS_PER_BATCH],
            }
            yield pa.RecordBatch.from_pydict(columns)


def _keep(first: bool):
    """Occurrences of the frequent phrases of a chunk, which get new codes in the order of their groups."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, codes, kept, groups in _rows(batches, "kept", "kept_groups"):
            order = np.argsort(kept)
            at, found = (np.flatnonzero(codes >= 0), codes[codes >= 0]) if first else _extended(codes)
            frequent = kept[order] if first else np.unique(found)[kept[order]]
            nearest = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
            same = frequent[nearest] == found
            new = np.empty(len(order), dtype=np.int32)
            by_group = np.argsort(groups[order])
            new[by_group] = np.arange(len(order))
            out = np.full(len(codes), -1, dtype=np.int32)
            out[at[same]] = new[nearest[same]]
            yield _row(chunk, out, pa.array(groups[order][by_group]))

    return keep


RELATION = "chunk long, places long, codes binary, groups array<long>"


def frequent_phrases(spark: SparkSession, docs: DataFrame, support: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``support`` times in a language.

    Returns the phrases (``lang``, ``phrase``, ``size`` in words, ``a`` occurrences)
    and ``lang``, ``n``, the number of all its words.  See :func:`collocations`.
    """
    ship_package(spark)
    scratch = Scratch(spark, "phrases")
    stored = scratch.store

    def frequent(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        """Which phrases of which chunk are frequent.

        ``here`` is a chunk and a code in it.  All chunks name a phrase by the
        smallest ``here`` it has, its ``group``; that row also holds the keys.
        """
        same = Window.partitionBy(*keys)
        counts = counts.withColumn("a", F.sum("n").over(same)).withColumn("group", F.min("here").over(same))
        own = [F.when(F.col("here") == F.col("group"), F.col(k)).alias(k) for k in keys]
        return stored(counts.where(F.col("a") >= support).select("here", "group", "a", *own), name)

    def semi_join(relation: DataFrame, kept: DataFrame, name: str) -> DataFrame:
        # One row for each chunk; what it gathers is at most what the chunk holds.
        code = F.col("here").bitwiseAND((1 << CODE_BITS) - 1).cast("int")
        own = kept.groupBy(F.shiftright("here", CODE_BITS).alias("chunk")).agg(F.collect_list(F.struct(code.alias("code"), "group")).alias("k"))
        own = own.select("chunk", F.col("k.code").alias("kept"), F.col("k.group").alias("kept_groups"))
        joined = relation.drop("groups").join(own, "chunk")
        return stored(joined.mapInArrow(_keep(name == "relation1"), RELATION), name)

    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    schema = "chunk long, places long, codes binary, groups array<struct<lang: string, word: string, n: long>>"
    relation = stored(texts.mapInArrow(_chunks, schema), "words")
    words = relation.select("chunk", F.posexplode("groups").alias("code", "g"))
    counts = words.select((F.shiftleft("chunk", CODE_BITS) + F.col("code")).alias("here"), "g.*")
    totals = stored(counts.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    kept = frequent(counts, ["lang", "word"], "frequent1")
    single = kept.where("here = group").select("group", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a")
    found = [stored(single, "phrases1")]
    for size in range(2, longest + 1):
        relation = semi_join(relation, kept, f"relation{size - 1}")
        # The next relation is stored; what it was made from is not read again.
        scratch.drop("words", f"relation{size - 2}", f"frequent{size - 1}")
        counts = relation.mapInArrow(_count, "here long, left long, right long, n long")
        kept = frequent(counts, ["left", "right"], f"frequent{size}")
        left = found[-1].select(F.col("group").alias("left"), "lang", "phrase")
        right = found[-1].select(F.col("group").alias("right"), "last")
        longer = kept.where("here = group").select("group", "left", "right", "a").join(left, "left").join(right, "right")
        found.append(stored(longer.select("group", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a"), f"phrases{size}"))
    sized = [f.select("lang", "phrase", F.lit(k + 1).alias("size"), "a") for k, f in enumerate(found)]
    return reduce(DataFrame.union, sized), totals


def _part(first: str, n: str) -> F.Column:
    return F.array_join(F.expr(f"slice(words, {first}, {n})"), " ")


def collocations(
    spark: SparkSession, docs: DataFrame, support: int = 30, longest: int = 4, percent: int = 80
) -> DataFrame:
    """Phrases of two to ``longest`` words, scored by how firmly their words hold together.

    Texts are lower-cased (A-Z only) and split at ``. , ; : ! ?`` and line ends into
    pieces, and these at spaces and tabs into words.  A phrase with ``a``
    occurrences, cut in two parts that occur ``l`` and ``r`` times by themselves,
    scores floor(2,000,000 a / (l + r)): a million if the parts never occur apart.
    The weakest cut counts, of equally weak ones the first.  Phrases that occur
    fewer than ``support`` times in their language are left out, and so are those
    of whose occurrences at least ``percent`` hundredths lie in one longer phrase.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``.  Null and empty texts have no words, a null language
    is ``und``, and repeated rows count each time.
    """
    found, totals = frequent_phrases(spark, docs, support, longest)
    longer = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    cut = longer.select("lang", "phrase", "a", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _part("1", "k").alias("head"), _part("k + 1", "size - k").alias("tail"))
    cut = cut.join(found.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
    cut = cut.join(found.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
    score = F.expr(f"cast({SCALE} as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest)

    inner = longer.where("size > 2").withColumn("n_words", F.explode(F.expr("sequence(2, size - 1)")))
    inner = inner.withColumn("start", F.explode(F.expr("sequence(1, size - n_words + 1)")))
    inner = inner.select("lang", _part("start", "n_words").alias("phrase"), "a")
    inside = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    scored = scored.join(inside, ["lang", "phrase"], "left")
    own = F.expr(f"within is null or 100 * cast(within as decimal(19,0)) < {int(percent)} * cast(a as decimal(19,0))")
    return scored.where(own).join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str, top: int = 2000) -> DataFrame:
    """The ``top`` firmest phrases of every language in ``documents``."""
    scored = collocations(spark, table(spark, root, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
