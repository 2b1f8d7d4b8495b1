"""Removal of long word sequences that occur more than once in the corpus.

Fixed-block anchors: every document is cut into non-overlapping blocks of
half a window, and all rolling runs of that length are looked up among the
blocks of the whole corpus.  A repeated window always holds a whole block of
its own document, so both of its occurrences get a hit.  Hits are then
extended: the full windows around them are compared across the corpus, and
overlapping equal windows join to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.llm import packs as P
from mixwell.llm.words import column_hashes, row_windows, window_hashes
from mixwell.sources.tables import table


def remove_repeats(spark: SparkSession, docs: DataFrame, width: int = 35) -> DataFrame:
    """Drop every word that lies in a repeated run of ``width`` words.

    A window counts as repeated when the same word sequence starts anywhere
    else, in the same document or another; all windows are judged on the
    texts as given, so every occurrence goes.  Words are compared unchanged.

    Returns ``doc_id``, ``text`` (kept words joined by one space), ``n_words``
    and ``n_removed``.  A null or empty text, or one of separators only, has no
    words and an empty text.  Other columns are ignored.
    """
    anchor = (width + 1) // 2
    packs = P.write_packs(spark, docs, "substring_dedup")
    buckets = P.bucket_count(packs)

    def anchors(pack: P.Pack, _: dict) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = column_hashes(pack.column())
        codes = P.shorten(window_hashes(words, anchor), buckets)
        if not len(codes):
            return codes, np.zeros(0, dtype=np.uint8)
        position = np.arange(len(codes)) - np.repeat(offsets[:-1], np.diff(offsets))[: len(codes)]
        inside = row_windows(offsets, anchor)
        block = ((position % anchor == 0) & inside).astype(np.uint64)
        # The lowest bits of a shortened code are free: one of them marks a block.
        marked = np.sort((codes | block)[inside])
        plain = marked >> np.uint64(1) << np.uint64(1)
        first = np.flatnonzero(np.diff(plain, prepend=~plain[:1]) != 0)
        last = np.append(first[1:], len(plain)) - 1
        return plain[first], (marked[last] & np.uint64(1)) + np.uint64(2) * (last > first)

    def shared_blocks(codes: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(codes, kind="stable")
        codes, flags = codes[order], flags[order]
        first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]) != 0)
        flags = np.bitwise_or.reduceat(flags, first)
        seen = np.diff(np.append(first, len(codes)))
        known = codes[first[((flags & 1) == 1) & ((seen > 1) | (flags >= 2))]]
        return known, np.zeros(len(known))

    def windows(pack: P.Pack, others: dict) -> tuple[np.ndarray, np.ndarray]:
        known, _ = P.replies_of(others)
        words, offsets = column_hashes(pack.column())
        codes = P.shorten(window_hashes(words, anchor), buckets) if len(known) else words[:0]
        hits = np.concatenate([[0], np.cumsum(P.contains(known, codes))])
        whole = window_hashes(words, width) if len(known) else words[:0]
        near = hits[width - anchor + 1 :][: len(whole)] > hits[: len(whole)]
        codes, counts = np.unique(whole[near & row_windows(offsets, width)[: len(whole)]], return_counts=True)
        return codes, np.minimum(counts, 2)

    def repeated(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, where = np.unique(codes, return_inverse=True)
        known = known[np.bincount(where, weights=counts) > 1]
        return known, np.zeros(len(known))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack, others in P.read_packs(batches):
            known, _ = P.replies_of(others)
            words, offsets = column_hashes(pack.column())
            gone = np.zeros(len(words), dtype=bool)
            if len(known):
                hit = P.contains(known, window_hashes(words, width)) & row_windows(offsets, width)
                change = np.zeros(len(words) + 1, dtype=np.int32)
                start = np.flatnonzero(hit)
                change[start] += 1
                change[start + width] -= 1
                gone = np.cumsum(change[:-1]) > 0
            texts = []
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets])
            for k in range(len(pack.doc_ids)):
                row = pack.text(k).split()
                if removed[k]:
                    row = [w for w, x in zip(row, gone[offsets[k] : offsets[k + 1]].tolist(), strict=True) if not x]
                texts.append(b" ".join(row))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(pack.doc_ids),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(np.diff(offsets).astype(np.int64)),
                    pa.array(removed.astype(np.int64)),
                ],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    blocks = P.by_pack(P.ask(packs, buckets, anchors, shared_blocks, extra="u1", short=True))
    found = P.by_pack(P.ask(packs.join(blocks, "pack"), buckets, windows, repeated, extra="u1"))
    return packs.join(found, "pack", "left").mapInArrow(keep, "doc_id long, text string, n_words long, n_removed long")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is repeated text, with a digest of what is left.

    Reads ``documents``; windows are 35 words long.
    """
    kept = remove_repeats(spark, table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
