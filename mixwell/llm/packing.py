"""Packing of tokenised documents into training sequences of fixed length.

Best-fit decreasing: documents longer than a sequence are first cut into full
ones.  What is left is placed by falling length, each piece into the open
sequence with the least room that still holds it.  A segment tree over the room
left finds that sequence in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.llm.tokens import encoder, tokenizer_file, with_end
from mixwell.llm.words import slices
from mixwell.session import ship_package
from mixwell.sources.tables import table

#: Pieces that are packed together; more only take more memory.
PIECES = 200_000

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


class RoomTree:
    """Open sequences by the room they have left."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        k = room + self.leaves
        while k:
            self.filled[k] += by
            k >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The room and number of the tightest sequence that has ``need`` left."""
        k = need + self.leaves
        while not self.filled[k]:
            while k & 1:  # a right child: nothing larger below its parent
                k >>= 1
            if not k:
                return None
            k += 1
        while k < self.leaves:
            k *= 2
            k += not self.filled[k]
        room = k - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece of at most ``size``."""
    tree, sequences = RoomTree(size), 0
    where, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        room, where[k] = tree.take(length) or (size, sequences)
        sequences += room == size
        offset[k] = size - room
        if room > length:
            tree.add(room - length, int(where[k]))
    return where, offset


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 1, with_ids: bool = True
) -> DataFrame:
    """Cut and pack the token ids of ``docs`` into sequences of up to ``size`` ids.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor
    has.  Each text's ids are followed by ``end``; a null or empty text is just
    that.  Returns a row per piece: ``doc_id``, ``start`` and ``length`` in the
    document, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` there and
    ``ids`` (null without ``with_ids``).  Pieces of a sequence join without gaps.

    Every partition packs its own documents, so nothing is shuffled, and a task
    that runs again gives the same sequences.  Repeated rows are packed each.
    """
    ship_package(spark)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, keep_space=True).encode
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple] = []

        def rows(pieces: list[tuple], where: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
            docs, starts, parts, totals = zip(*pieces, strict=True)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(docs, pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array([len(p) // 4 if with_ids else p[0] for p in parts], pa.int64()),
                    pa.array([zlib.crc32(p) if with_ids else p[1] for p in parts], pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array(where),
                    pa.array(offset),
                    pa.array([np.frombuffer(p, dtype=np.int32) if with_ids else None for p in parts], pa.list_(pa.int32())),
                ],
                [c.split()[0] for c in SCHEMA.split(", ")],
            )

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([len(p[2]) // 4 if with_ids else p[2][0] for p in held])
            where, offset = best_fit(lengths, size)
            done = rows(held, where + sequence, offset)
            sequence += int(where.max()) + 1
            held.clear()
            return done

        for batch in slices(batches, "text"):
            ids, bounds = with_end(*encode(batch.column(1)), end)
            full = []
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds.tolist(), bounds[1:].tolist(), strict=False):
                for i in range(a, b, size):
                    part = ids[i : min(i + size, b)]
                    data = part.tobytes() if with_ids else (len(part), zlib.crc32(part.tobytes()))
                    (full if len(part) == size else held).append((doc, i - a, data, b - a))
            if full:
                yield rows(full, sequence + np.arange(len(full)), np.zeros(len(full), dtype=np.int64))
                sequence += len(full)
            if len(held) >= PIECES:
                yield packed()
        if held:
            yield packed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every row of ``documents`` go in sequences of 2048."""
    docs = table(spark, root, "documents")
    return pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False).drop("ids")
