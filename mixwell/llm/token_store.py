"""Token ids of a corpus in compressed files that can be searched.

A shard is a wavelet matrix: one plane of bits for each bit of an id, from the
highest down, where each plane sorts the ids by the bit before.  With counts of
the ones, any token can be read, counted up to a position or located without
unpacking the others.  A shard is one row of a Parquet table, so Spark writes
and reads the files on any storage, and a lost task is simply run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwell.llm.tokens import encoder, tokenizer_file, with_end
from mixwell.llm.words import slices
from mixwell.session import fresh_folder, ship_package
from mixwell.sources.tables import table

SHARD_SCHEMA = "part int, shard int, n_tokens long, doc_ids binary, sizes binary, zeros binary, planes binary"
#: Stands for a null ``doc_id`` in the files.
NO_ID = -(1 << 63)


class WaveletMatrix:
    """Bit planes of a sequence of non-negative integers, with rank and select."""

    def __init__(self, length: int, zeros: np.ndarray, planes: np.ndarray):
        self.length, self.zeros, self.planes = length, zeros, planes
        counts = np.bitwise_count(planes).astype(np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(counts, axis=1)], axis=1)

    @classmethod
    def build(cls, values: np.ndarray, bits: int = 16) -> WaveletMatrix:
        length = len(values)
        planes = np.zeros((bits, length // 64 + 1), dtype=np.uint64)
        zeros = np.zeros(bits, dtype=np.int64)
        for level in range(bits):
            ones = (values >> (bits - 1 - level) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[level].view(np.uint8)[: len(packed)] = packed
            zeros[level] = length - np.count_nonzero(ones)
            values = np.concatenate([values[~ones], values[ones]])
        return cls(length, zeros, planes)

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.zeros.tobytes(), zstandard.ZstdCompressor(level=1).compress(self.planes.tobytes())

    @classmethod
    def from_bytes(cls, length: int, zeros: bytes, planes: bytes) -> WaveletMatrix:
        counts = np.frombuffer(zeros, dtype=np.int64)
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(planes), dtype=np.uint64)
        return cls(length, counts, data.reshape(len(counts), -1))

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        low = self.planes[level][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[level][word] + np.bitwise_count(low)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at some positions."""
        out = np.zeros(len(at), dtype=np.int64)
        for level in range(len(self.planes)):
            bit = (self.planes[level][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._rank(level, at)
            at = np.where(bit, self.zeros[level] + ones, at - ones)
            out = out * 2 + bit
        return out

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value before ``end`` lie below the last plane."""
        edges = np.array([0, end])
        for level in range(len(self.planes)):
            ones = self._rank(level, edges)
            edges = self.zeros[level] + ones if value >> (len(self.planes) - 1 - level) & 1 else edges - ones
        return int(edges[0]), int(edges[1])

    def count(self, value: int, end: int | None = None) -> int:
        """How often a value occurs before ``end``."""
        first, last = self._range(value, self.length if end is None else end)
        return last - first

    def find(self, value: int) -> np.ndarray:
        """All positions of a value, by selecting its bits upwards."""
        at = np.arange(*self._range(value, self.length))
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level].view(np.uint8), bitorder="little", count=self.length)
            one = value >> (len(self.planes) - 1 - level) & 1
            at = np.flatnonzero(bits == one)[at - self.zeros[level] * one]
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, by undoing one plane after the other."""
        out = np.zeros(self.length, dtype=np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level].view(np.uint8), bitorder="little", count=self.length).view(bool)
            above = np.empty_like(out)
            above[~ones] = out[: self.zeros[level]]
            above[ones] = out[self.zeros[level] :] | np.uint32(1 << (len(self.planes) - 1 - level))
            out = above
        return out


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end: int = 2) -> None:
    """Encode ``docs`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a tokenizer file that every executor has, for a
    tokenizer that drops white space.  Each text's ids are followed by ``end``; a
    null or empty text is just that.  Documents are dealt out by ranges of ids,
    and each shard holds those of a few megabytes of text.  Rows without an id come
    first, and repeated rows are stored each.
    """
    ship_package(spark)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, keep_space=False).encode
        for k, batch in enumerate(slices(batches, "text")):
            ids, bounds = with_end(*encode(batch.column(1)), end)
            zeros, planes = WaveletMatrix.build(ids.astype(np.uint16)).to_bytes()
            row = {
                "part": TaskContext.get().partitionId(),
                "shard": k,
                "n_tokens": len(ids),
                "doc_ids": batch.column(0).to_numpy().tobytes(),
                "sizes": np.diff(bounds).tobytes(),
                "zeros": zeros,
                "planes": planes,
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in SHARD_SCHEMA.split(", "))])
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "none").parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it.  Shards are added up
    first within their file, then over the files.
    """
    ship_package(spark)
    stored = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = stored.select("part", "shard", F.sum("n_tokens").over(before.partitionBy("part").orderBy("shard")).alias("n"))
    starts = starts.join(parts, "part").select("part", "shard", (F.coalesce("n", F.lit(0)) + F.col("part_start")).alias("start"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(i)[k].as_py() for i, c in enumerate(batch.schema.names)}
                sizes = np.frombuffer(row["sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = WaveletMatrix.from_bytes(row["n_tokens"], row["zeros"], row["planes"]).values()
                checks = [zlib.crc32(ids[b - n : b]) for n, b in zip(sizes.tolist(), ends.tolist(), strict=True)]
                doc_ids = np.frombuffer(row["doc_ids"], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, mask=doc_ids == NO_ID),
                        pa.array(row["start"] + ends - sizes),
                        pa.array(sizes),
                        pa.array(checks, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return stored.join(starts, ["part", "shard"]).mapInArrow(
        rows, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of every row of ``documents`` and describe what the files hold."""
    folder = fresh_folder(spark, "token_store")
    write_tokens(spark, table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    return read_documents(spark, folder)
