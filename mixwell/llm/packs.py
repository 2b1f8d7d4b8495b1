"""Documents in packs, and questions that packs ask of the whole corpus.

Several jobs need to know, for every word or window of every document, how
often it occurs in the corpus.  One row per occurrence would shuffle many
times the size of the text.  Here documents are first written to the shared
folder as packs: rows that hold a few megabytes of texts, compressed.  A pack
sends each distinct 64-bit code once, in sorted numpy arrays, one per hash
bucket.  A bucket joins the arrays of all packs and sends back only the codes
worth knowing.

A code that occurs in a third of all documents reaches its bucket once per
pack, not once per occurrence, and buckets are cut by the bits of a hash, so
no task gets more than its share.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.llm.words import slices, text_bytes
from mixwell.session import fresh_folder, ship_package

#: Bytes of text whose codes one bucket answers for, on average.
BUCKET_BYTES = 16 << 20

PACK_SCHEMA = "pack string, doc_ids binary, sizes binary, texts binary, n_bytes long"

Question = Callable[["Pack", dict], tuple[np.ndarray, np.ndarray]]
Answer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def write_packs(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """Write ``doc_id`` and ``text`` as packs to the shared folder and read them.

    A null text becomes an empty one.  Pack ids are random, but later steps
    read the written table, so a task that runs again after its executor is
    lost changes nothing.
    """
    ship_package(spark)
    folder = fresh_folder(spark, name)
    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack_rows, PACK_SCHEMA)
    packed.write.option("compression", "none").parquet(folder)
    return spark.read.schema(PACK_SCHEMA).parquet(folder)


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in slices(batches, "text"):
        raw, bounds = text_bytes(batch.column(1))
        row = {
            "pack": uuid.uuid4().hex,
            "doc_ids": batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes(),
            "sizes": np.diff(bounds).tobytes(),
            "texts": squeeze.compress(raw.tobytes()),
            "n_bytes": len(raw),
        }
        yield pa.RecordBatch.from_pylist([row])


class Pack:
    """One pack: document ids, and the bytes of their texts."""

    def __init__(self, pack: str, doc_ids: bytes, sizes: bytes, texts: bytes):
        self.id = pack
        self.doc_ids = np.frombuffer(doc_ids, dtype=np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(np.frombuffer(sizes, dtype=np.int64))])
        self.texts = zstandard.ZstdDecompressor().decompress(texts)

    def text(self, k: int) -> bytes:
        return self.texts[self.bounds[k] : self.bounds[k + 1]]

    def column(self) -> pa.Array:
        """The texts as a string column that shares the pack's bytes."""
        return pa.LargeStringArray.from_buffers(
            len(self.doc_ids), pa.py_buffer(self.bounds.tobytes()), pa.py_buffer(self.texts)
        )


def read_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Pack, dict]]:
    """Each row as a pack and its other columns."""
    own = ("pack", "doc_ids", "sizes", "texts")
    for batch in batches:
        others = [c for c in batch.schema.names if c not in own]
        for k in range(batch.num_rows):
            pack = Pack(*(batch.column(batch.schema.get_field_index(c))[k].as_py() for c in own))
            yield pack, {c: batch.column(batch.schema.get_field_index(c))[k].as_py() for c in others}


def bucket_count(packs: DataFrame) -> int:
    """A power of two that gives each bucket about ``BUCKET_BYTES`` of text."""
    total = packs.agg(F.sum("n_bytes")).first()[0] or 0
    return 1 << max(3, math.ceil(math.log2(max(1.0, total / BUCKET_BYTES))))


def shorten(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Codes cut to the bits that name the bucket and the next 32.

    Enough for a first filter whose hits are checked afterwards, at half the
    bytes.
    """
    low = np.uint64(32 - int(math.log2(buckets)))
    return codes >> low << low


def ask(
    packs: DataFrame,
    buckets: int,
    question: Question,
    answer: Answer,
    extra: str = "u4",
    short: bool = False,
    summary: Callable[[np.ndarray, np.ndarray], bytes] | None = None,
) -> DataFrame:
    """Send each pack's distinct codes to their buckets and return the answers.

    ``question`` gives a pack's sorted distinct codes (uint64) and a number of
    numpy type ``extra`` for each of them.  ``answer`` gets the codes of one
    bucket from all packs, with repeats, and these numbers.  It returns the
    sorted distinct codes worth sending back, with a float for each.  ``short``
    is for codes from :func:`shorten`.  Returns ``pack``, ``codes`` and ``extra``,
    for :func:`by_pack`.  With ``summary``, each bucket adds a row without a pack
    that holds what this function makes of its codes and numbers.
    """
    bits = int(math.log2(buckets))
    top, low = np.uint64(64 - bits), np.uint64(32 - bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, buckets, dtype=np.uint64) << top
        for pack, others in read_packs(batches):
            codes, numbers = question(pack, others)
            cuts = [0, *np.searchsorted(codes, edges).tolist(), len(codes)]
            rows = [
                {
                    "bucket": b,
                    "pack": pack.id,
                    "codes": ((codes[i:j] >> low).astype(np.uint32) if short else codes[i:j]).tobytes(),
                    "extra": numbers[i:j].astype(extra).tobytes(),
                }
                for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False))
                if j > i
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def reply(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        sent = [np.frombuffer(x.as_py(), dtype=np.uint32 if short else np.uint64) for x in table.column("codes")]
        if short:
            sent = [(x.astype(np.uint64) << low) | np.uint64(bucket << int(top)) for x in sent]
        numbers = np.concatenate([np.frombuffer(x.as_py(), dtype=extra) for x in table.column("extra")])
        joined = np.concatenate(sent)
        known, values = answer(joined, numbers)
        rows = [{"pack": None, "codes": None, "extra": summary(joined, numbers)}] if summary else []
        for name, own in zip(table.column("pack").to_pylist(), sent, strict=True):
            hit = np.flatnonzero(contains(known, own))
            if len(hit):
                found = values[np.searchsorted(known, own[hit])].astype(np.float32)
                rows.append({"pack": name, "codes": own[hit].tobytes(), "extra": found.tobytes()})
        return pa.Table.from_pylist(
            rows, pa.schema([("pack", pa.string()), ("codes", pa.binary()), ("extra", pa.binary())])
        )

    sent = packs.mapInArrow(send, "bucket long, pack string, codes binary, extra binary")
    return sent.groupBy("bucket").applyInArrow(reply, "pack string, codes binary, extra binary")


def by_pack(answers: DataFrame) -> DataFrame:
    """One row per pack that got answers: ``pack`` and ``replies``, for :func:`replies_of`."""
    answers = answers.where("pack is not null")
    return answers.groupBy("pack").agg(F.collect_list(F.struct("codes", "extra")).alias("replies"))


def replies_of(others: dict) -> tuple[np.ndarray, np.ndarray]:
    """The answered codes of one pack, sorted, and their values."""
    rows = others.get("replies") or []
    if not rows:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.float32)
    codes = np.concatenate([np.frombuffer(r["codes"], dtype=np.uint64) for r in rows])
    order = np.argsort(codes)
    return codes[order], np.concatenate([np.frombuffer(r["extra"], dtype=np.float32) for r in rows])[order]


def contains(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes are among the sorted known ones."""
    if not len(known):
        return np.zeros(len(codes), dtype=bool)
    return known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes
