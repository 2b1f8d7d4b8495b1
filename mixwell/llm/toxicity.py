"""Toxicity scores from compression distances.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
A word of a text is set into a carrier phrase that both dictionaries know, and
the phrase is compressed with each; a long word goes in several windows: what toxic texts use and ordinary ones
don't comes out shorter with the toxic dictionary.  The distribution of these
differences over a text's words is calibrated to a probability.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwell.llm.packs import contains
from mixwell.llm.words import LOWER, slices, span_hashes, text_bytes, word_spans
from mixwell.session import ship_package
from mixwell.sources.tables import table

#: Labelled texts that the model is fitted on, at most, of each label.
SAMPLE_TOXIC, SAMPLE_ORDINARY = 2500, 5000
#: Bytes of the dictionaries' common part and of the part of their own.
COMMON_BYTES, OWN_BYTES = 16 << 10, 12 << 10
#: Differences in bytes from LOWEST on are counted one by one, up to this many.
LOWEST, STEPS = 3, 6
GRAM = 5
#: Bytes that are compressed at a time; longer words are scored in several windows.
WINDOW = 24
LEVEL = 9
#: Words whose differences a worker remembers.
MEMORY = 2_000_000


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as they are, longer ones in windows of ``WINDOW`` bytes, cut between characters.

    In scripts without spaces, or where other signs separate the words, a whole
    sentence stands between white space.  Each window begins in the middle of the
    one before, so that no cut goes through a short word in both.
    """
    step = WINDOW // 2
    parts = np.maximum(1, -((starts - ends) // step) - 1)
    word = np.repeat(np.arange(len(starts)), parts)
    first = starts[word] + step * (np.arange(len(word)) - (np.cumsum(parts) - parts)[word])
    last = np.minimum(first + WINDOW, ends[word])
    for _ in range(3):  # a character has up to three bytes after its first
        first = first - ((data[first] & 0xC0) == 0x80)
        last = last - ((last < ends[word]) & ((data[np.minimum(last, len(data) - 1)] & 0xC0) == 0x80))
    return first, last


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER.tobytes()).split()


def _typical(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> list[bytes]:
    """Words of toxic texts that hold letter sequences rare in ordinary ones, rarest last."""

    def grams(word: bytes) -> set[bytes]:
        word = b" " + word + b" "
        return {word[i : i + GRAM] for i in range(max(1, len(word) - GRAM + 1))}

    seen: Counter[bytes] = Counter()
    for words in toxic:
        seen.update(set().union(*map(grams, words)))
    often = {g: n for g, n in seen.items() if n >= 3}
    del seen
    # Of ordinary texts, which hold far more sequences, only these are counted.
    usual: Counter[bytes] = Counter()
    for words in ordinary:
        usual.update({g for w in words for g in grams(w) if g in often})
    share = len(toxic) / max(1, len(ordinary))
    marks = {g for g, n in often.items() if n > 8 * share * (usual[g] + 0.5)}
    words = Counter(w for text in toxic for w in text if grams(w) & marks)
    return [w for w, _ in sorted(words.items(), key=lambda x: (-x[1], x[0]))]


@dataclass
class ToxicityModel:
    """Two dictionaries, a carrier phrase and the weights of the calibration."""

    ordinary: bytes
    toxic: bytes
    carrier: tuple[bytes, bytes]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(STEPS + 2))

    def __post_init__(self) -> None:
        self._known = np.zeros(0, dtype=np.uint64)
        self._values = np.zeros(0, dtype=np.int8)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def distances(self, words: list[bytes]) -> list[int]:
        """Bytes that each word saves in its phrase with the toxic dictionary."""
        lengths = []
        for content in (self.ordinary, self.toxic):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            squeeze = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)
            left, right = self.carrier
            lengths.append([len(squeeze.compress(left + b" " + w + b" " + right)) for w in words])
        return [max(0, a - b) for a, b in zip(*lengths, strict=True)]

    def features(self, column: pa.Array) -> np.ndarray:
        """Per text: how many distinct windows reach each difference, and how many it has."""
        data, bounds = text_bytes(column)
        data = LOWER[data]
        starts, ends = _windows(data, *word_spans(data, bounds))
        codes = span_hashes(data, starts, ends)
        rows = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(starts, bounds)))
        distinct, first = np.unique(codes, return_index=True)
        new = first[~contains(self._known, distinct)]
        if len(new):
            if len(self._known) > MEMORY:
                self._known, self._values, new = self._known[:0], self._values[:0], first
            values = self.distances([data[starts[i] : ends[i]].tobytes() for i in new.tolist()])
            known = np.concatenate([self._known, codes[new]])
            order = np.argsort(known)
            self._known = known[order]
            self._values = np.concatenate([self._values, np.minimum(values, 100).astype(np.int8)])[order]
        value = self._values[np.searchsorted(self._known, codes)].astype(np.int64)
        high = value >= LOWEST
        pairs = np.unique(np.stack([rows[high], codes[high].view(np.int64), value[high]]), axis=1)
        out = np.zeros((len(column), STEPS + 2))
        np.add.at(out, (pairs[0], np.minimum(pairs[2] - LOWEST, STEPS - 1)), 1)
        out[:, STEPS] = np.log1p(np.diff(np.searchsorted(starts, bounds)))
        out[:, :STEPS] = np.log1p(out[:, STEPS - 1 :: -1].cumsum(axis=1)[:, ::-1])
        out[:, STEPS + 1] = 1
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(column) @ self.weights))


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[int]]:
    """Texts to learn from (``text``, ``toxic``, ``h``), and how many distinct ones are toxic and ordinary.

    The choice needs only the texts' hashes.  The texts themselves are then read
    with a broadcast of the chosen hashes, whose number is bounded.
    """
    hashed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("h"))
    known = hashed.join(labels.select("doc_id", "toxic"), "doc_id").select("toxic", "h").distinct()
    counted = dict(known.groupBy("toxic").count().collect())
    most = F.when(F.col("toxic") == 1, SAMPLE_TOXIC).otherwise(SAMPLE_ORDINARY)
    at = F.row_number().over(Window.partitionBy("toxic").orderBy("h"))
    chosen = known.where("toxic in (0, 1)").withColumn("at", at).where(F.col("at") <= max(SAMPLE_TOXIC, SAMPLE_ORDINARY))
    chosen = chosen.where(F.col("at") <= most).drop("at")
    texts = docs.select("text").where("text is not null").withColumn("h", F.xxhash64("text"))
    return texts.join(F.broadcast(chosen), "h").dropDuplicates(["h", "toxic"]), [counted.get(1, 0), counted.get(0, 0)]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs`` whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``.

    A bounded sample is used: the distinct texts with the smallest hashes, up to
    ``SAMPLE_TOXIC`` toxic and ``SAMPLE_ORDINARY`` ordinary ones.  Dictionaries
    come from two thirds of it, the calibration from the rest.  Probabilities are
    those among all distinct labelled texts, whatever the sample's shares.  Rows
    with a null label or text don't count.  Without toxic rows every score is near 0.

    One task fits the model; only the model comes back.
    """
    ship_package(docs.sparkSession)
    sample, totals = _sample(docs, labels)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["h"], r["toxic"], r["text"]) for batch in batches for r in batch.to_pylist())
        model = _fit([[text for _, toxic, text in rows if toxic == label] for label in (1, 0)], totals)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])

    fitted = sample.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted.model) if fitted else _fit([[], []], totals)


def _fit(rows: list[list[str]], totals: list[int]) -> ToxicityModel:
    """The model for toxic and ordinary texts, drawn from ``totals`` of them."""
    toxic, ordinary = ([set(_words(t)) for k, t in enumerate(texts) if k % 3] for texts in rows)
    typical = _typical(toxic, ordinary)
    texts = [b" ".join(_words(t))[:4000] for k, t in enumerate(rows[1]) if k % 3]
    common = _train(texts, COMMON_BYTES)
    own = b" ".join(sorted({w for words in ordinary for w in words}, key=zlib.crc32))
    lexicon = b" " + b" ".join(reversed(typical)) + b" "
    lexicon = lexicon[-OWN_BYTES:]
    carrier = (common[-1200:-1160], common[-600:-570])
    model = ToxicityModel(own[: len(lexicon)] + common, lexicon + common, carrier)
    column = pa.array([t for texts in rows for t in texts[::3]], pa.string())
    labels = np.concatenate([np.full(len(texts[::3]), 1.0 - k) for k, texts in enumerate(rows)])
    model.weights = _logistic(model.features(column), labels)
    if all(rows):
        # The calibration saw other shares of the labels than there are.
        toxic_share, ordinary_share = (len(texts[::3]) / n for texts, n in zip(rows, totals, strict=True))
        model.weights[-1] += np.log(ordinary_share / toxic_share)
    return model


def _train(texts: list[bytes], size: int) -> bytes:
    """The content of a trained dictionary, or plain text where there is too little to train on."""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()[-size:]
    except zstandard.ZstdError:
        return (b" ".join(texts) or b"the of and to in ")[:size].rjust(1300, b".")


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    if not len(y) or not y.any():
        w[-1] = -5.0
        return w
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity``, the probability that a text is toxic.

    The whole text counts.  Null and empty texts get the score of a text without
    words.  An existing column ``toxicity`` is replaced.
    """
    ship_package(spark)
    docs = docs.drop("toxicity")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = model.score(batch.column(batch.schema.get_field_index("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    schema = docs.select("*", F.lit(0.0).alias("toxicity")).schema
    return docs.mapInArrow(rows, schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels without those of the quarter of documents that is held out for tests."""
    return labels.where(~held_out("doc_id")).select("doc_id", "toxic").distinct()


def held_out(doc_id: str) -> Column:
    """A quarter of the documents, by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from three quarters of ``labels``."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(table(spark, root, "labels")))
    scored = score_toxicity(spark, docs, model)
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )
