"""Log-probability of whole documents under a recurrent language model.

The next word's probability is that of its class times that of the word in its
class.  A gated recurrent network, which reads the text from its first word to
its last, gives the classes.  Frequent words are classes of their own; the
others are classed by their last letters.  How often each word occurs is
counted over the whole corpus.

The network is trained where the texts are: every partition runs truncated
backpropagation over a share of its documents, and the weights are averaged.
Each round takes another share, so that all rounds together read every document once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.llm import packs as P
from mixwell.llm.words import LOWER, mix, span_hashes, text_bytes, word_spans
from mixwell.session import fresh_folder
from mixwell.sources.tables import table

#: Classes by ending, and of single words; the last class is the end of a text.
ENDINGS, SINGLE = 64, 63
CLASSES = ENDINGS + SINGLE + 1
END_CLASS = CLASSES - 1
END = np.uint64(0x656E64)
HIDDEN = 24
#: Training: rounds, each with its share of the documents, parallel texts, steps of backpropagation.
ROUNDS, STREAMS, STEPS = 4, 128, 16
#: Tokens that a task scores together.
TOKENS = 8_000_000

SHAPES = {"w": (CLASSES, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "o": (HIDDEN, CLASSES), "b": (1, CLASSES)}


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes and endings of all words, each text closed by an end, and the texts' offsets."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    starts, ends = word_spans(data, bounds)
    last = [data[np.maximum(ends - k, starts)].astype(np.uint64) for k in (1, 2, 3)] if len(starts) else [starts] * 3
    ending = mix(np.asarray(last[0] * 65536 + last[1] * 256 + last[2], dtype=np.uint64)) % np.uint64(ENDINGS)
    offsets = np.searchsorted(starts, bounds)
    places = offsets[1:]
    codes = np.insert(span_hashes(data, starts, ends), places, END)
    return codes, np.insert(ending.astype(np.int64), places, 0), offsets + np.arange(len(offsets))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _step(w: dict, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the gated unit: new state, gates and candidate."""
    a, b = w["w"][x], h @ w["u"]
    gates = _sigmoid(a[:, : 2 * HIDDEN] + b[:, : 2 * HIDDEN])
    r, z = gates[:, :HIDDEN], gates[:, HIDDEN:]
    n = np.tanh(a[:, 2 * HIDDEN :] + r * b[:, 2 * HIDDEN :])
    return n + z * (h - n), r, z, n, b[:, 2 * HIDDEN :]


def train(w: dict, classes: np.ndarray, rate: float) -> dict:
    """One pass of truncated backpropagation over texts one after another, each closed by an end.

    Every class is predicted from those before it; the last parallel text is filled up from the beginning.
    """
    w = {k: v.copy() for k, v in w.items()}
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
    length = -(-len(classes) // STREAMS)
    seen, goal = (np.resize(c, (STREAMS, length)).T for c in (np.roll(classes, 1), classes))
    h, ones = np.zeros((STREAMS, HIDDEN), np.float32), np.ones((CLASSES, 1), np.float32)
    for n_steps, at in enumerate(range(0, length, STEPS), 1):
        xs, ys = seen[at : at + STEPS], goal[at : at + STEPS].ravel()
        trace = []
        for x in xs:
            before = h
            h, *rest = _step(w, x, h)
            trace.append((before, h, *rest))
        states = np.concatenate([t[1] for t in trace])
        p = states @ w["o"]
        p += w["b"]
        np.exp(p, out=p)
        p /= (p @ ones) * len(ys)
        p[np.arange(len(ys)), ys] -= 1 / len(ys)
        down = (p @ w["o"].T).reshape(len(xs), STREAMS, HIDDEN)
        dh, das, dbs = np.zeros_like(h), [], []
        for (before, _, r, z, n, inner), d in zip(reversed(trace), down[::-1], strict=True):
            dh = dh + d
            dn = dh * (1 - z) * (1 - n * n)
            gates = np.concatenate([dn * inner * r * (1 - r), dh * (before - n) * z * (1 - z)], axis=1)
            das.append(np.concatenate([gates, dn], axis=1))
            dbs.append(np.concatenate([gates, dn * r], axis=1))
            dh = dh * z + dbs[-1] @ w["u"].T
        order = np.argsort(xs.ravel(), kind="stable")
        used, first = np.unique(xs.ravel()[order], return_index=True)
        grads = {"w": np.zeros_like(w["w"]), "o": states.T @ p, "b": np.ones((1, len(p)), np.float32) @ p}
        grads["w"][used] = np.add.reduceat(np.concatenate(das[::-1])[order], first, axis=0)
        grads["u"] = np.concatenate([t[0] for t in trace]).T @ np.concatenate(dbs[::-1])
        for k, g in grads.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w[k] -= rate * (m / (1 - 0.9**n_steps)) / (np.sqrt(v / (1 - 0.99**n_steps)) + 1e-7)
    return w


def class_scores(w: dict, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 probability of each text's classes.

    All texts advance together, a word at a time, each with its own state from
    its beginning to its end; outputs are worked out for some steps at once.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = offsets[:-1][order], lengths[order]
    total = np.zeros(len(order))
    h = np.zeros((len(order), HIDDEN), np.float32)
    running = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")
    states, targets, rows, held = [], [], [], 0
    for t, n in enumerate(running.tolist()):
        x = classes[first[:n] + t - 1] if t else np.full(n, END_CLASS)
        h = _step(w, x, h[:n])[0]
        states.append(h)
        targets.append(classes[first[:n] + t])
        rows.append(n)
        held += n
        if held >= 8192 or t == len(running) - 1:
            out = np.concatenate(states) @ w["o"] + w["b"]
            goal = np.concatenate(targets)
            score = out[np.arange(held), goal] - np.log(np.exp(out).sum(axis=1))
            who = np.concatenate([np.arange(k) for k in rows])
            total += np.bincount(who, weights=score, minlength=len(total))
            states, targets, rows, held = [], [], [], 0
    result = np.empty_like(total)
    result[order] = total / np.log(10)
    return result


def score_documents(spark: SparkSession, docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs``, learning from those that are not ``held_out``.

    Words are runs between white space, with A-Z as a-z; each text ends with an
    end token.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    what was learned from), ``train_tokens``, ``base_score`` and ``score``.  The
    scores are log10 probabilities of the whole text: the base of smoothed word
    frequencies alone, the other of the network.  Null and empty texts are a
    single end token.
    """
    learned = docs.select(F.when(held_out, -1).otherwise(1).alias("sign"), "doc_id", "text")
    # The sign of the id tells a pack which documents are for learning.
    signed = learned.select(F.expr("if(sign > 0, doc_id, -doc_id - 1)").alias("doc_id"), "text")
    packs = P.write_packs(spark, signed, "language_model")
    buckets = P.bucket_count(packs)

    def words(pack: P.Pack, _: dict) -> tuple[np.ndarray, np.ndarray]:
        codes, ending, offsets = tokens(pack.column())
        known, first, back = np.unique(codes, return_index=True, return_inverse=True)
        counted = np.repeat(pack.doc_ids >= 0, np.diff(offsets)).astype(np.float64)
        count = np.bincount(back, weights=counted).astype(np.uint32)
        return known, count * np.uint32(ENDINGS) + ending[first].astype(np.uint32)

    def add_up(codes: np.ndarray, sent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known, first, back = np.unique(codes, return_index=True, return_inverse=True)
        count = np.bincount(back, weights=sent // ENDINGS, minlength=len(known))
        return known[count > 0], count[count > 0], (sent % ENDINGS)[first][count > 0]

    def summary(codes: np.ndarray, sent: np.ndarray) -> bytes:
        known, count, ending = add_up(codes, sent)
        top = np.argsort(-count, kind="stable")[: SINGLE + 1]
        out = np.zeros((3, ENDINGS + SINGLE + 1))
        out[0, :ENDINGS] = np.bincount(ending, weights=count, minlength=ENDINGS)
        out[1, :ENDINGS] = np.bincount(ending, minlength=ENDINGS)
        out[0, ENDINGS : ENDINGS + len(top)], out[1, ENDINGS : ENDINGS + len(top)] = count[top], ending[top]
        out[2, ENDINGS : ENDINGS + len(top)] = known[top].view(np.float64)
        return out.tobytes()

    folder = fresh_folder(spark, "word_counts")
    P.ask(packs, buckets, words, lambda c, s: add_up(c, s)[:2], summary=summary).write.parquet(folder)
    answers = spark.read.schema("pack string, codes binary, extra binary").parquet(folder)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Totals and most frequent words of many buckets in the form of one."""
        parts = [np.frombuffer(x.as_py()).reshape(3, -1) for b in batches for x in b.column(0)]
        if parts:
            top = np.concatenate([p[:, ENDINGS:] for p in parts], axis=1)
            top = top[:, np.lexsort((top[2].view(np.uint64), -top[0]))[: SINGLE + 1]]
            joined = np.concatenate([sum(p[:, :ENDINGS] for p in parts), top], axis=1)
            yield pa.RecordBatch.from_pydict({"extra": [joined.tobytes()]})

    parts = answers.where("pack is null").select("extra").mapInArrow(merge, "extra binary").coalesce(1)
    merged = parts.mapInArrow(merge, "extra binary").first()
    model = _Vocabulary(np.frombuffer(merged.extra).reshape(3, -1) if merged else np.zeros((3, CLASSES)))

    draw = np.random.default_rng(0)
    weights = {k: (draw.normal(0, 0.15, s) * (k != "b")).astype(np.float32) for k, s in SHAPES.items()}
    for k in range(ROUNDS):
        weights = _train_round(packs, model, weights, k)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, classes, sizes, sums = [], [], [], []

        def scored() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            known, base, inner = np.concatenate(sums, axis=1)
            doc_ids = np.concatenate(ids)
            n = np.diff(offsets)
            full = inner + class_scores(weights, np.concatenate(classes), offsets)
            columns = [np.where(doc_ids < 0, -doc_ids - 1, doc_ids), n, known.astype(np.int64), np.full(len(n), int(model.total))]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, base, full)], names)

        for pack, others in P.read_packs(batches):
            codes, ending, offsets = tokens(pack.column())
            known, counts = P.replies_of(others)
            count = np.zeros(len(codes))
            found = P.contains(known, codes)
            count[found] = counts[np.searchsorted(known, codes[found])]
            own = model.classes(codes, ending)
            per_token = np.stack([found, model.base(count), model.within(count, own)])
            ids.append(pack.doc_ids)
            classes.append(own.astype(np.uint8))
            sizes.append(np.diff(offsets))
            sums.append(np.add.reduceat(per_token, offsets[:-1], axis=1))
            if sum(map(len, classes)) >= TOKENS:
                yield scored()
                ids, classes, sizes, sums = [], [], [], []
        if ids:
            yield scored()

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    names = [c.split()[0] for c in schema.split(", ")]
    return packs.join(P.by_pack(answers), "pack", "left").mapInArrow(score, schema)


class _Vocabulary:
    """Corpus totals: word classes and probabilities within them."""

    def __init__(self, merged: np.ndarray):
        totals, top = merged[:, :ENDINGS], merged[:, ENDINGS:]
        codes = top[2].copy().view(np.uint64)
        word = (top[0] > 0) & (codes != END)
        self.total, self.distinct = totals[0].sum(), totals[1].sum()
        self.single = np.sort(codes[word][:SINGLE])
        count, ending = top[0][word][:SINGLE], top[1][word][:SINGLE].astype(np.int64)
        ends = top[0][codes == END].sum()
        self.counts = totals[0] - np.bincount(ending, weights=count, minlength=ENDINGS)
        self.words = totals[1] - np.bincount(ending, minlength=ENDINGS)
        self.counts[0] -= ends
        self.words[0] -= ends > 0

    def classes(self, codes: np.ndarray, ending: np.ndarray) -> np.ndarray:
        own = np.where(codes == END, END_CLASS, ending)
        at = P.contains(self.single, codes)
        own[at] = ENDINGS + np.searchsorted(self.single, codes[at])
        return own

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.1) / (self.total + 0.1 * (self.distinct + 1)))

    def within(self, count: np.ndarray, own: np.ndarray) -> np.ndarray:
        """log10 probability of words in their classes; a class of one word has none to lose."""
        k = np.minimum(own, ENDINGS - 1)
        inner = np.log10((count + 0.1) / (self.counts[k] + 0.1 * (self.words[k] + 1)))
        return np.where(own < ENDINGS, inner, 0.0)


def share(doc_ids: np.ndarray, k: int) -> list[int]:
    """Places of the documents to learn from in round ``k``; ids below zero are held out."""
    return [i for i, d in enumerate(doc_ids.tolist()) if d >= 0 and zlib.crc32(b"%d" % d) // 10 % ROUNDS == k]


def _train_round(packs: DataFrame, model: _Vocabulary, weights: dict, k: int) -> dict:
    """Train in every partition from the same weights and average, by tokens learned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for pack, _ in P.read_packs(batches):
            codes, ending, _ = tokens(pack.column().take(pa.array(share(pack.doc_ids, k), pa.int64())))
            parts.append(model.classes(codes, ending).astype(np.uint8))
        classes = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
        if len(classes):
            own = train(weights, classes, 0.01 / (1 + k))
            flat = np.concatenate([own[n].ravel() for n in SHAPES]).astype(np.float64)
            values = np.append(flat, 1.0) * len(classes)
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(values)), "value": values})

    sums = packs.mapInArrow(run, "i long, value double").groupBy("i").agg(F.sum("value").alias("value")).collect()
    if not sums:
        return weights
    flat = np.zeros(len(sums))
    for row in sums:
        flat[row.i] = row.value
    flat, out, at = flat[:-1] / flat[-1], {}, 0
    for name, shape in SHAPES.items():
        size = shape[0] * shape[1]
        out[name] = flat[at : at + size].reshape(shape).astype(np.float32)
        at += size
    return out


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every row of ``documents``; a tenth of them, by the checksum of the id, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_documents(spark, table(spark, root, "documents"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
