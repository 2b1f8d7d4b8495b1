"""Secrets in texts: fixed rules, and a small character network for the rest.

The rules find assignments, access keys and long hexadecimal strings.  Every
other long string that might be a secret is a candidate: a convolutional
network reads its characters and those around it and gives a probability.  It
learns from findings of the rules against long words, paths and addresses,
mostly without the telling words in front, so that it judges the string itself.

All findings of a corpus are learned from where they are: every partition trains
on its own, and the weights are averaged after each round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.llm.words import slices
from mixwell.session import Scratch, ship_package
from mixwell.sources.tables import table

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
#: Words, some with a short number, and numbers, as in paths, addresses and file names.
PLAIN = re.compile(r"(?=.*[A-Za-z]{4})(?:(?:[A-Z]?[a-z]+\d{0,3}|[A-Z]+|\d{1,8})(?:[+/_.=-]+|$)|^[+/_.=-]+)+", re.ASCII)
#: Texts without any of these hold no assignment.
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Training: findings in a partition, rounds, and passes over all findings in a round.
PART, ROUNDS, PASSES = 2048, 5, 4
#: Steps of the scores' log odds by which findings are counted for the threshold.
GRADES = 1000
VALUE, AROUND = 48, 12
LENGTH = VALUE + 2 * AROUND
FILTERS, REACH = 12, 4
SYMBOLS = 24

Span = tuple[str, int, int]


def rule_spans(text: str) -> list[Span]:
    """Matches of the rules, as (kind, start, end) in characters."""
    low = text.lower()
    found = []
    if any(k in low for k in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in LONG.finditer(text):
        found += [("access", *m.span()) for m in ACCESS.finditer(text, *run.span()) if len(m[0]) >= 20]
        found += [("hex", *m.span()) for m in HEX.finditer(text, *run.span()) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Long strings with a digit that no rule has matched."""
    out = []
    for m in LONG.finditer(text):
        a, b = m.span()
        if any(c.isdigit() for c in m[0]) and not any(s < b and a < e for _, s, e in spans):
            out.append((a, b))
    return out


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """A span, or overlapping parts of a long one, so that a key fills one of them."""
    if end - start <= VALUE:
        return [(start, end)]
    size = VALUE // 2
    return [(a, a + size) for a in (*range(start, end - size, size // 2), end - size)]


def _symbol_table() -> np.ndarray:
    """Characters in classes: digits, letters a-f, other letters by case, signs."""
    kinds = np.full(256, 1, dtype=np.int64)
    for group, start in (("0123456789", 2), ("abcdef", 3), ("ABCDEF", 4)):
        kinds[[ord(c) for c in group]] = start
    kinds[[ord(c) for c in "ghijklmnopqrstuvwxyz"]] = 5
    kinds[[ord(c) for c in "GHIJKLMNOPQRSTUVWXYZ"]] = 6
    kinds[[ord(c) for c in "aeiou"]] = 7
    kinds[[ord(c) for c in "AEIOU"]] = 8
    for k, c in enumerate(" \n\"'=:+/_.-@,;"):
        kinds[ord(c)] = 9 + k
    return kinds


_SYMBOL = _symbol_table()


def encode(text: str, start: int, end: int, first: int) -> np.ndarray:
    """Symbols of up to ``VALUE`` characters and of those on both sides of them.

    ``first`` is where the string begins: a later part is read without what is in front.
    """
    front = text[max(0, start - AROUND) : start] if start == first else ""
    parts = (front.rjust(AROUND, "\n"), text[start:end], text[end : end + AROUND])
    widths = (AROUND, VALUE, AROUND)
    raw = b"".join(p.encode("latin-1", "replace").ljust(n, b"\0") for p, n in zip(parts, widths, strict=True))
    symbols = _SYMBOL[np.frombuffer(raw, dtype=np.uint8)]
    symbols[np.frombuffer(raw, dtype=np.uint8) == 0] = 0
    return symbols


@dataclass
class SecretNetwork:
    """One convolution over characters, maximum and mean over positions, one output."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    threshold: float = 1.0
    #: Findings that it was trained on, and those that its threshold comes from.
    n_learned: int = 0
    n_judged: int = 0

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        n = LENGTH - REACH + 1
        z = sum(self.filters[k][x[:, k : k + n]] for k in range(REACH)) + self.bias
        a = np.maximum(z, 0)
        pooled = np.concatenate([a.max(axis=1), a.mean(axis=1), np.ones((len(x), 1))], axis=1)
        return a, pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.output, -30, 30)))

    def score(self, x: np.ndarray) -> np.ndarray:
        return self._forward(x)[2]

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, passes: int) -> None:
        """Gradient descent with momentum scaling (Adam) on the weighted log loss."""
        names, n = ("filters", "bias", "output"), LENGTH - REACH + 1
        state = {k: [np.zeros_like(getattr(self, k)), np.zeros_like(getattr(self, k))] for k in names}
        draw, step = np.random.default_rng(1), 0
        for _ in range(passes):
            for part in np.array_split(draw.permutation(len(x)), max(1, len(x) // 64)):
                step += 1
                a, pooled, p = self._forward(x[part])
                error = (p - y[part]) * weight[part] / len(part)
                back = error[:, None] * self.output[None, :]
                da = np.repeat(back[:, None, FILTERS : 2 * FILTERS] / n, n, axis=1)
                rows, cols = np.arange(len(part))[:, None], np.arange(FILTERS)[None, :]
                da[rows, a.argmax(axis=1), cols] += back[:, :FILTERS]
                da *= a > 0
                grads = {"output": pooled.T @ error, "bias": da.sum(axis=(0, 1)), "filters": np.zeros_like(self.filters)}
                symbols = np.eye(SYMBOLS)[x[part]]
                for k in range(REACH):
                    grads["filters"][k] = symbols[:, k : k + n].reshape(-1, SYMBOLS).T @ da.reshape(-1, FILTERS)
                for k in names:
                    m, v = state[k]
                    m += 0.1 * (grads[k] - m)
                    v += 0.001 * (grads[k] ** 2 - v)
                    size = 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                    setattr(self, k, getattr(self, k) - size)


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        for text in batch.column(0).to_pylist():
            spans = rule_spans(text or "")
            # Other candidates may be secrets that no rule knows.
            found = [(a, b, 0) for a, b in candidates(text or "", spans) if PLAIN.fullmatch(text[a:b])]
            for kind, a, b in spans:
                value = ASSIGN.match(text, a) if kind == "assign" else None
                found.append((*(value.span(2) if value else (a, b)), 1))
            # Long words without a digit teach what ordinary text looks like.
            spans += [("model", *c) for c in candidates(text or "", spans)]
            words = (m.span() for m in re.finditer(r"[^\W\d]{16,}", text or ""))
            found += [(a, b, 0) for a, b in words if not any(s < b and a < e for _, s, e in spans)]
            for a, b, label in found:
                rows += ({"seen": encode(text, *w, a).astype(np.uint8).tobytes(), "label": label} for w in windows(a, b))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("seen", pa.binary()), ("label", pa.int32())]))


def _examples(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and labels of stored findings; two thirds are shown without the text in front."""
    rows = sorted((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)))
    x = np.frombuffer(b"".join(r[0] for r in rows), dtype=np.uint8).astype(np.int64).reshape(-1, LENGTH)
    x[np.array([r[2] % 3 > 0 for r in rows], dtype=bool), :AROUND] = 10
    return x, np.array([r[1] for r in rows], dtype=np.int64)


def _train_round(found: DataFrame, network: SecretNetwork, sizes: list[int]) -> None:
    """Train in every partition from the same weights and average; both labels count alike in all."""
    parts = max(1, round(sum(sizes) / PART))
    start = SecretNetwork(network.filters, network.bias, network.output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y = _examples(batches)
        if len(x):
            start.fit(x, y, sum(sizes) / (2 * np.array(sizes))[y], PASSES)
            flat = np.concatenate([start.filters.ravel(), start.bias, start.output, [1.0]]) * len(x)
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(flat)), "value": flat})

    trained = found.repartition(parts, "seen").mapInArrow(run, "i long, value double")
    sums = np.array([r.value for r in trained.groupBy("i").agg(F.sum("value").alias("value")).orderBy("i").collect()])
    network.n_learned = round(sums[-1])
    filters, network.bias, network.output = np.split(sums[:-1] / sums[-1], np.cumsum([network.filters.size, FILTERS]))
    network.filters = filters.reshape(network.filters.shape)


def _grades(found: DataFrame, network: SecretNetwork) -> list[np.ndarray]:
    """For each label, the sorted grades of its findings and how many have at most that grade."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = _examples(iter([batch]))
            if len(x):
                p = network.score(x)
                yield pa.RecordBatch.from_pydict({"label": y, "grade": np.floor(GRADES * np.log(p / (1 - p))).astype(np.int64)})

    counted = found.mapInArrow(run, "label long, grade long").groupBy("label", "grade").count().orderBy("grade").collect()
    own = [np.array([r[1:] for r in counted if r.label == k], dtype=np.int64).reshape(-1, 2).T for k in (0, 1)]
    return [np.stack([grade, np.cumsum(n)]) for grade, n in own]


def fit_secrets(spark: SparkSession, docs: DataFrame, recall: float = 0.95) -> SecretNetwork:
    """Train the network on all findings in ``docs``.

    Findings are those of the rules, and all long strings made of words; equal ones
    count once.  The threshold is the highest one that finds ``recall`` of the rule
    findings in a held-out third of them, but no higher than it takes to pass all but
    a thousandth of the harmless strings there, and never under one half.  Without
    findings of both kinds the network adds nothing.
    """
    ship_package(spark)
    draw = np.random.default_rng(0)
    filters = draw.normal(0, 0.3, (REACH, SYMBOLS, FILTERS))
    network = SecretNetwork(filters, np.zeros(FILTERS), draw.normal(0, 0.1, 2 * FILTERS + 1))
    found = docs.select("text").mapInArrow(_findings, "seen binary, label int").distinct()
    scratch = Scratch(spark, "secrets")
    found = scratch.store(found.withColumn("turn", F.expr("pmod(xxhash64(seen), 9)")), "findings")
    learned = found.where("turn < 6")
    sizes = {r.label: r["count"] for r in learned.groupBy("label").count().collect()}
    if len(sizes) == 2:
        for _ in range(ROUNDS):
            _train_round(learned, network, [sizes[0], sizes[1]])
        harmless, secret = _grades(found.where("turn >= 6"), network)
        network.n_judged = sum(int(g[1, -1]) for g in (harmless, secret) if g.size)
        if secret.size:
            grade = secret[0, np.searchsorted(secret[1], int((1 - recall) * secret[1, -1]), side="right")]
            if harmless.size:
                grade = min(grade, harmless[0, np.searchsorted(harmless[1], int(0.999 * harmless[1, -1]), side="right")])
            network.threshold = max(0.5, float(1 / (1 + np.exp(-grade / GRADES))))
    scratch.drop("findings")
    return network


def find_spans(texts: list[str | None], network: SecretNetwork) -> list[list[Span]]:
    """Secrets of each text by start: those of the rules, and what the network adds."""
    found = [rule_spans(t or "") for t in texts]
    more = [(k, s, w) for k, t in enumerate(texts) for s in candidates(t or "", found[k]) for w in windows(*s)]
    secret = set()
    for i in range(0, len(more), 1024):
        part = more[i : i + 1024]
        scores = network.score(np.stack([encode(texts[k], *w, s[0]) for k, s, w in part]))
        secret.update((k, s) for (k, s, _), p in zip(part, scores.tolist(), strict=True) if p > network.threshold)
    for k, s in secret:
        found[k].append(("model", *s))
    return [sorted(s, key=lambda x: (x[1], KINDS.index(x[0]))) for s in found]


def scan_secrets(spark: SparkSession, docs: DataFrame, network: SecretNetwork) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end) by start.

    Positions count characters; the end is exclusive.  Null and empty texts have
    no spans.  Spans of different kinds may overlap; those of the network never
    overlap others.
    """
    ship_package(spark)
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, "text"):
            spans = find_spans(batch.column(1).to_pylist(), network)
            lists = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, schema)


def redact_secrets(spark: SparkSession, docs: DataFrame, network: SecretNetwork, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns stay."""
    ship_package(spark)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            k = batch.schema.get_field_index("text")
            texts = batch.column(k).to_pylist()
            for i, spans in enumerate(find_spans(texts, network)):
                if spans:
                    parts, at = [], 0
                    for _, a, b in spans:
                        if a >= at:
                            parts += [texts[i][at:a], mark]
                        at = max(at, b)
                    texts[i] = "".join(parts) + texts[i][at:]
            yield batch.set_column(k, batch.schema.field(k), pa.array(texts, batch.schema.field(k).type))

    return docs.mapInArrow(rows, docs.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts by rule, and all spans as text.

    ``base_sha256`` is a digest of the rules' spans, ``spans`` lists all of them,
    each as ``kind:start:end``.
    """
    docs = table(spark, root, "documents")
    found = scan_secrets(spark, docs, fit_secrets(spark, docs))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS if kind != "model"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        count("model"),
    )
