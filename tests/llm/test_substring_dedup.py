"""Removal of repeated word runs, against a brute-force count of windows."""

import hashlib
import re
from collections import Counter

from mixwell.llm.substring_dedup import deduplicated_documents, remove_repeats
from mixwell.sources.tables import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, width):
    words = {i: WORD.findall(t or "") for i, t in rows}
    seen = Counter(tuple(w[k : k + width]) for w in words.values() for k in range(len(w) - width + 1))
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if seen[tuple(w[k : k + width])] > 1:
                gone.update(range(k, k + width))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_repeats_in_odd_rows(spark):
    # Made-up words: a shared passage at different offsets, a repeat inside one
    # text, copies, and texts without words.
    shared = " ".join(f"s{k}" for k in range(9))
    rows = [
        (1, f"a b c {shared} d"),
        (2, f"x y {shared}\n\n{shared} z"),
        (3, "one two three four five six"),
        (4, "one two three four five six"),
        (5, None),
        (6, ""),
        (7, " \t\r\n "),
        (8, "only " * 40),
        (9, "é ü " + "w" * 3_000_000),
        (10, "short"),
    ]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, pack string, bucket int")
    for width in (5, 6):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(spark, docs, width).collect()}
        assert got == expected(rows, width)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(spark, docs).count() == 0


def test_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = [(r.doc_id, r.text) for r in table(spark, root, "documents").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in deduplicated_documents(spark, root).collect()}
    want = {i: (n, r, hashlib.sha256(t.encode()).hexdigest()) for i, (n, r, t) in expected(rows, 35).items()}
    assert got == want
    assert any(r for _, r, _ in want.values())
