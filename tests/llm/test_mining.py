"""Phrases, hard negatives and address rules against plain versions, on small made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mixwell.llm import hard_negatives as negatives_module
from mixwell.llm import phrases
from mixwell.llm.hard_negatives import embedding_negatives, hard_negatives
from mixwell.llm.phrases import collocations, document_collocations
from mixwell.llm.url_filter import canonical_form, declared_links, judge_pages, page_verdicts

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, support):
    """Score of every phrase by counting all runs of words in memory."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(FOLD)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for k in range(1, 5):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        for p, a in frequent.items():
            around = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < 80 * a for b in around):
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, counts[p[:k]], counts[p[k:]], total[lang], score))
    return out


@pytest.mark.parametrize("chunk", [1, 16 << 20])
def test_phrases_equal_a_count_in_memory(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    rng = np.random.default_rng(5)
    words = ["New", "york", "Ünï", "the", "a", "of", "\xa0x", "NEW"]
    rows = [(None, None, 1), ("en", "", 1), (None, " \t,.;\n", 1), ("en", "new york, new york! new york", 1), ("de", "of " * 40, 1)]
    for k in range(60):
        ends = rng.choice([" ", " ", " ", "\t", ", ", ".", "\r\n", "  "], 30)
        rows.append((["en", "de", None][k % 3], "".join(w + e for w, e in zip(rng.choice(words, 30), ends)), k))
    rows += rows[-2:]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase int").repartition(3)
    got = collocations(spark, docs, support=5).collect()
    want = plain_phrases([r[:2] for r in rows], 5)
    assert len(got) == len(want) > 20
    assert set(map(tuple, got)) == want
    assert collocations(spark, docs.limit(0), support=5).count() == 0


def test_best_phrases_of_a_corpus(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()
    want = defaultdict(list)
    for lang, phrase, a, left, right, n, score in plain_phrases(docs, 30):
        want[lang].append((-score, -a, phrase.encode(), left, right, n))
    got = document_collocations(spark, root, top=20).orderBy("lang", "rank").collect()
    assert {r.lang for r in got} == set(want)
    for lang, rows in want.items():
        top = [(-r.score, -r.a, r.phrase.encode(), r.l, r.r, r.n) for r in got if r.lang == lang]
        assert top == sorted(rows)[:20]


def plain_negatives(rows, anchors):
    """Positives and negatives by sorting all scores of each anchor."""
    rows = sorted({(i, label, tuple(v)) for i, label, v in rows if label is not None and v is not None and None not in v})
    out = set()
    for own, label, anchor in rows:
        if own not in anchors:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(anchor, v)), i, other)
            for i, other, v in rows
            if i != own and len(v) == len(anchor)
        )
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out |= {(own, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(near)}
    return out


@pytest.mark.parametrize("spread", [0.15, 3.0])
def test_hard_negatives_equal_a_full_sort(spark, monkeypatch, spread):
    # Small slices and buckets, so that every anchor meets several of them.
    monkeypatch.setattr(negatives_module, "SLICE", 60)
    monkeypatch.setattr(negatives_module, "BUCKET", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = np.floor(40 * (centres[rng.integers(0, 6, 300)] + spread * rng.normal(size=(300, 8))) * rng.uniform(0.3, 2, (300, 1)))
    rows = [(k, int(rng.integers(0, 3)), v) for k, v in enumerate(vectors.astype(int).tolist())]
    rows += [(300 + k, k % 3, rows[0][2]) for k in range(40)]  # many copies of an anchor
    rows += [rows[7], (400, None, [1] * 8), (401, 1, None), (402, 1, [1, None] * 4), (403, 1, [5, 5]), (404, 2, [4, 5]), (405, 1, [4, 4])]
    rows += [(406, 1, [0] * 8), (407, 9, [2**33] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("score", negatives_module.F.lit("x"))
    anchors = table.where("vec_id % 10 = 0 or vec_id in (403, 406)")
    got = hard_negatives(spark, table, anchors).collect()
    want = plain_negatives(rows, {r.vec_id for r in anchors.collect()})
    assert len(got) == len(want) > 100
    assert set(map(tuple, got)) == want
    assert hard_negatives(spark, table.limit(0), anchors).count() == 0


def test_coordinate_ranges_leave_out_far_vectors():
    """Similar vectors are found by looking at a small part of a bucket."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = np.floor(1000 * (centres[np.arange(1000) % 20] + 0.02 * rng.normal(size=(1000, 16)))).astype(np.int64)
    (bucket,) = negatives_module.buckets(np.arange(1000), np.zeros(1000, int), vectors)
    anchor = vectors[0]
    scores = vectors @ anchor
    floor = np.sort(scores)[-40]
    near = bucket.candidates(anchor, float(np.sqrt(anchor @ anchor)), float(floor))
    assert set(np.flatnonzero(scores >= floor)) <= set(bucket.ids[near].tolist())
    assert len(near) < 500


def test_embedding_negatives_equal_a_full_sort(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = []
    for r in spark.read.parquet(f"{root}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and np.isfinite(np.array(r.embedding, dtype=float)).all():
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows.append((r.vec_id, label, [int(np.floor(256 * x)) for x in r.embedding]))
    want = plain_negatives(rows, {r[0] for r in rows if r[0] % 100 == 0})
    assert set(map(tuple, embedding_negatives(spark, root).collect())) == want


RULES = [("net/", "block"), ("good.net/", "allow"), ("good.net/bad/", "block"), ("same.org/", "block"), ("same.org/", "allow")]


def test_pages_take_the_decision_of_their_aliases(spark):
    # Made-up addresses.
    pages = [
        (1, "http://A.B.Net/x?q"),
        (2, "https://www.good.net/bad/y#z"),
        (3, "https://good.net/"),
        (4, "http://same.org/"),
        (5, "http://old.com/1"),
        (6, "http://old.com/2"),
        (7, "https://www.old.com/2/?utm_source=feed#top"),
        (8, "http://other.com/net/"),
        (9, None),
        (10, "no address.net/"),
        (11, ""),
        (5, "http://old.com/1"),
        (12, "http://mid.com/"),
        (13, "http://x.net"),
        (14, "http://y.net"),
    ]
    # 1 <- mid <- old/1: blocked; old/2 leads to a blocked and to an allowed page.
    links = [
        ("http://old.com/1", "http://mid.com/"),
        ("http://mid.com/", "http://A.B.Net/x?q"),
        ("http://old.com/2", "http://same.org/"),
        ("http://old.com/2", "http://c.net/"),
        ("http://x.net", "http://x.net/"),
        (None, "http://c.net/"),
        ("http://other.com/net/", None),
    ]
    got = judge_pages(
        spark,
        spark.createDataFrame(pages, "page_id int, url string").withColumn("host", negatives_module.F.lit("x")),
        spark.createDataFrame(RULES, "rule string, verdict string"),
        spark.createDataFrame(links, "url string, target string"),
    ).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [
        (1, "a.b.net", "/x", "net/", "block", "rule"),
        (2, "www.good.net", "/bad/y", "good.net/bad/", "block", "rule"),
        (3, "good.net", "/", "good.net/", "allow", "rule"),
        (4, "same.org", "/", "same.org/", "allow", "rule"),
        (5, "old.com", "/1", None, "block", "alias"),
        (5, "old.com", "/1", None, "block", "alias"),
        (6, "old.com", "/2", None, "allow", "alias"),
        (7, "www.old.com", "/2/", None, "allow", "alias"),
        (8, "other.com", "/net/", None, "allow", "default"),
        (9, "", "", None, "allow", "default"),
        (10, "", "", None, "allow", "default"),
        (11, "", "", None, "allow", "default"),
        (12, "mid.com", "/", None, "block", "alias"),
        (13, "x.net", "", None, "block", "alias"),
        (14, "y.net", "", None, "allow", "default"),
    ]


def test_links_that_pages_declare(spark):
    # Made-up pages.
    rows = [
        ("http://a.b/c/d?e", '<LINK href="/x?a=1&amp;b=2" rel="canonical"><link rel=stylesheet href=/y>'),
        ("http://a.b/c/d?e", "<meta http-equiv='refresh' content='0; url=e.html'>"),
        ("http://a.b", '<link rel="canonical" href="//c.d/">' + "<link " * 1000),
        ("http://a.b", '<link rel="canonical" href="z">'),
        ("http://a.b", None),
        (None, '<link rel="canonical" href="/z">'),
    ]
    got = declared_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [tuple(r) for r in got] == [
        ("http://a.b/c/d?e", "http://a.b/x?a=1&b=2"),
        ("http://a.b/c/d?e", "http://a.b/c/e.html"),
        ("http://a.b", "http://c.d/"),
        ("http://a.b", "http://a.b/z"),
    ]


def test_spellings_of_an_address(spark):
    same = ["http://WWW.x.com/a/?b=1&utm_medium=m#c", "https://m.x.com/a?ref=q&b=1", "ftp://x.com/a/?b=1"]
    forms = spark.createDataFrame([(u,) for u in same], "url string").select(canonical_form("url")).distinct().collect()
    assert [f[0] for f in forms] == ["x.com/a?b=1"]


def test_every_page_of_a_crawl_is_judged(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    urls = {r.page_id: r.url or "" for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    got = page_verdicts(spark, root).collect()
    assert sorted(r.page_id for r in got) == sorted(urls)
    for r in got:
        host, path = re.match(r"(?s)[^:]*://([^/?#]*)([^?#]*)", urls[r.page_id]).groups()
        host = host.translate(FOLD)
        fits = [x for x in ("net/", "example.net/en/", "example.com/de/", "org/fr/") if f".{host}".endswith("." + x.split("/")[0]) and path.startswith(x[x.index("/") :])]
        assert (r.host, r.path, r.rule) == (host, path, max(fits, key=len, default=None))
        assert r.rule is None or r.verdict == ("block" if r.rule in ("net/", "example.com/de/") else "allow")
