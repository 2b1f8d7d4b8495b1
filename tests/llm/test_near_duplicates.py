"""The Jaccard join against a comparison of all pairs."""

import random
import re

from mixwell.llm.near_duplicates import document_groups, near_duplicates
from mixwell.sources.tables import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def expected(rows, percent=75, width=5):
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").translate(UPPER))
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    lists = {}
    for i, s in sets.items():
        for x in s:
            lists.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in lists[x] if j < i}:
            if 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                a, b = root(i), root(j)
                label[max(a, b)] = min(a, b)
    return {i: (len(s), root(i)) for i, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_made_up_texts(spark):
    # Random words: copies with more and more changes, a chain of small
    # changes, texts that share a long passage only, and texts without words.
    draw = random.Random(7)
    new = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    base, passage, rows = new(120), new(60), []
    for k in range(60):
        text = list(base)
        for _ in range(k // 6):
            text[draw.randrange(len(text))] = new(1)[0]
        rows.append(" ".join(text))
    for k in range(40):
        rows.append(" ".join(new(draw.randrange(5, 60)) + passage))
    chain = new(80)
    for k in range(30):
        chain = chain[2:] + new(2)
        rows.append(" ".join(chain).upper() if k % 2 else "\n".join(chain))
    rows += [None, "", " \t\n", "one two", "ONE  two", "one two three", "É a", "é a", rows[0], rows[0], "x " * 50_000]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(rows)]
    df = spark.createDataFrame([(i, t, 1, "b") for i, t in docs], "doc_id long, text string, key int, block string")
    assert result(near_duplicates(spark, df)) == expected(docs)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(spark, docs).count() == 0


def test_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = [(r.doc_id, r.text) for r in table(spark, root, "documents").select("doc_id", "text").collect()]
    assert result(document_groups(spark, root)) == expected(rows)
