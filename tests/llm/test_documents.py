"""The corpus operators on small made-up rows, odd ones included."""

import os
import zlib
from itertools import combinations

import numpy as np
import pytest

from mixwell.llm import language_model, toxicity, vector_search
from mixwell.llm.decontamination import find_leaks
from mixwell.llm.packing import best_fit, pack_documents
from mixwell.llm.preferences import format_preferences
from mixwell.llm.secrets import document_secrets, fit_secrets, redact_secrets, rule_spans, scan_secrets
from mixwell.llm.token_store import WaveletMatrix, read_documents, write_tokens
from mixwell.llm.tokens import tokenizer_file
from mixwell.llm.toxicity import fit_toxicity, score_toxicity
from mixwell.llm.vector_search import nearest_vectors
from mixwell.llm.words import word_spans

# Made-up texts; the keys in them are invented for the test.
KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None,
    "",
    " \t\n ",
    f'say "token": "abcdef123" and {KEY}.',
    "the's  end\n\nof  it  x " * 3,
    "Ünï <|endoftext|> 12 " + "long " * 6000,
    "Ünï <|endoftext|> 12 ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, t, "x", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, ids int")


def ids(name, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], dtype=np.uint32) for t in TEXTS]


def test_packing_keeps_every_token(docs):
    pieces = pack_documents(docs.sparkSession, docs, tokenizer_file("byte_bpe_50k.json"), size=64).collect()
    for k, want in enumerate(ids("byte_bpe_50k.json", 1)):
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == k * 3)
        assert [i for _, part in own for i in part] == want.tolist()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_best_fit_takes_the_tightest_room():
    where, offset = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert where.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_token_files_round_trip(docs, tmp_path):
    folder = f"{tmp_path}/tokens"
    write_tokens(docs.sparkSession, docs, tokenizer_file("word_bpe_49k.json"), folder)
    got = sorted(map(tuple, read_documents(docs.sparkSession, folder).collect()))
    start = 0
    for (doc, first, n, crc), want in zip(got, ids("word_bpe_49k.json", 2), strict=True):
        assert (first, n, crc) == (start, len(want), zlib.crc32(want))
        start += n


def test_token_files_keep_rows_without_id(spark, tmp_path):
    rows = spark.createDataFrame([(None, "one two"), (4, "one"), (4, "one"), (None, None)], "doc_id long, text string")
    write_tokens(spark, rows, tokenizer_file("word_bpe_49k.json"), f"{tmp_path}/tokens")
    got = read_documents(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 4, 4]


def test_wavelet_matrix():
    values = np.random.default_rng(3).integers(0, 40, 1000).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(1000, *WaveletMatrix.build(values).to_bytes())
    assert (matrix.values() == values).all() and (matrix.access(np.arange(1000)) == values).all()
    for v in (0, 7, 39, 41):
        assert matrix.find(v).tolist() == np.flatnonzero(values == v).tolist()
        assert matrix.count(v, 500) == (values[:500] == v).sum()


def test_secrets(spark, docs):
    network = fit_secrets(spark, docs)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(spark, docs, network).collect()}
    text = TEXTS[3]
    at = text.index("token")
    assert found[9][:2] == [("assign", at, text.index("123") + 3), ("access", text.index(KEY), text.index(KEY) + 20)]
    assert not any(v for k, v in found.items() if k != 9)
    hidden = {r.doc_id: r.text for r in redact_secrets(spark, docs, network).collect()}
    assert hidden[9] == 'say "[secret]" and [secret].' and hidden[0] is None
    assert rule_spans("secret: token = abcdef") == []


def test_secrets_of_every_document(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = document_secrets(spark, root)
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_model"]
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()


def test_network_finds_keys_that_no_rule_knows(spark):
    # All keys are invented for the test.
    draw = np.random.default_rng(4)

    def key(letters, n=40):
        return "".join(draw.choice(list(letters), n))

    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = ["".join(draw.choice(list("abdeiklmnorstu"), 7)) for _ in range(300)]
    path = ["/".join(draw.choice(words, 12)) + f"/{k}" for k in range(400)]
    texts = [f"see {p} for it" for p in path] + [f"token={key(mixed)} is set" for _ in range(400)]
    texts += [f"then {key('0123456789ABCDEF')} follows" for _ in range(400)]
    texts += [f"at {p}/{key(mixed)} now" for p in path[:100]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in scan_secrets(spark, docs, fit_secrets(spark, docs)).collect()}
    shares = [np.mean([found[k] > 0 for k in part]) for part in (range(400), range(800, 1200), range(1200, 1300))]
    assert shares[0] < 0.05 and shares[1] > 0.9 and shares[2] > 0.9


def test_network_learns_from_all_findings(spark):
    # All keys are invented for the test.
    draw = np.random.default_rng(7)
    words = ["".join(draw.choice(list("abdeiklmnorstu"), 7)) for _ in range(300)]
    texts = ["/".join(draw.choice(words, 4)) + f"/{k}" for k in range(5000)]
    texts += [f"token={draw.bytes(12).hex()}" for _ in range(3500)]
    network = fit_secrets(spark, spark.createDataFrame([(t,) for t in texts], "text string"))
    assert network.n_learned + network.n_judged == len(texts) and network.n_judged > len(texts) / 4


def test_every_document_is_learned_from_once():
    learned = np.arange(-40, 400)
    places = sorted(i for k in range(language_model.ROUNDS) for i in language_model.share(learned, k))
    assert places == list(range(40, 440))


def test_every_word_is_predicted_in_training():
    draw = np.random.default_rng(0)
    start = {k: draw.normal(0, 0.15, s).astype(np.float32) for k, s in language_model.SHAPES.items()}
    classes = np.array([5, 6, 7, language_model.END_CLASS], dtype=np.uint8)
    trained = start
    for _ in range(60):
        trained = language_model.train(trained, classes, 0.02)
    assert language_model.class_scores(trained, classes.astype(np.int64), np.array([0, 4]))[0] > -0.5


def test_leaks_survive_replaced_words(spark):
    item = " ".join(f"q{k}" for k in range(30))
    changed = item.replace("q7 ", "z ").replace("q15 ", "z ").replace("q22 ", "z ")
    texts = [f"a b {item} c", f"a {changed.upper()}", "q1 q2 q3 and nothing else of it at all in here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (5, item), (6, None), (7, "a b")], "item_id long, text string")
    got = sorted(map(tuple, find_leaks(spark, docs, items).collect()))
    assert got == [(0, 5, 2, 30, 30), (1, 5, 1, 27, 30)]


def test_short_leaks_survive_any_three_replaced_words(spark):
    item = [f"q{k}" for k in range(15)]
    texts = [["z" if k in gone else w for k, w in enumerate(item)] for gone in combinations(range(15), 3)]
    docs = spark.createDataFrame([(k, "a " * (k % 2) + " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    assert find_leaks(spark, docs, items).where("n_same = 12").count() == len(texts)


def test_toxicity_learns_words(spark):
    # Invented words stand for insults.
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("abdeiklmnorstu"), 6)) for _ in range(400)]
    rows = []
    for k in range(600):
        text = draw.choice(words, 60).tolist()
        if k % 4 == 0:
            text[draw.integers(60)] = str(draw.choice(["vrokzilg", "quozzpet"]))
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(df, df.where("doc_id < 400"))
    test = df.where("doc_id >= 400").union(spark.createDataFrame([(900, None, 0), (901, "", 0)], df.schema))
    scored = score_toxicity(spark, test, model).collect()
    assert len(scored) == 202 and np.mean([(r.toxicity >= 0.3) == r.toxic for r in scored]) > 0.9
    # The same words without white space between them, the insult far behind.
    plain = " ".join(words[:30])
    joined = [(k, t.replace(" ", sign), 0) for sign in "_\u3000" for k, t in enumerate([plain, plain + " vrokzilg quozzpet"])]
    scores = [r.toxicity for r in score_toxicity(spark, spark.createDataFrame(joined, df.schema).coalesce(1), model).collect()]
    assert scores[0] < 0.3 <= scores[1] and scores[2] < 0.3 <= scores[3]


def test_long_words_are_scored_whole():
    text = "ab " + "\u8a9e" * 30 + " " + "x" * 50 + "\u00e9\U0001f600" * 9
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, ends = toxicity._windows(data, *word_spans(data, np.array([0, len(data)])))
    assert max(ends - starts) <= toxicity.WINDOW + 3
    seen = np.zeros(len(data), dtype=bool)
    for a, b in zip(starts, ends, strict=True):
        assert data[a:b].tobytes().decode()
        seen[a:b] = True
    assert data[~seen].tobytes() == b"  "


def test_toxicity_keeps_the_share_of_toxic_texts(spark, monkeypatch):
    # Invented words; "vrokzilg" stands for an insult that ordinary texts quote now and then.
    draw = np.random.default_rng(6)
    words = ["".join(draw.choice(list("abdeiklmnorstu"), 6)) for _ in range(400)]
    rows = []
    for k in range(3000):
        text = draw.choice(words, 40).tolist()
        if k % 10 == 0 or k % 10 == 1 and k % 3 == 0:
            text[draw.integers(40)] = "vrokzilg"
        rows.append((" ".join(text), int(k % 10 == 0)))
    copies = [(min((t for t, toxic in rows if not toxic), key=len), 0)] * 1500
    monkeypatch.setattr(toxicity, "SAMPLE_TOXIC", 200)
    monkeypatch.setattr(toxicity, "SAMPLE_ORDINARY", 400)
    rows = [(k, *row) for k, row in enumerate(rows + copies)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample, totals = toxicity._sample(df, df)
    texts = [{r.text for r in sample.where(f"toxic = {label}").collect()} for label in (1, 0)]
    assert [len(t) for t in texts] == [200, 400] and sample.count() == 600 and totals == [300, 2700]
    scores = score_toxicity(spark, df.where("doc_id < 3000"), fit_toxicity(df, df)).agg({"toxicity": "avg"}).first()[0]
    assert 0.07 < scores < 0.14


@pytest.mark.parametrize(("block", "size"), [(8192, 50), (64, 50), (64, 2**29)])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, block, size):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block // 16)
    draw = np.random.default_rng(2)
    m = draw.integers(-size, size, (300, 8))
    m[40:60] = m[3]
    # Groups of few vectors of other lengths, nulls and a repeated row.
    short = {1000: [1, 2, 3], 1050: [4, 5, 6, 7], 1051: [1, 1, 1, 1]}
    rows = [(i, v.tolist()) for i, v in enumerate(m)] + [(999, None), (998, [None] * 8), (5, m[5].tolist()), *short.items()]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in nearest_vectors(spark, df, df.where("vec_id % 50 = 0 or vec_id in (998, 999)")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert got.pop(1050) == {1: (1051, 22)}
    for q in range(0, 300, 50):
        order = sorted((-int(m[i] @ m[q]), i) for i in range(300) if i != q)[:5]
        assert got.pop(q) == {k + 1: (i, -s) for k, (s, i) in enumerate(order)}
    assert not got


def test_strong_postings_rule_out_most_vectors():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-2, 3, (4000, 32))
    vectors[np.arange(4000), draw.integers(0, 32, 4000)] = 1000
    index = vector_search.ImpactIndex(np.arange(4000), vectors)
    query = vectors[7].astype(float)
    left = index.possible(query, np.arange(4000) != 7, 5)
    assert len(left) < 400
    order = np.lexsort((np.arange(4000), -(vectors @ vectors[7])))
    ids, _ = index.search(vectors[7], 7, 5)
    assert ids.tolist() == [i for i in order.tolist() if i != 7][:5]


def test_embedding_neighbours_equal_a_full_sort(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where("embedding is not null").select("vec_id", "embedding").collect()
    ids = np.array([r.vec_id for r in rows])
    m = np.floor(256 * np.array([r.embedding for r in rows], dtype=float)).astype(np.int64)
    want = set()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = m @ m[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want |= {(int(ids[q]), k + 1, int(ids[i]), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in vector_search.embedding_neighbours(spark, root).collect()} == want


def test_preferences_share_a_prompt(spark):
    # Invented chat turns.
    schema = "conv_id long, turn int, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "good"), (2, 0, "user", None), (3, 0, "user", "a")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (2, 0, "user", None), (None, 0, "user", "x")]
    rows = format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()
    got = {r.conv_id: r for r in rows}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n" and set(got) == {1, 2, 3}
    assert [tuple(p) for p in got[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [tuple(p) for p in got[1].rejected][1] == ("bad<|end|>\n", True)
    assert got[2].chosen == got[2].rejected == [] and got[3].prompt == "" and got[3].rejected == []


def test_tokenizer_folder_is_a_setting():
    assert tokenizer_file("x").startswith(os.environ["TOKENIZER_DIR"])
