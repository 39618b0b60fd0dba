"""Secret spans; all credentials are made up for the test."""

from itertools import product

import numpy as np

from claimsight.llm import secrets


def training_texts():
    rng = np.random.default_rng(1)
    words = ["the", "report", "of", "claims", "was", "sent", "=", ":", "and", "42", "value"]
    code = lambda: "".join(rng.choice(list("abcdef0123456789"), 32))
    return [" ".join(rng.choice(words, 20)) + (f' token = "{code()}" ' if i % 2 else " ") + " ".join(rng.choice(words, 20)) for i in range(200)]


def test_fixed_formats():
    text = 'é Password: "abcdefghijkl" token=short secret=token : abcdefghijklmnop AKIAABCDEFGHIJKLMN AKIA123 0123456789abcdef0 deadbeef'
    found = [(text[s:e], k) for s, e, k in secrets.fixed_spans(text)]
    assert found == [('Password: "abcdefghijkl', "assign"), ("AKIAABCDEFGHIJKLMN", "access"), ("0123456789abcdef0", "hex")]


def test_decoding_finds_the_best_path():
    rng = np.random.default_rng(0)
    for _ in range(60):
        tagger = secrets.SecretTagger(np.zeros((1, 3)), rng.normal(size=(3, 3)), frozenset())
        scores = rng.normal(size=(7, 3)) * 2 + [1, 0, 0]
        value = lambda p: sum(scores[i, t] for i, t in enumerate(p)) + sum(tagger.moves[a, b] for a, b in zip(p, p[1:]))
        assert np.isclose(value(tagger.decode(scores).tolist()), max(map(value, product(range(3), repeat=7))))


def test_tagger_learns_the_context(spark):
    tagger = secrets.train([w for t in training_texts() for w in secrets.training_windows(t)])
    text = 'the token = "Zq8xK2mPw9Lr4TsY7u" was sent'
    assert [text[s:e] for s, e, _ in tagger.tagged_spans("x " + text)] or tagger.tagged_spans(
        text.replace("Zq8xK2mPw9Lr4TsY7u", "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c"))
    assert tagger.tagged_spans("the report of claims was sent and value 42") == []
    docs = spark.createDataFrame([(1, 'key "0123456789abcdef0123"', 1), (2, None, 1), (None, "", 1), (3, "word " * 30_000, 1)],
                                 "doc_id long, text string, spans int")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secrets.find_secrets(docs, tagger).collect()}
    assert found == {1: ["hex"], 2: [], None: [], 3: []}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(docs, secrets.fit_secrets(docs)).count() == 0


def test_copies_of_a_text_teach_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(secrets, "train", seen.extend)
    texts = training_texts()[:20]
    secrets.fit_secrets(spark.createDataFrame([(t,) for t in texts + texts[1:2] * 300], "text string"))
    assert len(seen) == len(set(map(str, seen))) > 10
