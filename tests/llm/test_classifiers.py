"""Toxicity and quality models on held-out texts; the insults and texts are made up for the test."""

from itertools import combinations

import numpy as np

from claimsight.llm import quality, toxicity

INSULTS = ["blockhead", "nitwit", "dimwit", "numbskull"]


def corpus(count=600, seed=0):
    rng = np.random.default_rng(seed)
    syllables = ["ta", "ren", "lo", "mi", "shu", "ver", "ka", "po"]
    words = ["".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(400)]
    texts, labels = [], []
    for i in range(count):
        text = list(rng.choice(words, 40))
        if i % 4 == 0:
            for word in rng.choice(INSULTS, 3, replace=False):
                text.insert(int(rng.integers(40)), str(word))
        texts.append(" ".join(text))
        labels.append(int(i % 4 == 0))
    return texts, np.array(labels)


def test_kernel_counts_common_subsequences():
    def features(word):
        found = {}
        for i, j, k in combinations(range(len(word)), 3):
            cell = word[i] + word[j] + word[k]
            found[cell] = found.get(cell, 0) + toxicity.DECAY ** (k - i + 1)
        return found

    def kernel(a, b):
        a, b = features(a), features(b)
        dot = lambda x, y: sum(v * y.get(c, 0) for c, v in x.items())
        return dot(a, b) / np.sqrt(dot(a, a) * dot(b, b))

    words = ["nitwit", "nixtwit", "banana", "aaaa", "tin"]
    alphabet = {c: i + 1 for i, c in enumerate(sorted(set("".join(words))))}
    expected = [[kernel(a, b) for b in words] for a in words]
    assert np.allclose(toxicity.kernel_values(words, words, alphabet), expected, atol=1e-5)


def test_toxicity_on_held_out_and_disguised_texts(spark):
    model = toxicity.train(*corpus())
    texts, labels = corpus(200, seed=1)
    chance = model.probabilities([model.worst(toxicity.candidates(t)) for t in texts])
    assert ((chance >= 0.5) == labels).mean() > 0.97
    gapped = "ta ren b l o c k h e a d lo nit-wit ka numbsskull"
    rows = [(1, gapped, 0.0), (2, None, 0.0), (None, "", 0.0), (3, "taren " * 20_000, 0.0), (4, "x" * 50_000, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double")
    found = {r["row"]["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert found[1] >= 0.5 and max(v for i, v in found.items() if i != 1) < 0.5


def test_models_without_two_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, label int")
    for given in (labels, labels.limit(0)):
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, given)).collect()
        assert all(0 <= r["toxicity"] <= 1 for r in scored)
        scores = quality.score_quality(docs, quality.fit_quality(docs, given)).collect()
        assert len(scores) == 2 and all(0 <= r["score"] <= 1 for r in scores)


def test_quality_on_held_out_texts():
    texts, _ = corpus(600)
    junk = lambda t: " ".join(w.upper() + "!!" for w in t.split())
    examples = [(i % 2, quality.ngram_buckets(t if i % 2 else junk(t))) for i, t in enumerate(texts)]
    model = quality.train(examples[:400])
    assert np.mean([(model.score(b) >= 0.5) == label for label, b in examples[400:]]) > 0.97


def test_scoring_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "plain words", "a", 2.0), (2, None, None, None)],
                                 "doc_id long, text string, `source url` string, toxicity double")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, label int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert sorted(scored.select("row.*").collect()) == sorted(docs.collect())
