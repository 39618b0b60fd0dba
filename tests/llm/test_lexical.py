"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from claimsight.llm import lexical, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=10):
    held = {i: Counter(plain_terms(t)) for i, t in docs}
    held = {i: c for i, c in held.items() if c}
    n_docs, total = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, tf in held.items():
            m = 100 - 90 + 90 * tf.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in set(plain_terms(text)) if tf[t])
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("small", [True, False])
def test_ranking_matches_plain_scores(spark, tmp_path, monkeypatch, small):
    if small:  # several segments per task and several blocks of items
        monkeypatch.setattr(lexical, "SEGMENT_DOCS", 30)
        monkeypatch.setattr(lexical, "BLOCK_TERMS", 40)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "naïve", "X9", "数据"]
    some = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(65)], k=n))
    docs = [(i, some(rng.randrange(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[i][1]) for i in range(40)] + [(400, None), (401, ""), (402, "--- !"), (403, some(30_000))]
    items = [(i, some(rng.randrange(3, 25))) for i in range(12)] + [(50, None), (51, "unheard of"), (52, "w0")]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.ranked_documents(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


def test_bounds_of_terms_that_never_meet():
    assert lexical.rest_bounds([5, 4, 3], [9, 7]) == [12, 7, 3, 0, 0]
    assert lexical.rest_bounds([5, 4, 3], [0, 0]) == [8, 4, 3, 0, 0]


def test_documents_out_of_reach_are_not_completed():
    """With the pair's joint maximum, a document that only holds frequent terms is never looked at."""
    rare = np.array([0, 1]), np.array([10, 10])
    common = [(np.array([2, 4, 6]), np.array([6, 6, 6])), (np.array([3, 5, 7]), np.array([6, 6, 6]))]
    assert lexical.best_places([rare, *common], [0, 0], 8, 0, 2)[0].tolist() == [0, 1]
    assert lexical.rest_bounds([6, 6], [12])[0] > 10 > lexical.rest_bounds([6, 6], [0])[0]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (1, "a b", 2), (1, "a b", 2)], "doc_id long, text string, score int")
    items = spark.createDataFrame([(1, "a", 5), (1, "b", 5)], "item_id long, text string, doc_id int")
    assert [r["rank"] for r in lexical.search(docs, items).collect()] == [1, 2]
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0
