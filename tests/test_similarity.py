"""Blocked exact search against brute force, with ties and repeated vectors."""

import numpy as np

from claimsight.functions.vectors import hashed_text_vector, l2_normalize
from claimsight.operators import similarity
from claimsight.operators.similarity import approx_knn, knn_join, vector_of_record
from claimsight.session import materialize


def brute_force(ids, mat, k):
    out = {}
    for i, qid in enumerate(ids):
        cands = [(round(float(mat[i] @ mat[j]), 6), ids[j], float(mat[i] @ mat[j]))
                 for j in range(len(ids)) if ids[j] != qid]
        cands.sort(key=lambda c: (-c[0], c[1]))
        out[qid] = [c[1] for c in cands[:k]]
    return out


def test_blocked_knn_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    mat = rng.normal(size=(120, 6))
    mat[10] = mat[11] = mat[12] = mat[3]  # repeated vectors tie exactly
    mat /= np.linalg.norm(mat, axis=1, keepdims=True)
    ids = [f"c{i:03d}" for i in range(len(mat))]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in zip(ids, mat)], "claim_id string, embedding array<double>")
    got = knn_join(df, df, k=5, block_rows=16).collect()
    by_query = {}
    for r in sorted(got, key=lambda r: (r.claim_id, r["rank"])):
        by_query.setdefault(r.claim_id, []).append(r.neighbor_id)
    assert by_query == brute_force(ids, mat, 5)


def test_knn_with_fewer_candidates_than_k(spark):
    df = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "claim_id string, embedding array<double>")
    got = knn_join(df, df, k=5).collect()
    assert sorted((r.claim_id, r.neighbor_id, r["rank"]) for r in got) == [("a", "b", 1), ("b", "a", 1)]


def test_approx_knn_finds_most_exact_neighbours(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 8))
    mat = np.repeat(centres, 15, axis=0) + 0.05 * rng.normal(size=(300, 8))
    mat /= np.linalg.norm(mat, axis=1, keepdims=True)
    ids = [f"c{i:03d}" for i in range(len(mat))]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in zip(ids, mat)], "claim_id string, embedding array<double>")
    approx = approx_knn(df, k=5, bucket_rows=32).collect()
    exact = brute_force(ids, mat, 5)
    hits = sum(1 for r in approx if r.neighbor_id in exact[r.claim_id])
    assert hits / (5 * len(ids)) > 0.8


def test_vector_of_record_latest_chunks(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [("a", 0, t1, [1.0, 0.0]), ("a", 0, t2, [3.0, 0.0]), ("a", 1, t2, [0.0, 4.0]), ("a", 1, t2, [0.0, 4.0]),
            ("b", 0, t1, [1.0, 1.0]), ("b", 0, t2, None), ("c", 0, t1, [0.0, 0.0]),
            ("d", 0, t1, [1.0]), ("d", 1, t1, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "claim_id string, chunk int, embedded_at timestamp, embedding array<float>")
    got = {r.claim_id: r.embedding for r in vector_of_record(df).collect()}
    assert set(got) == {"a", "c"}
    assert np.allclose(got["a"], [0.6, 0.8])
    assert got["c"] == [0.0, 0.0]


def test_l2_and_hashed_vectors(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],), ([],), (None,)], "v array<double>")
    assert [r[0] for r in df.select(l2_normalize("v")).collect()] == [[0.6, 0.8], [0.0, 0.0], [], None]
    t = spark.createDataFrame([("Denied denied DIABETES",), ("",)], "t string")
    vecs = [r[0] for r in t.select(hashed_text_vector("t")).collect()]
    assert len(vecs[0]) == 64 and abs(sum(x * x for x in vecs[0]) - 1) < 1e-9
    assert max(vecs[0]) > 0.8  # the repeated token dominates
    assert vecs[1] == [0.0] * 64


def test_mean_pool_masks_padding(spark):
    from claimsight.functions.vectors import mean_pool
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]], [1, 1, 0])],
                               "tv array<array<double>>, m array<int>")
    assert df.select(mean_pool("tv", "m")).first()[0] == [2.0, 3.0]


def test_question_vectors_ignore_padding_and_broken_states(spark):
    from claimsight.plans.vectors import question_vectors
    nan = float("nan")
    rows = [(1, 0, True, [3.0, 0.0]), (1, 1, True, [3.0, 8.0]), (1, 2, False, [9.0, 9.0]), (1, 3, True, None), (1, 4, True, [nan, 1.0]),
            (2, 0, True, [0.0, 0.0]), (3, 0, True, [1.0]), (3, 1, True, [1.0, 2.0]), (4, 0, False, [1.0]), (5, 0, True, [])]
    df = spark.createDataFrame(rows, "question_id long, position int, attended boolean, state array<float>")
    assert {r[0]: r[1] for r in question_vectors(df).collect()} == {1: [0.6, 0.8], 2: [0.0, 0.0]}


def shuffles(df) -> int:
    """Shuffles in the plan of a query that hasn't run yet."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_vectors_of_record_are_shuffled_once(spark):
    df = spark.createDataFrame([], "claim_id string, chunk int, embedded_at timestamp, embedding array<float>")
    assert shuffles(vector_of_record(df)) == 1


def test_search_by_several_values_compares_each_pair_of_a_part(spark):
    rows = [("a", [1.0, 0.0], [1, 2]), ("b", [0.9, 0.1], [1]), ("c", [0.5, 0.5], [2, 3]), ("d", [1.0, 1.0], [3]), ("e", [2.0, 2.0], [4])]
    df = spark.createDataFrame(rows, "claim_id string, embedding array<double>, part array<int>")
    for block_rows in (1, 4096):  # groups of several blocks, and of one
        got = knn_join(df, df, k=5, part="part", block_rows=block_rows).collect()
        assert sorted((r.claim_id, r["rank"], r.neighbor_id) for r in got) == [
            ("a", 1, "b"), ("a", 2, "c"), ("b", 1, "a"), ("c", 1, "d"), ("c", 2, "a"), ("d", 1, "c")]


def test_approximate_search_stores_vectors_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(similarity, "materialize", lambda df: stored.append(df) or materialize(df))
    df = spark.createDataFrame([(f"c{i}", [float(i % 7 - 3), float(i % 5 - 2)]) for i in range(60)], "claim_id string, embedding array<double>")
    few, many = [], []
    for tables, seen in ((1, few), (6, many)):
        stored.clear()
        approx_knn(df, tables=tables, bucket_rows=16).collect()
        seen += [s.count() for s in stored]
    assert few == many
