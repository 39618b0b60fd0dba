"""Embedding groups against a plain comparison of all pairs."""

import numpy as np

from claimsight.llm import embeddings
from tests.llm.test_simhash import components


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    rows = []
    for i in range(160):
        vector = centres[i % 6] + rng.normal(size=20) * rng.choice([0, 0.1, 0.25, 0.4])
        rows.append((i, (vector * rng.choice([1, 2])).astype(np.float32).tolist(), i % 2, 0))
    odd = [None, [], [0.0] * 20, [None] * 20, [float("nan")] * 20, [float("inf")] + [1.0] * 19, [1.0, 2.0], [1.0, 2.0]]
    rows += [(200 + i, v, 0, 0) for i, v in enumerate(odd)] + [(300, rows[0][1], None, 0), (301, rows[0][1], 0, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node int").repartition(3)

    def usable(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    known = {i: (label, np.array(v, np.float64)) for i, v, label, _ in rows if usable(v) and label is not None}

    def linked(a, b):
        if a == b or a not in known or b not in known or known[a][0] != known[b][0] or len(known[a][1]) != len(known[b][1]):
            return False
        x, y = known[a][1], known[b][1]
        return x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.93

    ids = [r[0] for r in rows]
    group = components(ids, linked)
    expected = {i: (sum(linked(i, j) for j in ids), group[i], group[i] == i) for i in ids}
    assert sum(v[0] for v in expected.values()) > 100
    for block in (1024, 16):
        found = {r["vec_id"]: tuple(r)[1:] for r in embeddings.embedding_groups(frame, block=block).collect()}
        assert found == expected


def test_chain_inside_a_tile_stays_connected():
    # 3-1, 3-4 and 4-2: following only each node's smallest neighbour would lose 3-4
    roots = embeddings.local_roots(np.array([3, 3, 4]), np.array([1, 4, 2]), 6)
    assert roots.tolist() == [0, 1, 1, 1, 1, 5]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.embedding_groups(frame).count() == 0
