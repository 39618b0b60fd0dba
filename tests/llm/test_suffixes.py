"""Removal of shared passages against a plain count of all windows."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from claimsight.llm import queries, suffixes


def plain_removal(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(t[a:a + length] for _, t in data for a in range(len(t) - length + 1))
    found = []
    for doc_id, text in data:
        gone = bytearray(len(text))
        for a in range(len(text) - length + 1):
            if counts[text[a:a + length]] > 1:
                gone[a:a + length] = b"\1" * length
        runs = sum(1 for a, b in zip(b"\0" + gone, gone) if b > a)
        found.append((doc_id, len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone) if not g)))
    return found


def corpus(length, seed):
    """Texts that share passages of about the given length, beside copies, short texts and repetitive ones."""
    rng = random.Random(seed)
    some = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [some(rng.randrange(length // 2, 4 * length)) for _ in range(5)]
    rows = [(0, None), (1, ""), (2, "a" * 3000), (3, "xyz " * 900), (4, some(length - 5)), (5, some(9000))]
    for i in range(6, 70):
        text = some(rng.randrange(3 * length))
        for _ in range(i % 4):
            passage, at = rng.choice(passages), rng.randrange(len(text) + 1)
            start = rng.randrange(length // 2)
            text = text[:at] + passage[start:start + rng.randrange(length // 2, 4 * length)] + text[at:]
        rows.append((i, text))
    return rows + [(100 + i, rows[6 + i][1]) for i in range(8)]


@pytest.mark.parametrize("length, part", [(400, 4096), (400, 3), (90, 2)])
def test_removal_matches_plain_count(spark, monkeypatch, length, part):
    """Also with so small limits that groups are compared in parts."""
    monkeypatch.setattr(suffixes, "PART", part)
    monkeypatch.setattr(suffixes, "COMPARED_BYTES", 5000 if part < 9 else 4 << 20)
    rows = corpus(length, part)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int").repartition(3)
    found = sorted((tuple(r)[:4] + (bytes(r["kept"]),) for r in suffixes.remove_shared(docs, length).collect()))
    assert found == sorted(plain_removal(rows, length))


def test_query_returns_the_hash_of_what_is_left(spark, tmp_path):
    rows = corpus(400, 8)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(*r[:4], sha256(r[4]).hexdigest()) for r in plain_removal(rows, 400)]
    assert sorted(map(tuple, queries.shared_passages(spark, str(tmp_path)).collect())) == sorted(expected)


def test_text_that_repeats_itself_at_short_distance(spark):
    rng = random.Random(5)
    some = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    rows = [(n, some(60) + (some(n) * 40)[:900] + some(60)) for n in (30, 110, 230, 290)] + [(1, some(1000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r)[:4] + (bytes(r["kept"]),) for r in suffixes.remove_shared(docs, 400).collect())
    assert found == sorted(plain_removal(rows, 400)) and sum(r[2] > 0 for r in found) == 4


def test_arrays_merge_as_batches_arrive(spark):
    family = suffixes.SuffixFamily()
    batches = [["a", "b"], ["b", "c", "c"], ["d"], ["a", "d"], ["e"]]
    found = [sorted((r["head"], r["n"]) for r in family.add(spark.createDataFrame([(h,) for h in b], "head string")).collect())
             for b in batches]
    assert found == [[], [("b", 2), ("c", 2)], [], [("a", 2), ("d", 2)], []]
    assert [size for size, _ in family.arrays] == [4, 1]


@pytest.mark.parametrize("cut", [700, 1 << 20])
def test_every_window_keeps_one_suffix(monkeypatch, cut):
    monkeypatch.setattr(suffixes, "SLICE", cut)
    text = b"some text " * 90 + bytes(range(250)) * 9
    covered = np.concatenate([np.arange(a, b + 1) for _, first, last, _ in suffixes.kept_suffixes(text, np.array([len(text)]), 400)
                              for a, b in zip(first, last)])
    assert sorted(covered) == list(range(len(text) - 399))


def test_odd_rows(spark):
    text = "".join(map(chr, range(300, 700)))
    docs = spark.createDataFrame([(None, text), ("a-1", text + "x"), ("a-1", "other"), ("a-1", "other"), (None, None)],
                                 "doc_id string, text string")
    found = sorted(((r["doc_id"], r["n_removed"], r["n_spans"]) for r in suffixes.remove_shared(docs).collect()), key=str)
    assert found == sorted([(None, 800, 1), ("a-1", 800, 1), ("a-1", 0, 0), ("a-1", 0, 0), (None, 0, 0)], key=str)
    assert suffixes.remove_shared(docs.limit(0)).count() == 0
