"""Repeat removal against a plain scan of all windows."""

import random
import re

from claimsight.llm import substrings


def plain_removal(rows, length):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        result[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return result


def check(spark, rows, length):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_words int").repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in substrings.remove_repeats(docs, length).collect()}
    assert found == plain_removal(rows, length)


def test_removal_matches_plain_scan(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    passage = [rng.choice(words) for _ in range(45)]
    rows = [(0, None), (1, ""), (2, "x " * 70), (3, "x y " * 30), (4, "short one")]
    for i in range(5, 60):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 80))]
        start = rng.randrange(30)
        if i % 3:
            text[rng.randrange(len(text)):0] = passage[start:start + rng.randrange(5, 45)]
        rows.append((i, "\n ".join(text)))
    rows += [(60 + i, rows[5 + i][1]) for i in range(10)]
    for length in (20, 7, 2):
        check(spark, rows, length)


def test_odd_rows(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(None, text), (2, text), (2, text), (None, None)], "doc_id long, text string")
    found = sorted(((r["doc_id"], r["n_removed"]) for r in substrings.remove_repeats(docs).collect()), key=str)
    assert found == sorted([(None, 25), (2, 0), (2, 0), (None, 0)], key=str)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_one_id_on_two_texts(spark):
    shared, own = [" ".join(f"{c}{i}" for i in range(25)) for c in "ab"]
    docs = spark.createDataFrame([(1, shared), (1, f"{own} {shared} x"), (2, shared), (3, f"y {own}")], "doc_id long, text string")
    found = sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in substrings.remove_repeats(docs).collect())
    assert found == [(1, 25, 0), (1, 51, 0), (2, 25, 25), (3, 26, 25)]


def test_second_hash_depends_on_the_words_alone():
    hashes = substrings.word_hashes([b"a", b"b", b"c", b"a", b"b", b"c", b"b", b"a"], 8)
    first, *rest = substrings.check_hashes(hashes, 3)
    assert [r == first for r in rest] == [False, False, True, False, False]
    assert len(substrings.check_hashes(hashes, 9)) == 0
