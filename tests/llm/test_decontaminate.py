"""Benchmark search against exact shingle sets."""

import random
import re

from claimsight.llm import decontaminate


def shingles(text, length):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def test_containment_matches_exact_sets(spark, tmp_path):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([2, 4, 5, 9, 30, 60])))) for i in range(40)]
    items += [(40, None), (41, "?!"), (42, "Three, four"), (None, "one two three four five six")]
    docs = [(0, None), (1, ""), (2, "One, two THREE four; five six!")]
    for i in range(3, 90):
        text = [rng.choice(words) for _ in range(rng.randrange(400))]
        item = items[i % 40][1].split()
        for _ in range(i % 4):
            item[rng.randrange(len(item))] = "changed"
        text[rng.randrange(len(text) + 1):0] = item
        docs.append((i, " ".join(text)))
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, met string")
    frame.repartition(3).write.parquet(str(tmp_path / "docs"))
    frame = spark.read.parquet(str(tmp_path / "docs"))
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["containment"], 9) for r in decontaminate.contaminated(frame, tests).collect()}
    expected = {}
    for doc_id, text in docs:
        for item_id, item in items:
            length = min(5, len(re.findall(r"\w+", item or ""))) or 5
            own, wanted = shingles(text, length), shingles(item, length)
            if wanted and len(own & wanted) >= 0.8 * len(wanted):
                expected[doc_id, item_id] = round(len(own & wanted) / len(wanted), 9)
    assert found == expected and len(found) > 20
    kept = decontaminate.drop_contaminated(frame, tests)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in docs} - {d for d, _ in expected}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 1
    assert decontaminate.drop_contaminated(docs.limit(0), items).count() == 0
