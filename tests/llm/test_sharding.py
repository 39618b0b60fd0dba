"""Shards of equal bytes that keep equal texts together."""

import random
import zlib
from collections import defaultdict

from claimsight.llm import sharding


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcé") for _ in range(rng.randrange(300))) for _ in range(3000)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), 1) for i in range(4000)]
    rows += [(4000, None, None, None, 1), (4001, "", "en", "a", 1), (None, "x", "en", "a", 1), (4002, "twice", "en", "a", 1), (4002, "twice", "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").repartition(5)
    for shards in (8, 5):
        found = sharding.assign_shards(docs, shards).collect()
        assert len(found) == len(rows)
        size, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
        for r in found:
            size[r["shard"]] += r["size"]
            slots[r["shard"]].append(r["slot"])
            places[r["text_crc32"], r["size"]].add(r["shard"])
        assert sorted(size) == list(range(shards)) and max(size.values()) < 1.02 * min(size.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(p) == 1 for p in places.values())
    by_id = {r[0]: len((r[1] or "").encode()) + 1 for r in rows}
    assert all(by_id[r["doc_id"]] == r["size"] for r in found)
    assert {r["text_crc32"] for r in found if r["doc_id"] in (4000, 4001)} == {zlib.crc32(b"")}


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s"), (2, "a", "en", "s")], "doc_id long, text string, lang string, source string")
    assert len({r["shard"] for r in sharding.assign_shards(docs).collect()}) == 1
    assert sharding.assign_shards(docs.limit(0)).count() == 0
