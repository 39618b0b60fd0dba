"""SimHash groups against a plain comparison of all pairs."""

import random
import re

import xxhash

from claimsight.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one TWO"), (5, "É é x"), (6, "é é x")]
    base = [rng.choice(words) for _ in range(300)]
    for i in range(7, 80):  # near copies, some of them exact
        text = list(base)
        for _ in range(i % 6):
            text[rng.randrange(300)] = rng.choice(words)
        rows.append((i, " ".join(text)))
    rows += [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 40)))) for i in range(80, 120)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == expected


def test_links_connect_close_fingerprints_at_every_distance(spark):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(12):  # clusters dense enough to crowd their cells
        centre = rng.getrandbits(64)
        values |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(25)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (1, 2, 3):
        close = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= bits
        links = [tuple(r) for r in simhash.fingerprint_links(frame, bits).collect()]
        near = {frozenset(link) for link in links}
        assert components(signed, lambda a, b: frozenset((a, b)) in near) == components(signed, close)


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d", 1), (1, "a b c d", 2), (1, "a b c d", 2), (None, "a b c d", 3), (None, "q r s", 4)],
                                 "doc_id long, text string, position int").coalesce(1)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(1, "a b c d", 2), (None, "q r s", 4)], key=str)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
