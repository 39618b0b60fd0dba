"""Packed pieces put together again, and sequences without overlap or padding."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimsight.llm import packing
from claimsight.llm.queries import tokenizer_definition

TEXTS = [None, "", "Hello World, it's me", "don't  stop\n\nNOW!! 12 345 é ß", "á  x y\x1cz", "<|endoftext|> a",
         "word " * 5000, "ΟΔΟΣ ΣΑΣ", "#" * 3000]


def test_round_trip(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(40)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2)
    pieces = packing.pack_documents(docs, tokenizer_definition(), with_ids=True).collect()
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) and len(p["ids"]) == p["length"] > 0
    for doc_id, text, _ in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p["start"])
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [i for p in own for i in p["ids"]] == expected and {p["doc_tokens"] for p in own} == {len(expected)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([0] + [p["length"] for p in own])
        assert [p["offset"] for p in own] == ends[:-1].tolist()
        assert ends[-1] <= 2048 and int(ends[-1]).bit_count() == 1


def test_costs_are_balanced():
    sizes = np.random.default_rng(0).integers(1, 700, 400)
    cost = defaultdict(float)
    for _, _, size, place, _ in packing.pack(sizes):
        cost[place] += size + size * size / 2048
    full = [c for p, c in cost.items() if p < sizes.sum() // 2048]
    assert max(full) < 1.35 * min(full)


@pytest.mark.parametrize("sizes", [[1], [2048], [2049], [5000, 1], [2047, 2047]])
def test_every_token_is_placed_once(sizes):
    placed = packing.pack(np.array(sizes))
    for doc, size in enumerate(sizes):
        parts = sorted((s, n) for d, s, n, _, _ in placed if d == doc)
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) == size


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_definition()).count() == 0
