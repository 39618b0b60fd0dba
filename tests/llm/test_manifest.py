"""Proofs of the manifest against a tree built step by step in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from claimsight.llm import manifest, queries


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and per leaf its siblings from left to right, level by level."""
    level = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    siblings = [[] for _ in leaves]
    while len(level) > 1:
        above = []
        for run in (level[i:i + 2] for i in range(0, len(level), 2)):
            for node in run:
                for member in node[1]:
                    siblings[member] += [other[0] for other in run if other is not node]
            above.append((digest("".join(n for n, _ in run)), sum((m for _, m in run), [])))
        level = above
    return level[0][0], siblings


def plain_leaf(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_proofs(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([plain_leaf(*r) for r in sorted(groups[g], key=lambda r: r[0])]) for g in ordered}
    root, tops = plain_tree([trees[g][0] for g in ordered])
    return {row[0]: (plain_leaf(*row), trees[g][0], root, digest("".join(trees[g][1][i] + tops[at])))
            for at, g in enumerate(ordered) for i, row in enumerate(sorted(groups[g], key=lambda r: r[0]))}


@pytest.mark.parametrize("block_levels", [2, 12])
def test_proofs_match_plain_tree(spark, tmp_path, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    langs = ["en"] * 37 + [None] * 5 + ["", "é", "de", "de", "de"] + ["z"] * 16
    rows = [(i * 3, ["web", None, "ü"][i % 3], lang, None if i % 5 == 0 else i, None if i % 11 == 0 else "wörd " * i)
            for i, lang in enumerate(langs)]
    rows[3] = (*rows[3][:4], "long " * 50_000)
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_proofs(spark, str(tmp_path)).collect()
    expected = plain_proofs(rows)
    assert {r["doc_id"]: tuple(r)[1:5] for r in found} == expected and len(found) == len(rows)
    altered = spark.createDataFrame(rows, schema).where("crc32(cast(doc_id AS string)) % 7 = 0 AND n_chars IS NOT NULL")
    assert {r["doc_id"] for r in found if not r["verified"]} == {r["doc_id"] for r in altered.collect()} != set()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a", 1), (None, "a", 1), (1, None, 2)], "doc_id long, key string, `a place` int")
    prove = lambda df: manifest.merkle_proofs(df, manifest.leaf_hash(F.col("doc_id"), F.col("a place")), F.col("key"),
                                              F.col("doc_id"), [F.col(f"`{c}`") for c in df.columns])
    found = prove(docs).select("row.*", "root", manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(found) == 3 and all(r["folded"] == r["root"] for r in found)
    assert prove(docs.limit(0)).count() == 0
    one = prove(docs.limit(1)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["path"] == []
