"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from claimsight.llm import (decontaminate, embeddings, lexical, manifest, packing, pii, quality, secrets, sharding, simhash,
                            substrings, suffixes, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs, labels.where(_fold(F.col("doc_id"), 5) != 0))
    return toxicity.score_toxicity(docs, model).select("row.doc_id", "toxicity").select(
        "doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's shingles found."""
    found = decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector among those of its label."""
    return embeddings.embedding_groups(_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per fixed format, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.fit_secrets(docs))
    fixed = F.filter("spans", lambda s: s["kind"] != "tagged")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(_joined(fixed, lambda s: s["kind"]), 256).alias("base_sha256"),
                        _joined(F.col("spans"), lambda s: s["kind"]).alias("spans"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_private(docs, pii.fit_spans(docs))
    names = F.array(*map(F.lit, pii.KINDS))
    joined = lambda spans: _joined(spans, lambda s: F.get(names, s["kind"]))
    count = lambda i: F.size(F.filter("fixed", lambda s: s["kind"] == i)).cast("long")
    return found.select("row.doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(pii.KINDS)),
                        F.sha2(joined(F.col("fixed")), 256).alias("base_sha256"),
                        joined(F.array_sort(F.concat("fixed", "added"))).alias("spans"))


def _joined(spans: Column, kind) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal bytes."""
    rows = sharding.assign_shards(_table(spark, data_dir, "documents"), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2,048."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_definition())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels.where(_fold(F.col("doc_id"), 4) != 2))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), words=3, max_bits=2)
    return groups.select("doc_id", "fingerprint", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur earlier: word counts and the hash of what is left."""
    kept = substrings.remove_repeats(_table(spark, data_dir, "documents"), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's root and every document's proof, tried on a copy in which every seventh document was altered.

    The altered documents, chosen by their id, state one character more than they have; their proofs must fail.
    """
    docs = _table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = lambda n_chars: manifest.leaf_hash(*(n_chars if f == "n_chars" else F.col(f) for f in fields))
    altered = F.when(_fold(F.col("doc_id"), 7) == 0, leaf(F.col("n_chars") + 1))
    proofs = manifest.merkle_proofs(docs, leaf(F.col("n_chars")), F.col("lang"), F.col("doc_id"),
                                    [F.col("doc_id"), altered.alias("altered")])
    folded = proofs.select("row.doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("path")).alias("proof_sha256"),
                           manifest.fold(F.coalesce("row.altered", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by the weight of their common terms."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 10)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that occur anywhere else: byte counts and the hash of what is left."""
    left = suffixes.remove_shared(_table(spark, data_dir, "documents"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
