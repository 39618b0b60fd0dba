"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists (name, function). Every function takes (spark, docs,
data_dir), works on all rows its predecessor kept, and returns a DataFrame
that is written as Parquet and read again as the next stage's ``docs``. All
but the last return the columns of ``documents``. ``data_dir`` also holds the
``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimsight.llm import decontaminate, packing, pii, simhash, toxicity
from claimsight.llm.queries import tokenizer_definition
from claimsight.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.where("toxicity < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = pii.redact(docs, pii.fit_spans(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2,048, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_definition(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; stage results go to the session's shared folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
