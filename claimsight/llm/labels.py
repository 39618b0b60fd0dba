"""Bounded samples of labelled documents for training the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """(label, text) of at most ``limit`` rows of ``labels(doc_id, label)``, chosen by a hash of the id.

    Rows without id or label, or whose document is missing, are left out. The
    bound is what makes it safe to broadcast the sample and to learn from it on the driver.
    """
    chosen = (labels.select("doc_id", "label").where("doc_id IS NOT NULL AND label IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")


def document_share(docs: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` documents chosen by a hash of their text, or all if there are fewer.

    For learning from unlabelled text; the share shrinks as the table grows.
    """
    count = docs.count()
    if count <= limit:
        return docs
    return docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * limit / count))
