"""Text quality by logistic regression on hashed word n-grams.

The model learns with follow-the-regularised-leader updates, which keep most
weights at exactly zero, and scores a text as one sparse dot product.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from claimsight.llm.labels import labelled_sample
from claimsight.llm.words import MULTIPLIER, map_batches, scramble, word_hashes

BUCKETS = 1 << 18
TOKEN = re.compile(r"\w+|[^\w\s]+")
REPEATED = np.uint64(1)  # stands for a word that equals the one before it


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of all one- and two-token n-grams of a text, repeats included."""
    tokens = TOKEN.findall(text or "")
    hashes = word_hashes(tokens, len(tokens))
    marked = hashes.copy()
    marked[1:][hashes[1:] == hashes[:-1]] = REPEATED
    pairs = marked[:-1] * MULTIPLIER + marked[1:]
    return (scramble(np.concatenate([marked, pairs])) % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class NgramModel:
    """Bucket weights, a bias, and the factor that turns n-gram shares into features."""

    weights: np.ndarray
    bias: float
    scale: float

    def score(self, buckets: np.ndarray) -> float:
        total = float(self.weights[buckets].mean()) * self.scale if len(buckets) else 0.0
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def train(examples: list[tuple[int, np.ndarray]], passes: int = 4, alpha: float = 0.1, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.1, scale: float = 60.0) -> NgramModel:
    """Fit on (label, buckets) pairs. The last place of the weights is the bias, which is not regularised."""
    z, n, w = (np.zeros(BUCKETS + 1) for _ in range(3))
    shares = [np.unique(b, return_counts=True) for _, b in examples]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            label, (places, counts) = examples[i][0], shares[i]
            places = np.append(places, BUCKETS)
            values = np.append(counts * (scale / max(counts.sum(), 1)), 1.0)
            lasso, ridge = np.where(places < BUCKETS, l1, 0.0), np.where(places < BUCKETS, l2, 0.0)
            now = np.where(np.abs(z[places]) <= lasso, 0.0, -(z[places] - np.sign(z[places]) * lasso)
                           / ((beta + np.sqrt(n[places])) / alpha + ridge))
            w[places] = now
            slope = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label) * values
            step = (np.sqrt(n[places] + slope * slope) - np.sqrt(n[places])) / alpha
            z[places] += slope - step * now
            n[places] += slope * slope
    return NgramModel(w[:-1].astype(np.float32), float(w[-1]), scale)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> NgramModel:
    """Train on at most ``sample`` rows of ``labels(doc_id, label)``; n-grams are counted by the executors."""
    def hashed(batches):
        for batch in batches:
            buckets = [ngram_buckets(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(buckets, pa.binary())],
                                             ["doc_id", "label", "buckets"])

    chosen = labelled_sample(docs, labels.select("doc_id", F.col("label").cast("int")), sample)
    rows = map_batches(chosen, hashed, "doc_id long, label int, buckets binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["buckets"])))
    return train([(r["label"], np.frombuffer(r["buckets"], np.int32)) for r in rows])


def score_quality(docs: DataFrame, model: NgramModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs(doc_id, text, ...)``; texts without tokens get the model's bias."""
    def score(batches):
        for batch in batches:
            scores = [model.score(ngram_buckets(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")
