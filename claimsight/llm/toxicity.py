"""Toxic language by a subsequence string-kernel support vector machine.

Two words are similar when they share letters in the same order; every letter
skipped on the way weakens the match. An insult with inserted or missing
letters therefore stays close to the plain one. Kernel values against a few
landmark words (Nyström features) feed a linear machine, and a text is as
toxic as its worst word. Words are learnt from labelled texts: insults are
those that toxic texts share and clean ones lack.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import nlargest
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from claimsight.llm.decontaminate import shingle_hashes
from claimsight.llm.labels import labelled_sample
from claimsight.llm.words import map_batches

DECAY = 0.6  # weight of a match per letter it spans
LONGEST = 24  # longer words are compared piece by piece, each piece overlapping half of the one before
CACHED = 400_000  # word scores that a worker remembers
NOISE = re.compile(r"[\W_]+")
SPELLED = re.compile(r"(?<!\w)\w(?:[\W_]{1,3}\w(?!\w)){2,}")  # words written as single letters


def pieces(word: str) -> list[str]:
    """The letters and digits of a word, cut into overlapping pieces if it is long."""
    word = NOISE.sub("", word)
    if len(word) <= LONGEST:
        return [word] if word else []
    return [word[i:i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2)]


def candidates(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, with words spelled letter by letter put together."""
    text = (text or "").lower()
    return set(text.split()).union(NOISE.sub("", s) for s in SPELLED.findall(text))


@lru_cache(maxsize=None)
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of three letters in a word of ``length`` letters, and the weight of each."""
    places = np.array(list(combinations(range(length), 3)), np.int64).T
    return places, (DECAY ** (places[2] - places[0] + 1.0)).astype(np.float32)


def subsequences(words: list[str], alphabet: dict[str, int]):
    """Yield (row numbers, cells, weights) per word length; a cell stands for three letters in order.

    The inner product of two words' weights over equal cells is their
    subsequence kernel, scaled to one for a word with itself. Letters outside
    the alphabet share the number 0.
    """
    lengths = np.array([len(w) for w in words])
    size = len(alphabet) + 1
    for length in np.unique(lengths[lengths > 2]):
        rows = np.flatnonzero(lengths == length)
        codes = np.array([[alphabet.get(c, 0) for c in words[r]] for r in rows], np.int64)
        (i, j, k), weights = _triples(int(length))
        cells = (codes[:, i] * size + codes[:, j]) * size + codes[:, k]
        order = np.argsort(cells, axis=1)
        sorted_cells = np.take_along_axis(cells, order, axis=1)
        starts = np.flatnonzero(np.diff(sorted_cells, axis=1, prepend=-1).ravel())
        sums = np.add.reduceat(weights[order].ravel(), starts) ** 2
        norms = np.sqrt(np.add.reduceat(sums, np.searchsorted(starts, np.arange(len(rows)) * len(weights))))
        yield rows, cells, weights / norms[:, None]


def kernel_values(words: list[str], landmarks: list[str], alphabet: dict[str, int]) -> np.ndarray:
    """Subsequence kernel of every word with every landmark."""
    marks = np.zeros(((len(alphabet) + 1) ** 3, len(landmarks)), np.float32)
    for rows, cells, weights in subsequences(landmarks, alphabet):
        np.add.at(marks, (cells, rows[:, None]), weights)
    values = np.zeros((len(words), len(landmarks)), np.float32)
    for rows, cells, weights in subsequences(words, alphabet):
        for row, own, part in zip(rows, cells, weights):
            values[row] = part @ marks[own]
    return values


@dataclass
class ToxicityModel:
    """The linear machine, summed up as one weight per three letters, and the scale of its probabilities."""

    landmarks: list[str]
    alphabet: dict[str, int]
    table: np.ndarray
    bias: float
    slopes: np.ndarray
    offset: float
    known: dict = field(default_factory=dict, repr=False)

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's decision value of each word (letters and digits only)."""
        values = np.full(len(words), self.bias, np.float32)
        for start in range(0, len(words), 1024):  # long words take about 40 KB each
            for rows, cells, weights in subsequences(words[start:start + 1024], self.alphabet):
                values[start + rows] += (self.table[cells] * weights).sum(axis=1)
        return values

    def learn(self, found: set[str]) -> None:
        """Remember the decision values of new words."""
        if len(self.known) > CACHED:
            self.known.clear()
        new = [w for w in found if w not in self.known]
        parts = [pieces(w) for w in new]
        distinct = list({p for ps in parts for p in ps if len(p) > 2})
        values = dict(zip(distinct, self.margins(distinct).tolist()))
        self.known.update((w, max((values.get(p, self.bias) for p in ps), default=self.bias))
                          for w, ps in zip(new, parts))

    def worst(self, found: set[str]) -> list[float]:
        """The two highest decision values among words; a word unlike any landmark fills up."""
        if not found <= self.known.keys():
            self.learn(found)
        return nlargest(2, [*(self.known[w] for w in found), self.bias, self.bias])

    def probabilities(self, worst: list[list[float]]) -> np.ndarray:
        """The chance that a text is toxic, from the decision values of its two worst words."""
        total = np.array(worst, np.float64).reshape(-1, 2) @ self.slopes + self.offset
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _word_counts(texts: list[str], toxic: np.ndarray) -> tuple[Counter, Counter]:
    """How many toxic and how many clean texts hold each word; near copies of a text count once."""
    seen, counts = set(), (Counter(), Counter())
    for text, label in zip(texts, toxic):
        marks = shingle_hashes(text)[:4].tolist()
        if len(seen.intersection(marks)) < 2:
            counts[0 if label else 1].update({p for w in candidates(text) for p in pieces(w) if len(p) > 2})
        seen.update(marks)
    bad, good = counts
    return bad, Counter({w: n for w, n in good.items() if n > 1 or w in bad})  # others teach nothing


def _surprise(bad: int, good: int, share: float) -> float:
    """Log-likelihood gain of a word's own share of toxic texts over the common one; 0 if it is lower."""
    own = bad / (bad + good)
    if own <= share:
        return 0.0
    return bad * np.log(own / share) + (good * np.log((1 - own) / (1 - share)) if good else 0.0)


def train(texts: list[str], toxic: np.ndarray, landmarks: int = 150) -> ToxicityModel:
    """Fit on texts and their labels (1: toxic). Without both kinds, every text scores the share of toxic ones."""
    bad, good = _word_counts(texts, toxic)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    evidence = {w: _surprise(n, good[w], share) for w, n in bad.items() if n > 1}
    ranked = sorted(evidence, key=lambda w: (-evidence[w], w))
    insults = [w for w in ranked if evidence[w] > np.log(len(bad))] or ranked[:20]
    common = sorted(good, key=lambda w: (-good[w], w))
    if not insults or not common:
        rate = float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
        return ToxicityModel([], {}, np.zeros(1, np.float32), 0.0, np.zeros(2), rate)
    marks = insults[:landmarks] + common[:landmarks // 5]
    alphabet = {c: i + 1 for i, c in enumerate(sorted({c for w in marks for c in w}))}
    gram = kernel_values(marks, marks, alphabet).astype(np.float64)
    values, vectors = np.linalg.eigh(gram)
    root = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
    others = common[:3000]
    for _ in range(3):  # each time, add the clean words that look worst
        words = insults + others
        labels = np.where(np.arange(len(words)) < len(insults), 1.0, -1.0)
        cost = np.where(labels > 0, len(others) / len(insults), 1.0)
        inputs = np.hstack([kernel_values(words, marks, alphabet) @ root, np.ones((len(words), 1))])
        plane = _squared_hinge(inputs, labels, cost)
        model = ToxicityModel(marks, alphabet, _collapse(marks, root @ plane[:-1], alphabet), float(plane[-1]),
                              np.ones(2), 0.0)
        rest = sorted({w for w in common if good[w] > 1} - set(others) - set(insults))
        others = others + [rest[i] for i in np.argsort(-model.margins(rest), kind="stable")[:1500]]
    model.slopes, model.offset = _logistic(np.array([model.worst(candidates(t)) for t in texts]), toxic)
    model.known = {}
    return model


def _collapse(landmarks: list[str], weights: np.ndarray, alphabet: dict[str, int]) -> np.ndarray:
    """The weighted sum of the landmarks' subsequences: one product with it replaces all kernel values."""
    table = np.zeros((len(alphabet) + 1) ** 3, np.float64)
    for rows, cells, parts in subsequences(landmarks, alphabet):
        np.add.at(table, cells, parts * weights[rows][:, None])
    return table.astype(np.float32)


def _squared_hinge(inputs: np.ndarray, labels: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the current margin violators."""
    plane = np.zeros(inputs.shape[1])
    penalty = np.diag([ridge] * (inputs.shape[1] - 1) + [1e-6])
    for _ in range(50):
        hit = labels * (inputs @ plane) < 1
        part = inputs[hit] * cost[hit, None]
        new = np.linalg.solve(penalty + part.T @ inputs[hit], part.T @ labels[hit])
        if np.allclose(new, plane):
            break
        plane = new
    return plane


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset that turn decision values into probabilities of label 1."""
    inputs = np.hstack([values, np.ones((len(values), 1))])
    fit = np.append(np.ones(values.shape[1]), 0.0)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (chance - labels) + 0.1 * fit
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(fit))
        fit = fit - np.clip(np.linalg.solve(bend, slope), -2, 2)
        fit[:-1] = np.maximum(fit[:-1], 0)
    return fit[:-1], float(fit[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> ToxicityModel:
    """Train on at most ``sample`` rows of ``labels(doc_id, label)``; nothing else is learnt from."""
    rows = labelled_sample(docs, labels.select("doc_id", F.col("label").cast("int")), sample).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["text"] or ""))
    return train([r["text"] or "" for r in rows], np.array([r["label"] for r in rows], np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append ``toxicity``, the probability that a text is toxic, to the columns of ``docs(text, ...)``.

    Null and empty texts are scored like a text without any suspicious word.
    """
    def score(batches):
        for batch in batches:
            texts, worst = batch.column("row").field("text").to_pylist(), []
            for start in range(0, len(texts), 32):  # new words of several texts are scored together
                found = [candidates(text) for text in texts[start:start + 32]]
                words = set().union(*found)
                if not words <= model.known.keys():
                    model.learn(words)
                worst.extend(map(model.worst, found))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.probabilities(worst))],
                                             ["row", "toxicity"])

    rows = docs.select(F.struct("*").alias("row"))
    return map_batches(rows, score, StructType([*rows.schema.fields]).add("toxicity", "double"))
