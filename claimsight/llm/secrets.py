"""Secrets in text: fixed formats, and a linear-chain conditional random field for the rest.

The field tags every token as the begin of a secret, inside one or outside,
from the token's shape, the words around it and how code-like the whole text
is. It learns from the spans that the fixed formats find. Decoding is Viterbi's
algorithm, run only where a token is not certain to be outside: when a token's
lead for "outside" exceeds anything its transitions could gain, the chain falls
apart there without changing the best path.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from claimsight.llm.labels import document_share
from claimsight.llm.words import map_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "tagged")
TOKEN = re.compile(r"[\w+/=-]+|[^\w\s+/=-]")
OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 14
CACHED = 300_000  # tokens whose scores a worker remembers
WINDOW = 12  # tokens on either side of a training span


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of secrets with a known format."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)] if "AKIA" in text else []
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


SHAPES = {**{c: "A" for c in map(chr, range(65, 91))}, **{c: "a" for c in map(chr, range(97, 123))},
          **{c: "9" for c in "0123456789"}}
PLAIN = ("changes 1", "digits 0", "kinds a")


def token_features(token: str) -> tuple[str, ...]:
    """Length, changes between kinds of characters, share of digits and kinds of characters of a token."""
    length = f"length {min(len(token), 40) // 4}"
    if token.isalpha() and token.islower():
        return length, *PLAIN
    shape = "".join(SHAPES.get(c, "a" if c.isalpha() else c) for c in token)
    changes = 1 + sum(x != y for x, y in zip(shape, shape[1:]))
    return (length, f"changes {min(changes, 8)}", f"digits {4 * shape.count('9') // len(shape)}",
            f"kinds {''.join(sorted(set(shape)))[:6]}")


def cue(token: str) -> tuple[str, ...]:
    """The word itself, as a feature, when it is short."""
    return (f"word {token.lower()}",) if len(token) <= 10 else ()


def text_level(text: str) -> int:
    """How code-like a text is: 0 to 3, from its share of assignment and bracket signs."""
    signs = sum(map(text.count, "=:{}_"))
    return int(np.searchsorted([1, 0.002 * len(text), 0.02 * len(text)], signs, side="right")) if signs else 0


def _bucket(place: str, feature: str) -> int:
    return zlib.crc32(f"{place} {feature}".encode()) % BUCKETS


@dataclass
class SecretTagger:
    """Weights of features and transitions per tag, and the words that were seen in training."""

    weights: np.ndarray  # buckets x tags
    moves: np.ndarray  # from tag x to tag
    cues: frozenset
    known: dict = field(default_factory=dict, repr=False)  # token to row of scores
    rows: dict = field(default_factory=dict, repr=False)  # features to row of scores
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 3, 3)), repr=False)

    def emissions(self, tokens: list[str], level: int) -> np.ndarray:
        """Tag scores of each token from itself, its neighbours and the text."""
        if len(self.known) > CACHED:
            self.known = {}
        known = self.known
        for token in (t for t in set(tokens) if t not in known):
            word = cue(token)
            features = token_features(token) + (word if word and word[0] in self.cues else ())
            if features not in self.rows:
                self.rows[features] = len(self.rows)
                new = [self.weights[[_bucket(p, f) for f in features]].sum(0) for p in ("own", "next", "before")]
                self.scores = np.concatenate([self.scores, [new]])
            known[token] = self.rows[features]
        rows = self.scores[np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))]
        total = rows[:, 0] + self.weights[_bucket("text", str(level))]
        total[:-1] += rows[1:, 1]
        total[1:] += rows[:-1, 2]
        return total

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """The best tag sequence."""
        tags = np.zeros(len(emissions), np.int64)
        # the most that a tag's transitions can gain over those of "outside", on each side; none at an end of the text
        gains = (self.moves - self.moves[:, :1]).max(axis=0).clip(0) + (self.moves - self.moves[:1]).max(axis=1).clip(0)
        open_ = np.flatnonzero((emissions + gains)[:, BEGIN:].max(axis=1) >= emissions[:, OUTSIDE])
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            if len(run):
                last = run[-1] == len(emissions) - 1
                tags[run] = self._viterbi(emissions[run], run[0] > 0, not last)
        return tags

    def _viterbi(self, emissions: np.ndarray, after: bool, before: bool) -> list[int]:
        """Best tags of a run; ``after`` and ``before``: a token that is outside stands on that side."""
        best, back = emissions[0] + (self.moves[OUTSIDE] if after else 0), []
        for row in emissions[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tag = int((best + (self.moves[:, OUTSIDE] if before else 0)).argmax())
        tags = [tag]
        for step in reversed(back):
            tags.append(tag := int(step[tag]))
        return tags[::-1]

    def tagged_spans(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, "tagged") of every run of tokens that the field marks as a secret."""
        tokens = TOKEN.findall(text)
        if not tokens:
            return []
        tags = self.decode(self.emissions(tokens, text_level(text)))
        if not tags.any():
            return []
        spans = []
        for match, tag in zip(TOKEN.finditer(text), tags):
            if tag == INSIDE and spans and spans[-1][2]:
                spans[-1] = (spans[-1][0], match.end(), True)
            elif tag:
                spans.append((match.start(), match.end(), True))
            elif spans:
                spans[-1] = (*spans[-1][:2], False)
        return [(s, e, "tagged") for s, e, _ in spans]


def training_windows(text: str) -> list[tuple[list[str], list[int], int]]:
    """(tokens, tags, level) around each secret of known format, and from some places without any."""
    matches = list(TOKEN.finditer(text))
    values = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    values = sorted(values + [s[:2] for s in fixed_spans(text) if s[2] != "assign"])
    tags, at = [OUTSIDE] * len(matches), 0
    for i, match in enumerate(matches):
        while at < len(values) and values[at][1] <= match.start():
            at += 1
        if at < len(values) and values[at][0] < match.end():
            tags[i] = INSIDE if i and tags[i - 1] and matches[i - 1].start() >= values[at][0] else BEGIN
    places, chance = [i for i, tag in enumerate(tags) if tag == BEGIN], zlib.crc32(text.encode())
    if places or chance % 8 == 0:
        places.append(chance // 8 % max(len(tags), 1))
    level = text_level(text)
    return [([m[0] for m in matches[max(0, i - WINDOW):i + WINDOW]], tags[max(0, i - WINDOW):i + WINDOW], level)
            for i in places if matches]


def train(windows: list[tuple[list[str], list[int], int]], steps: int = 40, ridge: float = 1e-4) -> SecretTagger:
    """Maximise the likelihood of the tags by adaptive gradient steps over all windows at once."""
    weights, moves = np.zeros((BUCKETS, 3)), np.zeros((3, 3))
    windows = [w for w in windows if w[0]]
    size = max((len(w[0]) for w in windows), default=1)
    places, rows, real = [], [], np.zeros((len(windows), size))
    tags = np.zeros((len(windows), size), np.int64)
    for i, (tokens, own, level) in enumerate(windows):
        features = [token_features(t) + cue(t) for t in tokens]
        real[i, :len(tokens)], tags[i, :len(own)] = 1, own
        for j in range(len(tokens)):
            found = [_bucket("own", f) for f in features[j]] + [_bucket("text", str(level))]
            found += [_bucket("next", f) for f in features[j + 1]] if j + 1 < len(tokens) else []
            found += [_bucket("before", f) for f in features[j - 1]] if j else []
            places += found
            rows += [i * size + j] * len(found)
    places, rows = np.array(places, np.int64), np.array(rows, np.int64)
    squares = np.full((BUCKETS, 3), 1e-8), np.full((3, 3), 1e-8)
    truth = np.eye(3)[tags] * real[..., None]
    pairs = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
    for _ in range(steps if windows else 0):
        scores = np.stack([np.bincount(rows, weights[places, k], len(windows) * size) for k in range(3)], axis=1)
        chance, moved = _marginals(scores.reshape(len(windows), size, 3), moves, real)
        error = (truth - chance).reshape(-1, 3)[rows]
        slope = np.stack([np.bincount(places, error[:, k], BUCKETS) for k in range(3)], axis=1) - ridge * weights
        for value, change, square in ((weights, slope, squares[0]), (moves, pairs - moved - ridge * moves, squares[1])):
            square += change * change
            value += 0.5 * change / np.sqrt(square)
    return SecretTagger(weights, moves, frozenset(c for w in windows for t in w[0] for c in cue(t)))


def _marginals(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: chance of every tag per token, and the expected number of each transition."""
    def total(x, axis):
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    steps = scores.shape[1]
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, steps):
        new = total(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        ahead[:, t] = np.where(real[:, t, None] > 0, new, ahead[:, t - 1])
    for t in range(steps - 2, -1, -1):
        new = total(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where(real[:, t + 1, None] > 0, new, behind[:, t + 1])
    whole = total(ahead[:, -1], 1)[:, None, None]
    chance = np.exp(ahead + behind - whole) * real[..., None]
    both = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - whole[..., None]
    return chance, (np.exp(np.minimum(both, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))


def fit_secrets(docs: DataFrame, sample: int = 20_000, windows: int = 4000) -> SecretTagger:
    """Train on at most ``windows`` distinct windows from about ``sample`` documents."""
    def extract(batches):
        for batch in batches:
            found = [w for t in batch.column("text").to_pylist() if t for w in training_windows(t)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w[0] for w in found], pa.list_(pa.string())), pa.array([w[1] for w in found], pa.list_(pa.int32())),
                 pa.array([w[2] for w in found], pa.int32())], ["tokens", "tags", "level"])

    found = map_batches(document_share(docs.select("text"), sample), extract, "tokens array<string>, tags array<int>, level int")
    rows = found.distinct().orderBy(F.xxhash64("tokens", "tags"), "tokens").limit(windows).collect()
    return train([(r["tokens"], r["tags"], r["level"]) for r in rows])


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """(doc_id, spans) of every row of ``docs(doc_id, text, ...)``.

    Spans are (start, end, kind) in code points, by start and then kind. Those
    of fixed formats always stay; tagged ones are added where they overlap none. Null texts have no spans.
    """
    def find(batches):
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                fixed = fixed_spans(text or "")
                more = [s for s in tagger.tagged_spans(text or "") if not any(s[0] < f[1] and f[0] < s[1] for f in fixed)]
                found.append([dict(zip(("start", "end", "kind"), s))
                              for s in sorted(fixed + more, key=lambda s: (s[0], KINDS.index(s[2])))])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), find,
                       "doc_id long, spans array<struct<start: long, end: long, kind: string>>")
