"""Personal data in text, found with DataFrame functions alone.

Fixed formats are always taken. Beside them, loose patterns propose further
and overlapping spans: addresses written around the @ sign, digit groups that
fail a check or run into each other, numbers without a country code. Boosted
trees judge those by format and context. They learn from the corpus itself,
where spans that pass all checks stand for personal data and look-alikes that
fail one stand for the rest. Each kind has a threshold of its own, the lowest
at which nearly all selected values of a set-aside part are right; a kind
without look-alikes to learn from gets no further spans. The trees are applied
as plain column expressions, so texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from claimsight.llm.labels import document_share
from claimsight.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the look-behinds keep matching linear in the text; they exclude no match.
FIXED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)*+",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{4}){2,3}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]{1,2}[0-9]{2,6}){2,4}(?![0-9])",
}
# What the trees learn from: the fixed formats, and @ signs between words that are no address.
JUDGED = FIXED | {"email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20@\x20?+(?![A-Za-z0-9-]++\.[A-Za-z0-9-]))"
                           r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"}
# A cheap test that a text can hold a match of either pattern at all.
POSSIBLE = {"email": r"@|\(at\)|\[at\]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20.-]{10}", "phone": r"\+[0-9]|[0-9]{2}[^0-9][^A-Za-z]"}
SPAN = "struct<start: int, end: int, value: string, before: string, after: string>"
CONTEXT = 24  # characters on either side that the trees see
BLOCK = 128  # matches listed at a time
CUES = r"(?i)mail|phone|tel|fax|mobile|call|card|visa|credit|account|contact|address|server|host"


def _once(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once and not again for every element that ``body`` visits."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def located(text: Column, pattern: str, possible: str) -> Column:
    """All matches with their place in code points and the characters around them.

    Places are running sums over matches and the gaps between them. They are listed block by block, since adding to
    a list copies it.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = _once(F.split(text, pattern, -1), lambda gaps: F.arrays_zip(
        matches, F.slice(gaps, F.lit(1), F.size(gaps) - 1), F.slice(gaps, F.lit(2), F.size(gaps)))
        .cast("array<struct<value: string, gap: string, next: string>>"))
    blocks = _once(parts, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")), lambda b: F.slice(all_, b * BLOCK + 1, F.lit(BLOCK))))
    none = F.array().cast(f"array<{SPAN}>")
    start = lambda done, part: done["at"] + F.length(part["gap"])
    step = lambda done, part: F.struct(
        (start(done, part) + F.length(part["value"])).alias("at"),
        F.concat(done["found"], F.array(F.struct(
            start(done, part).alias("start"), (start(done, part) + F.length(part["value"])).alias("end"), part["value"].alias("value"),
            F.right(part["gap"], F.lit(CONTEXT)).alias("before"), F.left(part["next"], F.lit(CONTEXT)).alias("after")))
                 .cast(f"array<{SPAN}>")).alias("found"))
    add = lambda done, block: _once(
        F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("found")), step),
        lambda more: F.struct(more["at"].alias("at"), F.concat(done["found"], F.array(more["found"])).alias("found")))
    found = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("found")), add,
                        lambda done: F.flatten(done["found"]))
    return F.when(text.rlike(possible), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small(part: Column) -> Column:
    number = F.regexp_replace(part, "^0+", "")
    return (F.length(number) <= 3) & (F.coalesce(number.try_cast("int"), F.lit(0)) <= 255)


def passes(kind: str, value: Column) -> Column:
    """Whether a match of a fixed format also passes its check; e-mail addresses always do, but not all that looks like one."""
    digits = _digits(value)
    return {"email": value.rlike(r"@[^@]*\.[A-Za-z0-9-]"), "ip": F.forall(F.split(value, r"\."), _small),
            "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15)}[kind]


def _features(kind: str, span: Column) -> Column:
    """What the trees see of a span: its format and its surroundings, but not the outcome of a check."""
    value, before, after = span["value"], span["before"], span["after"]
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    numbers = [F.length(value), count(value, "[0-9]"), count(value, "[A-Za-z]"), count(value, r"[\x20-]"), count(value, r"\."),
               value.contains("@"), value.rlike(r"^[+(]"), before.rlike(CUES), before.rlike(r"[=:#/_-]\x20?$"),
               before.rlike("[0-9A-Za-z]$"), after.rlike("^[0-9A-Za-z_-]"), after.rlike(r"^[\x20.,-]{0,2}[0-9]"),
               F.lit(KINDS.index(kind))]
    return F.array(*(n.cast("double") for n in numbers))


FEATURES = 13


@dataclass
class SpanModel:
    """Boosted trees as nested (feature, threshold, left, right) or a leaf's value, and the chosen threshold of each kind."""

    trees: list
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        """Probability that a span is personal data."""
        total = reduce(Column.__add__, (_branches(t, features) * F.lit(w) for w, t in self.trees))
        return 1 / (1 + F.exp(-2 * total))


def _branches(tree, features: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(tree)
    place, limit, left, right = tree
    return F.when(features[place] <= limit, _branches(left, features)).otherwise(_branches(right, features))


def _nested(node):
    """A fitted tree as nested tuples."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return int(split.featureIndex()), float(split.threshold()), _nested(node.leftChild()), _nested(node.rightChild())


def _judged(docs: DataFrame, aside: bool) -> DataFrame:
    """(kind, value, features, label) of the spans in ``docs(text, ...)`` that a check can judge.

    A quarter of the distinct values is set ``aside`` from training; only those or only the others are returned.
    """
    wanted = lambda s: (F.pmod(F.xxhash64(s["value"]), F.lit(4)) == 0) == F.lit(aside)
    found = F.flatten(F.array(*(F.transform(
        F.filter(located(F.col("text"), JUDGED[k], POSSIBLE[k]), wanted),
        lambda s: F.struct(F.lit(k).alias("kind"), s["value"].alias("value"), _features(k, s).alias("features"),
                           passes(k, s["value"]).cast("double").alias("label"))) for k in KINDS)))
    # a plain explode would search every text twice, first to filter out those without a match
    return docs.select(F.explode_outer(found).alias("span")).where("span IS NOT NULL").select("span.*")


def fit_spans(docs: DataFrame, sample: int = 20_000, precision: float = 0.98) -> SpanModel | None:
    """Learn from spans that a check can judge; None where they teach nothing.

    The trees see those of about ``sample`` documents. The thresholds come from the set-aside values of all documents.
    """
    spans = _judged(document_share(docs, sample), aside=False)
    spans = materialize(spans.select("label", *(F.col("features")[i].alias(f"f{i}") for i in range(FEATURES))))
    if spans.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(FEATURES)], outputCol="features")
    fitted = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(vectors.transform(spans).select("label", "features"))
    trees = [(w, _nested(t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees)]
    model = SpanModel(trees, {})
    model.thresholds = _thresholds(_judged(docs, aside=True), model, precision)
    return model


def _thresholds(spans: DataFrame, model: SpanModel, precision: float) -> dict[str, float]:
    """Per kind, the lowest score at which the share ``precision`` of the selected values is right.

    It is 2, which no score reaches, if there is none or if no value is wrong: then nothing shows where to draw the line.
    Every distinct value counts once, at its highest score, however often it is copied.
    """
    values = (spans.select("kind", "value", "label", F.floor(model.score(F.col("features")) * 100).alias("bin"))
              .groupBy("kind", "value").agg(F.max("bin").alias("bin"), F.max("label").alias("label")))
    bins = values.groupBy("kind", "bin").agg(F.count("*").alias("n"), F.sum("label").alias("right")).orderBy(F.desc("bin")).collect()
    thresholds = dict.fromkeys(KINDS, 2.0)
    for kind in KINDS:
        own, taken, right = [b for b in bins if b["kind"] == kind], 0, 0
        if all(b["right"] == b["n"] for b in own):
            continue
        for b in own:
            taken, right = taken + b["n"], right + b["right"]
            if right >= precision * taken:
                thresholds[kind] = b["bin"] / 100
    return thresholds


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def find_private(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """(row, fixed, added) of every row of ``docs(text, ...)``, ``row`` holding all its columns.

    Both lists hold (kind, start, end) in code points, kind being a place in
    ``KINDS``, ordered by kind and start. ``fixed`` are matches of the fixed
    formats that pass their checks and may overlap between kinds; ``added``
    are spans that the trees select and that overlap nothing else. A null text has neither.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    span = lambda kind: lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    fixed = F.concat(*(F.transform(F.filter(located(text, FIXED[k], POSSIBLE[k]), lambda s: passes(k, s["value"])), span(k))
                       for k in KINDS))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text")).select("row", "text", fixed.alias("fixed"))
    none = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    if model is None:
        return rows.select("row", "fixed", none.alias("added"))
    loose = F.concat(*(F.transform(located(F.col("text"), LOOSE[k], POSSIBLE[k]), lambda s: F.struct(
        F.lit(KINDS.index(k)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _features(k, s).alias("features")))
        for k in LOOSE))
    rows = rows.select("row", "fixed", F.filter(loose, lambda s: ~F.exists("fixed", lambda f: _overlap(s, f))).alias("loose"))
    thresholds = F.array(*(F.lit(model.thresholds[k]) for k in KINDS))
    chosen = F.filter("loose", lambda s: model.score(s["features"]) >= F.get(thresholds, s["kind"]))
    rows = rows.select("row", "fixed", chosen.alias("chosen"))
    apart = F.filter("chosen", lambda s, i: ~F.exists(F.slice("chosen", F.lit(1), i), lambda other: _overlap(s, other)))
    return rows.select("row", "fixed", F.transform(apart, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("added"))


def redact(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind, such as [EMAIL]; other columns stay."""
    found = find_private(docs, model).select("row", F.array_sort(F.concat("fixed", "added"), _by_start).alias("spans"))
    text, names = F.col("row.text"), F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    step = lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
        s["end"].alias("at"),
        F.when(s["start"] < done["at"], done["text"]).otherwise(
            F.concat(done["text"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"]))).alias("text")))
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                        lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))
    clean = F.when(F.size("spans") > 0, clean).otherwise(text)
    return found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def _by_start(a: Column, b: Column) -> Column:
    key = lambda s: F.struct(s["start"], -s["end"])
    return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)
