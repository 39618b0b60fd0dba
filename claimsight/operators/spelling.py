"""Proposals for spellings that a vocabulary doesn't know, found without comparing every value with every entry.

Two words within n edits become equal when up to n characters are left out of
each. So both sides are expanded into their shortened forms, equal forms meet
in a join, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(value: Column, most: int) -> Column:
    """``value`` and all that is left of it after leaving out up to ``most`` characters."""
    def one_less(v: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(v)), lambda i: F.concat(F.left(v, i - 1), F.substr(v, i + 1)))

    forms = F.array(value)
    for _ in range(most):
        forms = F.array_distinct(F.flatten(F.transform(forms, lambda v: F.concat(F.array(v), one_less(v)))))
    return forms


def propose_labels(values: DataFrame, vocabularies: dict[str, dict[str, str]], most: int = 2) -> DataFrame:
    """The label that each unknown spelling probably means.

    ``values(field, value, rows)`` holds distinct folded values, ``vocabularies``
    the labels of known spellings per field. The known spelling with the fewest
    edits (characters inserted, deleted or replaced) decides, the smallest label
    among several. ``proposal`` and ``edits`` are NULL if that takes more than
    ``most`` edits or at least half as many as the value has characters.
    """
    known = [(field, spelling, label) for field, vocabulary in vocabularies.items() for spelling, label in vocabulary.items()]
    index = values.sparkSession.createDataFrame(known, "field string, spelling string, label string").select(
        "*", F.explode(shortened(F.col("spelling"), most)).alias("form"))
    # longer values are out of reach of every known spelling, and have too many forms
    reachable = F.length("value") <= max((len(spelling) for _, spelling, _ in known), default=0) + most
    forms = values.select("*", F.explode_outer(F.when(reachable, shortened(F.col("value"), most))).alias("form"))
    edits = F.levenshtein("value", "spelling", most)  # -1 beyond ``most``
    best = forms.join(index, ["field", "form"], "left").groupBy("field", "value").agg(
        F.max("rows").alias("rows"), F.min(F.when(edits >= 0, F.struct(edits.alias("edits"), "label"))).alias("best"))
    close = F.col("best.edits") * 2 < F.length("value")
    return best.select("field", "value", "rows", F.when(close, F.col("best.label")).alias("proposal"),
                       F.when(close, F.col("best.edits")).alias("edits"))
