"""Column expressions for cleaning and rendering text.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and runs on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..presets import NULL_TEXT, NULL_TOKENS

# Leading or trailing runs of Unicode whitespace (spaces, tabs, line breaks,
# no-break spaces). Spark's trim() removes only the space character.
_OUTER_WS = r"(?U)\A\s+|\s+\z"

def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c) -> Column:
    """Strip outer Unicode whitespace; inner text and case are unchanged."""
    return F.regexp_replace(col_of(c), _OUTER_WS, "")


def fold(c) -> Column:
    """Trim outer Unicode whitespace and lower-case (full Unicode)."""
    return F.lower(unicode_trim(c))


def null_if_token(c, tokens=NULL_TOKENS) -> Column:
    """A cell equal, whole and case-sensitively, to a placeholder becomes NULL."""
    c = col_of(c)
    return F.when(~c.isin(list(tokens)), c)


def standardize_label(c, vocab: dict) -> Column:
    """Fold a value and map it through ``vocab``; an unmapped value stays folded."""
    folded = fold(c)
    mapping = F.create_map(*[F.lit(x) for kv in vocab.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, folded), folded)


# Optionally signed decimal with at most one point, at least one digit, and an
# optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(c) -> Column:
    """Billed amount text to double: drop currency signs and commas, trim, then
    accept only a plain or exponent decimal number."""
    cleaned = unicode_trim(F.regexp_replace(col_of(c), "[₹$,]", ""))
    return F.when(cleaned.rlike(_NUMBER), cleaned.try_cast("double"))


_YEAR = r"(?!0000)(\d{4})"
_TIME = r"(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})?)?"

# Accepted date layouts in precedence order: (pattern, rewrite to year-month-day,
# formats that read the rewritten text). Only text matching a layout is parsed,
# so a failed parse (costly) happens at most for the second reading of an
# ambiguous day/month order.
DATE_LAYOUTS = (
    (rf"^{_YEAR}-(\d{{1,2}})-(\d{{1,2}}){_TIME}$", "$1-$2-$3", ("yyyy-M-d",)),
    (rf"^{_YEAR}/(\d{{1,2}})/(\d{{1,2}})$", "$1-$2-$3", ("yyyy-M-d",)),
    (rf"^(\d{{1,2}})/(\d{{1,2}})/{_YEAR}$", "$3-$1-$2", ("yyyy-M-d",)),
    (rf"^(\d{{1,2}})/(\d{{1,2}})/{_YEAR}$", "$3-$2-$1", ("yyyy-M-d",)),
    (rf"^(\d{{1,2}})-(\d{{1,2}})-{_YEAR}$", "$3-$1-$2", ("yyyy-M-d",)),
    (rf"^(\d{{1,2}})-(\d{{1,2}})-{_YEAR}$", "$3-$2-$1", ("yyyy-M-d",)),
    (rf"^{_YEAR}(\d{{2}})(\d{{2}})$", "$1-$2-$3", ("yyyy-M-d",)),
    (rf"^([A-Za-z]+) (\d{{1,2}}), {_YEAR}$", "$3-$1-$2", ("yyyy-MMMM-d", "yyyy-MMM-d")),
    (rf"^(\d{{1,2}}) ([A-Za-z]+) {_YEAR}$", "$3-$2-$1", ("yyyy-MMMM-d", "yyyy-MMM-d")),
)


def parse_date(c) -> Column:
    """Mixed-layout date text to a date; month first when ambiguous.

    After trimming, the first layout that reads the whole text as a real
    calendar date wins: ``yyyy-M-d`` (optionally with a time), ``yyyy/M/d``,
    ``M/d/yyyy``, ``d/M/yyyy``, ``M-d-yyyy``, ``d-M-yyyy``, ``yyyyMMdd``,
    ``Month d, yyyy`` and ``d Month yyyy`` (full or three-letter English month
    names, any case). Four-digit years only; anything else is NULL.

    Each layout is a regex test, a rewrite to year-month-day and a strict
    ``try_to_date``, which rejects impossible dates such as February 30.
    """
    s = unicode_trim(c)
    candidates = []
    for pattern, rewrite, formats in DATE_LAYOUTS:
        matched = s.rlike(pattern)
        ymd = F.regexp_replace(s, pattern, rewrite)
        candidates += [F.when(matched, F.try_to_date(ymd, fmt)) for fmt in formats]
    return F.coalesce(*candidates)


def render_value(c, null_text: str = NULL_TEXT) -> Column:
    """A value as it appears inside a rendered passage; NULL prints ``null_text``."""
    return F.coalesce(col_of(c).cast("string"), F.lit(null_text))


def amount_text(c, null_text: str = NULL_TEXT) -> Column:
    """Amount with exactly two decimals, no grouping and no exponent."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(null_text)).otherwise(F.format_string("%.2f", c))


def date_text(c, null_text: str = NULL_TEXT) -> Column:
    return F.coalesce(F.date_format(col_of(c), "yyyy-MM-dd"), F.lit(null_text))


def labelled_sentence(fields, null_text: str = NULL_TEXT, renderers: dict | None = None) -> Column:
    """``Title: value.`` for each (title, column), joined by single spaces."""
    renderers = renderers or {}
    parts = []
    for i, (title, column) in enumerate(fields):
        value = renderers.get(column, lambda x: render_value(x, null_text))(column)
        parts.append(F.lit(("" if i == 0 else " ") + f"{title}: "))
        parts.append(value)
        parts.append(F.lit("."))
    return F.concat(*parts)
