"""Building blocks for the plain-SQL statements of the jobs.

Each job that can be stated in plain SQL carries that statement next to its
code (``*_SQL`` constants). The statements are written for DuckDB over the
same tables, registered as views under their names, and the tests compare
every such job with its statement. These helpers keep the shared parts
(null tokens, trimming, vocabularies, date layouts) identical across them.
"""

from __future__ import annotations

from ..presets import (
    CLAIM_COLUMNS,
    DENIAL_REASON_VOCAB,
    DENIED_STATUS,
    DENIED_WITHOUT_REASON_LABEL,
    DIAGNOSIS_VOCAB,
    NULL_TOKENS,
    REQUIRED_FIELD_RULES,
    STATUS_VOCAB,
)


def lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


TOKENS = ", ".join(lit(t) for t in NULL_TOKENS)
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def null_token(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END"


def trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def fold(c: str) -> str:
    return f"lower({trim(c)})"


def vocab_map(c: str, vocab: dict) -> str:
    f = fold(c)
    whens = " ".join(f"WHEN {lit(k)} THEN {lit(v)}" for k, v in vocab.items())
    return f"CASE {f} {whens} ELSE {f} END"


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def amount(c: str) -> str:
    x = trim(f"regexp_replace({c}, '[₹$,]', '', 'g')")
    return f"CASE WHEN regexp_matches({x}, '{_NUMBER}') THEN TRY_CAST({x} AS DOUBLE) END"


_MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august",
           "september", "october", "november", "december")


def _month(name_expr: str) -> str:
    whens = " ".join(f"WHEN {lit(m)} THEN {i} WHEN {lit(m[:3])} THEN {i}" for i, m in enumerate(_MONTHS, 1))
    return f"(CASE lower({name_expr}) {whens} END)"


def date(c: str) -> str:
    s = trim(c)

    def g(p, i):
        return f"regexp_extract({s}, '{p}', {i})"

    def n(p, i):
        return f"TRY_CAST({g(p, i)} AS INTEGER)"

    def mk(y, m, d):
        return f"TRY_CAST(CASE WHEN {y} >= 1 THEN printf('%04d-%02d-%02d', {y}, {m}, {d}) END AS DATE)"

    iso = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})?)?$"
    ymd = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
    mdy_s = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    mdy_d = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
    compact = r"^(\d{4})(\d{2})(\d{2})$"
    named = r"^([A-Za-z]+) (\d{1,2}), (\d{4})$"
    dnamed = r"^(\d{1,2}) ([A-Za-z]+) (\d{4})$"
    cands = [
        mk(n(iso, 1), n(iso, 2), n(iso, 3)),
        mk(n(ymd, 1), n(ymd, 2), n(ymd, 3)),
        mk(n(mdy_s, 3), n(mdy_s, 1), n(mdy_s, 2)),
        mk(n(mdy_s, 3), n(mdy_s, 2), n(mdy_s, 1)),
        mk(n(mdy_d, 3), n(mdy_d, 1), n(mdy_d, 2)),
        mk(n(mdy_d, 3), n(mdy_d, 2), n(mdy_d, 1)),
        mk(n(compact, 1), n(compact, 2), n(compact, 3)),
        mk(n(named, 3), _month(g(named, 1)), n(named, 2)),
        mk(n(dnamed, 3), _month(g(dnamed, 2)), n(dnamed, 1)),
    ]
    return "COALESCE(" + ", ".join(cands) + ")"


def normalized_claims_cte(source: str = "claims_raw") -> str:
    cols = ", ".join(f"{null_token(c)} AS {c}" for c in CLAIM_COLUMNS)
    return f"norm AS (SELECT {cols}, received_at, source_file FROM {source})"


def review_reason_expr() -> str:
    whens = " ".join(f"WHEN {c} IS NULL THEN {lit(label)}" for c, label in REQUIRED_FIELD_RULES)
    cond = f"status = {lit(DENIED_STATUS)} AND denial_reason IS NULL"
    return f"CASE {whens} WHEN {cond} THEN {lit(DENIED_WITHOUT_REASON_LABEL)} END"


def validated_ctes(source: str = "claims_raw") -> str:
    return (normalized_claims_cte(source)
            + f", tagged AS (SELECT *, {review_reason_expr()} AS review_reason FROM norm)")


def standardized_select(src: str = "tagged", extra: str = "") -> str:
    return (
        "SELECT claim_id, patient_id, provider_id, "
        f"{vocab_map('diagnosis', DIAGNOSIS_VOCAB)} AS diagnosis, icd10_code, "
        f"{amount('claim_amount')} AS claim_amount, "
        f"{date('service_date')} AS service_date, {date('submission_date')} AS submission_date, "
        f"{date('decision_date')} AS decision_date, "
        f"{vocab_map('status', STATUS_VOCAB)} AS status, "
        f"{vocab_map('denial_reason', DENIAL_REASON_VOCAB)} AS denial_reason, "
        f"{trim('notes')} AS notes, received_at{extra} FROM {src} WHERE review_reason IS NULL"
    )


def clean_ctes(source: str = "claims_raw") -> str:
    """CTEs ending in ``clean``: standardised valid claims, repeats kept."""
    return validated_ctes(source) + f", clean AS ({standardized_select()})"


def _latest_order() -> str:
    return "received_at DESC, source_file DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in CLAIM_COLUMNS)


def current_valid_ctes(source: str = "claims_raw") -> str:
    """CTEs ending in ``cur``: one valid row per claim_id, latest version."""
    return validated_ctes(source) + (
        ", cur_raw AS (SELECT * FROM tagged WHERE review_reason IS NULL "
        f"QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {_latest_order()}) = 1)"
    )


def current_clean_ctes(source: str = "claims_raw") -> str:
    """CTEs ending in ``cur``: standardised claims, one per claim_id, latest version."""
    return current_valid_ctes(source) + f", cur AS ({standardized_select('cur_raw')})"
