"""Hand-built rows for the null tokens, review rules, vocabularies and parsers."""

import datetime as dt

from claimsight.functions.text import null_if_token, parse_amount, parse_date, standardize_label, unicode_trim
from claimsight.operators.quality import duplicate_keys, normalize_nulls, split_review_queue, tag_review_reason
from claimsight.presets import DIAGNOSIS_VOCAB, STATUS_VOCAB


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_null_tokens_whole_cell_case_sensitive(spark):
    df = one_col(spark, ["N/A", " ", "  ", "none", "\t", " N/A", "nan", "x"])
    got = [r[0] for r in df.select(null_if_token("v")).collect()]
    assert got == [None, None, "  ", "none", "\t", " N/A", None, "x"]


def test_parse_amount(spark):
    df = one_col(spark, ["$1,234.50", "₹ 1,00,000", "1e3", "(5)", "12d", "inf", "nan", "", "5.", ".5", "-2.5E-1",
                         "3350.54 ", "1.2.3", None])
    got = [r[0] for r in df.select(parse_amount("v")).collect()]
    assert got == [1234.5, 100000.0, 1000.0, None, None, None, None, None, 5.0, 0.5, -0.25, 3350.54, None, None]


def test_parse_dates_layout_order(spark):
    df = one_col(spark, ["03/04/2024", "13/04/2024", "March 4, 2024", "2024-02-30", "2024-2-3", "20240304",
                         "4 mar 2024", "2024/03/04", "03-04-2024", " 2024-03-04 ", "2024-03-04T10:11:12",
                         "99/99/2024", "24-03-04", "0000-01-01", "31/31/2024", "Sept 4, 2024", None])
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    d = dt.date
    assert got == [d(2024, 3, 4), d(2024, 4, 13), d(2024, 3, 4), None, d(2024, 2, 3), d(2024, 3, 4),
                   d(2024, 3, 4), d(2024, 3, 4), d(2024, 3, 4), d(2024, 3, 4), d(2024, 3, 4),
                   None, None, None, None, None, None]


def test_trim_removes_unicode_whitespace(spark):
    df = one_col(spark, ["  ab c\t\n", "   ", None])
    assert [r[0] for r in df.select(unicode_trim("v")).collect()] == ["ab c", "", None]


def test_vocabularies(spark):
    df = one_col(spark, [" In Review ", "Rejected", "APPROVED", None])
    assert [r[0] for r in df.select(standardize_label("v", STATUS_VOCAB)).collect()] == [
        "Pending", "rejected", "Approved", None]
    df = one_col(spark, ["T2D", "Type 2 Diabetes", "SARS-CoV-2", "cad\t"])
    assert [r[0] for r in df.select(standardize_label("v", DIAGNOSIS_VOCAB)).collect()] == [
        "Type 2 Diabetes", "type 2 diabetes", "sars-cov-2", "Heart Disease"]
