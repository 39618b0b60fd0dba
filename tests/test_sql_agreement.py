"""Every job with a plain-SQL statement returns the same rows as that statement."""

import pytest

from claimsight.plans import analytics, cleaning, queries

from .frames import assert_same


def test_published_table_matches_clean_rows(spark, small_dir, duck_small):
    stored = analytics.publish_claims_table(spark, small_dir, name="claims_cleaned_test")
    assert_same(stored, duck_small.execute(cleaning.STANDARDIZE_VALID_CLAIMS_SQL).df())
    again = analytics.publish_claims_table(spark, small_dir, name="claims_cleaned_test")
    assert again.count() == stored.count()
