"""Plan checks: cleaning and query plans stay in the JVM and read only what they need."""

from claimsight.plans import analytics, cleaning, queries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plans_have_no_python(spark, small_dir):
    for job in (cleaning.standardize_valid_claims, cleaning.validate_claims, queries.denied_diabetes_last_quarter,
                analytics.claims_per_provider, analytics.orphan_claim_references):
        text = plan_text(job(spark, small_dir))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    rates = plan_text(analytics.denial_rate_by_specialty(spark, small_dir))
    assert "ReadSchema: struct<provider_id:string,specialty:string>" in rates
    gender = plan_text(cleaning.standardize_gender(spark, small_dir))
    assert "name" not in gender.split("ReadSchema")[1].split("\n")[0]
