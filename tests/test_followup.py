"""Claims and patients that stand out against their own group, on rows written by hand."""

import datetime as dt

import pytest

from claimsight.plans import followup
from claimsight.presets import CLAIM_COLUMNS


@pytest.fixture
def folder(spark, tmp_path):
    def row(claim, patient, provider, amount, status, day=1):
        fields = {"claim_id": claim, "patient_id": patient, "provider_id": provider, "diagnosis": "diabetes", "icd10_code": "E11.9",
                  "claim_amount": amount, "service_date": "2024-01-02", "submission_date": "2024-01-05",
                  "decision_date": "2024-02-01", "status": status, "denial_reason": "Passed", "notes": "-"}
        return (*(fields[c] for c in CLAIM_COLUMNS), dt.datetime(2024, 3, day), "f.csv")

    rows = [row("a", "P1", "D1", "10", "Denied"), row("b", "P1", "D1", "10.10", "Denied"), row("c", "P2", "D1", "10.20", "Approved"),
            row("d", "P2", "D2", "0.1", "Denied"), row("e", "P3", "D2", "0.1", "Pending"), row("f", "P3", "D2", "0.1", "Appealed"),
            # the later version decides: P4 was approved in the end, P5 denied
            row("g", "P4", "D3", "5", "Denied"), row("g", "P4", "D3", "9", "Approved", 2),
            row("h", "P5", "D3", "70", "Approved"), row("h", "P5", "D3", "7", "Denied", 2)]
    schema = ", ".join(f"{c} string" for c in CLAIM_COLUMNS) + ", received_at timestamp, source_file string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "claims_raw.parquet"))
    patients = [(f"P{i}", f"name {i}") for i in range(1, 7)]
    spark.createDataFrame(patients, "patient_id string, name string").write.parquet(str(tmp_path / "patients.parquet"))
    return str(tmp_path)


def test_claims_above_their_providers_mean(spark, folder):
    found = followup.claims_above_provider_mean(spark, folder).collect()
    assert sorted(map(tuple, found)) == [("c", "D1", 10.2, pytest.approx(10.1)), ("g", "D3", 9.0, 8.0)]


def test_patients_denied_but_never_approved(spark, folder):
    found = followup.patients_denied_never_approved(spark, folder)
    assert sorted(map(tuple, found.collect())) == [("P1", "name 1", 2), ("P5", "name 5", 1)]
