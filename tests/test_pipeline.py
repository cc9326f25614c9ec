"""Claim pipeline, child-fact derivation and dimension builders against DuckDB SQL written independently from
the same rules, on regular and dirty tables."""

from __future__ import annotations

import pytest

from revcycle import jobs
from revcycle.operators import claims, dimensions, keys, remits
from tests.conftest import assert_same, duck

CASES = [
    ("enrich_claims", claims.ENRICH_CLAIMS_SQL),
    ("submission_dates", claims.SUBMISSION_DATES_SQL),
    ("classify_claims", claims.CLASSIFY_CLAIMS_SQL),
    ("status_codes", claims.STATUS_CODES_SQL),
    ("expand_claim_lines", claims.EXPAND_CLAIM_LINES_SQL),
    ("price_claim_lines", claims.PRICE_CLAIM_LINES_SQL),
    ("claim_billed_totals", claims.CLAIM_BILLED_TOTALS_SQL),
    ("adjudicate_claims", claims.ADJUDICATE_CLAIMS_SQL),
    ("claim_ratios", claims.CLAIM_RATIOS_SQL),
    ("allocate_to_lines", claims.ALLOCATE_TO_LINES_SQL),
    ("derive_acknowledgments", remits.DERIVE_ACKNOWLEDGMENTS_SQL),
    ("derive_remittances", remits.DERIVE_REMITTANCES_SQL),
    ("remittance_reasons", remits.REMITTANCE_REASONS_SQL),
    ("weighted_assign", remits.WEIGHTED_ASSIGN_SQL),
    ("date_dimension", dimensions.DATE_DIMENSION_SQL),
    ("provider_dimension", dimensions.PROVIDER_DIMENSION_SQL),
    ("patient_payer_assignment", dimensions.PATIENT_PAYER_ASSIGNMENT_SQL),
    ("business_ids", dimensions.BUSINESS_IDS_SQL),
    ("specialty_procedures", dimensions.SPECIALTY_PROCEDURES_SQL),
    ("specialty_diagnoses", dimensions.SPECIALTY_DIAGNOSES_SQL),
    ("surrogate_keys", keys.SURROGATE_KEYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_operator_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_operator_matches_sql_on_dirty_tables(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), sql)


def test_patient_dimension_fills_only_missing_payers(spark, odd):
    from revcycle.operators.dimensions import patient_dimension
    from revcycle.sources.tables import Tables
    t = Tables(spark, odd)
    out = patient_dimension(t.patients, t.payers)
    assert out.columns == t.patients.columns and out.count() == t.patients.count()
    assert out.filter("PrimaryPayerKey IS NULL").count() == 0
    kept = t.patients.filter("PrimaryPayerKey IS NOT NULL").join(out.select("PatientKey", "PrimaryPayerKey"),
                                                                  ["PatientKey", "PrimaryPayerKey"], "left_anti")
    assert kept.count() == 0


def test_surrogate_keys_number_in_order(spark):
    from revcycle.operators.keys import surrogate_keys
    df = spark.createDataFrame([(c,) for c in ["Laboratory", "E&M", "Cardiology"]], "Category string")
    got = sorted((r.Category, r.CategoryKey) for r in surrogate_keys(df, "CategoryKey", ["Category"]).collect())
    assert got == [("Cardiology", 1), ("E&M", 2), ("Laboratory", 3)]
