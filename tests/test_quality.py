"""Data-quality checks: SQL agreement on the dirty tables, and one planted violation per check on small rows
built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from revcycle import jobs
from revcycle.operators import quality
from revcycle.sources.tables import Tables
from tests.conftest import assert_same, duck

CASES = [
    ("reconcile_claim_totals", quality.RECONCILE_CLAIM_TOTALS_SQL),
    ("check_unique", quality.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", quality.CHECK_FOREIGN_KEYS_SQL),
    ("check_columns", quality.CHECK_COLUMNS_SQL),
    ("quarantine_invalid_claims", quality.QUARANTINE_INVALID_CLAIMS_SQL),
    ("data_quality_gate", quality.DATA_QUALITY_GATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_check_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql)


def _small_tables(spark, odd):
    """The dirty tables with five planted problems: a repeated ClaimID, an orphan line, a NULL status, a
    three-letter State and a claim billed one cent off its lines."""
    t = Tables(spark, odd)
    claims = t.claims.limit(0)
    ts = dt.datetime(2025, 3, 1)
    base = dict(PatientKey=1, ProviderKey=1, LocationKey=1, PayerKey=1, ServiceDateKey=20250201,
                SubmissionDateKey=20250203, TransactionType="837P", EDIInterchangeID=None, FunctionalGroupID=None,
                TotalAllowedAmount=Decimal("1.00"), TotalPaidAmount=Decimal("1.00"),
                TotalAdjustmentAmount=Decimal("0.00"), PatientResponsibility=Decimal("0.00"), ClaimStatusCode="1",
                PriorAuthNumber=None, ReferralNumber=None, CreatedAt=ts)
    rows = [dict(base, ClaimKey=1, ClaimID="CLM1", ClaimStatus="Paid", TotalBilledAmount=Decimal("10.01")),
            dict(base, ClaimKey=2, ClaimID="CLM1", ClaimStatus=None, TotalBilledAmount=Decimal("5.00"))]
    claims = spark.createDataFrame([tuple(r[c] for c in claims.columns) for r in rows], claims.schema)
    lines = t.claim_lines.limit(0)
    lrow = dict(ClaimLineKey=1, ClaimKey=1, LineNumber=1, ProcedureCodeKey=1, DiagnosisCodeKey=1,
                ServiceDateKey=20250201, Units=1, ChargeAmount=Decimal("10.00"), AllowedAmount=None, PaidAmount=None,
                AdjustmentAmount=None, Modifier1=None, Modifier2=None, RevenueCode=None)
    lines = spark.createDataFrame([tuple(dict(lrow)[c] for c in lines.columns),
                                   tuple(dict(lrow, ClaimLineKey=2, ClaimKey=99, ChargeAmount=Decimal("5.00"))[c]
                                         for c in lines.columns)], lines.schema)
    pats = t.patients.filter("PatientKey = 1").withColumn("State", __import__("pyspark.sql.functions",
                                                                              fromlist=["lit"]).lit("TXS"))
    tables = {"claims": claims, "claim_lines": lines, "patients": pats}
    for name in ("payers", "locations", "procedure_codes", "diagnosis_codes", "calendar_days"):
        tables[name] = t.get(name)
    tables["providers"] = t.providers.filter("ProviderKey = 1")
    return tables


def test_planted_violations(spark, odd):
    tables = _small_tables(spark, odd)
    dup = [(r.TableName, r.ColumnName, r.Value) for r in quality.check_unique(tables).collect()]
    assert dup == [("claims", "ClaimID", "CLM1")]
    fk = {(r.ChildTable, r.ChildColumn): r.OrphanRows for r in quality.check_foreign_keys(tables).collect()}
    assert fk[("claim_lines", "ClaimKey")] == 1 and sum(fk.values()) == 1
    cols = {(r.TableName, r.ColumnName, r.Problem): r.Violations for r in quality.check_columns(tables).collect()}
    assert cols[("claims", "ClaimStatus", "null")] == 1
    assert cols[("patients", "State", "too_long")] == 1 and cols[("patients", "State", "bad_state")] == 1
    rec = [(r.ClaimKey, r.Difference) for r in quality.reconcile_claim_totals(tables["claims"],
                                                                               tables["claim_lines"]).collect()]
    assert (1, Decimal("0.01")) in rec
    gate = {(r.CheckName, r.TableName) for r in quality.data_quality_gate(tables).collect()}
    assert ("foreign_key", "claim_lines") in gate and ("unique", "claims") in gate
    with pytest.raises(quality.DataQualityError):
        quality.enforce(quality.data_quality_gate(tables))


def test_check_columns_counts_characters_not_bytes(spark):
    from revcycle.operators.quality import column_problems
    df = spark.createDataFrame([("Añ",), ("ABC",)], "State string")
    rows = {(r.Problem, r.Violations) for r in column_problems("locations", df).collect()}
    assert ("too_long", 1) in rows and ("bad_state", 2) in rows


def test_quarantine_reasons(spark, odd):
    rows = jobs.quarantine_invalid_claims(spark, odd).collect()
    reasons = {r.Reason for r in rows}
    assert {"bad_status", "missing_patient"} <= reasons
    con = duck(odd)
    bad = con.execute(
        "SELECT count(*) FROM (SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY ClaimKey "
        "ORDER BY CreatedAt DESC) = 1) WHERE ClaimStatus IS NULL OR ClaimStatus NOT IN "
        "('Paid', 'Partial Pay', 'Denied', 'Pending', '277CA Rejected', '999 Rejected')").fetchone()[0]
    assert sum(1 for r in rows if r.Reason == "bad_status") == bad


def test_bad_type_on_raw_text(spark):
    from revcycle.operators.quality import column_problems
    # Invented raw text rows: one unparsable key and one unparsable amount.
    raw = spark.createDataFrame([("1", "PAYER1", "N", "Commercial", "Commercial", "30", "0.1"),
                                 ("x", "PAYER2", "N", "Commercial", "Commercial", "thirty", "0.2")],
                                "PayerKey string, PayerID string, PayerName string, PayerType string, "
                                "PayerCategory string, AvgDaysToPayment string, DenialRate string")
    rows = {(r.ColumnName, r.Problem): r.Violations for r in column_problems("payers", raw).collect()}
    assert rows == {("PayerKey", "bad_type"): 1, ("AvgDaysToPayment", "bad_type"): 1}


def test_identifier_formats(spark):
    from revcycle.operators.dimensions import business_id, member_id, trace_number
    df = spark.createDataFrame([(7, 123456789012, 99, "EFT"), (1, 5, 42, "CHK")],
                               "k bigint, n bigint, payer bigint, method string")
    rows = df.select(business_id("patient", "k").alias("p"), business_id("interchange", "k").alias("i"),
                     business_id("claim", "n").alias("c"), member_id("payer", "k", {42: "ABC"}, "INS").alias("m"),
                     trace_number("method", "k").alias("t")).collect()
    assert rows[0].p == "PAT00000007" and rows[0].i == "ISA000000007" and rows[0].c == "CLM123456789012"
    assert rows[0].m == "INS000000007" and rows[0].t == "EFT0000000007"
    assert rows[1].m == "ABC000000001"
