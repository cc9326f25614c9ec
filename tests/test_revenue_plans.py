"""Receivables, forecast, denials, worklists, the research extract and overdue acknowledgments."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from revcycle import jobs
from revcycle.plans import changes, denials, patients, receivables, reports, research
from revcycle.sources.tables import Tables
from revcycle.streaming import overdue
from tests.conftest import assert_same, duck, rowset

PLANS = {"receivables_rollforward": receivables.RECEIVABLES_ROLLFORWARD_SQL, "expected_payment_forecast": receivables.EXPECTED_PAYMENT_FORECAST_SQL,
         "denial_driver_patterns": denials.DENIAL_DRIVER_PATTERNS_SQL, "denial_appeal_candidates": denials.DENIAL_APPEAL_CANDIDATES_SQL,
         "rejected_claim_worklist": denials.REJECTED_CLAIM_WORKLIST_SQL, "patient_statements": patients.PATIENT_STATEMENTS_SQL,
         "provider_referral_network": patients.PROVIDER_REFERRAL_NETWORK_SQL}


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plans_match_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, path), duck(path), PLANS[name])


def invented_claims(spark, rows: list[tuple]):
    """Made-up claims: key, status, payer, billed, service and submission date; one provider, no authorizations."""
    return spark.createDataFrame(rows, "ClaimKey long, ClaimStatus string, PayerKey long, TotalBilledAmount int, ServiceDateKey int, SubmissionDateKey int").withColumns(
        {"TotalBilledAmount": F.col("TotalBilledAmount").cast("decimal(12,2)"), "ProviderKey": F.lit(1), "PriorAuthNumber": F.lit(None).cast("string"), "CreatedAt": F.to_timestamp_ntz(F.lit("2025-01-01 00:00:00"))})


def invented_payments(spark, rows: list[tuple]):
    """Made-up payments: key, claim, date, days to payment, paid."""
    return spark.createDataFrame(rows, "PaymentKey long, ClaimKey long, PaymentDate date, DaysToPayment int, PaidAmount int").withColumns(
        {"PaidAmount": F.col("PaidAmount").cast("decimal(12,2)")} | {c: F.lit(None).cast("decimal(12,2)") for c in ("AdjustmentAmount", "PatientResponsibility")})


def test_a_month_without_movement_carries_the_balance(spark):
    claims = invented_claims(spark, [(1, "Paid", 1, 100, 20250105, 20250110), (2, "Paid", 9, None, 20250105, 20250110)])
    payments = invented_payments(spark, [(1, 1, dt.date(2025, 3, 2), 5, 30), (1, 1, dt.date(2025, 3, 2), 5, 30), (2, 7, dt.date(2025, 9, 1), 5, 50)])
    payers = spark.createDataFrame([(1, "Commercial")], "PayerKey long, PayerCategory string")
    got = {(r.PayerCategory, r.Month.month): (int(r.Opening), int(r.Closing)) for r in receivables.receivables_rollforward(claims, payments, payers).collect()}
    assert got == {("Commercial", 1): (0, 100), ("Commercial", 2): (100, 100), ("Commercial", 3): (100, 70), (None, 1): (0, 0), (None, 2): (0, 0), (None, 3): (0, 0)}


def test_forecast_multiplies_the_growth_ahead(spark):
    """January doubles from its first month to its second, so February is expected to double too."""
    claims = invented_claims(spark, [(1, "Paid", 1, 100, 20250105, 20250110), (2, "Paid", 1, 100, 20250205, 20250205)])
    payments = invented_payments(spark, [(1, 1, dt.date(2025, 1, 31), 5, 40), (2, 1, dt.date(2025, 1, 31), 25, 40), (3, 2, dt.date(2025, 2, 9), None, 10), (4, 2, dt.date(2025, 2, 9), 99, 10)])
    got = {r.ServiceMonth.month: (r.MonthsKnown, int(r.PaidToDate), r.ExpectedTotal) for r in receivables.expected_payment_forecast(payments, claims, dt.date(2025, 2, 28)).collect()}
    assert got == {1: (1, 80, 80.0), 2: (0, 10, 20.0)}


def test_patterns_on_the_edge_are_listed(spark):
    """Of 200 invented claims one is with payer 2, and it is denied: exactly half a percent."""
    claims = invented_claims(spark, [(k, "Denied" if k < 2 else "Paid", 2 if k == 0 else 1, 1, 20250101, 20250101) for k in range(200)])
    none = lambda schema: spark.createDataFrame([], schema)
    got = denials.denial_driver_patterns(claims, none("ClaimKey long, ProcedureCodeKey long"), none("ProviderKey long, Specialty string"), none("ProcedureCodeKey long, Category string"))
    assert {tuple(r) for r in got.collect()} == {(p, 1, 1, 1.0, 100.0) for p in ("payer=2", "auth=no; payer=2", "late=no; payer=2", "auth=no; late=no; payer=2")}
    assert denials.denial_driver_patterns(claims.filter("ClaimStatus = 'Paid'"), none("ClaimKey long, ProcedureCodeKey long"), none("ProviderKey long, Specialty string"),
                                          none("ProcedureCodeKey long, Category string")).count() == 0


def test_extract_links_patients_only_under_one_secret(spark, sf001, capsys):
    secret = b"made up for this test"
    first, again, other = (jobs.deidentified_claims_extract(spark, sf001, s) for s in (secret, secret, None))
    tokens = lambda df: {(r.PatientToken, r.ClaimToken) for r in df.select("PatientToken", "ClaimToken").collect()}
    claims = Tables(spark, sf001).claims.select("PatientKey", "ClaimKey").distinct().collect()
    name = lambda kind, key: hmac.new(secret, f"{kind}:{key}".encode(), hashlib.sha256).hexdigest()
    assert tokens(first) == tokens(again) <= {(name("patient", p), name("claim", c)) for p, c in claims} and not tokens(first) & tokens(other)
    assert first.count() == Tables(spark, sf001).claim_lines.join(Tables(spark, sf001).claims, "ClaimKey", "left_semi").select("ClaimLineKey").distinct().count()
    capsys.readouterr()
    first.explain(True)
    plan = capsys.readouterr().out
    halves = [bytes(b ^ x for b in secret.ljust(64, b"\0")) for x in (0x36, 0x5C)]
    assert "subquery" in plan and not [s for s in (secret.decode(), *(h.hex()[:16] for h in (secret, *halves))) if s.lower() in plan.lower()]


@pytest.mark.parametrize("born,on,years", [("2000-02-29", "2025-02-28", 24), ("2000-02-29", "2025-03-01", 25), ("2000-02-29", "2024-02-29", 24), ("1990-06-15", "2025-06-14", 34), ("1990-06-15", "2025-06-15", 35)])
def test_completed_years(spark, born, on, years):
    assert spark.range(1).select(research.completed_years(F.lit(born).cast("date"), F.lit(on).cast("date"))).first()[0] == years


def test_overdue_answers_in_any_order(spark):
    """Made-up claims, all submitted on 1 December: answered in time, late, rejected at once, and never."""
    at = lambda day: dt.datetime(2025, 12, day, 9)
    claims = [(k, 20251201, at(2)) for k in (1, 2, 3, 4)] + [(1, 20251101, at(1)), (5, 20251229, at(29))]
    answers = [(1, "999", "Accepted", at(2)), (1, "277CA", "Accepted", at(11)), (2, "999", "Accepted", at(9)), (2, "999", "Accepted", at(20)), (2, "277CA", "Rejected", at(5)),
               (3, "999", "Rejected", at(3)), (8, "999", "Accepted", at(30))]
    root = tempfile.mkdtemp(prefix="revcycle-overdue-")
    left = [("claims", "ClaimKey long, SubmissionDateKey int, CreatedAt timestamp_ntz", r) for r in claims] + [
        ("answers", "ClaimKey long, TransactionType string, Status string, ReceivedAt timestamp_ntz", r) for r in answers]
    left += left[:3]
    random.Random(1).shuffle(left)
    for name in ("claims", "answers"):
        spark.createDataFrame([], next(s for n, s, _ in left if n == name)).write.parquet(f"{root}/{name}")
    due, seen = dt.date(2025, 12, 4), []
    for i, (name, schema, row) in enumerate(left):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        if i % 6 == 5 or i == len(left) - 1:  # stops and goes on
            overdue.track_answers(spark, f"{root}/claims", f"{root}/answers", f"{root}/out", f"{root}/checkpoint", max_files_per_trigger=2)
            seen.append({tuple(r) for r in overdue.overdue_acknowledgments(spark.read.parquet(f"{root}/out")).collect()})
    assert seen[-1] == {(2, "999", due, dt.date(2025, 12, 9), 5), (4, "999", due, None, 27), (4, "277CA", dt.date(2025, 12, 11), None, 20)}
    assert any(r[3] is None and r[0] != 4 for rows in seen[:-1] for r in rows)  # rows that an answer corrected


def test_a_following_visit_counts_once(spark):
    """Made-up visits of one patient: provider 1 three times, then provider 2 on the last of these days and a day later."""
    days = [(1, 20250101), (1, 20250110), (1, 20250120), (2, 20250120), (2, 20250121), (2, 20250220), (None, 20250122)]
    claims = spark.createDataFrame([(i, 7, p, d) for i, (p, d) in enumerate(days)], "ClaimKey long, PatientKey long, ProviderKey long, ServiceDateKey int").withColumn("CreatedAt", F.lit(1))
    providers = spark.createDataFrame([(1, "Cardiology", 3)], "ProviderKey long, Specialty string, LocationKey long")
    got = [tuple(r) for r in patients.provider_referral_network(claims, providers).collect()]
    assert got == [(1, 2, "Cardiology", None, None, 2, 1)]


def test_changes_name_the_columns_that_differ(spark):
    old, new = (spark.createDataFrame(rows, "k long, a string, b int") for rows in (
        [(1, "x", None), (2, "x", 1), (3, "x", 1), (4, None, 1)], [(1, "x", None), (2, "X", None), (4, "", 1), (5, None, None)]))
    got = {r.Key: (r.Change, r.Columns) for r in changes.changed_rows(old, new, "k").collect()}
    assert got == {2: ("Changed", ["a", "b"]), 3: ("Removed", None), 4: ("Changed", ["a"]), 5: ("Added", None)}
    back = {r.Key: r.Change for r in changes.changed_rows(new, old, "k").collect()}
    assert back == {2: "Changed", 3: "Added", 4: "Changed", 5: "Removed"}


def test_repeated_dimension_rows_double_nothing(spark, sf001):
    t = Tables(spark, sf001)
    twice = t.payers.unionByName(t.payers)
    assert rowset(reports.claim_values_by_payer(t.claims, twice).collect()) == rowset(reports.claim_values_by_payer(t.claims, t.payers).collect())
