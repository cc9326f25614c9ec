"""Reports and measures against independently written DuckDB SQL, on regular and dirty tables, plus
hand-worked cases over a few invented claims."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from revcycle import jobs
from revcycle.plans import measures, reports
from tests.conftest import assert_same, duck

CASES = [
    ("claims_by_status", reports.CLAIMS_BY_STATUS_SQL),
    ("monthly_claim_volume", reports.MONTHLY_CLAIM_VOLUME_SQL),
    ("claim_value_totals", reports.CLAIM_VALUE_TOTALS_SQL),
    ("claim_values_by_payer", reports.CLAIM_VALUES_BY_PAYER_SQL),
    ("claim_values_by_provider", reports.CLAIM_VALUES_BY_PROVIDER_SQL),
    ("denial_rate", reports.DENIAL_RATE_SQL),
    ("denial_rate_by_payer", reports.DENIAL_RATE_BY_PAYER_SQL),
    ("denial_rate_by_specialty", reports.DENIAL_RATE_BY_SPECIALTY_SQL),
    ("denials_by_reason", reports.DENIALS_BY_REASON_SQL),
    ("days_to_payment_stats", reports.DAYS_TO_PAYMENT_STATS_SQL),
    ("days_to_payment_by_payer", reports.DAYS_TO_PAYMENT_BY_PAYER_SQL),
    ("payment_aging", reports.PAYMENT_AGING_SQL),
    ("kpi_summary", reports.KPI_SUMMARY_SQL),
    ("measure_collections", measures.MEASURE_COLLECTIONS_SQL),
    ("measure_denial_rate", measures.MEASURE_DENIAL_RATE_SQL),
    ("measure_days_to_payment", measures.MEASURE_DAYS_TO_PAYMENT_SQL),
    ("measure_first_pass_rate", measures.MEASURE_FIRST_PASS_RATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_dirty_tables(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), sql)


CLAIM_COLS = ["ClaimKey", "PayerKey", "ProviderKey", "ServiceDateKey", "ClaimStatus", "TotalBilledAmount",
              "TotalAllowedAmount", "TotalPaidAmount", "PatientResponsibility", "CreatedAt"]


def _six_claims(spark):
    """One invented claim per status, priced as in the worked example: two lines of 100.00 and 233.33, allowed
    ratio 0.60, patient ratio 0.20, partial ratio 0.75. Claim 1 also has an older pending version."""
    t = dt.datetime(2025, 1, 10)
    rows = [
        (1, 1, 1, 20250102, "Paid", "333.33", "200.00", "160.00", "40.00", t),
        (1, 1, 1, 20250102, "Pending", "333.33", "200.00", "0.00", "0.00", t - dt.timedelta(days=3)),
        (2, 1, 1, 20250102, "Partial Pay", "333.33", "200.00", "110.00", "40.00", t),
        (3, 1, 1, 20250102, "Denied", "333.33", "200.00", "0.00", "0.00", t),
        (4, 1, 1, 20250102, "Pending", "333.33", "200.00", "0.00", "0.00", t),
        (5, 1, 1, 20250102, "277CA Rejected", "0.00", "0.00", "0.00", "0.00", t),
        (6, 1, 1, 20250102, "999 Rejected", "0.00", "0.00", "0.00", "0.00", t),
    ]
    rows = [r[:5] + tuple(Decimal(x) for x in r[5:9]) + r[9:] for r in rows]
    schema = ("ClaimKey bigint, PayerKey bigint, ProviderKey bigint, ServiceDateKey int, ClaimStatus string, "
              "TotalBilledAmount decimal(12,2), TotalAllowedAmount decimal(12,2), TotalPaidAmount decimal(12,2), "
              "PatientResponsibility decimal(12,2), CreatedAt timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def _payments(spark, days):
    rows = [(i + 1, i + 1, d, Decimal(p), Decimal("333.33")) for i, (d, p) in enumerate(days)]
    return spark.createDataFrame(
        rows, "PaymentKey bigint, ClaimKey bigint, DaysToPayment smallint, PaidAmount decimal(12,2), "
              "BilledAmount decimal(12,2)")


def test_worked_example_totals_and_denials(spark):
    claims = _six_claims(spark)
    r = reports.claim_value_totals(claims).collect()[0]
    assert (r.TotalBilled, r.TotalAllowed, r.TotalPaid, r.TotalPatientResp) == (
        Decimal("1333.32"), Decimal("800.00"), Decimal("270.00"), Decimal("80.00"))
    assert round(r.CollectionRate, 6) == 0.202502
    d = reports.denial_rate(claims).collect()[0]
    assert (d.TotalClaims, d.DeniedClaims, round(d.DenialPct, 6)) == (6, 1, 16.666667)


def test_worked_example_days_and_kpi(spark):
    claims = _six_claims(spark)
    pay = _payments(spark, [(30, "160.00"), (31, "110.00"), (121, "0.00")])
    s = reports.days_to_payment_stats(pay).collect()[0]
    assert (round(s.AvgDaysToPayment, 6), s.MinDays, s.MaxDays, round(s.MedianDays, 6), round(s.P90Days, 6)) == (
        60.666667, 30, 121, 31.0, 103.0)
    aging = [(r.AgingBucket, r.PaymentCount, r.TotalPaid) for r in reports.payment_aging(pay).collect()]
    assert aging == [("0-30 days", 1, Decimal("160.00")), ("31-60 days", 1, Decimal("110.00")),
                     ("120+ days", 1, Decimal("0.00"))]
    k = reports.kpi_summary(claims, pay).collect()[0]
    assert k.TotalUnpaid == Decimal("1063.32") and k.DeniedClaims == 1


def test_bucket_edges_and_empty_input(spark):
    days = [30, 31, 60, 61, 90, 91, 120, 121, None]
    pay = _payments(spark, [(d, "1.00") for d in days])
    counts = [r.PaymentCount for r in reports.payment_aging(pay).collect()]
    assert counts == [1, 2, 2, 2, 1]
    empty = _six_claims(spark).limit(0)
    d = reports.denial_rate(empty).collect()[0]
    assert (d.TotalClaims, d.DeniedClaims, d.DenialPct) == (0, None, None)
    k = reports.kpi_summary(empty, pay.limit(0)).collect()[0]
    assert (k.TotalClaims, k.DeniedClaims, k.DenialPct) == (0, 0, None)


def test_reports_are_ordered(spark, sf001):
    rows = jobs.claims_by_status(spark, sf001).collect()
    counts = [r.ClaimCount for r in rows]
    assert counts == sorted(counts, reverse=True)
    months = [(r.Year, r.Month) for r in jobs.monthly_claim_volume(spark, sf001).collect()]
    assert months == sorted(months)


def test_measures_slice_by_any_attribute_with_a_filter(spark, sf001):
    from pyspark.sql import functions as F

    from revcycle.plans import measures
    from revcycle.sources.tables import Tables
    t = Tables(spark, sf001)
    got = {r.PayerType: (r.TotalBilled, r.CollectionRate) for r in measures.measure_collections(
        t.claims, t.payers, t.calendar_days, by=["PayerType"], where=F.col("Year") == 2025).collect()}
    exp = dict((k, (b, r)) for k, b, r in duck(sf001).execute(
        "SELECT p.PayerType, sum(c.TotalBilledAmount), sum(c.TotalPaidAmount)::DOUBLE / sum(c.TotalBilledAmount)::DOUBLE "
        "FROM (SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY ClaimKey ORDER BY CreatedAt DESC) = 1) c "
        "LEFT JOIN payers p ON c.PayerKey = p.PayerKey JOIN calendar_days d ON c.ServiceDateKey = d.DateKey "
        "WHERE d.Year = 2025 GROUP BY 1").fetchall())
    assert set(got) == set(exp)
    for k in got:
        assert got[k][0] == exp[k][0] and abs(got[k][1] - exp[k][1]) < 1e-9
