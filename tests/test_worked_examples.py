"""Hand-worked cases: the six-status adjudication example, line allocation drift, cents rounding, the pending
age cutoff, the payment-date cap and report edge cases. All rows are small invented inputs built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from revcycle.functions import r2, uniform
from revcycle.operators import claims as ops
from revcycle.operators import remits
from revcycle.plans import reports

D = Decimal


def test_six_statuses_adjudicate_and_allocate(spark):
    terms = {"Flat": (0.60, 0.60, 0.20, 0.20)}
    statuses = ["Paid", "Partial Pay", "Denied", "Pending", "277CA Rejected", "999 Rejected"]
    df = spark.createDataFrame([(i + 1, s, "Flat", D("333.33")) for i, s in enumerate(statuses)],
                               "ClaimKey bigint, ClaimStatus string, PayerType string, TotalBilledAmount decimal(12,2)")
    out = ops.adjudicate(df, terms=terms, partial=(0.75, 0.75)).collect()
    got = {r.ClaimStatus: (r.TotalBilledAmount_, r.TotalAllowedAmount_, r.TotalPaidAmount_, r.PatientResponsibility_,
                           r.TotalAdjustmentAmount_) for r in out}
    assert got == {
        "Paid": (D("333.33"), D("200.00"), D("160.00"), D("40.00"), D("133.33")),
        "Partial Pay": (D("333.33"), D("200.00"), D("110.00"), D("40.00"), D("183.33")),
        "Denied": (D("333.33"), D("200.00"), D("0.00"), D("0.00"), D("333.33")),
        "Pending": (D("333.33"), D("200.00"), D("0.00"), D("0.00"), D("333.33")),
        "277CA Rejected": (D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00")),
        "999 Rejected": (D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00")),
    }
    ts = dt.datetime(2025, 1, 1)
    claims = spark.createDataFrame(
        [(r.ClaimKey, r.TotalBilledAmount_, r.TotalAllowedAmount_, r.TotalPaidAmount_, ts) for r in out],
        "ClaimKey bigint, TotalBilledAmount decimal(12,2), TotalAllowedAmount decimal(12,2), "
        "TotalPaidAmount decimal(12,2), CreatedAt timestamp_ntz")
    lines = spark.createDataFrame([(k * 10 + j, k, D(c)) for k in range(1, 7) for j, c in enumerate(["100.00", "233.33"])],
                                  "ClaimLineKey bigint, ClaimKey bigint, ChargeAmount decimal(10,2)")
    alloc = {(r.ClaimKey, r.ClaimLineKey % 10): (r.LineAllowed, r.LinePaid, r.LineAdjustment)
             for r in ops.allocate_to_lines(lines, claims).collect()}
    assert alloc[(1, 0)] == (D("60.00"), D("48.00"), D("40.00"))
    assert alloc[(1, 1)] == (D("140.00"), D("112.00"), D("93.33"))
    assert alloc[(2, 0)] == (D("60.00"), D("33.00"), D("40.00"))
    assert alloc[(2, 1)] == (D("140.00"), D("77.00"), D("93.33"))
    assert alloc[(3, 1)] == (D("140.00"), D("0.00"), D("93.33"))
    assert alloc[(5, 0)] == (D("0.00"), D("0.00"), D("100.00"))
    assert alloc[(6, 1)] == (D("0.00"), D("0.00"), D("233.33"))


def test_allocation_drift_is_kept(spark):
    ts = dt.datetime(2025, 1, 1)
    claims = spark.createDataFrame([(1, D("30.00"), D("13.70"), D("13.70"), ts)],
                                   "ClaimKey bigint, TotalBilledAmount decimal(12,2), TotalAllowedAmount decimal(12,2), "
                                   "TotalPaidAmount decimal(12,2), CreatedAt timestamp_ntz")
    lines = spark.createDataFrame([(i, 1, D("10.00")) for i in range(3)],
                                  "ClaimLineKey bigint, ClaimKey bigint, ChargeAmount decimal(10,2)")
    got = [r.LineAllowed for r in ops.allocate_to_lines(lines, claims).collect()]
    assert got == [D("4.57")] * 3 and sum(got) == D("13.71")


def test_cents_rounding_ties_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,)], "x double")
    assert [r.v for r in df.select(r2("x").alias("v")).collect()] == [0.12, 0.55, 1.01]


def test_pending_age_cutoff(spark):
    # Pick made-up claim keys whose scores make the age test decisive: pending score under 0.70.
    keys = spark.range(1, 400).withColumnRenamed("id", "ClaimKey").withColumn("u", uniform("pending", "ClaimKey"))
    key = keys.filter("u < 0.70").orderBy("ClaimKey").first().ClaimKey
    as_of = dt.date(2025, 12, 31)
    rows = [(key, int((as_of - dt.timedelta(days=age)).strftime("%Y%m%d")), D("0.1000")) for age in (44, 45)]
    df = spark.createDataFrame(rows, "ClaimKey bigint, SubmissionDateKey int, DenialRate decimal(5,4)")
    got = [r.s for r in df.select(ops.lifecycle_status().alias("s")).collect()]
    assert got[0] == "Pending" and got[1] != "Pending"


def test_payment_date_is_capped_but_days_are_not(spark):
    rows = [(k, 1, 20251220, "Paid", D("1.00"), D("1.00"), D("1.00"), D("0.00"), D("0.00")) for k in range(1, 60)]
    cur = spark.createDataFrame(rows, "ClaimKey bigint, PayerKey bigint, SubmissionDateKey int, ClaimStatus string, "
                                      "TotalBilledAmount decimal(12,2), TotalAllowedAmount decimal(12,2), "
                                      "TotalPaidAmount decimal(12,2), TotalAdjustmentAmount decimal(12,2), "
                                      "PatientResponsibility decimal(12,2)")
    payers = spark.createDataFrame([(1, 30)], "PayerKey bigint, AvgDaysToPayment smallint")
    out = remits.remittances_for(cur, payers).collect()
    assert len(out) == 59 and sorted(r.PaymentKey for r in out) == list(range(1, 60))
    for r in out:
        assert r.DaysToPayment >= 5
        assert r.PaymentDate == min(dt.date(2025, 12, 20) + dt.timedelta(days=r.DaysToPayment), dt.date(2025, 12, 31))
    assert any(r.DaysToPayment > 11 and r.PaymentDate == dt.date(2025, 12, 31) for r in out)


def test_report_edge_cases(spark):
    pay = spark.createDataFrame([(1, D("0.00"), None, "45", D("5.00")), (2, D("3.00"), None, "45", D("5.00")),
                                 (2, D("3.00"), None, "45", D("5.00")), (3, None, None, "45", D("5.00"))],
                                "PaymentKey bigint, PaidAmount decimal(12,2), DenialCategory string, CARC string, "
                                "BilledAmount decimal(12,2)")
    rows = reports.denials_by_reason(pay).collect()
    assert [(r.CARC, r.DenialCategory, r.DenialCount) for r in rows] == [("45", None, 1)]
    ts = dt.datetime(2025, 1, 1)
    claims = spark.createDataFrame(
        [(1, 1, 1, "277CA Rejected", D("0.00"), D("0.00"), ts), (2, 2, 1, "Paid", D("5.00"), D("4.00"), ts),
         (3, 2, 2, "Paid", D("5.00"), D("4.00"), ts)],
        "ClaimKey bigint, PayerKey bigint, ProviderKey bigint, ClaimStatus string, TotalBilledAmount decimal(12,2), "
        "TotalPaidAmount decimal(12,2), CreatedAt timestamp_ntz")
    payers = spark.createDataFrame([(1, "A", "Commercial"), (2, "B", "Commercial")],
                                   "PayerKey bigint, PayerName string, PayerCategory string")
    by_payer = {r.PayerKey: r.CollectionRate for r in reports.claim_values_by_payer(claims, payers).collect()}
    assert by_payer[1] is None and abs(by_payer[2] - 0.8) < 1e-12
    # Two invented providers sharing a name and specialty stay separate.
    providers = spark.createDataFrame([(1, "Ann", "Lee", "Cardiology"), (2, "Ann", "Lee", "Cardiology")],
                                      "ProviderKey bigint, FirstName string, LastName string, Specialty string")
    prov = reports.claim_values_by_provider(claims, providers).collect()
    assert sorted(r.ProviderKey for r in prov) == [1, 2] and {r.ProviderName for r in prov} == {"Lee, Ann"}
