"""Analytics jobs against DuckDB SQL on regular and dirty tables; approximate jobs against exact answers
within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from revcycle import jobs
from revcycle.plans import analytics
from tests.conftest import assert_same, duck

CASES = [(n, getattr(analytics, n.upper() + "_SQL")) for n in [
    "payer_scorecard", "monthly_revenue_trend", "denial_rollup_cube", "top_denial_reasons_per_payer",
    "claim_lifecycle_timeline", "open_claim_aging", "provider_rvu_productivity", "procedure_mix_by_specialty",
    "payer_mix_by_location", "patient_utilization", "acknowledgment_rejection_summary",
    "submission_lag_by_location", "payment_method_mix", "claim_payment_reconciliation",
    "duplicate_claim_detection", "line_allocation_drift", "days_to_payment_percentiles_by_payer",
    "claim_audit_sample", "patient_payer_coverage_gaps", "late_arrival_report", "denial_rate_by_procedure",
    "claim_status_transitions", "clean_claim_rate", "payer_contract_variance", "denial_trend_by_category"]]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_analytics_match_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_patients_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.PayerKey, r.Year, r.Month): (r.Claims, r.ApproxPatients)
           for r in jobs.approx_distinct_patients_by_payer_month(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT PayerKey, ServiceDateKey // 10000, (ServiceDateKey // 100) % 100, count(*), count(DISTINCT PatientKey) "
        f"FROM {analytics._CUR} GROUP BY 1, 2, 3").fetchall()
    assert len(exact) == len(got)
    for k1, k2, k3, n, d in exact:
        claims, approx = got[(k1, k2, k3)]
        assert claims == n
        assert abs(approx - d) <= (2 if d <= 100 else 0.05 * d)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_rank_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    groups = {}
    for cat, days in con.execute(
            f"SELECT py.PayerCategory, p.DaysToPayment FROM {analytics._PAY} p JOIN {analytics._CUR} c "
            "ON p.ClaimKey = c.ClaimKey JOIN payers py ON c.PayerKey = py.PayerKey "
            "WHERE p.DaysToPayment IS NOT NULL").fetchall():
        groups.setdefault(cat, []).append(days)
    rows = jobs.approx_days_to_payment_quantiles(spark, folder).collect()
    assert {r.PayerCategory for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[r.PayerCategory])
        n = len(vals)
        assert r.Payments == n
        for p, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_top_procedures_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duck(folder).execute(
        f"SELECT ProcedureCodeKey, count(*) FROM {analytics._LINES} GROUP BY 1").fetchall())
    total = sum(exact.values())
    rows = jobs.approx_top_procedures(spark, folder).collect()
    assert [r.Rank for r in rows] == list(range(1, min(10, len(exact)) + 1))
    for r in rows:
        assert abs(r.ApproxLines - exact[r.ProcedureCodeKey]) <= 0.01 * total
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    must = {k for k, v in exact.items() if v > tenth + 0.02 * total}
    assert must <= {r.ProcedureCodeKey for r in rows}
