"""Distributions the billing rules imply, checked at sf0.1 within sampling error, and the money invariant of
adjudication."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revcycle import jobs
from revcycle.plans.common import current
from revcycle.sources.tables import Tables
from tests.conftest import data_root

# Expected status shares (percent) and per-claim rates from the rules' parameters.
STATUS_SHARES = {"Paid": 61.9, "Partial Pay": 15.5, "Denied": 11.4, "Pending": 4.6, "277CA Rejected": 4.7,
                 "999 Rejected": 1.9}
ACKS_PER_CLAIM, PAYMENTS_PER_CLAIM, LINES_PER_CLAIM = 1.981, 0.888, 3.05


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.1")


def test_status_mix(spark, sf01):
    c = jobs.classify_claims(spark, sf01)
    n = c.count()
    shares = {r.ClaimStatus: 100.0 * r["count"] / n for r in c.groupBy("ClaimStatus").count().collect()}
    assert set(shares) == set(STATUS_SHARES)
    for status, expected in STATUS_SHARES.items():
        assert abs(shares[status] - expected) < 1.0, (status, shares[status])


def test_child_fact_rates(spark, sf01):
    claims = Tables(spark, sf01).claims.select("ClaimKey").distinct().count()
    assert abs(jobs.derive_acknowledgments(spark, sf01).count() / claims - ACKS_PER_CLAIM) < 0.02
    assert abs(jobs.derive_remittances(spark, sf01).count() / claims - PAYMENTS_PER_CLAIM) < 0.02
    assert abs(jobs.expand_claim_lines(spark, sf01).count() / claims - LINES_PER_CLAIM) < 0.03


def test_adjudication_balances(spark, sf01):
    t = Tables(spark, sf01)
    adj = jobs.adjudicate_claims(spark, sf01)
    cur = current(t.claims, "ClaimStatus", "TotalBilledAmount")
    x = adj.join(cur, "ClaimKey").filter(F.col("ClaimStatus").isin("Paid", "Partial Pay", "Denied", "Pending")
                                         & F.col("TotalBilledAmount").isNotNull())
    off = x.filter(F.abs(F.col("TotalBilledAmount") - F.col("TotalPaidAmount") - F.col("PatientResponsibility")
                         - F.col("TotalAdjustmentAmount")) > 0.011).count()
    assert x.count() > 0 and off == 0
    assert x.filter(F.col("TotalAllowedAmount") > F.col("TotalBilledAmount")).count() == 0
