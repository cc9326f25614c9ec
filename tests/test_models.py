"""Model quality on held-out claims: denial AUC against the payer-share baseline, and days-to-payment mean
absolute error against each payer's training median."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revcycle import jobs
from revcycle.plans import models
from revcycle.plans.common import by_claim, current
from revcycle.sources.tables import Tables
from tests.conftest import data_root


def _auc(pairs):
    """Exact AUC from (score, label) pairs with ties counted half (rank statistic)."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2.0
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_denial_model_beats_payer_share(spark, sf):
    folder = os.path.join(data_root(), sf)
    t = Tables(spark, folder)
    scores = jobs.denial_risk_model(spark, folder)
    base = models.payer_denial_share_baseline(t.claims, t.payers)
    rows = base.join(scores, "ClaimKey").select("BaselineScore", "DenialScore", "label").collect()
    assert len(rows) == base.count() == scores.count()
    assert all(0.0 <= r.DenialScore <= 1.0 for r in rows)
    model_auc = _auc([(r.DenialScore, r.label) for r in rows])
    base_auc = _auc([(r.BaselineScore, r.label) for r in rows])
    assert model_auc >= base_auc - 0.01, (model_auc, base_auc)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_days_model_matches_payer_median(spark, sf):
    folder = os.path.join(data_root(), sf)
    t = Tables(spark, folder)
    pred = jobs.days_to_payment_model(spark, folder)
    pay = by_claim(t.payments, "PaymentKey", "DaysToPayment").filter(F.col("DaysToPayment").isNotNull())
    x = pay.join(current(t.claims, "PayerKey", "SubmissionDateKey"), "ClaimKey")
    med = x.filter(F.col("SubmissionDateKey") < models.TRAIN_BEFORE).groupBy("PayerKey").agg(
        F.percentile("DaysToPayment", 0.5).alias("m"))
    hold = x.filter(F.col("SubmissionDateKey") >= models.TRAIN_BEFORE).join(med, "PayerKey", "left")
    rows = hold.join(pred, "PaymentKey").select("DaysToPayment", "m", "PredictedDays").collect()
    assert len(rows) == hold.count() == pred.count()
    mae = sum(abs(r.DaysToPayment - r.PredictedDays) for r in rows) / len(rows)
    base = sum(abs(r.DaysToPayment - (r.m if r.m is not None else 0)) for r in rows) / len(rows)
    assert mae <= base + 0.25
