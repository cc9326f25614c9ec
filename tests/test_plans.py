"""Physical plans: no Python evaluation in reports, pruned scans, a partial per-key limit before the claims
shuffle, and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from revcycle import jobs
from revcycle.functions import uniform
from revcycle.operators.keys import dense_keys


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["claims_by_status", "denial_rate_by_payer", "kpi_summary", "payer_scorecard",
                                  "adjudicate_claims", "allocate_to_lines", "claim_lifecycle_timeline",
                                  "measure_first_pass_rate", "check_foreign_keys"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_claims_scan_is_pruned_and_limited_before_shuffle(spark, sf001):
    df = jobs.denial_rate_by_payer(spark, sf001)
    plan = _plan(df)
    assert "WindowGroupLimit" in plan
    scan = [line for line in plan.splitlines() if "Scan parquet" in line and "claims.parquet" in line][0]
    assert "ClaimKey" in scan and "ClaimStatus" in scan and "PatientKey" not in scan


def test_payment_copies_are_dropped_before_the_shuffle(spark, sf001):
    assert "REPARTITION_BY_COL" not in _plan(jobs.open_claim_aging(spark, sf001))


def test_uniform_does_not_depend_on_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "ClaimKey")
    a = df.repartition(3).select("ClaimKey", uniform("x", "ClaimKey").alias("u")).collect()
    b = df.repartition(17).select("ClaimKey", uniform("x", "ClaimKey").alias("u")).collect()
    assert sorted(a) == sorted(b)
    assert all(0.0 <= r.u < 1.0 for r in a)


def test_dense_keys_are_gapless_and_partition_independent(spark):
    # Made-up keys with a heavily repeated leading value, to exercise range splitting under skew.
    df = spark.range(5000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("ClaimKey"),
                                  (F.col("id") % 5).alias("LineNumber"), F.col("id").alias("ClaimLineKey"))
    one = dense_keys(df.repartition(2), ["ClaimKey", "LineNumber", "ClaimLineKey"], "Seq", partitions=3)
    two = dense_keys(df.repartition(11), ["ClaimKey", "LineNumber", "ClaimLineKey"], "Seq", partitions=7)
    a = sorted((r.ClaimLineKey, r.Seq) for r in one.collect())
    b = sorted((r.ClaimLineKey, r.Seq) for r in two.collect())
    assert a == b
    assert sorted(s for _, s in a) == list(range(1, 5001))
    ordered = sorted(df.collect(), key=lambda r: (r.ClaimKey, r.LineNumber, r.ClaimLineKey))
    assert [r.ClaimLineKey for r in ordered] == [k for k, _ in sorted(a, key=lambda t: t[1])]


def test_reports_agree_across_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.derive_remittances(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(jobs.derive_remittances(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_weights_need_no_nested_loops(spark, capsys):
    """Made-up weights; every number from 0 to 1 finds one label, at the edges the next."""
    from revcycle.operators.keys import weighted_assign
    weights = spark.createDataFrame([("a", 1), ("b", 0), ("c", 2)], "label string, Weight int")
    rows = spark.createDataFrame([(0.0,), (0.33,), (1 / 3,), (0.999999999,), (None,)], "u double")
    got = weighted_assign(rows, weights, rows["u"], "label")
    assert [r.label for r in sorted(got.collect(), key=lambda r: r.u if r.u is not None else 9)] == ["a", "a", "c", "c", None]
    got.explain()
    assert "NestedLoop" not in capsys.readouterr().out


def test_acknowledgments_get_texts_and_control_numbers(spark):
    from revcycle.operators.remits import describe_acknowledgments
    acks = spark.createDataFrame([(12345, "999", "A7"), (7, "999", "X"), (8, "277CA", None)], "AcknowledgmentKey long, TransactionType string, RejectionReasonCode string")
    texts = spark.createDataFrame([("999", "A7", "Not known"), ("277CA", "X", "Other")], "TransactionType string, ReasonCode string, ReasonText string")
    got = {r.AcknowledgmentKey: tuple(r)[3:] for r in describe_acknowledgments(acks, texts).collect()}
    assert got == {12345: ("Not known", "000012345", "012345", "2345"), 7: (None, "000000007", "000007", "0007"), 8: (None, "000000008", "000008", "0008")}
    assert describe_acknowledgments(acks).filter("RejectionReasonDescription is not null").isEmpty()
