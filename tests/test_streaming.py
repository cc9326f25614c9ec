"""Streaming jobs over small landed files built here: repeats across batches, late rows, restarts from the
checkpoint and late older claim versions."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from revcycle.schema import TABLES
from revcycle.streaming import incremental, monitors, versions


def _payment(key, claim, pay_date, received, paid="10.00", category=None):
    row = {c.name: None for c in TABLES["payments"].columns}
    row.update(PaymentKey=key, ClaimKey=claim, RemittanceNumber=f"ERA{key}", PaymentDateKey=20240101,
               PaymentDate=pay_date, PaidAmount=Decimal(paid), DenialCategory=category, DaysToPayment=10,
               ReceivedAt=received)
    return tuple(row[c.name] for c in TABLES["payments"].columns)


def _land(spark, rows, table, folder):
    spark.createDataFrame(rows, TABLES[table].struct).coalesce(1).write.mode("append").parquet(folder)


def test_remittance_load_dedupes_across_batches_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="revcycle-stream-")
    landing, target, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    t = dt.datetime(2025, 3, 1, 8)
    d = dt.date(2024, 11, 1)  # paid months before it arrives
    _land(spark, [_payment(1, 1, d, t), _payment(2, 2, d, t)], "payments", landing)
    _land(spark, [_payment(2, 2, d, t), _payment(3, 3, d, t + dt.timedelta(hours=1))], "payments", landing)
    incremental.load_remittances(spark, landing, target, ckpt, max_files_per_trigger=1)
    _land(spark, [_payment(3, 3, d, t + dt.timedelta(hours=1)), _payment(4, 4, d, t + dt.timedelta(days=2))],
          "payments", landing)
    incremental.load_remittances(spark, landing, target, ckpt, max_files_per_trigger=1)
    incremental.load_remittances(spark, landing, target, ckpt, max_files_per_trigger=1)
    keys = sorted(r.PaymentKey for r in spark.read.parquet(target).collect())
    assert keys == [1, 2, 3, 4]


def test_rows_older_than_all_before_are_loaded(spark):
    root = tempfile.mkdtemp(prefix="revcycle-stream-")
    landing, target, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    t, d = dt.datetime(2025, 3, 1, 8), dt.date(2025, 1, 5)
    for key, days in ((1, 0), (2, -5), (3, 9), (4, -300), (2, -5)):
        _land(spark, [_payment(key, key, d, t + dt.timedelta(days=days)), _payment(9, 9, d, None)], "payments", landing)
    incremental.load_remittances(spark, landing, target, ckpt, max_files_per_trigger=1)
    assert sorted(r.PaymentKey for r in incremental.read_loaded(spark, "payments", target).collect()) == [1, 2, 3, 4, 9]


def test_daily_totals_count_repeats_once(spark):
    root = tempfile.mkdtemp(prefix="revcycle-stream-")
    landing, target, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    t = dt.datetime(2025, 3, 1, 8)
    d1, d2 = dt.date(2025, 1, 5), dt.date(2025, 1, 6)
    _land(spark, [_payment(1, 1, d1, t, "5.00"), _payment(2, 2, d1, t, "0.00", "Eligibility")], "payments", landing)
    monitors.remittance_stream_daily_totals(spark, landing, target, ckpt)
    _land(spark, [_payment(2, 2, d1, t, "0.00", "Eligibility"), _payment(3, 3, d2, t, "7.00")], "payments", landing)
    monitors.remittance_stream_daily_totals(spark, landing, target, ckpt)
    got = {r.PaymentDate: (r.Payments, r.Paid, r.Denials) for r in spark.read.parquet(target).collect()}
    assert got == {d1: (2, Decimal("5.00"), 1), d2: (1, Decimal("7.00"), 0)}


def _claim(key, created, status):
    row = {c.name: None for c in TABLES["claims"].columns}
    row.update(ClaimKey=key, ClaimID=f"CLM{key:08d}", PatientKey=1, ProviderKey=1, LocationKey=1, PayerKey=1,
               ServiceDateKey=20250101, SubmissionDateKey=20250102, TransactionType="837P", ClaimStatus=status,
               CreatedAt=created)
    return tuple(row[c.name] for c in TABLES["claims"].columns)


def test_change_feed_corrects_late_older_versions(spark):
    root = tempfile.mkdtemp(prefix="revcycle-stream-")
    landing, target, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    t1, t2, t3 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    _land(spark, [_claim(1, t3, "Paid"), _claim(2, t1, None)], "claims", landing)
    versions.run_status_change_feed(spark, landing, target, ckpt)
    _land(spark, [_claim(1, t1, "Pending"), _claim(1, t1, "Pending"), _claim(2, t2, None)], "claims", landing)
    versions.run_status_change_feed(spark, landing, target, ckpt)
    _land(spark, [_claim(1, t2, "Pending")], "claims", landing)
    versions.run_status_change_feed(spark, landing, target, ckpt)
    got = {(r.ClaimKey, r.CreatedAt): (r.VersionNumber, r.PreviousStatus, r.NewStatus, r.Changed)
           for r in versions.current_feed(spark.read.parquet(target)).collect()}
    assert got == {
        (1, t1): (1, None, "Pending", True), (1, t2): (2, "Pending", "Pending", False),
        (1, t3): (3, "Pending", "Paid", True), (2, t1): (1, None, None, True), (2, t2): (2, None, None, False)}


def test_change_feed_appends_only_what_changes(spark):
    target = f"{tempfile.mkdtemp(prefix='revcycle-stream-')}/out"
    t1, t2, t3 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    rows = lambda: sorted((r.ClaimKey, r.CreatedAt.day, r.VersionNumber, r.Emission) for r in spark.read.parquet(target).collect())
    for batch in ([_claim(1, t1, "Pending"), _claim(1, t3, "Paid"), _claim(9, t1, "Paid")], [_claim(1, t3, "Paid")]):
        versions.append_changes(spark.createDataFrame(batch, TABLES["claims"].struct), target, keys_per_range=5)
        assert rows() == [(1, 1, 1, 1), (1, 3, 2, 1), (9, 1, 1, 1)]
    versions.append_changes(spark.createDataFrame([_claim(1, t2, "Denied")], TABLES["claims"].struct), target, keys_per_range=5)
    assert rows() == [(1, 1, 1, 1), (1, 2, 2, 2), (1, 3, 2, 1), (1, 3, 3, 2), (9, 1, 1, 1)]


def test_version_upsert_keeps_latest_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="revcycle-stream-")
    landing, target, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    _land(spark, [_claim(1, t1, "Pending"), _claim(2, t1, "Pending")], "claims", landing)
    versions.run_claim_version_upsert(spark, landing, target, ckpt, buckets=4)
    _land(spark, [_claim(1, t2, "Paid"), _claim(1, t2, "Paid"), _claim(3, t2, "Denied")], "claims", landing)
    versions.run_claim_version_upsert(spark, landing, target, ckpt, buckets=4)
    batch = spark.createDataFrame([_claim(1, t1, "Pending"), _claim(1, t2, "Paid")], TABLES["claims"].struct)
    versions.merge_latest_versions(batch, target, buckets=4)
    got = {r.ClaimKey: r.ClaimStatus for r in versions.read_current_claims(spark, target).collect()}
    assert got == {1: "Paid", 2: "Pending", 3: "Denied"}


def test_a_stopped_or_failed_upsert_leaves_the_table(spark, monkeypatch):
    target = f"{tempfile.mkdtemp(prefix='revcycle-stream-')}/out"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    batch = lambda rows: spark.createDataFrame(rows, TABLES["claims"].struct)
    versions.merge_latest_versions(batch([_claim(k, t1, "Pending") for k in range(20)]), target, buckets=4)

    def broken(*_):
        raise OSError("storage is away")

    for step in ("path_exists", "literal_table"):  # a failed read, and a stop before the switch
        with monkeypatch.context() as m:
            m.setattr(versions, step, broken)
            with pytest.raises(OSError):
                versions.merge_latest_versions(batch([_claim(1, t2, "Paid")]), target, buckets=4)
        assert {r.ClaimStatus for r in versions.read_current_claims(spark, target).collect()} == {"Pending"}
    versions.merge_latest_versions(batch([_claim(1, t2, "Paid")]), target, buckets=4)
    got = {r.ClaimKey: r.ClaimStatus for r in versions.read_current_claims(spark, target).collect()}
    assert len(got) == 20 and got[1] == "Paid"
