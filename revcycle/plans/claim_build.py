"""The whole claim build in one run, and the nightly report refresh.

``build_claim_facts`` turns encounters and dimensions into adjudicated claims, priced service lines,
acknowledgments and remittances: one lazy plan per output, with the two points every output depends on
materialized once in the shared checkpoint folder (numbered service lines, and adjudicated claims), so no
stage is recomputed and lineage stays short.

``nightly_report_refresh`` recomputes the standard reports and the KPI snapshot and stores each as a table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle import rules
from revcycle.functions import (
    current_claims,
    date_to_key,
    key_to_date,
    literal_table,
    once_per_key,
    uniform,
    weighted_pick,
)
from revcycle.operators import claims as ops
from revcycle.operators import dimensions as dims
from revcycle.operators import remits
from revcycle.operators.conform import conform_table
from revcycle.operators.keys import dense_keys
from revcycle.plans import reports
from revcycle.plans.common import bucket_count, bucketed_by_claim
from revcycle.session import checkpoint_root


def _write(df: DataFrame, path: str, name: str) -> int:
    """Write ``df`` as Parquet and return the rows stored (a count of the written files reads only their
    row-group metadata)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def build_claim_facts(claims: DataFrame, patients: DataFrame, providers: DataFrame, payers: DataFrame,
                      procedure_codes: DataFrame, diagnosis_codes: DataFrame, out: str,
                      as_of: dt.date = rules.AS_OF, reason_texts: DataFrame | None = None) -> DataFrame:
    """Build the four fact tables under ``out`` from encounters (the current claims' keys, patient, provider
    and service date) and the dimensions; return one row per table with the rows written. ``reason_texts`` puts the
    codes of rejected acknowledgments into words."""
    spark = claims.sparkSession
    checkpoint_root(spark)
    enc = ops.enrich_claims(claims, patients, payers, providers)
    lo, hi = rules.SUBMISSION_LAG
    lag = F.lit(lo) + F.floor(F.lit(hi - lo + 1) * uniform("lag", "ClaimKey"))
    sub = F.least(F.date_add(key_to_date("ServiceDateKey"), lag.cast("int")), F.lit(as_of))
    x = (enc.withColumn("SubmissionDateKey", date_to_key(sub))
         .withColumn("ClaimStatus", ops.lifecycle_status(as_of=as_of))
         .withColumn("ClaimStatusCode", ops.status_code_expr("ClaimStatus")))

    weights = rules.LINE_COUNT_WEIGHTS
    n = weighted_pick(uniform("lines", "ClaimKey"), list(range(1, len(weights) + 1)), weights)
    lines = x.select("ClaimKey", "ServiceDateKey", "Specialty",
                     F.explode(F.sequence(F.lit(1), n)).alias("LineNumber")).withColumn(
        "LineNumber", F.col("LineNumber").cast("tinyint"))
    coded = ops.code_claim_lines(lines, dims.specialty_procedures(procedure_codes),
                                 dims.specialty_diagnoses(providers, diagnosis_codes), procedure_codes,
                                 diagnosis_codes)
    keyed = dense_keys(coded, ["ClaimKey", "LineNumber"], "ClaimLineKey")
    plo, phi = rules.PRICE_FACTOR
    factor = F.lit(plo) + F.lit(round(phi - plo, 10)) * uniform("price", "ClaimLineKey")
    priced = ops.with_charge(keyed, procedure_codes, factor, rules.UNKNOWN_BASE_CHARGE)

    totals = priced.groupBy("ClaimKey").agg(F.sum("ChargeAmount").alias("_billed"))
    billed = x.join(totals, "ClaimKey", "left").withColumn(
        "TotalBilledAmount", F.coalesce(F.col("_billed"), F.lit(0)).cast("decimal(12,2)")).drop("_billed")
    adjudicated = ops.adjudicate(billed).select(
        "ClaimKey", "PatientKey", "ProviderKey", "LocationKey", "PayerKey", "ServiceDateKey", "SubmissionDateKey",
        "ClaimStatus", "ClaimStatusCode",
        F.col("TotalBilledAmount_").alias("TotalBilledAmount"),
        F.col("TotalAllowedAmount_").alias("TotalAllowedAmount"), F.col("TotalPaidAmount_").alias("TotalPaidAmount"),
        F.col("TotalAdjustmentAmount_").alias("TotalAdjustmentAmount"),
        F.col("PatientResponsibility_").alias("PatientResponsibility"),
    ).checkpoint(eager=True)

    ar, pr = ops.ratio_columns()
    ratios = adjudicated.select("ClaimKey", ar.alias("_ar"), pr.alias("_pr"))
    c = F.col("ChargeAmount").cast("double")
    la = F.greatest(ops.r2(c * F.col("_ar")), F.lit(0.0))
    line_rows = priced.join(ratios, "ClaimKey", "left").select(
        "ClaimLineKey", "ClaimKey", "LineNumber", "ProcedureCodeKey", "DiagnosisCodeKey", "ServiceDateKey",
        "Units", "ChargeAmount", la.cast("decimal(10,2)").alias("AllowedAmount"),
        F.greatest(ops.r2(la * F.col("_pr")), F.lit(0.0)).cast("decimal(10,2)").alias("PaidAmount"),
        F.greatest(ops.r2(c - la), F.lit(0.0)).cast("decimal(10,2)").alias("AdjustmentAmount"),
        "Modifier1", "Modifier2")

    claim_rows = adjudicated.withColumn("ClaimID", dims.format_id("CLM", "ClaimKey"))
    acks = remits.acknowledgments_for(adjudicated.select("ClaimKey", "SubmissionDateKey", "ClaimStatus"), as_of)
    acks = remits.describe_acknowledgments(acks, reason_texts).withColumn("ReceivedAt", F.col("AcknowledgmentDate").cast("timestamp_ntz"))
    pays = remits.remittances_for(adjudicated, payers, as_of)
    reasons = remits.reasons_for(pays.select("PaymentKey", "ClaimKey"),
                                 adjudicated.select("ClaimKey", "PayerKey", "ClaimStatus"), payers)
    pays = (pays.join(reasons, "PaymentKey")
            .withColumn("RemittanceNumber", dims.business_id("remittance", "PaymentKey"))
            .withColumn("PaymentDateKey", date_to_key("PaymentDate"))
            .withColumn("ReceivedAt", F.col("PaymentDate").cast("timestamp_ntz")))

    counts = []
    for name, df in (("claims", claim_rows), ("claim_lines", line_rows), ("acknowledgments", acks),
                     ("payments", pays)):
        counts.append((name, _write(conform_table(df, name), os.path.join(out, name), name)))
    return literal_table(spark, counts, "TableName string, RowsWritten bigint")


STANDARD_REPORTS = (
    "claims_by_status", "monthly_claim_volume", "claim_value_totals", "claim_values_by_payer",
    "claim_values_by_provider", "denial_rate", "denial_rate_by_payer", "denial_rate_by_specialty",
    "denials_by_reason", "days_to_payment_stats", "days_to_payment_by_payer", "payment_aging", "kpi_summary",
)


def _report(name: str, t: Mapping[str, DataFrame]) -> DataFrame:
    c, p = t["claims"], t["payments"]
    calls = {
        "claims_by_status": lambda: reports.claims_by_status(c),
        "monthly_claim_volume": lambda: reports.monthly_claim_volume(c, t["calendar_days"]),
        "claim_value_totals": lambda: reports.claim_value_totals(c),
        "claim_values_by_payer": lambda: reports.claim_values_by_payer(c, t["payers"]),
        "claim_values_by_provider": lambda: reports.claim_values_by_provider(c, t["providers"]),
        "denial_rate": lambda: reports.denial_rate(c),
        "denial_rate_by_payer": lambda: reports.denial_rate_by_payer(c, t["payers"]),
        "denial_rate_by_specialty": lambda: reports.denial_rate_by_specialty(c, t["providers"]),
        "denials_by_reason": lambda: reports.denials_by_reason(p),
        "days_to_payment_stats": lambda: reports.days_to_payment_stats(p),
        "days_to_payment_by_payer": lambda: reports.days_to_payment_by_payer(p, c, t["payers"]),
        "payment_aging": lambda: reports.payment_aging(p),
        "kpi_summary": lambda: reports.kpi_summary(c, p),
    }
    return calls[name]()


def nightly_report_refresh(spark: SparkSession, tables: Mapping[str, DataFrame], out: str,
                           buckets: int | None = None) -> DataFrame:
    """Recompute the thirteen standard reports (the last is the KPI snapshot) and store each under
    ``out/<report>``; return one row per report with its rows and the refresh time.

    The claims and payments columns the reports read are first written once, as tables bucketed and sorted by
    ``ClaimKey`` in the output folder: every report then scans that compact copy, and the per-claim window,
    the per-payment de-duplication and the claim-payment joins reuse the bucketing instead of shuffling."""
    n = buckets or bucket_count(tables["claims"].count())
    claims_cols = ["ClaimKey", "CreatedAt", "PayerKey", "ProviderKey", "ServiceDateKey", "ClaimStatus",
                   "TotalBilledAmount", "TotalAllowedAmount", "TotalPaidAmount", "PatientResponsibility"]
    pay_cols = ["PaymentKey", "ClaimKey", "PaidAmount", "BilledAmount", "DenialCategory", "CARC", "DaysToPayment"]
    run = uuid.uuid4().hex[:12]
    staged = dict(tables)
    for name, df in (("claims", current_claims(tables["claims"].select(*claims_cols))),
                     ("payments", once_per_key(tables["payments"].select(*pay_cols), "PaymentKey"))):
        table = f"refresh_{run}_{name}"
        bucketed_by_claim(df, n).option("path", os.path.join(out, f"_{name}")).saveAsTable(table)
        staged[name] = spark.table(table)
    rows = []
    for name in STANDARD_REPORTS:
        rows.append((name, _write(_report(name, staged), os.path.join(out, name), name)))
    for name in ("claims", "payments"):  # the files stay in the output folder
        spark.sql(f"DROP TABLE refresh_{run}_{name}")
    return literal_table(spark, rows, "ReportName string, Rows bigint").withColumn(
        "RefreshedAt", F.localtimestamp())
