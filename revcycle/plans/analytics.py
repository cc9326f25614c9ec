"""Revenue-cycle analytics beyond the standard reports: scorecards, trends, roll-ups, rankings, timelines,
aging, reconciliation, duplicates, allocation drift and approximate summaries.

Every job follows the same plan shape: facts are reduced to one row per key (current claim version, child fact
once per key), child facts are hash-partitioned on ``ClaimKey`` like the claims they join, aggregates run on the
foreign keys before small dimensions are attached, and windows only ever run over already-aggregated rows.
Each ``*_SQL`` constant states the job in DuckDB SQL over the raw tables, as its test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle import rules
from revcycle.functions import aging_bucket, key_to_date, literal_table, once_per_key, ratio, uniform
from revcycle.functions import sqltext as sql
from revcycle.plans.common import by_claim, current, dim

DENIED = "Denied"
_CUR = sql.CURRENT_CLAIMS
_PAY = sql.once("payments", "PaymentKey")
_ACK = sql.once("acknowledgments", "AcknowledgmentKey")
_LINES = sql.once("claim_lines", "ClaimLineKey")
_ASOF = f"DATE '{rules.AS_OF.isoformat()}'"


def _pct(num: str, den: str):
    return F.try_divide(F.col(num).cast("double") * 100.0, F.col(den).cast("double"))


def _zero_money(c: str, scale_type: str = "decimal(22,2)"):
    return F.coalesce(F.col(c), F.lit(0).cast(scale_type))


def payer_scorecard(claims: DataFrame, payments: DataFrame, acknowledgments: DataFrame,
                    payers: DataFrame) -> DataFrame:
    """One row per payer: volume, collections, denial percentage, first-pass rate and payment speed.

    Payments and acknowledgments are first reduced to one row per claim, so joining them to the current claims
    is one-to-one and never multiplies a fact's rows; all three then aggregate to the payer in one pass over a
    single shuffle of the claims."""
    cur = current(claims, "PayerKey", "ClaimStatus", "TotalBilledAmount", "TotalPaidAmount")
    pay = by_claim(payments, "PaymentKey", "DaysToPayment").groupBy("ClaimKey").agg(
        F.sum("DaysToPayment").alias("_days"), F.count("DaysToPayment").alias("_days_n"))
    ack = by_claim(acknowledgments, "AcknowledgmentKey", "Status").groupBy("ClaimKey").agg(
        F.count(F.lit(1)).alias("_acks"), F.count_if(F.col("Status") == "Accepted").alias("_accepted"))
    per_payer = cur.join(pay, "ClaimKey", "left").join(ack, "ClaimKey", "left").groupBy("PayerKey").agg(
        F.count(F.lit(1)).alias("Claims"), F.sum("TotalBilledAmount").alias("_billed"),
        F.sum("TotalPaidAmount").alias("_paid"), F.count_if(F.col("ClaimStatus") == DENIED).alias("_denied"),
        F.sum("_days").alias("_days"), F.sum("_days_n").alias("_days_n"),
        F.sum("_acks").alias("_acks"), F.sum("_accepted").alias("_accepted"))
    base = payers.select("PayerKey", "PayerName", "PayerCategory")
    x = base.join(per_payer, "PayerKey", "left")
    return x.select(
        "PayerKey", "PayerName", "PayerCategory",
        F.coalesce(F.col("Claims"), F.lit(0)).cast("bigint").alias("Claims"),
        _zero_money("_billed").alias("TotalBilled"), _zero_money("_paid").alias("TotalPaid"),
        ratio("_paid", "_billed").alias("CollectionRate"),
        _pct("_denied", "Claims").alias("DenialPct"),
        ratio("_accepted", "_acks").alias("FirstPassRate"),
        ratio("_days", "_days_n").alias("AvgDaysToPayment"))


PAYER_SCORECARD_SQL = f"""
WITH c AS (SELECT PayerKey, count(*) AS Claims, sum(TotalBilledAmount) AS b, sum(TotalPaidAmount) AS p,
                  count(*) FILTER (WHERE ClaimStatus = 'Denied') AS d FROM {_CUR} GROUP BY PayerKey),
pay AS (SELECT c.PayerKey, avg(p.DaysToPayment) AS days FROM {_PAY} p JOIN {_CUR} c ON p.ClaimKey = c.ClaimKey
        GROUP BY c.PayerKey),
ack AS (SELECT c.PayerKey, count(*) AS n, count(*) FILTER (WHERE a.Status = 'Accepted') AS ok
        FROM {_ACK} a JOIN {_CUR} c ON a.ClaimKey = c.ClaimKey GROUP BY c.PayerKey)
SELECT py.PayerKey, py.PayerName, py.PayerCategory, coalesce(c.Claims, 0) AS Claims,
       coalesce(c.b, 0) AS TotalBilled, coalesce(c.p, 0) AS TotalPaid,
       c.p::DOUBLE / nullif(c.b, 0)::DOUBLE AS CollectionRate, 100.0 * c.d / nullif(c.Claims, 0) AS DenialPct,
       ack.ok::DOUBLE / nullif(ack.n, 0) AS FirstPassRate, pay.days AS AvgDaysToPayment
FROM payers py LEFT JOIN c ON py.PayerKey = c.PayerKey LEFT JOIN pay ON py.PayerKey = pay.PayerKey
LEFT JOIN ack ON py.PayerKey = ack.PayerKey
"""


def _year_month(key: str = "ServiceDateKey"):
    k = F.col(key)
    return (F.floor(k / 10000).cast("int").alias("Year"), F.pmod(F.floor(k / 100), F.lit(100)).cast("int").alias(
        "Month"))


def monthly_revenue_trend(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Billed and paid per payer category and service month, with year-to-date running totals per category.

    The running sum is a window over the aggregated months of one category and year, never over claims."""
    cur = current(claims, "PayerKey", "ServiceDateKey", "TotalBilledAmount", "TotalPaidAmount")
    y, m = _year_month()
    per = cur.groupBy("PayerKey", y, m).agg(F.sum("TotalBilledAmount").alias("_b"),
                                            F.sum("TotalPaidAmount").alias("_p"),
                                            F.count(F.lit(1)).alias("_n"))
    cat = dim(payers, "PayerKey", "PayerCategory")
    g = (per.join(cat, "PayerKey", "left").groupBy("PayerCategory", "Year", "Month")
         .agg(F.sum("_b").alias("_b"), F.sum("_p").alias("_p")))
    g = g.select("PayerCategory", "Year", "Month", _zero_money("_b").cast("decimal(22,2)").alias("Billed"),
                 _zero_money("_p").cast("decimal(22,2)").alias("Paid"))
    w = Window.partitionBy("PayerCategory", "Year").orderBy("Month").rowsBetween(Window.unboundedPreceding,
                                                                                 Window.currentRow)
    return g.select("PayerCategory", "Year", "Month", "Billed", "Paid",
                    F.sum("Billed").over(w).cast("decimal(32,2)").alias("YtdBilled"),
                    F.sum("Paid").over(w).cast("decimal(32,2)").alias("YtdPaid"))


MONTHLY_REVENUE_TREND_SQL = f"""
WITH g AS (
  SELECT p.PayerCategory, CAST(c.ServiceDateKey // 10000 AS INTEGER) AS Year,
         CAST((c.ServiceDateKey // 100) % 100 AS INTEGER) AS Month,
         coalesce(sum(c.TotalBilledAmount), 0) AS Billed, coalesce(sum(c.TotalPaidAmount), 0) AS Paid
  FROM {_CUR} c LEFT JOIN payers p ON c.PayerKey = p.PayerKey GROUP BY 1, 2, 3)
SELECT *, sum(Billed) OVER (PARTITION BY PayerCategory, Year ORDER BY Month) AS YtdBilled,
       sum(Paid) OVER (PARTITION BY PayerCategory, Year ORDER BY Month) AS YtdPaid
FROM g
"""


def denial_rollup_cube(claims: DataFrame, payers: DataFrame, providers: DataFrame) -> DataFrame:
    """Denial counts by payer category and specialty with every subtotal and a grand total.

    Claims are first reduced to (payer, provider) counts; the cube then expands only those few rows."""
    cur = current(claims, "PayerKey", "ProviderKey", "ClaimStatus")
    per = cur.groupBy("PayerKey", "ProviderKey").agg(F.count(F.lit(1)).alias("_n"),
                                                     F.count_if(F.col("ClaimStatus") == DENIED).alias("_d"))
    x = (per.join(dim(payers, "PayerKey", "PayerCategory"), "PayerKey", "left")
         .join(dim(providers, "ProviderKey", "Specialty"), "ProviderKey", "left")
         .select(F.coalesce("PayerCategory", F.lit("unknown")).alias("PayerCategory"),
                 F.coalesce("Specialty", F.lit("unknown")).alias("Specialty"), "_n", "_d"))
    g = x.cube("PayerCategory", "Specialty").agg(
        F.sum("_n").cast("bigint").alias("Claims"), F.sum("_d").cast("bigint").alias("Denied"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "both").when(F.col("_gid") == 1, "payer_category")
             .when(F.col("_gid") == 2, "specialty").otherwise("total"))
    return g.select(level.alias("Level"), "PayerCategory", "Specialty", "Claims", "Denied",
                    _pct("Denied", "Claims").alias("DenialPct"))


DENIAL_ROLLUP_CUBE_SQL = f"""
WITH x AS (SELECT coalesce(p.PayerCategory, 'unknown') AS PayerCategory, coalesce(pr.Specialty, 'unknown') AS Specialty,
                  c.ClaimStatus FROM {_CUR} c LEFT JOIN payers p ON c.PayerKey = p.PayerKey
                  LEFT JOIN providers pr ON c.ProviderKey = pr.ProviderKey)
SELECT CASE grouping(PayerCategory, Specialty) WHEN 0 THEN 'both' WHEN 1 THEN 'payer_category'
            WHEN 2 THEN 'specialty' ELSE 'total' END AS Level,
       PayerCategory, Specialty, count(*) AS Claims, count(*) FILTER (WHERE ClaimStatus = 'Denied') AS Denied,
       100.0 * count(*) FILTER (WHERE ClaimStatus = 'Denied') / count(*) AS DenialPct
FROM x GROUP BY CUBE (PayerCategory, Specialty)
"""


def top_denial_reasons_per_payer(payments: DataFrame, claims: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most frequent denial categories per payer (ties by category), ranked without gaps."""
    pay = by_claim(payments, "PaymentKey", "DenialCategory", "BilledAmount").filter(
        F.col("DenialCategory").isNotNull())
    g = pay.join(current(claims, "PayerKey"), "ClaimKey").groupBy("PayerKey", "DenialCategory").agg(
        F.count(F.lit(1)).alias("Denials"), F.sum("BilledAmount").alias("DeniedBilled"))
    w = Window.partitionBy("PayerKey").orderBy(F.desc("Denials"), F.asc("DenialCategory"))
    return g.withColumn("Rank", F.row_number().over(w)).filter(F.col("Rank") <= top).select(
        "PayerKey", "Rank", "DenialCategory", "Denials", "DeniedBilled")


TOP_DENIAL_REASONS_PER_PAYER_SQL = f"""
WITH g AS (SELECT c.PayerKey, p.DenialCategory, count(*) AS Denials, sum(p.BilledAmount) AS DeniedBilled
           FROM {_PAY} p JOIN {_CUR} c ON p.ClaimKey = c.ClaimKey WHERE p.DenialCategory IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY PayerKey ORDER BY Denials DESC, DenialCategory) AS Rank FROM g)
SELECT PayerKey, CAST(Rank AS INTEGER) AS Rank, DenialCategory, Denials, DeniedBilled FROM r WHERE Rank <= 3
"""


def claim_lifecycle_timeline(claims: DataFrame, acknowledgments: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per current claim: submission, first 999 and 277CA acknowledgment dates, first payment date and
    the days between. Both child facts are aggregated per claim on their ``ClaimKey`` partitioning, so the
    joins back to the claims need no further shuffle."""
    cur = current(claims, "ClaimStatus", "SubmissionDateKey")
    acks = by_claim(acknowledgments, "AcknowledgmentKey", "TransactionType", "AcknowledgmentDate").groupBy(
        "ClaimKey").agg(
        F.min(F.when(F.col("TransactionType") == "999", F.col("AcknowledgmentDate"))).alias("First999Date"),
        F.min(F.when(F.col("TransactionType") == "277CA", F.col("AcknowledgmentDate"))).alias("First277Date"))
    pays = by_claim(payments, "PaymentKey", "PaymentDate").groupBy("ClaimKey").agg(
        F.min("PaymentDate").alias("FirstPaymentDate"))
    x = cur.join(acks, "ClaimKey", "left").join(pays, "ClaimKey", "left").withColumn(
        "SubmissionDate", key_to_date("SubmissionDateKey"))
    return x.select("ClaimKey", "ClaimStatus", "SubmissionDate", "First999Date", "First277Date", "FirstPaymentDate",
                    F.datediff("First277Date", "SubmissionDate").alias("DaysTo277"),
                    F.datediff("FirstPaymentDate", "SubmissionDate").alias("DaysToPaymentDate"))


CLAIM_LIFECYCLE_TIMELINE_SQL = f"""
WITH a AS (SELECT ClaimKey, min(AcknowledgmentDate) FILTER (WHERE TransactionType = '999') AS f999,
                  min(AcknowledgmentDate) FILTER (WHERE TransactionType = '277CA') AS f277
           FROM {_ACK} GROUP BY ClaimKey),
p AS (SELECT ClaimKey, min(PaymentDate) AS fp FROM {_PAY} GROUP BY ClaimKey),
c AS (SELECT ClaimKey, ClaimStatus, {sql.keydate('SubmissionDateKey')} AS s FROM {_CUR})
SELECT c.ClaimKey, c.ClaimStatus, c.s AS SubmissionDate, a.f999 AS First999Date, a.f277 AS First277Date,
       p.fp AS FirstPaymentDate, CAST(date_diff('day', c.s, a.f277) AS INTEGER) AS DaysTo277,
       CAST(date_diff('day', c.s, p.fp) AS INTEGER) AS DaysToPaymentDate
FROM c LEFT JOIN a ON c.ClaimKey = a.ClaimKey LEFT JOIN p ON c.ClaimKey = p.ClaimKey
"""


def open_claim_aging(claims: DataFrame, payments: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """Accounts-receivable aging of open claims: pending ones, and settled ones without any remittance, by days
    since submission."""
    cur = current(claims, "ClaimStatus", "SubmissionDateKey", "TotalBilledAmount")
    paid = payments.select("ClaimKey").distinct()
    x = cur.join(paid, "ClaimKey", "left_anti").filter(F.col("ClaimStatus").isin(*rules.SETTLED_STATUSES))
    pending = cur.filter(F.col("ClaimStatus") == "Pending")
    opened = pending.unionByName(x)
    age = F.datediff(F.lit(as_of), key_to_date("SubmissionDateKey"))
    return opened.groupBy(aging_bucket(age).alias("AgingBucket")).agg(
        F.count(F.lit(1)).alias("OpenClaims"), F.sum("TotalBilledAmount").alias("OpenBilled"))


OPEN_CLAIM_AGING_SQL = f"""
WITH o AS (
  SELECT c.*, date_diff('day', {sql.keydate('c.SubmissionDateKey')}, {_ASOF}) AS age FROM {_CUR} c
  WHERE c.ClaimStatus = 'Pending'
     OR (c.ClaimStatus IN ('Paid', 'Partial Pay', 'Denied')
         AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.ClaimKey = c.ClaimKey)))
SELECT CASE WHEN age <= 30 THEN '0-30 days' WHEN age <= 60 THEN '31-60 days' WHEN age <= 90 THEN '61-90 days'
            WHEN age <= 120 THEN '91-120 days' ELSE '120+ days' END AS AgingBucket,
       count(*) AS OpenClaims, sum(TotalBilledAmount) AS OpenBilled
FROM o GROUP BY 1
"""


def provider_rvu_productivity(claim_lines: DataFrame, claims: DataFrame, procedure_codes: DataFrame,
                              providers: DataFrame) -> DataFrame:
    """Work RVUs (RVU times units), lines, units and charges per provider and service month of the line."""
    lines = by_claim(claim_lines, "ClaimLineKey", "ProcedureCodeKey", "ServiceDateKey", "Units", "ChargeAmount")
    x = lines.join(current(claims, "ProviderKey"), "ClaimKey").join(
        dim(procedure_codes, "ProcedureCodeKey", "RVU"), "ProcedureCodeKey", "left")
    month = F.trunc(key_to_date("ServiceDateKey"), "month").alias("Month")
    g = x.groupBy("ProviderKey", month).agg(
        F.count(F.lit(1)).alias("Lines"), F.sum(F.col("Units").cast("bigint")).alias("Units"),
        F.sum(F.col("RVU") * F.col("Units")).alias("_rvu"), F.sum("ChargeAmount").alias("_charges"))
    return g.join(dim(providers, "ProviderKey", "Specialty"), "ProviderKey", "left").select(
        "ProviderKey", "Month", "Specialty", "Lines", "Units",
        F.coalesce(F.col("_rvu"), F.lit(0)).cast("decimal(20,3)").alias("TotalRVU"),
        F.col("_charges").cast("decimal(20,2)").alias("Charges"))


PROVIDER_RVU_PRODUCTIVITY_SQL = f"""
SELECT c.ProviderKey, date_trunc('month', {sql.keydate('l.ServiceDateKey')})::DATE AS Month, pr.Specialty,
       count(*) AS Lines, sum(l.Units) AS Units, coalesce(sum(pc.RVU * l.Units), 0) AS TotalRVU,
       sum(l.ChargeAmount) AS Charges
FROM {_LINES} l JOIN {_CUR} c ON l.ClaimKey = c.ClaimKey
LEFT JOIN procedure_codes pc ON l.ProcedureCodeKey = pc.ProcedureCodeKey
LEFT JOIN providers pr ON c.ProviderKey = pr.ProviderKey
GROUP BY 1, 2, 3
"""


def procedure_mix_by_specialty(claim_lines: DataFrame, claims: DataFrame, providers: DataFrame,
                               procedure_codes: DataFrame) -> DataFrame:
    """Lines and charges per specialty and procedure category with each category's share of the specialty's
    lines; a missing claim, provider or code reads 'unknown'."""
    lines = by_claim(claim_lines, "ClaimLineKey", "ProcedureCodeKey", "ChargeAmount")
    x = lines.join(current(claims, "ProviderKey"), "ClaimKey", "left")
    per = x.groupBy("ProviderKey", "ProcedureCodeKey").agg(F.count(F.lit(1)).alias("_n"),
                                                           F.sum("ChargeAmount").alias("_c"))
    y = (per.join(dim(providers, "ProviderKey", "Specialty"), "ProviderKey", "left")
         .join(dim(procedure_codes, "ProcedureCodeKey", "Category"), "ProcedureCodeKey", "left")
         .select(F.coalesce("Specialty", F.lit("unknown")).alias("Specialty"),
                 F.coalesce("Category", F.lit("unknown")).alias("Category"), "_n", "_c"))
    g = y.groupBy("Specialty", "Category").agg(F.sum("_n").cast("bigint").alias("Lines"),
                                               F.sum("_c").cast("decimal(20,2)").alias("Charges"))
    share = F.col("Lines").cast("double") / F.sum("Lines").over(Window.partitionBy("Specialty")).cast("double")
    return g.select("Specialty", "Category", "Lines", "Charges", share.alias("LineShare"))


PROCEDURE_MIX_BY_SPECIALTY_SQL = f"""
WITH x AS (SELECT coalesce(pr.Specialty, 'unknown') AS Specialty, coalesce(pc.Category, 'unknown') AS Category,
                  l.ChargeAmount
           FROM {_LINES} l LEFT JOIN {_CUR} c ON l.ClaimKey = c.ClaimKey
           LEFT JOIN providers pr ON c.ProviderKey = pr.ProviderKey
           LEFT JOIN procedure_codes pc ON l.ProcedureCodeKey = pc.ProcedureCodeKey)
SELECT Specialty, Category, count(*) AS Lines, sum(ChargeAmount) AS Charges,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY Specialty) AS LineShare
FROM x GROUP BY 1, 2
"""


def payer_mix_by_location(claims: DataFrame, payers: DataFrame, locations: DataFrame) -> DataFrame:
    """Share of each clinic's current claims by payer category ('unknown' for a missing payer)."""
    per = current(claims, "LocationKey", "PayerKey").groupBy("LocationKey", "PayerKey").agg(
        F.count(F.lit(1)).alias("_n"))
    x = per.join(dim(payers, "PayerKey", "PayerCategory"), "PayerKey", "left").select(
        "LocationKey", F.coalesce("PayerCategory", F.lit("unknown")).alias("PayerCategory"), "_n")
    g = x.groupBy("LocationKey", "PayerCategory").agg(F.sum("_n").cast("bigint").alias("Claims"))
    share = F.col("Claims").cast("double") / F.sum("Claims").over(Window.partitionBy("LocationKey")).cast("double")
    return g.join(dim(locations, "LocationKey", "LocationName"), "LocationKey", "left").select(
        "LocationKey", "LocationName", "PayerCategory", "Claims", share.alias("Share"))


PAYER_MIX_BY_LOCATION_SQL = f"""
SELECT c.LocationKey, l.LocationName, coalesce(p.PayerCategory, 'unknown') AS PayerCategory, count(*) AS Claims,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY c.LocationKey) AS Share
FROM {_CUR} c LEFT JOIN payers p ON c.PayerKey = p.PayerKey LEFT JOIN locations l ON c.LocationKey = l.LocationKey
GROUP BY c.LocationKey, l.LocationName, coalesce(p.PayerCategory, 'unknown')
"""


def patient_utilization(claims: DataFrame) -> DataFrame:
    """Visits, billed total, first and last service date and distinct providers per patient with claims.

    A few patients visit far more often than others; every aggregate here is partial (map-side), including the
    distinct provider count, so a hot patient is collapsed before the shuffle."""
    cur = current(claims, "PatientKey", "ProviderKey", "ServiceDateKey", "TotalBilledAmount")
    return cur.groupBy("PatientKey").agg(
        F.count(F.lit(1)).alias("Claims"), F.sum("TotalBilledAmount").alias("_b"),
        F.min("ServiceDateKey").alias("_first"), F.max("ServiceDateKey").alias("_last"),
        F.count_distinct("ProviderKey").alias("DistinctProviders"),
    ).select("PatientKey", "Claims", _zero_money("_b").alias("Billed"), key_to_date("_first").alias("FirstService"),
             key_to_date("_last").alias("LastService"), "DistinctProviders")


PATIENT_UTILIZATION_SQL = f"""
SELECT PatientKey, count(*) AS Claims, coalesce(sum(TotalBilledAmount), 0) AS Billed,
       {sql.keydate('min(ServiceDateKey)')} AS FirstService, {sql.keydate('max(ServiceDateKey)')} AS LastService,
       count(DISTINCT ProviderKey) AS DistinctProviders
FROM {_CUR} GROUP BY PatientKey
"""


def acknowledgment_rejection_summary(acknowledgments: DataFrame) -> DataFrame:
    """Rejected acknowledgments per month, transaction type and reason code, with that month and type's
    rejection rate. One aggregate per grain; the totals join back on (month, type)."""
    acks = once_per_key(acknowledgments.select("AcknowledgmentKey", "AcknowledgmentDate", "TransactionType",
                                               "Status", "RejectionReasonCode"), "AcknowledgmentKey")
    acks = acks.withColumn("Month", F.trunc("AcknowledgmentDate", "month"))
    totals = acks.groupBy("Month", "TransactionType").agg(F.count(F.lit(1)).alias("AllRows"))
    rej = acks.filter(F.col("Status") == "Rejected").groupBy("Month", "TransactionType", "RejectionReasonCode").agg(
        F.count(F.lit(1)).alias("Rejected"))
    return rej.join(totals, ["Month", "TransactionType"]).select(
        "Month", "TransactionType", "RejectionReasonCode", "Rejected", "AllRows",
        ratio("Rejected", "AllRows").alias("RejectRate"))


ACKNOWLEDGMENT_REJECTION_SUMMARY_SQL = f"""
WITH a AS (SELECT *, date_trunc('month', AcknowledgmentDate)::DATE AS Month FROM {_ACK}),
t AS (SELECT Month, TransactionType, count(*) AS AllRows FROM a GROUP BY 1, 2)
SELECT a.Month, a.TransactionType, a.RejectionReasonCode, count(*) AS Rejected, t.AllRows,
       count(*)::DOUBLE / t.AllRows AS RejectRate
FROM a JOIN t ON a.Month = t.Month AND a.TransactionType = t.TransactionType
WHERE a.Status = 'Rejected' GROUP BY 1, 2, 3, t.AllRows
"""


def submission_lag_by_location(claims: DataFrame, locations: DataFrame, late_days: int = 30) -> DataFrame:
    """Days from service to submission per clinic, with claims filed more than ``late_days`` late and how many
    of those were denied."""
    cur = current(claims, "LocationKey", "ServiceDateKey", "SubmissionDateKey", "ClaimStatus")
    lag = F.datediff(key_to_date("SubmissionDateKey"), key_to_date("ServiceDateKey"))
    x = cur.withColumn("_lag", lag)
    g = x.groupBy("LocationKey").agg(
        F.count(F.lit(1)).alias("Claims"), F.avg(F.col("_lag").cast("double")).alias("AvgLag"),
        F.max("_lag").alias("MaxLag"), F.count_if(F.col("_lag") > late_days).alias("LateClaims"),
        F.count_if((F.col("_lag") > late_days) & (F.col("ClaimStatus") == DENIED)).alias("LateDenied"))
    return g.join(dim(locations, "LocationKey", "LocationName"), "LocationKey", "left").select(
        "LocationKey", "LocationName", "Claims", "AvgLag", "MaxLag", "LateClaims", "LateDenied")


SUBMISSION_LAG_BY_LOCATION_SQL = f"""
WITH x AS (SELECT LocationKey, ClaimStatus,
                  CAST(date_diff('day', {sql.keydate('ServiceDateKey')}, {sql.keydate('SubmissionDateKey')}) AS INTEGER)
                  AS lag FROM {_CUR})
SELECT x.LocationKey, l.LocationName, count(*) AS Claims, avg(lag) AS AvgLag, max(lag) AS MaxLag,
       count(*) FILTER (WHERE lag > 30) AS LateClaims,
       count(*) FILTER (WHERE lag > 30 AND ClaimStatus = 'Denied') AS LateDenied
FROM x LEFT JOIN locations l ON x.LocationKey = l.LocationKey GROUP BY x.LocationKey, l.LocationName
"""


def payment_method_mix(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Electronic versus check remittances per payer: counts, paid amounts, mean days and share of the payer's
    matched remittances."""
    pay = by_claim(payments, "PaymentKey", "PaymentMethod", "PaidAmount", "DaysToPayment")
    g = pay.join(current(claims, "PayerKey"), "ClaimKey").groupBy("PayerKey", "PaymentMethod").agg(
        F.count(F.lit(1)).alias("Payments"), F.sum("PaidAmount").alias("Paid"),
        F.avg(F.col("DaysToPayment").cast("double")).alias("AvgDays"))
    share = F.col("Payments").cast("double") / F.sum("Payments").over(Window.partitionBy("PayerKey")).cast("double")
    return g.select("PayerKey", "PaymentMethod", "Payments", "Paid", "AvgDays", share.alias("MethodShare"))


PAYMENT_METHOD_MIX_SQL = f"""
SELECT c.PayerKey, p.PaymentMethod, count(*) AS Payments, sum(p.PaidAmount) AS Paid, avg(p.DaysToPayment) AS AvgDays,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY c.PayerKey) AS MethodShare
FROM {_PAY} p JOIN {_CUR} c ON p.ClaimKey = c.ClaimKey GROUP BY c.PayerKey, p.PaymentMethod
"""


def claim_payment_reconciliation(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Every mismatch between remittances and claims: a settled claim without payment, a payment without a
    claim, a payment for a claim in another status, and a paid amount that differs from the claim's.

    Payments are classified after a left join to the current claims, so if one claim key carried a large share
    of the payments, adaptive execution could split that side of the join; settled claims without payment come
    from an anti-join against the distinct claim keys of the payments, which aggregate map-side first."""
    cur = current(claims, "ClaimStatus", "TotalPaidAmount")
    pay = by_claim(payments, "PaymentKey", "PaidAmount")
    x = pay.join(cur.withColumn("_claim", F.lit(True)), "ClaimKey", "left")
    has_claim = F.col("_claim").isNotNull()
    settled = F.coalesce(F.col("ClaimStatus").isin(*rules.SETTLED_STATUSES), F.lit(False))
    issues = F.array_compact(F.array(
        F.when(~has_claim, F.lit("payment_without_claim")),
        F.when(has_claim & ~settled, F.lit("unexpected_payment")),
        F.when(settled & F.coalesce(F.col("PaidAmount") != F.col("TotalPaidAmount"), F.lit(False)),
               F.lit("amount_mismatch"))))
    flagged = x.select("ClaimKey", "PaymentKey", F.explode(issues).alias("Issue")).groupBy("Issue", "ClaimKey").agg(
        F.min("PaymentKey").alias("PaymentKey"))
    paid_keys = payments.select("ClaimKey").distinct()
    missing = (cur.filter(F.col("ClaimStatus").isin(*rules.SETTLED_STATUSES)).join(paid_keys, "ClaimKey", "left_anti")
               .select(F.lit("missing_payment").alias("Issue"), "ClaimKey",
                       F.lit(None).cast("bigint").alias("PaymentKey")))
    return flagged.select("Issue", "ClaimKey", "PaymentKey").unionByName(missing)


CLAIM_PAYMENT_RECONCILIATION_SQL = f"""
WITH c AS {_CUR}, p AS {_PAY}
SELECT 'missing_payment' AS Issue, c.ClaimKey, CAST(NULL AS BIGINT) AS PaymentKey FROM c
WHERE c.ClaimStatus IN ('Paid', 'Partial Pay', 'Denied') AND NOT EXISTS (SELECT 1 FROM p WHERE p.ClaimKey = c.ClaimKey)
UNION ALL
SELECT 'payment_without_claim', p.ClaimKey, min(p.PaymentKey) FROM p
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.ClaimKey = p.ClaimKey) GROUP BY p.ClaimKey
UNION ALL
SELECT 'unexpected_payment', p.ClaimKey, min(p.PaymentKey) FROM p JOIN c ON p.ClaimKey = c.ClaimKey
WHERE c.ClaimStatus IS NULL OR c.ClaimStatus NOT IN ('Paid', 'Partial Pay', 'Denied') GROUP BY p.ClaimKey
UNION ALL
SELECT 'amount_mismatch', p.ClaimKey, min(p.PaymentKey) FROM p JOIN c ON p.ClaimKey = c.ClaimKey
WHERE c.ClaimStatus IN ('Paid', 'Partial Pay', 'Denied') AND p.PaidAmount <> c.TotalPaidAmount GROUP BY p.ClaimKey
"""


def duplicate_claim_detection(claims: DataFrame) -> DataFrame:
    """Groups of two or more different current claims for one patient, provider and service date.

    A group is summarized by an aggregate (count, least key, billed) and pairs of claims are never formed."""
    cur = current(claims, "PatientKey", "ProviderKey", "ServiceDateKey", "TotalBilledAmount")
    return cur.groupBy("PatientKey", "ProviderKey", "ServiceDateKey").agg(
        F.count(F.lit(1)).alias("Claims"), F.min("ClaimKey").alias("FirstClaimKey"),
        F.sum("TotalBilledAmount").alias("Billed")).filter(F.col("Claims") >= 2)


DUPLICATE_CLAIM_DETECTION_SQL = f"""
SELECT PatientKey, ProviderKey, ServiceDateKey, count(*) AS Claims, min(ClaimKey) AS FirstClaimKey,
       sum(TotalBilledAmount) AS Billed
FROM {_CUR} GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def line_allocation_drift(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Per non-rejected claim with lines, the cents by which its lines' allowed and paid amounts differ from
    the claim totals; zero drift is listed too."""
    cur = current(claims, "ClaimStatus", "TotalAllowedAmount", "TotalPaidAmount").filter(
        ~F.coalesce(F.col("ClaimStatus").isin(*rules.REJECTED_STATUSES), F.lit(False)))
    lines = by_claim(claim_lines, "ClaimLineKey", "AllowedAmount", "PaidAmount").groupBy("ClaimKey").agg(
        F.sum("AllowedAmount").alias("LinesAllowed"), F.sum("PaidAmount").alias("LinesPaid"))
    x = cur.join(lines, "ClaimKey")
    return x.select("ClaimKey", "LinesAllowed", "LinesPaid",
                    (F.col("LinesAllowed") - F.col("TotalAllowedAmount")).alias("AllowedDrift"),
                    (F.col("LinesPaid") - F.col("TotalPaidAmount")).alias("PaidDrift"))


LINE_ALLOCATION_DRIFT_SQL = f"""
WITH l AS (SELECT ClaimKey, sum(AllowedAmount) AS LinesAllowed, sum(PaidAmount) AS LinesPaid FROM {_LINES}
           GROUP BY ClaimKey)
SELECT c.ClaimKey, l.LinesAllowed, l.LinesPaid, l.LinesAllowed - c.TotalAllowedAmount AS AllowedDrift,
       l.LinesPaid - c.TotalPaidAmount AS PaidDrift
FROM {_CUR} c JOIN l ON c.ClaimKey = l.ClaimKey
WHERE c.ClaimStatus IS NULL OR c.ClaimStatus NOT IN ('277CA Rejected', '999 Rejected')
"""


def days_to_payment_percentiles_by_payer(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Exact interpolated median and 90th percentile of days to payment per payer (value-count maps aggregate
    partially on each executor, so a large payer is not gathered into one task)."""
    pay = by_claim(payments, "PaymentKey", "DaysToPayment").filter(F.col("DaysToPayment").isNotNull())
    g = pay.join(current(claims, "PayerKey"), "ClaimKey").groupBy("PayerKey").agg(
        F.count(F.lit(1)).alias("Payments"),
        F.percentile(F.col("DaysToPayment"), F.array(F.lit(0.5), F.lit(0.9))).alias("_p"))
    return g.select("PayerKey", "Payments", F.col("_p")[0].alias("MedianDays"), F.col("_p")[1].alias("P90Days"))


DAYS_TO_PAYMENT_PERCENTILES_BY_PAYER_SQL = f"""
SELECT c.PayerKey, count(*) AS Payments, quantile_cont(p.DaysToPayment, 0.5) AS MedianDays,
       quantile_cont(p.DaysToPayment, 0.9) AS P90Days
FROM {_PAY} p JOIN {_CUR} c ON p.ClaimKey = c.ClaimKey WHERE p.DaysToPayment IS NOT NULL GROUP BY c.PayerKey
"""


def claim_audit_sample(claims: DataFrame, fraction: float = 0.02, high_value: float = 10000.00) -> DataFrame:
    """A reproducible audit sample: claims whose ``u('audit', ClaimKey)`` falls below ``fraction``, plus every
    claim billed above ``high_value``. The draw depends on the key only, never on partitioning or the run."""
    cur = current(claims, "PayerKey", "ClaimStatus", "TotalBilledAmount")
    high = F.coalesce(F.col("TotalBilledAmount") > F.lit(high_value), F.lit(False))
    return cur.filter((uniform("audit", "ClaimKey") < fraction) | high).select(
        "ClaimKey", "PayerKey", "ClaimStatus", "TotalBilledAmount",
        F.when(high, "high_value").otherwise("random").alias("Reason"))


CLAIM_AUDIT_SAMPLE_SQL = f"""
SELECT ClaimKey, PayerKey, ClaimStatus, TotalBilledAmount,
       CASE WHEN TotalBilledAmount > 10000.00 THEN 'high_value' ELSE 'random' END AS Reason
FROM {_CUR} WHERE {sql.u('audit', 'ClaimKey')} < 0.02 OR TotalBilledAmount > 10000.00
"""


def patient_payer_coverage_gaps(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims billed to a payer other than the patient's primary payer, or for a patient without a payer or
    without a patient row, per claim payer and kind."""
    cur = current(claims, "PatientKey", "PayerKey", "TotalBilledAmount")
    pats = patients.select("PatientKey", "PrimaryPayerKey", F.lit(True).alias("_has_patient")).dropDuplicates(
        ["PatientKey"])
    x = cur.join(pats, "PatientKey", "left")
    kind = (F.when(F.col("_has_patient").isNull(), "no_patient")
            .when(F.col("PrimaryPayerKey").isNull(), "no_primary_payer")
            .when(F.col("PrimaryPayerKey") != F.col("PayerKey"), "other_payer"))
    return x.withColumn("Kind", kind).filter(F.col("Kind").isNotNull()).groupBy("PayerKey", "Kind").agg(
        F.count(F.lit(1)).alias("Claims"), F.sum("TotalBilledAmount").alias("Billed"))


PATIENT_PAYER_COVERAGE_GAPS_SQL = f"""
WITH x AS (SELECT c.PayerKey, c.TotalBilledAmount,
                  CASE WHEN p.PatientKey IS NULL THEN 'no_patient' WHEN p.PrimaryPayerKey IS NULL THEN 'no_primary_payer'
                       WHEN p.PrimaryPayerKey <> c.PayerKey THEN 'other_payer' END AS Kind
           FROM {_CUR} c LEFT JOIN patients p ON c.PatientKey = p.PatientKey)
SELECT PayerKey, Kind, count(*) AS Claims, sum(TotalBilledAmount) AS Billed FROM x WHERE Kind IS NOT NULL GROUP BY 1, 2
"""


def late_arrival_report(acknowledgments: DataFrame, payments: DataFrame, late_days: int = 3) -> DataFrame:
    """Acknowledgment and remittance rows that arrived more than ``late_days`` after their event date, per
    table and event month."""
    acks = once_per_key(acknowledgments.select("AcknowledgmentKey", "AcknowledgmentDate", "ReceivedAt"),
                        "AcknowledgmentKey").select(F.lit("acknowledgments").alias("TableName"),
                                                    F.col("AcknowledgmentDate").alias("_event"), "ReceivedAt")
    pays = once_per_key(payments.select("PaymentKey", "PaymentDate", "ReceivedAt"), "PaymentKey").select(
        F.lit("payments").alias("TableName"), F.col("PaymentDate").alias("_event"), "ReceivedAt")
    x = acks.unionByName(pays).withColumn("_delay", F.datediff(F.to_date("ReceivedAt"), F.col("_event")))
    return x.groupBy("TableName", F.trunc("_event", "month").alias("EventMonth")).agg(
        F.count(F.lit(1)).alias("Rows"), F.count_if(F.col("_delay") > late_days).alias("LateRows"),
        F.max("_delay").alias("MaxDelayDays"))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH x AS (SELECT 'acknowledgments' AS TableName, AcknowledgmentDate AS e, ReceivedAt FROM {_ACK}
           UNION ALL SELECT 'payments', PaymentDate, ReceivedAt FROM {_PAY}),
y AS (SELECT TableName, date_trunc('month', e)::DATE AS EventMonth,
             CAST(date_diff('day', e, CAST(ReceivedAt AS DATE)) AS INTEGER) AS d FROM x)
SELECT TableName, EventMonth, count(*) AS Rows, count(*) FILTER (WHERE d > 3) AS LateRows, max(d) AS MaxDelayDays
FROM y GROUP BY 1, 2
"""


def denial_rate_by_procedure(claims: DataFrame, claim_lines: DataFrame, procedure_codes: DataFrame) -> DataFrame:
    """Denial percentage of the current claims containing each procedure code (a claim counts once per code)."""
    lines = by_claim(claim_lines, "ClaimLineKey", "ProcedureCodeKey")
    pairs = lines.join(current(claims, "ClaimStatus"), "ClaimKey").select(
        "ClaimKey", "ProcedureCodeKey", "ClaimStatus").dropDuplicates(["ClaimKey", "ProcedureCodeKey"])
    g = pairs.groupBy("ProcedureCodeKey").agg(F.count(F.lit(1)).alias("Claims"),
                                              F.count_if(F.col("ClaimStatus") == DENIED).alias("Denied"))
    return g.join(dim(procedure_codes, "ProcedureCodeKey", "CPTCode", "Category"), "ProcedureCodeKey",
                  "left").select("ProcedureCodeKey", "CPTCode", "Category", "Claims", "Denied",
                                 _pct("Denied", "Claims").alias("DenialPct"))


DENIAL_RATE_BY_PROCEDURE_SQL = f"""
WITH x AS (SELECT DISTINCT l.ClaimKey, l.ProcedureCodeKey, c.ClaimStatus
           FROM {_LINES} l JOIN {_CUR} c ON l.ClaimKey = c.ClaimKey)
SELECT x.ProcedureCodeKey, p.CPTCode, p.Category, count(*) AS Claims,
       count(*) FILTER (WHERE x.ClaimStatus = 'Denied') AS Denied,
       100.0 * count(*) FILTER (WHERE x.ClaimStatus = 'Denied') / count(*) AS DenialPct
FROM x LEFT JOIN procedure_codes p ON x.ProcedureCodeKey = p.ProcedureCodeKey
GROUP BY x.ProcedureCodeKey, p.CPTCode, p.Category
"""


def approx_distinct_patients_by_payer_month(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Claims and an estimate of distinct patients per payer and service month from HyperLogLog++ sketches,
    which merge map-side, so no patient list is ever shuffled or held per group."""
    cur = current(claims, "PayerKey", "PatientKey", "ServiceDateKey")
    y, m = _year_month()
    return cur.groupBy("PayerKey", y, m).agg(F.count(F.lit(1)).alias("Claims"),
                                             F.approx_count_distinct("PatientKey", rsd).alias("ApproxPatients"))


def approx_days_to_payment_quantiles(payments: DataFrame, claims: DataFrame, payers: DataFrame,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to payment per payer category, each an observed
    value whose rank is within n/``accuracy`` of the exact rank (mergeable quantile summaries)."""
    pay = by_claim(payments, "PaymentKey", "DaysToPayment").filter(F.col("DaysToPayment").isNotNull())
    y = (pay.join(current(claims, "PayerKey"), "ClaimKey")
         .join(dim(payers, "PayerKey", "PayerCategory"), "PayerKey"))
    g = y.groupBy("PayerCategory").agg(
        F.count(F.lit(1)).alias("Payments"),
        F.percentile_approx("DaysToPayment", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("PayerCategory", "Payments", F.col("_q")[0].cast("smallint").alias("P50"),
                    F.col("_q")[1].cast("smallint").alias("P90"), F.col("_q")[2].cast("smallint").alias("P99"))


def approx_top_procedures(claim_lines: DataFrame, top: int = 10, rsd: float = 0.005) -> DataFrame:
    """The ``top`` most frequent procedure codes with estimated line counts.

    Distinct line keys per code are counted with HyperLogLog++ sketches, which also absorb repeated rows without
    a shuffle of the lines; the ranking then runs over one row per code."""
    g = claim_lines.groupBy("ProcedureCodeKey").agg(
        F.approx_count_distinct("ClaimLineKey", rsd).alias("ApproxLines"))
    ranked = g.orderBy(F.desc("ApproxLines"), "ProcedureCodeKey").limit(top)
    w = Window.orderBy(F.desc("ApproxLines"), "ProcedureCodeKey")
    return ranked.select(F.row_number().over(w).alias("Rank"), "ProcedureCodeKey", "ApproxLines")


def claim_status_transitions(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """How claims move between statuses from one exported version to the next, per payer category.

    Versions are the distinct ``CreatedAt`` values of a claim in time order; each consecutive pair is one
    transition (FromStatus NULL for a claim's first version). The window runs per claim, which holds only a few
    versions, and the counts aggregate partially."""
    versions = claims.select("ClaimKey", "CreatedAt", "PayerKey", "ClaimStatus").dropDuplicates(
        ["ClaimKey", "CreatedAt"])
    w = Window.partitionBy("ClaimKey").orderBy("CreatedAt")
    moves = versions.select("PayerKey", F.lag("ClaimStatus").over(w).alias("FromStatus"),
                            F.col("ClaimStatus").alias("ToStatus"),
                            (F.row_number().over(w) == 1).alias("_first"))
    per = moves.groupBy("PayerKey", "FromStatus", "ToStatus", "_first").agg(F.count(F.lit(1)).alias("_n"))
    x = per.join(dim(payers, "PayerKey", "PayerCategory"), "PayerKey", "left").select(
        F.coalesce("PayerCategory", F.lit("unknown")).alias("PayerCategory"),
        F.when(F.col("_first"), F.lit("(new)")).otherwise(F.coalesce("FromStatus", F.lit("(null)")))
        .alias("FromStatus"),
        F.coalesce("ToStatus", F.lit("(null)")).alias("ToStatus"), "_n")
    return x.groupBy("PayerCategory", "FromStatus", "ToStatus").agg(
        F.sum("_n").cast("bigint").alias("Transitions"))


CLAIM_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY ClaimKey, CreatedAt) = 1),
m AS (SELECT PayerKey, row_number() OVER (PARTITION BY ClaimKey ORDER BY CreatedAt) = 1 AS first,
             lag(ClaimStatus) OVER (PARTITION BY ClaimKey ORDER BY CreatedAt) AS f, ClaimStatus AS t FROM v)
SELECT coalesce(p.PayerCategory, 'unknown') AS PayerCategory,
       CASE WHEN first THEN '(new)' ELSE coalesce(f, '(null)') END AS FromStatus,
       coalesce(t, '(null)') AS ToStatus, count(*) AS Transitions
FROM m LEFT JOIN payers p ON m.PayerKey = p.PayerKey GROUP BY 1, 2, 3
"""


def clean_claim_rate(claims: DataFrame, acknowledgments: DataFrame, locations: DataFrame) -> DataFrame:
    """Share of current claims accepted at both acknowledgment stages, per clinic and service month.

    A claim is clean when it has a 999 and a 277CA acknowledgment and every one of its acknowledgment rows
    is 'Accepted'. Acknowledgments are reduced to one row per claim on the claims' partitioning first."""
    acks = by_claim(acknowledgments, "AcknowledgmentKey", "TransactionType", "Status").groupBy("ClaimKey").agg(
        F.count_if(F.col("TransactionType") == "999").alias("_n999"),
        F.count_if(F.col("TransactionType") == "277CA").alias("_n277"),
        F.count_if(~F.coalesce(F.col("Status") == "Accepted", F.lit(False))).alias("_bad"))
    cur = current(claims, "LocationKey", "ServiceDateKey")
    clean = (F.coalesce(F.col("_n999"), F.lit(0)) > 0) & (F.coalesce(F.col("_n277"), F.lit(0)) > 0) & (
        F.coalesce(F.col("_bad"), F.lit(0)) == 0)
    y, m = _year_month()
    g = cur.join(acks, "ClaimKey", "left").groupBy("LocationKey", y, m).agg(
        F.count(F.lit(1)).alias("Claims"), F.count_if(clean).alias("CleanClaims"))
    return g.join(dim(locations, "LocationKey", "LocationName"), "LocationKey", "left").select(
        "LocationKey", "LocationName", "Year", "Month", "Claims", "CleanClaims",
        ratio("CleanClaims", "Claims").alias("CleanClaimRate"))


CLEAN_CLAIM_RATE_SQL = f"""
WITH a AS (SELECT ClaimKey, count(*) FILTER (WHERE TransactionType = '999') AS n999,
                  count(*) FILTER (WHERE TransactionType = '277CA') AS n277,
                  count(*) FILTER (WHERE Status IS DISTINCT FROM 'Accepted') AS bad FROM {_ACK} GROUP BY ClaimKey),
c AS (SELECT c.LocationKey, CAST(c.ServiceDateKey // 10000 AS INTEGER) AS Year,
             CAST((c.ServiceDateKey // 100) % 100 AS INTEGER) AS Month,
             coalesce(a.n999, 0) > 0 AND coalesce(a.n277, 0) > 0 AND coalesce(a.bad, 0) = 0 AS clean
      FROM {_CUR} c LEFT JOIN a ON c.ClaimKey = a.ClaimKey)
SELECT c.LocationKey, l.LocationName, Year, Month, count(*) AS Claims, count(*) FILTER (WHERE clean) AS CleanClaims,
       (count(*) FILTER (WHERE clean))::DOUBLE / count(*) AS CleanClaimRate
FROM c LEFT JOIN locations l ON c.LocationKey = l.LocationKey GROUP BY 1, 2, 3, 4
"""


def payer_contract_variance(claims: DataFrame, payers: DataFrame, terms: dict = rules.CONTRACT_TERMS,
                            default_terms=rules.DEFAULT_TERMS, tolerance: float = 0.005) -> DataFrame:
    """Per payer, adjudicated claims whose allowed-to-billed ratio falls outside the contracted range of the
    payer's type (widened by ``tolerance`` for cents rounding), with the observed ratio range.

    Only current Paid, Partial Pay and Denied claims with a positive billed amount are judged; the terms are a
    small literal table joined by payer type."""
    spark = claims.sparkSession
    t = F.broadcast(literal_table(spark, [(k, float(a), float(b)) for k, (a, b, _, _) in terms.items()],
                                  "PayerType string, _lo double, _hi double"))
    cur = current(claims, "PayerKey", "ClaimStatus", "TotalBilledAmount", "TotalAllowedAmount").filter(
        F.col("ClaimStatus").isin(*rules.SETTLED_STATUSES) & (F.col("TotalBilledAmount") > 0)
        & F.col("TotalAllowedAmount").isNotNull())
    x = (cur.join(dim(payers, "PayerKey", "PayerType"), "PayerKey", "left").join(t, "PayerType", "left")
         .withColumn("_r", ratio("TotalAllowedAmount", "TotalBilledAmount"))
         .withColumn("_lo", F.coalesce("_lo", F.lit(float(default_terms[0]))))
         .withColumn("_hi", F.coalesce("_hi", F.lit(float(default_terms[1])))))
    outside = (F.col("_r") < F.col("_lo") - tolerance) | (F.col("_r") > F.col("_hi") + tolerance)
    return x.groupBy("PayerKey", "PayerType").agg(
        F.count(F.lit(1)).alias("Claims"), F.count_if(outside).alias("OutsideContract"),
        F.min("_r").alias("MinAllowedRatio"), F.max("_r").alias("MaxAllowedRatio"))


def _terms_values() -> str:
    return ", ".join(f"('{k}', {a}, {b})" for k, (a, b, _, _) in rules.CONTRACT_TERMS.items())


PAYER_CONTRACT_VARIANCE_SQL = f"""
WITH t(PayerType, lo, hi) AS (VALUES {_terms_values()}),
x AS (SELECT c.PayerKey, p.PayerType, c.TotalAllowedAmount::DOUBLE / c.TotalBilledAmount::DOUBLE AS r,
             coalesce(t.lo, 0.40)::DOUBLE AS lo, coalesce(t.hi, 0.60)::DOUBLE AS hi
      FROM {_CUR} c LEFT JOIN payers p ON c.PayerKey = p.PayerKey LEFT JOIN t ON p.PayerType = t.PayerType
      WHERE c.ClaimStatus IN ('Paid', 'Partial Pay', 'Denied') AND c.TotalBilledAmount > 0
        AND c.TotalAllowedAmount IS NOT NULL)
SELECT PayerKey, PayerType, count(*) AS Claims, count(*) FILTER (WHERE r < lo - 0.005 OR r > hi + 0.005) AS OutsideContract,
       min(r) AS MinAllowedRatio, max(r) AS MaxAllowedRatio
FROM x GROUP BY 1, 2
"""


def denial_trend_by_category(payments: DataFrame, claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Monthly denials per payer type and denial category, with the change from the previous month that had
    denials of that kind, to spot a payer starting to deny one kind of claim.

    Denied remittances (non-NULL category, once per key) reach a payer type through their current claim
    ('unknown' when missing) and are counted per month of the payment date; the month-over-month window runs
    over those monthly counts only."""
    pay = by_claim(payments, "PaymentKey", "DenialCategory", "PaymentDate", "BilledAmount").filter(
        F.col("DenialCategory").isNotNull())
    per = (pay.join(current(claims, "PayerKey"), "ClaimKey", "left")
           .groupBy("PayerKey", "DenialCategory", F.trunc("PaymentDate", "month").alias("Month"))
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("BilledAmount").alias("_b")))
    g = (per.join(dim(payers, "PayerKey", "PayerType"), "PayerKey", "left")
         .groupBy(F.coalesce("PayerType", F.lit("unknown")).alias("PayerType"), "DenialCategory", "Month")
         .agg(F.sum("_n").cast("bigint").alias("Denials"), F.sum("_b").alias("DeniedBilled")))
    w = Window.partitionBy("PayerType", "DenialCategory").orderBy("Month")
    prev = F.lag("Denials").over(w)
    return g.select("PayerType", "DenialCategory", "Month", "Denials", "DeniedBilled",
                    prev.alias("PreviousDenials"), (F.col("Denials") - prev).alias("Change"))


DENIAL_TREND_BY_CATEGORY_SQL = f"""
WITH g AS (
  SELECT coalesce(py.PayerType, 'unknown') AS PayerType, p.DenialCategory,
         date_trunc('month', p.PaymentDate)::DATE AS Month, count(*) AS Denials, sum(p.BilledAmount) AS DeniedBilled
  FROM {_PAY} p LEFT JOIN {_CUR} c ON p.ClaimKey = c.ClaimKey LEFT JOIN payers py ON c.PayerKey = py.PayerKey
  WHERE p.DenialCategory IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, lag(Denials) OVER (PARTITION BY PayerType, DenialCategory ORDER BY Month) AS PreviousDenials,
       Denials - lag(Denials) OVER (PARTITION BY PayerType, DenialCategory ORDER BY Month) AS Change
FROM g
"""
