"""The thirteen standard revenue-cycle reports: claim volume, value, denials, payment speed and aging.

Each report takes the tables it reads and returns a DataFrame. Facts are aggregated on their foreign key
first (partial aggregation map-side, a tiny shuffle) and only then joined to the small dimension, so a
billion-claim input never meets a join. Each ``*_SQL`` constant states the same report in DuckDB SQL over the
raw tables and serves as its test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions import aging_bucket, once_per_key, ratio
from revcycle.plans.common import by_claim, current, dim

DENIED = "Denied"

# Current claims in DuckDB: the latest CreatedAt per ClaimKey.
CURRENT_CLAIMS_SQL = (
    "SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY ClaimKey ORDER BY CreatedAt DESC) = 1"
)


def _pct(num, den):
    return F.try_divide(F.col(num).cast("double") * 100.0, F.col(den).cast("double"))


def claims_by_status(claims: DataFrame) -> DataFrame:
    """Current claims per exact status spelling, with each status's percentage of all current claims."""
    g = current(claims, "ClaimStatus").groupBy("ClaimStatus").agg(F.count(F.lit(1)).alias("ClaimCount"))
    total = F.sum("ClaimCount").over(Window.partitionBy())
    return g.select(
        "ClaimStatus", "ClaimCount",
        F.try_divide(F.col("ClaimCount").cast("double") * 100.0, total.cast("double")).alias("PctOfTotal"),
    ).orderBy(F.desc("ClaimCount"), "ClaimStatus")


CLAIMS_BY_STATUS_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT ClaimStatus, count(*) AS ClaimCount, 100.0 * count(*) / sum(count(*)) OVER () AS PctOfTotal
FROM cur GROUP BY ClaimStatus
"""


def monthly_claim_volume(claims: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Current claims per calendar month of service; months without claims are absent."""
    per_day = current(claims, "ServiceDateKey").groupBy("ServiceDateKey").agg(F.count(F.lit(1)).alias("n"))
    cal = dim(calendar_days, "DateKey", "Year", "Month", "MonthName")
    return (per_day.join(cal, per_day.ServiceDateKey == cal.DateKey)
            .groupBy("Year", "Month", "MonthName").agg(F.sum("n").cast("bigint").alias("ClaimCount"))
            .orderBy("Year", "Month"))


MONTHLY_CLAIM_VOLUME_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT d.Year, d.Month, d.MonthName, count(*) AS ClaimCount
FROM cur c JOIN calendar_days d ON c.ServiceDateKey = d.DateKey
GROUP BY d.Year, d.Month, d.MonthName
"""


def claim_value_totals(claims: DataFrame) -> DataFrame:
    """One row of billed, allowed, paid and patient-share totals with the collection rate."""
    cur = current(claims, "TotalBilledAmount", "TotalAllowedAmount", "TotalPaidAmount", "PatientResponsibility")
    return cur.agg(
        F.sum("TotalBilledAmount").alias("TotalBilled"),
        F.sum("TotalAllowedAmount").alias("TotalAllowed"),
        F.sum("TotalPaidAmount").alias("TotalPaid"),
        F.sum("PatientResponsibility").alias("TotalPatientResp"),
    ).withColumn("CollectionRate", ratio("TotalPaid", "TotalBilled"))


CLAIM_VALUE_TOTALS_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT sum(TotalBilledAmount) AS TotalBilled, sum(TotalAllowedAmount) AS TotalAllowed,
       sum(TotalPaidAmount) AS TotalPaid, sum(PatientResponsibility) AS TotalPatientResp,
       sum(TotalPaidAmount)::DOUBLE / nullif(sum(TotalBilledAmount), 0)::DOUBLE AS CollectionRate
FROM cur
"""


def claim_values_by_payer(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Claim count, billed, paid and collection rate per payer key (namesakes stay separate)."""
    per_payer = current(claims, "PayerKey", "TotalBilledAmount", "TotalPaidAmount").groupBy("PayerKey").agg(
        F.count(F.lit(1)).alias("ClaimCount"),
        F.sum("TotalBilledAmount").alias("TotalBilled"),
        F.sum("TotalPaidAmount").alias("TotalPaid"),
    )
    p = dim(payers, "PayerKey", "PayerName", "PayerCategory")
    return (per_payer.join(p, "PayerKey")
            .select("PayerKey", "PayerName", "PayerCategory", "ClaimCount", "TotalBilled", "TotalPaid",
                    ratio("TotalPaid", "TotalBilled").alias("CollectionRate"))
            .orderBy(F.desc_nulls_last("TotalBilled"), "PayerKey"))


CLAIM_VALUES_BY_PAYER_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT p.PayerKey, p.PayerName, p.PayerCategory, count(*) AS ClaimCount,
       sum(c.TotalBilledAmount) AS TotalBilled, sum(c.TotalPaidAmount) AS TotalPaid,
       sum(c.TotalPaidAmount)::DOUBLE / nullif(sum(c.TotalBilledAmount), 0)::DOUBLE AS CollectionRate
FROM cur c JOIN payers p ON c.PayerKey = p.PayerKey
GROUP BY p.PayerKey, p.PayerName, p.PayerCategory
"""


def claim_values_by_provider(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Claim count, billed, paid and mean billed per rendering provider key."""
    per_provider = current(claims, "ProviderKey", "TotalBilledAmount", "TotalPaidAmount").groupBy(
        "ProviderKey").agg(
        F.count(F.lit(1)).alias("ClaimCount"),
        F.sum("TotalBilledAmount").alias("TotalBilled"),
        F.sum("TotalPaidAmount").alias("TotalPaid"),
        F.count("TotalBilledAmount").alias("_billed_n"),
    )
    pr = dim(providers, "ProviderKey", "FirstName", "LastName", "Specialty")
    return (per_provider.join(pr, "ProviderKey")
            .select("ProviderKey",
                    F.concat(F.col("LastName"), F.lit(", "), F.col("FirstName")).alias("ProviderName"),
                    "Specialty", "ClaimCount", "TotalBilled", "TotalPaid",
                    ratio("TotalBilled", "_billed_n").alias("AvgClaimValue"))
            .orderBy(F.desc_nulls_last("TotalBilled"), "ProviderKey"))


CLAIM_VALUES_BY_PROVIDER_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT pr.ProviderKey, pr.LastName || ', ' || pr.FirstName AS ProviderName, pr.Specialty,
       count(*) AS ClaimCount, sum(c.TotalBilledAmount) AS TotalBilled, sum(c.TotalPaidAmount) AS TotalPaid,
       avg(c.TotalBilledAmount::DOUBLE) AS AvgClaimValue
FROM cur c JOIN providers pr ON c.ProviderKey = pr.ProviderKey
GROUP BY pr.ProviderKey, pr.LastName, pr.FirstName, pr.Specialty
"""


def denial_rate(claims: DataFrame) -> DataFrame:
    """One row: current claims, denied claims (status exactly 'Denied') and the denial percentage.

    Denied is a sum, so it is NULL on an empty input, as the percentage is."""
    cur = current(claims, "ClaimStatus")
    return cur.agg(
        F.count(F.lit(1)).alias("TotalClaims"),
        F.sum(F.when(F.col("ClaimStatus") == DENIED, 1).otherwise(0)).cast("bigint").alias("DeniedClaims"),
    ).withColumn("DenialPct", _pct("DeniedClaims", "TotalClaims"))


DENIAL_RATE_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT count(*) AS TotalClaims,
       sum(CASE WHEN ClaimStatus = 'Denied' THEN 1 ELSE 0 END) AS DeniedClaims,
       100.0 * sum(CASE WHEN ClaimStatus = 'Denied' THEN 1 ELSE 0 END) / nullif(count(*), 0) AS DenialPct
FROM cur
"""


def _denials_by(cur: DataFrame, key: str, extra_aggs=()) -> DataFrame:
    return cur.groupBy(key).agg(
        F.count(F.lit(1)).alias("TotalClaims"),
        F.count_if(F.col("ClaimStatus") == DENIED).alias("DeniedClaims"),
        *extra_aggs,
    )


def denial_rate_by_payer(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Denial percentage and revenue lost (billed minus paid over all the payer's claims) per payer."""
    cur = current(claims, "PayerKey", "ClaimStatus", "TotalBilledAmount", "TotalPaidAmount")
    per_payer = _denials_by(cur, "PayerKey", (F.sum("TotalBilledAmount").alias("_billed"),
                                              F.sum("TotalPaidAmount").alias("_paid")))
    p = dim(payers, "PayerKey", "PayerName", "PayerCategory")
    return (per_payer.join(p, "PayerKey")
            .select("PayerKey", "PayerName", "PayerCategory", "TotalClaims", "DeniedClaims",
                    _pct("DeniedClaims", "TotalClaims").alias("DenialPct"),
                    (F.col("_billed") - F.col("_paid")).alias("RevenueLost"))
            .orderBy(F.desc("DenialPct"), "PayerKey"))


DENIAL_RATE_BY_PAYER_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT p.PayerKey, p.PayerName, p.PayerCategory, count(*) AS TotalClaims,
       count(*) FILTER (WHERE c.ClaimStatus = 'Denied') AS DeniedClaims,
       100.0 * count(*) FILTER (WHERE c.ClaimStatus = 'Denied') / count(*) AS DenialPct,
       sum(c.TotalBilledAmount) - sum(c.TotalPaidAmount) AS RevenueLost
FROM cur c JOIN payers p ON c.PayerKey = p.PayerKey
GROUP BY p.PayerKey, p.PayerName, p.PayerCategory
"""


def denial_rate_by_specialty(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Denial percentage per provider specialty, exact spelling."""
    per_provider = _denials_by(current(claims, "ProviderKey", "ClaimStatus"), "ProviderKey")
    pr = dim(providers, "ProviderKey", "Specialty")
    return (per_provider.join(pr, "ProviderKey").groupBy("Specialty")
            .agg(F.sum("TotalClaims").cast("bigint").alias("TotalClaims"),
                 F.sum("DeniedClaims").cast("bigint").alias("DeniedClaims"))
            .withColumn("DenialPct", _pct("DeniedClaims", "TotalClaims"))
            .orderBy(F.desc("DenialPct"), "Specialty"))


DENIAL_RATE_BY_SPECIALTY_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT pr.Specialty, count(*) AS TotalClaims,
       count(*) FILTER (WHERE c.ClaimStatus = 'Denied') AS DeniedClaims,
       100.0 * count(*) FILTER (WHERE c.ClaimStatus = 'Denied') / count(*) AS DenialPct
FROM cur c JOIN providers pr ON c.ProviderKey = pr.ProviderKey
GROUP BY pr.Specialty
"""


def denials_by_reason(payments: DataFrame) -> DataFrame:
    """Remittances that paid zero or carry a denial category, per (CARC, category); NULL is its own value."""
    pay = once_per_key(payments.select("PaymentKey", "PaidAmount", "DenialCategory", "CARC", "BilledAmount"),
                       "PaymentKey")
    kept = pay.filter((F.col("PaidAmount") == 0) | F.col("DenialCategory").isNotNull())
    return (kept.groupBy("CARC", "DenialCategory")
            .agg(F.count(F.lit(1)).alias("DenialCount"), F.sum("BilledAmount").alias("BilledAtDenial"))
            .orderBy(F.desc("DenialCount"), "CARC", "DenialCategory"))


# Payments once per PaymentKey in DuckDB.
PAYMENTS_ONCE_SQL = "SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY PaymentKey) = 1"

DENIALS_BY_REASON_SQL = f"""
WITH pay AS ({PAYMENTS_ONCE_SQL})
SELECT CARC, DenialCategory, count(*) AS DenialCount, sum(BilledAmount) AS BilledAtDenial
FROM pay WHERE PaidAmount = 0 OR DenialCategory IS NOT NULL
GROUP BY CARC, DenialCategory
"""


def days_to_payment_stats(payments: DataFrame) -> DataFrame:
    """One row: mean, extremes and exact interpolated median and 90th percentile of stored days to payment.

    ``percentile`` keeps a value-to-count map per partition, and days have few distinct values, so the exact
    percentile aggregates partially on each executor like a sum."""
    pay = once_per_key(payments.select("PaymentKey", "DaysToPayment"), "PaymentKey").filter(
        F.col("DaysToPayment").isNotNull())
    return pay.agg(
        F.avg(F.col("DaysToPayment").cast("double")).alias("AvgDaysToPayment"),
        F.min("DaysToPayment").alias("MinDays"),
        F.max("DaysToPayment").alias("MaxDays"),
        F.percentile(F.col("DaysToPayment"), F.array(F.lit(0.5), F.lit(0.9))).alias("_p"),
    ).select("AvgDaysToPayment", "MinDays", "MaxDays", F.col("_p")[0].alias("MedianDays"),
             F.col("_p")[1].alias("P90Days"))


DAYS_TO_PAYMENT_STATS_SQL = f"""
WITH pay AS ({PAYMENTS_ONCE_SQL})
SELECT avg(DaysToPayment) AS AvgDaysToPayment, min(DaysToPayment) AS MinDays, max(DaysToPayment) AS MaxDays,
       quantile_cont(DaysToPayment, 0.5) AS MedianDays, quantile_cont(DaysToPayment, 0.9) AS P90Days
FROM pay WHERE DaysToPayment IS NOT NULL
"""


def days_to_payment_by_payer(payments: DataFrame, claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Payment count and mean, minimum and maximum days to payment per payer of the payment's current claim."""
    pay = by_claim(payments, "PaymentKey", "DaysToPayment").filter(F.col("DaysToPayment").isNotNull())
    cur = current(claims, "PayerKey")
    per_payer = pay.join(cur, "ClaimKey").groupBy("PayerKey").agg(
        F.count(F.lit(1)).alias("PaymentCount"),
        F.avg(F.col("DaysToPayment").cast("double")).alias("AvgDaysToPayment"),
        F.min("DaysToPayment").alias("MinDays"),
        F.max("DaysToPayment").alias("MaxDays"),
    )
    p = dim(payers, "PayerKey", "PayerName", "PayerCategory")
    return (per_payer.join(p, "PayerKey")
            .select("PayerKey", "PayerName", "PayerCategory", "PaymentCount", "AvgDaysToPayment", "MinDays",
                    "MaxDays")
            .orderBy(F.desc("AvgDaysToPayment"), "PayerKey"))


DAYS_TO_PAYMENT_BY_PAYER_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL}), pay AS ({PAYMENTS_ONCE_SQL})
SELECT p.PayerKey, p.PayerName, p.PayerCategory, count(*) AS PaymentCount,
       avg(pay.DaysToPayment) AS AvgDaysToPayment, min(pay.DaysToPayment) AS MinDays,
       max(pay.DaysToPayment) AS MaxDays
FROM pay JOIN cur c ON pay.ClaimKey = c.ClaimKey JOIN payers p ON c.PayerKey = p.PayerKey
WHERE pay.DaysToPayment IS NOT NULL
GROUP BY p.PayerKey, p.PayerName, p.PayerCategory
"""


def payment_aging(payments: DataFrame) -> DataFrame:
    """Remittance count and paid total per days-to-payment bucket, in bucket order."""
    pay = once_per_key(payments.select("PaymentKey", "DaysToPayment", "PaidAmount"), "PaymentKey").filter(
        F.col("DaysToPayment").isNotNull())
    return (pay.groupBy(aging_bucket("DaysToPayment").alias("AgingBucket"))
            .agg(F.count(F.lit(1)).alias("PaymentCount"), F.sum("PaidAmount").alias("TotalPaid"),
                 F.min("DaysToPayment").alias("_first"))
            .orderBy("_first").drop("_first"))


PAYMENT_AGING_SQL = f"""
WITH pay AS ({PAYMENTS_ONCE_SQL})
SELECT CASE WHEN DaysToPayment <= 30 THEN '0-30 days' WHEN DaysToPayment <= 60 THEN '31-60 days'
            WHEN DaysToPayment <= 90 THEN '61-90 days' WHEN DaysToPayment <= 120 THEN '91-120 days'
            ELSE '120+ days' END AS AgingBucket,
       count(*) AS PaymentCount, sum(PaidAmount) AS TotalPaid
FROM pay WHERE DaysToPayment IS NOT NULL
GROUP BY 1
"""


def kpi_summary(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """One-row snapshot: claims, billed, paid, unpaid, collection rate, denials and mean days to payment.

    Current claims and de-duplicated payments are stacked into one stream (each row tagged by its fact) and
    summarized by a single conditional aggregate, so each fact is scanned once and no join is needed."""
    cur = current(claims, "ClaimStatus", "TotalBilledAmount", "TotalPaidAmount").select(
        F.lit(True).alias("_is_claim"), "ClaimStatus", "TotalBilledAmount", "TotalPaidAmount",
        F.lit(None).cast("double").alias("_days"))
    pay = once_per_key(payments.select("PaymentKey", "DaysToPayment"), "PaymentKey").select(
        F.lit(False).alias("_is_claim"), F.lit(None).cast("string").alias("ClaimStatus"),
        F.lit(None).cast("decimal(12,2)").alias("TotalBilledAmount"),
        F.lit(None).cast("decimal(12,2)").alias("TotalPaidAmount"),
        F.col("DaysToPayment").cast("double").alias("_days"))
    both = cur.unionByName(pay).agg(
        F.count_if(F.col("_is_claim")).alias("TotalClaims"),
        F.sum("TotalBilledAmount").alias("TotalBilled"),
        F.sum("TotalPaidAmount").alias("TotalPaid"),
        F.count_if(F.col("_is_claim") & (F.col("ClaimStatus") == DENIED)).alias("DeniedClaims"),
        F.avg("_days").alias("AvgDaysToPayment"))
    return both.select(
        "TotalClaims", "TotalBilled", "TotalPaid",
        (F.col("TotalBilled") - F.col("TotalPaid")).alias("TotalUnpaid"),
        ratio("TotalPaid", "TotalBilled").alias("CollectionRate"),
        "DeniedClaims",
        _pct("DeniedClaims", "TotalClaims").alias("DenialPct"),
        "AvgDaysToPayment",
    )


KPI_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL}), pay AS ({PAYMENTS_ONCE_SQL}),
c AS (SELECT count(*) AS TotalClaims, sum(TotalBilledAmount) AS TotalBilled, sum(TotalPaidAmount) AS TotalPaid,
             count(*) FILTER (WHERE ClaimStatus = 'Denied') AS DeniedClaims FROM cur),
p AS (SELECT avg(DaysToPayment) AS AvgDaysToPayment FROM pay)
SELECT TotalClaims, TotalBilled, TotalPaid, TotalBilled - TotalPaid AS TotalUnpaid,
       TotalPaid::DOUBLE / nullif(TotalBilled, 0)::DOUBLE AS CollectionRate, DeniedClaims,
       100.0 * DeniedClaims / nullif(TotalClaims, 0) AS DenialPct, AvgDaysToPayment
FROM c CROSS JOIN p
"""
