"""Dashboard measures: named aggregate formulas that can be sliced by any dimension attribute.

Each measure aggregates its own fact table. Child facts reach claim dimensions through their current claim's
``ClaimKey`` and are never joined to another child fact, so no row is counted twice. ``by`` names the slice
columns (any column of the claim star: payer, provider, location and service-date attributes) and ``where``
is an optional filter on the same star.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.functions import ratio
from revcycle.plans.common import by_claim, current, dim
from revcycle.plans.reports import CURRENT_CLAIMS_SQL, PAYMENTS_ONCE_SQL

# Star attributes reachable from a claim, by dimension.
_PAYER_ATTRS = ("PayerName", "PayerType", "PayerCategory")
_PROVIDER_ATTRS = ("Specialty", "ProviderType")
_DATE_ATTRS = ("Year", "Quarter", "Month", "MonthName")
_LOCATION_ATTRS = ("LocationName", "City", "State")


def claim_star(claims: DataFrame, facts: Sequence[str], by: Sequence[str], payers: DataFrame | None = None,
               providers: DataFrame | None = None, calendar_days: DataFrame | None = None,
               locations: DataFrame | None = None, where: Column | None = None,
               extra_cols: Sequence[str] = (), counted: str | None = None) -> DataFrame:
    """Current claims with the dimension attributes named in ``by`` (and any used by ``where``) attached by
    left joins, so every claim lands in exactly one slice; a missing parent gives NULL attributes.

    With ``counted``, claims of equal keys and status are one row with their number in that column, so only as many rows
    meet the dimensions as there are combinations of keys."""
    wanted = set(by) | set(extra_cols)
    if where is not None:
        wanted |= {c for c in _PAYER_ATTRS + _PROVIDER_ATTRS + _DATE_ATTRS + _LOCATION_ATTRS}
    base_cols = {"PayerKey", "ProviderKey", "ServiceDateKey", "LocationKey", "ClaimStatus"} | set(facts)
    base_cols |= {c for c in wanted if c in ("ClaimStatus", "PayerKey", "ProviderKey", "LocationKey",
                                             "ServiceDateKey", "PatientKey", "SubmissionDateKey")}
    star = current(claims, *sorted(base_cols))
    if counted:
        keys = {"PayerKey": _PAYER_ATTRS, "ProviderKey": _PROVIDER_ATTRS, "ServiceDateKey": _DATE_ATTRS, "LocationKey": _LOCATION_ATTRS}
        needed = base_cols if where is not None else {"ClaimStatus"} | (wanted & base_cols) | {k for k, attrs in keys.items() if wanted & set(attrs)}
        star = star.groupBy(*sorted(needed)).agg(F.count(F.lit(1)).alias(counted))

    def attach(table, key, parent_key, attrs):
        nonlocal star
        need = [a for a in attrs if a in wanted]
        if need and table is not None:
            d = dim(table, parent_key, *need).withColumnRenamed(parent_key, "_pk")
            star = star.join(d, star[key] == d["_pk"], "left").drop("_pk")

    attach(payers, "PayerKey", "PayerKey", _PAYER_ATTRS)
    attach(providers, "ProviderKey", "ProviderKey", _PROVIDER_ATTRS)
    attach(calendar_days, "ServiceDateKey", "DateKey", _DATE_ATTRS)
    attach(locations, "LocationKey", "LocationKey", _LOCATION_ATTRS)
    if where is not None:
        star = star.filter(where)
    return star


def measure_collections(claims: DataFrame, payers: DataFrame, calendar_days: DataFrame,
                        by: Sequence[str] = ("PayerCategory", "Year", "Month"), where: Column | None = None,
                        providers: DataFrame | None = None, locations: DataFrame | None = None) -> DataFrame:
    """Total billed, total paid and the collection rate (a ratio of sums) per slice."""
    star = claim_star(claims, ("TotalBilledAmount", "TotalPaidAmount"), by, payers=payers, providers=providers,
                      calendar_days=calendar_days, locations=locations, where=where)
    return star.groupBy(*by).agg(
        F.sum("TotalBilledAmount").alias("TotalBilled"), F.sum("TotalPaidAmount").alias("TotalPaid"),
    ).withColumn("CollectionRate", ratio("TotalPaid", "TotalBilled"))


MEASURE_COLLECTIONS_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT p.PayerCategory, d.Year, d.Month, sum(c.TotalBilledAmount) AS TotalBilled,
       sum(c.TotalPaidAmount) AS TotalPaid,
       sum(c.TotalPaidAmount)::DOUBLE / nullif(sum(c.TotalBilledAmount), 0)::DOUBLE AS CollectionRate
FROM cur c LEFT JOIN payers p ON c.PayerKey = p.PayerKey LEFT JOIN calendar_days d ON c.ServiceDateKey = d.DateKey
GROUP BY p.PayerCategory, d.Year, d.Month
"""


def measure_denial_rate(claims: DataFrame, payers: DataFrame, providers: DataFrame,
                        by: Sequence[str] = ("PayerCategory", "Specialty"), where: Column | None = None,
                        calendar_days: DataFrame | None = None, locations: DataFrame | None = None) -> DataFrame:
    """Denied claims over all claims, as a fraction, per slice."""
    star = claim_star(claims, (), by, payers=payers, providers=providers, calendar_days=calendar_days,
                      locations=locations, where=where, counted="_claims")
    denied = F.when(F.col("ClaimStatus") == "Denied", F.col("_claims")).otherwise(0)
    return star.groupBy(*by).agg(F.sum("_claims").alias("Claims"), F.sum(denied).alias("Denied")).withColumn("DenialRate", ratio("Denied", "Claims"))


MEASURE_DENIAL_RATE_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT p.PayerCategory, pr.Specialty, count(*) AS Claims,
       count(*) FILTER (WHERE c.ClaimStatus = 'Denied') AS Denied,
       (count(*) FILTER (WHERE c.ClaimStatus = 'Denied'))::DOUBLE / count(*) AS DenialRate
FROM cur c LEFT JOIN payers p ON c.PayerKey = p.PayerKey LEFT JOIN providers pr ON c.ProviderKey = pr.ProviderKey
GROUP BY p.PayerCategory, pr.Specialty
"""


def measure_days_to_payment(payments: DataFrame, claims: DataFrame, payers: DataFrame, calendar_days: DataFrame,
                            by: Sequence[str] = ("PayerType", "Year"), where: Column | None = None,
                            providers: DataFrame | None = None, locations: DataFrame | None = None) -> DataFrame:
    """Mean stored days to payment per slice of the payment's current claim."""
    pay = by_claim(payments, "PaymentKey", "DaysToPayment").filter(F.col("DaysToPayment").isNotNull())
    star = claim_star(claims, (), by, payers=payers, providers=providers, calendar_days=calendar_days,
                      locations=locations, where=where)
    return pay.join(star, "ClaimKey").groupBy(*by).agg(
        F.count(F.lit(1)).alias("Payments"),
        F.avg(F.col("DaysToPayment").cast("double")).alias("AvgDaysToPayment"),
    )


MEASURE_DAYS_TO_PAYMENT_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL}), pay AS ({PAYMENTS_ONCE_SQL})
SELECT p.PayerType, d.Year, count(*) AS Payments, avg(pay.DaysToPayment) AS AvgDaysToPayment
FROM pay JOIN cur c ON pay.ClaimKey = c.ClaimKey
LEFT JOIN payers p ON c.PayerKey = p.PayerKey LEFT JOIN calendar_days d ON c.ServiceDateKey = d.DateKey
WHERE pay.DaysToPayment IS NOT NULL
GROUP BY p.PayerType, d.Year
"""


def measure_first_pass_rate(acknowledgments: DataFrame, claims: DataFrame, payers: DataFrame,
                            by: Sequence[str] = ("PayerKey", "PayerName"), where: Column | None = None,
                            providers: DataFrame | None = None, calendar_days: DataFrame | None = None,
                            locations: DataFrame | None = None) -> DataFrame:
    """Accepted acknowledgment rows over all acknowledgment rows (999 and 277CA) per slice.

    The rate counts rows, not claims."""
    acks = by_claim(acknowledgments, "AcknowledgmentKey", "Status")
    star = claim_star(claims, (), by, payers=payers, providers=providers, calendar_days=calendar_days,
                      locations=locations, where=where)
    return acks.join(star, "ClaimKey").groupBy(*by).agg(
        F.count(F.lit(1)).alias("AckRows"), F.count_if(F.col("Status") == "Accepted").alias("AcceptedRows"),
    ).withColumn("FirstPassRate", ratio("AcceptedRows", "AckRows"))


MEASURE_FIRST_PASS_RATE_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL}),
acks AS (SELECT * FROM acknowledgments QUALIFY row_number() OVER (PARTITION BY AcknowledgmentKey) = 1)
SELECT c.PayerKey, p.PayerName, count(*) AS AckRows,
       count(*) FILTER (WHERE a.Status = 'Accepted') AS AcceptedRows,
       (count(*) FILTER (WHERE a.Status = 'Accepted'))::DOUBLE / count(*) AS FirstPassRate
FROM acks a JOIN cur c ON a.ClaimKey = c.ClaimKey LEFT JOIN payers p ON c.PayerKey = p.PayerKey
GROUP BY c.PayerKey, p.PayerName
"""
