"""Denied and rejected claims: what drives denials, which are worth an appeal, and which rejected claims to send again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle import rules
from revcycle.functions import bounded_broadcast, key_to_date
from revcycle.functions import sqltext as sql
from revcycle.operators.keys import dense_keys
from revcycle.plans.common import by_claim, current, dim
from revcycle.session import checkpoint_root


def denial_driver_patterns(claims: DataFrame, claim_lines: DataFrame, providers: DataFrame, procedure_codes: DataFrame, min_share: float = 0.005,
                           min_lift: float = 1.5, late_days: int = 30, largest: int = 3) -> DataFrame:
    """Combinations of up to ``largest`` claim attributes that at least ``min_share`` of settled claims have, and that are
    denied at least ``min_lift`` times as often as all of them.

    Attributes are the payer, the provider's specialty, every procedure category on the lines, whether there is a prior
    authorization, and whether the claim was filed more than ``late_days`` after service. Claims with equal attributes are
    counted together first, and attributes that are too rare alone are dropped (no combination with them can be frequent
    enough). So combinations are formed of a few thousand distinct sets, not of claims."""
    checkpoint_root(claims.sparkSession)
    cur = current(claims, "ClaimStatus", "PayerKey", "ProviderKey", "PriorAuthNumber", "ServiceDateKey", "SubmissionDateKey").filter(
        F.col("ClaimStatus").isin(*rules.SETTLED_STATUSES))
    categories = (claim_lines.select("ClaimKey", "ProcedureCodeKey").join(dim(procedure_codes, "ProcedureCodeKey", "Category"), "ProcedureCodeKey")
                  .groupBy("ClaimKey").agg(F.collect_set("Category").alias("Categories")))
    late = F.datediff(key_to_date("SubmissionDateKey"), key_to_date("ServiceDateKey")) > late_days
    item = lambda name, value: F.concat(F.lit(f"{name}="), value)
    own = F.array(item("payer", F.col("PayerKey").cast("string")), item("specialty", F.col("Specialty")),
                  item("auth", F.when(F.col("PriorAuthNumber").isNotNull(), "yes").otherwise("no")), item("late", F.when(late, "yes").otherwise("no")))
    done = F.coalesce(F.transform("Categories", lambda c: item("procedure", c)), F.array().cast("array<string>"))
    rows = cur.join(categories, "ClaimKey", "left").join(dim(providers, "ProviderKey", "Specialty"), "ProviderKey", "left")
    sets = (rows.select(F.array_sort(F.array_compact(F.concat(own, done))).alias("Items"), (F.col("ClaimStatus") == "Denied").cast("bigint").alias("Denied"))
            .groupBy("Items").agg(F.count(F.lit(1)).alias("Claims"), F.sum("Denied").alias("Denied")).checkpoint())
    total, denied = sets.agg(F.coalesce(F.sum("Claims"), F.lit(0)), F.coalesce(F.sum("Denied"), F.lit(0))).first()

    share, lift = Fraction(str(min_share)), Fraction(str(min_lift))  # exact, so that a pattern on the edge is listed
    exact = lambda c, n: F.col(c).cast("decimal(38,0)") * F.lit(n).cast("decimal(38,0)")
    frequent = exact("Claims", share.denominator) >= F.lit(share.numerator * total).cast("decimal(38,0)")
    counts = lambda df, key: df.groupBy(key).agg(F.sum("Claims").alias("Claims"), F.sum("Denied").alias("Denied")).filter(frequent)
    each = counts(sets.select(F.explode("Items").alias("Item"), "Claims", "Denied"), "Item").select("Item")
    common = [r.Item for r in each.collect()]  # at most the items of a claim divided by the share

    sizes = [F.transform("Frequent", lambda i: F.array(i))]
    while len(sizes) < largest:  # each set grows by the items after its last
        sizes.append(F.flatten(F.transform(sizes[-1], lambda p: F.transform(F.filter("Frequent", lambda i: i > F.element_at(p, -1)), lambda i: F.concat(p, F.array(i))))))
    kept = sets.withColumn("Frequent", F.array_intersect("Items", F.array(*map(F.lit, common)).cast("array<string>")))
    found = counts(kept.select(F.explode(F.transform(F.concat(*sizes), lambda p: F.array_join(p, "; "))).alias("Pattern"), "Claims", "Denied"), "Pattern")
    rate = F.col("Denied").cast("double") / F.col("Claims")
    often = exact("Denied", total * lift.denominator) >= exact("Claims", denied * lift.numerator)
    return found.filter(often & F.lit(denied > 0)).select("Pattern", "Claims", "Denied", rate.alias("DenialRate"), (rate / (denied / max(total, 1))).alias("Lift"))


DENIAL_DRIVER_PATTERNS_SQL = f"""
WITH c AS MATERIALIZED (SELECT * FROM {sql.CURRENT_CLAIMS} WHERE ClaimStatus IN ('Paid', 'Partial Pay', 'Denied')),
i AS MATERIALIZED (
  SELECT ClaimKey, 'payer=' || PayerKey AS item FROM c
  UNION SELECT ClaimKey, 'specialty=' || Specialty FROM c JOIN providers USING (ProviderKey) WHERE Specialty IS NOT NULL
  UNION SELECT ClaimKey, CASE WHEN PriorAuthNumber IS NULL THEN 'auth=no' ELSE 'auth=yes' END FROM c
  UNION SELECT ClaimKey, CASE WHEN {sql.keydate('SubmissionDateKey')} - {sql.keydate('ServiceDateKey')} > 30 THEN 'late=yes' ELSE 'late=no' END FROM c
  UNION SELECT ClaimKey, 'procedure=' || Category FROM c JOIN claim_lines USING (ClaimKey) JOIN procedure_codes USING (ProcedureCodeKey)),
p AS (SELECT ClaimKey, item AS Pattern FROM i
      UNION ALL SELECT ClaimKey, a.item || '; ' || b.item FROM i a JOIN i b USING (ClaimKey) WHERE a.item < b.item
      UNION ALL SELECT ClaimKey, a.item || '; ' || b.item || '; ' || d.item FROM i a JOIN i b USING (ClaimKey) JOIN i d USING (ClaimKey) WHERE a.item < b.item AND b.item < d.item),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE ClaimStatus = 'Denied') AS d FROM c),
g AS (SELECT Pattern, count(*) AS Claims, count(*) FILTER (WHERE ClaimStatus = 'Denied') AS Denied FROM p JOIN c USING (ClaimKey) GROUP BY 1)
SELECT Pattern, Claims, Denied, Denied::DOUBLE / Claims AS DenialRate, (Denied::DOUBLE / Claims) / (d::DOUBLE / n) AS Lift
FROM g, t WHERE Claims * 200 >= n AND 2 * Denied * n >= 3 * d * Claims AND d > 0
"""

#: Denial categories that are usually overturned on appeal.
APPEALABLE = ("Coding/Bundling", "Missing Information")


def denial_appeal_candidates(claims: DataFrame, payments: DataFrame, appealable: Sequence[str] = APPEALABLE) -> DataFrame:
    """Denied claims with a payment in an ``appealable`` denial category, ranked by billed amount.

    The latest such payment (then that with the greatest key) gives the reason. Ranks are dealt over sorted ranges of
    claims, not by one task."""
    reasons = (by_claim(payments, "PaymentKey", "PaymentDate", "DenialCategory", "CARC", "RARC").filter(F.col("DenialCategory").isin(*appealable))
               .groupBy("ClaimKey").agg(F.max(F.struct("PaymentDate", "PaymentKey", "DenialCategory", "CARC", "RARC")).alias("r")))
    rows = current(claims, "ClaimID", "PayerKey", "ClaimStatus", "TotalBilledAmount").filter("ClaimStatus = 'Denied'").join(reasons, "ClaimKey")
    ranked = dense_keys(rows, [F.desc_nulls_last("TotalBilledAmount"), F.asc("ClaimKey")], "Rank")
    return ranked.select("Rank", "ClaimKey", "ClaimID", "PayerKey", "r.DenialCategory", "r.CARC", "r.RARC", F.col("r.PaymentDate").alias("DeniedOn"),
                         F.col("TotalBilledAmount").alias("BilledAmount"))


DENIAL_APPEAL_CANDIDATES_SQL = f"""
WITH p AS (SELECT * FROM {sql.once('payments', 'PaymentKey')} WHERE DenialCategory IN ('Coding/Bundling', 'Missing Information')
           QUALIFY row_number() OVER (PARTITION BY ClaimKey ORDER BY PaymentDate DESC, PaymentKey DESC) = 1)
SELECT row_number() OVER (ORDER BY TotalBilledAmount DESC NULLS LAST, ClaimKey) AS Rank, ClaimKey, ClaimID, PayerKey, DenialCategory, CARC, RARC,
       PaymentDate AS DeniedOn, TotalBilledAmount AS BilledAmount
FROM {sql.CURRENT_CLAIMS} JOIN p USING (ClaimKey) WHERE ClaimStatus = 'Denied'
"""


def observed_reason_texts(acknowledgments: DataFrame) -> DataFrame:
    """A table of rejection texts for those who have none: for every transaction type and code on rejected acknowledgments
    the shortest description that came with it (of equally short ones the least)."""
    text = F.col("RejectionReasonDescription")
    return (acknowledgments.filter((F.col("Status") == "Rejected") & F.col("RejectionReasonCode").isNotNull() & text.isNotNull())
            .groupBy("TransactionType", F.col("RejectionReasonCode").alias("ReasonCode"))
            .agg(F.min(F.struct(F.char_length(text), text.alias("text"))).getField("text").alias("ReasonText")))


def rejected_claim_worklist(claims: DataFrame, acknowledgments: DataFrame, claim_lines: DataFrame, reason_texts: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """Rejected claims to correct and send again: the reason in words, the charges at stake and the days they have waited.

    ``reason_texts`` has ``TransactionType``, ``ReasonCode`` and ``ReasonText``, one row per pair. Of several rejections the
    latest counts (then that with the greatest key). Charges come from the lines, as a rejected claim's own total is zero."""
    last = (acknowledgments.filter("Status = 'Rejected'").groupBy("ClaimKey")
            .agg(F.max(F.struct("AcknowledgmentDate", "AcknowledgmentKey", "TransactionType", "RejectionReasonCode")).alias("a")))
    charges = by_claim(claim_lines, "ClaimLineKey", "ChargeAmount").groupBy("ClaimKey").agg(F.sum("ChargeAmount").alias("Charges"))
    rows = current(claims, "ClaimID").join(last, "ClaimKey").join(charges, "ClaimKey", "left").select(
        "ClaimKey", "ClaimID", "a.TransactionType", F.col("a.RejectionReasonCode").alias("ReasonCode"), F.col("a.AcknowledgmentDate").alias("RejectedOn"),
        F.coalesce("Charges", F.lit(0)).cast("decimal(20,2)").alias("Charges"))
    texts = bounded_broadcast(reason_texts.select("TransactionType", "ReasonCode", "ReasonText"))
    return rows.join(texts, ["TransactionType", "ReasonCode"], "left").select(
        "ClaimKey", "ClaimID", "TransactionType", "ReasonCode", "ReasonText", "RejectedOn", "Charges", F.datediff(F.lit(as_of), "RejectedOn").alias("DaysWaiting"))


REJECTED_CLAIM_WORKLIST_SQL = f"""
WITH a AS (SELECT * FROM {sql.once('acknowledgments', 'AcknowledgmentKey')} WHERE Status = 'Rejected'),
t AS (SELECT TransactionType, RejectionReasonCode, RejectionReasonDescription FROM a WHERE RejectionReasonDescription IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY TransactionType, RejectionReasonCode ORDER BY length(RejectionReasonDescription), RejectionReasonDescription) = 1),
r AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY ClaimKey ORDER BY AcknowledgmentDate DESC, AcknowledgmentKey DESC) = 1)
SELECT c.ClaimKey, c.ClaimID, r.TransactionType, r.RejectionReasonCode AS ReasonCode, t.RejectionReasonDescription AS ReasonText, r.AcknowledgmentDate AS RejectedOn,
       coalesce((SELECT sum(ChargeAmount) FROM {sql.once('claim_lines', 'ClaimLineKey')} l WHERE l.ClaimKey = c.ClaimKey), 0) AS Charges,
       DATE '{rules.AS_OF}' - r.AcknowledgmentDate AS DaysWaiting
FROM {sql.CURRENT_CLAIMS} c JOIN r ON r.ClaimKey = c.ClaimKey
LEFT JOIN t ON t.TransactionType = r.TransactionType AND t.RejectionReasonCode = r.RejectionReasonCode
"""
