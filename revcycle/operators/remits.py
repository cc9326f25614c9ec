"""Child facts of a claim: 999 and 277CA acknowledgments, 835 remittances and their reason codes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle import rules
from revcycle.functions import (
    bounded_broadcast,
    date_to_key,
    key_to_date,
    literal_table,
    uniform,
    weighted_pick,
)
from revcycle.functions import sqltext as sql
from revcycle.operators.keys import dense_keys, weighted_assign
from revcycle.plans.common import by_claim, current


def _pick(values: list[str], salt: str, key: str):
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(uniform(salt, key) * len(values)) + 1).cast("int"))


def derive_acknowledgments(claims: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """A 999 row per current claim (submission + 1-3 days) and a 277CA row (+ 3-10 days) unless the claim is
    999-rejected; dates capped at ``as_of``. Only the stage the status names is 'Rejected', with a reason code.
    AcknowledgmentKey numbers the rows 1..n by claim, 999 first.

    Both rows come from one pass: an array of the two candidate structs is filtered and inlined."""
    return acknowledgments_for(current(claims, "SubmissionDateKey", "ClaimStatus"), as_of)


def acknowledgments_for(cur: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """Acknowledgment rows for claims that are already one row per ``ClaimKey``."""
    s = key_to_date("SubmissionDateKey")
    st = F.col("ClaimStatus")
    cap = F.lit(as_of)
    lo9, hi9 = rules.ACK_999_LAG
    lo2, hi2 = rules.ACK_277_LAG
    d999 = F.least(F.date_add(s, (F.lit(lo9) + F.floor(F.lit(hi9 - lo9 + 1) * uniform("ack999", "ClaimKey")))
                              .cast("int")), cap)
    d277 = F.least(F.date_add(s, (F.lit(lo2) + F.floor(F.lit(hi2 - lo2 + 1) * uniform("ack277", "ClaimKey")))
                              .cast("int")), cap)
    rej999 = F.coalesce(st == "999 Rejected", F.lit(False))
    rej277 = F.coalesce(st == "277CA Rejected", F.lit(False))
    r999 = F.struct(F.lit(0).alias("_stage"), F.lit("999").alias("TransactionType"),
                    d999.alias("AcknowledgmentDate"),
                    F.when(rej999, "Rejected").otherwise("Accepted").alias("Status"),
                    F.when(rej999, _pick(rules.REJECT_999_CODES, "reason999", "ClaimKey")).alias(
                        "RejectionReasonCode"))
    r277 = F.when(~rej999, F.struct(
        F.lit(1).alias("_stage"), F.lit("277CA").alias("TransactionType"), d277.alias("AcknowledgmentDate"),
        F.when(rej277, "Rejected").otherwise("Accepted").alias("Status"),
        F.when(rej277, _pick(rules.REJECT_277_CODES, "reason277", "ClaimKey")).alias("RejectionReasonCode")))
    rows = cur.select("ClaimKey", F.inline(F.filter(F.array(r999, r277), lambda x: x.isNotNull())))
    keyed = dense_keys(rows, ["ClaimKey", "_stage"], "AcknowledgmentKey")
    return keyed.select("AcknowledgmentKey", "ClaimKey", "TransactionType", "AcknowledgmentDate",
                        date_to_key("AcknowledgmentDate").alias("AcknowledgmentDateKey"), "Status",
                        "RejectionReasonCode")


#: Digits of the control numbers of an acknowledgment's interchange, functional group and transaction set.
CONTROL_DIGITS = {"InterchangeControlNumber": 9, "FunctionalGroupControlNumber": 6, "TransactionSetControlNumber": 4}


def describe_acknowledgments(acknowledgments: DataFrame, reason_texts: DataFrame | None = None) -> DataFrame:
    """Acknowledgments with the texts of their rejection codes and their three control numbers.

    ``reason_texts`` has ``TransactionType``, ``ReasonCode`` and ``ReasonText``, one row per pair; a code without a text, or no such
    table, gives NULL. Control numbers are the last digits of the acknowledgment's key, so they run on with it."""
    spark = acknowledgments.sparkSession
    texts = reason_texts if reason_texts is not None else literal_table(spark, [], "TransactionType string, ReasonCode string, ReasonText string")
    numbers = {c: F.lpad((F.col("AcknowledgmentKey") % 10**n).cast("string"), n, "0") for c, n in CONTROL_DIGITS.items()}
    named = texts.select("TransactionType", F.col("ReasonCode").alias("RejectionReasonCode"), F.col("ReasonText").alias("RejectionReasonDescription"))
    return acknowledgments.join(bounded_broadcast(named), ["TransactionType", "RejectionReasonCode"], "left").select(
        *acknowledgments.columns, "RejectionReasonDescription", *[v.alias(c) for c, v in numbers.items()])


def payment_delay_days(avg_days, key: str = "ClaimKey", sd: float = rules.PAYMENT_DELAY_SD,
                       minimum: int = rules.MIN_DAYS_TO_PAYMENT):
    """max(minimum, floor(avg + sd * z)) with z standard normal from two per-row uniforms (Box-Muller with
    ln(1 - u), so u = 0 is safe)."""
    z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - uniform("delay1", key))) * F.cos(
        F.lit(2.0 * math.pi) * uniform("delay2", key))
    return F.greatest(F.lit(minimum).cast("bigint"), F.floor(avg_days + F.lit(sd) * z))


def derive_remittances(claims: DataFrame, payers: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """One remittance per current Paid, Partial Pay or Denied claim, copying its five amounts.

    Days to payment scatter around the payer's average (30 days when unknown) and are never capped; the payment
    date is submission plus those days, capped at ``as_of``. Method EFT for 82%, else CHK. PaymentKey numbers
    rows 1..n by claim."""
    cur = current(claims, "PayerKey", "SubmissionDateKey", "ClaimStatus", "TotalBilledAmount",
                  "TotalAllowedAmount", "TotalPaidAmount", "TotalAdjustmentAmount", "PatientResponsibility")
    return remittances_for(cur, payers, as_of)


def remittances_for(cur: DataFrame, payers: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """Remittance rows for claims that are already one row per ``ClaimKey``."""
    settled = cur.filter(F.col("ClaimStatus").isin(*rules.SETTLED_STATUSES))
    avg = bounded_broadcast(payers.select("PayerKey", "AvgDaysToPayment"))
    x = settled.join(avg, "PayerKey", "left")
    avg_days = F.coalesce(F.col("AvgDaysToPayment").cast("double"), F.lit(float(rules.DEFAULT_AVG_DAYS)))
    days = payment_delay_days(avg_days)
    labels = [m for m, _ in rules.PAYMENT_METHODS]
    weights = [w for _, w in rules.PAYMENT_METHODS]
    x = x.withColumn("DaysToPayment", days.cast("smallint")).select(
        "ClaimKey", F.least(F.date_add(key_to_date("SubmissionDateKey"), F.col("DaysToPayment").cast("int")),
                            F.lit(as_of)).alias("PaymentDate"),
        "DaysToPayment",
        weighted_pick(uniform("method", "ClaimKey"), labels, weights).alias("PaymentMethod"),
        F.col("TotalBilledAmount").alias("BilledAmount"), F.col("TotalAllowedAmount").alias("AllowedAmount"),
        F.col("TotalPaidAmount").alias("PaidAmount"), F.col("TotalAdjustmentAmount").alias("AdjustmentAmount"),
        "PatientResponsibility")
    keyed = dense_keys(x, ["ClaimKey"], "PaymentKey")
    return keyed.select("PaymentKey", "ClaimKey", "PaymentDate", "DaysToPayment", "PaymentMethod", "BilledAmount",
                        "AllowedAmount", "PaidAmount", "AdjustmentAmount", "PatientResponsibility")


def denial_weight_table(spark, weights=rules.DENIAL_WEIGHTS, reasons=rules.DENIAL_REASONS) -> DataFrame:
    """Denial category weights by payer type with each category's position in the standard order."""
    rows = [(t, cat, i, int(w[i])) for t, w in weights.items() for i, (cat, _, _) in enumerate(reasons)]
    return literal_table(spark, rows, "PayerType string, DenialCategory string, _pos int, Weight int")


def remittance_reasons(payments: DataFrame, claims: DataFrame, payers: DataFrame,
                       default_type: str = rules.DEFAULT_DENIAL_TYPE) -> DataFrame:
    """Denied remittances get a denial category by their payer type's weights (default Commercial), which
    fixes CARC and RARC; others get a contractual CARC and RARC and no category."""
    return reasons_for(by_claim(payments, "PaymentKey"), current(claims, "PayerKey", "ClaimStatus"), payers,
                       default_type)


def reasons_for(pay: DataFrame, cur: DataFrame, payers: DataFrame,
                default_type: str = rules.DEFAULT_DENIAL_TYPE) -> DataFrame:
    """Reason codes for remittances (``PaymentKey``, ``ClaimKey``) of claims already one row per key."""
    spark = pay.sparkSession
    types = bounded_broadcast(payers.select("PayerKey", "PayerType"))
    known = list(rules.DENIAL_WEIGHTS)
    x = (pay.join(cur, "ClaimKey", "left").join(types, "PayerKey", "left")
         .withColumn("_type", F.when(F.col("PayerType").isin(*known), F.col("PayerType"))
                     .otherwise(F.lit(default_type))))
    denied = F.coalesce(F.col("ClaimStatus") == "Denied", F.lit(False))
    weights = denial_weight_table(spark).withColumnRenamed("PayerType", "_type")
    picked = weighted_assign(x, weights, uniform("denial", "PaymentKey"), label="DenialCategory", out="_category",
                             weight="Weight",
                             by=["_type"], order="_pos")
    codes = F.broadcast(literal_table(spark, rules.DENIAL_REASONS, "_category string, _carc string, _rarc string"))
    x = picked.join(codes, "_category", "left")
    return x.select(
        "PaymentKey",
        F.when(denied, F.col("_category")).alias("DenialCategory"),
        F.when(denied, F.col("_carc")).otherwise(_pick(rules.PAID_CARC, "carc", "PaymentKey")).alias("CARC"),
        F.when(denied, F.col("_rarc")).otherwise(_pick(rules.PAID_RARC, "rarc", "PaymentKey")).alias("RARC"))


def assign_payment_method(payments: DataFrame, methods=rules.PAYMENT_METHODS) -> DataFrame:
    """Payment method per distinct remittance from the method weights by ``u('method', PaymentKey)``."""
    spark = payments.sparkSession
    pay = payments.select("PaymentKey").distinct()
    w = literal_table(spark, [(m, i, int(wt)) for i, (m, wt) in enumerate(methods)],
                              "AssignedMethod string, _pos int, Weight int")
    return weighted_assign(pay, w, uniform("method", "PaymentKey"), label="AssignedMethod", weight="Weight",
                           order="_pos").select("PaymentKey", "AssignedMethod")


# The operators above stated in DuckDB SQL over the raw tables, as their tests.
_CUR = sql.CURRENT_CLAIMS
_ASOF = f"DATE '{rules.AS_OF.isoformat()}'"

DERIVE_ACKNOWLEDGMENTS_SQL = f"""
WITH c AS (SELECT ClaimKey, ClaimStatus, {sql.keydate('SubmissionDateKey')} AS s FROM {_CUR}),
r AS (
  SELECT ClaimKey, 0 AS stage, '999' AS TransactionType,
         least(s + CAST(1 + floor(3 * {sql.u('ack999', 'ClaimKey')}) AS INTEGER), {_ASOF}) AS AcknowledgmentDate,
         CASE WHEN ClaimStatus = '999 Rejected' THEN 'Rejected' ELSE 'Accepted' END AS Status,
         CASE WHEN ClaimStatus = '999 Rejected' THEN {sql.pick(rules.REJECT_999_CODES, 'reason999', 'ClaimKey')}
         END AS RejectionReasonCode
  FROM c
  UNION ALL
  SELECT ClaimKey, 1, '277CA',
         least(s + CAST(3 + floor(8 * {sql.u('ack277', 'ClaimKey')}) AS INTEGER), {_ASOF}),
         CASE WHEN ClaimStatus = '277CA Rejected' THEN 'Rejected' ELSE 'Accepted' END,
         CASE WHEN ClaimStatus = '277CA Rejected' THEN {sql.pick(rules.REJECT_277_CODES, 'reason277', 'ClaimKey')}
         END
  FROM c WHERE ClaimStatus IS DISTINCT FROM '999 Rejected')
SELECT row_number() OVER (ORDER BY ClaimKey, stage) AS AcknowledgmentKey, ClaimKey, TransactionType,
       AcknowledgmentDate, {sql.datekey('AcknowledgmentDate')} AS AcknowledgmentDateKey, Status, RejectionReasonCode
FROM r
"""

DERIVE_REMITTANCES_SQL = f"""
WITH c AS (
  SELECT c.*, coalesce(p.AvgDaysToPayment::DOUBLE, 30.0) AS avg_days
  FROM {_CUR} c LEFT JOIN payers p ON c.PayerKey = p.PayerKey
  WHERE c.ClaimStatus IN ('Paid', 'Partial Pay', 'Denied')),
d AS (
  SELECT *, CAST(greatest(5, floor(avg_days + 7.0 * sqrt(-2.0 * ln(1.0 - {sql.u('delay1', 'ClaimKey')}))
                                      * cos(2.0 * pi() * {sql.u('delay2', 'ClaimKey')}))) AS SMALLINT) AS days
  FROM c)
SELECT row_number() OVER (ORDER BY ClaimKey) AS PaymentKey, ClaimKey,
       least({sql.keydate('SubmissionDateKey')} + CAST(days AS INTEGER), {_ASOF}) AS PaymentDate,
       days AS DaysToPayment,
       CASE WHEN {sql.u('method', 'ClaimKey')} < 0.82 THEN 'EFT' ELSE 'CHK' END AS PaymentMethod,
       TotalBilledAmount AS BilledAmount, TotalAllowedAmount AS AllowedAmount, TotalPaidAmount AS PaidAmount,
       TotalAdjustmentAmount AS AdjustmentAmount, PatientResponsibility
FROM d
"""


def _denial_case(uexpr: str) -> str:
    labels = [c for c, _, _ in rules.DENIAL_REASONS]
    whens = " ".join(f"WHEN '{t}' THEN {sql.weighted(uexpr, labels, w)}"
                     for t, w in rules.DENIAL_WEIGHTS.items())
    return f"CASE ptype {whens} ELSE {sql.weighted(uexpr, labels, rules.DENIAL_WEIGHTS['Commercial'])} END"


_REASONS_VALUES = ", ".join(f"('{c}', '{a}', '{r}')" for c, a, r in rules.DENIAL_REASONS)

REMITTANCE_REASONS_SQL = f"""
WITH x AS (
  SELECT pay.PaymentKey, c.ClaimStatus, p.PayerType AS ptype
  FROM {sql.once('payments', 'PaymentKey')} pay LEFT JOIN {_CUR} c ON pay.ClaimKey = c.ClaimKey
  LEFT JOIN payers p ON c.PayerKey = p.PayerKey),
codes(DenialCategory, CARC, RARC) AS (VALUES {_REASONS_VALUES}),
d AS (SELECT PaymentKey, {_denial_case(sql.u('denial', 'PaymentKey'))} AS DenialCategory
      FROM x WHERE ClaimStatus = 'Denied')
SELECT d.PaymentKey, d.DenialCategory, codes.CARC, codes.RARC FROM d JOIN codes USING (DenialCategory)
UNION ALL
SELECT PaymentKey, NULL, {sql.pick(rules.PAID_CARC, 'carc', 'PaymentKey')},
       {sql.pick(rules.PAID_RARC, 'rarc', 'PaymentKey')}
FROM x WHERE ClaimStatus IS DISTINCT FROM 'Denied'
"""

WEIGHTED_ASSIGN_SQL = f"""
SELECT PaymentKey, CASE WHEN {sql.u('method', 'PaymentKey')} < 0.82 THEN 'EFT' ELSE 'CHK' END AS AssignedMethod
FROM (SELECT DISTINCT PaymentKey FROM payments)
"""
