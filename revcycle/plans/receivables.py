"""Money still owed: the monthly receivables ledger and a forecast of what each service month will be paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle import rules
from revcycle.functions import key_to_date, ratio
from revcycle.functions import sqltext as sql
from revcycle.plans.common import by_claim, current, dim


def _month(date: str | Column) -> Column:
    return F.trunc(date, "month")


def receivables_rollforward(claims: DataFrame, payments: DataFrame, payers: DataFrame) -> DataFrame:
    """Monthly ledger per payer category: opening balance, billed, paid, adjusted, moved to patients, closing balance.

    Claims count in the month of submission, payments in that of ``PaymentDate``; payments without a current claim are left
    out. Every category with claims has a row for each month from the first to the last movement of any of them. Facts are
    summed by payer and month before categories are known, so the ledger's windows run over months, not claims."""
    cur = current(claims, "PayerKey", "SubmissionDateKey", "TotalBilledAmount")
    paid = by_claim(payments, "PaymentKey", "PaymentDate", "PaidAmount", "AdjustmentAmount", "PatientResponsibility").join(
        cur.select("ClaimKey", "PayerKey"), "ClaimKey")
    amounts = {"Billed": "TotalBilledAmount", "Paid": "PaidAmount", "Adjusted": "AdjustmentAmount", "PatientShare": "PatientResponsibility"}

    def moved(df: DataFrame, month: Column) -> DataFrame:
        sums = [F.sum(source).alias(name) for name, source in amounts.items() if source in df.columns]
        return df.groupBy("PayerKey", month.alias("Month")).agg(*sums)

    facts = moved(cur, _month(key_to_date("SubmissionDateKey"))).unionByName(moved(paid, _month("PaymentDate")), allowMissingColumns=True)
    by_month = (facts.join(dim(payers, "PayerKey", "PayerCategory"), "PayerKey", "left").groupBy("PayerCategory", "Month")
                .agg(*[F.coalesce(F.sum(a), F.lit(0)).cast("decimal(22,2)").alias(a) for a in amounts]))
    # Months without movement are added from the span of all categories, which every row of this small table learns.
    everywhere = Window.partitionBy(F.lit(1))
    spans = by_month.select("PayerCategory", F.min("Month").over(everywhere).alias("first"), F.max("Month").over(everywhere).alias("last")).distinct()
    calendar = spans.select("PayerCategory", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("Month"))
    zero = calendar.select("*", *[F.lit(0).cast("decimal(22,2)").alias(a) for a in amounts])
    ledger = by_month.unionByName(zero).groupBy("PayerCategory", "Month").agg(*[F.sum(a).cast("decimal(22,2)").alias(a) for a in amounts])
    change = F.col("Billed") - F.col("Paid") - F.col("Adjusted") - F.col("PatientShare")
    closing = F.sum(change).over(Window.partitionBy("PayerCategory").orderBy("Month")).cast("decimal(32,2)")
    return ledger.withColumn("Closing", closing).select(
        "PayerCategory", "Month", (F.col("Closing") - change).cast("decimal(32,2)").alias("Opening"), *amounts, "Closing")


RECEIVABLES_ROLLFORWARD_SQL = f"""
WITH c AS (SELECT c.*, PayerCategory FROM {sql.CURRENT_CLAIMS} c LEFT JOIN payers USING (PayerKey)),
m AS (SELECT PayerCategory, date_trunc('month', {sql.keydate('SubmissionDateKey')})::DATE AS Month, TotalBilledAmount AS b, 0 AS p, 0 AS a, 0 AS s FROM c
      UNION ALL
      SELECT PayerCategory, date_trunc('month', PaymentDate)::DATE, 0, y.PaidAmount, y.AdjustmentAmount, y.PatientResponsibility
      FROM {sql.once('payments', 'PaymentKey')} y JOIN c USING (ClaimKey)),
months AS (SELECT unnest(generate_series((SELECT min(Month) FROM m), (SELECT max(Month) FROM m), INTERVAL 1 MONTH))::DATE AS Month),
g AS (SELECT k.PayerCategory, months.Month, coalesce(sum(b), 0) AS Billed, coalesce(sum(p), 0) AS Paid, coalesce(sum(a), 0) AS Adjusted, coalesce(sum(s), 0) AS PatientShare
      FROM (SELECT DISTINCT PayerCategory FROM c) k CROSS JOIN months
      LEFT JOIN m ON m.PayerCategory IS NOT DISTINCT FROM k.PayerCategory AND m.Month = months.Month GROUP BY 1, 2),
r AS (SELECT *, sum(Billed - Paid - Adjusted - PatientShare) OVER (PARTITION BY PayerCategory ORDER BY Month) AS Closing FROM g)
SELECT PayerCategory, Month, Closing - (Billed - Paid - Adjusted - PatientShare) AS Opening, Billed, Paid, Adjusted, PatientShare, Closing FROM r
"""


def expected_payment_forecast(payments: DataFrame, claims: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """What each service month will finally be paid, by the chain-ladder method.

    Payments are summed by service month and by months of delay, counted from the claim's submission plus its days to
    payment, as payment dates are capped. From one month of delay to the next, the sums of all service months that have
    reached it grow by a common factor; what a month has been paid so far is multiplied by the factors still ahead of it.
    The triangle of sums has a row per pair of months, however many payments there are."""
    cur = current(claims, "ServiceDateKey", "SubmissionDateKey")
    paid = by_claim(payments, "PaymentKey", "PaidAmount", "DaysToPayment", "PaymentDate").filter("PaidAmount IS NOT NULL").join(cur, "ClaimKey")
    on = F.coalesce(F.date_add(key_to_date("SubmissionDateKey"), F.col("DaysToPayment").cast("int")), F.col("PaymentDate"))
    months = lambda later, earlier: (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    sums = (paid.select(_month(key_to_date("ServiceDateKey")).alias("ServiceMonth"), on.alias("PaidOn"), "PaidAmount").filter(F.col("PaidOn") <= F.lit(as_of))
            .groupBy("ServiceMonth", F.greatest(months(F.col("PaidOn"), F.col("ServiceMonth")), F.lit(0)).alias("Lag")).agg(F.sum("PaidAmount").alias("Paid")))
    known = months(F.lit(as_of), F.col("ServiceMonth"))
    cells = sums.unionByName(sums.select("ServiceMonth").distinct().select(
        "ServiceMonth", F.explode(F.sequence(F.lit(0), F.greatest(known, F.lit(0)))).alias("Lag"), F.lit(0).cast("decimal(22,2)").alias("Paid")))
    delay = Window.partitionBy("ServiceMonth").orderBy("Lag")
    triangle = (cells.groupBy("ServiceMonth", "Lag").agg(F.sum("Paid").alias("Paid"))
                .select("ServiceMonth", "Lag", F.sum("Paid").over(delay).alias("Total")).withColumn("Next", F.lead("Total").over(delay)))
    growth = triangle.filter("Next IS NOT NULL").groupBy("Lag").agg(F.coalesce(ratio(F.sum("Next"), F.sum("Total")), F.lit(1.0)).alias("Factor"))
    ahead = growth.select("Lag", F.product("Factor").over(Window.partitionBy(F.lit(1)).orderBy(F.desc("Lag"))).alias("Ahead"))
    return triangle.filter("Next IS NULL").join(ahead, "Lag", "left").select(
        "ServiceMonth", F.col("Lag").cast("int").alias("MonthsKnown"), F.col("Total").cast("decimal(22,2)").alias("PaidToDate"),
        (F.col("Total").cast("double") * F.coalesce("Ahead", F.lit(1.0))).alias("ExpectedTotal"))


EXPECTED_PAYMENT_FORECAST_SQL = f"""
WITH p AS (SELECT date_trunc('month', {sql.keydate('ServiceDateKey')})::DATE AS s, p.PaidAmount,
                  coalesce({sql.keydate('SubmissionDateKey')} + DaysToPayment::INTEGER, PaymentDate) AS d
           FROM {sql.once('payments', 'PaymentKey')} p JOIN {sql.CURRENT_CLAIMS} c USING (ClaimKey) WHERE p.PaidAmount IS NOT NULL),
q AS (SELECT s, greatest(datediff('month', s, d), 0) AS lag, PaidAmount FROM p WHERE d <= DATE '{rules.AS_OF}'),
m AS (SELECT DISTINCT s, datediff('month', s, DATE '{rules.AS_OF}') AS known FROM q),
c AS (SELECT s, known, k, coalesce((SELECT sum(PaidAmount) FROM q WHERE q.s = m.s AND q.lag <= k), 0) AS total
      FROM m CROSS JOIN generate_series(0, (SELECT max(known) FROM m)) g(k) WHERE k <= known),
f AS (SELECT a.k, CASE WHEN sum(a.total) = 0 THEN 1 ELSE sum(b.total)::DOUBLE / sum(a.total)::DOUBLE END AS f FROM c a JOIN c b ON a.s = b.s AND b.k = a.k + 1 GROUP BY a.k)
SELECT s AS ServiceMonth, known AS MonthsKnown, total AS PaidToDate, total::DOUBLE * coalesce((SELECT product(f) FROM f WHERE f.k >= c.known), 1) AS ExpectedTotal
FROM c WHERE k = known
"""
