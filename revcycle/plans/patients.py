"""What patients owe, and between which providers they move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions import key_to_date
from revcycle.functions import sqltext as sql
from revcycle.plans.common import by_claim, current, dim

#: Days after a visit within which the next provider counts as following it.
FOLLOW_DAYS = 30


def patient_statements(payments: DataFrame, claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Monthly bill of every patient for the share that payers left to them, with one item per payment.

    A share is billed in the month of ``PaymentDate``; payments without a current claim or without a share are left out.
    Money received from patients is not deducted. A name is stored with stray spaces now and then, which are trimmed."""
    billed = (by_claim(payments, "PaymentKey", "PaymentDate", "PaidAmount", "PatientResponsibility").filter("PatientResponsibility != 0")
              .join(current(claims, "ClaimID", "PatientKey", "ServiceDateKey"), "ClaimKey"))
    item = F.struct(key_to_date("ServiceDateKey").alias("ServiceDate"), "PaymentKey", "ClaimID", F.col("PaidAmount").alias("PaidByPayer"),
                    F.col("PatientResponsibility").alias("Amount"))
    bills = billed.groupBy("PatientKey", F.trunc("PaymentDate", "month").alias("Month")).agg(
        F.sum("PatientResponsibility").alias("AmountDue"), F.sort_array(F.collect_list(item)).alias("Items"))
    name = F.concat(F.trim("FirstName"), F.lit(" "), F.trim("LastName"))
    shown = F.transform("Items", lambda i: F.struct(i.ClaimID.alias("ClaimID"), i.ServiceDate.alias("ServiceDate"), i.PaidByPayer.alias("PaidByPayer"), i.Amount.alias("Amount")))
    return bills.join(dim(patients, "PatientKey", "FirstName", "LastName"), "PatientKey", "left").select(
        "PatientKey", "Month", name.alias("PatientName"), "AmountDue", shown.alias("Items"))


PATIENT_STATEMENTS_SQL = f"""
SELECT c.PatientKey, date_trunc('month', PaymentDate)::DATE AS Month, any_value(trim(FirstName, ' ') || ' ' || trim(LastName, ' ')) AS PatientName,
       sum(y.PatientResponsibility) AS AmountDue,
       list({{'ClaimID': ClaimID, 'ServiceDate': {sql.keydate('ServiceDateKey')}, 'PaidByPayer': y.PaidAmount, 'Amount': y.PatientResponsibility}}
            ORDER BY ServiceDateKey, PaymentKey) AS Items
FROM {sql.once('payments', 'PaymentKey')} y JOIN {sql.CURRENT_CLAIMS} c USING (ClaimKey) LEFT JOIN patients p ON p.PatientKey = c.PatientKey
WHERE y.PatientResponsibility <> 0 GROUP BY 1, 2
"""


def provider_referral_network(claims: DataFrame, providers: DataFrame, days: int = FOLLOW_DAYS) -> DataFrame:
    """Ordered pairs of providers of whom the second is visited 1 to ``days`` days after the first, with visits and patients.

    Claims carry no referral numbers, so this shows how patients move. A visit counts once for a pair, however often the
    first provider was seen before: it is matched with the last visit there alone. Visits meet by patient and by stretches of
    ``days`` days, so a patient who comes very often is spread over many small groups."""
    visits = current(claims, "PatientKey", "ProviderKey", "ServiceDateKey").select(
        "PatientKey", "ProviderKey", F.unix_date(key_to_date("ServiceDateKey")).alias("Day")).distinct()
    again = F.lead("Day").over(Window.partitionBy("PatientKey", "ProviderKey").orderBy("Day"))
    last = F.least(F.col("Day") + days, again)
    stretch = lambda day: F.floor(day / days)
    before = visits.select("PatientKey", F.col("ProviderKey").alias("FromProviderKey"), F.col("Day").alias("From"), last.alias("To")).withColumn(
        "Stretch", F.explode(F.sequence(stretch(F.col("From") + 1), stretch(F.col("To")))))
    after = visits.select("PatientKey", F.col("ProviderKey").alias("ToProviderKey"), "Day", stretch(F.col("Day")).alias("Stretch"))
    moves = before.join(after, ["PatientKey", "Stretch"]).filter("Day > From AND Day <= To AND FromProviderKey != ToProviderKey")
    pairs = (moves.groupBy("FromProviderKey", "ToProviderKey", "PatientKey").agg(F.count(F.lit(1)).alias("Visits"))
             .groupBy("FromProviderKey", "ToProviderKey").agg(F.sum("Visits").alias("Visits"), F.count(F.lit(1)).alias("Patients")))
    for side in ("From", "To"):
        about = dim(providers, "ProviderKey", "Specialty", "LocationKey").toDF(f"{side}ProviderKey", f"{side}Specialty", f"{side}Location")
        pairs = pairs.join(about, f"{side}ProviderKey", "left")
    return pairs.select("FromProviderKey", "ToProviderKey", "FromSpecialty", "ToSpecialty",
                        (F.col("FromLocation") == F.col("ToLocation")).alias("SameLocation"), "Visits", "Patients")


PROVIDER_REFERRAL_NETWORK_SQL = f"""
WITH v AS (SELECT DISTINCT PatientKey, ProviderKey, {sql.keydate('ServiceDateKey')} AS d FROM {sql.CURRENT_CLAIMS}),
m AS (SELECT DISTINCT a.ProviderKey AS f, b.ProviderKey AS t, b.PatientKey, b.d FROM v a JOIN v b
      ON a.PatientKey = b.PatientKey AND a.ProviderKey <> b.ProviderKey AND b.d - a.d BETWEEN 1 AND {FOLLOW_DAYS}),
g AS (SELECT f, t, count(*) AS Visits, count(DISTINCT PatientKey) AS Patients FROM m GROUP BY 1, 2)
SELECT f AS FromProviderKey, t AS ToProviderKey, a.Specialty AS FromSpecialty, b.Specialty AS ToSpecialty, a.LocationKey = b.LocationKey AS SameLocation, Visits, Patients
FROM g LEFT JOIN providers a ON a.ProviderKey = f LEFT JOIN providers b ON b.ProviderKey = t
"""
