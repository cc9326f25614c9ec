"""Dimension builders: calendar, providers, patient payers, business identifiers and specialty code bridges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcycle import rules
from revcycle.functions import bounded_broadcast, date_to_key, literal_table, uniform
from revcycle.functions import sqltext as sql
from revcycle.operators.keys import weighted_assign
from revcycle.plans.common import current


def _calendar_from_days(days: DataFrame, holidays: DataFrame) -> DataFrame:
    d = F.col("FullDate")
    hol = bounded_broadcast(holidays.select(F.col("FullDate").alias("_h")).distinct())
    return days.join(hol, d == hol["_h"], "left").select(
        date_to_key(d).alias("DateKey"),
        d.alias("FullDate"),
        F.year(d).cast("smallint").alias("Year"),
        F.quarter(d).cast("tinyint").alias("Quarter"),
        F.month(d).cast("tinyint").alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.dayofmonth(d).cast("tinyint").alias("Day"),
        F.date_format(d, "EEEE").alias("DayName"),
        F.weekofyear(d).cast("tinyint").alias("WeekOfYear"),
        (F.weekday(d) >= 5).alias("IsWeekend"),
        F.col("_h").isNotNull().alias("IsHoliday"),
    )


def date_dimension(spark: SparkSession, start: dt.date = rules.CALENDAR_START, end: dt.date = rules.CALENDAR_END,
                   holidays: Sequence[dt.date] = tuple(rules.HOLIDAYS)) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive: key, calendar parts with full English names, ISO week
    (the year stays the calendar year), Saturday/Sunday flag and holiday flag."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("FullDate"))
    hol = literal_table(spark, [(h,) for h in holidays], "FullDate date")
    return _calendar_from_days(days, hol)


def date_dimension_like(calendar_days: DataFrame) -> DataFrame:
    """Rebuild a calendar spanning an existing one's first to last day with the same holidays, entirely in
    Spark: the bounds are one aggregate row and the days are generated from them."""
    bounds = calendar_days.agg(F.min("FullDate").alias("_s"), F.max("FullDate").alias("_e"))
    days = bounds.select(F.explode(F.sequence("_s", "_e")).alias("FullDate"))
    return _calendar_from_days(days, calendar_days.filter(F.col("IsHoliday")).select("FullDate"))


def provider_dimension(providers: DataFrame, locations: DataFrame) -> DataFrame:
    """Tax ID from the provider's location, DEA number only for physicians (type exactly 'MD'), and a flag on
    NPIs that belong to more than one provider. Repeated NPIs are reported, not dropped.

    NPI counts come from an aggregate (partial, skew-safe) joined back on the NPI."""
    loc = bounded_broadcast(locations.select("LocationKey", F.col("TaxID").alias("_tax")))
    npi = providers.groupBy("ProviderNPI").agg(F.count(F.lit(1)).alias("_npi_n"))
    return (providers.drop("TaxID").join(loc, "LocationKey", "left").join(npi, "ProviderNPI", "left")
            .select("ProviderKey", "ProviderNPI", "FirstName", "LastName", "Specialty", "ProviderType",
                    "LocationKey",
                    F.when(F.col("ProviderType") == "MD", F.col("DEANumber")).alias("DEANumber"),
                    F.col("_tax").alias("TaxID"),
                    F.coalesce(F.col("_npi_n") > 1, F.lit(False)).alias("NpiRepeated")))


def payer_mix_weights(payers: DataFrame, mix=rules.PAYER_MIX) -> DataFrame:
    """Per-payer weights: each payer-type group's share split evenly among its payers."""
    spark = payers.sparkSession
    groups = literal_table(spark, 
        [(t, float(share), i) for i, (types, share) in enumerate(mix) for t in types],
        "PayerType string, _share double, _group int")
    x = payers.select("PayerKey", "PayerType").join(F.broadcast(groups), "PayerType")
    n = F.count(F.lit(1)).over(Window.partitionBy("_group"))
    return x.select("PayerKey", (F.col("_share") / n).alias("Weight"))


def patient_payer_assignment(patients: DataFrame, payers: DataFrame, mix=rules.PAYER_MIX) -> DataFrame:
    """Fill a missing primary payer from the standard mix; payers are laid out in key order and the interval
    holding ``u('payer', PatientKey)`` names the payer. Patients with a payer keep it."""
    weights = payer_mix_weights(payers, mix).withColumnRenamed("PayerKey", "_assigned")
    pats = patients.select("PatientKey", "PrimaryPayerKey")
    missing = pats.filter(F.col("PrimaryPayerKey").isNull())
    picked = weighted_assign(missing, weights, uniform("payer", "PatientKey"), label="_assigned",
                             weight="Weight", order="_assigned")
    filled = picked.select("PatientKey", F.col("_assigned").alias("PrimaryPayerKey"), F.lit(True).alias("Assigned"))
    kept = pats.filter(F.col("PrimaryPayerKey").isNotNull()).select(
        "PatientKey", "PrimaryPayerKey", F.lit(False).alias("Assigned"))
    return kept.unionByName(filled)


def patient_dimension(patients: DataFrame, payers: DataFrame, mix=rules.PAYER_MIX) -> DataFrame:
    """The patient dimension with every missing primary payer filled from the standard mix (all other columns
    unchanged). The assignment is keyed by ``PatientKey``, so it joins back one to one."""
    assigned = patient_payer_assignment(patients, payers, mix).select(
        "PatientKey", F.col("PrimaryPayerKey").alias("_assigned"))
    return patients.join(assigned, "PatientKey", "left").withColumn(
        "PrimaryPayerKey", F.coalesce(F.col("PrimaryPayerKey"), F.col("_assigned"))).drop("_assigned").select(
        *patients.columns)


def business_ids(claims: DataFrame) -> DataFrame:
    """Expected claim ID ('CLM' + key zero-padded to at least 8 digits, never truncated) per current claim and
    whether the stored ID agrees."""
    cur = current(claims, "ClaimID")
    expected = F.format_string("CLM%08d", F.col("ClaimKey"))
    return cur.select("ClaimKey", expected.alias("ExpectedClaimID"),
                      F.coalesce(F.col("ClaimID") == expected, F.lit(False)).alias("ClaimIdMatches"))


def format_id(prefix: str, key: str, width: int = 8):
    """A business identifier: ``prefix`` followed by the key zero-padded to at least ``width`` digits (longer
    numbers are never truncated)."""
    return F.format_string(f"{prefix}%0{width}d", F.col(key))


# Widths of the numeric part of each identifier, by kind.
ID_FORMATS = {
    "patient": ("PAT", 8), "claim": ("CLM", 8), "interchange": ("ISA", 9), "group": ("GRP", 9),
    "prior_auth": ("PA", 10), "remittance": ("ERA", 10),
}


def business_id(kind: str, number: str):
    """Format ``number`` as a patient, claim, interchange, group, prior-authorization or remittance ID."""
    prefix, width = ID_FORMATS[kind]
    return format_id(prefix, number, width)


def member_id(payer_key: str, number: str, prefixes: dict[int, str], default: str, width: int = 9):
    """Insurance member ID: the payer's prefix (``default`` when unknown) and the number padded to
    ``width`` digits."""
    pairs = []
    for k, v in prefixes.items():
        pairs += [F.lit(k).cast("bigint"), F.lit(v)]
    prefix = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(payer_key).cast("bigint")), F.lit(default))
    return F.concat(prefix, F.format_string(f"%0{width}d", F.col(number)))


def trace_number(method: str, number: str, width: int = 10):
    """Check or EFT trace number: the payment method followed by the zero-padded number."""
    return F.concat(F.col(method), F.format_string(f"%0{width}d", F.col(number)))


def _rule_table(spark: SparkSession, rule: dict[str, list[str]]) -> DataFrame:
    rows = [(s, c) for s, cats in rule.items() for c in cats]
    return literal_table(spark, rows, "Specialty string, Category string")


def specialty_procedures(procedure_codes: DataFrame,
                         rule: dict[str, list[str]] = rules.SPECIALTY_PROCEDURE_CATEGORIES) -> DataFrame:
    """Specialty to the procedure codes whose category it may bill."""
    r = F.broadcast(_rule_table(procedure_codes.sparkSession, rule))
    return procedure_codes.select("ProcedureCodeKey", "CPTCode", "Category").join(r, "Category").select(
        "Specialty", "ProcedureCodeKey", "CPTCode")


def specialty_diagnoses(providers: DataFrame, diagnosis_codes: DataFrame,
                        rule: dict[str, list[str]] = rules.SPECIALTY_DIAGNOSIS_CATEGORIES) -> DataFrame:
    """Specialty to the diagnosis codes of its categories. A specialty with no matching diagnosis, including one
    absent from the rules, may use every diagnosis: it is pointed at a list holding the whole catalog, and the
    bridge is one equi-join from specialties to lists."""
    spark = providers.sparkSession
    specs = providers.select("Specialty").distinct()
    dx = diagnosis_codes.select("DiagnosisCodeKey", "Category")
    matched = (specs.join(F.broadcast(_rule_table(spark, rule)), "Specialty")
               .join(bounded_broadcast(dx), "Category").select(F.col("Specialty").alias("_list"), "DiagnosisCodeKey"))
    everything = dx.select(F.lit("(all)").alias("_list"), "DiagnosisCodeKey")
    lists = matched.unionByName(everything)
    has_list = matched.select(F.col("_list").alias("_s")).distinct()
    pointed = specs.join(has_list, specs["Specialty"] == F.col("_s"), "left").select(
        "Specialty", F.when(F.col("_s").isNotNull(), F.col("Specialty")).otherwise(F.lit("(all)")).alias("_list"))
    return pointed.join(lists, "_list").select("Specialty", "DiagnosisCodeKey")


# The operators above stated in DuckDB SQL over the raw tables, as their tests.
DATE_DIMENSION_SQL = f"""
WITH b AS (SELECT min(FullDate) AS s, max(FullDate) AS e FROM calendar_days),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS FullDate FROM b),
h AS (SELECT DISTINCT FullDate FROM calendar_days WHERE IsHoliday)
SELECT {sql.datekey('d.FullDate')} AS DateKey, d.FullDate, CAST(year(d.FullDate) AS SMALLINT) AS Year,
       CAST(quarter(d.FullDate) AS TINYINT) AS Quarter, CAST(month(d.FullDate) AS TINYINT) AS Month,
       strftime(d.FullDate, '%B') AS MonthName, CAST(day(d.FullDate) AS TINYINT) AS Day,
       strftime(d.FullDate, '%A') AS DayName, CAST(weekofyear(d.FullDate) AS TINYINT) AS WeekOfYear,
       isodow(d.FullDate) >= 6 AS IsWeekend, h.FullDate IS NOT NULL AS IsHoliday
FROM d LEFT JOIN h ON d.FullDate = h.FullDate
"""

PROVIDER_DIMENSION_SQL = """
SELECT p.ProviderKey, p.ProviderNPI, p.FirstName, p.LastName, p.Specialty, p.ProviderType, p.LocationKey,
       CASE WHEN p.ProviderType = 'MD' THEN p.DEANumber END AS DEANumber, l.TaxID,
       count(*) OVER (PARTITION BY p.ProviderNPI) > 1 AS NpiRepeated
FROM providers p LEFT JOIN locations l ON p.LocationKey = l.LocationKey
"""


def _payer_mix_values() -> str:
    return ", ".join(f"('{t}', {float(share)}, {i})" for i, (types, share) in enumerate(rules.PAYER_MIX)
                     for t in types)


PATIENT_PAYER_ASSIGNMENT_SQL = f"""
WITH g(PayerType, share, grp) AS (VALUES {_payer_mix_values()}),
w AS (SELECT p.PayerKey, g.share / count(*) OVER (PARTITION BY g.grp) AS wt
      FROM payers p JOIN g ON p.PayerType = g.PayerType),
iv AS (SELECT PayerKey, (sum(wt) OVER (ORDER BY PayerKey) - wt) / sum(wt) OVER () AS lo,
              CASE WHEN PayerKey = max(PayerKey) OVER () THEN 2.0
                   ELSE sum(wt) OVER (ORDER BY PayerKey) / sum(wt) OVER () END AS hi FROM w)
SELECT pt.PatientKey, pt.PrimaryPayerKey, false AS Assigned FROM patients pt WHERE pt.PrimaryPayerKey IS NOT NULL
UNION ALL
SELECT pt.PatientKey, iv.PayerKey, true FROM patients pt JOIN iv
  ON {sql.u('payer', 'pt.PatientKey')} >= iv.lo AND {sql.u('payer', 'pt.PatientKey')} < iv.hi
WHERE pt.PrimaryPayerKey IS NULL
"""

BUSINESS_IDS_SQL = f"""
SELECT ClaimKey, 'CLM' || lpad(CAST(ClaimKey AS VARCHAR), CAST(greatest(8, length(CAST(ClaimKey AS VARCHAR))) AS INTEGER), '0')
       AS ExpectedClaimID,
       coalesce(ClaimID = 'CLM' || lpad(CAST(ClaimKey AS VARCHAR), CAST(greatest(8, length(CAST(ClaimKey AS VARCHAR))) AS INTEGER),
                                        '0'), false) AS ClaimIdMatches
FROM {sql.CURRENT_CLAIMS}
"""


def _rule_values(rule: dict[str, list[str]]) -> str:
    return ", ".join(f"('{s}', '{c}')" for s, cats in rule.items() for c in cats)


SPECIALTY_PROCEDURES_SQL = f"""
WITH r(Specialty, Category) AS (VALUES {_rule_values(rules.SPECIALTY_PROCEDURE_CATEGORIES)})
SELECT r.Specialty, p.ProcedureCodeKey, p.CPTCode FROM procedure_codes p JOIN r ON p.Category = r.Category
"""

SPECIALTY_DIAGNOSES_SQL = f"""
WITH r(Specialty, Category) AS (VALUES {_rule_values(rules.SPECIALTY_DIAGNOSIS_CATEGORIES)}),
s AS (SELECT DISTINCT Specialty FROM providers),
m AS (SELECT s.Specialty, d.DiagnosisCodeKey FROM s JOIN r ON s.Specialty = r.Specialty
      JOIN diagnosis_codes d ON d.Category = r.Category)
SELECT * FROM m
UNION ALL
SELECT s.Specialty, d.DiagnosisCodeKey FROM s, diagnosis_codes d
WHERE s.Specialty NOT IN (SELECT Specialty FROM m)
"""
