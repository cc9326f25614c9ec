"""The claim pipeline: enrich encounters, date and classify them, expand, code and price service lines, roll
charges up, adjudicate, and spread claim amounts back over the lines.

Random quantities of a billing simulation (lags, scores, ratio positions) are inputs here: each operator uses a
hash-derived uniform ``u(salt, key)`` of the row's own key, so results do not depend on partitioning and a
rerun reproduces them exactly. All arithmetic is in built-in expressions; money is rounded to cents in doubles
(ties to even) and stored as decimals, and sums are taken over decimals so totals are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle import rules
from revcycle.functions import (
    bounded_broadcast,
    date_to_key,
    key_to_date,
    literal_table,
    once_per_key,
    r2,
    round6,
    uniform,
    weighted_pick,
)
from revcycle.functions import sqltext as sql
from revcycle.plans.common import by_claim, current

AS_OF = rules.AS_OF


def _as_of(as_of: dt.date) -> Column:
    return F.lit(as_of)


def status_code_expr(status: str | Column, codes: dict[str, str] = rules.STATUS_CODES) -> Column:
    """The status code for an exactly spelled claim status, NULL for any other spelling or NULL."""
    s = F.col(status) if isinstance(status, str) else status
    pairs = []
    for k, v in codes.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), s)


def enrich_claims(claims: DataFrame, patients: DataFrame, payers: DataFrame, providers: DataFrame) -> DataFrame:
    """Attach payer terms through the patient's primary payer and location and specialty through the provider.

    Encounters whose patient, payer or provider is missing are dropped. Patients grow with the claims, so that
    join is left to a shuffle (adaptive execution splits skewed patient keys); payers and providers are broadcast
    after a size check."""
    enc = current(claims, "PatientKey", "ProviderKey", "ServiceDateKey")
    pat = patients.select("PatientKey", F.col("PrimaryPayerKey").alias("PayerKey")).dropDuplicates(["PatientKey"])
    pay = bounded_broadcast(payers.select("PayerKey", "PayerType", "DenialRate", "AvgDaysToPayment"))
    prov = bounded_broadcast(providers.select("ProviderKey", "LocationKey", "Specialty"))
    return (enc.join(pat, "PatientKey").filter(F.col("PayerKey").isNotNull())
            .join(pay, "PayerKey").join(prov, "ProviderKey")
            .select("ClaimKey", "PatientKey", "ProviderKey", "ServiceDateKey", "PayerKey", "PayerType",
                    "DenialRate", "AvgDaysToPayment", "LocationKey", "Specialty"))


def submission_dates(encounters: DataFrame, lag: Column | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Submission date = service date + lag (1-7 days by default), capped at ``as_of``; with its key and the
    days since submission. ``encounters`` need ``ClaimKey`` and ``ServiceDateKey``."""
    lo, hi = rules.SUBMISSION_LAG
    lag = lag if lag is not None else F.lit(lo) + F.floor(F.lit(hi - lo + 1) * uniform("lag", "ClaimKey"))
    sub = F.least(F.date_add(key_to_date("ServiceDateKey"), lag.cast("int")), _as_of(as_of))
    return encounters.select(
        "ClaimKey", sub.alias("SubmissionDate"),
    ).select(
        "ClaimKey", "SubmissionDate", date_to_key("SubmissionDate").alias("SubmissionDateKey"),
        F.datediff(_as_of(as_of), F.col("SubmissionDate")).alias("DaysSinceSubmission"),
    )


def classify_claims(claims: DataFrame, payers: DataFrame, thresholds: dict = rules.CLASSIFY_THRESHOLDS,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Lifecycle status from age, payer denial rate and per-claim scores; the first matching rule wins.

    Pending (young and a pending score), 999 Rejected, 277CA Rejected, Denied (score below the payer's rate),
    Partial Pay, else Paid. Claims without a payer row or rate are dropped."""
    cur = current(claims, "PayerKey", "SubmissionDateKey")
    rate = bounded_broadcast(payers.select("PayerKey", "DenialRate")).filter(F.col("DenialRate").isNotNull())
    status = lifecycle_status(thresholds, as_of)
    return (cur.join(rate, "PayerKey").select("ClaimKey", status.alias("ClaimStatus"))
            .withColumn("ClaimStatusCode", status_code_expr("ClaimStatus")))


def lifecycle_status(thresholds: dict = rules.CLASSIFY_THRESHOLDS, as_of: dt.date = AS_OF) -> Column:
    """The status rule over ``ClaimKey``, ``SubmissionDateKey`` and the payer's ``DenialRate``."""
    age = F.datediff(_as_of(as_of), key_to_date("SubmissionDateKey"))
    t = thresholds

    def u(salt):
        return uniform(salt, "ClaimKey")

    status = (F.when((age < t["pending_age_days"]) & (u("pending") < t["pending"]), "Pending")
              .when(u("reject999") < t["reject999"], "999 Rejected")
              .when(u("reject277") < t["reject277"], "277CA Rejected")
              .when(u("deny") < F.col("DenialRate").cast("double"), "Denied")
              .when(u("partial") < t["partial"], "Partial Pay")
              .otherwise("Paid"))
    return status


def status_codes(claims: DataFrame) -> DataFrame:
    """Expected status code per current claim and whether the stored code agrees."""
    cur = current(claims, "ClaimStatus", "ClaimStatusCode")
    expected = status_code_expr("ClaimStatus")
    return cur.select("ClaimKey", "ClaimStatus", expected.alias("ExpectedCode"),
                      F.coalesce(expected == F.col("ClaimStatusCode"), F.lit(False)).alias("CodeMatches"))


def expand_claim_lines(claims: DataFrame, providers: DataFrame, line_count: Column | None = None,
                       weights: list[int] = rules.LINE_COUNT_WEIGHTS) -> DataFrame:
    """One row per service line, numbered from 1, with the claim's service date and its provider's specialty.

    The line count defaults to the standard 1-5 mix picked by ``u('lines', ClaimKey)``; a count below 1 gives
    no lines."""
    cur = current(claims, "ProviderKey", "ServiceDateKey")
    n = line_count if line_count is not None else weighted_pick(
        uniform("lines", "ClaimKey"), list(range(1, len(weights) + 1)), weights)
    prov = bounded_broadcast(providers.select("ProviderKey", "Specialty").dropDuplicates(["ProviderKey"]))
    claims_of = cur.withColumn("_n", n.cast("int")).filter(F.col("_n") >= 1).join(prov, "ProviderKey", "left")
    numbered = claims_of.select("ClaimKey", "ServiceDateKey", "Specialty", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("LineNumber"))
    return numbered.select("ClaimKey", F.col("LineNumber").cast("tinyint").alias("LineNumber"), "ServiceDateKey", "Specialty")


_ALL = "(all)"


def _ranked_choices(bridge: DataFrame, catalog: DataFrame, code: str) -> tuple[DataFrame, DataFrame]:
    """Codes numbered 1..n within each specialty's list, plus the whole catalog numbered under the key
    ``(all)``; and the list size per key. Both are bounded by the code catalogs and broadcast."""
    spec = bridge.select(F.col("Specialty").alias("_list"), code)
    every = catalog.select(F.lit(_ALL).alias("_list"), code)
    lists = spec.unionByName(every).distinct()
    ranked = lists.withColumn("_rank", F.row_number().over(Window.partitionBy("_list").orderBy(code)))
    sizes = lists.groupBy("_list").agg(F.count(F.lit(1)).alias("_size"))
    return bounded_broadcast(ranked), bounded_broadcast(sizes)


def _pick_code(lines: DataFrame, bridge: DataFrame, catalog: DataFrame, code: str, salt: str,
               key: Column) -> DataFrame:
    """Add ``code``: the entry of the line's specialty list (the whole catalog when the specialty has none)
    at position 1 + floor(u * size), found by equi-joins on (list, position)."""
    ranked, sizes = _ranked_choices(bridge, catalog, code)
    has_list = bridge.select(F.col("Specialty").alias("_s")).distinct()
    x = (lines.join(bounded_broadcast(has_list), lines["Specialty"] == F.col("_s"), "left")
         .withColumn("_list", F.when(F.col("_s").isNotNull(), F.col("Specialty")).otherwise(F.lit(_ALL)))
         .drop("_s")
         .join(sizes, "_list")
         .withColumn("_rank", (F.floor(uniform(salt, key) * F.col("_size")) + 1).cast("int")))
    return x.join(ranked, ["_list", "_rank"]).drop("_list", "_rank", "_size")


def code_claim_lines(lines: DataFrame, proc_bridge: DataFrame, dx_bridge: DataFrame,
                     procedure_codes: DataFrame, diagnosis_codes: DataFrame) -> DataFrame:
    """Pick a procedure and a diagnosis for each line from its specialty's lists (all codes when the specialty
    has none), units (1-3 for laboratory procedures, else 1) and two optional modifiers.

    Each list is numbered once (bounded by the code catalogs and broadcast); a line's pick is the position
    1 + floor(u * size) with a per-line uniform, joined on (list, position), so no list is ever materialized
    per line."""
    key = F.concat_ws("-", F.col("ClaimKey").cast("string"), F.col("LineNumber").cast("string"))
    x = _pick_code(lines, proc_bridge.select("Specialty", "ProcedureCodeKey"),
                   procedure_codes.select("ProcedureCodeKey"), "ProcedureCodeKey", "proc", key)
    x = _pick_code(x, dx_bridge.select("Specialty", "DiagnosisCodeKey"),
                   diagnosis_codes.select("DiagnosisCodeKey"), "DiagnosisCodeKey", "dx", key)
    cats = bounded_broadcast(procedure_codes.select("ProcedureCodeKey", "Category"))
    x = x.join(cats, "ProcedureCodeKey", "left")
    lab_units = weighted_pick(uniform("units", key), [1, 2, 3], rules.LAB_UNIT_WEIGHTS)
    m1, m2 = rules.MODIFIER_SHARES
    mods = F.array(*[F.lit(m) for m in rules.MODIFIERS])

    def modifier(salt, share):
        return F.when(uniform(salt, key) < share,
                      F.element_at(mods, (F.floor(uniform(salt + "_code", key) * len(rules.MODIFIERS)) + 1)
                                   .cast("int")))

    return x.select(
        "ClaimKey", "LineNumber", "ProcedureCodeKey", "DiagnosisCodeKey", "ServiceDateKey",
        F.when(F.col("Category") == "Laboratory", lab_units).otherwise(1).cast("tinyint").alias("Units"),
        modifier("mod1", m1).alias("Modifier1"), modifier("mod2", m2).alias("Modifier2"),
    )


def price_claim_lines(claim_lines: DataFrame, procedure_codes: DataFrame, factor: Column | None = None,
                      unknown_base: float = rules.UNKNOWN_BASE_CHARGE) -> DataFrame:
    """Charge = r2(base charge * units * price factor) per distinct line, in doubles; an unknown procedure or a
    NULL base charge is priced from ``unknown_base``. The factor defaults to 0.82 + 0.38 * u('price')."""
    lo, hi = rules.PRICE_FACTOR
    factor = factor if factor is not None else F.lit(lo) + F.lit(round(hi - lo, 10)) * uniform(
        "price", "ClaimLineKey")
    lines = once_per_key(claim_lines.select("ClaimLineKey", "ProcedureCodeKey", "Units"), "ClaimLineKey")
    return with_charge(lines, procedure_codes, factor, unknown_base, out="PricedCharge").select(
        "ClaimLineKey", "PricedCharge")


def with_charge(lines: DataFrame, procedure_codes: DataFrame, factor: Column, unknown_base: float,
                out: str = "ChargeAmount") -> DataFrame:
    """Add the priced charge of each line (base charge of its procedure, times units, times factor)."""
    base = bounded_broadcast(procedure_codes.select("ProcedureCodeKey", "BaseCharge"))
    priced = lines.join(base, "ProcedureCodeKey", "left")
    b = F.coalesce(F.col("BaseCharge").cast("double"), F.lit(float(unknown_base)))
    charge = r2(b * F.col("Units").cast("double") * factor)
    return priced.withColumn(out, charge.cast("decimal(10,2)")).drop("BaseCharge")


def claim_billed_totals(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Sum of distinct line charges per current claim; a claim with no lines (or only NULL charges) gets 0.00.

    Lines arrive hash-partitioned on ``ClaimKey`` like the current claims, so the roll-up and the left join
    share one exchange per side."""
    return billed_totals_for(current(claims), claim_lines).select("ClaimKey", "LinesBilled")


def billed_totals_for(cur: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Claims that are already one row per ``ClaimKey``, with ``LinesBilled``."""
    lines = by_claim(claim_lines, "ClaimLineKey", "ChargeAmount")
    sums = lines.groupBy("ClaimKey").agg(F.sum("ChargeAmount").alias("_sum"))
    return cur.join(sums, "ClaimKey", "left").withColumn("LinesBilled", F.coalesce("_sum", F.lit(0).cast("decimal(20,2)"))).drop("_sum")


def _terms_table(spark, terms: dict):
    rows = [(k, float(a), float(b), float(c), float(d)) for k, (a, b, c, d) in terms.items()]
    return literal_table(spark, rows, "PayerType string, _alo double, _ahi double, _slo double, _shi double")


def adjudicate(df: DataFrame, billed: str = "TotalBilledAmount", status: str = "ClaimStatus",
               key: str = "ClaimKey", terms: dict = rules.CONTRACT_TERMS, default_terms=rules.DEFAULT_TERMS,
               partial=rules.PARTIAL_RATIO) -> DataFrame:
    """Allowed, paid, patient share and adjustment from billed, status and payer-type terms.

    ``df`` carries ``PayerType``; ratios are ``lo + u * (hi - lo)`` within the type's range. Allowed =
    r2(billed * allowed ratio); share = r2(allowed * share ratio) for Paid and Partial Pay; paid = r2(allowed -
    share) for Paid and r2(r2(allowed * partial ratio) - share) for Partial Pay; both rejections zero billed and
    allowed; adjustment = max(r2(billed - max(paid, 0) - max(share, 0)), 0). NULL billed gives NULL amounts."""
    spark = df.sparkSession
    t = F.broadcast(_terms_table(spark, terms))
    dlo_a, dhi_a, dlo_s, dhi_s = (float(v) for v in default_terms)
    plo, phi = partial
    st = F.col(status)
    zero = F.lit(0.0)
    # Each step is its own named column so every hash and rounding is computed once per row; each stage adds
    # its columns in one projection.
    x = df.join(t, "PayerType", "left").withColumns({
        "_alo": F.coalesce(F.col("_alo"), F.lit(dlo_a)), "_ahi": F.coalesce(F.col("_ahi"), F.lit(dhi_a)),
        "_slo": F.coalesce(F.col("_slo"), F.lit(dlo_s)), "_shi": F.coalesce(F.col("_shi"), F.lit(dhi_s)),
        "_b": F.col(billed).cast("double"),
        "_paid_st": F.coalesce(st == "Paid", F.lit(False)),
        "_partial_st": F.coalesce(st == "Partial Pay", F.lit(False)),
        "_rej": F.coalesce(st.isin(*rules.REJECTED_STATUSES), F.lit(False)),
        "_pr": F.lit(plo) + F.lit(round(phi - plo, 10)) * uniform("partial_ratio", key),
    })
    x = x.withColumns({
        "_ar": F.col("_alo") + uniform("allowed", key) * (F.col("_ahi") - F.col("_alo")),
        "_sr": F.col("_slo") + uniform("share", key) * (F.col("_shi") - F.col("_slo")),
    })
    x = x.withColumn("_a", r2(F.col("_b") * F.col("_ar")))
    x = x.withColumns({
        "_s": F.when(F.col("_paid_st") | F.col("_partial_st"), r2(F.col("_a") * F.col("_sr"))).otherwise(zero),
        "_b2": F.when(F.col("_rej"), zero).otherwise(F.col("_b")),
        "_a2": F.when(F.col("_rej"), zero).otherwise(F.col("_a")),
    })
    x = x.withColumn("_p", F.when(F.col("_paid_st"), r2(F.col("_a") - F.col("_s")))
                     .when(F.col("_partial_st"), r2(r2(F.col("_a") * F.col("_pr")) - F.col("_s"))).otherwise(zero))
    x = x.withColumn("_adj", F.greatest(r2(F.col("_b2") - F.greatest(F.col("_p"), zero)
                                           - F.greatest(F.col("_s"), zero)), zero))

    def money(c):
        return F.when(F.col(billed).isNull(), F.lit(None)).otherwise(F.col(c)).cast("decimal(12,2)")

    return x.select(
        *[c for c in df.columns],
        money("_a2").alias("TotalAllowedAmount_"),
        money("_p").alias("TotalPaidAmount_"),
        money("_s").alias("PatientResponsibility_"),
        money("_adj").alias("TotalAdjustmentAmount_"),
        money("_b2").alias("TotalBilledAmount_"),
    )


def adjudicate_claims(claims: DataFrame, payers: DataFrame, **kw) -> DataFrame:
    """Adjudicate current claims with their payer's contract terms (other or missing types use the default)."""
    cur = current(claims, "PayerKey", "ClaimStatus", "TotalBilledAmount")
    types = bounded_broadcast(payers.select("PayerKey", "PayerType"))
    x = adjudicate(cur.join(types, "PayerKey", "left"), **kw)
    return x.select("ClaimKey", F.col("TotalAllowedAmount_").alias("TotalAllowedAmount"),
                    F.col("TotalPaidAmount_").alias("TotalPaidAmount"),
                    F.col("PatientResponsibility_").alias("PatientResponsibility"),
                    F.col("TotalAdjustmentAmount_").alias("TotalAdjustmentAmount"))


def ratio_columns(allowed: str = "TotalAllowedAmount", billed: str = "TotalBilledAmount",
                  paid: str = "TotalPaidAmount") -> tuple[Column, Column]:
    """Allowed/billed (over 1 when billed is not positive) and paid/allowed (0 when allowed is not positive),
    each rounded to six places; a NULL numerator or tested denominator gives NULL."""
    a, b, p = (F.col(c).cast("double") for c in (allowed, billed, paid))
    allowed_ratio = F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(
        round6(F.when(b > 0, a / b).otherwise(a / 1.0)))
    paid_ratio = F.when(a.isNull() | p.isNull(), F.lit(None)).otherwise(
        round6(F.when(a > 0, p / a).otherwise(F.lit(0.0))))
    return allowed_ratio.cast("double"), paid_ratio.cast("double")


def claim_ratios(claims: DataFrame) -> DataFrame:
    """Allowed-to-billed and paid-to-allowed ratios per current claim."""
    cur = current(claims, "TotalBilledAmount", "TotalAllowedAmount", "TotalPaidAmount")
    ar, pr = ratio_columns()
    return cur.select("ClaimKey", ar.alias("AllowedRatio"), pr.alias("PaidRatio"))


def allocate_to_lines(claim_lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Spread claim allowed and paid amounts over distinct lines pro rata by charge; remainders stay.

    Line allowed = max(r2(charge * allowed ratio), 0); line paid = max(r2(line allowed * paid ratio), 0); line
    adjustment = max(r2(charge - line allowed), 0). A line without a claim, a charge or a ratio gets NULLs."""
    lines = by_claim(claim_lines, "ClaimLineKey", "ChargeAmount")
    ar, pr = ratio_columns()
    ratios = current(claims, "TotalBilledAmount", "TotalAllowedAmount", "TotalPaidAmount").select(
        "ClaimKey", ar.alias("_ar"), pr.alias("_pr"))
    x = lines.join(ratios, "ClaimKey", "left")
    c = F.col("ChargeAmount").cast("double")
    missing = c.isNull() | F.col("_ar").isNull() | F.col("_pr").isNull()
    la = F.greatest(r2(c * F.col("_ar")), F.lit(0.0))
    lp = F.greatest(r2(la * F.col("_pr")), F.lit(0.0))
    ladj = F.greatest(r2(c - la), F.lit(0.0))

    def money(e):
        return F.when(missing, F.lit(None)).otherwise(e).cast("decimal(10,2)")

    return x.select("ClaimLineKey", "ClaimKey", money(la).alias("LineAllowed"), money(lp).alias("LinePaid"),
                    money(ladj).alias("LineAdjustment"))


# The operators above stated in DuckDB SQL over the raw tables, as their tests.
def _status_code_sql(col: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in rules.STATUS_CODES.items())
    return f"CASE {col} {whens} END"


_CUR = sql.CURRENT_CLAIMS
_ASOF = f"DATE '{AS_OF.isoformat()}'"

ENRICH_CLAIMS_SQL = f"""
SELECT c.ClaimKey, c.PatientKey, c.ProviderKey, c.ServiceDateKey, pt.PrimaryPayerKey AS PayerKey, p.PayerType,
       p.DenialRate, p.AvgDaysToPayment, pr.LocationKey, pr.Specialty
FROM {_CUR} c JOIN patients pt ON c.PatientKey = pt.PatientKey
JOIN payers p ON pt.PrimaryPayerKey = p.PayerKey JOIN providers pr ON c.ProviderKey = pr.ProviderKey
"""

SUBMISSION_DATES_SQL = f"""
WITH s AS (
  SELECT ClaimKey, least({sql.keydate('ServiceDateKey')} + CAST(1 + floor(7 * {sql.u('lag', 'ClaimKey')}) AS INTEGER),
                         {_ASOF}) AS SubmissionDate
  FROM {_CUR})
SELECT ClaimKey, SubmissionDate, {sql.datekey('SubmissionDate')} AS SubmissionDateKey,
       date_diff('day', SubmissionDate, {_ASOF}) AS DaysSinceSubmission
FROM s
"""

CLASSIFY_CLAIMS_SQL = f"""
WITH s AS (
  SELECT c.ClaimKey, CASE
    WHEN date_diff('day', {sql.keydate('c.SubmissionDateKey')}, {_ASOF}) < 45
         AND {sql.u('pending', 'c.ClaimKey')} < 0.70 THEN 'Pending'
    WHEN {sql.u('reject999', 'c.ClaimKey')} < 0.02 THEN '999 Rejected'
    WHEN {sql.u('reject277', 'c.ClaimKey')} < 0.05 THEN '277CA Rejected'
    WHEN {sql.u('deny', 'c.ClaimKey')} < p.DenialRate::DOUBLE THEN 'Denied'
    WHEN {sql.u('partial', 'c.ClaimKey')} < 0.20 THEN 'Partial Pay'
    ELSE 'Paid' END AS ClaimStatus
  FROM {_CUR} c JOIN payers p ON c.PayerKey = p.PayerKey WHERE p.DenialRate IS NOT NULL)
SELECT ClaimKey, ClaimStatus, {_status_code_sql('ClaimStatus')} AS ClaimStatusCode FROM s
"""

STATUS_CODES_SQL = f"""
SELECT ClaimKey, ClaimStatus, {_status_code_sql('ClaimStatus')} AS ExpectedCode,
       coalesce({_status_code_sql('ClaimStatus')} = ClaimStatusCode, false) AS CodeMatches
FROM {_CUR}
"""

EXPAND_CLAIM_LINES_SQL = f"""
WITH n AS (
  SELECT ClaimKey, ProviderKey, ServiceDateKey,
         {sql.weighted(sql.u('lines', 'ClaimKey'), [1, 2, 3, 4, 5], rules.LINE_COUNT_WEIGHTS)} AS n
  FROM {_CUR}),
l AS (SELECT ClaimKey, ProviderKey, ServiceDateKey, unnest(range(1, n + 1)) AS LineNumber FROM n)
SELECT l.ClaimKey, CAST(l.LineNumber AS TINYINT) AS LineNumber, l.ServiceDateKey, p.Specialty
FROM l LEFT JOIN providers p ON l.ProviderKey = p.ProviderKey
"""

PRICE_CLAIM_LINES_SQL = f"""
SELECT l.ClaimLineKey,
       CAST({sql.r2("coalesce(p.BaseCharge::DOUBLE, 150.0) * l.Units::DOUBLE * (0.82 + 0.38 * "
                    + sql.u('price', 'l.ClaimLineKey') + ")")} AS DECIMAL(10,2)) AS PricedCharge
FROM {sql.once('claim_lines', 'ClaimLineKey')} l
LEFT JOIN procedure_codes p ON l.ProcedureCodeKey = p.ProcedureCodeKey
"""

CLAIM_BILLED_TOTALS_SQL = f"""
SELECT c.ClaimKey, coalesce(sum(l.ChargeAmount), 0) AS LinesBilled
FROM {_CUR} c LEFT JOIN {sql.once('claim_lines', 'ClaimLineKey')} l ON l.ClaimKey = c.ClaimKey
GROUP BY c.ClaimKey
"""

_TERMS_VALUES = ", ".join(f"('{k}', {a}, {b}, {c}, {d})" for k, (a, b, c, d) in rules.CONTRACT_TERMS.items())

ADJUDICATE_CLAIMS_SQL = f"""
WITH terms(PayerType, alo, ahi, slo, shi) AS (VALUES {_TERMS_VALUES}),
x AS (
  SELECT c.ClaimKey, c.ClaimStatus AS st, c.TotalBilledAmount::DOUBLE AS b,
         coalesce(t.alo, 0.40)::DOUBLE + {sql.u('allowed', 'c.ClaimKey')}
             * (coalesce(t.ahi, 0.60)::DOUBLE - coalesce(t.alo, 0.40)::DOUBLE) AS ar,
         coalesce(t.slo, 0.10)::DOUBLE + {sql.u('share', 'c.ClaimKey')}
             * (coalesce(t.shi, 0.20)::DOUBLE - coalesce(t.slo, 0.10)::DOUBLE) AS sr,
         0.50 + 0.40 * {sql.u('partial_ratio', 'c.ClaimKey')} AS pr
  FROM {_CUR} c LEFT JOIN payers p ON c.PayerKey = p.PayerKey LEFT JOIN terms t ON p.PayerType = t.PayerType),
y AS (SELECT *, {sql.r2('b * ar')} AS a0 FROM x),
z AS (SELECT *, CASE WHEN st IN ('Paid', 'Partial Pay') THEN {sql.r2('a0 * sr')} ELSE 0.0 END AS s FROM y),
w AS (SELECT *, CASE WHEN st = 'Paid' THEN {sql.r2('a0 - s')}
                     WHEN st = 'Partial Pay' THEN {sql.r2(sql.r2('a0 * pr') + ' - s')} ELSE 0.0 END AS p,
             coalesce(st IN ('277CA Rejected', '999 Rejected'), false) AS rej FROM z)
SELECT ClaimKey,
  CAST(CASE WHEN b IS NULL THEN NULL WHEN rej THEN 0.0 ELSE a0 END AS DECIMAL(12,2)) AS TotalAllowedAmount,
  CAST(CASE WHEN b IS NULL THEN NULL ELSE p END AS DECIMAL(12,2)) AS TotalPaidAmount,
  CAST(CASE WHEN b IS NULL THEN NULL ELSE s END AS DECIMAL(12,2)) AS PatientResponsibility,
  CAST(CASE WHEN b IS NULL THEN NULL ELSE greatest({sql.r2('(CASE WHEN rej THEN 0.0 ELSE b END) - greatest(p, 0.0) - greatest(s, 0.0)')}, 0.0) END
       AS DECIMAL(12,2)) AS TotalAdjustmentAmount
FROM w
"""

_RATIOS_SQL = f"""
SELECT ClaimKey,
  CASE WHEN a IS NULL OR b IS NULL THEN NULL
       ELSE round_even((CASE WHEN b > 0 THEN a / b ELSE a / 1.0 END) * 1e6, 0) / 1e6 END AS AllowedRatio,
  CASE WHEN a IS NULL OR p IS NULL THEN NULL
       ELSE round_even((CASE WHEN a > 0 THEN p / a ELSE 0.0 END) * 1e6, 0) / 1e6 END AS PaidRatio
FROM (SELECT ClaimKey, TotalAllowedAmount::DOUBLE AS a, TotalBilledAmount::DOUBLE AS b,
             TotalPaidAmount::DOUBLE AS p FROM {_CUR})
"""

CLAIM_RATIOS_SQL = _RATIOS_SQL

ALLOCATE_TO_LINES_SQL = f"""
WITH r AS ({_RATIOS_SQL}),
x AS (
  SELECT l.ClaimLineKey, l.ClaimKey, l.ChargeAmount::DOUBLE AS c, r.AllowedRatio AS ar, r.PaidRatio AS pr
  FROM {sql.once('claim_lines', 'ClaimLineKey')} l LEFT JOIN r ON l.ClaimKey = r.ClaimKey),
y AS (SELECT *, greatest({sql.r2('c * ar')}, 0.0) AS la FROM x)
SELECT ClaimLineKey, ClaimKey,
  CAST(CASE WHEN c IS NULL OR ar IS NULL OR pr IS NULL THEN NULL ELSE la END AS DECIMAL(10,2)) AS LineAllowed,
  CAST(CASE WHEN c IS NULL OR ar IS NULL OR pr IS NULL THEN NULL
            ELSE greatest({sql.r2('la * pr')}, 0.0) END AS DECIMAL(10,2)) AS LinePaid,
  CAST(CASE WHEN c IS NULL OR ar IS NULL OR pr IS NULL THEN NULL
            ELSE greatest({sql.r2('c - la')}, 0.0) END AS DECIMAL(10,2)) AS LineAdjustment
FROM y
"""
