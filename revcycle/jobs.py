"""Job catalog: every job as a function of ``(spark, folder)``, where ``folder`` holds the raw tables as
``<table>.parquet``. Jobs read what they need lazily and return a DataFrame; nothing is collected here.

Run one from the command line with ``python -m revcycle <job> <folder>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcycle.functions import once_per_key
from revcycle.operators import claims as claims_ops
from revcycle.operators import dimensions as dims
from revcycle.operators import conform, keys, quality, remits
from revcycle.plans import (
    analytics,
    claim_build,
    denials,
    loading,
    measures,
    models,
    patients,
    receivables,
    reports,
    research,
    warehouse,
)
from revcycle.plans.common import current
from revcycle.schema import TABLES
from revcycle.session import work_dir
from revcycle.sources import csv, jdbc
from revcycle.sources.tables import Tables


# Standard reports.
def claims_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current claims per exact status spelling, with each status's percentage of all current claims."""
    return reports.claims_by_status(Tables(spark, folder).claims)


def monthly_claim_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Current claims per calendar month of service; months without claims are absent."""
    t = Tables(spark, folder)
    return reports.monthly_claim_volume(t.claims, t.calendar_days)


def claim_value_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of billed, allowed, paid and patient-share totals with the collection rate."""
    return reports.claim_value_totals(Tables(spark, folder).claims)


def claim_values_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Claim count, billed, paid and collection rate per payer key (namesakes stay separate)."""
    t = Tables(spark, folder)
    return reports.claim_values_by_payer(t.claims, t.payers)


def claim_values_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Claim count, billed, paid and mean billed per rendering provider key."""
    t = Tables(spark, folder)
    return reports.claim_values_by_provider(t.claims, t.providers)


def denial_rate(spark: SparkSession, folder: str) -> DataFrame:
    """One row: current claims, denied claims (status exactly 'Denied') and the denial percentage."""
    return reports.denial_rate(Tables(spark, folder).claims)


def denial_rate_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Denial percentage and revenue lost (billed minus paid over all the payer's claims) per payer."""
    t = Tables(spark, folder)
    return reports.denial_rate_by_payer(t.claims, t.payers)


def denial_rate_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Denial percentage per provider specialty, exact spelling."""
    t = Tables(spark, folder)
    return reports.denial_rate_by_specialty(t.claims, t.providers)


def denials_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Remittances that paid zero or carry a denial category, per (CARC, category); NULL is its own value."""
    return reports.denials_by_reason(Tables(spark, folder).payments)


def days_to_payment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row: mean, extremes and exact interpolated median and 90th percentile of stored days to payment."""
    return reports.days_to_payment_stats(Tables(spark, folder).payments)


def days_to_payment_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Payment count and mean, minimum and maximum days to payment per payer of the payment's current claim."""
    t = Tables(spark, folder)
    return reports.days_to_payment_by_payer(t.payments, t.claims, t.payers)


def payment_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Remittance count and paid total per days-to-payment bucket, in bucket order."""
    return reports.payment_aging(Tables(spark, folder).payments)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row snapshot: claims, billed, paid, unpaid, collection rate, denials and mean days to payment."""
    t = Tables(spark, folder)
    return reports.kpi_summary(t.claims, t.payments)


# Dashboard measures with their standard slices.
def measure_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Total billed, total paid and the collection rate (a ratio of sums) per slice."""
    t = Tables(spark, folder)
    return measures.measure_collections(t.claims, t.payers, t.calendar_days)


def measure_denial_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Denied claims over all claims, as a fraction, per slice."""
    t = Tables(spark, folder)
    return measures.measure_denial_rate(t.claims, t.payers, t.providers)


def measure_days_to_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stored days to payment per slice of the payment's current claim."""
    t = Tables(spark, folder)
    return measures.measure_days_to_payment(t.payments, t.claims, t.payers, t.calendar_days)


def measure_first_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted acknowledgment rows over all acknowledgment rows (999 and 277CA) per slice."""
    t = Tables(spark, folder)
    return measures.measure_first_pass_rate(t.acknowledgments, t.claims, t.payers)


# Claim pipeline.
def enrich_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Attach payer terms through the patient's primary payer and location and specialty through the provider."""
    t = Tables(spark, folder)
    return claims_ops.enrich_claims(t.claims, t.patients, t.payers, t.providers)


def submission_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Submission date per current claim: service date plus a 1-7 day lag, capped at the as-of date."""
    return claims_ops.submission_dates(current(Tables(spark, folder).claims, "ServiceDateKey"))


def classify_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle status from age, payer denial rate and per-claim scores; the first matching rule wins."""
    t = Tables(spark, folder)
    return claims_ops.classify_claims(t.claims, t.payers)


def status_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Expected status code per current claim and whether the stored code agrees."""
    return claims_ops.status_codes(Tables(spark, folder).claims)


def expand_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per service line, numbered from 1, with the claim's service date and its provider's specialty."""
    t = Tables(spark, folder)
    return claims_ops.expand_claim_lines(t.claims, t.providers)


def code_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Expand current claims into lines and pick a procedure, diagnosis, units and modifiers for each from
    its specialty's code lists."""
    t = Tables(spark, folder)
    lines = claims_ops.expand_claim_lines(t.claims, t.providers)
    return claims_ops.code_claim_lines(lines, dims.specialty_procedures(t.procedure_codes),
                                       dims.specialty_diagnoses(t.providers, t.diagnosis_codes),
                                       t.procedure_codes, t.diagnosis_codes)


def price_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Price each distinct line: base charge of its procedure times units times a per-line factor,
    rounded to cents."""
    t = Tables(spark, folder)
    return claims_ops.price_claim_lines(t.claim_lines, t.procedure_codes)


def claim_billed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of distinct line charges per current claim; a claim with no lines (or only NULL charges) gets 0.00."""
    t = Tables(spark, folder)
    return claims_ops.claim_billed_totals(t.claims, t.claim_lines)


def adjudicate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Adjudicate current claims with their payer's contract terms (other or missing types use the default)."""
    t = Tables(spark, folder)
    return claims_ops.adjudicate_claims(t.claims, t.payers)


def claim_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed-to-billed and paid-to-allowed ratios per current claim."""
    return claims_ops.claim_ratios(Tables(spark, folder).claims)


def allocate_to_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Spread claim allowed and paid amounts over distinct lines pro rata by charge; remainders stay."""
    t = Tables(spark, folder)
    return claims_ops.allocate_to_lines(t.claim_lines, t.claims)


def derive_acknowledgments(spark: SparkSession, folder: str) -> DataFrame:
    """A 999 row per current claim and a 277CA row unless it was 999-rejected, rejected only at the
    stage its status names."""
    return remits.derive_acknowledgments(Tables(spark, folder).claims)


def derive_remittances(spark: SparkSession, folder: str) -> DataFrame:
    """One remittance per current Paid, Partial Pay or Denied claim, copying its five amounts."""
    t = Tables(spark, folder)
    return remits.derive_remittances(t.claims, t.payers)


def remittance_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Denial category, CARC and RARC for denied remittances by payer-type weights; contractual codes for
    the others."""
    t = Tables(spark, folder)
    return remits.remittance_reasons(t.payments, t.claims, t.payers)


def weighted_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Payment method per distinct remittance from the EFT/CHK weights."""
    return remits.assign_payment_method(Tables(spark, folder).payments)


# Dimensions and keys.
def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the daily calendar between the first and last day of calendar_days with its holidays."""
    return dims.date_dimension_like(Tables(spark, folder).calendar_days)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense line sequence numbers 1..n in (ClaimKey, LineNumber, ClaimLineKey) order over distinct
    service lines."""
    lines = once_per_key(Tables(spark, folder).claim_lines.select("ClaimLineKey", "ClaimKey", "LineNumber"),
                         "ClaimLineKey")
    return keys.dense_keys(lines, ["ClaimKey", "LineNumber", "ClaimLineKey"], "LineSeq").select(
        "ClaimLineKey", "LineSeq")


def provider_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ID from the provider's location, DEA number only for physicians (type exactly 'MD'), and a flag on NPIs
    that belong to more than one provider. Repeated NPIs are reported, not dropped."""
    t = Tables(spark, folder)
    return dims.provider_dimension(t.providers, t.locations)


def patient_payer_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a missing primary payer from the standard mix; payers are laid out in key order and the interval
    holding ``u('payer', PatientKey)`` names the payer. Patients with a payer keep it."""
    t = Tables(spark, folder)
    return dims.patient_payer_assignment(t.patients, t.payers)


def business_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Expected claim ID ('CLM' + key zero-padded to at least 8 digits, never truncated) per current claim and
    whether the stored ID agrees."""
    return dims.business_ids(Tables(spark, folder).claims)


def specialty_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Specialty to the procedure codes whose category it may bill."""
    return dims.specialty_procedures(Tables(spark, folder).procedure_codes)


def specialty_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Specialty to the diagnosis codes of its categories. A specialty with no matching diagnosis, including one
    absent from the rules, may use every diagnosis: it is given every diagnosis category, and the bridge is then
    one equi-join on the category."""
    t = Tables(spark, folder)
    return dims.specialty_diagnoses(t.providers, t.diagnosis_codes)


# Data quality.
def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """One row per checked column and value occurring on more than one row (rows as given); NULLs skipped."""
    return quality.check_unique(Tables(spark, folder).all())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans per foreign key, 16 rows even without orphans."""
    return quality.check_foreign_keys(Tables(spark, folder).all())


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in required columns, over-long strings (in characters), malformed states and misspelled claim
    statuses, per table, column and problem with at least one offending row."""
    return quality.check_columns(Tables(spark, folder).all())


def reconcile_claim_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Non-rejected current claims whose billed total is NULL or differs from the sum of their line charges."""
    t = Tables(spark, folder)
    return quality.reconcile_claim_totals(t.claims, t.claim_lines)


def quarantine_invalid_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Split current claims into a loadable table and a quarantine with one row per reason, both written to
    the work area; returns the quarantine."""
    t = Tables(spark, folder)
    out = work_dir(spark, "quarantine")
    return quality.quarantine_invalid_claims(t.claims, t.patients, t.providers, t.payers,
                                             f"{out}/valid_claims", f"{out}/quarantined_claims")


def data_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of every check: one row per check and table with findings, Passed false. No rows means the data
    passes. Use :func:`enforce` to fail a run on any finding."""
    return quality.data_quality_gate(Tables(spark, folder).all())


# Warehouse loading and layout.
def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and order columns by name to the table's declared schema and drop working columns."""
    return conform.conform_table(Tables(spark, folder).claims, "claims")


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, idempotent full refresh of the eleven warehouse tables into the work area; one row per
    table with rows read, rows written and violations."""
    return warehouse.load_warehouse(spark, Tables(spark, folder).all(), work_dir(spark, "warehouse"))


def load_warehouse_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The same refresh from a folder of headed CSV files, one file or folder named after each table. The warehouse
    goes to ``root``, or to the work area."""
    return warehouse.load_warehouse(spark, _csv_tables(spark, folder), root or work_dir(spark, "warehouse"))


def load_valid_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the rows of a folder of headed CSV files that fit the warehouse's schema, and keep the others apart with the
    reasons; one row per table with rows read, rejected and loaded."""
    return loading.load_valid_rows(spark, _csv_tables(spark, folder), root or work_dir(spark, "warehouse"))


def _csv_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: csv.read_table_csv(spark, folder, name) for name in TABLES}


def export_warehouse_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write every table as a headed CSV folder named after it; one row per table with the rows written."""
    return csv.export_tables_csv(spark, Tables(spark, folder).all(), work_dir(spark, "csv"))


def clustered_fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facts clustered for their common filters (claims by service month, child facts bucketed
    by claim) and report current claims stored per month."""
    return warehouse.clustered_fact_layout(Tables(spark, folder).all(), work_dir(spark, "clustered"))


def warehouse_jdbc_export(spark: SparkSession, folder: str) -> DataFrame:
    """Current claims into an embedded Derby database created for this run in the work area (no server is
    started); pass any JDBC URL to :func:`revcycle.sources.jdbc.write_jdbc` to target a real database."""
    cur = current(Tables(spark, folder).claims, *(c for c in TABLES["claims"].names if c != "ClaimKey"))
    folder_path = work_dir(spark, "jdbc").removeprefix("file:")
    url = f"jdbc:derby:{folder_path}/claims_db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.write_jdbc(cur, url, "CURRENT_CLAIMS", batch_size=5000, num_partitions=4, properties=props)
    back = jdbc.read_jdbc(spark, url, "CURRENT_CLAIMS", properties=props)
    return back.select("ClaimKey", "ClaimStatus", "TotalBilledAmount", "TotalPaidAmount")


def warehouse_database_load(spark: SparkSession, folder: str) -> DataFrame:
    """All eleven tables into a relational database with its keys in force, and each claim read back with its related
    rows. The database is an embedded one in the work area (no server is started); :func:`revcycle.sources.jdbc.replace_tables`
    takes the address of any other."""
    area = work_dir(spark, "database")
    screened = loading.screen_tables(Tables(spark, folder).all(), f"{area}/screened")
    url, props = f"jdbc:derby:{area.removeprefix('file:')}/warehouse;create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.replace_tables({name: loading.loadable(df) for name, df in screened.items()}, url, properties=props)
    return loading.related_rows(jdbc.read_tables(spark, url, properties=props))


# Analytics.
def payer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per payer: volume, collections, denial percentage, first-pass rate and payment speed."""
    t = Tables(spark, folder)
    return analytics.payer_scorecard(t.claims, t.payments, t.acknowledgments, t.payers)


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Billed and paid per payer category and service month, with year-to-date running totals per category."""
    t = Tables(spark, folder)
    return analytics.monthly_revenue_trend(t.claims, t.payers)


def denial_rollup_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Denial counts by payer category and specialty with every subtotal and a grand total."""
    t = Tables(spark, folder)
    return analytics.denial_rollup_cube(t.claims, t.payers, t.providers)


def top_denial_reasons_per_payer(spark: SparkSession, folder: str) -> DataFrame:
    """The ``top`` most frequent denial categories per payer (ties by category), ranked without gaps."""
    t = Tables(spark, folder)
    return analytics.top_denial_reasons_per_payer(t.payments, t.claims)


def claim_lifecycle_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current claim: submission, first 999 and 277CA acknowledgment dates, first payment date and the
    days between. Both child facts are aggregated per claim on their ``ClaimKey`` partitioning, so the joins back
    to the claims need no further shuffle."""
    t = Tables(spark, folder)
    return analytics.claim_lifecycle_timeline(t.claims, t.acknowledgments, t.payments)


def open_claim_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts-receivable aging of open claims: pending ones, and settled ones without any remittance, by days
    since submission."""
    t = Tables(spark, folder)
    return analytics.open_claim_aging(t.claims, t.payments)


def provider_rvu_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Work RVUs (RVU times units), lines, units and charges per provider and service month of the line."""
    t = Tables(spark, folder)
    return analytics.provider_rvu_productivity(t.claim_lines, t.claims, t.procedure_codes, t.providers)


def procedure_mix_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and charges per specialty and procedure category with each category's share of the specialty's lines;
    a missing claim, provider or code reads 'unknown'."""
    t = Tables(spark, folder)
    return analytics.procedure_mix_by_specialty(t.claim_lines, t.claims, t.providers, t.procedure_codes)


def payer_mix_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each clinic's current claims by payer category ('unknown' for a missing payer)."""
    t = Tables(spark, folder)
    return analytics.payer_mix_by_location(t.claims, t.payers, t.locations)


def patient_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, billed total, first and last service date and distinct providers per patient with claims."""
    return analytics.patient_utilization(Tables(spark, folder).claims)


def acknowledgment_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected acknowledgments per month, transaction type and reason code, with that month and type's rejection
    rate. One aggregate per grain; the totals join back on (month, type)."""
    return analytics.acknowledgment_rejection_summary(Tables(spark, folder).acknowledgments)


def submission_lag_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Days from service to submission per clinic, with claims filed more than ``late_days`` late and how many of
    those were denied."""
    t = Tables(spark, folder)
    return analytics.submission_lag_by_location(t.claims, t.locations)


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Electronic versus check remittances per payer: counts, paid amounts, mean days and share of the payer's
    matched remittances."""
    t = Tables(spark, folder)
    return analytics.payment_method_mix(t.payments, t.claims)


def claim_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every mismatch between remittances and claims: a settled claim without payment, a payment without a claim, a
    payment for a claim in another status, and a paid amount that differs from the claim's."""
    t = Tables(spark, folder)
    return analytics.claim_payment_reconciliation(t.claims, t.payments)


def duplicate_claim_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of two or more different current claims for one patient, provider and service date."""
    return analytics.duplicate_claim_detection(Tables(spark, folder).claims)


def line_allocation_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-rejected claim with lines, the cents by which its lines' allowed and paid amounts differ from the
    claim totals; zero drift is listed too."""
    t = Tables(spark, folder)
    return analytics.line_allocation_drift(t.claims, t.claim_lines)


def days_to_payment_percentiles_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated median and 90th percentile of days to payment per payer (value-count maps aggregate
    partially on each executor, so a large payer is not gathered into one task)."""
    t = Tables(spark, folder)
    return analytics.days_to_payment_percentiles_by_payer(t.payments, t.claims)


def claim_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible audit sample: claims whose ``u('audit', ClaimKey)`` falls below ``fraction``, plus every
    claim billed above ``high_value``. The draw depends on the key only, never on partitioning or the run."""
    return analytics.claim_audit_sample(Tables(spark, folder).claims)


def patient_payer_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Claims billed to a payer other than the patient's primary payer, or for a patient without a payer or without
    a patient row, per claim payer and kind."""
    t = Tables(spark, folder)
    return analytics.patient_payer_coverage_gaps(t.claims, t.patients)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledgment and remittance rows that arrived more than ``late_days`` after their event date, per table
    and event month."""
    t = Tables(spark, folder)
    return analytics.late_arrival_report(t.acknowledgments, t.payments)


def denial_rate_by_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Denial percentage of the current claims containing each procedure code (a claim counts once per code)."""
    t = Tables(spark, folder)
    return analytics.denial_rate_by_procedure(t.claims, t.claim_lines, t.procedure_codes)


def approx_distinct_patients_by_payer_month(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and an estimate of distinct patients per payer and service month from HyperLogLog++ sketches, which
    merge map-side, so no patient list is ever shuffled or held per group."""
    return analytics.approx_distinct_patients_by_payer_month(Tables(spark, folder).claims)


def approx_days_to_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to payment per payer category, each an observed value
    whose rank is within n/``accuracy`` of the exact rank (mergeable quantile summaries)."""
    t = Tables(spark, folder)
    return analytics.approx_days_to_payment_quantiles(t.payments, t.claims, t.payers)


def approx_top_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """The ``top`` most frequent procedure codes with estimated line counts."""
    return analytics.approx_top_procedures(Tables(spark, folder).claim_lines)


# Models.
def denial_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression on claims submitted before ``train_before`` and score the later ones."""
    t = Tables(spark, folder)
    return models.denial_risk_model(t.claims, t.claim_lines, t.patients, t.providers, t.payers,
                                    t.procedure_codes)


def days_to_payment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict days to payment for remittances of claims submitted on or after ``train_before``."""
    t = Tables(spark, folder)
    return models.days_to_payment_model(t.payments, t.claims, t.payers, t.providers)


# Whole-build and refresh runs.
def build_claim_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build adjudicated claims, priced lines, acknowledgments and remittances from encounters and
    dimensions in one run; one row per table written."""
    t = Tables(spark, folder)
    return claim_build.build_claim_facts(t.claims, t.patients, t.providers, t.payers, t.procedure_codes,
                                         t.diagnosis_codes, work_dir(spark, "claim-build"))


def nightly_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and store the thirteen standard reports (the last is the KPI snapshot); one row per
    report."""
    return claim_build.nightly_report_refresh(spark, Tables(spark, folder).all(), work_dir(spark, "reports"))


def claim_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How claims move between statuses from one exported version to the next, per payer category."""
    t = Tables(spark, folder)
    return analytics.claim_status_transitions(t.claims, t.payers)


def clean_claim_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current claims accepted at both acknowledgment stages, per clinic and service month."""
    t = Tables(spark, folder)
    return analytics.clean_claim_rate(t.claims, t.acknowledgments, t.locations)


def payer_contract_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer, adjudicated claims whose allowed-to-billed ratio falls outside the contracted range of the
    payer's type (widened by ``tolerance`` for cents rounding), with the observed ratio range."""
    t = Tables(spark, folder)
    return analytics.payer_contract_variance(t.claims, t.payers)


def denial_trend_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly denials per payer type and denial category with the change from the previous month."""
    t = Tables(spark, folder)
    return analytics.denial_trend_by_category(t.payments, t.claims, t.payers)


# Receivables, denials and research.
def receivables_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly receivables ledger per payer category, from opening to closing balance."""
    t = Tables(spark, folder)
    return receivables.receivables_rollforward(t.claims, t.payments, t.payers)


def expected_payment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """What each service month has been paid and what it is expected to be paid in the end."""
    t = Tables(spark, folder)
    return receivables.expected_payment_forecast(t.payments, t.claims)


def patient_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bills to patients for the share that their payers left to them."""
    t = Tables(spark, folder)
    return patients.patient_statements(t.payments, t.claims, t.patients)


def provider_referral_network(spark: SparkSession, folder: str) -> DataFrame:
    """Who sees a patient within 30 days after whom."""
    t = Tables(spark, folder)
    return patients.provider_referral_network(t.claims, t.providers)


def denial_driver_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of claim attributes that are denied far more often than usual."""
    t = Tables(spark, folder)
    return denials.denial_driver_patterns(t.claims, t.claim_lines, t.providers, t.procedure_codes)


def denial_appeal_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Denied claims whose denial category is usually overturned, highest billed amount first."""
    t = Tables(spark, folder)
    return denials.denial_appeal_candidates(t.claims, t.payments)


def rejected_claim_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected claims to correct and send again, with the shortest reason text that came with each code."""
    t = Tables(spark, folder)
    return denials.rejected_claim_worklist(t.claims, t.acknowledgments, t.claim_lines, denials.observed_reason_texts(t.acknowledgments))


def deidentified_claims_extract(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Service lines without protected health information. Pass a ``secret`` to get the same patient and claim tokens again."""
    t = Tables(spark, folder)
    return research.deidentified_claims_extract(t.claim_lines, t.claims, t.patients, t.providers, t.payers, t.procedure_codes, t.diagnosis_codes, secret)
