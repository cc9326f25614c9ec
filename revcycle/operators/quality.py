"""Data-quality checks over the raw tables. Each returns a DataFrame of findings; an empty result means the
check passes. The checks read each table in one pass: findings are counted with conditional aggregates or by
aggregating a key before any join, so a hot key is collapsed map-side and never shuffled row by row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle import rules
from revcycle.functions import bounded_broadcast, literal_table
from revcycle.functions import sqltext as sql
from revcycle.operators.claims import billed_totals_for
from revcycle.plans.common import current
from revcycle.schema import LOAD_ORDER, TABLES


class DataQualityError(RuntimeError):
    """Raised when a quality gate finds violations."""


def _spark(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def unique_columns() -> list[tuple[str, str]]:
    """(table, column) pairs that must be unique: every primary key, ClaimID and ProviderNPI."""
    out = []
    for t in LOAD_ORDER:
        out.append((t.name, t.key[0]))
        out.extend((t.name, c) for c in t.unique)
    return out


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per checked column and value occurring on more than one row (rows as given); NULLs skipped.

    Each table is read once: its checked columns are unpivoted to (column, value as text) and all tables are
    counted in one aggregate, which combines repeats map-side before the shuffle."""
    per_table: dict[str, list[str]] = {}
    for table, column in unique_columns():
        if table in tables:
            per_table.setdefault(table, []).append(column)
    if not per_table:
        return literal_table(_spark(tables), [], "TableName string, ColumnName string, Value string, "
                                                 "Occurrences bigint")
    parts = []
    for table, columns in per_table.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("ColumnName"), F.col(c).cast("string").alias("Value"))
                                    for c in columns])).alias("p")
        parts.append(tables[table].select(pairs).select(F.lit(table).alias("TableName"), "p.*"))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    return (values.filter(F.col("Value").isNotNull()).groupBy("TableName", "ColumnName", "Value")
            .agg(F.count(F.lit(1)).alias("Occurrences")).filter("Occurrences > 1"))


def foreign_keys() -> list[tuple[str, str, str, str]]:
    """(child table, child column, parent table, parent column) for the sixteen foreign keys."""
    return [(t.name, col, parent, pcol) for t in LOAD_ORDER for col, parent, pcol in t.foreign_keys]


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphans per foreign key, 16 rows even without orphans.

    Each child table is read once: its key columns are unpivoted and counted per value (so repeated and hot
    values collapse before the shuffle), then anti-joined with the union of all parent keys on (parent, value)."""
    spark = _spark(tables)
    fks = [fk for fk in foreign_keys() if fk[0] in tables and fk[2] in tables]
    if not fks:
        return literal_table(spark, [], "ChildTable string, ChildColumn string, ParentTable string, "
                                         "OrphanRows bigint, OrphanValues bigint")
    child_parts = []
    for child in dict.fromkeys(fk[0] for fk in fks):
        mine = [fk for fk in fks if fk[0] == child]
        stacked = tables[child].select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("ChildColumn"), F.lit(parent).alias("ParentTable"),
                     F.col(col).cast("bigint").alias("Value")) for _, col, parent, _ in mine])).alias("s"))
        child_parts.append(stacked.select(F.lit(child).alias("ChildTable"), "s.*")
                           .filter(F.col("Value").isNotNull())
                           .groupBy("ChildTable", "ChildColumn", "ParentTable", "Value")
                           .agg(F.count(F.lit(1)).alias("n")))
    children = child_parts[0]
    for p in child_parts[1:]:
        children = children.unionByName(p)
    parent_parts = []
    for parent, pcol in dict.fromkeys((fk[2], fk[3]) for fk in fks):
        parent_parts.append(tables[parent].select(F.lit(parent).alias("ParentTable"),
                                                  F.col(pcol).cast("bigint").alias("Value")).distinct())
    parents = parent_parts[0]
    for p in parent_parts[1:]:
        parents = parents.unionByName(p)
    orphans = (children.join(parents, ["ParentTable", "Value"], "left_anti")
               .groupBy("ChildTable", "ChildColumn", "ParentTable")
               .agg(F.sum("n").alias("OrphanRows"), F.count(F.lit(1)).alias("OrphanValues")))
    catalog = literal_table(spark, [(c, col, p) for c, col, p, _ in fks],
                                    "ChildTable string, ChildColumn string, ParentTable string")
    return F.broadcast(catalog).join(orphans, ["ChildTable", "ChildColumn", "ParentTable"], "left").select(
        "ChildTable", "ChildColumn", "ParentTable",
        F.coalesce(F.col("OrphanRows"), F.lit(0)).cast("bigint").alias("OrphanRows"),
        F.coalesce(F.col("OrphanValues"), F.lit(0)).cast("bigint").alias("OrphanValues"))


_STATE_PATTERN = "^[A-Z]{2}$"


def column_problems(table: str, df: DataFrame,
                    kinds=("null", "too_long", "bad_state", "bad_status", "bad_type")) -> DataFrame:
    """Violations per column and problem for one table in a single aggregate pass.

    ``bad_type`` applies to columns that arrive as text (a raw CSV read) but are declared otherwise: a value
    that is present but does not parse as the declared type. Run this before conforming, because a conforming
    cast raises on exactly those values."""
    spec = TABLES[table]
    checks = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        col = F.col(c.name)
        if "null" in kinds and c.required:
            checks.append((c.name, "null", col.isNull()))
        if "too_long" in kinds and c.max_len and isinstance(df.schema[c.name].dataType, T.StringType):
            checks.append((c.name, "too_long", F.char_length(col) > c.max_len))
        if "bad_state" in kinds and c.name == "State":
            checks.append((c.name, "bad_state", ~col.rlike(_STATE_PATTERN)))
        if "bad_status" in kinds and table == "claims" and c.name == "ClaimStatus":
            checks.append((c.name, "bad_status", ~col.isin(*rules.STATUS_CODES)))
        if ("bad_type" in kinds and isinstance(df.schema[c.name].dataType, T.StringType)
                and not isinstance(c.dtype, T.StringType)):
            parsed = (col.try_cast("tinyint").cast("boolean") if isinstance(c.dtype, T.BooleanType)
                      else col.try_cast(c.dtype))
            checks.append((c.name, "bad_type", col.isNotNull() & (col != "") & parsed.isNull()))
    if "null" in kinds:
        for extra in ("ReceivedAt",):
            if extra in df.columns and extra not in spec.names:
                checks.append((extra, "null", F.col(extra).isNull()))
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    counts = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("ColumnName"), F.lit(problem).alias("Problem"),
                                        F.col(f"c{i}").alias("Violations"))
                               for i, (name, problem, _) in enumerate(checks)])).alias("r")
    return counts.select(rows).select(F.lit(table).alias("TableName"), "r.*").filter("Violations > 0")


def check_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs in required columns, over-long strings (in characters), malformed states and misspelled claim
    statuses, per table, column and problem with at least one offending row."""
    parts = [column_problems(name, df) for name, df in tables.items() if name in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_claim_totals(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Non-rejected current claims whose billed total is NULL or differs from the sum of their line charges."""
    cur = billed_totals_for(current(claims, "ClaimStatus", "TotalBilledAmount"), claim_lines)
    x = cur.filter(
        ~F.coalesce(F.col("ClaimStatus").isin(*rules.REJECTED_STATUSES), F.lit(False)))
    return x.filter(F.col("TotalBilledAmount").isNull() | (F.col("TotalBilledAmount") != F.col("LinesBilled"))).select(
        "ClaimKey", F.col("TotalBilledAmount").alias("ClaimBilled"), F.col("LinesBilled").alias("LinesTotal"),
        (F.col("TotalBilledAmount") - F.col("LinesBilled")).alias("Difference"))


def claim_problems(claims: DataFrame, patients: DataFrame, providers: DataFrame, payers: DataFrame) -> DataFrame:
    """Current claims with an array of reasons they cannot be loaded (empty when valid)."""
    cur = current_claims_all(claims)
    pat = patients.select(F.col("PatientKey").alias("_pk"), F.lit(True).alias("_has_patient")).dropDuplicates(["_pk"])
    prov = providers.select(F.col("ProviderKey").alias("_prk"), F.lit(True).alias("_has_provider")).dropDuplicates(
        ["_prk"])
    pay = bounded_broadcast(payers.select(F.col("PayerKey").alias("_pyk"), F.lit(True).alias("_has_payer"))
                            .dropDuplicates(["_pyk"]))
    x = (cur.join(pat, cur.PatientKey == pat._pk, "left").join(prov, cur.ProviderKey == prov._prk, "left")
         .join(pay, cur.PayerKey == pay._pyk, "left"))
    st = F.col("ClaimStatus")
    pairs = []
    for k, v in rules.STATUS_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    expected = F.try_element_at(F.create_map(*pairs), st)
    reasons = F.array(
        F.when(expected.isNull(), F.lit("bad_status")),
        F.when(expected.isNotNull() & ~expected.eqNullSafe(F.col("ClaimStatusCode")), F.lit("code_mismatch")),
        F.when(F.col("_has_patient").isNull(), F.lit("missing_patient")),
        F.when(F.col("_has_provider").isNull(), F.lit("missing_provider")),
        F.when(F.col("_has_payer").isNull(), F.lit("missing_payer")),
        F.when(F.col("TotalBilledAmount").isNull() | F.col("TotalAllowedAmount").isNull(), F.lit("null_amount")),
    )
    return x.withColumn("_reasons", F.array_compact(reasons)).drop(
        "_pk", "_prk", "_pyk", "_has_patient", "_has_provider", "_has_payer")


def current_claims_all(claims: DataFrame) -> DataFrame:
    """Current claims with every column."""
    return current(claims, *[c for c in claims.columns if c != "ClaimKey"])


def split_claims(problems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid claims, quarantine rows of ClaimKey and Reason) from :func:`claim_problems`."""
    valid = problems.filter(F.size("_reasons") == 0).drop("_reasons")
    quarantine = problems.select("ClaimKey", F.explode("_reasons").alias("Reason"))
    return valid, quarantine


def quarantine_invalid_claims(claims: DataFrame, patients: DataFrame, providers: DataFrame, payers: DataFrame,
                              valid_path: str, quarantine_path: str) -> DataFrame:
    """Write loadable current claims to ``valid_path`` and quarantined ones, one row per reason, to
    ``quarantine_path``; return the quarantine as read back.

    The flagged claims are checkpointed once (lineage cut in the shared checkpoint folder), so both writes read
    the same materialized rows instead of recomputing joins."""
    flagged = claim_problems(claims, patients, providers, payers).checkpoint(eager=True)
    valid, quarantine = split_claims(flagged)
    valid.write.mode("overwrite").parquet(valid_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return flagged.sparkSession.read.parquet(quarantine_path)


def data_quality_gate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summary of every check: one row per check and table with findings, Passed false. No rows means the data
    passes. Use :func:`enforce` to fail a run on any finding."""
    u = check_unique(tables).groupBy("TableName").agg(F.sum("Occurrences").alias("Findings")).select(
        F.lit("unique").alias("CheckName"), "TableName", "Findings")
    fk = check_foreign_keys(tables).groupBy(F.col("ChildTable").alias("TableName")).agg(
        F.sum("OrphanRows").alias("Findings")).select(F.lit("foreign_key").alias("CheckName"), "TableName",
                                                      "Findings")
    cols = check_columns(tables).groupBy("TableName").agg(F.sum("Violations").alias("Findings")).select(
        F.lit("columns").alias("CheckName"), "TableName", "Findings")
    parts = [u, fk, cols]
    if "claims" in tables and "claim_lines" in tables:
        rec = reconcile_claim_totals(tables["claims"], tables["claim_lines"]).agg(
            F.count(F.lit(1)).alias("Findings")).select(F.lit("claim_totals").alias("CheckName"),
                                                         F.lit("claims").alias("TableName"), "Findings")
        parts.append(rec)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter("Findings > 0").select("CheckName", "TableName", F.col("Findings").cast("bigint"),
                                             F.lit(False).alias("Passed"))


def enforce(summary: DataFrame) -> None:
    """Raise :class:`DataQualityError` when a gate summary has any row. The summary holds at most one row per
    check and table, so collecting it is bounded."""
    failing = summary.collect()
    if failing:
        detail = ", ".join(f"{r.CheckName}:{r.TableName}={r.Findings}" for r in failing)
        raise DataQualityError(f"data-quality checks failed: {detail}")


# Reconciliation stated in DuckDB SQL over the raw tables, as its test.
RECONCILE_CLAIM_TOTALS_SQL = f"""
WITH l AS (SELECT ClaimKey, sum(ChargeAmount) AS s FROM {sql.once('claim_lines', 'ClaimLineKey')} GROUP BY ClaimKey),
x AS (SELECT c.ClaimKey, c.TotalBilledAmount AS ClaimBilled, coalesce(l.s, 0) AS LinesTotal
      FROM {sql.CURRENT_CLAIMS} c LEFT JOIN l ON c.ClaimKey = l.ClaimKey
      WHERE c.ClaimStatus IS NULL OR c.ClaimStatus NOT IN ('277CA Rejected', '999 Rejected'))
SELECT ClaimKey, ClaimBilled, LinesTotal, ClaimBilled - LinesTotal AS Difference
FROM x WHERE ClaimBilled IS NULL OR ClaimBilled <> LinesTotal
"""

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TableName, '{c}' AS ColumnName, CAST({c} AS VARCHAR) AS Value, count(*) AS Occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in unique_columns())

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS ChildTable, '{col}' AS ChildColumn, '{p}' AS ParentTable, count(*) AS OrphanRows, "
    f"count(DISTINCT x.{col}) AS OrphanValues FROM {c} x WHERE x.{col} IS NOT NULL "
    f"AND x.{col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)" for c, col, p, pcol in foreign_keys())


def _column_checks_sql() -> list[str]:
    parts = []
    for t in LOAD_ORDER:
        cols = list(t.columns)
        for c in cols:
            checks = []
            if c.required:
                checks.append(("null", f"{c.name} IS NULL"))
            if c.max_len:
                checks.append(("too_long", f"length({c.name}) > {c.max_len}"))
            if c.name == "State":
                checks.append(("bad_state", f"NOT regexp_matches({c.name}, '^[A-Z]{{2}}$')"))
            if t.name == "claims" and c.name == "ClaimStatus":
                statuses = ", ".join(f"'{s}'" for s in rules.STATUS_CODES)
                checks.append(("bad_status", f"{c.name} NOT IN ({statuses})"))
            for problem, cond in checks:
                parts.append(f"SELECT '{t.name}' AS TableName, '{c.name}' AS ColumnName, '{problem}' AS Problem, "
                             f"count(*) FILTER (WHERE {cond}) AS Violations FROM {t.name}")
    return parts


# Column problems in DuckDB SQL over the raw tables, as a test.
CHECK_COLUMNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(_column_checks_sql()) + ") WHERE Violations > 0"

QUARANTINE_INVALID_CLAIMS_SQL = f"""
WITH c AS {sql.CURRENT_CLAIMS},
r AS (
  SELECT ClaimKey, 'bad_status' AS Reason FROM c
  WHERE ClaimStatus IS NULL OR ClaimStatus NOT IN ('Paid', 'Partial Pay', 'Denied', 'Pending', '277CA Rejected',
                                                  '999 Rejected')
  UNION ALL
  SELECT ClaimKey, 'code_mismatch' FROM c WHERE ClaimStatus IN ('Paid', 'Partial Pay', 'Denied', 'Pending',
                                                                 '277CA Rejected', '999 Rejected')
    AND ClaimStatusCode IS DISTINCT FROM CASE ClaimStatus WHEN 'Paid' THEN '1' WHEN 'Partial Pay' THEN '2'
        WHEN 'Denied' THEN '4' WHEN 'Pending' THEN '19' WHEN '277CA Rejected' THEN 'A7' ELSE 'R' END
  UNION ALL
  SELECT ClaimKey, 'missing_patient' FROM c WHERE PatientKey NOT IN (SELECT PatientKey FROM patients)
  UNION ALL
  SELECT ClaimKey, 'missing_provider' FROM c WHERE ProviderKey NOT IN (SELECT ProviderKey FROM providers)
  UNION ALL
  SELECT ClaimKey, 'missing_payer' FROM c WHERE PayerKey NOT IN (SELECT PayerKey FROM payers)
  UNION ALL
  SELECT ClaimKey, 'null_amount' FROM c WHERE TotalBilledAmount IS NULL OR TotalAllowedAmount IS NULL)
SELECT * FROM r
"""

DATA_QUALITY_GATE_SQL = f"""
WITH u AS ({CHECK_UNIQUE_SQL}), f AS ({CHECK_FOREIGN_KEYS_SQL}), c AS ({CHECK_COLUMNS_SQL}),
t AS ({RECONCILE_CLAIM_TOTALS_SQL}),
s AS (SELECT 'unique' AS CheckName, TableName, sum(Occurrences) AS Findings FROM u GROUP BY 2
      UNION ALL SELECT 'foreign_key', ChildTable, sum(OrphanRows) FROM f GROUP BY 2
      UNION ALL SELECT 'columns', TableName, sum(Violations) FROM c GROUP BY 2
      UNION ALL SELECT 'claim_totals', 'claims', count(*) FROM t)
SELECT CheckName, TableName, CAST(Findings AS BIGINT) AS Findings, false AS Passed FROM s WHERE Findings > 0
"""
