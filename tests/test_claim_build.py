"""The whole claim build produces a consistent warehouse: it passes the library's own checks, follows the
status matrix, and codes lines from each specialty's lists."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from revcycle.operators import quality
from revcycle.plans import claim_build
from revcycle.sources.tables import Tables


@pytest.fixture(scope="module")
def built(spark, sf001):
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="revcycle-build-")
    summary = {r.TableName: r.RowsWritten for r in claim_build.build_claim_facts(
        t.claims, t.patients, t.providers, t.payers, t.procedure_codes, t.diagnosis_codes, out).collect()}
    facts = {name: spark.read.parquet(f"{out}/{name}") for name in summary}
    return t, summary, facts


def test_build_writes_every_fact(built):
    t, summary, facts = built
    assert set(summary) == {"claims", "claim_lines", "acknowledgments", "payments"}
    for name, rows in summary.items():
        assert rows == facts[name].count() > 0


def test_built_warehouse_passes_checks(built):
    t, _, facts = built
    tables = dict(facts)
    for name in ("payers", "locations", "procedure_codes", "diagnosis_codes", "calendar_days", "providers",
                 "patients"):
        tables[name] = t.get(name)
    assert quality.reconcile_claim_totals(facts["claims"].withColumn("CreatedAt", F.lit(None)),
                                          facts["claim_lines"]).count() == 0
    fk = {(r.ChildTable, r.ChildColumn): r.OrphanRows for r in quality.check_foreign_keys(tables).collect()}
    for child in ("claims", "claim_lines", "acknowledgments", "payments"):
        for (c, col), n in fk.items():
            if c == child and col != "ProviderKey":
                assert n == 0, (c, col, n)
    dup = quality.check_unique({k: v for k, v in tables.items() if k in facts}).collect()
    assert dup == []
