"""Sources and sinks: CSV round trips, conforming, warehouse refresh, clustered layout and JDBC export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from revcycle import jobs
from revcycle.__main__ import main
from revcycle.operators.conform import conform_table
from revcycle.plans.common import bucket_count
from revcycle.schema import LOAD_ORDER
from revcycle.sources import csv
from revcycle.sources.tables import Tables
from tests.conftest import  rowset


def test_csv_round_trip_keeps_awkward_text(spark):
    folder = tempfile.mkdtemp(prefix="revcycle-csv-")
    rows = [(1, "00192", "Smith, \"Jr\"", "Añez ", True, dt.date(2024, 1, 2), Decimal("1.50")),
            (2, "001", None, "  x", False, None, None)]
    df = spark.createDataFrame(rows, "PayerKey bigint, PayerID string, PayerName string, PayerType string, "
                                     "flag boolean, d date, amt decimal(12,2)")
    assert csv.write_table_csv(df, folder, "t") == 2
    back = csv.read_table_csv(spark, folder, "t", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    text = spark.read.text(f"{folder}/t").collect()
    assert any(",1," in r.value or r.value.endswith(",1") or ",1," in r.value for r in text)


def test_csv_import_fails_on_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="revcycle-csv-")
    spark.createDataFrame([("x", "1")], "ClaimKey string, ClaimID string").write.options(header=True).csv(
        f"{folder}/claims")
    try:
        csv.import_claims_csv(spark, folder).collect()
        raise AssertionError("expected a failure")
    except Exception as e:
        assert "missing columns" in str(e) or "CAST" in str(e).upper()


def test_export_counts_equal_rows(spark, sf001):
    out = {r.TableName: r.RowsWritten for r in jobs.export_warehouse_csv(spark, sf001).collect()}
    t = Tables(spark, sf001)
    assert out["claims"] == t.claims.count() and out["payments"] == t.payments.count() and len(out) == 11


def test_conform_table_casts_orders_and_defaults(spark):
    df = spark.createDataFrame([(5, "CLM00000005", "Paid", "x")], "ClaimKey int, ClaimID string, ClaimStatus string, "
                                                                   "junk string")
    out = conform_table(df, "claims", load_time=F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    r = out.collect()[0]
    assert out.columns[0] == "ClaimKey" and "junk" not in out.columns and out.columns[-1] == "CreatedAt"
    assert r.TransactionType == "837P" and r.ClaimKey == 5 and dict(out.dtypes)["ClaimKey"] == "bigint"


def test_load_refused_on_dirty_tables(spark, odd):
    rows = {r.TableName: r for r in jobs.load_warehouse(spark, odd).collect()}
    assert len(rows) == 11
    assert all(r.RowsWritten == 0 for r in rows.values())
    assert rows["providers"].Violations > 0


def test_nightly_refresh_stores_the_reports(spark, odd):
    from revcycle.plans import claim_build, reports
    t = Tables(spark, odd)
    out = tempfile.mkdtemp(prefix="revcycle-refresh-")
    summary = {r.ReportName: r.Rows for r in claim_build.nightly_report_refresh(spark, t.all(), out, buckets=4).collect()}
    assert set(summary) == set(claim_build.STANDARD_REPORTS)
    for name, direct in (("claims_by_status", reports.claims_by_status(t.claims)),
                         ("days_to_payment_by_payer", reports.days_to_payment_by_payer(t.payments, t.claims, t.payers)),
                         ("kpi_summary", reports.kpi_summary(t.claims, t.payments))):
        stored = spark.read.parquet(f"{out}/{name}")
        assert rowset(stored.collect()) == rowset(direct.collect())
        assert summary[name] == stored.count()


def test_csv_markers_become_null_and_flags_booleans(spark):
    folder = tempfile.mkdtemp(prefix="revcycle-csv-")
    os.makedirs(f"{folder}/calendar_days")
    # Invented rows in the CSV dialect the importer accepts, with NULL markers and 0/1 flags.
    with open(f"{folder}/calendar_days/part-0.csv", "w") as fh:
        fh.write("IsHoliday,DateKey,FullDate,Year,Quarter,Month,MonthName,Day,DayName,WeekOfYear,IsWeekend\n")
        fh.write("1,20240101,2024-01-01,2024,1,1,January,1,Monday,1,0\n")
        fh.write("0,NA,NaT,NaN,1,1,January,2,Tuesday,1,1\n")
    rows = sorted(csv.read_table_csv(spark, folder, "calendar_days").collect(), key=lambda r: r.Day)
    assert rows[0].DateKey == 20240101 and rows[0].IsHoliday is True and rows[0].IsWeekend is False
    assert rows[1].DateKey is None and rows[1].FullDate is None and rows[1].Year is None and rows[1].IsWeekend is True


def test_csv_keeps_line_breaks_quotes_and_microseconds(spark):
    import datetime as dt
    import tempfile

    from revcycle.schema import TABLES
    from revcycle.sources.csv import read_table_csv, write_table_csv
    row = {c.name: None for c in TABLES["claims"].columns} | {
        "ClaimKey": 1, "ClaimID": 'a "quoted", \n broken\nline', "ReferralNumber": "", "CreatedAt": dt.datetime(2025, 1, 2, 3, 4, 5, 678901)}
    df = spark.createDataFrame([tuple(row.values()), tuple((row | {"ClaimKey": 2}).values())], TABLES["claims"].struct)
    folder = tempfile.mkdtemp(prefix="revcycle-csv-")
    assert write_table_csv(df, folder, "claims") == 2
    assert sorted(map(tuple, read_table_csv(spark, folder, "claims").collect())) == sorted(map(tuple, df.collect()))


def _clean(t: Tables) -> dict:
    """The tables without rows that a load refuses: one row per key, no orphans, no missing required values."""
    out = {}
    for spec in LOAD_ORDER:
        df = t.get(spec.name).na.drop(subset=[c.name for c in spec.columns if c.required])
        for column in (spec.key[0], *spec.unique):
            df = df.dropDuplicates([column])
        for column, parent, key in spec.foreign_keys:
            keys = out[parent].select(F.col(key).alias("_key"))
            df = df.join(keys, F.col(column) == F.col("_key"), "left").filter(
                f"{column} IS NULL OR _key IS NOT NULL").drop("_key")
        out[spec.name] = df.select(*spec.names).checkpoint()
    return out


def test_csv_folder_loads_into_the_warehouse(spark, sf001, capsys):
    tables = _clean(Tables(spark, sf001))
    folder, root = tempfile.mkdtemp(prefix="revcycle-csv-"), tempfile.mkdtemp(prefix="revcycle-wh-")
    csv.export_tables_csv(spark, tables, folder)
    assert main(["load_warehouse_csv", folder, "--target", root]) == 0
    assert "Violations" in capsys.readouterr().out
    for spec in LOAD_ORDER:
        stored = spark.table(spec.warehouse_name)
        assert stored.count() == tables[spec.name].count() > 0, spec.name
        assert stored.exceptAll(tables[spec.name]).isEmpty(), spec.name


def test_refused_csv_load_fails_the_command(spark, odd):
    folder = tempfile.mkdtemp(prefix="revcycle-csv-")
    csv.export_tables_csv(spark, Tables(spark, odd).all(), folder)
    assert main(["load_warehouse_csv", folder, "--target", tempfile.mkdtemp(prefix="revcycle-wh-")]) == 1


@pytest.mark.parametrize("rows,buckets", [(0, 1), (1, 1), (2_000_000, 1), (2_000_001, 2), (9_000_000, 8)])
def test_buckets_follow_the_rows(rows, buckets):
    assert bucket_count(rows) == buckets
