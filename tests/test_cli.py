"""The command-line runner runs a job over a tables folder and can store its result."""

from __future__ import annotations

import tempfile

from revcycle.__main__ import main


def test_cli_runs_and_writes(spark, sf001, capsys):
    out = tempfile.mkdtemp(prefix="revcycle-cli-") + "/result"
    assert main(["denial_rate", sf001, "--show", "1", "--out", out]) == 0
    assert "DenialPct" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 1


def test_cli_runs_a_stream(spark, sf001, capsys):
    root = tempfile.mkdtemp(prefix="revcycle-cli-")
    spark.read.parquet(f"{sf001}/payments.parquet").coalesce(1).write.parquet(f"{root}/landing")
    args = ["remittance_load", f"{root}/landing", "--target", f"{root}/payments", "--checkpoint", f"{root}/ckpt",
            "--show", "1"]
    assert main(args) == 0
    assert main(args) == 0
    distinct = spark.read.parquet(f"{sf001}/payments.parquet").select("PaymentKey").distinct().count()
    assert spark.read.parquet(f"{root}/payments").count() == distinct
