"""Monitors over arriving remittances and acknowledgments.

A run loads what has landed into a table of distinct rows (``<target>-rows``) and then publishes the full current
answer from it, one row per day and type. Nothing is dropped as late: a row that arrives months after its event still
updates its day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions import ratio
from revcycle.streaming.incremental import load_incrementally, read_loaded


def _run(spark: SparkSession, table: str, summarise: Callable[[DataFrame], DataFrame], source: str, target: str, checkpoint: str,
         max_files_per_trigger: int | None) -> None:
    rows = f"{target.rstrip('/')}-rows"
    load_incrementally(spark, table, source, rows, checkpoint, max_files_per_trigger)
    summarise(read_loaded(spark, table, rows)).write.mode("overwrite").parquet(target)


def daily_remittance_totals(rows: DataFrame) -> DataFrame:
    """Per payment date: remittances, paid total (0.00 when all NULL), denials and the latest arrival."""
    return rows.groupBy("PaymentDate").agg(
        F.count(F.lit(1)).alias("Payments"),
        F.coalesce(F.sum("PaidAmount"), F.lit(0).cast("decimal(22,2)")).alias("Paid"),
        F.count("DenialCategory").alias("Denials"),
        F.max("ReceivedAt").alias("LastReceivedAt"))


def remittance_stream_daily_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                                   max_files_per_trigger: int | None = None) -> None:
    """Bring the daily remittance totals at ``target`` up to date with the files landed in ``source``."""
    _run(spark, "payments", daily_remittance_totals, source, target, checkpoint, max_files_per_trigger)


def daily_rejections(rows: DataFrame) -> DataFrame:
    """Per acknowledgment date and transaction type: rows, rejected rows and the rejection rate."""
    g = rows.groupBy("AcknowledgmentDate", "TransactionType").agg(
        F.count(F.lit(1)).alias("AckRows"), F.count_if(F.col("Status") == "Rejected").alias("Rejected"))
    return g.select("AcknowledgmentDate", "TransactionType", "AckRows", "Rejected",
                    ratio("Rejected", "AckRows").alias("RejectRate"))


def acknowledgment_rejection_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None) -> None:
    """Bring the daily acknowledgment rejection monitor at ``target`` up to date with the files landed in ``source``."""
    _run(spark, "acknowledgments", daily_rejections, source, target, checkpoint, max_files_per_trigger)
