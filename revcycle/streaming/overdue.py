"""Claims whose acknowledgments are overdue, from the streams of claims and acknowledgments.

Both streams feed one running aggregate per claim: its latest submission date, the earliest arrival of each answer, and
whether it was rejected at the first stage. None of these depends on the order of arrival, so rows may come late, repeatedly
or in any batches. Each micro-batch appends the claims that it changed; the latest row of a claim is what is known of it.
What is overdue also depends on the day, so it is worked out when asked for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revcycle import rules
from revcycle.functions import key_to_date
from revcycle.streaming.incremental import arriving, table_struct

#: Days from submission until each answer is due.
DUE_DAYS = {"999": 3, "277CA": 10}


def track_answers(spark: SparkSession, claims: str, acknowledgments: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  wait: bool = True) -> StreamingQuery:
    """Bring the claims at ``target`` up to date with the files landed in the folders ``claims`` and ``acknowledgments``.

    Runs until everything that has landed is processed and goes on from its checkpoint next time. A batch that runs again
    after a stop appends the same rows again, which changes nothing."""
    sent = arriving(spark, claims, table_struct("claims"), max_files_per_trigger).select("ClaimKey", F.struct("CreatedAt", "SubmissionDateKey").alias("Version"))
    answers = arriving(spark, acknowledgments, table_struct("acknowledgments"), max_files_per_trigger).select("ClaimKey", "TransactionType", "Status", "ReceivedAt")
    first = lambda kind: F.min(F.when(F.col("TransactionType") == kind, F.col("ReceivedAt")))
    state = sent.unionByName(answers, allowMissingColumns=True).groupBy("ClaimKey").agg(
        F.max("Version").alias("Version"), first("999").alias("First999"), first("277CA").alias("First277CA"),
        F.coalesce(F.max((F.col("TransactionType") == "999") & (F.col("Status") == "Rejected")), F.lit(False)).alias("Rejected999"))

    def append(batch: DataFrame, number: int) -> None:
        (batch.select("ClaimKey", "Version.SubmissionDateKey", "First999", "First277CA", "Rejected999", F.lit(number).cast("bigint").alias("Batch"))
         .write.mode("append").parquet(target))

    query = (state.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).queryName(f"overdue_{abs(hash(target))}").start())
    if wait:
        query.awaitTermination()
    return query


def overdue_acknowledgments(tracked: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """Answers that came after their due date, or that were due before ``as_of`` and have not come.

    Every claim expects a 999, and a 277CA unless its 999 was a rejection. ``tracked`` is the table that
    :func:`track_answers` keeps. Answers to unknown claims give no row."""
    known = [c for c in tracked.columns if c not in ("ClaimKey", "Batch")]
    now = tracked.groupBy("ClaimKey").agg(F.max_by(F.struct(*known), "Batch").alias("c")).select("ClaimKey", "c.*").filter("SubmissionDateKey IS NOT NULL")
    due = lambda kind: F.date_add(key_to_date("SubmissionDateKey"), DUE_DAYS[kind])
    answer = lambda kind: F.struct(F.lit(kind).alias("TransactionType"), due(kind).alias("DueDate"), F.to_date(f"First{kind}").alias("ArrivedOn"))
    expected = F.when(F.col("Rejected999"), F.array(answer("999"))).otherwise(F.array(answer("999"), answer("277CA")))
    rows = now.select("ClaimKey", F.inline(expected))
    until = F.coalesce("ArrivedOn", F.lit(as_of))
    return rows.filter(until > F.col("DueDate")).select("*", F.datediff(until, "DueDate").alias("DaysOverdue"))
