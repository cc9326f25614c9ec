"""Building blocks shared by the reports: current claims, child facts co-partitioned with them, and small
dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from revcycle.functions import at_most, current_claims


def current(claims: DataFrame, *cols: str) -> DataFrame:
    """Current claims restricted to ``cols`` (plus ``ClaimKey``). Projecting before the per-key window lets the
    scan read only those columns."""
    keep = ["ClaimKey", "CreatedAt", *[c for c in cols if c not in ("ClaimKey", "CreatedAt")]]
    out = current_claims(claims.select(*keep))
    return out.select("ClaimKey", *[c for c in cols if c != "ClaimKey"])


def by_claim(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """A child fact once per ``key`` with ``ClaimKey`` and ``cols``.

    Copies of a row share every column, so de-duplicating on ``(ClaimKey, key)`` is exact. The de-duplication
    aggregates partially before its shuffle, so even a row copied a great many times collapses map-side and
    never lands whole in one task; the join to the claims then shuffles only distinct rows.
    """
    keep = ["ClaimKey", key, *[c for c in cols if c not in ("ClaimKey", key)]]
    return df.select(*keep).dropDuplicates(["ClaimKey", key])


def dim(df: DataFrame, *cols: str, max_rows: int = 100_000) -> DataFrame:
    """A dimension projected to ``cols``, of which the first is its key, broadcast when a row count confirms it is small.
    A row that was exported twice counts once, so it doubles nothing that is joined to it."""
    once = df.select(*cols).dropDuplicates([cols[0]])
    return F.broadcast(once) if at_most(df, max_rows) else once


def bucket_count(rows: int, rows_per_bucket: int = 2_000_000) -> int:
    """Buckets for facts of which the largest has ``rows`` rows: a power of two, so that tables bucketed at different
    sizes still line up, with at most ``rows_per_bucket`` rows in a bucket on average."""
    return 1 << max(0, -(-rows // rows_per_bucket) - 1).bit_length()


def bucketed_by_claim(df: DataFrame, buckets: int) -> DataFrameWriter:
    """A Parquet writer of ``df`` bucketed and sorted by ``ClaimKey``. Rows are first brought to the task of their
    bucket; otherwise every task would write a file into every bucket."""
    return (df.repartition(buckets, "ClaimKey").write.mode("overwrite").format("parquet")
            .bucketBy(buckets, "ClaimKey").sortBy("ClaimKey"))
