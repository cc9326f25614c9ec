"""Claim versions as a stream: a change feed of status transitions and an upsert of the latest version.

The change feed is an append-only table of version rows, partitioned by ranges of ``ClaimKey``. For the claims in a
micro-batch the rows held so far are read back from their ranges and numbered anew together with the arriving
versions. Only rows that are new or differ from before are appended, with a higher emission number, so an older version
that arrives late corrects the rows after it, and a batch that runs again adds nothing. The current view is the latest
emission per (ClaimKey, CreatedAt).

The upsert merges each micro-batch into a Parquet table partitioned by a hash bucket of ``ClaimKey``: only the
buckets a batch touches are read, merged (the latest ``CreatedAt`` wins; equal or older rows change nothing) and
written anew, and a manifest switches to them in one step. The merge is idempotent, so a replayed batch or a restart
from the query checkpoint leaves the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revcycle.functions import literal_table
from revcycle.schema import TABLES
from revcycle.streaming.incremental import arriving, path_exists

FEED_SCHEMA = T.StructType([
    T.StructField("ClaimKey", T.LongType()),
    T.StructField("CreatedAt", T.TimestampNTZType()),
    T.StructField("VersionNumber", T.IntegerType()),
    T.StructField("PreviousStatus", T.StringType()),
    T.StructField("NewStatus", T.StringType()),
    T.StructField("Changed", T.BooleanType()),
    T.StructField("Emission", T.LongType()),
])


def _key_range(keys_per_range: int) -> Column:
    return F.coalesce(F.floor(F.col("ClaimKey") / keys_per_range), F.lit(-1)).cast("bigint")


def append_changes(batch: DataFrame, target: str, keys_per_range: int = 1_000_000) -> None:
    """Append to the feed at ``target`` the version rows that the claims rows of ``batch`` add or correct.

    Repeated rows are harmless. The first status stored for a (ClaimKey, CreatedAt) stays. A feed keeps the
    ``keys_per_range`` it was begun with."""
    spark = batch.sparkSession
    held_type = "struct<VersionNumber: int, PreviousStatus: string, Emission: bigint>"
    versions = batch.select("ClaimKey", "CreatedAt", F.col("ClaimStatus").alias("NewStatus"),
                            F.lit(None).cast(held_type).alias("_held"))
    if path_exists(spark, target):
        ranges = [r[0] for r in batch.select(_key_range(keys_per_range)).distinct().collect()]
        stored = T.StructType([*FEED_SCHEMA.fields, T.StructField("_range", T.LongType())])
        touched = batch.select(F.col("ClaimKey").alias("_key")).distinct()
        held = spark.read.schema(stored).parquet(target).filter(F.col("_range").isin(ranges)).join(
            touched, F.col("ClaimKey").eqNullSafe(F.col("_key")), "left_semi")
        versions = versions.unionByName(held.select(
            "ClaimKey", "CreatedAt", "NewStatus",
            F.struct("VersionNumber", "PreviousStatus", "Emission").cast(held_type).alias("_held")))
    once = versions.groupBy("ClaimKey", "CreatedAt").agg(
        F.max_by("_held", "_held.Emission").alias("_held"),
        F.min(F.struct(F.col("_held").isNull().alias("arriving"), "NewStatus")).alias("_first"))
    claim = Window.partitionBy("ClaimKey")
    in_order = claim.orderBy("CreatedAt")
    rows = once.select("ClaimKey", "CreatedAt", "_first.NewStatus", "_held").select(
        "*", F.row_number().over(in_order).alias("VersionNumber"),
        F.lag("NewStatus").over(in_order).alias("PreviousStatus"),
        (F.coalesce(F.max("_held.Emission").over(claim), F.lit(0)) + 1).alias("Emission"))
    same = F.col("VersionNumber").eqNullSafe(F.col("_held.VersionNumber")) & F.col("PreviousStatus").eqNullSafe(
        F.col("_held.PreviousStatus"))
    changed = (F.col("VersionNumber") == 1) | ~F.col("NewStatus").eqNullSafe(F.col("PreviousStatus"))
    (rows.filter(~same).withColumn("Changed", changed).select(*FEED_SCHEMA.names, _key_range(keys_per_range).alias("_range"))
     .write.mode("append").partitionBy("_range").parquet(target))


def run_status_change_feed(spark: SparkSession, source: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Maintain the change feed at ``target`` from claims files landing in ``source``."""
    stream = arriving(spark, source, TABLES["claims"].struct, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda batch, _: append_changes(batch, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName(f"claim_feed_{abs(hash(target))}").start())
    if wait:
        query.awaitTermination()
    return query


def current_feed(feed: DataFrame) -> DataFrame:
    """The current view of a change feed: the latest emission of each (ClaimKey, CreatedAt)."""
    w = Window.partitionBy("ClaimKey", "CreatedAt").orderBy(F.desc("Emission"))
    return feed.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        *[f.name for f in FEED_SCHEMA.fields if f.name != "Emission"])


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("ClaimKey"), F.lit(buckets)).cast("int")


def _latest(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("ClaimKey").orderBy(F.desc("CreatedAt"), F.asc("_src"))
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_src")


def _manifest(spark: SparkSession, target: str) -> tuple[int, dict[int, str]]:
    """Number of the last complete manifest and, for each bucket, the folder that holds it now."""
    root = f"{target}/manifests"
    if not path_exists(spark, root):
        return 0, {}
    place = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = [s.getPath().getName() for s in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)]
    done = [int(n) for n in found if path_exists(spark, f"{root}/{n}/_SUCCESS")]
    if not done:
        return max(map(int, found), default=0), {}
    return max(map(int, found)), dict(spark.read.schema("bucket int, folder string").parquet(f"{root}/{max(done)}").collect())


def merge_latest_versions(batch: DataFrame, target: str, buckets: int = 64) -> None:
    """Merge claims rows into the current-claims table at ``target``: a new key is inserted, an existing key is
    replaced only by a later ``CreatedAt``.

    Buckets present in the batch are written to a new folder. They replace the old ones when a manifest naming them is
    complete, in one step, so a run that stops or fails at any point leaves the table as it was. Folders that no
    manifest names any more are kept for readers that still use them."""
    spark = batch.sparkSession
    cols = TABLES["claims"].names
    new = batch.select(*cols).withColumn("_src", F.lit(1))
    touched = [r[0] for r in new.select(_bucket(buckets)).distinct().collect()]  # at most one for each bucket
    if not touched:
        return
    number, held = _manifest(spark, target)
    old = [held[b] for b in touched if b in held]
    if old:
        new = spark.read.schema(TABLES["claims"].struct).parquet(*old).select(*cols).withColumn("_src", F.lit(0)).unionByName(new)
    folder = f"{target}/data/{uuid.uuid4().hex}"
    _latest(new).withColumn("_bucket", _bucket(buckets)).write.partitionBy("_bucket").parquet(folder)
    now = held | {b: f"{folder}/_bucket={b}" for b in touched}
    literal_table(spark, sorted(now.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{target}/manifests/{number + 1}")


def run_claim_version_upsert(spark: SparkSession, source: str, target: str, checkpoint: str, buckets: int = 64,
                             max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Merge claims files landing in ``source`` into the current-claims table at ``target``, batch by batch."""
    stream = arriving(spark, source, TABLES["claims"].struct, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, _id: merge_latest_versions(df, target, buckets))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName(f"claim_upsert_{abs(hash(target))}").start())
    if wait:
        query.awaitTermination()
    return query


def read_current_claims(spark: SparkSession, target: str) -> DataFrame:
    """The merged current-claims table with its declared columns."""
    struct = TABLES["claims"].struct
    folders = list(_manifest(spark, target)[1].values())
    return spark.read.schema(struct).parquet(*folders) if folders else spark.createDataFrame([], struct)
