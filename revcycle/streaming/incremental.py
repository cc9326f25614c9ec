"""Incremental loads of arriving fact rows with Structured Streaming.

Rows land as files in a folder, in any order. Each load reads the folder as a stream and appends the keys that its
table does not hold yet. Copies of a row share their arrival time ``ReceivedAt``, and the table is partitioned by
its date, so a batch is compared only with the dates it contains, however late it comes. A batch that runs again
after a stop finds its own rows and adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revcycle.schema import TABLES

#: Partition column of loaded tables: the date of arrival (1900-01-01 if unknown).
ARRIVAL_DATE = "_arrived_on"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there; a storage error is raised, not taken for an absent folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def arriving(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
             ) -> DataFrame:
    """A stream over the Parquet files landing in ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_struct(table: str) -> T.StructType:
    """Declared columns of an arriving table, with its arrival time."""
    spec = TABLES[table]
    extra = [] if "ReceivedAt" in spec.names else [T.StructField("ReceivedAt", T.TimestampNTZType())]
    return T.StructType(spec.struct.fields + extra)


def read_loaded(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Rows loaded into ``target`` so far."""
    stored = T.StructType(table_struct(table).fields + [T.StructField(ARRIVAL_DATE, T.DateType())])
    return spark.read.schema(stored).parquet(target).drop(ARRIVAL_DATE)


def append_new(batch: DataFrame, table: str, target: str) -> None:
    """Append the rows of ``batch`` whose key ``target`` does not hold, each key once."""
    spark, key = batch.sparkSession, TABLES[table].key[0]
    arrived = F.coalesce(F.to_date("ReceivedAt"), F.lit("1900-01-01").cast("date"))
    rows = batch.dropDuplicates([key]).withColumn(ARRIVAL_DATE, arrived)
    if path_exists(spark, target):
        dates = [r[0] for r in batch.select(arrived).distinct().collect()]  # at most one for each day
        stored = T.StructType([f for f in table_struct(table).fields if f.name == key] + [T.StructField(ARRIVAL_DATE, T.DateType())])
        held = spark.read.schema(stored).parquet(target).filter(F.col(ARRIVAL_DATE).isin(dates)).select(key)
        rows = rows.join(held, key, "left_anti")
    rows.write.mode("append").partitionBy(ARRIVAL_DATE).parquet(target)


def load_incrementally(spark: SparkSession, table: str, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Stream ``table`` rows from ``source`` into the Parquet table at ``target``, each key once.

    Runs with an available-now trigger: everything that has landed is processed in bounded micro-batches and
    the query stops; running it again later picks up only new files."""
    query = (arriving(spark, source, table_struct(table), max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, _: append_new(batch, table, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName(f"load_{table}_{abs(hash(target))}").start())
    if wait:
        query.awaitTermination()
    return query


def load_remittances(spark: SparkSession, source: str, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append arriving remittances to the warehouse payments table, each PaymentKey once."""
    return load_incrementally(spark, "payments", source, target, checkpoint, **kw)


def load_acknowledgments(spark: SparkSession, source: str, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append arriving 999 and 277CA acknowledgments, each AcknowledgmentKey once."""
    return load_incrementally(spark, "acknowledgments", source, target, checkpoint, **kw)
