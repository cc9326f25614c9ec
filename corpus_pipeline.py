"""From raw documents to sampled token sequences: toxic documents, near-duplicates, repeated passages and benchmark
passages are taken out, and what is left is encoded.

Every stage is a function of the session, the documents that the stage before it kept, and the folder of tables. Its
result is written to the shared work folder and read again for the next stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.common import saved, tokenizer_path
from revcycle.llm.decontamination import contamination
from revcycle.llm.repeats import without_repeats
from revcycle.llm.segmentation import encode_samples
from revcycle.llm.simhash import near_duplicates
from revcycle.llm.toxicity import fit_toxicity, held_out
from revcycle.session import work_dir
from revcycle.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on those of them with a label, scores under one half."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return model.scored(docs, score_col="_score").filter("_score < 0.5").drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))  # ids may be missing or repeated
    groups = near_duplicates(keyed, "_key").select(F.col("doc_id").alias("_key"), "component_id").distinct()
    rows = keyed.groupBy("_key", "doc_id").agg(F.count("*").alias("_copies")).join(groups, "_key")
    one = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key", "_copies")).alias("one")
    kept = keyed.join(saved(rows.groupBy("component_id").agg(one).select("one._key", "one._copies")), "_key")
    # Only rows that are there several times with the same id and text have to be brought together.
    return kept.filter("_copies = 1").unionByName(kept.filter("_copies > 1").dropDuplicates(["_key"])).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less the strings of 400 bytes that also start elsewhere; a document of nothing else goes."""
    left = without_repeats(docs).filter("not _cut or text != ''")
    return left.withColumn("n_chars", F.when(F.col("_cut"), F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item."""
    keyed = docs.withColumn("_key", F.xxhash64("text"))  # the text alone decides
    found = contamination(keyed, read_table(spark, folder, "benchmark"), doc_id="_key").filter("contaminated")
    return keyed.join(found.select(F.col("doc_id").alias("_key")), "_key", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, and whether they decode to its text."""
    return encode_samples(docs, tokenizer_path("piece_bpe_32k.model"), batch_bytes=1 << 20)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    root = work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
