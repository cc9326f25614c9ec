"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.llm.common import WORD_BYTES, saved, text_slices, utf8
from revcycle.sources.tables import read_table

#: Buckets that terms are hashed into. Only the buckets that tell the classes apart become features.
BUCKETS = 1 << 22
#: Labelled rows that a model is fitted on at most (about; rows are chosen by a hash of their id).
MOST_ROWS = 20_000
#: Features of a model.
FEATURES = 1024


def term_buckets(text: bytes) -> set[int]:
    """Hash buckets of the distinct words of a text, lower-cased in ASCII."""
    return {crc32(w) % BUCKETS for w in set(re.findall(WORD_BYTES, text.lower()))}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine: score = sigmoid(bias + sum of weights + sum over pairs of the dot products
    of their factors), over the features present in a text."""

    features: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: bytes) -> float:
        on = [self.features[b] for b in term_buckets(text) & self.features.keys()]
        v = self.factors[on]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[on].sum() + pairs, -500, 500))))

    def scored(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``docs`` with the score of each text, between 0 and 1, as a further column; null counts as empty."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b, texts in text_slices(batches, text_col):
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(map(self.score, texts), pa.float64())], [*b.schema.names, score_col])

        return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS, features: int = FEATURES,
                 factors: int = 4, rounds: int = 100, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Fit on the labelled rows of ``docs``.

    At most about ``most_rows`` labels take part, chosen by a hash of their id; this bound keeps the model and
    its training set the same size whatever the corpus. A term's bucket is a feature if its presence tells the
    classes apart: the ``features`` largest G statistics among buckets in five rows or more. Labels other than
    0 and 1 and labels without a document are ignored; an id labelled both ways counts as toxic. If only one
    class is left, or no term tells anything, the model has no features and scores the share of class 1.
    """
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).cast("int").alias("label"))
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held = pa.array([sorted(term_buckets(t.as_py())) for t in utf8(b.column(0))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([b.column(1), held], ["label", "buckets"])

    held = saved(rows.select("text", "label").mapInArrow(terms, "label int, buckets array<int>"))
    n, n1 = held.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if n1 in (0, n):
        return ToxicityModel({}, float(np.log((n1 + 0.5) / (n - n1 + 0.5))), np.zeros(0), np.zeros((0, factors)))

    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    df, df1 = F.col("df").cast("double"), F.col("df1").cast("double")
    told = (held.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket")
            .agg(F.count("*").alias("df"), F.sum("label").alias("df1")).filter("df >= 5")
            .withColumn("g", term(df1, df * n1 / n) + term(df - df1, df * (n - n1) / n)
                        + term(n1 - df1, (n - df) * n1 / n) + term(n - n1 - df + df1, (n - df) * (n - n1) / n)))
    best = [r.bucket for r in told.filter("g > 4").orderBy(F.desc("g"), "bucket").limit(features).collect()]
    if not best:
        return ToxicityModel({}, float(np.log(n1 / (n - n1))), np.zeros(0), np.zeros((0, factors)))

    place = {b: i for i, b in enumerate(best)}
    present = F.udf(lambda held: Vectors.sparse(len(best), {place[b]: 1.0 for b in held if b in place}), VectorUDT())
    train = held.coalesce(4).select(F.col("label").cast("double").alias("label"), present("buckets").alias("features"))
    fm = FMClassifier(factorSize=factors, maxIter=rounds, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=7).fit(train)
    return ToxicityModel(place, float(fm.intercept), fm.linear.toArray(), fm.factors.toArray())


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of the ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) for every row of ``docs``;
    repeated rows get a row each, null and empty texts the score of a text without terms."""
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    return model.scored(rows).drop("text").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted on the labelled documents that are not held out."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return score_documents(docs, fit_toxicity(docs, labels.filter(~held_out())))
