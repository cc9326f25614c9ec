"""Quality scores of texts from a ranking learned on pairs (Bradley and Terry's model).

Each text has a strength, a weighted sum of its traits, and the better one of two texts is preferred with a chance that
grows with the difference of their strengths. The weights are fitted to pairs of a good and a bad text, by logistic loss on
the difference of their traits. Where good ends is then a quantile of the strengths, not a matter of the fit."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.common import saved, utf8
from revcycle.operators.keys import dense_keys
from revcycle.sources.tables import read_table

#: Pairs that each text of the more frequent class takes part in.
PAIRS = 4
#: Score of a text at the threshold.
THRESHOLD = 0.7

TRAITS = ("capitals among letters", "symbols", "digits", "punctuation", "distinct words", "most frequent word", "words equal to the one before",
          "length of words", "distinct lines", "number of words", "ends of sentences")
_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_PUNCTUATION = np.isin(_BYTES, list(b".,;:?'\"()-"))
_SYMBOL = ~(_LETTER | _DIGIT | _PUNCTUATION | np.isin(_BYTES, list(b" \t\n\v\f\r")))
_END = np.isin(_BYTES, list(b".!?"))
_PIECE = 1 << 20
_GAP = re.compile(rb"\s")


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, those of about a megabyte at a time."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _PIECE)
        end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end


def traits(text: bytes) -> list[float]:
    """``TRAITS`` of a whole text, most as shares; those of an empty text are zero."""
    if not text:
        return [0.0] * len(TRAITS)
    held = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    seen: Counter[bytes] = Counter()
    n = again = 0
    last = None
    for some in words(text):
        if some:
            seen.update(some)
            n += len(some)
            again += sum(map(bytes.__eq__, some, some[1:])) + (some[0] == last)
            last = some[-1]
    lines = text.split(b"\n")
    size, n = len(text), max(n, 1)
    return [held[_CAPITAL].sum() / max(held[_LETTER].sum(), 1), held[_SYMBOL].sum() / size, held[_DIGIT].sum() / size, held[_PUNCTUATION].sum() / size,
            len(seen) / n, max(seen.values(), default=0) / n, again / n, min(size / n, 40) / 40, len(set(lines)) / len(lines), np.log1p(n) / 10,
            held[_END].sum() / n]


@dataclass(frozen=True)
class QualityRanking:
    """Fitted weights of the scaled traits, and the strength from which on a text counts as good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, found: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 of rows of traits, ``THRESHOLD`` at the threshold."""
        strength = scaled(found, self.mean, self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def scaled(found: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((found - mean) / scale, -8, 8)


def fit_quality(docs: DataFrame, labels: DataFrame, good_share: float | None = None, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityRanking:
    """Fit on all labelled rows of ``docs``, 1 for good and 0 for bad.

    Texts are described where they are read; only their traits are brought together with the labels, put in order and
    paired, each over many tasks. The threshold lets ``good_share`` of the labelled texts pass, by default the share labelled good. Other
    labels and labels without a document are ignored; an id labelled both ways counts as bad. If only one class is left,
    all texts get the same score, above ``THRESHOLD`` for good and below for bad; without any labels it is the threshold."""
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(label_col).cast("int").alias("label"))
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([[float(x) for x in traits(t.as_py())] for t in utf8(b.column(1))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column(0), found], ["id", "traits"])

    described = named.mapInArrow(describe, f"id {named.schema['id'].dataType.simpleString()}, traits array<double>")
    held = saved(described.join(known, "id").select("label", "traits", F.xxhash64("id").alias("spread")))
    size = len(TRAITS)
    each = [F.element_at("traits", i + 1) for i in range(size)]
    n, good, *moments = held.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0)), *map(F.mean, each), *map(F.stddev_pop, each)).first()
    if good in (0, n):
        return QualityRanking(np.zeros(size), np.ones(size), np.zeros(size), 0.0 if not n else 5.0 if not good else -5.0)
    mean, scale = np.array(moments[:size]), np.array(moments[size:]) + 1e-9

    unit = F.array(*[F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (x - m) / s)) for x, m, s in zip(each, mean.tolist(), scale.tolist())])

    def numbered(label: int) -> DataFrame:
        """Texts of a label numbered from 0 in a random but fixed order; copies of a text are spread by their ids."""
        rows = held.filter(F.col("label") == label).select("traits", "spread", unit.alias("unit"))
        return dense_keys(rows, [F.xxhash64("traits"), "traits", "spread"], "place").select("unit", (F.col("place") - 1).alias("place"))

    many, few = (1, 0) if 2 * good >= n else (0, 1)
    fewer = min(good, n - good)
    one = numbered(many).select(F.col("unit").alias("one"), F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(PAIRS - 1)), lambda i: (F.col("place") * PAIRS + i) % fewer)).alias("place"))
    pairs = one.join(numbered(few).withColumnRenamed("unit", "other"), "place")
    ahead = F.zip_with("one", "other", lambda a, b: a - b)
    both = pairs.select(F.explode(F.array(F.struct(F.lit(float(many)).alias("label"), ahead.alias("by")),
                                          F.struct(F.lit(float(few)).alias("label"), F.transform(ahead, lambda x: -x).alias("by")))).alias("pair"))
    fit = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4, maxIter=50).fit(
        saved(both.select("pair.label", array_to_vector("pair.by").alias("features"))))
    weights = fit.coefficients.toArray()

    strength = sum((F.element_at(unit, i + 1) * w for i, w in enumerate(weights.tolist())), F.lit(0.0))
    below = n - good if good_share is None else round((1 - good_share) * n)
    between = min(max(below - 0.5, 0.0), n - 1.0)  # halfway between the last text below and the first above, counted from 0
    ranked = dense_keys(held.select(strength.alias("strength"), "spread"), ["strength", "spread"], "place")
    ends = ranked.filter(F.col("place").isin(int(np.floor(between)) + 1, int(np.ceil(between)) + 1))
    return QualityRanking(mean, scale, weights, float(ends.agg(F.avg("strength")).first()[0]))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from fitting: a quarter of the ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, ranking: QualityRanking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on) for every row of ``docs``; repeated rows
    get a row each, null texts the score of an empty one. Texts of any length are read whole."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([traits(t.as_py()) for t in utf8(b.column(2))]).reshape(-1, len(TRAITS))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(ranking.scores(found))], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a ranking fitted on the labelled documents that are not held out."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return score_documents(docs, fit_quality(docs, labels.filter(~held_out())))
