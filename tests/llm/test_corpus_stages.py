"""The stages that filter by toxicity and cut repeated passages, and the whole pipeline, on made-up documents."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from revcycle.llm import common

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: list):
    return spark.createDataFrame([(i, t, "en", "x", None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_cut_repeats_keeps_the_rest(spark):
    shared, own = prose(1, 120) + "é", [prose(i, 40) for i in range(2, 6)]
    docs = documents(spark, [own[0] + shared + own[1], own[2] + shared + own[3], shared, own[0], "", None])
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert {i: r.text for i, r in kept.items()} == {0: own[0] + own[1], 1: own[2] + own[3], 3: own[0], 4: "", 5: None}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in kept.values())


@pytest.fixture(scope="module")
def folder(spark):
    """Tables in which every fourth document insults, and two are near copies."""
    texts = [prose(i, 60) + (" grumbler islanders" if i % 4 == 3 else "") for i in range(400)]
    texts[10] = texts[8] + " end"
    path = tempfile.mkdtemp(prefix="revcycle-corpus-")
    docs = documents(spark, texts + [None, ""])
    docs.write.parquet(f"{path}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 4 == 3).cast("int").alias("toxic"), F.lit(1).alias("quality")).filter("doc_id < 400").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, texts[20])], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_from_documents_to_samples(spark, folder):
    held = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert not {i for i in held if i < 400 and i % 4 == 3} and 20 not in held and len(held & {8, 10}) == 1
    assert held >= {i for i in range(400) if i % 4 != 3} - {8, 10, 20}


def test_stages_on_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.count() == 0 and (name == "encoding" or out.columns == docs.columns)


def test_slices_hold_little_text(spark, monkeypatch):
    import pyarrow as pa
    b = pa.record_batch({"text": ["a" * 10, None, "b" * 50, "c", "d"], "n": range(5)})
    found = list(common.text_slices(iter([b]), "text", 20))
    assert [t for _, texts in found for t in texts] == [b"a" * 10, b"", b"b" * 50, b"c", b"d"]
    assert pa.Table.from_batches([s for s, _ in found]).equals(pa.Table.from_batches([b])) and len(found) > 2
