"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline


def test_stages_tell_rows_apart_without_ids(spark, monkeypatch):
    """Made-up documents: copies without an id, equal rows, and different texts under one id."""
    words = lambda start: " ".join(f"{start}{i}" for i in range(30))
    rows = [(None, words("a")), (None, words("a")), (1, words("b")), (1, words("b")), (2, words("c")), (3, words("c")), (3, words("d")), (3, words("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(None, words("a")), (1, words("b")), (2, words("c")), (3, words("d")), (3, words("e"))], key=repr)
    items = spark.createDataFrame([(1, words("a")), (2, words("d"))], "item_id int, text string")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: items)
    clean = corpus_pipeline.drop_contaminated(spark, docs, "").collect()
    assert sorted(map(tuple, clean)) == sorted((i, t) for i, t in rows if t not in (words("a"), words("d")))
