"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from revcycle.session import checkpoint_root

#: Text bytes handled at once inside a task; bounds the arrays derived from them (one text may be longer).
CHUNK_BYTES = 4 << 20

#: Bytes of words after lower-casing: ASCII digits and letters, and every byte of a non-ASCII character.
WORD_BYTES = rb"[0-9a-z\x80-\xff]+"


def saved(df: DataFrame) -> DataFrame:
    """The frame written to the shared checkpoint folder and read from there: computed once, with its lineage
    cut, so a lost executor costs only a re-read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def utf8(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A string column as UTF-8 bytes with 64-bit offsets; null becomes empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def byte_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a ``utf8`` column in chunks of about ``most`` bytes: first row, row after the last,
    the rows' bytes end to end, and the offset of each row in them (one more than rows)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def text_slices(batches: Iterator[pa.RecordBatch], text: str, most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut into slices with about ``most`` bytes of text each, and the texts of each slice. Whatever the rows of a
    batch hold, only a slice's texts are copied at a time."""
    for b in batches:
        texts = utf8(b.column(text))
        for first, last, _, _ in byte_chunks(texts, most):
            yield b.slice(first, last - first), texts.slice(first, last - first).to_pylist()


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
