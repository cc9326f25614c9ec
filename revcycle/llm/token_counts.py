"""Token counts of whole texts under a subword tokenizer, from a transducer over text chunks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.common import tokenizer_path
from revcycle.sources.tables import read_table

#: Characters that a chunk holds at most.
CHUNK = 1 << 20
#: Compiled transitions that a task keeps.
MOST_TRANSITIONS = 1 << 20

#: The tokenizer writes a space as this mark, and puts one in front of a text.
MARK = "▁"
# No piece has the mark after another character, so merges never cross the edge in front of a run of marks, and a
# text is read in units: marks, then other characters.
_UNIT = re.compile(f"[ {MARK}]+[^ {MARK}]*|[^ {MARK}]+")


class ChunkState(NamedTuple):
    """What a chunk does to the transducer, whatever stands around it: the unit that began before it or at its start,
    the tokens emitted for the units inside it, and the unit it leaves open (None: it lies inside one unit)."""

    head: str
    tokens: int
    open: str | None


class UnitTransducer:
    """Deterministic transducer whose transitions read one unit and carry the number of tokens emitted for it.

    Transitions are compiled when first read, by encoding the unit alone, and kept up to ``MOST_TRANSITIONS``."""

    def __init__(self, path: str):
        self.encoder = sentencepiece.SentencePieceProcessor(model_file=path)
        if any(MARK in self.encoder.id_to_piece(i).lstrip(MARK) for i in range(self.encoder.get_piece_size())):
            raise ValueError("the tokenizer has pieces that run over the start of a word")
        self.emits: dict[str, int] = {}

    def emitted(self, units: list[str]) -> int:
        fresh = [u for u in set(units) if u not in self.emits]
        if fresh and len(self.emits) + len(fresh) > MOST_TRANSITIONS:
            self.emits.clear()
            fresh = list(set(units))
        if fresh:  # The mark that the encoder puts in front stands for the unit's first. It puts none before nothing.
            ids = self.encoder.encode([u[1:] for u in fresh], num_threads=1)
            self.emits.update((u, len(x) or 1) for u, x in zip(fresh, ids))
        return sum(map(self.emits.__getitem__, units))

    def read(self, chunk: str) -> ChunkState:
        units = _UNIT.findall(chunk)
        if len(units) < 2:
            return ChunkState(chunk, 0, None)
        return ChunkState(units[0], self.emitted(units[1:-1]), units[-1])

    def join(self, a: ChunkState, b: ChunkState) -> ChunkState:
        """The state of two neighbouring chunks taken as one. Associative, so chunks may be joined in any grouping."""
        between = _UNIT.findall((a.head if a.open is None else a.open) + b.head)
        head = a.head if a.open is not None else between.pop(0) if between else ""
        last = b.open if b.open is not None else between.pop() if between else None
        return ChunkState(head, a.tokens + self.emitted(between) + b.tokens, last)

    def count(self, text: str) -> int:
        """Tokens of a text. Neighbouring chunks are joined pairwise until one state is left."""
        if not text:
            return 0
        text = MARK + text
        states = [self.read(text[i: i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(states) > 1:
            states = [self.join(*states[i: i + 2]) if i + 1 < len(states) else states[i] for i in range(0, len(states), 2)]
        head, tokens, last = states[0]
        return tokens + self.emitted([head] if last is None else [head, last])


def token_count(text: str | Column, path: str) -> Column:
    """Number of tokens that the SentencePiece model at ``path`` makes of a text, without begin and end tokens; null
    counts as empty. ``path`` must be readable on every worker."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = UnitTransducer(path)
        for texts in batches:
            yield pd.Series([transducer.count(t or "") for t in texts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it is over 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count("text", tokenizer_path("piece_bpe_32k.model")).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > 4096)
