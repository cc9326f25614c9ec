"""Benchmark decontamination: which documents repeat word windows of benchmark items."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.common import byte_chunks, saved, utf8
from revcycle.sources.tables import read_table

#: Words in a shingle, the token that windows and documents are joined on.
SHINGLE = 3
#: Positions of the bit table that tells whether a shingle can be a benchmark's; fixes its size (2 MB).
FILTER_BITS = 1 << 24

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.full(256, ord(" "), np.uint8)
for _range, _shift in ((range(48, 58), 0), (range(97, 123), 0), (range(128, 256), 0), (range(65, 91), 32)):
    for _b in _range:
        _LOWER[_b] = _b + _shift


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """Words of consecutive texts: normalised bytes, word edges in them, each word's row and 64-bit hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def text(self, first: int, last: int) -> str:
        """Words first to last - 1, joined by one space."""
        between = self.data[self.start[first]: self.end[last - 1]].tobytes().decode("utf-8", "replace")
        return " ".join(filter(None, between.split(" ")))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words inside one text."""
        n = len(self.hash) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        h = np.full(n, width, np.uint64)
        for i in range(width):
            h = _mix(h * np.uint64(_BASE) + self.hash[i: n + i])
        at = np.flatnonzero(self.row[:n] == self.row[width - 1:])
        return at, h[at]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of texts given end to end: runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters."""
    data = _LOWER[data]
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    word = data != ord(" ")
    start = np.flatnonzero(word & (edge[:-1] | ~np.concatenate(([False], word[:-1]))))
    end = np.flatnonzero(word & (edge[1:] | ~np.concatenate((word[1:], [False])))) + 1
    # A polynomial hash of each word from running sums: powers of the base are undone by its inverse modulo 2^64.
    power = np.full(n + 1, _BASE, np.uint64)
    power[0] = 1
    inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    inverse[:1] = 1
    sums = np.concatenate(([np.uint64(0)], np.cumsum(data * np.cumprod(inverse))))
    value = (sums[end] - sums[start]) * np.cumprod(power)[end]
    return Words(data, start, end, np.searchsorted(offsets, start, "right") - 1, _mix(value))


def benchmark_windows(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id``, ``words`` and ``tokens`` (offset and hash of each shingle) of every window of an item: ``window``
    consecutive words, or all its words if it has fewer. Items without words have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            index, texts, tokens = [], [], []
            for first, _, data, offsets in byte_chunks(utf8(b.column(1))):
                found = find_words(data, offsets)
                counts = np.bincount(found.row, minlength=len(offsets) - 1)
                hashes = {k: dict(zip(*(x.tolist() for x in found.shingles(k)))) for k in range(1, SHINGLE + 1)}
                at = 0
                for row, n in enumerate(counts.tolist()):
                    size = min(n, window)
                    width = min(size, SHINGLE)
                    for s in range(at, at + n - size + 1) if n else ():
                        index.append(first + row)
                        texts.append(found.text(s, s + size).split(" "))
                        tokens.append([{"offset": o, "token": _signed(hashes[width][s + o])} for o in range(size - width + 1)])
                    at += n
            kind = pa.list_(pa.struct([("offset", pa.int32()), ("token", pa.int64())]))
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(index, pa.int64())), pa.array(texts, pa.list_(pa.string())), pa.array(tokens, kind)],
                                             ["item_id", "words", "tokens"])

    source = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"item_id {source.schema['item_id'].dataType.simpleString()}, words array<string>, tokens array<struct<offset:int,token:long>>")


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def _bit_table(tokens: DataFrame) -> np.ndarray:
    """Which of the ``FILTER_BITS`` positions the ``token`` column takes, as packed bits: at most as many numbers
    reach the driver as there are positions."""
    on = np.zeros(FILTER_BITS, bool)
    on[tokens.select(F.pmod("token", F.lit(FILTER_BITS)).cast("int").alias("at")).distinct().toPandas()["at"].to_numpy()] = True
    return np.packbits(on, bitorder="little")


def _candidates(found: Words, table: np.ndarray, widths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and width of the shingles whose position in the bit table is taken."""
    kept = []
    for width in widths:
        at, h = found.shingles(width)
        place = h & np.uint64(FILTER_BITS - 1)
        ok = (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        kept.append((at[ok], h[ok], np.full(int(ok.sum()), width)))
    return tuple(np.concatenate(x) for x in zip(*kept))


def rarest_tokens(windows: DataFrame, docs: DataFrame, widths: list[int], text_col: str = "text") -> DataFrame:
    """``item_id``, ``words``, ``offset`` and ``token`` of each window's rarest shingle, by its occurrences in all
    documents. A window is contained whole or not at all, so one token is the prefix that has to be joined."""
    tokens = windows.select(F.explode("tokens").alias("t")).select("t.token").distinct()
    table = _bit_table(tokens)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, _, data, offsets in byte_chunks(utf8(b.column(0))):
                token, n = np.unique(_candidates(find_words(data, offsets), table, widths)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])

    seen = docs.select(text_col).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counted = tokens.join(seen, "token", "left").select("token", F.coalesce("n", F.lit(0)).alias("n"))
    each = windows.select("item_id", "words", F.explode("tokens").alias("t")).select("item_id", "words", "t.*").join(counted, "token")
    least = each.groupBy("item_id", "words").agg(F.min(F.struct("n", "token", "offset")).alias("t"))
    return least.select("item_id", "words", "t.offset", "t.token")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id", doc_text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark windows found in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is ``window``
    consecutive words of an item, or the whole of a shorter one. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window), ``n_items`` (items with occurring windows), ``items_sha256`` (of their ids, sorted
    as strings and joined by commas) and ``contaminated``, a row for every row of ``docs``.

    Windows and documents are joined on each window's rarest shingle. The shingle's offset fixes where the window
    would lie; it must fit into the document, and its words are then compared. Documents send only shingles that
    pass a bit table of fixed size, so the join does not grow with the corpus but with what it repeats.
    Null and empty texts have no words; items with a null id mark words but are not counted in ``n_items``.
    """
    windows = saved(benchmark_windows(items, window, item_id, item_text))
    widths = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("w")).distinct().collect()] or [SHINGLE]
    prefixes = saved(rarest_tokens(windows, docs, widths, doc_text))
    table = _bit_table(prefixes)
    fields = ["id", "key", "n_words", "head", "token", "at", "before", "context"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = utf8(b.column(1))
            for first, last, data, offsets in byte_chunks(texts):
                found = find_words(data, offsets)
                n = np.bincount(found.row, minlength=last - first)
                begins = np.concatenate(([0], np.cumsum(n)))
                key = np.fromiter((xxhash.xxh3_64_intdigest(data[a:z]) for a, z in zip(offsets[:-1], offsets[1:])), np.uint64, last - first).view(np.int64)
                at, token, width = _candidates(found, table, widths)
                row = found.row[at]
                low = np.maximum(begins[row], at + width - window)
                high = np.minimum(begins[row + 1], at + window)
                contexts = [found.text(a, z) for a, z in zip(low.tolist(), high.tolist())]
                rows = np.concatenate((np.arange(last - first), row))
                none = last - first
                column = lambda heads, hits: pa.array(np.concatenate((heads, hits)))
                yield pa.RecordBatch.from_arrays([
                    b.column(0).take(pa.array(first + rows)), pa.array(key[rows]), pa.array(n[rows]),
                    column(np.ones(none, bool), np.zeros(len(at), bool)),
                    column(key, token.view(np.int64)), column(np.zeros(none, np.int64), at - begins[row]),
                    column(np.zeros(none, np.int64), at - low), pa.array([None] * none + contexts, pa.string())], fields)

    source = docs.select(F.col(doc_id).alias("id"), F.col(doc_text).alias("text"))
    sent = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, key long, n_words long, head boolean, token long, at long, before long, context string")
    # A head row stands for its document, with a token of its own so that heads spread over the join's partitions.
    w = prefixes.select("item_id", "words", "offset", F.col("token").alias("prefix"))
    placed = F.slice(F.split("context", " "), F.greatest((F.col("before") - F.col("offset") + 1).cast("int"), F.lit(1)), F.size("words"))
    met = sent.join(w, (F.col("token") == F.col("prefix")) & ~F.col("head") & (F.col("before") >= F.col("offset")) & (placed == F.col("words")), "left")
    begin = F.col("at") - F.col("offset")
    per = met.groupBy("id", "key").agg(
        F.max("n_words").alias("n_words"), F.count_if("head").alias("copies"), F.collect_set("item_id").alias("items"),
        F.collect_set(F.when(F.col("words").isNotNull(), F.struct(begin.alias("a"), (begin + F.size("words")).alias("z")))).alias("spans"))
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(zero.alias("n"), zero.alias("z")),
        lambda s, x: F.struct((s["n"] + F.greatest(zero, x["z"] - F.greatest(s["z"], x["a"]))).alias("n"), F.greatest(s["z"], x["z"]).alias("z")),
        lambda s: s["n"])
    named = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return (per.select(F.col("id").alias("doc_id"), "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(named, 256).alias("items_sha256"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
            .drop("_copy").withColumn("contaminated", F.col("n_hit") > 0))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-word windows of the benchmark found in every document."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
