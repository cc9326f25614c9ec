"""Repeated passages: bytes covered by long strings that also start elsewhere.

A corpus has one suffix per byte, too many to sort. Only whether two suffixes agree for a whole ``length`` of bytes
matters here, so suffixes are compared by hash and settled many at a time:

1. Every start is assigned to its anchor, the smallest gram hash among its next ``length`` bytes. Equal strings have
   equal anchors at equal offsets. Neighbouring starts with one anchor, on one side of half a ``length`` before it,
   are a run, a row of a few numbers. Its core is what all strings that such a run can have share.
2. A run whose core occurs nowhere else repeats nothing. A run equal to another from its first start to the end of
   its last string is repeated as a whole.
3. Only the runs between are looked up in their texts, in blocks of up to 16 starts. The bytes that all strings of a
   block share are its core; the bytes around it are carried along and compared where cores agree.

Counts are aggregated before they are joined back, so neither a passage in a third of all documents nor a large
group of copies gathers in one task or meets in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.llm.common import saved, text_slices, utf8
from revcycle.sources.tables import read_table

#: Bytes of an anchor string.
GRAM = 32
#: Starts in a block.
BLOCK = 16
#: Marks for telling texts apart before they are joined, in words of 64 (2 MB).
MARK_WORDS = 1 << 18

_BASE = 0xD6E8FEB86659FD93


class PrefixHash:
    """Polynomial hashes of all prefixes of some bytes, from which the hash of any substring follows at once."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        inverse[:1] = 1
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * np.cumprod(inverse))))
        power = np.full(n + 1, _BASE, np.uint64)
        power[0] = 1
        self.power = np.cumprod(power)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.power[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
        return h ^ (h >> np.uint64(32))


def anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """For each start, the position of the smallest of the ``span`` hashes from there on (the first of equals)."""
    key = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    n = len(grams) - span + 1
    padded = np.full(-(-len(grams) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(grams)] = key
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return (np.minimum(ahead[:n], behind[span - 1: span - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor's distance from the first start, core hash and hash of the whole, of
    every run of a text. Starts more than half a ``length`` before their anchor are a run of their own."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    prefix = PrefixHash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = prefix.of(at, at + GRAM)
    anchor = anchors(grams, length - GRAM + 1)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    half = (length - GRAM) // 2 + 1
    turn = anchor[first] - half  # the last start that is this far before its anchor
    far, near = first <= turn, last > turn
    anchor = np.concatenate((anchor[first[far]], anchor[first[near]]))
    begin = anchor - np.repeat((half, 0), (far.sum(), near.sum()))  # of the bytes that all strings of such a run share
    last = np.concatenate((np.minimum(last, turn)[far], last[near]))
    first = np.concatenate((first[far], np.maximum(first, turn + 1)[near]))
    ahead = anchor - first
    salt = lambda n: n.astype(np.uint64) * np.uint64(_BASE)
    return first, last - first + 1, ahead, prefix.of(begin, begin - half + 1 + length) ^ salt(anchor - begin), prefix.of(first, last + length) ^ salt(ahead)


def blocks(data: bytes, first: int, n: int, ahead: int, length: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Blocks of a run: where the core begins, the core's digest with its offset from the anchor, and the bytes that
    the block's strings have before and after it."""
    anchor = first + ahead
    last = first + n - 1
    for j in range((anchor - last) // BLOCK, ahead // BLOCK + 1):
        begin = anchor - j * BLOCK
        end = begin - BLOCK + 1 + length
        core = hashlib.blake2b(data[begin:end], digest_size=12, salt=j.to_bytes(4, "little")).digest()
        yield begin, core, data[max(begin - BLOCK + 1, first): begin], data[end: min(end + BLOCK - 1, last + length)]


def _same_text(df: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    return df.join(spans, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_key") == F.col("key")), how).drop("id", "key", "_id", "_key")


def _split(keyed: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts that may be among the ``id`` and ``key`` of ``wanted``, and texts that are not. Each wanted text sets one of a fixed
    number of marks, few enough for every task to have them all, so most other texts need not be moved to be told apart."""
    mark = lambda id_col, key: F.xxhash64(id_col, key)
    word = lambda h: F.shiftright(h, 6).bitwiseAND(MARK_WORDS - 1)
    bit = lambda h: h.bitwiseAND(63).cast("int")
    marks = wanted.select(mark("id", "key").alias("_h")).groupBy(word(F.col("_h")).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("_h")))).alias("_marks"))
    h = mark("_id", "_key")
    seen = keyed.join(F.broadcast(marks), word(h) == F.col("_word"), "left").withColumn("_seen", F.coalesce(F.getbit("_marks", bit(h)), F.lit(0)) == 1)
    return tuple(seen.filter(c).select(*keyed.columns) for c in ("_seen", "not _seen"))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents with ``_id`` and ``_key``, which together tell a text from others under the same id."""
    return docs.withColumns({"_id": F.col(id_col), "_key": F.coalesce(F.hash(text_col), F.lit(0))})


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``key`` and ``spans`` (first byte and byte after the last; they may overlap) of every text with a string
    of ``length`` bytes that also starts anywhere else, in the same text or another."""
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM} bytes")
    keyed = _keyed(docs.select(id_col, text_col), id_col, text_col)
    kind = keyed.schema["_id"].dataType.simpleString()

    bits = (length + 1).bit_length()  # a run's length and the distance of its anchor share a number with its start

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held, size = [], 0
            for i, t in enumerate(utf8(b.column(2))):
                first, n, ahead, gram, whole = runs(np.frombuffer(t.as_buffer(), np.uint8), length)
                held.append((np.full(len(first), i), (first << bits | n) << bits | ahead, gram.view(np.int64), whole.view(np.int64)))
                size += len(first)
                if size > 100_000 or i == len(b) - 1:
                    row, run, gram, whole = map(np.concatenate, zip(*held))
                    yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(row)), b.column(1).take(pa.array(row)), pa.array(run), pa.array(gram), pa.array(whole)],
                                                     ["id", "key", "run", "gram", "whole"])
                    held, size = [], 0

    # The runs of a corpus are many times more than those that repeat. Finding them twice is cheaper than keeping them.
    every = keyed.select("_id", "_key", text_col).mapInArrow(find, f"id {kind}, key int, run long, gram long, whole long")
    grams = every.groupBy("gram").agg(F.count("*").alias("times"), (F.min("whole") != F.max("whole")).alias("mixed")).filter("times > 1")
    shared = saved(every.join(grams.select("gram", "mixed"), "gram"))

    # Cores with runs of more than one kind: one run of each kind is looked at again.
    kinds = shared.filter("mixed").groupBy("gram", "whole").agg(F.count("*").alias("times"), F.min(F.struct("id", "key", "run")).alias("one"))
    again = saved(kinds.groupBy("one.id", "one.key").agg(F.collect_list("one.run").alias("runs")))
    repeated = shared.filter("not mixed").select("id", "key", "run").unionByName(
        shared.filter("mixed").join(kinds.filter("times > 1").select("gram", "whole"), ["gram", "whole"]).select("id", "key", "run"))
    first = F.shiftright("run", 2 * bits)
    settled = repeated.select("id", "key", first.alias("a"), (first + F.shiftright("run", bits).bitwiseAND((1 << bits) - 1) - 1 + length).alias("z"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "key", "begin", "core", "before", "after"]
        for b in batches:
            for i, t in enumerate(utf8(b.column(2))):
                data = t.as_py()
                rows = [x for r in b.column(3)[i].as_py() for x in blocks(data, r >> 2 * bits, r >> bits & (1 << bits) - 1, r & (1 << bits) - 1, length)]
                begin, core, before, after = zip(*rows)
                same = pa.array(np.full(len(rows), i))
                yield pa.RecordBatch.from_arrays([b.column(0).take(same), b.column(1).take(same), pa.array(begin, pa.int64()),
                                                  *(pa.array(x, pa.binary()) for x in (core, before, after))], names)

    texts = _split(keyed, again)[0].join(again, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_key") == F.col("key"))).select("_id", "_key", text_col, "runs")
    cores = saved(texts.mapInArrow(cut, f"id {kind}, key int, begin long, core binary, before binary, after binary"))
    common = cores.groupBy("core").agg(F.count("*").alias("times")).filter("times > 1").select("core")
    back, ahead = F.octet_length("before"), F.octet_length("after")
    around = F.concat(F.expr("substring(before, octet_length(before) - back + 1, back)"), F.expr(f"substring(after, 1, {BLOCK - 1} - back)"))
    string = ["string", "check"]
    starts = cores.join(common, "core").withColumn("back", F.explode(F.sequence(F.lit(BLOCK - 1) - ahead, back))).select(
        "id", "key", (F.col("begin") - F.col("back")).alias("a"), F.xxhash64("core", "back", around).alias("string"), F.hash("core", "back", around).alias("check"))
    met = starts.join(starts.groupBy(*string).agg(F.count("*").alias("times")).filter("times > 1").select(*string), string)
    return settled.unionByName(met.select("id", "key", "a", (F.col("a") + length).alias("z"))).groupBy("id", "key").agg(
        F.collect_set(F.struct("a", "z")).alias("spans"))


def merged(spans: list | np.ndarray | None) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch made one."""
    out: list[list[int]] = []
    for a, z in sorted((s["a"], s["z"]) for s in (spans if spans is not None else ())):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], z)
        else:
            out.append([a, z])
    return [tuple(x) for x in out]


def kept_bytes(text: bytes, cut: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in cut for x in span), len(text)]
    return b"".join(text[a:z] for a, z in zip(edges[::2], edges[1::2]))


def with_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``_spans`` of each text's repeated spans (null if it has none)."""
    spans = saved(repeated_spans(docs, length, id_col, text_col).withColumnRenamed("spans", "_spans"))
    some, others = _split(_keyed(docs, id_col, text_col), spans)
    none = F.lit(None).cast(spans.schema["_spans"].dataType).alias("_spans")
    return _same_text(some, spans, "left").unionByName(others.select(*docs.columns, none))


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated spans cut from each text, and a column ``_cut`` that says whether there were any. A character
    that a span cuts in two is dropped. Null texts stay null."""
    marked = with_spans(docs, length, id_col, text_col).select(*docs.columns, "_spans")
    names, place = [*docs.columns, "_cut"], docs.columns.index(text_col)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, texts in text_slices(batches, text_col):
            *columns, spans = b.columns
            cut = spans.is_valid()
            if spans.null_count < len(b):
                kept = [kept_bytes(t, merged(s)).decode("utf-8", "ignore") for t, s in zip(texts, spans.to_pylist())]
                columns[place] = pc.if_else(cut, pa.array(kept, columns[place].type), columns[place])
            yield pa.RecordBatch.from_arrays([*columns, cut], names)

    return marked.mapInArrow(strip, T.StructType([*docs.schema.fields, T.StructField("_cut", T.BooleanType())]))


def repeat_report(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of the remaining bytes)
    for every row of ``docs``. Texts shorter than ``length``, empty and null ones lose nothing; repeated rows are copies
    of each other and lose all they have from ``length`` bytes on."""
    source = with_spans(docs.select(id_col, text_col), length, id_col, text_col).select(id_col, text_col, "_spans")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for t, s in zip(utf8(b.column(1)), b.column(2)):
                text, cut = t.as_py(), merged(s.as_py())
                rows.append((len(text), sum(z - a for a, z in cut), len(cut), hashlib.sha256(kept_bytes(text, cut)).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),)]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return source.mapInArrow(report, f"doc_id {source.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once strings of 400 bytes that also start elsewhere are removed."""
    return repeat_report(read_table(spark, folder, "documents"))
