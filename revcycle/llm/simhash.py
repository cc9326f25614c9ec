"""Near-duplicate documents by SimHash fingerprints, found through an index on fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.common import saved, utf8
from revcycle.llm.components import connected_components
from revcycle.sources.tables import read_table

#: Fingerprints compared at once by a task.
BLOCK = 1024


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the XXH64 hashes (seed 42) of a text's word shingles, repeats included. A-Z are
    lower-cased and words end at ASCII white space. A text of fewer words is one shingle; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs), np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at: at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id``, ``bits`` (the fingerprint as a signed long) of every row; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in utf8(b.column(1))), np.uint64, len(b))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, bits long")


def posting_positions(distance: int) -> list[tuple[int, ...]]:
    """Groups of byte positions to index by. Fingerprints within ``distance`` bits share at least
    ``8 - distance`` bytes, so cutting the positions into parts and indexing by every group of a fixed size inside
    a part, one of the parts holds a whole shared group. A larger group makes shorter posting lists."""
    shared = 8 - distance
    if shared < 1:
        raise ValueError("the byte index finds pairs of at most 7 differing bits")
    parts = 2 if shared > 2 else 1
    size = (shared + parts - 1) // parts
    cut = [range(i * 8 // parts, (i + 1) * 8 // parts) for i in range(parts)]
    return [g for part in cut for g in combinations(part, size)]


def _forest(bits: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (parent, child) that join the same fingerprints as all pairs within ``distance`` bits do.

    Per pair the positions with equal bytes are tallied; only pairs reaching the least tally that the distance
    allows have their differing bits counted."""
    differ = bits[:, None] ^ bits[None, :]
    tally = (differ.view(np.uint8).reshape(len(bits), len(bits), 8) == 0).sum(2, dtype=np.uint8)
    near = tally >= 8 - distance
    near[near] = np.bitwise_count(differ[near]) <= distance
    out, fresh = [], np.ones(len(bits), bool)
    for start in range(len(bits)):
        if not fresh[start]:
            continue
        fresh[start], stack = False, [start]
        while stack:
            at = stack.pop()
            found = np.flatnonzero(near[at] & fresh)
            fresh[found] = False
            out += [(at, int(x)) for x in found]
            stack += found.tolist()
    return out


def near_links(nodes: DataFrame, distance: int = 3) -> DataFrame:
    """``src``, ``dst`` between rows of ``nodes`` (``node`` long, ``bits`` long, both distinct) whose fingerprints
    are linked within ``distance`` bits: enough links to connect what all pairs would, and never all pairs of a
    crowded posting list.

    The inverted index has a posting for each group of byte positions. A list longer than ``BLOCK`` is cut into
    blocks, and every two blocks meet in a task of their own, so no task holds a whole list.
    """
    byte = lambda i: F.shiftright("bits", 8 * i).bitwiseAND(255)
    keys = [reduce(lambda key, i: F.shiftleft(key, 8).bitwiseOR(byte(i)), group, F.lit(n).cast("long"))
            for n, group in enumerate(posting_positions(distance))]
    postings = nodes.select("node", "bits", F.explode(F.array(*keys)).alias("key"))
    lengths = postings.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).filter("n > 1")
    blocks = saved(postings.join(lengths, "key")
                   .groupBy("key", "blocks", F.pmod(F.xxhash64("bits"), F.col("blocks")).alias("block"))
                   .agg(F.collect_list(F.struct("node", "bits")).alias("held")))
    alone = blocks.filter("blocks = 1").select(F.col("held").alias("left"), F.array().cast(blocks.schema["held"].dataType).alias("right"))
    many = blocks.filter("blocks > 1")
    met = many.select("key", "block", F.col("held").alias("left")).join(
        many.select("key", F.col("block").alias("other"), F.col("held").alias("right")), "key").filter("block < other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            src, dst = [], []
            for i in range(len(b)):
                sides = [b.column(c)[i].values for c in (0, 1)]
                node = np.concatenate([s.field("node").to_numpy() for s in sides])
                bits = np.concatenate([s.field("bits").to_numpy() for s in sides]).view(np.uint64)
                for x, y in _forest(bits, distance):
                    src.append(node[x])
                    dst.append(node[y])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return alone.unionByName(met.select("left", "right")).mapInArrow(run, "src long, dst long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable over links of at
    most ``distance`` differing bits, for every row of ``docs``.

    The nodes of the graph are fingerprints, so copies never meet in pairs. Null and empty texts have fingerprint zero and
    are linked like any other. Rows sharing an id keep a row each; a row with a null id links others as any row does, but
    never names a component (null if no row in it has an id).
    """
    marks = saved(fingerprints(docs, id_col, text_col, shingle))
    nodes = saved(marks.groupBy("bits").agg(F.min("id").alias("least")))
    linked = connected_components(near_links(nodes.select(F.col("bits").alias("node"), "bits"), distance))
    inside = saved(nodes.join(linked, F.col("bits") == F.col("node")).select("bits", "component", "least"))
    named = saved(inside.groupBy("component").agg(F.min("least").alias("component_id")))  # so that the join can split a large component
    alone = nodes.join(linked, F.col("bits") == F.col("node"), "left_anti").select("bits", F.col("least").alias("component_id"))
    of = inside.join(named, "component").select("bits", "component_id").unionByName(alone)
    return marks.join(of, "bits", "left").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
