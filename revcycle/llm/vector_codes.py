"""Compressing vectors: each is cut into equal parts, and each part is replaced by the index of its nearest codebook entry.

All tasks group the parts of their vectors into metric trees once and keep them for every round:

* Anchors are spread over a few thousand parts, each as far as possible from those before it, and own what is nearest to
  them. These balls are joined upwards in pairs, the tightest first, and balls that hold many parts are divided further.
* Every ball keeps its count, its sum and its radius. Going down from the root with the list of all entries, a ball
  strikes out those that cannot be nearest to any of its parts. Once a single entry is left, the ball belongs to it
  whole, and its cached sum counts without a look at its parts.

Components are whole numbers, so sums, distances and ties are exact and do not depend on how rows are spread."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.functions import bounded_broadcast
from revcycle.llm.common import saved
from revcycle.sources.tables import read_table

#: Vectors whose parts share a tree.
TREE_ROWS = 4096
#: Parts in a ball that is not divided further.
LEAF = 128
#: Scaled components stay below this size, so that squared distances fit 64 bits.
LARGEST = 1 << 28


def node_type(width: int) -> np.dtype:
    """A ball over parts of ``width`` components: its parts are those from ``start`` to ``end`` in the tree's order, and
    ``left`` is negative if it has no balls below it."""
    return np.dtype([("start", "i4"), ("end", "i4"), ("left", "i4"), ("right", "i4"), ("radius", "f8"), ("centre", "f8", (width,)), ("sum", "i8", (width,))])


def anchors(points: np.ndarray) -> list[np.ndarray]:
    """Rows of ``points`` divided among about as many anchors as the square root of their number."""
    owner = np.zeros(len(points), np.int32)
    pivots = points[:1].astype(float)
    far = np.sqrt(((points - pivots[0]) ** 2).sum(1))
    for _ in range(isqrt(len(points))):
        new = points[far.argmax()].astype(float)
        gap = np.sqrt(((pivots - new) ** 2).sum(1))
        if not far.max():
            break
        at = np.flatnonzero(2 * far >= gap[owner])  # nothing nearer to its anchor can be won over
        d = np.sqrt(((points[at] - new) ** 2).sum(1))
        won = d < far[at]
        owner[at[won]], far[at[won]] = len(pivots), d[won]
        pivots = np.vstack((pivots, new))
    return np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner))[:-1])


def part_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows of ``points`` in their tree, and its balls; the last is the root."""
    order: list[np.ndarray] = []
    balls: list[tuple] = []  # left, right, rows if it is a leaf, count, sum, centre, radius

    def leaf(rows: np.ndarray) -> int:
        total = points[rows].sum(0)
        centre = total / len(rows)
        balls.append((-1, -1, rows, len(rows), total, centre, float(np.sqrt(((points[rows] - centre) ** 2).sum(1)).max())))
        return len(balls) - 1

    def grown(rows: np.ndarray) -> int:
        owned = anchors(points[rows]) if len(rows) > LEAF else [rows]
        if len(owned) == 1:
            return leaf(rows)
        return joined([grown(rows[own]) for own in owned])

    def joined(tops: list[int]) -> int:
        count, centre, radius = (np.array([balls[t][i] for t in tops], float) for i in (3, 5, 6))
        top = np.array(tops)

        def reach(i: int) -> np.ndarray:
            """Radius of the ball around the ball ``i`` and each other."""
            gap = np.sqrt(((centre - centre[i]) ** 2).sum(1))
            both = count + count[i]
            return np.maximum(gap * count / both + radius[i], gap * count[i] / both + radius)

        apart = np.array([reach(i) for i in range(len(tops))])
        np.fill_diagonal(apart, np.inf)
        gone = np.zeros(len(tops), bool)
        for _ in range(len(tops) - 1):
            a, b = divmod(int(apart.argmin()), len(tops))
            size, total = int(count[a] + count[b]), balls[top[a]][4] + balls[top[b]][4]
            balls.append((int(top[a]), int(top[b]), None, size, total, total / size, float(apart[a, b])))
            top[a], count[a], centre[a], radius[a], gone[b] = len(balls) - 1, size, total / size, apart[a, b], True
            around = np.where(gone, np.inf, reach(a))
            around[a] = np.inf
            apart[a] = apart[:, a] = around
            apart[b] = apart[:, b] = np.inf
        return len(balls) - 1

    root = grown(np.arange(len(points)))
    nodes = np.zeros(len(balls), node_type(points.shape[1]))
    at, todo = 0, [root]
    while todo:  # leaves from left to right
        n = todo.pop()
        left, right, rows, size, total, centre, radius = balls[n]
        nodes[n] = (at, at + size, left, right, radius, centre, total)
        if rows is None:
            todo += [right, left]
        else:
            order.append(rows)
            at += size
    return np.concatenate(order).astype(np.int32), nodes


def owned_balls(nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Balls that belong to one entry whole, their entries, and the leaves that do not with the entries they still list."""
    once = np.sort(np.unique(entries, axis=0, return_index=True)[1])  # of equal entries the first owns everything
    node, entry = np.full(len(once), len(nodes) - 1), once
    balls, owners, open_leaves = [], [], []
    while len(node):
        away = ((nodes["centre"][node] - entries[entry]) ** 2).sum(1)
        by = np.lexsort((away, node))
        node, entry, away = node[by], entry[by], away[by]
        begin = np.flatnonzero(np.diff(node, prepend=-1))
        sizes = np.diff(begin, append=len(node))
        best, nearest = np.repeat(entry[begin], sizes), np.repeat(away[begin], sizes)
        # An entry goes if the whole ball lies on the nearest entry's side of the plane halfway between the two.
        between = np.sqrt(((entries[entry] - entries[best]) ** 2).sum(1))
        stays = away - nearest <= 2 * nodes["radius"][node] * between + 1e-9 * (1 + away)
        node, entry = node[stays], entry[stays]
        begin = np.flatnonzero(np.diff(node, prepend=-1))
        sizes = np.diff(begin, append=len(node))
        single = np.repeat(sizes == 1, sizes)
        balls.append(node[single])
        owners.append(entry[single])
        leaf = nodes["left"][node] < 0
        for i in np.flatnonzero((sizes > 1) & leaf[begin]):
            open_leaves.append((int(node[begin[i]]), np.sort(entry[begin[i]: begin[i] + sizes[i]])))
        node, entry = node[~single & ~leaf], entry[~single & ~leaf]
        node, entry = np.concatenate((nodes["left"][node], nodes["right"][node])), np.tile(entry, 2)
    return np.concatenate(balls), np.concatenate(owners), open_leaves


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Index of the nearest entry for every row; of equally near ones the first."""
    return ((points[:, None] - entries) ** 2).sum(2).argmin(1)


def entry_sums(points: np.ndarray, order: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and sum of the rows nearest to each entry."""
    count, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    balls, owners, leaves = owned_balls(nodes, entries)
    np.add.at(count, owners, nodes["end"][balls] - nodes["start"][balls])
    np.add.at(total, owners, nodes["sum"][balls])
    for n, listed in leaves:
        rows = points[order[nodes["start"][n]: nodes["end"][n]]]
        own = listed[nearest_entries(rows, entries[listed])]
        count += np.bincount(own, minlength=len(entries))
        np.add.at(total, own, rows)
    return count, total


def entry_codes(points: np.ndarray, order: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Index of the nearest entry for every row, found through the tree."""
    code = np.empty(len(points), np.int64)
    balls, owners, leaves = owned_balls(nodes, entries)
    for n, own in zip(balls, owners):
        code[order[nodes["start"][n]: nodes["end"][n]]] = own
    for n, listed in leaves:
        rows = order[nodes["start"][n]: nodes["end"][n]]
        code[rows] = listed[nearest_entries(points[rows], entries[listed])]
    return code


def whole_vectors(vectors: DataFrame, parts: int, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``row`` (all other columns of ``vectors``) and ``vector``, with every component x as floor(scale * x).

    Only vectors of one length take part: that of the smallest id whose vector can be cut into ``parts``. Vectors that
    are null, hold a null or non-finite component, or one too large for exact distances, take no part either."""
    x = F.col(vector_col)
    fits = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double") * scale) < LARGEST, F.lit(False))) & (F.size(x) > 0) & (F.size(x) % parts == 0)
    usable = vectors.filter(x.isNotNull() & fits)
    length = usable.agg(F.min_by(F.size(x), F.struct(F.col(id_col).isNull(), F.col(id_col), F.size(x)))).first()[0]
    others = [F.col(c) for c in vectors.columns if c != vector_col]
    return usable.filter(F.size(x) == (length or 0)).select(
        F.struct(*others).alias("row"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("vector"))


def first_codebooks(whole: DataFrame, parts: int, entries: int, id_col: str) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as an array by part, entry and component. An id that several
    vectors share gives its least vector; null comes after all ids."""
    name = F.col("row").getField(id_col)
    ids = whole.select(name.alias("id")).distinct().orderBy(F.asc_nulls_last("id")).limit(entries)
    chosen = whole.join(F.broadcast(ids), name.eqNullSafe(F.col("id")), "left_semi").groupBy(name.alias("id")).agg(F.min("vector").alias("vector"))
    found = np.array([r.vector for r in chosen.orderBy(F.asc_nulls_last("id")).collect()], np.int64)  # at most one for each entry
    return found.reshape(len(found), parts, -1).transpose(1, 0, 2)


def part_trees(whole: DataFrame, parts: int) -> DataFrame:
    """The vectors in groups of up to ``TREE_ROWS``, each with a tree for every part position."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), TREE_ROWS):
                b = batch.slice(first, TREE_ROWS)
                data = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(b), parts, -1)
                trees = [part_tree(data[:, p].astype(np.int64)) for p in range(parts)]
                columns = [pa.ListArray.from_arrays(pa.array([0, len(b)], pa.int32()), b.column(0)), pa.array([data.astype("i4").tobytes()], pa.binary()),
                           *(pa.array([[t[i].tobytes() for t in trees]], pa.list_(pa.binary())) for i in (0, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["rows", "vectors", "orders", "nodes"])

    binaries = T.ArrayType(T.BinaryType())
    return whole.mapInArrow(grow, T.StructType([
        T.StructField("rows", T.ArrayType(whole.schema["row"].dataType)), T.StructField("vectors", T.BinaryType()),
        T.StructField("orders", binaries), T.StructField("nodes", binaries)]))


def _grown(batch: pa.RecordBatch, parts: int, width: int) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """For each group of a batch its place, and for every part position the parts, their order and their tree."""
    for i in range(len(batch)):
        data = np.frombuffer(batch.column("vectors")[i].as_buffer(), "i4").reshape(-1, parts, width).astype(np.int64)
        yield i, [(data[:, p], np.frombuffer(batch.column("orders")[i][p].as_buffer(), np.int32),
                   np.frombuffer(batch.column("nodes")[i][p].as_buffer(), node_type(width))) for p in range(parts)]


def refined(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay."""
    parts, size, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((parts, size, width + 1), np.int64)
        for b in batches:
            for _, group in _grown(b, parts, width):
                for p, tree in enumerate(group):
                    count, total = entry_sums(*tree, books[p])
                    held[p, :, 0] += count
                    held[p, :, 1:] += total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(held.size)), pa.array(held.ravel())], ["place", "total"])

    sums = trees.select("vectors", "orders", "nodes").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total"))
    held = np.zeros((parts, size, width + 1), np.int64)
    for place, total in sums.collect():  # one number for each component of the codebooks
        held.flat[place] = total
    used = held[:, :, :1] > 0
    return np.where(used, held[:, :, 1:] // np.maximum(held[:, :, :1], 1), books)


def encoded(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """``row``, ``code`` (an entry's index for every part position) and ``error`` (squared distances to them, summed)."""
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, group in _grown(b, parts, width):
                codes = np.stack([entry_codes(*tree, books[p]) for p, tree in enumerate(group)], 1)
                error = sum(((tree[0] - books[p][codes[:, p]]) ** 2).sum(1) for p, tree in enumerate(group))
                each = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * parts, pa.int32()), pa.array(codes.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([b.column("rows")[i].values, each, pa.array(error)], ["row", "code", "error"])

    return trees.mapInArrow(encode, T.StructType([
        T.StructField("row", trees.schema["rows"].dataType.elementType), T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]))


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, id_col: str = "vec_id",
             vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors as ``encoded`` gives them, and the codebooks by part position, entry and component.

    Codebooks start from the vectors with the smallest ids and are refined ``rounds`` times over all vectors. With fewer
    vectors than ``entries`` they are shorter; without any there are no codes. ``whole_vectors`` says what is left out.
    Repeated rows get equal codes."""
    whole = whole_vectors(vectors, parts, id_col, vector_col, scale)
    books = first_codebooks(whole, parts, entries, id_col) if not whole.isEmpty() else np.zeros((parts, 0, 0), np.int64)
    trees = saved(part_trees(whole, parts))
    for _ in range(rounds if books.size else 0):
        books = refined(trees, books)
    return encoded(trees, books), books


def hex_code(code: str | Column) -> Column:
    """Entry indices as two lower-case hex digits each."""
    return F.array_join(F.transform(code, lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with its label, and a digest of the codebooks."""
    found, books = compress(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    codes = saved(found.select("row.vec_id", "row.label", hex_code("code").alias("code"), "error"))
    by_label = saved(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return codes.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
