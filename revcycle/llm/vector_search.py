"""Approximate nearest neighbours by cosine, through an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.llm.common import saved
from revcycle.sources.tables import read_table

#: Vectors that the centroids are fitted on at most.
MOST_SAMPLE = 20_000
#: Bytes of queries that a task holds at most (about), while the vectors of its share of the index pass by.
QUERY_BYTES = 32 << 20
#: Vectors in a share of the index at least (about), and shares at most. Every query is sent to every share.
SHARE, SHARES = 8192, 64
#: Rows and columns of the products that are worked out at once.
BLOCK = 2048
#: Share of the index that a query visits. Vectors without clusters need this much for a recall over 0.9.
VISITED = 0.85


def centroids(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spaced rows; an empty cluster keeps its centre."""
    centre = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        near = squared_distances(vectors, centre).argmin(1)
        for c in np.unique(near):
            centre[c] = vectors[near == c].mean(0)
    return centre


def squared_distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ centre.T + (centre**2).sum(1)


def cells_in_order(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by summed distance, smallest first: a heap holds the next pair of each sorted row that has
    been reached."""
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap = [(left[a[0]] + right[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (left[a[i]] + right[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (left[a[i + 1]] + right[b[0]], i + 1, 0))


def _unit(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    raw = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return raw, raw / np.linalg.norm(raw, axis=1)[:, None]


def _cosines(q: np.ndarray, x: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    """The cosine of each ``q[row]`` and ``x[col]`` in double precision, by one formula for all."""
    out = np.empty(len(row))
    for i in range(0, len(row), 1 << 16):
        a, b = q[row[i: i + (1 << 16)]], x[col[i: i + (1 << 16)]]
        out[i: i + (1 << 16)] = np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))
    return out


class Nearest:
    """The ``most`` nearest vectors to each of some queries, of all that have been offered so far."""

    def __init__(self, vectors: np.ndarray, unit: np.ndarray, cells: np.ndarray, most: int):
        self.vectors, self.unit, self.cells, self.most = vectors, unit.astype(np.float32), cells, most
        self.score = np.full((len(vectors), most), -np.inf)
        self.ids = np.full((len(vectors), most, most), np.iinfo(np.int64).max)  # of each vector found, ascending
        self.slack = 2.0 ** -23 * (vectors.shape[1] + 8)  # more than single precision can be wrong by, twice

    def offer(self, vectors: np.ndarray, unit: np.ndarray, ids: np.ndarray, cell: int) -> None:
        """Compare vectors of a cell with the queries that visit it."""
        visiting = np.flatnonzero(self.cells[:, cell >> 3] >> (7 - (cell & 7)) & 1)
        unit = unit.astype(np.float32)
        for i, j in product(range(0, len(visiting), BLOCK), range(0, len(unit), BLOCK)):
            asked, some = visiting[i: i + BLOCK], unit[j: j + BLOCK]
            near = self.unit[asked] @ some.T
            least = self.score[asked, -1] - self.slack
            hit = near >= least[:, None]
            if len(some) > self.most and hit.sum() > 4 * self.most * len(asked):  # the best of these vectors alone rule out most others
                best = np.partition(near, len(some) - self.most, axis=1)[:, len(some) - self.most]
                hit = near >= np.maximum(least, best - self.slack)[:, None]
            row, col = np.nonzero(hit)
            if len(row):
                self._keep(asked[row], _cosines(self.vectors, vectors, asked[row], col + j), ids[col + j])

    def _keep(self, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        old = np.unique(row)
        row = np.concatenate([row, np.repeat(old, self.most)])
        score, ids = np.concatenate([score, self.score[old].ravel()]), np.concatenate([ids, self.ids[old].reshape(-1, self.most)])
        order = np.lexsort((ids[:, 0], -score, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        top = order[place < self.most]  # in the order of ``old``, as many for each
        self.score[old], self.ids[old] = score[top].reshape(-1, self.most), ids[top].reshape(-1, self.most, self.most)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, visited: float = VISITED, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine, in double precision) of the ``k`` nearest of
    ``vectors`` to each row of ``queries``, the query's own id left out; ties go to the smaller id.

    Unit vectors are cut into halves, and each half is quantised by centroids of its own, so few centroids make many
    cells. A query visits cells by summed distance until they hold the share ``visited`` of all vectors; everything in
    them is ranked by its exact cosine. The centroids come from at most ``MOST_SAMPLE`` vectors, the index holds all.

    Vectors are dealt to shares of the index and queries to parts. A task holds one part and reads one share, cell by cell,
    so its memory is bounded by the part, and what is sent grows with the shares and parts, not with the cells visited.

    Equal vectors are indexed once, with their ``k + 1`` smallest ids, which is all that a result can show. Rows with
    a null id, and vectors that are null, zero, hold null or non-finite parts, or differ in length from most,
    take no part.
    """
    single = all(df.schema[vector_col].dataType == T.ArrayType(T.FloatType()) for df in (vectors, queries))
    vector = "array<float>" if single else "array<double>"  # single precision is kept as it is, in half the room

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(vector).alias("v"))
        fine = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("v", lambda x: x != 0)
        return rows.filter(F.col("id").isNotNull() & fine)

    spark = vectors.sparkSession
    rows = usable(vectors)
    counted = rows.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").first()
    result = "query_id long, rank int, vec_id long, score double"
    if counted is None:
        return spark.createDataFrame([], result)
    dims, total = counted
    half = dims // 2
    place = Window.partitionBy("v").orderBy("id")
    once = saved(rows.filter(F.size("v") == dims).distinct().withColumn("place", F.row_number().over(place)).filter(F.col("place") <= k + 1)
                 .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    sample = once.orderBy(F.xxhash64("v")).limit(MOST_SAMPLE).select("v").toArrow().column("v").combine_chunks()
    sample = _unit(sample, dims)[1]
    size = int(np.clip(np.sqrt(total / 1000), 1, 31).round()) + 1
    size = min(size, len(sample))
    books = centroids(sample[:, :half], size), centroids(sample[:, half:], size)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            unit = _unit(b.column(0), dims)[1]
            pair = [squared_distances(x, c).argmin(1) for x, c in zip((unit[:, :half], unit[:, half:]), books)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array((pair[0] * size + pair[1]).astype(np.int32))], ["v", "ids", "cell"])

    index = saved(once.mapInArrow(cells, f"v {vector}, ids array<long>, cell int"))
    held = dict(index.groupBy("cell").agg(F.count("*")).collect())  # at most one row for each pair of centroids
    enough = visited * sum(held.values())

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            unit = _unit(b.column(0), dims)[1]
            chosen = np.zeros((len(b), size * size), bool)
            for q, (x, y) in enumerate(zip(squared_distances(unit[:, :half], books[0]), squared_distances(unit[:, half:], books[1]))):
                seen = 0
                for i, j in cells_in_order(x, y):
                    if n := held.get(i * size + j):
                        chosen[q, i * size + j] = True
                        seen += n
                        if seen >= enough:
                            break
            cells = pa.array([c.tobytes() for c in np.packbits(chosen, axis=1)], pa.binary())  # a bit for each cell
            yield pa.RecordBatch.from_arrays([*b.columns, cells], ["v", "query", "cells"])

    asked = usable(queries).filter(F.size("v") == dims)
    distinct = asked.groupBy("v").agg(F.min("id").alias("query"))
    shares = int(np.clip(-(-sum(held.values()) // SHARE), 1, SHARES))
    parts = max(1, -(-distinct.count() * dims * 8 // QUERY_BYTES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sent = distinct.mapInArrow(visits, f"v {vector}, query long, cells binary").withColumn("part", F.pmod(F.xxhash64("v"), F.lit(parts)).cast("int")).select(
        every(shares).alias("share"), "part", F.lit(-1).alias("cell"), "v", F.array("query").alias("ids"), "cells")
    # Cells follow each other through the shares, so most are whole in one and a crowded one fills several.
    count = np.array([held.get(c, 0) for c in range(size * size)])
    within = F.pmod(F.xxhash64("v"), F.get(F.lit(count.tolist()), F.col("cell")))
    share = F.floor((F.get(F.lit((np.cumsum(count) - count).tolist()), F.col("cell")) + within) * shares / int(count.sum())).cast("int")
    stored = index.select(share.alias("share"), every(parts).alias("part"), "cell", "v", "ids", F.lit(None).cast("binary").alias("cells"))
    tile = (F.col("part") * shares + F.col("share")).alias("tile")
    tiles = (sent.unionByName(stored).select(tile, "cell", "v", "ids", "cells").repartitionById(shares * parts, "tile")
             .sortWithinPartitions("tile", "cell"))  # queries first

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[pa.RecordBatch]:
            score, ids = top.score.ravel(), top.ids.reshape(-1, k + 1)
            for i in range(0, len(score), 1 << 16):
                some = np.flatnonzero(score[i: i + (1 << 16)] > -np.inf) + i
                held = ids[some] < np.iinfo(np.int64).max
                ends = np.concatenate([[0], np.cumsum(held.sum(1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(names[some // (k + 1)]), pa.ListArray.from_arrays(ends, ids[some][held]), pa.array(score[some])],
                                                 ["query", "ids", "score"])

        now, waiting, top, names = None, [], None, None
        for b in batches:
            place = b.column(0).to_numpy().astype(np.int64) * (size * size + 1) + b.column(1).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(b)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                run, cell = b.slice(first, last - first), b.column(1)[first].as_py()
                if (tile := b.column(0)[first].as_py()) != now:
                    if top:
                        yield from found()
                    now, waiting, top = tile, [], None
                if cell < 0:
                    waiting.append(run)
                    continue
                if waiting:
                    held = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    names = held.column(3).flatten().to_numpy()
                    cells = np.frombuffer(b"".join(held.column(4).to_pylist()), np.uint8).reshape(len(held), -1)
                    top, waiting = Nearest(*_unit(held.column(2), dims), cells, k + 1), []
                if top:
                    ids = run.column(3)
                    lengths = ids.value_lengths().to_numpy()
                    padded = np.full((len(run), k + 1), np.iinfo(np.int64).max)
                    padded[np.arange(k + 1) < lengths[:, None]] = ids.flatten().to_numpy()
                    top.offer(*_unit(run.column(2), dims), padded, cell)
        if top:
            yield from found()

    found = tiles.mapInArrow(rank, "query long, ids array<long>, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    top = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1).groupBy("query").agg(
        F.collect_list(F.struct((-F.col("score")).alias("s"), "ids")).alias("found"))
    answers = distinct.join(top, "query").select("v", F.array_sort(F.flatten(F.transform(
        "found", lambda f: F.transform(f["ids"], lambda i: F.struct(f["s"].alias("s"), i.alias("id")))))).alias("found"))
    own = asked.join(answers, "v").select(F.col("id").alias("query_id"), F.slice(F.filter("found", lambda f: f["id"] != F.col("id")), 1, k).alias("found"))
    return own.select("query_id", F.posexplode("found").alias("at", "f")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("f.id").alias("vec_id"), (-F.col("f.s")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
