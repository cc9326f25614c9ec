"""Sampled subword segmentations: distinct encodings of each text, drawn without replacement, and their decoding."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.common import byte_chunks, tokenizer_path, utf8
from revcycle.sources.tables import read_table

#: Text bytes whose lattices are held at once.
BATCH_BYTES = 4 << 20

_MARK = "▁".encode()


#: Odd step between the counters of random numbers: 2**64 over the golden ratio.
_STEP = 0x9E3779B97F4A7C15
#: Multiplier of the congruential generator that goes on from a unit's seed (Knuth's MMIX).
_TIMES = np.uint64(6364136223846793005)


def _mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64's hash of each counter, in place."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _unit_seeds(seeds: np.ndarray, sample: int, sizes: np.ndarray) -> np.ndarray:
    """A seed for every unit, from its text's seed, the sample's number and its place among the ``sizes`` units of the text."""
    own = _mixed(seeds + np.uint64((sample + 1) * _STEP % 2**64))
    own -= (np.cumsum(sizes) - sizes).astype(np.uint64) * np.uint64(_STEP)
    return _mixed(np.repeat(own, sizes) + np.arange(sizes.sum(), dtype=np.uint64) * np.uint64(_STEP))


class Lattices:
    """Piece lattices of distinct units, compiled together, from which paths are drawn forwards.

    Pieces are weighted by their rank in the vocabulary (Zipf's law), raised to ``alpha``. An edge's probability is
    that of all paths through it among those through its start, from sums over the lattice taken backwards, so a
    path drawn edge by edge has exactly its own share. Characters without a piece are spelt in byte pieces."""

    def __init__(self, path: str, alpha: float = 1.0):
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        size = sp.get_piece_size()
        rank = np.array([min(-sp.get_score(i), size) for i in range(size)])
        self.weight = (-alpha * (np.log(rank + 2.0) + np.log(np.log(size)))).astype(np.float32)
        self.bytes = np.zeros(256, np.int32)
        steps: list[dict[int, int]] = [{}, {}]
        ends = [-1, -1]
        for i in range(size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                at = 1
                for b in piece.encode().replace(_MARK, b" "):
                    if b not in steps[at]:
                        steps[at][b] = len(steps)
                        steps.append({})
                        ends.append(-1)
                    at = steps[at][b]
                ends[at] = i
        self.weight[self.bytes] = -alpha * 2 * np.log(size)
        self.weight = np.append(self.weight, np.float32(-np.inf))  # piece -1: none
        self.step = np.zeros((len(steps), 256), np.int32)
        for at, to in enumerate(steps):
            for b, s in to.items():
                self.step[at, b] = s
        self.ends = np.array(ends, np.int32)

    def compile(self, units: list[bytes]) -> None:
        """Take the lattices of these units; their places in the list name them from now on."""
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        self.length, self.slot, self.groups = lengths, np.zeros(len(units), np.int64), {}
        for part in _by_length(lengths):
            n = int(lengths[part[0]])
            self.slot[part] = np.arange(len(part))
            self.groups[n] = self._group(np.frombuffer(b"".join([units[i] for i in part]), np.uint8).reshape(-1, n))

    def _group(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        m, n = text.shape
        pieces = []
        for i in range(n):
            at, found = np.ones(m, np.int32), []
            for b in range(i, n):
                at = self.step[at, text[:, b]]
                if not at.any():
                    break
                found.append(self.ends[at])
            pieces.append(found)
        deep = max(map(len, pieces)) or 1
        ids = np.full((m, n, deep), -1, np.int32)
        for i, found in enumerate(pieces):
            for d, x in enumerate(found):
                ids[:, i, d] = x
        width = np.select([text < 128, text < 192, text < 224, text < 240], [1, 0, 2, 3], 4)
        for w in range(1, 5):
            own = ids[:, :, w - 1] >= 0 if w <= deep else np.zeros((m, n), bool)
            row, col = np.nonzero((width == w) & ~own)
            for b in range(w):
                ids[row, col + b, 0] = self.bytes[text[row, col + b]]
        onward = np.full((m, n + deep), -np.inf, np.float32)
        onward[:, n] = 0
        chance = np.zeros(ids.shape, np.float32)
        for i in range(n - 1, -1, -1):
            reach = max(len(pieces[i]), 1)
            w = self.weight[ids[:, i, :reach]] + onward[:, i + 1: i + 1 + reach]
            top = w.max(1)
            top[top == -np.inf] = 0
            sums = np.cumsum(np.exp(w - top[:, None]), axis=1)
            total = np.maximum(sums[:, -1], np.float32(1e-30))
            onward[:, i] = np.where(sums[:, -1] > 0, np.log(total) + top, -np.inf)
            chance[:, i, :reach] = sums / total[:, None]
            chance[:, i, reach:] = chance[:, i, reach - 1: reach]
        return ids, chance

    def draw(self, units: np.ndarray, start: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
        """One path through each of ``units`` from byte ``start``: pieces, their edges' probabilities, their starts,
        all end to end, and the number of pieces of each unit. A unit's path depends on its own seed alone."""
        count = np.zeros(len(units), np.int64)
        parts = []
        lengths = self.length[units]
        for who in _by_length(lengths):
            n = int(lengths[who[0]])
            ids, chance = self.groups[n]  # chances run up over the edges of a start
            slot, at, seed, turn = self.slot[units[who]], start[who], seeds[who], 0
            while True:
                live = np.flatnonzero(at < n)
                if len(live) < len(at):
                    who, slot, at, seed = who[live], slot[live], at[live], seed[live]
                if not len(who):
                    break
                sums = chance[slot, at]
                seed *= _TIMES
                seed += np.uint64(_STEP)
                share = (seed >> np.uint64(40)).astype(np.float32) * np.float32(2**-24 * (1 - 2**-22))
                edge = (sums > (share * sums[:, -1])[:, None]).argmax(1)
                row = np.arange(len(who))
                parts.append((who, turn, ids[slot, at, edge], sums[row, edge] - np.where(edge, sums[row, edge - 1], 0), at))
                count[who] += 1
                at, turn = at + edge + 1, turn + 1
        first = np.cumsum(count) - count
        pieces, chances, starts = (np.empty(count.sum(), t) for t in (np.int32, np.float32, np.int32))
        for who, turn, i, p, at in parts:
            where = first[who] + turn
            pieces[where], chances[where], starts[where] = i, p, at
        return pieces, chances, starts, count


#: Standard Gumbel noise above this has a chance under 1e-16.
_MOST_NOISE = 37.0


def _units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Units of the texts, one after another, as places in the list of distinct units, and their number in each text.

    No piece runs over the start of a word, so a text's lattice is a chain of the lattices of its units: spaces, then
    other bytes."""
    joined = b"".join(texts)
    begins = np.cumsum([0, *map(len, texts)])
    space = np.frombuffer(joined, np.uint8) == ord(" ")
    start = space.copy()
    start[1:] &= ~space[:-1]
    start[begins[:-1][np.diff(begins) > 0]] = True
    edges = np.append(np.flatnonzero(start), len(joined))
    coded = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(joined)]).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), np.diff(np.searchsorted(edges[:-1], begins)), coded.dictionary.to_pylist()


def _by_length(lengths: np.ndarray) -> list[np.ndarray]:
    """Places of equal lengths together."""
    if not len(lengths):
        return []
    order = np.argsort(lengths.astype(np.uint16) if lengths.max() < 1 << 16 else lengths, kind="stable")  # radix sort
    return np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)


def _below(chance: np.ndarray, most: float, rng: np.random.Generator) -> np.ndarray:
    """Gumbel variables located at the logarithms of ``chance``, each conditioned on being at most ``most``; minus
    infinity where the chance is zero."""
    with np.errstate(divide="ignore", over="ignore"):
        return -np.log(np.exp(-most) + rng.standard_exponential(len(chance)) / chance)


class _Path:
    """A drawn segmentation with its perturbed score and, for its pieces, the best perturbed score among the other
    ways to go on from a piece's start. These are drawn only as far along the path as the next best can lie: what
    branches off later has the probability of everything before it against it."""

    def __init__(self, unit, start, piece, chance, score, rng, fork=0, taken=None):
        self.unit, self.start, self.piece, self.chance, self.score, self.rng = unit, start, piece, chance, score, rng
        self.taken = taken or {}  # edges ruled out at a piece's start besides its own, with their probability
        self.before = np.cumsum(np.log(chance), dtype=np.float64)
        self.log_prob = float(self.before[-1]) if len(piece) else 0.0
        # Branches off the part shared with an earlier path wait there.
        self.rest = np.full(fork, -np.inf)

    def next_branch(self) -> tuple[float, int]:
        """Largest perturbed score among the branches, and the piece at whose start it leaves (-inf: none is left)."""
        while True:
            n = len(self.rest)
            at = int(self.rest.argmax()) if n else 0
            best = float(self.rest[at]) if n else -np.inf
            if n == len(self.piece) or n and best > self.before[n - 1] + _MOST_NOISE:
                return best, at
            more = slice(n, n + max(128, n))
            left = 1.0 - self.chance[more].astype(np.float64)
            for i, (_, p) in self.taken.items():
                if n <= i < n + len(left):
                    left[i - n] -= p
            left[left <= 1e-6] = 0.0  # what rounding leaves of a start with one edge
            left[1:] *= np.exp(self.before[more][:-1])
            left[0] *= np.exp(self.before[n - 1]) if n else 1.0
            self.rest = np.concatenate((self.rest, _below(left, self.score, self.rng)))


def sample_segmentations(texts: list[bytes], seeds: list[int], lattices: Lattices, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``samples`` distinct segmentations of each text: piece ids, log-probability and inclusion score.

    Gumbel top-k over the lattice: every path has its log-probability plus Gumbel noise, and the largest are
    taken in order. The noise is drawn from the top down. The best path below a node inherits the node's value, so a
    path is followed at once to its end, and the branches that it passes by wait in a queue under the largest value
    they can hold. That value is exact, which makes the best-first search return paths in their final order. The
    next value in the queue after the last sample is the threshold that the inclusion scores refer to.
    """
    spelt = [b" " + t.replace(_MARK, b" ") if t else b"" for t in texts]
    flat, sizes, distinct = _units(spelt)
    lattices.compile(distinct)
    held = np.split(flat, np.cumsum(sizes)[:-1])
    rngs = [np.random.Generator(np.random.Philox(key=s)) for s in seeds]
    own = np.array(seeds, np.uint64)
    out: list[list[_Path]] = [[] for _ in texts]
    queues: list[list] = [[] for _ in texts]

    def add(doc: int, path: _Path) -> None:
        out[doc].append(path)
        value, at = path.next_branch()
        heapq.heappush(queues[doc], (-value, len(out[doc]) - 1, at))

    pieces, chances, starts, count = lattices.draw(flat, np.zeros(len(flat), np.int64), _unit_seeds(own, 0, sizes))
    unit = np.repeat(np.concatenate([np.arange(n) for n in sizes]) if len(sizes) else flat, count)
    ends = np.cumsum(np.bincount(np.repeat(np.arange(len(texts)), sizes), count, len(texts)).astype(np.int64))
    for doc, z in enumerate(ends):
        a = ends[doc - 1] if doc else 0
        add(doc, _Path(unit[a:z], starts[a:z], pieces[a:z], chances[a:z], float(rngs[doc].gumbel()), rngs[doc]))
    for sample in range(1, samples):
        turns = []
        for doc, queue in enumerate(queues):
            if queue[0][0] == np.inf:
                continue
            value, source, at = heapq.heappop(queue)
            path, rng = out[doc][source], rngs[doc]
            place = held[doc][path.unit[at]]
            ids, chance = (x[lattices.slot[place], path.start[at]] for x in lattices.groups[int(lattices.length[place])])
            gone = [*path.taken.get(at, ((), 0))[0], int(np.flatnonzero(ids == path.piece[at])[0])]
            chance = np.diff(chance, prepend=np.float32(0))
            free = chance.astype(np.float64)
            free[gone] = 0
            free = np.trim_zeros(free, "b")  # how many follow depends on other texts' units
            edge = int(rng.choice(len(free), p=free / free.sum()))
            path.rest[at] = -np.inf
            following, again = path.next_branch()
            heapq.heappush(queue, (-following, source, again))
            turns.append((doc, path, at, -value, ids[edge], chance[edge], edge, {at: (gone, float(chance[gone].sum()))}))
        rest = [held[doc][path.unit[at]:] for doc, path, at, *_ in turns]
        begin = [np.concatenate(([path.start[at] + edge + 1], np.zeros(len(r) - 1, np.int64))) for (_, path, at, _, _, _, edge, _), r in zip(turns, rest)]
        if not turns:
            break
        pieces, chances, starts, count = lattices.draw(np.concatenate(rest), np.concatenate(begin), _unit_seeds(own[[t[0] for t in turns]], sample, np.array([len(r) for r in rest])))
        a = c = 0
        for (doc, path, at, score, piece, chance, _, taken), r in zip(turns, rest):
            n = count[c: c + len(r)]
            z = a + int(n.sum())
            joined = lambda old, new, drawn: np.concatenate((old[:at], [new], drawn)).astype(old.dtype)
            add(doc, _Path(joined(path.unit, path.unit[at], np.repeat(np.arange(len(r)) + path.unit[at], n)),
                           joined(path.start, path.start[at], starts[a:z]), joined(path.piece, piece, pieces[a:z]),
                           joined(path.chance, chance, chances[a:z]), score, rngs[doc], at, taken))
            a, c = z, c + len(r)
    result = []
    for doc, paths in enumerate(out):
        threshold = -queues[doc][0][0]
        result.append([(p.piece, p.log_prob, float(-np.expm1(-np.exp(min(p.log_prob - threshold, 50.0))))) for p in paths])
    return result


def _spellings(path: str) -> pa.Array:
    """The bytes that each piece of the vocabulary stands for."""
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = enumerate(map(sp.id_to_piece, range(sp.get_piece_size())))
    return pa.array([bytes([int(p[1:-1], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i) else p.encode().replace(_MARK, b" ") for i, p in pieces], pa.large_binary())


def _decoded(pieces: pa.Array, sizes: np.ndarray, spellings: pa.Array) -> Iterator[bytes]:
    """Texts of ``sizes`` pieces each, without the space that encoding puts in front."""
    spelt = spellings.take(pieces)
    ends = np.frombuffer(spelt.buffers()[1], np.int64)[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))] if len(pieces) else np.zeros(len(sizes) + 1, np.int64)
    data = memoryview(spelt.buffers()[2] or b"")
    for a, z in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield bytes(data[a:z]).removeprefix(b" ")


def encode_samples(docs: DataFrame, path: str, samples: int = 2, alpha: float = 1.0, id_col: str = "doc_id",
                   text_col: str = "text", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id``, ``sample`` (from 1), ``pieces``, ``n_pieces``, ``log_prob``, ``inclusion`` and ``restored`` of up to ``samples``
    distinct segmentations of every text under the SentencePiece vocabulary at ``path``.

    Every segmentation is decoded again; ``restored`` tells whether that gives the text back. It does unless the text holds
    the tokenizer's mark for a space (U+2581); a null text counts as empty.

    ``inclusion`` is the chance that a sample of this size holds the segmentation, given the threshold; dividing by
    it makes sums over the samples unbiased. Draws are seeded by the row's id and text alone, so reruns
    repeat them whatever rows are beside it.
    Smaller ``batch_bytes`` take less memory and more time.
    A text with fewer segmentations gives all it has; null and empty texts give one without pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices, spellings = Lattices(path, alpha), _spellings(path)
        for b in batches:
            texts = utf8(b.column(1))
            for first, last, *_ in byte_chunks(texts, batch_bytes):
                held = texts.slice(first, last - first).to_pylist()
                keys = b.column(2).slice(first, last - first).to_pylist()
                # One text at a time would redo the lattices; all that is random about a text comes from its own seed.
                found = sample_segmentations(held, [xxhash.xxh3_64_intdigest(t, k & (1 << 63) - 1) for t, k in zip(held, keys)], lattices, samples)
                rows = [(first + i, n, *s) for i, each in enumerate(found) for n, s in enumerate(each, 1)]
                index, number, pieces, log_prob, inclusion = zip(*rows)
                sizes = np.fromiter(map(len, pieces), np.int32, len(pieces))
                flat = pa.array(np.concatenate(pieces), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), flat)
                restored = [held[i - first] == text for i, text in zip(index, _decoded(flat, sizes, spellings))]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(index)), pa.array(number, pa.int32()), lists, pa.array(sizes), pa.array(log_prob), pa.array(inclusion), pa.array(restored)],
                    ["doc_id", "sample", "pieces", "n_pieces", "log_prob", "inclusion", "restored"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("key"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, sample int, pieces array<int>, n_pieces int, log_prob double, inclusion double, restored boolean")


def decode_pieces(pieces: str | Column, path: str) -> Column:
    """The text that a column of piece ids stands for: the inverse of encoding, except that the tokenizer's mark for a
    space (U+2581) in the original comes back as a space."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spellings = _spellings(path)
        for ids in batches:
            full = [() if x is None else x for x in ids]
            texts = _decoded(pa.array(np.concatenate([*full, ()]), pa.int32()), np.array([len(x) for x in full], np.int64), spellings)
            yield pd.Series([None if x is None else t.decode(errors="replace") for x, t in zip(ids, texts)], dtype="object")

    return decode(pieces)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, and whether they decode to its text."""
    return encode_samples(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
