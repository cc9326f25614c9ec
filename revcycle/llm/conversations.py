"""Repairing the structure of conversations: after an optional system turn, users and assistants take turns.

A conversation is aligned to every string of roles it could become (Wagner and Fischer's edit distance), each in a band that
the cheapest alignment so far leaves open (Ukkonen). Equally cheap alignments are told apart by their audits, the initials
of the edits in order, of which the least counts.

Long conversations are aligned in segments, for each role that may come before a segment and each that may end it. Tables of
such alignments are joined like products of matrices, so a conversation may be spread over many tasks: its rows are sorted
into ranges, and only the costs of a range's first and last conversation meet elsewhere."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.llm.common import saved

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns that are aligned at once.
SEGMENT = 12
SPACE = " \t\n\v\f\r"

# A turn is written as the initial of its role (x for other roles), as a capital if its text is truncated, and as d if it has
# to go. What came before is written as the initial of its role, or as nothing at the start.
Way = tuple[int, str]
Table = dict[str, dict[str, Way]]


def goals(before: str, turns: int) -> list[str]:
    """Strings of roles that ``turns`` turns could become after ``before``."""
    pair = "au" if before == "u" else "ua"
    plain = [(pair * (turns + 1))[:n] for n in range(2 * turns + 1)]
    return plain + (["s" + g for g in plain[:-1]] if not before else [])


def alignment(turns: str, goal: str, most: float) -> Way | None:
    """The cheapest edits that make ``goal`` of ``turns``, if they cost at most ``most``. Nothing is inserted after the last
    turn, as that may as well be inserted before the next."""
    n, m = len(turns), len(goal)
    wide = DELETE * n + INSERT * m if most == inf else int(most)  # what edits may cost
    rest = [[inf] * (m + 2) for _ in range(n + 2)]
    rest[n][m] = 0

    def edits(i: int, j: int) -> Iterator[tuple[str, float, int, int]]:
        """Letter, cost including all that follows, and the next cell, of every edit, by letter."""
        turn, role = turns[i], goal[j: j + 1]
        yield "D", DELETE + rest[i + 1][j], i + 1, j
        if role and role != "s":
            yield "I", INSERT + rest[i][j + 1], i, j + 1
        if role and turn != "d":
            cut = TRUNCATED * turn.isupper()
            if turn.lower() == role:
                yield "K", cut + rest[i + 1][j + 1], i + 1, j + 1
            elif role != "s":
                yield "R", REROLE + cut + rest[i + 1][j + 1], i + 1, j + 1

    for i in range(n - 1, -1, -1):
        low = max(0, i - wide // DELETE, m - n + i - wide // INSERT)
        high = min(m, i + wide // INSERT, m - n + i + wide // DELETE)
        for j in range(high, low - 1, -1):
            rest[i][j] = min(cost for _, cost, _, _ in edits(i, j))
    if rest[0][0] > most or rest[0][0] == inf:
        return None
    audit, i, j = [], 0, 0
    while i < n:
        letter, _, i, j = next(e for e in edits(i, j) if e[1] == rest[i][j])
        audit.append(letter)
    return int(rest[0][0]), "".join(audit)


@lru_cache(maxsize=1 << 16)
def segment_table(turns: str) -> Table:
    """The best alignment of a few turns for each role before them and each that ends them."""
    stay = len(turns) - turns.count("d")
    table: Table = {}
    for before in ("", "s", "u", "a"):
        best: dict[str, Way] = {}
        for goal in sorted(goals(before, len(turns)), key=lambda g: abs(len(g) - stay)):
            after = goal[-1:] or before
            found = alignment(turns, goal, best[after][0] if after in best else inf)
            if found:
                best[after] = min(found, best.get(after, found))
        table[before] = best
    return table


def joined(first: dict, second: dict) -> dict:
    """Table of the turns of two tables, one after the other. Costs and audits (or any ranks of them) are added."""
    table: dict = {}
    for before, ways in first.items():
        table[before] = {}
        for middle, (cost, audit) in ways.items():
            for after, (more, then) in second[middle].items():
                way = cost + more, audit + then
                table[before][after] = min(way, table[before].get(after, way))
    return table


def turns_table(turns: str) -> Table:
    """Table of any number of turns."""
    tables = [segment_table(turns[i: i + SEGMENT]) for i in range(0, len(turns), SEGMENT)]
    while len(tables) > 1:
        tables = [reduce(joined, tables[i: i + 2]) for i in range(0, len(tables), 2)]
    return tables[0]


#: What has to be inserted at the end of a conversation, by its last role.
CLOSING = {"": (0, ""), "s": (2 * INSERT, "II"), "u": (INSERT, "I"), "a": (0, "")}


def closed(table: dict, before: str = "") -> Way:
    """Cost and audit of a whole conversation, of which ``table`` holds what follows ``before``."""
    return min((cost + CLOSING[after][0], audit + CLOSING[after][1]) for after, (cost, audit) in table[before].items())


def sorted_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns in order, in ranges; a row without a text before a turn says that its role and text are new."""
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), F.md5(text).alias("said"),
                        F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1)).alias("last"))
    at = F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("at")
    new = rows.groupBy("id", "role", "said").agg(at).select("id", "at.turn", "role", F.lit(None).cast("string").alias("text"), "said",
                                                           F.lit(None).cast("string").alias("last"))
    order = ["id", "turn", "role", "said"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(rows.unionByName(new).repartitionByRange(parts, *order).sortWithinPartitions(*order, F.asc_nulls_first("text")))


def _starts(ids: pa.Array) -> np.ndarray:
    """Rows at which another id begins."""
    if not len(ids):
        return np.zeros(0, np.int64)
    a, b = ids.slice(1), ids.slice(0, len(ids) - 1)
    other = pc.or_(pc.xor(pc.is_null(a), pc.is_null(b)), pc.fill_null(pc.not_equal(a, b), False))
    return np.concatenate(([0], np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, bool]]:
    """Tables of whole conversations (as far as they are in this task), and the rows at which they start. The last
    conversation has a table of its own, marked as such."""
    held: list[pa.RecordBatch] = []

    def table() -> tuple[pa.Table, np.ndarray]:
        found = pa.Table.from_batches(held).combine_chunks()
        return found, _starts(found.column("id").combine_chunks())

    for b in batches:
        starts = _starts(b.column("id"))
        if held and len(starts):
            border = pa.concat_arrays([held[-1].column("id").slice(len(held[-1]) - 1), b.column("id").slice(0, 1)])
            starts = starts[2 - len(_starts(border)):]  # unless the conversation goes on
        if len(starts) and (held or starts[-1]):
            held.append(b.slice(0, starts[-1]))
            yield *table(), False
            held, b = [], b.slice(starts[-1])
        if len(b):
            held.append(b)
    if held:
        yield *table(), True


def initials(roles: pa.ChunkedArray) -> np.ndarray:
    return np.array(pc.utf8_slice_codeunits(roles, 0, 1).to_pylist(), "U1")


def _written(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a table that are turns, and of each its letter, fault (an index of ``FAULTS``) and initial."""
    is_turn = pc.is_valid(table.column("last")).to_numpy()
    rows = np.flatnonzero(is_turn)
    new = np.concatenate(([False], ~is_turn[:-1]))[rows]
    last, initial = table.column("last").take(rows), initials(table.column("role").take(rows))
    blank, ended = pc.equal(last, "").to_numpy(), pc.is_in(last, pa.array([".", "!", "?"])).to_numpy()
    fault = np.select([blank, ~new, ~ended], [1, 2, 3], 0)
    known = np.where(np.isin(initial, list("sua")), initial, "x")
    return rows, np.where(fault == 0, known, np.where(fault == 3, np.char.upper(known), "d")), fault, initial


FAULTS = pa.array([None, "blank", "duplicate", "truncated"])


def range_borders(rows: DataFrame) -> dict[tuple[int, bool], tuple[str, str | None, str]]:
    """For conversations that go on from one range of ``sorted_turns`` to the next: what comes before a range's part, the
    role that ends the part (None in the conversation's last range), and the initial of the turn before the part. Keys are
    the range, and whether the part is not its first. Each range sends the costs of two conversations at most, and the order
    of their audits in place of these."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: list[tuple] = []
        for table, starts, _ in _conversations(batches):
            turns, letters, _, initial = _written(table)
            for start, end in dict.fromkeys([(starts[0], [*starts[1:], len(table)][0]), (starts[-1], len(table))]):
                a, z = np.searchsorted(turns, (start, end))
                ends = [*ends[:1], (table.column("id").slice(start, 1), "".join(letters[a:z]), initial[z - 1])]
        for i, (name, turns, last) in enumerate(ends):
            ways = [(before, after, *way) for before, found in turns_table(turns).items() for after, way in found.items()]
            order = {audit: n for n, audit in enumerate(sorted({w[3] for w in ways}))}
            before, after, cost, audit = zip(*ways)
            same = [pa.array([x] * len(ways)) for x in (TaskContext.get().partitionId(), i > 0, str(last) or " ")]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(name.chunks).take(pa.array([0] * len(ways))), *same, pa.array(before), pa.array(after), pa.array(cost),
                                              pa.array([order[a] for a in audit])], ["id", "part", "later", "initial", "before", "after", "cost", "rank"])

    kind = rows.schema["id"].dataType.simpleString()
    sent = rows.select("id", "role", "last").mapInArrow(summarise, f"id {kind}, part long, later boolean, initial string, before string, after string, cost long, rank long")
    parts: dict[tuple[int, bool], tuple] = {}
    for r in sorted(sent.collect(), key=lambda r: (r.part, r.later)):
        table = parts.setdefault((r.part, r.later), (r.id, r.initial, {b: {} for b in ("", "s", "u", "a")}))[2]
        table[r.before][r.after] = r.cost, ((r.rank, r.after),)

    chains: list[list[tuple[int, bool]]] = []
    for key in parts:
        if chains and chains[-1][-1][0] != key[0] and parts[chains[-1][-1]][0] == parts[key][0]:
            chains[-1].append(key)
        else:
            chains.append([key])
    borders = {}
    for chain in chains:
        whole = reduce(joined, (parts[key][2] for key in chain))
        _, path = min((cost + CLOSING[after][0], path) for after, (cost, path) in whole[""].items())
        before, initial = "", ""
        for key, (_, after) in zip(chain, path):
            if len(chain) > 1:
                borders[key] = before, None if key == chain[-1] else after, initial
            before, initial = after, parts[key][1]
    return borders


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest edits that give every conversation the roles ``(system)? (user assistant)*``, one row each.

    Keeping a turn costs nothing, giving it the role user or assistant 2, deleting it 3, and inserting an empty turn of a user
    or assistant 2. Turns that are blank, or that say what the same role said before, have to go; one whose text does not end
    like a sentence costs 1 more if it stays. Of equally cheap edits those with the least audit are taken.

    Columns: ``id``; ``place``, which grows along a conversation; ``edit`` (K, R, D or I); ``fault`` (blank, duplicate, truncated
    or null); ``turn``, ``role`` and ``text`` as they were; ``repaired``, the role now (null if deleted); and ``illegal``, whether
    the turn's role could not follow that of the turn before. Rows without an id are one conversation. Null turns come
    first; null roles and texts count as empty. Equal turn numbers are ordered by role, then by a digest of the text, and
    copies of a row are duplicates. Conversations and texts of any length are handled whole."""
    rows = sorted_turns(turns, id_col, turn_col, role_col, text_col)
    borders = range_borders(rows)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, first = TaskContext.get().partitionId(), 0, True
        for table, starts, final in _conversations(batches):
            at, letters, fault, initial = _written(table)
            cuts = np.searchsorted(at, [*starts, len(table)])
            source, audits, now, illegal, whose = [], [], [], [], []
            for n, (a, z) in enumerate(zip(cuts, cuts[1:])):
                before, after, previous = borders.get((part, not first), ("", None, "")) if first or final else ("", None, "")
                first = False
                found = turns_table("".join(letters[a:z]))
                audit = closed(found, before)[1] if after is None else found[before][after][1]
                role, i = before, a
                for letter in audit:
                    if letter != "I":
                        source.append(i)
                        illegal.append(previous != "" and previous + initial[i] not in ("su", "ua", "au"))
                        previous = initial[i] or " "
                        i += 1
                    else:
                        source.append(None)
                        illegal.append(False)
                    if letter != "D":
                        role = letters[i - 1].lower() if letter == "K" else "a" if role == "u" else "u"
                    now.append(None if letter == "D" else role)
                audits.append(audit)
                whose += [starts[n]] * len(audit)
            edits = np.array(list("".join(audits)), "U1")
            taken = pa.array(source, pa.int64())
            old = table.take(pa.array(at).take(taken))
            given = pa.array([{"u": "user", "a": "assistant"}.get(r) for r in now], pa.string())
            role = pc.if_else(pa.array(edits == "K"), old.column("role"), given)
            columns = [table.column("id").take(pa.array(whose)), pa.array(np.arange(len(edits)) + number + (part << 40)), pa.array(edits.tolist(), pa.string()),
                       FAULTS.take(pa.array(fault).take(taken)), old.column("turn"), old.column("role"), pc.fill_null(old.column("text"), ""), role, pa.array(illegal, pa.bool_())]
            number += len(edits)
            yield from pa.table(columns, EDITS).combine_chunks().to_batches()

    fields = {c: T.StringType() for c in EDITS} | {c: rows.schema[c].dataType for c in ("id", "turn")} | {"place": T.LongType(), "illegal": T.BooleanType()}
    return rows.select("id", "turn", "role", "text", "last").mapInArrow(edit, T.StructType([T.StructField(c, t) for c, t in fields.items()]))


EDITS = ["id", "place", "edit", "fault", "turn", "role", "text", "repaired", "illegal"]


class _Summary:
    """What is known of a conversation whose edits come one after the other."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(FAULTS.to_pylist(), 0)
        self.illegal = self.cost = self.distinct = 0
        self.first = self.latest = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.begun = False

    def add(self, edit: str, fault: str | None, turn: int | None, text: str, role: str | None, illegal: bool) -> None:
        self.faults[fault] += 1
        self.illegal += illegal
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        self.audit.append(edit)
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.distinct = turn, self.distinct + 1
        if edit != "D":
            self.digest.update(("\n" * self.begun + f"{role}:{text}").encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.distinct
        return (gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: ``id``, missing turn numbers, turns with each fault, illegal
    successions of roles, cost and audit of the edits, and a digest of the repaired conversation.

    The digest has to read a conversation in order, so its turns pass through one task, which keeps only the summary."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = now = None

        def done() -> pa.RecordBatch:
            values = [pa.array([x]) for x in now.row()]
            return pa.RecordBatch.from_arrays([name, *values], ["id", *REPORT])

        for b in batches:
            starts = _starts(b.column("id")).tolist()
            finished = []
            columns = [b.column(c).to_pylist() for c in ("edit", "fault", "turn", "text", "repaired", "illegal")]
            for start, end in zip(starts, [*starts[1:], len(b)]):
                this = b.column("id").slice(start, 1)
                if now is None or len(_starts(pa.concat_arrays([name, this]))) == 2:
                    if now:
                        finished.append(done())
                    name, now = this, _Summary()
                for values in zip(*(c[start:end] for c in columns)):
                    now.add(*values)
            if finished:
                yield from pa.Table.from_batches(finished).combine_chunks().to_batches()
        if now:
            yield done()

    kind = edits.schema["id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in REPORT[:6])
    return edits.repartition("id").sortWithinPartitions("id", "place").mapInArrow(summarise, f"id {kind}, {longs}, audit string, repaired_sha256 string")
