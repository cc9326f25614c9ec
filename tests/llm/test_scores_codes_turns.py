"""Quality ranking, vector codes and conversation repair: against held-out labels and plain solutions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from revcycle.llm import conversations, quality_ranking, vector_codes


def test_quality_ranks_held_out_rows(spark):
    """Invented documents; the bad ones shout, repeat a word or are full of signs."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8)))
    rows = []
    for i in range(1200):
        text = " ".join(word() for _ in range(rng.randint(5, 80))) + "."
        if i % 5 == 0:
            text = [text.upper(), (word() + " ") * 30, text.replace(" ", "%% ")][i % 3]
        rows.append((i, text, int(i % 5 > 0), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    ranking = quality_ranking.fit_quality(docs.drop("quality"), docs.filter(~quality_ranking.held_out()).select("doc_id", "quality"))
    odd = spark.createDataFrame([(None, None), (-1, ""), (-1, ""), (-2, "a" * 3_000_000)], "doc_id long, text string")
    scored = quality_ranking.score_documents(docs.select("doc_id", "text").unionByName(odd), ranking).collect()
    assert len(scored) == 1204 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    kept = [r for r in scored if r.held_out and r.doc_id >= 0]
    assert len(kept) > 200 and np.mean([r.predicted == int(r.doc_id % 5 > 0) for r in kept]) > 0.97


def test_quality_learns_from_every_label(spark):
    """Invented texts of 25,000 labelled documents: with all of them in the fit, as many pass as are labelled good."""
    rng = random.Random(5)
    rows = [(i, " ".join(str(rng.randrange(10**rng.randint(1, 9))) for _ in range(rng.randint(3, 12))) + "!" * (i % 3 == 0), int(i % 3 > 0)) for i in range(25_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_ranking.score_documents(docs, quality_ranking.fit_quality(docs.drop("quality"), docs.drop("text")))
    assert scored.agg(F.sum("predicted")).first()[0] == sum(r[2] for r in rows)


def test_quality_without_two_classes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int")
    predicted = lambda rows: {r.predicted for r in quality_ranking.score_documents(docs, quality_ranking.fit_quality(docs, labels(rows))).collect()}
    assert predicted([(1, 1), (2, 1)]) == {1} and predicted([(1, 0), (1, 1), (None, 1), (9, 1), (2, None)]) == {0}
    assert quality_ranking.score_documents(docs.limit(0), quality_ranking.fit_quality(docs.limit(0), labels([]))).count() == 0


def test_words_in_pieces_are_those_of_the_whole(monkeypatch):
    text = ("one two  two\nthree " * 50).encode()
    whole = quality_ranking.traits(text)
    monkeypatch.setattr(quality_ranking, "_PIECE", 7)
    assert quality_ranking.traits(text) == whole


def plain_codes(data: np.ndarray, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks and codes of whole-number vectors (by row, part and component), comparing every part with every entry."""
    books = data[:entries].transpose(1, 0, 2).copy()
    code = lambda: np.stack([((data[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(data.shape[1])], 1)
    for _ in range(rounds):
        found = code()
        for p, e in np.ndindex(books.shape[:2]):
            own = data[found[:, p] == e, p]
            if len(own):
                books[p, e] = own.sum(0) // len(own)
    return books, code()


def test_codes_equal_plain_search(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 8)).round(2)
    vectors[200:1200] = vectors[3]  # many copies of one vector, which is also an entry twice
    vectors[5] = vectors[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    left_out = [(-1, None, "x"), (-2, [float("nan")] * 8, "x"), (-3, [None] + [1.0] * 7, "x"), (-4, [1.0] * 4, "x"), (-5, [1e300] * 8, "x"), (5000, [], "x")]
    table = spark.createDataFrame(rows + [r for r in left_out if r[0] != -4], "vec_id long, embedding array<double>, code string").repartition(5)
    found, books = vector_codes.compress(table, parts=4, entries=20)
    expected, codes = plain_codes(np.floor(256 * vectors).astype(int).reshape(3000, 4, 2), 20, 2)
    assert (books == expected).all()
    got = {r.row.vec_id: r for r in found.collect()}
    assert sorted(got) == list(range(3000)) and all(got[i].code == c.tolist() and got[i].row.code == "x" for i, c in enumerate(codes))


def test_balls_hold_their_parts():
    points = np.random.default_rng(1).integers(-90, 90, (2500, 3))
    order, nodes = vector_codes.part_tree(points)
    assert sorted(order) == list(range(2500)) and nodes[-1]["end"] - nodes[-1]["start"] == 2500
    for n in nodes:
        held = points[order[n["start"]: n["end"]]]
        assert (held.sum(0) == n["sum"]).all() and np.sqrt(((held - n["centre"]) ** 2).sum(1)).max() <= n["radius"] + 1e-6


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0]), (1, [0.0, 0.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found, books = vector_codes.compress(table, parts=2, entries=2)
    assert {(r.row.vec_id, tuple(r.code), r.error) for r in found.collect()} == {(1, (0, 0), 0), (2, (1, 1), 0), (None, (1, 1), 0)} and books.shape == (2, 2, 1)
    assert vector_codes.compress(table.limit(0), parts=2)[0].count() == 0


def plain_repair(rows: list) -> tuple:
    """Report on one conversation, by the cheapest way from each turn to the end for every role that may come before."""
    seen, faults = set(), []
    for _, role, text in rows:
        core = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    full = {"u": "user", "a": "assistant"}
    add = lambda way, cost, letter, *said: (way[0] + cost, letter + way[1], [*said, *way[2]])
    best = {"": (0, "", []), "a": (0, "", []), "u": (2, "I", ["assistant:"]), "s": (4, "II", ["user:", "assistant:"])}
    for (_, role, text), fault in zip(rows[::-1], faults[::-1]):
        direct = {}
        for before, due in following.items():
            ways = [add(best[before], 3, "D")]
            if fault not in ("blank", "duplicate"):
                if role[:1] == due or (before == "" and role[:1] == "s"):
                    ways.append(add(best[role[0]], fault == "truncated", "K", f"{role}:{text}"))
                ways.append(add(best[due], 2 + (fault == "truncated"), "R", f"{full[due]}:{text}"))
            direct[before] = min(ways)
        best = {before: min(direct[before], add(direct[due], 2, "I", f"{full[due]}:")) for before, due in following.items()}
    cost, audit, said = best[""]
    turns = [t for t, _, _ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest())


def test_repairs_equal_plain_solution(spark):
    """Made-up conversations with wrong, missing and unknown roles; one is long enough to span several tasks."""
    rng = random.Random(8)
    rows = []
    for conv in [*range(150), None]:
        for turn in range(700 if conv == 70 else rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", ("user", "assistant")[turn % 2], ("user", "assistant")[turn % 2], "system", "tool", ""])
            text = rng.choice(["", " \n", "Yes.", "No", f"Text {turn}.", f"Text {turn}!", f"More {turn}\t", "é?"])
            rows += [(conv, turn if rng.random() < 0.9 else None, role, text, "x")] * rng.choice([1, 1, 1, 1, 2])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string").repartition(4)
    expected: dict = {}
    for conv, turn, role, text, _ in rows:
        expected.setdefault(conv, []).append((turn, role, text))
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest())
    edits = conversations.repair_conversations(turns)
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_report(edits).collect()}
    assert got == {conv: plain_repair(sorted(held, key=order)) for conv, held in expected.items()}
    assert edits.filter("id = 70").select(F.shiftright("place", 40)).distinct().count() > 1


def test_repair_of_nulls_and_nothing(spark):
    turns = spark.createDataFrame([(1, None, None, None), (2, 3, None, "Hi.")], "conv_id long, turn long, role string, text string")
    got = {r.id: (r.audit, r.blank, r.cost) for r in conversations.repair_report(conversations.repair_conversations(turns)).collect()}
    assert got == {1: ("D", 1, 3), 2: ("D", 0, 3)}
    assert conversations.repair_report(conversations.repair_conversations(turns.limit(0))).count() == 0
