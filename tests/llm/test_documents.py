"""Text operators on documents: against brute force, with null, empty, repeated and very long texts."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations
from math import exp

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from revcycle.llm import decontamination, repeats, segmentation, simhash, token_counts, toxicity
from revcycle.llm.common import tokenizer_path

MODEL = tokenizer_path("piece_bpe_32k.model")
WORDS = "the of river stone Ünder été wind 7 paper lamp glass field horse cloud".split()


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up prose with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))
    passage = prose(120)
    out = [prose(rng.randint(1, 200)) for _ in range(25)]
    out += [f"{prose(30)} {passage} {prose(30)}" for _ in range(3)] + [passage + "x", passage[7:]]
    out += [out[3], out[3], out[4] + " end", None, None, "", " \n", "a" * 5000, "é" * 900, prose(9000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Two rows share an id, one has none, and other columns have names that operators use themselves."""
    rows = [(None if i == 7 else max(i, 1), t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key long, token string")


def test_contamination_equals_brute_force(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join(texts[26].split()[40:60])), (2, "the"), (3, None), (4, "...")] + [(5, texts[10]), (5, texts[10]), (None, texts[11])]
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id int, text string"))
    expected = []
    for row in docs.collect():
        w, hit, named = words(row.text), set(), set()
        for item, text in items:
            v = words(text)
            n = min(10, len(v))
            for s in range(len(v) - n + 1) if n else ():
                at = [a for a in range(len(w) - n + 1) if w[a: a + n] == v[s: s + n]]
                hit.update(x for a in at for x in range(a, a + n))
                named.update({item} - {None} if at else ())
        digest = hashlib.sha256(",".join(sorted(map(str, named))).encode()).hexdigest()
        expected.append((row.doc_id, len(w), len(hit), len(named), digest, bool(hit)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_near_duplicates_equal_brute_force(docs):
    def mark(text):
        w = (text or "").encode().lower().split()
        s = [b" ".join(w[i: i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        h = [xxhash.xxh64_intdigest(x, 42) for x in s]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    rows = [(r.doc_id, mark(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (rows[a][1] ^ rows[b][1]).bit_count() <= 3:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = lambda g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None)
    expected = [(i, f"{m:016x}", least(g)) for (i, m), g in zip(rows, group)]
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("distance", [0, 3, 5, 7])
def test_byte_groups_cover_every_pair(distance):
    for differ in combinations(range(8), distance):
        assert any(not set(g) & set(differ) for g in simhash.posting_positions(distance))


def test_crowded_postings_are_linked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    nodes = spark.range(200).select(F.col("id").alias("node"), F.col("id").alias("bits"))  # neighbours differ in a bit
    found = simhash.connected_components(simhash.near_links(nodes, 1)).collect()
    assert len(found) == 200 and {r.component for r in found} == {0}


def test_repeats_equal_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for length in (400, 100):
        seen: dict[bytes, int] = {}
        for _, t in rows:
            for s in range(len(t) - length + 1):
                seen[t[s: s + length]] = seen.get(t[s: s + length], 0) + 1
        expected = []
        for i, t in rows:
            cut = np.zeros(len(t) + 1, bool)
            for s in range(len(t) - length + 1):
                if seen[t[s: s + length]] > 1:
                    cut[s: s + length] = True
            kept = bytes(b for b, c in zip(t, cut) if not c)
            expected.append((i, len(t), int(cut.sum()), int((np.diff(cut.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
        assert sorted(map(tuple, repeats.repeat_report(docs, length).collect()), key=repr) == sorted(expected, key=repr)


def test_only_texts_with_repeats_are_moved(spark):
    """Made-up texts, of which three are wanted: one without an id, and one of two under the same id."""
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(2000)] + [(None, "no id"), (7, "other text")], "doc_id long, text string")
    keyed = repeats._keyed(texts, "doc_id", "text")
    wanted = keyed.filter("text in ('text 5', 'no id', 'other text')").select(keyed._id.alias("id"), keyed._key.alias("key"))
    some, others = (df.collect() for df in repeats._split(keyed, wanted))
    assert {"text 5", "no id", "other text"} <= {r.text for r in some} and len(some) < 10
    assert len(some) + len(others) == 2002


def test_token_counts_equal_the_library(docs, monkeypatch):
    sp = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = docs.select("text", token_counts.token_count("text", MODEL).alias("n")).collect()
    assert all(r.n == len(sp.encode(r.text or "")) for r in got)
    monkeypatch.setattr(token_counts, "CHUNK", 5)
    rng, counter = random.Random(1), token_counts.UnitTransducer(MODEL)
    for _ in range(3000):
        text = "".join(rng.choice(["a", " ", "  ", "▁", "the", "\n", "é", "<s>", "世"]) for _ in range(rng.randint(0, 14)))
        assert counter.count(text) == len(sp.encode(text)), text


def test_segmentations_decode_and_are_distinct(docs):
    found = segmentation.encode_samples(docs, MODEL, samples=4)
    rows = found.withColumn("text", segmentation.decode_pieces("pieces", MODEL)).collect()
    assert {r.text for r in rows} == {t.text or "" for t in docs.select("text").collect()}
    assert all(r.restored for r in rows)
    sp = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert all(r.text == sp.decode(r.pieces) for r in rows)
    assert len({(r.doc_id, r.text, tuple(r.pieces)) for r in rows if r.doc_id and r.doc_id > 7 and r.text and r.doc_id < 25}) == sum(
        1 for r in rows if r.doc_id and r.doc_id > 7 and r.text and r.doc_id < 25)
    assert rows == found.withColumn("text", segmentation.decode_pieces("pieces", MODEL)).collect()


def test_a_text_is_sampled_alike_alone_and_among_others(texts):
    lattices, texts = segmentation.Lattices(MODEL), [(t or "").encode() for t in texts]
    plain = lambda found: [[(p.tolist(), log_prob, score) for p, log_prob, score in f] for f in found]
    together = plain(segmentation.sample_segmentations(texts, list(range(len(texts))), lattices, 4))
    for i, text in enumerate(texts):
        assert plain(segmentation.sample_segmentations([text], [i], lattices, 4)) == [together[i]]


def test_sampling_follows_the_lattice():
    lattices, n = segmentation.Lattices(MODEL), 3000
    found = segmentation.sample_segmentations([b"then"] * n, list(range(n)), lattices, 2)
    first: dict[tuple, int] = {}
    for f in found:
        first[tuple(f[0][0])] = first.get(tuple(f[0][0]), 0) + 1
    chance = {tuple(p): exp(log_prob) for f in found for p, log_prob, _ in f}
    assert all(abs(first.get(p, 0) / n - c) < 0.04 for p, c in chance.items())
    assert abs(np.mean([sum(exp(p) / q for _, p, q in f) for f in found]) - 1) < 0.05  # inclusion scores are unbiased


def test_toxicity_learns_held_out_rows(spark):
    """Invented documents; the insult is toxic only beside the mention of a group."""
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        words = [rng.choice(WORDS) for _ in range(20)] + ["grumbler"] * (i % 2) + ["islanders"] * (i // 2 % 2)
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 4 == 3)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.filter(~toxicity.held_out()))
    odd = spark.createDataFrame([(None, None), (-1, "")], "doc_id long, text string")
    scored = toxicity.score_documents(docs.select("doc_id", "text").unionByName(odd), model).collect()
    assert len(scored) == 1502 and all(0 <= r.score <= 1 for r in scored)
    kept = [r for r in scored if r.held_out and r.doc_id is not None and r.doc_id >= 0]
    assert np.mean([r.predicted == int(r.doc_id % 4 == 3) for r in kept]) > 0.97
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(b"anything") == 0.5


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id int, text string")
    assert decontamination.contamination(none, items).count() == 0
    assert decontamination.contamination(docs, items).filter("contaminated").count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.repeat_report(none).count() == 0
    assert segmentation.encode_samples(none, MODEL).count() == 0


def test_rows_without_an_id_link_others(spark, monkeypatch):
    """Three given fingerprints, each three bits from the next; the middle one belongs to a row without an id."""
    marks = spark.createDataFrame([(1, 0), (None, 7), (2, 63), (None, 0xFFFF << 40)], "id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: marks)
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(marks, "id", "bits").collect()} == {(1, 1), (None, 1), (2, 1), (None, None)}
