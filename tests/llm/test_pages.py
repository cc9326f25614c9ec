"""Operators on web pages and embeddings."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from revcycle.llm import url_filter, vector_search, warc, wrappers

PAGE = ("<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class='content'><h1>A&amp;B</h1><p>one  <b>two</b><br>three"
        "<p>four<ul><li>x<li>y</ul><div class='comments'><p>no</p></div><form><p>no</p></form></div><div class='cookie-notice'>no</div></body></html>")


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: copies, a null page, url and id, and an empty page."""
    rows = [(i, f"http://A.example.org/x/{i}?q", PAGE.replace("four", f"four{i % 5}"), "z") for i in range(12)]
    rows += [(20, None, None, "z"), (21, "no host", "", "z"), (None, "http://b.net/es/1", PAGE, "z"), (3, "http://c.com/en/\n", "é" * 40_000, "z")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, host string")


def test_main_text(pages):
    got = {(r.page_id, r.url): r.text for r in wrappers.extract_text(pages).collect()}
    assert len(got) == 16
    assert got[2, "http://A.example.org/x/2?q"] == "A&B\none two three\nfour2\nx\ny"
    assert got[20, None] == "" and got[21, "no host"] == ""


def test_wrappers_fold_repeats_and_align_options():
    assert wrappers.folded("ul li # /li li # /li li # /li /ul".split()) == "ul li # /li + /ul".split()
    assert wrappers.aligned("div # /div".split(), "div h1 # /h1 # /div".split()).count("#") == 1


def test_equal_elements_inside_each_other(spark):
    """Made-up pages whose article is two plain elements deep, or in an element that only some pages of the host have."""
    text = "A long article. " * 20
    deep = f"<body><div><div><p>{text}</p></div></div><div class='byline'>By X</div></body>"
    named = "<body><div class='{0}'><p>" + text + "</p></div><div class='byline'>By X</div></body>"
    rows = [(1, "http://a.org/1", deep), (2, "http://b.org/1", named.format("old")), (3, "http://b.org/2", named.format("new")),
            (4, "http://c.org/1", f"<body><div><div><article>{text}</article></div></div><div class='byline'>By X</div></body>")]
    got = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 4 and all(text.strip() in r.text for r in got)
    assert wrappers.folded("div div # /div /div".split()) == "div div # /div /div".split()


def test_text_beside_a_long_element_stays():
    """A made-up page with a linked title and a lede before its long text, and a menu without a name."""
    page = ("<body><div><a href='/'>Home</a> | <a href='/n'>News</a></div><div class='page'><h1><a href='/1'>Title</a></h1><div><p>Lede</p></div>"
            f"<div class='text'><p>{'long ' * 400}</p></div></div></body>")
    stream, _ = wrappers.read_page(page)
    main = wrappers.main_path(wrappers.containers(wrappers.folded(stream)))
    assert wrappers.article(page, main) == wrappers.article(page, None) == "Title\nLede\n" + ("long " * 400).strip()


def test_varied_markup_is_aligned_in_small_groups(spark, monkeypatch):
    """Made-up pages of one host, each with an element of its own."""
    steps = []
    monkeypatch.setattr(wrappers, "GROUP", 4)
    monkeypatch.setattr(wrappers, "saved", lambda df: steps.append(df) or df)
    name = lambda i: "".join(chr(97 + int(c)) for c in str(i))
    rows = [("a.org", f"<body><div class='{name(i)}'><p>text</p></div></body>") for i in range(60)] + [("b.org", ""), (None, None)]
    got = {r.host: r for r in wrappers.infer_wrappers(spark.createDataFrame(rows, "host string, html string")).collect()}
    streams = [df for df in steps if "key" in df.columns and "page" not in df.columns]  # the others hold pages and their number
    assert [df.filter("host = 'a.org'").count() <= most for df, most in zip(streams, (60, 16, 4), strict=True)] == [True] * 3
    assert len(got) == 3 and got["a.org"].main == "body" and got["b.org"].main is None
    assert wrappers.containers(got["a.org"].wrapper.split(" ")) == {("body", f"div.{name(i)}") for i in range(60)}


def test_archives_round_trip_in_small_ranges(pages):
    archives = warc.write_archives(pages, tempfile.mkdtemp(prefix="revcycle-warc-"))
    rows = [(None if r.id is None else int(r.id), r.payload_bytes, r.record_type, r.refers_to, r.payload) for r in warc.read_archives(archives, 300).collect()]
    first: dict[str, int] = {}
    source = [(r.page_id, r.html or "") for r in pages.collect()]
    for i, h in source:
        if i is not None:
            first[h] = min(i, first.get(h, i))
    expected = []
    for i, h in source:
        new = first.get(h, i) == i
        expected.append((i, len(h.encode()), "response" if new else "revisit", None if new else str(first[h]), h if new else None))
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def test_url_rules_and_templates(spark, pages):
    got = {(r.page_id, r.host): (r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got[2, "a.example.org"] == ("/x/2", None, "allow")
    assert got[None, "b.net"] == ("/es/1", "net/es/", "block") and got[3, "c.com"] == ("/en/\n", "com/", "allow")
    assert got[20, ""] == ("", None, "allow")
    many = spark.createDataFrame([(i, f"http://s.net/{'es' if i % 20 else 'it'}/item/{i}") for i in range(400)], "page_id long, url string")
    judged = url_filter.judge_urls(many).collect()  # one branch in twenty is like the others, which are blocked
    assert {r.template for r in judged if r.page_id % 20 == 0} and {r.verdict for r in judged} == {"block"}


def test_url_branches_are_told_apart_at_any_depth(spark):
    """Made-up paths that part at the fifth level. Rules block nine in ten pages of one branch; the others there follow."""
    deep = "/a/b/c/d/"
    urls = [f"http://s.org{deep}{'spam' if i % 2 else 'news'}/{chr(97 + i // 2 % 25)}x/{'buy' if i % 2 else 'read'}" for i in range(200)]
    rules = [("block", f"s.org{deep}spam/{chr(97 + i)}x/") for i in range(23)]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == 200 and {(r.page_id % 2, r.verdict) for r in rows} == {(0, "allow"), (1, "block")}
    assert {r.rule for r in rows if r.path.endswith(("yx/buy", "xx/buy"))} == {None}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(600, 16))
    data[100:140] = data[7]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in sorted(vector_search.nearest(vectors, vectors.filter("vec_id % 50 = 0 or vec_id = 7"), visited=1.0).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    assert sorted(found) == sorted({*range(0, 600, 50), 7})
    for q, got in found.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -9
        assert [i for i, _ in got] == np.lexsort((np.arange(600), -score))[:5].tolist()
        assert np.allclose([s for _, s in got], score[[i for i, _ in got]])
    assert vector_search.nearest(vectors.limit(0), vectors).count() == 0


def test_queries_and_vectors_meet_in_bounded_tasks(spark, monkeypatch):
    """With tiny bounds there are several parts of queries and shares of the index, and crowded cells fill many shares."""
    for name, value in (("SHARE", 40), ("QUERY_BYTES", 16 * 8 * 30), ("BLOCK", 7)):
        monkeypatch.setattr(vector_search, name, value)
    data = np.random.default_rng(4).normal(size=(500, 16)).astype(np.float32)
    data[50:350] = data[0] + data[50:350] / 100
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    rows = vector_search.nearest(vectors, vectors.filter("vec_id % 5 = 0"), visited=1.0)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in rows.collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    score = unit @ unit.T - 9 * np.eye(500)
    best = np.argsort(-score, axis=1)[:, :5]
    assert {key: i for key, (i, _) in found.items()} == {(q, n + 1): int(best[q, n]) for q in range(0, 500, 5) for n in range(5)}
    assert all(abs(s - score[q, i]) < 1e-12 for (q, _), (i, s) in found.items())


def test_archives_are_read_by_a_task_for_each_range(spark, pages):
    archives = warc.write_archives(pages, tempfile.mkdtemp(prefix="revcycle-warc-"))
    ranges = sum(-(-r.size // 500) for r in archives.collect())
    tasks = warc.read_archives(archives, 500).select(F.spark_partition_id().alias("task")).distinct().count()
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true" and warc.read_archives(archives, 500).rdd.getNumPartitions() == ranges and tasks > ranges / 2


@pytest.mark.parametrize("page", ['<div class="layout has-sidebar"><p>{0}</p></div>', '<div class="page no-banner"><article><p>{0}</p></article></div>'])
def test_names_about_the_page_remove_nothing(page):
    """Made-up pages whose outer element says what the page has or lacks."""
    text = "Words of the article."
    assert wrappers.article(f"<body>{page.format(text)}<div class='side-bar'>no</div></body>", None) == text


def test_text_that_a_host_repeats_is_template(spark):
    """Made-up pages of two hosts with a notice in an unnamed element; the small host has too few pages to tell."""
    page = "<article><p>Story {0} tells of day {0}.</p><div>Subscribe to our letter today</div><p>Shared by {1}.</p></article>"
    rows = [(i, f"http://{'big' if i < 20 else 'small'}.org/{i}", page.format(i, i % 4)) for i in range(23)]
    rows += [(100 + i, "http://big.org/copy", page.format(0, 0)) for i in range(60)]  # copies of a page make nothing template
    got = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    notice = "Subscribe to our letter today\n"
    assert got == {i: f"Story {n} tells of day {n}.\n{notice if 20 <= i < 100 else ''}Shared by {n % 4}." for i in (r[0] for r in rows) for n in [i if i < 100 else 0]}
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert wrappers.extract_text(empty).count() == 0
