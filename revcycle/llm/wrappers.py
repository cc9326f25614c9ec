"""Main text of web pages, found through wrappers inferred per host."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions import bounded_broadcast
from revcycle.llm.common import saved, utf8
from revcycle.llm.url_filter import host_and_path
from revcycle.sources.tables import read_table

#: Tags that hold no text of an article, whatever their names say.
APART = frozenset("head title script style noscript template nav footer aside form button select textarea iframe object svg menu dialog".split())
#: Words in a class, id or role that mark such an element.
APART_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|side-?bar|menu|nav\w*|breadcrumbs?|footer|masthead|comments?|replies|disqus|respond|"
    r"cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|social|related|search|login)(?:$|[\s_-])", re.I)
#: Names that say what a page has or lacks (``has-sidebar``, ``no-banner``) mark no element of that kind.
ABOUT_PAGE = re.compile(r"(?:^|(?<=\s))(?:has|no|not|with|without|hide|show|is)[_-]\S+", re.I)
#: Tags that run on inside a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that an opening tag of the same kind ends, so that a missing end tag nests nothing.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LOOSE = HEADINGS | frozenset("p li dt dd tr td th option".split())

#: Streams of a host that are aligned in one group, on average, and partial wrappers at most.
GROUP = 16

#: Text on this share of a host's different pages is template, if the host has enough of them to tell.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 10

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


#: Between the elements of a path in a text slot; names hold no white space, which this counts as.
_BELOW = "\x1f"


class Block(NamedTuple):
    """A block of text, the path of elements around it, whether it stands apart, and, if not, whether it has words besides links."""

    path: tuple[str, ...]
    apart: bool
    text: str
    words: bool


def read_page(page: str) -> tuple[list[str], list[Block]]:
    """A page as a stream of tags and text slots, and its blocks of text. Inline tags are left out of the stream.

    A slot is ``#`` and the path of elements around it, so it keeps its place when streams are folded and aligned. Slots of
    text that stands apart, and of links without other words, are ``-``. A linked heading counts as words."""
    stream: list[str] = []
    out: list[Block] = []
    stack: list[tuple[str, str, bool]] = []  # tag, name, apart
    held: list[str] = []
    plain: list[str] = []  # what of it is outside links
    link = False

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            path = tuple(s[1] for s in stack if s[0] not in LOOSE)
            apart = bool(stack) and stack[-1][2]
            words = not apart and (any(s[0] in HEADINGS for s in stack) or bool(re.search(r"\w", html.unescape("".join(plain)))))
            stream.append("#" + _BELOW.join(path) if words else "-")
            out.append(Block(path, apart, text, words))
        held.clear()
        plain.clear()

    for t in _TOKEN.finditer(page):
        tag = (t[3] or "").lower()
        if not tag:
            if t[0][0] != "<" or t[0] == "<":
                held.append(t[0])
                if not link:
                    plain.append(t[0])
            continue
        if tag in INLINE:
            link = not t[2] and "href" in t[4].lower() if tag == "a" else link
            if tag in ("br", "img"):
                held.append(" ")
            continue
        flush()
        if t[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                stream += [f"/{s[0]}" for s in reversed(stack[at:])]
                del stack[at:]
        else:
            if tag in LOOSE and stack and stack[-1][0] == tag:
                stack.pop()
                stream.append(f"/{tag}")
            names = " ".join(filter(None, (x for n in _NAMES.findall(t[4]) for x in n)))
            inside = any(s[0] in ("article", "main") for s in stack)
            apart = bool(stack) and stack[-1][2] or tag in APART or tag == "header" and not inside or (
                tag not in ("html", "body", "article", "main") and bool(APART_WORDS.search(ABOUT_PAGE.sub(" ", names))))
            name = f"{tag}.{'.'.join(sorted(re.sub('[0-9]+', '0', names).split()))}" if names else tag
            stream.append(name)
            if tag not in VOID:
                if t[4].endswith("/"):
                    stream.append(f"/{tag}")
                else:
                    stack.append((tag, name, apart))
    flush()
    return stream, out


def _whole(group: list[str]) -> bool:
    """Whether every element that starts or ends in a group does both there."""
    depth = 0
    for token in group:
        if token[0] == "/":
            depth -= 1
        elif token[0] not in "#-+" and token.split(".")[0] not in VOID:
            depth += 1
        if depth < 0:
            return False
    return depth == 0 and group[0] != "+"


def folded(stream: list[str], longest: int = 12) -> list[str]:
    """The stream with groups of up to ``longest`` tokens that follow themselves written once, ended by ``+``. Only whole
    elements are folded: equal tags in a row may also be elements inside each other."""
    for size in range(1, longest + 1):
        out: list[str] = []
        i = 0
        while i < len(stream):
            group = stream[i: i + size]
            if len(group) == size and out[-size:] == group and _whole(group):
                i += size
                out.append("+")
            elif size < len(out) and out[-1] == "+" and out[-size - 1: -1] == group and _whole(group):
                i += size
            else:
                out.append(stream[i])
                i += 1
        stream = out
    return stream


def aligned(wrapper: list[str], other: list[str]) -> list[str]:
    """The wrapper of two: tokens that both have, and between them what only one has, as optional (``?`` in front)."""
    plain = [w.removeprefix("?") for w in wrapper]
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, plain, [o.removeprefix("?") for o in other], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [w if w[0] == "?" else o for w, o in zip(wrapper[a:b], other[c:d])]
        else:
            out += ["?" + w.removeprefix("?") for w in wrapper[a:b] + other[c:d]]
    return out


def containers(wrapper: list[str]) -> set[tuple[str, ...]]:
    """Paths of the elements that hold the article's text slots in a wrapper."""
    slots = (w.removeprefix("?") for w in wrapper)
    return {tuple(filter(None, s[1:].split(_BELOW))) for s in slots if s[0] == "#"}


def main_path(paths: set[tuple[str, ...]]) -> tuple[str, ...] | None:
    """The innermost element around all of the paths. An ``article`` or ``main`` met on the way down ends the descent."""
    at: tuple[str, ...] = ()
    while paths:
        below = {p[: len(at) + 1] for p in paths}
        named = [p for p in below - {at} if p[-1].split(".")[0] in ("article", "main")]
        if len(named) == 1:
            return named[0]
        if named or len(below) > 1 or at in below:
            return at
        at = below.pop()
    return None


def text_key(text: str) -> int:
    """A signed 64-bit hash that stands for a block's text."""
    return int.from_bytes(xxhash.xxh3_64_digest(text.encode()), "big", signed=True)


def article(page: str, main: tuple[str, ...] | None, template: frozenset[int] = frozenset()) -> str:
    """Blocks of a page inside its host's main element, or inside its own if it has nothing there, without those whose
    text belongs to the host's ``template``."""
    _, blocks = read_page(page)
    fit = [b for b in blocks if not b.apart and not (template and text_key(b.text) in template)]
    inside = [b for b in fit if main is not None and b.path[: len(main)] == main]
    if not inside:
        own = main_path({b.path for b in fit if b.words} or {b.path for b in fit})
        inside = [b for b in fit if own is not None and b.path[: len(own)] == own]
    return "\n".join(b.text for b in inside)


def template_texts(blocks: DataFrame) -> DataFrame:
    """``host`` and ``template``: keys of the texts on at least ``TEMPLATE_SHARE`` of a host's different pages.

    ``blocks`` has ``host``, ``page`` (a hash) and ``texts`` (keys of the page's different texts) for every page. Copies of a
    page count once. Hosts with fewer than ``TEMPLATE_PAGES`` pages have no row, nor do pages without a host, which are no
    site. A host has at most as many such texts as two of its pages on average."""
    pages = blocks.filter("host != ''").dropDuplicates(["host", "page"])
    hosts = saved(pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= TEMPLATE_PAGES))
    texts = pages.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count(F.lit(1)).alias("on"))
    common = texts.filter(F.col("on") >= TEMPLATE_SHARE * TEMPLATE_PAGES).join(bounded_broadcast(hosts), "host")
    return common.filter(F.col("on") >= TEMPLATE_SHARE * F.col("pages")).groupBy("host").agg(F.collect_list("text").alias("template"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (its tokens), ``main`` (path of the main element) and ``template`` (keys of texts that its pages
    share, or null) from ``pages`` (``host``, ``html``).

    Each page becomes a stream of tags and text slots with repeated groups folded. Equal streams are dropped
    before they are shuffled; a host's distinct streams are then aligned in groups of about ``GROUP``, the groups' wrappers
    again in such groups, and so on until one is left, so no task takes more of a large host than that. The main element is the innermost one around all slots of
    the wrapper that hold article text.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hosts, seen, rows = b.column(0).to_pylist(), set(), []
            for host, page in zip(hosts, utf8(b.column(1))):
                stream, blocks = read_page(page.as_py().decode())
                key = host, " ".join(folded(stream))
                rows.append((None if key in seen else key[1], xxhash.xxh3_64_intdigest(page.as_py()) >> 1, list({text_key(t.text) for t in blocks if not t.apart})))
                seen.add(key)
            keys, marks, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(keys, pa.string()), pa.array(marks, pa.int64()), pa.array(texts, pa.list_(pa.int64()))],
                                             ["host", "key", "page", "texts"])

    def align(group: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[str] | None = None
        for key in sorted(group["key"]):
            tokens = key.split(" ") if key else []
            wrapper = tokens if wrapper is None else aligned(wrapper, tokens)
        return pd.DataFrame({"host": group["host"].iloc[:1], "part": group["part"].iloc[:1], "key": [" ".join(wrapper or ())]})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            mains = [main_path(containers(key.split(" ") if key else [])) for key in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array([None if m is None else " ".join(m) for m in mains], pa.string())], ["host", "wrapper", "main"])

    found = saved(pages.select("host", "html").mapInArrow(read, "host string, key string, page long, texts array<long>"))
    shared = template_texts(found.select("host", "page", "texts"))
    left = saved(found.filter("key is not null").select("host", "key").distinct())
    most = left.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    parts = 1
    while parts * GROUP < most:
        parts *= GROUP
    left = left.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    while True:
        left = left.groupBy("host", "part").applyInPandas(lambda g: align(g), "host string, part long, key string")
        if parts == 1:
            return left.select("host", "key").mapInArrow(choose, "host string, wrapper string, main string").join(shared, "host", "left")
        parts //= GROUP
        left = saved(left).withColumn("part", F.pmod("part", F.lit(parts)))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    The text is that of the page's article: menus, headers, footers, side bars, notices, adverts, forms, scripts and
    reader comments are left out, text beside an ``article`` or ``main`` element, and text that at least half of a host's pages
    share; nothing else is. Lists of links without a
    telling name count as menus if they lie outside the element around all other text. Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by line breaks. Null and empty pages, and pages without an article, give an empty text.
    Pages whose url is null or has no host share a wrapper.
    """
    host, _ = host_and_path("url")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).withColumn("host", host)
    mains = saved(infer_wrappers(rows).select("host", "main", "template"))
    met = rows.join(bounded_broadcast(mains), "host", "left").select("page_id", "url", "html", "main", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            mains = [None if m is None else tuple(m.split()) for m in b.column(3).to_pylist()]
            templates = [frozenset(t or ()) for t in b.column(4).to_pylist()]
            texts = [article(t.as_py().decode(), m, shared) for t, m, shared in zip(utf8(b.column(2)), mains, templates)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return met.mapInArrow(extract, f"page_id {met.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
