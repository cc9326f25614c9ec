"""URL filter: explicit rules first, then learned path templates. Built-in Spark expressions only."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.common import saved
from revcycle.sources.tables import read_table

#: Verdict and rule. A rule names a host, which stands for its subdomains too, and the start of a path.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))

#: A child with a smaller share of its node's urls is a value, not a name, and becomes a wildcard.
NAME_SHARE = 0.05
#: Branches whose continuations overlap with their siblings' by this much are one branch.
ALIKE = 0.8
#: Blocked share from which a template is rejected, and the neutral urls that smooth it.
PURITY = 0.8
NEUTRAL = 10


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path (without query and fragment); both empty for a null
    url or one without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def rejected(n: Column, blocked: Column, unknown: Column) -> Column:
    """Whether a template with ``n`` urls is rejected; urls without a rule, and a few more, count as half blocked."""
    return (blocked + 0.5 * (unknown + NEUTRAL)) / (n + NEUTRAL) >= PURITY


def path_templates(urls: DataFrame) -> DataFrame:
    """``host``, ``shape`` and ``template`` for every combination of ``host`` and ``shape`` in ``urls`` (with its number ``n``).

    Goes down the tree of each host's paths, one level a turn. A segment that few of its node's urls share is a value and
    becomes ``*``. A named branch whose continuations are distributed like those of all its siblings is merged with
    them as ``+``. Everything is counted on distinct shapes.

    A node is left whole, as one template, once its paths go on alike or it has too few urls to be rejected.
    Neither changes a verdict, so there is no greatest depth. The tables of nodes and branches are written before they are joined:
    a host with very many paths is then spread over tasks.
    """
    tree = urls.select("host", "shape", "n", F.regexp_replace("shape", "^/", "").alias("rest"), F.lit("").alias("node"))
    whole = []
    while True:
        nodes = saved(tree.groupBy("host", "node").agg(F.sum("n").alias("all"), (F.min("rest") != F.max("rest")).alias("parts")))
        forks = nodes.filter(rejected(F.col("all"), F.col("all"), F.lit(0)) & F.col("parts")).drop("parts")
        whole.append(tree.join(forks, ["host", "node"], "left_anti").select("host", "shape", F.col("node").alias("template")))
        if forks.isEmpty():
            return reduce(DataFrame.unionByName, whole)
        tree = tree.join(forks, ["host", "node"]).withColumns({
            "name": F.substring_index("rest", "/", 1), "onward": F.regexp_extract("rest", "(?s)^[^/]*/(.*)", 1)})
        names = tree.groupBy("host", "node", "name").agg(F.sum("n").alias("own"), F.first("all").alias("all"))
        named = saved(names.filter(F.col("own") >= NAME_SHARE * F.col("all")))  # at most 1 / NAME_SHARE of a node
        tree = saved(tree.join(named.drop("all"), ["host", "node", "name"], "left"))
        same = tree.groupBy("host", "node", "onward").agg(F.sum("n").alias("same"))
        here = tree.filter("own is not null").groupBy("host", "node", "name", "onward").agg(
            F.sum("n").alias("n"), F.first("own").alias("own"), F.first("all").alias("all")).join(same, ["host", "node", "onward"])
        overlap = F.sum(F.least(F.col("n") / F.col("own"), F.col("same") / F.col("all")))
        alike = here.filter("name != ''").groupBy("host", "node", "name").agg(overlap.alias("overlap")).filter(F.col("overlap") >= ALIKE)
        branch = F.when(F.col("own").isNull(), "*").when(F.col("overlap").isNotNull(), "+").otherwise(F.col("name"))
        tree = saved(tree.join(saved(alike), ["host", "node", "name"], "left").select(
            "host", "shape", "n", F.col("onward").alias("rest"), F.concat("node", F.lit("/"), branch).alias("node")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``template`` for every row of ``pages``.

    A url that a rule fits has the rule's verdict. The others have that of their path template: rejected if the
    share of urls under it that rules block, with urls without a rule and a few more counted as half blocked,
    reaches ``PURITY``. Urls without a host follow the same way with an empty host and path.
    """
    host, path = host_and_path("url")
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    rule, said = longest_rule(rules, F.col("host"), F.col("path"))
    # Numbers and long hexadecimal names are values wherever they stand.
    shape = F.regexp_replace(F.regexp_replace("path", "[0-9a-fA-F]{8}[0-9a-fA-F-]{8,}", "#"), "[0-9]+", "#")
    judged = urls.select("*", rule.alias("rule"), said.alias("said"), shape.alias("shape"))
    shapes = saved(judged.groupBy("host", "shape").agg(F.count("*").alias("n"), F.count_if(F.col("said") == "block").alias("blocked"), F.count_if(F.col("said").isNull()).alias("open")))
    placed = saved(shapes.join(path_templates(shapes), ["host", "shape"]))
    verdicts = placed.groupBy("host", "template").agg(rejected(F.sum("n"), F.sum("blocked"), F.sum("open")).alias("bad"))
    known = placed.join(verdicts, ["host", "template"]).select("host", "shape", "template", "bad")
    return judged.join(known, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("said", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"), "template")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
