"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.common import saved


def _towards_minimum(links: DataFrame, smaller_only: bool) -> DataFrame:
    """One star operation: every node points its larger neighbours (or, with ``smaller_only``, itself and its
    smaller neighbours) at the smallest node around it. Minimums are aggregated before they meet the links, so
    a hub's links may be split over tasks."""
    both = links if smaller_only else links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    moved = both.join(least, "src")
    if smaller_only:
        out = moved.select(F.col("dst").alias("node"), "least").unionByName(least.select(F.col("src").alias("node"), "least"))
    else:
        out = moved.filter("dst > src").select(F.col("dst").alias("node"), "least")
    return out.filter("node != least").select(F.col("node").alias("src"), F.col("least").alias("dst")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node that occurs in ``links`` (columns ``src``, ``dst`` of one orderable
    type); the component is its smallest node.

    Alternates the two star operations until nothing changes, which takes a number of rounds logarithmic in the
    size of a component. Each round is saved in the shared checkpoint folder. Links from a node to itself and
    null ends are ignored; no links give an empty table.
    """
    edges = saved(links.filter("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            break
        state = now
        edges = saved(_towards_minimum(_towards_minimum(edges, False), True))
    roots = edges.select(F.col("dst").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
