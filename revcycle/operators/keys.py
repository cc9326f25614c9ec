"""Keyed assignment: dense sequential keys in a stated order, and weighted category assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions import bounded_broadcast
from revcycle.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def dense_keys(df: DataFrame, order_by: Sequence[str | Column], name: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order_by`` (which should be unique), without a single-partition window.

    Rows are range-partitioned on the ordering (sampled boundaries, so even a skewed leading column spreads when
    later columns break ties) and sorted within partitions. Each row's position inside its partition is read off
    ``monotonically_increasing_id``; the frame is then checkpointed so the positions are fixed, the rows per
    partition are counted, and a running sum of those counts (one row per partition, a proven bound) gives each
    partition's offset. The result does not depend on how the input was split.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    cols = list(order_by)
    positioned = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                  .withColumn("_mid", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _POSITION_BITS)
    counts = positioned.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    out = positioned.join(F.broadcast(offsets), pid == offsets["_pid"])
    position = F.col("_mid") - F.shiftleft(F.col("_pid"), _POSITION_BITS)
    return out.withColumn(name, (F.col("_offset") + position + 1).cast("bigint")).drop("_mid", "_pid", "_offset")


def surrogate_keys(df: DataFrame, key: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Number the rows of ``df`` 1..n as column ``key`` in the order ``order_by`` (which should be unique);
    used to key dimensions from their catalogs and child facts from their claims."""
    return dense_keys(df, order_by, key)


def weight_edges(weights: DataFrame, label: str, weight: str, by: Sequence[str] = (), order: str | None = None) -> DataFrame:
    """Weights laid out as consecutive intervals from 0 to 1: per group ``by``, one array ``_edges`` of each label with the upper
    edge of its interval, in ``order``. An interval starts where the one before it ends, so there are no gaps."""
    order_col = order or label
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))  # over the bounded weight table
    upper = F.sum(weight).over(w.orderBy(order_col)).cast("double") / F.sum(weight).over(w).cast("double")
    edges = weights.select(*by, F.struct(F.col(order_col).alias("place"), upper.alias("upper"), F.col(label).alias("label")).alias("_edge"))
    return edges.groupBy(*by).agg(F.array_sort(F.collect_list("_edge")).alias("_edges"))


def weighted_assign(df: DataFrame, weights: DataFrame, u: Column, label: str, weight: str = "Weight",
                    by: Sequence[str] = (), order: str | None = None, out: str | None = None,
                    max_weight_rows: int = 100_000) -> DataFrame:
    """Give each row of ``df`` one ``label`` from the weight table, picked by the interval that holds ``u``.

    With ``by``, each row uses the weights of its own group, found by an equi-join with one row per group (broadcast after a
    size check); rows whose group has no weights get NULL. Without it the weights are a single value that all rows read."""
    edges = weight_edges(weights, label, weight, by, order)
    if by:
        keys = [F.col(b).alias(f"_w_{b}") for b in by]
        found = df.join(bounded_broadcast(edges.select(*keys, "_edges"), max_weight_rows), [F.col(b) == F.col(f"_w_{b}") for b in by], "left")
    else:
        found = df.withColumn("_edges", edges.select("_edges").scalar())
    holding = F.try_element_at(F.filter("_edges", lambda e: e["upper"] > F.col("_u")), F.lit(1))
    return found.withColumn("_u", u).withColumn(out or label, holding["label"]).drop("_u", "_edges", *[f"_w_{b}" for b in by])


# Dense line sequence in (ClaimKey, LineNumber, ClaimLineKey) order, stated in DuckDB SQL as a test.
SURROGATE_KEYS_SQL = """
SELECT ClaimLineKey, row_number() OVER (ORDER BY ClaimKey, LineNumber, ClaimLineKey) AS LineSeq
FROM (SELECT DISTINCT ClaimLineKey, ClaimKey, LineNumber FROM claim_lines)
"""
