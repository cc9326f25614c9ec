from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcycle import rules

_TWO_POW_52 = 4503599627370496.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(salt: str, key: str | Column, seed: int = rules.SEED) -> Column:
    """Deterministic uniform number in [0, 1) for a row: the first 13 hex digits of md5('seed|salt|key'),
    read as an integer and divided by 2^52.

    Unlike ``rand(seed)``, the value depends only on the key, never on partitioning, so reruns and
    different cluster sizes give the same decisions. Use a different salt for every decision.
    """
    text = F.concat(F.lit(f"{seed}|{salt}|"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(_TWO_POW_52)


def r2(x: str | Column) -> Column:
    """Round a double to cents with ties to even (scale, ``rint``, unscale), as NumPy does."""
    return F.rint(_col(x).cast("double") * 100.0) / 100.0


def round6(x: str | Column) -> Column:
    """Round a double to six places with ties to even."""
    return F.rint(_col(x).cast("double") * 1e6) / 1e6


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL (never raises under ANSI)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def key_to_date(key: str | Column) -> Column:
    """A ``yyyyMMdd`` integer date key as a date."""
    return F.to_date(_col(key).cast("string"), "yyyyMMdd")


def date_to_key(d: str | Column) -> Column:
    """A date as its ``yyyyMMdd`` integer key."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def current_claims(claims: DataFrame) -> DataFrame:
    """The current version of each claim: per ``ClaimKey`` the row with the latest ``CreatedAt``.

    Rows equal in ``(ClaimKey, CreatedAt)`` are copies, so keeping one of them is exact. Written as
    ``row_number() = 1`` so Spark plans a partial per-key limit before the shuffle on ``ClaimKey``; a claim has
    only a handful of versions, so the key never skews.
    """
    w = Window.partitionBy("ClaimKey").orderBy(F.col("CreatedAt").desc())
    return claims.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop(
        "_version_rank")


def once_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key value; rows sharing a key are whole-row copies of an exported fact."""
    return df.dropDuplicates(list(keys))


def aging_bucket(days: str | Column, buckets=rules.AGING_BUCKETS) -> Column:
    """Label of the first bucket whose inclusive upper bound the days do not exceed (NULL days give NULL)."""
    d = _col(days)
    expr = None
    for label, upper in buckets:
        if upper is None:
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
            break
        cond = d <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(expr)


def weighted_pick(u: str | Column, labels: Sequence, weights: Sequence[int]) -> Column:
    """The label whose interval holds ``u`` when integer weights are laid out as consecutive intervals
    from 0 in the listed order, each of width weight / total. Integer running sums keep the edges exact."""
    total = float(sum(weights))
    x = _col(u)
    expr = None
    running = 0
    for label, weight in zip(labels[:-1], weights[:-1]):
        running += weight
        cond = x < running / total
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)


def at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether a frame has no more than ``max_rows`` rows. Takes at most one one-column row more: a job that scans
    partitions only until it has seen enough, so it stops early on a large input."""
    return len(df.select(F.lit(1).alias("_one")).take(max_rows + 1)) <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after checking that the side really is small. Above the bound the frame is returned
    unhinted and Spark's own planner (and adaptive execution) choose a shuffle join."""
    return F.broadcast(df) if at_most(df, max_rows) else df


def literal_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A small table of literal rows built inside the JVM (one generated row per literal struct), so rule
    tables never pass through a Python worker and stay inside whole-stage code generation.

    ``schema`` is a DDL string such as ``"PayerType string, Weight int"``."""
    fields = [f.strip().split(None, 1) for f in schema.split(",")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
