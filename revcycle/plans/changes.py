"""What a full load of the warehouse changed against the one before it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions import literal_table
from revcycle.schema import TABLES

#: Kinds of changes that are written row by row.
KINDS = ("Added", "Removed", "Changed")


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two versions of a table with one row per ``key``: ``Change`` (Added, Removed or Changed), the
    key, ``Columns`` that differ in a changed row, and the row ``Before`` and ``After``. Nulls equal each other."""
    old, new = (df.select(F.col(key).alias("Key"), F.struct(*after.columns).alias(name)) for df, name in ((before, "Before"), (after, "After")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"Before.{c}").eqNullSafe(F.col(f"After.{c}")), F.lit(c)) for c in after.columns]))
    change = F.when(F.col("Before").isNull(), "Added").when(F.col("After").isNull(), "Removed").when(F.size(differing) > 0, "Changed")
    both = F.col("Before").isNotNull() & F.col("After").isNotNull()
    return old.join(new, "Key", "full").select(change.alias("Change"), "Key", F.when(both, differing).alias("Columns"), "Before", "After").filter("Change IS NOT NULL")


def load_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """One row per table: keys added, removed, changed and unchanged from one load to the next.

    The rows behind the first three are written to ``folder``, a table each, as ``changed_rows`` gives them. Each pair of
    tables is joined once; what is unchanged follows from the size of the later load."""
    spark = next(iter(after.values())).sparkSession
    rows = []
    for name, spec in TABLES.items():
        changed_rows(before[name], after[name], spec.names[0]).write.partitionBy("Change").parquet(f"{folder}/{name}")
        kinds = spark.read.schema("Change string").parquet(f"{folder}/{name}").groupBy("Change").count()
        found = dict.fromkeys(KINDS, 0) | {r["Change"]: r["count"] for r in kinds.collect()}
        rows.append((name, *found.values(), after[name].count() - found["Added"] - found["Changed"]))
    return literal_table(spark, rows, "TableName string, Added bigint, Removed bigint, Changed bigint, Unchanged bigint")
