"""Conforming a raw table to the warehouse schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.schema import TABLES


def conform_table(df: DataFrame, table: str, load_time: F.Column | None = None) -> DataFrame:
    """Cast and order columns by name to the table's declared schema and drop working columns.

    Absent columns with a default are filled (``TransactionType`` '837P', ``Units`` 1, calendar flags false);
    ``CreatedAt`` is always the load time, replacing any supplied value. Other absent columns are NULL. Rows
    pass one to one. Casts are ANSI, so a value that does not fit its type raises instead of becoming NULL;
    run the column checks first to report such values."""
    spec = TABLES[table]
    now = load_time if load_time is not None else F.localtimestamp()
    cols = []
    for c in spec.columns:
        if c.name == "CreatedAt":
            cols.append(now.cast(c.dtype).alias(c.name))
        elif c.name in df.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.name in spec.defaults:
            cols.append(F.lit(spec.defaults[c.name]).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)
