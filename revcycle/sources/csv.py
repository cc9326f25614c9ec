"""Headed CSV interchange for the warehouse tables: write one folder per table, read it back by header name
with the declared types.

Text keeps leading zeros, commas, quotes and non-ASCII letters (quotes are doubled, RFC 4180 style); NULL is an
empty field and an empty string a quoted empty field; dates are ISO; booleans are written as 0 or 1. Every
partition writes its own part file, so export runs in parallel and a re-run overwrites the folder.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions import literal_table
from pyspark.sql import types as T

from revcycle.schema import TABLES

NULL_MARKERS = ("", "NA", "NaN", "NaT")
# Leading and trailing spaces are data (a status such as 'Paid ' must survive), so neither side trims them.
_CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                # Text may hold line breaks, and timestamps have microseconds.
                "multiLine": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# A quoted empty field is an empty string; only an unquoted one is NULL.
_READ_OPTIONS = _CSV_OPTIONS | {"emptyValue": "", "nullValue": "\0"}


def _for_csv(df: DataFrame) -> DataFrame:
    """Booleans become 0/1; other types are written as Spark formats them (ISO dates and timestamps)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.col(f.name).cast("tinyint").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_table_csv(df: DataFrame, folder: str, table: str) -> int:
    """Write ``df`` as headed CSV into ``folder/table``, overwriting; return its number of rows."""
    path = os.path.join(folder, table)
    _for_csv(df).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return df.count()


def export_tables_csv(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write every table as a headed CSV folder named after it; one row per table with the rows written."""
    counts = [(name, write_table_csv(df, folder, name)) for name, df in tables.items()]
    return literal_table(spark, counts, "TableName string, RowsWritten bigint")


def _parse(col: F.Column, dtype: T.DataType) -> F.Column:
    text = F.when(~col.isin(*NULL_MARKERS), col)
    if isinstance(dtype, T.StringType):
        return F.when(col.isNull() | ~col.isin(*NULL_MARKERS[1:]), col)
    if isinstance(dtype, T.BooleanType):
        return text.cast("tinyint").cast("boolean")
    return text.cast(dtype)


def read_table_csv(spark: SparkSession, folder: str, table: str, schema: T.StructType | None = None,
                   line_breaks: bool = True) -> DataFrame:
    """Read ``folder/table`` with the table's declared schema, binding columns by header name.

    Every field is first read as text (no type inference, so '00192' and '19' stay text), then cast to its
    declared type. Empty fields and the markers NA, NaN and NaT become NULL; 0/1 flags become booleans. A
    missing folder, a row with the wrong number of fields or a value that does not parse is an error: the read
    runs in FAILFAST mode and casts are ANSI, which raise rather than skip.

    Texts may hold line breaks, for which a file has to be read by one task. Without ``line_breaks`` large files are split
    among many; a text that does hold one is then a malformed row."""
    schema = schema or TABLES[table].struct
    path = os.path.join(folder, table)
    raw = spark.read.options(**_READ_OPTIONS).option("mode", "FAILFAST").option("multiLine", line_breaks).option("inferSchema", "false").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select(*[_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def import_claims_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The claims table read back from its CSV folder with the declared claims schema."""
    return read_table_csv(spark, folder, "claims")
