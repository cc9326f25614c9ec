"""Reading the raw tables of a claims revenue cycle from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revcycle.schema import TABLES


def table_path(folder: str, name: str) -> str:
    """Path of one table in a folder holding ``<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Columns keep the stored Parquet types; a registered table is projected onto its declared
    column order (``ReceivedAt`` and other extra columns are kept at the end)."""
    df = spark.read.parquet(table_path(folder, name))
    spec = TABLES.get(name)
    if spec is None:
        return df
    declared = [c for c in spec.names if c in df.columns]
    extra = [c for c in df.columns if c not in spec.names]
    return df.select(*declared, *extra)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).claims`` reads ``claims.parquet``.

    Reading is lazy in Spark, so touching an attribute costs nothing until an action; Catalyst then prunes the
    scan to the columns and row groups the query needs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: self.get(name) for name in TABLES}
