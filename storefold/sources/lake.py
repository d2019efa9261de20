"""Access to the raw lake: one Parquet dataset per table under a root path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storefold.sources.schemas import TABLES


def _table_path(root: str, name: str) -> str:
    single = f"{root.rstrip('/')}/{name}.parquet"
    return single


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Scan one raw table with its declared schema (never inferred).

    A table stored as a directory of partitioned files is read with its
    root as ``basePath`` so partition columns merge by name.
    """
    schema = schema or TABLES[name]
    path = _table_path(root, name)
    reader = spark.read.schema(schema)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isdir(local):
        reader = reader.option("basePath", path)
    return reader.parquet(path)


def read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table that may be missing; a missing input is a typed empty table."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local or os.path.exists(local):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class Lake:
    """The raw tables of one lake root, read lazily and memoised per job.

    Reusing the same DataFrame objects inside one job lets Spark share
    scans and exchanges between the branches of a plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def read_reference(spark: SparkSession, path: str, schema: str, default_path: str | None = None) -> DataFrame:
    """A typed CSV lookup table; an empty or missing table falls back to the default table."""
    def load(p: str | None) -> DataFrame:
        if p is None:
            return spark.createDataFrame([], schema)
        local = p[len("file:"):] if p.startswith("file:") else p
        if "://" not in local and not os.path.exists(local):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(p)

    tenant = load(path)
    if default_path is None or not tenant.isEmpty():
        return tenant
    return load(default_path)
