"""Reading the ERP tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledger_aging.schemas import TABLE_SCHEMAS
from ledger_aging.sources.storage import file_system


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>``, else ``<root>/<name>.parquet``.

    The folder is looked up in the file system that ``root`` belongs to, as Spark reads it.
    """
    plain = os.path.join(root, name)
    folder, files = file_system(spark, plain)
    return plain if files.exists(folder) else f"{plain}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one ERP table with its declared schema (no inference, no extra columns).

    Filters and projections applied later are pushed into the Parquet scan by Catalyst,
    so callers select only what they need.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(spark, root, name))


class Tables(Mapping):
    """Lazy, name-keyed access to the ERP tables under one folder.

    ``Tables(spark, root)["journal_lines"]`` reads on first use; a plain ``dict`` of
    DataFrames works wherever a ``Tables`` is accepted, which is how tests pass in
    hand-built rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self._spark, self._root, name)
        return self._cache[name]

    def __iter__(self):
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)
