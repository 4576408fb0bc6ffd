"""Report snapshots and ledger merges stored as append-only Parquet tables.

A snapshot table is partitioned by its report date and by ``run``, a time-ordered id of
the writing run.  Writing a date appends a new run; ``read_snapshot`` reads, for each
date, only the newest run (found from the folder listing), so rerunning a date replaces
its rows for every reader and other dates stay as they were.  Nothing is deleted, and
an interrupted run leaves no committed files (Spark commits a write job as a whole),
so the table reads the same after a rerun.

A merged table is stored the same way, partitioned by ranges of its key: a merge appends a run
for the ranges that its batch falls into and leaves the files of all others alone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.sources.storage import file_system


def new_run_id() -> str:
    """Sortable id: "r", UTC time to the microsecond, then a random suffix."""
    return "r" + dt.datetime.now(dt.UTC).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


COMMIT_MARKER = "_COMMITTED"


def _mark_committed(spark: SparkSession, folder: str) -> None:
    """Write an empty marker into ``folder`` once its files are in place; the folder may be new."""
    marker, fs = file_system(spark, f"{folder}/{COMMIT_MARKER}")
    fs.create(marker, True).close()


def append_snapshot(rows: DataFrame, path: str, date_column: str, dates: Sequence[dt.date | str]) -> str:
    """Append ``rows`` as a new run of ``dates``; returns the run id.

    Every date gets the run's commit marker after the write job has finished, also one
    without rows: its older rows are then replaced by none.  A run cut short while its
    files were being moved into place is never read.
    """
    run = new_run_id()
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy(date_column, "run").parquet(path)
    for date in dates:
        _mark_committed(rows.sparkSession, f"{path}/{date_column}={date}/run={run}")
    return run


def _child_folders(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, str]]:
    """(value, full path) of the ``prefix=value`` sub-folders of ``path``, from file system metadata."""
    jvm = spark.sparkContext._jvm
    folder, fs = file_system(spark, path)
    if not fs.exists(folder):
        return []
    out = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            out.append((name[len(prefix) + 1:], status.getPath().toString()))
    return out


def _committed(spark: SparkSession, folders: list[tuple[str, str]]) -> list[tuple[str, str]]:
    jvm = spark.sparkContext._jvm
    kept = []
    for value, folder in folders:
        marker, fs = file_system(spark, folder)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(marker, COMMIT_MARKER)):
            kept.append((value, folder))
    return kept


def read_snapshot(spark: SparkSession, path: str, date_column: str, schema: T.StructType, only=None) -> DataFrame:
    """The current rows of a snapshot table: the newest run of each date, with ``schema``'s columns.

    The newest runs are found by listing the partition folders, so only their files are read.
    ``only`` restricts the table to some values of ``date_column``.
    """
    latest = []
    for value, date_path in _child_folders(spark, path, date_column):
        if only is not None and value not in only:
            continue
        runs = _committed(spark, _child_folders(spark, date_path, "run"))
        if runs:
            latest.append(max(runs)[1])
    if not latest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*latest).select(*schema.names)


def append_version(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Store ``rows``, possibly none, as the newest version of a table; returns its folder."""
    folder = f"{path}/version={new_run_id()}"
    rows.write.partitionBy(*partition_by).parquet(folder)
    _mark_committed(rows.sparkSession, folder)
    return folder


def merge_latest(existing: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key from ``existing`` and ``batch``: the row with the latest ``order_by``.

    Identical copies count once; among different rows with the same latest ``order_by``
    the greatest by all columns wins, so the result does not depend on input order.  An
    aggregate with map-side combining, so a key repeated very often is collapsed before
    the shuffle.  Merging the same batch again gives the same rows.
    """
    columns = existing.columns
    others = [c for c in columns if c not in keys and c != order_by]
    both = existing.unionByName(batch.select(*columns))
    newest = both.groupBy(*keys).agg(F.max(F.struct(order_by, *others)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order_by, *others]]).select(*columns)


#: Width of the stored key ranges of a merged table, as a power of two.  Ledger keys number the postings of
#: each day from a multiple of 10^9, so a range holds about two months.
KEY_RANGE_BITS = 36
KEY_RANGE = "key_range"


def upsert_table(
    spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], order_by: str, range_bits: int = KEY_RANGE_BITS
) -> DataFrame:
    """Merge ``batch`` into the table at ``path``, the latest ``order_by`` winning, and return the table's current rows.

    The table is stored in ranges of 2^``range_bits`` values of the first, integer key.  Only ranges that the batch has keys
    in are read and written again.  The first batch makes the table.  Repeating a merge, also one that was
    cut short between ranges, yields the same rows.  Every call needs the same columns and ``range_bits``.
    """
    in_range = F.coalesce(F.shiftright(F.col(keys[0]), range_bits), F.lit(-1)).alias(KEY_RANGE)
    touched = [str(r[0]) for r in batch.select(in_range).distinct().collect()]  # one per range
    if touched:
        current = read_snapshot(spark, path, KEY_RANGE, batch.schema, touched)
        merged = merge_latest(current, batch, keys, order_by)
        append_snapshot(merged.select("*", in_range), path, KEY_RANGE, touched)
    return read_snapshot(spark, path, KEY_RANGE, batch.schema)
