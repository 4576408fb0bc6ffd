"""Jobs that write tables: cleaning loads and report snapshots.

Each job writes under ``out_dir``; when it is not given, a fresh folder under the
session's checkpoint folder (``spark.checkpoint.dir``) is used.  The jobs return the
committed tables read back, so their results are what a later reader sees.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession

from ledger_aging.operators import documents, receivables, stock, stock_closing
from ledger_aging.plans.defaults import REPORT_DATE, SNAPSHOT_DATES
from ledger_aging.sources import loaders
from ledger_aging.sources.snapshots import append_snapshot, read_snapshot
from ledger_aging.sources.storage import new_run_dir
from ledger_aging.sources.tables import Tables


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or new_run_dir(spark, purpose)


def load_stock_movements(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accepted stock movements (quarantine written beside them)."""
    return loaders.load_stock_movements(spark, root, _out(spark, out_dir, "load-stock")).accepted


def load_journal_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accepted ledger lines, one per (trans_id, line_id)."""
    return loaders.load_journal_lines(spark, root, _out(spark, out_dir, "load-ledger")).accepted


def load_source_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accepted document headers, one per (object_type, doc_entry)."""
    return loaders.load_source_documents(spark, root, _out(spark, out_dir, "load-documents")).accepted


def load_reconciliations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accepted reconciliation lines with their header's date, type and cancel flag."""
    result, _ = loaders.load_reconciliations(spark, root, _out(spark, out_dir, "load-reconciliations"))
    return result.accepted


def load_master_data(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rows read, written and rejected per master table."""
    return loaders.load_master_data(spark, root, _out(spark, out_dir, "load-masters"))


STOCK_SNAPSHOT_COLUMNS = [
    "aging_date", "item_code", "whs_code", "on_hand", "avg_price", "trans_value",
    *[f"age_qty{i}" for i in range(1, 7)], *[f"age_value{i}" for i in range(1, 7)],
]


def snapshot_stock_aging(
    spark: SparkSession, root: str, dates=SNAPSHOT_DATES, table_path: str | None = None
) -> DataFrame:
    """Store the stock aging report of each date in a table partitioned by aging date.

    All dates are computed in one pass over the ledger and written as one run.
    """
    path = table_path or os.path.join(new_run_dir(spark, "snapshots"), "stock_aging")
    rows = stock.aging_at_cutoffs(Tables(spark, root), dates).withColumnRenamed("cutoff", "aging_date")
    rows = rows.select(*STOCK_SNAPSHOT_COLUMNS)
    append_snapshot(rows, path, "aging_date", dates)
    return read_snapshot(spark, path, "aging_date", rows.schema)


STATEMENT_SNAPSHOT_COLUMNS = [
    "statement_date", "trans_id", "line_id", "card_code", "doc_currency", "due_date", "trans_amt", "days",
    "current_amt", "bracket1", "bracket2", "bracket3", "bracket4", "bracket5",
]


def snapshot_statement_of_account(
    spark: SparkSession, root: str, dates=SNAPSHOT_DATES, table_path: str | None = None
) -> DataFrame:
    """Store every customer's statement at each date in a table partitioned by statement date."""
    path = table_path or os.path.join(new_run_dir(spark, "snapshots"), "statement_of_account")
    rows = receivables.statements_at_dates(Tables(spark, root), dates)
    rows = rows.select(*STATEMENT_SNAPSHOT_COLUMNS)
    append_snapshot(rows, path, "statement_date", dates)
    return read_snapshot(spark, path, "statement_date", rows.schema)


def statement_documents(spark: SparkSession, root: str, to_date=REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Write one statement document per customer for printing, and read them back."""
    path = os.path.join(_out(spark, out_dir, "statements"), f"statement_date={to_date}")
    printed = documents.statement_documents(Tables(spark, root), to_date)
    printed.write.parquet(path)
    return spark.read.schema(printed.schema).parquet(path)


def close_stock_ledger(spark: SparkSession, root: str, closing_date=REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Write the stock ledger with opening balances in place of its used-up history, and read it back."""
    path = os.path.join(_out(spark, out_dir, "closed-ledger"), f"closing_date={closing_date}")
    closed = stock_closing.closed_stock_ledger(Tables(spark, root), closing_date)
    closed.write.parquet(path)
    return spark.read.schema(closed.schema).parquet(path)
