"""Cleaning loaders: raw ledger and master files in, accepted tables and a quarantine out.

Every loader follows one pattern, all in DataFrame operations:

1. read the raw files with the declared schema;
2. keep exact repeats once (a hash aggregate that also counts the copies);
3. classify each distinct row: NULL key columns, unknown references (anti-joins
   against masters) and conflicting versions of a key (a per-key count of distinct
   rows, joined back) give reject reasons;
4. write accepted rows, and rejected rows with their reasons, as a new version of the table.

Writes never replace existing data: each run writes a version of its own, which counts only
once its commit marker is there, so a rerun into the same folder, after a stopped or a
finished run, produces the same tables again and never a row twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_aging.functions import join_dimension
from ledger_aging.schemas import TABLE_KEYS
from ledger_aging.sources.snapshots import append_version
from ledger_aging.sources.tables import scan_table

# Document types a ledger line can point to.
DOCUMENT_TYPES = (13, 14, 24, 18, 19, 46)


@dataclass(frozen=True)
class Check:
    """A reject reason and the condition (on a distinct row) that triggers it."""

    reason: str
    failed: Column


def classify(
    df: DataFrame,
    keys: Sequence[str],
    required: Sequence[str],
    checks: Sequence[Check] = (),
) -> DataFrame:
    """Distinct rows of ``df`` with ``copies`` (input rows) and ``reject_reason`` (NULL if accepted).

    Reasons, comma-separated in this order: ``null_key`` (a required column is NULL),
    each ``checks`` reason, and ``conflicting_key`` (the key occurs with different contents).
    """
    columns = df.columns
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"))
    # One row per key is never a small table, however well its columns are packed in files.
    joined = distinct.join(versions.select(*[F.col(k).alias(f"_v_{k}") for k in keys], "_versions").hint("merge"),
                           [distinct[k].eqNullSafe(F.col(f"_v_{k}")) for k in keys], "left")
    null_key = None
    for c in required:
        t = F.col(c).isNull()
        null_key = t if null_key is None else null_key | t
    reasons = [F.when(null_key, F.lit("null_key"))] if null_key is not None else []
    reasons += [F.when(ch.failed, F.lit(ch.reason)) for ch in checks]
    reasons.append(F.when(F.col("_versions") > 1, F.lit("conflicting_key")))
    reason = F.concat_ws(",", *reasons)
    return joined.select(
        *columns, "copies", F.when(reason != "", reason).alias("reject_reason")
    )


def _flag_unknown(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str, spread: Sequence[str]
) -> DataFrame:
    marks = lookup.select(*keys).distinct().withColumn(name, F.lit(True))
    joined = join_dimension(df, marks, keys, "left", spread=spread)
    return joined.withColumn(name, F.col(name).isNull())


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and read the committed table back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class LoadResult:
    accepted: DataFrame
    quarantine: DataFrame


def _store(classified: DataFrame, output_columns: Sequence[str], out_dir: str, name: str) -> LoadResult:
    """Write all rows once, split by whether they were rejected, as the table's newest version.

    A run that was stopped leaves a version without a commit marker, which no reader takes.
    """
    rows = classified.withColumn("rejected", F.col("reject_reason").isNotNull())
    folder = append_version(rows, os.path.join(out_dir, name), ["rejected"])
    stored = classified.sparkSession.read.schema(rows.schema).parquet(folder)
    return LoadResult(stored.where(~F.col("rejected")).select(*output_columns), stored.where("rejected").drop("rejected"))


def load_stock_movements(spark: SparkSession, source_root: str, out_dir: str) -> LoadResult:
    """Clean the stock ledger: repeats once; reject NULL keys, unknown items/warehouses, conflicts."""
    raw = scan_table(spark, source_root, "stock_movements")
    items, warehouses = scan_table(spark, source_root, "item_master"), scan_table(spark, source_root, "warehouses")
    flagged = _flag_unknown(raw, items, ["item_code"], "_unknown_item", spread=["trans_num"])
    flagged = _flag_unknown(flagged, warehouses, ["whs_code"], "_unknown_whs", spread=["trans_num"])
    classified = classify(
        flagged,
        keys=["trans_num"],
        required=["trans_num", "item_code", "whs_code", "doc_date"],
        checks=[Check("unknown_item", F.col("_unknown_item")), Check("unknown_warehouse", F.col("_unknown_whs"))],
    ).drop("_unknown_item", "_unknown_whs")
    return _store(classified, raw.columns, out_dir, "stock_movements")


JOURNAL_OUTPUT = [
    "trans_id", "line_id", "trans_type", "created_by", "short_name", "ref_date", "due_date", "debit",
    "credit", "fc_debit", "fc_credit", "fc_currency", "bal_due_deb", "bal_due_cred", "intrn_match",
]


def load_journal_lines(spark: SparkSession, source_root: str, out_dir: str) -> LoadResult:
    """Clean the receivables ledger keyed by (trans_id, line_id); values are not trimmed or re-cased."""
    raw = scan_table(spark, source_root, "journal_lines")
    classified = classify(
        raw, keys=["trans_id", "line_id"], required=["trans_id", "line_id", "trans_type", "ref_date"]
    )
    return _store(classified, JOURNAL_OUTPUT, out_dir, "journal_lines")


DOCUMENT_OUTPUT = [
    "object_type", "doc_entry", "doc_num", "card_code", "canceled", "paid_sum", "paid_sum_fc",
    "no_doc_sum", "no_doc_sum_fc", "doc_curr", "slp_code",
]


def load_source_documents(spark: SparkSession, source_root: str, out_dir: str) -> LoadResult:
    """Clean document headers keyed by (object_type, doc_entry); unknown types are rejected."""
    raw = scan_table(spark, source_root, "source_documents")
    classified = classify(
        raw,
        keys=["object_type", "doc_entry"],
        required=["doc_entry"],
        checks=[Check("unknown_type", ~F.coalesce(F.col("object_type").isin(*DOCUMENT_TYPES), F.lit(False)))],
    )
    return _store(classified, DOCUMENT_OUTPUT, out_dir, "source_documents")


RECONCILIATION_OUTPUT = [
    "recon_num", "line_seq", "trans_id", "trans_row_id", "short_name", "is_credit", "recon_sum",
    "recon_sum_fc", "recon_date", "recon_type", "canceled",
]


def load_reconciliations(spark: SparkSession, source_root: str, out_dir: str) -> tuple[LoadResult, LoadResult]:
    """Clean reconciliation lines and headers; accepted lines carry their header's columns.

    Lines without any header are quarantined as ``no_header``, those of a quarantined header
    as ``rejected_header``.
    """
    headers_raw = scan_table(spark, source_root, "reconciliations")
    headers = _store(classify(headers_raw, keys=["recon_num"], required=["recon_num"]), headers_raw.columns, out_dir, "reconciliations")
    # Accepted and rejected headers have no number in common, so every line meets one row at most.
    attached = ("recon_date", "recon_type", "canceled")
    known = headers.accepted.select("recon_num", *attached, F.lit(False).alias("_rejected")).unionByName(
        headers.quarantine.select("recon_num", F.lit(True).alias("_rejected")).distinct(), allowMissingColumns=True
    )
    lines = scan_table(spark, source_root, "reconciliation_lines").join(known.hint("merge"), "recon_num", "left")
    classified = classify(
        lines,
        keys=["recon_num", "line_seq"],
        required=["recon_num", "line_seq", "trans_id"],
        checks=[Check("no_header", F.col("_rejected").isNull()), Check("rejected_header", F.col("_rejected"))],
    ).drop("_rejected")
    return _store(classified, RECONCILIATION_OUTPUT, out_dir, "reconciliation_lines"), headers


MASTER_TABLES = (
    "item_master", "item_warehouses", "warehouses", "item_groups", "partners", "partner_addresses", "salespeople",
)


def load_master_data(spark: SparkSession, source_root: str, out_dir: str) -> DataFrame:
    """Clean the seven master tables and report rows read, written and rejected per table."""
    stats = []
    for name in MASTER_TABLES:
        raw = scan_table(spark, source_root, name)
        keys = list(TABLE_KEYS[name])
        result = _store(classify(raw, keys=keys, required=keys), raw.columns, out_dir, name)
        zero = F.lit(0).cast("bigint")
        parts = [
            raw.select(F.lit(1).cast("bigint").alias("r"), zero.alias("w"), zero.alias("x")),
            result.accepted.select(zero.alias("r"), F.lit(1).cast("bigint").alias("w"), zero.alias("x")),
            result.quarantine.select(zero.alias("r"), zero.alias("w"), F.col("copies").cast("bigint").alias("x")),
        ]
        tagged = parts[0].unionByName(parts[1]).unionByName(parts[2])
        totals = tagged.agg(*[F.coalesce(F.sum(c), zero).alias(n) for c, n in
                              (("r", "rows_read"), ("w", "rows_written"), ("x", "rows_rejected"))])
        stats.append(totals.select(F.lit(name).alias("table_name"), "rows_read", "rows_written", "rows_rejected"))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def store_typed(df: DataFrame, schema, path: str) -> DataFrame:
    """Store a result as a typed table, binding columns by position to ``schema``.

    Target names win over the result's own names and every value is cast to the target
    type (a cast that overflows fails under ANSI mode).  Returns the stored table.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a {len(schema.fields)}-column table")
    typed = df.toDF(*[f.name for f in schema.fields]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )
    return write_table(typed, path)
