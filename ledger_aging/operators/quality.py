"""Data-quality checks: the rows the aging reports would silently drop or miscount.

Each check is a filter, an anti/left join against a master table, or a ``groupBy``
over the ledger; none collects data to the driver.  Codes compare exactly: trailing
blanks and lower case are real differences, which is the point of several checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.functions import exact_distinct, join_dimension, zero_if_null
from ledger_aging.operators.receivables import DOCUMENT_TYPES, SALES_TYPES, distinct_lines
from ledger_aging.operators.stock import MOVEMENT_COLUMNS, PAIR
from ledger_aging.schemas import AMOUNT


def _flag_missing(df: DataFrame, lookup: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: no row of ``lookup`` has the same ``keys``."""
    marks = lookup.select(*keys).distinct().withColumn(f"_{flag}", F.lit(True))
    return df.join(marks, keys, "left").withColumn(flag, F.col(f"_{flag}").isNull()).drop(f"_{flag}")


def orphan_stock_movements(tables) -> DataFrame:
    """Movements the aging report loses: unknown item, unknown warehouse, or unregistered pair.

    The three checks depend only on the (item, warehouse) pair, so they run on the
    distinct pairs of the ledger; only the flagged pairs are joined back to the rows.
    """
    moves = exact_distinct(tables["stock_movements"], MOVEMENT_COLUMNS)
    pairs = moves.select(*PAIR).distinct()
    flagged = _flag_missing(pairs, tables["item_master"], ["item_code"], "unknown_item")
    flagged = _flag_missing(flagged, tables["warehouses"], ["whs_code"], "unknown_warehouse")
    flagged = _flag_missing(flagged, tables["item_warehouses"], PAIR, "unregistered_pair")
    orphans = flagged.where(F.col("unknown_item") | F.col("unknown_warehouse") | F.col("unregistered_pair"))
    return join_dimension(moves, orphans, PAIR, "inner", spread=["trans_num"]).select(
        "trans_num", *PAIR, "doc_date", "unknown_item", "unknown_warehouse", "unregistered_pair"
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring in more than one row: ``copies`` rows, ``versions`` distinct rows among them.

    Rows are first counted per full content (NULL equal to NULL, as in grouping), then per
    key; the map-side partial aggregate collapses copies before any shuffle.
    """
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(*keys).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("copies") > 1).withColumn("identical", F.col("versions") == 1)


def duplicate_stock_movements(tables) -> DataFrame:
    """Sequence numbers occurring in more than one ledger row, and whether the copies are identical."""
    return duplicate_keys(tables["stock_movements"], ["trans_num"]).select(
        "trans_num", "copies", "versions", "identical"
    )


def duplicate_ledger_lines(tables) -> DataFrame:
    """Ledger line keys occurring more than once, and whether the copies are identical."""
    return duplicate_keys(tables["journal_lines"], ["trans_id", "line_id"]).select(
        "trans_id", "line_id", "copies", "versions", "identical"
    )


def _lag_days(entered: str, business: str) -> Column:
    return F.datediff(F.to_date(F.col(entered)), F.col(business)).cast(T.IntegerType())


def back_dated_movements(tables, lag_days: int = 30) -> DataFrame:
    """Movements entered more than ``lag_days`` after their business date (they age as old stock)."""
    moves = exact_distinct(tables["stock_movements"], [*MOVEMENT_COLUMNS, "create_ts"])
    lag = _lag_days("create_ts", "doc_date")
    return moves.where(lag > lag_days).select(
        "trans_num", *PAIR, "doc_date", "create_ts", lag.alias("lag_days"),
        (zero_if_null("in_qty") != 0).alias("is_receipt"),
    )


def late_posted_ledger_lines(tables, lag_days: int = 14) -> DataFrame:
    """Ledger lines entered more than ``lag_days`` after their posting date."""
    lines = exact_distinct(
        tables["journal_lines"], ["trans_id", "line_id", "trans_type", "short_name", "ref_date", "create_ts"]
    )
    lag = _lag_days("create_ts", "ref_date")
    return lines.where(lag > lag_days).select(
        "trans_id", "line_id", "trans_type", "short_name", "ref_date", "create_ts", lag.alias("lag_days")
    )


def unbalanced_transactions(tables) -> DataFrame:
    """Transactions whose local debits and credits differ, over distinct lines."""
    lines = distinct_lines(tables["journal_lines"])
    per = lines.groupBy("trans_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(zero_if_null("debit")).cast(AMOUNT).alias("debit_total"),
        F.sum(zero_if_null("credit")).cast(AMOUNT).alias("credit_total"),
    )
    return per.where(F.col("debit_total") != F.col("credit_total")).withColumn(
        "difference", (F.col("debit_total") - F.col("credit_total")).cast(AMOUNT)
    )


def ledger_lines_without_document(tables) -> DataFrame:
    """Document lines whose source document is missing, or (sales) has no known salesperson."""
    lines = distinct_lines(tables["journal_lines"]).where(F.col("trans_type").isin(*DOCUMENT_TYPES))
    known = tables["salespeople"].select("slp_code", F.lit(True).alias("_known"))
    docs = tables["source_documents"].select("object_type", "doc_entry", "slp_code").join(known, "slp_code", "left")
    per_doc = docs.groupBy("object_type", "doc_entry").agg(
        F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("_any_known")
    )
    cond = (lines["trans_type"] == per_doc["object_type"]) & (lines["created_by"] == per_doc["doc_entry"])
    joined = lines.join(per_doc, cond, "left")
    reason = F.when(F.col("object_type").isNull(), "missing").when(
        F.col("trans_type").isin(*SALES_TYPES) & ~F.col("_any_known"), "unknown_salesperson"
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "trans_id", "line_id", "trans_type", "created_by", "short_name", "reason"
    )


def customers_without_bill_to(tables) -> DataFrame:
    """Customers whose statement address block would be empty, with the reason."""
    partners = tables["partners"].where(F.col("card_type") == "C").select("card_code", "bill_to_def")
    addresses = tables["partner_addresses"]
    any_address = addresses.select("card_code").distinct().withColumn("_has_address", F.lit(True))
    matches = (
        addresses.where(F.col("address_type") == "B")
        .select("card_code", F.col("address").alias("bill_to_def"))
        .distinct()
    )
    missing = partners.join(matches, ["card_code", "bill_to_def"], "left_anti")
    out = missing.join(any_address, "card_code", "left")
    reason = (
        F.when(F.col("bill_to_def").isNull(), "no_default")
        .when(F.col("_has_address").isNull(), "no_address")
        .otherwise("no_match")
    )
    return out.select("card_code", "bill_to_def", reason.alias("reason"))


def normalized_code(col: str) -> Column:
    """Leading and trailing white space removed, letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def currency_code_variants(tables) -> DataFrame:
    """Raw foreign-currency codes that differ from their trimmed upper-case form, with line counts."""
    lines = tables["journal_lines"].where(F.col("fc_currency").isNotNull())
    counts = lines.groupBy("fc_currency").agg(F.count(F.lit(1)).alias("lines"))
    return counts.withColumn("normalized", normalized_code("fc_currency")).where(
        F.col("fc_currency") != F.col("normalized")
    ).select("fc_currency", "normalized", "lines")


def partner_balance_check(tables) -> DataFrame:
    """Each customer's stored balance against the sum of its open ledger balances."""
    partners = tables["partners"].where(F.col("card_type") == "C").select("card_code", "balance")
    lines = distinct_lines(tables["journal_lines"])
    open_by_code = lines.groupBy(F.col("short_name").alias("card_code")).agg(
        F.sum(zero_if_null("bal_due_deb") - zero_if_null("bal_due_cred")).alias("_open")
    )
    joined = partners.join(open_by_code, "card_code", "left")
    ledger_open = F.coalesce(F.col("_open"), F.lit(0)).cast(AMOUNT)
    return joined.select(
        "card_code", "balance", ledger_open.alias("ledger_open"),
        (F.col("balance") - ledger_open).cast(AMOUNT).alias("difference"),
    )


def _recon_lines(tables) -> DataFrame:
    return exact_distinct(
        tables["reconciliation_lines"],
        ["recon_num", "line_seq", "trans_id", "trans_row_id", "short_name", "is_credit", "recon_sum", "recon_sum_fc"],
    )


def _sides() -> list[Column]:
    credit = F.col("is_credit") == "C"
    amount = zero_if_null("recon_sum")
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(credit, amount).otherwise(F.lit(0))).cast(AMOUNT).alias("credit_side"),
        F.sum(F.when(credit, F.lit(0)).otherwise(amount)).cast(AMOUNT).alias("debit_side"),
    ]


def reconciliation_imbalance(tables) -> DataFrame:
    """Valid reconciliations whose credit and debit sides differ."""
    headers = tables["reconciliations"].where(
        (F.col("canceled") != "Y") | F.col("canceled").isNull()
    ).select("recon_num")
    lines = _recon_lines(tables).join(headers, "recon_num", "left_semi")
    per = lines.groupBy("recon_num").agg(*_sides())
    return per.where(F.col("credit_side") != F.col("debit_side")).withColumn(
        "difference", (F.col("credit_side") - F.col("debit_side")).cast(AMOUNT)
    )


def reconciliation_activity_monthly(tables) -> DataFrame:
    """Monthly count and amount of reconciliations per type, excluding cancelled ones."""
    headers = tables["reconciliations"].where(
        ((F.col("canceled") != "Y") | F.col("canceled").isNull()) & F.col("recon_date").isNotNull()
    ).select("recon_num", "recon_type", F.trunc("recon_date", "month").alias("month"))
    per_recon = _recon_lines(tables).groupBy("recon_num").agg(*_sides())
    joined = headers.join(per_recon, "recon_num", "left")
    return joined.groupBy("month", "recon_type").agg(
        F.count(F.lit(1)).alias("reconciliations"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast(T.LongType()).alias("lines"),
        F.coalesce(F.sum("credit_side"), F.lit(0)).cast(AMOUNT).alias("credit_sum"),
        F.coalesce(F.sum("debit_side"), F.lit(0)).cast(AMOUNT).alias("debit_sum"),
    )
