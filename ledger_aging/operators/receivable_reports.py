"""Summaries of the statement of account across all customers.

Each report starts from the statement rows of every customer at a report date and
aggregates them: every aggregate here is a plain ``groupBy`` with map-side partial
aggregation, so a customer owning a large share of the ledger does not skew a task.
Amounts are never converted between currencies, so every total is per document currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.functions import ABOVE_EVERY_CODE, running_total
from ledger_aging.operators.receivables import LOCAL_CURRENCY, statement_frame, statements_at_dates
from ledger_aging.operators.stock import month_ends
from ledger_aging.schemas import AMOUNT

SIX_BUCKETS = ("current_amt", "bracket1", "bracket2", "bracket3", "bracket4", "bracket5")
# Chunk width of due dates' transaction ids for the payment application running total.
TRANSACTION_CHUNK_BITS = 16


def all_customer_statement(tables, to_date, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """Statement rows of every customer (range rules) at ``to_date``."""
    return statement_frame(tables, to_date, "", ABOVE_EVERY_CODE, local_currency=local_currency)


def _sum(col: str | Column, name: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT).alias(name)


def _aging_sums() -> list[Column]:
    return [_sum("trans_amt", "trans_amt"), *[_sum(c, c) for c in SIX_BUCKETS]]


def receivables_aging_by_customer(tables, to_date) -> DataFrame:
    """Aged receivables per customer and document currency: item count, net amount, six buckets."""
    stmt = all_customer_statement(tables, to_date)
    return stmt.groupBy("card_code", "doc_currency").agg(
        F.count(F.lit(1)).alias("items"), *_aging_sums()
    )


def receivables_aging_by_salesperson(tables, to_date) -> DataFrame:
    """Aged receivables per salesperson name and currency, with the number of customers."""
    stmt = all_customer_statement(tables, to_date)
    return stmt.groupBy("slp_name", "doc_currency").agg(
        F.count_distinct("card_code").alias("customers"), *_aging_sums()
    )


def receivables_aging_by_currency(tables, to_date) -> DataFrame:
    """Company-wide aged receivables per document currency."""
    stmt = all_customer_statement(tables, to_date)
    return stmt.groupBy("doc_currency").agg(
        F.count_distinct("card_code").alias("customers"), F.count(F.lit(1)).alias("items"), *_aging_sums()
    )


def statement_currency_totals(tables, bp_from, bp_to, to_date) -> DataFrame:
    """Statement footer per customer and currency: items, total, overdue total, oldest due date."""
    stmt = statement_frame(tables, to_date, bp_from, bp_to)
    overdue = F.col("bracket1") + F.col("bracket2") + F.col("bracket3") + F.col("bracket4") + F.col("bracket5")
    return stmt.groupBy("card_code", "doc_currency").agg(
        F.count(F.lit(1)).alias("items"),
        _sum("trans_amt", "total"),
        _sum(overdue, "overdue"),
        F.min("due_date").alias("oldest_due_date"),
    )


def top_overdue_customers(tables, to_date, k: int = 20) -> DataFrame:
    """Per currency, the ``k`` customers with most money over sixty days overdue.

    Ranked by overdue amount descending, then card code; the window runs over one row per
    customer and currency, after aggregation.
    """
    stmt = all_customer_statement(tables, to_date)
    per = stmt.groupBy("doc_currency", "card_code").agg(
        F.max("card_name").alias("card_name"),
        _sum(F.col("bracket3") + F.col("bracket4") + F.col("bracket5"), "overdue_amt"),
    ).where(F.col("overdue_amt") > 0)
    w = Window.partitionBy("doc_currency").orderBy(F.col("overdue_amt").desc(), F.col("card_code"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
    return ranked.where(F.col("rank") <= k).select("doc_currency", "rank", "card_code", "card_name", "overdue_amt")


def credit_limit_exposure(tables, to_date, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """Open local-currency receivable per customer against its credit limit."""
    stmt = all_customer_statement(tables, to_date, local_currency)
    local = F.when(F.col("doc_currency") == local_currency, F.col("trans_amt"))
    per = stmt.groupBy("card_code").agg(
        _sum(local, "open_local"), F.max("credit_limit").alias("credit_limit")
    )
    return per.select(
        "card_code",
        "open_local",
        "credit_limit",
        (F.col("credit_limit") - F.col("open_local")).cast(AMOUNT).alias("headroom"),
        (F.col("open_local") > F.col("credit_limit")).alias("over_limit"),
    )


def unapplied_payments(tables, to_date) -> DataFrame:
    """Open incoming payments per customer and currency, set against open invoices and credit notes."""
    stmt = all_customer_statement(tables, to_date)

    def of(code: int) -> Column:
        return F.when(F.col("trans_type") == code, F.col("trans_amt"))

    return stmt.groupBy("card_code", "doc_currency").agg(
        F.count(of(24)).alias("payments"),
        (-F.coalesce(F.sum(of(24)), F.lit(0))).cast(AMOUNT).alias("unapplied_amt"),
        _sum(of(13), "open_invoice_amt"),
        _sum(of(14), "open_credit_amt"),
        _sum("trans_amt", "net_amt"),
    )


def fifo_payment_application(tables, to_date) -> DataFrame:
    """Apply each customer's open credits to its open debit items, oldest due first.

    Per customer and currency, ``credit`` is the total of negative items; debit items are
    taken in due-date order (undated last, then by transaction and line) and each absorbs
    ``min(amount, max(credit - earlier debits, 0))``.  The "earlier debits" total is a
    chunked running total (credit items add nothing to it), so one customer with many
    items is spread over many tasks; the credit total comes from the same pass.
    """
    stmt = all_customer_statement(tables, to_date).select(
        "trans_id", "line_id", "card_code", "doc_currency", "due_date", "trans_amt"
    )
    debit = F.col("trans_amt") > 0
    undated = F.col("due_date").isNull()
    ordered = running_total(
        stmt,
        by=["card_code", "doc_currency"],
        order=[undated.asc(), F.col("due_date").asc(), F.col("trans_id").asc(), F.col("line_id").asc()],
        chunk=[undated, F.col("due_date"), F.shiftright(F.col("trans_id"), TRANSACTION_CHUNK_BITS)],
        value=F.when(debit, F.col("trans_amt")),
        out="before",
        include_current=False,
        dtype=AMOUNT,
        group_totals={"_credits": F.when(F.col("trans_amt") < 0, F.col("trans_amt"))},
    ).where(debit)
    ordered = ordered.withColumn("credit", (-F.coalesce(F.col("_credits"), F.lit(0))).cast(AMOUNT))
    before = F.coalesce(F.col("before"), F.lit(0))
    applied = F.least(F.col("trans_amt"), F.greatest(F.col("credit") - before, F.lit(0))).cast(AMOUNT)
    return ordered.select(
        "trans_id", "line_id", "card_code", "doc_currency", "due_date", "trans_amt",
        applied.alias("applied"), (F.col("trans_amt") - applied).cast(AMOUNT).alias("remaining"),
    )


def month_end_receivables_aging(tables, from_month, to_month) -> DataFrame:
    """Company-wide aged receivables per currency at every month end of a range.

    All month ends come from one statement pass (``statements_at_dates``), then one
    aggregate per (month end, currency); balances are the current ones.
    """
    rows = statements_at_dates(tables, month_ends(from_month, to_month))
    return rows.groupBy(F.col("statement_date").alias("month_end"), "doc_currency").agg(
        F.count_distinct("card_code").alias("customers"), F.count(F.lit(1)).alias("items"), *_aging_sums()
    )
