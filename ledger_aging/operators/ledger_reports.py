"""Customer ledger reports over every line, open or not: running balances, roll-forward, DSO."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.functions import date_lit, join_dimension, running_total, zero_if_null
from ledger_aging.operators.receivables import distinct_lines
from ledger_aging.schemas import AMOUNT

# Transactions per chunk of one customer's day for the running balance (2**16 ids).
TRANSACTION_CHUNK_BITS = 16


def customer_lines(tables) -> DataFrame:
    """Distinct ledger lines whose short name is exactly a customer (type ``C``) code."""
    customers = tables["partners"].where(F.col("card_type") == "C").select(F.col("card_code").alias("short_name"))
    return join_dimension(
        distinct_lines(tables["journal_lines"]), customers, ["short_name"], "left_semi", spread=["trans_id", "line_id"]
    )


def customer_ledger_running_balance(tables) -> DataFrame:
    """Running local balance (debit - credit) of every customer's lines in posting order.

    Ordered by posting date, transaction and line.  The running total is chunked by
    (posting date, transaction id block), so one very active customer is spread over
    many tasks instead of one.
    """
    lines = customer_lines(tables).select(
        F.col("short_name").alias("card_code"), "trans_id", "line_id", "ref_date", "trans_type",
        (zero_if_null("debit") - zero_if_null("credit")).cast(AMOUNT).alias("amount"),
    )
    return running_total(
        lines,
        by=["card_code"],
        order=[F.col("ref_date").asc(), F.col("trans_id").asc(), F.col("line_id").asc()],
        chunk=[F.col("ref_date"), F.shiftright(F.col("trans_id"), TRANSACTION_CHUNK_BITS)],
        value="amount",
        out="running_balance",
        dtype=AMOUNT,
    ).select("card_code", "trans_id", "line_id", "ref_date", "trans_type", "amount", "running_balance")


def receivables_rollforward_monthly(tables) -> DataFrame:
    """Monthly receivables movement in local currency: invoiced, credited, received, other, closing.

    The closing balance is a running total over the months; the monthly table has one
    row per calendar month, so its window is small whatever the ledger size.
    """
    lines = customer_lines(tables)
    amount = zero_if_null("debit") - zero_if_null("credit")

    def of(*codes: int):
        return F.coalesce(F.sum(F.when(F.col("trans_type").isin(*codes), amount)), F.lit(0)).cast(AMOUNT)

    monthly = lines.groupBy(F.trunc("ref_date", "month").alias("month")).agg(
        of(13).alias("invoiced"),
        of(14).alias("credited"),
        of(24).alias("received"),
        F.coalesce(F.sum(F.when(~F.col("trans_type").isin(13, 14, 24), amount)), F.lit(0)).cast(AMOUNT).alias("other"),
        F.sum(amount).cast(AMOUNT).alias("net_change"),
    )
    months = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("closing", F.sum("net_change").over(months).cast(AMOUNT))


def days_sales_outstanding(tables, to_date, window_days: int = 90) -> DataFrame:
    """Per customer: open local receivable expressed in days of recent invoicing."""
    lines = customer_lines(tables).where(F.col("ref_date") <= date_lit(to_date))
    recent_sale = (F.col("trans_type") == 13) & (F.col("ref_date") > F.date_sub(date_lit(to_date), window_days))
    per = lines.groupBy(F.col("short_name").alias("card_code")).agg(
        F.sum(zero_if_null("bal_due_deb") - zero_if_null("bal_due_cred")).cast(AMOUNT).alias("open"),
        F.coalesce(F.sum(F.when(recent_sale, zero_if_null("debit"))), F.lit(0)).cast(AMOUNT).alias("sales"),
    )
    dso = F.when(
        F.col("sales") != 0,
        F.col("open").cast(T.DoubleType()) / F.col("sales").cast(T.DoubleType()) * window_days,
    )
    return per.withColumn("dso", dso)
