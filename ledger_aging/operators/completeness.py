"""Why open ledger lines are, or are not, on the statement of account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_aging.functions import date_lit, join_dimension
from ledger_aging.operators.receivables import (
    LOCAL_CURRENCY,
    distinct_lines,
    eligible_documents,
    with_document_attributes,
    with_outstanding,
)
from ledger_aging.schemas import AMOUNT

#: Ledger types that a statement shows.
STATEMENT_TYPES = (13, 14, 24)


def _partner_status(partners: DataFrame, salespeople: DataFrame) -> DataFrame:
    """One row per partner with the first reason that keeps all its lines off a statement, or NULL."""
    known = salespeople.select("slp_code", F.lit(True).alias("known"))
    balance = (F.col("balance") != 0) | (F.col("balance_fc") != 0) | (F.col("balance_sys") != 0)
    reason = (
        F.when(F.col("card_type").isNull() | (F.col("card_type") != "C"), "not_customer")
        .when(~F.coalesce(balance, F.lit(False)), "inactive")
        .when(F.col("known").isNull(), "no_salesperson")
    )
    return partners.join(known, "slp_code", "left").select(
        F.col("card_code").alias("short_name"), reason.alias("partner_reason"), F.lit(True).alias("partner_known")
    )


def statement_completeness(tables, to_date, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """Every open ledger line at ``to_date`` with its balance and its ``status``.

    ``reported`` lines are those of the statement of account for all customers.  Any other line has the first
    reason that applies: ``unknown_partner``, ``not_customer``, ``inactive``, ``no_salesperson``,
    ``other_type``, ``no_document``, ``canceled``, ``nothing_due``.
    """
    lines = distinct_lines(tables["journal_lines"]).where(
        (F.col("ref_date") <= date_lit(to_date)) & (F.col("intrn_match") == 0) & ((F.col("bal_due_deb") + F.col("bal_due_cred")) != 0)
    )
    partners = _partner_status(tables["partners"], tables["salespeople"])
    lines = join_dimension(lines, partners, ["short_name"], "left", spread=["trans_id", "line_id"])
    documents = eligible_documents(tables["source_documents"], tables["salespeople"])
    valued = with_outstanding(with_document_attributes(lines, documents, local_currency))
    status = (
        F.when(F.col("partner_known").isNull(), "unknown_partner")
        .when(F.col("partner_reason").isNotNull(), F.col("partner_reason"))
        .when(~F.col("trans_type").isin(*STATEMENT_TYPES), "other_type")
        .when(F.col("canceled").isNull(), "no_document")
        .when(F.col("canceled").isin("Y", "C"), "canceled")
        .when(F.col("trans_amt") == 0, "nothing_due")
        .otherwise("reported")
    )
    balance = (F.col("bal_due_deb") - F.col("bal_due_cred")).cast(AMOUNT)
    return valued.select("trans_id", "line_id", "short_name", "trans_type", balance.alias("balance"), status.alias("status"))
