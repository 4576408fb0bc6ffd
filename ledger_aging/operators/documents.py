"""Statements as printable documents: one nested row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_aging.functions import ABOVE_EVERY_CODE
from ledger_aging.operators.headers import attach_company_header, customer_contacts, statement_header
from ledger_aging.operators.receivables import LOCAL_BUCKET_NAMES, LOCAL_CURRENCY, statement_of_account
from ledger_aging.schemas import AMOUNT

ITEM_FIELDS = ["trans_id", "line_id", "series", "doc_num", "customer_ref", "doc_currency", "due_date", "days", "trans_amt"]
TOTAL_FIELDS = ["trans_amt", *LOCAL_BUCKET_NAMES]
COMPANY_FIELDS = ["company_name", "comp_add", "comp_tel", "comp_fax", "comp_reg_no", "gst_reg_no", "e_mail", "logo_image"]
CONTACT_FIELDS = ["card_name", "telephone", "fax", "contact_person", "currency", "payment_terms"]
CUSTOMER_FIELDS = ["bill_to", "slp_name", "credit_limit"]


def statement_documents(tables, to_date, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """One document per customer with open items at ``to_date``: company header, contacts, items and totals.

    ``items`` lists the customer's statement rows by transaction and line, ``totals`` their sums per document currency.
    The rows of one customer are gathered per currency and part first, so only the finished
    document of a very large customer is built in one place; as a single row it can hold up to 2 GB.
    """
    rows = statement_of_account(tables, "", ABOVE_EVERY_CODE, to_date, local_currency)
    fixed = ["statement_date", *CUSTOMER_FIELDS]
    sums = [F.sum(c).cast(AMOUNT).alias(c) for c in TOTAL_FIELDS]
    part = F.shiftright("trans_id", 16).alias("part")
    parts = rows.groupBy("card_code", "doc_currency", part).agg(
        F.collect_list(F.struct(*ITEM_FIELDS)).alias("items"), *sums, *[F.first(c).alias(c) for c in fixed]
    )
    per_currency = parts.groupBy("card_code", "doc_currency").agg(
        F.flatten(F.collect_list("items")).alias("items"), *sums, *[F.first(c).alias(c) for c in fixed]
    )
    documents = per_currency.groupBy("card_code").agg(
        F.array_sort(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_sort(F.collect_list(F.struct("doc_currency", *TOTAL_FIELDS))).alias("totals"),
        *[F.first(c).alias(c) for c in fixed],
    )
    printed = attach_company_header(documents.join(customer_contacts(tables), "card_code", "left"), statement_header(tables))
    return printed.select("card_code", "statement_date", *COMPANY_FIELDS, *CONTACT_FIELDS, *CUSTOMER_FIELDS, "items", "totals")
