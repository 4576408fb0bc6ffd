"""Customer statements of account: open ledger items netted, aged and addressed.

A statement row is an open customer line of ``journal_lines`` (not fully matched, with
a non-zero due balance, posted on or before the report date) joined to

* its customer (type ``C`` with a non-zero balance and a known salesperson),
* its source document, found by ``(trans_type, created_by) = (object_type, doc_entry)``,
  which supplies the number, reference, paid amounts and cancel flag,
* the customer's default bill-to address, formatted as a five-line block.

The gross amount comes from the ledger line, the paid amount from the document, and the
difference is aged by days past due.  Only invoices (13), credit notes (14) and incoming
payments (24) can reach a statement: other types get no gross and net to zero.

Balances and paid sums are the current ones; only the posting date is cut off, so a
statement is not a historical reconstruction.  All joins are equi-joins on keys; the
customer and document tables are joined to the filtered open items, not to the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.functions import (
    ABOVE_EVERY_CODE,
    bucket_amounts,
    date_lit,
    days_between,
    exact_distinct,
    in_mandatory_range,
    join_dimension,
    month_start,
    zero_if_null,
)
from ledger_aging.functions.joins import BROADCAST_ROWS
from ledger_aging.schemas import AMOUNT

LOCAL_CURRENCY = "USD"
# Currencies whose invoices and credit notes are netted in whole units.
WHOLE_UNIT_CURRENCIES = ("JPY",)
# Ledger transaction types that can be open customer items.
OPEN_ITEM_TYPES = (13, 14, 24, 18, 19, 30, 46, -5)
# Document types with a source document header, and the sales types among them.
DOCUMENT_TYPES = (13, 14, 24, 18, 19, 46)
SALES_TYPES = (13, 14)
# Series tags printed per transaction type; any other type prints ''.
SERIES_TAGS = {13: "INV", 14: "CN", 24: "PYMT", 30: "JE"}
# Statement captions of the six aging columns.
STATEMENT_CAPTIONS = (
    "Current", "0 to 30 Days", "31 to 60 Days", "61 to 90 Days", "91 to 120 Days", "Above 120 Days",
)
# Days-past-due ranges (inclusive) of current and brackets 1-5.
RANGE_BUCKETS = ((None, 0), (1, 30), (31, 60), (61, 90), (91, 120), (121, None))
# Single-customer statement: an item due on the report date is overdue locally ...
DUE_TODAY_LOCAL_BUCKETS = ((None, -1), (0, 30), (31, 60), (61, 90), (91, 120), (121, None))
# ... but falls in no foreign-currency bucket.
DUE_TODAY_FC_BUCKETS = ((None, -1), (1, 30), (31, 60), (61, 90), (91, 120), (121, None))

LOCAL_BUCKET_NAMES = ("current_amt", "bracket1", "bracket2", "bracket3", "bracket4", "bracket5")
FC_BUCKET_NAMES = ("current_fc", "bracket1_fc", "bracket2_fc", "bracket3_fc", "bracket4_fc", "bracket5_fc")

LINE_COLUMNS = [
    "trans_id", "line_id", "trans_type", "created_by", "short_name", "ref_date", "due_date", "ref2",
    "debit", "credit", "fc_debit", "fc_credit", "fc_currency", "rev_source", "intrn_match",
    "bal_due_deb", "bal_due_cred",
]


def distinct_lines(journal_lines: DataFrame) -> DataFrame:
    """Ledger lines with exact repeats kept once."""
    return exact_distinct(journal_lines, LINE_COLUMNS)


def active_customers(partners: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Customers a statement can show: type ``C`` exactly, a non-zero balance, a known salesperson.

    Returns one row per customer with its salesperson name and credit limit.
    """
    active = partners.where(
        (F.col("card_type") == "C")
        & ((F.col("balance") != 0) | (F.col("balance_fc") != 0) | (F.col("balance_sys") != 0))
    )
    return active.join(salespeople.select("slp_code", "slp_name"), "slp_code", "inner").select(
        "card_code",
        F.col("card_name").alias("partner_name"),
        "slp_name",
        F.col("credit_line").alias("credit_limit"),
        "bill_to_def",
    )


def select_open_items(lines: DataFrame, to_date, bp_from, bp_to) -> DataFrame:
    """Open lines of the code range posted on or before ``to_date`` (before the customer check)."""
    return lines.where(
        (F.col("ref_date") <= date_lit(to_date))
        & in_mandatory_range("short_name", bp_from, bp_to)
        & F.col("trans_type").isin(*OPEN_ITEM_TYPES)
        & (F.col("intrn_match") == 0)
        & ((F.col("bal_due_deb") + F.col("bal_due_cred")) != 0)
    )


def _defaulted_amounts(df: DataFrame) -> DataFrame:
    return df.withColumns({c: zero_if_null(c) for c in ("debit", "credit", "fc_debit", "fc_credit")})


def open_ledger_items(tables, bp_from, bp_to, to_date) -> DataFrame:
    """Open receivable lines of active customers in ``[bp_from, bp_to]`` posted up to ``to_date``.

    Codes compare by code point; ``bp_to = ''`` matches nothing and a None bound gives no
    rows (``ABOVE_EVERY_CODE`` opens the top).  Amounts default to 0.
    """
    lines = select_open_items(distinct_lines(tables["journal_lines"]), to_date, bp_from, bp_to)
    customers = active_customers(tables["partners"], tables["salespeople"])
    codes = customers.select(F.col("card_code").alias("short_name"))
    items = join_dimension(lines, codes, ["short_name"], "left_semi", spread=["trans_id", "line_id"])
    return _defaulted_amounts(items).select(
        "trans_id", "line_id", "trans_type",
        F.col("created_by").alias("doc_entry"),
        F.col("short_name").alias("card_code"),
        F.col("ref_date").alias("doc_date"),
        "due_date", "debit", "credit", "fc_debit", "fc_credit", "fc_currency", "rev_source",
    )


def eligible_documents(source_documents: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Document headers a line can use; sales documents need a known salesperson."""
    known = salespeople.select("slp_code", F.lit(True).alias("_known_slp"))
    docs = source_documents.join(known, "slp_code", "left")
    docs = docs.where(~F.col("object_type").isin(*SALES_TYPES) | F.col("_known_slp"))
    return docs.select(
        F.col("object_type").alias("_doc_type"),
        F.col("doc_entry").alias("_doc_entry"),
        F.col("doc_num").alias("src_doc_num"),
        F.col("card_name").alias("src_card_name"),
        F.col("num_at_card").alias("src_num_at_card"),
        F.col("counter_ref").alias("src_counter_ref"),
        F.col("doc_curr").alias("src_doc_curr"),
        F.col("paid_sum").alias("src_paid_sum"),
        F.col("paid_sum_fc").alias("src_paid_sum_fc"),
        F.col("no_doc_sum").alias("src_no_doc_sum"),
        F.col("no_doc_sum_fc").alias("src_no_doc_sum_fc"),
        F.col("canceled").alias("src_canceled"),
    )


def attach_documents(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Left-join each line to its source document by ``(trans_type, doc_entry)``."""
    doc_entry = "doc_entry" if "doc_entry" in lines.columns else "created_by"
    cond = (lines["trans_type"] == documents["_doc_type"]) & (lines[doc_entry] == documents["_doc_entry"])
    return lines.join(documents, cond, "left").drop("_doc_type", "_doc_entry")


def _type(*codes: int) -> Column:
    return F.col("trans_type").isin(*codes)


def document_number() -> Column:
    return F.when(_type(13, 14, 24), F.col("src_doc_num"))


def customer_reference() -> Column:
    return (
        F.when(_type(13), F.coalesce(F.col("src_num_at_card"), F.col("ref2")))
        .when(_type(14), F.col("src_num_at_card"))
        .when(_type(24), F.col("src_counter_ref"))
        .otherwise(F.col("ref2"))
    )


def series_tag() -> Column:
    expr = F.lit("")
    for code, tag in reversed(list(SERIES_TAGS.items())):
        expr = F.when(_type(code), F.lit(tag)).otherwise(expr)
    return expr


def document_currency(local_currency: str) -> Column:
    """Local currency for revaluation lines or lines without foreign amounts, else the upper-cased code."""
    no_foreign = (zero_if_null("fc_debit") == 0) & (zero_if_null("fc_credit") == 0)
    return F.when((F.col("rev_source") == "F") | no_foreign, F.lit(local_currency)).otherwise(
        F.coalesce(F.upper(F.col("fc_currency")), F.lit(local_currency))
    )


def gross_amount() -> Column:
    fc = zero_if_null("fc_debit") - zero_if_null("fc_credit")
    local = zero_if_null("debit") - zero_if_null("credit")
    has_fc = (zero_if_null("fc_debit") != 0) | (zero_if_null("fc_credit") != 0)
    return (
        F.when(_type(13, 14), F.when(has_fc, fc).otherwise(local))
        .when(_type(24), F.lit(0))
        .cast(AMOUNT)
    )


def paid_amount() -> Column:
    sales = F.when(F.col("src_paid_sum") != 0, F.col("src_paid_sum")).otherwise(F.col("src_paid_sum_fc"))
    payment = F.when(
        (F.col("src_no_doc_sum_fc") != 0) & (F.col("src_doc_curr") != "JPY"), F.col("src_no_doc_sum_fc")
    ).otherwise(F.col("src_no_doc_sum"))
    return F.when(_type(13, 14), sales).when(_type(24), payment).cast(AMOUNT)


def cancel_flag() -> Column:
    return F.when(_type(*DOCUMENT_TYPES), F.col("src_canceled")).when(_type(30, -5), F.lit("N"))


def with_document_attributes(lines: DataFrame, documents: DataFrame, local_currency: str) -> DataFrame:
    """Attach the document and derive number, reference, series, currency, gross, paid, cancel flag."""
    joined = attach_documents(lines, documents)
    return joined.withColumns(
        {
            "doc_num": document_number(),
            "customer_ref": customer_reference(),
            "series": series_tag(),
            "doc_currency": document_currency(local_currency),
            "gross_amt": gross_amount(),
            "paid_amt": paid_amount(),
            "canceled": cancel_flag(),
        }
    )


def document_attributes(tables, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """Every distinct ledger line with its source document's derived attributes.

    A journal entry is numbered by its journal.
    """
    docs = eligible_documents(tables["source_documents"], tables["salespeople"])
    out = with_document_attributes(distinct_lines(tables["journal_lines"]), docs, local_currency)
    journals = tables["journals"].select("trans_id", F.col("number").alias("journal_number"))
    return out.join(journals, "trans_id", "left").select(
        "trans_id", "line_id", F.when(_type(30), F.col("journal_number")).otherwise(F.col("doc_num")).alias("doc_num"), "customer_ref", "series", "doc_currency",
        "gross_amt", "paid_amt", "canceled",
    )


def net_amount() -> Column:
    """Gross minus paid, NULLs as 0; yen-like invoices and credit notes round each side first."""
    gross, paid = zero_if_null("gross_amt"), zero_if_null("paid_amt")
    whole = _type(*SALES_TYPES) & F.col("doc_currency").isin(*WHOLE_UNIT_CURRENCIES)
    return F.when(whole, F.round(gross, 0) - F.round(paid, 0)).otherwise(gross - paid).cast(AMOUNT)


def with_outstanding(df: DataFrame) -> DataFrame:
    """Add ``trans_amt`` and the four transaction totals (which add the gross, not the net)."""
    gross = zero_if_null("gross_amt")
    return df.withColumns(
        {
            "trans_amt": net_amount(),
            "trans_amt_d": (zero_if_null("debit") + gross).cast(AMOUNT),
            "trans_amt_dfc": (zero_if_null("fc_debit") + gross).cast(AMOUNT),
            "trans_amt_c": (zero_if_null("credit") + gross).cast(AMOUNT),
            "trans_amt_cfc": (zero_if_null("credit") + gross).cast(AMOUNT),
        }
    )


def outstanding_amounts(tables, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """Each line's net amount after payments, with yen rounding, and its four transaction totals."""
    docs = eligible_documents(tables["source_documents"], tables["salespeople"])
    out = with_outstanding(
        with_document_attributes(distinct_lines(tables["journal_lines"]), docs, local_currency)
    )
    return out.select(
        "trans_id", "line_id", "trans_amt", "trans_amt_d", "trans_amt_dfc", "trans_amt_c", "trans_amt_cfc"
    )


def with_aging(df: DataFrame, to_date, due_today_overdue: bool = False) -> DataFrame:
    """Add ``days`` and the local and foreign bucket columns.

    ``days`` is the report date minus the due date, shown as 1 on the due date itself.
    The foreign set repeats the local amounts (nothing is converted).  With
    ``due_today_overdue`` an item due on the report date is in bracket 1 locally and in
    no foreign bucket.
    """
    cutoff = to_date if isinstance(to_date, Column) else date_lit(to_date)
    d = days_between(F.col("due_date"), cutoff)
    amount = F.col("trans_amt")
    local_bounds = DUE_TODAY_LOCAL_BUCKETS if due_today_overdue else RANGE_BUCKETS
    fc_bounds = DUE_TODAY_FC_BUCKETS if due_today_overdue else RANGE_BUCKETS
    cols = bucket_amounts(d, amount, local_bounds, LOCAL_BUCKET_NAMES) + bucket_amounts(
        d, amount, fc_bounds, FC_BUCKET_NAMES
    )
    days = F.when(d == 0, F.lit(1)).otherwise(d).cast(T.IntegerType())
    return df.withColumn("days", days).select("*", *cols)


def restrict_to_keys(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``table`` restricted to the rows whose ``on`` columns appear in ``keys``.

    A narrow report (one partner) touches a handful of rows of a large table; filtering the
    table with a broadcast key set keeps it from being shuffled whole.  The key set is
    broadcast only after a count shows it is small; the join that follows needs no filter.
    """
    keys = keys.select(*on).distinct()
    if keys.count() > BROADCAST_ROWS:
        return table
    return table.join(F.broadcast(keys), on, "left_semi")


def documents_for(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Eligible documents narrowed to the (type, entry) keys of ``items``."""
    keys = items.select(F.col("trans_type").alias("_doc_type"), F.col("created_by").alias("_doc_entry"))
    return restrict_to_keys(documents, keys, ["_doc_type", "_doc_entry"])


def _open_item_amounts(
    tables, to_date, bp_from, bp_to, local_currency, customers=None
) -> DataFrame:
    """Open items of active customers with document attributes and outstanding amounts.

    ``customers`` may carry more per-customer columns (such as the address block); it is
    joined once, at one row per customer.  For a single customer code the document table
    is first narrowed to that customer's documents.
    """
    lines = select_open_items(distinct_lines(tables["journal_lines"]), to_date, bp_from, bp_to)
    if customers is None:
        customers = active_customers(tables["partners"], tables["salespeople"])
    items = join_dimension(
        lines, customers.withColumnRenamed("card_code", "short_name"), ["short_name"], "inner",
        spread=["trans_id", "line_id"],
    )
    docs = eligible_documents(tables["source_documents"], tables["salespeople"])
    if isinstance(bp_to, str) and bp_from == bp_to:
        docs = documents_for(items, docs)
    return with_outstanding(with_document_attributes(_defaulted_amounts(items), docs, local_currency))


AGING_COLUMNS = ["trans_id", "line_id", "days", *LOCAL_BUCKET_NAMES, *FC_BUCKET_NAMES]


def receivables_aging_buckets(tables, to_date, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """Every open customer item aged by days past due into current and five brackets."""
    items = _open_item_amounts(tables, to_date, "", ABOVE_EVERY_CODE, local_currency)
    return with_aging(items, to_date).select(*AGING_COLUMNS)


def receivables_aging_due_today(tables, to_date, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """Single-customer statement aging: due on the report date is overdue locally, in no FC bucket."""
    items = _open_item_amounts(tables, to_date, "", ABOVE_EVERY_CODE, local_currency)
    return with_aging(items, to_date, due_today_overdue=True).select(*AGING_COLUMNS)


def _address_block(first_line: Column) -> Column:
    def field(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    last = F.concat(F.upper(field("country_name")), F.lit(" "), field("zip_code"))
    return F.concat_ws("\n", F.coalesce(first_line, F.lit("")), field("block"), field("building"), field("city"), last)


def bill_to_addresses(tables) -> DataFrame:
    """Each customer's default bill-to address as the statement's five-line block.

    ``bill_to`` uses the street, ``bill_to_single`` the street number; missing fields are
    '' and empty lines stay; the country is printed by name.  A customer without an address gets four line feeds and a space.
    """
    partners = tables["partners"].where(F.col("card_type") == "C").select("card_code", "bill_to_def")
    addresses = tables["partner_addresses"].where(F.col("address_type") == "B").select(
        F.col("card_code").alias("_addr_card"), F.col("address").alias("_addr_name"),
        "street", "street_no", "block", "building", "city", "country", "zip_code",
    )
    names = tables["countries"].select(F.col("code").alias("country"), F.col("name").alias("country_name"))
    addresses = join_dimension(addresses, names, ["country"], "left", spread=["_addr_card"])
    cond = (partners["card_code"] == addresses["_addr_card"]) & (partners["bill_to_def"] == addresses["_addr_name"])
    joined = partners.join(addresses, cond, "left")

    def blank(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    return joined.select(
        "card_code",
        blank("_addr_name").alias("bill_to_address"),
        blank("street").alias("bill_to_street"),
        blank("city").alias("bill_to_city"),
        blank("country_name").alias("bill_to_country"),
        blank("zip_code").alias("bill_to_zip_code"),
        _address_block(F.col("street")).alias("bill_to"),
        _address_block(F.col("street_no")).alias("bill_to_single"),
    )


def valid_reconciliation_lines(tables, to_date, bp_code=None) -> DataFrame:
    """Distinct lines of reconciliations that are not cancelled, not type 7, and dated before the report month.

    ``bp_code`` '' or None keeps every partner; otherwise only lines of that partner code.
    """
    headers = tables["reconciliations"].where(
        (F.col("canceled") != "Y")
        & (F.col("recon_type") != 7)
        & (F.col("recon_date") < month_start(date_lit(to_date)))
    ).select("recon_num", "recon_date")
    lines = tables["reconciliation_lines"]
    if bp_code not in (None, ""):
        lines = lines.where(F.col("short_name") == F.lit(bp_code))
    lines = exact_distinct(
        lines,
        ["recon_num", "line_seq", "trans_id", "trans_row_id", "short_name", "is_credit", "recon_sum", "recon_sum_fc"],
    )
    if bp_code not in (None, ""):
        # One partner's reconciliations are few: filter the headers by their numbers.
        headers = restrict_to_keys(headers, lines, ["recon_num"])
    return lines.join(headers, "recon_num", "inner")


def signed_amount(col: str) -> Column:
    """A reconciled amount as it changes its line's balance: credit sides (``C``) add, all others subtract."""
    amount = zero_if_null(col)
    return F.when(F.col("is_credit") == "C", amount).otherwise(-amount)


def totals_by_line(valid_lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return valid_lines.groupBy(*extra_keys, "trans_id", "trans_row_id", "is_credit").agg(
        F.max("recon_date").alias("recon_date"),
        F.sum(signed_amount("recon_sum")).cast(AMOUNT).alias("recon_sum"),
        F.sum(signed_amount("recon_sum_fc")).cast(AMOUNT).alias("recon_sum_fc"),
    )


def reconciliation_totals(tables, to_date, bp_code=None) -> DataFrame:
    """Per ledger line and side: latest prior-month reconciliation date and signed sums (``C`` positive)."""
    return totals_by_line(valid_reconciliation_lines(tables, to_date, bp_code))


STATEMENT_COLUMNS = [
    "trans_id", "line_id", "card_code", "card_name", "trans_type", "series", "doc_num", "customer_ref",
    "doc_currency", "due_date", "trans_amt", "days", *LOCAL_BUCKET_NAMES, *FC_BUCKET_NAMES,
    "bill_to", "slp_name", "credit_limit", "statement_date",
]


def statement_frame(
    tables, to_date, bp_from, bp_to, *, due_today_overdue=False, single_address=False,
    local_currency: str = LOCAL_CURRENCY,
) -> DataFrame:
    """Statement rows with every intermediate column, before choosing the output columns."""
    addresses = bill_to_addresses(tables).select(
        "card_code", F.col("bill_to_single" if single_address else "bill_to").alias("bill_to")
    )
    customers = active_customers(tables["partners"], tables["salespeople"]).join(addresses, "card_code", "left")
    items = _open_item_amounts(tables, to_date, bp_from, bp_to, local_currency, customers)
    items = items.where(
        (F.col("trans_amt") != 0) & ~F.col("canceled").isin("Y", "C") & (F.col("trans_type") != 30)
    )
    out = with_aging(items, to_date, due_today_overdue)
    return out.withColumns(
        {
            "card_code": F.col("short_name"),
            "card_name": F.coalesce(F.col("partner_name"), F.col("src_card_name")),
            "statement_date": date_lit(to_date),
        }
    )


def statement_of_account(tables, bp_from, bp_to, to_date, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """Statement of account for an inclusive customer code range at ``to_date``.

    Open invoices, credit notes and payments of active customers, netted against what is
    paid, aged by days past due (due on the report date counts as current), with the
    customer's bill-to block, salesperson and credit limit.  Zero, cancelled (``Y``/``C``)
    and flagless rows are left out.  Reconciliations do not affect it.
    """
    return statement_frame(tables, to_date, bp_from, bp_to, local_currency=local_currency).select(
        *STATEMENT_COLUMNS
    )


def customer_statement(tables, bp_code, to_date, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """Statement for one customer, as printed for a single account.

    An item due on the report date is overdue (bracket 1, no foreign bucket), the
    address block leads with the street number, and each row repeats once per
    prior-month reconciliation side of its line.  '' or None gives no rows.
    """
    if bp_code in (None, ""):
        bp_code = None
    rows = statement_frame(
        tables, to_date, bp_code, bp_code, due_today_overdue=True, single_address=True,
        local_currency=local_currency,
    )
    sides = reconciliation_totals(tables, to_date, bp_code).select(
        F.col("trans_id").alias("_r_trans_id"), F.col("trans_row_id").alias("_r_line_id")
    )
    cond = (rows["trans_id"] == sides["_r_trans_id"]) & (rows["line_id"] == sides["_r_line_id"])
    return rows.join(sides, cond, "left").select(*STATEMENT_COLUMNS)


BATCH_COLUMNS = [
    "bp_code", "trans_id", "line_id", "doc_currency", "trans_amt", "days", *LOCAL_BUCKET_NAMES,
]


def customer_statement_batch(tables, to_date, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """The single-customer statement of every customer at one date, as one print run.

    Equivalent to one ``customer_statement`` per customer, computed in a single pass:
    reconciliation sides are grouped per partner code and joined on (code, line).
    """
    rows = statement_frame(
        tables, to_date, "", ABOVE_EVERY_CODE, due_today_overdue=True, single_address=True,
        local_currency=local_currency,
    )
    sides = totals_by_line(valid_reconciliation_lines(tables, to_date), ("short_name",)).select(
        F.col("short_name").alias("_r_code"),
        F.col("trans_id").alias("_r_trans_id"),
        F.col("trans_row_id").alias("_r_line_id"),
    )
    cond = (
        (rows["card_code"] == sides["_r_code"])
        & (rows["trans_id"] == sides["_r_trans_id"])
        & (rows["line_id"] == sides["_r_line_id"])
    )
    return rows.join(sides, cond, "left").withColumn("bp_code", F.col("card_code")).select(*BATCH_COLUMNS)


def with_statement_captions(report: DataFrame, captions=STATEMENT_CAPTIONS) -> DataFrame:
    """Add the column captions ``header_current`` and ``header1..5`` of a printed statement."""
    names = ["header_current", "header1", "header2", "header3", "header4", "header5"]
    return report.withColumns({n: F.lit(c) for n, c in zip(names, captions, strict=True)})


def statements_at_dates(tables, dates, local_currency: str = LOCAL_CURRENCY) -> DataFrame:
    """Every customer's statement rows at several report dates, in one pass; keyed by ``statement_date``.

    Balances and paid sums are the current ones, so a line's amount does not depend on
    the report date; only whether it is posted by then, and its age, do.  The statement
    is built once at the last date, each row is expanded to the dates on or after its
    posting date, and aged against each.
    """
    from ledger_aging.functions import as_date

    ordered = sorted(as_date(d) for d in dates)
    rows = statement_frame(tables, ordered[-1], "", ABOVE_EVERY_CODE, local_currency=local_currency)
    rows = rows.drop("days", *LOCAL_BUCKET_NAMES, *FC_BUCKET_NAMES, "statement_date")
    candidates = F.array(*[F.lit(d) for d in ordered])
    expanded = rows.select("*", F.explode(F.filter(candidates, lambda c: c >= F.col("ref_date"))).alias("statement_date"))
    return with_aging(expanded, F.col("statement_date"))
