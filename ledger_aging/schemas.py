"""Declared schemas of the ERP tables the aging jobs read.

Every table is read with one of these schemas instead of an inferred one, so a
file with a drifted column type fails at the scan instead of silently changing
the arithmetic downstream.  Money and quantities are ``decimal(21,6)``;
business dates are ``date``; entry times are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(21, 6)
ON_HAND = T.DecimalType(18, 3)
PRICE = T.DecimalType(16, 4)
VALUE_2DP = T.DecimalType(19, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()

STOCK_MOVEMENTS = _struct(
    ("trans_num", L), ("item_code", S), ("whs_code", S), ("doc_date", D),
    ("in_qty", AMOUNT), ("out_qty", AMOUNT), ("trans_value", AMOUNT), ("trans_type", I),
    ("base_ref", S), ("create_ts", TS), ("comments", S),
)
ITEM_MASTER = _struct(
    ("item_code", S), ("item_name", S), ("item_group_code", I), ("uom", S),
    ("valid_for", S), ("create_date", D),
)
ITEM_WAREHOUSES = _struct(
    ("item_code", S), ("whs_code", S), ("min_stock", AMOUNT), ("max_stock", AMOUNT), ("locked", S),
)
WAREHOUSES = _struct(("whs_code", S), ("whs_name", S), ("location", S), ("inactive", S))
ITEM_GROUPS = _struct(("item_group_code", I), ("item_group_name", S))

JOURNAL_LINES = _struct(
    ("trans_id", L), ("line_id", I), ("trans_type", I), ("created_by", L), ("short_name", S),
    ("account", S), ("ref_date", D), ("due_date", D), ("ref2", S),
    ("debit", AMOUNT), ("credit", AMOUNT), ("fc_debit", AMOUNT), ("fc_credit", AMOUNT),
    ("fc_currency", S), ("rev_source", S), ("intrn_match", I),
    ("bal_due_deb", AMOUNT), ("bal_due_cred", AMOUNT), ("line_memo", S), ("create_ts", TS),
)
SOURCE_DOCUMENTS = _struct(
    ("doc_entry", L), ("object_type", I), ("doc_num", L), ("series", I), ("card_code", S),
    ("card_name", S), ("doc_date", D), ("num_at_card", S), ("counter_ref", S), ("doc_curr", S),
    ("doc_total", AMOUNT), ("paid_sum", AMOUNT), ("paid_sum_fc", AMOUNT),
    ("no_doc_sum", AMOUNT), ("no_doc_sum_fc", AMOUNT), ("canceled", S), ("slp_code", I),
)
PARTNERS = _struct(
    ("card_code", S), ("card_name", S), ("card_type", S), ("slp_code", I), ("group_num", I),
    ("bill_to_def", S), ("credit_line", AMOUNT), ("currency", S), ("phone1", S), ("phone2", S),
    ("fax", S), ("contact_person", S), ("balance", AMOUNT), ("balance_fc", AMOUNT),
    ("balance_sys", AMOUNT), ("create_date", D),
)
PARTNER_ADDRESSES = _struct(
    ("card_code", S), ("address", S), ("address_type", S), ("street", S), ("street_no", S),
    ("block", S), ("building", S), ("city", S), ("country", S), ("zip_code", S),
)
SALESPEOPLE = _struct(("slp_code", I), ("slp_name", S), ("active", S))
RECONCILIATIONS = _struct(
    ("recon_num", L), ("recon_date", D), ("recon_type", I), ("canceled", S), ("create_ts", TS),
)
RECONCILIATION_LINES = _struct(
    ("recon_num", L), ("line_seq", I), ("trans_id", L), ("trans_row_id", I), ("short_name", S),
    ("is_credit", S), ("recon_sum", AMOUNT), ("recon_sum_fc", AMOUNT), ("src_obj_typ", I),
)
JOURNALS = _struct(("trans_id", L), ("number", L), ("trans_type", I), ("ref_date", D), ("memo", S))
COUNTRIES = _struct(("code", S), ("name", S))
PAYMENT_TERMS = _struct(("group_num", I), ("payment_terms", S))
COMPANY = _struct(
    ("company_name", S), ("print_header", S), ("company_address", S), ("local_currency", S), ("tax_id_num", S),
    ("tax_id_num2", S), ("phone1", S), ("fax", S), ("e_mail", S), ("logo_image", T.BinaryType()),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "stock_movements": STOCK_MOVEMENTS,
    "item_master": ITEM_MASTER,
    "item_warehouses": ITEM_WAREHOUSES,
    "warehouses": WAREHOUSES,
    "item_groups": ITEM_GROUPS,
    "journal_lines": JOURNAL_LINES,
    "source_documents": SOURCE_DOCUMENTS,
    "partners": PARTNERS,
    "partner_addresses": PARTNER_ADDRESSES,
    "salespeople": SALESPEOPLE,
    "reconciliations": RECONCILIATIONS,
    "reconciliation_lines": RECONCILIATION_LINES,
    "journals": JOURNALS,
    "countries": COUNTRIES,
    "payment_terms": PAYMENT_TERMS,
    "company": COMPANY,
}

# Natural keys of the tables; a key that occurs with different contents is a conflict.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "stock_movements": ("trans_num",),
    "item_master": ("item_code",),
    "item_warehouses": ("item_code", "whs_code"),
    "warehouses": ("whs_code",),
    "item_groups": ("item_group_code",),
    "journal_lines": ("trans_id", "line_id"),
    "source_documents": ("object_type", "doc_entry"),
    "partners": ("card_code",),
    "partner_addresses": ("card_code", "address", "address_type"),
    "salespeople": ("slp_code",),
    "reconciliations": ("recon_num",),
    "reconciliation_lines": ("recon_num", "line_seq"),
    "journals": ("trans_id",),
    "countries": ("code",),
    "payment_terms": ("group_num",),
    "company": ("company_name",),
}
