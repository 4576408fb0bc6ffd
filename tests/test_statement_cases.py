"""Hand-worked statement cases: one active customer, local currency USD, report date D."""

import datetime as dt
from decimal import Decimal

import pytest

from ledger_aging import schemas
from ledger_aging.functions import ABOVE_EVERY_CODE
from ledger_aging.operators import receivables

D = dt.date(2024, 6, 30)
CARD = "C1"


def dec(x):
    return None if x is None else Decimal(str(x))


def build(spark, lines, documents, recon_lines=(), recons=(), partner_overrides=None, addresses=None):
    """lines: dicts with trans_id, type, d (days overdue or None), debit/credit/fc_*; documents: dicts."""
    # The customer, its address, salesperson and documents are made up for the test.
    jl = []
    for ln in lines:
        due = None if ln.get("d", 0) is None else D - dt.timedelta(days=ln.get("d", 0))
        jl.append((
            ln["trans_id"], ln.get("line_id", 0), ln["type"], ln.get("doc", ln["trans_id"]), ln.get("card", CARD),
            "1100", ln.get("ref_date", D - dt.timedelta(days=90)), due, "R2",
            dec(ln.get("debit", 0)), dec(ln.get("credit", 0)), dec(ln.get("fc_debit")), dec(ln.get("fc_credit")),
            ln.get("fc_currency"), ln.get("rev_source"), ln.get("intrn_match", 0),
            dec(ln.get("bal_deb", 1)), dec(ln.get("bal_cred", 0)), None, dt.datetime(2024, 1, 1),
        ))
    docs = [
        (d["entry"], d["type"], d.get("num", 1000 + d["entry"]), 1, CARD, "Doc name", D, d.get("ref"),
         d.get("counter_ref"), d.get("curr", "USD"), dec(0), dec(d.get("paid_sum", 0)), dec(d.get("paid_sum_fc", 0)),
         dec(d.get("no_doc_sum", 0)), dec(d.get("no_doc_sum_fc", 0)), d.get("canceled", "N"), d.get("slp", 1))
        for d in documents
    ]
    partner = dict(card_code=CARD, card_name="Customer One", card_type="C", slp_code=1, group_num=1,
                   bill_to_def="MAIN", credit_line=dec(5000), currency="##", phone1=None, phone2=None, fax=None,
                   contact_person=None, balance=dec(100), balance_fc=dec(0), balance_sys=dec(0),
                   create_date=dt.date(2018, 1, 1))
    partner.update(partner_overrides or {})
    addr = addresses if addresses is not None else [
        (CARD, "MAIN", "B", "Main St", "12", None, None, "Oslo", "NO", "0150")
    ]
    return {
        "journal_lines": spark.createDataFrame(jl, schemas.JOURNAL_LINES),
        "source_documents": spark.createDataFrame(docs, schemas.SOURCE_DOCUMENTS),
        "partners": spark.createDataFrame([tuple(partner[f.name] for f in schemas.PARTNERS)], schemas.PARTNERS),
        "countries": spark.createDataFrame([("NO", "Norway")], schemas.COUNTRIES),
        "partner_addresses": spark.createDataFrame(addr, schemas.PARTNER_ADDRESSES),
        "salespeople": spark.createDataFrame([(1, "Ann", "Y")], schemas.SALESPEOPLE),
        "reconciliations": spark.createDataFrame(list(recons), schemas.RECONCILIATIONS),
        "reconciliation_lines": spark.createDataFrame(list(recon_lines), schemas.RECONCILIATION_LINES),
    }


def statement(t):
    return {r.trans_id: r for r in receivables.statement_of_account(t, "", ABOVE_EVERY_CODE, D).collect()}


LOCAL = ["current_amt", "bracket1", "bracket2", "bracket3", "bracket4", "bracket5"]


def bucket_of(row):
    hits = [name for name in LOCAL if row[name] != 0]
    return hits


CASES = [
    ("part-paid invoice", {"type": 13, "debit": 1000, "d": 45}, {"type": 13, "paid_sum": 400}, 600, "USD", "bracket2"),
    ("yen rounds each side", {"type": 13, "debit": 7, "fc_debit": 1000.5, "fc_currency": "jpy", "d": 61},
     {"type": 13, "paid_sum_fc": 200.4}, 801, "JPY", "bracket3"),
    ("mixed currencies", {"type": 13, "debit": 100, "fc_debit": 80, "fc_currency": "EUR", "d": 120},
     {"type": 13, "paid_sum": 50, "paid_sum_fc": 40}, 30, "EUR", "bracket4"),
    ("relabelled line", {"type": 13, "debit": 100, "fc_debit": 80, "fc_currency": "EUR", "rev_source": "F", "d": 121},
     {"type": 13}, 80, "USD", "bracket5"),
    ("part-applied credit note", {"type": 14, "credit": 200, "d": 30, "bal_deb": 0, "bal_cred": 200},
     {"type": 14, "paid_sum": 50}, -250, "USD", "bracket1"),
    ("local payment", {"type": 24, "credit": 300, "d": -5}, {"type": 24, "no_doc_sum": 300}, -300, "USD", "current_amt"),
    ("foreign payment", {"type": 24, "credit": 100, "fc_credit": 80, "fc_currency": "EUR", "d": 1},
     {"type": 24, "curr": "EUR", "no_doc_sum": 100, "no_doc_sum_fc": 80}, -80, "EUR", "bracket1"),
    ("yen payment", {"type": 24, "credit": 100.5, "fc_credit": 15000, "fc_currency": "JPY", "d": 31},
     {"type": 24, "curr": "JPY", "no_doc_sum": 100.5, "no_doc_sum_fc": 15000}, -100.5, "JPY", "bracket2"),
    ("due today", {"type": 13, "debit": 100, "d": 0}, {"type": 13}, 100, "USD", "current_amt"),
]


@pytest.mark.parametrize("label,line,doc,amount,currency,bucket", CASES, ids=[c[0] for c in CASES])
def test_worked_case(spark, label, line, doc, amount, currency, bucket):
    t = build(spark, [{"trans_id": 1, **line}], [{"entry": 1, **doc}])
    row = statement(t)[1]
    assert float(row.trans_amt) == amount
    assert row.doc_currency == currency
    assert bucket_of(row) == [bucket]
    assert [row[f"{n}_fc" if n != "current_amt" else "current_fc"] for n in LOCAL] == [row[n] for n in LOCAL]


def test_due_today_single_statement(spark):
    t = build(spark, [{"trans_id": 1, "type": 13, "debit": 100, "d": 0}], [{"entry": 1, "type": 13}])
    (row,) = receivables.customer_statement(t, CARD, D).collect()
    assert row.days == 1 and float(row.bracket1) == 100 and float(row.current_amt) == 0
    fc = [row.current_fc, row.bracket1_fc, row.bracket2_fc, row.bracket3_fc, row.bracket4_fc, row.bracket5_fc]
    assert all(v == 0 for v in fc)


def test_no_due_date_has_no_bucket(spark):
    t = build(spark, [{"trans_id": 1, "type": 13, "debit": 100, "d": None}], [{"entry": 1, "type": 13}])
    row = statement(t)[1]
    assert row.days is None and bucket_of(row) == []


def test_transaction_totals_add_the_gross(spark):
    t = build(spark, [{"trans_id": 1, "type": 13, "debit": 1000, "d": 45}], [{"entry": 1, "type": 13, "paid_sum": 400}])
    (row,) = receivables.outstanding_amounts(t).collect()
    assert [float(row.trans_amt_d), float(row.trans_amt_dfc), float(row.trans_amt_c), float(row.trans_amt_cfc)] == [
        2000, 1000, 1000, 1000]


@pytest.mark.parametrize(
    "line,doc,partner",
    [
        ({"type": 13, "debit": 100}, {"type": 13, "paid_sum": 100}, None),  # fully paid
        ({"type": 13, "debit": 100}, {"type": 13, "canceled": "Y"}, None),
        ({"type": 13, "debit": 100}, {"type": 13, "canceled": "C"}, None),
        ({"type": 13, "debit": 100}, {"type": 13, "canceled": None}, None),
        ({"type": 18, "debit": 100}, {"type": 18}, None),
        ({"type": 30, "debit": 100}, {"type": 13}, None),
        ({"type": -5, "debit": 100}, {"type": 13}, None),
        ({"type": 13, "debit": 100}, {"type": 13, "slp": 999}, None),  # unknown salesperson on the invoice
        ({"type": 13, "debit": 100}, {"type": 13}, {"slp_code": 999}),  # ... or on the customer
        ({"type": 13, "debit": 100}, {"type": 13}, {"card_type": "S"}),
        ({"type": 13, "debit": 100}, {"type": 13}, {"balance": Decimal(0)}),
        ({"type": 13, "debit": 100, "intrn_match": 1}, {"type": 13}, None),
        ({"type": 13, "debit": 100, "bal_deb": None}, {"type": 13}, None),
        ({"type": 13, "debit": 100, "ref_date": D + dt.timedelta(days=1)}, {"type": 13}, None),
    ],
)
def test_rows_that_drop(spark, line, doc, partner):
    t = build(spark, [{"trans_id": 1, **line}], [{"entry": 1, **doc}], partner_overrides=partner)
    assert statement(t) == {}


def test_blank_upper_bound_matches_nothing(spark):
    t = build(spark, [{"trans_id": 1, "type": 13, "debit": 100}], [{"entry": 1, "type": 13}])
    assert receivables.statement_of_account(t, "", "", D).count() == 0
    assert receivables.statement_of_account(t, None, ABOVE_EVERY_CODE, D).count() == 0
    assert receivables.customer_statement(t, "", D).count() == 0


def test_reconciliations_repeat_single_statement_rows(spark):
    recons = [
        (1, dt.date(2024, 5, 10), 0, "N", dt.datetime(2024, 5, 10)),
        (2, dt.date(2024, 5, 31), 0, "N", dt.datetime(2024, 5, 31)),
        (3, dt.date(2024, 5, 15), 0, "N", dt.datetime(2024, 5, 15)),
        (4, dt.date(2024, 6, 1), 0, "N", dt.datetime(2024, 6, 1)),
        (5, dt.date(2024, 5, 1), 0, "Y", dt.datetime(2024, 5, 1)),
        (6, dt.date(2024, 5, 1), 7, "N", dt.datetime(2024, 5, 1)),
    ]
    lines = [
        (1, 1, 1, 0, CARD, "C", dec(30), dec(0), 13),
        (2, 1, 1, 0, CARD, "C", dec(20), dec(0), 13),
        (3, 1, 1, 0, CARD, "D", dec(5), dec(0), 13),
        (4, 1, 1, 0, CARD, "C", dec(99), dec(0), 13),
        (5, 1, 1, 0, CARD, "C", dec(1), dec(0), 13),
        (6, 1, 1, 0, CARD, "C", dec(1), dec(0), 13),
    ]
    t = build(spark, [{"trans_id": 1, "type": 13, "debit": 100, "d": 10}], [{"entry": 1, "type": 13}],
              recon_lines=lines, recons=recons)
    totals = {(r.is_credit): (r.recon_date, float(r.recon_sum)) for r in receivables.reconciliation_totals(t, D).collect()}
    assert totals == {"C": (dt.date(2024, 5, 31), 50.0), "D": (dt.date(2024, 5, 15), -5.0)}
    single = receivables.customer_statement(t, CARD, D).collect()
    assert len(single) == 2 and all(float(r.trans_amt) == 100 for r in single)
    assert receivables.statement_of_account(t, "", ABOVE_EVERY_CODE, D).count() == 1
    assert receivables.customer_statement_batch(t, D).count() == 2


def test_address_blocks(spark):
    t = build(spark, [{"trans_id": 1, "type": 13, "debit": 100}], [{"entry": 1, "type": 13}])
    (row,) = receivables.bill_to_addresses(t).collect()
    assert row.bill_to == "Main St\n\n\nOslo\nNORWAY 0150"
    assert row.bill_to_single == "12\n\n\nOslo\nNORWAY 0150"
    t = build(spark, [{"trans_id": 1, "type": 13, "debit": 100}], [{"entry": 1, "type": 13}], addresses=[])
    (row,) = receivables.bill_to_addresses(t).collect()
    assert row.bill_to == "\n\n\n\n " and row.bill_to_single == "\n\n\n\n "
