"""Printable statement documents, the completeness report and ABC classes."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_aging import schemas
from ledger_aging.functions import ABOVE_EVERY_CODE, overall_position
from ledger_aging.operators import completeness, documents, headers, receivables, stock_reports
from ledger_aging.plans import loads
from ledger_aging.sources import Tables

from .test_statement_cases import build

D = dt.date(2024, 6, 30)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_statement_row_is_in_exactly_one_document(spark, data_root, tmp_path, folder):
    root = os.path.join(data_root, folder)
    tables = Tables(spark, root)
    printed = loads.statement_documents(spark, root, D, str(tmp_path)).cache()
    rows = receivables.statement_of_account(tables, "", ABOVE_EVERY_CODE, D).cache()
    fields = documents.ITEM_FIELDS
    items = printed.select("card_code", "bill_to", F.explode("items").alias("i")).select("card_code", "bill_to", "i.*")
    assert Counter(map(tuple, items.select("card_code", "bill_to", *fields).collect())) == Counter(map(tuple, rows.select("card_code", "bill_to", *fields).collect()))
    assert printed.count() == rows.select("card_code").distinct().count()

    totals = printed.select("card_code", F.explode("totals").alias("t")).select("card_code", "t.*")
    sums = rows.groupBy("card_code", "doc_currency").agg(*[F.sum(c).cast("decimal(21,6)") for c in documents.TOTAL_FIELDS])
    assert set(map(tuple, totals.collect())) == set(map(tuple, sums.collect()))
    (company,) = headers.statement_header(tables).collect()
    contacts = {r.card_code: tuple(r)[1:] for r in headers.customer_contacts(tables).collect()}
    for r in printed.collect():
        assert [i[:2] for i in r["items"]] == sorted(i[:2] for i in r["items"])
        assert [t.doc_currency for t in r.totals] == sorted(t.doc_currency for t in r.totals)
        assert all(r[c] == company[c] for c in documents.COMPANY_FIELDS)
        assert tuple(r[c] for c in documents.CONTACT_FIELDS) == contacts[r.card_code]


def test_a_very_large_customer_gets_one_document(spark):
    tables = build(spark, [{"trans_id": 1, "type": 13, "debit": 5}], [{"entry": 1, "type": 13}])
    many = spark.range(100_000).withColumnRenamed("id", "n")
    for name, key in (("journal_lines", "trans_id"), ("source_documents", "doc_entry")):
        copies = tables[name].crossJoin(many).withColumn(key, F.col("n"))
        tables[name] = (copies.withColumn("created_by", F.col("n")) if name == "journal_lines" else copies).drop("n")
    tables["company"] = spark.createDataFrame([], schemas.COMPANY)
    tables["payment_terms"] = spark.createDataFrame([], schemas.PAYMENT_TERMS)
    (document,) = documents.statement_documents(tables, D).collect()
    assert [i.trans_id for i in document["items"]] == list(range(100_000))
    assert [t.trans_amt for t in document.totals] == [500_000]


def test_reported_lines_are_those_of_the_statement(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.01"))
    found = completeness.statement_completeness(tables, D).where("status = 'reported'").select("trans_id", "line_id")
    rows = receivables.statement_of_account(tables, "", ABOVE_EVERY_CODE, D).select("trans_id", "line_id")
    assert set(map(tuple, found.collect())) == set(map(tuple, rows.collect())) and found.count() == rows.count()


def classes(spark, values, extra=()):
    """Classes of items I00, I01, ... with the given issued values."""
    def issue(n, item, value, kind=15, day=dt.date(2023, 6, 1), out=1):
        return (n, item, "W", day, Decimal(0), Decimal(out), -Decimal(str(value)), kind, None, dt.datetime(2023, 6, 2), None)

    codes = [f"I{i:02}" for i in range(len(values))]
    moves = [issue(n, c, v) for n, (c, v) in enumerate(zip(codes, values)) if v is not None] + [issue(100 + n, *e) for n, e in enumerate(extra)]
    tables = {
        "stock_movements": spark.createDataFrame(moves + moves[:1], schemas.STOCK_MOVEMENTS),
        "item_master": spark.createDataFrame([(c, None, None, None, "Y", D) for c in codes], schemas.ITEM_MASTER),
    }
    rows = stock_reports.item_abc_classes(tables, "2023-12-31").collect()
    return {r.item_code: (r["rank"], r.abc_class) for r in rows}


def test_classes_end_at_exactly_80_and_95_percent(spark):
    assert classes(spark, [5, 80, 15, None]) == {"I01": (1, "A"), "I02": (2, "B"), "I00": (3, "C"), "I03": (4, "C")}
    assert classes(spark, ["79.999999", "15.000001", 5]) == {"I00": (1, "A"), "I01": (2, "A"), "I02": (3, "C")}


def test_returns_transfers_and_other_years_do_not_count(spark):
    old, first = dt.date(2022, 12, 31), dt.date(2023, 1, 1)
    extra = [("I01", 900, 67), ("I01", 900, 15, old), ("I01", 900, 15, first, 0), ("I02", 1, 15, first), ("OTHER", 900)]
    assert classes(spark, [10, -3, 4], extra) == {"I00": (1, "A"), "I02": (2, "A"), "I01": (3, "C")}
    assert classes(spark, [-1, None]) == {"I01": (1, "C"), "I00": (2, "C")}


def test_positions_over_a_whole_table_need_no_single_task(spark):
    rows = [(i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    placed = overall_position(df, [F.col("v").desc(), F.col("id")], "v")
    expected, before = [], 0
    for n, (i, v) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        expected.append((i, v, n, before))
        before += v
    assert sorted(map(tuple, placed.collect())) == sorted(expected)
    assert "SinglePartition" not in placed._jdf.queryExecution().executedPlan().toString()
    assert overall_position(df.limit(0), [F.col("id")], "v").count() == 0
