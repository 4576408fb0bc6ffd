"""Past balances and payment behaviour: hand-worked invoices, expected-result SQL and laws."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_aging import schemas
from ledger_aging.operators import settlement
from ledger_aging.operators import settlement_sql as sql
from ledger_aging.sources import Tables

from .helpers import assert_same_rows

D = dt.date(2024, 6, 30)
MONTHS = {"from_month": "2023-11-01", "to_month": "2024-06-01"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report, expected", [
    (settlement.receivables_as_of, sql.RECEIVABLES_AS_OF_SQL),
    (settlement.customer_payment_history, sql.CUSTOMER_PAYMENT_HISTORY_SQL),
    (settlement.cash_receipts_forecast, sql.CASH_RECEIPTS_FORECAST_SQL),
], ids=["receivables_as_of", "customer_payment_history", "cash_receipts_forecast"])
def test_reports_match_sql(spark, data_root, folder, report, expected):
    root = os.path.join(data_root, folder)
    assert_same_rows(report(Tables(spark, root), D), root, expected.format(to_date=D))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roll_rates_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rates = settlement.receivables_roll_rates(Tables(spark, root), **MONTHS)
    assert_same_rows(rates, root, sql.RECEIVABLES_ROLL_RATES_SQL.format(**MONTHS))


def tables_for(spark, invoices, matches, partners=(("C1", "C"), ("C2", "C"), ("S1", "S"))):
    """``invoices``: (trans_id, customer, posted, due, amount[, type]); ``matches``: (trans_id, date, side, sum[, type[, canceled]])."""
    def row(schema, **values):
        return tuple(values.get(name) for name in schema.names)

    lines = [
        row(schemas.JOURNAL_LINES, trans_id=i[0], line_id=0, short_name=i[1], ref_date=i[2], due_date=i[3], created_by=i[0], account="A",
            debit=Decimal(max(i[4], 0)), credit=Decimal(max(-i[4], 0)), trans_type=i[5] if len(i) > 5 else 13, intrn_match=0)
        for i in invoices
    ]
    headers = [row(schemas.RECONCILIATIONS, recon_num=n, recon_date=m[1], recon_type=m[4] if len(m) > 4 else 1, canceled=m[5] if len(m) > 5 else "N")
               for n, m in enumerate(matches)]
    sides = [row(schemas.RECONCILIATION_LINES, recon_num=n, line_seq=0, trans_id=m[0], trans_row_id=0, is_credit=m[2],
                 recon_sum=None if m[3] is None else Decimal(m[3])) for n, m in enumerate(matches)]
    return {
        "journal_lines": spark.createDataFrame(lines + lines[:1], schemas.JOURNAL_LINES),
        "partners": spark.createDataFrame([row(schemas.PARTNERS, card_code=c, card_type=t) for c, t in partners], schemas.PARTNERS),
        "reconciliations": spark.createDataFrame(headers, schemas.RECONCILIATIONS),
        "reconciliation_lines": spark.createDataFrame(sides + sides[:1], schemas.RECONCILIATION_LINES),
    }


def day(month, number, year=2024):
    return dt.date(year, month, number)


def test_only_what_was_reconciled_by_the_date_counts(spark):
    due = day(6, 30)
    tables = tables_for(
        spark,
        [(i, "C1", day(5, 1), due, 100) for i in range(1, 10)] + [(10, "S1", day(5, 1), due, 100), (11, "C1", day(7, 1), due, 100), (12, "C1", day(5, 1), None, -40)],
        [(1, day(6, 29), "D", 100), (2, day(6, 30), "D", 60), (3, day(7, 1), "D", 100), (4, day(6, 1), "D", 100, 7), (5, day(6, 1), "D", 100, 1, "Y"),
         (6, None, "D", 100), (7, day(6, 1), None, 30), (8, day(6, 1), "C", 30), (9, day(6, 1), "D", None)],
    )
    found = {r.trans_id: (float(r.open_amt), r.bucket) for r in settlement.receivables_as_of(tables, D).collect()}
    # 1 was settled the day before, 2 in part on the day, 3 only after it; 4 to 6 never count.
    assert found == {2: (40, "current"), 3: (100, "current"), 4: (100, "current"), 5: (100, "current"), 6: (100, "current"),
                     7: (70, "current"), 8: (130, "current"), 9: (100, "current"), 12: (-40, None)}


def test_payment_history_weighs_invoices_alike(spark):
    tables = tables_for(
        spark,
        [(1, "C1", day(1, 1), day(1, 31), 10), (2, "C1", day(1, 1), day(1, 31), 9000), (3, "C1", day(1, 1), None, 5), (4, "C1", day(1, 1), day(1, 31), 5), (5, "C2", day(1, 1), None, 5)],
        [(1, day(1, 21), "D", 10), (2, day(1, 31), "D", 4000), (2, day(2, 20), "D", 5000), (3, day(1, 2), "D", 5), (5, day(1, 3), "D", 5)],
    )
    found = {r.card_code: tuple(r)[1:] for r in settlement.customer_payment_history(tables, D).collect()}
    assert found == {"C1": (3, (20 + 50 + 1) / 3, 5.0, 0.5), "C2": (1, 2.0, None, None)}


def test_forecast_moves_due_dates_by_past_delay(spark):
    tables = tables_for(
        spark,
        [(1, "C1", day(1, 1), day(1, 31), 10), (2, "C1", day(6, 1), day(6, 28), 70), (3, "C2", day(6, 1), day(7, 7), 30), (4, "C2", day(1, 1), day(1, 31), 5), (5, "C2", day(6, 1), None, 5)],
        [(1, day(2, 5), "D", 10)],
    )
    found = {r.week_start: (r.customers, r["items"], float(r.amount)) for r in settlement.cash_receipts_forecast(tables, D).collect()}
    # C1 pays five days late: 28 June becomes 3 July.  C2 has no history and gets the same delay: 7 July becomes 12 July.
    assert found == {day(7, 1): (1, 1, 70), day(7, 8): (1, 1, 30), None: (1, 1, 5)}


def test_invoices_move_from_bucket_to_bucket(spark):
    tables = tables_for(
        spark,
        [(1, "C1", day(4, 1), day(4, 20), 100), (2, "C1", day(4, 1), day(4, 20), 300), (3, "C2", day(5, 5), day(6, 10), 50)],
        [(1, day(5, 15), "D", 100), (2, day(5, 15), "D", 200)],
    )
    found = sorted(tuple(r) for r in settlement.receivables_roll_rates(tables, "2024-05-01", "2024-06-01").collect())
    assert found == [
        (day(5, 31), "bracket1", "bracket2", 1, Decimal(300), 0.75), (day(5, 31), "bracket1", "settled", 1, Decimal(100), 0.25),
        (day(6, 30), "bracket2", "bracket3", 1, Decimal(100), 1.0), (day(6, 30), "current", "bracket1", 1, Decimal(50), 1.0),
    ]
    assert settlement.receivables_roll_rates(tables, "2024-06-01", "2024-05-01").count() == 0


def test_rates_add_up_and_no_item_gets_younger(spark, data_root):
    rows = settlement.receivables_roll_rates(Tables(spark, os.path.join(data_root, "sf0.01")), **MONTHS).collect()
    total, order = {}, [*settlement.BUCKETS, "settled"]
    for r in rows:
        total[r.month_end, r.from_bucket] = total.get((r.month_end, r.from_bucket), 0) + r.rate
        assert order.index(r.to_bucket) >= order.index(r.from_bucket)
    assert len({m for m, _ in total}) == 8 and all(abs(t - 1) < 1e-9 for t in total.values())


def test_the_ledger_is_read_once_for_all_months(spark, data_root):
    df = settlement.receivables_roll_rates(Tables(spark, os.path.join(data_root, "sf0.01")), **MONTHS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 4  # ledger, partners, reconciliations and their lines


def test_loss_rates_follow_the_moves():
    moved = {("current", "settled"): 90.0, ("current", "bracket1"): 10.0, ("bracket1", "settled"): 50.0, ("bracket1", "bracket2"): 50.0}
    assert settlement.loss_rates(moved, 1) == pytest.approx({"current": 0.1, "bracket1": 0.5, "bracket2": 1, "bracket3": 1, "bracket4": 1, "bracket5": 1})
    assert settlement.loss_rates(moved, 12)["current"] == pytest.approx(0.05)
    assert settlement.loss_rates({("bracket5", "bracket5"): 1.0, ("bracket5", "settled"): 1.0}, 12)["bracket5"] == pytest.approx(0.5**12)


def test_provision_covers_all_open_invoices(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.01"))
    rows = settlement.bad_debt_provision(tables, D).collect()
    assert [r.bucket for r in rows] == list(settlement.BUCKETS) and rows[1].caption == "0 to 30 Days"
    items = settlement.receivables_as_of(tables, D).where("trans_type = 13 and open_amt > 0 and due_date is not null")
    expected = {r.bucket: (r.n, r.a) for r in items.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("open_amt").alias("a")).collect()}
    assert {r.bucket: (r["items"], r.open_amt) for r in rows if r["items"]} == expected
    assert all(0 <= r.loss_rate <= 1 and r.provision == pytest.approx(float(r.open_amt) * r.loss_rate) for r in rows)


def test_no_invoices(spark):
    tables = {name: df.limit(0) for name, df in tables_for(spark, [(1, "C1", D, D, 1)], [(1, D, "D", 1)]).items()}
    assert settlement.receivables_as_of(tables, D).count() == settlement.cash_receipts_forecast(tables, D).count() == 0
    assert [(r["items"], r.provision) for r in settlement.bad_debt_provision(tables, D).collect()] == [(0, 0.0)] * 6
