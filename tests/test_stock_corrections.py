"""Closing the stock ledger, recosting issues and planning transfers."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_aging import schemas
from ledger_aging.operators import stock, stock_closing, stock_costing, stock_reports
from ledger_aging.plans import loads
from ledger_aging.sources import Tables

from .test_stock_cases import D, tables_for


def plain_issue_costs(movements):
    """Moving average row by row: {trans_num: (issued, booked, new cost)}."""
    out, state = {}, {}
    for m in sorted(set(movements), key=lambda m: (m[3], m[0])):
        q, v = float((m[4] or 0) - (m[5] or 0)), float(m[6] or 0)
        held, cost = state.get(m[1:3], (0.0, None))
        if q > 0:
            cost = (held * cost + v) / (held + q) if held > 0 else v / q
        elif q == 0 and held > 0:
            cost += v / held
        elif q < 0:
            out[m[0]] = (-q, -v, None if cost is None else -q * cost)
        state[m[1:3]] = (round(held + q, 6), cost)
    return out


def assert_costs(report, expected):
    rows = {r.trans_num: r for r in report.collect()}
    assert rows.keys() == expected.keys()
    for key, (issued, booked, cost) in expected.items():
        r = rows[key]
        assert (float(r.issued_qty), float(r.booked_cost)) == pytest.approx((issued, booked))
        assert r.new_cost is None if cost is None else r.new_cost == pytest.approx(cost, rel=1e-8, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_issue_costs_equal_a_row_by_row_average(spark, data_root, folder):
    tables = Tables(spark, os.path.join(data_root, folder))
    rows = tables["stock_movements"].where(F.col("doc_date") <= F.lit(D)).select(*stock.MOVEMENT_COLUMNS).collect()
    assert_costs(stock_costing.recost_stock_issues(tables, D), plain_issue_costs([tuple(r) for r in rows]))


def test_one_pair_over_many_ranges_keeps_its_cost(spark):
    rng = random.Random(5)
    moves = []
    for n in range(3000):
        kind = rng.random()
        quantity, value = rng.randint(1, 9), rng.randint(1, 90)
        moves.append((n, rng.randint(0, 400), *((quantity, 0, value) if kind < 0.5 else (0, quantity, -value) if kind < 0.95 else (0, 0, value))))
    tables = tables_for(spark, moves)
    rows = [("I1", "W1", D - dt.timedelta(days=age), Decimal(i), Decimal(o), Decimal(v)) for _, age, i, o, v in moves]
    expected = plain_issue_costs([(n, *r) for n, r in enumerate(rows)])
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_costs(stock_costing.recost_stock_issues(tables, D), expected)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)


def test_issue_costs_of_an_empty_ledger(spark):
    assert stock_costing.recost_stock_issues(tables_for(spark, []), D).count() == 0


def test_a_closed_ledger_gives_the_same_aging_later(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    tables = Tables(spark, root)
    names = ("item_master", "item_warehouses", "warehouses", "item_groups")
    # The law holds for ledgers without negative quantities and without rows entered before their date.
    ledger = tables["stock_movements"].where("coalesce(in_qty, 0) >= 0 and coalesce(out_qty, 0) >= 0 and to_date(create_ts) >= doc_date")
    ledger = ledger.withColumns({c: F.round(c, 3).cast(schemas.AMOUNT) for c in ("in_qty", "out_qty")})
    ledger.write.parquet(str(tmp_path / "in" / "stock_movements.parquet"))
    for name in names:
        tables[name].write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    full = Tables(spark, str(tmp_path / "in"))
    closed = loads.close_stock_ledger(spark, str(tmp_path / "in"), "2023-06-30", str(tmp_path / "out"))
    assert closed.count() < full["stock_movements"].distinct().count()
    after = {name: full[name] for name in names} | {"stock_movements": closed}
    for date in ("2023-06-30", "2024-06-30"):
        assert sorted(map(repr, stock.stock_aging(after, date).collect())) == sorted(map(repr, stock.stock_aging(full, date).collect()))


def test_transfers_fill_the_largest_need_from_the_largest_spare(spark):
    def move(n, whs, quantity):
        return (n, "I1", whs, D, Decimal(quantity), Decimal(0), Decimal(1), 20, None, dt.datetime(2024, 7, 1), None)

    tables = tables_for(spark, [], extra_rows=[move(1, "W1", 10), move(2, "W2", 4), move(3, "W3", 1), move(4, "W6", 99)])
    minimum = {"W1": 3, "W2": None, "W3": 7, "W4": 6, "W5": 2, "W6": 1}
    tables["item_warehouses"] = spark.createDataFrame(
        [("I1", w, None if m is None else Decimal(m), None, "Y" if w == "W6" else "N") for w, m in minimum.items()], schemas.ITEM_WAREHOUSES
    )
    rows = {(r.to_whs, r.from_whs, int(r.quantity)) for r in stock_reports.stock_transfer_plan(tables, D).collect()}
    # Spares: W1 7, W2 4.  Needs: W3 6, W4 6, W5 2.  W6 is locked.
    assert rows == {("W3", "W1", 6), ("W4", "W1", 1), ("W4", "W2", 4), ("W4", None, 1), ("W5", None, 2)}


def test_closing_a_ledger_of_many_pairs_broadcasts_none_of_them(spark, data_root, monkeypatch):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    expected = sorted(map(tuple, stock_closing.closed_stock_ledger(tables, D).collect()))
    join = stock_closing.join_dimension
    monkeypatch.setattr(stock_closing, "join_dimension", lambda *a, **k: join(*a, **k, broadcast_rows=0))
    closed = stock_closing.closed_stock_ledger(tables, D)
    assert "Broadcast" not in closed._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, closed.collect())) == expected


@pytest.mark.parametrize("rows_per_task", [500_000, 3], ids=["calm", "busy"])
def test_closing_keeps_odd_movements(spark, monkeypatch, rows_per_task):
    entered = dt.datetime(2024, 6, 1)

    def move(n, item, date, received, issued, value):
        return (n, item, "W1", date, *(None if x is None else Decimal(x) for x in (received, issued, value)), 20, None, entered, None)

    later = D + dt.timedelta(days=1)
    tables = tables_for(spark, [], extra_rows=[
        move(1, "I1", D, 10, 0, 100), move(1, "I1", D, 10, 0, 100),  # an exact repeat
        move(2, "I1", D, 5, 0, 50), move(2, "I1", D, 1, None, 9),  # one number for two movements
        move(3, "I1", D, None, 12, -120),
        move(4, None, D, 3, 0, 3), move(5, None, D, 0, 1, -1),  # no item
        move(6, "I1", later, None, 2, None), move(6, "I1", later, None, 2, None),
    ])
    monkeypatch.setattr(stock, "ROWS_PER_TASK", rows_per_task)
    closed = stock_closing.closed_stock_ledger(tables, D)
    rows = {(r.trans_num, r.item_code, r.doc_date, *(None if x is None else int(x) for x in (r.in_qty, r.out_qty, r.trans_value)), r.opening)
            for r in closed.collect()}
    assert closed.count() == 5 and rows == {
        (1, "I1", D, 0, 2, -20, True), (2, "I1", D, 5, 0, 50, False), (2, "I1", D, 1, None, 9, False),
        (4, None, D, 0, -2, 2, True), (6, "I1", later, None, 2, None, False),
    }


@pytest.mark.parametrize("broadcast_rows", [200_000, 0], ids=["few pairs", "many pairs"])
def test_closing_shuffles_the_ledger_once(spark, data_root, monkeypatch, broadcast_rows):
    join = stock_closing.join_dimension
    monkeypatch.setattr(stock_closing, "join_dimension", lambda *a, **k: join(*a, **k, broadcast_rows=broadcast_rows))
    closed = stock_closing.closed_stock_ledger(Tables(spark, os.path.join(data_root, "sf0.001")), D)
    plan = closed._jdf.queryExecution().executedPlan().toString()
    # Beside the ledger, only a large table of first receipts is shuffled.
    assert plan.count("stock_movements") == 1
    assert plan.count("Exchange hashpartitioning") == (1 if broadcast_rows else 2)
