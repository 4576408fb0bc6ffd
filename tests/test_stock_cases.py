"""Hand-worked stock aging cases: one item in one warehouse, ages counted back from D."""

import datetime as dt
from decimal import Decimal

import pytest

from ledger_aging import schemas
from ledger_aging.operators import stock

D = dt.date(2024, 6, 30)


def tables_for(spark, movements, item="I1", whs="W1", registered=True, known_item=True, extra_rows=()):
    """Build the five stock tables for (trans_num, age, in_qty, out_qty, value) movements."""
    rows = [
        (tn, item, whs, D - dt.timedelta(days=age), Decimal(str(iq)), Decimal(str(oq)), Decimal(str(v)),
         20, None, dt.datetime(2024, 7, 1), None)
        for tn, age, iq, oq, v in movements
    ] + list(extra_rows)
    return {
        "stock_movements": spark.createDataFrame(rows, schemas.STOCK_MOVEMENTS),
        "item_master": spark.createDataFrame(
            [(item if known_item else "OTHER", "Widget", 1, "EA", "Y", dt.date(2018, 1, 1))], schemas.ITEM_MASTER
        ),
        "item_warehouses": spark.createDataFrame(
            [(item, whs if registered else "W9", None, None, "N")], schemas.ITEM_WAREHOUSES
        ),
        "warehouses": spark.createDataFrame([(whs, "Main", "HQ", "N")], schemas.WAREHOUSES),
        "item_groups": spark.createDataFrame([(1, "Parts")], schemas.ITEM_GROUPS),
    }


def aging_row(spark, movements, **kw):
    rows = stock.stock_aging(tables_for(spark, movements, **kw), D).collect()
    return rows


def quantities(row):
    return [float(row[f"age_qty{i}"]) for i in range(1, 7)]


def values(row):
    return [float(row[f"age_value{i}"]) for i in range(1, 7)]


CASES = [
    # movements, on_hand, avg_price, trans_value, quantities, values
    ([(1, 400, 10, 0, 100), (2, 100, 20, 0, 220), (3, 45, 0, 15, -160), (4, 10, 5, 0, 60)],
     20, 11, 220.00, [5, 0, 0, 15, 0, 0], [55, 0, 0, 165, 0, 0]),
    ([(1, 70, 1, 0, 3), (2, 40, 1, 0, 3), (3, 10, 1, 0, 4)],
     3, 3.3334, 10.00, [1, 1, 1, 0, 0, 0], [3.33, 3.33, 3.34, 0, 0, 0]),
    # The residual sits in bucket 6 while buckets 1-5 equal the total: left unbalanced.
    ([(1, 400, 1, 0, 0.005), (2, 10, 1, 0, 0.005)],
     2, 0.005, 0.01, [1, 0, 0, 0, 0, 1], [0.01, 0, 0, 0, 0, 0.01]),
    ([(1, 50, 5, 0, 50), (2, 5, 0, 8, -80)], -3, 10, -30.00, [0] * 6, [0] * 6),
    # A receipt newer in sequence but older in date ages as old stock.
    ([(1, 5, 10, 0, 100), (2, 200, 10, 0, 100), (3, 1, 0, 10, -100)],
     10, 10, 100.00, [0, 0, 0, 0, 10, 0], [0, 0, 0, 0, 100, 0]),
    # Negative receipts count and are not clamped.
    ([(1, 100, 10, 0, 100), (2, 10, -4, 0, -40)], 6, 10, 60.00, [-4, 0, 0, 10, 0, 0], [-40, 0, 0, 100, 0, 0]),
    # Narrowing the value truncates (half-up would give 1.24).
    ([(1, 10, 1, 0, 1.239)], 1, 1.239, 1.23, [1, 0, 0, 0, 0, 0], [1.23, 0, 0, 0, 0, 0]),
    # Receipts sharing a sequence number never count each other.
    ([(1, 40, 10, 0, 100), (1, 10, 10, 0, 100), (2, 5, 0, 5, -50)],
     15, 10, 150.00, [10, 10, 0, 0, 0, 0], [100, 50, 0, 0, 0, 0]),
    # Division keeps enough places to round 1.000000001 up to 1.0001.
    ([(1, 10, 10000000, 0, 10000000.01)], 10000000, 1.0001, 10001000.00,
     [10000000, 0, 0, 0, 0, 0], [10001000, 0, 0, 0, 0, 0]),
]


@pytest.mark.parametrize("movements,on_hand,price,value,qtys,vals", CASES)
def test_worked_case(spark, movements, on_hand, price, value, qtys, vals):
    (row,) = aging_row(spark, movements)
    assert float(row.on_hand) == on_hand
    assert float(row.avg_price) == price
    assert float(row.trans_value) == value
    assert quantities(row) == qtys
    assert values(row) == vals


def test_value_without_quantity_has_zero_price(spark):
    (row,) = aging_row(spark, [(1, 50, 5, 0, 50), (2, 5, 0, 5, -49)])
    assert float(row.on_hand) == 0 and float(row.avg_price) == 0 and float(row.trans_value) == 0
    assert quantities(row) == [0] * 6


def test_bucket_boundaries(spark):
    ages = [366, 365, 121, 120, 91, 90, 61, 60, 31, 30, 0]
    movements = [(i + 1, age, 1, 0, 1) for i, age in enumerate(ages)]
    (row,) = aging_row(spark, movements)
    assert float(row.on_hand) == 11
    assert quantities(row) == [2, 2, 2, 2, 2, 1]


@pytest.mark.parametrize(
    "kw,movements",
    [
        ({}, [(1, 10, 0, 5, -50)]),  # issues only: no receipt
        ({}, [(1, 10, 5, 0, 50), (2, 5, 0, 5, -50)]),  # quantity and value both net to zero
        ({"registered": False}, [(1, 10, 5, 0, 50)]),
        ({"known_item": False}, [(1, 10, 5, 0, 50)]),
    ],
)
def test_rows_that_drop(spark, kw, movements):
    assert aging_row(spark, movements, **kw) == []


def test_null_bound_gives_no_rows(spark):
    t = tables_for(spark, [(1, 10, 5, 0, 50)])
    assert stock.stock_aging(t, D, item_from=None).count() == 0
    assert stock.stock_aging(t, D, whs_to="").count() == 1


def test_code_bounds_compare_exactly(spark):
    # Codes with a trailing blank and lower case are made up for this test.
    extra = [(9, "I1 ", "W1", D, Decimal(1), None, Decimal(1), 20, None, dt.datetime(2024, 7, 1), None)]
    t = tables_for(spark, [(1, 10, 5, 0, 50)], extra_rows=extra)
    balances = stock.on_hand_balance(t, D, item_from="I1", item_to="I1").collect()
    assert [r.item_code for r in balances] == ["I1"]


def test_exact_repeats_count_once(spark):
    movements = [(1, 10, 5, 0, 50), (1, 10, 5, 0, 50), (2, 5, 2, 0, 20)]
    (row,) = aging_row(spark, movements)
    assert float(row.on_hand) == 7


def test_missing_dimensions_keep_the_row(spark):
    t = tables_for(spark, [(1, 10, 5, 0, 50)])
    t["warehouses"] = t["warehouses"].limit(0)
    t["item_groups"] = t["item_groups"].limit(0)
    (row,) = stock.stock_aging(t, D).collect()
    assert row.whs_name is None and row.item_group_name is None


def test_remaining_sums_to_on_hand_for_positive_receipts(spark):
    movements = [(i, 400 - 3 * i, 1 + i % 4, 0, 10) for i in range(1, 60)] + [(100, 1, 0, 37, -30)]
    rows = stock.fifo_remaining_quantity(tables_for(spark, movements), D).collect()
    on_hand = rows[0].on_hand
    assert sum(r.remaining for r in rows) == on_hand


def test_a_long_ledger_is_cut_into_more_tasks(spark, monkeypatch):
    tables = tables_for(spark, [(n, n % 300, 1 + n % 7, n % 3, n) for n in range(2000)])
    expected = sorted(map(tuple, stock.receipt_layers(tables, D).collect()))
    monkeypatch.setattr(stock, "ROWS_PER_TASK", 100)
    assert stock.scoped_movements(tables["stock_movements"], D).rdd.getNumPartitions() == 20
    assert sorted(map(tuple, stock.receipt_layers(tables, D).collect())) == expected


def test_only_busy_pairs_are_cut_into_chunks(spark, monkeypatch):
    # Sequence numbers lie far apart, so every movement would be a chunk of its own.
    busy = [(n << 21, n % 300, 1 + n % 7, n % 3, n) for n in range(1, 201)]
    calm = [((n << 21) + 1, "I1", "W2", D, Decimal(n), Decimal(0), Decimal(n), 20, None, dt.datetime(2024, 7, 1), None) for n in range(1, 21)]
    tables = tables_for(spark, busy, extra_rows=calm)
    tables["item_warehouses"] = spark.createDataFrame([("I1", w, None, None, "N") for w in ("W1", "W2")], schemas.ITEM_WAREHOUSES)
    expected = sorted(map(repr, stock.receipt_layers(tables, D).collect()))
    monkeypatch.setattr(stock, "ROWS_PER_TASK", 100)
    chunks = stock.scoped_movements(tables["stock_movements"], D).select("whs_code", "chunk").distinct().collect()
    assert sum(r.whs_code == "W1" for r in chunks) == 200
    assert [r.chunk for r in chunks if r.whs_code == "W2"] == [0]
    assert sorted(map(repr, stock.receipt_layers(tables, D).collect())) == expected


def test_many_items_and_pairs_are_not_broadcast(spark, monkeypatch):
    tables = tables_for(spark, [(n, n, 5, 1, 10) for n in range(1, 9)])
    expected = stock.fifo_remaining_quantity(tables, D).collect()
    choose = stock.broadcast_if_small
    monkeypatch.setattr(stock, "broadcast_if_small", lambda dimension: choose(dimension, 0))
    balances = stock.on_hand_balance(tables, D).join(stock.registered_pairs(tables["item_warehouses"]), stock.PAIR, "left_semi")
    plan = balances._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
    assert sorted(map(repr, stock.fifo_remaining_quantity(tables, D).collect())) == sorted(map(repr, expected))


def test_aging_at_many_dates_with_busy_pairs_and_large_masters(spark, monkeypatch):
    tables = tables_for(spark, [(n << 21, (n * 7) % 300, 1 + n % 7, n % 3, n) for n in range(1, 201)])
    dates = [D - dt.timedelta(days=200), D - dt.timedelta(days=30), D]
    columns = ["item_code", "whs_code", "on_hand", "trans_value", *[f"age_value{i}" for i in range(1, 7)]]
    expected = sorted(repr((d, *row)) for d in dates for row in map(tuple, stock.stock_aging(tables, d).select(*columns).collect()))
    choose = stock.broadcast_if_small
    monkeypatch.setattr(stock, "broadcast_if_small", lambda dimension: choose(dimension, 0))
    monkeypatch.setattr(stock, "ROWS_PER_TASK", 50)
    aging = stock.aging_at_cutoffs(tables, dates).select("cutoff", *columns)
    assert sorted(repr(tuple(r)) for r in aging.collect()) == expected


def test_many_pairs_are_not_merged_to_few_tasks(spark, monkeypatch):
    pairs = [(n, f"I{n}", "W1", D, Decimal(5), Decimal(0), Decimal(10), 20, None, dt.datetime(2024, 7, 1), None) for n in range(1, 1001)]
    tables = tables_for(spark, [], extra_rows=pairs)
    tables["item_master"] = spark.createDataFrame([(f"I{n}", "Widget", 1, "EA", "Y", D) for n in range(1, 1001)], schemas.ITEM_MASTER)
    tables["item_warehouses"] = spark.createDataFrame([(f"I{n}", "W1", None, None, "N") for n in range(1, 1001)], schemas.ITEM_WAREHOUSES)
    monkeypatch.setattr(stock, "ROWS_PER_TASK", 100)
    aging = stock.aging_at_cutoffs(tables, [D, D + dt.timedelta(days=1)])
    assert aging.count() == 2000
    assert aging.rdd.getNumPartitions() == 20  # ten tasks for each date


@pytest.mark.parametrize("broadcast_rows", [200_000, 0], ids=["few pairs", "many pairs"])
def test_aging_at_many_dates_with_odd_movements(spark, monkeypatch, broadcast_rows):
    def move(n, item, whs, age, *amounts):
        return (n, item, whs, D - dt.timedelta(days=age), *(None if x is None else Decimal(x) for x in amounts), 20, None, dt.datetime(2024, 7, 1), None)

    tables = tables_for(spark, [(1, 90, 5, 0, 50), (1, 90, 5, 0, 50), (2, 60, 0, 5, -50), (3, 10, 7, 0, 70)], extra_rows=[
        move(4, "I1", "W2", 20, 4, None, None), move(5, "I1", "W2", 5, None, 1, -3),  # nothing at the first date, amounts missing
        move(6, "I1", "W9", 90, 4, 0, 40), move(7, "I9", "W1", 90, 4, 0, 40),  # not registered, unknown item
        move(8, None, "W1", 90, 4, 0, 40), move(9, "I1", None, 90, 4, 0, 40),
    ])
    tables["item_warehouses"] = spark.createDataFrame([(i, w, None, None, "N") for i, w in (("I1", "W1"), ("I1", "W2"), ("I9", "W1"))], schemas.ITEM_WAREHOUSES)
    dates = [D - dt.timedelta(days=70), D - dt.timedelta(days=30), D]
    columns = ["item_code", "whs_code", "on_hand", "avg_price", "trans_value", *[f"age_qty{i}" for i in range(1, 7)]]
    expected = sorted(repr((d, *row)) for d in dates for row in map(tuple, stock.stock_aging(tables, d).select(*columns).collect()))
    choose = stock.broadcast_if_small
    monkeypatch.setattr(stock, "broadcast_if_small", lambda dimension: choose(dimension, broadcast_rows))
    aging = stock.aging_at_cutoffs(tables, dates).select("cutoff", *columns)
    assert len(expected) == 3 and sorted(repr(tuple(r)) for r in aging.collect()) == expected
    plan = aging._jdf.queryExecution().executedPlan().toString().splitlines()
    assert broadcast_rows or not any("BroadcastHashJoin" in line and "_attr_" in line for line in plan)  # the registered pairs
