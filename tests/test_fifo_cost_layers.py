"""True FIFO costing equals a plain Python walk through each pair's receipt layers."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledger_aging.operators import stock_reports
from ledger_aging.sources import Tables

D = dt.date(2024, 6, 30)


def brute_force(moves, registered):
    layers, consumed = defaultdict(list), defaultdict(Decimal)
    for m in moves:
        pair = (m.item_code, m.whs_code)
        in_qty, out_qty = m.in_qty or Decimal(0), m.out_qty or Decimal(0)
        consumed[pair] += out_qty + (-in_qty if in_qty < 0 else Decimal(0))
        if in_qty > 0:
            layers[pair].append((m.trans_num, in_qty, m.trans_value or Decimal(0)))
    out = {}
    for pair, rows in layers.items():
        if pair not in registered:
            continue
        left = consumed[pair]
        for trans_num, qty, value in sorted(rows):
            take = min(qty, max(left, Decimal(0)))
            left -= take
            unit = (value / qty).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            cost = (take * unit).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            out[trans_num] = (take, qty - take, cost)
    return out


def test_fifo_cost_layers_match_brute_force(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    moves = (
        t["stock_movements"].where(F.col("doc_date") <= F.lit(D))
        .select("trans_num", "item_code", "whs_code", "in_qty", "out_qty", "trans_value").distinct().collect()
    )
    registered = {(r.item_code, r.whs_code) for r in t["item_warehouses"].collect()}
    expected = brute_force(moves, registered)
    got = {
        r.trans_num: (r.consumed_qty, r.remaining_qty, r.cost_of_issues)
        for r in stock_reports.fifo_cost_layers(t, D).collect()
    }
    assert got.keys() == expected.keys()
    for key, (take, rest, cost) in expected.items():
        assert got[key][0] == take and got[key][1] == rest and got[key][2] == cost, key
