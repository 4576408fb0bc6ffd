"""Approximate statistics stay within their stated error bounds, checked against exact answers."""

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledger_aging.functions import ABOVE_EVERY_CODE
from ledger_aging.operators import approx, receivables
from ledger_aging.sources import Tables

D = dt.date(2024, 6, 30)


def within_rank(values, p, answer):
    """True when ``answer`` is a value whose 1-based rank lies in (p +- 0.01) * n, rounded outward."""
    ordered = sorted(values)
    n = len(ordered)
    if n == 1:
        return answer == ordered[0]
    lo, hi = max(1, math.floor((p - 0.01) * n)), min(n, math.ceil((p + 0.01) * n))
    return answer in ordered[lo - 1: hi]


def test_receipt_age_quantiles(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    got = approx.approx_receipt_age_quantiles(t, D).collect()
    moves = t["stock_movements"].distinct().where((F.col("in_qty") > 0) & (F.col("doc_date") <= F.lit(D)))
    ages = defaultdict(list)
    for r in moves.select("whs_code", "doc_date").collect():
        ages[r.whs_code].append((D - r.doc_date).days)
    assert {r.whs_code for r in got} == set(ages)
    for r in got:
        assert r.receipts == len(ages[r.whs_code])
        for p, answer in ((0.5, r.p50_age), (0.9, r.p90_age), (0.99, r.p99_age)):
            assert within_rank(ages[r.whs_code], p, answer)


def test_days_overdue_quantiles(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    got = approx.approx_days_overdue_quantiles(t, D).collect()
    stmt = receivables.statement_of_account(t, "", ABOVE_EVERY_CODE, D).where(F.col("days").isNotNull())
    days = defaultdict(list)
    for r in stmt.select("doc_currency", "days").collect():
        days[r.doc_currency].append(r.days)
    for r in got:
        assert r.items == len(days[r.doc_currency])
        assert within_rank(days[r.doc_currency], 0.5, r.p50_days)
        assert within_rank(days[r.doc_currency], 0.9, r.p90_days)


def test_distinct_items_and_heavy_hitters(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    rows = t["stock_movements"].select("whs_code", "item_code", "doc_date").collect()
    items, moves, freq = defaultdict(set), Counter(), defaultdict(Counter)
    for r in rows:
        items[(r.whs_code, r.doc_date.year)].add(r.item_code)
        moves[(r.whs_code, r.doc_date.year)] += 1
        freq[r.whs_code][r.item_code] += 1
    for r in approx.approx_distinct_items_per_warehouse(t).collect():
        exact = len(items[(r.whs_code, r.year)])
        assert r.movements == moves[(r.whs_code, r.year)]
        assert r.distinct_items == exact if exact < 1000 else abs(r.distinct_items - exact) <= 0.05 * exact
    k = 10
    top = defaultdict(list)
    for r in approx.approx_top_moving_items(t, k).collect():
        top[r.whs_code].append(r)
    for whs, counter in freq.items():
        n = sum(counter.values())
        kth = sorted(counter.values(), reverse=True)[: k][-1]
        returned = {r.item_code for r in top[whs]}
        assert len(returned) <= k
        assert {x for x, f in counter.items() if f > n / k} <= returned
        for r in top[whs]:
            assert counter[r.item_code] >= kth - 0.001 * n
            assert abs(r.est_movements - counter[r.item_code]) <= 0.001 * n
