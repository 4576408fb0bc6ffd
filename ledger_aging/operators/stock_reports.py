"""Reports built on the stock ledger and the stock aging report.

Summaries aggregate the aging report (one row per pair) or the ledger directly with
``groupBy``; history and turnover are computed from per-month deltas and a running
total over months, instead of recomputing a balance once per month end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.functions import (
    as_date,
    date_lit,
    exact_distinct,
    overall_position,
    running_total,
    truncate_decimal,
    zero_if_null,
)
from ledger_aging.operators.stock import (
    MOVEMENT_COLUMNS,
    PAIR,
    SEQUENCE_CHUNK_BITS,
    aging_at_cutoffs,
    balances_from_movements,
    month_ends,
    registered_pairs,
    scoped_movements,
    stock_aging_frame,
)
from ledger_aging.schemas import AMOUNT, ON_HAND, VALUE_2DP

#: Ledger type of a transfer between warehouses.
TRANSFER = 67
#: Classes and the percentage of the total issued value at which each one ends.
ABC_LIMITS = (("A", 80), ("B", 95))
AGE_VALUES = [f"age_value{i}" for i in range(1, 7)]


def stock_valuation_gap(tables, aging_date, item_from="", item_to="", whs_from="", whs_to="") -> DataFrame:
    """Ledger value against the report's value at average cost, per pair of the aging report.

    ``unbalanced`` flags rows whose bucket values do not add up to the reported value
    (the residual rule skips a row whose residual sits in the oldest bucket).
    """
    aging = stock_aging_frame(tables, aging_date, item_from, item_to, whs_from, whs_to)
    bucket_sum = reduce(lambda a, b: a + b, [F.col(c) for c in AGE_VALUES])
    return aging.select(
        *PAIR,
        "on_hand",
        "ledger_value",
        F.col("trans_value").alias("reported_value"),
        (F.col("trans_value") - F.col("ledger_value")).cast(AMOUNT).alias("gap"),
        bucket_sum.cast(VALUE_2DP).alias("bucket_sum"),
        (bucket_sum != F.col("trans_value")).alias("unbalanced"),
    )


def _value_sums() -> list[Column]:
    return [F.sum(c).cast(VALUE_2DP).alias(c) for c in ["trans_value", *AGE_VALUES]]


def stock_aging_by_warehouse(tables, aging_date) -> DataFrame:
    """Stock aging per warehouse: item lines, reported value and value per age bucket."""
    aging = stock_aging_frame(tables, aging_date)
    return aging.groupBy("whs_code").agg(
        F.max("whs_name").alias("whs_name"), F.count(F.lit(1)).alias("pairs"), *_value_sums()
    )


def stock_aging_by_item_group(tables, aging_date) -> DataFrame:
    """Stock aging per item group name; items with a missing group share the NULL row."""
    aging = stock_aging_frame(tables, aging_date)
    return aging.groupBy("item_group_name").agg(F.count(F.lit(1)).alias("pairs"), *_value_sums())


def month_end_stock_aging(tables, from_month, to_month) -> DataFrame:
    """Stock aging value per warehouse at every month end of a range, for trend reports.

    One pass over the ledger for all month ends (``aging_at_cutoffs``), then one
    aggregate per (month end, warehouse).
    """
    aging = aging_at_cutoffs(tables, month_ends(from_month, to_month))
    return aging.groupBy(F.col("cutoff").alias("month_end"), "whs_code").agg(
        F.count(F.lit(1)).alias("pairs"), *_value_sums()
    )


def negative_stock_balances(tables, aging_date, item_from="", item_to="", whs_from="", whs_to="") -> DataFrame:
    """Pairs with negative net on-hand quantity, with their value, last movement date and movement count."""
    scoped = scoped_movements(tables["stock_movements"], aging_date, item_from, item_to, whs_from, whs_to)
    balances = balances_from_movements(
        scoped,
        tables["item_master"],
        {"last_doc_date": F.max("doc_date"), "movements": F.count(F.lit(1))},
    )
    return balances.where(F.col("on_hand") < 0).select(
        *PAIR, "on_hand", "trans_value", "last_doc_date", "movements"
    )


def slow_moving_stock(
    tables, aging_date, item_from="", item_to="", whs_from="", whs_to="", idle_days: int = 180
) -> DataFrame:
    """Positive stock with no issue in the last ``idle_days`` days, with last issue and receipt dates."""
    scoped = scoped_movements(tables["stock_movements"], aging_date, item_from, item_to, whs_from, whs_to)
    issue = F.col("out_qty") > 0
    recent = issue & (F.col("doc_date") > F.date_sub(date_lit(aging_date), idle_days))
    balances = balances_from_movements(
        scoped,
        tables["item_master"],
        {
            "_recent_issues": F.count(F.when(recent, F.lit(1))),
            "last_issue_date": F.max(F.when(issue, F.col("doc_date"))),
            "last_receipt_date": F.max(F.when(F.col("in_qty") > 0, F.col("doc_date"))),
        },
    )
    return balances.where((F.col("on_hand") > 0) & (F.col("_recent_issues") == 0)).select(
        *PAIR, "on_hand", "trans_value", "last_issue_date", "last_receipt_date"
    )


def stock_level_alerts(tables, aging_date) -> DataFrame:
    """Registered pairs with a minimum or maximum stock, flagged ``below_min``, ``above_max`` or ``ok``."""
    scoped = scoped_movements(tables["stock_movements"], aging_date)
    balances = balances_from_movements(scoped, tables["item_master"]).select(*PAIR, "on_hand")
    limits = (
        tables["item_warehouses"]
        .where(F.col("min_stock").isNotNull() | F.col("max_stock").isNotNull())
        .select(*PAIR, "min_stock", "max_stock")
        .distinct()
    )
    joined = limits.join(balances, PAIR, "left")
    on_hand = F.coalesce(F.col("on_hand"), F.lit(0).cast(ON_HAND))
    status = (
        F.when(on_hand < F.col("min_stock"), "below_min")
        .when(on_hand > F.col("max_stock"), "above_max")
        .otherwise("ok")
    )
    return joined.select(*PAIR, on_hand.alias("on_hand"), "min_stock", "max_stock", status.alias("status"))


def stock_transfer_plan(tables, aging_date) -> DataFrame:
    """Quantities to move between warehouses, or to buy (``from_whs`` NULL), so that every pair reaches its minimum stock.

    Per item, the largest needs are filled first, from the largest spares.  Needs and spares are laid end to end on two
    parallel lines; every stretch between two ends belongs to one need and one spare.  Locked pairs
    take no part.  An item has at most one row per warehouse here, so the windows are small.
    """
    scoped = scoped_movements(tables["stock_movements"], aging_date)
    balances = balances_from_movements(scoped, tables["item_master"]).select(*PAIR, "on_hand")
    pairs = tables["item_warehouses"].where("locked != 'Y'").select(*PAIR, "min_stock").distinct().join(balances, PAIR, "left")
    excess = (zero_if_null("on_hand") - zero_if_null("min_stock")).cast(AMOUNT)
    pairs = pairs.select(*PAIR, excess.alias("excess")).where("excess != 0").withColumn("needs", F.col("excess") < 0)

    side = Window.partitionBy("item_code", "needs").orderBy(F.abs("excess").desc(), "whs_code")
    ends = pairs.withColumn("end", F.sum(F.abs("excess")).over(side.rowsBetween(Window.unboundedPreceding, 0)))
    line = Window.partitionBy("item_code").orderBy("end", "needs")
    ahead = line.rowsBetween(0, Window.unboundedFollowing)

    def next_whs(side: Column) -> Column:
        return F.first(F.when(side, F.col("whs_code")), ignorenulls=True).over(ahead)

    stretches = ends.select(
        "item_code",
        next_whs(F.col("needs")).alias("to_whs"),
        next_whs(~F.col("needs")).alias("from_whs"),
        (F.col("end") - F.lag("end", 1, 0).over(line)).cast(AMOUNT).alias("quantity"),
    )
    return stretches.where("to_whs is not null and quantity > 0")


def stock_on_hand_history(tables, from_month, to_month) -> DataFrame:
    """Month-end on-hand quantity and ledger value per pair for each month of a range.

    Movements are summed per pair and month (earlier months fold into the first), each
    pair is expanded to the months from its first movement to ``to_month``, and a
    running total over months gives the balance; a pair's rows are as many as the
    months of the range.
    """
    ends = month_ends(from_month, to_month)
    first_end, last_end = ends[0], ends[-1]
    moves = exact_distinct(
        tables["stock_movements"].where(F.col("doc_date") <= F.lit(last_end)), MOVEMENT_COLUMNS
    )
    month_end = F.greatest(F.last_day("doc_date"), F.lit(first_end))
    deltas = moves.groupBy(*PAIR, month_end.alias("month_end")).agg(
        F.sum(zero_if_null("in_qty") - zero_if_null("out_qty")).alias("_dq"),
        F.sum(zero_if_null("trans_value")).alias("_dv"),
    ).join(tables["item_master"].select("item_code"), "item_code", "left_semi")
    starts = deltas.groupBy(*PAIR).agg(F.min("month_end").alias("_first"))
    grid = starts.select(
        *PAIR,
        F.explode(
            F.sequence(F.trunc("_first", "month"), F.lit(last_end.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
        ).alias("_month"),
    ).select(*PAIR, F.last_day("_month").alias("month_end"))
    filled = grid.join(deltas, [*PAIR, "month_end"], "left")
    w = Window.partitionBy(*PAIR).orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    q = F.sum(F.coalesce(F.col("_dq"), F.lit(0))).over(w)
    v = F.sum(F.coalesce(F.col("_dv"), F.lit(0))).over(w)
    return filled.select(
        *PAIR,
        "month_end",
        truncate_decimal(q, 3, ON_HAND).alias("on_hand"),
        v.cast(AMOUNT).alias("trans_value"),
    )


def item_movement_span(tables) -> DataFrame:
    """Per item and warehouse over the whole ledger: first/last dates, last receipt and issue, counts."""
    moves = exact_distinct(tables["stock_movements"], MOVEMENT_COLUMNS)
    receipt = F.col("in_qty") > 0
    issue = F.col("out_qty") > 0
    return moves.groupBy(*PAIR).agg(
        F.min("doc_date").alias("first_doc_date"),
        F.max("doc_date").alias("last_doc_date"),
        F.max(F.when(receipt, F.col("doc_date"))).alias("last_receipt_date"),
        F.max(F.when(issue, F.col("doc_date"))).alias("last_issue_date"),
        F.count(F.when(receipt, F.lit(1))).alias("receipts"),
        F.count(F.when(issue, F.lit(1))).alias("issues"),
        F.count(F.lit(1)).alias("movements"),
    )


def inventory_turnover_by_warehouse(tables, year_end) -> DataFrame:
    """Yearly inventory turnover per warehouse: value issued in the year / average month-end value.

    The average of the twelve month-end values is one weighted sum: a movement counts
    in every month end from its own month on, i.e. ``min(months before year_end, 11) + 1``
    of the twelve.  One aggregate per warehouse, no per-month pass.
    """
    end = as_date(year_end)
    moves = exact_distinct(
        tables["stock_movements"].where(F.col("doc_date") <= F.lit(end)), MOVEMENT_COLUMNS
    ).join(tables["item_master"].select("item_code"), "item_code", "left_semi")
    month_index = F.year("doc_date") * 12 + F.month("doc_date")
    months_back = F.lit(end.year * 12 + end.month) - month_index
    weight = F.least(months_back, F.lit(11)) + 1
    in_year = (F.col("out_qty") > 0) & (F.col("doc_date") > F.add_months(F.lit(end), -12))
    value = zero_if_null("trans_value")
    per = moves.groupBy("whs_code").agg(
        (-F.coalesce(F.sum(F.when(in_year, value)), F.lit(0))).cast(AMOUNT).alias("issued_value"),
        (F.sum(value * weight) / 12).cast(AMOUNT).alias("avg_value"),
    )
    turnover = F.when(F.col("avg_value") != 0, F.col("issued_value").cast(T.DoubleType()) / F.col("avg_value").cast(T.DoubleType()))
    return per.select("whs_code", "issued_value", "avg_value", turnover.alias("turnover"))


def item_abc_classes(tables, year_end) -> DataFrame:
    """Every item's rank and class by the value issued in the year up to ``year_end``, transfers left out.

    Items in order of issued value are in class ``A`` until 80 % of the total is reached, in ``B`` until 95 %, then in
    ``C``, as are items without issues.  The item that crosses a limit still has the better class.
    """
    end = date_lit(year_end)
    issues = tables["stock_movements"].where(
        (F.col("out_qty") > 0) & (F.col("doc_date") > F.add_months(end, -12)) & (F.col("doc_date") <= end)
        & ~F.col("trans_type").eqNullSafe(TRANSFER)
    )
    issued = exact_distinct(issues, ["trans_num", "item_code", "trans_value"]).groupBy("item_code").agg(
        (-F.sum("trans_value")).cast(AMOUNT).alias("issued_value")
    )
    items = tables["item_master"].select("item_code").join(issued, "item_code", "left")
    items = items.withColumn("issued_value", zero_if_null("issued_value"))
    ranked = overall_position(items, [F.col("issued_value").desc(), F.col("item_code")], "issued_value")
    total = ranked.where(F.col("issued_value") > 0).agg(F.sum("issued_value")).first()[0]
    share = F.col("before") * 100
    abc_class = F.when(F.col("issued_value") <= 0, "C")
    for name, percent in ABC_LIMITS:
        abc_class = abc_class.when(share < F.lit((total or 0) * percent), name)
    return ranked.select("item_code", "issued_value", F.col("rank").cast("long").alias("rank"), abc_class.otherwise("C").alias("abc_class"))


def fifo_cost_layers(tables, aging_date, item_from="", item_to="", whs_from="", whs_to="") -> DataFrame:
    """True first-in-first-out costing of registered pairs at ``aging_date``.

    Receipt layers (positive ``in_qty``) are consumed oldest first, in sequence order, by
    everything that left the pair: issued quantities plus negative receipts.  Each layer
    reports what was consumed from it, what remains, its unit cost (layer value /
    quantity) and the cost of goods issued from it.  The "received before this layer"
    total is a chunked running total, so one hot pair is spread over many tasks.
    """
    scoped = scoped_movements(tables["stock_movements"], aging_date, item_from, item_to, whs_from, whs_to)
    outflow = zero_if_null("out_qty") + F.when(F.col("in_qty") < 0, -F.col("in_qty")).otherwise(F.lit(0))
    consumed_total = scoped.groupBy(*PAIR).agg(F.sum(outflow).cast(AMOUNT).alias("consumed_total"))
    pair_attrs = consumed_total.join(registered_pairs(tables["item_warehouses"]), PAIR, "left_semi")
    layers = scoped.where(F.col("in_qty") > 0).select(
        "trans_num", *PAIR, "doc_date", "in_qty", zero_if_null("trans_value").alias("layer_value")
    )
    ordered = running_total(
        layers,
        by=PAIR,
        order=[F.col("trans_num").asc()],
        chunk=[F.shiftright(F.col("trans_num"), SEQUENCE_CHUNK_BITS)],
        value="in_qty",
        out="received_before",
        include_current=False,
        range_frame=True,
        dtype=AMOUNT,
        chunk_attributes=pair_attrs,
    )
    before = F.coalesce(F.col("received_before"), F.lit(0))
    consumed = F.least(F.col("in_qty"), F.greatest(F.col("consumed_total") - before, F.lit(0))).cast(AMOUNT)
    unit_cost = F.round(F.col("layer_value") / F.col("in_qty"), 6).cast(AMOUNT)
    return ordered.select(
        "trans_num", *PAIR, "doc_date", "in_qty",
        unit_cost.alias("unit_cost"),
        consumed.alias("consumed_qty"),
        (F.col("in_qty") - consumed).cast(AMOUNT).alias("remaining_qty"),
        F.round(consumed * unit_cost, 2).cast(VALUE_2DP).alias("cost_of_issues"),
        F.round((F.col("in_qty") - consumed) * unit_cost, 2).cast(VALUE_2DP).alias("remaining_value"),
    )


def stock_aging_by_item(tables, aging_date) -> DataFrame:
    """Stock aging per item across warehouses: warehouse lines, on-hand, reported value, bucket values.

    For purchasing reviews, where an item's age matters more than where it sits.
    """
    aging = stock_aging_frame(tables, aging_date)
    return aging.groupBy("item_code").agg(
        F.max("item_name").alias("item_name"),
        F.count(F.lit(1)).alias("warehouses"),
        F.sum("on_hand").cast(T.DecimalType(21, 3)).alias("on_hand"),
        *_value_sums(),
    )
