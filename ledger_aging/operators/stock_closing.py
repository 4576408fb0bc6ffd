"""Close the stock ledger: opening balances replace the movements that no later report needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_aging.functions import date_lit, exact_distinct, join_dimension, zero_if_null
from ledger_aging.operators.stock import (
    MOVEMENT_COLUMNS,
    PAIR,
    balances_from_movements,
    busy_slots,
    deal_out,
    registered_pairs,
    remaining_quantity,
    scoped_movements,
    with_newer_quantity,
)
from ledger_aging.schemas import AMOUNT
from ledger_aging.sources.storage import stored


def first_receipts_in_stock(tables, movements: DataFrame, closing_date) -> DataFrame:
    """Per registered pair: ``first_kept``, the oldest receipt of which something is left, else the newest receipt."""
    scoped = scoped_movements(movements, closing_date)
    on_hand = balances_from_movements(scoped, tables["item_master"]).select(*PAIR, "on_hand")
    layers = with_newer_quantity(scoped, registered_pairs(tables["item_warehouses"]).join(on_hand, PAIR, "left"))
    left = remaining_quantity(F.col("in_qty"), F.col("newer_qty"), F.col("on_hand")) != 0
    return layers.groupBy(*PAIR).agg(
        F.coalesce(F.min(F.when(left, F.col("trans_num"))), F.max("trans_num")).alias("first_kept")
    )


def closed_stock_ledger(tables, closing_date) -> DataFrame:
    """The stock ledger with its used-up history up to ``closing_date`` folded into one opening row per item and warehouse.

    Movements dated and entered by the closing date are old; all others stay.  Of the old ones, receipts
    stay from the oldest that is still in stock on.  The rest of a pair becomes one row with ``opening`` true, whose
    ``out_qty`` is what left the pair net of what came in, so it may be negative.  Stock aging at any later date is unchanged if
    quantities are never negative, have at most 3 decimals, and no movement was entered before its date.
    """
    end = date_lit(closing_date)
    ledger = tables["stock_movements"]
    old = (F.col("doc_date") <= end) & (F.to_date("create_ts") <= end)
    # Counted and then joined: written once, so that the count does not run the receipts twice.
    first = stored(first_receipts_in_stock(tables, ledger.where(old), closing_date), "first-receipts")
    columns = [*MOVEMENT_COLUMNS, "create_ts"]
    busy, tasks = busy_slots(ledger)
    # Dealt out by pair, the ledger needs no further shuffle.  Busy pairs would be too much for one task.
    # A task groups its movements twice, so it gets half as many as in other steps.
    moves = exact_distinct(ledger if busy else deal_out(ledger.select(*columns), 2 * tasks, *PAIR), columns)
    marked = join_dimension(moves, first, PAIR, "left", spread=["trans_num"] if busy else [])
    in_stock = (zero_if_null("in_qty") != 0) & (F.col("trans_num") >= F.col("first_kept"))
    marked = marked.withColumn("stays", ~old | F.coalesce(in_stock, F.lit(False))).where(F.col("stays").isNotNull())

    # A movement that stays is a group of its own; all others of a pair are one group.  So one pass gives both.
    own = {f"own_{c}": F.when(F.col("stays"), F.col(c)) for c in columns if c not in PAIR}
    groups = marked.groupBy(*PAIR, "stays", *[value.alias(name) for name, value in own.items()]).agg(
        F.min("trans_num").alias("trans_num"),
        F.sum(zero_if_null("out_qty") - zero_if_null("in_qty")).cast(AMOUNT).alias("net_out"),
        F.sum(zero_if_null("trans_value")).cast(AMOUNT).alias("net_value"),
        F.max("create_ts").alias("create_ts"),
    )

    def either(name: str, opening: Column) -> Column:
        return F.when(F.col("stays"), F.col(f"own_{name}")).otherwise(opening).alias(name)

    return groups.select(
        "trans_num", *PAIR, either("doc_date", end), either("in_qty", F.lit(0).cast(AMOUNT)), either("out_qty", F.col("net_out")),
        either("trans_value", F.col("net_value")), "create_ts", (~F.col("stays")).alias("opening"),
    )
