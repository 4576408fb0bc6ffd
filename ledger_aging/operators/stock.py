"""Stock aging: on-hand stock attributed to its newest receipts, aged and valued.

The report works on one ledger, ``stock_movements``, at a cut-off date D:

1. ``on_hand_balance``: net quantity and ledger value per item and warehouse, with an
   average cost rounded up to 4 places.
2. ``receipt_layers``: every receipt (any non-zero ``in_qty``, negative included) with
   the quantity received later in sequence (``newer_qty``).  Newness is the posting
   sequence ``trans_num``, not the business date.
3. ``fifo_remaining_quantity``: on-hand quantity attributed to the newest receipts.
4. ``bucket_quantities`` / ``stock_aging``: remaining quantity by age ``D - doc_date``
   in six buckets, valued at the average cost, with the rounding residual moved into
   the oldest valued bucket.

Every step is a built-in DataFrame operation.  The ledger is de-duplicated once (a hash
aggregate with map-side combining), balances are a partial/final aggregate, and the
"received later" total is a running total split by sequence chunks so one hot
item/warehouse pair never lands whole in one task.  Dimension tables are joined only
after aggregation, at one row per pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_aging.functions import (
    as_date,
    broadcast_if_small,
    bucket_amounts,
    ceiling_price,
    date_lit,
    days_between,
    exact_distinct,
    in_code_range,
    round_half_away,
    running_totals,
    truncate_decimal,
    zero_if_null,
)
from ledger_aging.schemas import AMOUNT, ON_HAND, PRICE, VALUE_2DP

# Receipt age buckets in days (inclusive), newest first, and their report captions.
STOCK_AGE_BOUNDS = ((None, 30), (31, 60), (61, 90), (91, 120), (121, 365), (366, None))
STOCK_CAPTIONS = ("<= 30 Days", "31-60 Days", "61-90 Days", "91-120 Days", "120-365 Days", "Above 365 Days")

# Receipts of busy pairs are chunked by trans_num >> SEQUENCE_CHUNK_BITS: one chunk of one pair then
# holds at most 2**20 distinct receipts, however many the pair has in total.
SEQUENCE_CHUNK_BITS = 20
# Busy pairs are told by the movements of all pairs that share one of so many hash values.
PAIR_SLOTS = 4096

# Movements that one task de-duplicates, sorts and sums up at once; a longer ledger is cut into more tasks.
ROWS_PER_TASK = 500_000

PAIR = ["item_code", "whs_code"]
MOVEMENT_COLUMNS = ["trans_num", "item_code", "whs_code", "doc_date", "in_qty", "out_qty", "trans_value"]


def scoped_movements(
    movements: DataFrame,
    aging_date,
    item_from: str | None = "",
    item_to: str | None = "",
    whs_from: str | None = "",
    whs_to: str | None = "",
) -> DataFrame:
    """Distinct ledger rows dated on or before ``aging_date`` within the code bounds.

    ``''`` leaves a bound open and None matches nothing.  The filters reach the Parquet
    scan; exact repeats are kept once.  Rows are partitioned by item, warehouse and
    ``chunk``, which running totals over the pair reuse.  Only pairs with more movements than one task
    should hold are cut into chunks of the posting sequence; all others are one chunk, 0.  The number of
    partitions follows the length of the ledger, so that the memory of a task stays bounded.
    """
    return _scoped_in_tasks(movements, aging_date, item_from, item_to, whs_from, whs_to)[0]


def _scoped_in_tasks(movements: DataFrame, aging_date, item_from="", item_to="", whs_from="", whs_to="") -> tuple[DataFrame, int]:
    """``scoped_movements`` and its number of partitions, 0 for a ledger that Spark may divide as it likes."""
    # Rows without an item or warehouse code can never be placed in a report; stating that
    # here keeps every consumer of the de-duplicated ledger on one identical plan, so the
    # de-duplicating shuffle runs once and is reused.
    cond = (
        (F.col("doc_date") <= date_lit(aging_date))
        & F.col("trans_num").isNotNull()
        & F.col("item_code").isNotNull()
        & F.col("whs_code").isNotNull()
        & in_code_range("item_code", item_from, item_to)
        & in_code_range("whs_code", whs_from, whs_to)
    )
    placed = movements.where(cond)
    busy, tasks = busy_slots(placed)
    # The list of slots is never empty, as -1 is no slot.  A chunk that can't be NULL is never tested for it, so that
    # every reader of the de-duplicated ledger has the same plan.
    in_busy_pair = _slot().isin([-1, *busy])
    chunk = F.coalesce(F.when(in_busy_pair, F.shiftright("trans_num", SEQUENCE_CHUNK_BITS)), F.lit(0))
    placed = placed.select(*MOVEMENT_COLUMNS, chunk.alias("chunk"))
    return deal_out(placed, tasks, *PAIR, "chunk").distinct(), tasks


def _slot() -> Column:
    return F.pmod(F.xxhash64(*PAIR), F.lit(PAIR_SLOTS))


def busy_slots(movements: DataFrame) -> tuple[list[int], int]:
    """Hash values of the pairs with more movements than one task should hold, and the number of tasks for ``movements``.

    The number is 0 for a ledger that Spark may divide as it likes.
    """
    sizes = movements.groupBy(_slot().alias("slot")).agg(F.count("*").alias("n")).collect()  # at most PAIR_SLOTS rows
    tasks = sum(r["n"] for r in sizes) // ROWS_PER_TASK
    if tasks:
        tasks = max(tasks, movements.sparkSession.sparkContext.defaultParallelism)
    return [r["slot"] for r in sizes if r["n"] > ROWS_PER_TASK], tasks


def deal_out(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` in partitions by ``keys``, as many as ``tasks`` says; 0 leaves the number to Spark.

    A fixed number is for long ledgers: Spark would merge partitions by their packed size, which says little about memory.
    """
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def balance_columns(quantity: Column, value: Column) -> dict[str, Column]:
    """On-hand quantity, ledger value and average cost from a pair's net sums."""
    on_hand, amount = truncate_decimal(quantity, 3, ON_HAND), value.cast(AMOUNT)
    return {"on_hand": on_hand, "trans_value": amount, "avg_price": ceiling_price(amount, on_hand, PRICE)}


def balances_from_movements(
    scoped: DataFrame, item_master: DataFrame, extra: dict[str, Column] | None = None
) -> DataFrame:
    """Per item and warehouse: on-hand quantity, ledger value and average cost.

    Rows with a non-zero net quantity or value are kept, for items known to
    ``item_master``; unknown warehouses stay.  The item check runs after the
    aggregate, on one row per pair.  ``extra`` adds more per-pair aggregates
    (name -> aggregate expression) computed in the same pass.
    """
    extra = extra or {}
    sums = scoped.groupBy(*PAIR).agg(
        F.sum(zero_if_null("in_qty") - zero_if_null("out_qty")).alias("_q"),
        F.sum(zero_if_null("trans_value")).alias("_v"),
        *[agg.alias(name) for name, agg in extra.items()],
    )
    kept = sums.where((F.col("_q") != 0) | (F.col("_v") != 0)).join(
        broadcast_if_small(item_master.select("item_code")), "item_code", "left_semi"
    )
    columns = balance_columns(F.col("_q"), F.col("_v"))
    return kept.select(*PAIR, *[c.alias(name) for name, c in columns.items()], *extra.keys())


def on_hand_balance(
    tables, aging_date, item_from="", item_to="", whs_from="", whs_to=""
) -> DataFrame:
    """Net on-hand quantity, ledger value and rounded-up average cost per item and warehouse.

    ``on_hand`` is the net quantity truncated toward zero to 3 places; ``avg_price`` is
    value / on_hand rounded half away to 16 places then up to 4 places, 0 when on_hand is 0.
    """
    scoped = scoped_movements(tables["stock_movements"], aging_date, item_from, item_to, whs_from, whs_to)
    return balances_from_movements(scoped, tables["item_master"])


def registered_pairs(item_warehouses: DataFrame) -> DataFrame:
    return broadcast_if_small(item_warehouses.select(*PAIR)).distinct()


def with_newer_quantity(
    scoped: DataFrame,
    pair_attributes: DataFrame,
    cutoffs=None,
    tasks: int = 0,
    pair_sums: dict[str, Column] | None = None,
    pair_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """Receipts of ``scoped`` with ``newer_qty``: the pair's receipts with a strictly greater ``trans_num``.

    NULL for the newest receipt; receipts sharing a ``trans_num`` never count each other.
    Pairs missing from ``pair_attributes`` drop; its other columns are carried along.
    With ``cutoffs`` there is one such total per date, ``newer_qty0`` and so on, over the receipts dated by then.
    ``tasks`` is the number of partitions for the totals of the pairs; 0 leaves it to Spark.
    ``pair_sums`` (name -> expression) are summed over all movements of the pair, issues too, in the pass that the totals take.
    ``pair_columns`` are made from these sums once per pair and carried along in their place.

    The running total runs over every distinct movement, issues adding NULL, and the
    receipts are selected afterwards: the de-duplicated ledger then feeds this total and
    the balances unchanged, so Spark shuffles it once and reuses that exchange.
    """
    is_receipt = zero_if_null("in_qty") != 0
    values = {"newer_qty": F.when(is_receipt, F.col("in_qty"))}
    if cutoffs is not None:
        values = {f"newer_qty{i}": F.when(is_receipt & (F.col("doc_date") <= F.lit(d)), F.col("in_qty")) for i, d in enumerate(cutoffs)}
    amounts = ["in_qty", "out_qty", "trans_value"] if pair_sums else ["in_qty"]
    totals = running_totals(
        scoped.select("trans_num", "item_code", "whs_code", "doc_date", *amounts, "chunk"),
        by=PAIR,
        order=[F.col("trans_num").desc()],
        chunk=[F.col("chunk")],
        values=values,
        include_current=False,
        range_frame=True,
        descending=True,
        dtype=AMOUNT,
        chunk_attributes=pair_attributes,
        group_totals=pair_sums,
        group_columns=pair_columns,
        null_groups=False,
        tasks=tasks,
    )
    return totals.where(is_receipt).drop("chunk", *amounts[1:])


def receipt_layers(
    tables, aging_date, item_from="", item_to="", whs_from="", whs_to=""
) -> DataFrame:
    """Receipts of registered item/warehouse pairs with the quantity received later in sequence."""
    scoped = scoped_movements(tables["stock_movements"], aging_date, item_from, item_to, whs_from, whs_to)
    layers = with_newer_quantity(scoped, registered_pairs(tables["item_warehouses"]))
    return layers.select("trans_num", "item_code", "whs_code", "doc_date", "in_qty", "newer_qty")


def remaining_quantity(in_qty: Column, newer: Column, on_hand: Column) -> Column:
    """Quantity of a receipt still on hand when the newest receipts are consumed last.

    ``in_qty`` when ``in_qty + newer <= on_hand``; otherwise ``on_hand - newer`` when that
    is positive, else 0.  Not a clamp: a negative receipt keeps its negative quantity.
    """
    n = F.coalesce(newer, F.lit(0).cast(AMOUNT))
    return (
        F.when(in_qty + n <= on_hand, in_qty)
        .when(on_hand - n > 0, on_hand - n)
        .otherwise(F.lit(0))
        .cast(AMOUNT)
    )


def fifo_layers(scoped: DataFrame, item_master: DataFrame, item_warehouses: DataFrame) -> DataFrame:
    """Receipts of registered pairs that have a balance, with on_hand, avg_price and remaining."""
    balances = balances_from_movements(scoped, item_master)
    pair_attrs = balances.join(registered_pairs(item_warehouses), PAIR, "left_semi").select(
        *PAIR, "on_hand", "avg_price", F.col("trans_value").alias("ledger_value")
    )
    layers = with_newer_quantity(scoped, pair_attrs)
    return layers.withColumn(
        "remaining", remaining_quantity(F.col("in_qty"), F.col("newer_qty"), F.col("on_hand"))
    )


def fifo_remaining_quantity(
    tables, aging_date, item_from="", item_to="", whs_from="", whs_to=""
) -> DataFrame:
    """Each receipt's share of its pair's on-hand quantity, newest receipts first."""
    scoped = scoped_movements(tables["stock_movements"], aging_date, item_from, item_to, whs_from, whs_to)
    layers = fifo_layers(scoped, tables["item_master"], tables["item_warehouses"])
    return layers.select(
        "trans_num", "item_code", "whs_code", "doc_date", "on_hand", "avg_price", "remaining"
    )


def _age_buckets(layers: DataFrame, aging_date, prefix: str) -> list[Column]:
    cutoff = aging_date if isinstance(aging_date, Column) else date_lit(aging_date)
    age = days_between(F.col("doc_date"), cutoff)
    names = [f"{prefix}{i}" for i in range(1, 7)]
    return [
        F.sum(c).cast(AMOUNT).alias(n)
        for c, n in zip(bucket_amounts(age, F.col("remaining"), STOCK_AGE_BOUNDS, names), names)
    ]


def bucket_quantities(
    tables, aging_date, item_from="", item_to="", whs_from="", whs_to=""
) -> DataFrame:
    """Remaining receipt quantities pivoted into six age buckets per item, warehouse and date."""
    scoped = scoped_movements(tables["stock_movements"], aging_date, item_from, item_to, whs_from, whs_to)
    layers = fifo_layers(scoped, tables["item_master"], tables["item_warehouses"])
    out = layers.groupBy(*PAIR, "doc_date").agg(*_age_buckets(layers, aging_date, "qty"))
    total = sum((F.col(f"qty{i}") for i in range(2, 7)), F.col("qty1")).cast(AMOUNT)
    return out.withColumn("total", total)


def allocate_residual(values: list[Column], total: Column) -> list[Column]:
    """Make bucket values add up to the reported total.

    When ``total`` differs from buckets 1-5, the oldest bucket with a non-zero value gains
    ``total - (v1 + ... + v6)``; every test reads the values before the change.  A row
    whose residual sits in bucket 6 alone (total equals buckets 1-5) stays unbalanced.
    """
    first_five = values[0] + values[1] + values[2] + values[3] + values[4]
    residual = total - (first_five + values[5])
    needs = total != first_five
    out = []
    for i, v in enumerate(values):
        older_zero = F.lit(True)
        for older in values[i + 1:]:
            older_zero = older_zero & (older == 0)
        target = needs & (v != 0) & older_zero
        out.append(F.when(target, v + residual).otherwise(v).cast(VALUE_2DP))
    return out


def valued_pairs(layers: DataFrame, cutoff, keys=PAIR) -> DataFrame:
    """Bucket quantities per pair valued at the average cost, with the residual allocated."""
    per_pair = layers.groupBy(*keys, "on_hand", "avg_price", "ledger_value").agg(
        *_age_buckets(layers, cutoff, "age_qty")
    )
    price = F.col("avg_price")
    reported = truncate_decimal(price * F.col("on_hand"), 2, VALUE_2DP)
    raw_values = [round_half_away(F.col(f"age_qty{i}") * price, 2, VALUE_2DP) for i in range(1, 7)]
    valued = per_pair.withColumn("trans_value", reported).withColumns(
        {f"_v{i}": v for i, v in enumerate(raw_values, start=1)}
    )
    balanced = allocate_residual([F.col(f"_v{i}") for i in range(1, 7)], F.col("trans_value"))
    return valued.withColumns({f"age_value{i}": v for i, v in enumerate(balanced, start=1)}).drop(
        *[f"_v{i}" for i in range(1, 7)]
    )


def stock_aging_frame(
    tables, aging_date, item_from="", item_to="", whs_from="", whs_to=""
) -> DataFrame:
    """The stock aging rows plus the pair's ledger value, for reports built on top of it."""
    scoped = scoped_movements(tables["stock_movements"], aging_date, item_from, item_to, whs_from, whs_to)
    layers = fifo_layers(scoped, tables["item_master"], tables["item_warehouses"])
    valued = valued_pairs(layers, aging_date)

    items = broadcast_if_small(tables["item_master"].select("item_code", "item_name", "uom", "item_group_code"))
    warehouses = tables["warehouses"].select("whs_code", "whs_name")
    groups = tables["item_groups"].select("item_group_code", "item_group_name")
    named = (
        valued.join(items, "item_code", "inner")
        .join(warehouses, "whs_code", "left")
        .join(groups, "item_group_code", "left")
    )
    return named.withColumn("aging_date", date_lit(aging_date))


def aging_at_cutoffs(tables, cutoffs) -> DataFrame:
    """Valued stock aging pairs at several cut-off dates in one pass, keyed by ``cutoff``.

    The ledger is read and de-duplicated once, up to the last cut-off.  Balances and "received later" totals have one
    conditional sum per date, all in the same pass, so no movement is copied; only receipts still in stock at a date go on
    from there, and the newest receipt of each pair, which keeps pairs without stock in the report.
    The rows equal those of ``stock_aging`` at each cut-off (without the names).

    With a long ledger the pairs are many too, and small when packed.  They are then dealt out to as many tasks
    as the ledger at every step, for Spark would merge them to a few tasks that need much memory.
    """
    dates = sorted({as_date(c) for c in cutoffs})
    scoped, tasks = _scoped_in_tasks(tables["stock_movements"], dates[-1])
    amounts = {"quantity": zero_if_null("in_qty") - zero_if_null("out_qty"), "value": zero_if_null("trans_value")}
    sums = {
        f"{name}{i}": F.when(F.col("doc_date") <= F.lit(d), amount) for i, d in enumerate(dates) for name, amount in amounts.items()
    }
    items = broadcast_if_small(tables["item_master"].select("item_code"))
    known = registered_pairs(tables["item_warehouses"].join(items, "item_code", "left_semi"))

    def balance(i: int) -> Column:
        quantity, value = F.col(f"quantity{i}"), F.col(f"value{i}")
        columns = [c.alias(name) for name, c in balance_columns(quantity, value).items()]
        return F.when((quantity != 0) | (value != 0), F.struct(*columns))

    balances = {f"balance{i}": balance(i) for i in range(len(dates))}
    layers = with_newer_quantity(scoped, known, dates, tasks, sums, balances)
    layers = layers.where(F.coalesce(*balances).isNotNull())

    def at(i: int, date: dt.date) -> Column:
        at_date, newer = F.col(f"balance{i}"), F.col(f"newer_qty{i}")
        remaining = remaining_quantity(F.col("in_qty"), newer, at_date.on_hand)
        present = (F.col("doc_date") <= F.lit(date)) & at_date.isNotNull() & (newer.isNull() | (remaining != 0))
        return F.when(present, F.struct(
            F.lit(date).alias("cutoff"), at_date.on_hand.alias("on_hand"), at_date.avg_price.alias("avg_price"),
            at_date.trans_value.alias("ledger_value"), remaining.alias("remaining"),
        ))

    held = F.array_compact(F.array(*[at(i, d) for i, d in enumerate(dates)]))
    held = layers.select(*PAIR, "doc_date", F.explode(held).alias("held")).select(*PAIR, "doc_date", "held.*")
    if tasks:
        held = deal_out(held, tasks * len(dates), *PAIR, "cutoff")
    return valued_pairs(held, F.col("cutoff"), [*PAIR, "cutoff"])


STOCK_AGING_COLUMNS = [
    "item_code", "whs_code", "item_name", "uom", "whs_name", "item_group_name",
    "on_hand", "avg_price", "trans_value",
    *[f"age_qty{i}" for i in range(1, 7)],
    *[f"age_value{i}" for i in range(1, 7)],
    "aging_date",
]


def stock_aging(
    tables, aging_date, item_from="", item_to="", whs_from="", whs_to=""
) -> DataFrame:
    """Stock aging report: one row per item and warehouse with receipts and a balance.

    On-hand quantity is attributed to the newest receipts and aged ``aging_date -
    doc_date`` into <= 30, 31-60, 61-90, 91-120, 121-365 and > 365 days.  Every bucket
    is valued at the pair's rounded-up average cost; the reported value (average cost x
    on hand, truncated to cents) replaces the ledger value, and the rounding residual
    goes to the oldest valued bucket.
    """
    return stock_aging_frame(tables, aging_date, item_from, item_to, whs_from, whs_to).select(
        *STOCK_AGING_COLUMNS
    )


def with_stock_captions(report: DataFrame, captions=STOCK_CAPTIONS) -> DataFrame:
    """Add the bucket captions ``header1..6`` that a printed report shows."""
    return report.withColumns({f"header{i}": F.lit(c) for i, c in enumerate(captions, start=1)})


def month_ends(from_month, to_month) -> list[dt.date]:
    """Last days of the months from ``from_month`` to ``to_month`` inclusive."""
    start, stop = as_date(from_month).replace(day=1), as_date(to_month).replace(day=1)
    out = []
    while start <= stop:
        nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append(nxt - dt.timedelta(days=1))
        start = nxt
    return out
