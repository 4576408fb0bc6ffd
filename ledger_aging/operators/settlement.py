"""What customers owed at past dates, and how they pay, rebuilt from the reconciliations.

The ledger stores today's open balances only.  A line's balance at an earlier date is its
booked amount plus everything reconciled against it by then.  ``open_amounts`` works this out
for any number of dates with one sum per date, so reports over many months read the ledger
and the reconciliations once.  Both are dealt out by ledger line, which no customer can make
uneven.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_aging.functions import as_date, date_lit, days_between, join_dimension, zero_if_null
from ledger_aging.operators.receivables import LOCAL_BUCKET_NAMES, RANGE_BUCKETS, STATEMENT_CAPTIONS, signed_amount
from ledger_aging.operators.stock import month_ends
from ledger_aging.schemas import AMOUNT
from ledger_aging.sources.storage import stored

INVOICE = 13
#: Aging buckets, youngest first.
BUCKETS = ("current", *LOCAL_BUCKET_NAMES[1:])
#: Months of past behaviour behind a provision, and how many months ahead it looks.
PROVISION_MONTHS = 12

LINE_KEY = ["trans_id", "line_id"]


def aging_bucket(due_date: Column, at: Column) -> Column:
    """Name of the bucket an item is in at a date; NULL without a due date."""
    days = days_between(due_date, at)
    bucket = F.when(days.isNull(), F.lit(None))
    for name, (_, high) in zip(BUCKETS, RANGE_BUCKETS, strict=True):
        bucket = bucket.otherwise(F.lit(name)) if high is None else bucket.when(days <= high, name)
    return bucket


def customer_lines(tables, to_date, trans_types: Sequence[int] = ()) -> DataFrame:
    """Distinct ledger lines of customers posted by ``to_date``, dealt out by line key."""
    lines = tables["journal_lines"].where(F.col("ref_date") <= date_lit(to_date))
    if trans_types:
        lines = lines.where(F.col("trans_type").isin(*trans_types))
    lines = lines.select(
        *LINE_KEY, F.col("short_name").alias("card_code"), "trans_type", "ref_date", "due_date",
        (zero_if_null("debit") - zero_if_null("credit")).alias("booked"),
    )
    customers = tables["partners"].where(F.col("card_type") == "C").select("card_code")
    return join_dimension(lines, customers, ["card_code"], "left_semi", spread=LINE_KEY).repartition(*LINE_KEY).distinct()


def settlements(tables, dates: Sequence[dt.date]) -> DataFrame:
    """Per ledger line, the amount reconciled by each date (``settled``) and the latest reconciliation by the last.

    Cancelled reconciliations, those of type 7 and those without a date never count.
    """
    headers = tables["reconciliations"].where(
        (F.col("canceled") != "Y") & (F.col("recon_type") != 7) & (F.col("recon_date") <= date_lit(max(dates)))
    ).select("recon_num", "recon_date")
    lines = tables["reconciliation_lines"].select(
        "recon_num", "line_seq", "trans_id", F.col("trans_row_id").alias("line_id"), "is_credit", "recon_sum"
    )
    valid = lines.join(headers, "recon_num").repartition(*LINE_KEY).distinct()
    amount = signed_amount("recon_sum")
    by_date = [zero_if_null(F.sum(F.when(F.col("recon_date") <= date_lit(d), amount)).cast(AMOUNT)) for d in dates]
    return valid.groupBy(*LINE_KEY).agg(F.array(*by_date).alias("settled"), F.max("recon_date").alias("paid_date"))


def open_amounts(tables, dates: Sequence[dt.date | str], trans_types: Sequence[int] = ()) -> DataFrame:
    """Customer lines posted by the last date, with their balance at each of ``dates`` (array ``open``)."""
    days = [as_date(d) for d in dates]
    lines = customer_lines(tables, max(days), trans_types).join(settlements(tables, days), LINE_KEY, "left")
    settled = F.coalesce("settled", F.array_repeat(F.lit(0).cast(AMOUNT), len(days)))
    return lines.withColumn("open", F.transform(settled, lambda s: (F.col("booked") + s).cast(AMOUNT))).drop("booked", "settled")


def receivables_as_of(tables, to_date) -> DataFrame:
    """Customer ledger lines that were open at ``to_date``, with their balance and aging bucket then.

    Only what was reconciled by that date counts; stored balances and match flags are today's and play no part.
    """
    lines = open_amounts(tables, [to_date]).withColumn("open_amt", F.get("open", F.lit(0)))
    return lines.where(F.col("open_amt") != 0).select(
        *LINE_KEY, "card_code", "trans_type", "ref_date", "due_date", "open_amt",
        aging_bucket(F.col("due_date"), date_lit(to_date)).alias("bucket"),
    )


def invoice_states(tables, to_date) -> DataFrame:
    """Every customer invoice posted by ``to_date``: its balance then, and the date of its latest reconciliation."""
    invoices = open_amounts(tables, [to_date], [INVOICE])
    return invoices.select("card_code", "ref_date", "due_date", "paid_date", F.get("open", F.lit(0)).alias("open_amt"))


def _payment_history(invoices: DataFrame) -> DataFrame:
    paid = invoices.where((F.col("open_amt") == 0) & F.col("paid_date").isNotNull())
    late = days_between(F.col("due_date"), F.col("paid_date"))
    return paid.groupBy("card_code").agg(
        F.count("*").alias("invoices"),
        F.avg(days_between(F.col("ref_date"), F.col("paid_date"))).alias("avg_days_to_pay"),
        F.avg(late).alias("avg_days_late"),
        F.avg((late > 0).cast("int")).alias("late_share"),
        F.sum(late).alias("days_late"),
        F.count(late).alias("due_invoices"),
    )


def customer_payment_history(tables, to_date) -> DataFrame:
    """How long each customer takes to pay, over the invoices settled in full by ``to_date``.

    Every invoice weighs the same.  Invoices without a due date count for ``avg_days_to_pay`` only;
    early payment is negative lateness.  Customers without a settled invoice have no row.
    """
    return _payment_history(invoice_states(tables, to_date)).drop("days_late", "due_invoices")


def cash_receipts_forecast(tables, to_date) -> DataFrame:
    """Open invoices by the week in which their customers are likely to pay them.

    An invoice is expected as many days after its due date as its customer has paid late on average
    (all customers' average for one without a history).  What should have come before ``to_date`` is in the
    row without a week.  The amounts add up to all open invoices that have a due date.
    """
    invoices = stored(invoice_states(tables, to_date), "invoice-states")
    history = stored(_payment_history(invoices).where("due_invoices > 0"), "payment-history")
    usual = history.agg(F.sum("days_late") / F.sum("due_invoices")).first()[0] or 0.0
    items = invoices.where((F.col("open_amt") > 0) & F.col("due_date").isNotNull()).select("card_code", "ref_date", "due_date", "open_amt")
    items = join_dimension(items, history.select("card_code", "avg_days_late"), ["card_code"], "left", spread=["ref_date", "due_date", "open_amt"])
    delay = F.round(F.coalesce("avg_days_late", F.lit(usual))).cast("int")
    expected = F.date_add("due_date", delay)
    week = F.when(expected >= date_lit(to_date), F.trunc(expected, "week"))
    per_customer = items.groupBy(week.alias("week_start"), "card_code").agg(F.count("*").alias("items"), F.sum("open_amt").alias("amount"))
    return per_customer.groupBy("week_start").agg(
        F.count("*").alias("customers"), F.sum("items").alias("items"), F.sum("amount").cast(AMOUNT).alias("amount")
    )


def bucket_moves(tables, dates: Sequence[dt.date]) -> DataFrame:
    """Open invoices at each date by their bucket then and at the next date: ``at``, ``from_bucket``, ``to_bucket``, ``items``, ``amount``.

    ``to_bucket`` is ``settled`` for what is no longer owed, and NULL at the last date.  ``amount`` is what was open at ``at``.
    """
    invoices = open_amounts(tables, dates, [INVOICE]).where(F.col("due_date").isNotNull())
    moves = []
    for i, day in enumerate(dates):
        after = F.lit(None).cast("string")
        if i + 1 < len(dates):
            after = F.when(F.get("open", F.lit(i + 1)) > 0, aging_bucket(F.col("due_date"), date_lit(dates[i + 1]))).otherwise("settled")
        amount = F.get("open", F.lit(i))
        move = F.struct(date_lit(day).alias("at"), aging_bucket(F.col("due_date"), date_lit(day)).alias("from_bucket"), after.alias("to_bucket"), amount.alias("amount"))
        moves.append(F.when((F.col("ref_date") <= date_lit(day)) & (amount > 0), move))
    # Only the dates at which an invoice was open give rows.
    found = invoices.select(F.explode(F.array_compact(F.array(*moves))).alias("move")).select("move.*")
    return found.groupBy("at", "from_bucket", "to_bucket").agg(F.count("*").alias("items"), F.sum("amount").cast(AMOUNT).alias("amount"))


def _with_month_before(ends: list[dt.date]) -> list[dt.date]:
    return [ends[0].replace(day=1) - dt.timedelta(days=1), *ends]


def receivables_roll_rates(tables, from_month, to_month) -> DataFrame:
    """Share of the open invoices of each bucket that was settled or grew older, for every month of the range.

    Amounts are those open at the end of the month before, also for invoices settled in part.  The rates of one
    month and bucket add up to 1.  A range that ends before it starts gives no rows.
    """
    ends = month_ends(from_month, to_month)
    # An empty range still names one month, whose rows are then left out.
    dates = _with_month_before(ends or month_ends(from_month, from_month))
    moves = bucket_moves(tables, dates).where(F.col("to_bucket").isNotNull() & F.lit(bool(ends)))
    whole = F.sum(F.col("amount").cast("double")).over(Window.partitionBy("at", "from_bucket"))
    return moves.select(
        F.last_day(F.date_add("at", 1)).alias("month_end"), "from_bucket", "to_bucket", "items", "amount",
        (F.col("amount").cast("double") / whole).alias("rate"),
    )


def loss_rates(amounts: dict[tuple[str, str], float], months: int = PROVISION_MONTHS) -> dict[str, float]:
    """Share of each bucket's amount that is still owed after ``months``, if it keeps moving as ``amounts`` did.

    ``amounts`` maps (from bucket, to bucket) to what moved.  A bucket without any keeps all it has.
    """
    owed = dict.fromkeys(BUCKETS, 1.0) | {"settled": 0.0}
    whole = {b: sum(a for (start, _), a in amounts.items() if start == b) for b in BUCKETS}
    for _ in range(months):
        owed |= {b: sum(a / whole[b] * owed[to] for (start, to), a in amounts.items() if start == b) for b in BUCKETS if whole[b]}
    return {b: min(owed[b], 1.0) for b in BUCKETS}


def bad_debt_provision(tables, month_end) -> DataFrame:
    """Open invoices per aging bucket at a month's end, and the part of them that is unlikely to be paid.

    The loss rates follow from how invoices moved between buckets in the twelve months up to ``month_end``,
    applied for twelve months ahead.  Always six rows.  The ledger is read once; only sums per bucket reach the driver.
    """
    end = as_date(month_end)
    first = end.replace(year=end.year - 1, day=1) + dt.timedelta(days=31)
    rows = bucket_moves(tables, _with_month_before(month_ends(first, end))).collect()
    moved: dict[tuple[str, str], float] = {}
    for r in rows:
        if r.to_bucket is not None:
            moved[r.from_bucket, r.to_bucket] = moved.get((r.from_bucket, r.to_bucket), 0) + r.amount
    rates = loss_rates({k: float(v) for k, v in moved.items()})
    held = {r.from_bucket: r for r in rows if r.to_bucket is None}
    out = []
    for bucket, caption in zip(BUCKETS, STATEMENT_CAPTIONS, strict=True):
        items, amount = (held[bucket]["items"], held[bucket]["amount"]) if bucket in held else (0, Decimal(0))
        out.append((bucket, caption, items, amount, rates[bucket], float(amount) * rates[bucket]))
    spark = tables["journal_lines"].sparkSession
    return spark.createDataFrame(out, "bucket string, caption string, items long, open_amt decimal(21,6), loss_rate double, provision double")
