"""Recompute what stock issues cost at moving average, in the order of their business dates.

Each movement turns the average cost ``c`` into ``keep * c + add``; an issue leaves it as it is.  Such steps
can be joined into one of the same form, so the ledger is cut into even ranges of its order, wherever
a pair begins or ends.  Every range joins its own steps, and the cost at which each one begins follows from
the ranges before it.  A pair with most of the ledger is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_aging.functions import running_total, zero_if_null
from ledger_aging.operators.stock import PAIR, SEQUENCE_CHUNK_BITS, scoped_movements
from ledger_aging.schemas import AMOUNT
from ledger_aging.sources.storage import stored

_STEPS = "range int, trans_num long, item_code string, whs_code string, doc_date date, q decimal(21,6), v decimal(21,6), keep double, add double"


def recost_stock_issues(tables, aging_date) -> DataFrame:
    """Every movement that lowers stock up to ``aging_date``: its quantity, booked cost, and cost at moving average.

    Receipts are averaged with the stock at hand, or set the cost anew if there is none.  A value posted without
    quantity is spread over the stock at hand.  ``new_cost`` is NULL before a pair's first receipt.
    """
    moves = scoped_movements(tables["stock_movements"], aging_date).select(
        "trans_num", *PAIR, "doc_date",
        (zero_if_null("in_qty") - zero_if_null("out_qty")).cast(AMOUNT).alias("q"),
        zero_if_null("trans_value").cast(AMOUNT).alias("v"),
    )
    moves = running_total(
        moves,
        by=PAIR,
        order=[F.col("doc_date"), F.col("trans_num")],
        chunk=[F.col("doc_date"), F.shiftright("trans_num", SEQUENCE_CHUNK_BITS)],
        value="q",
        out="stock",
        include_current=False,
        null_groups=False,
    )
    q, v, stock = (F.col(c).cast("double") for c in ("q", "v", "stock"))
    stocked = F.coalesce(F.col("stock") > 0, F.lit(False))
    total = (F.col("stock") + F.col("q")).cast("double")
    keep = F.when(F.col("q") > 0, F.when(stocked, stock / total).otherwise(0.0)).otherwise(1.0)
    add = F.when(F.col("q") > 0, v / F.when(stocked, total).otherwise(q)).when((F.col("q") == 0) & stocked, v / stock).otherwise(0.0)
    order = [*PAIR, "doc_date", "trans_num"]
    steps = moves.select(*order, "q", "v", keep.alias("keep"), add.alias("add")).repartitionByRange(*order).sortWithinPartitions(*order)
    steps = steps.select(F.spark_partition_id().alias("range"), "trans_num", *PAIR, "doc_date", "q", "v", "keep", "add")
    joined = stored(steps.mapInArrow(_joined_steps, _STEPS), "issue-costs")

    costs = joined.where("trans_num is not null").join(F.broadcast(_costs_at_start(joined)), ["range", *PAIR], "left")
    cost = F.when(F.col("keep") == 0, F.col("add")).otherwise(F.col("keep") * F.col("cost") + F.col("add"))
    issued = (-F.col("q")).cast(AMOUNT)
    return costs.select(
        "trans_num", *PAIR, "doc_date", issued.alias("issued_qty"), (-F.col("v")).cast(AMOUNT).alias("booked_cost"),
        (issued.cast("double") * cost).alias("new_cost"),
    )


def _joined_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The issues of one range with all steps of their pair up to them joined, and a last row without ``trans_num`` for its last pair."""
    pair, keep, add, last = None, 1.0, 0.0, None
    for batch in batches:
        keeps, adds = [], []
        for item, whs, k, a in zip(*(batch[c].to_pylist() for c in ("item_code", "whs_code", "keep", "add"))):
            if (item, whs) != pair:
                pair, keep, add = (item, whs), 1.0, 0.0
            keep, add = k * keep, k * add + a
            keeps.append(keep)
            adds.append(add)
        if batch.num_rows:
            columns = dict(zip(batch.schema.names, batch.columns)) | {"keep": pa.array(keeps, pa.float64()), "add": pa.array(adds, pa.float64())}
            done = pa.RecordBatch.from_pydict(columns)
            last = done.slice(done.num_rows - 1)
            yield done.filter(pc.less(done["q"], pa.scalar(0, done["q"].type)))
    if last is not None:
        at = last.schema.get_field_index("trans_num")
        yield last.set_column(at, "trans_num", pa.nulls(1, pa.int64()))


def _costs_at_start(joined: DataFrame) -> DataFrame:
    """The cost with which each range begins, for the pair that the range before it ended with: one row per range."""
    rows, before, cost = [], None, None
    for end in joined.where("trans_num is null").sort("range").collect():
        pair = (end["item_code"], end["whs_code"])
        if before is not None:
            rows.append((end["range"], *before, cost))
        carried = cost if pair == before else None
        cost = end["add"] if end["keep"] == 0 else None if carried is None else end["keep"] * carried + end["add"]
        before = pair
    return joined.sparkSession.createDataFrame(rows, "range int, item_code string, whs_code string, cost double")
