"""Approximate ledger statistics: age quantiles, distinct counts and heavy hitters.

Quantiles use Spark's mergeable percentile sketch (``percentile_approx``), which is
built per partition and merged, so no group is gathered in one place; an accuracy of
10 000 keeps the rank error under n / 10 000.  Distinct item counts are exact.  Movement
frequencies are exact per (warehouse, item) counts, and the top k per warehouse is cut
by a map-side group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.functions import date_lit, days_between, exact_distinct
from ledger_aging.operators.receivable_reports import all_customer_statement
from ledger_aging.operators.stock import MOVEMENT_COLUMNS

QUANTILE_ACCURACY = 10_000


def approx_receipt_age_quantiles(tables, aging_date) -> DataFrame:
    """Per warehouse: exact receipt count and approximate median, p90 and p99 receipt age (days)."""
    receipts = exact_distinct(
        tables["stock_movements"].where(F.col("doc_date") <= date_lit(aging_date)), MOVEMENT_COLUMNS
    ).where(F.col("in_qty") > 0)
    age = days_between(F.col("doc_date"), date_lit(aging_date))
    q = F.percentile_approx(age, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = receipts.groupBy("whs_code").agg(F.count(F.lit(1)).alias("receipts"), q.alias("_q"))
    return per.select(
        "whs_code", "receipts",
        *[F.col("_q")[i].cast(T.IntegerType()).alias(n) for i, n in enumerate(["p50_age", "p90_age", "p99_age"])],
    )


def approx_days_overdue_quantiles(tables, to_date) -> DataFrame:
    """Per document currency: exact item count and approximate median and p90 days overdue."""
    stmt = all_customer_statement(tables, to_date).where(F.col("days").isNotNull())
    q = F.percentile_approx(F.col("days"), [0.5, 0.9], QUANTILE_ACCURACY)
    per = stmt.groupBy("doc_currency").agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
    return per.select(
        "doc_currency", "items",
        F.col("_q")[0].cast(T.IntegerType()).alias("p50_days"),
        F.col("_q")[1].cast(T.IntegerType()).alias("p90_days"),
    )


def approx_distinct_items_per_warehouse(tables) -> DataFrame:
    """Per warehouse and year: movement rows and the number of distinct item codes moved.

    Counted exactly in two grouping steps: one row per item first, combined before the
    shuffle, so neither a busy warehouse nor a busy item gathers its movements in one task.
    """
    items = tables["stock_movements"].groupBy("whs_code", F.year("doc_date").alias("year"), "item_code").agg(
        F.count(F.lit(1)).alias("movements")
    )
    return items.groupBy("whs_code", "year").agg(
        F.sum("movements").alias("movements"),
        F.count("item_code").cast(T.DoubleType()).alias("distinct_items"),
    )


def approx_top_moving_items(tables, k: int = 10) -> DataFrame:
    """Per warehouse, the ``k`` items with the most movement rows (ties by item code)."""
    counts = tables["stock_movements"].groupBy("whs_code", "item_code").agg(
        F.count(F.lit(1)).alias("est_movements")
    )
    w = Window.partitionBy("whs_code").orderBy(F.col("est_movements").desc(), F.col("item_code"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
    return ranked.where(F.col("rank") <= k).select("whs_code", "rank", "item_code", "est_movements")
