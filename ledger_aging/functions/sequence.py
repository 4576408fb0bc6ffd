"""Running totals that stay balanced when one group holds a large share of the rows.

A plain ``Window.partitionBy(group)`` puts a whole group into one task, so a single
hot item, warehouse or customer would make one task as large as a third of the table.
``running_total`` instead partitions the window by ``group + chunk``, where ``chunk`` is a
coarsening of the sort order chosen by the caller so that one chunk holds a bounded
number of rows (for example ``trans_num div 2**20``: rows with distinct sequence
numbers in one chunk are at most 2**20).  Totals of the earlier chunks of each group
come from a per-chunk aggregate and a second window over it, and are joined back on
``group + chunk``.  With many small groups that aggregate is nearly as long as the rows,
though narrower.  Rows already partitioned by ``group + chunk`` are not shuffled again
if their groups are never NULL (``null_groups=False``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.sources.storage import stored


def running_total(df: DataFrame, by: Sequence[str], order: Sequence[Column], chunk: Sequence[Column], value: str | Column, out: str, **options) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same ``by`` group up to this row; see ``running_totals``."""
    return running_totals(df, by, order, chunk, {out: value}, **options)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    chunk: Sequence[Column],
    values: dict[str, str | Column],
    *,
    include_current: bool = True,
    range_frame: bool = False,
    descending: bool = False,
    dtype: T.DataType | None = None,
    chunk_attributes: DataFrame | None = None,
    group_totals: dict[str, Column] | None = None,
    group_columns: dict[str, Column] | None = None,
    null_groups: bool = True,
    tasks: int = 0,
) -> DataFrame:
    """Add for each name in ``values`` the sum of its expression over the rows of the same ``by`` group up to this row.

    All sums share one pass.  ``order`` lists sort expressions and ``chunk`` a coarsening of that order which ties
    never straddle; for a total over the larger keys, sort with ``.desc()`` and pass
    ``descending=True`` so the chunks are walked in the same direction.  ``include_current=False`` excludes the current row, or with
    ``range_frame=True`` (single integral order key) every row tied with it.  A total
    is NULL when no row precedes.

    ``chunk_attributes``: optional table keyed by ``by``; it is inner-joined to the small
    per-chunk table, so its columns reach every row, and groups missing from it drop,
    without another shuffle of ``df``.

    ``group_totals``: name -> expression summed over the whole group and added to every
    row; computed from the same per-chunk table, so ``df`` is not read again.

    ``group_columns``: name -> expression over the ``group_totals``, computed in the per-chunk table and not
    for every row; the rows then get these columns in place of the totals.

    ``null_groups=False`` states that no ``by`` or ``chunk`` value is NULL: the totals are
    then joined by plain equality, which keeps the partitioning of ``df``.

    ``tasks``: number of partitions for the per-chunk table, for many small groups; 0 leaves it to Spark.
    """
    by = list(by)

    def same(a: Column, b: Column) -> Column:
        return a.eqNullSafe(b) if null_groups else a == b

    chunk_names = [f"_chunk{i}" for i in range(len(chunk))]
    keyed = df.withColumns({name: expr for name, expr in zip(chunk_names, chunk, strict=True)})
    keyed = keyed.withColumns({f"_value_{out}": F.col(v) if isinstance(v, str) else v for out, v in values.items()})

    upper = Window.currentRow if include_current else -1
    inner = Window.partitionBy(*by, *chunk_names).orderBy(*order)
    inner = inner.rangeBetween(Window.unboundedPreceding, upper) if range_frame else inner.rowsBetween(
        Window.unboundedPreceding, upper
    )
    local = keyed.withColumns({f"_local_{out}": F.sum(f"_value_{out}").over(inner) for out in values})

    chunk_order = [F.col(n).desc() if descending else F.col(n).asc() for n in chunk_names]
    group_totals = group_totals or {}
    totals = keyed.groupBy(*by, *chunk_names).agg(
        *[F.sum(f"_value_{out}").alias(f"_sum_{out}") for out in values],
        *[F.sum(expr).alias(f"_gt_{name}") for name, expr in group_totals.items()],
    )
    if tasks:
        totals = totals.repartition(tasks, *by)
    before = Window.partitionBy(*by).orderBy(*chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by, *chunk_names, *[F.sum(f"_sum_{out}").over(before).alias(f"_earlier_{out}") for out in values],
        *[F.sum(f"_gt_{name}").over(whole).alias(name) for name in group_totals],
    )
    if group_columns:
        offsets = offsets.withColumns(group_columns).drop(*group_totals)
    if chunk_attributes is not None:
        attrs = chunk_attributes.select(*[F.col(c).alias(f"_attr_{c}") if c in by else F.col(c)
                                          for c in chunk_attributes.columns])
        cond = reduce(lambda acc, c: acc & same(offsets[c], attrs[f"_attr_{c}"]), by, F.lit(True))
        offsets = offsets.join(attrs, cond, "inner").drop(*[f"_attr_{c}" for c in by])

    renamed = offsets.select(
        *[F.col(c).alias(f"_o_{c}") for c in by + chunk_names],
        *[c for c in offsets.columns if c not in by + chunk_names],
    )
    cond = reduce(
        lambda acc, c: acc & same(local[c], renamed[f"_o_{c}"]), by + chunk_names, F.lit(True)
    )
    joined = local.join(renamed, cond, "inner")

    def total(out: str) -> Column:
        here, earlier = F.col(f"_local_{out}"), F.col(f"_earlier_{out}")
        added = F.coalesce(here, F.lit(0)) + F.coalesce(earlier, F.lit(0))
        added = F.when(here.isNull() & earlier.isNull(), F.lit(None)).otherwise(added)
        return added if dtype is None else added.cast(dtype)

    drop = [f"_{kind}_{out}" for kind in ("value", "local", "earlier") for out in values]
    return joined.withColumns({out: total(out) for out in values}).drop(*drop, *chunk_names, *[f"_o_{c}" for c in by + chunk_names])


def overall_position(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """Number all rows of ``df`` by ``order`` from 1 (``rank``), with the sum of ``value`` over the rows before (``before``).

    ``order`` must be without ties.  Rows are dealt out in ranges of the order and each range is numbered by itself;
    only one count and one sum per range reach the driver, so no task ever holds the whole table.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    offsets, rows, total = [], 0, 0
    for r in ranges.groupBy("_range").agg(F.count("*").alias("n"), F.sum(value).alias("sum")).sort("_range").collect():
        offsets.append((r["_range"], rows, total or None))
        rows, total = rows + r["n"], total + (r["sum"] or 0)
    dtype = ranges.agg(F.sum(value)).schema[0].dataType
    schema = T.StructType([T.StructField("_range", T.IntegerType()), T.StructField("_rows", T.LongType()), T.StructField("_total", dtype)])
    in_range = Window.partitionBy("_range").orderBy(*order)
    earlier = F.coalesce(F.sum(value).over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ranges.join(F.broadcast(df.sparkSession.createDataFrame(offsets, schema)), "_range")
    return placed.withColumns({
        "rank": F.row_number().over(in_range) + F.col("_rows"),
        "before": earlier + F.coalesce("_total", F.lit(0)),
    }).drop("_range", "_rows", "_total")
