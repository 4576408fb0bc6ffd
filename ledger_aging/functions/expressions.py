"""Column expressions shared by the aging reports.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
Decimal rules follow the reports: plain rounding is half away from zero (``F.round``),
"rounded up" means toward +infinity, and narrowing a decimal truncates toward zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.schemas import AMOUNT


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Accept ``'YYYY-MM-DD'`` or a date; a datetime keeps only its calendar day."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def date_lit(value: str | dt.date | None) -> Column:
    day = as_date(value)
    return F.lit(day) if day is not None else F.lit(None).cast(T.DateType())


def zero_if_null(col: str | Column, dtype: T.DataType = AMOUNT) -> Column:
    """``IFNULL(x, 0)`` keeping the column's decimal type."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(0).cast(dtype))


def truncate_decimal(col: Column, scale: int, dtype: T.DecimalType) -> Column:
    """Narrow a decimal to ``scale`` places toward zero, then cast (a bare cast rounds half up)."""
    return F.when(col >= 0, F.floor(col, scale)).otherwise(F.ceil(col, scale)).cast(dtype)


def round_half_away(col: Column, scale: int, dtype: T.DecimalType) -> Column:
    return F.round(col, scale).cast(dtype)


def ceiling_price(value: Column, quantity: Column, dtype: T.DecimalType) -> Column:
    """``value / quantity`` rounded half away to 16 places, then up (toward +inf) to 4.

    Returns 0 when the quantity is 0.  The operands must be no wider than
    ``decimal(21,6) / decimal(18,3)`` so that Spark keeps 20 places in the quotient.
    """
    quotient = F.try_divide(value, quantity)
    return F.coalesce(F.ceil(F.round(quotient, 16), 4), F.lit(0)).cast(dtype)


def days_between(start: Column, end: Column) -> Column:
    """Whole calendar days from ``start`` to ``end`` (``end - start``)."""
    return F.datediff(end, start)


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def in_code_range(col: str, low: str | None, high: str | None) -> Column:
    """Optional inclusive bounds: ``''`` leaves a side open, a NULL (None) bound matches nothing.

    Codes compare by code point (Spark compares UTF-8 bytes), with case and blanks significant.
    """
    if low is None or high is None:
        return F.lit(False)
    cond = F.lit(True)
    if low != "":
        cond = cond & (F.col(col) >= F.lit(low))
    if high != "":
        cond = cond & (F.col(col) <= F.lit(high))
    return cond


class _AboveEveryCode:
    """Upper bound greater than any code: leaves a mandatory range open at the top."""

    def __repr__(self) -> str:
        return "ABOVE_EVERY_CODE"


ABOVE_EVERY_CODE = _AboveEveryCode()


def in_mandatory_range(col: str, low, high) -> Column:
    """Inclusive range where ``''`` is an ordinary value (so ``high = ''`` matches nothing).

    ``ABOVE_EVERY_CODE`` as ``high`` leaves the top open; a None bound matches nothing.
    """
    if low is None or high is None:
        return F.lit(False)
    if isinstance(high, str) and low == high:
        return F.col(col) == F.lit(low)
    cond = F.col(col) >= F.lit(low)
    if high is not ABOVE_EVERY_CODE:
        cond = cond & (F.col(col) <= F.lit(high))
    return cond


def bucket_amounts(
    age: Column,
    amount: Column,
    bounds: Sequence[tuple[int | None, int | None]],
    names: Sequence[str],
    dtype: T.DataType = AMOUNT,
) -> list[Column]:
    """One column per inclusive ``(low, high)`` age range holding ``amount``, else 0.

    A None bound is open; a NULL age puts 0 in every bucket.
    """
    zero = F.lit(0).cast(dtype)
    out = []
    for (low, high), name in zip(bounds, names, strict=True):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        out.append(F.when(cond, amount).otherwise(zero).cast(dtype).alias(name))
    return out


def exact_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep exact repeats once, over the columns a job uses.

    A hash aggregate with a map-side partial step, so a row copied many times is
    collapsed before the shuffle instead of piling into one task.
    """
    return df.select(*columns).distinct()
