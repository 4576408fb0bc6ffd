"""Column expressions and small DataFrame helpers used by every report."""

from ledger_aging.functions.expressions import (
    ABOVE_EVERY_CODE,
    as_date,
    bucket_amounts,
    ceiling_price,
    date_lit,
    days_between,
    exact_distinct,
    in_code_range,
    in_mandatory_range,
    month_start,
    round_half_away,
    truncate_decimal,
    zero_if_null,
)
from ledger_aging.functions.joins import broadcast_if_small, join_dimension
from ledger_aging.functions.sequence import overall_position, running_total, running_totals

__all__ = [
    "ABOVE_EVERY_CODE",
    "as_date",
    "broadcast_if_small",
    "bucket_amounts",
    "ceiling_price",
    "date_lit",
    "days_between",
    "exact_distinct",
    "in_code_range",
    "in_mandatory_range",
    "join_dimension",
    "month_start",
    "overall_position",
    "round_half_away",
    "running_total",
    "running_totals",
    "truncate_decimal",
    "zero_if_null",
]
