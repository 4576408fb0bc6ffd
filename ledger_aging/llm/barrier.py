"""Keep costly column expressions from being copied by the optimizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(column: Column) -> Column:
    """``column``, marked so that it is computed where it stands.

    A filter on a derived column is otherwise moved below it, with the whole expression
    copied into the filter once per use.  For nested array functions that copy grows without
    bound.  Expressions that depend on the running task are never copied, so this one does:
    every task has a number of 0 or more.
    """
    return F.when(F.spark_partition_id() >= 0, column)
