"""Joining a large ledger to a dimension keyed by a code that may be hot.

A customer, item or warehouse can own a large share of the ledger.  A shuffle join on
that code would send all of its rows to one task, so ``join_dimension`` does not
shuffle the ledger by the dimension key, unless the caller knows that no key is hot:

* when the dimension has at most ``broadcast_rows`` rows (checked with a count of the
  dimension alone), it is broadcast and the ledger is joined where it lies;
* otherwise each ledger row gets a salt from columns that vary within a key, the
  dimension is replicated once per salt value, and the join runs on (key, salt), so one
  key's rows spread over ``salt_buckets`` tasks.  It is always a sort-merge join: judged by
  the size of its well-packed files, the dimension would look small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor (rows of a few short codes and names).
BROADCAST_ROWS = 200_000
# Tasks one key's ledger rows are spread over when the dimension is too large to broadcast.
SALT_BUCKETS = 32


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    spread: Sequence[str],
    broadcast_rows: int = BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``fact`` to ``dimension`` (unique on ``on``) without gathering a hot key in one task.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; ``spread`` names fact
    columns that differ between rows of one key (for example the line key).  Without any, no
    key is taken for hot: a large dimension is joined as it is, and rows of ``fact`` that are
    partitioned by ``on`` stay where they lie.
    """
    if dimension.count() <= broadcast_rows:
        return fact.join(F.broadcast(dimension), list(on), how)
    if not spread:
        return fact.join(dimension.hint("merge"), list(on), how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(salt_buckets))
    salted_fact = fact.withColumn("_salt", salt)
    salted_dim = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_fact.join(salted_dim.hint("merge"), [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(dimension: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``dimension`` for a join with rows that are spread over its keys already, such as one row per item and warehouse.

    With more than ``broadcast_rows`` rows it is joined by sort-merge, however small its well-packed files look;
    else Spark chooses.
    """
    return dimension.hint("merge") if dimension.count() > broadcast_rows else dimension
