"""Connected components of a graph of any size, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_aging.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (columns ``a`` and ``b``) to the smallest node it is linked to,
    over any number of links: columns ``node`` and ``component``.

    Alternating star contraction: each node hangs its larger neighbours on the smallest one,
    then its smaller neighbours, until every component is a star.  The number of steps grows
    with the logarithm of the longest chain.  Each step is written to the shared folder.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links")
    state = _state(links)
    while state[0]:
        links = stored(_hang_smaller(_hang_larger(links)), "component-links")
        before, state = state, _state(links)
        if before == state:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).distinct()
