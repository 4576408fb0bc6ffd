"""The dimension join gives the same rows whether it broadcasts or salts."""

import pytest

from ledger_aging.functions import join_dimension

from .helpers import as_bag


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # A hot key "H" with many rows, a few cold keys, one key missing from the dimension.
    fact = spark.createDataFrame(
        [("H", i) for i in range(200)] + [("A", 1), ("B", 2), ("Z", 3), (None, 4)], "code string, line int"
    )
    dim = spark.createDataFrame([("H", "hot"), ("A", "a"), ("B", "b")], "code string, name string")
    plain = fact.join(dim, ["code"], how)
    for rows in (0, 10):
        joined = join_dimension(fact, dim, ["code"], how, spread=["line"], broadcast_rows=rows, salt_buckets=8)
        assert sorted(joined.columns) == sorted(plain.columns)
        assert as_bag(joined.select(*plain.columns).collect()) == as_bag(plain.collect())
    unsalted = join_dimension(fact, dim, ["code"], how, spread=[], broadcast_rows=0)
    assert as_bag(unsalted.select(*plain.columns).collect()) == as_bag(plain.collect())


def test_a_large_dimension_is_never_broadcast(spark):
    fact = spark.createDataFrame([("A", 1), ("B", 2)], "code string, line int")
    dim = spark.createDataFrame([("A", "a")], "code string, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        joined = join_dimension(fact, dim, ["code"], how, spread=["line"], broadcast_rows=0)
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
