"""The chunked running total equals a brute-force sum, whatever the chunking."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.functions import running_total

SCHEMA = T.StructType([
    T.StructField("g", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("v", T.DecimalType(21, 6)),
])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.integers(-50, 50)),
    min_size=0, max_size=40,
)


def brute(rows, strict_greater: bool):
    out = []
    for g, seq, v in rows:
        same = [r for r in rows if r[0] == g]
        frame = [r[2] for r in same if (r[1] > seq if strict_greater else r[1] <= seq)]
        out.append((g, seq, v, Decimal(sum(frame)) if frame else None))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bits=st.integers(0, 4))
def test_newer_total_matches_brute_force(spark, rows, bits):
    df = spark.createDataFrame([(g, s, Decimal(v)) for g, s, v in rows], SCHEMA)
    out = running_total(
        df, by=["g"], order=[F.col("seq").desc()], chunk=[F.shiftright("seq", bits)], value="v", out="t",
        include_current=False, range_frame=True, descending=True,
    )
    got = sorted(((r.g, r.seq, int(r.v), r.t) for r in out.collect()), key=repr)
    expected = [(g, s, v, t) for g, s, v, t in brute(rows, strict_greater=True)]
    assert [(a, b, c, None if d is None else Decimal(d)) for a, b, c, d in got] == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bits=st.integers(0, 4))
def test_inclusive_total_matches_brute_force(spark, rows, bits):
    df = spark.createDataFrame([(g, s, Decimal(v)) for g, s, v in rows], SCHEMA)
    out = running_total(
        df, by=["g"], order=[F.col("seq").asc()], chunk=[F.shiftright("seq", bits)], value="v", out="t",
        include_current=True, range_frame=True,
    )
    got = sorted(((r.g, r.seq, int(r.v), r.t) for r in out.collect()), key=repr)
    assert got == brute(rows, strict_greater=False)
