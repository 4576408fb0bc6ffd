"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_rows(table_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    con.close()
    return rows, columns


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> list[str]:
    return sorted(repr(tuple(_norm(v) for v in row)) for row in rows)


def assert_same_rows(df, table_dir: str, sql: str):
    expected, columns = duckdb_rows(table_dir, sql)
    assert df.columns == columns
    actual = as_bag(df.collect())
    expected = as_bag(expected)
    missing = sorted(set(expected) - set(actual))[:5]
    extra = sorted(set(actual) - set(expected))[:5]
    assert actual == expected, f"missing={missing} extra={extra}"
