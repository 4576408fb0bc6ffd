"""Narrowing a large table to one partner's keys gives the same statement."""

import os

from ledger_aging.operators import receivables, receivables_sql
from ledger_aging.sources import Tables

from .helpers import assert_same_rows

D = "2024-06-30"
CUSTOMER = "C00000000"


def test_single_customer_statement_with_narrowed_tables(spark, data_root):
    table_dir = os.path.join(data_root, "odd")
    df = receivables.customer_statement(Tables(spark, table_dir), CUSTOMER, D)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("LeftSemi") >= 2
    sql = receivables_sql.CUSTOMER_STATEMENT_SQL.format(to_date=D, bp_code=CUSTOMER, local_currency="USD")
    assert_same_rows(df, table_dir, sql)
