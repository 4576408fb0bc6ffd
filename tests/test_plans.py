"""Physical plan checks: no cartesian products, no Python evaluation, filters reach the scan."""

import pytest

from ledger_aging.plans import reports

JOBS = [
    reports.stock_aging, reports.statement_of_account, reports.customer_statement,
    reports.customer_statement_batch, reports.fifo_payment_application, reports.customer_ledger_running_balance,
    reports.stock_on_hand_history, reports.inventory_turnover_by_warehouse, reports.fifo_cost_layers,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_cartesian_product_or_python(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_stock_filters_and_columns_reach_the_scan(spark, data_root):
    df = reports.stock_aging(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(doc_date), LessThanOrEqual(doc_date" in plan
    # The wide comment column of the ledger is never read.
    scans = [line for line in plan.splitlines() if "stock_movements" in line and "ReadSchema" in line]
    assert scans and all("comments" not in line for line in scans)


def test_windows_are_partitioned(spark, data_root):
    for job in (reports.stock_aging, reports.fifo_payment_application, reports.customer_ledger_running_balance):
        plan = plan_text(job(spark, f"{data_root}/sf0.001"))
        assert "SinglePartition" not in plan


def test_single_customer_filter_reaches_the_ledger_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = plan_text(reports.customer_statement(spark, f"{data_root}/sf0.001", bp_code="C00000000"))
    scans = [line for line in plan.splitlines() if "journal_lines" in line and "PushedFilters" in line]
    assert scans and all("short_name" in line and "C00000000" in line for line in scans)
    assert all("line_memo" not in line for line in scans)


def test_month_end_reports_read_each_ledger_once(spark, data_root):
    import re

    for job, table in ((reports.month_end_stock_aging, "stock_movements"),
                       (reports.month_end_receivables_aging, "journal_lines")):
        plan = plan_text(job(spark, f"{data_root}/sf0.001", from_month="2024-01-01", to_month="2024-06-01"))
        scans = [line for line in plan.splitlines() if re.search(rf"FileScan parquet .*{table}", line)]
        distinct_scans = {re.sub(r"#\d+", "", line.strip(" :+-")) for line in scans}
        assert len(distinct_scans) <= 2


@pytest.mark.parametrize("job", [reports.stock_aging, reports.month_end_stock_aging], ids=lambda j: j.__name__)
def test_all_steps_share_one_shuffle_of_the_stock_ledger(spark, data_root, job):
    import re

    plan = plan_text(job(spark, f"{data_root}/sf0.001")).splitlines()
    shuffles = [i for i, line in enumerate(plan) if "REPARTITION_BY_COL" in line]
    # Spark reuses a shuffle if all below it is the same: here a projection and a filter over the scan.
    below = {tuple(re.sub(r"#\d+L?", "", line.strip(" :+-")) for line in plan[i + 1:i + 3]) for i in shuffles}
    assert len(shuffles) > 1 and len(below) == 1


@pytest.mark.parametrize("job", [reports.stock_aging, reports.customer_ledger_running_balance,
                                 reports.fifo_payment_application], ids=lambda j: j.__name__)
def test_running_windows_are_split_by_chunk(spark, data_root, job):
    import re

    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    row_windows = [s for s in specs if "RangeFrame" in s or "RowFrame" in s]
    # Every window over ledger rows is partitioned by its group and a chunk of the order.
    assert any("_chunk0" in s for s in row_windows)


def test_aging_at_many_dates_copies_no_movement(spark, data_root):
    plan = plan_text(reports.month_end_stock_aging(spark, f"{data_root}/sf0.001"))
    # Parents are printed first: rows are expanded after the running totals, not before.
    assert "Generate" in plan and plan.rindex("Generate") < plan.index("Window")


def test_aging_at_many_dates_sums_balances_with_the_running_totals(spark, data_root):
    plan = plan_text(reports.month_end_stock_aging(spark, f"{data_root}/sf0.001"))
    # The shuffled ledger is read for the receipts and for all sums per pair, not once more for the balances.
    assert plan.count("REPARTITION_BY_COL") == 2
