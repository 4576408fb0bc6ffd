"""Laws the reports must keep on the real tables."""

from pyspark.sql import functions as F

from ledger_aging.functions import ABOVE_EVERY_CODE
from ledger_aging.operators import receivable_reports, receivables, stock
from ledger_aging.sources import Tables

from .helpers import as_bag

D = "2024-06-30"
BUCKETS = ["current_amt", "bracket1", "bracket2", "bracket3", "bracket4", "bracket5"]


def test_statement_buckets_add_up_to_the_amount(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    for stmt in (receivables.statement_of_account(t, "", ABOVE_EVERY_CODE, D),
                 receivables.customer_statement_batch(t, D)):
        total = sum((F.col(c) for c in BUCKETS[1:]), F.col(BUCKETS[0]))
        dated = stmt.where(F.col("days").isNotNull())
        assert dated.where(total != F.col("trans_amt")).count() == 0
        assert stmt.where(F.col("days").isNull()).where(total != 0).count() == 0


def test_batch_equals_single_customer_statements(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    batch = receivables.customer_statement_batch(t, D)
    codes = [r.bp_code for r in batch.select("bp_code").distinct().orderBy("bp_code").limit(5).collect()]
    for code in codes:
        single = receivables.customer_statement(t, code, D).select(
            "trans_id", "line_id", "doc_currency", "trans_amt", "days", *BUCKETS)
        part = batch.where(F.col("bp_code") == code).drop("bp_code")
        assert as_bag(part.collect()) == as_bag(single.collect())


def test_aging_values_add_up_unless_the_residual_rule_skips(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    aging = stock.stock_aging(t, D)
    values = sum((F.col(f"age_value{i}") for i in range(2, 7)), F.col("age_value1"))
    first_five = sum((F.col(f"age_value{i}") for i in range(2, 6)), F.col("age_value1"))
    off = aging.where(values != F.col("trans_value"))
    # Unbalanced rows are exactly those whose total already equals buckets 1-5 (residual in 6) or all-zero buckets.
    assert off.where((first_five != F.col("trans_value")) & (values != 0)).count() == 0


def test_month_end_reports_equal_single_date_reports(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    month = receivable_reports.month_end_receivables_aging(t, "2024-05-01", "2024-06-01")
    single = receivable_reports.receivables_aging_by_currency(t, D)
    june = month.where(F.col("month_end") == F.lit(D).cast("date")).drop("month_end")
    assert as_bag(june.collect()) == as_bag(single.collect())


def test_results_do_not_depend_on_partition_count(spark, data_root):
    from ledger_aging.operators import ledger_reports

    t = Tables(spark, f"{data_root}/odd")
    jobs = [
        lambda: stock.stock_aging(t, D),
        lambda: receivables.statement_of_account(t, "", ABOVE_EVERY_CODE, D),
        lambda: receivable_reports.fifo_payment_application(t, D),
        lambda: ledger_reports.customer_ledger_running_balance(t),
    ]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([as_bag(job().collect()) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
