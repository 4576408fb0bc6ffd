"""Ready-to-run report jobs: ``job(spark, root, **params)`` reads the tables under ``root``.

Each job builds one lazy plan over the typed table scans and returns it; nothing is
collected.  Parameters default to ``ledger_aging.plans.defaults``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_aging.functions import ABOVE_EVERY_CODE
from ledger_aging.operators import approx, completeness, headers, ledger_reports, quality, receivable_reports, receivables, settlement, stock, stock_costing, stock_reports
from ledger_aging.plans.defaults import FROM_MONTH, REPORT_DATE, SINGLE_CUSTOMER, TO_MONTH, YEAR_END
from ledger_aging.sources import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Stock aging and its building blocks.
def stock_aging(spark, root, aging_date=REPORT_DATE, item_from="", item_to="", whs_from="", whs_to="") -> DataFrame:
    return stock.stock_aging(_t(spark, root), aging_date, item_from, item_to, whs_from, whs_to)


def on_hand_balance(spark, root, aging_date=REPORT_DATE, item_from="", item_to="", whs_from="", whs_to="") -> DataFrame:
    return stock.on_hand_balance(_t(spark, root), aging_date, item_from, item_to, whs_from, whs_to)


def receipt_layers(spark, root, aging_date=REPORT_DATE, item_from="", item_to="", whs_from="", whs_to="") -> DataFrame:
    return stock.receipt_layers(_t(spark, root), aging_date, item_from, item_to, whs_from, whs_to)


def fifo_remaining_quantity(spark, root, aging_date=REPORT_DATE, item_from="", item_to="", whs_from="", whs_to="") -> DataFrame:
    return stock.fifo_remaining_quantity(_t(spark, root), aging_date, item_from, item_to, whs_from, whs_to)


def bucket_quantities(spark, root, aging_date=REPORT_DATE, item_from="", item_to="", whs_from="", whs_to="") -> DataFrame:
    return stock.bucket_quantities(_t(spark, root), aging_date, item_from, item_to, whs_from, whs_to)


def stock_valuation_gap(spark, root, aging_date=REPORT_DATE) -> DataFrame:
    return stock_reports.stock_valuation_gap(_t(spark, root), aging_date)


def stock_aging_by_warehouse(spark, root, aging_date=REPORT_DATE) -> DataFrame:
    return stock_reports.stock_aging_by_warehouse(_t(spark, root), aging_date)


def stock_aging_by_item_group(spark, root, aging_date=REPORT_DATE) -> DataFrame:
    return stock_reports.stock_aging_by_item_group(_t(spark, root), aging_date)


def stock_aging_by_item(spark, root, aging_date=REPORT_DATE) -> DataFrame:
    return stock_reports.stock_aging_by_item(_t(spark, root), aging_date)


def month_end_stock_aging(spark, root, from_month=FROM_MONTH, to_month=TO_MONTH) -> DataFrame:
    return stock_reports.month_end_stock_aging(_t(spark, root), from_month, to_month)


def negative_stock_balances(spark, root, aging_date=REPORT_DATE) -> DataFrame:
    return stock_reports.negative_stock_balances(_t(spark, root), aging_date)


def slow_moving_stock(spark, root, aging_date=REPORT_DATE, idle_days=180) -> DataFrame:
    return stock_reports.slow_moving_stock(_t(spark, root), aging_date, idle_days=idle_days)


def stock_level_alerts(spark, root, aging_date=REPORT_DATE) -> DataFrame:
    return stock_reports.stock_level_alerts(_t(spark, root), aging_date)


def stock_on_hand_history(spark, root, from_month=FROM_MONTH, to_month=TO_MONTH) -> DataFrame:
    return stock_reports.stock_on_hand_history(_t(spark, root), from_month, to_month)


def item_movement_span(spark, root) -> DataFrame:
    return stock_reports.item_movement_span(_t(spark, root))


def inventory_turnover_by_warehouse(spark, root, year_end=YEAR_END) -> DataFrame:
    return stock_reports.inventory_turnover_by_warehouse(_t(spark, root), year_end)


def item_abc_classes(spark, root, year_end=YEAR_END) -> DataFrame:
    return stock_reports.item_abc_classes(_t(spark, root), year_end)


def fifo_cost_layers(spark, root, aging_date=REPORT_DATE) -> DataFrame:
    return stock_reports.fifo_cost_layers(_t(spark, root), aging_date)


def stock_transfer_plan(spark, root, aging_date=REPORT_DATE) -> DataFrame:
    return stock_reports.stock_transfer_plan(_t(spark, root), aging_date)


def recost_stock_issues(spark, root, aging_date=REPORT_DATE) -> DataFrame:
    return stock_costing.recost_stock_issues(_t(spark, root), aging_date)


# Statements of account and their building blocks.
def statement_of_account(spark, root, bp_from="", bp_to=ABOVE_EVERY_CODE, to_date=REPORT_DATE) -> DataFrame:
    return receivables.statement_of_account(_t(spark, root), bp_from, bp_to, to_date)


def customer_statement(spark, root, bp_code=SINGLE_CUSTOMER, to_date=REPORT_DATE) -> DataFrame:
    return receivables.customer_statement(_t(spark, root), bp_code, to_date)


def customer_statement_batch(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return receivables.customer_statement_batch(_t(spark, root), to_date)


def open_ledger_items(spark, root, bp_from="", bp_to=ABOVE_EVERY_CODE, to_date=REPORT_DATE) -> DataFrame:
    return receivables.open_ledger_items(_t(spark, root), bp_from, bp_to, to_date)


def document_attributes(spark, root) -> DataFrame:
    return receivables.document_attributes(_t(spark, root))


def outstanding_amounts(spark, root) -> DataFrame:
    return receivables.outstanding_amounts(_t(spark, root))


def receivables_aging_buckets(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return receivables.receivables_aging_buckets(_t(spark, root), to_date)


def receivables_aging_due_today(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return receivables.receivables_aging_due_today(_t(spark, root), to_date)


def bill_to_addresses(spark, root) -> DataFrame:
    return receivables.bill_to_addresses(_t(spark, root))


def reconciliation_totals(spark, root, to_date=REPORT_DATE, bp_code="") -> DataFrame:
    return receivables.reconciliation_totals(_t(spark, root), to_date, bp_code)


def receivables_aging_by_customer(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return receivable_reports.receivables_aging_by_customer(_t(spark, root), to_date)


def receivables_aging_by_salesperson(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return receivable_reports.receivables_aging_by_salesperson(_t(spark, root), to_date)


def receivables_aging_by_currency(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return receivable_reports.receivables_aging_by_currency(_t(spark, root), to_date)


def statement_currency_totals(spark, root, bp_from="", bp_to=ABOVE_EVERY_CODE, to_date=REPORT_DATE) -> DataFrame:
    return receivable_reports.statement_currency_totals(_t(spark, root), bp_from, bp_to, to_date)


def top_overdue_customers(spark, root, to_date=REPORT_DATE, k=20) -> DataFrame:
    return receivable_reports.top_overdue_customers(_t(spark, root), to_date, k)


def credit_limit_exposure(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return receivable_reports.credit_limit_exposure(_t(spark, root), to_date)


def unapplied_payments(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return receivable_reports.unapplied_payments(_t(spark, root), to_date)


def fifo_payment_application(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return receivable_reports.fifo_payment_application(_t(spark, root), to_date)


def month_end_receivables_aging(spark, root, from_month=FROM_MONTH, to_month=TO_MONTH) -> DataFrame:
    return receivable_reports.month_end_receivables_aging(_t(spark, root), from_month, to_month)


def customer_ledger_running_balance(spark, root) -> DataFrame:
    return ledger_reports.customer_ledger_running_balance(_t(spark, root))


def receivables_rollforward_monthly(spark, root) -> DataFrame:
    return ledger_reports.receivables_rollforward_monthly(_t(spark, root))


def days_sales_outstanding(spark, root, to_date=REPORT_DATE, window_days=90) -> DataFrame:
    return ledger_reports.days_sales_outstanding(_t(spark, root), to_date, window_days)


# What customers owed at past dates, and how they pay.
def receivables_as_of(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return settlement.receivables_as_of(_t(spark, root), to_date)


def customer_payment_history(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return settlement.customer_payment_history(_t(spark, root), to_date)


def cash_receipts_forecast(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return settlement.cash_receipts_forecast(_t(spark, root), to_date)


def receivables_roll_rates(spark, root, from_month=FROM_MONTH, to_month=TO_MONTH) -> DataFrame:
    return settlement.receivables_roll_rates(_t(spark, root), from_month, to_month)


def bad_debt_provision(spark, root, month_end=REPORT_DATE) -> DataFrame:
    return settlement.bad_debt_provision(_t(spark, root), month_end)


# Data-quality checks.
def statement_completeness(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return completeness.statement_completeness(_t(spark, root), to_date)


def orphan_stock_movements(spark, root) -> DataFrame:
    return quality.orphan_stock_movements(_t(spark, root))


def duplicate_stock_movements(spark, root) -> DataFrame:
    return quality.duplicate_stock_movements(_t(spark, root))


def duplicate_ledger_lines(spark, root) -> DataFrame:
    return quality.duplicate_ledger_lines(_t(spark, root))


def back_dated_movements(spark, root, lag_days=30) -> DataFrame:
    return quality.back_dated_movements(_t(spark, root), lag_days)


def late_posted_ledger_lines(spark, root, lag_days=14) -> DataFrame:
    return quality.late_posted_ledger_lines(_t(spark, root), lag_days)


def unbalanced_transactions(spark, root) -> DataFrame:
    return quality.unbalanced_transactions(_t(spark, root))


def ledger_lines_without_document(spark, root) -> DataFrame:
    return quality.ledger_lines_without_document(_t(spark, root))


def customers_without_bill_to(spark, root) -> DataFrame:
    return quality.customers_without_bill_to(_t(spark, root))


def currency_code_variants(spark, root) -> DataFrame:
    return quality.currency_code_variants(_t(spark, root))


def partner_balance_check(spark, root) -> DataFrame:
    return quality.partner_balance_check(_t(spark, root))


def reconciliation_imbalance(spark, root) -> DataFrame:
    return quality.reconciliation_imbalance(_t(spark, root))


def reconciliation_activity_monthly(spark, root) -> DataFrame:
    return quality.reconciliation_activity_monthly(_t(spark, root))


# Approximate statistics.
def approx_receipt_age_quantiles(spark, root, aging_date=REPORT_DATE) -> DataFrame:
    return approx.approx_receipt_age_quantiles(_t(spark, root), aging_date)


def approx_days_overdue_quantiles(spark, root, to_date=REPORT_DATE) -> DataFrame:
    return approx.approx_days_overdue_quantiles(_t(spark, root), to_date)


def approx_distinct_items_per_warehouse(spark, root) -> DataFrame:
    return approx.approx_distinct_items_per_warehouse(_t(spark, root))


def approx_top_moving_items(spark, root, k=10) -> DataFrame:
    return approx.approx_top_moving_items(_t(spark, root), k)


# What printed pages repeat.
def statement_header(spark, root) -> DataFrame:
    return headers.statement_header(_t(spark, root))


def customer_contacts(spark, root) -> DataFrame:
    return headers.customer_contacts(_t(spark, root))
