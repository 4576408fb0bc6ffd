"""Every report equals its expected-result SQL, run by DuckDB over the same tables."""

import pytest

from ledger_aging.functions import ABOVE_EVERY_CODE
from ledger_aging.operators import (
    completeness,
    completeness_sql,
    ledger_reports,
    quality,
    quality_sql,
    receivable_reports,
    receivables,
    receivables_sql,
    stock,
    stock_closing,
    stock_reports,
    stock_sql,
)
from ledger_aging.operators.stock import month_ends
from ledger_aging.sources import Tables

from .helpers import assert_same_rows

D = "2024-06-30"
CUSTOMER = "C00000000"
P = {"aging_date": D, "to_date": D, "bp_code": CUSTOMER, "local_currency": "USD", "k": 20, "idle_days": 180,
     "window_days": 90, "year_end": "2023-12-31", "from_month": "2024-01-01", "to_month": "2024-06-01"}

CASES = {
    "on_hand_balance": (lambda t: stock.on_hand_balance(t, D), stock_sql.ON_HAND_BALANCE_SQL),
    "receipt_layers": (lambda t: stock.receipt_layers(t, D), stock_sql.RECEIPT_LAYERS_SQL),
    "fifo_remaining_quantity": (lambda t: stock.fifo_remaining_quantity(t, D), stock_sql.FIFO_REMAINING_QUANTITY_SQL),
    "bucket_quantities": (lambda t: stock.bucket_quantities(t, D), stock_sql.BUCKET_QUANTITIES_SQL),
    "stock_aging": (lambda t: stock.stock_aging(t, D), stock_sql.STOCK_AGING_SQL),
    "stock_valuation_gap": (lambda t: stock_reports.stock_valuation_gap(t, D), stock_sql.STOCK_VALUATION_GAP_SQL),
    "stock_aging_by_warehouse": (lambda t: stock_reports.stock_aging_by_warehouse(t, D),
                                 stock_sql.STOCK_AGING_BY_WAREHOUSE_SQL),
    "stock_aging_by_item_group": (lambda t: stock_reports.stock_aging_by_item_group(t, D),
                                  stock_sql.STOCK_AGING_BY_ITEM_GROUP_SQL),
    "stock_aging_by_item": (lambda t: stock_reports.stock_aging_by_item(t, D), stock_sql.STOCK_AGING_BY_ITEM_SQL),
    "negative_stock_balances": (lambda t: stock_reports.negative_stock_balances(t, D),
                                stock_sql.NEGATIVE_STOCK_BALANCES_SQL),
    "slow_moving_stock": (lambda t: stock_reports.slow_moving_stock(t, D), stock_sql.SLOW_MOVING_STOCK_SQL),
    "stock_level_alerts": (lambda t: stock_reports.stock_level_alerts(t, D), stock_sql.STOCK_LEVEL_ALERTS_SQL),
    "stock_transfer_plan": (lambda t: stock_reports.stock_transfer_plan(t, D), stock_sql.STOCK_TRANSFER_PLAN_SQL),
    "closed_stock_ledger": (lambda t: stock_closing.closed_stock_ledger(t, D), stock_sql.CLOSE_STOCK_LEDGER_SQL),
    "month_end_stock_aging": (lambda t: stock_reports.month_end_stock_aging(t, "2024-04-01", "2024-06-01"),
                              stock_sql.month_end_stock_aging_sql(month_ends("2024-04-01", "2024-06-01"))),
    "stock_on_hand_history": (lambda t: stock_reports.stock_on_hand_history(t, "2024-01-01", "2024-06-01"),
                              quality_sql.STOCK_ON_HAND_HISTORY_SQL),
    "item_movement_span": (lambda t: stock_reports.item_movement_span(t), quality_sql.ITEM_MOVEMENT_SPAN_SQL),
    "inventory_turnover_by_warehouse": (lambda t: stock_reports.inventory_turnover_by_warehouse(t, "2023-12-31"),
                                        quality_sql.INVENTORY_TURNOVER_BY_WAREHOUSE_SQL),
    "item_abc_classes": (lambda t: stock_reports.item_abc_classes(t, "2023-12-31"), stock_sql.ITEM_ABC_CLASSES_SQL),
    "statement_completeness": (lambda t: completeness.statement_completeness(t, D),
                               completeness_sql.STATEMENT_COMPLETENESS_SQL),
    "open_ledger_items": (lambda t: receivables.open_ledger_items(t, "", ABOVE_EVERY_CODE, D),
                          receivables_sql.OPEN_LEDGER_ITEMS_SQL),
    "document_attributes": (lambda t: receivables.document_attributes(t), receivables_sql.DOCUMENT_ATTRIBUTES_SQL),
    "outstanding_amounts": (lambda t: receivables.outstanding_amounts(t), receivables_sql.OUTSTANDING_AMOUNTS_SQL),
    "receivables_aging_buckets": (lambda t: receivables.receivables_aging_buckets(t, D),
                                  receivables_sql.RECEIVABLES_AGING_BUCKETS_SQL),
    "receivables_aging_due_today": (lambda t: receivables.receivables_aging_due_today(t, D),
                                    receivables_sql.RECEIVABLES_AGING_DUE_TODAY_SQL),
    "bill_to_addresses": (lambda t: receivables.bill_to_addresses(t), receivables_sql.BILL_TO_ADDRESSES_SQL),
    "reconciliation_totals": (lambda t: receivables.reconciliation_totals(t, D),
                              receivables_sql.RECONCILIATION_TOTALS_SQL),
    "statement_of_account": (lambda t: receivables.statement_of_account(t, "", ABOVE_EVERY_CODE, D),
                             receivables_sql.STATEMENT_OF_ACCOUNT_SQL),
    "customer_statement": (lambda t: receivables.customer_statement(t, CUSTOMER, D),
                           receivables_sql.CUSTOMER_STATEMENT_SQL),
    "customer_statement_batch": (lambda t: receivables.customer_statement_batch(t, D),
                                 receivables_sql.CUSTOMER_STATEMENT_BATCH_SQL),
    "receivables_aging_by_customer": (lambda t: receivable_reports.receivables_aging_by_customer(t, D),
                                      receivables_sql.RECEIVABLES_AGING_BY_CUSTOMER_SQL),
    "receivables_aging_by_salesperson": (lambda t: receivable_reports.receivables_aging_by_salesperson(t, D),
                                         receivables_sql.RECEIVABLES_AGING_BY_SALESPERSON_SQL),
    "receivables_aging_by_currency": (lambda t: receivable_reports.receivables_aging_by_currency(t, D),
                                      receivables_sql.RECEIVABLES_AGING_BY_CURRENCY_SQL),
    "statement_currency_totals": (lambda t: receivable_reports.statement_currency_totals(t, "", ABOVE_EVERY_CODE, D),
                                  receivables_sql.STATEMENT_CURRENCY_TOTALS_SQL),
    "top_overdue_customers": (lambda t: receivable_reports.top_overdue_customers(t, D),
                              receivables_sql.TOP_OVERDUE_CUSTOMERS_SQL),
    "credit_limit_exposure": (lambda t: receivable_reports.credit_limit_exposure(t, D),
                              receivables_sql.CREDIT_LIMIT_EXPOSURE_SQL),
    "unapplied_payments": (lambda t: receivable_reports.unapplied_payments(t, D),
                           receivables_sql.UNAPPLIED_PAYMENTS_SQL),
    "fifo_payment_application": (lambda t: receivable_reports.fifo_payment_application(t, D),
                                 receivables_sql.FIFO_PAYMENT_APPLICATION_SQL),
    "month_end_receivables_aging": (lambda t: receivable_reports.month_end_receivables_aging(t, "2024-04-01", "2024-06-01"),
                                    receivables_sql.month_end_receivables_aging_sql(month_ends("2024-04-01", "2024-06-01"))),
    "customer_ledger_running_balance": (lambda t: ledger_reports.customer_ledger_running_balance(t),
                                        quality_sql.CUSTOMER_LEDGER_RUNNING_BALANCE_SQL),
    "receivables_rollforward_monthly": (lambda t: ledger_reports.receivables_rollforward_monthly(t),
                                        quality_sql.RECEIVABLES_ROLLFORWARD_MONTHLY_SQL),
    "days_sales_outstanding": (lambda t: ledger_reports.days_sales_outstanding(t, D, 90),
                               quality_sql.DAYS_SALES_OUTSTANDING_SQL),
    "orphan_stock_movements": (lambda t: quality.orphan_stock_movements(t), quality_sql.ORPHAN_STOCK_MOVEMENTS_SQL),
    "duplicate_stock_movements": (lambda t: quality.duplicate_stock_movements(t),
                                  quality_sql.DUPLICATE_STOCK_MOVEMENTS_SQL),
    "duplicate_ledger_lines": (lambda t: quality.duplicate_ledger_lines(t), quality_sql.DUPLICATE_LEDGER_LINES_SQL),
    "back_dated_movements": (lambda t: quality.back_dated_movements(t, 30),
                             quality_sql.BACK_DATED_MOVEMENTS_SQL.replace("{lag_days}", "30")),
    "late_posted_ledger_lines": (lambda t: quality.late_posted_ledger_lines(t, 14),
                                 quality_sql.LATE_POSTED_LEDGER_LINES_SQL.replace("{lag_days}", "14")),
    "unbalanced_transactions": (lambda t: quality.unbalanced_transactions(t), quality_sql.UNBALANCED_TRANSACTIONS_SQL),
    "ledger_lines_without_document": (lambda t: quality.ledger_lines_without_document(t),
                                      quality_sql.LEDGER_LINES_WITHOUT_DOCUMENT_SQL),
    "customers_without_bill_to": (lambda t: quality.customers_without_bill_to(t),
                                  quality_sql.CUSTOMERS_WITHOUT_BILL_TO_SQL),
    "currency_code_variants": (lambda t: quality.currency_code_variants(t), quality_sql.CURRENCY_CODE_VARIANTS_SQL),
    "partner_balance_check": (lambda t: quality.partner_balance_check(t), quality_sql.PARTNER_BALANCE_CHECK_SQL),
    "reconciliation_imbalance": (lambda t: quality.reconciliation_imbalance(t),
                                 quality_sql.RECONCILIATION_IMBALANCE_SQL),
    "reconciliation_activity_monthly": (lambda t: quality.reconciliation_activity_monthly(t),
                                        quality_sql.RECONCILIATION_ACTIVITY_MONTHLY_SQL),
}

FORMATTED = {"month_end_stock_aging", "month_end_receivables_aging", "back_dated_movements",
             "late_posted_ledger_lines", "item_movement_span", "orphan_stock_movements",
             "duplicate_stock_movements", "duplicate_ledger_lines", "unbalanced_transactions",
             "ledger_lines_without_document", "customers_without_bill_to", "currency_code_variants",
             "partner_balance_check", "reconciliation_imbalance", "reconciliation_activity_monthly",
             "customer_ledger_running_balance", "receivables_rollforward_monthly"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, data_root, folder, name):
    import os

    table_dir = os.path.join(data_root, folder)
    build, sql = CASES[name]
    if name not in FORMATTED:
        sql = sql.format(**P)
    assert_same_rows(build(Tables(spark, table_dir)), table_dir, sql)
