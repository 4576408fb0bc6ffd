"""Expected-result SQL (DuckDB dialect) for the snapshot jobs: the current rows after storing the dates."""

from ledger_aging.operators.receivables_sql import RANGE_AGING_COLUMNS, STATEMENT_CTES
from ledger_aging.operators.stock_sql import STOCK_CHAIN_CTES


def stock_aging_snapshot_sql(dates) -> str:
    parts = [
        "SELECT aging_date, item_code, whs_code, on_hand, avg_price, trans_value, age_qty1, age_qty2, age_qty3, "
        "age_qty4, age_qty5, age_qty6, age_value1, age_value2, age_value3, age_value4, age_value5, age_value6 "
        f"FROM ({STOCK_CHAIN_CTES.format(aging_date=d)} SELECT * FROM aging)"
        for d in dates
    ]
    return "\nUNION ALL\n".join(parts)


def statement_snapshot_sql(dates, local_currency: str = "USD") -> str:
    parts = []
    for d in dates:
        body = STATEMENT_CTES.format(to_date=d, local_currency=local_currency)
        parts.append(
            "SELECT statement_date, trans_id, line_id, card_code, doc_currency, due_date, trans_amt, days, "
            "current_amt, bracket1, bracket2, bracket3, bracket4, bracket5 FROM ("
            f"{body} SELECT DATE '{d}' AS statement_date, trans_id, line_id, short_name AS card_code, "
            f"doc_currency, due_date, trans_amt, {RANGE_AGING_COLUMNS} FROM statement_rows)"
        )
    return "\nUNION ALL\n".join(parts)
