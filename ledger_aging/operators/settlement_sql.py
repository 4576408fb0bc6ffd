"""Expected-result SQL (DuckDB dialect) for the reports on past balances and payments."""

# Balance of every customer line at each date of the CTE ``dates``.
_OPEN_AT = """
lines AS (
  SELECT DISTINCT trans_id, line_id, short_name, trans_type, ref_date, due_date, debit, credit
  FROM journal_lines WHERE short_name IN (SELECT card_code FROM partners WHERE card_type = 'C')
), matched AS (
  SELECT DISTINCT l.recon_num, line_seq, trans_id, trans_row_id, recon_date,
    CASE WHEN is_credit = 'C' THEN 1 ELSE -1 END * COALESCE(recon_sum, 0) AS amount
  FROM reconciliation_lines l JOIN reconciliations r ON l.recon_num = r.recon_num
  WHERE canceled <> 'Y' AND recon_type <> 7 AND recon_date IS NOT NULL
), balances AS (
  SELECT d.report_day, l.trans_id, l.line_id, any_value(short_name) AS card_code, any_value(trans_type) AS trans_type,
    any_value(ref_date) AS ref_date, any_value(due_date) AS due_date, max(recon_date) AS paid_date,
    CAST(any_value(debit - credit) + COALESCE(sum(amount), 0) AS DECIMAL(21,6)) AS open_amt
  FROM dates d JOIN lines l ON l.ref_date <= d.report_day
  LEFT JOIN matched m ON m.trans_id = l.trans_id AND m.trans_row_id = l.line_id AND m.recon_date <= d.report_day
  GROUP BY ALL
), aged AS (
  SELECT *, CASE WHEN report_day - due_date <= 0 THEN 'current' WHEN report_day - due_date <= 30 THEN 'bracket1'
    WHEN report_day - due_date <= 60 THEN 'bracket2' WHEN report_day - due_date <= 90 THEN 'bracket3'
    WHEN report_day - due_date <= 120 THEN 'bracket4' WHEN report_day - due_date > 120 THEN 'bracket5' END AS bucket
  FROM balances
)
"""
_ONE_DATE = "WITH dates AS (SELECT DATE '{to_date}' AS report_day), " + _OPEN_AT

RECEIVABLES_AS_OF_SQL = _ONE_DATE + """
SELECT trans_id, line_id, card_code, trans_type, ref_date, due_date, open_amt, bucket FROM aged WHERE open_amt <> 0
"""

_HISTORY = """, paid AS (
  SELECT card_code, paid_date - ref_date AS days_to_pay, paid_date - due_date AS days_late
  FROM aged WHERE trans_type = 13 AND open_amt = 0 AND paid_date IS NOT NULL
), history AS (
  SELECT card_code, count(*) AS invoices, avg(days_to_pay) AS avg_days_to_pay, avg(days_late) AS avg_days_late,
    avg(CAST(days_late > 0 AS INTEGER)) AS late_share
  FROM paid GROUP BY card_code
)
"""

CUSTOMER_PAYMENT_HISTORY_SQL = _ONE_DATE + _HISTORY + "SELECT * FROM history"

CASH_RECEIPTS_FORECAST_SQL = _ONE_DATE + _HISTORY + """, items AS (
  SELECT a.card_code, open_amt, report_day, due_date
    + CAST(round(COALESCE(avg_days_late, (SELECT avg(days_late) FROM paid), 0)) AS INTEGER) AS expected
  FROM aged a LEFT JOIN history h ON a.card_code = h.card_code
  WHERE trans_type = 13 AND open_amt > 0 AND due_date IS NOT NULL
)
SELECT CASE WHEN expected >= report_day THEN CAST(date_trunc('week', expected) AS DATE) END AS week_start,
  count(DISTINCT card_code) AS customers, count(*) AS items, CAST(sum(open_amt) AS DECIMAL(21,6)) AS amount
FROM items GROUP BY 1
"""

RECEIVABLES_ROLL_RATES_SQL = """WITH months AS (
  SELECT CAST(m AS DATE) AS first_day FROM generate_series(DATE '{from_month}', DATE '{to_month}', INTERVAL 1 MONTH) t(m)
), dates AS (
  SELECT first_day - 1 AS report_day FROM months UNION SELECT last_day(first_day) FROM months
), """ + _OPEN_AT + """, moves AS (
  SELECT last_day(first_day) AS month_end, b.bucket AS from_bucket,
    CASE WHEN a.open_amt > 0 THEN a.bucket ELSE 'settled' END AS to_bucket, b.open_amt
  FROM months JOIN aged b ON b.report_day = first_day - 1
  JOIN aged a ON a.report_day = last_day(first_day) AND a.trans_id = b.trans_id AND a.line_id = b.line_id
  WHERE b.trans_type = 13 AND b.open_amt > 0 AND b.due_date IS NOT NULL
)
SELECT month_end, from_bucket, to_bucket, count(*) AS items, CAST(sum(open_amt) AS DECIMAL(21,6)) AS amount,
  CAST(sum(open_amt) AS DOUBLE) / CAST(sum(sum(open_amt)) OVER (PARTITION BY month_end, from_bucket) AS DOUBLE) AS rate
FROM moves GROUP BY month_end, from_bucket, to_bucket
"""
