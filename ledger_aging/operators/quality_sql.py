"""Expected-result SQL (DuckDB dialect) for the data-quality checks and ledger reports.

Placeholders: ``{to_date}``, ``{lag_days}``, ``{window_days}``.
"""

ORPHAN_STOCK_MOVEMENTS_SQL = """
WITH m AS (SELECT DISTINCT trans_num, item_code, whs_code, doc_date, in_qty, out_qty, trans_value
           FROM stock_movements),
f AS (
    SELECT trans_num, item_code, whs_code, doc_date,
           item_code NOT IN (SELECT item_code FROM item_master) AS unknown_item,
           whs_code NOT IN (SELECT whs_code FROM warehouses) AS unknown_warehouse,
           NOT EXISTS (SELECT 1 FROM item_warehouses w
                       WHERE w.item_code = m.item_code AND w.whs_code = m.whs_code) AS unregistered_pair
    FROM m
)
SELECT * FROM f WHERE unknown_item OR unknown_warehouse OR unregistered_pair
"""

DUPLICATE_STOCK_MOVEMENTS_SQL = """
SELECT trans_num, count(*) AS copies, count(DISTINCT s) AS versions, count(DISTINCT s) = 1 AS identical
FROM (SELECT trans_num, stock_movements AS s FROM stock_movements)
GROUP BY trans_num HAVING count(*) > 1
"""

DUPLICATE_LEDGER_LINES_SQL = """
SELECT trans_id, line_id, count(*) AS copies, count(DISTINCT s) AS versions, count(DISTINCT s) = 1 AS identical
FROM (SELECT trans_id, line_id, journal_lines AS s FROM journal_lines)
GROUP BY trans_id, line_id HAVING count(*) > 1
"""

BACK_DATED_MOVEMENTS_SQL = """
SELECT DISTINCT trans_num, item_code, whs_code, doc_date, create_ts,
       CAST(datediff('day', doc_date, CAST(create_ts AS DATE)) AS INTEGER) AS lag_days,
       coalesce(in_qty, 0) <> 0 AS is_receipt
FROM stock_movements
WHERE datediff('day', doc_date, CAST(create_ts AS DATE)) > {lag_days}
"""

LATE_POSTED_LEDGER_LINES_SQL = """
SELECT DISTINCT trans_id, line_id, trans_type, short_name, ref_date, create_ts,
       CAST(datediff('day', ref_date, CAST(create_ts AS DATE)) AS INTEGER) AS lag_days
FROM journal_lines
WHERE datediff('day', ref_date, CAST(create_ts AS DATE)) > {lag_days}
"""

UNBALANCED_TRANSACTIONS_SQL = """
WITH l AS (SELECT DISTINCT * EXCLUDE (line_memo, create_ts, account) FROM journal_lines)
SELECT trans_id, count(*) AS lines,
       CAST(sum(coalesce(debit, 0)) AS DECIMAL(21,6)) AS debit_total,
       CAST(sum(coalesce(credit, 0)) AS DECIMAL(21,6)) AS credit_total,
       CAST(sum(coalesce(debit, 0)) - sum(coalesce(credit, 0)) AS DECIMAL(21,6)) AS difference
FROM l GROUP BY trans_id
HAVING sum(coalesce(debit, 0)) <> sum(coalesce(credit, 0))
"""

LEDGER_LINES_WITHOUT_DOCUMENT_SQL = """
WITH l AS (SELECT DISTINCT trans_id, line_id, trans_type, created_by, short_name FROM journal_lines
           WHERE trans_type IN (13, 14, 24, 18, 19, 46)),
r AS (
    SELECT l.*,
        NOT EXISTS (SELECT 1 FROM source_documents d
                    WHERE d.object_type = l.trans_type AND d.doc_entry = l.created_by) AS missing,
        NOT EXISTS (SELECT 1 FROM source_documents d
                    WHERE d.object_type = l.trans_type AND d.doc_entry = l.created_by
                      AND d.slp_code IN (SELECT slp_code FROM salespeople)) AS no_known
    FROM l
)
SELECT trans_id, line_id, trans_type, created_by, short_name,
       CASE WHEN missing THEN 'missing' ELSE 'unknown_salesperson' END AS reason
FROM r WHERE missing OR (trans_type IN (13, 14) AND no_known)
"""

CUSTOMERS_WITHOUT_BILL_TO_SQL = """
SELECT p.card_code, p.bill_to_def,
       CASE WHEN p.bill_to_def IS NULL THEN 'no_default'
            WHEN NOT EXISTS (SELECT 1 FROM partner_addresses a WHERE a.card_code = p.card_code) THEN 'no_address'
            ELSE 'no_match' END AS reason
FROM partners p
WHERE p.card_type = 'C'
  AND NOT EXISTS (SELECT 1 FROM partner_addresses a
                  WHERE a.card_code = p.card_code AND a.address = p.bill_to_def AND a.address_type = 'B')
"""

CURRENCY_CODE_VARIANTS_SQL = """
SELECT fc_currency, upper(regexp_replace(fc_currency, '^\\s+|\\s+$', '', 'g')) AS normalized, count(*) AS lines
FROM journal_lines WHERE fc_currency IS NOT NULL
GROUP BY fc_currency
HAVING fc_currency <> upper(regexp_replace(fc_currency, '^\\s+|\\s+$', '', 'g'))
"""

PARTNER_BALANCE_CHECK_SQL = """
WITH l AS (SELECT DISTINCT * EXCLUDE (line_memo, create_ts, account) FROM journal_lines),
o AS (SELECT short_name, sum(coalesce(bal_due_deb, 0) - coalesce(bal_due_cred, 0)) AS s FROM l GROUP BY short_name)
SELECT p.card_code, p.balance, CAST(coalesce(o.s, 0) AS DECIMAL(21,6)) AS ledger_open,
       CAST(p.balance - coalesce(o.s, 0) AS DECIMAL(21,6)) AS difference
FROM partners p LEFT JOIN o ON o.short_name = p.card_code
WHERE p.card_type = 'C'
"""

RECONCILIATION_IMBALANCE_SQL = """
WITH l AS (SELECT DISTINCT * EXCLUDE (src_obj_typ) FROM reconciliation_lines
           WHERE recon_num IN (SELECT recon_num FROM reconciliations
                               WHERE canceled <> 'Y' OR canceled IS NULL))
SELECT recon_num, count(*) AS lines,
       CAST(sum(CASE WHEN is_credit = 'C' THEN coalesce(recon_sum, 0) ELSE 0 END) AS DECIMAL(21,6)) AS credit_side,
       CAST(sum(CASE WHEN is_credit = 'C' THEN 0 ELSE coalesce(recon_sum, 0) END) AS DECIMAL(21,6)) AS debit_side,
       CAST(sum(CASE WHEN is_credit = 'C' THEN coalesce(recon_sum, 0) ELSE -coalesce(recon_sum, 0) END)
            AS DECIMAL(21,6)) AS difference
FROM l GROUP BY recon_num
HAVING sum(CASE WHEN is_credit = 'C' THEN coalesce(recon_sum, 0) ELSE -coalesce(recon_sum, 0) END) <> 0
"""

RECONCILIATION_ACTIVITY_MONTHLY_SQL = """
WITH h AS (SELECT recon_num, recon_type, date_trunc('month', recon_date) AS month FROM reconciliations
           WHERE (canceled <> 'Y' OR canceled IS NULL) AND recon_date IS NOT NULL),
l AS (SELECT DISTINCT * EXCLUDE (src_obj_typ) FROM reconciliation_lines)
SELECT CAST(h.month AS DATE) AS month, h.recon_type, count(DISTINCT h.recon_num) AS reconciliations,
       count(l.recon_num) AS lines,
       CAST(coalesce(sum(CASE WHEN l.is_credit = 'C' THEN coalesce(l.recon_sum, 0) ELSE 0 END), 0) AS DECIMAL(21,6)) AS credit_sum,
       CAST(coalesce(sum(CASE WHEN l.recon_num IS NOT NULL AND l.is_credit IS DISTINCT FROM 'C'
                              THEN coalesce(l.recon_sum, 0) ELSE 0 END), 0) AS DECIMAL(21,6)) AS debit_sum
FROM h LEFT JOIN l ON l.recon_num = h.recon_num
GROUP BY h.month, h.recon_type
"""

_CUSTOMER_LINES = """
WITH cl AS (
    SELECT DISTINCT trans_id, line_id, trans_type, created_by, short_name, ref_date, due_date, ref2,
           debit, credit, fc_debit, fc_credit, fc_currency, rev_source, intrn_match, bal_due_deb, bal_due_cred
    FROM journal_lines
    WHERE short_name IN (SELECT card_code FROM partners WHERE card_type = 'C')
)
"""

CUSTOMER_LEDGER_RUNNING_BALANCE_SQL = _CUSTOMER_LINES + """
SELECT short_name AS card_code, trans_id, line_id, ref_date, trans_type,
       CAST(coalesce(debit, 0) - coalesce(credit, 0) AS DECIMAL(21,6)) AS amount,
       CAST(sum(coalesce(debit, 0) - coalesce(credit, 0)) OVER (
           PARTITION BY short_name ORDER BY ref_date, trans_id, line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(21,6)) AS running_balance
FROM cl
"""

RECEIVABLES_ROLLFORWARD_MONTHLY_SQL = _CUSTOMER_LINES + """
, m AS (
    SELECT CAST(date_trunc('month', ref_date) AS DATE) AS month,
        CAST(coalesce(sum(coalesce(debit, 0) - coalesce(credit, 0)) FILTER (WHERE trans_type = 13), 0) AS DECIMAL(21,6)) AS invoiced,
        CAST(coalesce(sum(coalesce(debit, 0) - coalesce(credit, 0)) FILTER (WHERE trans_type = 14), 0) AS DECIMAL(21,6)) AS credited,
        CAST(coalesce(sum(coalesce(debit, 0) - coalesce(credit, 0)) FILTER (WHERE trans_type = 24), 0) AS DECIMAL(21,6)) AS received,
        CAST(coalesce(sum(coalesce(debit, 0) - coalesce(credit, 0)) FILTER (WHERE trans_type NOT IN (13, 14, 24)), 0) AS DECIMAL(21,6)) AS other,
        CAST(sum(coalesce(debit, 0) - coalesce(credit, 0)) AS DECIMAL(21,6)) AS net_change
    FROM cl GROUP BY 1
)
SELECT *, CAST(sum(net_change) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS DECIMAL(21,6)) AS closing
FROM m
"""

DAYS_SALES_OUTSTANDING_SQL = _CUSTOMER_LINES + """
, per AS (
    SELECT short_name AS card_code,
           CAST(sum(coalesce(bal_due_deb, 0) - coalesce(bal_due_cred, 0)) AS DECIMAL(21,6)) AS open,
           CAST(coalesce(sum(coalesce(debit, 0)) FILTER (
               WHERE trans_type = 13 AND ref_date > DATE '{to_date}' - INTERVAL {window_days} DAY), 0)
               AS DECIMAL(21,6)) AS sales
    FROM cl WHERE ref_date <= DATE '{to_date}' GROUP BY short_name
)
SELECT card_code, open, sales,
       CASE WHEN sales <> 0 THEN CAST(open AS DOUBLE) / CAST(sales AS DOUBLE) * {window_days} END AS dso
FROM per
"""

ITEM_MOVEMENT_SPAN_SQL = """
WITH m AS (SELECT DISTINCT trans_num, item_code, whs_code, doc_date, in_qty, out_qty, trans_value
           FROM stock_movements)
SELECT item_code, whs_code, min(doc_date) AS first_doc_date, max(doc_date) AS last_doc_date,
       max(doc_date) FILTER (WHERE in_qty > 0) AS last_receipt_date,
       max(doc_date) FILTER (WHERE out_qty > 0) AS last_issue_date,
       count(*) FILTER (WHERE in_qty > 0) AS receipts,
       count(*) FILTER (WHERE out_qty > 0) AS issues,
       count(*) AS movements
FROM m GROUP BY item_code, whs_code
"""

INVENTORY_TURNOVER_BY_WAREHOUSE_SQL = """
WITH m AS (SELECT DISTINCT trans_num, item_code, whs_code, doc_date, in_qty, out_qty, trans_value
           FROM stock_movements
           WHERE doc_date <= DATE '{year_end}' AND item_code IN (SELECT item_code FROM item_master)),
ends AS (SELECT CAST(last_day(DATE '{year_end}' - INTERVAL (i) MONTH) AS DATE) AS e FROM range(12) t(i)),
bal AS (SELECT w.whs_code, e.e, sum(coalesce(m.trans_value, 0)) AS v
        FROM (SELECT DISTINCT whs_code FROM m) w CROSS JOIN ends e
        LEFT JOIN m ON m.whs_code = w.whs_code AND m.doc_date <= e.e
        GROUP BY w.whs_code, e.e),
avg_v AS (SELECT whs_code, CAST(sum(coalesce(v, 0)) / 12 AS DECIMAL(21,6)) AS avg_value FROM bal GROUP BY whs_code),
iss AS (SELECT whs_code,
               CAST(-coalesce(sum(coalesce(trans_value, 0)) FILTER (
                   WHERE out_qty > 0 AND doc_date > DATE '{year_end}' - INTERVAL 1 YEAR), 0) AS DECIMAL(21,6))
                   AS issued_value
        FROM m GROUP BY whs_code)
SELECT i.whs_code, i.issued_value, a.avg_value,
       CASE WHEN a.avg_value <> 0 THEN CAST(i.issued_value AS DOUBLE) / CAST(a.avg_value AS DOUBLE) END AS turnover
FROM iss i JOIN avg_v a ON a.whs_code = i.whs_code
"""

STOCK_ON_HAND_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT trans_num, item_code, whs_code, doc_date, in_qty, out_qty, trans_value
           FROM stock_movements WHERE item_code IN (SELECT item_code FROM item_master)),
ends AS (SELECT CAST(last_day(d) AS DATE) AS month_end
         FROM generate_series(DATE '{from_month}', DATE '{to_month}', INTERVAL 1 MONTH) t(d)),
pairs AS (SELECT item_code, whs_code, min(doc_date) AS first_date FROM m GROUP BY item_code, whs_code)
SELECT p.item_code, p.whs_code, e.month_end,
       CAST(trunc(sum(coalesce(m.in_qty, 0) - coalesce(m.out_qty, 0)), 3) AS DECIMAL(18,3)) AS on_hand,
       CAST(sum(coalesce(m.trans_value, 0)) AS DECIMAL(21,6)) AS trans_value
FROM pairs p JOIN ends e ON p.first_date <= e.month_end
JOIN m ON m.item_code = p.item_code AND m.whs_code = p.whs_code AND m.doc_date <= e.month_end
GROUP BY p.item_code, p.whs_code, e.month_end
"""
