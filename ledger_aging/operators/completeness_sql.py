"""Expected-result SQL (DuckDB dialect) for the completeness report."""

from ledger_aging.operators.receivables_sql import DOCUMENT_ATTRIBUTES_SQL, OUTSTANDING_AMOUNTS_SQL

STATEMENT_COMPLETENESS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT trans_id, line_id, short_name, trans_type, CAST(bal_due_deb - bal_due_cred AS DECIMAL(21,6)) AS balance
  FROM journal_lines WHERE ref_date <= DATE '{{to_date}}' AND intrn_match = 0 AND bal_due_deb + bal_due_cred <> 0
)
SELECT l.trans_id, l.line_id, l.short_name, l.trans_type, l.balance, CASE
  WHEN p.card_code IS NULL THEN 'unknown_partner'
  WHEN p.card_type IS DISTINCT FROM 'C' THEN 'not_customer'
  WHEN COALESCE(p.balance, 0) = 0 AND COALESCE(p.balance_fc, 0) = 0 AND COALESCE(p.balance_sys, 0) = 0 THEN 'inactive'
  WHEN s.slp_code IS NULL THEN 'no_salesperson'
  WHEN l.trans_type NOT IN (13, 14, 24) THEN 'other_type'
  WHEN d.canceled IS NULL THEN 'no_document'
  WHEN d.canceled IN ('Y', 'C') THEN 'canceled'
  WHEN o.trans_amt = 0 THEN 'nothing_due'
  ELSE 'reported' END AS status
FROM lines l
LEFT JOIN partners p ON p.card_code = l.short_name
LEFT JOIN salespeople s ON s.slp_code = p.slp_code
LEFT JOIN ({DOCUMENT_ATTRIBUTES_SQL}) d ON d.trans_id = l.trans_id AND d.line_id = l.line_id
LEFT JOIN ({OUTSTANDING_AMOUNTS_SQL}) o ON o.trans_id = l.trans_id AND o.line_id = l.line_id
"""
