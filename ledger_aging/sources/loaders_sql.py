"""Expected-result SQL (DuckDB dialect) for the cleaning loaders: the rows each accepts or counts."""

STOCK_MOVEMENTS_ACCEPTED_SQL = """
WITH d AS (SELECT DISTINCT * FROM stock_movements),
v AS (SELECT trans_num, count(*) AS n FROM d GROUP BY trans_num)
SELECT d.* FROM d JOIN v ON v.trans_num = d.trans_num
WHERE v.n = 1 AND d.item_code IS NOT NULL AND d.whs_code IS NOT NULL AND d.doc_date IS NOT NULL
  AND d.item_code IN (SELECT item_code FROM item_master)
  AND d.whs_code IN (SELECT whs_code FROM warehouses)
"""

JOURNAL_LINES_ACCEPTED_SQL = """
WITH d AS (SELECT DISTINCT * FROM journal_lines),
v AS (SELECT trans_id, line_id, count(*) AS n FROM d GROUP BY trans_id, line_id)
SELECT d.trans_id, d.line_id, d.trans_type, d.created_by, d.short_name, d.ref_date, d.due_date, d.debit,
       d.credit, d.fc_debit, d.fc_credit, d.fc_currency, d.bal_due_deb, d.bal_due_cred, d.intrn_match
FROM d JOIN v ON v.trans_id = d.trans_id AND v.line_id = d.line_id
WHERE v.n = 1 AND d.trans_type IS NOT NULL AND d.ref_date IS NOT NULL
"""

SOURCE_DOCUMENTS_ACCEPTED_SQL = """
WITH d AS (SELECT DISTINCT * FROM source_documents),
v AS (SELECT object_type, doc_entry, count(*) AS n FROM d GROUP BY object_type, doc_entry)
SELECT d.object_type, d.doc_entry, d.doc_num, d.card_code, d.canceled, d.paid_sum, d.paid_sum_fc,
       d.no_doc_sum, d.no_doc_sum_fc, d.doc_curr, d.slp_code
FROM d JOIN v ON v.object_type = d.object_type AND v.doc_entry = d.doc_entry
WHERE v.n = 1 AND d.object_type IN (13, 14, 24, 18, 19, 46)
"""

RECONCILIATIONS_ACCEPTED_SQL = """
WITH h0 AS (SELECT DISTINCT * FROM reconciliations),
h AS (SELECT * FROM h0 WHERE recon_num IN (
        SELECT recon_num FROM h0 WHERE recon_num IS NOT NULL GROUP BY recon_num HAVING count(*) = 1)),
d AS (SELECT DISTINCT * FROM reconciliation_lines),
v AS (SELECT recon_num, line_seq, count(*) AS n FROM d GROUP BY recon_num, line_seq)
SELECT d.recon_num, d.line_seq, d.trans_id, d.trans_row_id, d.short_name, d.is_credit, d.recon_sum,
       d.recon_sum_fc, h.recon_date, h.recon_type, h.canceled
FROM d JOIN v ON v.recon_num = d.recon_num AND v.line_seq = d.line_seq
JOIN h ON h.recon_num = d.recon_num
WHERE v.n = 1 AND d.trans_id IS NOT NULL
"""


def master_counts_sql(tables_and_keys) -> str:
    """Rows read, written (accepted distinct rows) and rejected (input rows) per master table."""
    parts = []
    for table, keys in tables_and_keys:
        key_list = ", ".join(keys)
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        any_null = " OR ".join(f"{k} IS NULL" for k in keys)
        conflicts = (
            f"SELECT {key_list} FROM (SELECT DISTINCT * FROM {table}) WHERE {not_null} "
            f"GROUP BY {key_list} HAVING count(*) > 1"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, "
            f"(SELECT count(*) FROM {table}) AS rows_read, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {not_null} "
            f"AND ({key_list}) NOT IN ({conflicts})) AS rows_written, "
            f"(SELECT count(*) FROM {table} WHERE {any_null} OR ({key_list}) IN ({conflicts})) AS rows_rejected"
        )
    return "\nUNION ALL\n".join(parts)
