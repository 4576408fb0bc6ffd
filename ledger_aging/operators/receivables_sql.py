"""Expected-result SQL (DuckDB dialect) for the statement queries.

Written from the statement rules, independently of the DataFrame code.  Placeholders:
``{to_date}`` (``YYYY-MM-DD``), ``{bp_code}`` (one customer) and ``{local_currency}``.
The range queries cover every customer code.
"""

STATEMENT_CTES = """
WITH lines AS (
    SELECT DISTINCT trans_id, line_id, trans_type, created_by, short_name, ref_date, due_date, ref2,
           debit, credit, fc_debit, fc_credit, fc_currency, rev_source, intrn_match,
           bal_due_deb, bal_due_cred
    FROM journal_lines
),
customers AS (
    SELECT p.card_code, p.card_name AS partner_name, s.slp_name, p.credit_line AS credit_limit
    FROM partners p JOIN salespeople s ON s.slp_code = p.slp_code
    WHERE p.card_type = 'C' AND (p.balance <> 0 OR p.balance_fc <> 0 OR p.balance_sys <> 0)
),
docs AS (
    SELECT d.* FROM source_documents d
    WHERE d.object_type NOT IN (13, 14) OR d.slp_code IN (SELECT slp_code FROM salespeople)
),
attrs AS (
    SELECT l.*, d.card_name AS src_card_name,
        CASE WHEN l.trans_type IN (13, 14, 24) THEN d.doc_num END AS doc_num,
        CASE WHEN l.trans_type = 13 THEN coalesce(d.num_at_card, l.ref2)
             WHEN l.trans_type = 14 THEN d.num_at_card
             WHEN l.trans_type = 24 THEN d.counter_ref
             ELSE l.ref2 END AS customer_ref,
        CASE l.trans_type WHEN 13 THEN 'INV' WHEN 14 THEN 'CN' WHEN 24 THEN 'PYMT' WHEN 30 THEN 'JE'
             ELSE '' END AS series,
        CASE WHEN l.rev_source = 'F' OR (coalesce(l.fc_debit, 0) = 0 AND coalesce(l.fc_credit, 0) = 0)
             THEN '{local_currency}' ELSE coalesce(upper(l.fc_currency), '{local_currency}') END AS doc_currency,
        CAST(CASE WHEN l.trans_type IN (13, 14) THEN
                 CASE WHEN coalesce(l.fc_debit, 0) <> 0 OR coalesce(l.fc_credit, 0) <> 0
                      THEN coalesce(l.fc_debit, 0) - coalesce(l.fc_credit, 0)
                      ELSE coalesce(l.debit, 0) - coalesce(l.credit, 0) END
             WHEN l.trans_type = 24 THEN 0 END AS DECIMAL(21,6)) AS gross_amt,
        CAST(CASE WHEN l.trans_type IN (13, 14) THEN
                 CASE WHEN d.paid_sum <> 0 THEN d.paid_sum ELSE d.paid_sum_fc END
             WHEN l.trans_type = 24 THEN
                 CASE WHEN d.no_doc_sum_fc <> 0 AND d.doc_curr <> 'JPY' THEN d.no_doc_sum_fc
                      ELSE d.no_doc_sum END END AS DECIMAL(21,6)) AS paid_amt,
        CASE WHEN l.trans_type IN (13, 14, 24, 18, 19, 46) THEN d.canceled
             WHEN l.trans_type IN (30, -5) THEN 'N' END AS canceled
    FROM lines l
    LEFT JOIN docs d ON d.object_type = l.trans_type AND d.doc_entry = l.created_by
),
amounts AS (
    SELECT *,
        CAST(CASE WHEN trans_type IN (13, 14) AND doc_currency = 'JPY'
                  THEN round(coalesce(gross_amt, 0), 0) - round(coalesce(paid_amt, 0), 0)
                  ELSE coalesce(gross_amt, 0) - coalesce(paid_amt, 0) END AS DECIMAL(21,6)) AS trans_amt
    FROM attrs
),
open_items AS (
    SELECT a.*, c.partner_name, c.slp_name, c.credit_limit,
           datediff('day', a.due_date, DATE '{to_date}') AS d
    FROM amounts a JOIN customers c ON c.card_code = a.short_name
    WHERE a.ref_date <= DATE '{to_date}'
      AND a.trans_type IN (13, 14, 24, 18, 19, 30, 46, -5)
      AND a.intrn_match = 0 AND a.bal_due_deb + a.bal_due_cred <> 0
),
addresses AS (
    SELECT p.card_code,
        coalesce(a.address, '') AS bill_to_address,
        coalesce(a.street, '') AS bill_to_street,
        coalesce(a.city, '') AS bill_to_city,
        coalesce(n.name, '') AS bill_to_country,
        coalesce(a.zip_code, '') AS bill_to_zip_code,
        coalesce(a.street, '') || chr(10) || coalesce(a.block, '') || chr(10) || coalesce(a.building, '')
            || chr(10) || coalesce(a.city, '') || chr(10) || upper(coalesce(n.name, '')) || ' '
            || coalesce(a.zip_code, '') AS bill_to,
        coalesce(a.street_no, '') || chr(10) || coalesce(a.block, '') || chr(10) || coalesce(a.building, '')
            || chr(10) || coalesce(a.city, '') || chr(10) || upper(coalesce(n.name, '')) || ' '
            || coalesce(a.zip_code, '') AS bill_to_single
    FROM partners p
    LEFT JOIN partner_addresses a
        ON a.card_code = p.card_code AND a.address = p.bill_to_def AND a.address_type = 'B'
    LEFT JOIN countries n ON n.code = a.country
    WHERE p.card_type = 'C'
),
statement_rows AS (
    SELECT o.*, ad.bill_to, ad.bill_to_single
    FROM open_items o LEFT JOIN addresses ad ON ad.card_code = o.short_name
    WHERE o.trans_amt <> 0 AND o.canceled NOT IN ('Y', 'C') AND o.trans_type <> 30
),
recon_lines AS (
    SELECT DISTINCT l.recon_num, l.line_seq, l.trans_id, l.trans_row_id, l.short_name, l.is_credit,
           l.recon_sum, l.recon_sum_fc, h.recon_date
    FROM reconciliation_lines l JOIN reconciliations h ON h.recon_num = l.recon_num
    WHERE h.canceled <> 'Y' AND h.recon_type <> 7
      AND h.recon_date < date_trunc('month', DATE '{to_date}')
)
"""


def _buckets(amount: str, suffix: str, bounds: list[tuple[str, str]]) -> str:
    names = ["current", "bracket1", "bracket2", "bracket3", "bracket4", "bracket5"]
    cols = []
    for name, cond in zip(names, bounds):
        col = (name + ("_amt" if name == "current" and not suffix else "")) + suffix
        cols.append(f"CAST(CASE WHEN {cond} THEN {amount} ELSE 0 END AS DECIMAL(21,6)) AS {col}")
    return ",\n       ".join(cols)


_RANGE = ["d <= 0", "d BETWEEN 1 AND 30", "d BETWEEN 31 AND 60", "d BETWEEN 61 AND 90",
          "d BETWEEN 91 AND 120", "d >= 121"]
_DUE_TODAY_LOCAL = ["d < 0", "d BETWEEN 0 AND 30", *_RANGE[2:]]
_DUE_TODAY_FC = ["d < 0", "d BETWEEN 1 AND 30", *_RANGE[2:]]
_DAYS = "CAST(CASE WHEN d = 0 THEN 1 ELSE d END AS INTEGER) AS days"

RANGE_AGING_COLUMNS = _DAYS + ",\n       " + _buckets("trans_amt", "", _RANGE) + ",\n       " + _buckets(
    "trans_amt", "_fc", _RANGE)
DUE_TODAY_AGING_COLUMNS = _DAYS + ",\n       " + _buckets("trans_amt", "", _DUE_TODAY_LOCAL) + ",\n       " + _buckets(
    "trans_amt", "_fc", _DUE_TODAY_FC)

OPEN_LEDGER_ITEMS_SQL = STATEMENT_CTES + """
SELECT trans_id, line_id, trans_type, created_by AS doc_entry, short_name AS card_code,
       ref_date AS doc_date, due_date,
       CAST(coalesce(debit, 0) AS DECIMAL(21,6)) AS debit, CAST(coalesce(credit, 0) AS DECIMAL(21,6)) AS credit,
       CAST(coalesce(fc_debit, 0) AS DECIMAL(21,6)) AS fc_debit,
       CAST(coalesce(fc_credit, 0) AS DECIMAL(21,6)) AS fc_credit, fc_currency, rev_source
FROM open_items
"""

DOCUMENT_ATTRIBUTES_SQL = STATEMENT_CTES + """
SELECT trans_id, line_id, CASE WHEN attrs.trans_type = 30 THEN j.number ELSE doc_num END AS doc_num,
       customer_ref, series, doc_currency, gross_amt, paid_amt, canceled
FROM attrs LEFT JOIN journals j USING (trans_id)
"""

OUTSTANDING_AMOUNTS_SQL = STATEMENT_CTES + """
SELECT trans_id, line_id, trans_amt,
       CAST(coalesce(debit, 0) + coalesce(gross_amt, 0) AS DECIMAL(21,6)) AS trans_amt_d,
       CAST(coalesce(fc_debit, 0) + coalesce(gross_amt, 0) AS DECIMAL(21,6)) AS trans_amt_dfc,
       CAST(coalesce(credit, 0) + coalesce(gross_amt, 0) AS DECIMAL(21,6)) AS trans_amt_c,
       CAST(coalesce(credit, 0) + coalesce(gross_amt, 0) AS DECIMAL(21,6)) AS trans_amt_cfc
FROM amounts
"""

RECEIVABLES_AGING_BUCKETS_SQL = STATEMENT_CTES + f"""
SELECT trans_id, line_id,
       {RANGE_AGING_COLUMNS}
FROM open_items
"""

RECEIVABLES_AGING_DUE_TODAY_SQL = STATEMENT_CTES + f"""
SELECT trans_id, line_id,
       {DUE_TODAY_AGING_COLUMNS}
FROM open_items
"""

BILL_TO_ADDRESSES_SQL = STATEMENT_CTES + """
SELECT card_code, bill_to_address, bill_to_street, bill_to_city, bill_to_country, bill_to_zip_code,
       bill_to, bill_to_single
FROM addresses
"""

RECONCILIATION_TOTALS_SQL = STATEMENT_CTES + """
SELECT trans_id, trans_row_id, is_credit, max(recon_date) AS recon_date,
       CAST(sum(CASE WHEN is_credit = 'C' THEN coalesce(recon_sum, 0) ELSE -coalesce(recon_sum, 0) END)
            AS DECIMAL(21,6)) AS recon_sum,
       CAST(sum(CASE WHEN is_credit = 'C' THEN coalesce(recon_sum_fc, 0) ELSE -coalesce(recon_sum_fc, 0) END)
            AS DECIMAL(21,6)) AS recon_sum_fc
FROM recon_lines
GROUP BY trans_id, trans_row_id, is_credit
"""

_STATEMENT_TAIL = """
       bill_to, slp_name, credit_limit, DATE '{to_date}' AS statement_date"""

STATEMENT_OF_ACCOUNT_SQL = STATEMENT_CTES + f"""
SELECT trans_id, line_id, short_name AS card_code, coalesce(partner_name, src_card_name) AS card_name,
       trans_type, series, doc_num, customer_ref, doc_currency, due_date, trans_amt,
       {RANGE_AGING_COLUMNS},
       {_STATEMENT_TAIL.strip()}
FROM statement_rows
"""

CUSTOMER_STATEMENT_SQL = STATEMENT_CTES + f"""
, sides AS (
    SELECT trans_id, trans_row_id, is_credit FROM recon_lines
    WHERE short_name = '{{bp_code}}' GROUP BY trans_id, trans_row_id, is_credit
)
SELECT s.trans_id, s.line_id, s.short_name AS card_code, coalesce(s.partner_name, s.src_card_name) AS card_name,
       s.trans_type, s.series, s.doc_num, s.customer_ref, s.doc_currency, s.due_date, s.trans_amt,
       {DUE_TODAY_AGING_COLUMNS},
       s.bill_to_single AS bill_to, s.slp_name, s.credit_limit, DATE '{{to_date}}' AS statement_date
FROM statement_rows s
LEFT JOIN sides r ON r.trans_id = s.trans_id AND r.trans_row_id = s.line_id
WHERE s.short_name = '{{bp_code}}'
"""

CUSTOMER_STATEMENT_BATCH_SQL = STATEMENT_CTES + f"""
, sides AS (
    SELECT short_name, trans_id, trans_row_id, is_credit FROM recon_lines
    GROUP BY short_name, trans_id, trans_row_id, is_credit
), aged AS (
    SELECT s.short_name, s.trans_id, s.line_id, s.doc_currency, s.trans_amt,
           {DUE_TODAY_AGING_COLUMNS}
    FROM statement_rows s
)
SELECT a.short_name AS bp_code, a.trans_id, a.line_id, a.doc_currency, a.trans_amt, a.days,
       a.current_amt, a.bracket1, a.bracket2, a.bracket3, a.bracket4, a.bracket5
FROM aged a
LEFT JOIN sides r ON r.short_name = a.short_name AND r.trans_id = a.trans_id AND r.trans_row_id = a.line_id
"""

# The statement of every customer with range aging, for the summaries below.
_STATEMENT_VIEW = f"""
, stmt AS (
    SELECT trans_id, line_id, short_name AS card_code, coalesce(partner_name, src_card_name) AS card_name,
           trans_type, doc_currency, due_date, trans_amt, slp_name, credit_limit,
           {RANGE_AGING_COLUMNS}
    FROM statement_rows
)
"""

_SIX_SUMS = ", ".join(
    f"CAST(sum({c}) AS DECIMAL(21,6)) AS {c}"
    for c in ["trans_amt", "current_amt", "bracket1", "bracket2", "bracket3", "bracket4", "bracket5"]
)

RECEIVABLES_AGING_BY_CUSTOMER_SQL = STATEMENT_CTES + _STATEMENT_VIEW + f"""
SELECT card_code, doc_currency, count(*) AS items, {_SIX_SUMS}
FROM stmt GROUP BY card_code, doc_currency
"""

RECEIVABLES_AGING_BY_SALESPERSON_SQL = STATEMENT_CTES + _STATEMENT_VIEW + f"""
SELECT slp_name, doc_currency, count(DISTINCT card_code) AS customers, {_SIX_SUMS}
FROM stmt GROUP BY slp_name, doc_currency
"""

RECEIVABLES_AGING_BY_CURRENCY_SQL = STATEMENT_CTES + _STATEMENT_VIEW + f"""
SELECT doc_currency, count(DISTINCT card_code) AS customers, count(*) AS items, {_SIX_SUMS}
FROM stmt GROUP BY doc_currency
"""

STATEMENT_CURRENCY_TOTALS_SQL = STATEMENT_CTES + _STATEMENT_VIEW + """
SELECT card_code, doc_currency, count(*) AS items, CAST(sum(trans_amt) AS DECIMAL(21,6)) AS total,
       CAST(sum(bracket1 + bracket2 + bracket3 + bracket4 + bracket5) AS DECIMAL(21,6)) AS overdue,
       min(due_date) AS oldest_due_date
FROM stmt GROUP BY card_code, doc_currency
"""

TOP_OVERDUE_CUSTOMERS_SQL = STATEMENT_CTES + _STATEMENT_VIEW + """
, per AS (
    SELECT doc_currency, card_code, max(card_name) AS card_name,
           CAST(sum(bracket3 + bracket4 + bracket5) AS DECIMAL(21,6)) AS overdue_amt
    FROM stmt GROUP BY doc_currency, card_code
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY doc_currency ORDER BY overdue_amt DESC, card_code)
                   AS INTEGER) AS rank
    FROM per WHERE overdue_amt > 0
)
SELECT doc_currency, rank, card_code, card_name, overdue_amt FROM ranked WHERE rank <= {k}
"""

CREDIT_LIMIT_EXPOSURE_SQL = STATEMENT_CTES + _STATEMENT_VIEW + """
, per AS (
    SELECT card_code, max(credit_limit) AS credit_limit,
           CAST(coalesce(sum(CASE WHEN doc_currency = '{local_currency}' THEN trans_amt END), 0)
                AS DECIMAL(21,6)) AS open_local
    FROM stmt GROUP BY card_code
)
SELECT card_code, open_local, credit_limit,
       CAST(credit_limit - open_local AS DECIMAL(21,6)) AS headroom,
       open_local > credit_limit AS over_limit
FROM per
"""

UNAPPLIED_PAYMENTS_SQL = STATEMENT_CTES + _STATEMENT_VIEW + """
SELECT card_code, doc_currency,
       count(*) FILTER (WHERE trans_type = 24) AS payments,
       CAST(-coalesce(sum(trans_amt) FILTER (WHERE trans_type = 24), 0) AS DECIMAL(21,6)) AS unapplied_amt,
       CAST(coalesce(sum(trans_amt) FILTER (WHERE trans_type = 13), 0) AS DECIMAL(21,6)) AS open_invoice_amt,
       CAST(coalesce(sum(trans_amt) FILTER (WHERE trans_type = 14), 0) AS DECIMAL(21,6)) AS open_credit_amt,
       CAST(sum(trans_amt) AS DECIMAL(21,6)) AS net_amt
FROM stmt GROUP BY card_code, doc_currency
"""

FIFO_PAYMENT_APPLICATION_SQL = STATEMENT_CTES + _STATEMENT_VIEW + """
, credits AS (
    SELECT card_code, doc_currency, -coalesce(sum(trans_amt) FILTER (WHERE trans_amt < 0), 0) AS credit
    FROM stmt GROUP BY card_code, doc_currency
), debits AS (
    SELECT s.*, coalesce(sum(trans_amt) OVER (
               PARTITION BY card_code, doc_currency
               ORDER BY due_date NULLS LAST, trans_id, line_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM stmt s WHERE trans_amt > 0
)
SELECT d.trans_id, d.line_id, d.card_code, d.doc_currency, d.due_date, d.trans_amt,
       CAST(least(d.trans_amt, greatest(c.credit - d.before, 0)) AS DECIMAL(21,6)) AS applied,
       CAST(d.trans_amt - least(d.trans_amt, greatest(c.credit - d.before, 0)) AS DECIMAL(21,6)) AS remaining
FROM debits d JOIN credits c ON c.card_code = d.card_code AND c.doc_currency = d.doc_currency
"""


def month_end_receivables_aging_sql(month_end_dates, local_currency: str = "USD") -> str:
    """Receivables aging per currency at each given month end, one statement per date."""
    parts = [
        f"SELECT DATE '{end}' AS month_end, * FROM ("
        f"{RECEIVABLES_AGING_BY_CURRENCY_SQL.format(to_date=end, local_currency=local_currency)})"
        for end in month_end_dates
    ]
    return "\nUNION ALL\n".join(parts)
