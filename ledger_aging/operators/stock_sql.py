"""Expected-result SQL (DuckDB dialect) for the stock aging queries.

Each constant states what a query returns, written independently of the DataFrame code:
the "received later" total is a correlated subquery instead of a chunked window, and
the rounded-up average cost uses exact integer arithmetic because DuckDB divides
decimals as doubles.  Placeholders: ``{aging_date}`` (``YYYY-MM-DD``) and the four code
bounds, all open.  Tables are views named as in the ledger.
"""

# Distinct in-scope movements, balances with average cost, receipts with newer totals.
STOCK_CHAIN_CTES = """
WITH m AS (
    SELECT DISTINCT trans_num, item_code, whs_code, doc_date, in_qty, out_qty, trans_value
    FROM stock_movements
    WHERE doc_date <= DATE '{aging_date}'
),
sums AS (
    SELECT item_code, whs_code,
           sum(coalesce(in_qty, 0) - coalesce(out_qty, 0)) AS q,
           sum(coalesce(trans_value, 0)) AS v
    FROM m GROUP BY item_code, whs_code
),
bal0 AS (
    SELECT item_code, whs_code,
           CAST(trunc(q, 3) AS DECIMAL(18,3)) AS on_hand,
           CAST(v AS DECIMAL(21,6)) AS trans_value
    FROM sums
    WHERE (q <> 0 OR v <> 0) AND item_code IN (SELECT item_code FROM item_master)
),
bal AS (
    SELECT item_code, whs_code, on_hand, trans_value,
           CASE WHEN on_hand = 0 THEN CAST(0 AS DECIMAL(16,4)) ELSE CAST(
               CAST(a // b + CASE WHEN a % b <> 0 AND (a > 0) = (b > 0) THEN 1 ELSE 0 END AS DECIMAL(38,0))
               * 0.0001 AS DECIMAL(16,4)) END AS avg_price
    FROM (SELECT *, CAST(trans_value * 1000000 AS HUGEINT) * 10 AS a,
                 CAST(on_hand * 1000 AS HUGEINT) AS b FROM bal0)
),
rec AS (
    SELECT trans_num, item_code, whs_code, doc_date, in_qty
    FROM m
    WHERE coalesce(in_qty, 0) <> 0
      AND (item_code, whs_code) IN (SELECT (item_code, whs_code) FROM item_warehouses)
),
layers AS (
    SELECT r.*,
           CAST((SELECT sum(r2.in_qty) FROM rec r2
                 WHERE r2.item_code = r.item_code AND r2.whs_code = r.whs_code
                   AND r2.trans_num > r.trans_num) AS DECIMAL(21,6)) AS newer_qty
    FROM rec r
),
fifo AS (
    SELECT l.trans_num, l.item_code, l.whs_code, l.doc_date, b.on_hand, b.avg_price,
           b.trans_value AS ledger_value, l.in_qty, l.newer_qty,
           CAST(CASE
               WHEN l.in_qty + coalesce(l.newer_qty, 0) <= b.on_hand THEN l.in_qty
               WHEN b.on_hand - coalesce(l.newer_qty, 0) > 0 THEN b.on_hand - coalesce(l.newer_qty, 0)
               ELSE 0 END AS DECIMAL(21,6)) AS remaining,
           datediff('day', l.doc_date, DATE '{aging_date}') AS age
    FROM layers l JOIN bal b ON b.item_code = l.item_code AND b.whs_code = l.whs_code
),
pairs AS (
    SELECT item_code, whs_code, on_hand, avg_price, ledger_value,
           CAST(sum(CASE WHEN age <= 30 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS q1,
           CAST(sum(CASE WHEN age BETWEEN 31 AND 60 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS q2,
           CAST(sum(CASE WHEN age BETWEEN 61 AND 90 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS q3,
           CAST(sum(CASE WHEN age BETWEEN 91 AND 120 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS q4,
           CAST(sum(CASE WHEN age BETWEEN 121 AND 365 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS q5,
           CAST(sum(CASE WHEN age > 365 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS q6
    FROM fifo GROUP BY item_code, whs_code, on_hand, avg_price, ledger_value
),
valued AS (
    SELECT *,
           CAST(trunc(avg_price * on_hand, 2) AS DECIMAL(19,2)) AS tv,
           CAST(round(q1 * avg_price, 2) AS DECIMAL(19,2)) AS v1,
           CAST(round(q2 * avg_price, 2) AS DECIMAL(19,2)) AS v2,
           CAST(round(q3 * avg_price, 2) AS DECIMAL(19,2)) AS v3,
           CAST(round(q4 * avg_price, 2) AS DECIMAL(19,2)) AS v4,
           CAST(round(q5 * avg_price, 2) AS DECIMAL(19,2)) AS v5,
           CAST(round(q6 * avg_price, 2) AS DECIMAL(19,2)) AS v6
    FROM pairs
),
fixed AS (
    SELECT *,
        tv <> v1 + v2 + v3 + v4 + v5 AS needs,
        tv - (v1 + v2 + v3 + v4 + v5 + v6) AS residual,
        CASE WHEN v6 <> 0 THEN 6 WHEN v5 <> 0 THEN 5 WHEN v4 <> 0 THEN 4
             WHEN v3 <> 0 THEN 3 WHEN v2 <> 0 THEN 2 WHEN v1 <> 0 THEN 1 ELSE 0 END AS oldest
    FROM valued
),
aging AS (
    SELECT f.item_code, f.whs_code, i.item_name, i.uom, w.whs_name, g.item_group_name,
           f.on_hand, f.avg_price, f.tv AS trans_value, f.ledger_value,
           f.q1 AS age_qty1, f.q2 AS age_qty2, f.q3 AS age_qty3,
           f.q4 AS age_qty4, f.q5 AS age_qty5, f.q6 AS age_qty6,
           CAST(CASE WHEN needs AND oldest = 1 THEN v1 + residual ELSE v1 END AS DECIMAL(19,2)) AS age_value1,
           CAST(CASE WHEN needs AND oldest = 2 THEN v2 + residual ELSE v2 END AS DECIMAL(19,2)) AS age_value2,
           CAST(CASE WHEN needs AND oldest = 3 THEN v3 + residual ELSE v3 END AS DECIMAL(19,2)) AS age_value3,
           CAST(CASE WHEN needs AND oldest = 4 THEN v4 + residual ELSE v4 END AS DECIMAL(19,2)) AS age_value4,
           CAST(CASE WHEN needs AND oldest = 5 THEN v5 + residual ELSE v5 END AS DECIMAL(19,2)) AS age_value5,
           CAST(CASE WHEN needs AND oldest = 6 THEN v6 + residual ELSE v6 END AS DECIMAL(19,2)) AS age_value6,
           DATE '{aging_date}' AS aging_date
    FROM fixed f
    JOIN item_master i ON i.item_code = f.item_code
    LEFT JOIN warehouses w ON w.whs_code = f.whs_code
    LEFT JOIN item_groups g ON g.item_group_code = i.item_group_code
)
"""

ON_HAND_BALANCE_SQL = STOCK_CHAIN_CTES + """
SELECT item_code, whs_code, on_hand, trans_value, avg_price FROM bal
"""

RECEIPT_LAYERS_SQL = STOCK_CHAIN_CTES + """
SELECT trans_num, item_code, whs_code, doc_date, in_qty, newer_qty FROM layers
"""

FIFO_REMAINING_QUANTITY_SQL = STOCK_CHAIN_CTES + """
SELECT trans_num, item_code, whs_code, doc_date, on_hand, avg_price, remaining FROM fifo
"""

BUCKET_QUANTITIES_SQL = STOCK_CHAIN_CTES + """
SELECT item_code, whs_code, doc_date,
       CAST(sum(CASE WHEN age <= 30 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS qty1,
       CAST(sum(CASE WHEN age BETWEEN 31 AND 60 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS qty2,
       CAST(sum(CASE WHEN age BETWEEN 61 AND 90 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS qty3,
       CAST(sum(CASE WHEN age BETWEEN 91 AND 120 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS qty4,
       CAST(sum(CASE WHEN age BETWEEN 121 AND 365 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS qty5,
       CAST(sum(CASE WHEN age > 365 THEN remaining ELSE 0 END) AS DECIMAL(21,6)) AS qty6,
       CAST(sum(remaining) AS DECIMAL(21,6)) AS total
FROM fifo GROUP BY item_code, whs_code, doc_date
"""

STOCK_AGING_SQL = STOCK_CHAIN_CTES + """
SELECT item_code, whs_code, item_name, uom, whs_name, item_group_name, on_hand, avg_price,
       trans_value, age_qty1, age_qty2, age_qty3, age_qty4, age_qty5, age_qty6,
       age_value1, age_value2, age_value3, age_value4, age_value5, age_value6, aging_date
FROM aging
"""

STOCK_VALUATION_GAP_SQL = STOCK_CHAIN_CTES + """
SELECT item_code, whs_code, on_hand, ledger_value, trans_value AS reported_value,
       CAST(trans_value - ledger_value AS DECIMAL(21,6)) AS gap,
       CAST(age_value1 + age_value2 + age_value3 + age_value4 + age_value5 + age_value6
            AS DECIMAL(19,2)) AS bucket_sum,
       (age_value1 + age_value2 + age_value3 + age_value4 + age_value5 + age_value6) <> trans_value
           AS unbalanced
FROM aging
"""

STOCK_AGING_BY_WAREHOUSE_SQL = STOCK_CHAIN_CTES + """
SELECT whs_code, max(whs_name) AS whs_name, count(*) AS pairs,
       CAST(sum(trans_value) AS DECIMAL(19,2)) AS trans_value,
       CAST(sum(age_value1) AS DECIMAL(19,2)) AS age_value1,
       CAST(sum(age_value2) AS DECIMAL(19,2)) AS age_value2,
       CAST(sum(age_value3) AS DECIMAL(19,2)) AS age_value3,
       CAST(sum(age_value4) AS DECIMAL(19,2)) AS age_value4,
       CAST(sum(age_value5) AS DECIMAL(19,2)) AS age_value5,
       CAST(sum(age_value6) AS DECIMAL(19,2)) AS age_value6
FROM aging GROUP BY whs_code
"""

STOCK_AGING_BY_ITEM_GROUP_SQL = STOCK_CHAIN_CTES + """
SELECT item_group_name, count(*) AS pairs,
       CAST(sum(trans_value) AS DECIMAL(19,2)) AS trans_value,
       CAST(sum(age_value1) AS DECIMAL(19,2)) AS age_value1,
       CAST(sum(age_value2) AS DECIMAL(19,2)) AS age_value2,
       CAST(sum(age_value3) AS DECIMAL(19,2)) AS age_value3,
       CAST(sum(age_value4) AS DECIMAL(19,2)) AS age_value4,
       CAST(sum(age_value5) AS DECIMAL(19,2)) AS age_value5,
       CAST(sum(age_value6) AS DECIMAL(19,2)) AS age_value6
FROM aging GROUP BY item_group_name
"""

NEGATIVE_STOCK_BALANCES_SQL = STOCK_CHAIN_CTES + """
SELECT b.item_code, b.whs_code, b.on_hand, b.trans_value,
       max(m.doc_date) AS last_doc_date, count(*) AS movements
FROM bal b JOIN m ON m.item_code = b.item_code AND m.whs_code = b.whs_code
WHERE b.on_hand < 0
GROUP BY b.item_code, b.whs_code, b.on_hand, b.trans_value
"""

SLOW_MOVING_STOCK_SQL = STOCK_CHAIN_CTES + """
SELECT b.item_code, b.whs_code, b.on_hand, b.trans_value,
       max(CASE WHEN m.out_qty > 0 THEN m.doc_date END) AS last_issue_date,
       max(CASE WHEN m.in_qty > 0 THEN m.doc_date END) AS last_receipt_date
FROM bal b JOIN m ON m.item_code = b.item_code AND m.whs_code = b.whs_code
WHERE b.on_hand > 0
GROUP BY b.item_code, b.whs_code, b.on_hand, b.trans_value
HAVING count(CASE WHEN m.out_qty > 0
                   AND m.doc_date > DATE '{aging_date}' - INTERVAL {idle_days} DAY THEN 1 END) = 0
"""

STOCK_LEVEL_ALERTS_SQL = STOCK_CHAIN_CTES + """
SELECT w.item_code, w.whs_code, coalesce(b.on_hand, CAST(0 AS DECIMAL(18,3))) AS on_hand,
       w.min_stock, w.max_stock,
       CASE WHEN coalesce(b.on_hand, 0) < w.min_stock THEN 'below_min'
            WHEN coalesce(b.on_hand, 0) > w.max_stock THEN 'above_max'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM item_warehouses) w
LEFT JOIN bal b ON b.item_code = w.item_code AND b.whs_code = w.whs_code
WHERE w.min_stock IS NOT NULL OR w.max_stock IS NOT NULL
"""


def month_end_stock_aging_sql(month_end_dates) -> str:
    """Stock aging per warehouse at each given month end, one aging run per date."""
    parts = [
        f"SELECT DATE '{end}' AS month_end, whs_code, pairs, trans_value, age_value1, age_value2, "
        f"age_value3, age_value4, age_value5, age_value6 "
        f"FROM ({STOCK_AGING_BY_WAREHOUSE_SQL.format(aging_date=end)})"
        for end in month_end_dates
    ]
    return "\nUNION ALL\n".join(parts)

STOCK_AGING_BY_ITEM_SQL = STOCK_CHAIN_CTES + """
SELECT item_code, max(item_name) AS item_name, count(*) AS warehouses,
       CAST(sum(on_hand) AS DECIMAL(21,3)) AS on_hand,
       CAST(sum(trans_value) AS DECIMAL(19,2)) AS trans_value,
       CAST(sum(age_value1) AS DECIMAL(19,2)) AS age_value1,
       CAST(sum(age_value2) AS DECIMAL(19,2)) AS age_value2,
       CAST(sum(age_value3) AS DECIMAL(19,2)) AS age_value3,
       CAST(sum(age_value4) AS DECIMAL(19,2)) AS age_value4,
       CAST(sum(age_value5) AS DECIMAL(19,2)) AS age_value5,
       CAST(sum(age_value6) AS DECIMAL(19,2)) AS age_value6
FROM aging GROUP BY item_code
"""

ITEM_ABC_CLASSES_SQL = """
WITH issues AS (
  SELECT DISTINCT trans_num, item_code, trans_value FROM stock_movements
  WHERE out_qty > 0 AND trans_type <> 67 AND doc_date > DATE '{year_end}' - INTERVAL 1 YEAR AND doc_date <= DATE '{year_end}'
), valued AS (
  SELECT m.item_code, CAST(COALESCE(-sum(trans_value), 0) AS DECIMAL(21,6)) AS issued_value
  FROM item_master m LEFT JOIN issues i ON m.item_code = i.item_code GROUP BY m.item_code
), ranked AS (
  SELECT *, row_number() OVER w AS rank, sum(issued_value) OVER w - issued_value AS before,
    sum(CASE WHEN issued_value > 0 THEN issued_value END) OVER () AS total
  FROM valued WINDOW w AS (ORDER BY issued_value DESC, item_code ROWS UNBOUNDED PRECEDING)
)
SELECT item_code, issued_value, rank, CASE WHEN issued_value <= 0 THEN 'C' WHEN before * 100 < total * 80 THEN 'A'
  WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

# Every need meets every spare of its item; the shared part of their stretches is what moves.
STOCK_TRANSFER_PLAN_SQL = STOCK_CHAIN_CTES + """,
gaps AS (
    SELECT DISTINCT w.item_code, w.whs_code, coalesce(b.on_hand, 0) - coalesce(w.min_stock, 0) AS excess
    FROM item_warehouses w LEFT JOIN bal b ON b.item_code = w.item_code AND b.whs_code = w.whs_code
    WHERE w.locked <> 'Y'
),
lined AS (
    SELECT *, sum(abs(excess)) OVER (PARTITION BY item_code, excess < 0 ORDER BY abs(excess) DESC, whs_code) AS stop
    FROM gaps WHERE excess <> 0
),
needs AS (SELECT item_code, whs_code, stop - abs(excess) AS start, stop FROM lined WHERE excess < 0),
spares AS (SELECT item_code, whs_code, stop - excess AS start, stop FROM lined WHERE excess > 0),
spared AS (SELECT item_code, max(stop) AS stop FROM spares GROUP BY item_code)
SELECT n.item_code, n.whs_code AS to_whs, s.whs_code AS from_whs,
       CAST(least(n.stop, s.stop) - greatest(n.start, s.start) AS DECIMAL(21,6)) AS quantity
FROM needs n JOIN spares s ON s.item_code = n.item_code AND s.start < n.stop AND n.start < s.stop
UNION ALL
SELECT n.item_code, n.whs_code, NULL, CAST(n.stop - greatest(n.start, coalesce(s.stop, 0)) AS DECIMAL(21,6))
FROM needs n LEFT JOIN spared s ON s.item_code = n.item_code
WHERE n.stop > coalesce(s.stop, 0)
"""

# ``aging_date`` is the closing date.  The chain runs over the movements entered by then.
CLOSE_STOCK_LEDGER_SQL = STOCK_CHAIN_CTES.replace(
    "WHERE doc_date <= DATE '{aging_date}'", "WHERE doc_date <= DATE '{aging_date}' AND CAST(create_ts AS DATE) <= DATE '{aging_date}'"
) + """,
kept AS (
    SELECT r.item_code, r.whs_code, coalesce(min(f.trans_num) FILTER (f.remaining <> 0), max(r.trans_num)) AS first_kept
    FROM rec r LEFT JOIN fifo f ON f.trans_num = r.trans_num
    GROUP BY r.item_code, r.whs_code
),
ledger AS (
    SELECT DISTINCT trans_num, item_code, whs_code, doc_date, in_qty, out_qty, trans_value, create_ts FROM stock_movements
),
marked AS (
    SELECT l.*, l.doc_date > DATE '{aging_date}' OR CAST(l.create_ts AS DATE) > DATE '{aging_date}'
                OR (coalesce(l.in_qty, 0) <> 0 AND coalesce(l.trans_num >= k.first_kept, false)) AS stays
    FROM ledger l LEFT JOIN kept k ON k.item_code = l.item_code AND k.whs_code = l.whs_code
)
SELECT trans_num, item_code, whs_code, doc_date, in_qty, out_qty, trans_value, create_ts, false AS opening
FROM marked WHERE stays
UNION ALL
SELECT min(trans_num), item_code, whs_code, DATE '{aging_date}', CAST(0 AS DECIMAL(21,6)),
       CAST(sum(coalesce(out_qty, 0) - coalesce(in_qty, 0)) AS DECIMAL(21,6)),
       CAST(sum(coalesce(trans_value, 0)) AS DECIMAL(21,6)), max(create_ts), true
FROM marked WHERE NOT stays GROUP BY item_code, whs_code
"""
