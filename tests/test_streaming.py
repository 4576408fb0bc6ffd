"""Streaming summaries equal the batch answer over distinct rows, across restarts and re-sent files."""

import os

import duckdb
from pyspark.sql import functions as F

from ledger_aging.sources.tables import scan_table
from ledger_aging.streaming import jobs

from .helpers import as_bag


def deliver(spark, table_dir, table, key, folder, slots):
    rows = scan_table(spark, table_dir, table)
    slot = F.pmod(F.xxhash64(key), F.lit(4))
    for i in slots:
        rows.where(slot == i).write.mode("append").parquet(folder)


def expected(table_dir, sql):
    con = duckdb.connect()
    for name in ("stock_movements", "journal_lines", "partners"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(table_dir, name)}.parquet'")
    return as_bag(con.execute(sql).fetchall())


def run_twice(spark, tmp_path, start, table_dir, table, key):
    """First two deliveries, then a restart that sees the rest plus a re-sent delivery."""
    source, ckpt, out = (str(tmp_path / n) for n in ("source", "ckpt", "out"))
    deliver(spark, table_dir, table, key, source, [1, 3])
    start(source, ckpt, out).awaitTermination()
    deliver(spark, table_dir, table, key, source, [0, 2, 3])
    start(source, ckpt, out).awaitTermination()
    return out


ON_HAND_SQL = """
SELECT item_code, whs_code, CAST(sum(coalesce(in_qty,0) - coalesce(out_qty,0)) AS DECIMAL(21,6)),
       CAST(sum(coalesce(trans_value,0)) AS DECIMAL(21,6)), count(*)
FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY 1, 2
"""


def test_on_hand_balance_stream(spark, data_root, tmp_path):
    table_dir = f"{data_root}/odd"
    out = run_twice(spark, tmp_path, lambda s, c, o: jobs.stream_on_hand_balance(spark, s, c, o, max_files_per_trigger=1),
                    table_dir, "stock_movements", "trans_num")
    got = jobs.current_state(spark, out, jobs.ON_HAND_KEYS, jobs.ON_HAND_VALUES)
    assert as_bag(got.collect()) == expected(table_dir, ON_HAND_SQL)


DAILY_SQL = """
SELECT doc_date, whs_code,
  CAST(sum(CASE WHEN in_qty > 0 THEN in_qty ELSE 0 END) AS DECIMAL(21,6)),
  CAST(sum(CASE WHEN in_qty < 0 THEN -in_qty ELSE 0 END) AS DECIMAL(21,6)),
  CAST(sum(coalesce(out_qty, 0)) AS DECIMAL(21,6)),
  CAST(sum(CASE WHEN trans_value > 0 THEN trans_value ELSE 0 END) AS DECIMAL(21,6)),
  CAST(sum(CASE WHEN trans_value < 0 THEN -trans_value ELSE 0 END) AS DECIMAL(21,6))
FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY 1, 2
"""


def test_daily_stock_flow_stream(spark, data_root, tmp_path):
    table_dir = f"{data_root}/odd"
    out = run_twice(spark, tmp_path, lambda s, c, o: jobs.stream_daily_stock_flow(spark, s, c, o),
                    table_dir, "stock_movements", "trans_num")
    got = jobs.current_state(spark, out, jobs.DAILY_FLOW_KEYS, jobs.DAILY_FLOW_VALUES)
    assert as_bag(got.collect()) == expected(table_dir, DAILY_SQL)


OPEN_SQL = """
SELECT short_name, count(*) FILTER (WHERE coalesce(bal_due_deb,0) - coalesce(bal_due_cred,0) <> 0),
       CAST(sum(coalesce(bal_due_deb,0) - coalesce(bal_due_cred,0)) AS DECIMAL(21,6))
FROM (SELECT DISTINCT * FROM journal_lines)
WHERE intrn_match = 0 AND short_name IN (SELECT card_code FROM partners WHERE card_type = 'C')
GROUP BY 1
"""


def test_open_receivables_stream(spark, data_root, tmp_path):
    table_dir = f"{data_root}/odd"
    partners = scan_table(spark, table_dir, "partners")
    out = run_twice(spark, tmp_path, lambda s, c, o: jobs.stream_open_receivables(spark, s, partners, c, o),
                    table_dir, "journal_lines", "trans_id")
    got = jobs.current_state(spark, out, jobs.OPEN_RECEIVABLE_KEYS, jobs.OPEN_RECEIVABLE_VALUES)
    assert as_bag(got.collect()) == expected(table_dir, OPEN_SQL)


def test_movement_dedup_stream_writes_each_row_once(spark, data_root, tmp_path):
    table_dir = f"{data_root}/odd"
    out = run_twice(spark, tmp_path, lambda s, c, o: jobs.stream_movement_dedup(spark, s, c, o),
                    table_dir, "stock_movements", "trans_num")
    got = spark.read.parquet(out)
    assert as_bag(got.collect()) == expected(table_dir, "SELECT DISTINCT * FROM stock_movements")


def test_state_is_kept_on_disk_unless_the_session_says_otherwise(spark, data_root, tmp_path):
    source = str(tmp_path / "source")
    deliver(spark, f"{data_root}/odd", "stock_movements", "trans_num", source, [1])
    for store, kept_as in ((None, "*.zip"), ("org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider", "*.delta")):
        if store:
            spark.conf.set(jobs.STATE_STORE_CONF, store)
        try:
            checkpoint = tmp_path / kept_as[2:]
            jobs.stream_daily_stock_flow(spark, source, str(checkpoint), f"{checkpoint}-out").awaitTermination()
            assert list((checkpoint / "state").rglob(kept_as))
            assert spark.conf.get(jobs.STATE_STORE_CONF, None) == store
        finally:
            spark.conf.unset(jobs.STATE_STORE_CONF)


def test_state_does_not_count_its_rows(spark, data_root, tmp_path):
    source = str(tmp_path / "source")
    deliver(spark, f"{data_root}/odd", "stock_movements", "trans_num", source, [1])
    query = jobs.stream_on_hand_balance(spark, source, str(tmp_path / "ckpt"), str(tmp_path / "out"))
    query.awaitTermination()
    assert {o.numRowsTotal for p in query.recentProgress for o in p.stateOperators} <= {0, -1}
    assert spark.conf.get(jobs.COUNT_ROWS_CONF, None) is None
