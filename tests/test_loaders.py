"""Cleaning loaders: repeats once, NULL keys, unknown references and conflicting keys quarantined."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledger_aging import schemas
from ledger_aging.plans import loads
from ledger_aging.sources import loaders
from ledger_aging.sources.storage import new_run_dir


def _write_tables(spark, root, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


# Ledger and master rows in these tests are made up, with deliberate defects.
def _movement(tn, item="I1", whs="W1", comment=None):
    return (tn, item, whs, dt.date(2024, 1, 1), Decimal(1), None, Decimal(5), 20, None,
            dt.datetime(2024, 1, 2), comment)


def test_stock_loader_quarantines_and_counts(spark, tmp_path):
    root = str(tmp_path / "raw")
    rows = [
        _movement(1), _movement(1),              # an exact repeat: kept once
        _movement(2, comment="a"), _movement(2, comment="b"),  # conflicting versions: both rejected
        _movement(3, item="I1 "),                # unknown item (trailing blank)
        _movement(4, whs="main"),                # unknown warehouse (lower case)
        _movement(None),                         # NULL key
        _movement(5),
    ]
    _write_tables(spark, root, {
        "stock_movements": rows,
        "item_master": [("I1", "Widget", 1, "EA", "Y", dt.date(2018, 1, 1))],
        "warehouses": [("W1", "Main", "HQ", "N")],
    })
    out = str(tmp_path / "out")
    result = loaders.load_stock_movements(spark, root, out)
    assert sorted(r.trans_num for r in result.accepted.collect()) == [1, 5]
    reasons = {(r.trans_num, r.comments): r.reject_reason for r in result.quarantine.collect()}
    assert reasons == {
        (2, "a"): "conflicting_key", (2, "b"): "conflicting_key", (3, None): "unknown_item",
        (4, None): "unknown_warehouse", (None, None): "null_key",
    }
    distinct_input = spark.read.parquet(f"{root}/stock_movements.parquet").distinct().count()
    assert result.accepted.count() + result.quarantine.count() == distinct_input


def test_master_data_counts(spark, tmp_path):
    root = str(tmp_path / "raw")
    masters = {
        "item_master": [("I1", "A", 1, "EA", "Y", dt.date(2018, 1, 1))] * 2
        + [("I2", "B", 1, "EA", "Y", dt.date(2018, 1, 1)), ("I2", "C", 1, "EA", "Y", dt.date(2018, 1, 1))],
        "item_warehouses": [("I1", "W1", None, None, "N")],
        "warehouses": [("W1", "Main", "HQ", "N"), (None, "X", "HQ", "N")],
        "item_groups": [(1, "Parts")],
        "partners": [],
        "partner_addresses": [],
        "salespeople": [(1, "Ann", "Y")],
    }
    _write_tables(spark, root, masters)
    stats = {r.table_name: (r.rows_read, r.rows_written, r.rows_rejected)
             for r in loads.load_master_data(spark, root, str(tmp_path / "out")).collect()}
    assert stats["item_master"] == (4, 1, 2)
    assert stats["warehouses"] == (2, 1, 1)
    assert stats["partners"] == (0, 0, 0)


def test_rerun_writes_a_new_folder(spark, data_root):
    root = f"{data_root}/sf0.001"
    first = loads.load_source_documents(spark, root)
    second = loads.load_source_documents(spark, root)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert first.where(~F.col("object_type").isin(13, 14, 24, 18, 19, 46)).count() == 0
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")


def test_reconciliation_lines_carry_their_header(spark, data_root):
    lines = loads.load_reconciliations(spark, f"{data_root}/sf0.001")
    assert lines.where(F.col("recon_type").isNull() & F.col("canceled").isNull()).count() == 0
    assert lines.groupBy("recon_num", "line_seq").count().where("count > 1").count() == 0


def test_loaders_match_expected_sql(spark, data_root, tmp_path):
    import os

    from ledger_aging.schemas import TABLE_KEYS
    from ledger_aging.sources import loaders_sql

    from .helpers import assert_same_rows

    table_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "out")
    assert_same_rows(loads.load_stock_movements(spark, table_dir, out + "/a"), table_dir,
                     loaders_sql.STOCK_MOVEMENTS_ACCEPTED_SQL)
    assert_same_rows(loads.load_journal_lines(spark, table_dir, out + "/b"), table_dir,
                     loaders_sql.JOURNAL_LINES_ACCEPTED_SQL)
    assert_same_rows(loads.load_source_documents(spark, table_dir, out + "/c"), table_dir,
                     loaders_sql.SOURCE_DOCUMENTS_ACCEPTED_SQL)
    assert_same_rows(loads.load_reconciliations(spark, table_dir, out + "/d"), table_dir,
                     loaders_sql.RECONCILIATIONS_ACCEPTED_SQL)
    assert_same_rows(loads.load_master_data(spark, table_dir, out + "/e"), table_dir,
                     loaders_sql.master_counts_sql([(n, TABLE_KEYS[n]) for n in loaders.MASTER_TABLES]))


def test_loads_run_again_into_the_same_folder(spark, data_root, tmp_path):
    from ledger_aging.sources.snapshots import COMMIT_MARKER

    root, out = f"{data_root}/sf0.001", str(tmp_path / "again")
    first = sorted(map(tuple, loads.load_source_documents(spark, root, out).collect()), key=repr)
    # A run that was stopped: files in place, no commit marker.
    stopped = tmp_path / "again" / "source_documents" / "version=r9-stopped"
    stopped.mkdir()
    assert not (stopped / COMMIT_MARKER).exists()
    assert sorted(map(tuple, loads.load_source_documents(spark, root, out).collect()), key=repr) == first


def test_lines_of_rejected_headers_have_their_own_reason(spark, tmp_path):
    root = str(tmp_path / "raw")
    header = "recon_num long, recon_date date, recon_type int, canceled string, create_ts timestamp_ntz"
    line = ("recon_num long, line_seq int, trans_id long, trans_row_id int, short_name string, is_credit string, "
            "recon_sum decimal(21,6), recon_sum_fc decimal(21,6), src_obj_typ int")
    spark.createDataFrame([(1, None, 0, "N", None), (2, None, 0, "N", None), (2, None, 0, "Y", None)], header).write.parquet(f"{root}/reconciliations")
    spark.createDataFrame([(n, 0, 1, 0, "C1", "C", None, None, 13) for n in (1, 2, 3)], line).write.parquet(f"{root}/reconciliation_lines.parquet")
    lines, headers = loaders.load_reconciliations(spark, f"file://{root}", str(tmp_path / "out"))
    assert [r.recon_num for r in lines.accepted.collect()] == [1]
    assert {r.recon_num: r.reject_reason for r in lines.quarantine.collect()} == {2: "rejected_header", 3: "no_header"}
    assert headers.quarantine.count() == 2


def test_reconciliation_headers_are_never_broadcast(spark, data_root, tmp_path, monkeypatch):
    plans, store = [], loaders._store

    def noted(classified, *rest):
        plans.append(classified._jdf.queryExecution().executedPlan().toString())
        return store(classified, *rest)

    monkeypatch.setattr(loaders, "_store", noted)
    loaders.load_reconciliations(spark, f"{data_root}/sf0.001", str(tmp_path / "out"))
    assert len(plans) == 2 and not any("Broadcast" in p for p in plans)
