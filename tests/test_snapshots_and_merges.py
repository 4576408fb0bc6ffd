"""Snapshot tables replace rerun dates only; merges keep the latest row per key and are repeatable."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledger_aging.plans import loads
from ledger_aging.sources.snapshots import merge_latest, upsert_table


def test_rerunning_a_date_replaces_only_that_date(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    path = str(tmp_path / "stock_snapshot")
    first = loads.snapshot_stock_aging(spark, root, ["2024-03-31", "2024-06-30"], path)
    counts = {r.aging_date: r["count"] for r in first.groupBy("aging_date").count().collect()}
    again = loads.snapshot_stock_aging(spark, root, ["2024-06-30"], path)
    assert {r.aging_date: r["count"] for r in again.groupBy("aging_date").count().collect()} == counts
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    assert again.groupBy("aging_date", "item_code", "whs_code").count().where("count > 1").count() == 0


def test_statement_snapshot_matches_the_report(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    snap = loads.snapshot_statement_of_account(spark, root, ["2024-06-30"], str(tmp_path / "s"))
    assert set(r.statement_date for r in snap.collect()) <= {dt.date(2024, 6, 30)}
    assert snap.groupBy("trans_id", "line_id").count().where("count > 1").count() == 0


def test_merge_keeps_latest_and_is_repeatable(spark, tmp_path):
    schema = "k long, v string, ts timestamp"
    old = spark.createDataFrame(
        [(1, "old", dt.datetime(2024, 1, 1)), (2, "keep", dt.datetime(2024, 1, 1))], schema
    )
    batch = spark.createDataFrame(
        [(1, "new", dt.datetime(2024, 2, 1)), (1, "new", dt.datetime(2024, 2, 1)), (3, "add", dt.datetime(2024, 2, 1))],
        schema,
    )
    path = str(tmp_path / "t")
    upsert_table(spark, path, old, ["k"], "ts")
    once = upsert_table(spark, path, batch, ["k"], "ts")
    twice = upsert_table(spark, path, batch, ["k"], "ts")
    expected = [(1, "new"), (2, "keep"), (3, "add")]
    assert sorted((r.k, r.v) for r in once.collect()) == expected
    assert sorted((r.k, r.v) for r in twice.collect()) == expected


def test_merge_of_ledger_batches_equals_latest_rows(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/journal_lines.parquet").select(
        "trans_id", "line_id", "short_name", "create_ts")
    cut = F.lit("2024-01-01").cast("timestamp_ntz")
    merged = merge_latest(lines.where(F.col("create_ts") < cut), lines.where(F.col("create_ts") >= cut),
                          ["trans_id", "line_id"], "create_ts")
    assert merged.count() == lines.select("trans_id", "line_id").distinct().count()


def test_snapshots_match_expected_sql(spark, data_root, tmp_path):
    from ledger_aging.plans import loads_sql

    from .helpers import assert_same_rows

    table_dir = f"{data_root}/odd"
    dates = ["2024-03-31", "2024-06-30"]
    assert_same_rows(loads.snapshot_stock_aging(spark, table_dir, dates, str(tmp_path / "a")), table_dir,
                     loads_sql.stock_aging_snapshot_sql(dates))
    assert_same_rows(loads.snapshot_statement_of_account(spark, table_dir, dates, str(tmp_path / "b")), table_dir,
                     loads_sql.statement_snapshot_sql(dates))


def test_uncommitted_runs_are_not_read(spark, tmp_path):
    from ledger_aging.sources.snapshots import COMMIT_MARKER, append_snapshot, read_snapshot

    path = str(tmp_path / "snap")
    rows = spark.createDataFrame([(dt.date(2024, 6, 30), 1)], "d date, v int")
    append_snapshot(rows, path, "d", ["2024-06-30"])
    # A later run whose write was cut short: files present, no commit marker.
    spark.createDataFrame([(dt.date(2024, 6, 30), 2, "r99999999999999999999-partial")], "d date, v int, run string") \
        .write.mode("append").partitionBy("d", "run").parquet(path)
    assert [r.v for r in read_snapshot(spark, path, "d", rows.schema).collect()] == [1]
    assert COMMIT_MARKER.startswith("_")


def test_a_date_that_loses_its_rows_becomes_empty(spark, tmp_path):
    from ledger_aging.sources.snapshots import append_snapshot, read_snapshot

    path = str(tmp_path / "snap")
    june, july = dt.date(2024, 6, 30), dt.date(2024, 7, 31)
    rows = spark.createDataFrame([(june, 1), (july, 2)], "d date, v int")
    append_snapshot(rows, path, "d", [june, july])
    append_snapshot(rows.where("v = 0"), path, "d", [june])
    assert [tuple(r) for r in read_snapshot(spark, path, "d", rows.schema).collect()] == [(july, 2)]
    append_snapshot(rows.where("v = 0"), path, "d", [june, july])
    assert read_snapshot(spark, path, "d", rows.schema).count() == 0
    assert read_snapshot(spark, str(tmp_path / "none"), "d", rows.schema).count() == 0


def test_merge_into_an_empty_table(spark, tmp_path):
    batch = spark.createDataFrame([(1, dt.datetime(2024, 2, 1))], "k long, ts timestamp")
    assert upsert_table(spark, str(tmp_path / "t"), batch.limit(0), ["k"], "ts").count() == 0
    assert upsert_table(spark, str(tmp_path / "t"), batch, ["k"], "ts").count() == 1


def test_a_merge_leaves_the_files_of_other_key_ranges_alone(spark, tmp_path):
    def files():
        return {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}

    early, late = (F.lit(t).cast("timestamp_ntz").alias("ts") for t in ("2024-01-01", "2024-02-01"))
    table = spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v"), early)
    upsert_table(spark, str(tmp_path), table, ["k"], "ts", range_bits=7)
    before = files()
    batch = spark.range(300, 310).union(spark.range(1010, 1020)).select(F.col("id").alias("k"), F.lit("new").alias("v"), late)
    merged = upsert_table(spark, str(tmp_path), batch, ["k"], "ts", range_bits=7)
    assert {(r.v, r["count"]) for r in merged.groupBy("v").count().collect()} == {("old", 990), ("new", 20)}
    after = files()
    assert before.items() <= after.items()
    assert {f.parent.parent.name for f in after.keys() - before.keys()} == {"key_range=2", "key_range=7"}
    read = {f.split("key_range=")[1].split("/")[0] for f in merged.inputFiles()}
    assert read == {str(i) for i in range(8)}


def test_a_merge_cut_short_is_finished_by_repeating_it(spark, tmp_path, monkeypatch):
    from ledger_aging.sources import snapshots

    def stop(*_):
        raise OSError("made up for the test")

    first = spark.createDataFrame([(1, "old", 1), (900, "old", 1)], "k long, v string, ts long")
    second = spark.createDataFrame([(1, "new", 2), (900, "new", 2)], "k long, v string, ts long")
    upsert_table(spark, str(tmp_path), first, ["k"], "ts", range_bits=7)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(snapshots, "_mark_committed", stop)
        upsert_table(spark, str(tmp_path), second, ["k"], "ts", range_bits=7)
    assert {r.v for r in snapshots.read_snapshot(spark, str(tmp_path), "key_range", first.schema).collect()} == {"old"}
    assert sorted(map(tuple, upsert_table(spark, str(tmp_path), second, ["k"], "ts", range_bits=7).collect())) == [(1, "new", 2), (900, "new", 2)]
