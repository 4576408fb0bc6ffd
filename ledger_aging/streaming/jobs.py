"""Incremental ledger summaries with Structured Streaming.

Ledger files are read as a file stream with the declared schema.  Rows can arrive in
any order, split into any batches, and be delivered again after a restart; each
query therefore first drops repeats with streaming ``dropDuplicates`` on the ledger
key (copies of a key are identical rows), whose state remembers every key seen, so a
copy is dropped however late it comes.  Aggregates run in update mode, and every
micro-batch appends the groups it changed, tagged with its batch id, to a changes
table; the current result is the newest change of each group.  A replayed batch
writes the same values again under the same id, so replays do not change the result.

State and progress live in the checkpoint folder the caller gives; a restarted query
resumes from it.  As the state has every ledger key, it is kept in the RocksDB state store, on the
executors' disks instead of their heaps, unless the session names another one
(``spark.sql.streaming.stateStore.providerClass``).  It does not count its rows there, as that looks up
every key once more when it is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_aging.functions import join_dimension, zero_if_null
from ledger_aging.schemas import AMOUNT, JOURNAL_LINES, STOCK_MOVEMENTS


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def read_ledger_stream(
    spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)

    return write


def current_state(spark: SparkSession, changes_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest change of every group in a changes table."""
    changes = spark.read.parquet(changes_dir)
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_s"))
    return newest.select(*keys, *[F.col(f"_s.{v}").alias(v) for v in values])


def _run(spark: SparkSession, writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    settings = {STATE_STORE_CONF: ROCKSDB_STATE_STORE, COUNT_ROWS_CONF: "false"}
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    # A query keeps the settings it was started with, so the session gets its own back at once.
    for name in missing:
        spark.conf.set(name, settings[name])
    try:
        return writer.start()
    finally:
        for name in missing:
            spark.conf.unset(name)


def _aggregate_changes(
    spark: SparkSession,
    aggregated: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    available_now: bool,
) -> StreamingQuery:
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_append_changes(output_dir))
    return _run(spark, writer, checkpoint_dir, available_now)


def unique_movements(stream: DataFrame) -> DataFrame:
    """Each stock movement once, however often it is delivered (state keyed by ``trans_num``)."""
    return stream.dropDuplicates(["trans_num"])


def stream_on_hand_balance(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep on-hand quantity, ledger value and movement count per item and warehouse current."""
    moves = unique_movements(read_ledger_stream(spark, source_dir, STOCK_MOVEMENTS, max_files_per_trigger))
    agg = moves.groupBy("item_code", "whs_code").agg(
        F.sum(zero_if_null("in_qty") - zero_if_null("out_qty")).cast(AMOUNT).alias("on_hand"),
        F.sum(zero_if_null("trans_value")).cast(AMOUNT).alias("trans_value"),
        F.count(F.lit(1)).alias("movements"),
    )
    return _aggregate_changes(spark, agg, checkpoint_dir, output_dir, available_now)


ON_HAND_KEYS = ("item_code", "whs_code")
ON_HAND_VALUES = ("on_hand", "trans_value", "movements")


def stream_daily_stock_flow(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Received, returned and issued quantities and values per day and warehouse, kept current.

    A back-dated movement updates its own day's row whenever it arrives.
    """
    moves = unique_movements(read_ledger_stream(spark, source_dir, STOCK_MOVEMENTS, max_files_per_trigger))
    in_qty, value = zero_if_null("in_qty"), zero_if_null("trans_value")
    zero = F.lit(0).cast(AMOUNT)
    agg = moves.groupBy("doc_date", "whs_code").agg(
        F.sum(F.when(in_qty > 0, in_qty).otherwise(zero)).cast(AMOUNT).alias("received_qty"),
        F.sum(F.when(in_qty < 0, -in_qty).otherwise(zero)).cast(AMOUNT).alias("returned_qty"),
        F.sum(zero_if_null("out_qty")).cast(AMOUNT).alias("issued_qty"),
        F.sum(F.when(value > 0, value).otherwise(zero)).cast(AMOUNT).alias("value_in"),
        F.sum(F.when(value < 0, -value).otherwise(zero)).cast(AMOUNT).alias("value_out"),
    )
    return _aggregate_changes(spark, agg, checkpoint_dir, output_dir, available_now)


DAILY_FLOW_KEYS = ("doc_date", "whs_code")
DAILY_FLOW_VALUES = ("received_qty", "returned_qty", "issued_qty", "value_in", "value_out")


def stream_open_receivables(
    spark: SparkSession, source_dir: str, partners: DataFrame, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each customer's open ledger balance current as ledger lines arrive.

    Lines are kept once per (trans_id, line_id) and when not fully matched; the
    customer check is a stream-static join with the partner master, broadcast when the
    master is small and salted otherwise, so a very active customer is not one task.
    """
    lines = read_ledger_stream(spark, source_dir, JOURNAL_LINES, max_files_per_trigger)
    lines = lines.dropDuplicates(["trans_id", "line_id"]).where(F.col("intrn_match") == 0)
    customers = partners.where(F.col("card_type") == "C").select(F.col("card_code").alias("short_name")).distinct()
    joined = join_dimension(lines, customers, ["short_name"], "inner", spread=["trans_id", "line_id"])
    due = zero_if_null("bal_due_deb") - zero_if_null("bal_due_cred")
    agg = joined.groupBy(F.col("short_name").alias("card_code")).agg(
        F.count(F.when(due != 0, F.lit(1))).alias("open_lines"),
        F.sum(due).cast(AMOUNT).alias("open_amount"),
    )
    return _aggregate_changes(spark, agg, checkpoint_dir, output_dir, available_now)


OPEN_RECEIVABLE_KEYS = ("card_code",)
OPEN_RECEIVABLE_VALUES = ("open_lines", "open_amount")


def stream_movement_dedup(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write the stock ledger from a movement stream, each distinct row exactly once.

    The Parquet file sink commits files together with the stream's progress, so a
    restarted query neither loses nor repeats rows.
    """
    moves = unique_movements(read_ledger_stream(spark, source_dir, STOCK_MOVEMENTS, max_files_per_trigger))
    writer = moves.writeStream.outputMode("append").format("parquet").option("path", output_dir)
    return _run(spark, writer, checkpoint_dir, available_now)
