"""Tables that one run writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledger_aging.sources.storage import new_run_dir


def stored(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder every executor shares and read it back.

    Later steps then start from the files: a lost executor costs no recomputation of what
    led to ``df``, and generated row ids stay the same however often the table is read.
    ``options`` are those of the Parquet writer.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
