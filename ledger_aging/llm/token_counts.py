"""Length of every document in flat token files that have no index.

Such a file is a run of token numbers with an end-of-document token after each document.
Blocks of a file are searched independently for that token; a document that crosses blocks
is stitched together from running totals over one small row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_tokens(blocks: DataFrame, *, separator: int, token_bytes: int = 2) -> DataFrame:
    """One row per document: ``path``, ``document`` (from 0 in each file), ``start`` (its first
    token in the file), ``n_tokens`` without the separator, and ``ended``.

    ``blocks`` has ``path``, ``block`` (its order in the file) and ``content``, whole
    little-endian tokens of ``token_bytes`` bytes.  ``spark.read.format("binaryFile")`` gives
    such rows for files of one block.  Two separators in a row enclose an empty document; tokens
    after the last one form a document that has not ``ended``.  Null and empty blocks add
    nothing.  A block listed twice counts twice.  Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for content in batch["content"]:
                tokens = np.frombuffer(content.as_buffer() or b"", f"<u{token_bytes}")
                sizes.append(len(tokens))
                ends.append(np.flatnonzero(tokens == separator))
            yield pa.record_batch([batch["path"], batch["block"], pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))], names=["path", "block", "size", "ends"])

    scanned = blocks.select(F.col("path").cast("string"), F.col("block").cast("long"), F.coalesce("content", F.lit(b"")).alias("content")).mapInArrow(
        scan, "path string, block long, size long, ends array<long>"
    )
    in_file = Window.partitionBy("path").orderBy("block", "size")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = scanned.withColumn("offset", offset).withColumn("last_end", F.col("offset") + F.array_max("ends"))
    placed = placed.select(
        "path",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("first"),
        # Where the document that is open at the block's start began.
        F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)).alias("open"),
        F.transform("ends", lambda e: e + F.col("offset")).alias("ends"),
        F.when(F.lead("path").over(in_file).isNull(), F.col("offset") + F.col("size")).alias("file_end"),
    )
    last_end = F.coalesce(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1) + 1, F.col("open"))
    rest = F.when(F.col("file_end") > last_end, F.array("file_end")).otherwise(F.array().cast("array<bigint>"))
    documents = placed.select("path", "first", "open", "ends", F.posexplode(F.concat("ends", rest)).alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return documents.select(
        "path", (F.col("first") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), (F.col("i") < F.size("ends")).alias("ended")
    )
