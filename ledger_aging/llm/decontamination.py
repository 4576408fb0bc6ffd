"""Find benchmark items inside training documents.

An exact join of word windows, made cheap by prefix filtering.  Every item is cut into
windows of ``window`` consecutive words (a shorter item is one window).  A window can only
occur where all of its shingles occur, so joining on one shingle per window, its rarest
over all documents, finds every occurrence.  Position and length bounds drop pairs whose
window would stick out of the text; the rest is confirmed word by word.

Documents are read once.  A bit filter of the benchmark's shingles, of fixed size, leaves
only the stretches of text that can hold a window, and equal stretches are judged once,
so a passage copied into many documents costs one row per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_aging.llm.tables import stored
from ledger_aging.llm.words import LETTERS_AND_DIGITS, Words, slices

SHINGLE = 5
#: Bits of the shingle filter: 8 MB, whatever the size of the benchmark.
FILTER_BITS = 26
#: Bits per row of Spark's bitmap aggregate.
BITMAP_BITS = 32768


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of an item window) and ``items`` (ids of the items found, as sorted strings).

    Words are runs of letters, digits and non-ASCII characters of the text with A-Z
    lower-cased.  A null or empty text has no words, an item without words never occurs.
    Repeated document rows each get their own row; repeated items count once; an item
    without an id marks words but is not listed.  Other columns are ignored.
    """
    counted = f"doc_id {documents.select(doc_id).schema[0].dataType.simpleString()}, n_words long, stretches array<string>"
    windows = _item_windows(benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("text")), window)
    windows = stored(windows, "benchmark-windows")
    lengths = [r.n for r in windows.select("n").distinct().sort("n").collect()]  # at most one row per length up to the window's
    if not lengths:
        return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
            _stretches([], None, 0), counted
        ).select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    bits = documents.sparkSession.sparkContext.broadcast(_shingle_filter(windows))
    shingle_lengths = sorted({min(n, SHINGLE) for n in lengths})
    scanned = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _stretches(shingle_lengths, bits, lengths[0]), counted
    )
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "benchmark-stretches")

    stretches = scanned.select("row", F.explode("stretches").alias("stretch"))
    found = _judged(stretches.groupBy("stretch").agg(F.count("*").alias("copies")), windows, window)
    hits = (
        stretches.select("row", F.md5("stretch").alias("key"))
        .join(found, "key")
        .groupBy("row")
        .agg(F.sum("n_hit").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    return scanned.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows: ``words``, their number ``n``, the ``items`` that hold them, and
    the shingles' fingerprints (for the filter)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch["text"], LETTERS_AND_DIGITS, lower=True)
            prints = words.fingerprints()
            ids, found, sizes, shingles = batch["item"].to_pylist(), [], [], []
            owners = []
            by_length = {k: dict(zip(*(x.tolist() for x in words.runs(prints, k)))) for k in range(1, SHINGLE + 1)}
            for row, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                n = min(window, b - a)
                for at in range(a, b - n + 1) if n else ():
                    k = min(n, SHINGLE)
                    owners.append(ids[row])
                    found.append(words.text(at, at + n))
                    sizes.append(n)
                    shingles.append(np.array([by_length[k][i] for i in range(at, at + n - k + 1)], np.uint64).view(np.int64))
            yield pa.record_batch([pa.array(owners, pa.string()), pa.array(found, pa.string()), pa.array(sizes, pa.int32()), pa.array(shingles, pa.list_(pa.int64()))], names=["item", "words", "n", "shingles"])

    return (
        items.mapInArrow(cut, "item string, words string, n int, shingles array<long>")
        .groupBy("words", "n")
        .agg(F.collect_set("item").alias("items"), F.first("shingles").alias("shingles"))
    )


def _shingle_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each shingle of the benchmark; at most 2^FILTER_BITS bits reach the driver."""
    bit = F.explode("shingles").alias("shingle")
    place = windows.select(bit).select(F.expr(f"shingle & {2**FILTER_BITS - 1}").alias("place"))
    rows = (
        place.groupBy(F.expr(f"place div {BITMAP_BITS}").alias("part"))
        .agg(F.expr(f"bitmap_construct_agg(place % {BITMAP_BITS})").alias("bits"))
        .collect()
    )
    bits = np.zeros(2**FILTER_BITS // 8, np.uint8)
    for r in rows:
        bits[r.part * BITMAP_BITS // 8 : (r.part + 1) * BITMAP_BITS // 8] = np.frombuffer(bytes(r.bits), np.uint8)
    return bits


def _stretches(shingle_lengths: list[int], bits, least: int):
    """Stretches of each text in which every word lies in a shingle that the filter knows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch["text"], LETTERS_AND_DIGITS, lower=True)
            found: list[list[str]] = [[] for _ in range(batch.num_rows)]
            if shingle_lengths and len(words):
                known, prints = bits.value, words.fingerprints()
                change = np.zeros(len(words) + 1, np.int64)
                for k in shingle_lengths:
                    at, value = words.runs(prints, k)
                    place = (value & np.uint64(2**FILTER_BITS - 1)).astype(np.int64)
                    at = at[(known[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
                    np.add.at(change, at, 1)
                    np.add.at(change, at + k, -1)
                inside = np.cumsum(change[:-1]) > 0
                new_doc = np.zeros(len(words), bool)
                new_doc[1:] = words.doc[1:] != words.doc[:-1]
                begins = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1] | new_doc[1:]]))
                ends = np.flatnonzero(inside & np.concatenate([~inside[1:] | new_doc[1:], [True]])) + 1
                long = ends - begins >= least
                for a, b in zip(begins[long].tolist(), ends[long].tolist()):
                    found[words.doc[a]].append(words.text(a, b))
            yield pa.record_batch([batch["doc_id"], pa.array(words.counts(), pa.int64()), pa.array(found, pa.list_(pa.string()))], names=["doc_id", "n_words", "stretches"])

    return scan


def _judged(stretches: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Per distinct stretch with a window in it: ``key``, ``n_hit`` words and the ``items``."""

    def shingles(words, size):
        """Place (from 0), text and, for stretches, surroundings of each shingle of ``size`` words."""

        def one(place):
            low = F.greatest(place - window + size, F.lit(0))
            return F.struct(
                place.alias("place"),
                F.array_join(F.slice(words, place + 1, size), " ").alias("shingle"),
                low.alias("low"),
                F.slice(words, low + 1, place + window - low).alias("near"),
            )

        return F.transform(F.sequence(F.lit(0), F.size(words) - size), one)

    wanted = windows.select(
        "words", "n", "items", F.explode(shingles(F.split("words", " "), F.least("n", F.lit(SHINGLE)))).alias("s")
    ).select("words", "n", "items", F.col("s.place").alias("offset"), "s.shingle")
    sizes = F.array(*[F.lit(k) for k in range(1, SHINGLE + 1)])
    held = (
        stretches.select(F.md5("stretch").alias("key"), "copies", F.split("stretch", " ").alias("word"))
        .withColumn("size", F.explode(F.filter(sizes, lambda k: k <= F.size("word"))))
        .join(windows.select(F.least("n", F.lit(SHINGLE)).alias("size")).distinct(), "size", "left_semi")
        .select("key", "copies", F.size("word").alias("n_words"), F.explode(shingles(F.col("word"), F.col("size"))).alias("s"))
        .select("key", "copies", "n_words", "s.*")
    )
    rarity = held.groupBy("shingle").agg(F.sum("copies").alias("seen"))
    prefixes = (
        wanted.join(rarity, "shingle")
        .groupBy("words", "n")
        .agg(F.min(F.struct("seen", "shingle", "offset")).alias("rarest"), F.first("items").alias("items"))
        .select("words", "n", "items", "rarest.shingle", "rarest.offset")
    )
    start = F.col("place") - F.col("offset")
    return (
        held.join(prefixes, "shingle")
        .where((start >= F.col("low")) & (start + F.col("n") <= F.col("n_words")))
        .where(F.array_join(F.expr("slice(near, place - offset - low + 1, n)"), " ") == F.col("words"))
        .groupBy("key")
        .agg(F.collect_set(F.struct(start.alias("start"), "n")).alias("places"), F.flatten(F.collect_set("items")).alias("items"))
        .select(
            "key",
            F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p.start, p.start + p.n - 1))))).cast("long").alias("n_hit"),
            F.array_distinct("items").alias("items"),
        )
    )
