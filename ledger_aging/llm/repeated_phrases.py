"""Remove passages that an earlier document already holds.

A window is ``window`` consecutive words.  Every word covered by a window that also starts
in a document with a smaller id is removed; windows are judged on the input.

1. Documents are dealt into blocks of bounded size by ranges of their id, so that of two
   blocks the earlier one holds the smaller ids.
2. Each block sends the distinct fingerprints of its windows, packed by fingerprint range.
   Each range confirms which of them an earlier block holds and answers one bit apiece, so
   a passage copied everywhere costs one entry per block.
3. Back in the block, the confirmed passages are compiled into Aho-Corasick automata, one
   per shard of documents, and every document is streamed through its shard's automaton,
   which locates all occurrences by their exact text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_aging.llm.words import Words, mix, slices

#: Text of one block, and of the documents that share one automaton.
BLOCK_BYTES = 12 << 20
SHARD_BYTES = 1 << 20

_LAST = np.iinfo(np.int64).max


def remove_repeated_phrases(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces.

    Words are separated by blanks, tabs and line ends and compared unchanged.  A null text
    has no words and keeps the empty string; texts shorter than a window lose nothing.  Rows
    that share an id never remove from each other.  Rows without an id count as the last
    documents, and as one document among themselves.  Other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = math.ceil((n_bytes + 1) / BLOCK_BYTES)
    blocks = _with_block(rows, n_blocks)
    seen = blocks.groupBy("block").applyInArrow(_block_windows(window, n_blocks), "span int, block int, prints binary")
    known = seen.groupBy("span").applyInArrow(_held_earlier, "span int, block int, earlier binary")
    return (
        blocks.groupBy("block")
        .cogroup(known.groupBy("block"))
        .applyInArrow(_without_repeats(window, n_blocks), "doc_id long, n_words long, n_removed long, kept string")
    )


def _with_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Number the documents' blocks in id order; equal ids share a block.

    As in any range partitioning, the driver holds one boundary per block.
    """
    cuts = rows.stat.approxQuantile("doc_id", [i / n_blocks for i in range(1, n_blocks)], 0.1 / n_blocks) if n_blocks > 1 else []
    cuts = sorted({*cuts})
    if not cuts:
        return rows.withColumn("block", F.lit(0))
    ranged = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="place", outputCol="bucket", handleInvalid="keep").transform(
        rows.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(math.inf)))
    )
    return ranged.select("doc_id", "text", F.col("bucket").cast("int").alias("block"))


class _Block:
    """The documents of one block in pieces, with the windows of each."""

    def __init__(self, table: pa.Table, window: int, n_spans: int):
        self.pieces = []
        hashes, owners, spans = [], [], []
        for batch in slices(table.select(["doc_id", "text"]).combine_chunks().to_batches(), "text", SHARD_BYTES):
            words = Words(batch["text"])
            prints = words.fingerprints()
            at, value = words.runs(prints, window)
            _, other = words.runs(prints, window, base=0xD6E8FEB86659FD93)
            ids = batch["doc_id"].fill_null(_LAST).to_numpy(zero_copy_only=False)
            self.pieces.append((batch, ids, at.astype(np.int32), value))
            hashes.append(value)
            owners.append(ids[words.doc[at]])
            spans.append((mix(other) % np.uint64(n_spans)).astype(np.int32))
        value, owner, span = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((hashes, np.uint64), (owners, np.int64), (spans, np.int32)))
        order = np.lexsort((owner, value))
        new = np.ones(len(order), bool)
        new[1:] = value[order[1:]] != value[order[:-1]]
        first = order[new]
        #: Distinct windows in fingerprint order, the smallest id that has each, and its range.
        self.value, self.owner, self.span = value[first], owner[first], span[first]


def _block_windows(window: int, n_spans: int):
    def send(table: pa.Table) -> pa.Table:
        block = _Block(table, window, n_spans)
        order = np.argsort(block.span, kind="stable")
        spans, begins = np.unique(block.span[order], return_index=True)
        packed = [x.tobytes() for x in np.split(block.value[order], begins[1:])] if len(spans) else []
        return pa.table({"span": pa.array(spans, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(spans), pa.int32()), "prints": pa.array(packed, pa.binary())})

    return send


def _held_earlier(table: pa.Table) -> pa.Table:
    """For each block of one fingerprint range: a bit per window, set if an earlier block has it."""
    blocks = table["block"].to_numpy()
    parts = [np.frombuffer(x, np.uint64) for x in (v.as_buffer() for v in table["prints"])]
    value = np.concatenate(parts)
    source = np.repeat(blocks, [len(x) for x in parts])
    order = np.lexsort((source, value))
    earlier = np.zeros(len(value), bool)
    earlier[order[1:]] = value[order[1:]] == value[order[:-1]]
    bits = [np.packbits(x).tobytes() for x in np.split(earlier, np.cumsum([len(x) for x in parts])[:-1])]
    return pa.table({"span": table["span"].cast(pa.int32()), "block": table["block"].cast(pa.int32()), "earlier": pa.array(bits, pa.binary())})


def _without_repeats(window: int, n_spans: int):
    def judge(documents: pa.Table, known: pa.Table) -> pa.Table:
        block = _Block(documents, window, n_spans)
        owner = block.owner.copy()
        bits = dict(zip(known["span"].to_pylist(), known["earlier"].to_pylist()))
        order = np.argsort(block.span, kind="stable")
        spans, begins = np.unique(block.span[order], return_index=True)
        for span, places in zip(spans.tolist(), np.split(order, begins[1:]) if len(spans) else []):
            held = np.unpackbits(np.frombuffer(bits[span], np.uint8), count=len(places)).astype(bool)
            owner[places[held]] = np.iinfo(np.int64).min
        out = [_judged_shard(batch, ids, at, owner[np.searchsorted(block.value, value)], window) for batch, ids, at, value in block.pieces]
        return pa.Table.from_batches(out, schema=_RESULT)

    return judge


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _judged_shard(batch: pa.RecordBatch, ids: np.ndarray, at: np.ndarray, owner: np.ndarray, window: int) -> pa.RecordBatch:
    """Locate the confirmed passages in each document of one shard and leave them out.

    ``at`` are the first words of all windows, ``owner`` the smallest id that has each.
    """
    words = Words(batch["text"])
    repeated = owner < ids[words.doc[at]]
    removed = np.zeros(len(words) + 1, np.int32)
    if repeated.any():
        automaton = _compiled(words, at[repeated], owner[repeated], window)
        for doc in range(batch.num_rows):
            begin, end = words.first[doc], words.first[doc + 1]
            if end - begin < window:
                continue
            text = f" {words.text(begin, end)} "
            blanks = None
            for stop, (n_chars, n_words, newest) in automaton.iter(text):
                if newest < ids[doc]:
                    if blanks is None:
                        blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
                    last = begin + np.searchsorted(blanks, stop)
                    removed[last - n_words] += 1
                    removed[last] -= 1
    gone = np.cumsum(removed[:-1]) > 0
    n_gone = np.add.reduceat(np.append(gone, False).astype(np.int64), words.first[:-1]) * (words.counts() > 0) if batch.num_rows else []
    return pa.record_batch([batch["doc_id"], pa.array(words.counts(), pa.int64()), pa.array(n_gone, pa.int64()), _kept(words, ~gone)], schema=_RESULT)


def _compiled(words: Words, at: np.ndarray, owner: np.ndarray, window: int) -> ahocorasick.Automaton:
    """An automaton of the passages that the windows at ``at`` form, each between blanks.

    Its values are the passage's length in characters and words, and the newest document
    that any of its windows comes from: the passage is removed from documents after that.
    """
    breaks = np.flatnonzero((np.diff(at) > 1) | (words.doc[at[1:]] != words.doc[at[:-1]])) + 1
    begins = np.concatenate([[0], breaks])
    ends = np.concatenate([breaks, [len(at)]])
    newest = np.maximum.reduceat(owner, begins)
    automaton = ahocorasick.Automaton()
    for a, b, new in zip(at[begins].tolist(), (at[ends - 1] + window).tolist(), newest.tolist()):
        passage = f" {words.text(a, b)} "
        automaton.add_word(passage, (len(passage), b - a, min(new, automaton.get(passage, (0, 0, new))[2])))
    automaton.make_automaton()
    return automaton


def _kept(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by single spaces."""
    start, stop, doc = words.start[kept], words.stop[kept], words.doc[kept]
    data = np.append(words.data, np.uint8(32))
    last = np.ones(len(doc), bool)
    last[:-1] = doc[1:] != doc[:-1]
    change = np.zeros(len(data) + 1, np.int8)
    change[start] += 1
    change[stop] -= 1
    data[np.cumsum(change[:-1]) == 0] = 32
    upto = stop + ~last  # a word takes one blank along, but for a document's last
    change[:] = 0
    np.add.at(change, start, 1)
    np.add.at(change, upto, -1)
    sizes = np.bincount(doc, upto - start, words.n_docs).astype(np.int64)
    joined = data[np.cumsum(change[:-1]) > 0]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(words.n_docs, pa.py_buffer(offsets.tobytes()), pa.py_buffer(joined.tobytes()))
