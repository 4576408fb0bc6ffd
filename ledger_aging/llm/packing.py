"""Pack tokenised documents into training sequences of equal length.

Documents stay whole where they fit.  Each partition keeps a fixed number of open
sequences and puts every document into the one it fills best; when it fits in none, the
fullest is finished and a new one opened.  What is still open at the end of the partitions
is packed once more in groups of a fixed number of tokens, and there the last few documents
are cut, so each group has one sequence with padding at most.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_aging.llm.tables import stored
from ledger_aging.llm.words import Words, slices

#: Sequences that each partition keeps open.
OPEN_SEQUENCES = 64
#: Tokens of unfinished sequences that one task packs together.
GROUP_TOKENS = 1 << 20
#: Text that is encoded at once.
SLICE_BYTES = 3 << 20
#: Words whose tokens a task remembers.
KNOWN_WORDS = 1 << 18

_PIECE = "doc_id long, start long, doc_tokens long, ids binary"
_PLACED = f"{_PIECE}, sequence_id long, offset long"


def encode_documents(documents: DataFrame, tokenizer: str, *, end_token: int, piece_tokens: int = 2048) -> DataFrame:
    """Token ids of every document, each followed by ``end_token``, in pieces of at most ``piece_tokens``.

    ``tokenizer`` is the JSON of a byte-level tokenizer that drops white space, lower-cases, and keeps
    letters and punctuation marks apart; each different word is encoded once.  Rows: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``doc_tokens`` (of the whole document) and ``ids`` (little-endian unsigned 32-bit).  A null
    or empty text is its end token alone; repeated rows count separately; other columns are
    ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        coder, known = Tokenizer.from_str(shared.value), {}
        for batch in slices(batches, "text", SLICE_BYTES):
            words = Words(batch["text"])
            words.split_marks()
            codes, distinct = words.distinct()
            distinct = distinct.to_pylist()
            if len(known) > KNOWN_WORDS:
                known.clear()
            _encode_words(coder, [w for w in distinct if w not in known], known)
            coded = [*map(known.__getitem__, distinct), np.uint32(end_token).tobytes()]
            sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
            flat = np.frombuffer(b"".join(coded), np.uint32)
            codes = np.insert(codes.astype(np.int64), words.first[1:], len(distinct))
            ids = flat[_ranges((np.cumsum(sizes) - sizes)[codes], sizes[codes])]

            ends = np.concatenate([[0], np.cumsum(sizes[codes])])[words.first + np.arange(words.n_docs + 1)]
            doc_tokens = np.diff(ends)
            pieces = -(-doc_tokens // piece_tokens)
            doc = np.repeat(np.arange(words.n_docs), pieces)
            start = _ranges(np.zeros(words.n_docs, np.int64), pieces) * piece_tokens
            cuts = np.append(ends[doc] + start, len(ids)).astype(np.int32) * 4
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(doc_tokens[doc]),
                 pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])],
                names=["doc_id", "start", "doc_tokens", "ids"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, _PIECE)


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(other)}


def _encode_words(coder, words: list[str], known: dict[str, bytes], at_once: int = 1000) -> None:
    """Add the ids of ``words`` to ``known``.

    Words of small Latin letters are one unit that needs no normalising, so they go straight to
    the vocabulary.  The others are encoded many at a time, as one text.
    """
    characters, find, others = _byte_characters(), coder.model.tokenize, []
    for word in words:
        if word.isalpha() and word.islower() and max(word) < "\u0300":
            units = word if word.isascii() else word.encode().decode("latin-1").translate(characters)
            known[word] = array("I", [t.id for t in find(units)]).tobytes()
        else:
            others.append(word)
    for i in range(0, len(others), at_once):
        some = others[i : i + at_once]
        encoded = coder.encode(" ".join(some), add_special_tokens=False)
        starts = np.cumsum([0, *(len(w) + 1 for w in some)])
        places = np.fromiter((a for a, _ in encoded.offsets), np.int64, len(encoded))
        cuts = (np.searchsorted(places, starts) * 4).tolist()
        ids = np.array(encoded.ids, np.uint32).tobytes()
        known.update((w, ids[a:b]) for w, a, b in zip(some, cuts, cuts[1:]))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...``, ``size[i]`` numbers for each i, one after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


class OpenSequences:
    """A fixed number of unfinished sequences; ``add`` puts a piece where it leaves the least room."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.rooms: list[tuple[int, int]] = []  # room left and number of each open sequence, sorted
        self.pieces: dict[int, list] = {}
        self.opened = 0

    def add(self, piece: tuple, size: int) -> Iterator[tuple[int, list]]:
        """Yields the number and pieces of each sequence that this finishes."""
        at = bisect_left(self.rooms, (size, -1))
        if at == len(self.rooms):
            if len(self.rooms) == self.limit:
                yield self._finish(self.rooms.pop(0)[1])
            room, number = self.length, self.opened
            self.opened += 1
            self.pieces[number] = []
        else:
            room, number = self.rooms.pop(at)
        self.pieces[number].append(piece)
        if room == size:
            yield self._finish(number)
        else:
            insort(self.rooms, (room - size, number))

    def _finish(self, number: int) -> tuple[int, list]:
        return number, self.pieces.pop(number)


def _rows(sequence_id: int, pieces: list) -> list[tuple]:
    """The pieces of one sequence with their places in it."""
    rows, offset = [], 0
    for piece in pieces:
        rows.append((*piece, sequence_id, offset))
        offset += len(piece[3]) // 4
    return rows


def _batch(rows: list[tuple], *flags: tuple[str, bool]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * 6
    types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 2
    arrays = [pa.array(c, t) for c, t in zip(columns, types)]
    names = ["doc_id", "start", "doc_tokens", "ids", "sequence_id", "offset"]
    for name, flag in flags:
        arrays.append(pa.array([flag] * len(rows), pa.bool_()))
        names.append(name)
    return pa.record_batch(arrays, names=names)


def pack_sequences(
    pieces: DataFrame, *, length: int = 2048, open_sequences: int = OPEN_SEQUENCES, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Place ``pieces`` (from ``encode_documents``, at most ``length`` tokens each) into sequences.

    Every token lands in exactly one row: ``doc_id``, ``start``, ``doc_tokens``, ``ids``,
    ``sequence_id`` and ``offset``, its place in the sequence.  The pieces of a sequence follow each other
    without gaps from 0; the rest up to ``length`` is padding.  No pieces give no rows.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(length, open_sequences), TaskContext.get().partitionId() << 33
        for batch in slices(batches, "ids"):
            rows = []
            for piece in zip(*(c.to_pylist() for c in batch.columns)):
                for number, held in sequences.add(piece, len(piece[3]) // 4):
                    rows += _rows(first + 2 * number, held)
            yield _batch(rows, ("finished", True))
        for _, number in sequences.rooms:
            yield _batch(_rows(first + 2 * number, sequences.pieces[number]), ("finished", False))

    placed = stored(pieces.select("doc_id", "start", "doc_tokens", "ids").mapInArrow(place, f"{_PLACED}, finished boolean"), "packed")
    left = placed.where(~F.col("finished")).drop("finished")
    tokens = left.agg(F.sum(F.octet_length("ids") / 4)).first()[0]
    finished = placed.where("finished").drop("finished")
    if not tokens:
        return finished
    groups = math.ceil(tokens / group_tokens)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        sequences, first, rows = OpenSequences(length, open_sequences), key[0].as_py() << 33, []
        found = list(zip(*(table[c].to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))))
        for piece in sorted(found, key=lambda p: -len(p[3])):
            for number, held in sequences.add(piece, len(piece[3]) // 4):
                rows += _rows(first + 2 * number + 1, held)
        rest = [piece for _, number in sequences.rooms for piece in sequences.pieces[number]]
        for number, held in enumerate(_cut(rest, length), sequences.opened):
            rows += _rows(first + 2 * number + 1, held)
        return pa.Table.from_batches([_batch(rows)])

    group = F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("group")
    merged = left.select("doc_id", "start", "doc_tokens", "ids", group).groupBy("group").applyInArrow(merge, _PLACED)
    return finished.unionByName(merged)


def _cut(pieces: list[tuple], length: int) -> Iterator[list[tuple]]:
    """The pieces one after another, cut wherever a sequence is full."""
    held, room = [], length
    for doc_id, start, doc_tokens, ids in pieces:
        at = 0
        while at < len(ids):
            part = ids[at : at + 4 * room]
            held.append((doc_id, start + at // 4, doc_tokens, part))
            at, room = at + len(part), room - len(part) // 4
            if not room:
                yield held
                held, room = [], length
    if held:
        yield held
