"""Words of many texts at once, as arrays of positions and 64-bit fingerprints.

Operators that need every word of every text work on Arrow batches inside Spark tasks.
``Words`` finds the words of a whole batch with array operations on its UTF-8 bytes, so
no Python loop runs per word.  ``slices`` cuts batches so that one call handles a bounded
number of bytes, or a single longer text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SEED = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 257, dtype=np.uint64)
_BYTE_VALUES = _SEED[:256]
_BASE = int(_SEED[256]) | 1

#: Words are what stands between blanks: any byte but space and the controls 9 to 13.
BLANK_SEPARATED = np.ones(256, bool)
BLANK_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

#: Words are digits, letters a-z and everything beyond ASCII (texts are lower-cased first).
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[0x30:0x3A] = LETTERS_AND_DIGITS[0x61:0x7B] = LETTERS_AND_DIGITS[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_MARK = np.zeros(256, bool)
_MARK[[*b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


_tables = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; the usual size is kept between calls."""
    global _tables
    if len(_tables[0]) >= n:
        return _tables
    size = max(n, SLICE_BYTES + (64 << 10))
    made = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
    if size <= 4 * SLICE_BYTES:
        _tables = made
    return made


class Words:
    """All words of a text column.

    ``start`` and ``stop`` are byte positions in ``data``, ``doc`` is the row of each word,
    ``first`` has the number of the first word of each row (and the total at the end).
    A null text has no words.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = BLANK_SEPARATED, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        self.n_docs = len(texts)
        buffers = texts.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        raw = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
        data = raw[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.data = _LOWER[data] if lower else data
        self.word_bytes = word_bytes
        inside = word_bytes[self.data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        self.start = np.flatnonzero(begins)
        self.stop = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.doc = np.repeat(np.arange(self.n_docs), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def fingerprints(self) -> np.ndarray:
        """One 64-bit value per word, equal for equal words in any batch."""
        power, inverse = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * power[: len(self.data)], out=total[1:])
        return mix((total[self.stop] - total[self.start]) * inverse[self.start])

    def runs(self, prints: np.ndarray, length: int, base: int = 0x9E3779B97F4A7C15) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of ``length`` consecutive words of one row."""
        n = len(prints) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        value = np.zeros(n, np.uint64)
        for j in range(length):
            value = value * np.uint64(base) + prints[j : n + j]
        whole = np.flatnonzero(self.doc[:n] == self.doc[length - 1 :])
        return whole, mix(value[whole])

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """The different words, as strings, and the number of each word among them."""
        ends = np.zeros(len(self) + 1, np.int32)
        np.cumsum(self.stop - self.start, out=ends[1:])
        letters = self.data[self.word_bytes[self.data]]
        column = pa.StringArray.from_buffers(len(self), pa.py_buffer(ends), pa.py_buffer(letters))
        coded = column.dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary

    def split_marks(self) -> None:
        """Part words where a punctuation mark follows a letter a-z, and make their first letter small.

        Far fewer different words are left.  Marks that contractions and special tokens are
        written with (``'``, ``<``, ``|``, ``>``) stay in their words.
        """
        parted = np.flatnonzero(_LETTER[self.data[:-1]] & _MARK[self.data[1:]]) + 1
        self.start = np.sort(np.concatenate([self.start, parted]))
        self.stop = np.sort(np.concatenate([self.stop, parted]))
        self.data = self.data.copy()
        self.data[self.start] = _LOWER[self.data[self.start]]
        self.first = np.searchsorted(self.start, self.offsets)
        self.doc = np.repeat(np.arange(self.n_docs), np.diff(self.first))

    def text(self, begin: int, end: int, joiner: bytes = b" ") -> str:
        """Words ``begin`` to ``end`` (exclusive), joined."""
        data = self.data
        return joiner.join(data[a:b].tobytes() for a, b in zip(self.start[begin:end], self.stop[begin:end])).decode("utf-8", "replace")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
