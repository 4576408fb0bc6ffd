"""Frequent phrases whose words occur together more often than their parts suggest.

The texts are kept once, in blocks of word numbers, and never leave the files they are written to.
One step finds the frequent phrases of k words:

1. each block lists its groups of k adjacent words whose two parts of k - 1 words are frequent,
2. groups that are rare in all blocks together are left out,
3. the others are counted over all blocks, by their words.

What a block needs to know for step 1 fits in a set of hash values, which has one size for any number of
phrases.  A rare part that shares a frequent part's hash value lets too many groups through, never too few.

Most groups are rare.  Before groups are counted over all blocks, their hash values are: a group
whose hash value occurs too seldom is rare itself and need not be shuffled.  A hash value takes about one byte
there, a group about twenty.  Rare groups that share a frequent hash value drop in the exact count.
Single words are counted last of all, and only those that frequent phrases are made of.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_aging.llm.tables import stored
from ledger_aging.llm.words import Words, mix, slices

#: Text per block.
BLOCK_BYTES = 32 << 20
#: Parts that one language's phrases are ranked in before the final ranking.
RANK_PARTS = 64
#: Hash values of groups: so many parts, each with so many values.
HASH_PARTS = 512
PART_VALUES = 1 << 18
#: Groups whose hash values are summed up at once before they are shuffled.
HASHED_ROWS = 1 << 20
_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E), *b".,;:!?"]] = False
_BREAK = np.zeros(256, bool)
_BREAK[[*range(0x0A, 0x0E), *b".,;:!?"]] = True

_BLOCKS = "lang string, codes binary, length int, words string, n long"
_GROUPS = "lang string, phrase string, n long"
_SUMS = "part int, size int, steps binary, counts binary"


def _numbered_words(texts: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """The number of each word of a block, -1 between pieces, and the different words.

    Words are looked for in small slices, as that takes many times the memory of the text.
    """
    coded, breaks = [], []
    for part in slices([texts], "text"):
        words = Words(part["text"], _WORD, lower=True)
        if len(words):
            coded.append(pa.DictionaryArray.from_arrays(*words.distinct()))
            piece = np.cumsum(_BREAK[words.data], dtype=np.int32)[words.start]
            breaks.append(np.flatnonzero((piece[1:] != piece[:-1]) | (words.doc[1:] != words.doc[:-1])) + 1)
    if not coded:
        return np.zeros(0, np.int32), pa.array([], pa.string())
    chunks = pa.chunked_array(coded).unify_dictionaries().chunks
    # A slice ends with a text, so a piece ends there too.
    placed = [np.insert(c.indices.to_numpy(), [*at, len(c)], -1) for c, at in zip(chunks, breaks)]
    return np.concatenate(placed)[:-1], chunks[0].dictionary


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one language: the place of each word among the different ``words``, from 1, and 0 between pieces."""
    for batch in slices(batches, "text", BLOCK_BYTES):
        for lang in pc.unique(batch["lang"]):
            placed, distinct = _numbered_words(batch.filter(pc.equal(batch["lang"], lang)))
            if len(distinct):
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang.as_py()], pa.string()), "codes": pa.array([_planes(placed + 1)], pa.binary()),
                    "length": pa.array([len(placed)], pa.int32()), "words": pa.array([" ".join(distinct.to_pylist())], pa.string()),
                    "n": pa.array([np.count_nonzero(placed >= 0)], pa.int64()),
                })


def _planes(values: np.ndarray) -> bytes:
    """Small numbers, packed byte by byte of all of them: the upper bytes are mostly 0."""
    return pa.compress(values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _from_planes(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, size * 4, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def _hashed(prints: np.ndarray, size: int, lang: np.ndarray | int) -> np.ndarray:
    """The hash value of the ``size`` words from each word on, given the words' fingerprints."""
    value = np.full(max(len(prints) - size + 1, 0), lang, np.uint64)
    for j in range(size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + prints[j : len(value) + j]
    return (mix(value) % np.uint64(HASH_PARTS * PART_VALUES)).astype(np.int64)


def _lang_value(lang: str) -> int:
    return zlib.crc32(lang.encode())


def _hashed_phrases(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The hash values of all groups of ``size`` adjacent words in phrases."""
    for batch in batches:
        words = Words(batch["phrase"], _WORD)
        first = words.doc[: max(len(words) - size + 1, 0)]
        langs = np.array([_lang_value(lang) for lang in batch["lang"].to_pylist()], np.uint64)
        hashed = _hashed(words.fingerprints(), size, langs[first])[first == words.doc[size - 1 :]]
        yield pa.RecordBatch.from_pydict({"hash": hashed, "n": np.ones(len(hashed), np.int64)})


def _groups(size: int, known: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists the groups of ``size`` words of each block with their counts.

    Only those with ``known`` hash values count: of the word itself, or of both parts that are one word shorter.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            words = pa.array(row["words"].split(" "), pa.string())
            codes = _from_planes(row["codes"], row["length"]).astype(np.int64) - 1
            inside = codes >= 0
            whole = np.ones(max(len(codes) - size + 1, 0), bool)
            for j in range(size):
                whole &= inside[j : len(whole) + j]
            if known is not None:
                part = max(size - 1, 1)
                hashed = _hashed(Words(words, _WORD).fingerprints()[codes], part, _lang_value(row["lang"]))
                found = (known.value[hashed >> 3] >> (hashed & 7).astype(np.uint8) & 1).astype(bool)
                whole &= found[: len(whole)] & found[len(found) - len(whole) :]
            at = np.flatnonzero(whole)
            group = codes[at]
            for j in range(1, size):
                if j > 1:
                    group = np.unique(group, return_inverse=True)[1]  # small numbers again
                group = group * len(words) + codes[at + j]
            _, first, n = np.unique(group, return_index=True, return_counts=True)
            parts = [words.take(pa.array(codes[at[first] + j])) for j in range(size)]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(pa.scalar(row["lang"], pa.string()), len(n)), "phrase": pc.binary_join_element_wise(*parts, " "), "n": n,
            })

    return listed


def _hash_sums(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """How often each hash value occurs in many rows: one row per part, with the steps between its values and their counts."""

    def summed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        hashed, n = rows["hash"].to_numpy(), rows["n"].to_numpy()
        order = np.argsort(hashed)
        hashed = hashed[order]
        first = np.flatnonzero(np.diff(hashed, prepend=-1))
        n, hashed = np.minimum(np.add.reduceat(n[order], first), min_count), hashed[first]  # more makes no difference
        part, value = np.divmod(hashed, PART_VALUES)
        begins = np.flatnonzero(np.diff(part, prepend=-1))
        spans = list(zip(begins, [*begins[1:], len(part)]))
        return pa.RecordBatch.from_pydict({
            "part": pa.array(part[begins], pa.int32()), "size": pa.array([b - a for a, b in spans], pa.int32()),
            "steps": pa.array([_planes(np.diff(value[a:b], prepend=0)) for a, b in spans], pa.binary()),
            "counts": pa.array([_planes(n[a:b]) for a, b in spans], pa.binary()),
        })

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= HASHED_ROWS:
            yield summed(held)
            held, size = [], 0
    if size:
        yield summed(held)


def _frequent_hashes(rows: pa.Table, min_count: int) -> pa.Table:
    """One part's hash values that occur ``min_count`` times, as set bits."""
    total = np.zeros(PART_VALUES, np.int64)
    for size, steps, counts in zip(*(rows[c].to_pylist() for c in ("size", "steps", "counts"))):
        total[np.cumsum(_from_planes(steps, size))] += _from_planes(counts, size)
    bits = np.packbits(total >= min_count, bitorder="little").view("<i8")
    return pa.table({"part": rows["part"][:1], "bits": pa.array([bits], pa.list_(pa.int64()))})


def _frequent_values(rows: DataFrame, min_count: int) -> DataFrame:
    """The hash values of ``rows`` that occur ``min_count`` times: set ``bits`` for each ``part``."""
    return rows.groupBy("part").applyInArrow(lambda part: _frequent_hashes(part, min_count), "part int, bits array<long>")


def _maybe_frequent(rows: DataFrame, key: list[str], min_count: int) -> DataFrame:
    """``rows`` without most groups that occur less than ``min_count`` times; no other group is lost."""
    hashed = F.pmod(F.xxhash64(*key), F.lit(HASH_PARTS * PART_VALUES))
    sums = rows.select(hashed.alias("hash"), "n").mapInArrow(lambda batches: _hash_sums(batches, min_count), _SUMS)
    frequent = _frequent_values(sums, min_count)
    part, value = F.floor(hashed / PART_VALUES).cast("int"), F.pmod(hashed, F.lit(PART_VALUES))
    bit = F.getbit(F.get("bits", F.floor(value / 64).cast("int")), F.pmod(value, F.lit(64)).cast("int"))
    return rows.join(F.broadcast(frequent.withColumnRenamed("part", "_part")), (part == F.col("_part")) & (bit == 1), "left_semi")


def _known(phrases: DataFrame, size: int) -> Broadcast:
    """The hash values of all groups of ``size`` words in ``phrases``, as set bits: 16 MB for any number of phrases."""
    sums = phrases.select("lang", "phrase").mapInArrow(lambda batches: _hash_sums(_hashed_phrases(batches, size), 1), _SUMS)
    found = _frequent_values(sums, 1).toArrow()
    bits = np.zeros((HASH_PARTS, PART_VALUES // 64), "<i8")
    for part, values in zip(found["part"].to_pylist(), found["bits"]):
        bits[part] = values.values.to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bits.view(np.uint8).ravel())


def frequent_phrases(documents: DataFrame, *, min_count: int, longest: int) -> tuple[list[DataFrame], DataFrame]:
    """Tables of the frequent phrases of 1, 2, ... words, and the number ``n`` of words per ``lang``.

    Columns: ``lang``, ``phrase``, count ``a``, the counts of its first 1, 2, ... words (``heads``) and of its
    last 1, 2, ... words (``tails``), and its parts ``head`` and ``tail`` without the last and first word.
    Of single words there are only those that longer phrases are made of.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    blocks = stored(texts.mapInArrow(_word_blocks, _BLOCKS), "word-blocks", {"compression": "zstd"})
    sizes = blocks.groupBy("lang").agg(F.sum("n").alias("n"))

    def counted(size: int, known: Broadcast | None) -> DataFrame:
        groups = blocks.mapInArrow(_groups(size, known), _GROUPS)
        if size > 1:
            groups = _maybe_frequent(groups, ["lang", "phrase"], min_count)
        total = groups.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
        return stored(total, f"frequent-{size}")

    found = counted(2, None)
    phrases = [counted(1, _known(found, 1)).select("lang", "phrase", "a", F.array("a").alias("heads"), F.array("a").alias("tails"))]
    for size in range(2, longest + 1):
        if size > 2:
            found = counted(size, _known(found, size - 1))
        head = phrases[-1].select("lang", F.col("phrase").alias("head"), "heads")
        tail = phrases[-1].select("lang", F.col("phrase").alias("tail"), "tails")
        parts = found.select("*", F.substring_index("phrase", " ", size - 1).alias("head"), F.substring_index("phrase", " ", 1 - size).alias("tail"))
        grown = parts.join(head, ["lang", "head"]).join(tail, ["lang", "tail"]).select(
            "lang", "phrase", "a", F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails"), "head", "tail",
        )
        phrases.append(stored(grown, f"phrases-{size}"))
        if phrases[-1].isEmpty():
            break
    return phrases, sizes


def find_collocations(documents: DataFrame, *, min_count: int = 100, longest: int = 5, covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each ``lang`` by how strongly their words attract each other.

    Words are what stands between blanks, A-Z lower-cased; phrases never cross one of
    ``.,;:!?`` or a line end.  A phrase occurs ``a`` times, at least ``min_count``.  Cut in two parts that
    occur ``l`` and ``r`` times among the ``n`` words of the language, it scores
    ``floor(1000 * a * n / (l * r))``; its weakest cut counts, the earliest among equals.  A
    phrase is dropped when a longer one holds it and occurs ``covered_percent`` % as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  A null language is
    ``und``; null and empty texts have no words; repeated rows count again; other columns are ignored.
    """
    phrases, sizes = frequent_phrases(documents, min_count=min_count, longest=longest)
    candidates = None
    for length, found in enumerate(phrases[1:], 2):
        if length < len(phrases):
            # The phrases one word longer suffice: what a longer one covers, they cover too.
            longer = phrases[length].select("lang", "a", F.explode(F.array("head", "tail")).alias("phrase"))
            found = found.join(longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer")), ["lang", "phrase"], "left")
            found = found.where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True)))
        part = found.select("lang", "phrase", "a", "heads", "tails")
        candidates = part if candidates is None else candidates.unionByName(part)

    def cut(words):
        l, r = F.get("heads", words - 1), F.get("tails", F.size("heads") - words - 1)
        wide = [c.cast("decimal(19,0)") for c in (F.col("a") * 1000, F.col("n"), l, r)]
        score = F.call_function("div", wide[0] * wide[1], wide[2] * wide[3])
        return F.struct(score.alias("score"), words.alias("words"), l.alias("l"), r.alias("r"))

    cuts = F.transform(F.sequence(F.lit(1), F.size("heads") - 1), cut)
    scored = candidates.join(F.broadcast(sizes), "lang").select("lang", "phrase", "a", "n", F.array_min(cuts).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
