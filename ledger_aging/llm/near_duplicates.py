"""Near-duplicate documents by weighted MinHash with darts.

Each text becomes a weighted set: its shingles of five words and how often each occurs.
The signature throws darts into the plane of weight and rank of every shingle.  A dart that
lands below the shingle's weight counts, and each coordinate of the signature keeps the
dart of lowest rank.  Two texts agree on a coordinate with a probability equal to their
weighted Jaccard similarity.  Only darts below a rank limit are thrown, so the work per text
is one look at each shingle plus a fixed number of darts.

Texts that agree on a whole band of coordinates may be near duplicates.  Equal texts are
collapsed first.  Then two steps find the links between the others, with an exact comparison
of the shingles behind each:

1. Every text of a band is compared with the band's most central text, the one that shares
   its bands with the most others.  This forms nearly all groups, one comparison per text.
2. In bands that still hold several groups, texts of different groups are matched by their
   rarest shingles.  Similar texts must share one of these, early enough in both texts for
   the rest to reach the threshold, so no link is lost and few pairs are left to compare.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_aging.llm.components import connected_components
from ledger_aging.llm.tables import stored
from ledger_aging.llm.words import LETTERS_AND_DIGITS, Words, mix, slices

SHINGLE = 5
BANDS = 28
BAND_ROWS = 6
#: Allowance for rounding where a similarity meets the threshold exactly.
ROUNDING = 1e-9


def near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document row: ``doc_id``, ``class_id`` (smallest id of its group of near
    duplicates), ``class_size``, and ``kept``, true for one row of each group.

    Two texts are linked if the weighted Jaccard similarity of their shingles is at least
    ``similarity``; groups are everything connected by links.  Words are runs of letters,
    digits and non-ASCII characters, lower-cased; a text of fewer than five words is one
    shingle.  Null texts and texts without words are alone in their group.  Rows without an
    id take part; a group of them alone has a null ``class_id``.  Other columns are ignored.
    Pairs at the threshold share a band with probability 0.9998, more similar ones more often.
    """
    rows = stored(
        documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
        .mapInArrow(_signed, "doc_id long, copy binary, bands array<long>, shingles array<int>")
        .withColumn("row", F.monotonically_increasing_id()),
        "near-duplicate-signatures",
    )
    copies = stored(
        rows.where("copy is not null").groupBy("copy").agg(F.min("row").alias("node"), F.min("doc_id").alias("low_id"), F.count("*").alias("n")),
        "near-duplicate-copies",
    )
    groups = _linked(rows, copies, similarity)
    named = copies.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = named.groupBy("component").agg(F.min("low_id").alias("class_id"), F.sum("n").alias("class_size"))
    named = named.select("copy", "component").join(classes, "component")
    return (
        rows.select("doc_id", "copy", "row")
        .join(named, "copy", "left")
        .select(
            "doc_id",
            F.when(F.col("copy").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
            (F.coalesce("component", "row") == F.col("row")).alias("kept"),
        )
    )


def _linked(rows: DataFrame, copies: DataFrame, similarity: float) -> DataFrame:
    """Components of the distinct texts (``node``) that are linked to others."""
    texts = rows.select(F.col("row").alias("node"), "shingles")
    banded = rows.select(F.col("row").alias("node"), "bands").join(copies.select("node"), "node", "left_semi").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "band"), "near-duplicate-bands")
    central = _similar(_pairs_with_central(members), texts, similarity)
    groups = connected_components(central)
    placed = members.join(groups, "node", "left").select("node", "band", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    unsettled = stored(placed.join(split, "band", "left_semi").select("node", "component").distinct(), "near-duplicate-unsettled")
    further = _similar(_pairs_by_rare_shingles(texts.join(unsettled, "node"), similarity), texts, similarity)
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(further))


def _pairs_with_central(members: DataFrame) -> DataFrame:
    """Each text with the most central text of each of its bands."""
    reach = members.groupBy("node").agg(F.sum("n").alias("reach"))
    central = members.join(reach, "node").groupBy("band").agg(F.max(F.struct("reach", "node")).getField("node").alias("b"))
    return members.select("band", F.col("node").alias("a")).join(central, "band").where("a != b").select("a", "b").distinct()


def _pairs_by_rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of ``texts`` of different components that can still reach ``similarity``.

    Shingles are ordered by rarity.  If the first one that two texts share stands at places
    i and j, they share at most what follows: the smaller of their sizes less i and j.
    Of two components, one is not the largest that holds the shingle; only its texts search.
    """
    sizes = texts.groupBy("component").agg(F.count("*").alias("members"))
    words = texts.join(sizes, "component").select("node", "component", "members", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    held = words.groupBy("shingle").agg(
        F.count("*").alias("n"), F.max(F.struct("members", "component")).getField("component").alias("largest"), (F.min("component") != F.max("component")).alias("mixed")
    )
    by_rarity = Window.partitionBy("node").orderBy("n", "shingle")
    left = F.col("size") - F.row_number().over(by_rarity) + 1
    early = stored(
        words.join(held, "shingle").select("node", "component", "size", "shingle", "largest", "mixed", left.alias("left")).where(F.col("mixed") & (F.col("left") >= similarity * F.col("size") - ROUNDING)),
        "near-duplicate-rare-shingles",
    )
    x, y = early.where("component != largest").alias("x"), early.alias("y")
    needed = similarity / (1 + similarity) * (F.col("x.size") + F.col("y.size")) - ROUNDING
    reachable = (F.col("x.component") != F.col("y.component")) & (F.least("x.left", "y.left") >= needed)
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & reachable).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose shingles are similar enough.

    The pairs are written first: Spark then knows their size, and spares the shingles a
    shuffle where the pairs are small enough to broadcast.
    """
    pairs = stored(pairs, "near-duplicate-pairs")
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        .where(common >= similarity * (F.size("x") + F.size("y") - common) - ROUNDING)
        .select("a", "b")
    )


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint of the word sequence, bands of the signature, and shingles of each text."""
    for batch in slices(batches, "text", 1 << 20):
        words = Words(batch["text"], LETTERS_AND_DIGITS, lower=True)
        prints, counts = words.fingerprints(), words.counts()
        copy = [hashlib.blake2b(prints[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(words.first[:-1], words.first[1:])]
        docs, values = _shingles(words, prints)
        # Equal shingles of a text stand together; each gets its number among them.
        order = np.lexsort((values, docs))
        docs, values = docs[order], values[order]
        new = np.ones(len(docs), bool)
        new[1:] = (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])
        begins = np.flatnonzero(new)
        weight = np.diff(np.append(begins, len(docs)))
        number = np.arange(len(docs)) - np.repeat(begins, weight)
        elements = (mix(values + number.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        bands = _bands(_signatures(docs[begins], values[begins], weight, batch.num_rows))
        ends = np.append(0, np.cumsum(np.bincount(docs, minlength=batch.num_rows)))
        yield pa.record_batch(
            [
                batch["doc_id"].cast(pa.int64()),
                pa.array(copy, pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                pa.ListArray.from_arrays(ends.astype(np.int32), elements),
            ],
            names=["doc_id", "copy", "bands", "shingles"],
        )


def _shingles(words: Words, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, values = words.runs(prints, SHINGLE)
    docs, found = [words.doc[at]], [values]
    for n in range(1, SHINGLE):
        at, values = words.runs(prints, n)
        short = words.counts()[words.doc[at]] == n
        docs.append(words.doc[at[short]])
        found.append(values[short])
    return np.concatenate(docs), np.concatenate(found)


def _uniform(h: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from the upper bits."""
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def _signatures(docs: np.ndarray, values: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """The dart kept by each coordinate of each text; rows of texts without shingles stay 0.

    A region is a range of weights of one shingle: [0, 1), then [1, 2), [2, 4) and so on.
    Darts arrive in it by rank at a rate equal to its width.  ``limit`` is the rank up to
    which a text's darts are thrown: so that all coordinates are likely to get one, and
    twice as far again for the texts where one stayed empty.
    """
    size = BANDS * BAND_ROWS
    kept = np.zeros(n_docs * size, np.uint64)
    total = np.bincount(docs, weight, n_docs)
    limit = size * (math.log(size) + 2) / np.maximum(total, 1)
    while len(docs):
        rank = np.full(n_docs * size, np.inf)
        low, width, region = 0, 1, 0
        while (inside := weight > low).any():
            d, seed, w = docs[inside], mix(values[inside] + np.uint64(region)), weight[inside]
            at, dart = np.zeros(len(d)), 0
            while len(d):
                h = mix(seed + np.uint64(dart))
                at = at - np.log(_uniform(h)) / width
                near = at < limit[d]
                d, seed, w, at, h = d[near], seed[near], w[near], at[near], h[near]
                place = mix(h + np.uint64(1))
                hit = low + width * _uniform(place) < w
                cell, name = d[hit] * size + (mix(place[hit]) % np.uint64(size)).astype(np.int64), h[hit]
                here = at[hit]
                np.minimum.at(rank, cell, here)
                best = rank[cell] == here
                kept[cell[best]] = name[best]
                dart += 1
            low, width, region = low + width, max(1, low + width), region + 1
        empty = np.isinf(rank.reshape(n_docs, size)).any(axis=1)
        again = empty[docs]
        docs, values, weight = docs[again], values[again], weight[again]
        limit = limit * 2
    return kept.reshape(n_docs, size)


def _bands(signatures: np.ndarray) -> np.ndarray:
    value = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for j in range(BAND_ROWS):
        value = mix(value + signatures[:, j::BAND_ROWS])
    return value.view(np.int64)
