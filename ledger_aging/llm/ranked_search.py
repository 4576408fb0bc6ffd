"""Rank all documents for many queries at once.

Queries share terms, so their scores share sums.  Queries are handled in blocks.  Term sets
that several queries of a block have in common become nodes of a graph, a node being the sum
of two others; a query is the sum of the few nodes left in it.  Documents pass by in batches:
each node's sum is computed once per batch, for all its documents, and then serves every query above it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_aging.llm.tables import stored
from ledger_aging.llm.words import LETTERS_AND_DIGITS, Words, slices

#: Queries whose terms and sums are kept together; documents are read once for each block.
BLOCK_QUERIES = 4096
#: Sums held at once in a task (8 bytes each).
CELLS = 1 << 22


@dataclass
class SharedSums:
    """How the queries of a block add up.

    Sums 0, 1, ... are the ``leaves``: a term times its repeats in a query.  Each of ``steps`` adds sums that need only
    those before it: arrays of left and right parts.  ``queries`` lists the sums of each query.
    """

    leaves: list[tuple[int, int]]
    steps: list[tuple[np.ndarray, np.ndarray]]
    queries: list[list[int]]

    @property
    def size(self) -> int:
        return len(self.leaves) + sum(len(left) for left, _ in self.steps)


def share_sums(queries: list[list[tuple[int, int]]]) -> SharedSums:
    """Find sums that several queries need.  A query is a list of (term, repeats).

    Terms are put in one order, the most widely used first, so that common sets line up.  Every
    pair of neighbours found in two queries or more becomes a sum, and so on with the result,
    until no pair is shared.
    """
    used = Counter(leaf for query in queries for leaf in query)
    leaves = sorted(used, key=lambda leaf: (-used[leaf], leaf))
    number = {leaf: i for i, leaf in enumerate(leaves)}
    left = [sorted(number[leaf] for leaf in query) for query in queries]
    steps, made = [], len(leaves)
    while True:
        pairs = Counter(pair for query in left for pair in zip(query, query[1:]))
        new: dict[tuple[int, int], int] = {}
        for q, query in enumerate(left):
            merged, i = [], 0
            while i < len(query):
                pair = tuple(query[i : i + 2])
                if pairs[pair] > 1:
                    merged.append(new.setdefault(pair, made + len(new)))
                    i += 2
                else:
                    merged.append(query[i])
                    i += 1
            left[q] = merged
        if not new:
            return SharedSums(leaves, steps, left)
        made += len(new)
        steps.append(tuple(np.array(list(new)).T))


def _count_terms(vocabulary):
    """Words of each text, and how often it has each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary.value, pa.string())
        for batch in slices(batches, "text"):
            words = Words(batch["text"], LETTERS_AND_DIGITS, lower=True)
            codes, distinct = words.distinct()
            term = pc.fill_null(pc.index_in(distinct, known), -1).to_numpy(zero_copy_only=False)[codes]
            wanted = term >= 0
            found, times = np.unique(words.doc[wanted] * len(known) + term[wanted], return_counts=True)
            ends = pa.array(np.searchsorted(found, np.arange(words.n_docs + 1) * len(known)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (found % max(len(known), 1), times)]
            yield pa.record_batch([batch["doc_id"], pa.array(words.counts(), pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    return count


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each query and their repeats."""
    for batch in slices(batches, "text"):
        words = Words(batch["text"], LETTERS_AND_DIGITS, lower=True)
        codes, distinct = words.distinct()
        distinct = distinct.to_pylist()
        counts = [Counter(codes[a:b].tolist()) for a, b in zip(words.first, words.first[1:])]
        yield pa.record_batch(
            [batch["item"], pa.array([[distinct[c] for c in n] for n in counts], pa.list_(pa.string())), pa.array([list(n.values()) for n in counts], pa.list_(pa.int64()))],
            names=["item", "terms", "repeats"],
        )


def _document_frequency(n_terms: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["term", "df"])

    return count


def search(
    documents: DataFrame, queries: DataFrame, *, top: int = 20, item_id: str = "item_id", item_text: str = "text", block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """The ``top`` documents of each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters with A-Z lower-cased.  A term in
    ``df`` of the ``N`` documents with terms weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``; occurring
    ``tf`` times in a document of ``n`` terms, it adds ``w * (10^9 * tf div (1000 * tf + 12 * m))`` for each repeat
    in the query, where ``m`` is 75 plus 25 times the document's length against the average, rounded down.
    Equal scores go by ``doc_id``; documents without a positive score are left out.

    Null and empty texts have no terms.  Several rows with one ``item_id`` are one query; exact repeats count
    once.  Repeated document rows are ranked one by one; a document without an id counts as one
    but is not listed.  Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = queries.groupBy(F.col(item_id).alias("item_id")).agg(F.array_join(F.array_sort(F.collect_set(F.col(item_text).cast("string"))), " ").alias("text"))
    items = stored(texts.withColumn("item", F.monotonically_increasing_id()), "search-items")
    terms = stored(items.select("item", "text").mapInArrow(_query_terms, "item long, terms array<string>, repeats array<long>").where(F.size("terms") > 0), "search-terms")
    blocks = math.ceil(terms.count() / block_queries)
    block = F.pmod(F.xxhash64("item"), F.lit(blocks)) if blocks else None
    found = spark.createDataFrame([], "item long, doc_id long, score long")
    for i in range(blocks):
        found = found.unionByName(_search_block(documents, terms.where(block == i).collect(), top))
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def _search_block(documents: DataFrame, queries: list, top: int) -> DataFrame:
    """Best documents of each partition for one block of queries: ``item``, ``doc_id``, ``score``."""
    context = documents.sparkSession.sparkContext
    vocabulary = sorted({term for q in queries for term in q.terms})
    number = {term: i for i, term in enumerate(vocabulary)}
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = stored(texts.mapInArrow(_count_terms(context.broadcast(vocabulary)), "doc_id long, n long, terms array<int>, times array<int>"), "search-documents")
    n_docs, n_words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = counted.select("terms").mapInArrow(_document_frequency(len(vocabulary)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in frequency.collect():  # one row per term of the block
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    plan = share_sums([[(number[t], r) for t, r in zip(q.terms, q.repeats)] for q in queries])
    shared = context.broadcast((np.array([q.item for q in queries]), weights, plan))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, plan = shared.value
        at_once = max(16, CELLS // (len(weights) + plan.size))
        best = BestDocuments(len(items), top)
        for whole in batches:
            for at in range(0, whole.num_rows, at_once):
                batch = whole.slice(at, at_once)
                sums = _query_sums(batch, weights, plan, n_docs, n_words)
                best.add(sums, batch["doc_id"].to_numpy(zero_copy_only=False))
        yield pa.record_batch([pa.array(items[best.query]), pa.array(best.doc_id), pa.array(best.score)], names=["item", "doc_id", "score"])

    return counted.where("doc_id is not null and size(terms) > 0").select("doc_id", "n", "terms", "times").mapInArrow(score, "item long, doc_id long, score long")


def _query_sums(batch: pa.RecordBatch, weights: np.ndarray, plan: SharedSums, n_docs: int, n_words: int) -> np.ndarray:
    """Score of every document of the batch (columns) for every query of the block (rows)."""
    doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["terms"]).to_numpy())
    term, tf = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64)
    m = 75 + 25 * batch["n"].to_numpy() * n_docs // n_words
    single = np.zeros((len(weights), batch.num_rows), np.int64)
    single[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
    sums = np.empty((plan.size, batch.num_rows), np.int64)
    leaf, repeats = np.array(plan.leaves).T
    np.multiply(single[leaf], repeats[:, None], out=sums[: len(leaf)])
    made = len(leaf)
    for left, right in plan.steps:
        np.add(sums[left], sums[right], out=sums[made : made + len(left)])
        made += len(left)
    return np.stack([sums[parts].sum(axis=0) for parts in plan.queries])


class BestDocuments:
    """The best documents of each query so far, as parallel arrays sorted by query, score and id."""

    def __init__(self, n_queries: int, top: int):
        self.top = top
        self.least = np.ones(n_queries, np.int64)  # a lower score can no longer enter
        self.query = self.doc_id = self.score = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[:, None])
        query, score, doc_id = (np.concatenate(x) for x in ((self.query, query), (self.score, scores[query, doc]), (self.doc_id, doc_ids[doc])))
        order = np.lexsort((doc_id, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.top]
        self.query, self.score, self.doc_id = query[place < self.top], score[kept], doc_id[kept]
        last = np.flatnonzero(place == self.top - 1)
        self.least[query[last]] = np.maximum(score[order[last]], 1)
