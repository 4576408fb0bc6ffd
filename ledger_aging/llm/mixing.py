"""Weight documents so that the domains of a collection reach target shares of its words.

A classifier learnt from labelled documents gives each document a probability for every
domain.  Rates (expected copies per document, never negative) are then fitted by least
squares: as close to one as possible, with expected words per domain at their targets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_aging.llm.tables import stored
from ledger_aging.llm.words import LETTERS_AND_DIGITS, Words, slices

#: Labelled documents that the classifier is learnt from, at most.
SAMPLE_ROWS = 5_000
#: Words share this many features by hash; the 128 before them are single ASCII characters.
FEATURES = 1 << 16
#: Features that the classifier weighs: those that tell the domains apart best.
WEIGHED = 400


@dataclass(frozen=True)
class DomainModel:
    """``weights`` (features x domains) of the numbered ``features``, and ``intercepts``."""

    features: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of every word, and of every sign that is no letter or digit."""
    words = Words(batch["text"], LETTERS_AND_DIGITS, lower=True)
    named = 128 + ((words.fingerprints() >> np.uint64(40)) % np.uint64(FEATURES)).astype(np.int64)
    signs = np.flatnonzero(~LETTERS_AND_DIGITS[words.data] & (words.data != 32))
    rows = np.searchsorted(words.offsets, signs, side="right") - 1
    return np.concatenate([words.doc, rows]), np.concatenate([named, words.data[signs]])


def learn_domains(documents: DataFrame, labelled: DataFrame, domains: tuple[str, ...], *, doc_id: str = "doc_id", text: str = "text") -> DomainModel:
    """Learn from ``labelled`` (columns ``doc_id`` and ``domain``).

    At most SAMPLE_ROWS documents are used, drawn by a hash of their id.  Labels outside
    ``domains`` and null ones are left out.  A domain without examples gets probability 0;
    with no examples at all, every domain is equally likely.
    """
    chosen = labelled.where(F.col("domain").isin(list(domains)) & F.col("doc_id").isNotNull())
    chosen = chosen.groupBy(F.col("doc_id").alias("id")).agg(F.min("domain").alias("domain")).sort(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    place = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")) - 1

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            docs, features = _features(batch)
            pairs = np.unique(docs * (FEATURES + 128) + features)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * (FEATURES + 128))
            found = pa.ListArray.from_arrays(ends.astype(np.int32), (pairs % (FEATURES + 128)).astype(np.int32))
            yield pa.record_batch([batch["label"], found], names=["label", "found"])

    sample = stored(rows.select(place.cast("int").alias("label"), "text").mapInArrow(list_features, "label int, found array<int>"), "domain-sample")
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}  # one row per domain
    intercepts = np.full(len(domains), -np.inf if sizes else 0.0)
    intercepts[[*sizes]] = 0.0
    none = DomainModel(np.zeros(0, np.int64), np.zeros((0, len(domains))), intercepts)
    if len(sizes) < 2:
        return none
    chosen = _telling(sample, sizes)
    held = F.transform(F.array(*[F.lit(f) for f in chosen]), lambda f: F.array_contains("found", f).cast("double"))
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=40).fit(sample.select("label", array_to_vector(held).alias("features")).coalesce(4).cache())
    weights, fitted = np.zeros((len(chosen), len(domains))), model.coefficientMatrix.toArray()
    for k in sizes:
        weights[:, k], intercepts[k] = fitted[k], model.interceptVector[k]
    return DomainModel(np.array(chosen), weights, intercepts)


def _telling(sample: DataFrame, sizes: dict[int, int]) -> list[int]:
    """The features whose counts differ most between domains, by the chi-square statistic."""
    n = sum(sizes.values())
    counts = sample.select("label", F.explode("found").alias("feature")).groupBy("feature").pivot("label", sorted(sizes)).count().na.fill(0)
    seen = sum((F.col(str(k)) for k in sizes), F.lit(0))
    expected = {k: seen * size / n for k, size in sizes.items()}
    unlike = sum(((F.col(str(k)) - e) ** 2 / e for k, e in expected.items()), F.lit(0.0))
    return [r.feature for r in counts.where(seen >= 3).sort(unlike.desc(), "feature").limit(WEIGHED).collect()]


def with_domains(documents: DataFrame, model: DomainModel, *, text: str = "text") -> DataFrame:
    """``documents`` with ``n_words`` and ``domains``, the probability of each of the model's
    domains.  A null or empty text has no words and the probabilities of the intercepts."""
    names = [c for c in documents.columns if c not in ("n_words", "domains")]
    place = np.full(FEATURES + 128, -1)
    place[model.features] = np.arange(len(model.features))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            docs, features = _features(batch)
            feature = place[features]
            known = feature >= 0
            found = np.zeros((batch.num_rows, len(model.features)), bool)
            found[docs[known], feature[known]] = True
            logits = found @ model.weights + model.intercepts
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            share = odds / odds.sum(axis=1, keepdims=True)
            columns = batch.columns[:-1] + [pa.array(np.bincount(docs[features >= 128], minlength=batch.num_rows), pa.int64()), pa.ListArray.from_arrays(np.arange(0, share.size + 1, share.shape[1], dtype=np.int32), share.ravel())]
            yield pa.record_batch(columns, names=[*names, "n_words", "domains"])

    # Numbered names cannot clash with that of the text.
    rows = documents.select(*[F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(names)], F.col(text).cast("string").alias("text"))
    schema = documents.select(*[F.col(f"`{c}`") for c in names], F.lit(0).cast("long").alias("n_words"), F.array(F.lit(0.0)).alias("domains")).schema
    return rows.mapInArrow(score, schema)


def fit_rates(weighted: DataFrame, targets: Mapping[str, float], *, steps: int = 30, tolerance: float = 1e-6) -> list[float]:
    """One multiplier per domain of ``targets``; ``rate`` turns them into document rates.

    ``weighted`` has ``n_words`` and ``domains``; target shares refer to all its words.  Each
    step sums, over all documents, the words that the current rates would give each domain,
    moves the multipliers along the remaining gap, scaled by the documents' second moments,
    and cuts negative rates to 0.  Only these sums reach the driver.  A share larger than
    that of any document is out of reach: it is left aside, and the others are met as far as
    they can be.
    """
    size = len(targets)
    p = [F.get("domains", F.lit(i)) for i in range(size)]
    total, *ends = weighted.where("n_words > 0").agg(F.sum("n_words"), *[F.max(x) for x in p], *[F.min(x) for x in p]).first()
    at = np.zeros(size)
    if not total:
        return at.tolist()
    wanted = np.array([*targets.values()], float)
    most, fewest = np.array(ends, float).reshape(2, size)
    alike = np.allclose(most, fewest)  # then no share can be moved, and none is left aside
    served = (most * wanted.sum() >= wanted) | alike
    best, least = at, np.inf
    for _ in range(steps):
        words = F.col("n_words") / F.lit(float(total))
        current = rate(at.tolist())
        active = F.when(current > 0, words).otherwise(0.0)
        sums = weighted.agg(*[F.sum(words * current * x) for x in p], *[F.sum(active * x * y) for i, x in enumerate(p) for y in p[: i + 1]]).first()
        gap = np.where(served, wanted - np.array(sums[:size], float), 0.0)
        if (error := float(np.abs(gap).sum())) < least:
            best, least = at, error
        if np.abs(gap).max() < tolerance:
            break
        moments = np.zeros((size, size))
        moments[np.tril_indices(size)] = sums[size:]
        moments = (moments + np.tril(moments, -1).T) * np.outer(served, served)
        at = at + np.linalg.solve(moments + 1e-6 * np.eye(size), gap)
    return best.tolist()


def rate(multipliers: list[float]) -> Column:
    """Expected copies of a document with the column ``domains``."""
    moved = sum((F.get("domains", F.lit(i)) * m for i, m in enumerate(multipliers)), F.lit(1.0))
    return F.greatest(moved, F.lit(0.0))


def mix_domains(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float], *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``n_words``, ``domains``, ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down by a hash of the id and text, up as often as its fraction
    says, so that totals are kept and a rerun gives the same numbers.  Rows are never dropped:
    those not wanted have 0 copies.  Repeated rows count each; null ids are allowed.
    """
    model = learn_domains(documents, labelled, tuple(targets), doc_id=doc_id, text=text)
    weighed = stored(with_domains(documents.select(F.col(text).alias("text")), model).select("n_words", "domains"), "domain-weights")
    multipliers = fit_rates(weighed, targets)
    draw = F.pmod(F.xxhash64(doc_id, text), F.lit(1000003)) / 1000003
    return with_domains(documents, model, text=text).withColumn("rate", rate(multipliers)).withColumn("copies", F.floor(F.col("rate") + draw).cast("long"))
