"""Score documents by a sparse ensemble of rules learnt from labelled ones.

Shallow trees on text statistics supply candidate rules: each path from a root is a
conjunction of comparisons.  A lasso logistic regression over these rules leaves weights on a
few, and those are compiled into one column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_aging.llm.quality_rules import text_counts, text_ratios
from ledger_aging.llm.tables import stored

#: Labelled documents that the rules are learnt from, at most.
SAMPLE_ROWS = 20_000

Path = tuple[tuple[str, bool, float], ...]


@dataclass(frozen=True)
class RuleModel:
    """``intercept`` plus the weight of every rule that holds gives the log odds.

    A rule is a tuple of (statistic, whether it must be over the limit, limit)."""

    intercept: float
    weights: dict[Path, float]

    def score(self) -> Column:
        odds = reduce(lambda a, b: a + b, [F.when(_holds(path), w).otherwise(0.0) for path, w in self.weights.items()], F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def _holds(path: Path) -> Column:
    return reduce(lambda a, b: a & b, [F.col(name) > limit if over else F.col(name) <= limit for name, over, limit in path])


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``documents`` as struct ``row``, and one column per statistic."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return text_counts(rows).select("row", *[c.cast("double").alias(n) for n, c in _statistics().items()])


def _statistics() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return text_ratios() | {"distinct_word_share": F.col("n_distinct_words") / words, "words": F.col("n_words")}


def learn_rules(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality", trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Learn from at most SAMPLE_ROWS labelled documents, drawn by a hash of their id.

    Rows without an id or with a label other than 0 and 1 are left out.  With labels of one
    kind only, or none, the model is their smoothed share and has no rules.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("id"))
        .agg(F.max(label).cast("double").alias("label"))
        .sort(F.xxhash64("id"), "id")
        .limit(SAMPLE_ROWS)
    )
    sample = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    sample = stored(text_statistics(sample).select("row.label", *_statistics()), "quality-sample").coalesce(4).cache()
    n, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    prior = (good + 1) / (n + 2)
    if good in (0, n):
        return RuleModel(_log_odds(prior), {})
    names = list(_statistics())
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=7)
    grown = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(sample))
    paths = sorted({p for tree in grown.trees for p in _paths(tree._call_java("rootNode"), names)})
    if not paths:
        return RuleModel(_log_odds(prior), {})
    held = sample.select("label", *[_holds(p).cast("double").alias(f"rule{i}") for i, p in enumerate(paths)])
    held = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(paths))], outputCol="features").transform(held)
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    sample.unpersist()
    return RuleModel(lasso.intercept, {p: w for p, w in zip(paths, lasso.coefficients.toArray().tolist()) if w})


def _log_odds(p: float) -> float:
    from math import log

    return log(p / (1 - p))


def _paths(node, names: list[str], path: Path = ()) -> list[Path]:
    """Conditions that lead to each node below ``node``."""
    found = [path] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, limit = names[split.featureIndex()], split.threshold()
        found += _paths(node.leftChild(), names, (*path, (name, False, limit)))
        found += _paths(node.rightChild(), names, (*path, (name, True, limit)))
    return found


def score_quality(documents: DataFrame, model: RuleModel, *, text: str = "text") -> DataFrame:
    """``documents`` with the column ``score`` (0 to 1, higher: label 1 is likelier).

    Null and empty texts are scored like any other, with all statistics 0.  Other columns
    stay (one named ``score`` is replaced)."""
    names = [c for c in documents.columns if c != "score"]
    return text_statistics(documents, text).select(*[F.col("row").getField(c).alias(c) for c in names], model.score().alias("score"))
