"""From raw documents to a training mix: five stages, each written before the next reads it.

A stage is a function of (spark, docs, table_folder).  All but the last return the columns
of ``documents``.  Every stage treats each row by itself or by its content, so null ids and
repeated rows pass through it like any others, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_aging.llm.decontamination import find_benchmark_items
from ledger_aging.llm.jobs import DOMAIN_TARGETS, domain_labels, table
from ledger_aging.llm.mixing import mix_domains
from ledger_aging.llm.near_duplicates import near_duplicates
from ledger_aging.llm.personal_data import mask_personal_data
from ledger_aging.llm.quality_rules import judge_quality
from ledger_aging.llm.tables import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return judge_quality(_whole(docs)).where("quality.kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows of equal id and text have one key.  Should two others ever share it, both stay.
    """
    keyed = _whole(docs).withColumns({"key": _hash(1), "other_key": _hash(2)})
    kept = near_duplicates(keyed, doc_id="key").where("kept").select(F.col("doc_id").alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key", "other_key"]).select("document.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    keyed = _whole(docs).withColumn("key", F.concat(F.hex(_hash(1)), F.lit("-"), F.hex(_hash(2))))
    hit = find_benchmark_items(keyed, table(spark, folder, "benchmark"), doc_id="key").where("n_hit > 0")
    return keyed.join(hit.select(F.col("doc_id").alias("key")), "key", "left_anti").select("document.*")


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by the names of their kinds."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add how many copies of each document the training mix takes.

    The quality rules have dropped the poor texts, so the other domains take over their share;
    the few that are left count as what they resemble, and are not multiplied to make up for the rest.
    """
    targets = {domain: share / (1 - DOMAIN_TARGETS["poor"]) for domain, share in DOMAIN_TARGETS.items() if domain != "poor"}
    return mix_domains(docs, domain_labels(table(spark, folder, "labels")), targets)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal),
    ("domain mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read back."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _whole(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as one value, so that no name of a column can clash with those a stage adds."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")


def _hash(seed: int) -> Column:
    """64 bits of a document's id and text."""
    return F.xxhash64(F.lit(seed), "document.doc_id", "text")
