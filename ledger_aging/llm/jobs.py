"""Ready-to-run jobs over a folder of text tables: ``job(spark, table_folder)``.

The folder holds ``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic) and ``pages`` (page_id, url, ...), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_aging.llm.collocations import find_collocations
from ledger_aging.llm.decontamination import find_benchmark_items
from ledger_aging.llm.mixing import mix_domains
from ledger_aging.llm.near_duplicates import near_duplicates
from ledger_aging.llm.packing import encode_documents, pack_sequences
from ledger_aging.llm.personal_data import KINDS, find_personal_data
from ledger_aging.llm.quality_classifier import learn_rules, score_quality
from ledger_aging.llm.quality_rules import judge_quality
from ledger_aging.llm.ranked_search import search
from ledger_aging.llm.repeated_phrases import remove_repeated_phrases
from ledger_aging.llm.url_filter import judge_urls

#: Share of all words that each domain of documents should have in a training mix.
DOMAIN_TARGETS = {"good": 0.97, "toxic": 0.01, "poor": 0.02}

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
#: Parts of host names that mark unwanted sites.
UNWANTED_SITES = ("adult", "porn", "casino", "bets", "pills", "spam", "ads-")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    judged = judge_quality(table(spark, folder, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
    return judged.select("doc_id", *[F.col("quality").getField(c).alias(c) for c in counts])


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a passage of a benchmark item, and a digest of the items."""
    found = find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.  One third of the labels is held out of learning."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn_rules(documents, table(spark, folder, "labels").where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of personal data spans in every document, and where they are."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    basic = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *[F.size(f"personal.{k}").cast("long").alias(f"n_{k}") for k in basic],
        F.sha2(_span_list(basic), 256).alias("base_sha256"),
        _span_list([k.name for k in KINDS]).alias("spans"),
    )


def _span_list(kinds) -> Column:
    """``kind:start:end`` of all spans, by kind and then place, joined by commas."""

    def listed(kind: str) -> Column:
        return F.transform(f"personal.{kind}", lambda s: F.concat_ws(":", F.lit(kind), s.start, s.end))

    return F.array_join(F.flatten(F.array(*[listed(k) for k in kinds])), ",")


def domain_labels(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: ``toxic``, else ``good`` or ``poor`` by its quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document should appear for the domains to reach their target shares."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return mix_domains(documents, domain_labels(table(spark, folder, "labels")), DOMAIN_TARGETS).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return judge_urls(table(spark, folder, "pages"), allow=ALLOWED_URLS, block=BLOCKED_URLS, rejected_terms=UNWANTED_SITES).select("page_id", "host", "path", "rule", "verdict", "score")


def phrase_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses because an earlier one has the passage, and a digest of the rest."""
    left = remove_repeated_phrases(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, with a checksum of its ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; environment variable TOKENIZER_DIR names it otherwise.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = encode_documents(table(spark, folder, "documents"), file.read(), end_token=1)
    return pack_sequences(pieces).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the documents."""
    return find_collocations(table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
