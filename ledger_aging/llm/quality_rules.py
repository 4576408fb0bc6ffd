"""Keep or reject documents by a table of thresholds on simple text statistics.

The table is compiled into one projection of built-in functions, so a document is judged
in the task that reads it, without a shuffle and without leaving the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_aging.llm.barrier import computed_once

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as be by for from in is it of on or that the this to was with "
    "auf das dem den der die ein eine für ist mit sich und von zu "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los no por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``ratio`` is under ``least`` or over ``most``."""

    ratio: str
    least: float | None = None
    most: float | None = None

    def broken(self) -> Column:
        value, bounds = F.col(self.ratio), F.lit(False)
        if self.least is not None:
            bounds = bounds | (value < self.least)
        if self.most is not None:
            bounds = bounds | (value > self.most)
        return bounds


#: Each ratio is a column of ``text_ratios``.
RULES = (
    Rule("chars_per_word", least=2.5, most=15),
    Rule("symbols_per_word", most=0.2),
    Rule("exclamations_per_word", most=0.3),
    Rule("stop_word_share", least=0.05),
    Rule("repeated_line_share", most=0.5),
)


def judge_quality(documents: DataFrame, *, text: str = "text", rules: tuple[Rule, ...] = RULES, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """``documents`` with the struct column ``quality``: the counts, the ratios, ``base_failed``,
    ``broken`` (names of the ratios out of bounds) and ``kept``.

    ``base_failed`` marks texts of fewer than ``least_words`` words, or in which more than
    ``most_repeated`` of the words lie in three-word sequences that occur twice or more.
    Null and empty texts have no words, so they fail.  Every row is judged by itself; all
    other columns are returned unchanged (one named ``quality`` is replaced).
    """
    names = [c for c in documents.columns if c != "quality"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row") if names else F.struct().alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    counted = _repeat_words(text_counts(rows))
    ratios = text_ratios()
    measured = counted.select("row", *_COUNTS, *[c.alias(n) for n, c in ratios.items()])
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    broken = F.filter(F.array(*[F.when(r.broken(), F.lit(r.ratio)) for r in rules]), lambda x: x.isNotNull())
    judged = measured.select("row", *_COUNTS, *ratios, failed.alias("base_failed"), broken.alias("broken"))
    kept = ~F.col("base_failed") & (F.size("broken") == 0)
    return judged.select(*[F.col("row").getField(c).alias(c) for c in names], F.struct(*_COUNTS, *ratios, "base_failed", "broken", kept.alias("kept")).alias("quality"))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


def text_ratios() -> dict[str, Column]:
    """The ratios that rules bound, from the counts of a text."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.col("n_exclamations") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / lines,
    }


def _without(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def text_counts(rows: DataFrame) -> DataFrame:
    """Counts of the column ``text`` beside the column ``row``, and hashes of three-word sequences."""
    text, word, line = F.col("text"), F.col("word"), F.col("line")
    split = rows.select(
        "row",
        "text",
        F.filter(F.split(text, BLANK + "+"), lambda w: w != "").alias("word"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("line"),
    )
    # Three-word sequences as 64-bit hashes; a text would need billions of words for a chance hit.
    hashed = F.transform(F.sequence(F.lit(0), F.size(word) - 3), lambda i: F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)))
    return split.select(
        "row",
        computed_once(F.size(word).cast("long")).alias("n_words"),
        F.length(F.array_join(word, "")).cast("long").alias("word_chars"),
        _without(text, SYMBOLS).cast("long").alias("n_symbols"),
        _without(text, "!").cast("long").alias("n_exclamations"),
        F.size(F.filter(word, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(line).cast("long").alias("n_lines"),
        (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(word)).cast("long").alias("n_distinct_words"),
        F.when(F.size(word) >= 3, hashed).otherwise(F.array().cast("array<bigint>")).alias("three"),
    )


def _repeat_words(rows: DataFrame) -> DataFrame:
    """Count the words inside three-word sequences that occur more than once.

    Sorting the hashes with their places puts equal ones side by side; the places found are
    then sorted again, and each adds the words up to the next one, three at most.
    """
    others = [c for c in rows.columns if c != "three"]
    placed = F.sort_array(F.transform("three", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.size(F.array_distinct("three")) < F.size("three")
    ordered = rows.select(*others, F.when(repeated, placed).alias("placed"))
    near = lambda i: F.get("placed", i).getField("h")
    twice = F.filter("placed", lambda x, j: (x.h == near(j - 1)) | (x.h == near(j + 1)))
    places = ordered.select(*others, F.sort_array(F.transform(twice, lambda x: x.i)).alias("place"))
    added = F.transform("place", lambda i, j: F.least(F.lit(3), F.coalesce(F.get("place", j + 1) - i, F.lit(3))))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b)
    return places.select(*others, computed_once(F.coalesce(total, F.lit(0)).cast("long")).alias("n_repeat_words"))
