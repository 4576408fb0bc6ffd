"""Small invented texts for the tests; nothing in them is real."""

from __future__ import annotations

import random

BLANK_WORD = r"[^\x20\x09-\x0D]+"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def corpus() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, and odd rows: null, empty, blank, very long, repeated."""
    base, passage = words(1, 120), words(2, 30)
    rows = [(i, " ".join(words(10 + i, 80))) for i in range(8)]
    rows += [(20, " ".join(base)), (21, " ".join(base)), (22, " ".join([*base[:60], "changed", *base[61:]])), (5000, "\t".join(base))]
    rows += [(30 + i, "\n".join([" ".join(words(40 + i, 25)), " ".join(passage), " ".join(words(50 + i, 25))])) for i in range(4)]
    rows += [(60, None), (61, ""), (62, " \n\t "), (63, "one"), (64, "one two three"), (65, "é ü ß " * 30)]
    rows += [(70, " ".join(words(70, 30_000, 5_000) + passage)), (71, "same " * 500), (71, "same " * 500), (None, " ".join(base)), (None, None)]
    return rows


def documents(spark, rows=None):
    """The rows as documents, with columns whose names clash with those the operations add."""
    rows = corpus() if rows is None else rows
    schema = "doc_id long, text string, row int, n_words string, score int, word string"
    return spark.createDataFrame([(i, t, 1, "x", 2, "y") for i, t in rows], schema)
