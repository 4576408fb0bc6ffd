"""Recover who speaks in plain-text transcripts, and write them as canonical chat turns.

Transcripts mark speakers in many ways, and often not at all.  A hidden Markov model has the
roles as states; what it sees of a line is the kind of its speaker marker, whether it asks,
its length and whether it opens the transcript.  Viterbi decoding picks the likeliest roles
of a whole transcript.

A transcript of any length is decoded in chunks.  Each chunk is first summarised by the best
score from every role before it to every role at its end; combining these summaries gives the
roles at the chunk borders, and each chunk is then decoded between its borders.  The result is
the same as for the transcript in one piece.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")

#: Speaker names by role, as they stand before a colon at the start of a line.
SPEAKERS = {
    "system": "system|instructions?|context",
    "user": "user|human|question|q|customer|me",
    "assistant": "assistant|ai|bot|answer|a|agent|model",
}
_MARKER = r"(?i)^\s*(?:\*\*|\[|<)?(" + "|".join(SPEAKERS.values()) + r")(?:\*\*|\]|>)?\s*:\s*"

#: Lines of one chunk, and lines that are decoded together in one task's group.
CHUNK_LINES = 4096
GROUP_LINES = 20_000
#: Kinds of line: marker (none or a role) x question x long x first.
_KINDS = (1 + len(ROLES)) * 8


@dataclass(frozen=True)
class SpeakerModel:
    """Log-probabilities: ``start`` of roles, ``moves`` between them, ``lines`` seen from each."""

    start: np.ndarray
    moves: np.ndarray
    lines: np.ndarray


def _kind(text: Column, first: Column) -> Column:
    name = F.lower(F.regexp_extract(text, _MARKER, 1))
    marker = F.lit(0)
    for i, role in enumerate(ROLES):
        marker = F.when(name.rlike(f"^({SPEAKERS[role]})$"), i + 1).otherwise(marker)
    return marker * 8 + text.contains("?").cast("int") * 4 + (F.length(text) > 200).cast("int") * 2 + first.cast("int")


def _lines(transcripts: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = transcripts.select(F.col("conv_id").cast("long"), F.col("line").cast("long"), text.alias("text"), *(["role"] if "role" in transcripts.columns else []))
    return rows.withColumn("kind", _kind(F.col("text"), F.coalesce(F.col("line") == 0, F.lit(False))))


def learn_speakers(labelled: DataFrame) -> SpeakerModel:
    """Count roles, moves and kinds of line in transcripts whose ``role`` is known.

    Columns as for ``format_chats``.  Lines of other or null roles are left out.  Every count
    starts at one half, so that nothing is impossible and an empty table gives even odds.
    """
    lines = _lines(labelled).where(F.col("role").isin(list(ROLES)))
    place = F.array_position(F.array(*[F.lit(r) for r in ROLES]), F.col("role")) - 1
    lines = lines.select("conv_id", "line", "kind", place.cast("int").alias("role"))
    before = lines.select("conv_id", (F.col("line") + 1).alias("line"), F.col("role").alias("before"))
    start, moves, seen = np.full(len(ROLES), 0.5), np.full((len(ROLES),) * 2, 0.5), np.full((_KINDS, len(ROLES)), 0.5)
    for r in lines.join(before, ["conv_id", "line"], "left").groupBy("before", "role", "kind").count().collect():  # a bounded table of counts
        seen[r.kind, r.role] += r["count"]
        if r.before is None:
            start[r.role] += r["count"]
        else:
            moves[r.before, r.role] += r["count"]
    return SpeakerModel(np.log(start / start.sum()), np.log(moves / moves.sum(1, keepdims=True)), np.log(seen / seen.sum(0)))


def format_chats(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """One row per line: ``conv_id``, ``line``, ``role``, ``turn`` (true where a turn begins) and
    ``rendered``; the ``rendered`` texts of a transcript in line order are its canonical form.

    ``transcripts`` has ``conv_id``, ``line`` (order in the transcript) and ``text``.  A turn is
    ``<|role|>``, its lines without speaker markers, and ``<|end|>``.  Adjoining lines of one
    role without a marker between them are one turn.  A name before a colon that does not agree with the line's
    role is part of its text and stays.  ``<|`` within a text becomes ``<\\|``, and each ``<\\|`` gets one
    more backslash, so that no text can pass for the start or end of a turn and all can be restored.  Repeated rows count once.  Lines of equal
    number stand in text order, null texts are empty lines, rows without ``conv_id`` form one
    transcript, rows without ``line`` come first.  Other columns are ignored.
    """
    lines = _lines(transcripts).select("conv_id", "line", "text", "kind").distinct()
    lines = lines.withColumn("chunk", F.floor(F.coalesce("line", F.lit(0)) / CHUNK_LINES).cast("long"))
    n_groups = max(1, -(-transcripts.count() // GROUP_LINES))
    group = F.pmod(F.xxhash64("conv_id", "chunk"), F.lit(n_groups)).alias("group")
    long = lines.where("chunk != 0").select("conv_id").distinct()
    summaries = lines.join(long, lines.conv_id.eqNullSafe(long.conv_id), "left_semi").select(group, "conv_id", "chunk", "line", "text", "kind")
    summaries = summaries.groupBy("group").applyInArrow(_summarised(model), "conv_id long, chunk long, best array<double>")
    borders = summaries.groupBy("conv_id").applyInArrow(_bordered(model), "conv_id long, chunk long, enter int, leave int")
    grouped = lines.select(group, "conv_id", "chunk", "line", "text", "kind")
    borders = borders.select(group, "conv_id", "chunk", "enter", "leave")
    decoded = grouped.groupBy("group").cogroup(borders.groupBy("group")).applyInArrow(_decoded(model), "conv_id long, line long, text string, role string, marked boolean")
    return _rendered(decoded)


def _rendered(lines: DataFrame) -> DataFrame:
    order = Window.partitionBy("conv_id").orderBy("line", "text")
    begins = F.col("marked") | (F.coalesce(F.lag("role").over(order), F.lit("")) != F.col("role"))
    last = F.lead("begins").over(order)
    head = F.when(F.col("begins"), F.concat(F.lit("<|"), "role", F.lit("|>\n"))).otherwise("")
    tail = F.when(F.coalesce(last, F.lit(True)), "<|end|>\n").otherwise("\n")
    said = F.when(F.col("marked"), F.regexp_replace("text", _MARKER, "")).otherwise(F.col("text"))
    said = F.regexp_replace(said, r"<(\\*)\|", r"<\\$1|")
    return lines.withColumn("begins", begins).select("conv_id", "line", "role", F.col("begins").alias("turn"), F.concat(head, said, tail).alias("rendered"))


def _chunks(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The lines in order, and where each chunk begins (and the end)."""
    table = table.sort_by([("conv_id", "ascending"), ("chunk", "ascending"), ("line", "ascending"), ("text", "ascending")]) if table.num_rows else table
    keys = np.stack([table[c].combine_chunks().fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False) for c in ("conv_id", "chunk")])
    begins = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if table.num_rows else np.zeros(0, np.int64)
    return table, np.append(begins, table.num_rows)


def _summarised(model: SpeakerModel) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table, begins = _chunks(table)
        kinds, best = table["kind"].to_numpy(), []
        before = np.vstack([model.start, model.moves])  # nothing comes before, or one of the roles
        for a, b in zip(begins[:-1], begins[1:]):
            score = before + model.lines[kinds[a]]
            for kind in kinds[a + 1 : b]:
                score = (score[:, :, None] + model.moves).max(axis=1) + model.lines[kind]
            best.append(score.ravel().tolist())
        first = table.take(begins[:-1])
        return pa.table({"conv_id": first["conv_id"], "chunk": first["chunk"], "best": pa.array(best, pa.list_(pa.float64()))})

    return run


def _bordered(model: SpeakerModel) -> Callable[[pa.Table], pa.Table]:
    """Roles just before and at the end of each chunk of one transcript, on the best path."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        steps = [np.array(x).reshape(-1, len(ROLES)) for x in table["best"].to_pylist()]
        score, came = steps[0][0], []
        for step in steps[1:]:
            total = score[:, None] + step[1:]
            came.append(total.argmax(axis=0))
            score = total.max(axis=0)
        leave = [int(score.argmax())]
        for back in reversed(came):
            leave.append(int(back[leave[-1]]))
        leave.reverse()
        return pa.table({"conv_id": table["conv_id"], "chunk": table["chunk"], "enter": pa.array([None, *leave[:-1]], pa.int32()), "leave": pa.array(leave, pa.int32())})

    return run


def _decoded(model: SpeakerModel) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(table: pa.Table, borders: pa.Table) -> pa.Table:
        table, begins = _chunks(table)
        kinds = table["kind"].to_numpy() if table.num_rows else np.zeros(0, int)
        ids, chunks = table["conv_id"].to_pylist(), table["chunk"].to_pylist()
        known = {(r["conv_id"], r["chunk"]): (r["enter"], r["leave"]) for r in borders.to_pylist()}
        roles = np.zeros(len(kinds), np.int64)
        for a, b in zip(begins[:-1], begins[1:]):
            enter, leave = known.get((ids[a], chunks[a]), (None, None))
            score = (model.start if enter is None else model.moves[enter]) + model.lines[kinds[a]]
            came = []
            for kind in kinds[a + 1 : b]:
                total = score[:, None] + model.moves
                came.append(total.argmax(axis=0))
                score = total.max(axis=0) + model.lines[kind]
            at = int(score.argmax()) if leave is None else leave
            roles[b - 1] = at
            for i, back in zip(range(b - 2, a - 1, -1), reversed(came)):
                at = roles[i] = back[at]
        return pa.table(
            {"conv_id": table["conv_id"], "line": table["line"], "text": table["text"], "role": pa.array(np.array(ROLES)[roles], pa.string()), "marked": pa.array(kinds // 8 == roles + 1, pa.bool_())}
        )

    return run
