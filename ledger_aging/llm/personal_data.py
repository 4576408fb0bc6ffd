"""Find personal data and secrets in texts, and mask them.

Regular expressions propose spans, checksums and number ranges confirm them, and words
just before a span raise or lower its score.  Everything is a built-in column function.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_aging.llm.barrier import computed_once

#: How many characters before a span are searched for context words.
CONTEXT = 40
#: Score that a span needs, for kinds that depend on their context.
LEAST_SCORE = 0.5


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _address(found: Column) -> Column:
    """All four numbers at most 255, however many leading zeros they have."""
    return F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _phone(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


def _iban(found: Column) -> Column:
    """The mod-97 check: the first four characters go last and letters count 10 to 35."""
    plain = F.regexp_replace(found, " ", "")
    signs = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.filter(signs, lambda c: c != ""), F.lit(0), lambda a, c: (a * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of span.  ``always`` keeps confirmed spans whatever their score.

    ``hints`` and ``doubts`` are lower-case words that stand whole in the text before a span."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    hints: str
    doubts: str = "(?!)"
    always: bool = True
    trigger: str = "[0-9]"


#: Countries by the length of their IBANs.  Knowing it keeps what follows an IBAN out of it.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN = r"\b(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items()) + r")\b"

#: Words often written in one with the name of a secret, as in ``apikey``.
_JOINED = "(access|api|app|auth|client|db|private|refresh|secret|session|user)*"

# Possessive repeats and the look-behinds stop the search from trying every place inside a
# long run of letters or digits; the spans found are the same.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.9, "(e?|g)mails?|contacts?|write", trigger="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address, 0.6, "ips?|ipv4|address(es)?|(local)?hosts?|servers?", "versions?|releases?|v$"),
    Kind("card", r"(?=[0-9](?:[\x20-]?[0-9]){12})[0-9]++(?:[\x20-][0-9]++)*+", _card, 0.7, "(credit|debit)?cards?|visa|credit|pay(ments?|ing)?", "orders?|invoices?|tracking|isbn"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, 0.7, "(tele)?phones?|call|tel|mobile|fax", trigger=r"\+[0-9]"),
    Kind("iban", _IBAN, _iban, 0.8, "ibans?|(bank)?accounts?|bank|(bank)?konto", always=False, trigger="[A-Z]{2}[0-9]{2}"),
    Kind("secret", r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{32,}+", lambda m: F.lit(True), 0.3, _JOINED + "(tokens?|secrets?|passwords?|passwd|keys?)", "sha|md5(sums?)?|digests?|commit(s|ted)?|checksums?", always=False, trigger="[0-9A-Fa-f]{32}"),
)

_SPANS = "array<struct<start:long,end:long,score:double>>"


def find_personal_data(documents: DataFrame, *, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``documents`` with a struct column ``personal``: for each kind an array of its spans
    (``start``, exclusive ``end`` in characters, ``score`` from 0 to 1), in text order.

    Spans of one kind never overlap, those of different kinds may.  Null and empty texts have
    none.  Rows are judged one by one; other columns stay (one named ``personal`` is replaced).
    """
    names = [c for c in documents.columns if c != "personal"]
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    rows = documents.select(row, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = _with_parts(rows, "text", kinds)
    rows = rows.select("row", *[F.col(f"{k.name}_found") for k in kinds], *[F.col(f"{k.name}_between") for k in kinds], *[_starts(k).alias(f"{k.name}_sums") for k in kinds])
    rows = rows.select("*", *[_earlier(k).alias(f"{k.name}_earlier") for k in kinds])
    return rows.select(*[F.col("row").getField(c).alias(c) for c in names], F.struct(*[_spans(k).alias(k.name) for k in kinds]).alias("personal"))


def mask_personal_data(documents: DataFrame, *, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind, as in ``<email>``.

    Kinds are masked one after the other.  A null text stays null; other columns stay.
    """
    others = [F.col(f"`{c}`") for c in documents.columns]
    rows = documents.select(F.struct(*others).alias("row"), F.col(text).cast("string").alias("text"))
    for kind in kinds:
        parts = _with_parts(rows, "text", (kind,))
        found, between = F.col(f"{kind.name}_found"), F.col(f"{kind.name}_between")
        masked = F.transform(between, lambda b, i: F.concat(b, F.coalesce(F.when(F.get(found, i).isNotNull() & _accepted(kind, F.get(found, i), b), F.lit(f"<{kind.name}>")).otherwise(F.get(found, i)), F.lit(""))))
        rows = parts.select("row", computed_once(F.when(F.size(found) > 0, F.array_join(masked, "")).otherwise(F.col("text"))).alias("text"))
    return rows.select(*[F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in documents.columns])


def _with_parts(rows: DataFrame, text: str, kinds: tuple[Kind, ...]) -> DataFrame:
    """Add each kind's matches, and the pieces of text before, between and after them."""
    none = F.array().cast("array<string>")
    body = F.col(text)
    rows = rows.select("*", *[F.when(body.rlike(k.trigger), F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0))).otherwise(none).alias(f"{k.name}_found") for k in kinds])
    return rows.select("*", *[F.when(F.size(f"{k.name}_found") > 0, F.split(body, k.pattern)).otherwise(none).alias(f"{k.name}_between") for k in kinds])


#: Matches whose lengths are added up one by one before a stored sum takes over.
_STEP = 64


def _lengths(kind: Kind) -> Column:
    return F.zip_with(f"{kind.name}_found", F.slice(f"{kind.name}_between", F.lit(1), F.size(f"{kind.name}_found")), lambda f, b: (F.length(f) + F.length(b)).cast("long"))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def _stepped(numbers: Column, size: Column) -> Column:
    """Sums of the first _STEP numbers, of the next, and so on."""
    return F.transform(F.sequence(F.lit(0), F.floor(size / _STEP).cast("int")), lambda c: _sum(F.slice(numbers, c * _STEP + 1, F.lit(_STEP))))


def _starts(kind: Kind) -> Column:
    """Lengths of match and text before it (``each``), and their sums by _STEP matches (``steps``)."""
    lengths, size = _lengths(kind), F.size(f"{kind.name}_found")
    return computed_once(F.when(size > 0, F.struct(lengths.alias("each"), _stepped(lengths, size).alias("steps"))))


def _earlier(kind: Kind) -> Column:
    """Sum of all lengths before every _STEP-th match."""
    steps = F.col(f"{kind.name}_sums.steps")
    return computed_once(F.transform(steps, lambda _, i: _sum(F.slice(steps, F.lit(1), i))))


def _whole(words: str) -> str:
    return rf"(?<!\p{{L}})({words})(?!\p{{L}})"


def _score(kind: Kind, before: Column) -> Column:
    """A hint raises the score; a doubt lowers it, unless a hint stands closer to the span."""
    near = F.right(before, F.lit(CONTEXT + 1))
    near = F.when(F.length(near) > CONTEXT, F.regexp_replace(near, r"^\p{L}+", "")).otherwise(near)  # no word cut in two
    near = F.lower(F.regexp_replace(near, r"(\p{Ll})(\p{Lu})", "$1 $2"))  # accessToken is two words
    hints, doubts = _whole(kind.hints), _whole(kind.doubts)
    hint = F.when(near.rlike(hints), 0.3).otherwise(0.0) - F.when(near.rlike(f"(?s){doubts}(?!.*{hints})"), 0.3).otherwise(0.0)
    return F.least(F.greatest(F.lit(kind.score) + hint, F.lit(0.0)), F.lit(1.0))


def _accepted(kind: Kind, found: Column, before: Column) -> Column:
    return kind.confirmed(found) if kind.always else kind.confirmed(found) & (_score(kind, before) >= LEAST_SCORE)


def _spans(kind: Kind) -> Column:
    found, between, sums, earlier = (F.col(f"{kind.name}_{x}") for x in ("found", "between", "sums", "earlier"))

    def span(match: Column, i: Column) -> Column:
        step = F.floor(i / _STEP).cast("int")
        end = F.get(earlier, step) + _sum(F.slice(sums.each, step * _STEP + 1, i - step * _STEP + 1))
        before = F.get(between, i)
        return F.when(_accepted(kind, match, before), F.struct((end - F.length(match)).alias("start"), end.alias("end"), _score(kind, before).alias("score")))

    return F.filter(F.transform(found, span), lambda s: s.isNotNull()).cast(_SPANS)
