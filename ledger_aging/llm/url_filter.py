"""Filter pages by their URL: fixed host and path rules, and a language model for the rest.

Two character models, one of accepted and one of rejected URLs, score a URL by the
difference of their log-likelihoods per character.  Their order varies: a context seen often
speaks for itself, a rare one leans on the next shorter context.

Most unwanted sites are on no list, so they stand among the accepted examples.  Two things keep
them from passing for that: no site is judged by a model that has learnt it as accepted, and the
limit follows from the lower half of the accepted scores, which such sites do not reach.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest context, in characters.
ORDER = 3
#: Weight of the shorter context's estimate, in observations.
BACK_OFF = 2.0
#: Letters, one sign for all digits, four punctuation signs, one for everything else, two ends.
ALPHABET = 34
#: Sites are dealt into so many parts; the sites of one are judged by what the others teach.
PARTS = 4


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host and path prefix, as ``example.net/en/``) that fits the
    host or a parent domain of it; null if none does."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, prefix = rule.partition("/")
        fits = F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix), F.lit(rule)).otherwise(fits)
    return fits


def judge_urls(
    pages: DataFrame,
    *,
    allow: Sequence[str],
    block: Sequence[str],
    rejected_terms: Sequence[str],
    page_id: str = "page_id",
    url: str = "url",
    blocked_by_mistake: float = 0.001,
) -> DataFrame:
    """One row per page row: ``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    A rule decides if one fits.  Otherwise the models do: their rejected examples are the hosts
    that contain one of ``rejected_terms``, their accepted ones all other hosts.  A URL counts once as
    an example, numbers aside, however many pages it has.  ``score`` is above 0 for URLs that look rejected;
    of ordinary accepted URLs at most about ``blocked_by_mistake`` do, if their scores are spread normally.  URLs without a host, null ones included, have a null
    score and are blocked.  If either kind of example is missing, the models allow everything.
    Repeated rows are each judged; other columns are ignored.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block])).withColumn("signs", _signs())
    examples = (
        parts.where("host != ''").groupBy("signs").agg(F.max(F.col("host").rlike("|".join(rejected_terms))).alias("rejected"))
    ).withColumn("part", F.pmod(F.xxhash64(F.substring_index("signs", "/", 1)), F.lit(PARTS)).cast("int"))
    scores = _scores(examples, blocked_by_mistake)
    verdict = (
        F.when(F.col("rule").isin(list(allow)), "allow")
        .when(F.col("rule").isNotNull() | (F.col("host") == ""), "block")
        .when(F.col("score") > 0, "block")
        .otherwise("allow")
    )
    return parts.join(scores, "signs", "left").select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))


def _signs() -> Column:
    """Host without ``www`` and the like, and path, in the models' alphabet."""
    plain = F.lower(F.concat(F.regexp_replace("host", r"^(www|m|blog)\.", ""), "path"))
    return F.regexp_replace(F.regexp_replace(plain, "[0-9]+", "0"), r"[^a-z0./_-]", "~")


def _grams(examples: DataFrame) -> DataFrame:
    """``examples`` with one row per sign: the sign and the context before it."""
    padded = F.concat(F.lit("^" * ORDER), "signs", F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.length("signs") + 1), lambda i: F.substr(padded, i, F.lit(ORDER + 1)))
    return examples.select("*", F.explode(grams).alias("gram"))


def _scores(examples: DataFrame, blocked_by_mistake: float) -> DataFrame:
    """Score of every distinct sign sequence, shifted so that 0 is the calibrated limit."""
    # At most ALPHABET ** (ORDER + 1) rows, whatever the number of pages.
    judged = _grams(examples).join(F.broadcast(_models(examples)), "gram")
    # What is known to be unwanted speaks for itself; any other site is judged by the rest.
    model = F.when(F.col("rejected"), PARTS).otherwise(F.col("part"))
    scored = judged.groupBy("signs", "rejected").agg(F.avg(F.get("differences", model)).alias("raw"))
    # One standard deviation below the median, and the median.
    low, middle = NormalDist().cdf(-1), 0.5
    spread = scored.where("not rejected").agg(F.percentile_approx("raw", [low, middle], 10000).alias("at"))
    limit = spread.select(F.get("at", F.lit(1)) + NormalDist().inv_cdf(1 - blocked_by_mistake) * (F.get("at", F.lit(1)) - F.get("at", F.lit(0))))
    return scored.select("signs", (F.col("raw") - F.greatest(limit.scalar(), F.lit(0.0))).alias("score"))


def _models(examples: DataFrame) -> DataFrame:
    """For each longest gram seen: how much likelier its last sign is in rejected URLs.

    ``differences`` holds one value per part of the sites, learnt without that part, and one learnt from all.
    """
    def learnt(part: int, rejected: Column) -> Column:
        return F.count(F.when(rejected & (F.col("part") != part), 1))

    counts = _grams(examples).groupBy("gram").agg(
        F.array(*[F.struct(F.lit(p).alias("without"), learnt(p, ~F.col("rejected")).alias("good"), learnt(p, F.col("rejected")).alias("bad")) for p in range(PARTS + 1)]).alias("counts")
    )
    counts = counts.select("gram", F.inline("counts"))
    estimate = counts.select("gram", "without", F.lit(1.0 / ALPHABET).alias("p_good"), F.lit(1.0 / ALPHABET).alias("p_bad"))
    for order in range(ORDER + 1):
        tail = F.right("gram", F.lit(order + 1))
        seen = counts.groupBy("without", tail.alias("tail")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        seen = seen.withColumn("context", F.expr(f"left(tail, {order})"))
        context = seen.groupBy("without", "context").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        estimate = estimate.withColumn("tail", tail).join(seen.join(context, ["without", "context"]), ["without", "tail"]).select(
            "gram", "without",
            *[((F.col(k) + BACK_OFF * F.col(f"p_{k}")) / (F.col(f"all_{k}") + BACK_OFF)).alias(f"p_{k}") for k in ("good", "bad")],
        )
    difference = F.log("p_bad") - F.log("p_good")
    return estimate.groupBy("gram").agg(F.array(*[F.max(F.when(F.col("without") == p, difference)) for p in range(PARTS + 1)]).alias("differences"))
