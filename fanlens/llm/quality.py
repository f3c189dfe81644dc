"""Quality of documents from rules that vote.

Each rule calls a document good or bad, or abstains. How often each rule votes
which way on good and on bad documents is estimated from the votes alone by
expectation-maximisation over the vote patterns, of which there are at most
``3 ** len(RULES)``. A document is kept if it is more likely good than bad.

All work on texts is done by built-in functions of Spark.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.native_text import WHITE_SPACE, words
from fanlens.session import cut_lineage

LEAST_WORDS = 50
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rounds of expectation-maximisation at most; it stops when the estimates stand still.
ROUNDS = 20
#: What is believed before the votes are counted weighs as much as this share of all documents.
PRIOR_WEIGHT = 0.2
PRIOR_GOOD = 0.75
#: Shares of bad, no and good votes expected on bad and on good documents. A bad
#: document mostly fails one rule and passes the others, a good one hardly any.
PRIOR_VOTES = {"bad": (0.3, 0.1, 0.6), "good": (0.005, 0.1, 0.895)}

#: For each rule, a measure and the values from which it calls a document bad and
#: up to which it calls it good; in between it abstains.
RULES = {
    "symbols_by_word": ("n_symbols / n_words", 0.1, 0.02),
    "symbols_by_length": ("n_symbols / word_chars", 0.02, 0.004),
    "repeated_lines": ("n_dup_lines / n_lines", 0.5, 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.3, 0.15),
    "capitals": ("n_capitals / word_chars", 0.3, 0.1),
    "long_words": ("word_chars / n_words", 12.0, 10.0),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


class RuleModel(NamedTuple):
    """Log-odds of good over bad: before any vote, and of each rule's votes -1, 0 and 1."""

    start: float
    votes: dict[str, tuple[float, float, float]]


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the columns :data:`MEASURES` (bigint), in place of columns of these names.

    Null text has no words. ``n_repeat_words`` counts words in three-word windows
    that occur twice or more: window hashes are sorted together with their
    positions, so that equal windows become neighbours.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    step = docs.drop(*MEASURES).withColumns({
        "_words": words(text), "_lines": F.transform(lines, lambda line: F.xxhash64(line)),
        "word_chars": _without(text, WHITE_SPACE).cast("bigint"),
        "n_symbols": (F.char_length(text) - _without(text, SYMBOLS)).cast("bigint"),
        "n_capitals": (F.char_length(text) - _without(text, CAPITALS)).cast("bigint")})
    step = step.withColumns({
        "n_words": F.size("_words").cast("bigint"), "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        # Positions fill the lowest bits of a window's hash.
        "_bits": F.expr("cast(ceil(log2(size(_words) + 1)) as int)")})
    step = step.withColumn("_windows", F.expr(
        "sort_array(transform(if(size(_words) < 3, array(), sequence(0, size(_words) - 3)), i -> "
        "shiftleft(shiftrightunsigned(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits), _bits) | i))"))
    step = step.withColumn("_repeated", F.expr(
        "filter(_windows, (w, i) -> (i > 0 and shiftrightunsigned(w ^ _windows[i - 1], _bits) = 0) or "
        "(i < size(_windows) - 1 and shiftrightunsigned(w ^ _windows[i + 1], _bits) = 0))"))
    step = step.withColumn("_places", F.expr(
        "sort_array(transform(_repeated, w -> w & (shiftleft(1L, _bits) - 1)))"))
    step = step.withColumn("n_repeat_words", F.expr(
        "aggregate(transform(_places, (p, i) -> if(i < size(_places) - 1, least(3L, _places[i + 1] - p), 3L)), "
        "0L, (a, n) -> a + n)"))
    return step.select(*[F.col(f"`{c}`") for c in docs.columns if c not in MEASURES], *MEASURES)


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > 50 * n_words")


def vote(rule: str) -> Column:
    """-1 (bad), 1 (good) or 0 (no vote); a document without words gets none."""
    measure, bad, good = RULES[rule]
    ratio = F.try_divide(*[F.col(c) for c in measure.split(" / ")])
    return F.when(ratio >= bad, -1).when(ratio <= good, 1).otherwise(0)


def fit(measured: DataFrame) -> RuleModel:
    """Estimate the rules' votes on good and bad documents from all rows with :data:`MEASURES`."""
    patterns = cut_lineage(measured.select(*[vote(r).alias(r) for r in RULES])
                           .groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    cast = {(r, v): F.when(F.col(r) == v, 1.0).otherwise(0.0) for r in RULES for v in (-1, 1)}
    names = {key: f"{key[0]}_{'good' if key[1] > 0 else 'bad'}" for key in cast}
    counts = patterns.agg(F.sum("n").alias("all"), *[F.sum(F.col("n") * cast[k]).alias(names[k]) for k in cast]).first()
    total = counts["all"] or 0
    weight = PRIOR_WEIGHT * max(1, total)
    model = RuleModel(log(PRIOR_GOOD / (1 - PRIOR_GOOD)), {
        r: tuple(log(g / b) for g, b in zip(PRIOR_VOTES["good"], PRIOR_VOTES["bad"])) for r in RULES})
    for _ in range(ROUNDS if total else 0):
        judged = patterns.withColumn("_good", F.col("n") * quality(model))
        sums = judged.agg(F.sum("_good").alias("all"), *[F.sum(F.col("_good") * cast[k]).alias(names[k]) for k in cast]).first()
        held = {"good": sums["all"], "bad": total - sums["all"]}
        odds = {}
        for r in RULES:
            votes = {"good": [sums[names[r, v]] for v in (-1, 1)]}
            votes["bad"] = [counts[names[r, v]] - good for v, good in zip((-1, 1), votes["good"])]
            shares = {}
            for side, (against, in_favour) in votes.items():
                cells = (against, max(0.0, held[side] - against - in_favour), in_favour)
                shares[side] = [(max(0.0, c) + weight * p) / (held[side] + weight) for c, p in zip(cells, PRIOR_VOTES[side])]
            odds[r] = tuple(log(g / b) for g, b in zip(shares["good"], shares["bad"]))
        before, model = model, RuleModel(
            log((held["good"] + weight * PRIOR_GOOD) / (held["bad"] + weight * (1 - PRIOR_GOOD))), odds)
        if all(abs(x - y) < 0.001 for r in RULES for x, y in zip(before.votes[r], model.votes[r])):
            break
    return model


def quality(model: RuleModel, votes: dict[str, Column] | None = None) -> Column:
    """Probability that a document is good, from its rules' votes (by default columns of their names)."""
    score = F.lit(model.start)
    for rule, (bad, none, good) in model.votes.items():
        cast = votes[rule] if votes else F.col(rule)
        score = score + F.when(cast < 0, bad).when(cast > 0, good).otherwise(none)
    return 1 / (1 + F.exp(-score))


def judge(measured: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``base_failed``, ``quality`` and ``kept`` to rows with :data:`MEASURES`."""
    return (measured.withColumn("base_failed", base_failed())
            .withColumn("quality", quality(model, {r: vote(r) for r in RULES}))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    The measures are written with the rows first: a filter on them would otherwise
    be moved below the steps that compute them, and repeat those.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text")
    measured = cut_lineage(with_measures(rows).drop("text"), "measured-documents")
    return judge(measured, fit(measured)).where("kept").select("_row.*")
