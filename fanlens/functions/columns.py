"""Column functions: parsing, derived measures, flags and title keys.

All are built from Spark's own expressions, so they run inside whole-stage
code generation and behave the same with ANSI mode on or off (casts that may
fail are ``try_cast``; divisions are guarded).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Text read as a double after trimming spaces; anything else is null."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_integer(c: Column | str) -> Column:
    """Integer digit text (spaces trimmed) as a BIGINT; anything else is null."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def cents_to_usd(c: Column | str) -> Column:
    """A price in cents as dollars; null if the value is not numeric."""
    return to_number(c) / F.lit(100.0)


def parse_range(c: Column | str) -> tuple[Column, Column]:
    """Bounds of an owner range such as ``20,000 .. 50,000``.

    Commas are removed; the low bound is the digits before ``..`` at the start,
    the high bound the digits after ``..`` at the end. Each is null when its own
    pattern does not match.
    """
    text = F.regexp_replace(_col(c), ",", "")
    low = F.regexp_extract(text, r"^(\d+)\s*\.\.", 1)
    high = F.regexp_extract(text, r"\.\.\s*(\d+)\z", 1)
    return (F.nullif(low, F.lit("")).try_cast("double"),
            F.nullif(high, F.lit("")).try_cast("double"))


def range_midpoint(low: Column, high: Column) -> Column:
    """Mean of two bounds; null if either is null."""
    return (low + high) / F.lit(2.0)


def review_rating(positive: Column, negative: Column) -> tuple[Column, Column]:
    """Total reviews and the positive share, null unless the total is above 0."""
    total = positive + negative
    rating = F.when(total > 0, positive.cast("double") / total.cast("double"))
    return total, rating


def estimated_revenue(price_usd: Column, owners_mid: Column) -> Column:
    """Price times the owner midpoint; free games give 0."""
    return price_usd * owners_mid


def threshold_flag(c: Column | str, above: float) -> Column:
    """1 if strictly above ``above``, else 0 (null gives 0)."""
    return F.when(_col(c) > F.lit(above), F.lit(1)).otherwise(F.lit(0))


def safe_ratio(numerator: Column, count: Column) -> Column:
    """``numerator / count`` as a double, null unless the count is above 0."""
    return F.when(count > 0, numerator.cast("double") / count.cast("double"))


def majority_vote(flags: list[Column], at_least: int = 2) -> tuple[Column, Column]:
    """Sum of 0/1 flags and a 0/1 flag for a sum of ``at_least`` or more."""
    score = flags[0]
    for flag in flags[1:]:
        score = score + flag
    return score.cast("int"), F.when(score >= at_least, 1).otherwise(0)


def combo_label(first: Column, second: Column) -> Column:
    """Two 0/1 flags as a two-digit label: '00', '01', '10' or '11'."""
    return F.concat(first.cast("string"), second.cast("string"))


def _finish_key(text: Column) -> Column:
    """Turn every character outside a-z, 0-9 and space into a space, collapse
    runs of spaces and trim."""
    spaced = F.regexp_replace(text, r"[^a-z0-9 ]", " ")
    return F.trim(F.regexp_replace(spaced, r" +", " "))


def _drop_parenthesised(text: Column) -> Column:
    """Delete each '(' and the text up to the next ')', where one follows."""
    return F.regexp_replace(text, r"\([^)]*\)", "")


def normalize_title(c: Column | str) -> Column:
    """Match key of a title.

    Lower case (Unicode), delete parenthesised spans, turn every character
    outside a-z, 0-9 and space into a space, collapse spaces, trim. Accented and
    non-Latin letters become spaces, so a title written wholly in another
    script has the empty key.
    """
    return _finish_key(_drop_parenthesised(F.lower(_col(c))))


def main_title_key(c: Column | str, mode: str = "literal") -> Column:
    """Main-title key of a title.

    ``literal``: the trimmed text before the first ':' of the normalised key.
    Normalising already turned colons into spaces, so this equals the
    normalised key. ``main_title``: cut at the first ':' after lower-casing and
    deleting parenthesised spans, then finish normalising (``Re:Start`` gives
    ``re``).
    """
    if mode == "literal":
        return F.trim(F.substring_index(normalize_title(c), ":", 1))
    if mode == "main_title":
        cut = F.substring_index(_drop_parenthesised(F.lower(_col(c))), ":", 1)
        return _finish_key(cut)
    raise ValueError(f"unknown main-title mode: {mode}")
