"""Numeric parsing, rounding and bucketing."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"^ *{pattern} *\z"), F.trim(text).try_cast(data_type))


def ad_number(text: Column) -> Column:
    """Parse an ad id of up to 18 digits, optionally space-padded. Return null for invalid input."""
    return _parse_number(text, r"[0-9]{1,18}", "long")


def count_value(text: Column) -> Column:
    """Parse an integer of up to 9 digits, optionally negative or space-padded. Return null for invalid input."""
    return _parse_number(text, r"-?[0-9]{1,9}", "long")


def parse_score(text: Column) -> Column:
    """Parse a score like ``count_value``, allowing up to 6 decimal places.

    The result is a decimal so that sums and ties do not depend on row order.
    """
    return _parse_number(text, r"-?[0-9]{1,9}(?:\.[0-9]{1,6})?", "decimal(15,6)")


def format_score(score: Column) -> Column:
    """Format a positive score for ``parse_score``: 6 decimal places, no exponent, and never rounded down to 0."""
    return F.greatest(score, F.lit(1e-6)).cast("decimal(15,6)").cast("string")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a mask with only the given bit (0 to 63) set. ``bit_or`` aggregates these cheaply into a bitset."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def whole_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounding half up."""
    return integer_divide(seconds + 30, 60)


def scaled_score(score: Column, ceiling: int) -> Column:
    """Scale a score to an unclamped integer percentage of ``ceiling``, rounding half to even in floating point."""
    return F.rint(score.cast("double") / ceiling * 100).cast("long")


def score_band(score: Column, width: int) -> Column:
    """Bucket a score: 5, 4, 3 or 2 for the first four bands of ``width`` from 0, and 1 for any other score or null."""
    in_lower_bands = (score >= 0) & (score < 4 * width)
    band_index = sum((score >= band * width).cast("int") for band in (1, 2, 3))
    return F.when(in_lower_bands, 5 - band_index).otherwise(1)


def tier_number(rank: Column, is_inactive: Column, tier_size: int) -> Column:
    """Map a zero-based rank to a tier: 1, 2, ... for active users and -1, -2, ... for inactive users."""
    tier = integer_divide(rank, tier_size) + 1
    return F.when(is_inactive, -tier).otherwise(tier)


def min_support_count(total: int, min_support: float, min_count: int = 0) -> int:
    """Return the larger of ``min_count`` and ``ceil(min_support * total)``, computed without floating-point error."""
    return max(min_count, math.ceil(Fraction(str(min_support)) * total))
