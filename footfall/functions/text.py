"""String matching and parsing."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed account id contains at least one of these: ASCII letters and digits, and three Hangul ranges.
_ID_CHARACTERS = r"[a-zA-Z0-9\u1100-\u1112\u1161-\u3163\uAC00-\uD7A3]"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_non_empty(column: str) -> Column:
    """Return a predicate that filters out nulls and empty strings."""
    return F.col(column) != ""


def is_wellformed_id(user: Column) -> Column:
    """Check whether an id contains at least one letter or digit. Return false for null."""
    return user.isNotNull() & user.rlike(_ID_CHARACTERS)


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match.

    Unlike ``regexp_extract``, this distinguishes no match (null) from an empty group ('').
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def campaign_token(ad_name: Column) -> Column:
    """Extract the campaign from a ``format_size_campaign`` ad name. Return null if there is no third token."""
    return F.get(F.split(ad_name, "_"), 2)


def feature_name(category: Column, signal_type: Column) -> Column:
    """Build the interest matrix column name ``category&type``. Return null if either part is null."""
    return F.concat(category, F.lit("&"), signal_type)


def split_feature_name(feature: Column) -> tuple[Column, Column]:
    """Split a feature name into category and type at the last ``&``, since categories may also contain one."""
    signal_type = F.substring_index(feature, "&", -1)
    return F.left(feature, F.length(feature) - F.length(signal_type) - 1), signal_type
