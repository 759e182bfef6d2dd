"""Parse raw page view fields: time, device, site and payload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import any_of
from footfall.functions.urls import url_path_segment
from footfall.rules import OTHER_SITES, SiteRule

_TIME_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def extract_log_time(access_time: Column) -> Column:
    """The clock text in a stamp like ``[19/Jun/2023:13:17:31 +0900]``. The stamp's date and offset are ignored."""
    from_year = F.substring_index(F.substring_index(access_time, "/", -1), "]", 1)
    return F.substring(from_year, 6, 8)


def parse_second_of_day(time_str: Column) -> Column:
    """Parse an ``HH:mm:ss`` string as seconds since midnight. Return null for invalid input."""
    hours, minutes, seconds = (
        F.substring(time_str, start, 2).cast("int") for start in (1, 4, 7)
    )
    return F.when(time_str.rlike(_TIME_PATTERN), hours * 3600 + minutes * 60 + seconds)


def device_class(user_agent: Column, markers: Sequence[tuple[str, str]]) -> Column:
    """Classify a user agent by the first matching marker: ``desktop`` if none match, ``unknown`` if null or empty."""
    device = F.when(user_agent.isNull() | (user_agent == ""), "unknown")
    for name, marker in markers:
        device = device.when(user_agent.contains(marker), name)
    return device.otherwise("desktop")


def site_name(host: Column, url: Column, rules: Sequence[SiteRule]) -> Column:
    """Return the site of the first matching rule, defaulting to ``others``."""
    matches = []
    for rule in rules:
        condition = host.isin(*rule.hosts)
        if rule.first_segment is not None:
            condition &= url_path_segment(url, 1) == rule.first_segment
        matches.append(F.when(condition, rule.site))
    return F.coalesce(*matches, F.lit(OTHER_SITES))


def is_test_host(host: Column, patterns: Sequence[str]) -> Column:
    """Check whether the host matches any of the LIKE patterns."""
    return any_of(host.like(pattern) for pattern in patterns)


def is_valid_json(text: Column) -> Column:
    """Check whether the entire string is a single valid JSON value.

    Spark's JSON path parser stops after the first value, so a sentinel is appended that is only reached if there is
    no trailing content. That parser also accepts single quotes and unescaped control characters, so strings that
    contain either are also validated with the strict parser.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',"end of text"]'))
    is_single_value = F.get_json_object(wrapped, "$[1]").eqNullSafe("end of text")
    return is_single_value & (
        ~text.rlike(r"['\x00-\x1f]") | F.try_parse_json(text).isNotNull()
    )


def json_flag(payload: Column, path: str) -> Column:
    """Check whether the payload is valid JSON with ``true`` or ``"true"`` at ``path``. The result is never null."""
    # Skip parsing payloads that cannot contain "true", either literally or through Unicode escapes.
    may_contain_true = payload.contains("true") | payload.contains("\\u")
    is_set = (
        may_contain_true
        & F.get_json_object(payload, path).eqNullSafe("true")
        & is_valid_json(payload)
    )
    return F.coalesce(is_set, F.lit(False))
