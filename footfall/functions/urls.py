"""Lenient parsing of logged URLs.

Spark's ``parse_url`` rejects URLs with spaces or pipes and hosts with underscores, all of which browsers send. These
expressions accept any character, do no percent-decoding and preserve case. Every component is null unless the URL
starts with ``http://`` or ``https://`` and has a host.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import first_match

UTM_TAGS = ("utm_source", "utm_medium", "utm_campaign")

_URL_HOST_PATTERN = r"^(?i:https?)://(?:[^/?#@]*+@)*+(\[[^/?#\]]*\]|[^/?#:]++)"


def url_host(url: Column) -> Column:
    """Extract the host, excluding user info and port."""
    return first_match(url, _URL_HOST_PATTERN)


def url_path(url: Column) -> Column:
    """Extract the path, which may be empty."""
    return first_match(url, _URL_HOST_PATTERN + r"[^/?#]*+([^?#]*)", group=2)


def url_path_segment(url: Column, position: int) -> Column:
    """Return the path segment at the 1-based ``position``, or null if the path is too short."""
    return F.get(F.split(url_path(url), "/"), position)


def url_param(url: Column, key: str) -> Column:
    """Return the first value of a query parameter, or null if it is absent."""
    return first_match(
        url,
        _URL_HOST_PATTERN + rf"[^?#]*+\?(?:[^#]*?&)??{re.escape(key)}=([^&#]*)",
        group=2,
    )


def utm_tags(url: Column) -> Column:
    """Extract the three UTM tags as a struct. A cheap substring check returns null if ``utm_campaign=`` is absent."""
    return F.when(
        url.contains("utm_campaign="),
        F.struct(*(url_param(url, tag).alias(tag) for tag in UTM_TAGS)),
    )


def complete_utm_tags(tags: Column) -> Column:
    """Return the ``utm_tags`` struct if all three tags are non-empty, otherwise null."""
    source, medium, campaign = (tags[tag] for tag in UTM_TAGS)
    return F.when((source != "") & (medium != "") & (campaign != ""), tags)
