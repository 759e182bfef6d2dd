"""Parse and filter raw log rows into valid page views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import timestamp_from_second
from footfall.functions.text import any_of
from footfall.functions.urls import complete_utm_tags, url_host, url_path, utm_tags
from footfall.functions.weblog import (
    parse_second_of_day,
    device_class,
    is_test_host,
    json_flag,
    extract_log_time,
    site_name,
)
from footfall.operators.rows import evaluate_once
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules

VALID_STATUS = "kept"
CLEAN_COLUMNS = ("dt", "zuid", "device", "site", "host", "path", "view_time")


def parse_views(
    log: DataFrame, rules: TrafficRules = DEFAULT_TRAFFIC_RULES
) -> DataFrame:
    """Add ``host``, ``path``, ``site``, ``device``, ``utm``, ``second`` and ``view_time`` to every log row.

    ``utm`` holds the UTM tags of a fully tagged URL and ``second`` is the second of the day. Unparseable values are
    null. Spark prunes any columns that are not used downstream.
    """
    url = F.col("prop_url")
    return (
        evaluate_once(log, "host", url_host(url))
        .withColumns(
            {
                "path": url_path(url),
                "site": site_name(F.col("host"), url, rules.sites),
                "device": device_class(F.col("access_useragent"), rules.devices),
                "utm": utm_tags(url),
                "clock": extract_log_time(F.col("access_time")),
            }
        )
        .withColumns(
            {
                "utm": complete_utm_tags(F.col("utm")),
                "second": parse_second_of_day(F.col("clock")),
            }
        )
        .withColumn("view_time", timestamp_from_second("second"))
        .drop("clock")
    )


def _rejection_conditions(rules: TrafficRules) -> dict[str, Column]:
    access_host = F.col("access_host")
    return {
        "anonymous": F.col("zuid").isNull(),
        "blank_access_host": access_host.isNull() | (access_host == ""),
        "no_host": F.col("host").isNull(),
        "test_host": is_test_host(F.col("host"), rules.test_hosts),
        "refresh": json_flag(F.col("raw_json"), rules.refresh_path),
    }


def validate_views(
    log: DataFrame, rules: TrafficRules = DEFAULT_TRAFFIC_RULES
) -> DataFrame:
    """Parse every row and add a ``verdict``: the first matching rejection reason, or ``kept`` if it is valid."""
    reasons = (
        F.when(condition, reason)
        for reason, condition in _rejection_conditions(rules).items()
    )
    return evaluate_once(
        parse_views(log, rules), "verdict", F.coalesce(*reasons, F.lit(VALID_STATUS))
    )


def clean_views(
    log: DataFrame, rules: TrafficRules = DEFAULT_TRAFFIC_RULES
) -> DataFrame:
    """Return the parsed rows that pass validation. Duplicates and rows with an unparseable time are retained."""
    return parse_views(log, rules).where(~any_of(_rejection_conditions(rules).values()))


def filter_timed_views(views: DataFrame) -> DataFrame:
    """Return the views whose time was parsed successfully."""
    timed_views = evaluate_once(views, "second", F.col("second")).where(
        F.col("second").isNotNull()
    )
    return timed_views.withColumn("view_time", timestamp_from_second("second"))


def get_campaign_views(
    log: DataFrame, rules: TrafficRules = DEFAULT_TRAFFIC_RULES
) -> DataFrame:
    """Return parsed views by identified visitors on campaign hosts. Refreshes are retained as they indicate activity."""
    return parse_views(log, rules).where(
        F.col("zuid").isNotNull() & F.col("host").isin(*rules.campaign_hosts)
    )


def get_campaign_touches(
    log: DataFrame, rules: TrafficRules = DEFAULT_TRAFFIC_RULES
) -> DataFrame:
    """Return the campaign views that have all three UTM tags."""
    views = get_campaign_views(
        log.where(F.col("prop_url").contains("utm_campaign=")), rules
    )
    return evaluate_once(views, "utm", F.col("utm")).where(F.col("utm").isNotNull())
