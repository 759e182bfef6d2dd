"""Bounce rate reports: the share of sessions with a single page view."""

from __future__ import annotations

import logging
from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import arrived_after, epoch_day
from footfall.functions.numbers import percent
from footfall.operators.cleaning import clean_views
from footfall.operators.rows import aggregate_grouping_sets
from footfall.operators.visits import (
    count_bounces,
    build_device_sessions,
    build_landing_spans,
    with_bounce_rate,
)
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.partitions import (
    overwrite_daily_partitions,
    read_partitions,
    replace_partitions,
)
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import Inputs, collect_distinct_days, read_table

_logger = logging.getLogger(__name__)


def build_bounce_report(
    page_views: DataFrame,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    *,
    merge_devices: bool = True,
) -> DataFrame:
    """Build the ``bounce_rate_daily`` report from raw page views."""
    spans = build_landing_spans(clean_views(page_views, rules), rules)
    return with_bounce_rate(count_bounces(spans, rules, merge_devices=merge_devices))


def bounce_rate_daily(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    merge_devices: bool = True,
) -> DataFrame:
    """Write session count, bounce count and bounce rate per day and landing site.

    A session ends at midnight or when inactivity exceeds the timeout, and is a bounce if it has one view. Sessions are
    numbered per device, and by default a visitor's sessions with the same number are merged across devices. ``url``
    holds the landing site and ``sess_url_cnt`` the session count.
    """
    page_views = read_table(spark, inputs, "page_views", period)
    return overwrite_daily_partitions(
        build_bounce_report(page_views, rules, merge_devices=merge_devices),
        output,
        period,
        page_views,
        order=["url"],
    )


def bounce_rate_devices_apart(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Build the daily bounce report without merging sessions across devices, to show the bounces that merging hides."""
    return build_bounce_report(
        read_table(spark, inputs, "page_views", period), rules, merge_devices=False
    )


def correct_bounce_report(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    received_since: datetime | None = None,
) -> DataFrame:
    """Recompute only those daily partitions of a stored bounce report that have late-arriving rows.

    A row is late if it arrived after its day ended. If ``received_since`` is set, for example to the time of the
    previous correction, only rows received at or after it trigger a recompute. Returns the period's corrected report.
    """
    page_views = read_table(spark, inputs, "page_views", period, strict=True)
    late_views = page_views.where(arrived_after(hours=24))
    if received_since is not None:
        late_views = late_views.where(
            F.col("received_at")
            >= F.lit(received_since.isoformat()).cast("timestamp_ntz")
        )
    affected_days = collect_distinct_days(late_views)
    _logger.info("Correcting the days with late rows: %s", affected_days)

    corrected_report = build_bounce_report(
        page_views.where(F.col("dt").isin(affected_days)), rules
    )
    replace_partitions(corrected_report.orderBy("dt", "url"), output, affected_days)
    return read_partitions(spark, output, corrected_report.schema).where(
        period.contains("dt")
    )


def bounce_rate_late_rerun(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Publish the bounce report as of the end of each day, correct it for late-arriving rows, and compare the two.

    Late views can merge sessions or change a landing site, so metrics can decrease as well as increase. A day and
    site missing from either version is filled with 0.
    """
    output = resolve_output_folder(spark, output)
    page_views = read_table(spark, inputs, "page_views", period, strict=True)
    published_report = overwrite_daily_partitions(
        build_bounce_report(page_views.where(~arrived_after(hours=24)), rules),
        output,
        period,
        page_views,
        ["url"],
    )
    initial_report = materialize(
        published_report.select(
            "dt",
            "url",
            F.col("sess_url_cnt").alias("first_sessions"),
            F.col("bounce").alias("first_bounce"),
        )
    )
    corrected_report = correct_bounce_report(
        spark, inputs, output, period=period, rules=rules
    ).drop("bounce_rate")

    has_changed = (F.col("first_sessions") != F.col("sess_url_cnt")) | (
        F.col("first_bounce") != F.col("bounce")
    )
    return (
        initial_report.join(corrected_report, ["dt", "url"], "full")
        .fillna(0)
        .withColumn("changed", has_changed)
    )


def bounce_rate_breakdown(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Compute the bounce rate of per-device sessions over a cube of day, device and landing site.

    Rolled-up dimensions are null in subtotal rows. ``visitors`` is an exact distinct count at every level.
    """
    sessions = build_device_sessions(
        clean_views(read_table(spark, inputs, "page_views", period), rules), rules
    )
    metrics = {"sessions": F.lit(1), "bounces": (F.col("views") == 1).cast("int")}
    dimensions = ("dt", "device", "landing_site")
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    bounce_rate = percent(F.col("bounces"), F.col("sessions"))
    totals = aggregate_grouping_sets(
        sessions.withColumns(metrics), grouping_sets, "zuid", list(metrics)
    )
    return totals.select(
        *dimensions,
        *metrics,
        F.col("people").alias("visitors"),
        bounce_rate.alias("bounce_rate"),
    )


def bounce_rate_trend(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Compare each landing site's daily bounce rate with its rolling 7-day rate and its rate a week earlier.

    The week before the period is also read, to provide history for the period's first days.
    """
    daily_report = build_bounce_report(
        read_table(spark, inputs, "page_views", period.with_lead_in(days=7)), rules
    )
    site_window = Window.partitionBy("url").orderBy(epoch_day())
    rolling_7d_window = site_window.rangeBetween(-6, 0)
    week_ago_window = site_window.rangeBetween(-7, -7)

    day_rate = percent(F.col("bounce"), F.col("sess_url_cnt"))
    sessions_7d = F.sum("sess_url_cnt").over(rolling_7d_window)
    bounces_7d = F.sum("bounce").over(rolling_7d_window)
    return daily_report.select(
        "dt",
        "url",
        day_rate.alias("day_rate"),
        sessions_7d.alias("sessions_7d"),
        bounces_7d.alias("bounces_7d"),
        percent(bounces_7d, sessions_7d).alias("rate_7d"),
        F.max(day_rate).over(week_ago_window).alias("week_ago_rate"),
    ).where(period.contains("dt"))
