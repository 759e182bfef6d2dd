"""Cleaning and data quality reports for the raw page-view log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import arrived_after
from footfall.functions.numbers import bit_mask, integer_divide
from footfall.functions.urls import UTM_TAGS, url_param, url_path_segment
from footfall.functions.weblog import json_flag
from footfall.operators.cleaning import (
    CLEAN_COLUMNS,
    VALID_STATUS,
    validate_views,
    clean_views,
)
from footfall.operators.rows import hash_columns, top_n_per_group
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.partitions import overwrite_daily_partitions
from footfall.sources.schemas import PAGE_VIEW_STRING_COLUMNS
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import Inputs, read_table


def parsed_page_views(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Return each raw row's parsed fields and validation status, to trace an unexpected metric back to the log."""
    url = F.col("prop_url")
    return validate_views(
        read_table(spark, inputs, "page_views", period), rules
    ).select(
        *CLEAN_COLUMNS,
        url_path_segment(url, 1).alias("section"),
        *(url_param(url, tag).alias(tag) for tag in UTM_TAGS),
        json_flag(F.col("raw_json"), rules.refresh_path).alias("is_refresh"),
        "verdict",
    )


def clean_page_views(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Write valid page views with their site, device, page and timestamp, partitioned by day.

    Views without a visitor ID, server or host are dropped, as are test traffic and refreshes. Duplicates and
    views with an unparseable timestamp are kept. No shuffle is required.
    """
    raw_views = read_table(spark, inputs, "page_views", period)
    return overwrite_daily_partitions(
        clean_views(raw_views, rules).select(*CLEAN_COLUMNS), output, period, raw_views
    )


def page_view_validation(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Count raw rows by day and validation status, to detect a broken tracker before the reports drift.

    ``no_time`` counts unparseable timestamps, ``late`` counts rows that arrived after their day ended, and ``repeats``
    counts duplicate deliveries. The log's schema is validated first. The counts are written to ``<output>/report``
    and the rejected rows, unchanged, to ``<output>/quarantine``.
    """
    output = resolve_output_folder(spark, output)
    raw_views = read_table(spark, inputs, "page_views", period, strict=True)
    validated_views = validate_views(raw_views, rules)
    rejected_views = validated_views.where(F.col("verdict") != VALID_STATUS).select(
        *raw_views.columns, "verdict"
    )
    overwrite_daily_partitions(
        rejected_views, f"{output}/quarantine", period, raw_views
    )

    report = (
        validated_views.groupBy(
            "dt", "verdict", hash_columns(PAGE_VIEW_STRING_COLUMNS).alias("view")
        )
        .agg(
            F.count("*").alias("views"),
            F.count_if(F.col("second").isNull()).alias("no_time"),
            F.count_if(arrived_after(hours=24)).alias("late"),
        )
        .groupBy("dt", "verdict")
        .agg(
            *(F.sum(name).alias(name) for name in ("views", "no_time", "late")),
            F.sum(F.col("views") - 1).alias("repeats"),
        )
    )
    return overwrite_daily_partitions(
        report, f"{output}/report", period, raw_views, order=["verdict"]
    )


def heavy_visitors(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    top: int = 20,
) -> DataFrame:
    """Return each day's ``top`` visitors by valid view count, to identify shared cookies and crawlers.

    ``share`` is the visitor's fraction of daily views. ``devices`` and ``active_hours`` help distinguish the two cases.
    """
    views = clean_views(read_table(spark, inputs, "page_views", period), rules)
    hour_bit = bit_mask(integer_divide(F.col("second"), 3600))
    device_stats = views.groupBy("dt", "zuid", "device").agg(
        F.count("*").alias("views"), F.bit_or(hour_bit).alias("hours")
    )

    # The ``dt`` grouping set adds a daily total row with a null ``zuid``, which always sorts first.
    visitor_stats = device_stats.groupingSets(
        [["dt", "zuid"], ["dt"]], "dt", "zuid"
    ).agg(
        F.sum("views").alias("views"),
        F.count("*").alias("devices"),
        F.coalesce(F.bit_count(F.bit_or("hours")), F.lit(0))
        .cast("long")
        .alias("active_hours"),
    )
    top_visitors = top_n_per_group(
        visitor_stats, ["dt"], [F.desc("views"), F.asc_nulls_first("zuid")], top + 1
    )
    share = F.col("views") / F.max("views").over(Window.partitionBy("dt"))
    return top_visitors.select(
        "dt",
        (F.col("position") - 1).alias("position"),
        "zuid",
        "views",
        share.alias("share"),
        "devices",
        "active_hours",
    ).where(F.col("position") > 0)
