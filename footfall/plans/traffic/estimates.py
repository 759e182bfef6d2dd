"""Approximate traffic metrics using sketches: each task shuffles a bounded-size summary instead of its rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import epoch_day
from footfall.functions.sketches import hll_sketch
from footfall.operators.cleaning import clean_views
from footfall.operators.visits import build_device_sessions
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.partitions import overwrite_daily_partitions, read_partitions
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import Inputs, read_table


def approx_rolling_visitors(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Estimate each site's daily, rolling 7-day and cumulative distinct visitors.

    One HyperLogLog sketch per day and site is written to ``output``. The longer windows merge the stored sketches,
    including those from earlier runs, so a nightly run reads only one day of the log.
    """
    output = resolve_output_folder(spark, output)
    page_views = read_table(spark, inputs, "page_views", period)
    cleaned_views = clean_views(page_views, rules)
    daily_sketches = cleaned_views.groupBy("dt", "site").agg(
        F.count("*").alias("views"), hll_sketch("zuid").alias("sketch")
    )
    overwrite_daily_partitions(daily_sketches, output, period, page_views)

    site_window = Window.partitionBy("site").orderBy(epoch_day())
    window_starts = {
        "visitors_1d": 0,
        "visitors_7d": -6,
        "visitors_to_date": Window.unboundedPreceding,
    }
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(site_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in window_starts.items()
    )
    stored_sketches = read_partitions(spark, output, daily_sketches.schema)
    return stored_sketches.select("dt", "site", "views", *estimates).where(
        period.contains("dt")
    )


def approx_session_quantiles(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session duration in seconds, per landing site and device.

    Bounces are excluded. Each estimate is an observed session duration, with a rank error of at most 0.05%.
    """
    sessions = build_device_sessions(
        clean_views(read_table(spark, inputs, "page_views", period), rules), rules
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "seconds", list(probabilities.values()), accuracy=2_000
    )
    return (
        sessions.where(F.col("views") > 1)
        .groupBy("landing_site", "device")
        .agg(
            F.count("*").alias("sessions"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def approx_top_pages(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find the pages with at least ``min_share`` of a day's views, without counting every page.

    A frequent-items sketch guarantees that there are no false negatives, that no page below ``min_share - error`` is
    returned, and that the absolute error in ``views`` is less than ``error`` times the day's total views.
    """
    threshold = min_share - error / 2
    # A sketch that tracks n items has a count error of at most 3.5 / n of the total row count.
    max_items_tracked = math.ceil(3.5 / (error / 2))
    page = F.concat("host", "path")
    top_pages = F.call_function(
        "approx_top_k",
        page,
        F.lit(math.ceil(1 / (min_share - error))),
        F.lit(max_items_tracked),
    )

    host = F.substring_index("item", "/", 1)
    return (
        clean_views(read_table(spark, inputs, "page_views", period), rules)
        .groupBy("dt")
        .agg(top_pages.alias("top"), F.count("*").alias("day_views"))
        .select("dt", F.inline("top"), "day_views")
        .where(F.col("count") >= threshold * F.col("day_views"))
        .select(
            "dt",
            host.alias("host"),
            F.substr("item", F.length(host) + 1).alias("path"),
            F.col("count").alias("views"),
            "day_views",
        )
    )
