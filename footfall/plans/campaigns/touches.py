"""Jobs that analyse campaign touches and subsequent page views.

A touch is a page view on a campaign host whose URL has UTM source, medium and campaign tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import timestamp_from_second
from footfall.functions.sketches import hll_sketch
from footfall.functions.urls import UTM_TAGS
from footfall.operators.attribution import (
    attribute_last_touch,
    count_later_views,
    aggregate_views_by_minute,
)
from footfall.operators.cleaning import (
    get_campaign_touches,
    get_campaign_views,
    filter_timed_views,
)
from footfall.operators.history import get_latest_visits, with_segment
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.scratch import materialize
from footfall.sources.tables import Inputs, read_table


def utm_touches(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Return every touch, including duplicates, with its UTM tags and the visitor's recency segment."""
    touches = get_campaign_touches(
        read_table(spark, inputs, "page_views", period), rules
    )
    # Materialize first: shared cookies skew the join, and Spark only splits skewed partitions when joining a plain table.
    last_visits = materialize(
        get_latest_visits(read_table(spark, inputs, "visit_history"))
    )
    flattened_touches = touches.select(
        "dt", "zuid", "host", F.col("view_time").alias("touch_time"), "utm.*"
    )
    return with_segment(flattened_touches, last_visits, rules)


def views_after_touch(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """For each distinct touch, count the visitor's views on that host for the next 30 minutes and the rest of the day.

    Later touches do not reduce these counts, so they are an upper bound on the views attributable to a campaign.
    """
    views = filter_timed_views(
        get_campaign_views(read_table(spark, inputs, "page_views", period), rules)
    )
    return count_later_views(views, soon_s=30 * 60).select(
        "dt",
        "zuid",
        "host",
        timestamp_from_second("second").alias("touch_time"),
        *UTM_TAGS,
        "later_views",
        F.col("views_soon").alias("views_30m"),
        timestamp_from_second("last_second").alias("last_view_time"),
    )


def last_touch_attribution(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    per_medium: bool = True,
) -> DataFrame:
    """Attribute each second with a page view to the visitor's last touch of each medium on the same host and day.

    If ``per_medium`` is false, only the last touch across all mediums is credited.
    """
    views = filter_timed_views(
        get_campaign_views(read_table(spark, inputs, "page_views", period), rules)
    )
    return attribute_last_touch(
        aggregate_views_by_minute(views), per_medium=per_medium
    ).select(
        "dt",
        "zuid",
        "utm_medium",
        timestamp_from_second("second").alias("view_time"),
        timestamp_from_second("touch_second").alias("touch_time"),
        "utm_source",
        "utm_campaign",
    )


def approx_campaign_reach(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Count touches and estimate distinct visitors per campaign, rolled up to medium, source and grand total.

    ``level`` is the number of UTM tags in the row's grouping set. HyperLogLog sketches are built only per campaign
    and merged for the rollup levels.
    """
    touches = get_campaign_touches(
        read_table(spark, inputs, "page_views", period), rules
    ).select("zuid", "utm.*")
    return (
        touches.groupBy(*UTM_TAGS)
        .agg(F.count("*").alias("touches"), hll_sketch("zuid").alias("sketch"))
        .rollup(*UTM_TAGS)
        .agg(
            (len(UTM_TAGS) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("touches").alias("touches"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
        )
        .select("level", *UTM_TAGS, "touches", "reach")
    )
