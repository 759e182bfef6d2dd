"""Attribute page views, dwell time and conversions to preceding campaign touches.

Joining every touch to every later view is quadratic for high-volume visitors. These operators instead aggregate views
into time buckets and forward-fill the latest touch within each day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import SECONDS_PER_DAY, epoch_day, epoch_second
from footfall.functions.numbers import bit_mask, whole_minutes, integer_divide
from footfall.functions.urls import UTM_TAGS
from footfall.operators.rows import repartition_for_compute
from footfall.operators.sessions import mark_session_boundaries
from footfall.operators.visits import VISITOR_DAY_KEYS

CAMPAIGN_DAY_KEYS = (*VISITOR_DAY_KEYS, *UTM_TAGS)


def aggregate_views_by_minute(views: DataFrame) -> DataFrame:
    """Aggregate timed campaign views to one row per visitor, host, minute and ``utm``, with a ``seconds`` bitmask.

    This retains everything attribution needs. Results from separate batches can be unioned.
    """
    minute = integer_divide(F.col("second"), 60).cast("int").alias("minute")
    return views.groupBy(*VISITOR_DAY_KEYS, "host", minute, "utm").agg(
        F.bit_or(bit_mask(F.col("second") % 60)).alias("seconds")
    )


def attribute_last_touch(
    minute_views: DataFrame, *, per_medium: bool = True, task_factor: int = 1
) -> DataFrame:
    """Match each second from ``aggregate_views_by_minute`` to its latest touch with a backward as-of join.

    Each second gets the latest touch per medium at or before it on the same host and day, so it may be attributed to
    several mediums or none. If ``per_medium`` is false, it gets at most one touch across all mediums.
    Returns the visitor, day, ``second``, ``touch_second`` and the three UTM tags.

    To reduce skew from high-volume visitors with many mediums, minutes are repartitioned by medium before being
    exploded into seconds. ``task_factor`` scales the partition count to keep multi-day tasks as small as one-day tasks.
    """
    row_channel = (
        F.col("utm.utm_medium")
        if per_medium
        else F.when(F.col("utm").isNotNull(), "any")
    )
    host_window = Window.partitionBy(*VISITOR_DAY_KEYS, "host").orderBy("minute")

    # Each minute's last row fans out all its seconds to every channel seen so far; other rows emit only their own touch.
    is_last_in_minute = ~F.lead("minute").over(host_window).eqNullSafe(F.col("minute"))
    channels = F.when(
        is_last_in_minute, F.collect_set(row_channel).over(host_window)
    ).when(row_channel.isNotNull(), F.array(row_channel))
    minute_mask = F.bit_or("seconds").over(
        host_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    probe_mask = F.when(is_last_in_minute, minute_mask).otherwise(F.col("seconds"))
    channel_minutes = minute_views.withColumns(
        {"channels": channels, "asking": probe_mask}
    ).withColumn("channel", F.explode("channels"))

    # The max of this struct is the latest touch, with ties broken by the greatest UTM tags.
    second = F.col("minute") * 60 + F.col("place")
    touch = F.struct(second.alias("touch_second"), "utm.*")
    is_touch = (row_channel == F.col("channel")) & (F.getbit("seconds", "place") == 1)
    channel_seconds = (
        repartition_for_compute(
            channel_minutes.drop("channels"),
            *VISITOR_DAY_KEYS,
            "channel",
            factor=task_factor,
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(59))))
        .where(F.getbit("asking", "place") == 1)
        .select(
            *VISITOR_DAY_KEYS,
            "channel",
            "host",
            second.alias("second"),
            F.when(is_touch, touch).alias("touch"),
        )
    )

    channel_window = Window.partitionBy(*VISITOR_DAY_KEYS, "channel", "host").orderBy(
        "second"
    )
    attributed = (
        channel_seconds.withColumn("touch", F.max("touch").over(channel_window))
        .where(F.col("touch").isNotNull())
        .groupBy(*VISITOR_DAY_KEYS, "channel", "second")
        .agg(F.max("touch").alias("touch"))
    )
    # Aliasing the channel as the medium lets downstream per-campaign operations reuse this partitioning.
    medium = F.col("channel" if per_medium else "touch.utm_medium").alias("utm_medium")
    return attributed.select(
        *VISITOR_DAY_KEYS,
        "second",
        "touch.touch_second",
        "touch.utm_source",
        medium,
        "touch.utm_campaign",
    )


def sessionize_campaign_views(attributed: DataFrame, timeout_s: int) -> DataFrame:
    """Group attributed seconds into sessions per visitor, day and campaign."""
    return (
        mark_session_boundaries(attributed, CAMPAIGN_DAY_KEYS, timeout_s)
        .groupBy(*CAMPAIGN_DAY_KEYS, "session_no")
        .agg(
            F.min("second").alias("first_second"),
            F.count("*").alias("view_seconds"),
            (F.max("second") - F.min("second")).cast("long").alias("seconds"),
        )
    )


def dwell_per_user(
    attributed: DataFrame, timeout_s: int, *, round_per_session: bool = False
) -> DataFrame:
    """Compute dwell time in whole ``minutes`` per visitor, day and campaign.

    Sums the gaps between attributed seconds that do not exceed the timeout; visitors with no such gap are omitted.
    Rounding is applied once to the daily total, or to each session if ``round_per_session`` is set.
    """
    gaps = mark_session_boundaries(attributed, CAMPAIGN_DAY_KEYS, timeout_s).where(
        ~F.col("opens")
    )
    group_keys = (
        [*CAMPAIGN_DAY_KEYS, "session_no"] if round_per_session else CAMPAIGN_DAY_KEYS
    )
    rounded = gaps.groupBy(*group_keys).agg(
        whole_minutes(F.sum("gap")).alias("minutes")
    )
    return (
        rounded.groupBy(*CAMPAIGN_DAY_KEYS).agg(F.sum("minutes").alias("minutes"))
        if round_per_session
        else rounded
    )


def dwell_per_campaign(user_dwell: DataFrame) -> DataFrame:
    """Aggregate ``dwell_per_user`` into unique visitors (``uv``) and ``total_duration`` per day, segment and campaign."""
    return user_dwell.groupBy("dt", "user_seg", *UTM_TAGS).agg(
        F.count("*").alias("uv"),
        F.sum("minutes").cast("double").alias("total_duration"),
    )


def with_average_duration(totals: DataFrame) -> DataFrame:
    """Add ``avg_duration``, the unrounded average minutes per visitor."""
    return totals.withColumn("avg_duration", F.col("total_duration") / F.col("uv"))


def attribute_gaps_to_last_touch(views: DataFrame, timeout_s: int) -> DataFrame:
    """Attribute each gap between views to the latest same-day touch at or before its start.

    Returns the gap in ``seconds`` with the touch's UTM tags. Gaps longer than the timeout are dropped.
    """
    visitor_window = Window.partitionBy(*VISITOR_DAY_KEYS).orderBy("second")
    return (
        views.groupBy(*VISITOR_DAY_KEYS, "second")
        .agg(F.max("utm").alias("utm"))
        .select(
            *VISITOR_DAY_KEYS,
            F.last("utm", ignorenulls=True).over(visitor_window).alias("utm"),
            (F.lead("second").over(visitor_window) - F.col("second")).alias("seconds"),
        )
        .where(F.col("utm").isNotNull() & (F.col("seconds") <= timeout_s))
        .select(*VISITOR_DAY_KEYS, "utm.*", "seconds")
    )


def count_later_views(views: DataFrame, soon_s: int) -> DataFrame:
    """Count the visitor's views at or after each distinct touch, on the same host and day.

    ``later_views`` counts all of them, ``views_soon`` counts those within ``soon_s``, and ``last_second`` is the time
    of the last. Both counts are differences of running totals, so they take one pass regardless of the range width.
    """
    host_window = Window.partitionBy(*VISITOR_DAY_KEYS, "host").orderBy("second")

    def get_cumulative_window(offset: int) -> Window:
        return host_window.rangeBetween(Window.unboundedPreceding, offset)

    def count_views_within(offset: int) -> Column:
        earlier_views = F.sum("views").over(
            get_cumulative_window(Window.currentRow)
        ) - F.col("views")
        return F.sum("views").over(get_cumulative_window(offset)) - earlier_views

    return (
        views.groupBy(*VISITOR_DAY_KEYS, "host", "second")
        .agg(F.count("*").alias("views"), F.collect_set("utm").alias("campaigns"))
        .withColumns(
            {
                "later_views": count_views_within(Window.unboundedFollowing),
                "views_soon": count_views_within(soon_s),
                "last_second": F.max("second").over(
                    get_cumulative_window(Window.unboundedFollowing)
                ),
            }
        )
        .select(
            *VISITOR_DAY_KEYS,
            "host",
            "second",
            F.inline("campaigns"),
            "later_views",
            "views_soon",
            "last_second",
        )
    )


def attribute_conversions(
    touches: DataFrame, conversions: DataFrame, lookback_s: int
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution credit per campaign.

    ``conversions`` holds one ``second`` per visitor and day. Each conversion is exploded across the days in its
    lookback window. This turns the range join into an equi-join on visitor and day, in which each touch matches a
    bounded number of conversions.
    """
    lookback_days = F.sequence(
        epoch_day() - math.ceil(lookback_s / SECONDS_PER_DAY), epoch_day()
    )
    conversion_days = conversions.select(
        "zuid", epoch_second().alias("goal_at"), F.explode(lookback_days).alias("day")
    )
    distinct_touches = touches.select(
        "zuid", epoch_day().alias("day"), epoch_second().alias("at"), "utm"
    ).distinct()
    matched_touches = (
        distinct_touches.join(conversion_days, ["zuid", "day"])
        .where(F.col("at").between(F.col("goal_at") - lookback_s, F.col("goal_at")))
        .groupBy("zuid", "goal_at", "utm")
        .agg(
            F.count("*").alias("touches"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )

    conversion_window = Window.partitionBy("zuid", "goal_at")
    first_touch = F.struct("first_at", "utm")
    last_touch = F.struct("last_at", "utm")
    credits = {
        "first_credit": (
            first_touch == F.min(first_touch).over(conversion_window)
        ).cast("long"),
        "last_credit": (last_touch == F.max(last_touch).over(conversion_window)).cast(
            "long"
        ),
        "even_credit": F.col("touches") / F.sum("touches").over(conversion_window),
    }
    return (
        matched_touches.withColumns(credits)
        .select("utm.*", *credits)
        .groupBy(*UTM_TAGS)
        .agg(*(F.sum(name).alias(name) for name in credits))
    )
