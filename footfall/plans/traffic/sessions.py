"""Sessionization jobs and session-level tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.cleaning import clean_views, filter_timed_views
from footfall.operators.sessions import (
    build_event_sessions,
    aggregate_spans,
    is_session_boundary,
    mark_span_boundaries,
)
from footfall.operators.visits import (
    DEVICE_DAY_KEYS,
    build_device_sessions,
    sessionize_views,
)
from footfall.period import ALL_DAYS, Period
from footfall.rules import SESSION_TIMEOUT_S, DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.partitions import overwrite_daily_partitions
from footfall.sources.tables import Inputs, load_source, read_table


def sessionize_page_views(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Assign each valid view to a session, using the bounce report's session definition.

    ``diff_ss`` is the gap since the previous view on the same device, ``visit`` the view's position in the session
    and ``pv`` the session's view count. As in the bounce report, ``session_id`` does not include the device.
    """
    return sessionize_views(
        clean_views(read_table(spark, inputs, "page_views", period), rules), rules
    )


def sessionize_events(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    keys: Sequence[str] = ("user_id",),
    time: str = "ts",
    kind: str = "event_type",
    timeout_s: int = SESSION_TIMEOUT_S,
) -> DataFrame:
    """Apply the page-view session rules to an ``events`` table with an arbitrary schema.

    Return one row per session, numbered across the full history of its ``keys``. ``n_types`` counts the distinct
    values of the ``kind`` column.
    """
    return build_event_sessions(
        load_source(spark, inputs, "events"), keys, time, kind, timeout_s
    )


def session_summaries(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Write one row per device session with its time range, counts, and landing and exit sites, partitioned by day."""
    raw_views = read_table(spark, inputs, "page_views", period)
    sessions = build_device_sessions(clean_views(raw_views, rules), rules)
    return overwrite_daily_partitions(
        sessions.hint("rebalance", "dt"), output, period, raw_views
    )


def session_timeout_sweep(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    timeouts_s: Sequence[int] = (300, 900, 1800, 3600),
) -> DataFrame:
    """Compute sessions, bounces and duration per device for several timeouts, to measure timeout sensitivity.

    Views are aggregated into spans and sorted once, using the shortest timeout. All timeouts reuse the same gaps.
    """
    views = filter_timed_views(
        clean_views(read_table(spark, inputs, "page_views", period), rules)
    )
    min_timeout_s = min(timeouts_s)
    spans = mark_span_boundaries(
        aggregate_spans(views, DEVICE_DAY_KEYS, min_timeout_s),
        DEVICE_DAY_KEYS,
        min_timeout_s,
    )

    is_session_start = is_session_boundary("gap", F.col("timeout_s"))
    is_session_end = is_session_boundary("next_gap", F.col("timeout_s"))
    duration_s = (
        F.col("last_second")
        - F.col("first_second")
        + F.when(is_session_start, 0).otherwise(F.col("gap"))
    )
    return (
        spans.withColumn("timeout_s", F.explode(F.lit(sorted(set(timeouts_s)))))
        .groupBy("timeout_s", "device")
        .agg(
            F.count_if(is_session_start).alias("sessions"),
            F.count_if(is_session_start & is_session_end & (F.col("views") == 1)).alias(
                "bounces"
            ),
            F.sum("views").alias("views"),
            F.sum(duration_s).alias("seconds"),
        )
    )
