"""Jobs that attribute visitor dwell time to campaigns."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import timestamp_from_second
from footfall.functions.numbers import whole_minutes
from footfall.functions.urls import UTM_TAGS
from footfall.operators import attribution
from footfall.operators.cleaning import get_campaign_views, filter_timed_views
from footfall.operators.history import (
    get_latest_visits,
    log_to_visit_history,
    get_visit_sequence,
    with_segment,
)
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.ledger import StepLedger
from footfall.sources.partitions import (
    overwrite_daily_partitions,
    read_partitions,
    replace_partitions,
)
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import Inputs, collect_distinct_days, read_table

_logger = logging.getLogger(__name__)

DWELL_SORT_COLUMNS = (*UTM_TAGS, "user_seg")


def build_dwell_report(
    page_views: DataFrame,
    last_visits: DataFrame,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    *,
    per_medium: bool = True,
    round_per_session: bool = False,
    task_factor: int = 1,
) -> DataFrame:
    """Build the ``campaign_dwell_daily`` report from raw page views. Visit history is joined after aggregation."""
    views_by_minute = attribution.aggregate_views_by_minute(
        filter_timed_views(get_campaign_views(page_views, rules))
    )
    attributed = attribution.attribute_last_touch(
        views_by_minute, per_medium=per_medium, task_factor=task_factor
    )
    user_dwell = attribution.dwell_per_user(
        attributed, rules.timeout_s, round_per_session=round_per_session
    )
    return attribution.with_average_duration(
        attribution.dwell_per_campaign(with_segment(user_dwell, last_visits, rules))
    )


def campaign_dwell_daily(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    run_date: date | None = None,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    per_medium: bool = True,
    round_per_session: bool = False,
) -> DataFrame:
    """Write unique visitors (``uv``) and dwell minutes by day, recency segment and campaign.

    Each view is attributed to the last touch of each medium. A campaign's dwell time is the sum of the gaps between
    its views, excluding gaps longer than the timeout. The same minute can therefore count for several campaigns; use
    ``campaign_dwell_single_credit`` for additive totals.

    Args:
        run_date: Report on the day before this date. Mutually exclusive with ``period``.
        rules: Traffic rules. Only views on ``campaign_hosts`` are included.
        per_medium: If false, attribute each view to a single touch.
        round_per_session: Round to whole minutes per session instead of per visitor and day.
    """
    if run_date is not None:
        if period != ALL_DAYS:
            raise ValueError("Give a run date or a period, not both")
        period = Period.day_before(run_date)
    page_views = read_table(spark, inputs, "page_views", period)
    last_visits = get_latest_visits(read_table(spark, inputs, "visit_history"))
    report = build_dwell_report(
        page_views,
        last_visits,
        rules,
        per_medium=per_medium,
        round_per_session=round_per_session,
    )
    return overwrite_daily_partitions(
        report, output, period, page_views, order=DWELL_SORT_COLUMNS
    )


def _last_visits_by_day(
    spark: SparkSession, inputs: Inputs | str, days: list[str]
) -> DataFrame:
    """Return each visitor's previous visit as of each day, using both the visit history and the page view log."""
    page_views = read_table(spark, inputs, "page_views").where(
        F.col("dt") <= max(days, default="")
    )
    visits = get_visit_sequence(
        read_table(spark, inputs, "visit_history").unionByName(
            log_to_visit_history(page_views)
        )
    )
    return visits.select(
        "zuid",
        F.col("last_visit").cast("string").alias("dt"),
        F.col("previous_visit").alias("last_visit"),
    ).where(F.col("dt").isin(days) & F.col("last_visit").isNotNull())


def campaign_dwell_backfill(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    days_per_step: int = 7,
) -> DataFrame:
    """Backfill the dwell report using each visitor's point-in-time recency segment.

    The current history would mark every visitor as active, so the last visit is computed as of each day. Days are
    written in batches of ``days_per_step`` and then recorded in ``<output>/_finished`` so that later runs skip them.
    """
    output = resolve_output_folder(spark, output)
    ledger = StepLedger(spark, f"{output}/_finished")
    page_views = read_table(spark, inputs, "page_views", period)
    pending_days = sorted(set(collect_distinct_days(page_views)) - set(ledger.steps()))

    last_visits = _last_visits_by_day(spark, inputs, pending_days)
    if len(pending_days) > days_per_step:
        last_visits = materialize(last_visits)
    for offset in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[offset : offset + days_per_step]
        in_batch = F.col("dt").isin(batch_days)
        report = build_dwell_report(
            page_views.where(in_batch), last_visits.where(in_batch), rules
        )
        replace_partitions(
            report.orderBy("dt", *DWELL_SORT_COLUMNS), output, batch_days
        )
        ledger.record(*batch_days)
        _logger.info("Backfilled %s to %s", batch_days[0], batch_days[-1])
    return read_partitions(
        spark, output, build_dwell_report(page_views, last_visits, rules).schema
    ).where(period.contains("dt"))


def campaign_dwell_users(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Return dwell ``minutes`` per visitor, for drilling down into each row of the daily dwell report."""
    views_by_minute = attribution.aggregate_views_by_minute(
        filter_timed_views(
            get_campaign_views(read_table(spark, inputs, "page_views", period), rules)
        )
    )
    user_dwell = attribution.dwell_per_user(
        attribution.attribute_last_touch(views_by_minute), rules.timeout_s
    )
    segmented = with_segment(
        user_dwell, get_latest_visits(read_table(spark, inputs, "visit_history")), rules
    )
    return segmented.select("dt", "zuid", "user_seg", *UTM_TAGS, "minutes")


def campaign_dwell_sessions(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Return one row per visitor session attributed to a campaign. The daily report aggregates these sessions.

    ``view_seconds`` counts the distinct seconds with a page view, and ``seconds`` is the session duration.
    """
    views_by_minute = attribution.aggregate_views_by_minute(
        filter_timed_views(
            get_campaign_views(read_table(spark, inputs, "page_views", period), rules)
        )
    )
    return attribution.sessionize_campaign_views(
        attribution.attribute_last_touch(views_by_minute), rules.timeout_s
    ).select(
        "dt",
        "zuid",
        *UTM_TAGS,
        "session_no",
        timestamp_from_second("first_second").alias("session_start"),
        "view_seconds",
        "seconds",
        whole_minutes(F.col("seconds")).alias("minutes"),
    )


def campaign_dwell_single_credit(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Compute additive daily dwell time by attributing each second to the last touch across all mediums and hosts."""
    views = filter_timed_views(
        get_campaign_views(read_table(spark, inputs, "page_views", period), rules)
    )
    return (
        attribution.attribute_gaps_to_last_touch(views, rules.timeout_s)
        .groupBy(*attribution.CAMPAIGN_DAY_KEYS)
        .agg(F.sum("seconds").alias("seconds"))
        .groupBy("dt", *UTM_TAGS)
        .agg(F.count("*").alias("uv"), F.sum("seconds").alias("seconds"))
        .withColumn("avg_minutes", F.col("seconds") / 60 / F.col("uv"))
    )
