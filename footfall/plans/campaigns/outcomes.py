"""Campaign outcome jobs: bounce rates and conversion attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import SECONDS_PER_DAY
from footfall.functions.numbers import percent
from footfall.functions.text import any_of
from footfall.functions.urls import UTM_TAGS
from footfall.operators.attribution import attribute_conversions
from footfall.operators.cleaning import (
    get_campaign_touches,
    clean_views,
    filter_timed_views,
)
from footfall.operators.history import get_latest_visits, with_segment
from footfall.operators.markov import (
    count_transitions,
    build_journey_steps,
    compute_removal_effects,
)
from footfall.operators.visits import first_view_measure, build_device_sessions
from footfall.period import ALL_DAYS, Period
from footfall.rules import SHOP, DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.scratch import materialize
from footfall.sources.tables import Inputs, read_table


def _get_conversion_views(
    page_views: DataFrame, site: str, rules: TrafficRules
) -> DataFrame:
    hosts = [host for rule in rules.sites if rule.site == site for host in rule.hosts]
    if not hosts:
        raise ValueError(f"No site rule names the goal site {site}")
    # Pre-filter by substring to drop most rows before parsing URLs.
    candidates = page_views.where(
        any_of(F.col("prop_url").contains(host) for host in hosts)
    )
    return filter_timed_views(
        clean_views(candidates, rules).where(F.col("site") == site)
    )


def campaign_bounce_rate(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Compute bounce rate and average session duration by campaign and recency segment.

    Each session is attributed to the UTM tags of its first view, on any host. Untagged sessions have null tags and
    serve as the baseline.
    """
    views = clean_views(read_table(spark, inputs, "page_views", period), rules)
    sessions = build_device_sessions(
        views, rules, [first_view_measure("opening", "utm")]
    )
    sessions_with_utm = sessions.select(
        "dt", "zuid", "opening.utm.*", "views", "seconds"
    )
    bounce_count = F.count_if(F.col("views") == 1)
    return (
        with_segment(
            sessions_with_utm,
            get_latest_visits(read_table(spark, inputs, "visit_history")),
            rules,
        )
        .groupBy("user_seg", *UTM_TAGS)
        .agg(
            F.count("*").alias("sessions"),
            bounce_count.alias("bounces"),
            F.count_distinct("zuid").alias("visitors"),
            percent(bounce_count, F.count("*")).alias("bounce_rate"),
            F.avg("seconds").alias("avg_seconds"),
        )
    )


def campaign_credit_models(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    goal_site: str = SHOP,
    lookback_days: int = 7,
) -> DataFrame:
    """Attribute conversions to campaigns using first-touch, last-touch and linear models.

    A conversion is a visitor's first view of ``goal_site`` on each day of the period. It is attributed to their touches
    in the preceding ``lookback_days``. Each model's credit sums to the number of conversions with at least one touch.
    """
    page_views = read_table(
        spark, inputs, "page_views", period.with_lead_in(lookback_days)
    )
    conversion_views = _get_conversion_views(
        page_views.where(period.contains("dt")), goal_site, rules
    )
    conversions = conversion_views.groupBy("zuid", "dt").agg(
        F.min("second").alias("second")
    )
    return attribute_conversions(
        filter_timed_views(get_campaign_touches(page_views, rules)),
        conversions,
        lookback_days * SECONDS_PER_DAY,
    )


def markov_medium_attribution(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    goal_site: str = SHOP,
) -> DataFrame:
    """Attribute conversions to each medium by its removal effect in a Markov chain model.

    The chain is fitted to journeys, each consisting of a visitor's touches up to their first view of ``goal_site``.
    ``removal_effect`` is the share of modelled conversions that pass through the medium, and ``credit`` allocates the
    observed conversions in proportion to it. Both are null if there are no conversions.
    """
    page_views = read_table(spark, inputs, "page_views", period)
    steps = materialize(
        build_journey_steps(
            filter_timed_views(get_campaign_touches(page_views, rules)),
            _get_conversion_views(page_views, goal_site, rules),
        )
    )
    journey_counts = steps.groupBy("medium").agg(
        F.count_distinct("zuid").alias("journeys")
    )
    return journey_counts.join(
        compute_removal_effects(count_transitions(steps)), "medium"
    ).withColumnRenamed("medium", "utm_medium")
