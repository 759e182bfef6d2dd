"""Attribution of shopping conversions to earlier ad clicks and impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import parse_compact_date, start_of_week
from footfall.functions.text import is_non_empty
from footfall.operators.catalogs import (
    get_campaign_categories,
    filter_display_ads,
    map_categories,
)
from footfall.operators.rows import top_n_per_group
from footfall.operators.signals import extract_shopping_clicks, with_ad_id
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules
from footfall.sources.partitions import read_partitions, replace_partitions
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import Inputs, collect_distinct_days, read_table

_CONVERSION_KEYS = ("uida", "category", "day")


def _build_ad_attribution(
    events: DataFrame,
    ads: DataFrame,
    click_days: int,
    view_days: int,
    rules: InterestRules,
) -> DataFrame:
    """Return the attributed ad and ``route`` for each user, category and day within an attribution window.

    Events are deduplicated to one per user, category, day and event type, then exploded over their attribution window.
    This bounds the row count for high-volume users and turns the range join into an equi-join.
    """
    is_click = F.col("event") == rules.click_event
    window_days = F.when(is_click, click_days).otherwise(view_days)
    candidates = (
        with_ad_id(
            events.where(
                F.col("event").isin(rules.click_event, rules.impression_event)
                & is_non_empty("uida")
            )
        )
        .join(ads.select("ads_id", "category"), "ads_id")
        .groupBy("uida", "category", "dt", "event")
        .agg(F.min("ads_id").alias("ads_id"))
        .where(window_days > 0)
        .withColumn("days", F.explode(F.sequence(F.lit(1), window_days)))
        .withColumns(
            {
                "day": F.date_add(F.to_date("dt"), "days"),
                "route": F.when(is_click, "click").otherwise("view"),
            }
        )
    )
    attributions = top_n_per_group(
        candidates, _CONVERSION_KEYS, [is_click.desc(), "days"], 1
    )
    return attributions.select(*_CONVERSION_KEYS, "route", "ads_id", "days")


def ad_shopping_conversions(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    click_days: int = 7,
    view_days: int = 1,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Write one conversion per user, category and shopping day with its attributed ad, and return campaign totals.

    A conversion is attributed to the latest click on an ad of the same category in the previous ``click_days``, falling
    back to the latest impression in the previous ``view_days``. Ties are broken by lowest ad ID. The logs have no time
    of day, so same-day events are excluded. Every week overlapping the period is overwritten in
    ``<output>/week=<Monday>``.
    """
    output, period = resolve_output_folder(spark, output), period.whole_weeks()
    shopping_logs = read_table(spark, inputs, "shopping_logs", period)
    events = read_table(
        spark, inputs, "ad_events", period.with_lead_in(max(click_days, view_days))
    )
    ads = filter_display_ads(read_table(spark, inputs, "ad_catalog"), rules).drop(
        "company_name"
    )
    categorized_ads = ads.join(
        get_campaign_categories(read_table(spark, inputs, "campaign_catalog")),
        "campaign",
    )

    attributions = _build_ad_attribution(
        events, categorized_ads, click_days, view_days, rules
    ).join(ads, "ads_id")
    conversions = (
        map_categories(
            extract_shopping_clicks(shopping_logs).where(is_non_empty("uida")),
            read_table(spark, inputs, "category_map"),
        )
        .dropna(subset="category")
        .select(*_CONVERSION_KEYS)
        .distinct()
        .join(attributions, list(_CONVERSION_KEYS), "left")
        .fillna({"route": "none"})
        .withColumn("week", start_of_week(F.col("day")))
    )
    shopping_weeks = shopping_logs.select(
        start_of_week(parse_compact_date(F.col("dt"))).alias("week")
    )
    weeks = (
        [str(monday) for monday in period.days()[::7]]
        if period.is_closed
        else collect_distinct_days(shopping_weeks, "week")
    )
    replace_partitions(conversions.hint("rebalance", "week"), output, weeks, "week")

    return (
        read_partitions(spark, output, conversions.schema, weeks, "week")
        .groupBy("week", "category", "route", "campaign")
        .agg(
            F.count("*").alias("conversions"),
            F.count_distinct("uida").alias("users"),
            F.avg("days").alias("avg_days"),
        )
    )
