"""The ad-to-category dimension table and the ad click reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import start_of_week
from footfall.functions.text import is_non_empty, is_wellformed_id
from footfall.operators.catalogs import (
    build_ad_dimension,
    get_campaign_categories,
    filter_display_ads,
)
from footfall.operators.signals import filter_clicks_by_placement, with_ad_id
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import ExternalSource, Inputs, read_table
from footfall.sources.versions import overwrite_versioned_table


def read_ad_dimension(
    spark: SparkSession,
    inputs: Inputs | str,
    rules: InterestRules,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build the ad-to-category dimension from the current catalogs."""
    table_names = ("ad_catalog", "campaign_catalog", "taxonomy")
    return build_ad_dimension(
        *(read_table(spark, inputs, name, strict=strict) for name in table_names), rules
    )


def ad_dimension_load(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    ad_catalog: ExternalSource | None = None,
    campaign_catalog: ExternalSource | None = None,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Fully overwrite the dimension table that maps each display ad to its campaign and business categories.

    Both catalogs come from external systems, so each can be given as a format and options, and their schemas are
    validated before anything is written. ``taxonomy_rows`` is the number of taxonomy rows for the category.
    """
    inputs = Inputs.of(inputs, ad_catalog=ad_catalog, campaign_catalog=campaign_catalog)
    return overwrite_versioned_table(
        read_ad_dimension(spark, inputs, rules, strict=True),
        resolve_output_folder(spark, output),
    )


def ad_click_losses(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Count weekly clicks by their first failed lookup, if any, to show which catalog needs fixing."""
    clicks = (
        filter_clicks_by_placement(
            read_table(spark, inputs, "ad_events", period), rules
        )
        .groupBy("week", "ads_id", is_wellformed_id(F.col("uida")).alias("has_user"))
        .agg(F.count("*").alias("n_clicks"))
    )
    known_ads = read_table(spark, inputs, "ad_catalog").select(
        "ads_id", F.lit(True).alias("is_known")
    )
    match_counts = (
        read_ad_dimension(spark, inputs, rules)
        .groupBy("ads_id")
        .agg(
            F.count("category").alias("categories"),
            F.sum("taxonomy_rows").alias("listings"),
        )
    )
    outcome = (
        F.when(~F.col("has_user"), "bad_user")
        .when(F.col("ads_id").isNull(), "bad_ad_id")
        .when(F.col("is_known").isNull(), "unknown_ad")
        .when(F.col("categories").isNull(), "other_format")
        .when(F.col("categories") == 0, "no_category")
        .when(F.col("listings") == 0, "unlisted_category")
        .otherwise("mapped")
    )
    return (
        clicks.join(known_ads, "ads_id", "left")
        .join(match_counts, "ads_id", "left")
        .groupBy("week", outcome.alias("outcome"))
        .agg(F.sum("n_clicks").alias("n_clicks"))
        .withColumn(
            "share",
            F.col("n_clicks") / F.sum("n_clicks").over(Window.partitionBy("week")),
        )
    )


def ad_click_rates(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Compute the weekly click-through rate of display ads per business category and placement, for all placements.

    An ad with several categories is counted under each, and an uncategorized ad under a null category.
    """
    events = read_table(spark, inputs, "ad_events", period)
    impressions_and_clicks = with_ad_id(
        events.where(F.col("event").isin(rules.impression_event, rules.click_event))
    )
    is_click = F.col("event") == rules.click_event
    return (
        impressions_and_clicks.join(
            filter_display_ads(read_table(spark, inputs, "ad_catalog"), rules), "ads_id"
        )
        .join(
            get_campaign_categories(read_table(spark, inputs, "campaign_catalog")),
            "campaign",
            "left",
        )
        .groupBy(
            start_of_week(F.col("dt").cast("date")).alias("week"),
            "category",
            "prop_pos",
        )
        .agg(
            F.count("*").alias("shown"),
            F.count_if(is_click).alias("n_clicks"),
            F.count_distinct(
                F.when(is_click & is_non_empty("uida"), F.col("uida"))
            ).alias("clickers"),
        )
        .withColumn("click_rate", F.col("n_clicks") / F.col("shown"))
    )
