"""Models that relate ads to the top-level categories of their audience's service activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.text import campaign_token, is_non_empty
from footfall.models.classifier import (
    HELD_OUT_DAYS,
    first_held_out_day,
    write_evaluation_report,
    train_classifier,
    with_probability,
)
from footfall.operators.catalogs import (
    LEAF_LEVELS,
    get_campaign_categories,
    filter_display_ads,
    deduplicate_taxonomy,
)
from footfall.operators.signals import with_ad_id
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import Inputs, read_table


def _compute_user_interests(activity: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Compute the share of each user's service activity (``interest``) in each top-level category."""
    category_lookup = (
        deduplicate_taxonomy(taxonomy, LEAF_LEVELS)
        .select(F.col("category").alias("category4"), "depth1")
        .dropna()
    )
    activity_counts = (
        activity.where(is_non_empty("uida"))
        .join(category_lookup, "category4")
        .groupBy("uida", "depth1")
        .count()
    )
    interest = F.col("count") / F.sum("count").over(Window.partitionBy("uida"))
    return materialize(
        activity_counts.select("uida", "depth1", interest.alias("interest"))
    )


def _get_campaign_top_categories(
    campaign_catalog: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return each campaign's top-level category, taken from the first taxonomy row matching any of its categories."""
    matched = get_campaign_categories(campaign_catalog).join(
        taxonomy.withColumnRenamed("depth4", "category"), "category"
    )
    return matched.groupBy("campaign").agg(
        F.min_by("depth1", "row_order").alias("depth1")
    )


def ad_click_prediction(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Predict click probability per user, ad and placement from the user's interest in the ad's top-level category.

    The last ``held_out_days`` days of ``ad_events`` are excluded from both training and user features. Returns the
    predictions for those days and writes their evaluation metrics to ``<output>/quality``.
    """
    output = resolve_output_folder(spark, output)
    events = read_table(spark, inputs, "ad_events", period)
    taxonomy = read_table(spark, inputs, "taxonomy")
    is_held_out = F.col("dt") >= str(first_held_out_day(events, held_out_days))

    interests = _compute_user_interests(
        read_table(spark, inputs, "service_activity", period).where(~is_held_out),
        taxonomy,
    )
    ads = materialize(
        read_table(spark, inputs, "ad_catalog")
        .withColumn("campaign", campaign_token(F.col("ads_name")))
        .join(
            _get_campaign_top_categories(
                read_table(spark, inputs, "campaign_catalog"), taxonomy
            ),
            "campaign",
            "left",
        )
        .select(
            "ads_id", "depth1", F.substring_index("ads_name", "_", 1).alias("ad_format")
        )
    )
    exposure_events = events.where(
        is_non_empty("uida")
        & F.col("event").isin(rules.impression_event, rules.click_event)
    )
    exposures = materialize(
        with_ad_id(exposure_events)
        .dropna(subset="ads_id")
        .groupBy("uida", "ads_id", "prop_pos", is_held_out.alias("held_out"))
        .agg(
            F.count("*").alias("shown"),
            F.count_if(F.col("event") == rules.click_event).alias("n_clicks"),
        )
        .join(ads, "ads_id", "left")
        .join(interests, ["uida", "depth1"], "left")
        .withColumn("affinity", F.round(F.sqrt(F.coalesce("interest", F.lit(0.0))), 2))
    )

    feature_cols = ("prop_pos", "ad_format", "depth1", "affinity")
    label_counts = F.create_map(
        F.lit(True), "n_clicks", F.lit(False), F.col("shown") - F.col("n_clicks")
    )
    training_data = (
        exposures.where(~F.col("held_out"))
        .groupBy(*feature_cols)
        .agg(F.sum("shown").alias("shown"), F.sum("n_clicks").alias("n_clicks"))
        .select(*feature_cols, F.explode(label_counts).alias("label", "weight"))
    )
    train_classifier(training_data, feature_cols, output)
    predictions = with_probability(exposures.where("held_out"), output)
    write_evaluation_report(
        predictions, output, positives=F.col("n_clicks"), trials=F.col("shown")
    )
    return predictions.select(
        "uida", "ads_id", "prop_pos", "shown", "n_clicks", "probability"
    )


def campaign_category_inference(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Infer each clicked campaign's top-level category: the one where its clickers' interest most exceeds the average.

    The catalog category is not used for inference. It is returned as ``listed_depth1`` so that predictions can fill
    missing entries or flag incorrect ones. Campaigns whose clickers have no service activity fall back to the most
    popular category.
    """
    taxonomy = read_table(spark, inputs, "taxonomy")
    events = read_table(spark, inputs, "ad_events", period)
    ads = filter_display_ads(read_table(spark, inputs, "ad_catalog"), rules).where(
        is_non_empty("campaign")
    )
    clicks = with_ad_id(
        events.where(is_non_empty("uida") & (F.col("event") == rules.click_event))
    )
    clickers = materialize(
        clicks.join(ads, "ads_id").select("campaign", "uida").distinct()
    )

    interests = _compute_user_interests(
        read_table(spark, inputs, "service_activity", period), taxonomy
    )
    popularity = materialize(
        interests.unionByName(
            taxonomy.select("depth1").dropna(), allowMissingColumns=True
        )
        .groupBy("depth1")
        .agg(F.coalesce(F.sum("interest"), F.lit(0.0)).alias("popularity"))
    )
    num_users, most_popular = popularity.agg(
        F.sum("popularity"), F.max(F.struct("popularity", "depth1"))["depth1"]
    ).first()

    interest_share = F.col("interest") / F.sum("interest").over(
        Window.partitionBy("campaign")
    )
    inferred_categories = (
        clickers.join(interests, "uida")
        .groupBy("campaign", "depth1")
        .agg(F.sum("interest").alias("interest"))
        .join(popularity, "depth1")
        .withColumn(
            "excess", F.round(interest_share - F.col("popularity") / num_users, 9)
        )
        .groupBy("campaign")
        .agg(F.max(F.struct("excess", "depth1"))["depth1"].alias("favourite"))
    )
    return (
        clickers.groupBy("campaign")
        .agg(F.count("*").alias("clickers"))
        .join(
            _get_campaign_top_categories(
                read_table(spark, inputs, "campaign_catalog"), taxonomy
            ),
            "campaign",
            "left",
        )
        .join(inferred_categories, "campaign", "left")
        .select(
            "campaign",
            "clickers",
            F.col("depth1").alias("listed_depth1"),
            F.coalesce("favourite", F.lit(most_popular)).alias("predicted_depth1"),
        )
    )
