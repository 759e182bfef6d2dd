"""Weekly interest summaries: top interests per user, taxonomy rollups and week-over-week drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.text import is_non_empty
from footfall.operators.catalogs import LEAF_LEVELS, deduplicate_taxonomy, leaves
from footfall.operators.rows import (
    exclude_users,
    top_n_per_group,
    aggregate_grouping_sets,
)
from footfall.period import ALL_DAYS, Period
from footfall.plans.interests.signals import interest_signals
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules
from footfall.sources.schemas import TAXONOMY_LEVELS
from footfall.sources.scratch import materialize
from footfall.sources.tables import Inputs, collect_distinct_days, read_table


def read_positive_signals(
    spark: SparkSession, inputs: Inputs | str, period: Period, rules: InterestRules
) -> DataFrame:
    """Return the signals with a positive ``ck``. Corrections in the service log can make it zero or negative."""
    return interest_signals(spark, inputs, period=period, rules=rules).where(
        F.col("ck") > 0
    )


def user_top_interests(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
    top: int = 3,
) -> DataFrame:
    """Return each targetable user's ``top`` taxonomy categories per week, with their ``share`` of the user's interest.

    Ties are broken by the number of signal ``types`` (descending), then by category name.
    """
    signals = read_positive_signals(spark, inputs, period, rules).where(
        is_non_empty("uida")
    )
    matched_signals = signals.join(
        leaves(read_table(spark, inputs, "taxonomy")), "category", "left_semi"
    )
    # Rows per user are bounded by the taxonomy size, so the exclusion, aggregation and ranking share one shuffle by user.
    category_totals = (
        exclude_users(
            matched_signals.repartition("uida"),
            read_table(spark, inputs, "excluded_users"),
        )
        .groupBy("uida", "week", "category")
        .agg(F.sum("ck").alias("ck"), F.count("*").cast("int").alias("types"))
        .withColumn(
            "share", F.col("ck") / F.sum("ck").over(Window.partitionBy("uida", "week"))
        )
    )
    top_categories = top_n_per_group(
        category_totals,
        ["uida", "week"],
        [F.desc("ck"), F.desc("types"), "category"],
        top,
    )
    return top_categories.select(
        "week", "uida", "position", "category", "ck", "types", "share"
    )


def interest_taxonomy_rollup(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Aggregate weekly interest and exact user counts for every taxonomy node, from ``level`` 1 down to the leaves.

    Duplicate leaves are counted under their first taxonomy row only, so ``ck`` is additive across the hierarchy.
    """
    taxonomy = deduplicate_taxonomy(
        read_table(spark, inputs, "taxonomy"), LEAF_LEVELS
    ).select("category", *TAXONOMY_LEVELS)
    grouping_sets = [
        ["week", *TAXONOMY_LEVELS[:depth]]
        for depth in range(1, len(TAXONOMY_LEVELS) + 1)
    ]
    totals = aggregate_grouping_sets(
        read_positive_signals(spark, inputs, period, rules).join(taxonomy, "category"),
        grouping_sets,
        "uida",
        ["ck"],
    )
    return totals.select(
        "week",
        (F.col("level") + 1).alias("level"),
        *TAXONOMY_LEVELS,
        F.col("people").alias("users"),
        "ck",
    )


def interest_weekly_drift(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Count the users each category gained, retained and lost week over week, to measure audience churn.

    A week overlapping the period is reported only if both it and the previous week have positive signals.
    """
    signals = read_positive_signals(
        spark, inputs, period.whole_weeks().with_lead_in(7), rules
    ).repartition("uida", "category")
    is_retained = F.lag("week").over(
        Window.partitionBy("uida", "category").orderBy("week")
    ) == F.date_sub("week", 7)
    weekly_counts = materialize(
        signals.select("uida", "category", "week")
        .distinct()
        .withColumn("held_before", is_retained)
        .groupBy("week", "category")
        .agg(F.count("*").alias("holders"), F.count_if("held_before").alias("kept"))
    )

    weeks = collect_distinct_days(weekly_counts, "week")
    previous_week_counts = weekly_counts.select(
        F.date_add("week", 7).alias("week"),
        "category",
        F.col("holders").alias("earlier"),
    )
    return (
        weekly_counts.join(previous_week_counts, ["week", "category"], "full")
        .fillna(0)
        .where(F.col("week").isin(weeks) & F.date_sub("week", 7).isin(weeks))
        .select(
            "week",
            "category",
            (F.col("holders") - F.col("kept")).alias("gained"),
            "kept",
            (F.col("earlier") - F.col("kept")).alias("lost"),
            F.try_divide("kept", "earlier").alias("retention"),
        )
    )
