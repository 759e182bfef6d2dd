"""Merge score feeds and rank each category's users into tiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import (
    count_value,
    scaled_score,
    score_band,
    parse_score,
    tier_number,
    integer_divide,
)
from footfall.operators.rows import rank_rows
from footfall.sources.scratch import materialize

TIER_SIZE = 10_000
SCORE_CEILING = 200
RANKING_BAND_WIDTH = 10

USER_CATEGORY_KEYS = ("uida", "unique_key")
MEASURES = ("pageview", "click", "scoring")
FEED_COLUMNS = (*USER_CATEGORY_KEYS, "type", "scoring", "quantile", "click", "pageview")

_SEARCH_STEPS = 7
_SLICES = 2**_SEARCH_STEPS


def normalize_feed_columns(feed: DataFrame) -> DataFrame:
    """Rename and select either feed's columns to match the common schema."""
    return feed.withColumnsRenamed(
        {"code": "unique_key", "quatile": "quantile"}
    ).select(*FEED_COLUMNS)


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union all feeds, tagging each row with its source in ``feed``. Values remain unparsed strings."""
    tagged_feeds = (
        normalize_feed_columns(df).withColumn("feed", F.lit(name))
        for name, df in feeds.items()
    )
    return reduce(DataFrame.union, tagged_feeds)


def parse_measures() -> dict[str, Column]:
    """Return expressions that parse each feed measure as a number. Non-numeric values become null."""
    return {
        "pageview": count_value(F.col("pageview")),
        "click": count_value(F.col("click")),
        "scoring": parse_score(F.col("scoring")),
    }


def total_activity() -> Column:
    """Return page views plus clicks as ``pvck``, or null if either is null."""
    return (F.col("pageview") + F.col("click")).alias("pvck")


def sum_scores(feeds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact sums of the measures per user and category, adding ``pvck`` and an ``inactive`` flag.

    A pair with at most one view or click in total is inactive. Null activity counts as active.
    """
    totals = feeds.groupBy(*USER_CATEGORY_KEYS, *by).agg(
        *(F.sum(value).alias(name) for name, value in parse_measures().items())
    )
    return totals.select("*", total_activity()).withColumn(
        "inactive", F.coalesce(F.col("pvck") <= 1, F.lit(False))
    )


def rank_audiences(
    totals: DataFrame, tier_size: int = TIER_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, ``group_size``, ``rank_group``, ``score_scaling`` and ``quantile`` to the result of ``sum_scores``.

    Active and inactive users in each category are ranked separately by activity, then score, then ID. Ranks are
    zero-based, and null for rows without a category.
    """
    sort_order = [
        F.desc_nulls_last("pvck"),
        F.desc_nulls_last("scoring"),
        F.asc_nulls_last("uida"),
    ]
    ranked = rank_rows(totals, ["unique_key", "inactive", *by], sort_order)
    rank = F.when(F.col("unique_key").isNotNull(), F.col("rank"))
    scaled = scaled_score(F.col("scoring"), SCORE_CEILING)
    return ranked.withColumns(
        {
            "rank": rank,
            "rank_group": tier_number(rank, F.col("inactive"), tier_size),
            "score_scaling": scaled,
        }
    ).withColumn("quantile", score_band(F.col("score_scaling"), RANKING_BAND_WIDTH))


def aggregate_tiers(ranking: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Aggregate ``users`` and ``pvck`` per category and tier, then join to the taxonomy, dropping unknown codes."""
    tiers = ranking.groupBy(F.col("unique_key").alias("code"), "rank_group")
    return tiers.agg(F.count("uida").alias("users"), F.sum("pvck").alias("pvck")).join(
        taxonomy, "code"
    )


def estimate_ranks(totals: DataFrame) -> DataFrame:
    """Add ``group_size`` and ``approx_rank`` to materialized totals without sorting the users.

    Users are counted exactly per activity level. Within a level, a quantile sketch splits the scores into
    equal-frequency buckets, and a binary search finds each user's bucket. The rank error is within 1% of ``group_size``.
    """
    group_keys = ["unique_key", "inactive"]
    level_key = F.struct("unique_key", "inactive", "pvck")
    keyed_totals = totals.withColumns(
        {
            "level": level_key,
            "shortfall": F.coalesce(
                -F.col("scoring").cast("double"), F.lit(float("inf"))
            ),
        }
    )

    group_window = Window.partitionBy(*(f"level.{column}" for column in group_keys))
    group_size = F.sum("users").over(group_window)
    rank_offset = F.sum("users").over(
        group_window.orderBy(F.desc_nulls_last("level.pvck"))
    ) - F.col("users")
    boundaries = F.percentile_approx(
        "shortfall", [index / _SLICES for index in range(1, _SLICES)], accuracy=1_000
    )
    level_stats = materialize(
        keyed_totals.groupBy("level")
        .agg(F.count("*").alias("users"), boundaries.alias("cuts"))
        .withColumns({"ahead": rank_offset, "group_size": group_size})
        # Levels no larger than one bucket of their group need no boundaries, which keeps this table small.
        .withColumn(
            "cuts",
            F.when(F.col("users") * _SLICES > F.col("group_size"), F.col("cuts")),
        )
    )

    bucketed = keyed_totals.join(level_stats, "level").withColumn("slice", F.lit(0))
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        exceeds_boundary = F.get("cuts", F.col("slice") + (step - 1)) < F.col(
            "shortfall"
        )
        bucketed = bucketed.withColumn(
            "slice", F.col("slice") + F.when(exceeds_boundary, step).otherwise(0)
        )
    rank_in_level = F.least(
        integer_divide(F.col("slice") * F.col("users") + _SLICES - 1, _SLICES),
        F.col("users") - 1,
    )
    return bucketed.select(
        *totals.columns,
        "group_size",
        (F.col("ahead") + rank_in_level).alias("approx_rank"),
    )
