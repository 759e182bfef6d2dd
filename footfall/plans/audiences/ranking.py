"""Jobs that rank audiences, assign tiers and export the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import tier_number, integer_divide
from footfall.functions.text import is_non_empty
from footfall.operators.ranking import (
    USER_CATEGORY_KEYS,
    TIER_SIZE,
    estimate_ranks,
    rank_audiences,
    aggregate_tiers,
    sum_scores,
)
from footfall.operators.rows import exclude_users, repartition_for_compute
from footfall.period import Period
from footfall.plans.audiences.feeds import read_feeds
from footfall.sources.legacy_csv import CSV_OPTIONS, FeedCsv
from footfall.sources.partitions import overwrite_daily_partitions
from footfall.sources.schemas import TAXONOMY_LEVELS
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import Inputs, Source, read_table
from footfall.sources.versions import VersionedFolder

# Fixed date that keeps dry runs reproducible. It is never the default for a persisted ranking.
DRY_RUN_DATE = date(2023, 7, 3)

RANKING_COLUMNS = (
    *USER_CATEGORY_KEYS,
    "pageview",
    "click",
    "pvck",
    "rank",
    "rank_group",
    "score_scaling",
    "quantile",
)


def publish_dated(df: DataFrame, output: str | None, partition_date: date) -> DataFrame:
    """Overwrite the partition for the given date and return the rows with their ``dt`` column."""
    dated_df = df.withColumn("dt", F.lit(str(partition_date)))
    return overwrite_daily_partitions(
        dated_df, output, Period.day(partition_date), dated_df
    )


def _resolve_ranking_date(
    inputs: Inputs | str, output: str | None, output_date: date | None
) -> date:
    feed_a = Inputs.of(inputs).sources.get("score_feed_a")
    if output_date or isinstance(feed_a, FeedCsv):
        return output_date or feed_a.day
    if output is None:
        return DRY_RUN_DATE
    raise ValueError(
        "A stored ranking replaces its date: give output_date, or feed A as a dated file"
    )


def audience_ranking(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    score_feed_a: Source | DataFrame | None = None,
    score_feed_b: Source | DataFrame | None = None,
    output_date: date | None = None,
    tier_size: int = TIER_SIZE,
) -> DataFrame:
    """Sum both feeds by user and category, rank users within each category, and write the ``output_date`` partition.

    Users are ranked by views plus clicks (``pvck``), then by score. ``rank_group`` numbers tiers of ``tier_size``
    users starting at 1; users with at most one view or click are ranked separately, in tiers starting at -1.
    ``score_scaling`` is the total score as a percentage of 200, and ``quantile`` is its bucket.

    Pass either feed as a table or a dated ``FeedCsv`` to override the one in ``inputs``.
    ``output_date`` defaults to the date of feed A's file.
    """
    inputs = Inputs.of(inputs, score_feed_a=score_feed_a, score_feed_b=score_feed_b)
    output_date = _resolve_ranking_date(inputs, output, output_date)
    feeds = read_feeds(spark, inputs)
    return publish_dated(
        rank_audiences(sum_scores(feeds), tier_size).select(*RANKING_COLUMNS),
        output,
        output_date,
    )


def audience_segment_sizes(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    taxonomy: Source | DataFrame | None = None,
    output_date: date | None = None,
    tier_size: int = TIER_SIZE,
) -> DataFrame:
    """Write the ranking to ``<output>/ranking`` and the tier sizes derived from it to ``<output>/segment_sizes``.

    Tiers are labelled with their taxonomy levels. The taxonomy can be passed as a table or a ``TaxonomyCsv``.
    """
    output_date = _resolve_ranking_date(inputs, output, output_date)
    output = resolve_output_folder(spark, output)
    taxonomy_df = read_table(spark, Inputs.of(inputs, taxonomy=taxonomy), "taxonomy")
    ranking = audience_ranking(
        spark, inputs, f"{output}/ranking", output_date=output_date, tier_size=tier_size
    )
    sizes = aggregate_tiers(ranking, taxonomy_df).select(
        "code", "rank_group", *TAXONOMY_LEVELS, F.col("users").alias("count")
    )
    return publish_dated(sizes, f"{output}/segment_sizes", output_date).drop("dt")


def audience_export(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    top: int = TIER_SIZE,
) -> DataFrame:
    """Export each category's ``top`` active users, filtering out excluded users before ranking.

    Each run writes a complete new version of ``output``, containing one CSV file sorted by ``position`` per
    ``audiences/audience=<code>`` partition and a ``manifest`` of row counts. Use ``VersionedFolder.latest`` to find
    the current version.
    """
    taxonomy_df = read_table(spark, inputs, "taxonomy").select(
        F.col("code").alias("unique_key"), "code", "depth4"
    )
    feeds = (
        read_feeds(spark, inputs)
        .where(is_non_empty("uida"))
        .join(taxonomy_df, "unique_key", "left_semi")
    )
    targetable = exclude_users(
        sum_scores(feeds).where(~F.col("inactive")),
        read_table(spark, inputs, "excluded_users"),
    )
    top_users = materialize(
        rank_audiences(targetable)
        .where(F.col("rank") < top)
        .join(taxonomy_df, "unique_key")
        .select(
            "code",
            "depth4",
            (F.col("rank") + 1).alias("position"),
            "uida",
            "pvck",
            "score_scaling",
        )
    )

    with VersionedFolder(spark, resolve_output_folder(spark, output)).writing(
        "export"
    ) as version_path:
        # Keep the code as a data column too, since partition type inference can drop its leading zeros.
        partitioned = repartition_for_compute(
            top_users.withColumn("audience", F.col("code")),
            "audience",
            count=top_users.count(),
        )
        sorted_users = partitioned.sortWithinPartitions("audience", "position")
        sorted_users.write.options(**CSV_OPTIONS).partitionBy("audience").csv(
            f"{version_path}/audiences"
        )
        manifest = (
            top_users.groupBy("code").agg(F.count("*").alias("rows")).orderBy("code")
        )
        manifest.write.options(**CSV_OPTIONS).csv(f"{version_path}/manifest")
    return top_users


def audience_tier_changes(
    spark: SparkSession, inputs: Inputs | str, *, tier_size: int = TIER_SIZE
) -> DataFrame:
    """Return the users whose tier changes when feed B is added to feed A, so that only the delta needs to be resent."""
    versions = F.when(
        F.col("feed") == "a", F.lit(["old_group", "new_group"])
    ).otherwise(F.lit(["new_group"]))
    feeds = (
        read_feeds(spark, inputs)
        .dropna(subset="unique_key")
        .withColumn("version", F.explode(versions))
    )
    ranked = rank_audiences(
        sum_scores(feeds, by=["version"]), tier_size, by=["version"]
    )
    by_user_category = (
        ranked.dropna(subset="uida")
        .repartition(*USER_CATEGORY_KEYS)
        .groupBy(*USER_CATEGORY_KEYS)
    )
    tiers = by_user_category.pivot("version", ["old_group", "new_group"]).max(
        "rank_group"
    )

    old_tier = F.col("old_group")
    new_tier = F.col("new_group")
    change_type = (
        F.when(old_tier.isNull(), "added")
        .when((old_tier < 0) & (new_tier > 0), "activated")
        .when((old_tier > 0) & (new_tier < 0), "deactivated")
        .when(F.abs(new_tier) < F.abs(old_tier), "up")
        .otherwise("down")
    )
    return tiers.where(~old_tier.eqNullSafe(new_tier)).withColumn("change", change_type)


def audience_decile_profile(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Split each category's active users into deciles by rank and compute the cumulative share of activity."""
    totals = sum_scores(read_feeds(spark, inputs).dropna(subset="unique_key"))
    decile = (integer_divide(F.col("rank") * 10, F.col("group_size")) + 1).cast("int")
    category_window = Window.partitionBy("unique_key")
    return (
        rank_audiences(totals.where(~F.col("inactive")))
        .groupBy("unique_key", decile.alias("decile"))
        .agg(
            F.count("*").alias("users"),
            F.coalesce(F.sum("pvck"), F.lit(0)).alias("pvck"),
            F.avg("score_scaling").alias("avg_score"),
        )
        .withColumn(
            "cumulative_share",
            F.try_divide(
                F.sum("pvck").over(category_window.orderBy("decile")),
                F.sum("pvck").over(category_window),
            ),
        )
    )


def approx_audience_ranks(
    spark: SparkSession, inputs: Inputs | str, *, tier_size: int = TIER_SIZE
) -> DataFrame:
    """Estimate each user's rank and tier to within 1% of the audience size, avoiding the sort that exact ranks need.

    Estimates are monotonic: a user ranked ahead of another never gets a larger estimate.
    """
    totals = sum_scores(read_feeds(spark, inputs).dropna(subset="unique_key"))
    estimated = estimate_ranks(
        materialize(totals.select(*USER_CATEGORY_KEYS, "pvck", "inactive", "scoring"))
    ).drop("scoring")
    return estimated.withColumn(
        "approx_group", tier_number(F.col("approx_rank"), F.col("inactive"), tier_size)
    )
