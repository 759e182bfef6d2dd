"""Lookups against the taxonomy, the category map and the ad catalogs.

These joins have no broadcast hints. Spark broadcasts a catalog whose files are under the auto-broadcast threshold and
otherwise uses a shuffle join. Logs are joined to one catalog at a time so that size estimates remain available.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import any_of, campaign_token
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules

LEAF_LEVELS = ("depth4",)
LEAF_AND_PARENT_LEVELS = ("depth3", "depth4")


def is_first_occurrence(levels: Sequence[str]) -> Column:
    """Return whether a taxonomy row is the first with its values for ``levels``, treating nulls as equal."""
    return F.col("row_order") == F.min("row_order").over(Window.partitionBy(*levels))


def deduplicate_taxonomy(taxonomy: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Deduplicate the taxonomy on ``levels``, keeping the first row and adding its leaf name as ``category``."""
    first_row = F.min_by(F.struct(*taxonomy.columns), "row_order").alias("first")
    return (
        taxonomy.groupBy(*levels)
        .agg(first_row)
        .select("first.*", F.col("first.depth4").alias("category"))
    )


def leaves(taxonomy: DataFrame) -> DataFrame:
    """Return each leaf ``category`` with its row count in ``taxonomy_rows``."""
    leaf_categories = taxonomy.select(F.col("depth4").alias("category")).dropna()
    return leaf_categories.groupBy("category").agg(F.count("*").alias("taxonomy_rows"))


def map_categories(df: DataFrame, category_map: DataFrame) -> DataFrame:
    """Add ``category`` by looking up ``raw_category``. The lookup is not recursive; unmapped names pass through."""
    mapped = df.join(category_map, "raw_category", "left")
    return mapped.select(
        *df.columns, F.coalesce("category", "raw_category").alias("category")
    )


def is_display_ad(rules: InterestRules = DEFAULT_INTEREST_RULES) -> Column:
    """Return whether ``ads_name`` matches any of the configured display ad patterns."""
    return any_of(
        F.col("ads_name").rlike(pattern) for pattern in rules.ad_name_patterns
    )


def filter_display_ads(
    ad_catalog: DataFrame, rules: InterestRules = DEFAULT_INTEREST_RULES
) -> DataFrame:
    """Filter the catalog to display ads and extract ``campaign`` from the ad name."""
    ads = ad_catalog.where(is_display_ad(rules))
    return ads.select(
        "ads_id", "company_name", campaign_token(F.col("ads_name")).alias("campaign")
    )


def get_campaign_categories(campaign_catalog: DataFrame) -> DataFrame:
    """Return distinct ``campaign`` and ``category`` pairs. Campaign names are entered manually, so spaces are removed."""
    campaign = F.replace("campaign_name", F.lit(" ")).alias("campaign")
    return (
        campaign_catalog.select(
            campaign, F.col("business_cate_large").alias("category")
        )
        .dropna()
        .distinct()
    )


def build_ad_dimension(
    ad_catalog: DataFrame,
    campaign_catalog: DataFrame,
    taxonomy: DataFrame,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Return one row per display ad and category. An uncategorized ad gets one row with a null category."""
    return (
        filter_display_ads(ad_catalog, rules)
        .join(get_campaign_categories(campaign_catalog), "campaign", "left")
        .join(leaves(taxonomy), "category", "left")
        .select("ads_id", "company_name", "campaign", "category", "taxonomy_rows")
        .fillna({"taxonomy_rows": 0})
    )
