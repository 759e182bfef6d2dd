"""Aggregate three activity logs into one metric, ``ck``, per week, user, category and signal type.

Each log is first filtered and categorized into rows with a ``day``, ``week``, ``uida``, ``category``, ``type`` and
``amount``. Ad and shopping rows also have an ``item``, the ad or product group, on which repeat clicks are
deduplicated. Categorization uses only filters and lookups, so it also works on streaming DataFrames.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import parse_compact_date, start_of_week
from footfall.functions.numbers import ad_number, bit_mask
from footfall.functions.text import is_non_empty, is_wellformed_id
from footfall.operators.catalogs import (
    get_campaign_categories,
    filter_display_ads,
    leaves,
    map_categories,
)
from footfall.operators.rows import evaluate_once
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules

# Signal types, as they appear in results and feeds.
SERVICE = "Sub service"
SHOPPING = "Shopping MKTS"
DISPLAY_AD = "Display AD"

FEATURE_KEYS = ("week", "category", "type")
SIGNAL_KEYS = ("week", "uida", "category", "type")


class Catalogs(NamedTuple):
    """The lookup tables. Field names match the input table names."""

    ad_catalog: DataFrame
    campaign_catalog: DataFrame
    category_map: DataFrame
    taxonomy: DataFrame


class ActivityLogs(NamedTuple):
    """The three activity logs, batch or streaming. Field names match the input table names."""

    service_activity: DataFrame
    shopping_logs: DataFrame
    ad_events: DataFrame


class CategorizedLogs(NamedTuple):
    """The valid, categorized rows of each log."""

    service: DataFrame
    shopping: DataFrame
    ads: DataFrame


def _base_signal_columns(day: Column, signal_type: str) -> list[Column]:
    return [
        day.alias("day"),
        start_of_week(day).alias("week"),
        F.col("uida"),
        F.lit(signal_type).alias("type"),
    ]


def extract_service_usage(activity: DataFrame) -> DataFrame:
    """Return the service rows that have a non-empty ``uida``, with their ``raw_category``."""
    return activity.where(is_non_empty("uida")).select(
        *_base_signal_columns(F.col("dt").cast("date"), SERVICE),
        F.col("category4").alias("raw_category"),
        F.coalesce("value", F.lit(0)).alias("amount"),
    )


def extract_shopping_clicks(logs: DataFrame) -> DataFrame:
    """Return shopping rows with a non-null (possibly empty) ``uida``. ``raw_category`` is the shop's second level."""
    return logs.dropna(subset="uida").select(
        *_base_signal_columns(parse_compact_date(F.col("dt")), SHOPPING),
        F.col("accounts_category_2").alias("raw_category"),
        F.struct("accounts_category_2", "accounts_category_3").alias("item"),
        F.lit(1).cast("long").alias("amount"),
    )


def with_ad_id(events: DataFrame) -> DataFrame:
    """Add ``ads_id``, parsed from ``prop_adid``, or null if it cannot be parsed."""
    return evaluate_once(events, "ads_id", ad_number(F.col("prop_adid")))


def filter_clicks_by_placement(
    events: DataFrame, rules: InterestRules = DEFAULT_INTEREST_RULES
) -> DataFrame:
    """Return the clicks in the configured placements, with their ``ads_id``."""
    clicks = events.where(
        (F.col("event") == rules.click_event)
        & F.col("prop_pos").isin(*rules.placements)
    )
    return with_ad_id(clicks).select(
        *_base_signal_columns(F.col("dt").cast("date"), DISPLAY_AD), "ads_id"
    )


def categorize_ad_clicks(
    events: DataFrame, catalogs: Catalogs, rules: InterestRules = DEFAULT_INTEREST_RULES
) -> DataFrame:
    """Return clicks with a well-formed user ID, with one row for each of the ad's taxonomy leaf categories."""
    amount = F.lit(1).cast("long") if rules.unique_leaf else F.col("taxonomy_rows")
    return (
        filter_clicks_by_placement(events, rules)
        .where(is_wellformed_id(F.col("uida")))
        .join(filter_display_ads(catalogs.ad_catalog, rules), "ads_id")
        .join(get_campaign_categories(catalogs.campaign_catalog), "campaign")
        .join(leaves(catalogs.taxonomy), "category")
        .select(
            "day", *SIGNAL_KEYS, F.col("ads_id").alias("item"), amount.alias("amount")
        )
    )


def categorize_logs(
    logs: ActivityLogs,
    catalogs: Catalogs,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> CategorizedLogs:
    """Filter the logs and assign a category to every remaining row."""

    def categorize(df: DataFrame) -> DataFrame:
        return map_categories(
            df.dropna(subset="raw_category"), catalogs.category_map
        ).drop("raw_category")

    return CategorizedLogs(
        categorize(extract_service_usage(logs.service_activity)),
        categorize(extract_shopping_clicks(logs.shopping_logs)),
        categorize_ad_clicks(logs.ad_events, catalogs, rules),
    )


def sum_signals(logs: CategorizedLogs) -> DataFrame:
    """Sum ``amount`` into ``ck`` per signal, after deduplicating shopping and ad clicks by ``item``."""
    amounts = logs.service.select(*SIGNAL_KEYS, "amount")
    for clicks in (logs.shopping, logs.ads):
        amounts = amounts.union(
            clicks.select(*SIGNAL_KEYS, "amount", "item").distinct().drop("item")
        )
    return amounts.groupBy(*SIGNAL_KEYS).agg(F.sum("amount").alias("ck"))


def count_events(logs: CategorizedLogs) -> DataFrame:
    """Count the log rows (``events``) and distinct days (``active_days``) for each signal."""
    service, shopping, ads = (df.select(*SIGNAL_KEYS, "day") for df in logs)
    weekday_bit = bit_mask(F.weekday("day"))
    return (
        service.union(shopping)
        .union(ads)
        .groupBy(*SIGNAL_KEYS)
        .agg(
            F.count("*").alias("events"),
            F.bit_count(F.bit_or(weekday_bit)).cast("long").alias("active_days"),
        )
    )
