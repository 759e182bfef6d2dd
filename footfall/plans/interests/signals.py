"""Weekly interest signals from the activity logs, and a report of activity that maps to no category code."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import parse_compact_date
from footfall.operators.catalogs import leaves, map_categories
from footfall.operators.signals import (
    ActivityLogs,
    Catalogs,
    CategorizedLogs,
    count_events,
    categorize_logs,
    extract_service_usage,
    extract_shopping_clicks,
    sum_signals,
)
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules
from footfall.sources.tables import Inputs, collect_distinct_days, read_table


def read_catalogs(spark: SparkSession, inputs: Inputs | str) -> Catalogs:
    """Read the four lookup tables needed to compute interest signals."""
    return Catalogs(*(read_table(spark, inputs, name) for name in Catalogs._fields))


def read_activity_logs(
    spark: SparkSession, inputs: Inputs | str, period: Period = ALL_DAYS
) -> ActivityLogs:
    """Read the three activity logs for the period."""
    return ActivityLogs(
        *(read_table(spark, inputs, name, period) for name in ActivityLogs._fields)
    )


def list_activity_days(
    spark: SparkSession, inputs: Inputs | str, period: Period
) -> list[date]:
    """Return the days in the period on which any activity log has rows."""
    logs = read_activity_logs(spark, inputs, period)
    shopping_days = logs.shopping_logs.select(
        parse_compact_date(F.col("dt")).cast("string")
    )
    days = (
        logs.service_activity.select("dt")
        .union(logs.ad_events.select("dt"))
        .union(shopping_days)
    )
    return [date.fromisoformat(day) for day in collect_distinct_days(days)]


def get_weeks_to_overwrite(
    spark: SparkSession, inputs: Inputs | str, period: Period
) -> list[date]:
    """Return the Monday of each week to overwrite: every week of a closed period, otherwise only weeks with log rows."""
    days = (
        period.days() if period.is_closed else list_activity_days(spark, inputs, period)
    )
    return sorted({Period.day(day).whole_weeks().start for day in days})


def read_categorized_logs(
    spark: SparkSession, inputs: Inputs | str, period: Period, rules: InterestRules
) -> CategorizedLogs:
    """Read the period's log rows that contribute to interest signals, with their categories."""
    return categorize_logs(
        read_activity_logs(spark, inputs, period), read_catalogs(spark, inputs), rules
    )


def interest_signals(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Compute each user's interest, ``ck``, per week, category and signal type. Weeks are keyed by their Monday.

    ``ck`` is the total usage for service activity and the number of distinct product groups clicked for shopping. For
    ads it is the number of distinct ads clicked, weighted by the number of taxonomy rows for the category.
    """
    return sum_signals(read_categorized_logs(spark, inputs, period, rules))


def interest_event_counts(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Count events and active days per interest signal, to distinguish recurring activity from a one-off spike."""
    return count_events(read_categorized_logs(spark, inputs, period, rules))


def unmapped_categories(
    spark: SparkSession, inputs: Inputs | str, *, period: Period = ALL_DAYS
) -> DataFrame:
    """List the raw service and shopping categories that map to no taxonomy leaf, to show gaps in the category map.

    ``share`` is the fraction of that signal type's rows left unscored as a result.
    """
    columns = ("type", "raw_category", "uida")
    service_usage = extract_service_usage(
        read_table(spark, inputs, "service_activity", period)
    ).select(*columns)
    shopping_clicks = extract_shopping_clicks(
        read_table(spark, inputs, "shopping_logs", period)
    ).select(*columns)
    activity = service_usage.union(shopping_clicks)
    counts = activity.groupBy("type", "raw_category").agg(
        F.count("*").alias("log_rows"), F.count_distinct("uida").alias("users")
    )
    share = F.col("log_rows") / F.col("type_rows")
    return (
        map_categories(counts, read_table(spark, inputs, "category_map"))
        .join(leaves(read_table(spark, inputs, "taxonomy")), "category", "left_anti")
        .join(activity.groupBy("type").agg(F.count("*").alias("type_rows")), "type")
        .select(
            "type",
            "raw_category",
            "category",
            "log_rows",
            "users",
            share.alias("share"),
        )
    )
