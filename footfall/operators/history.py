"""Visit history and recency segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import recency_segment
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules


def log_to_visit_history(log: DataFrame) -> DataFrame:
    """Project log rows to the visit history schema. Any row with a visitor ID counts, regardless of other fields."""
    return log.select("zuid", F.col("dt").cast("date").alias("last_visit"))


def get_latest_visits(history: DataFrame) -> DataFrame:
    """Return the latest visit date per visitor, ignoring rows with a null visitor ID or date."""
    return (
        history.dropna(subset=["zuid", "last_visit"])
        .groupBy("zuid")
        .agg(F.max("last_visit").alias("last_visit"))
    )


def get_visit_sequence(history: DataFrame) -> DataFrame:
    """Return each visitor's distinct ``last_visit`` dates with the ``previous_visit`` and an ``is_latest`` flag."""
    visitor_window = Window.partitionBy("zuid").orderBy("last_visit")
    visit_dates = history.select("zuid", "last_visit").dropna().distinct()
    return visit_dates.withColumns(
        {
            "previous_visit": F.lag("last_visit").over(visitor_window),
            "is_latest": F.lead("last_visit").over(visitor_window).isNull(),
        }
    )


def with_segment(
    df: DataFrame, last_visits: DataFrame, rules: TrafficRules = DEFAULT_TRAFFIC_RULES
) -> DataFrame:
    """Add the recency segment ``user_seg``. ``last_visits`` must be unique on the join keys: ``zuid``, plus ``dt`` if present."""
    join_keys = [key for key in ("zuid", "dt") if key in last_visits.columns]
    segment = recency_segment(F.col("last_visit"), F.col("dt"), rules.active_days)
    return df.join(last_visits, join_keys, "left").select(
        *df.columns, segment.alias("user_seg")
    )
