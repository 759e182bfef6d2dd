"""Visit history maintenance, visitor recency segments and cohort retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.cleaning import clean_views
from footfall.operators.history import (
    get_latest_visits,
    log_to_visit_history,
    with_segment,
)
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import Inputs, get_latest_day, read_table
from footfall.sources.versions import VersionedTable

HISTORY_MONTHS = 6

_MERGED_THROUGH_PREFIX = "through-"
_PARTIAL_MERGE_SUFFIX = ".midway"


def history_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table maintained by ``visit_history_upsert``. Other jobs read it through ``LatestVersion``."""
    return VersionedTable(spark, folder, "zuid string, last_visit date", keys=["zuid"])


def merge_visits(
    history: VersionedTable,
    raw_views: DataFrame,
    months: int = HISTORY_MONTHS,
    *,
    more_follows: bool = False,
) -> None:
    """Upsert visits into the history, and expire visitors not seen for ``months`` before the latest day ever merged.

    Merges are idempotent and order-independent. ``more_follows`` marks the version as intermediate within a run.
    """
    latest_day = get_latest_day(raw_views)
    if latest_day is None:
        return
    for version in history.in_force():
        if version.label.startswith(_MERGED_THROUGH_PREFIX):
            latest_day = max(
                latest_day,
                date.fromisoformat(
                    version.label.removeprefix(_MERGED_THROUGH_PREFIX).removesuffix(
                        _PARTIAL_MERGE_SUFFIX
                    )
                ),
            )
    merged_visits = get_latest_visits(
        history.read().unionByName(log_to_visit_history(raw_views))
    )
    unexpired_visits = merged_visits.where(
        F.col("last_visit") >= F.add_months(F.lit(latest_day), -months)
    )
    history.replace(
        unexpired_visits,
        f"{_MERGED_THROUGH_PREFIX}{latest_day}{_PARTIAL_MERGE_SUFFIX if more_follows else ''}",
    )


def visit_history_upsert(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Upsert the period's visits into the last-visit table, and return it with each visitor's ``change`` type.

    The first run initializes the table from ``visit_history``. The period's last day is merged separately, so the
    preceding version is the snapshot that day's reports need. An interrupted run is safe to retry:
    ``change`` is computed against the result of the last completed run.
    """
    history = history_table(spark, resolve_output_folder(spark, output))
    if not history.in_force():
        history.replace(
            get_latest_visits(read_table(spark, inputs, "visit_history")), "start"
        )
    baseline_version = next(
        version
        for version in history.committed()
        if not version.label.endswith(_PARTIAL_MERGE_SUFFIX)
    )
    previous_history = (
        spark.read.schema(history.schema)
        .parquet(baseline_version.path)
        .withColumnRenamed("last_visit", "stored")
    )

    raw_views = read_table(spark, inputs, "page_views", period)
    latest_day = get_latest_day(raw_views)
    if latest_day is not None:
        prior_period = Period(end=latest_day - timedelta(days=1))
        merge_visits(
            history,
            raw_views.where(prior_period.contains("dt")),
            months,
            more_follows=True,
        )
        merge_visits(
            history, raw_views.where(Period.day(latest_day).contains("dt")), months
        )

    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("last_visit") > F.col("stored"), "updated")
        .otherwise("kept")
    )
    return (
        history.read()
        .join(previous_history, "zuid", "left")
        .select("zuid", "last_visit", change_type.alias("change"))
    )


def visitor_recency_segments(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Count daily visitors and views by device and recency segment (new, returning or active per the visit history)."""
    views = clean_views(read_table(spark, inputs, "page_views", period), rules)
    visitors = views.groupBy("zuid", "dt", "device").agg(F.count("*").alias("views"))
    return (
        with_segment(
            visitors,
            get_latest_visits(read_table(spark, inputs, "visit_history")),
            rules,
        )
        .groupBy("dt", "device", "user_seg")
        .agg(F.count("*").alias("visitors"), F.sum("views").alias("views"))
    )


def visitor_retention(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Compute daily retention for visitors with no history, grouped into cohorts by first visit date."""
    raw_views = read_table(spark, inputs, "page_views", period)
    known_visitors = get_latest_visits(read_table(spark, inputs, "visit_history"))
    visits = (
        clean_views(raw_views, rules)
        .select("zuid", "dt")
        .distinct()
        .join(known_visitors, "zuid", "left_anti")
    )
    cohort_counts = (
        visits.withColumn("cohort_dt", F.min("dt").over(Window.partitionBy("zuid")))
        .groupBy("cohort_dt", F.datediff("dt", "cohort_dt").alias("seen_offset"))
        .agg(F.count("*").alias("visitors"))
    )

    # Expand each observed offset over the gap that follows it, to zero-fill days with no returning visitors.
    cohort_window = Window.partitionBy("cohort_dt").orderBy("seen_offset")
    end_offset = F.coalesce(
        F.lead("seen_offset").over(cohort_window) - 1,
        F.datediff(F.lit(get_latest_day(raw_views)), "cohort_dt"),
    )
    returned_count = F.when(
        F.col("day_offset") == F.col("seen_offset"), F.col("visitors")
    ).otherwise(0)
    return (
        cohort_counts.withColumns(
            {
                "cohort_size": F.first("visitors").over(cohort_window),
                "until": end_offset,
            }
        )
        .withColumn("day_offset", F.explode(F.sequence("seen_offset", "until")))
        .select(
            "cohort_dt", "day_offset", "cohort_size", returned_count.alias("returned")
        )
        .withColumn("retention", F.col("returned") / F.col("cohort_size"))
    )
