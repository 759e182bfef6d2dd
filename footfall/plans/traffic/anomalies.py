"""Anomaly detection for surges and drops in hourly site traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import integer_divide
from footfall.operators.cleaning import clean_views, filter_timed_views
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.scratch import materialize
from footfall.sources.tables import Inputs, read_table

_BASELINE_DAYS = 7
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def _median(values: Column | str) -> Column:
    return F.sort_array(values)[_BASELINE_DAYS // 2]


def site_traffic_anomalies(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    threshold: float = 3.5,
) -> DataFrame:
    """Score each site's hourly views against the same hour of the previous seven days, to detect outages.

    ``expected`` is the baseline median and ``spread`` its median absolute deviation, so one outlier does not mask the
    next. ``score`` is a robust z-score, with the standard deviation floored at the Poisson noise level. Hours without
    views are included. The first seven days of the log have no baseline.
    """
    views = filter_timed_views(
        clean_views(
            read_table(
                spark, inputs, "page_views", period.with_lead_in(_BASELINE_DAYS)
            ),
            rules,
        )
    )
    hour = integer_divide(F.col("second"), 3600).cast("int").alias("hour")
    counts = materialize(
        views.groupBy("dt", hour, "site").agg(F.count("*").alias("views"))
    )
    min_date, max_date = (
        F.lit(day).cast("date") for day in counts.agg(F.min("dt"), F.max("dt")).first()
    )
    dense_counts = (
        counts.select("site")
        .distinct()
        .withColumn(
            "dt", F.explode(F.sequence(min_date, max_date).cast("array<string>"))
        )
        .withColumn("hour", F.explode(F.lit(list(range(24)))))
        .join(counts, ["dt", "hour", "site"], "left")
        .fillna({"views": 0})
    )

    baseline_window = (
        Window.partitionBy("site", "hour")
        .orderBy("dt")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    baseline = F.collect_list("views").over(baseline_window)
    robust_stddev = F.greatest(
        _MAD_SCALE_FACTOR * F.col("spread"), F.sqrt("expected"), F.lit(1.0)
    )
    status = (
        F.when(F.col("score").isNull(), "no_baseline")
        .when(F.col("score") > threshold, "surge")
        .when(F.col("score") < -threshold, "drop")
        .otherwise("normal")
    )
    return (
        dense_counts.withColumn(
            "baseline", F.when(F.size(baseline) == _BASELINE_DAYS, baseline)
        )
        .withColumn("expected", _median("baseline"))
        .withColumn(
            "spread",
            _median(F.transform("baseline", lambda x: F.abs(x - F.col("expected")))),
        )
        .withColumn("score", (F.col("views") - F.col("expected")) / robust_stddev)
        .withColumn("status", status)
        .where(period.contains("dt"))
        .drop("baseline")
    )
