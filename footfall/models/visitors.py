"""Visitor behaviour models: bounce prediction and return visit prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.classifier import (
    HELD_OUT_DAYS,
    first_held_out_day,
    write_evaluation_report,
    train_classifier,
    with_probability,
)
from footfall.operators.cleaning import clean_views
from footfall.operators.history import get_latest_visits
from footfall.operators.sessions import Measure
from footfall.operators.visits import build_device_sessions
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import Inputs, read_table

_ACTIVITY_FEATURES = (
    "active_share",
    "recent_activity",
    "absence",
    "views_per_day",
    "is_known",
    "known_absence",
)
_DAILY_DECAY = 0.85


def bounce_prediction(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Predict whether a session will bounce using only its first view, so the landing page can still be adapted.

    The last ``held_out_days`` days are excluded from training. Returns their sessions with the actual outcome and
    predicted ``probability``, and writes their evaluation metrics to ``<output>/quality``.
    """
    output = resolve_output_folder(spark, output)
    page_views = read_table(spark, inputs, "page_views", period)
    is_held_out = F.col("dt") >= str(first_held_out_day(page_views, held_out_days))

    first_view = Measure(
        "first_view", F.min(F.struct("second", "site", "host", "path", "utm")), F.min
    )
    features = {
        "device": F.col("device"),
        "site": F.col("first_view.site"),
        "section": F.concat(
            "first_view.host", F.substring_index("first_view.path", "/", 2)
        ),
        "source": F.col("first_view.utm.utm_source"),
        "medium": F.coalesce("first_view.utm.utm_medium", F.lit("(untagged)")),
        "part_of_day": F.floor(F.hour("session_start") / 6).cast("string"),
    }
    sessions = materialize(
        build_device_sessions(clean_views(page_views, rules), rules, [first_view])
        .withColumns({**features, "bounced": F.col("views") == 1})
        .select("dt", "zuid", "session_start", "bounced", *features)
    )

    training_groups = sessions.where(~is_held_out).groupBy(
        *features, F.col("bounced").alias("label")
    )
    train_classifier(
        training_groups.agg(F.count("*").alias("weight")), list(features), output
    )
    predictions = with_probability(sessions.where(is_held_out), output)
    write_evaluation_report(
        predictions, output, positives=F.col("bounced"), trials=F.lit(1)
    )
    return predictions.select(
        "dt", "zuid", "device", "session_start", "bounced", "probability"
    )


def _build_activity_features(
    visits: DataFrame, last_visits: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build per-visitor features from activity before ``cutoff``.

    The ``returned`` label is true if the visitor was active in the ``horizon_days`` days starting at ``cutoff``.
    """
    days_ago = F.datediff(F.lit(cutoff), "dt")

    def when_before_cutoff(value: Column | int) -> Column:
        return F.when(days_ago > 0, value)

    log_days_since_last_visit = F.log(
        F.greatest(F.datediff(F.lit(cutoff), "last_visit"), F.lit(1))
    )
    return (
        visits.where(days_ago > -horizon_days)
        .groupBy("zuid")
        .agg(
            F.bool_or(days_ago <= 0).alias("returned"),
            (F.count_if(days_ago.between(1, 7)) / 7).alias("active_share"),
            F.sum(when_before_cutoff(F.pow(_DAILY_DECAY, days_ago))).alias(
                "recent_activity"
            ),
            F.log(F.min(when_before_cutoff(days_ago))).alias("absence"),
            F.log(F.avg(when_before_cutoff(F.col("views")))).alias("views_per_day"),
        )
        .dropna(subset="absence")
        .join(last_visits, "zuid", "left")
        .withColumns(
            {
                "is_known": F.col("last_visit").isNotNull(),
                "known_absence": log_days_since_last_visit,
            }
        )
    )


def return_visit_prediction(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Predict whether each previously seen visitor returns during the last ``held_out_days`` days.

    Training uses a cutoff ``held_out_days`` days earlier, so the held-out days are used only for evaluation.
    Evaluation metrics are written to ``<output>/quality``.
    """
    output = resolve_output_folder(spark, output)
    page_views = read_table(spark, inputs, "page_views", period)
    cutoff = first_held_out_day(page_views, held_out_days)
    visits = materialize(
        clean_views(page_views, rules)
        .groupBy("zuid", "dt")
        .agg(F.count("*").alias("views"))
    )
    last_visits = get_latest_visits(read_table(spark, inputs, "visit_history"))

    training_data = _build_activity_features(
        visits, last_visits, cutoff - timedelta(days=held_out_days), held_out_days
    )
    train_classifier(
        training_data.withColumns({"label": F.col("returned"), "weight": F.lit(1)}),
        _ACTIVITY_FEATURES,
        output,
    )
    test_data = _build_activity_features(visits, last_visits, cutoff, held_out_days)
    predictions = materialize(
        with_probability(test_data, output).select("zuid", "returned", "probability")
    )
    write_evaluation_report(
        predictions, output, positives=F.col("returned"), trials=F.lit(1)
    )
    return predictions
