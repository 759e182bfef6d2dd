"""Detect crawlers and shared cookies, and exclude them from reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.classifier import train_classifier, with_probability
from footfall.operators.cleaning import clean_views, filter_timed_views
from footfall.operators.sessions import mark_session_boundaries
from footfall.operators.visits import (
    DEVICE_DAY_KEYS,
    count_bounces,
    build_landing_spans,
    with_bounce_rate,
)
from footfall.period import ALL_DAYS, Period
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import Inputs, read_table
from footfall.sources.versions import overwrite_versioned_table

HUMAN = "person"

_CRAWLER_AGENT_PATTERN = r"(?i)bot\b|crawl|spider"
_BEHAVIOUR_FEATURES = ("page_variety", "quick_share", "steady_share", "reading_share")
_QUICK_GAP_S = 10
_READING_GAP_S = 60
_GAP_PSEUDOCOUNT = 5
# Lower bound on the calibration divisor, so an uninformative model's low probabilities are not scaled up to 1.
_MIN_CRAWLER_AGENT_SHARE = 0.5


def _compute_gap_features(views: DataFrame, rules: TrafficRules) -> DataFrame:
    """Compute the shares of each visitor's gaps between views that are quick, steady or long enough to read a page.

    A gap is steady if it differs from the next by at most a second. A pseudocount in the denominator shrinks the
    shares towards zero, so visitors with few gaps do not get extreme values.
    """
    view_seconds = (
        filter_timed_views(views).select(*DEVICE_DAY_KEYS, "second").distinct()
    )
    gap = F.col("gap")
    conditions = {
        "quick_share": gap <= _QUICK_GAP_S,
        "steady_share": F.abs(gap - F.col("next_gap")) <= 1,
        "reading_share": gap >= _READING_GAP_S,
    }
    shares = (
        (F.count_if(cond) / (F.count("*") + _GAP_PSEUDOCOUNT)).alias(name)
        for name, cond in conditions.items()
    )
    return (
        mark_session_boundaries(view_seconds, DEVICE_DAY_KEYS, rules.timeout_s)
        .where(~F.col("opens"))
        .groupBy("zuid")
        .agg(*shares)
    )


def _build_visitor_features(page_views: DataFrame, rules: TrafficRules) -> DataFrame:
    """Build behavioural features and ``views`` and ``user_agents`` counts for each visitor.

    ``declared_crawler`` is true if crawler user agents account for more of the visitor's views than other user agents.
    """
    page_hash = F.xxhash64("host", "path").alias("page")
    user_agent = F.nullif(F.col("access_useragent"), F.lit("")).alias("agent")
    views = materialize(
        clean_views(page_views, rules).select(
            *DEVICE_DAY_KEYS, "second", page_hash, user_agent
        )
    )

    is_crawler_agent = F.col("agent").rlike(_CRAWLER_AGENT_PATTERN)
    crawler_vote = (
        F.when(is_crawler_agent, F.col("views"))
        .when(~is_crawler_agent, -F.col("views"))
        .otherwise(0)
    )
    agent_stats = (
        views.groupBy("zuid", "agent")
        .agg(F.count("*").alias("views"))
        .groupBy("zuid")
        .agg(
            (F.sum(crawler_vote) > 0).alias("declared_crawler"),
            F.sum("views").alias("views"),
            F.count("agent").alias("user_agents"),
        )
    )
    return (
        agent_stats.join(
            views.groupBy("zuid").agg(F.count_distinct("page").alias("pages")), "zuid"
        )
        .join(_compute_gap_features(views, rules), "zuid", "left")
        .withColumn("page_variety", F.col("pages") / F.col("views"))
        .select(*agent_stats.columns, *_BEHAVIOUR_FEATURES)
        .fillna(0.0)
    )


def automated_visitor_detection(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Classify each visitor id as ``person``, ``crawler`` or ``shared_cookie`` and write to ``<output>/verdicts``.

    Crawlers that identify themselves in their user agent are the positive labels for a model of view timing and page
    variety. The user agent is not a feature, so ``crawler_score`` also detects crawlers that spoof a browser. An id is
    a shared cookie if its user agent count is more than three times the 95th percentile across visitors.
    """
    output = resolve_output_folder(spark, output)
    visitors = materialize(
        _build_visitor_features(read_table(spark, inputs, "page_views", period), rules)
    )
    p95_agent_count = (
        visitors.agg(F.percentile_approx("user_agents", 0.95)).first()[0] or 1
    )
    is_shared = F.col("user_agents") > 3 * p95_agent_count
    is_declared = F.col("declared_crawler")

    training_data = visitors.where(~is_shared).withColumns(
        {"label": is_declared, "weight": F.lit(1)}
    )
    train_classifier(training_data, _BEHAVIOUR_FEATURES, output, penalty=1e-6)
    predictions = with_probability(visitors, output)

    # Positive-unlabelled correction: undeclared crawlers are labelled negative, which scales every probability by the
    # share of crawlers that are declared. Their mean probability estimates that share (Elkan and Noto, 2008).
    declared_share = (
        predictions.where(is_declared & ~is_shared).agg(F.avg("probability")).first()[0]
        or 1.0
    )
    score = F.least(
        F.col("probability") / max(declared_share, _MIN_CRAWLER_AGENT_SHARE), F.lit(1.0)
    )
    verdict = (
        F.when(is_shared, "shared_cookie")
        .when(is_declared | (score > 0.5), "crawler")
        .otherwise(HUMAN)
    )
    feature_cols = visitors.drop("zuid").columns
    verdicts = predictions.select(
        "zuid", verdict.alias("verdict"), score.alias("crawler_score"), *feature_cols
    )
    return overwrite_versioned_table(verdicts, f"{output}/verdicts")


def bounce_rate_people_only(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Compute daily bounce rates, excluding crawlers and shared cookies flagged by ``automated_visitor_detection``."""
    verdicts = automated_visitor_detection(spark, inputs, period=period, rules=rules)
    spans = build_landing_spans(
        clean_views(read_table(spark, inputs, "page_views", period), rules), rules
    )
    human_spans = spans.join(
        verdicts.where(F.col("verdict") != HUMAN), "zuid", "left_anti"
    )
    return with_bounce_rate(count_bounces(human_spans, rules))
