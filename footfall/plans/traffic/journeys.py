"""In-session navigation reports: transitions, funnels, page metrics and frequent paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import min_support_count
from footfall.operators.cleaning import clean_views, filter_timed_views
from footfall.operators.journeys import (
    compute_funnel_times,
    count_page_transitions,
    count_page_steps,
    aggregate_page_metrics,
    build_session_paths,
    count_site_transitions,
)
from footfall.operators.pagerank import page_rank
from footfall.operators.routes import find_frequent_routes
from footfall.period import ALL_DAYS, Period
from footfall.rules import FRONT_PAGE, SEARCH, SHOP, DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.scratch import materialize
from footfall.sources.tables import Inputs, read_table


def _read_timestamped_views(
    spark: SparkSession, inputs: Inputs | str, period: Period, rules: TrafficRules
) -> DataFrame:
    return filter_timed_views(
        clean_views(read_table(spark, inputs, "page_views", period), rules)
    )


def site_transitions(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Count daily site transitions, including ``(start)`` and ``(exit)``, with their ``share`` per source site."""
    transitions = count_site_transitions(
        _read_timestamped_views(spark, inputs, period, rules), rules.timeout_s
    )
    return transitions.withColumn(
        "share",
        F.col("moves") / F.sum("moves").over(Window.partitionBy("dt", "from_site")),
    )


def site_funnel(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    steps: Sequence[tuple[str, str]] = (
        ("front", FRONT_PAGE),
        ("search", SEARCH),
        ("shop", SHOP),
    ),
) -> DataFrame:
    """Count the sessions that reach each step of an ordered site funnel, by day and device, to show drop-off.

    Each entry in ``steps`` is a ``(name, site)`` pair and produces a ``reached_<name>`` column. ``avg_seconds`` is
    the mean time from the first step to the last.
    """
    sessions = compute_funnel_times(
        _read_timestamped_views(spark, inputs, period, rules),
        [site for _, site in steps],
        rules.timeout_s,
    )
    return sessions.groupBy("dt", "device").agg(
        F.count("*").alias("sessions"),
        *(
            F.count(f"step_{index}").alias(f"reached_{name}")
            for index, (name, _) in enumerate(steps)
        ),
        F.avg(F.col(f"step_{len(steps) - 1}") - F.col("step_0")).alias("avg_seconds"),
    )


def page_engagement(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Compute views, visitors, entrances, exits, bounces and mean time on page for each host and path.

    Time on page is the time until the session's next view, so it is undefined for exits.
    """
    page_metrics = aggregate_page_metrics(
        count_page_steps(_read_timestamped_views(spark, inputs, period, rules)),
        rules.timeout_s,
    )
    avg_seconds = F.try_divide("seconds", F.col("views") - F.col("exits"))
    return page_metrics.select(
        "page.*",
        "views",
        "visitors",
        "entrances",
        "exits",
        "bounces",
        avg_seconds.alias("avg_seconds"),
    )


def page_importance(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    damping: float = 0.85,
) -> DataFrame:
    """Rank pages by PageRank, using observed page transitions rather than hyperlinks as edges."""
    page_steps = materialize(
        count_page_steps(_read_timestamped_views(spark, inputs, period, rules))
    )
    transitions = materialize(count_page_transitions(page_steps, rules.timeout_s))

    zero = F.lit(0).cast("long")
    nodes = materialize(
        page_steps.select("page", zero.alias("weight_in"), zero.alias("weight_out"))
        .union(transitions.select("target", "moves", zero))
        .union(transitions.select("origin", zero, "moves"))
        .groupBy("page")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    edges = transitions.withColumnRenamed("moves", "weight")
    for endpoint in ("origin", "target"):
        edges = (
            edges.join(nodes.select(F.col("page").alias(endpoint), "node"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )

    return page_rank(nodes, edges, damping=damping).select(
        "page.*",
        F.col("weight_in").alias("moves_in"),
        F.col("weight_out").alias("moves_out"),
        "importance",
    )


def frequent_visit_paths(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    min_sessions: int = 5,
    min_support: float = 0.0002,
) -> DataFrame:
    """Find frequent contiguous page sequences of any length, and count the sessions that start or end with each."""
    page_steps = materialize(
        count_page_steps(_read_timestamped_views(spark, inputs, period, rules))
    )
    session_paths = materialize(build_session_paths(page_steps, rules.timeout_s))
    session_count = session_paths.where("position = 0").count()
    routes = find_frequent_routes(
        session_paths, min_support_count(session_count, min_support, min_sessions)
    )
    return routes.withColumn("support", F.col("sessions") / session_count)
