"""Site and page navigation within sessions. All operators work from cleaned views with a valid time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.rows import hash_columns, rank_rows
from footfall.operators.sessions import mark_session_boundaries
from footfall.operators.visits import DEVICE_DAY_KEYS

START = "(start)"
EXIT = "(exit)"


def _sessionize_site_views(views: DataFrame, timeout_s: int) -> DataFrame:
    steps = views.groupBy(*DEVICE_DAY_KEYS, "second", "site").agg(
        F.count("*").alias("copies")
    )
    return mark_session_boundaries(steps, DEVICE_DAY_KEYS, timeout_s, ties=["site"])


def count_site_transitions(views: DataFrame, timeout_s: int) -> DataFrame:
    """Count daily transitions from ``from_site`` to ``to_site``, including session entries and exits."""

    def build_transition(origin: Column, target: Column, count: Column) -> Column:
        return F.struct(
            origin.alias("from_site"),
            target.alias("to_site"),
            count.cast("long").alias("moves"),
        )

    site = F.col("site")
    previous_site = F.lag(site).over(
        Window.partitionBy(*DEVICE_DAY_KEYS).orderBy("second", "site")
    )
    steps = _sessionize_site_views(views, timeout_s).withColumn(
        "origin", F.when(F.col("opens"), START).otherwise(previous_site)
    )
    transitions = F.array(
        build_transition(F.col("origin"), site, F.lit(1)),
        build_transition(site, site, F.col("copies") - 1),
        build_transition(site, F.lit(EXIT), F.col("closes")),
    )
    return (
        steps.select("dt", F.inline(transitions))
        .where(F.col("moves") > 0)
        .groupBy("dt", "from_site", "to_site")
        .agg(F.sum("moves").alias("moves"))
    )


def compute_funnel_times(
    views: DataFrame, sites: Sequence[str], timeout_s: int
) -> DataFrame:
    """Return one row per session with the second it reached each funnel step in ``step_0``, ``step_1``, etc.

    A step is the earliest view of its site strictly after the previous step, or null if the session never reached it.
    """
    session_keys = [*DEVICE_DAY_KEYS, "session_no"]
    steps = _sessionize_site_views(views, timeout_s)
    is_after_previous = F.lit(True)
    step_cols = [f"step_{index}" for index in range(len(sites))]
    for step_col, site in zip(step_cols, sites):
        reached_at = F.when(
            (F.col("site") == site) & is_after_previous, F.col("second")
        )
        steps = steps.withColumn(
            step_col, F.min(reached_at).over(Window.partitionBy(*session_keys))
        )
        is_after_previous = F.col("second") > F.col(step_col)
    return steps.groupBy(session_keys).agg(
        *(F.min(step_col).alias(step_col) for step_col in step_cols)
    )


def count_page_steps(views: DataFrame) -> DataFrame:
    """Count views as ``copies`` per visitor, device, second and ``page``, a struct of host and path."""
    page = F.struct("host", "path").alias("page")
    return views.groupBy(*DEVICE_DAY_KEYS, "second", page).agg(
        F.count("*").alias("copies")
    )


def _sessionize_active_seconds(steps: DataFrame, timeout_s: int) -> DataFrame:
    """Sessionize one row per second with its first and last page, since per-page rows would leave window size unbounded."""
    active_seconds = steps.groupBy(*DEVICE_DAY_KEYS, "second").agg(
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        F.sum("copies").alias("views"),
    )
    return mark_session_boundaries(active_seconds, DEVICE_DAY_KEYS, timeout_s)


def aggregate_page_metrics(steps: DataFrame, timeout_s: int) -> DataFrame:
    """Aggregate ``views``, ``visitors``, ``entrances``, ``exits``, ``bounces`` and dwell time (``seconds``) per page.

    Among views in the same second, only the first can be an entrance, and only the last can be an exit or have dwell time.
    """

    def build_page_metrics(page_col: str, **metrics: Column) -> Column:
        values = (
            metrics.get(name, F.lit(0)).cast("long").alias(name)
            for name in session_metrics
        )
        return F.struct(F.col(page_col).alias("page"), *values)

    session_metrics = ("entrances", "exits", "bounces", "seconds")
    is_session_start = F.col("opens")
    is_session_end = F.col("closes")
    page_metrics = F.array(
        build_page_metrics(
            "first_page",
            entrances=is_session_start,
            bounces=is_session_start & is_session_end & (F.col("views") == 1),
        ),
        build_page_metrics(
            "last_page",
            exits=is_session_end,
            seconds=F.when(is_session_end, 0).otherwise(F.col("next_gap")),
        ),
    )
    visitor_views = (
        steps.groupBy("page", "zuid")
        .agg(F.sum("copies").alias("views"))
        .select("page", "views", F.lit(1).alias("visitors"))
    )
    return (
        visitor_views.unionByName(
            _sessionize_active_seconds(steps, timeout_s).select(F.inline(page_metrics)),
            allowMissingColumns=True,
        )
        .groupBy("page")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("views", "visitors", *session_metrics)
            )
        )
    )


def count_page_transitions(steps: DataFrame, timeout_s: int) -> DataFrame:
    """Count transitions (``moves``) from an ``origin`` page to a different ``target``, breaking time ties by page."""
    same_second_window = Window.partitionBy(*DEVICE_DAY_KEYS, "second").orderBy("page")
    within_seconds = steps.select(
        F.lag("page").over(same_second_window).alias("origin"),
        F.col("page").alias("target"),
    )

    previous_page = F.lag("last_page").over(
        Window.partitionBy(*DEVICE_DAY_KEYS).orderBy("second")
    )
    between_seconds = _sessionize_active_seconds(steps, timeout_s).select(
        F.when(~F.col("opens"), previous_page).alias("origin"),
        F.col("first_page").alias("target"),
    )
    return (
        within_seconds.union(between_seconds)
        .where(F.col("origin") != F.col("target"))
        .groupBy("origin", "target")
        .agg(F.count("*").alias("moves"))
    )


def build_session_paths(steps: DataFrame, timeout_s: int) -> DataFrame:
    """Return each ``session``'s pages with their ``position`` and the path ``length``, removing consecutive duplicates."""
    previous_page = F.lag("last_page").over(
        Window.partitionBy(*DEVICE_DAY_KEYS).orderBy("second")
    )
    active_seconds = _sessionize_active_seconds(steps, timeout_s).select(
        *DEVICE_DAY_KEYS,
        "second",
        hash_columns([*DEVICE_DAY_KEYS, "session_no"]).alias("session"),
        F.when(
            ~F.col("opens") & (previous_page == F.col("first_page")),
            F.col("first_page"),
        ).alias("repeat"),
    )
    deduplicated = steps.join(active_seconds, [*DEVICE_DAY_KEYS, "second"]).where(
        ~F.col("page").eqNullSafe(F.col("repeat"))
    )
    ranked = rank_rows(
        deduplicated.select("session", "second", "page"),
        ["session"],
        ["second", "page"],
    )
    page = F.concat("page.host", "page.path").alias("page")
    return ranked.select(
        "session",
        F.col("rank").alias("position"),
        F.col("group_size").alias("length"),
        page,
    )
