"""Page view sessionization, landing sites and bounce metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import second_of_day, timestamp_from_second
from footfall.operators.cleaning import filter_timed_views
from footfall.operators.rows import repeat_rows
from footfall.operators.sessions import (
    Measure,
    sessionize,
    aggregate_spans,
    mark_session_boundaries,
    mark_span_boundaries,
    merge_spans,
    session_id,
)
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules

# The visitor ID comes first because Spark sorts fastest when the leading key has high cardinality.
VISITOR_DAY_KEYS = ("zuid", "dt")
DEVICE_DAY_KEYS = (*VISITOR_DAY_KEYS, "device")


def _encode_time_and_site(rules: TrafficRules) -> Column:
    """Encode (second, site) as one integer sort key, null times first. Spark aggregates integers without sorting."""
    site_names = rules.site_names
    site_index = F.array_position(F.lit(site_names), F.col("site")) - 1
    return (
        F.coalesce(F.col("second") + 1, F.lit(0)).cast("long") * len(site_names)
        + site_index
    )


def decode_site(encoded_col: str, rules: TrafficRules) -> Column:
    """Decode the site name from a ``landing`` or ``exit`` measure."""
    site_names = rules.site_names
    return F.get(F.lit(site_names), (F.col(encoded_col) % len(site_names)).cast("int"))


def landing_measure(rules: TrafficRules) -> Measure:
    """Return a measure that encodes a session's first view. Ties within a second go to the site that sorts first."""
    return Measure("landing", F.min(_encode_time_and_site(rules)), F.min)


def first_view_measure(name: str, *fields: Column | str) -> Measure:
    """Return a struct measure of ``fields`` from a session's first view. Ties go to the greatest field values."""
    return Measure(
        name, F.max(F.struct((-F.col("second")).alias("earliness"), *fields)), F.max
    )


def build_landing_spans(
    views: DataFrame, rules: TrafficRules = DEFAULT_TRAFFIC_RULES
) -> DataFrame:
    """Aggregate cleaned views into spans for the bounce report. Spans from separate deliveries can be unioned."""
    return aggregate_spans(
        views, DEVICE_DAY_KEYS, rules.timeout_s, [landing_measure(rules)]
    )


def count_bounces(
    spans: DataFrame,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    *,
    merge_devices: bool = True,
) -> DataFrame:
    """Count sessions (``sess_url_cnt``) and single-view sessions (``bounce``) per day and landing site (``url``).

    Sessions are split and numbered per device. With ``merge_devices``, a visitor's sessions that share a number count
    as one, because the report's session ID does not include the device.
    """
    marked_spans = mark_span_boundaries(
        spans.repartition(*VISITOR_DAY_KEYS), DEVICE_DAY_KEYS, rules.timeout_s
    )
    session_keys = [
        *(VISITOR_DAY_KEYS if merge_devices else DEVICE_DAY_KEYS),
        "session_no",
    ]
    sessions = marked_spans.groupBy(session_keys).agg(
        F.sum("views").alias("views"), F.min("landing").alias("landing")
    )
    return sessions.groupBy("dt", decode_site("landing", rules).alias("url")).agg(
        F.count("*").alias("sess_url_cnt"),
        F.count_if(F.col("views") == 1).alias("bounce"),
    )


def with_bounce_rate(counts: DataFrame) -> DataFrame:
    """Add ``bounce_rate``, the percentage of sessions that bounced, rounded to two decimal places."""
    return counts.withColumn(
        "bounce_rate", F.round(F.col("bounce") / F.col("sess_url_cnt") * 100, 2)
    )


def build_device_sessions(
    views: DataFrame,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Return one row per visitor, day, device and session, with times, view count, sites and any extra ``measures``."""
    site_flags = [
        Measure(f"saw_site_{index}", F.max((F.col("site") == name).cast("long")), F.max)
        for index, name in enumerate(rules.site_names)
    ]
    site_measures = [
        landing_measure(rules),
        Measure("exit", F.max(_encode_time_and_site(rules)), F.max),
        *site_flags,
    ]
    sessions = sessionize(
        filter_timed_views(views),
        DEVICE_DAY_KEYS,
        rules.timeout_s,
        [*site_measures, *measures],
    )
    return sessions.select(
        "dt",
        "zuid",
        "device",
        timestamp_from_second("first_second").alias("session_start"),
        timestamp_from_second("last_second").alias("session_end"),
        (F.col("last_second") - F.col("first_second")).cast("long").alias("seconds"),
        "views",
        sum(F.col(flag.name) for flag in site_flags).alias("sites"),
        decode_site("landing", rules).alias("landing_site"),
        decode_site("exit", rules).alias("exit_site"),
        *(measure.name for measure in measures),
    )


def sessions_to_spans(
    sessions: DataFrame, rules: TrafficRules = DEFAULT_TRAFFIC_RULES
) -> DataFrame:
    """Convert ``spans_to_sessions`` output back to spans, so that sessions from separate deliveries can be merged."""
    start_second = second_of_day(F.col("session_start"))
    return sessions.withColumns(
        {"second": start_second, "site": F.col("landing_site")}
    ).select(
        *DEVICE_DAY_KEYS,
        start_second.alias("first_second"),
        second_of_day(F.col("session_end")).alias("last_second"),
        "views",
        _encode_time_and_site(rules).alias("landing"),
    )


def spans_to_sessions(
    spans: DataFrame, rules: TrafficRules = DEFAULT_TRAFFIC_RULES
) -> DataFrame:
    """Merge ``build_landing_spans`` output into sessions with start and end times, ``views`` and ``landing_site``."""
    return merge_spans(
        spans, DEVICE_DAY_KEYS, rules.timeout_s, [landing_measure(rules)]
    ).select(
        *DEVICE_DAY_KEYS,
        timestamp_from_second("first_second").alias("session_start"),
        timestamp_from_second("last_second").alias("session_end"),
        "views",
        decode_site("landing", rules).alias("landing_site"),
    )


def sessionize_views(
    views: DataFrame, rules: TrafficRules = DEFAULT_TRAFFIC_RULES
) -> DataFrame:
    """Return each cleaned view with its gap (``diff_ss``), ``session_id``, position (``visit``) and session size (``pv``).

    Views with the same visitor, device, second and site are interchangeable, so the window functions run over one row
    per group, which is then expanded back into numbered rows.
    """
    view_counts = views.groupBy(*DEVICE_DAY_KEYS, "second", "site").agg(
        F.count("*").alias("copies")
    )
    marked_counts = mark_session_boundaries(
        view_counts.repartition(*VISITOR_DAY_KEYS),
        DEVICE_DAY_KEYS,
        rules.timeout_s,
        ties=["site"],
    )

    session_window = Window.partitionBy(*VISITOR_DAY_KEYS, "session_no").orderBy(
        "second", "site", "device"
    )
    full_session_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts_with_offsets = marked_counts.select(
        *view_counts.columns,
        "gap",
        "session_no",
        (F.sum("copies").over(session_window) - F.col("copies")).alias("views_before"),
        F.sum("copies").over(full_session_window).alias("pv"),
    )

    view_gap = F.coalesce(F.when(F.col("copy") == 0, F.col("gap")), F.lit(0))
    return repeat_rows(counts_with_offsets, times="copies", index="copy").select(
        "dt",
        "zuid",
        "device",
        "site",
        timestamp_from_second("second").alias("view_time"),
        F.when(F.col("second").isNotNull(), view_gap).cast("long").alias("diff_ss"),
        session_id(["zuid"], F.col("session_no")).alias("session_id"),
        (F.col("views_before") + F.col("copy") + 1).alias("visit"),
        "pv",
    )
