"""Event sessionization.

A shared cookie can account for a third of a log, so window functions never run over raw events here. Events are first
pre-aggregated in parallel into one row per time slot or per second. This bounds the rows per visitor and day: 48 slots
at the default timeout, or 86,400 seconds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import second_of_day, timestamp_from_second
from footfall.functions.numbers import integer_divide
from footfall.rules import SESSION_TIMEOUT_S


class Measure(NamedTuple):
    """A session metric, defined by an aggregate over events and an aggregate that merges its partial results."""

    name: str
    of_events: Column
    merge: Callable[[str], Column]


def _with_base_measures(measures: Sequence[Measure]) -> list[Measure]:
    return [
        Measure("first_second", F.min("second"), F.min),
        Measure("last_second", F.max("second"), F.max),
        Measure("views", F.count("*"), F.sum),
        *measures,
    ]


def is_session_boundary(gap_col: str, timeout_s: Column | int) -> Column:
    """Return whether the gap is a session boundary: it is null (no adjacent row) or exceeds the timeout."""
    return F.coalesce(F.col(gap_col) > timeout_s, F.lit(True))


def aggregate_spans(
    events: DataFrame,
    keys: Sequence[str],
    timeout_s: int,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Aggregate one span per key and time slot, with ``first_second``, ``last_second``, ``views`` and the measures.

    Events in a slot are never more than the timeout apart, so a span never crosses a session boundary. Events with a
    null ``second`` form a separate span.
    """
    slot = integer_divide(F.col("second"), timeout_s + 1).alias("slot")
    aggregates = (
        measure.of_events.alias(measure.name)
        for measure in _with_base_measures(measures)
    )
    return events.groupBy(*keys, slot).agg(*aggregates).drop("slot")


def mark_session_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    timeout_s: int,
    *,
    start: str = "second",
    end: str = "second",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Mark session boundaries in pre-aggregated rows that each cover the interval from ``start`` to ``end``.

    Adds ``gap`` and ``next_gap`` (seconds to the adjacent rows, or null if there is none), ``opens`` and ``closes``
    (whether the row is its session's first or last) and a zero-based ``session_no``. A gap equal to the timeout does
    not start a new session. Rows with a null time sort first and belong to session 0.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(start, *ties)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            "gap": F.col(start) - F.max(end).over(preceding_window),
            "next_gap": F.lead(start).over(ordered_window)
            - F.max(end).over(cumulative_window),
        }
    ).withColumns(
        {
            "opens": is_session_boundary("gap", timeout_s),
            "closes": is_session_boundary("next_gap", timeout_s),
            "session_no": F.count(F.when(F.col("gap") > timeout_s, 1)).over(
                cumulative_window
            ),
        }
    )


def mark_span_boundaries(
    spans: DataFrame, keys: Sequence[str], timeout_s: int
) -> DataFrame:
    """Apply ``mark_session_boundaries`` to the output of ``aggregate_spans``."""
    return mark_session_boundaries(
        spans, keys, timeout_s, start="first_second", end="last_second"
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    timeout_s: int,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Merge possibly overlapping spans into sessions. A session is itself a span, so late events can be merged in."""
    aggregates = (
        measure.merge(measure.name).alias(measure.name)
        for measure in _with_base_measures(measures)
    )
    return (
        mark_span_boundaries(spans, keys, timeout_s)
        .groupBy(*keys, "session_no")
        .agg(*aggregates)
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    timeout_s: int,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Aggregate events with a ``second`` column into one row per key and session."""
    return merge_spans(
        aggregate_spans(events, keys, timeout_s, measures), keys, timeout_s, measures
    )


def session_id(keys: Sequence[str], session_number: Column) -> Column:
    """Build a session ID by concatenating the keys and the session number with underscores."""
    return F.concat_ws("_", *keys, session_number)


def build_event_sessions(
    events: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    type_col: str,
    timeout_s: int = SESSION_TIMEOUT_S,
) -> DataFrame:
    """Sessionize any timestamped table. Sessions also end at midnight and are numbered over each key's full history.

    Returns ``session_id``, the keys, ``session_start`` and ``session_end`` in whole seconds, ``n_events``, and
    ``n_types`` (the distinct count of ``type_col``). Events with a null key or timestamp are dropped.
    """
    dated_events = events.dropna(subset=[*keys, timestamp_col]).select(
        *keys,
        F.col(type_col).alias("_kind"),
        F.to_date(timestamp_col).alias("_day"),
        second_of_day(F.col(timestamp_col)).alias("second"),
    )
    spans = aggregate_spans(
        dated_events, [*keys, "_day", "_kind"], timeout_s
    ).repartition(*keys, "_day")
    sessions = (
        mark_span_boundaries(spans, [*keys, "_day"], timeout_s)
        .groupBy(*keys, "_day", "session_no")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("views").alias("n_events"),
            F.count_distinct("_kind").alias("n_types"),
        )
    )
    session_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("_day", "session_no")) - 1
    )
    return sessions.select(
        session_id(keys, session_number).alias("session_id"),
        *keys,
        timestamp_from_second("first_second", "_day").alias("session_start"),
        timestamp_from_second("last_second", "_day").alias("session_end"),
        "n_events",
        "n_types",
    )
