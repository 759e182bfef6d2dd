"""Streaming jobs that maintain the page view, session and visitor tables."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.functions.dates import arrived_after, recency_segment
from footfall.operators.cleaning import (
    CLEAN_COLUMNS,
    VALID_STATUS,
    validate_views,
    clean_views,
    filter_timed_views,
)
from footfall.operators.history import log_to_visit_history
from footfall.operators.rows import hash_columns
from footfall.operators.visits import (
    spans_to_sessions,
    build_landing_spans,
    sessions_to_spans,
)
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.schemas import PAGE_VIEW_STRING_COLUMNS
from footfall.sources.versions import VersionedTable
from footfall.streaming.runtime import (
    Journal,
    has_uncommitted_batch,
    rows_and_totals,
    start_micro_batches,
    upsert_batch,
    union_with_totals,
)

ALLOWED_LATENESS_HOURS = 48


def get_last_closed_day(log_df: DataFrame) -> str | None:
    """Return the latest day closed to late data as of the maximum ``received_at``, or None for empty input."""
    return log_df.agg(
        F.to_date(
            F.max("received_at") - F.lit(timedelta(hours=ALLOWED_LATENESS_HOURS))
        ).cast("string")
    ).first()[0]


class PageViewJob(ABC):
    """Base class for streaming jobs that consume the raw page-view log."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    ) -> None:
        self.spark = spark
        self.output = output
        self.rules = rules

    def start(
        self, log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on a ``page_views`` stream. Without ``trigger_interval``, process available data and stop."""
        return start_micro_batches(log_df, self.process, self.output, trigger_interval)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Replaying the latest batch is idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def settle(self) -> None:
        """Finalize the output after the stream stops. A no-op for most jobs."""

    def is_too_late(self, batch_id: int) -> Column:
        """Return a predicate for rows that arrived after their day closed.

        A watermark would silently drop rows depending on batch boundaries, and one bad timestamp would
        close every open day. This predicate depends only on the row itself.
        """
        return arrived_after(ALLOWED_LATENESS_HOURS)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows within the allowed lateness and write the rest to ``<output>/too_late``."""
        is_too_late = self.is_too_late(batch_id)
        Journal(self.spark, f"{self.output}/too_late").append(
            batch_df.where(is_too_late), batch_id
        )
        return batch_df.where(~is_too_late)


class PageViewIngest(PageViewJob):
    """Append cleaned, deduplicated views to ``<output>/views``, and rejects with their verdict to ``<output>/quarantine``.

    Rows that differ only in ``received_at`` are duplicates, however far apart they arrive. The state store
    therefore keeps a count per 128-bit fingerprint indefinitely, and each batch looks up only its own keys.
    ``first_received`` is the earliest delivery time, provided the log is read in arrival order.
    """

    _SCHEMA = (
        "dt string, zuid string, device string, site string, host string, path string, "
        "view_time timestamp_ntz, first_received timestamp_ntz"
    )

    def start(
        self, log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        delivery_counts_df = log_df.groupBy(
            hash_columns(PAGE_VIEW_STRING_COLUMNS).alias("fingerprint")
        ).count()
        # A view delivered only once must be new, so a batch only needs the counts for duplicates.
        duplicate_counts_df = delivery_counts_df.where(F.col("count") > 1).select(
            "fingerprint.*", F.col("count").alias("count_so_far")
        )
        return start_micro_batches(
            union_with_totals(log_df, duplicate_counts_df),
            self.process,
            self.output,
            trigger_interval,
            mode="update",
        )

    @staticmethod
    def _unseen(
        df: DataFrame, columns: Sequence[str], duplicate_counts_df: DataFrame
    ) -> DataFrame:
        """Return ``columns`` and ``first_received`` for each distinct view not seen in an earlier batch."""
        # The fingerprint determines the columns. Grouping by it alone keeps the views partitioned and sorted by join key.
        fingerprint = hash_columns(PAGE_VIEW_STRING_COLUMNS)
        views_df = df.groupBy(
            fingerprint["high"].alias("high"), fingerprint["low"].alias("low")
        ).agg(
            *(F.first(name).alias(name) for name in columns),
            F.min("received_at").alias("first_received"),
            F.count("*").alias("count"),
        )
        fingerprints_match = (views_df["high"] == duplicate_counts_df["high"]) & (
            views_df["low"] == duplicate_counts_df["low"]
        )
        already_seen = fingerprints_match & (
            views_df["count"] < duplicate_counts_df["count_so_far"]
        )
        return views_df.join(duplicate_counts_df, already_seen, "left_anti").select(
            *columns, "first_received"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with rows_and_totals(batch_df) as (log_df, duplicate_counts_df):
            invalid_df = validate_views(log_df, self.rules).where(
                F.col("verdict") != VALID_STATUS
            )
            for table, df, columns in (
                ("quarantine", invalid_df, [*PAGE_VIEW_STRING_COLUMNS, "verdict"]),
                ("views", clean_views(log_df, self.rules), CLEAN_COLUMNS),
            ):
                Journal(self.spark, f"{self.output}/{table}").append(
                    self._unseen(df, columns, duplicate_counts_df), batch_id
                )

    def result(self) -> DataFrame:
        return (
            Journal(self.spark, f"{self.output}/views")
            .read(StructType.fromDDL(self._SCHEMA))
            .drop("batch")
        )


class LiveSessions(PageViewJob):
    """Maintain sessions per visitor, day and device in ``<output>/sessions``, including open sessions.

    Each batch appends partial sessions without reading stored rows, so its cost scales with batch size. For open days,
    ``result`` merges them on read. Once arrival times pass a day's cutoff, that day is compacted into final sessions.
    """

    _SCHEMA = (
        "dt string, zuid string, device string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "views bigint, landing_site string"
    )

    @property
    def _table(self) -> Journal:
        return Journal(self.spark, f"{self.output}/sessions")

    def _stored(self, days: Sequence[str] | None = None) -> DataFrame:
        return self._table.read(StructType.fromDDL(self._SCHEMA), days).drop("batch")

    def _joined(self, days: Sequence[str]) -> DataFrame:
        return spans_to_sessions(
            sessions_to_spans(self._stored(days), self.rules), self.rules
        )

    def start(
        self, log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self._table.recover()
        return super().start(log_df, trigger_interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spans_df = build_landing_spans(
            filter_timed_views(clean_views(self.admit(batch_df, batch_id), self.rules)),
            self.rules,
        )
        self._table.append(spans_to_sessions(spans_df, self.rules), batch_id)

        last_closed_day = get_last_closed_day(batch_df)
        closed_days = [
            day
            for day in self._table.days_in_pieces()
            if last_closed_day and day <= last_closed_day
        ]
        self._table.consolidate(
            closed_days, lambda: self._joined(closed_days), f"batch-{batch_id}"
        )

    def settle(self) -> None:
        """Compact the open days as well, so the table can be read directly without merging."""
        if not has_uncommitted_batch(self.spark, self.output):
            self._table.recover()
            days = self._table.days_in_pieces()
            self._table.consolidate(days, lambda: self._joined(days), uuid.uuid4().hex)

    def result(self) -> DataFrame:
        uncompacted_days = self._table.days_in_pieces()
        return (
            self._stored()
            .where(~F.col("dt").isin(uncompacted_days))
            .unionByName(self._joined(uncompacted_days))
        )


class LiveVisitHistory(PageViewJob):
    """Maintain each visitor's last two visit dates in ``<output>/visitors``, bootstrapped from a visit history.

    Late rows are always accepted and state never expires. The segment is computed as of the latest visit. Visit dates
    are kept in the state store, which is seeded by streaming the history once, so a batch updates only its own visitors.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history_df: DataFrame,
        rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
    ) -> None:
        super().__init__(spark, output, rules)
        self._history = history_df
        self._table = VersionedTable(
            spark,
            f"{output}/visitors",
            "zuid string, last_visit date, previous_visit date",
            keys=["zuid"],
        )

    def start(
        self, log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        seed_table = VersionedTable(
            self.spark, f"{self.output}/start", "zuid string, last_visit date"
        )
        if not seed_table.in_force():
            seed_table.replace(self._history, "start")
        visits_df = (
            log_to_visit_history(log_df)
            .union(
                self.spark.readStream.schema(seed_table.schema).parquet(
                    seed_table.latest()
                )
            )
            .dropna()
        )
        visit_dates = F.sort_array(F.collect_set("last_visit"), asc=False)
        latest_visits_df = visits_df.groupBy("zuid").agg(
            F.get(visit_dates, 0).alias("last_visit"),
            F.get(visit_dates, 1).alias("previous_visit"),
        )
        return start_micro_batches(
            latest_visits_df, self.process, self.output, trigger_interval, mode="update"
        )

    def process(self, updates_df: DataFrame, batch_id: int) -> None:
        upsert_batch(self._table, updates_df, batch_id)

    def result(self) -> DataFrame:
        segment = recency_segment(
            F.col("previous_visit"), F.col("last_visit"), self.rules.active_days
        )
        return self._table.read().withColumn("user_seg", segment)
