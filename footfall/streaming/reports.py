"""Streaming versions of the reports whose metrics are additive across visitors."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import SECONDS_PER_DAY, arrived_after, epoch_day
from footfall.functions.urls import UTM_TAGS
from footfall.operators import attribution
from footfall.operators.cleaning import (
    get_campaign_views,
    clean_views,
    filter_timed_views,
)
from footfall.operators.history import get_latest_visits, with_segment
from footfall.operators.rows import approx_semi_join
from footfall.operators.visits import (
    VISITOR_DAY_KEYS,
    count_bounces,
    build_landing_spans,
    with_bounce_rate,
)
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources import files
from footfall.sources.tables import collect_distinct_days
from footfall.streaming.page_views import (
    ALLOWED_LATENESS_HOURS,
    PageViewJob,
    get_last_closed_day,
)
from footfall.streaming.runtime import (
    DailyTable,
    Journal,
    rows_and_totals,
    start_micro_batches,
    union_with_totals,
)


class LiveReport(PageViewJob):
    """Base class for reports in ``<output>/report`` that each micro-batch updates incrementally.

    ``in_order`` declares that the log is read in ``received_at`` order. Closed days then cannot change, so the job
    evicts their visitor state. Out-of-order rows for an evicted day are written to ``<output>/too_late``.
    Without ``in_order``, the log may be read in any order and state is never evicted.
    """

    schema: str
    keys: tuple[str, ...]
    figures: tuple[str, ...]
    """Additive metric columns. A row is dropped when its first metric falls to 0."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
        *,
        in_order: bool = False,
    ) -> None:
        super().__init__(spark, output, rules)
        self.in_order = in_order
        self._table = DailyTable(spark, f"{output}/report", self.schema)

    def finish(self, totals_df: DataFrame) -> DataFrame:
        """Add the columns derived from the additive metrics."""
        return totals_df

    def add(self, deltas_df: DataFrame, days: Collection[str], batch_id: int) -> None:
        """Apply a batch's metric deltas to the stored report. ``days`` lists the affected partitions."""

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.select(*self.keys, *self.figures).unionByName(
                deltas_df
            )
            totals_df = combined_df.groupBy(*self.keys).agg(
                *(F.sum(name).alias(name) for name in self.figures)
            )
            return self.finish(totals_df.where(F.col(self.figures[0]) > 0))

        self._table.update(days, apply_deltas, batch_id)

    def _forgotten_before(self, batch_id: int) -> str:
        """Return the latest day closed by an earlier batch, or "". The result is stable across batch replays."""
        markers = (
            name.split("_")
            for name in files.list_folder(self.spark, f"{self.output}/closed")
        )
        return max(
            (
                day
                for day, closing_batch_id in markers
                if int(closing_batch_id) < batch_id
            ),
            default="",
        )

    def is_too_late(self, batch_id: int) -> Column:
        return super().is_too_late(batch_id) | (
            F.col("dt") <= self._forgotten_before(batch_id)
        )

    def close_days(self, log_df: DataFrame, batch_id: int) -> str:
        """Write a marker if this batch closes a new day. Return the latest day eligible for eviction, or ""."""
        previous_closed_day = self._forgotten_before(batch_id)
        if (
            self.in_order
            and (closed_day := get_last_closed_day(log_df) or "") > previous_closed_day
        ):
            files.touch(self.spark, f"{self.output}/closed/{closed_day}_{batch_id}")
            return closed_day
        return previous_closed_day

    def result(self) -> DataFrame:
        return self._table.read()


class JournalledReport(LiveReport):
    """Base class for reports where late views cause retractions, which Spark's streaming aggregates cannot express.

    Each batch is pre-aggregated and appended to a journal. The previous contribution of the batch's visitors is then
    retracted from the report and their current contribution is added. Other visitors in the journal are not shuffled.
    When a day is evicted, the journal files that the current run wrote for it are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
        *,
        in_order: bool = False,
    ) -> None:
        super().__init__(spark, output, rules, in_order=in_order)
        self._journal = Journal(spark, f"{output}/journal")
        self._own_files: dict[tuple[str, int], list[str]] = {}

    @abstractmethod
    def fold(self, log_df: DataFrame) -> DataFrame:
        """Reduce raw rows to partial aggregates per visitor and day that can be unioned across batches."""

    @abstractmethod
    def count(self, partials_df: DataFrame) -> DataFrame:
        """Compute the report keys and metrics from partial aggregates."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partials_df = self.fold(self.admit(batch_df, batch_id))
        self._journal.append(partials_df, batch_id)
        paths_by_day = self._journal.written_by(batch_id)
        self._own_files |= {
            (day, batch_id): paths for day, paths in paths_by_day.items()
        }

        journal_df = self._journal.read(partials_df.schema, paths_by_day)
        affected_df = approx_semi_join(
            journal_df, journal_df.where(F.col("batch") == batch_id), VISITOR_DAY_KEYS
        )
        retractions_df = self.count(affected_df.where(F.col("batch") < batch_id))
        deltas_df = self.count(affected_df).unionByName(
            retractions_df.withColumns({name: -F.col(name) for name in self.figures})
        )
        affected_df.persist()
        try:
            self.add(deltas_df, list(paths_by_day), batch_id)
        finally:
            affected_df.unpersist()

        eviction_cutoff = self.close_days(batch_df, batch_id)
        for day, writer_batch_id in list(self._own_files):
            if day <= eviction_cutoff:
                files.delete_files(
                    self.spark, self._own_files.pop((day, writer_batch_id))
                )


class LiveBounceRate(JournalledReport):
    """Daily bounce report, including open days. A later view can undo a bounce, merge sessions or change a landing page."""

    schema = (
        "dt string, url string, sess_url_cnt bigint, bounce bigint, bounce_rate double"
    )
    keys = ("dt", "url")
    figures = ("sess_url_cnt", "bounce")

    def fold(self, log_df: DataFrame) -> DataFrame:
        return build_landing_spans(clean_views(log_df, self.rules), self.rules)

    def count(self, partials_df: DataFrame) -> DataFrame:
        return count_bounces(partials_df, self.rules)

    def finish(self, totals_df: DataFrame) -> DataFrame:
        return with_bounce_rate(totals_df)


class LiveCampaignDwell(JournalledReport):
    """Daily dwell report using a static visit history. A late campaign touch reattributes the views that follow it."""

    schema = (
        "dt string, user_seg string, utm_source string, utm_medium string, utm_campaign string, "
        "uv bigint, total_duration double, avg_duration double"
    )
    keys = ("dt", "user_seg", *UTM_TAGS)
    figures = ("uv", "total_duration")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history_df: DataFrame,
        rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
        *,
        in_order: bool = False,
    ) -> None:
        super().__init__(spark, output, rules, in_order=in_order)
        self._history = history_df

    def fold(self, log_df: DataFrame) -> DataFrame:
        return attribution.aggregate_views_by_minute(
            filter_timed_views(get_campaign_views(log_df, self.rules))
        )

    def count(self, partials_df: DataFrame) -> DataFrame:
        user_dwell_df = attribution.dwell_per_user(
            attribution.attribute_last_touch(partials_df), self.rules.timeout_s
        )
        latest_visits_df = get_latest_visits(
            approx_semi_join(self._history, partials_df, ["zuid"])
        )
        return attribution.dwell_per_campaign(
            with_segment(user_dwell_df, latest_visits_df, self.rules)
        )

    def finish(self, totals_df: DataFrame) -> DataFrame:
        return attribution.with_average_duration(totals_df)


def _watermark_timestamp(time_col: str, offset_hours: int) -> Column:
    """Build the zoned timestamp a watermark requires: start of day plus an offset, independent of the session time zone."""
    return F.timestamp_seconds(
        epoch_day(time_col).cast("long") * SECONDS_PER_DAY + offset_hours * 3600
    )


class LiveSiteTraffic(LiveReport):
    """Views and exact distinct visitors per site in 30-minute windows that slide every 10 minutes.

    Windows are partitioned by start date, even when they span midnight. The state store counts each visitor's
    views per window and site, so a batch updates only its own visitors.

    With ``in_order``, a window's state expires when its end date closes. This relies on Spark's default ``min``
    policy for multiple watermarks, under which the arrival watermark holds back the closing-time watermark.
    """

    schema = "dt string, window_start timestamp_ntz, site string, views bigint, visitors bigint"
    keys = ("dt", "window_start", "site")
    figures = ("views", "visitors")

    _VISITOR = ("zuid", "site", "window_start")

    def _views_in_windows(self, log_df: DataFrame) -> DataFrame:
        sliding_window = F.window("view_time", "30 minutes", "10 minutes")
        views_df = filter_timed_views(clean_views(log_df, self.rules)).select(
            "zuid", "site", sliding_window
        )
        closes_at = _watermark_timestamp("window.end", ALLOWED_LATENESS_HOURS).alias(
            "closes_at"
        )
        return views_df.select(
            "zuid", "site", F.col("window.start").alias("window_start"), closes_at
        )

    def _views_per_visitor(self, log_df: DataFrame, count_col: str) -> DataFrame:
        views_df = self._views_in_windows(log_df)
        if self.in_order:
            views_df = views_df.withWatermark("closes_at", "0 seconds")
        return (
            views_df.groupBy(*self._VISITOR, "closes_at")
            .agg(F.count("*").alias(count_col))
            .drop("closes_at")
        )

    def _changes(self, log_df: DataFrame, repeat_counts_df: DataFrame) -> DataFrame:
        """Compute view and visitor deltas. A visitor is new to a window if their batch count equals their running total."""
        views_df = self._views_in_windows(log_df).select(
            *self._VISITOR, F.lit(1).alias("view")
        )
        # The union lets a single shuffle both count the views and match them to their running totals.
        visitors_df = (
            views_df.unionByName(repeat_counts_df, allowMissingColumns=True)
            .groupBy(*self._VISITOR)
            .agg(
                F.count("view").alias("views"),
                F.max("views_so_far").alias("views_so_far"),
            )
            .where(F.col("views") > 0)
        )
        is_new = F.col("views") == F.coalesce("views_so_far", F.lit(1))
        return visitors_df.groupBy(
            F.to_date("window_start").cast("string").alias("dt"), "window_start", "site"
        ).agg(F.sum("views").alias("views"), F.count_if(is_new).alias("visitors"))

    def start(
        self, log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        totals_df = self._views_per_visitor(
            log_df.where(~arrived_after(ALLOWED_LATENESS_HOURS)), "views_so_far"
        )
        # A missing total defaults to 1, so a batch only needs totals greater than 1.
        repeat_counts_df = totals_df.where(F.col("views_so_far") > 1)
        if self.in_order:
            arrivals_df = log_df.withColumn(
                "arrived_on", _watermark_timestamp("received_at", 0)
            )
            log_df = arrivals_df.withWatermark("arrived_on", "0 seconds").drop(
                "arrived_on"
            )
        return start_micro_batches(
            union_with_totals(log_df, repeat_counts_df),
            self.process,
            self.output,
            trigger_interval,
            mode="update",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with rows_and_totals(batch_df) as (log_df, repeat_counts_df):
            deltas_df = self._changes(
                self.admit(log_df, batch_id), repeat_counts_df
            ).persist()
            try:
                self.add(deltas_df, collect_distinct_days(deltas_df), batch_id)
            finally:
                deltas_df.unpersist()
            self.close_days(log_df, batch_id)

    def result(self) -> DataFrame:
        return super().result().drop("dt")
