"""Nightly pipeline: validate the log, publish the bounce and dwell reports, and update the visit history."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import groupby
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.cleaning import VALID_STATUS
from footfall.operators.history import get_latest_visits, log_to_visit_history
from footfall.period import ALL_DAYS, Period
from footfall.plans.campaigns.dwell import DWELL_SORT_COLUMNS, build_dwell_report
from footfall.plans.traffic.bounce import bounce_rate_daily
from footfall.plans.traffic.quality import page_view_validation
from footfall.plans.traffic.visitors import HISTORY_MONTHS
from footfall.rules import DEFAULT_TRAFFIC_RULES, TrafficRules
from footfall.sources.partitions import (
    overwrite_partitions,
    overwrite_daily_partitions,
    read_partitions,
)
from footfall.sources.schemas import PAGE_VIEW_STRING_COLUMNS, TABLES
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import (
    Inputs,
    collect_distinct_days,
    get_latest_day,
    read_table,
)
from footfall.sources.versions import VersionedFolder

_logger = logging.getLogger(__name__)

# Label of the initial history version. It sorts before every date label.
_INITIAL_VERSION_LABEL = "0-start"
_SEGMENTS = ("new", "return", "active")
# Long backfills run a month at a time to bound shuffle size and the work lost if a run is interrupted.
_DAYS_PER_STEP = 31

_SCHEMAS = {
    "summary": "dt string, run_date date, views long, rejected long, sessions long, bounces long, "
    "new_uv long, return_uv long, active_uv long, minutes long, history_size long",
    "bounce": "dt string, url string, sess_url_cnt long, bounce long, bounce_rate double",
    "dwell": "dt string, user_seg string, utm_source string, utm_medium string, utm_campaign string, "
    "uv long, total_duration double, avg_duration double",
    "checks/quarantine": ", ".join(
        f"{name} string" for name in PAGE_VIEW_STRING_COLUMNS
    )
    + ", received_at timestamp_ntz, verdict string",
}


def _list_committed_days(spark: SparkSession, output: str) -> list[str]:
    """List the committed history labels. The history commit is a day's last write, so it marks the day as complete."""
    return [
        version.label
        for version in VersionedFolder(spark, f"{output}/history").committed()
    ]


def read_nightly_table(
    spark: SparkSession,
    output: str,
    table: Literal["summary", "bounce", "dwell", "checks/quarantine"],
) -> DataFrame:
    """Read a nightly output table, excluding days left uncommitted by an interrupted run."""
    schema = StructType.fromDDL(_SCHEMAS[table])
    return read_partitions(
        spark, f"{output}/{table}", schema, _list_committed_days(spark, output)
    )


def _split_into_batches(
    days: list[str], committed_days: list[str]
) -> Iterator[list[str]]:
    """Split sorted days into batches that span no committed day, so each can start from one history snapshot."""
    for _, group in groupby(
        days,
        key=lambda day: sum(committed_day < day for committed_day in committed_days),
    ):
        group_days = list(group)
        for start in range(0, len(group_days), _DAYS_PER_STEP):
            yield group_days[start : start + _DAYS_PER_STEP]


def _is_within_retention(day: Column) -> Column:
    return F.col("last_visit") >= F.add_months(day, -HISTORY_MONTHS)


def _get_unexpired_visits(visits: DataFrame, day: str) -> DataFrame:
    return get_latest_visits(visits).where(_is_within_retention(F.lit(day)))


def _read_history_before(history: VersionedFolder, day: str) -> DataFrame:
    """Read the history snapshot of the latest day before ``day``, merged with any older days backfilled since."""
    prior_versions = [version for version in history.committed() if version.label < day]
    latest_version = max(prior_versions, key=lambda version: version.label)
    paths = [
        version.path
        for version in prior_versions
        if version.number >= latest_version.number
    ]
    visits = history.spark.read.schema(TABLES["visit_history"].schema).parquet(*paths)
    return (
        visits
        if len(paths) == 1
        else _get_unexpired_visits(visits, latest_version.label)
    )


def _build_history_by_day(
    before: DataFrame, visits: DataFrame, days: list[str]
) -> DataFrame:
    """Build the start-of-day history for each day's visitors. ``before`` is the snapshot preceding the first day."""
    if len(days) == 1:
        return before
    daily_visits = visits.withColumn("dt", F.col("last_visit").cast("string"))
    # Snapshot rows have a null ``dt``, so they sort first.
    prior_visits_window = (
        Window.partitionBy("zuid")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_day = F.map_from_arrays(F.lit(days[1:]), F.lit(days[:-1]))[F.col("dt")]
    return (
        before.unionByName(daily_visits, allowMissingColumns=True)
        .withColumn("last_visit", F.max("last_visit").over(prior_visits_window))
        .where((F.col("dt") == days[0]) | _is_within_retention(previous_day))
    )


def _sum_daily_metrics(
    days: list[str], metric_sources: list[tuple[DataFrame, dict[str, Column]]]
) -> dict[str, dict[str, int]]:
    """Sum each metric by day over its source DataFrame."""
    totals = {
        day: {name: 0 for _, metrics in metric_sources for name in metrics}
        for day in days
    }
    for table, metrics in metric_sources:
        sums = (
            F.sum(column.cast("long")).alias(name) for name, column in metrics.items()
        )
        for row in (
            table.where(F.col("dt").isin(days)).groupBy("dt").agg(*sums).collect()
        ):
            totals[row.dt] |= {name: row[name] or 0 for name in metrics}
    return totals


def _publish_reports(
    raw_views: DataFrame,
    last_visits: DataFrame,
    days: list[str],
    output: str,
    rules: TrafficRules,
) -> dict[str, dict[str, int]]:
    """Write the validation, bounce and dwell reports for one batch of days, and return the daily totals."""
    spark = raw_views.sparkSession
    inputs = Inputs(page_views=raw_views)
    first_day = date.fromisoformat(days[0])
    last_day = date.fromisoformat(days[-1])
    # An explicit period saves each report a scan for the days to overwrite, but its filter requires four-digit years.
    period = Period(first_day, last_day) if first_day.year >= 1000 else ALL_DAYS
    validation_report = page_view_validation(
        spark, inputs, f"{output}/checks", period=period, rules=rules
    )
    bounce_report = bounce_rate_daily(
        spark, inputs, f"{output}/bounce", period=period, rules=rules
    )
    dwell_report = build_dwell_report(
        raw_views, last_visits, rules, task_factor=len(days)
    )
    stored_dwell_report = overwrite_daily_partitions(
        dwell_report, f"{output}/dwell", period, raw_views, DWELL_SORT_COLUMNS
    )

    rejected_views = F.when(F.col("verdict") != VALID_STATUS, F.col("views"))
    visitors_by_segment = {
        f"{segment}_uv": F.when(F.col("user_seg") == segment, F.col("uv"))
        for segment in _SEGMENTS
    }
    metric_sources = [
        (validation_report, {"views": F.col("views"), "rejected": rejected_views}),
        (
            bounce_report,
            {"sessions": F.col("sess_url_cnt"), "bounces": F.col("bounce")},
        ),
        (
            stored_dwell_report,
            {**visitors_by_segment, "minutes": F.col("total_duration")},
        ),
    ]
    return _sum_daily_metrics(days, metric_sources)


def run_traffic_night(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    run_date: date | None = None,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Process every uncommitted day before ``run_date`` (default: today) and return a summary of all committed days.

    Under ``output``, ``checks``, ``bounce``, ``dwell`` and ``summary`` are partitioned by day, and ``history`` has one
    version per day. Days are committed in order, and each dwell report uses the history as of the start of its day.
    Runs are idempotent and resume after an interruption. ``read_nightly_table`` returns committed days only.

    Missed days are processed in batches so that a backfill does not scan the log once per day. The history is updated
    from an intermediate table of daily visitors, materialized under ``spark.checkpoint.dir``.
    """
    output = resolve_output_folder(spark, output)
    run_date = run_date or date.today()
    history = VersionedFolder(spark, f"{output}/history")
    if not history.has_applied(_INITIAL_VERSION_LABEL):
        with history.writing(_INITIAL_VERSION_LABEL) as folder:
            get_latest_visits(read_table(spark, inputs, "visit_history")).write.parquet(
                folder
            )

    raw_views = read_table(
        spark,
        inputs,
        "page_views",
        Period(end=run_date - timedelta(days=1)),
        strict=True,
    )
    committed_days = _list_committed_days(spark, output)
    visitor_days = materialize(
        raw_views.where(~F.col("dt").isin(committed_days))
        .select("zuid", "dt")
        .distinct(),
        "dt",
    )
    pending_days = collect_distinct_days(visitor_days)
    pending_views = raw_views.where(F.col("dt").isin(pending_days))

    for batch in _split_into_batches(pending_days, committed_days):
        in_batch = F.col("dt").isin(batch)
        previous_history = _read_history_before(history, batch[0])
        last_visits = _build_history_by_day(
            previous_history, log_to_visit_history(visitor_days.where(in_batch)), batch
        )
        totals = _publish_reports(
            pending_views.where(in_batch), last_visits, batch, output, rules
        )
        for day in batch:
            with history.writing(day) as folder:
                visits = log_to_visit_history(visitor_days.where(F.col("dt") == day))
                _get_unexpired_visits(
                    previous_history.union(visits), day
                ).write.parquet(folder)
                updated_history = spark.read.schema(previous_history.schema).parquet(
                    folder
                )
                summary = updated_history.select(
                    F.lit(day).alias("dt"),
                    *(
                        F.lit(total).cast("long").alias(name)
                        for name, total in totals[day].items()
                    ),
                    F.count("*").alias("history_size"),
                    F.lit(run_date).alias("run_date"),
                )
                overwrite_partitions(summary, f"{output}/summary", "dt")
            _logger.info("Finished %s", day)
            previous_history = updated_history
    return read_nightly_table(spark, output, "summary")


def nightly_traffic_run(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    rules: TrafficRules = DEFAULT_TRAFFIC_RULES,
) -> DataFrame:
    """Bootstrap the nightly pipeline from an existing log: backfill earlier days, then run the latest day."""
    output = resolve_output_folder(spark, output)
    latest_day = get_latest_day(read_table(spark, inputs, "page_views"))
    for run_date in (latest_day, latest_day + timedelta(days=1)) if latest_day else ():
        run_traffic_night(spark, inputs, output, run_date=run_date, rules=rules)
    return read_nightly_table(spark, output, "summary")
