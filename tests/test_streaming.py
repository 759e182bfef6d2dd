"""Tests that streaming jobs match the nightly batch output regardless of batch boundaries, restarts or replays."""

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall import Inputs
from footfall.operators.cleaning import CLEAN_COLUMNS, clean_views
from footfall.operators.signals import ActivityLogs
from footfall.plans.campaigns.dwell import campaign_dwell_daily
from footfall.plans.interests.signals import interest_signals, read_catalogs
from footfall.plans.traffic.bounce import bounce_rate_daily
from footfall.plans.traffic.sessions import session_summaries
from footfall.rules import FRONT_PAGE, NEWS
from footfall.sources.schemas import PAGE_VIEW_STRING_COLUMNS
from footfall.sources.tables import read_table
from footfall.streaming import runtime
from footfall.streaming.interests import LiveInterestSignals
from footfall.streaming.page_views import LiveSessions, LiveVisitHistory, PageViewIngest
from footfall.streaming.reports import (
    LiveBounceRate,
    LiveCampaignDwell,
    LiveSiteTraffic,
)
from tests.compare import assert_same_rows, physical_plan, collect_tuples
from tests.faults import Stopped, stopped_at
from tests.rows import DAY, make_arrow_table, make_df, read_rows, view


def create_batched_stream(
    spark, folder: Path, table: str, rows: list[dict], batches: int = 3
):
    """Split the rows evenly across Parquet files and return a stream that reads one file per micro-batch."""
    folder.mkdir(parents=True)
    for batch_id in range(batches):
        batch_rows = rows[
            len(rows) * batch_id // batches : len(rows) * (batch_id + 1) // batches
        ]
        pq.write_table(
            make_arrow_table(table, batch_rows), folder / f"{batch_id}.parquet"
        )
        os.utime(folder / f"{batch_id}.parquet", (1_000 + batch_id, 1_000 + batch_id))
    return runtime.read_stream(spark, str(folder), table, files_per_batch=1)


def run_with_crash_and_restart(job_factory, source):
    """Crash a job after it writes its second batch but before Spark commits it, then restart and return the result."""
    job = job_factory()
    original_process = job.process

    def process_then_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise Stopped

    job.process = process_then_crash
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.start(source).awaitTermination()
    job_factory().start(source).awaitTermination()
    return job_factory().result()


def count_totals_per_batch(job, source) -> list[int]:
    """Run a job and return the number of non-null totals its stateful operator emits in each micro-batch."""
    counts, original_process = [], job.process

    def count_then_process(batch_df, batch_id):
        counts.append(batch_df.persist().where(F.col("total").isNotNull()).count())
        original_process(batch_df, batch_id)

    job.process = count_then_process
    job.start(source).awaitTermination()
    return counts


def is_in_time(row: dict) -> bool:
    return row["received_at"] < datetime.fromisoformat(row["dt"]) + timedelta(hours=48)


@pytest.fixture(scope="module")
def log(awkward_tables) -> list[dict]:
    """Return the edge-case page views in random order, so every micro-batch updates every date partition."""
    return read_rows(awkward_tables, "page_views")


@pytest.fixture
def in_time(spark, awkward_tables, log) -> Inputs:
    return Inputs(
        awkward_tables,
        page_views=make_df(spark, "page_views", list(filter(is_in_time, log))),
    )


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    # A tiny bitmap forces false positives when finding affected visitors, which must not change the result.
    monkeypatch.setattr("footfall.operators.rows._BITMAP_WORDS", 8)

    def run_streaming_job(job_class, rows, *lookups):
        source = create_batched_stream(spark, tmp_path / "landing", "page_views", rows)
        return run_with_crash_and_restart(
            lambda: job_class(spark, str(tmp_path), *lookups), source
        )

    return run_streaming_job


def test_ingest_matches_batch(spark, follow, log, tmp_path):
    result = follow(PageViewIngest, sorted(log, key=lambda row: row["received_at"]))
    deduplicated_df = (
        make_df(spark, "page_views", log)
        .groupBy(*PAGE_VIEW_STRING_COLUMNS)
        .agg(F.min("received_at").alias("first_received"))
    )
    assert_same_rows(
        result, clean_views(deduplicated_df).select(*CLEAN_COLUMNS, "first_received")
    )
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count()
        == deduplicated_df.count() - result.count()
        > 0
    )


def test_ingest_shuffles_views_once_and_joins_only_duplicate_counts(
    spark, tmp_path, monkeypatch, spark_setting
):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_counts = []
    original_append = runtime.Journal.append

    def count_shuffles_then_append(journal, df, batch_id):
        shuffle_counts.append(physical_plan(df).count("Exchange hashpartitioning"))
        original_append(journal, df, batch_id)

    monkeypatch.setattr(runtime.Journal, "append", count_shuffles_then_append)
    source = create_batched_stream(
        spark,
        tmp_path / "landing",
        "page_views",
        [view(zuid, "10:00:00") for zuid in "aabc"],
        batches=1,
    )
    assert count_totals_per_batch(PageViewIngest(spark, str(tmp_path)), source) == [1]
    assert shuffle_counts == [2, 2]


def test_ingest_distinguishes_nulls_and_deduplicates_within_and_across_batches(
    spark, follow, tmp_path
):
    edge_cases = [
        view("a", "", access_time=None),
        view("a", "", raw_json=None),
        view(None, ""),
        view("", "", prop_url=None),
    ]
    first_ts, middle_ts, last_ts = (
        datetime.fromisoformat(f"{DAY} {hour}:00:00") for hour in (10, 11, 12)
    )
    arrivals = [
        (edge_cases[0], first_ts),
        (edge_cases[0], middle_ts),
        (edge_cases[2], first_ts),
        (edge_cases[0], middle_ts),
        (edge_cases[1], last_ts),
        (edge_cases[1], middle_ts),
    ]
    arrivals += [
        (edge_cases[2], last_ts),
        (edge_cases[2], last_ts),
        (edge_cases[3], last_ts),
    ]
    result = follow(
        PageViewIngest,
        [row | {"received_at": received_at} for row, received_at in arrivals],
    )
    assert collect_tuples(result.select("zuid", "view_time", "first_received")) == [
        ("a", None, first_ts),
        ("a", None, middle_ts),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "zuid", "verdict", "first_received"
    )
    assert collect_tuples(quarantine) == [
        ("", "no_host", last_ts),
        (None, "anonymous", first_ts),
    ]


def test_sessions_match_batch(spark, follow, log, in_time, tmp_path):
    result = follow(LiveSessions, log)
    assert_same_rows(result, session_summaries(spark, in_time).select(result.columns))
    late_df = read_table(
        spark,
        Inputs(page_views=spark.read.parquet(str(tmp_path / "too_late"))),
        "page_views",
    )
    assert_same_rows(
        late_df,
        make_df(spark, "page_views", [row for row in log if not is_in_time(row)]),
    )


def test_batch_writes_only_changed_sessions_and_compacts_closed_day(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    partition_dir = tmp_path / "sessions" / f"dt={DAY}"
    initial_views = [
        view(str(n), time_of_day)
        for n in range(500)
        for time_of_day in ("10:00:00", "11:00:00")
    ]
    job.process(make_df(spark, "page_views", initial_views), 0)
    initial_files = set(partition_dir.rglob("part-*"))
    job.process(make_df(spark, "page_views", [view("7", "10:30:00")]), 1)
    assert [
        pq.read_table(file).num_rows
        for file in set(partition_dir.rglob("part-*")) ^ initial_files
    ] == [1]
    assert job.result().count() == 999

    closing_batch = make_df(
        spark,
        "page_views",
        [view("8", "10:30:00"), view("a", "00:00:00", dt="2023-06-22")],
    )
    with stopped_at(runtime, "_rewrite", call=2):
        job.process(closing_batch, 2)
    for _ in range(2):
        job.process(closing_batch, 2)
    (batch_dir,) = partition_dir.glob("batch=*")
    assert spark.read.parquet(str(batch_dir)).agg(
        F.count("*"), F.sum("views")
    ).first() == (998, 1_002)
    assert job.result().count() == 999


def test_interrupted_compaction_does_not_lose_sessions(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    for batch_id, time_of_day in enumerate(["10:00:00", "10:10:00"]):
        job.process(make_df(spark, "page_views", [view("a", time_of_day)]), batch_id)
    with stopped_at(runtime, "_rewrite", call=2):
        job.settle()
    # Simulate an overwrite that failed after clearing the date partition.
    spark.range(0).write.mode("overwrite").parquet(
        str(tmp_path / "sessions" / f"dt={DAY}")
    )
    job.settle()
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "sessions")).select("zuid", "views")
    ) == [("a", 2)]


def test_bounce_rate_matches_batch(spark, follow, log, in_time):
    assert_same_rows(follow(LiveBounceRate, log), bounce_rate_daily(spark, in_time))


def test_campaign_dwell_matches_batch(spark, follow, log, in_time):
    result = follow(LiveCampaignDwell, log, read_table(spark, in_time, "visit_history"))
    assert_same_rows(result, campaign_dwell_daily(spark, in_time))


def test_site_traffic_matches_reference(spark, follow, log, in_time):
    visitors_by_window = defaultdict(list)
    for view_time, site, zuid in collect_tuples(
        clean_views(read_table(spark, in_time, "page_views"))
        .select("view_time", "site", "zuid")
        .dropna()
    ):
        for minutes in (0, 10, 20):
            visitors_by_window[
                view_time.replace(minute=view_time.minute // 10 * 10, second=0)
                - timedelta(minutes=minutes),
                site,
            ].append(zuid)
    expected = sorted(
        (*window, len(zuids), len(set(zuids)))
        for window, zuids in visitors_by_window.items()
    )
    assert collect_tuples(follow(LiveSiteTraffic, log)) == expected


def test_site_traffic_merges_totals_and_counts_views_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    job = LiveSiteTraffic(spark, str(tmp_path))
    plans = []
    monkeypatch.setattr(
        job, "add", lambda changes, days, batch_id: plans.append(physical_plan(changes))
    )
    source = create_batched_stream(
        spark,
        tmp_path / "landing",
        "page_views",
        [view(zuid, "10:00:00") for zuid in "aabc"],
        batches=1,
    )
    assert count_totals_per_batch(job, source) == [3]
    assert (
        "Join" not in plans[0] and plans[0].count("Exchange hashpartitioning(zuid") == 1
    )


def test_site_traffic_counts_duplicates_and_excludes_invalid_and_late_rows(
    spark, tmp_path
):
    later_view = view("a", "10:00:00", dt="2023-06-22")
    rows = [
        view("a", "10:00:00"),
        view("", "10:00:00"),
        view(None, "10:00:00"),
        later_view,
    ]
    rows += [
        view("a", "10:01:00"),
        view("out of order", "10:01:00"),
        later_view | {"access_time": None},
        later_view,
    ]
    rows += [
        later_view | {"zuid": "b"},
        later_view | {"zuid": "b"},
        later_view | {"zuid": "c"},
        later_view | {"prop_url": None},
    ]
    source = create_batched_stream(spark, tmp_path / "landing", "page_views", rows)
    result = run_with_crash_and_restart(
        lambda: LiveSiteTraffic(spark, str(tmp_path), in_order=True), source
    )
    assert [row[2:] for row in collect_tuples(result)] == [(2, 2)] * 3 + [(5, 3)] * 3
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "too_late")).select("zuid")
    ) == [("a",), ("out of order",)]


def test_visit_history_matches_reference(spark, follow, log, awkward_tables):
    days_by_visitor = defaultdict(set)
    for row in log + read_rows(awkward_tables, "visit_history"):
        day = date.fromisoformat(row["dt"]) if "dt" in row else row["last_visit"]
        if row["zuid"] is not None and day is not None:
            days_by_visitor[row["zuid"]].add(day)
    expected = []
    for zuid in sorted(days_by_visitor):
        last_visit, previous_visit, *_ = [
            *sorted(days_by_visitor[zuid], reverse=True),
            None,
        ]
        segment = (
            "new"
            if previous_visit is None
            else "return" if (last_visit - previous_visit).days > 30 else "active"
        )
        expected.append((zuid, last_visit, previous_visit, segment))
    assert (
        collect_tuples(
            follow(
                LiveVisitHistory,
                log,
                read_table(spark, awkward_tables, "visit_history"),
            )
        )
        == expected
    )


def test_interest_signals_match_batch(spark, awkward_tables, tmp_path):
    streams = []
    for table, batches in zip(ActivityLogs._fields, (3, 2, 3)):
        rows = read_rows(awkward_tables, table)
        streams.append(
            create_batched_stream(
                spark,
                tmp_path / table,
                table,
                random.Random(1).sample(rows, len(rows)),
                batches,
            )
        )
    catalogs = read_catalogs(spark, awkward_tables)
    result = run_with_crash_and_restart(
        lambda: LiveInterestSignals(spark, str(tmp_path), catalogs),
        ActivityLogs(*streams),
    )
    assert_same_rows(result, interest_signals(spark, awkward_tables))


def test_late_view_merges_two_bounce_sessions_despite_interrupted_publish(
    spark, tmp_path
):
    job = LiveBounceRate(spark, str(tmp_path))
    job.process(
        make_df(
            spark, "page_views", [view("a", "10:00:00"), view("a", "11:00:00", "news")]
        ),
        0,
    )
    assert collect_tuples(job.result()) == [
        (DAY, NEWS, 1, 1, 100.0),
        (DAY, FRONT_PAGE, 1, 1, 100.0),
    ]

    late_batch = make_df(spark, "page_views", [view("a", "10:30:00")])
    with stopped_at(runtime, "replace_partitions"):
        job.process(late_batch, 1)
    job.process(late_batch, 1)
    job.process(make_df(spark, "page_views", []), 2)
    assert collect_tuples(job.result()) == [(DAY, FRONT_PAGE, 1, 0, 0.0)]


def test_in_order_mode_drops_journal_and_rejects_rows_for_closed_day(spark, tmp_path):
    job = LiveBounceRate(spark, str(tmp_path), in_order=True)
    job.process(make_df(spark, "page_views", [view("a", "10:00:00")]), 0)
    closing_batch = make_df(
        spark,
        "page_views",
        [view("a", "10:10:00"), view("b", "00:00:00", dt="2023-06-22")],
    )
    for _ in range(2):
        job.process(closing_batch, 1)
    job.process(make_df(spark, "page_views", [view("out of order", "10:20:00")]), 2)

    assert collect_tuples(job.result()) == [
        (DAY, FRONT_PAGE, 1, 0, 0.0),
        ("2023-06-22", FRONT_PAGE, 1, 1, 100.0),
    ]
    assert [batch_dir.parent.name for batch_dir in tmp_path.glob("journal/dt=*/*")] == [
        "dt=2023-06-22"
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "too_late")).select("zuid")
    ) == [("out of order",)]


def test_site_traffic_evicts_visitor_state_only_after_day_closes(spark, tmp_path):
    just_before_cutoff = datetime.fromisoformat(DAY) + timedelta(hours=48, seconds=-1)
    rows = [
        view("a", time_of_day) | {"received_at": just_before_cutoff}
        for time_of_day in ("10:00:00", "10:01:00", "10:02:00")
    ]
    source = create_batched_stream(
        spark,
        tmp_path / "landing",
        "page_views",
        [*rows, view("a", "10:00:00", dt="2023-06-22")],
        batches=4,
    )
    job = LiveSiteTraffic(spark, str(tmp_path), in_order=True)
    query = job.start(source)
    query.awaitTermination()

    assert [row[2:] for row in collect_tuples(job.result())] == [(3, 1)] * 3 + [
        (1, 1)
    ] * 3
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [3, 3, 3, 6, 3]


def test_late_campaign_touch_can_remove_all_results_for_a_day(spark, tmp_path):
    job = LiveCampaignDwell(spark, str(tmp_path), make_df(spark, "visit_history", []))
    job.process(
        make_df(
            spark,
            "page_views",
            [view("a", "10:00:00", tags="s/m/first"), view("a", "10:05:00")],
        ),
        0,
    )
    assert collect_tuples(job.result()) == [
        (DAY, "new", "s", "m", "first", 1, 5.0, 5.0)
    ]
    job.process(
        make_df(spark, "page_views", [view("a", "10:05:00", tags="s/m/second")]), 1
    )
    assert collect_tuples(job.result()) == []
