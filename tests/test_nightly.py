"""Tests for the nightly traffic pipeline and traffic anomaly detection."""

import math
from datetime import date

import pytest

from footfall import Inputs, Period
from footfall.plans.traffic import nightly
from footfall.plans.traffic.anomalies import site_traffic_anomalies
from footfall.rules import FRONT_PAGE, NEWS
from tests.compare import assert_same_rows, with_read_counter, collect_tuples
from tests.faults import stopped_at
from tests.rows import make_df, make_inputs, view

# Visitor "old" is still in the history after the first nightly run, and has expired after the second.
HISTORY = [
    {"zuid": "old", "last_visit": date(2022, 12, 19)},
    {"zuid": "back", "last_visit": date(2023, 1, 1)},
]
EXPECTED_DAILY_METRICS = [
    ("2023-06-19", 5, 1, 2, 0, 1, 1, 0, 4, 3),
    ("2023-06-20", 3, 0, 2, 1, 0, 0, 1, 2, 3),
    ("2023-06-21", 2, 0, 1, 0, 1, 0, 0, 2, 4),
]


def make_session_views(zuid: str, day: int) -> list[dict]:
    return [
        view(zuid, time_of_day, dt=f"2023-06-{day}", tags="s/m/c")
        for time_of_day in ("10:00:00", "10:02:00")
    ]


PAGE_VIEWS = [
    *make_session_views("a", 19),
    *make_session_views("back", 19),
    view(None, "", dt="2023-06-19"),
]
PAGE_VIEWS += [
    *make_session_views("a", 20),
    view("b", "12:00:00"),
    *make_session_views("old", 21),
]


def test_daily_metrics_use_prior_visit_history(spark):
    summary_df = nightly.nightly_traffic_run(
        spark, make_inputs(spark, page_views=PAGE_VIEWS, visit_history=HISTORY)
    )
    assert collect_tuples(summary_df.drop("run_date")) == EXPECTED_DAILY_METRICS
    assert [
        run_date.day
        for _, run_date in collect_tuples(summary_df.select("dt", "run_date"))
    ] == [21, 21, 22]


def test_interrupted_run_hides_partial_output_and_rerun_is_idempotent(spark, tmp_path):
    inputs = make_inputs(spark, page_views=PAGE_VIEWS, visit_history=HISTORY)
    output_path = str(tmp_path)
    with stopped_at(nightly, "overwrite_partitions", call=2):
        nightly.run_traffic_night(spark, inputs, output_path)
    for table in ("summary", "bounce", "dwell", "checks/quarantine"):
        assert collect_tuples(
            nightly.read_nightly_table(spark, output_path, table)
            .select("dt")
            .distinct()
        ) == [("2023-06-19",)]

    assert (
        collect_tuples(
            nightly.run_traffic_night(spark, inputs, output_path).drop("run_date")
        )
        == EXPECTED_DAILY_METRICS
    )
    paths_before_rerun = set(tmp_path.rglob("*"))
    nightly.run_traffic_night(spark, inputs, output_path)
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_late_arriving_day_ignores_future_visits_and_updates_history(spark, tmp_path):
    for page_views in (
        make_session_views("a", 20),
        [
            *make_session_views("a", 19),
            *make_session_views("b", 19),
            *make_session_views("a", 21),
            *make_session_views("b", 21),
        ],
    ):
        summary_df = nightly.run_traffic_night(
            spark, make_inputs(spark, page_views=page_views), str(tmp_path)
        )
    assert [
        row[1:]
        for row in collect_tuples(summary_df.select("dt", "new_uv", "active_uv"))
    ] == [(2, 0), (1, 0), (0, 2)]


def test_backfill_scan_count_matches_single_day_run(spark, tmp_path):
    page_views = [*PAGE_VIEWS, *make_session_views("a", 22)]
    for run_day in (22, 23):
        views_df, rows_read = with_read_counter(
            make_df(spark, "page_views", page_views)
        )
        inputs = Inputs(
            page_views=views_df, visit_history=make_df(spark, "visit_history", HISTORY)
        )
        nightly.run_traffic_night(
            spark, inputs, str(tmp_path), run_date=date(2023, 6, run_day)
        )
        assert rows_read.value == 5 * len(page_views)


def test_misdated_row_affects_only_its_own_partition(spark):
    page_views = [
        view(None, "10:00:00") | {"dt": "0999-01-01"},
        *make_session_views("a", 20),
    ]
    summary_df = nightly.run_traffic_night(
        spark, make_inputs(spark, page_views=page_views)
    )
    assert collect_tuples(summary_df.select("dt", "views", "new_uv")) == [
        ("0999-01-01", 1, 0),
        ("2023-06-20", 2, 1),
    ]


def test_multi_day_batch_output_matches_single_day_batches(
    spark, tmp_path, monkeypatch
):
    # Visitor "stale" counts on the first day only, and "gap" expires between two of their own visits.
    last_visits = [
        ("stale", date(2020, 1, 1)),
        ("ahead", date(2024, 1, 1)),
        ("undated", None),
        (None, date(2022, 11, 1)),
    ]
    last_visits += [
        ("twice", date(2022, 1, 1)),
        ("twice", date(2022, 9, 1)),
        ("gone", date(2020, 1, 1)),
    ]
    visitors_by_day = {
        "2022-11-01": ["stale", "gap", "ahead"],
        "2023-06-18": ["twice", "twice", "gone", "undated", None],
    }
    visitors_by_day |= {
        "2023-06-19": [None],
        "2023-06-20": ["gap", "ahead", "twice", ""],
    }
    page_views = [
        row | {"dt": day}
        for day, zuids in visitors_by_day.items()
        for zuid in zuids
        for row in make_session_views(zuid, 20)
    ]
    page_views.append(
        view("", "", dt="2023-06-18", prop_url=None, access_time=None, raw_json=None)
    )
    inputs = make_inputs(
        spark,
        page_views=page_views,
        visit_history=[{"zuid": zuid, "last_visit": day} for zuid, day in last_visits],
    )

    summary_df = nightly.run_traffic_night(spark, inputs, str(tmp_path / "together"))
    segments = collect_tuples(
        summary_df.select("dt", "new_uv", "return_uv", "active_uv", "history_size")
    )
    assert [row[1:] for row in segments] == [
        (1, 1, 1, 4),
        (2, 1, 0, 5),
        (0, 0, 0, 5),
        (1, 0, 3, 6),
    ]

    monkeypatch.setattr(nightly, "_DAYS_PER_STEP", 1)
    nightly.run_traffic_night(spark, inputs, str(tmp_path / "singly"))
    for table in (
        "summary",
        "bounce",
        "dwell",
        "checks/report",
        "checks/quarantine",
        "history/*/part-*",
    ):
        multi_day_df, single_day_df = (
            spark.read.parquet(f"{tmp_path}/{run}/{table}")
            for run in ("together", "singly")
        )
        assert_same_rows(multi_day_df, single_day_df)


@pytest.mark.parametrize("job", [nightly.nightly_traffic_run, site_traffic_anomalies])
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert collect_tuples(job(spark, empty_tables)) == []


def test_detects_drop_and_surge_against_prior_week_baseline(spark):
    # At noon the front page has a median of 25 views and a median absolute deviation of 2. The 22nd has no data.
    noon_views_by_day = {19: 25, 20: 27, 21: 24, 23: 90, 24: 25, 25: 20}
    page_views = [
        view("a", "12:30:00", dt=f"2023-06-{day}")
        for day, view_count in noon_views_by_day.items()
        for _ in range(view_count)
    ]
    inputs = make_inputs(
        spark,
        page_views=page_views + [view("a", "00:00:00", "news", dt="2023-06-26")] * 4,
    )

    hourly_rows = collect_tuples(site_traffic_anomalies(spark, inputs))
    assert (
        len(hourly_rows) == 8 * 24 * 2
        and sum(row[3] for row in hourly_rows) == len(page_views) + 4
    )
    assert {row[4:] for row in hourly_rows if row[0] < "2023-06-26"} == {
        (None, None, None, "no_baseline")
    }
    assert [row for row in hourly_rows if row[-1] in ("surge", "drop")] == [
        ("2023-06-26", 0, NEWS, 4, 0, 0, 4.0, "surge"),
        ("2023-06-26", 12, FRONT_PAGE, 0, 25, 2, -25 / math.sqrt(25), "drop"),
    ]
    assert (
        collect_tuples(
            site_traffic_anomalies(spark, inputs, period=Period.day(date(2023, 6, 26)))
        )
        == hourly_rows[-48:]
    )
