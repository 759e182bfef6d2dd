"""Tests for sessionization, bounce rates and funnels, using hand-computed cases and a reference implementation."""

from datetime import date, datetime

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from footfall import Inputs, Period, SiteRule, TrafficRules
from footfall.operators.sessions import aggregate_spans, merge_spans
from footfall.plans.traffic.bounce import bounce_rate_daily, bounce_rate_trend
from footfall.plans.traffic.journeys import site_funnel
from footfall.plans.traffic.sessions import sessionize_events, sessionize_page_views
from footfall.rules import FRONT_PAGE, NEWS, SHOP
from tests.compare import collect_tuples
from tests.rows import DAY, make_inputs, view

PAGE_VIEWS = [
    view("a", "10:00:00"),
    view("a", "10:30:00", "news"),
    view("a", "11:00:01", "news"),
    view("b", "09:00:00", "m"),
    view("b", "09:00:05", "m", refresh=True),
    view("c", "08:00:00"),
    view("c", "20:00:00", "shop", "/m/a", device="mobile"),
    view("d", "07:00:00", "dev-www"),
]


def test_sessions_with_same_number_merge_across_devices(spark):
    report = bounce_rate_daily(spark, make_inputs(spark, page_views=PAGE_VIEWS))
    assert collect_tuples(report) == [
        (DAY, NEWS, 1, 1, 100.0),
        (DAY, FRONT_PAGE, 3, 1, 33.33),
    ]


def test_device_merging_can_be_disabled(spark):
    report = bounce_rate_daily(
        spark, make_inputs(spark, page_views=PAGE_VIEWS), merge_devices=False
    )
    assert collect_tuples(report) == [
        (DAY, NEWS, 1, 1, 100.0),
        (DAY, SHOP, 1, 1, 100.0),
        (DAY, FRONT_PAGE, 3, 2, 66.67),
    ]


def test_sites_test_hosts_and_timeout_are_configurable(spark):
    rules = TrafficRules(
        sites=(SiteRule("staging", ("dev-www.portal.example",)),),
        test_hosts=("m.%",),
        timeout_s=1801,
    )
    report = bounce_rate_daily(
        spark, make_inputs(spark, page_views=PAGE_VIEWS), rules=rules
    )
    assert collect_tuples(report) == [
        (DAY, "others", 2, 0, 0.0),
        (DAY, "staging", 1, 1, 100.0),
    ]


def test_null_timestamps_sort_first_and_ties_break_by_site(spark):
    page_views = [
        view("a", "12:00:00"),
        view("a", "12:00:00"),
        view("a", "12:00:00", "news"),
        view("a", "10:00:00"),
        view("a", ""),
    ]
    sessionized_df = sessionize_page_views(
        spark, make_inputs(spark, page_views=page_views)
    )
    assert collect_tuples(
        sessionized_df.select("session_id", "visit", "pv", "site", "diff_ss")
    ) == [
        ("a_0", 1, 2, FRONT_PAGE, None),
        ("a_0", 2, 2, FRONT_PAGE, 0),
        ("a_1", 1, 3, NEWS, 7200),
        ("a_1", 2, 3, FRONT_PAGE, 0),
        ("a_1", 3, 3, FRONT_PAGE, 0),
    ]


def test_funnel_requires_increasing_timestamps_and_allows_repeated_sites(spark):
    page_views = [
        *(
            view("through", time_of_day, host)
            for time_of_day, host in [
                ("10:00:00", "www"),
                ("10:00:10", "news"),
                ("10:00:50", "www"),
            ]
        ),
        *(view("stuck", "10:00:00", host) for host in ("www", "news")),
    ]
    steps = [("front", FRONT_PAGE), ("news", NEWS), ("back", FRONT_PAGE)]
    funnel = site_funnel(spark, make_inputs(spark, page_views=page_views), steps=steps)
    assert funnel.columns[3:6] == ["reached_front", "reached_news", "reached_back"]
    assert collect_tuples(funnel) == [(DAY, "desktop", 2, 2, 1, 1, 50.0)]


def test_trend_lookback_includes_days_before_period(spark):
    page_views = [
        view("a", "10:00:00", dt=f"2023-06-{day}") for day in (13, 14, 14, 20)
    ]
    trend = bounce_rate_trend(
        spark,
        make_inputs(spark, page_views=page_views),
        period=Period.day(date(2023, 6, 20)),
    )
    assert collect_tuples(trend) == [(DAY, FRONT_PAGE, 100.0, 2, 1, 50.0, 100.0)]


def test_sessionize_events_accepts_custom_columns_and_splits_at_midnight(spark):
    readings = spark.sql(
        """VALUES ('hall', 1, TIMESTAMP_NTZ '2024-01-01 23:58:59.1', 'open'),
                  ('hall', 1, TIMESTAMP_NTZ '2024-01-01 23:59:59.9', NULL),
                  ('hall', 1, TIMESTAMP_NTZ '2024-01-02 00:00:00', 'shut'),
                  ('hall', NULL, TIMESTAMP_NTZ '2024-01-02 00:00:00', 'shut')
           AS t(room, door, seen, action)"""
    )
    sessions = sessionize_events(
        spark,
        Inputs(events=readings),
        keys=["room", "door"],
        time="seen",
        kind="action",
        timeout_s=60,
    )
    assert collect_tuples(
        sessions.select("session_id", "session_end", "n_events", "n_types")
    ) == [
        ("hall_1_0", datetime(2024, 1, 1, 23, 59, 59), 2, 1),
        ("hall_1_1", datetime(2024, 1, 2), 1, 1),
    ]


@given(
    event_times_by_user=st.lists(
        st.lists(st.integers(0, 60), min_size=1, max_size=25), min_size=10, max_size=20
    ),
    timeout_s=st.integers(0, 8),
)
def test_merging_per_batch_spans_matches_reference_sessionization(
    spark, event_times_by_user, timeout_s
):
    expected = []
    for user, seconds in enumerate(event_times_by_user):
        sessions = []
        for second in sorted(seconds):
            if not sessions or second - sessions[-1][-1] > timeout_s:
                sessions.append([])
            sessions[-1].append(second)
        expected += [
            (user, index, session[0], session[-1], len(session))
            for index, session in enumerate(sessions)
        ]

    events = [
        {"user": user, "delivery": index % 3, "second": second}
        for user, seconds in enumerate(event_times_by_user)
        for index, second in enumerate(seconds)
    ]
    spans = aggregate_spans(
        spark.createDataFrame(pa.Table.from_pylist(events)),
        ["user", "delivery"],
        timeout_s,
    )
    assert collect_tuples(merge_spans(spans, ["user"], timeout_s)) == expected
