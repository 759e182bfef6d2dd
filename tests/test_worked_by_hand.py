"""Tests that check reports against hand-computed results on small inputs."""

from datetime import date, datetime

import pytest

from footfall import Period
from footfall.operators.signals import SERVICE, SHOPPING
from footfall.plans.audiences import feeds, overlap, ranking
from footfall.plans.campaigns import dwell, outcomes, touches
from footfall.plans.interests import ads, profiles, signals
from footfall.plans.traffic import bounce, journeys, quality, sessions, visitors
from footfall.rules import FRONT_PAGE, NEWS
from tests.compare import collect_tuples
from tests.rows import (
    DAY,
    ad_click,
    make_inputs,
    taxonomy_leaf,
    score,
    shop_click,
    service_event,
    view,
)

WEEK = date(2023, 6, 19)
NEXT_WEEK = date(2023, 6, 26)


def make_timestamp(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"{DAY} {time_of_day}")


@pytest.fixture(scope="module")
def traffic(spark):
    """Visitor a has a three-view session and a bounce an hour later. Existing visitor b bounces on mobile."""
    page_views = [
        view("a", "10:00:00", tags="s/m/c"),
        view("a", "10:10:00", "news"),
        view("a", "10:10:30"),
        view("a", "11:10:30"),
        view("a", "no clock", device="tablet"),
        view("b", "09:00:00", "news", device="mobile"),
        view(None, "09:00:00"),
    ]
    return make_inputs(
        spark,
        page_views=page_views,
        visit_history=[{"zuid": "b", "last_visit": date(2023, 6, 1)}],
    )


def test_heavy_visitors(spark, traffic):
    expected = [(DAY, 1, "a", 5, 5 / 6, 2, 2), (DAY, 2, "b", 1, 1 / 6, 1, 1)]
    assert collect_tuples(quality.heavy_visitors(spark, traffic)) == expected


def test_bounce_rate_breakdown(spark, traffic):
    daily_rows = [
        ("desktop", FRONT_PAGE, 2, 1, 1, 50.0),
        ("desktop", None, 2, 1, 1, 50.0),
        ("mobile", NEWS, 1, 1, 1, 100.0),
        ("mobile", None, 1, 1, 1, 100.0),
        (None, NEWS, 1, 1, 1, 100.0),
        (None, FRONT_PAGE, 2, 1, 1, 50.0),
        (None, None, 3, 2, 2, pytest.approx(200 / 3)),
    ]
    expected = [(dt, *row) for dt in (DAY, None) for row in daily_rows]
    assert collect_tuples(bounce.bounce_rate_breakdown(spark, traffic)) == expected


def test_session_timeout_sweep(spark, traffic):
    assert collect_tuples(
        sessions.session_timeout_sweep(spark, traffic)
        .where("device = 'desktop'")
        .drop("device")
    ) == [
        (300, 3, 2, 4, 30),
        (900, 2, 1, 4, 630),
        (1800, 2, 1, 4, 630),
        (3600, 1, 0, 4, 4230),
    ]


def test_site_transitions(spark, traffic):
    assert collect_tuples(journeys.site_transitions(spark, traffic).drop("dt")) == [
        ("(start)", NEWS, 1, 1 / 3),
        ("(start)", FRONT_PAGE, 2, 2 / 3),
        (NEWS, "(exit)", 1, 1 / 2),
        (NEWS, FRONT_PAGE, 1, 1 / 2),
        (FRONT_PAGE, "(exit)", 2, 2 / 3),
        (FRONT_PAGE, NEWS, 1, 1 / 3),
    ]


def test_page_engagement(spark, traffic):
    assert collect_tuples(journeys.page_engagement(spark, traffic)) == [
        (NEWS, "/", 2, 2, 1, 1, 1, 30.0),
        (FRONT_PAGE, "/", 3, 1, 2, 2, 1, 600.0),
    ]


def test_visitor_retention(spark):
    days_by_visitor = {"a": (19, 19, 21), "b": (19,), "c": (20,), "known": (19, 20)}
    page_views = [
        view(zuid, "", dt=f"2023-06-{day}")
        for zuid, days in days_by_visitor.items()
        for day in days
    ]
    inputs = make_inputs(
        spark,
        page_views=page_views,
        visit_history=[{"zuid": "known", "last_visit": date(2023, 1, 1)}],
    )
    assert collect_tuples(visitors.visitor_retention(spark, inputs)) == [
        ("2023-06-19", 0, 2, 2, 1.0),
        ("2023-06-19", 1, 2, 0, 0.0),
        ("2023-06-19", 2, 2, 1, 0.5),
        ("2023-06-20", 0, 1, 1, 1.0),
        ("2023-06-20", 1, 1, 0, 0.0),
    ]


def test_views_after_touch(spark, traffic):
    expected = (
        DAY,
        "a",
        FRONT_PAGE,
        make_timestamp("10:00:00"),
        "s",
        "m",
        "c",
        3,
        2,
        make_timestamp("11:10:30"),
    )
    assert collect_tuples(touches.views_after_touch(spark, traffic)) == [expected]


def test_campaign_dwell_sessions(spark, traffic):
    assert collect_tuples(dwell.campaign_dwell_sessions(spark, traffic)) == [
        (DAY, "a", "s", "m", "c", 0, make_timestamp("10:00:00"), 2, 630, 11),
        (DAY, "a", "s", "m", "c", 1, make_timestamp("11:10:30"), 1, 0, 0),
    ]


def test_campaign_bounce_rate(spark, traffic):
    assert collect_tuples(outcomes.campaign_bounce_rate(spark, traffic)) == [
        ("active", None, None, None, 1, 1, 1, 100.0, 0.0),
        ("new", "s", "m", "c", 1, 0, 1, 0.0, 630.0),
        ("new", None, None, None, 1, 1, 1, 100.0, 0.0),
    ]


@pytest.fixture(scope="module")
def advertising(spark):
    """Ad 1 has categories X and Y, ad 2 has only Y, ad 3 has none, and ad 4 is a video. Only X is in the taxonomy."""
    ad_names = ["banner_s_both", "widget_s_lost", "banner_s_unbooked", "video_s_both"]
    campaign_categories = [("bo th", "X"), ("both", "X"), ("both", "Y"), ("lost", "Y")]
    clicks = [
        ad_click("---", "1"),
        *(ad_click("u", ad_id) for ad_id in ("1", " 1 ", "2", "3", "4", "5", "one")),
    ]
    return make_inputs(
        spark,
        ad_events=[
            *clicks,
            ad_click(None, "1", event="impression"),
            ad_click("u", "1", event="close"),
        ],
        ad_catalog=[
            {"ads_id": ad_id, "ads_name": name}
            for ad_id, name in enumerate(ad_names, 1)
        ],
        campaign_catalog=[
            {"campaign_name": name, "business_cate_large": category}
            for name, category in campaign_categories
        ],
        taxonomy=[taxonomy_leaf("01", "X", 1)],
    )


def test_ad_click_losses(spark, advertising):
    drop_reasons = (
        "bad_user",
        "bad_ad_id",
        "unknown_ad",
        "other_format",
        "no_category",
        "unlisted_category",
    )
    expected = [
        (WEEK, "mapped", 2, 2 / 8),
        *((WEEK, reason, 1, 1 / 8) for reason in drop_reasons),
    ]
    assert collect_tuples(ads.ad_click_losses(spark, advertising)) == sorted(expected)


def test_ad_click_rates(spark, advertising):
    rates = ads.ad_click_rates(spark, advertising).drop("week", "prop_pos")
    assert collect_tuples(rates) == [
        ("X", 4, 3, 2, 0.75),
        ("Y", 5, 4, 2, 0.8),
        (None, 1, 1, 1, 1.0),
    ]


def test_unmapped_categories(spark):
    inputs = make_inputs(
        spark,
        service_activity=[
            service_event("a", "old X"),
            service_event("a", "older X"),
            service_event("b", "older X"),
            service_event("a", None),
            service_event("", "x"),
        ],
        shopping_logs=[shop_click("", "x"), shop_click("a", "X")],
        category_map=[
            {"raw_category": "old X", "category": "X"},
            {"raw_category": "older X", "category": "old X"},
        ],
        taxonomy=[taxonomy_leaf("01", "X", 1)],
    )
    assert collect_tuples(signals.unmapped_categories(spark, inputs)) == [
        (SHOPPING, "x", "x", 1, 1, 0.5),
        (SERVICE, "older X", "old X", 2, 2, 0.5),
        (SERVICE, None, None, 1, 1, 0.25),
    ]


@pytest.fixture(scope="module")
def interests(spark):
    week1_events = [
        service_event("a", "W", 2),
        service_event("a", "X", 1),
        service_event("a", "Y", 5),
        service_event("a", "Z", 1),
        service_event("a", "?", 9),
        service_event("b", "X", 4),
    ]
    week2_events = [
        service_event(user, "X", value, "2023-06-27")
        for user, value in [("a", 1), ("b", 0), ("c", 1)]
    ]
    taxonomy_rows = [
        taxonomy_leaf("1", "W", 1),
        taxonomy_leaf("2", "X", 2),
        taxonomy_leaf("3", "Y", 3, None),
        taxonomy_leaf("4", "Z", 4, None),
    ]
    return make_inputs(
        spark,
        service_activity=week1_events + week2_events,
        shopping_logs=[shop_click("a", "X")],
        taxonomy=[*taxonomy_rows, taxonomy_leaf("5", "X", 5, "listed again")],
        excluded_users=[{"uida": "b"}],
    )


def test_user_top_interests(spark, interests):
    assert collect_tuples(profiles.user_top_interests(spark, interests)) == [
        (WEEK, "a", 1, "Y", 5, 1, 0.5),
        (WEEK, "a", 2, "X", 2, 2, 0.2),
        (WEEK, "a", 3, "W", 2, 1, 0.2),
        (NEXT_WEEK, "a", 1, "X", 1, 1, 1.0),
        (NEXT_WEEK, "c", 1, "X", 1, 1, 1.0),
    ]


def test_interest_taxonomy_rollup(spark, interests):
    rollup = profiles.interest_taxonomy_rollup(spark, interests).where(
        f"week = '{WEEK}'"
    )
    assert collect_tuples(
        rollup.select("level", "depth3", "depth4", "users", "ck")
    ) == [
        (1, None, None, 2, 14),
        (2, None, None, 2, 14),
        (3, "parent", None, 2, 8),
        (3, None, None, 1, 6),
        (4, "parent", "W", 1, 2),
        (4, "parent", "X", 2, 6),
        (4, None, "Y", 1, 5),
        (4, None, "Z", 1, 1),
    ]


@pytest.mark.parametrize("period", [Period(), Period.day(date(2023, 6, 30))])
def test_interest_weekly_drift_for_unbounded_and_single_week_periods(
    spark, interests, period
):
    churned_rows = [(NEXT_WEEK, category, 0, 0, 1, 0.0) for category in "?WYZ"]
    drift = profiles.interest_weekly_drift(spark, interests, period=period)
    assert collect_tuples(drift) == sorted(
        [(NEXT_WEEK, "X", 1, 1, 1, 0.5), *churned_rows]
    )


def test_score_feed_agreement(spark):
    scores_a = [
        ("u", 1),
        ("u", 1),
        ("v", 4),
        ("w", 6),
        ("unscored", "n/a"),
        ("a", 1),
        (None, 1),
    ]
    scores_b = [("u", 3), ("v", 9), ("w", 6), ("unscored", 1), ("b", 1), ("c", 1)]
    feed_a, feed_b = (
        [score(user, "01", scoring=value) for user, value in rows]
        for rows in (scores_a, scores_b)
    )
    agreement = feeds.score_feed_agreement(
        spark, make_inputs(spark, score_feed_a=feed_a, score_feed_b=feed_b)
    )
    assert collect_tuples(agreement) == [
        ("01", 1, 2, 4, 3, pytest.approx(2.0), pytest.approx(0.5))
    ]


def test_audience_decile_profile(spark):
    feed = [
        score("u", "01", 5, 1, 100),
        score("v", "01", 1, 1, 20),
        score("w", "01", None, 1, None),
    ]
    feed.append(score("inactive", "01", 0, 1))
    assert collect_tuples(
        ranking.audience_decile_profile(spark, make_inputs(spark, score_feed_a=feed))
    ) == [
        ("01", 1, 1, 6, 50.0, 0.75),
        ("01", 4, 1, 2, 10.0, 1.0),
        ("01", 7, 1, 0, None, 1.0),
    ]


@pytest.fixture(scope="module")
def audiences(spark):
    """Ten users belong to at least one audience. Code 9 is not in the taxonomy."""
    codes_by_user = ["123"] * 5 + ["12", "14", "14", "49", "3", "9"]
    feed = [
        score(f"u{index}", code)
        for index, codes in enumerate(codes_by_user)
        for code in codes
    ]
    return make_inputs(
        spark,
        score_feed_a=feed,
        score_feed_b=feed[:4],
        taxonomy=[taxonomy_leaf(c, c, int(c)) for c in "1234"],
    )


def test_audience_overlap(spark, audiences):
    assert collect_tuples(overlap.audience_overlap(spark, audiences)) == [
        ("1", "2", 8, 6, 6, 6 / 8, 60 / 48),
        ("1", "3", 8, 6, 5, 5 / 9, 50 / 48),
        ("1", "4", 8, 3, 2, 2 / 9, 20 / 24),
        ("2", "3", 6, 6, 5, 5 / 7, 50 / 36),
    ]


def test_frequent_interest_sets(spark, audiences):
    assert collect_tuples(overlap.frequent_interest_sets(spark, audiences)) == [
        (["1", "2"], 2, 6, 0.6),
        (["1", "2", "3"], 3, 5, 0.5),
        (["1", "3"], 2, 5, 0.5),
        (["2", "3"], 2, 5, 0.5),
    ]
