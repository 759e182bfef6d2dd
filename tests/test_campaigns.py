"""Test attribution, dwell time and goal credit on hand-computed cases, and the Markov chain against a direct solution."""

from collections import Counter
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall import Period, TrafficRules
from footfall.operators.markov import compute_removal_effects
from footfall.plans.campaigns.dwell import (
    campaign_dwell_daily,
    campaign_dwell_single_credit,
)
from footfall.plans.campaigns.outcomes import (
    campaign_credit_models,
    markov_medium_attribution,
)
from footfall.plans.campaigns.plain_sql import (
    CAMPAIGN_DWELL_SESSIONS,
    LAST_TOUCH_ATTRIBUTION,
    MEDIUM_JOURNEYS,
)
from footfall.plans.campaigns.touches import last_touch_attribution
from footfall.rules import NEWS
from tests.compare import assert_same_rows, run_sql, collect_sql_rows, collect_tuples
from tests.rows import DAY, make_inputs, view

SHORT_VISITS = [
    view("a", "10:00:00", tags="s/m/c"),
    view("a", "10:01:30"),
    view("a", "12:00:00"),
    view("a", "12:01:30", refresh=True),
    view("b", "10:00:00", tags="s/m/c"),
    view("c", "10:00:00", tags="s/m/c"),
    view("c", "10:00:20"),
]

INTERLEAVED_CAMPAIGN_VIEWS = [
    view("a", "10:00:00", tags="s/m1/c1"),
    view("a", "10:05:00", tags="s/m1/c2"),
    view("a", "10:10:00", tags="s/m1/c1"),
    view("a", "10:12:00", tags="s/m2/c3"),
    view("a", "10:15:00"),
]


@pytest.mark.parametrize(("round_per_session", "minutes"), [(False, 3.0), (True, 4.0)])
def test_dwell_rounds_per_visitor_or_session_and_excludes_zero_dwell_visitors(
    spark, round_per_session, minutes
):
    report = campaign_dwell_daily(
        spark,
        make_inputs(spark, page_views=SHORT_VISITS),
        round_per_session=round_per_session,
    )
    assert collect_tuples(report) == [
        (DAY, "new", "s", "m", "c", 2, minutes, minutes / 2)
    ]


@pytest.mark.parametrize(
    ("per_medium", "first_campaign"), [(True, 15.0), (False, 10.0)]
)
def test_view_is_attributed_to_each_medium_only_when_per_medium(
    spark, per_medium, first_campaign
):
    report = campaign_dwell_daily(
        spark,
        make_inputs(spark, page_views=INTERLEAVED_CAMPAIGN_VIEWS),
        per_medium=per_medium,
    )
    assert collect_tuples(report.select("utm_campaign", "total_duration")) == [
        ("c1", first_campaign),
        ("c3", 3.0),
    ]


def test_cross_medium_attribution_keeps_latest_per_medium_touch(spark, awkward_tables):
    latest_touch_sql = f"""SELECT DISTINCT ON (dt, zuid, view_time) * FROM ({LAST_TOUCH_ATTRIBUTION})
                 ORDER BY touch_time DESC, utm_source DESC, utm_medium DESC, utm_campaign DESC"""
    assert_same_rows(
        last_touch_attribution(spark, awkward_tables, per_medium=False),
        run_sql(awkward_tables, latest_touch_sql),
    )


def test_round_per_session_matches_sum_of_session_minutes(spark, awkward_tables):
    session_minutes_sql = f"""SELECT dt, utm_campaign, CAST(sum(minutes) AS DOUBLE) AS minutes
                 FROM ({CAMPAIGN_DWELL_SESSIONS}) WHERE seconds > 0 GROUP BY ALL"""
    report = campaign_dwell_daily(spark, awkward_tables, round_per_session=True)
    totals = report.groupBy("dt", "utm_campaign").agg(
        F.sum("total_duration").alias("minutes")
    )
    assert_same_rows(totals, run_sql(awkward_tables, session_minutes_sql))


def test_single_credit_sums_to_session_duration(spark):
    report = campaign_dwell_single_credit(
        spark, make_inputs(spark, page_views=INTERLEAVED_CAMPAIGN_VIEWS)
    )
    assert collect_tuples(report.select("utm_campaign", "seconds")) == [
        ("c1", 420),
        ("c2", 300),
        ("c3", 180),
    ]


def test_run_date_reports_previous_day_for_configured_hosts(spark):
    days = ("2023-06-19", DAY, "2023-06-21")
    views = [
        view("a", time_of_day, "news", dt=dt, tags="s/m/c")
        for dt in days
        for time_of_day in ("10:00:00", "10:01:00")
    ]
    inputs = make_inputs(spark, page_views=views + SHORT_VISITS)
    run_date = date(2023, 6, 21)
    report = campaign_dwell_daily(
        spark, inputs, run_date=run_date, rules=TrafficRules(campaign_hosts=(NEWS,))
    )
    assert collect_tuples(report) == [(DAY, "new", "s", "m", "c", 1, 1.0, 1.0)]
    with pytest.raises(ValueError, match="not both"):
        campaign_dwell_daily(
            spark, inputs, run_date=run_date, period=Period.day(run_date)
        )


def test_views_are_attributed_only_to_touches_on_same_host(spark):
    views = [
        view("a", "10:00:01", "www", tags="s/m/desk"),
        view("a", "10:00:02", "m"),
        view("a", "10:00:03", "m", tags="s/m/phone"),
        view("a", "10:00:04", "www"),
        view("a", "10:00:05", "www"),
        view("a", "10:00:05", "m"),
    ]
    attributed = last_touch_attribution(spark, make_inputs(spark, page_views=views))
    credited = attributed.select(F.second("view_time"), "utm_campaign")
    assert collect_tuples(credited) == [
        (1, "desk"),
        (3, "phone"),
        (4, "desk"),
        (5, "phone"),
    ]


def test_lookback_window_is_inclusive_and_extends_before_period(spark):
    views = [
        view("a", "11:59:59", dt="2023-06-13", tags="s/m/too early"),
        view("a", "12:00:00", dt="2023-06-13", tags="s/m/first"),
        view("a", "12:00:00", tags="s/m/last"),
        view("a", "12:00:01", tags="s/m/too late"),
        view("a", "12:00:00", "shop", "/m"),
    ]
    credit = campaign_credit_models(
        spark,
        make_inputs(spark, page_views=views),
        period=Period.day(date.fromisoformat(DAY)),
    )
    assert collect_tuples(credit) == [
        ("s", "m", "first", 1, 0, 0.5),
        ("s", "m", "last", 0, 1, 0.5),
    ]


def compute_conversion_probability(
    journeys: list[dict], removed_medium: str | None = None
) -> float:
    paths = [
        [0, *journey["mediums"], 1 if journey["converted"] else 2]
        for journey in journeys
    ]
    transitions = Counter(transition for path in paths for transition in pairwise(path))
    index = {
        state: i
        for i, state in enumerate(
            dict.fromkeys([0, 1, 2, *(origin for origin, _ in transitions)])
        )
    }
    counts = np.zeros((len(index), len(index)))
    for (origin, target), count in transitions.items():
        counts[index[origin], index[target]] = 0 if origin == removed_medium else count
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.linalg.inv(np.eye(len(index)) - transition_matrix)[0, 1]


def test_removal_effects_match_direct_solution_per_medium(spark, awkward_tables):
    journeys = collect_sql_rows(awkward_tables, MEDIUM_JOURNEYS)
    journey_counts = Counter(
        medium for journey in journeys for medium in set(journey["mediums"])
    )
    effects = {
        medium: 1
        - compute_conversion_probability(journeys, medium)
        / compute_conversion_probability(journeys)
        for medium in journey_counts
    }
    scale_factor = sum(journey["converted"] for journey in journeys) / sum(
        effects.values()
    )

    assert collect_tuples(markov_medium_attribution(spark, awkward_tables)) == [
        (
            medium,
            journey_counts[medium],
            pytest.approx(effect, abs=1e-9),
            pytest.approx(effect * scale_factor, abs=1e-9),
        )
        for medium, effect in sorted(effects.items())
    ]


def test_removal_effects_with_cycles_and_non_converting_state(spark):
    transitions = spark.sql(
        """VALUES (NULL, 'a', 3, 0), (NULL, 'dead end', 1, 0), ('a', 'a', 1, 0), ('a', 'b', 3, 0), ('b', 'a', 1, 0),
                  ('a', NULL, 1, 1), ('b', NULL, 2, 1), ('dead end', NULL, 1, 0)
           AS t(origin, target, moves, conversions)"""
    )
    effects = {"a": 1.0, "b": 0.625, "dead end": 0.0}
    assert collect_tuples(compute_removal_effects(transitions)) == [
        (medium, pytest.approx(effect), pytest.approx(2 * effect / 1.625))
        for medium, effect in effects.items()
    ]


def test_removal_effect_is_null_without_conversions(spark, empty_tables):
    assert collect_tuples(
        markov_medium_attribution(spark, make_inputs(spark, page_views=SHORT_VISITS))
    ) == [("m", 3, None, None)]
    assert collect_tuples(markov_medium_attribution(spark, empty_tables)) == []
