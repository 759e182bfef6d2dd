"""Tests that compare frequent paths, reach plans and ad conversions with brute-force reference results."""

from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

import pytest

from footfall import Period
from footfall.operators.cleaning import clean_views, filter_timed_views
from footfall.plans.audiences.overlap import audience_reach_plan
from footfall.plans.audiences.plain_sql import AUDIENCE_MEMBERS
from footfall.plans.interests.conversions import ad_shopping_conversions
from footfall.plans.traffic.journeys import frequent_visit_paths
from footfall.sources.tables import read_table
from tests.compare import collect_sql_rows, collect_tuples
from tests.rows import (
    ad_click,
    format_time_of_day,
    make_inputs,
    read_rows,
    shop_click,
    view,
)


def test_frequent_paths_match_brute_force_subpath_counts(spark, small_tables):
    long_session_views = [
        view(f"tour{i}", format_time_of_day(step), path=f"/{step // 2 % 9}")
        for i in range(6)
        for step in range(i, 44)
    ]
    inputs = make_inputs(
        spark, page_views=read_rows(small_tables, "page_views") + long_session_views
    )
    views_df = filter_timed_views(clean_views(read_table(spark, inputs, "page_views")))
    sorted_views = collect_tuples(
        views_df.select("zuid", "dt", "device", "second", "host", "path")
    )
    sessions = []
    for _, visitor_views in groupby(sorted_views, lambda row: row[:3]):
        last_second = -10_000
        for *_, second, host, path in visitor_views:
            if second - last_second > 1800:
                sessions.append([])
            sessions[-1] += [host + path] if sessions[-1][-1:] != [host + path] else []
            last_second = second

    subpath_counts = Counter()
    for session in sessions:
        subpath_counts.update(
            {
                tuple(session[start:end])
                for start in range(len(session))
                for end in range(start + 2, len(session) + 1)
            }
        )
    expected = []
    for subpath in sorted(
        list(subpath) for subpath, count in subpath_counts.items() if count >= 5
    ):
        length, count = len(subpath), subpath_counts[tuple(subpath)]
        entry_exit_counts = sum(
            session[:length] == subpath for session in sessions
        ), sum(session[-length:] == subpath for session in sessions)
        expected.append(
            (subpath, length, count, *entry_exit_counts, count / len(sessions))
        )
    assert max(row[1] for row in expected) == 20
    assert collect_tuples(frequent_visit_paths(spark, inputs)) == expected


def test_reach_plan_matches_greedy_set_cover(spark, awkward_tables):
    excluded_users = {
        row["uida"] for row in read_rows(awkward_tables, "excluded_users")
    }
    audiences = defaultdict(set)
    for member in collect_sql_rows(awkward_tables, AUDIENCE_MEMBERS):
        audiences[member["code"]] |= {member["uida"]} - excluded_users
    category_by_code = {
        row["code"]: row["depth4"] for row in read_rows(awkward_tables, "taxonomy")
    }
    total_users, reached, expected = len(set().union(*audiences.values())), set(), []
    while 100 * len(reached) < 95 * total_users:
        code = min(
            audiences,
            key=lambda candidate: (-len(audiences[candidate] - reached), candidate),
        )
        incremental_reach, reached = (
            len(audiences[code] - reached),
            reached | audiences[code],
        )
        reach_metrics = (
            len(audiences[code]),
            incremental_reach,
            len(reached),
            len(reached) / total_users,
        )
        expected.append(
            (len(expected) + 1, code, category_by_code[code], *reach_metrics)
        )
    assert collect_tuples(audience_reach_plan(spark, awkward_tables)) == expected


def test_attribution_prefers_click_over_later_impression_and_rerun_overwrites_only_its_week(
    spark, tmp_path
):
    def make_ad_event(day: int, user: str, ad_id: str, event: str = "click") -> dict:
        return ad_click(user, ad_id, f"2023-06-{day}", event)

    events = [
        make_ad_event(20, "a", "2"),
        make_ad_event(20, "a", "1"),
        make_ad_event(19, "a", "2"),
        make_ad_event(25, "a", "2", "impression"),
    ]
    events += [
        make_ad_event(18, "b", "1"),
        make_ad_event(25, "b", "2", "impression"),
        make_ad_event(26, "c", "1"),
        make_ad_event(24, "c", "1", "impression"),
    ]
    tables = {
        "ad_events": events,
        "ad_catalog": [
            {"ads_id": 1, "ads_name": "banner_s_one"},
            {"ads_id": 2, "ads_name": "widget_s_two"},
        ],
        "campaign_catalog": [
            {"campaign_name": name, "business_cate_large": "X"}
            for name in ("one", "two")
        ],
        "category_map": [{"raw_category": "shop X", "category": "X"}],
    }
    shopping_logs = [
        shop_click(user, "shop X", dt="2023-06-26") for user in ["a", "a", "b", "c", ""]
    ]
    ad_shopping_conversions(
        spark,
        make_inputs(spark, **tables, shopping_logs=[shop_click("a", "X")]),
        str(tmp_path),
    )

    week = date(2023, 6, 26)
    inputs = make_inputs(spark, **tables, shopping_logs=shopping_logs)
    assert collect_tuples(
        ad_shopping_conversions(spark, inputs, str(tmp_path), period=Period.day(week))
    ) == [
        (week, "X", "click", "one", 1, 1, 6.0),
        (week, "X", "none", None, 1, 1, None),
        (week, "X", "view", "two", 1, 1, 1.0),
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path)).where("uida = 'a'").select("ads_id", "days")
    ) == [(1, 6), (2, 1)]


@pytest.mark.parametrize("job", [frequent_visit_paths, audience_reach_plan])
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert collect_tuples(job(spark, empty_tables)) == []
