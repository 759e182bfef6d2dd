"""Check that each estimate stays within its documented error bound, even when the input exceeds sketch capacity."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from footfall import Period
from footfall.plans.audiences.overlap import approx_audience_overlap
from footfall.plans.audiences.plain_sql import AUDIENCE_MEMBERS, RANKED_TOTALS
from footfall.plans.audiences.ranking import approx_audience_ranks
from footfall.plans.campaigns.plain_sql import EXACT_CAMPAIGN_REACH
from footfall.plans.campaigns.touches import approx_campaign_reach
from footfall.plans.traffic.estimates import (
    approx_rolling_visitors,
    approx_session_quantiles,
    approx_top_pages,
)
from footfall.plans.traffic.plain_sql import (
    EXACT_PAGE_COUNTS,
    EXACT_ROLLING_VISITORS,
    SESSION_SUMMARIES,
)
from tests.compare import collect_spark_rows, collect_sql_rows, collect_tuples
from tests.rows import (
    format_time_of_day,
    make_inputs,
    taxonomy_leaf,
    score,
    view,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory) -> str:
    """Write tables whose visitor, page and user cardinalities exceed the capacity of every sketch."""
    rng = random.Random(5)
    views = [
        view(
            f"v{n // 2}",
            format_time_of_day(rng.randrange(1_800)),
            path=f"/{page}",
            dt=f"2023-06-2{n % 5 // 4}",
            tags="s/m/c",
        )
        for n in range(80_000)
        for page in [int(rng.paretovariate(0.7)) if n % 2 else -n]
    ]
    feed = [
        score(
            f"u{n}",
            code,
            rng.choice([None, 0, 1, 1, 1, n]),
            1,
            rng.choice([None, 7, f"{rng.uniform(-5, 99):.4f}"]),
        )
        for code, users in {
            "01": range(50_000),
            "02": range(30_000, 70_000),
            "03": range(69_990, 70_100),
        }.items()
        for n in users
    ]
    taxonomy = [taxonomy_leaf(f"0{n}", "X", n) for n in (1, 2, 3)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        page_views=views,
        score_feed_a=feed,
        taxonomy=taxonomy,
    )


@pytest.fixture(params=["awkward_tables", "crowded_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_keys(rows: list[dict], *keys: str) -> dict[tuple, dict]:
    by_key = {tuple(row[key] for key in keys): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_close_counts(
    estimated: dict, exact: dict, exact_column: str, *estimated_columns: str
) -> None:
    assert estimated.keys() == exact.keys()
    for key, exact_row in exact.items():
        assert estimated[key][exact_column] == exact_row[exact_column]
        for column in estimated_columns:
            assert estimated[key][column] == pytest.approx(
                exact_row[column], rel=0.05, abs=2
            )


def test_campaign_reach(spark, tables):
    keys = ("level", "utm_source", "utm_medium", "utm_campaign")
    estimated = index_by_keys(
        collect_spark_rows(approx_campaign_reach(spark, tables)), *keys
    )
    assert_close_counts(
        estimated,
        index_by_keys(collect_sql_rows(tables, EXACT_CAMPAIGN_REACH), *keys),
        "touches",
        "reach",
    )


def test_rolling_visitors(spark, tables):
    estimated = index_by_keys(
        collect_spark_rows(approx_rolling_visitors(spark, tables)), "dt", "site"
    )
    exact = index_by_keys(
        collect_sql_rows(tables, EXACT_ROLLING_VISITORS), "dt", "site"
    )
    assert_close_counts(
        estimated, exact, "views", "visitors_1d", "visitors_7d", "visitors_to_date"
    )


def test_rolling_visitors_update_incrementally(spark, tmp_path):
    earlier_views = [
        view("old", "10:00:00", dt="2023-06-13"),
        view("", "10:00:00", dt="2023-06-14"),
    ]
    approx_rolling_visitors(
        spark, make_inputs(spark, page_views=earlier_views), str(tmp_path)
    )
    new_inputs = make_inputs(spark, page_views=[view("new", "10:00:00")])
    report = approx_rolling_visitors(
        spark, new_inputs, str(tmp_path), period=Period.day(date(2023, 6, 20))
    )
    assert [row[2:] for row in collect_tuples(report)] == [(1, 1, 2, 3)]


def test_session_quantiles(spark, tables):
    durations = defaultdict(list)
    for session in collect_sql_rows(
        tables, f"SELECT * FROM ({SESSION_SUMMARIES}) WHERE views > 1 ORDER BY seconds"
    ):
        durations[session["landing_site"], session["device"]].append(session["seconds"])

    estimated = index_by_keys(
        collect_spark_rows(approx_session_quantiles(spark, tables)),
        "landing_site",
        "device",
    )
    assert estimated.keys() == durations.keys()
    for key, seconds in durations.items():
        assert estimated[key]["sessions"] == len(seconds)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            value = estimated[key][column]
            assert value in seconds
            assert bisect_left(seconds, value) <= (quantile + 0.005) * len(seconds) + 1
            assert bisect_right(seconds, value) >= (quantile - 0.005) * len(seconds) - 1


def test_top_pages(spark, tables):
    estimated = index_by_keys(
        collect_spark_rows(approx_top_pages(spark, tables)), "dt", "host", "path"
    )
    exact = index_by_keys(
        collect_sql_rows(tables, EXACT_PAGE_COUNTS), "dt", "host", "path"
    )
    assert {
        page for page, row in exact.items() if row["views"] >= 0.005 * row["day_views"]
    } <= estimated.keys()
    for page, row in estimated.items():
        assert row["day_views"] == exact[page]["day_views"]
        assert exact[page]["views"] >= 0.004 * row["day_views"]
        assert abs(row["views"] - exact[page]["views"]) <= 0.001 * row["day_views"]


def test_audience_overlap(spark, tables):
    audiences = defaultdict(set)
    for member in collect_sql_rows(tables, AUDIENCE_MEMBERS):
        audiences[member["code"]].add(member["uida"])

    estimated = collect_tuples(approx_audience_overlap(spark, tables))
    assert [row[:2] for row in estimated] == list(combinations(sorted(audiences), 2))
    for code_a, code_b, approx_union, approx_intersection in estimated:
        exact_union = len(audiences[code_a] | audiences[code_b])
        exact_intersection = len(audiences[code_a] & audiences[code_b])
        assert max(
            abs(approx_union - exact_union),
            abs(approx_intersection - exact_intersection),
        ) <= max(2, 0.05 * exact_union)
        assert 0 <= approx_intersection <= approx_union


def test_audience_ranks(spark, tables):
    estimated = index_by_keys(
        collect_spark_rows(approx_audience_ranks(spark, tables)), "uida", "unique_key"
    )
    groups = defaultdict(list)
    for row in collect_sql_rows(
        tables, f"SELECT * FROM ({RANKED_TOTALS}) WHERE rank IS NOT NULL ORDER BY rank"
    ):
        groups[row["unique_key"], row["inactive"]].append(
            {**estimated.pop((row["uida"], row["unique_key"])), **row}
        )
    assert not estimated

    for (_, inactive), rows in groups.items():
        tie_groups = defaultdict(list)
        for row in rows:
            tie_groups[row["pvck"], row["scoring"]].append(row["rank"])
        ranks = [row["approx_rank"] for row in rows]
        tolerance = math.ceil(len(rows) / 100)
        assert ranks == sorted(ranks) and 0 <= ranks[0] and ranks[-1] < len(rows)
        for row in rows:
            tied_ranks = tie_groups[row["pvck"], row["scoring"]]
            assert (
                tied_ranks[0] - tolerance
                <= row["approx_rank"]
                <= tied_ranks[-1] + tolerance
            )
            assert row["group_size"] == len(rows)
            assert row["approx_group"] == (row["approx_rank"] // 10_000 + 1) * (
                -1 if inactive else 1
            )
