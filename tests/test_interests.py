"""Test interest signals, scores and matrices on hand-computed cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall import InterestRules, Period
from footfall.operators.matrix import feature_columns
from footfall.operators.scoring import percentile, share_of_peak
from footfall.operators.signals import DISPLAY_AD, SERVICE, SHOPPING
from footfall.plans.interests.matrix import (
    interest_matrix_weekly,
    read_matrices,
    unpivot_matrices,
)
from footfall.plans.interests.scores import (
    interest_scores_weekly,
    interest_standard_scores,
)
from footfall.plans.interests.signals import interest_event_counts, interest_signals
from footfall.sources.legacy_csv import FeedCsv, feed_path_template
from footfall.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_tuples
from tests.rows import ad_click, make_inputs, taxonomy_leaf, shop_click, service_event

FIRST_WEEK = date(2023, 6, 19)
SECOND_WEEK = date(2023, 6, 26)


@pytest.fixture
def thrice_listed(spark):
    """Build inputs with four clicks on two ads whose category appears three times in the taxonomy, under two parents."""
    return make_inputs(
        spark,
        ad_events=[ad_click("u", ad_id) for ad_id in ("1", "1", "1", "2")],
        ad_catalog=[
            {"ads_id": 1, "ads_name": "banner_x_sale"},
            {"ads_id": 2, "ads_name": "widget_x_sale_v2"},
        ],
        campaign_catalog=[
            {"campaign_name": name, "business_cate_large": "X"}
            for name in ("sale", "s ale")
        ],
        taxonomy=[
            taxonomy_leaf("001", "X", 1, "A"),
            taxonomy_leaf("002", "X", 2, "A"),
            taxonomy_leaf("003", "X", 3, "B"),
        ],
    )


def test_duplicate_leaf_multiplies_ad_interest_and_yields_one_code_per_parent(
    spark, thrice_listed
):
    assert collect_tuples(
        interest_scores_weekly(spark, thrice_listed).select("code", "ck")
    ) == [("001", 6), ("003", 6)]
    assert collect_tuples(interest_event_counts(spark, thrice_listed)) == [
        (FIRST_WEEK, "u", "X", DISPLAY_AD, 4, 1)
    ]


def test_unique_leaf_counts_only_first_occurrence(spark, thrice_listed):
    scores = interest_scores_weekly(
        spark, thrice_listed, rules=InterestRules(unique_leaf=True)
    )
    assert collect_tuples(scores.select("code", "ck")) == [("001", 2)]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (InterestRules(ad_name_patterns=("^wid",)), [(3,)]),
        (InterestRules(click_event="tap"), []),
        (InterestRules(placements=("footer",)), []),
    ],
)
def test_ad_rules_are_configurable(spark, thrice_listed, rules, expected):
    assert (
        collect_tuples(interest_signals(spark, thrice_listed, rules=rules).select("ck"))
        == expected
    )


def test_categories_are_mapped_once_and_period_filters_both_date_formats(spark):
    inputs = make_inputs(
        spark,
        service_activity=[
            service_event("u", "old", 2),
            service_event("u", "old", 2),
            service_event("u", "old", None),
            service_event("u", "old", 9, "2023-06-21"),
        ],
        shopping_logs=[
            shop_click("u", "old"),
            shop_click("u", "old", ""),
            shop_click("u", "old", "x", "2023-06-21"),
        ]
        * 2,
        category_map=[
            {"raw_category": "old", "category": "newer"},
            {"raw_category": "newer", "category": "newest"},
        ],
    )
    signals = interest_signals(spark, inputs, period=Period.day(date(2023, 6, 20)))
    assert collect_tuples(signals) == [
        (FIRST_WEEK, "u", "newer", SHOPPING, 2),
        (FIRST_WEEK, "u", "newer", SERVICE, 4),
    ]


def test_excluded_users_remain_in_scoring_population(spark):
    activity = [service_event("small", "X", 1), service_event("large", "X", 4)]
    inputs = make_inputs(
        spark,
        service_activity=activity,
        taxonomy=[taxonomy_leaf("01", "X", 1)],
        excluded_users=[{"uida": "large"}],
    )
    assert collect_tuples(interest_scores_weekly(spark, inputs)) == [
        ("small", "01", 50.0, 3, SERVICE, "2023-06-26", 1)
    ]
    assert collect_tuples(
        interest_scores_weekly(spark, inputs, scorer=share_of_peak).select(
            "scoring", "quantile"
        )
    ) == [(25.0, 4)]


def test_output_date_scores_whole_period_as_single_feed(spark, tmp_path):
    activity = [
        service_event("회원", "X", 1),
        service_event("회원", "X", 2, "2023-06-27"),
    ]
    inputs = make_inputs(
        spark, service_activity=activity, taxonomy=[taxonomy_leaf("01", "X", 1)]
    )
    scores = interest_scores_weekly(
        spark, inputs, str(tmp_path), output_date=date(2023, 6, 30)
    )

    assert collect_tuples(scores.select("dt", "ck")) == [("2023-06-30", 3)]
    (file,) = tmp_path.glob("date=2023-06-30/*.csv")
    assert file.read_text("euc-kr").splitlines() == [
        "uida,code,scoring,quantile,type,dt",
        "회원,01,100.000000,1,Sub service,2023-06-30",
    ]


def test_rescoring_week_overwrites_feed_even_when_result_is_empty(spark, tmp_path):
    def read_feed_users(day: date) -> list[tuple]:
        return collect_tuples(
            FeedCsv(feed_path_template(str(tmp_path)), day).load(spark).select("uida")
        )

    activity = [
        service_event("first", "X"),
        service_event("second", "X", dt="2023-06-27"),
    ]
    interest_scores_weekly(
        spark,
        make_inputs(
            spark, service_activity=activity, taxonomy=[taxonomy_leaf("01", "X", 1)]
        ),
        str(tmp_path),
    )
    interest_scores_weekly(
        spark,
        make_inputs(spark),
        str(tmp_path),
        period=Period(date(2023, 6, 28), date(2023, 7, 4)),
    )

    assert read_feed_users(date(2023, 6, 26)) == [("first",)]
    assert read_feed_users(date(2023, 7, 3)) == read_feed_users(date(2023, 7, 10)) == []


def test_percentiles_are_cumulative_within_and_across_value_buckets(spark):
    amounts = [1, 1, 2, 10**6, 10**6 + 1, 10**6 + 1, 10**6 + 2, 10**18]
    inputs = make_inputs(
        spark,
        service_activity=[
            service_event(f"u{n}", "X", amount) for n, amount in enumerate(amounts)
        ],
    )
    scores = percentile(materialize(interest_signals(spark, inputs)))
    assert [scoring for (scoring,) in collect_tuples(scores.select("scoring"))] == [
        25,
        25,
        37.5,
        50,
        75,
        75,
        87.5,
        100,
    ]


def test_rerun_without_signals_clears_weekly_feed_and_matrix(spark, tmp_path):
    for uida in ("u", None):
        inputs = make_inputs(
            spark,
            service_activity=[service_event(uida, "X")],
            taxonomy=[taxonomy_leaf("01", "X", 1)],
        )
        interest_scores_weekly(spark, inputs, str(tmp_path / "feeds"))
        interest_matrix_weekly(spark, inputs, str(tmp_path / "matrices"))
        feed = FeedCsv(feed_path_template(str(tmp_path / "feeds")), SECOND_WEEK).load(
            spark
        )
        (matrix,) = read_matrices(spark, str(tmp_path / "matrices"))
        assert feed.count() == matrix.count() == (1 if uida else 0)


def test_matrix_width_can_exceed_pivot_max_values(spark, spark_setting):
    spark_setting("spark.sql.pivotMaxValues", 2)
    inputs = make_inputs(
        spark, service_activity=[service_event("u", category) for category in "XYZ"]
    )
    assert collect_tuples(interest_matrix_weekly(spark, inputs)) == [
        (FIRST_WEEK, "u", [1, 1, 1], 3)
    ]


def test_z_score_is_null_for_zero_variance_feature(spark):
    inputs = make_inputs(
        spark,
        service_activity=[
            service_event("a", "same", 3),
            service_event("b", "same", 3),
            service_event("a", "own", 5),
        ],
    )
    scores = interest_standard_scores(spark, inputs).select(
        "category", "uida", "z_score"
    )
    assert collect_tuples(scores) == [
        ("own", "a", 1.0),
        ("same", "a", None),
        ("same", "b", None),
    ]


def test_unpivoting_stored_matrices_returns_non_zero_signals(
    spark, awkward_tables, tmp_path
):
    interest_matrix_weekly(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        unpivot_matrices(spark, str(tmp_path)),
        interest_signals(spark, awkward_tables).where(F.col("ck") != 0),
    )


def test_matrix_schema_is_per_week_and_rerun_overwrites_only_target_week(
    spark, tmp_path
):
    activity = [
        service_event("u", "a", 1),
        service_event("u", "A", 0),
        service_event("u", "gone", 3, "2023-06-27"),
    ]
    interest_matrix_weekly(
        spark, make_inputs(spark, service_activity=activity), str(tmp_path)
    )
    rerun_inputs = make_inputs(
        spark, service_activity=[service_event("v", "new", 7, "2023-07-02")]
    )
    interest_matrix_weekly(
        spark, rerun_inputs, str(tmp_path), period=Period.day(SECOND_WEEK)
    )

    week1_df, week2_df = read_matrices(spark, str(tmp_path))
    assert feature_columns(week1_df) == {"f0": "A&Sub service", "f1": "a&Sub service"}
    assert feature_columns(week2_df) == {"f0": "new&Sub service"}
    assert collect_tuples(week1_df) + collect_tuples(week2_df) == [
        ("u", 0, 1, FIRST_WEEK),
        ("v", 7, SECOND_WEEK),
    ]
