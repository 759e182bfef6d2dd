"""Tests for model accuracy on holdout data, absence of data leakage, and handling of empty inputs."""

import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall import Inputs
from footfall.models.ads import ad_click_prediction, campaign_category_inference
from footfall.models.automation import (
    automated_visitor_detection,
    bounce_rate_people_only,
)
from footfall.models.interests import (
    category_recommendations,
    interest_clusters,
    lookalike_audiences,
)
from footfall.models.visitors import bounce_prediction, return_visit_prediction
from footfall.plans.interests.plain_sql import (
    AD_DIMENSION_LOAD,
    AD_EVENTS,
    POSITIVE_SIGNALS,
)
from footfall.plans.traffic.bounce import bounce_rate_daily
from footfall.plans.traffic.plain_sql import VALID_VIEWS, SESSION_SUMMARIES
from footfall.sources.tables import read_table
from footfall.sources.versions import VersionedFolder
from tests.compare import (
    assert_same_rows,
    run_sql,
    collect_spark_rows,
    collect_sql_rows,
    collect_tuples,
)
from tests.rows import (
    ad_click,
    format_time_of_day,
    make_df,
    make_inputs,
    taxonomy_leaf,
    read_rows,
    shop_click,
    service_event,
    view,
)

HOLDOUT_START_DATE = "2023-06-30"


def auc(labels, scores) -> float:
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_positives = labels.sum()
    return (
        (ranks[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def read_latest_version(spark, path) -> list[dict]:
    return collect_spark_rows(
        spark.read.parquet(VersionedFolder(spark, str(path)).latest())
    )


def test_bounce_prediction(spark, medium_tables, tmp_path):
    result_df = bounce_prediction(spark, medium_tables, str(tmp_path))
    sessions_sql = f"SELECT dt, zuid, device, session_start, views = 1 AS bounced FROM ({SESSION_SUMMARIES})"
    assert_same_rows(
        result_df.drop("probability"),
        run_sql(medium_tables, f"{sessions_sql} WHERE dt >= '{HOLDOUT_START_DATE}'"),
    )

    predictions, (metrics,) = result_df.select(
        "bounced", "probability"
    ).toArrow().to_pandas(), read_latest_version(spark, tmp_path / "quality")
    assert auc(predictions.bounced, predictions.probability) >= 0.58
    assert abs(predictions.probability.mean() - predictions.bounced.mean()) <= 0.07
    assert metrics["auc"] == pytest.approx(
        auc(predictions.bounced, predictions.probability), abs=1e-3
    )
    assert (metrics["trials"], metrics["observed_rate"]) == (
        len(predictions),
        pytest.approx(predictions.bounced.mean()),
    )


def test_bounce_prediction_uses_only_landing_view_from_holdout_days(
    spark, small_tables
):
    views_df = read_table(spark, small_tables, "page_views")
    known_zuids = [
        row.zuid
        for row in views_df.select("zuid").dropna().distinct().orderBy("zuid").take(20)
    ]
    landing_views = [
        view(zuid, "10:00:00", dt="2023-07-02") for zuid in [*known_zuids, "unknown"]
    ]
    later_views = [
        view(row["zuid"], "10:05:00", "news", dt="2023-07-02") for row in landing_views
    ]
    other_sessions = [
        view(zuid, "08:00:00", dt=dt)
        for zuid in known_zuids
        for dt in (HOLDOUT_START_DATE, "2023-07-02")
    ]

    def predict(holdout_rows: list[dict]):
        input_df = views_df.where(F.col("dt") < HOLDOUT_START_DATE).union(
            make_df(spark, "page_views", holdout_rows)
        )
        return bounce_prediction(spark, Inputs(page_views=input_df)).where(
            "hour(session_start) = 10"
        )

    landing_only_df = predict(landing_views)
    all_views_df = predict(landing_views + later_views + other_sessions)
    assert [
        collect_tuples(df.groupBy("bounced").count())
        for df in (landing_only_df, all_views_df)
    ] == [[(True, 21)], [(False, 21)]]
    assert_same_rows(landing_only_df.drop("bounced"), all_views_df.drop("bounced"))


def test_return_visit_prediction(spark, medium_tables):
    result_df = return_visit_prediction(spark, medium_tables)
    visitors_sql = f"""SELECT zuid, max(dt) >= '{HOLDOUT_START_DATE}' AS returned FROM ({VALID_VIEWS})
                   GROUP BY zuid HAVING min(dt) < '{HOLDOUT_START_DATE}'"""
    assert_same_rows(
        result_df.drop("probability"), run_sql(medium_tables, visitors_sql)
    )
    _, returned, probabilities = zip(*collect_tuples(result_df))
    assert auc(returned, probabilities) >= 0.75

    views_df = read_table(spark, medium_tables, "page_views")
    no_returns_df = views_df.withColumn(
        "zuid",
        F.when(F.col("dt") < HOLDOUT_START_DATE, F.col("zuid")).otherwise("stranger"),
    )
    masked_result_df = return_visit_prediction(
        spark, Inputs(medium_tables, page_views=no_returns_df)
    )
    assert [row[2] for row in collect_tuples(masked_result_df)] == pytest.approx(
        probabilities, abs=1e-6
    )


def test_ad_click_prediction(spark, medium_tables):
    result_df = ad_click_prediction(spark, medium_tables)
    exposures_sql = f"""SELECT uida, ads_id, prop_pos, count(*) AS shown, count(*) FILTER (event = 'click') AS n_clicks
                    FROM ({AD_EVENTS})
                    WHERE event IN ('impression', 'click') AND uida <> '' AND ads_id IS NOT NULL
                      AND dt >= '{HOLDOUT_START_DATE}'
                    GROUP BY ALL"""
    assert_same_rows(
        result_df.drop("probability"), run_sql(medium_tables, exposures_sql)
    )
    events = [
        (i < clicks, probability)
        for *_, shown, clicks, probability in collect_tuples(result_df)
        for i in range(shown)
    ]
    assert auc(*zip(*events)) >= 0.60

    is_training = F.col("dt") < HOLDOUT_START_DATE
    ad_events_df = read_table(spark, medium_tables, "ad_events")
    masked_inputs = Inputs(
        medium_tables,
        ad_events=ad_events_df.where(is_training).union(
            ad_events_df.where(~is_training).replace("click", "impression", "event")
        ),
        service_activity=read_table(spark, medium_tables, "service_activity").where(
            is_training
        ),
    )
    expected = [row[-1] for row in collect_tuples(result_df)]
    assert [
        row[-1] for row in collect_tuples(ad_click_prediction(spark, masked_inputs))
    ] == pytest.approx(expected, abs=1e-6)


def test_campaign_category_inference(spark, medium_tables):
    result_df = campaign_category_inference(spark, medium_tables)
    campaigns_sql = f"""SELECT campaign, count(DISTINCT uida) AS clickers, arg_min_null(depth1, row_order) AS listed_depth1
                    FROM ({AD_EVENTS}) JOIN ({AD_DIMENSION_LOAD}) USING (ads_id) LEFT JOIN taxonomy ON depth4 = category
                    WHERE event = 'click' AND uida <> '' AND campaign <> ''
                    GROUP BY campaign"""
    assert_same_rows(
        result_df.drop("predicted_depth1"), run_sql(medium_tables, campaigns_sql)
    )
    assert (
        mean(
            listed == predicted
            for _, clickers, listed, predicted in collect_tuples(result_df)
            if listed and clickers >= 10
        )
        >= 0.6
    )

    no_catalog_inputs = Inputs(
        medium_tables,
        campaign_catalog=read_table(spark, medium_tables, "campaign_catalog").limit(0),
    )
    assert_same_rows(
        campaign_category_inference(spark, no_catalog_inputs).drop("listed_depth1"),
        result_df.drop("listed_depth1"),
    )


def test_interest_clusters(spark, medium_tables, tmp_path):
    user_categories = run_sql(
        medium_tables,
        f"SELECT DISTINCT uida, category FROM ({POSITIVE_SIGNALS}) WHERE uida <> ''",
    ).to_pandas()
    indicators = pd.crosstab(user_categories.uida, user_categories.category)
    vectors = indicators.div(np.sqrt(indicators.sum(axis=1)), axis=0)
    result = (
        interest_clusters(spark, medium_tables, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("uida")
        .sort_index()
    )
    assert result.categories.to_dict() == indicators.sum(axis=1).to_dict()

    centroids = vectors.groupby(result.cluster).mean()
    distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert list(result.distance) == pytest.approx(
        distances[np.arange(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (
        result.distance.sum()
        <= 0.92 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )
    for model_row in read_latest_version(spark, tmp_path / "model"):
        assert model_row["size"] == (result.cluster == model_row["cluster"]).sum()
        assert model_row["mean"] == pytest.approx(
            centroids.loc[model_row["cluster"], model_row["category"]]
        )


def test_category_recommendations_outperform_popularity_baseline(spark, medium_tables):
    train_categories = defaultdict(set)
    holdout_categories = defaultdict(set)
    for row in collect_sql_rows(
        medium_tables,
        f"SELECT *, week = max(week) OVER () AS is_last FROM ({POSITIVE_SIGNALS}) WHERE uida <> ''",
    ):
        (holdout_categories if row["is_last"] else train_categories)[row["uida"]].add(
            row["category"]
        )
    user_counts = Counter(
        category for seen in train_categories.values() for category in seen
    )
    popular_categories = sorted(
        user_counts, key=lambda category: (-user_counts[category], category)
    )

    recommendations = defaultdict(list)
    for user, position, category, score in collect_tuples(
        category_recommendations(spark, medium_tables)
    ):
        recommendations[user].append((position, category, score))
    hits = baseline_hits = 0
    for user, seen in train_categories.items():
        unseen = [category for category in popular_categories if category not in seen]
        positions, categories, scores = zip(*recommendations.pop(user))
        assert positions == tuple(range(1, min(5, len(unseen)) + 1))
        assert len(set(categories) & set(unseen)) == len(positions)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(holdout_categories[user].intersection(categories))
        baseline_hits += len(holdout_categories[user].intersection(unseen[:5]))
    assert not recommendations
    assert hits >= 1.2 * baseline_hits


def test_recommendations_fall_back_to_other_groups_and_ignore_holdout_week(spark):
    activity = [
        service_event("a", "X"),
        service_event("b", "Y"),
        service_event("b", "Z"),
        service_event("a", "Y", dt="2023-06-27"),
        service_event("c", "W", dt="2023-06-27"),
    ]
    inputs = make_inputs(
        spark,
        service_activity=activity,
        taxonomy=[
            taxonomy_leaf("1", "X", 1, top="one"),
            taxonomy_leaf("2", "Y", 2, top="two"),
        ],
    )
    assert [
        row[:3] for row in collect_tuples(category_recommendations(spark, inputs))
    ] == [("a", 1, "Y"), ("a", 2, "Z"), ("b", 1, "X")]


def test_lookalike_audiences(spark, medium_tables, tmp_path):
    result_df = lookalike_audiences(spark, medium_tables, str(tmp_path))
    user_departments_sql = """SELECT uida, department,
                     EXISTS (FROM shopping_logs s WHERE s.uida = users.uida AND accounts_category_1 = department)
                     AS is_seed
              FROM (SELECT DISTINCT uida FROM service_activity WHERE uida <> '') users,
                   (SELECT DISTINCT accounts_category_1 AS department FROM shopping_logs
                    WHERE department IS NOT NULL)"""
    assert_same_rows(
        result_df.drop("score"), run_sql(medium_tables, user_departments_sql)
    )

    predictions = result_df.toArrow().to_pandas()
    auc_by_department = {
        department: auc(group.is_seed, group.score)
        for department, group in predictions.groupby("department")
    }
    assert (
        predictions.score.between(0, 1).all()
        and mean(auc_by_department.values()) >= 0.65
    )
    assert {
        row["department"]: row["auc"]
        for row in read_latest_version(spark, tmp_path / "quality")
    } == pytest.approx(auc_by_department, abs=0.005)

    is_masked_user = F.col("uida").eqNullSafe(
        predictions[predictions.is_seed].uida.max()
    )
    masked_shopping_df = read_table(spark, medium_tables, "shopping_logs").where(
        ~is_masked_user
    )
    masked_result_df = lookalike_audiences(
        spark, Inputs(medium_tables, shopping_logs=masked_shopping_df)
    )
    assert_same_rows(
        masked_result_df.where(is_masked_user).drop("is_seed"),
        result_df.where(is_masked_user).drop("is_seed"),
    )


def test_detects_disguised_crawlers_and_shared_cookies(spark):
    rng = random.Random(11)

    def generate_views(
        zuid: str, user_agents: list[str], min_gap: int, max_gap: int
    ) -> list[dict]:
        seconds = np.cumsum([rng.randint(min_gap, max_gap) for _ in range(40)])
        return [
            view(
                zuid,
                format_time_of_day(second),
                path=f"/{rng.randrange(30)}",
                access_useragent=rng.choice(user_agents),
            )
            for second in seconds
        ]

    page_views = [
        *(
            row
            for i in range(60)
            for row in generate_views(f"person{i}", ["Browser/1"], 3, 300)
        ),
        *(
            row
            for i in range(4)
            for row in generate_views(f"declared{i}", ["Examplebot/1"], 3 + i, 4 + i)
        ),
        *generate_views("disguised", ["Browser/1"], 5, 6),
        *generate_views("shared", [f"Browser/{i}" for i in range(20)], 1, 20),
        view("passer-by", ""),
    ]
    inputs = make_inputs(spark, page_views=page_views)
    verdicts = dict(
        collect_tuples(
            automated_visitor_detection(spark, inputs).select("zuid", "verdict")
        )
    )
    assert (verdicts["disguised"], verdicts["shared"]) == ("crawler", "shared_cookie")
    assert Counter(verdicts.values()) == {
        "person": 61,
        "crawler": 5,
        "shared_cookie": 1,
    }

    human_inputs = make_inputs(
        spark,
        page_views=[row for row in page_views if verdicts[row["zuid"]] == "person"],
    )
    assert_same_rows(
        bounce_rate_people_only(spark, inputs), bounce_rate_daily(spark, human_inputs)
    )


PREDICTION_COLUMN_BY_JOB = {
    bounce_prediction: "probability",
    return_visit_prediction: "probability",
    automated_visitor_detection: "crawler_score",
    ad_click_prediction: "probability",
    campaign_category_inference: "predicted_depth1",
    interest_clusters: "distance",
    category_recommendations: "score",
    lookalike_audiences: "score",
}


@pytest.mark.parametrize("job", PREDICTION_COLUMN_BY_JOB)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert collect_tuples(job(spark, empty_tables)) == []


@pytest.mark.parametrize("job", PREDICTION_COLUMN_BY_JOB)
def test_predicts_every_row_without_usable_training_data(spark, job):
    inputs = make_inputs(
        spark,
        page_views=[
            view("", "", dt="2023-06-01"),
            view("a", "10:00:00", path="", device="unknown"),
        ],
        ad_events=[{**ad_click("u", "1"), "prop_pos": None}, ad_click("u", "2")],
        ad_catalog=[{"ads_id": 1, "ads_name": "banner_x_sale"}],
        service_activity=[
            service_event("v", None),
            service_event("w", "X"),
            service_event("x", ""),
            service_event("w", "X", dt="2023-06-27"),
        ],
        shopping_logs=[shop_click(None, None)],
        taxonomy=[taxonomy_leaf("1", "other", 1)],
    )
    predictions = (
        job(spark, inputs).toArrow().to_pandas()[PREDICTION_COLUMN_BY_JOB[job]]
    )
    assert len(predictions) > 0 and predictions.notna().all()


def test_crawler_detection_agrees_with_manual_labels(spark, medium_tables):
    labels_by_visitor = defaultdict(set)
    for label in read_rows(medium_tables, "visitor_labels"):
        labels_by_visitor[label["zuid"]].add(label["kind"])
    verdicts = collect_tuples(
        automated_visitor_detection(spark, medium_tables).select("zuid", "verdict")
    )
    human_predictions, crawler_predictions = (
        [
            verdict == "crawler"
            for zuid, verdict in verdicts
            if labels_by_visitor[zuid] == {kind}
        ]
        for kind in ("person", "crawler")
    )
    assert mean(human_predictions) < 0.03 and mean(crawler_predictions) > 0.5
