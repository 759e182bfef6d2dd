"""Check that every job with an exact result matches its reference SQL on edge-case and empty tables."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from footfall.plans.audiences import feeds, overlap, ranking, weekly
from footfall.plans.audiences import plain_sql as audience_sql
from footfall.plans.campaigns import dwell, outcomes, touches
from footfall.plans.campaigns import plain_sql as campaign_sql
from footfall.plans.interests import ads, conversions, matrix, profiles, scores, signals
from footfall.plans.interests import plain_sql as interest_sql
from footfall.plans.traffic import bounce, journeys, quality, sessions, visitors
from footfall.plans.traffic import plain_sql as traffic_sql
from tests.compare import assert_same_rows, physical_plan, run_sql

REFERENCE_SQL_BY_JOB = {
    quality.parsed_page_views: traffic_sql.PARSED_PAGE_VIEWS,
    quality.clean_page_views: traffic_sql.CLEAN_PAGE_VIEWS,
    quality.page_view_validation: traffic_sql.PAGE_VIEW_VALIDATION,
    quality.heavy_visitors: traffic_sql.HEAVY_VISITORS,
    bounce.bounce_rate_daily: traffic_sql.BOUNCE_RATE_DAILY,
    bounce.bounce_rate_devices_apart: traffic_sql.BOUNCE_RATE_DEVICES_APART,
    bounce.bounce_rate_late_rerun: traffic_sql.BOUNCE_RATE_LATE_RERUN,
    bounce.bounce_rate_breakdown: traffic_sql.BOUNCE_RATE_BREAKDOWN,
    bounce.bounce_rate_trend: traffic_sql.BOUNCE_RATE_TREND,
    sessions.sessionize_page_views: traffic_sql.SESSIONIZE_PAGE_VIEWS,
    sessions.sessionize_events: traffic_sql.SESSIONIZE_EVENTS,
    sessions.session_summaries: traffic_sql.SESSION_SUMMARIES,
    sessions.session_timeout_sweep: traffic_sql.SESSION_TIMEOUT_SWEEP,
    journeys.site_transitions: traffic_sql.SITE_TRANSITIONS,
    journeys.site_funnel: traffic_sql.SITE_FUNNEL,
    journeys.page_engagement: traffic_sql.PAGE_ENGAGEMENT,
    visitors.visit_history_upsert: traffic_sql.VISIT_HISTORY_UPSERT,
    visitors.visitor_recency_segments: traffic_sql.VISITOR_RECENCY_SEGMENTS,
    visitors.visitor_retention: traffic_sql.VISITOR_RETENTION,
    touches.utm_touches: campaign_sql.UTM_TOUCHES,
    touches.views_after_touch: campaign_sql.VIEWS_AFTER_TOUCH,
    touches.last_touch_attribution: campaign_sql.LAST_TOUCH_ATTRIBUTION,
    dwell.campaign_dwell_daily: campaign_sql.CAMPAIGN_DWELL_DAILY,
    dwell.campaign_dwell_backfill: campaign_sql.CAMPAIGN_DWELL_BACKFILL,
    dwell.campaign_dwell_users: campaign_sql.CAMPAIGN_DWELL_USERS,
    dwell.campaign_dwell_sessions: campaign_sql.CAMPAIGN_DWELL_SESSIONS,
    dwell.campaign_dwell_single_credit: campaign_sql.CAMPAIGN_DWELL_SINGLE_CREDIT,
    outcomes.campaign_bounce_rate: campaign_sql.CAMPAIGN_BOUNCE_RATE,
    outcomes.campaign_credit_models: campaign_sql.CAMPAIGN_CREDIT_MODELS,
    ads.ad_dimension_load: interest_sql.AD_DIMENSION_LOAD,
    ads.ad_click_losses: interest_sql.AD_CLICK_LOSSES,
    ads.ad_click_rates: interest_sql.AD_CLICK_RATES,
    conversions.ad_shopping_conversions: interest_sql.AD_SHOPPING_CONVERSIONS,
    signals.interest_signals: interest_sql.INTEREST_SIGNALS,
    signals.interest_event_counts: interest_sql.INTEREST_EVENT_COUNTS,
    signals.unmapped_categories: interest_sql.UNMAPPED_CATEGORIES,
    matrix.interest_matrix_weekly: interest_sql.INTEREST_MATRIX_WEEKLY,
    scores.interest_scores_weekly: interest_sql.INTEREST_SCORES_WEEKLY,
    scores.interest_percentile_scores: interest_sql.INTEREST_PERCENTILE_SCORES,
    scores.interest_peak_scores: interest_sql.INTEREST_PEAK_SCORES,
    scores.interest_standard_scores: interest_sql.INTEREST_STANDARD_SCORES,
    profiles.user_top_interests: interest_sql.USER_TOP_INTERESTS,
    profiles.interest_taxonomy_rollup: interest_sql.INTEREST_TAXONOMY_ROLLUP,
    profiles.interest_weekly_drift: interest_sql.INTEREST_WEEKLY_DRIFT,
    feeds.audience_totals: audience_sql.AUDIENCE_TOTALS,
    feeds.audience_feed_upsert: audience_sql.AUDIENCE_FEED_UPSERT,
    feeds.score_feed_agreement: audience_sql.SCORE_FEED_AGREEMENT,
    ranking.audience_ranking: audience_sql.AUDIENCE_RANKING,
    ranking.audience_segment_sizes: audience_sql.AUDIENCE_SEGMENT_SIZES,
    ranking.audience_export: audience_sql.AUDIENCE_EXPORT,
    ranking.audience_tier_changes: audience_sql.AUDIENCE_TIER_CHANGES,
    ranking.audience_decile_profile: audience_sql.AUDIENCE_DECILE_PROFILE,
    overlap.audience_overlap: audience_sql.AUDIENCE_OVERLAP,
    overlap.frequent_interest_sets: audience_sql.FREQUENT_INTEREST_SETS,
    weekly.logs_to_audience_tiers: audience_sql.LOGS_TO_AUDIENCE_TIERS,
}

NON_SCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written during a test, since jobs that store their result do their work in the write."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    # Some steps derive their task count from the row count, so force the plan they would use for large inputs.
    monkeypatch.setattr("footfall.operators.rows._ROWS_WORTH_A_TASK", 1)
    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    return written_dfs


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_matches_sql_on_edge_cases_with_scalable_plan(
    spark, awkward_tables, written, job
):
    result = job(spark, awkward_tables)
    expected = run_sql(awkward_tables, REFERENCE_SQL_BY_JOB[job])
    assert expected.num_rows > 0
    plans = "".join(map(physical_plan, [*written, result]))
    assert [node for node in NON_SCALABLE_PLAN_NODES if node in plans] == []
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_matches_sql_on_empty_tables(spark, empty_tables, job):
    assert_same_rows(
        job(spark, empty_tables), run_sql(empty_tables, REFERENCE_SQL_BY_JOB[job])
    )
