"""Weekly pipeline that builds audience tiers from activity logs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.functions.text import is_non_empty
from footfall.operators.ranking import (
    TIER_SIZE,
    rank_audiences,
    aggregate_tiers,
    sum_scores,
)
from footfall.operators.scoring import Scorer, percentile
from footfall.period import ALL_DAYS, Period
from footfall.plans.audiences.feeds import read_feeds
from footfall.plans.audiences.ranking import RANKING_COLUMNS, publish_dated
from footfall.plans.interests.scores import interest_scores_weekly
from footfall.plans.interests.signals import list_activity_days
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules
from footfall.sources.ledger import get_current_ledger
from footfall.sources.legacy_csv import FeedCsv, feed_path_template
from footfall.sources.partitions import create_empty_df, read_partitions
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import Inputs, get_latest_day, read_table

_logger = logging.getLogger(__name__)

_SCORED_STEP_PREFIX = "scored-"
_RANKED_STEP = "ranked"
_SEGMENT_SIZES_STEP = "sized"

_RANKING_SCHEMA = (
    "dt string, uida string, unique_key string, pvck bigint, rank_group bigint"
)
_TIERS_SCHEMA = "dt string, code string, rank_group bigint, depth4 string, users bigint, pvck bigint"


def _build_run_name(spark: SparkSession, inputs: Inputs | str, period: Period) -> str:
    """Name a run after its date range, so that new log dates start a new run when the period is open-ended."""
    end_date = period.end or max(
        list_activity_days(spark, inputs, period), default=None
    )
    return f"{period.start or 'start'}_{end_date}"


def logs_to_audience_tiers(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    scorer: Scorer = percentile,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
    tier_size: int = TIER_SIZE,
) -> DataFrame:
    """Score the logs, rank the latest scores together with feed B, and report the size and activity of each tier.

    The stages write ``scores``, ``ranking`` and ``tiers`` under ``output``, each reading the previous stage's output.
    Scores are read from the same EUC-KR file that other teams consume, and are ranked only if that file is complete.
    Completed stages are recorded under ``_finished``, so rerunning the same date range resumes an interrupted run.
    Once a run completes, the next starts from scratch and picks up late-arriving rows, new exclusions and a new feed B.
    """
    output = resolve_output_folder(spark, output)
    ledger = get_current_ledger(
        spark,
        f"{output}/_finished/{_build_run_name(spark, inputs, period)}",
        _SEGMENT_SIZES_STEP,
    )
    tiers_schema = StructType.fromDDL(_TIERS_SCHEMA)

    scored_dates = [
        step.removeprefix(_SCORED_STEP_PREFIX)
        for step in ledger.steps()
        if step.startswith(_SCORED_STEP_PREFIX)
    ]
    if scored_dates:
        _logger.info("Resuming after the stages %s", ledger.steps())
        score_date = date.fromisoformat(scored_dates[0])
    else:
        scores = interest_scores_weekly(
            spark, inputs, f"{output}/scores", period=period, scorer=scorer, rules=rules
        )
        score_date = get_latest_day(scores)
        if score_date is None:
            return create_empty_df(spark, tiers_schema)
        ledger.record(f"{_SCORED_STEP_PREFIX}{score_date}")

    if _RANKED_STEP not in ledger:
        score_feed = FeedCsv(feed_path_template(f"{output}/scores"), score_date)
        feeds = read_feeds(spark, Inputs.of(inputs, score_feed_a=score_feed)).where(
            is_non_empty("uida")
        )
        publish_dated(
            rank_audiences(sum_scores(feeds), tier_size).select(*RANKING_COLUMNS),
            f"{output}/ranking",
            score_date,
        )
        ledger.record(_RANKED_STEP)

    if _SEGMENT_SIZES_STEP not in ledger:
        ranking = read_partitions(
            spark,
            f"{output}/ranking",
            StructType.fromDDL(_RANKING_SCHEMA),
            [str(score_date)],
        )
        tiers = aggregate_tiers(ranking, read_table(spark, inputs, "taxonomy"))
        publish_dated(
            tiers.select("code", "rank_group", "depth4", "users", "pvck"),
            f"{output}/tiers",
            score_date,
        )
        ledger.record(_SEGMENT_SIZES_STEP)

    return read_partitions(spark, f"{output}/tiers", tiers_schema, [str(score_date)])
