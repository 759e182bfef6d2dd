"""Interest scores and the date-partitioned feed that exports them for audience ranking."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numbers import format_score
from footfall.operators.rows import exclude_users
from footfall.operators.scoring import (
    Scorer,
    percentile,
    share_of_peak,
    compute_z_scores,
    with_score_band,
    with_category_codes,
)
from footfall.operators.signals import CategorizedLogs, sum_signals
from footfall.period import ALL_DAYS, Period
from footfall.plans.interests.signals import (
    interest_signals,
    get_weeks_to_overwrite,
    read_categorized_logs,
)
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules
from footfall.sources.legacy_csv import write_feeds
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import Inputs, Source, read_table

_WEEK = timedelta(days=7)


def _materialize_positive_signals(signals: DataFrame) -> DataFrame:
    return materialize(signals.where(F.col("ck") > 0))


def interest_scores_weekly(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    output_date: date | None = None,
    scorer: Scorer = percentile,
    taxonomy: Source | DataFrame | None = None,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Score positive signals, add their category codes, and write them as EUC-KR CSV to ``<output>/date=<dt>``.

    Excluded users are removed after scoring, so changing the exclusion list does not affect other users' scores. The
    returned rows also include each score's underlying ``ck``, which is omitted from the feed.

    Args:
        period: Each week overlapping it is scored independently and dated the following Monday.
        output_date: If set, score exactly the days of ``period``, whatever its length, as one window with this date.
        scorer: The scoring function.
        taxonomy: Overrides the taxonomy source in ``inputs``, for example with a ``TaxonomyCsv``.
    """
    inputs = Inputs.of(inputs, taxonomy=taxonomy)
    taxonomy_df = read_table(spark, inputs, "taxonomy")
    inputs = Inputs.of(inputs, taxonomy=taxonomy_df)

    if output_date is None:
        period = period.whole_weeks()
        signals = _materialize_positive_signals(
            interest_signals(spark, inputs, period=period, rules=rules)
        )
        weeks = get_weeks_to_overwrite(spark, inputs, period)
    else:
        weeks = [output_date - _WEEK]
        single_window_logs = (
            df.withColumn("week", F.lit(weeks[0]))
            for df in read_categorized_logs(spark, inputs, period, rules)
        )
        signals = _materialize_positive_signals(
            sum_signals(CategorizedLogs(*single_window_logs))
        )

    scores_with_codes = with_category_codes(
        with_score_band(scorer(signals)), taxonomy_df, unique_leaf=rules.unique_leaf
    )
    dt = F.date_add("week", _WEEK.days).cast("string").alias("dt")
    eligible_scores = exclude_users(
        scores_with_codes, read_table(spark, inputs, "excluded_users")
    )
    scores = materialize(
        eligible_scores.select("uida", "code", "scoring", "quantile", "type", dt, "ck")
    )
    feed = scores.drop("ck").withColumn("scoring", format_score(F.col("scoring")))
    write_feeds(
        feed,
        resolve_output_folder(spark, output),
        [str(week + _WEEK) for week in weeks],
    )
    return scores


def interest_percentile_scores(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Score each positive signal by its percentile within its week, category and type, and add the score band."""
    return with_score_band(
        percentile(
            _materialize_positive_signals(
                interest_signals(spark, inputs, period=period, rules=rules)
            )
        )
    )


def interest_peak_scores(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Score each positive signal as a percentage of the maximum for its week, category and type, and add the score band."""
    return with_score_band(
        share_of_peak(
            _materialize_positive_signals(
                interest_signals(spark, inputs, period=period, rules=rules)
            )
        )
    )


def interest_standard_scores(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Compute the z-score of each non-zero signal relative to all of that week's users, including zero values."""
    return compute_z_scores(
        materialize(interest_signals(spark, inputs, period=period, rules=rules))
    )
