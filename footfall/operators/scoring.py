"""Score a user's ``ck`` against their peers: the users with the same week, category and type.

Popular categories skew the data, so no scorer uses a window over users. Each aggregates the signals into a small
statistics table and joins it back. The signals are read twice, so pass a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import percent, score_band
from footfall.operators.catalogs import (
    LEAF_LEVELS,
    LEAF_AND_PARENT_LEVELS,
    deduplicate_taxonomy,
)
from footfall.operators.signals import FEATURE_KEYS
from footfall.sources.scratch import materialize

Scorer = Callable[[DataFrame], DataFrame]
"""A function that takes signals with a positive ``ck`` and adds a ``scoring`` column in the range (0, 100]."""

INTEREST_BAND_WIDTH = 20

_BANDS_PER_DOUBLING = 256


def percentile(signals: DataFrame) -> DataFrame:
    """Score by the percentage of peers with an equal or lower ``ck``, which is robust to outliers.

    Computes a cumulative sum over the histogram of ``ck``, within narrow value bands and then across the bands, so
    that even a very large histogram is processed in parallel.
    """
    value_keys = [*FEATURE_KEYS, "ck"]
    band_keys = [*FEATURE_KEYS, "band"]
    histogram = (
        signals.groupBy(value_keys)
        .count()
        .withColumn("band", F.floor(F.log2("ck") * _BANDS_PER_DOUBLING))
    )
    peer_window = Window.partitionBy(*FEATURE_KEYS)
    band_count = F.sum("count")
    offsets = histogram.groupBy(band_keys).agg(
        (F.sum(band_count).over(peer_window.orderBy("band")) - band_count).alias(
            "below"
        ),
        F.sum(band_count).over(peer_window).alias("peers"),
    )
    cumulative_count = F.col("below") + band_count.over(
        Window.partitionBy(band_keys).orderBy("ck")
    )
    scoring = percent(cumulative_count, F.col("peers"))
    scores = materialize(
        histogram.join(offsets, band_keys).select(*value_keys, scoring.alias("scoring"))
    )
    return signals.join(scores, value_keys).select(*signals.columns, "scoring")


def share_of_peak(signals: DataFrame) -> DataFrame:
    """Score by ``ck`` as a percentage of the peer group's maximum, which preserves the ratios between users."""
    peaks = materialize(signals.groupBy(*FEATURE_KEYS).agg(F.max("ck").alias("peak")))
    scoring = F.col("ck") / F.col("peak") * 100
    return signals.join(peaks, list(FEATURE_KEYS)).select(
        *signals.columns, scoring.alias("scoring")
    )


SCORERS: dict[str, Scorer] = {"percentile": percentile, "share_of_peak": share_of_peak}


def with_score_band(scores: DataFrame) -> DataFrame:
    """Add ``quantile``: 5 for the lowest fifth of the score range, down to 1 for the highest."""
    return scores.withColumn(
        "quantile", score_band(F.col("scoring"), INTEREST_BAND_WIDTH)
    )


def with_category_codes(
    scores: DataFrame, taxonomy: DataFrame, *, unique_leaf: bool = False
) -> DataFrame:
    """Add the ``code`` of each category, and drop the scores of categories without one.

    A leaf with several parents gets the first code under each parent, or only its first code if ``unique_leaf`` is set.
    """
    codes = deduplicate_taxonomy(
        taxonomy, LEAF_LEVELS if unique_leaf else LEAF_AND_PARENT_LEVELS
    ).select("category", "code")
    return scores.join(codes, "category")


def compute_z_scores(signals: DataFrame) -> DataFrame:
    """Return non-zero signals with their ``z_score`` across all of the week's users, treating missing signals as 0.

    The implicit zeros are never materialized: their contribution to the mean and variance is derived from their count.
    """
    population = signals.groupBy("week").agg(
        F.count_distinct("uida").alias("population")
    )
    observed_stats = signals.groupBy(*FEATURE_KEYS).agg(
        F.count("*").alias("holders"),
        F.avg("ck").alias("holder_mean"),
        F.var_pop("ck").alias("holder_variance"),
        (F.min("ck") < F.max("ck")).alias("holders_differ"),
    )
    coverage = F.col("holders") / F.col("population")
    observed_mean = F.col("holder_mean")
    variance = coverage * (
        F.col("holder_variance") + (1 - coverage) * observed_mean * observed_mean
    )
    mean = (coverage * observed_mean).alias("mean")
    stddev = F.when(F.col("holders_differ") | (coverage < 1), F.sqrt(variance)).alias(
        "deviation"
    )
    moments = materialize(
        observed_stats.join(population, "week").select(*FEATURE_KEYS, mean, stddev)
    )

    z_score = F.try_divide(F.col("ck") - F.col("mean"), "deviation").alias("z_score")
    return (
        signals.where(F.col("ck") != 0)
        .join(moments, list(FEATURE_KEYS))
        .select(*signals.columns, z_score)
    )
