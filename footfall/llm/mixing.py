"""Mix sources to target weights using entropy balancing.

Among all sampling rates that give each source its target word count, those with minimum relative entropy to sampling
every word once have the form ``exp(source multiplier + coefficients . document features)``, capped at the maximum rate.
The multipliers and coefficients (slopes) are fitted by minimizing a convex dual with Newton's method. The rates are
then rounded to integer copy counts.

Sources stay in a DataFrame throughout, so their number is unbounded. Their block of the Hessian is diagonal and is
eliminated on the cluster, leaving one equation per feature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import (
    restore_columns,
    alias_columns_by_position,
    unique_column_name,
)
from footfall.operators.rows import rank_rows
from footfall.sources.scratch import materialize

_TOLERANCE = 1e-7
_MAX_STEPS = 100
# After this many iterations, the slopes are frozen and only the source multipliers are updated.
_MAX_SLOPE_STEPS = 50
# Maximum absolute slope per standard deviation. Keeps rates reasonable if the targets make a feature's mean infeasible.
_MAX_SLOPE = 1.0
# Keeps the Hessian invertible when features are constant or collinear.
_RIDGE = 1e-6
# Multiplier magnitude at which rates saturate regardless of the slopes.
_SATURATION_LIMIT = 1e6

_ADDED_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with null last."""
    sources = docs.select("source").distinct().withColumn("all", F.lit(0))
    ranked = rank_rows(sources, ["all"], [F.asc_nulls_last("source")])
    return ranked.select(
        "source",
        F.lit([float(w) for w in weights])[F.col("rank") % len(weights)].alias(
            "weight"
        ),
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Allocate ``volume`` times the total word count by weight, redistributing any excess over a source's capacity."""
    capacity = F.col("source_size") * max_copies
    weight = F.col("weight")
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= capacity
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity.cast("double"))
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _standardize_features(df: DataFrame, num_features: int) -> Column:
    """Convert ``features`` to z-scores, weighted by word count. Null values and constant features become 0."""
    z_scores = []
    for feature in (F.col("features")[i] for i in range(num_features)):
        total_words = F.sum(F.when(feature.isNotNull(), F.col("size")))
        mean, mean_sq = df.agg(
            *(
                F.try_divide(F.sum(F.col("size") * feature**n), total_words)
                for n in (1, 2)
            )
        ).first()
        has_variance = mean is not None and mean_sq - mean**2 > 1e-12 * mean_sq
        z_scores.append(
            F.zeroifnull((feature - mean) / math.sqrt(mean_sq - mean**2))
            if has_variance
            else F.lit(0.0)
        )
    return F.array(*z_scores).cast("array<double>")


def _dot(column: str, vector: np.ndarray) -> Column:
    return sum(
        (F.col(column)[index] * float(value) for index, value in enumerate(vector)),
        F.lit(0.0),
    )


def _sampling_rate(slopes: np.ndarray, max_copies: int) -> Column:
    return F.least(
        F.exp(F.col("multiplier") + _dot("features", slopes)), F.lit(float(max_copies))
    )


def _newton_slope_step(
    slopes: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Compute the projected Newton step for the slopes whose bound constraint is inactive."""
    is_free = (np.abs(slopes) < _MAX_SLOPE - _TOLERANCE) | (slopes * gradient > 0)
    step = np.zeros(len(slopes))
    step[is_free] = -np.linalg.solve(
        hessian[is_free][:, is_free] + _RIDGE * np.eye(is_free.sum()), gradient[is_free]
    )
    return np.clip(slopes + step, -_MAX_SLOPE, _MAX_SLOPE) - slopes


def _fit_sampling_rates(
    strata: DataFrame, sources: DataFrame, num_features: int, max_copies: int
) -> tuple[DataFrame, np.ndarray]:
    """Use Newton's method to fit each source's ``multiplier`` and the slopes that zero the mix's feature means."""
    target = F.col("target")
    size = F.col("source_size")
    dims = range(num_features)
    initial_multiplier = (
        F.when(target <= 0, -_SATURATION_LIMIT)
        .when(target >= size * max_copies, _SATURATION_LIMIT)
        .otherwise(0.0)
    )
    sources = sources.withColumn("multiplier", initial_multiplier)
    slopes = np.zeros(num_features)
    features = [F.col("features")[i] for i in dims]
    residual = target - F.col("mass")
    curvature = F.nullif(F.col("curvature"), F.lit(0.0))
    coupling = F.col("coupling")

    def sum_terms(terms: Sequence[Column]) -> Column:
        return F.array(*(F.coalesce(F.sum(term), F.lit(0.0)) for term in terms)).cast(
            "array<double>"
        )

    max_step_norm = 0.5
    prev_step = np.zeros(num_features)
    for iteration in range(_MAX_STEPS):
        mass = F.col("words") * _sampling_rate(slopes, max_copies)
        uncapped_mass = F.when(
            _sampling_rate(slopes, max_copies) < max_copies, mass
        ).otherwise(0.0)
        moments = materialize(
            strata.join(sources, "key")
            .groupBy(*sources.columns)
            .agg(
                F.sum(mass).alias("mass"),
                F.sum(uncapped_mass).alias("curvature"),
                sum_terms([mass * feature for feature in features]).alias("gradient"),
                sum_terms([uncapped_mass * feature for feature in features]).alias(
                    "coupling"
                ),
                sum_terms(
                    [uncapped_mass * a * b for a, b in product(features, features)]
                ).alias("hessian"),
            )
        )
        schur_terms = [
            F.zeroifnull(coupling[a] * coupling[b] / curvature)
            for a, b in product(dims, dims)
        ]
        max_rel_error, total_words, gradient, hessian = moments.agg(
            F.zeroifnull(F.max(F.try_divide(F.abs(residual), target))),
            F.greatest(F.sum(target), F.lit(1.0)),
            sum_terms(
                [
                    F.col("gradient")[i]
                    + F.zeroifnull(coupling[i] * residual / curvature)
                    for i in dims
                ]
            ),
            sum_terms(
                [F.col("hessian")[i] - term for i, term in enumerate(schur_terms)]
            ),
        ).first()
        step = _newton_slope_step(
            slopes,
            np.array(gradient) / total_words,
            np.reshape(hessian, (num_features, num_features)) / total_words,
        )
        if iteration >= _MAX_SLOPE_STEPS:
            step = np.zeros(num_features)
        if max(max_rel_error, np.abs(step).max(initial=0)) < _TOLERANCE:
            # Floating-point sums vary slightly between runs, so round to keep the rates reproducible.
            return moments.select(sources.columns).withColumn(
                "multiplier", F.round("multiplier", 8)
            ), slopes.round(8)

        # Update slopes only while sources are near their targets, halving the step limit on each change of direction.
        if max_rel_error < 0.01:
            max_step_norm = max_step_norm / 2 if step @ prev_step < 0 else max_step_norm
            step = prev_step = step / max(np.linalg.norm(step) / max_step_norm, 1)
        else:
            step = np.zeros(num_features)
        scale = F.coalesce(
            1 + residual / curvature,
            F.when(residual < -_TOLERANCE * target, 0.0).otherwise(1.0),
        )
        delta = F.log(F.greatest(scale, F.lit(1 / math.e))) - F.zeroifnull(
            _dot("coupling", step) / curvature
        )
        sources = moments.withColumn("multiplier", F.col("multiplier") + delta).select(
            sources.columns
        )
        slopes = slopes + step
    raise ArithmeticError(f"The rates did not settle in {_MAX_STEPS} Newton steps")


def _with_rates(
    df: DataFrame, sources: DataFrame, slopes: np.ndarray, max_copies: int
) -> DataFrame:
    """Add ``rate`` and a round-up ``priority``, which is negative with probability ``rate % 1``."""

    def log_odds(prob: Column) -> Column:
        return F.log(prob / (1 - prob))

    fraction = F.col("rate") % 1
    rates = df.join(sources, "key").withColumn(
        "rate", _sampling_rate(slopes, max_copies)
    )
    return rates.withColumn(
        "priority", F.when(fraction > 0, log_odds(F.col("draw")) - log_odds(fraction))
    )


def _compute_rounding_cutoffs(rates: DataFrame) -> DataFrame:
    """Find the round-up priority cutoff that brings each source's word count closest to its target.

    The cumulative sum is computed within priority bands and then across them. Both the number of bands and the rows per
    band scale with the square root of the source's document count, so no task holds an entire large source.
    """
    deficits = rates.groupBy("key").agg(
        (F.max("target") - F.sum(F.floor("rate") * F.col("size"))).alias("wanted")
    )
    words_by_priority = (
        rates.where(F.col("priority").isNotNull())
        .groupBy(
            "key",
            F.floor(F.col("priority") * F.sqrt("documents") / 4).alias("band"),
            "priority",
        )
        .agg(F.sum("size").alias("words"))
    )
    bands = (
        words_by_priority.groupBy("key", "band")
        .agg(F.sum("words").alias("words"))
        .join(deficits, "key")
    )
    band_offset = F.sum("words").over(
        Window.partitionBy("key").orderBy("band")
    ) - F.col("words")
    midpoint = (
        F.sum("words").over(Window.partitionBy("key", "band").orderBy("priority"))
        - F.col("words") / 2
    )
    return (
        words_by_priority.join(
            bands.select(
                "key", "band", (F.col("wanted") - band_offset).alias("wanted")
            ),
            ["key", "band"],
        )
        .withColumn("halfway", midpoint)
        .where(F.col("halfway") < F.col("wanted"))
        .groupBy("key")
        .agg(F.max("priority").alias("cutoff"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_copies: int = 2,
    hold: Sequence[Column] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` columns, replacing any with the same name.

    A budget of ``volume`` times the corpus word count is allocated to sources by their ``weight`` in ``weights``, with
    each capped at ``max_copies`` times its own size. Sources without a positive weight are not sampled, and null is
    treated as a regular source. ``hold`` lists numeric features whose word-weighted means should be preserved as far as
    the targets allow. Features may reference ``size``, and nulls are imputed with the mean.

    ``copies`` is the rate rounded down or up by Pareto sampling, and each source deviates from its target by at most
    half its largest document. The random draw depends only on ``doc_id``, size and ``seed``, so results are
    deterministic and rows that match on these are rounded together. Wordless texts have zero weight and are sampled at
    their rate. Long texts are never truncated, and empty input returns an empty result.
    """
    docs_with_size = docs.withColumn("size", word_count())
    full_df = docs_with_size.select(
        *alias_columns_by_position(docs),
        _source_join_key(),
        "size",
        F.array(*(feature.cast("double") for feature in hold))
        .cast("array<double>")
        .alias("features"),
        (
            (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 12) + 0.5)
            / 2**52
        ).alias("draw"),
    )
    narrow_df = materialize(full_df.select("key", "size", "features", "draw"))

    size = F.col("size")
    z_scores = _standardize_features(narrow_df, len(hold))
    full_df = full_df.withColumn("features", z_scores)
    narrow_df = narrow_df.withColumn("features", z_scores)

    strata = materialize(
        narrow_df.groupBy("key", "features").agg(
            F.sum(size).alias("words"), F.count("*").alias("rows")
        )
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        strata.groupBy("key")
        .agg(F.sum("words").alias("source_size"), F.sum("rows").alias("documents"))
        .join(source_weights, "key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    sources, slopes = _fit_sampling_rates(
        strata, _with_targets(sources, volume, max_copies), len(hold), max_copies
    )
    sources = materialize(
        sources.join(
            _compute_rounding_cutoffs(
                _with_rates(narrow_df, sources, slopes, max_copies)
            ),
            "key",
            "left",
        )
    )

    copies = F.floor("rate") + F.when(
        F.col("priority") <= F.col("cutoff"), 1
    ).otherwise(0)
    plan = _with_rates(full_df, sources, slopes, max_copies).withColumn(
        "copies", copies.cast("int")
    )
    return restore_columns(plan, docs, *_ADDED_COLUMNS)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each row of a ``plan_mix`` result ``copies`` times and drop the planning columns."""
    temp_col = unique_column_name(plan, "copy")
    return plan.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(temp_col, *_ADDED_COLUMNS)
