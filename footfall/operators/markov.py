"""Markov chain attribution of conversions to campaign mediums, using removal effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import epoch_second
from footfall.sources.scratch import materialize

# Below this threshold, the total probability of all longer paths is negligible at double precision.
_EPSILON = 1e-15


def build_journey_steps(touches: DataFrame, goal_views: DataFrame) -> DataFrame:
    """Return each visitor's distinct touches (``at``, ``medium``) up to their first conversion, with a ``converted`` flag."""
    first_conversions = materialize(
        goal_views.groupBy("zuid").agg(F.min(epoch_second()).alias("goal_at"))
    )
    steps = touches.select(
        "zuid",
        "dt",
        epoch_second().alias("at"),
        F.col("utm.utm_medium").alias("medium"),
    ).distinct()
    converted = F.col("goal_at").isNotNull()
    return (
        steps.join(first_conversions, "zuid", "left")
        .where(~converted | (F.col("at") <= F.col("goal_at")))
        .select(*steps.columns, converted.alias("converted"))
    )


def count_transitions(steps: DataFrame) -> DataFrame:
    """Count transitions (``moves``) from each ``origin`` medium to each ``target`` medium.

    A null origin marks the start of a journey and a null target its end, where ``conversions`` counts converted journeys.
    Steps are sorted within each day and the days are then linked, so no task sorts a visitor's whole history.
    """

    def build_transition(
        origin: Column, target: Column, converted: Column | bool = False
    ) -> list[Column]:
        return [
            origin.alias("origin"),
            target.alias("target"),
            F.lit(converted).alias("converted"),
        ]

    day_window = Window.partitionBy("zuid", "dt").orderBy("at", "medium")
    within_days = steps.select(
        build_transition(F.lag("medium").over(day_window), F.col("medium"))
    ).dropna(subset="origin")

    step = F.struct("at", "medium")
    visitor_window = Window.partitionBy("zuid").orderBy("dt")
    visitor_days = (
        steps.groupBy("zuid", "dt", "converted")
        .agg(F.min(step)["medium"].alias("first"), F.max(step)["medium"].alias("last"))
        .withColumns(
            {
                "before": F.lag("last").over(visitor_window),
                "is_last_day": F.lead("dt").over(visitor_window).isNull(),
            }
        )
    )
    day_entry = F.struct(build_transition(F.col("before"), F.col("first")))
    journey_exit = F.struct(
        build_transition(F.col("last"), F.lit(None).cast("string"), F.col("converted"))
    )
    boundary_transitions = F.when(
        F.col("is_last_day"), F.array(day_entry, journey_exit)
    ).otherwise(F.array(day_entry))
    between_days = visitor_days.select(F.inline(boundary_transitions))

    return (
        within_days.union(between_days)
        .groupBy("origin", "target")
        .agg(F.count("*").alias("moves"), F.count_if("converted").alias("conversions"))
    )


def _sum_matrix_entries(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("origin", "target").agg(F.sum("chance").alias("chance"))


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    paths = left.toDF("origin", "via", "first").join(
        right.toDF("via", "target", "second"), "via"
    )
    return _sum_matrix_entries(
        paths.withColumn("chance", F.col("first") * F.col("second"))
    )


def _solve_markov_chain(chain: DataFrame) -> DataFrame:
    """Solve the absorbing chain by repeated squaring, using joins. Each iteration doubles the path length covered."""
    start_probs = chain.where(F.col("origin").isNull())
    conversion_probs = chain.where(F.col("target").isNull())
    matrix_power = chain.dropna()
    expected_visits = (
        chain.select(
            "origin", F.col("origin").alias("target"), F.lit(1.0).alias("chance")
        )
        .dropna()
        .distinct()
    )
    while (matrix_power.agg(F.sum("chance")).first()[0] or 0) > _EPSILON:
        expected_visits = materialize(
            _sum_matrix_entries(
                expected_visits.union(_multiply_matrices(expected_visits, matrix_power))
            )
        )
        matrix_power = materialize(_multiply_matrices(matrix_power, matrix_power))

    def key_by_medium(matrix: DataFrame, medium_col: str, value_name: str) -> DataFrame:
        return matrix.select(
            F.col(medium_col).alias("medium"), F.col("chance").alias(value_name)
        )

    return materialize(
        key_by_medium(
            _multiply_matrices(start_probs, expected_visits), "target", "visits"
        )
        .join(
            key_by_medium(
                expected_visits.where(F.col("origin") == F.col("target")),
                "origin",
                "revisits",
            ),
            "medium",
        )
        .join(
            key_by_medium(
                _multiply_matrices(expected_visits, conversion_probs),
                "origin",
                "converts",
            ),
            "medium",
            "left",
        )
        .select(
            "medium", (F.col("visits") / F.col("revisits")).alias("entered"), "converts"
        )
        .fillna({"converts": 0.0})
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each ``medium``'s ``removal_effect`` (share of conversions lost without it) and conversion ``credit``.

    The lost conversions come from paths that reach the medium at least once and then convert. Both probabilities
    derive from the expected visit counts, so the chain is solved only once for all mediums.
    """
    transitions = materialize(transitions)
    start_count = F.when(F.col("origin").isNull(), F.col("moves"))
    num_journeys, num_conversions = transitions.agg(
        F.sum(start_count), F.sum("conversions")
    ).first()

    transition_count = F.when(F.col("target").isNull(), F.col("conversions")).otherwise(
        F.col("moves")
    )
    transition_prob = transition_count / F.sum("moves").over(
        Window.partitionBy("origin")
    )
    chain = transitions.select("origin", "target", transition_prob.alias("chance"))
    medium_probs = _solve_markov_chain(materialize(chain))

    # For a chain fitted to complete journeys, the conversion probability equals the observed conversion rate.
    conversion_rate = num_conversions / num_journeys if num_conversions else None
    effects = medium_probs.select(
        "medium",
        (F.col("entered") * F.col("converts") / conversion_rate).alias(
            "removal_effect"
        ),
    )
    total_effect = effects.agg(F.sum("removal_effect")).first()[0]
    return effects.withColumn(
        "credit", F.col("removal_effect") / total_effect * num_conversions
    )
