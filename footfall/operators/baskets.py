"""Audience overlap between categories. A *basket* is one user's sorted codes, so the taxonomy bounds its size."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import min_support_count
from footfall.functions.sketches import intersection_size, union_size
from footfall.functions.text import is_non_empty
from footfall.operators.rows import (
    create_indexed_df,
    get_shuffle_partitions,
    repartition_for_compute,
)
from footfall.sources.scratch import materialize


def get_audience_memberships(feeds: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return ``uida`` and ``code`` for feed rows with a non-empty user ID and a known category, keeping duplicates."""
    memberships = feeds.where(is_non_empty("uida")).select(
        "uida", F.col("unique_key").alias("code")
    )
    return memberships.join(taxonomy.select("code"), "code", "left_semi")


def build_user_baskets(memberships: DataFrame) -> DataFrame:
    """Return one row per ``uida`` with its sorted, distinct ``codes``."""
    return memberships.groupBy("uida").agg(
        F.sort_array(F.collect_set("code")).alias("codes")
    )


def _collect_sorted_codes(df: DataFrame) -> list[str]:
    """Collect sorted codes from a table with one row per code. Safe because the taxonomy does not grow with the data."""
    return sorted(row.code for row in df.select("code").collect())


def _count_codes(baskets: DataFrame, group_col: str, codes: list[str]) -> DataFrame:
    """Count the ``users`` per ``code`` in each group of baskets, omitting zero counts.

    Baskets are encoded as sparse binary vectors instead of being exploded, and each task computes partial sums per group.
    """
    vectorizer = CountVectorizerModel.from_vocabulary(
        codes or [""], inputCol="codes", outputCol="flags"
    )
    return (
        vectorizer.transform(baskets)
        .groupBy(group_col)
        .agg(vector_to_array(Summarizer.sum(F.col("flags"))).alias("counts"))
        .select(group_col, F.posexplode("counts").alias("position", "users"))
        .where(F.col("users") > 0)
        .select(
            group_col,
            F.get(F.lit(codes).cast("array<string>"), "position").alias("code"),
            F.col("users").cast("long"),
        )
    )


def count_shared_users(baskets: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count the users ``shared`` by ``code_a`` and ``code_b``, omitting zeros. Self-pairs give the audience size."""
    memberships = baskets.select(F.explode("codes").alias("code_a"), "codes")
    return _count_codes(memberships, "code_a", _collect_sorted_codes(taxonomy)).toDF(
        "code_a", "code_b", "shared"
    )


def estimate_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate ``combined`` and ``shared`` reach per audience pair from one materialized ``sketch`` per ``code``.

    The triangular self-join is partitioned into roughly one block per task, so each sketch is shuffled once per block
    rather than once per pair.
    """
    spark = sketches.sparkSession
    codes = _collect_sorted_codes(sketches)
    num_bands = math.isqrt(min(2 * get_shuffle_partitions(spark), len(codes) + 1))
    indexed_sketches = sketches.join(create_indexed_df(spark, codes, "code"), "code")
    band = F.floor(F.col("position") / max(len(codes), 1) * num_bands)

    def build_join_side(
        suffix: str, other_suffix: str, first_band: Column, last_band: Column
    ) -> DataFrame:
        replicated = indexed_sketches.select(
            F.col("code").alias(f"code_{suffix}"),
            F.col("sketch").alias(f"sketch_{suffix}"),
            band.alias(f"band_{suffix}"),
            F.explode(F.sequence(first_band, last_band)).alias(f"band_{other_suffix}"),
        )
        return repartition_for_compute(replicated, "band_a", "band_b")

    combined = union_size("sketch_a", "sketch_b")
    shared = F.least(intersection_size("sketch_a", "sketch_b"), combined)
    return (
        build_join_side("a", "b", band, F.lit(num_bands - 1))
        .join(
            build_join_side("b", "a", F.lit(0), band).hint("merge"),
            ["band_a", "band_b"],
        )
        .where(F.col("code_a") < F.col("code_b"))
        .select("code_a", "code_b", combined.alias("combined"), shared.alias("shared"))
    )


def _extend_itemsets(projected_baskets: DataFrame) -> DataFrame:
    """Extend the ``chosen`` prefix with each ``open`` code, keep only greater codes as candidates and merge duplicates."""
    return materialize(
        projected_baskets.select("*", F.posexplode("open").alias("position", "code"))
        .where(F.col("position") + 1 < F.size("open"))
        .groupBy(
            F.array_append("chosen", F.col("code")).alias("chosen"),
            F.slice("open", F.col("position") + 2, F.size("open")).alias("open"),
        )
        .agg(F.sum("users").alias("users"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_users: int, min_support: float
) -> DataFrame:
    """Find itemsets of two or more ``codes`` that meet ``min_users`` and ``min_support`` in the materialized baskets.

    Itemsets grow by one code per pass. A code that is an infrequent extension of an itemset is also infrequent for its
    supersets, so it is pruned from their baskets. Spark's FP-growth would instead keep a tree of all of a task's
    baskets in memory.
    """
    total_users = baskets.count()
    min_count = min_support_count(total_users, min_support, min_users)
    itemset = F.array_append("chosen", F.col("code"))

    empty_prefix = F.array().cast("array<string>").alias("chosen")
    projected_baskets = (
        baskets.groupBy(F.col("codes").alias("open"))
        .agg(F.count("*").alias("users"))
        .select("*", empty_prefix)
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        projected_baskets = _extend_itemsets(projected_baskets)
        level = materialize(
            projected_baskets.withColumn("code", F.explode("open"))
            .groupBy("chosen", "code")
            .agg(F.sum("users").alias("users"))
            .where(F.col("users") >= min_count)
            .groupBy("chosen")
            .agg(F.collect_list(F.struct("code", "users")).alias("additions"))
        )
        levels.append(level)
        projected_baskets = projected_baskets.join(level, "chosen").withColumn(
            "open", F.array_intersect("open", "additions.code")
        )

    itemsets = reduce(DataFrame.union, levels).select("chosen", F.inline("additions"))
    support = F.col("users") / total_users
    return itemsets.select(
        itemset.alias("codes"),
        F.size(itemset).alias("set_size"),
        "users",
        support.alias("support"),
    )


def greedy_set_cover(baskets: DataFrame, target_reach: int) -> list[tuple[str, int]]:
    """Greedily select codes until ``target_reach`` users are covered, returning ``(code, incremental reach)`` pairs.

    Identical baskets are aggregated. Whenever over half of the materialized users are covered, only the uncovered
    ones are materialized again.
    """
    basket_counts = materialize(
        baskets.groupBy("codes").agg(F.count("*").alias("users"))
    )
    materialized_count = uncovered_count = (
        basket_counts.agg(F.sum("users")).first()[0] or 0
    )
    selected = []
    max_uncovered = uncovered_count - target_reach
    while uncovered_count > max_uncovered:
        uncovered = basket_counts.where(
            ~F.arrays_overlap(
                "codes", F.lit([code for code, _ in selected]).cast("array<string>")
            )
        )
        if 2 * uncovered_count < materialized_count:
            basket_counts = uncovered = materialize(uncovered)
            materialized_count = uncovered_count
        gains = (
            uncovered.withColumn("code", F.explode("codes"))
            .groupBy("code")
            .agg(F.sum("users").alias("added"))
        )
        selected.append(tuple(gains.orderBy(F.desc("added"), "code").first()))
        uncovered_count -= selected[-1][1]
    return selected
