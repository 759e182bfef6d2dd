"""Audience overlap and user similarity jobs. A category's audience is every user listed for it in either feed."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import min_support_count
from footfall.functions.sketches import theta_sketch
from footfall.operators.baskets import (
    estimate_overlaps,
    find_frequent_itemsets,
    greedy_set_cover,
    get_audience_memberships,
    count_shared_users,
    build_user_baskets,
)
from footfall.operators.rows import exclude_users
from footfall.operators.similarity import find_similar_users
from footfall.plans.audiences.feeds import read_feeds
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import Inputs, read_table
from footfall.sources.versions import overwrite_versioned_table


def _members(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    return get_audience_memberships(
        read_feeds(spark, inputs), read_table(spark, inputs, "taxonomy")
    )


def audience_overlap(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute the shared user count, Jaccard similarity and ``lift`` for every pair of overlapping audiences."""
    baskets = materialize(build_user_baskets(_members(spark, inputs)).select("codes"))
    total_users = float(baskets.count())

    audience_size = F.max(F.when(F.col("code_a") == F.col("code_b"), F.col("shared")))
    users_a = F.col("users_a")
    users_b = F.col("users_b")
    shared = F.col("shared")
    return (
        count_shared_users(baskets, read_table(spark, inputs, "taxonomy"))
        .withColumns(
            {
                f"users_{side}": audience_size.over(Window.partitionBy(f"code_{side}"))
                for side in "ab"
            }
        )
        .where(F.col("code_a") < F.col("code_b"))
        .select(
            "code_a",
            "code_b",
            users_a,
            users_b,
            shared,
            (shared / (users_a + users_b - shared)).alias("jaccard"),
            (shared * total_users / (users_a.cast("double") * users_b)).alias("lift"),
        )
    )


def approx_audience_overlap(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Write one theta sketch per audience, and estimate pairwise union and intersection sizes from the sketches."""
    sketches = (
        _members(spark, inputs)
        .groupBy("code")
        .agg(theta_sketch("uida").alias("sketch"))
    )
    return estimate_overlaps(
        overwrite_versioned_table(sketches, resolve_output_folder(spark, output))
    )


def frequent_interest_sets(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    min_users: int = 5,
    min_support: float = 0.005,
) -> DataFrame:
    """Find frequent itemsets of categories: combinations shared by enough users to be sold as a bundle."""
    baskets = materialize(build_user_baskets(_members(spark, inputs)).select("codes"))
    return find_frequent_itemsets(baskets, min_users, min_support)


def approx_similar_users(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    neighbours: int = 5,
    min_jaccard: float = 0.5,
    min_codes: int = 3,
) -> DataFrame:
    """Find similar users for each user with at least ``min_codes`` categories, for audience expansion.

    Each user gets up to ``neighbours`` matches. All meet ``min_jaccard`` but may not be the nearest; a few are missed.
    """
    baskets = build_user_baskets(_members(spark, inputs)).where(
        F.size("codes") >= min_codes
    )
    return find_similar_users(baskets, neighbours, min_jaccard)


def audience_reach_plan(
    spark: SparkSession, inputs: Inputs | str, *, share: float = 0.95
) -> DataFrame:
    """Greedily select audiences by incremental reach until they cover ``share`` of all targetable users."""
    if not 0 < share <= 1:
        raise ValueError(
            f"The share to reach must be above 0 and at most 1, not {share}"
        )
    targetable_users = exclude_users(
        build_user_baskets(_members(spark, inputs)),
        read_table(spark, inputs, "excluded_users"),
    )
    baskets = materialize(targetable_users.select("codes"))
    total_users = baskets.count()
    selected = greedy_set_cover(baskets, min_support_count(total_users, share))
    codes = [code for code, _ in selected]
    incremental_reach = [new_users for _, new_users in selected]
    steps = {
        "step": range(1, len(selected) + 1),
        "code": codes,
        "added": incremental_reach,
        "reached": list(accumulate(incremental_reach)),
    }
    column_types = {
        "step": pa.int32(),
        "code": pa.string(),
        "added": pa.int64(),
        "reached": pa.int64(),
    }

    audience_sizes = (
        baskets.select(F.explode("codes").alias("code"))
        .groupBy("code")
        .agg(F.count("*").alias("audience"))
    )
    return (
        spark.createDataFrame(pa.table(steps, pa.schema(column_types)))
        .join(read_table(spark, inputs, "taxonomy"), "code")
        .join(audience_sizes, "code")
        .select("step", "code", "depth4", "audience", "added", "reached")
        .withColumn("share", F.col("reached") / total_users)
    )
