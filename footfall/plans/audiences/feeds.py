"""Jobs that load, compare and incrementally aggregate the two score feeds."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import any_of
from footfall.operators.ranking import (
    FEED_COLUMNS,
    MEASURES,
    USER_CATEGORY_KEYS,
    normalize_feed_columns,
    parse_measures,
    union_feeds,
    sum_scores,
    total_activity,
)
from footfall.sources.legacy_csv import FeedCsv
from footfall.sources.partitions import read_partitions, replace_partitions
from footfall.sources.schemas import conform_to_schema
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import Inputs, read_table
from footfall.sources.versions import VersionedTable

_logger = logging.getLogger(__name__)

_TOTALS_SCHEMA = (
    "uida string, unique_key string, pageview bigint, click bigint, scoring decimal(30,6), "
    "first_delivery string, last_delivery string"
)


def read_feeds(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Read and union both feeds as string columns, with the source (``a`` or ``b``) in ``feed``."""
    return union_feeds(
        a=read_table(spark, inputs, "score_feed_a"),
        b=read_table(spark, inputs, "score_feed_b"),
    )


def _rejection_reason() -> Column:
    has_invalid_number = any_of(
        F.col(name).isNotNull() & parsed.isNull()
        for name, parsed in parse_measures().items()
    )
    return (
        F.when(F.col("uida").isNull(), "no_user")
        .when(F.col("unique_key").isNull(), "no_code")
        .when(has_invalid_number, "bad_number")
    )


def _cast_numeric_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(parse_measures()).withColumn(
        "scoring", F.col("scoring").cast("double")
    )


def load_score_feeds(
    spark: SparkSession,
    score_feed_a: FeedCsv,
    score_feed_b: FeedCsv,
    output: str | None = None,
) -> DataFrame:
    """Load one delivery of each feed from CSV. Nothing is written if a file or one of its key columns is missing.

    Valid rows are written to ``<output>/scores`` with typed measures. Rows with a missing user or code, or a
    non-numeric measure, are written unparsed to ``<output>/quarantine`` with the reason in ``problem``. Reloading a
    delivery overwrites it. Returns both valid and quarantined rows, with typed measures.
    """
    output = resolve_output_folder(spark, output)
    feeds = {"a": score_feed_a, "b": score_feed_b}
    delivery_ids = [f"{name}-{source.day}" for name, source in feeds.items()]
    feed_dfs = (
        normalize_feed_columns(
            conform_to_schema(source.load(spark), f"score_feed_{name}")
        ).select(
            F.lit(name).alias("feed"),
            F.lit(source.day).alias("file_date"),
            *FEED_COLUMNS,
            _rejection_reason().alias("problem"),
            F.lit(delivery_id).alias("delivery"),
        )
        for (name, source), delivery_id in zip(feeds.items(), delivery_ids)
    )
    combined_df = reduce(DataFrame.union, feed_dfs)

    def write_and_reload(df: DataFrame, table: str) -> DataFrame:
        replace_partitions(df, f"{output}/{table}", delivery_ids, "delivery")
        return read_partitions(
            spark, f"{output}/{table}", df.schema, delivery_ids, "delivery"
        ).drop("delivery")

    is_valid = F.col("problem").isNull()
    valid_df = write_and_reload(
        _cast_numeric_columns(combined_df.where(is_valid)).drop("problem"), "scores"
    )
    return valid_df.unionByName(
        _cast_numeric_columns(
            write_and_reload(combined_df.where(~is_valid), "quarantine")
        ),
        allowMissingColumns=True,
    )


def audience_totals(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Sum views, clicks and unscaled scores per user and category. The ranking is ordered by these totals."""
    return sum_scores(read_feeds(spark, inputs)).withColumn(
        "scoring", F.col("scoring").cast("double")
    )


def totals_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the running totals table that ``apply_delivery`` maintains in ``folder``."""
    return VersionedTable(
        spark, f"{folder}/totals", _TOTALS_SCHEMA, keys=USER_CATEGORY_KEYS
    )


def apply_delivery(feed: DataFrame, delivery_id: str, folder: str) -> None:
    """Add a feed to the running totals in ``folder``, unless ``delivery_id`` has already been applied.

    Only the keys present in the feed are upserted. Rows with a missing user or code go to ``<folder>/set_aside``.
    """
    totals = totals_table(feed.sparkSession, folder)
    if totals.has_applied(delivery_id):
        _logger.warning(
            "Delivery %s has been applied to %s before, and is skipped",
            delivery_id,
            folder,
        )
        return
    normalized_df = normalize_feed_columns(feed)
    has_keys = F.col("uida").isNotNull() & F.col("unique_key").isNotNull()
    rejected_df = normalized_df.where(~has_keys).withColumn(
        "delivery", F.lit(delivery_id)
    )
    replace_partitions(rejected_df, f"{folder}/set_aside", [delivery_id], "delivery")

    existing_df = totals.read().withColumnsRenamed(
        {name: f"stored_{name}" for name in MEASURES}
    )
    updated_measures = {
        name: F.coalesce(F.col(name) + F.col(f"stored_{name}"), name, f"stored_{name}")
        for name in MEASURES
    }
    audit_cols = {
        "first_delivery": F.coalesce("first_delivery", F.lit(delivery_id)),
        "last_delivery": F.lit(delivery_id),
    }
    merged_df = sum_scores(normalized_df.where(has_keys)).join(
        existing_df, list(USER_CATEGORY_KEYS), "left"
    )
    totals.upsert(
        merged_df.withColumns({**updated_measures, **audit_cols}), delivery_id
    )


def audience_feed_upsert(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    delivery_a: str = "feed-a",
    delivery_b: str = "feed-b",
) -> DataFrame:
    """Add feed A and then feed B to the stored totals per user and category, each exactly once.

    Delivery IDs are idempotency keys, so give every new delivery a unique ID, such as its date.
    ``change`` records the effect of feed B on each row: ``inserted``, ``updated`` or ``kept``.
    """
    if delivery_a == delivery_b:
        raise ValueError("The two deliveries need different names")
    output = resolve_output_folder(spark, output)
    apply_delivery(read_table(spark, inputs, "score_feed_a"), delivery_a, output)
    apply_delivery(read_table(spark, inputs, "score_feed_b"), delivery_b, output)

    change_type = (
        F.when(F.col("first_delivery") == delivery_b, "inserted")
        .when(F.col("last_delivery") == delivery_b, "updated")
        .otherwise("kept")
    )
    totals = totals_table(spark, output).read()
    return totals.select(
        *USER_CATEGORY_KEYS,
        "pageview",
        "click",
        F.col("scoring").cast("double"),
        total_activity(),
        change_type.alias("change"),
    )


def score_feed_agreement(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compare the feeds' user coverage and scores per category, as a check before summing them.

    ``compared`` counts the users with a score in both feeds; ``mean_gap`` and ``correlation`` are computed over them.
    """
    in_a = F.col("feed") == "a"
    in_b = F.col("feed") == "b"
    user_scores = (
        read_feeds(spark, inputs)
        .dropna(subset=USER_CATEGORY_KEYS)
        .withColumn("scoring", parse_measures()["scoring"])
        .groupBy(*USER_CATEGORY_KEYS)
        .agg(
            F.bool_or(in_a).alias("in_a"),
            F.bool_or(in_b).alias("in_b"),
            F.sum(F.when(in_a, F.col("scoring"))).alias("score_a"),
            F.sum(F.when(in_b, F.col("scoring"))).alias("score_b"),
        )
    )

    abs_diff = F.abs(F.col("score_a") - F.col("score_b")).cast("double")
    a, b = (
        F.when(abs_diff.isNotNull(), F.col(name).cast("double"))
        for name in ("score_a", "score_b")
    )
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return user_scores.groupBy("unique_key").agg(
        F.count_if(~F.col("in_b")).alias("only_a"),
        F.count_if(~F.col("in_a")).alias("only_b"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("in_both"),
        F.count(abs_diff).alias("compared"),
        F.avg(abs_diff).alias("mean_gap"),
        F.when(
            both_vary,
            F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)),
        ).alias("correlation"),
    )
