"""Tests for the generic row operators that distribute large groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators.rows import (
    hash_columns,
    approx_semi_join,
    rank_rows,
    repeat_rows,
)
from tests.compare import assert_same_rows


def test_rank_rows_matches_window_row_number_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    group_key = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 7 > 0, (F.col("id") % 7).cast("string")
    )
    df = spark.range(5_000).select(
        "id",
        group_key.alias("group"),
        F.nullif(F.col("id") % 3, F.lit(0)).alias("value"),
    )
    order_by = [F.desc_nulls_last("value"), F.asc("id")]

    group_window = Window.partitionBy("group")
    rank = (F.row_number().over(group_window.orderBy(*order_by)) - 1).cast("long")
    expected_df = df.withColumns(
        {"rank": rank, "group_size": F.count("*").over(group_window)}
    )
    assert_same_rows(rank_rows(df, ["group"], order_by), expected_df)


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.range(1).withColumn("times", F.lit(500_001)), times="times", index="copy"
    )
    assert repeated_df.agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    ).first() == (500_001, 500_001, 500_000)
    assert (
        repeated_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 500_001 / 3
    )


def test_hash_columns_distinguishes_null_positions_and_column_boundaries(spark):
    df = spark.sql(
        "VALUES (NULL, 'a'), ('a', NULL), ('', 'a'), ('a', ''), (NULL, NULL), ('', '') AS t(x, y)"
    )
    assert df.union(df).select(hash_columns(["x", "y"])).distinct().count() == 6


@pytest.mark.parametrize(("words", "most"), [(2**21, 1_010), (16, 10_000)])
def test_approx_semi_join_has_no_false_negatives_regardless_of_bitmap_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr("footfall.operators.rows._BITMAP_WORDS", words)
    matched_ids = [
        row.id
        for row in approx_semi_join(
            spark.range(10_000), spark.range(0, 10_000, 10), ["id"]
        ).collect()
    ]
    assert (
        set(range(0, 10_000, 10)) <= set(matched_ids)
        and len(set(matched_ids)) == len(matched_ids) < most
    )
