"""General-purpose DataFrame operations that are robust to data skew."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import bit_mask, integer_divide
from footfall.sources.scratch import materialize

_COPIES_PER_CHUNK = 10_000
_ROWS_WORTH_A_TASK = 10_000
_BITMAP_WORDS = 2**21


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(
    df: DataFrame, *keys: str, count: int | None = None, factor: int = 1
) -> DataFrame:
    """Repartition ahead of a compute-heavy step, using fewer partitions if the row ``count`` is small.

    Adaptive query execution sizes partitions by bytes, and would otherwise coalesce narrow rows into very few tasks.
    ``factor`` multiplies the session's number of shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession) * factor
    return df.repartition(
        (
            num_partitions
            if count is None
            else min(num_partitions, count // _ROWS_WORTH_A_TASK + 1)
        ),
        *keys,
    )


def create_indexed_df(
    spark: SparkSession, values: Sequence[str], col_name: str
) -> DataFrame:
    """Create a DataFrame from a short list, with each value's zero-based ``position``."""
    columns = {
        "position": pa.array(range(len(values)), pa.int32()),
        col_name: pa.array(values, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but stop downstream filters from re-evaluating an expensive expression.

    Predicate pushdown inlines a projected column's expression at every reference. Spark does not do that for
    generator output, and filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def hash_columns(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the columns, so that wide rows can be compared without being shuffled."""
    # Spark's hash functions skip nulls, so each column's null flag is hashed too.
    hash_inputs = [*columns, *(F.col(column).isNull() for column in columns)]
    return F.struct(
        F.xxhash64(F.lit(1), *hash_inputs).alias("high"),
        F.xxhash64(F.lit(2), *hash_inputs).alias("low"),
    )


def repeat_rows(df: DataFrame, times: str, index: str) -> DataFrame:
    """Repeat each row by the count in its ``times`` column, numbering the copies from 0 in ``index``.

    The first chunk of copies is generated in the row's own partition. Only the remaining chunks are shuffled, which
    spreads a large count across many tasks.
    """
    last_index = F.col(times) - 1
    extra_chunk_starts = F.explode(
        F.sequence(F.lit(_COPIES_PER_CHUNK), last_index, F.lit(_COPIES_PER_CHUNK))
    )
    extra_chunks = df.where(last_index >= _COPIES_PER_CHUNK).withColumn(
        "_start", extra_chunk_starts
    )
    chunks = df.withColumn("_start", F.lit(0)).union(
        repartition_for_compute(extra_chunks, *extra_chunks.columns)
    )
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + _COPIES_PER_CHUNK - 1, last_index)
    )
    return chunks.withColumn(index, F.explode(copy_indices)).drop("_start")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their one-based ``position``.

    For counts up to 1,000, Spark applies the group limit in each task before the shuffle, so skew does not matter.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= count)


def rank_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's exact zero-based ``rank`` within its group, and the ``group_size``. Null is a valid group key.

    A window would sort each group in a single task. Instead, a global sort range-partitions the table evenly, so a
    large group spans many partitions. A row's rank is its position among the group's rows in its partition plus the
    group's row count in earlier partitions. The offsets table has at most one row per group plus one per partition.
    """
    sorted_df = materialize(
        df.orderBy(*group_by, *order_by).withColumns(
            {
                "_piece": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_group", F.struct(*group_by))

    group_window = Window.partitionBy("_group")
    preceding_rows = F.sum("rows").over(group_window.orderBy("_piece")) - F.col("rows")
    offsets = materialize(
        sorted_df.groupBy("_group", "_piece")
        .agg(F.count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            "_group",
            "_piece",
            (preceding_rows - F.col("first_place")).alias("_shift"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    rank = F.col("_place") + F.col("_shift")
    return sorted_df.join(offsets, ["_group", "_piece"]).select(
        *df.columns, rank.alias("rank"), "group_size"
    )


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    user_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Sum ``sum_cols`` and count distinct ``people`` exactly for each grouping set. ``level`` is the set's index.

    Spark's built-in grouping sets would shuffle every row once per set. This shuffles rows once, by ``user_col``, so
    the number of rows per user must be bounded. Each task then counts its own users for all the sets.
    """
    keys = list(
        dict.fromkeys(key for group_cols in grouping_sets for key in group_cols)
    )
    masked_keys = {
        key: F.when(
            F.col("level").isin(
                [
                    index
                    for index, group_cols in enumerate(grouping_sets)
                    if key in group_cols
                ]
            ),
            F.col(key),
        )
        for key in keys
    }
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    return (
        df.repartition(user_col)
        .withColumn("level", F.explode(F.lit(list(range(len(grouping_sets))))))
        .withColumns(masked_keys)
        .groupBy(user_col, "level", *keys)
        .agg(*sum_exprs)
        .groupBy("level", *keys)
        .agg(F.count("*").alias("people"), *sum_exprs)
    )


def approx_semi_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``left_df`` to ``right_df`` without shuffling ``left_df``, allowing a few false positives.

    The join keys of ``right_df`` are hashed into a bitmap of at most 2**21 words, which bounds the broadcast size.
    """
    bit_index = F.pmod(F.xxhash64(*join_keys), F.lit(_BITMAP_WORDS * 64))
    word_index = integer_divide(bit_index, 64).alias("_word")
    bit_offset = bit_index % 64
    bitmap = right_df.groupBy(word_index).agg(
        F.bit_or(bit_mask(bit_offset)).alias("_bits")
    )
    is_set = F.getbit("_bits", bit_offset.cast("int")) == 1
    return (
        left_df.select("*", word_index)
        .join(F.broadcast(bitmap), "_word")
        .where(is_set)
        .select(left_df.columns)
    )


def exclude_users(df: DataFrame, excluded_users: DataFrame) -> DataFrame:
    """Drop rows whose ``uida`` is in ``excluded_users``. Nulls never match, so rows with a null ``uida`` are kept."""
    return df.join(excluded_users.select("uida"), "uida", "left_anti").select(
        df.columns
    )
