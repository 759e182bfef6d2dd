"""Helpers for partitioned file-based tables, where a rerun overwrites only its target partitions."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.period import Period
from footfall.sources import files
from footfall.sources.scratch import resolve_output_folder


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def list_partitions(
    spark: SparkSession, path: str, partition_col: str = "dt"
) -> list[str]:
    """Return the partition values that have a folder under ``path``."""
    prefix = f"{partition_col}="
    return [
        name.removeprefix(prefix)
        for name in files.list_folder(spark, path)
        if name.startswith(prefix)
    ]


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    values: Collection[str] | None = None,
    partition_col: str = "dt",
) -> DataFrame:
    """Read the given partitions (default: all) without listing files in the others. A missing table reads as empty."""
    selected_values = [
        value
        for value in list_partitions(spark, path, partition_col)
        if values is None or value in values
    ]
    if not selected_values:
        return create_empty_df(spark, schema)
    partition_paths = [f"{path}/{partition_col}={value}" for value in selected_values]
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_paths)
        .select(schema.names)
    )


def overwrite_partitions(
    df: DataFrame,
    path: str,
    *partition_cols: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` with dynamic partition overwrite. Spark stages the files, then moves each partition into place."""
    writer = df.write.format(file_format).options(
        **(options or {}), partitionOverwriteMode="dynamic"
    )
    writer.mode("overwrite").partitionBy(*partition_cols).save(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    target_partitions: Collection[str] | DataFrame,
    partition_col: str = "dt",
    *,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the partitions present in ``df`` and truncate any other existing target partitions.

    Without truncation, a partition that has no rows in a rerun would keep stale data. ``target_partitions`` is a
    collection of values or a single-column DataFrame, evaluated only if an existing partition was not overwritten.
    """
    spark = df.sparkSession

    def list_files(value: str) -> list[str]:
        return files.list_folder(spark, f"{path}/{partition_col}={value}")

    is_lazy = isinstance(target_partitions, DataFrame)
    files_before = {
        value: list_files(value)
        for value in list_partitions(spark, path, partition_col)
        if is_lazy or value in target_partitions
    }
    overwrite_partitions(
        df, path, partition_col, file_format=file_format, options=options
    )

    stale_values = [
        value
        for value, file_names in files_before.items()
        if list_files(value) == file_names
    ]
    if stale_values and is_lazy:
        targets_df = target_partitions.select(
            target_partitions[0].cast("string").alias("value")
        )
        stale_values = [
            row.value
            for row in targets_df.where(F.col("value").isin(stale_values))
            .distinct()
            .collect()
        ]
    for value in stale_values:
        empty_df = create_empty_df(spark, df.drop(partition_col).schema)
        empty_df.write.format(file_format).options(**(options or {})).mode(
            "overwrite"
        ).save(f"{path}/{partition_col}={value}")


def overwrite_daily_partitions(
    df: DataFrame,
    output: str | None,
    period: Period,
    log_df: DataFrame,
    order: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the run's ``dt`` partitions with ``df`` and return the stored rows for ``period``.

    A closed period targets every day in its range. An open period targets only the days present in ``log_df``, so
    reports are retained after their source logs expire. With ``order``, both the files and returned rows are sorted.
    """
    spark = df.sparkSession
    path = resolve_output_folder(spark, output)
    target_days = (
        [str(day) for day in period.days()] if period.is_closed else log_df.select("dt")
    )
    replace_partitions(df.orderBy("dt", *order) if order else df, path, target_days)
    stored_df = read_partitions(
        spark, path, df.schema, target_days if period.is_closed else None
    ).where(period.contains("dt"))
    return stored_df.orderBy("dt", *order) if order else stored_df
