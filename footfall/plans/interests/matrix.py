"""Weekly interest signals pivoted into wide feature matrices for modelling tools."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.matrix import (
    feature_array,
    pivot_signals,
    unpivot_nonzero,
    collect_weekly_feature_counts,
)
from footfall.period import ALL_DAYS, Period
from footfall.plans.interests.signals import interest_signals, get_weeks_to_overwrite
from footfall.rules import DEFAULT_INTEREST_RULES, InterestRules
from footfall.sources.partitions import (
    create_empty_df,
    replace_partitions,
    list_partitions,
)
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import Inputs


def read_matrices(
    spark: SparkSession, folder: str, weeks: Iterable[str] | None = None
) -> list[DataFrame]:
    """Read the stored matrices for the given weeks (all by default), or a single empty matrix if none exist.

    Each weekly partition has its own schema, so they cannot be read as one table.
    """
    stored_weeks = list_partitions(spark, folder, "week")
    matrices = [
        spark.read.parquet(f"{folder}/week={week}").withColumn(
            "week", F.lit(week).cast("date")
        )
        for week in (
            stored_weeks if weeks is None else sorted(set(weeks) & set(stored_weeks))
        )
    ]
    return matrices or [
        create_empty_df(spark, StructType.fromDDL("week date, uida string"))
    ]


def interest_matrix_weekly(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    period: Period = ALL_DAYS,
    rules: InterestRules = DEFAULT_INTEREST_RULES,
) -> DataFrame:
    """Write a user-by-feature matrix to ``<output>/week=<Monday>`` for every week overlapping the period.

    A feature is a (category, signal type) pair. Returns the written rows with their feature values in the ``cells``
    array and its sum in ``total``.
    """
    output, period = resolve_output_folder(spark, output), period.whole_weeks()
    signals = materialize(
        interest_signals(spark, inputs, period=period, rules=rules), "week"
    )
    features_by_week = collect_weekly_feature_counts(signals)
    weeks = sorted(features_by_week)
    if period.is_closed or not set(list_partitions(spark, output, "week")) <= set(
        weeks
    ):
        weeks = [
            str(monday) for monday in get_weeks_to_overwrite(spark, inputs, period)
        ]
    for week in weeks:
        matrix = pivot_signals(
            signals.where(F.col("week") == week), features_by_week[week]
        )
        replace_partitions(
            matrix.withColumn("week", F.lit(week)), output, [week], "week"
        )

    stored_matrices = read_matrices(spark, output, weeks)
    feature_vectors = (
        matrix.select("week", "uida", feature_array(matrix).alias("cells"))
        for matrix in stored_matrices
    )
    total = F.aggregate("cells", F.lit(0).cast("long"), lambda acc, x: acc + x)
    return reduce(DataFrame.union, feature_vectors).withColumn("total", total)


def unpivot_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the matrices stored in a folder back into non-zero signals, without reading logs or catalogs."""
    return reduce(DataFrame.union, map(unpivot_nonzero, read_matrices(spark, folder)))
