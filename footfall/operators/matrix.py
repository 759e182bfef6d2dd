"""Pivot one week of signals to a wide user-by-feature matrix, and unpivot it back to long format.

Feature names cannot be used as column names, which are case-insensitive in Spark and Hive. Columns are ``f0``, ``f1``,
... in feature name order. The names are kept in the ``uida`` column's metadata, which Parquet stores in every file.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import feature_name, split_feature_name
from footfall.operators.rows import create_indexed_df, repartition_for_compute

_FEATURES = "features"


def _feature() -> Column:
    return feature_name(F.col("category"), F.col("type")).alias("feature")


def collect_weekly_feature_counts(
    signals: DataFrame,
) -> defaultdict[str, dict[str, int]]:
    """Count signals per week and feature. Features define the matrix columns, so they must be collected to the driver."""
    weekly_counts = defaultdict(dict)
    for week, feature, count in signals.groupBy("week", _feature()).count().collect():
        weekly_counts[str(week)][feature] = count
    return weekly_counts


def pivot_signals(
    signals: DataFrame, signals_per_feature: Mapping[str, int]
) -> DataFrame:
    """Pivot one week of signals to one row per ``uida`` and one column per feature, filling missing values with 0.

    Only populated cells are shuffled; zeros are filled in afterwards.
    """
    features = sorted(signals_per_feature)
    feature_index = create_indexed_df(signals.sparkSession, features, "feature")
    indexed_signals = signals.select("uida", "ck", _feature()).join(
        feature_index, "feature"
    )
    repartitioned = repartition_for_compute(
        indexed_signals, "uida", count=sum(signals_per_feature.values())
    )
    sparse_rows = repartitioned.groupBy("uida").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "ck"))).alias("cells")
    )
    feature_exprs = (
        f"coalesce(cells[{position}], 0) AS f{position}"
        for position in range(len(features))
    )
    return sparse_rows.withMetadata("uida", {_FEATURES: features}).selectExpr(
        "uida", *feature_exprs
    )


def feature_columns(matrix: DataFrame) -> dict[str, str]:
    """Return a mapping from each feature column of the matrix to its feature name."""
    features = matrix.select("uida").schema["uida"].metadata.get(_FEATURES, [])
    return {f"f{position}": feature for position, feature in enumerate(features)}


def feature_array(matrix: DataFrame) -> Column:
    """Combine the matrix's feature columns into a single array column."""
    return F.expr(f"array({', '.join(feature_columns(matrix))})").cast("array<bigint>")


def unpivot_nonzero(matrix: DataFrame) -> DataFrame:
    """Unpivot the matrix to one signal row per nonzero cell."""
    category, signal_type = split_feature_name(F.col("feature"))
    feature_index = create_indexed_df(
        matrix.sparkSession, list(feature_columns(matrix).values()), "feature"
    )
    return (
        matrix.select(
            "week", "uida", F.posexplode(feature_array(matrix)).alias("position", "ck")
        )
        .where(F.col("ck") != 0)
        .join(
            feature_index.select(
                "position", category.alias("category"), signal_type.alias("type")
            ),
            "position",
        )
        .select("week", "uida", "category", "type", "ck")
    )
