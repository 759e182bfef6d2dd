"""Train, save and evaluate binary classifiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.tables import get_latest_day
from footfall.sources.versions import VersionedFolder, overwrite_versioned_table

_logger = logging.getLogger(__name__)

HELD_OUT_DAYS = 3

_NUM_HASH_FEATURES = 2**13
_PROBABILITY_BINS = 10_000
_MAX_LOGGED_ROWS = 20


def first_held_out_day(df: DataFrame, num_days: int) -> date:
    """Return the first of the last ``num_days`` calendar days in ``df``. The date is arbitrary if ``df`` is empty."""
    return (get_latest_day(df) or date.today()) - timedelta(days=num_days - 1)


def train_classifier(
    training_data: DataFrame,
    feature_cols: Sequence[str],
    output: str,
    *,
    penalty: float = 1e-3,
) -> None:
    """Fit a logistic regression on rows with a boolean ``label`` and a ``weight``, and save it to ``<output>/model``.

    Feature hashing keeps the model size fixed and handles unseen string values. One example with null features is
    added per class, so training still works when a class is missing or the input is empty.
    """
    spark = training_data.sparkSession
    pseudo_examples = (
        spark.range(2, numPartitions=1).toDF("label").withColumn("weight", F.lit(1.0))
    )
    examples = training_data.select(
        *feature_cols, F.col("label").cast("double"), F.col("weight").cast("double")
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=penalty,
            standardization=False,
            maxIter=50,
            tol=1e-5,
        ),
    ]
    model = Pipeline(stages=stages).fit(
        examples.unionByName(pseudo_examples, allowMissingColumns=True)
    )
    with VersionedFolder(spark, f"{output}/model").writing("trained") as folder:
        model.save(folder)


def with_probability(df: DataFrame, output: str) -> DataFrame:
    """Add the positive-class ``probability`` predicted by the latest model in ``<output>/model``."""
    model = PipelineModel.load(
        VersionedFolder(df.sparkSession, f"{output}/model").latest()
    )
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def evaluate_predictions(
    predictions: DataFrame, positives: Column, trials: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``trials``, observed and predicted rates, and ROC AUC (``auc``) for the ``probability`` column.

    Rows are first aggregated into probability bins of width 0.0001, which bounds the number of ROC points collected.
    """
    probability_bin = F.floor(F.col("probability") * _PROBABILITY_BINS).alias("step")
    bins = predictions.groupBy(*by, probability_bin).agg(
        F.sum(positives.cast("double")).alias("yes"),
        F.sum(trials - positives.cast("double")).alias("no"),
        F.sum(trials * F.col("probability")).alias("expected"),
    )

    def accumulate_area(acc: Column, bin_counts: Column) -> Column:
        area = acc["area"] + bin_counts["yes"] * (acc["no"] + bin_counts["no"] / 2)
        return F.struct(area.alias("area"), (acc["no"] + bin_counts["no"]).alias("no"))

    initial = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("no"))
    area = F.aggregate(
        F.sort_array(F.collect_list(F.struct("step", "yes", "no"))),
        initial,
        accumulate_area,
    )["area"]
    total = F.sum("yes") + F.sum("no")
    return bins.groupBy(*by).agg(
        total.cast("long").alias("trials"),
        F.try_divide(F.sum("yes"), total).alias("observed_rate"),
        F.try_divide(F.sum("expected"), total).alias("predicted_rate"),
        F.try_divide(area, F.sum("yes") * F.sum("no")).alias("auc"),
    )


def write_evaluation_report(
    predictions: DataFrame,
    output: str,
    positives: Column,
    trials: Column,
    by: Sequence[str] = (),
) -> None:
    """Write the metrics from ``evaluate_predictions`` to ``<output>/quality`` and log the first rows."""
    metrics = overwrite_versioned_table(
        evaluate_predictions(predictions, positives, trials, by), f"{output}/quality"
    )
    if _logger.isEnabledFor(logging.INFO):
        for row in metrics.take(_MAX_LOGGED_ROWS):
            _logger.info("Quality on held-out data: %s", row.asDict())
