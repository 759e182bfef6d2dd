"""Purge excluded users from the user activity tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.rows import exclude_users
from footfall.sources.ledger import StepLedger, get_current_ledger
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import Inputs, read_table
from footfall.sources.versions import overwrite_versioned_table

ACCOUNT_TABLES = (
    "service_activity",
    "ad_events",
    "shopping_logs",
    "score_feed_a",
    "score_feed_b",
)

_VALIDATED_STEP = "checked"
_REWRITTEN_STEP = "rewritten"


class PurgeError(RuntimeError):
    """Raised when a purged table fails validation."""


class PurgeCounts(NamedTuple):
    """Row and user counts from purging one table."""

    rows_before: int
    rows_removed: int
    rows_after: int
    users_removed: int


def _validate_purge(
    before: DataFrame, after: DataFrame, excluded: DataFrame
) -> PurgeCounts:
    """Return the purge counts, raising ``PurgeError`` if an excluded user remains or another user's row count changed."""
    user_row_counts = (
        before.select("uida", F.lit(1).alias("before"), F.lit(0).alias("after"))
        .union(after.select("uida", F.lit(0), F.lit(1)))
        .groupBy("uida")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .join(
            excluded.select("uida", F.lit(True).alias("listed")).distinct(),
            "uida",
            "left",
        )
    )
    rows_before, rows_after, users_removed, users_mismatched = user_row_counts.agg(
        F.coalesce(F.sum("before"), F.lit(0)),
        F.coalesce(F.sum("after"), F.lit(0)),
        F.count("listed"),
        F.count_if(
            F.col("after") != F.when(F.col("listed"), 0).otherwise(F.col("before"))
        ),
    ).first()
    if users_mismatched:
        raise PurgeError(
            f"{users_mismatched} users would have the wrong number of rows"
        )
    return PurgeCounts(rows_before, rows_before - rows_after, rows_after, users_removed)


def purge_table(spark: SparkSession, folder: str, excluded: DataFrame) -> PurgeCounts:
    """Rewrite the Parquet table in ``<folder>/rows`` without the excluded users and verify that no file contains them.

    The remaining rows are staged in ``<folder>/spare``, then read back and validated before they overwrite the table.
    If the overwrite is interrupted, the next purge completes it from the staged data.
    """
    table_path = f"{folder}/rows"
    staging_path = f"{folder}/spare"

    def overwrite_from_staging(ledger: StepLedger) -> None:
        spark.read.parquet(staging_path).write.mode("overwrite").parquet(table_path)
        ledger.record(_REWRITTEN_STEP)

    if _VALIDATED_STEP in (
        pending_ledger := get_current_ledger(
            spark, f"{folder}/_purges", _REWRITTEN_STEP
        )
    ):
        overwrite_from_staging(pending_ledger)

    ledger = get_current_ledger(spark, f"{folder}/_purges", _REWRITTEN_STEP)
    exclude_users(spark.read.parquet(table_path), excluded).write.mode(
        "overwrite"
    ).parquet(staging_path)
    counts = _validate_purge(
        spark.read.parquet(table_path), spark.read.parquet(staging_path), excluded
    )
    if counts.rows_removed:
        ledger.record(_VALIDATED_STEP)
        overwrite_from_staging(ledger)
    if (
        not spark.read.parquet(folder, recursiveFileLookup=True)
        .join(excluded, "uida", "left_semi")
        .isEmpty()
    ):
        raise PurgeError(f"A file under {folder} still holds an excluded user")
    return counts


def excluded_user_purge(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    tables: Sequence[str] = ACCOUNT_TABLES,
) -> DataFrame:
    """Delete excluded users' rows from the table copies in ``<output>/<table>/rows`` and report counts per table.

    Missing copies are first created from ``inputs``, which are never modified. An interrupted purge can be retried
    without losing other rows. Each run's counts are saved as a new version of ``<output>/report``.
    """
    output = resolve_output_folder(spark, output)
    excluded = read_table(spark, inputs, "excluded_users")
    copy_ledger = StepLedger(spark, f"{output}/_copied")
    report_rows = []
    for table_name in tables:
        if table_name not in copy_ledger:
            read_table(spark, inputs, table_name).write.mode("overwrite").parquet(
                f"{output}/{table_name}/rows"
            )
            copy_ledger.record(table_name)
        report_rows.append(
            {
                "table_name": table_name,
                **purge_table(spark, f"{output}/{table_name}", excluded)._asdict(),
            }
        )
    return overwrite_versioned_table(
        spark.createDataFrame(pa.Table.from_pylist(report_rows)), f"{output}/report"
    )
