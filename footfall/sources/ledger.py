"""Tracking of completed steps, so that an interrupted job can resume."""

from __future__ import annotations

from pyspark.sql import SparkSession

from footfall.sources import files


class StepLedger:
    """Tracks completed steps with one marker file each. Record a step only after its output is written."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def __contains__(self, step: str) -> bool:
        return files.exists(self._spark, f"{self._folder}/{step}")

    def steps(self) -> list[str]:
        return files.list_folder(self._spark, self._folder)

    def record(self, *steps: str) -> None:
        for step in steps:
            files.touch(self._spark, f"{self._folder}/{step}")


def get_current_ledger(spark: SparkSession, folder: str, final_step: str) -> StepLedger:
    """Return the ledger of a recurring job's latest run if it is incomplete, or an empty ledger for a new run."""
    run_number = max(map(int, files.list_folder(spark, folder)), default=1)
    is_finished = final_step in StepLedger(spark, f"{folder}/{run_number}")
    return StepLedger(
        spark, f"{folder}/{run_number + 1 if is_finished else run_number}"
    )
