"""Scratch folders and checkpointing on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import files


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, or a new scratch folder for a trial run with no ``output``."""
    return create_scratch_folder(spark, "output") if output is None else str(output)


def materialize(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so that it is computed only once.

    The copy survives executor loss and gives Spark accurate size statistics. Joins broadcast it when it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffle it with skew join optimization.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(path, partitionBy=list(partition_cols) or None)
    return spark.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._own_files: list[str] = []

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Materialize ``state_df`` and delete the previous checkpoint, whose DataFrame can no longer be read."""
        checkpoint_df = materialize(state_df)
        stale_files, self._own_files = self._own_files, [
            unquote(uri) for uri in checkpoint_df.inputFiles()
        ]
        files.delete_files(state_df.sparkSession, stale_files)
        return checkpoint_df
