"""Structured Streaming helpers for reading logs and writing micro-batches exactly once.

On restart, Spark replays the uncommitted batch with the same batch ID and rows, so every write in this module
is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from footfall.sources import files
from footfall.sources.partitions import (
    overwrite_partitions,
    read_partitions,
    replace_partitions,
    list_partitions,
)
from footfall.sources.schemas import TABLES
from footfall.sources.versions import VersionedTable

_STAGING_PREFIX = "_staged-"
_PUBLISHED = "_published"


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first, using the input table's declared schema."""
    reader = spark.readStream.schema(TABLES[table].schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def start_micro_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` every ``trigger_interval`` (e.g. "5 minutes"). If None, process available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def union_with_totals(log_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Union a log stream with an aggregation over it. In update mode, each batch includes the totals its rows changed.

    A key is new if its running count equals its count in the batch. Unlike ``dropDuplicates``, counting partially
    aggregates the rows of a hot key before they are shuffled to the state store.
    """
    rows_df = log_df.select(F.struct("*").alias("row"))
    updates_df = totals_df.select(F.struct("*").alias("total"))
    return rows_df.unionByName(updates_df, allowMissingColumns=True)


@contextmanager
def rows_and_totals(batch: DataFrame) -> Iterator[tuple[DataFrame, ...]]:
    """Split a ``union_with_totals`` batch into rows and totals, fully materializing it once so Spark commits all state."""
    try:
        # A zero-column write to the noop sink populates the cache in a single stage.
        batch.persist().select().write.format("noop").mode("append").save()
        yield tuple(
            batch.where(F.col(struct_col).isNotNull()).select(f"{struct_col}.*")
            for struct_col in ("row", "total")
        )
    finally:
        batch.unpersist()


def has_uncommitted_batch(spark: SparkSession, output: str) -> bool:
    """Return whether the checkpoint has an uncommitted batch that Spark will replay on restart."""
    offsets, commits = (
        set(files.list_folder(spark, f"{output}/checkpoint/{log_name}"))
        for log_name in ("offsets", "commits")
    )
    return bool(offsets - commits)


def upsert_batch(table: VersionedTable, updates_df: DataFrame, batch_id: int) -> None:
    """Upsert the rows that a batch changed in a streaming aggregation."""
    label = f"batch-{batch_id}"
    if table.has_applied(label):
        # Spark only commits aggregation state when the batch is evaluated, so a replayed batch must be evaluated too.
        updates_df.write.format("noop").mode("append").save()
    else:
        table.upsert(updates_df, label)


def _rewrite(rows: DataFrame, path: str, partition_col: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        partition_col
    ).parquet(path)


class Journal:
    """An append-only table partitioned by ``dt`` and ``batch``. A replayed batch overwrites its own partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._stage = f"{path}.next"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rebalanced_df = rows.hint("rebalance", "dt").withColumn(
            "batch", F.lit(batch_id)
        )
        overwrite_partitions(rebalanced_df, self._path, "dt", "batch")

    def written_by(self, batch_id: int) -> dict[str, list[str]]:
        """Map each day written by a batch to the batch's file paths, followed by their partition directory."""
        days = list_partitions(self._spark, self._path)
        partition_dirs = {
            day: f"{self._path}/dt={day}/batch={batch_id}" for day in days
        }
        return {
            day: [*(f"{folder}/{name}" for name in file_names), folder]
            for day, folder in partition_dirs.items()
            if (file_names := files.list_folder(self._spark, folder))
        }

    def days_in_pieces(self) -> list[str]:
        """Return the days that have more than one batch partition."""
        days = list_partitions(self._spark, self._path)
        return [
            day
            for day in days
            if len(list_partitions(self._spark, f"{self._path}/dt={day}", "batch")) > 1
        ]

    def consolidate(
        self, days: Collection[str], merge_fn: Callable[[], DataFrame], label: str
    ) -> None:
        """Compact ``days`` by replacing their rows with the output of ``merge_fn``, first staged once per ``label``."""
        if not files.exists(self._spark, f"{self._stage}/{_STAGING_PREFIX}{label}"):
            if not days:
                return
            _rewrite(merge_fn().hint("rebalance", "dt"), self._stage, "dt")
            files.touch(self._spark, f"{self._stage}/{_STAGING_PREFIX}{label}")
        self._publish()

    def recover(self) -> None:
        """Complete an interrupted compaction that was staged but not fully published."""
        file_names = files.list_folder(self._spark, self._stage)
        if (
            any(name.startswith(_STAGING_PREFIX) for name in file_names)
            and _PUBLISHED not in file_names
        ):
            self._publish()

    def _publish(self) -> None:
        for day in list_partitions(self._spark, self._stage):
            compacted_df = self._spark.read.parquet(
                f"{self._stage}/dt={day}"
            ).withColumn("batch", F.lit(-1))
            _rewrite(compacted_df, f"{self._path}/dt={day}", "batch")
        files.touch(self._spark, f"{self._stage}/{_PUBLISHED}")

    def read(
        self, schema: StructType, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given days (all by default), including the ``batch`` partition column."""
        return read_partitions(
            self._spark,
            self._path,
            StructType([*schema, StructField("batch", LongType())]),
            days,
        )


class DailyTable:
    """A Parquet table partitioned by ``dt`` that a stream updates in place."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        return read_partitions(self._spark, self._path, self._schema, days)

    def update(
        self,
        days: Collection[str],
        transform_fn: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Overwrite the partitions for ``days`` with ``transform_fn`` applied to their current rows.

        The new rows are staged before the table is modified. If staging is already complete, a replayed batch only
        republishes them, so it never reads partitions that it has already updated.
        """
        if not days:
            return
        staging_path = f"{self._path}.next"
        marker_path = f"{staging_path}/_batch-{batch_id}"
        if not files.exists(self._spark, marker_path):
            transform_fn(self.read(days)).select(self._schema.names).write.mode(
                "overwrite"
            ).parquet(staging_path)
            files.touch(self._spark, marker_path)
        replace_partitions(
            self._spark.read.schema(self._schema).parquet(staging_path),
            self._path,
            days,
        )
