"""Versioned outputs with atomic commits.

Each write goes to a new numbered folder and becomes visible only once its commit marker exists, so an interrupted run
leaves the previous state intact. No atomic rename is needed, so this works on object stores. Assumes a single writer.
A run deletes only data files that it wrote itself; ``superseded`` lists the folders eligible for retention cleanup.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources import files
from footfall.sources.partitions import create_empty_df

_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(
    r"v(?P<number>\d+)-(?P<kind>whole|changes)-(?P<label>[\w.-]+)"
)


class Version(NamedTuple):
    """A single version: either a full snapshot or a delta of upserted rows."""

    number: int
    is_whole: bool
    label: str
    path: str


class VersionedFolder:
    """A folder of numbered versions, each labelled with the write that created it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def _started(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_folder(self.spark, self.root),
            ),
        )
        return sorted(
            Version(
                int(m["number"]),
                m["kind"] == "whole",
                m["label"],
                f"{self.root}/{m[0]}",
            )
            for m in matches
        )

    def _is_committed(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/{_COMMIT_MARKER}")

    def committed(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(self._is_committed, reversed(self._started()))

    def in_force(self) -> list[Version]:
        """Return the active versions: the latest snapshot and the deltas committed after it, oldest first."""
        versions = []
        for version in self.committed():
            versions.insert(0, version)
            if version.is_whole:
                break
        return versions

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.in_force()
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed in {self.root}")
        return versions[-1].path

    def has_applied(self, label: str) -> bool:
        return any(
            version.label == label and self._is_committed(version)
            for version in self._started()
        )

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions. Keep their commit markers, which record the labels already applied."""
        active_versions = self.in_force()
        return [
            version.path
            for version in self._started()
            if active_versions and version.number < active_versions[0].number
        ]

    @contextmanager
    def writing(self, label: str, *, whole: bool = True) -> Iterator[str]:
        """Yield the path of the next version, and commit it if the block exits without an exception."""
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        folder_name = f"v{next_number:08d}-{'whole' if whole else 'changes'}-{label}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(folder_name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-' only: {label!r}"
            )
        yield f"{self.root}/{folder_name}"
        files.touch(self.spark, f"{self.root}/{folder_name}/{_COMMIT_MARKER}")


class VersionedTable(VersionedFolder):
    """A versioned Parquet table that supports full overwrites and upserts on non-null ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        max_pending: int = 16,
    ) -> None:
        super().__init__(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_pending = max_pending
        self._own_files: list[str] = []

    def _write(self, df: DataFrame, label: str, *, whole: bool) -> None:
        with self.writing(label, whole=whole) as folder:
            df.select(
                [F.col(field.name).cast(field.dataType) for field in self.schema]
            ).write.parquet(folder)
            self._own_files += [
                f"{folder}/{name}" for name in files.list_folder(self.spark, folder)
            ]

    def _latest_per_key(self, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        union_df = reduce(
            DataFrame.union,
            (df.withColumn("_order", F.lit(i)) for i, df in enumerate(delta_dfs)),
        )
        latest_row = F.max_by(F.struct(*self.schema.names), "_order")
        return union_df.groupBy(self.keys).agg(latest_row.alias("row")).select("row.*")

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current rows (none before the first commit). ``key_filter`` runs on each version before merging."""
        versions = self.in_force()
        if not versions:
            return create_empty_df(self.spark, self.schema)
        snapshot_df, *delta_dfs = (
            key_filter(self.spark.read.schema(self.schema).parquet(version.path))
            for version in versions
        )
        if not delta_dfs:
            return snapshot_df
        updates_df = (
            delta_dfs[0] if len(delta_dfs) == 1 else self._latest_per_key(delta_dfs)
        )
        return (
            snapshot_df.join(updates_df, self.keys, "left_anti")
            .unionByName(updates_df)
            .select(self.schema.names)
        )

    def replace(self, df: DataFrame, label: str) -> None:
        self._write(df, label, whole=True)

    def upsert(self, updates_df: DataFrame, label: str) -> None:
        """Upsert one row per key. Idempotent: reapplying a committed label is a no-op.

        Only the changed rows are written. After ``max_pending`` deltas, the table is compacted to keep reads fast,
        and older files written by this instance are deleted so that streaming jobs do not accumulate stale copies.
        """
        if self.has_applied(label):
            return
        num_active_versions = len(self.in_force())
        self._write(updates_df, label, whole=num_active_versions == 0)
        if num_active_versions > self.max_pending:
            stale_files, self._own_files = self._own_files, []
            self.replace(self.read(), "compacted")
            files.delete_files(self.spark, stale_files)


@dataclass(frozen=True)
class LatestVersion:
    """Input source that reads the latest version of a snapshot-only table, such as the visit history."""

    folder: str

    def load(self, spark: SparkSession) -> DataFrame:
        versioned_folder = VersionedFolder(spark, self.folder)
        if len(versioned_folder.in_force()) > 1:
            raise ValueError(
                f"The table in {self.folder} has upserts; read it as a VersionedTable with its keys"
            )
        return spark.read.parquet(versioned_folder.latest())


def overwrite_versioned_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the versioned table in ``folder`` with ``df`` and return the stored snapshot."""
    table = VersionedTable(df.sparkSession, folder, df.schema)
    table.replace(df, "replaced")
    return table.read()
