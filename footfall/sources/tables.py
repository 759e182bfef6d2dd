"""Input source configuration and table readers with date filtering."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.period import ALL_DAYS, Period
from footfall.sources.database import ShoppingDatabase
from footfall.sources.schemas import TABLES, conform_to_schema


class Source(Protocol):
    """Interface for loading an input table as a DataFrame."""

    def load(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the session catalog, such as a Hive table."""

    name: str

    def load(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


@dataclass(frozen=True)
class ExternalSource:
    """A Spark data source defined by format and options, such as files, JDBC or an installed warehouse connector."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    def load(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load()


class Inputs:
    """A base folder of ``<table>.parquet`` files or folders, with optional per-table source overrides.

    Every job accepts either an ``Inputs`` instance or a folder path::

        Inputs("s3a://lake/portal", page_views=CatalogTable("logs.page_views"), taxonomy=TaxonomyCsv("tree.csv"))
    """

    def __init__(
        self, folder: str | None = None, **sources: Source | DataFrame
    ) -> None:
        unknown_tables = sorted(set(sources) - set(TABLES))
        if unknown_tables:
            raise ValueError(f"Unknown input tables: {', '.join(unknown_tables)}")
        self.folder = folder
        self.sources = sources

    @classmethod
    def of(cls, inputs: Inputs | str, **sources: Source | DataFrame | None) -> Inputs:
        """Build an ``Inputs`` from ``inputs``, applying any non-None ``sources`` as overrides."""
        base = inputs if isinstance(inputs, cls) else cls(str(inputs))
        overrides = {
            table_name: source
            for table_name, source in sources.items()
            if source is not None
        }
        return cls(base.folder, **{**base.sources, **overrides})

    def path(self, table_name: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"No source is given for {table_name}, and no folder to look for it in"
            )
        return f"{self.folder}/{table_name}.parquet"


def load_source(
    spark: SparkSession,
    inputs: Inputs | str,
    table_name: str,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Load an input table with its source schema. ``ShoppingDatabase`` filters and partitions reads by ``period``."""
    inputs = Inputs.of(inputs)
    source = inputs.sources.get(table_name)
    if source is None:
        return spark.read.parquet(inputs.path(table_name))
    if isinstance(source, ShoppingDatabase):
        return source.load(spark, period)
    return source if isinstance(source, DataFrame) else source.load(spark)


def read_table(
    spark: SparkSession,
    inputs: Inputs | str,
    table_name: str,
    period: Period = ALL_DAYS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema, filtered to ``period``.

    Source overrides are always validated against the schema. With ``strict``, files in the base folder are also
    validated, and optional columns are required.
    """
    inputs = Inputs.of(inputs)
    spec = TABLES[table_name]
    if strict or table_name in inputs.sources:
        df = conform_to_schema(
            load_source(spark, inputs, table_name, period), table_name, strict=strict
        )
    else:
        df = (
            spark.read.schema(spec.schema)
            .parquet(inputs.path(table_name))
            .select(spec.schema.names)
        )
    return (
        df if period == ALL_DAYS else df.where(period.contains("dt", spec.day_format))
    )


def collect_distinct_days(df: DataFrame, date_col: str = "dt") -> list[str]:
    """Return a column's distinct dates as sorted strings. One row per day is small enough to collect to the driver."""
    return sorted(
        str(row[date_col]) for row in df.select(date_col).distinct().collect()
    )


def get_latest_day(log_df: DataFrame) -> date | None:
    """Return the latest ``dt`` in a log with ``yyyy-MM-dd`` dates, or None if the log is empty."""
    max_dt = log_df.agg(F.max("dt")).first()[0]
    return None if max_dt is None else date.fromisoformat(max_dt)
