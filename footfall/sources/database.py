"""JDBC source for the shopping logs."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.period import ALL_DAYS, COMPACT_DATE_FORMAT, Period
from footfall.sources.schemas import SHOPPING_COLUMNS

SHOPPING_LOG_TABLES = ("top_picks", "side_box", "promotion", "showcase", "text_link")


@dataclass(frozen=True)
class ShoppingDatabase:
    """JDBC source for ``shopping_logs``, with one table per log and ``dt`` as a ``yyyyMMdd`` string.

    Unions the tables and records each row's source table in ``log_name``. Spark pushes the column selection and
    the date filter down to the database.

    Attributes:
        url: The JDBC URL.
        tables: Names of the log tables.
        properties: Connection properties, such as user and password.
        connections: Maximum parallel connections per table. Reads are partitioned by date range for closed periods.
    """

    url: str = field(repr=False)
    tables: tuple[str, ...] = SHOPPING_LOG_TABLES
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    def _day_ranges(self, period: Period) -> list[str] | None:
        if not period.is_closed:
            return None
        days = [day.strftime(COMPACT_DATE_FORMAT) for day in period.days()]
        chunk_size = math.ceil(len(days) / self.connections)
        chunks = (
            days[start : start + chunk_size]
            for start in range(0, len(days), chunk_size)
        )
        return [f"dt BETWEEN '{chunk[0]}' AND '{chunk[-1]}'" for chunk in chunks]

    def load(self, spark: SparkSession, period: Period = ALL_DAYS) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        log_dfs = (
            spark.read.jdbc(
                self.url,
                table,
                predicates=self._day_ranges(period),
                properties=properties,
            )
            .select(
                *(F.col(column).alias(column) for column in SHOPPING_COLUMNS),
                F.lit(table).alias("log_name"),
            )
            .where(period.contains("dt", COMPACT_DATE_FORMAT))
            for table in self.tables
        )
        return reduce(DataFrame.unionByName, log_dfs)
