"""CSV readers and writers for the legacy Korean encoding used by the taxonomy and the score feeds.

All columns are read as strings to preserve leading zeros in codes. Empty strings are read as null, and unencodable
characters are written as ``?``. Spark supports such encodings only with ``spark.sql.legacy.javaCharsets`` and checks
the setting at task execution time, so the first use enables it for the rest of the session.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import files
from footfall.sources.partitions import create_empty_df, replace_partitions
from footfall.sources.scratch import materialize

LEGACY_ENCODING = "EUC-KR"

# Use standard CSV quote escaping and preserve whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

JAVA_CHARSETS_CONF = "spark.sql.legacy.javaCharsets"

_SUCCESS_MARKER = "_SUCCESS"


class IncompleteFeedError(FileNotFoundError):
    """Raised when a feed is missing or only partially written."""


def _get_csv_options(spark: SparkSession, encoding: str) -> dict[str, str]:
    spark.conf.set(JAVA_CHARSETS_CONF, "true")
    return {**CSV_OPTIONS, "encoding": encoding}


def write_csv(df: DataFrame, path: str, encoding: str = LEGACY_ENCODING) -> None:
    """Write ``df`` to a new folder of CSV files, each with a header."""
    df.write.options(**_get_csv_options(df.sparkSession, encoding)).csv(path)
    files.touch(df.sparkSession, f"{path}/{_SUCCESS_MARKER}")


def _read_csv(
    spark: SparkSession, path: str, encoding: str, *, multiline: bool
) -> DataFrame:
    # With enforceSchema=False, Spark rejects any file whose header differs from the first file's.
    return spark.read.options(
        **_get_csv_options(spark, encoding), multiLine=multiline, enforceSchema=False
    ).csv(path)


def _has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside quotes. The quote byte is the same in all ASCII-compatible encodings."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()


@dataclass(frozen=True)
class TaxonomyCsv:
    """Single-file CSV taxonomy source. Adds a zero-based ``row_order`` so deduplication can keep the first record."""

    path: str
    encoding: str = LEGACY_ENCODING

    def load(self, spark: SparkSession) -> DataFrame:
        # Files are not split in multiLine mode, so the generated IDs are consecutive and follow file order.
        taxonomy_df = _read_csv(spark, self.path, self.encoding, multiline=True)
        if len(taxonomy_df.inputFiles()) != 1:
            raise ValueError(
                f"The category tree must be a single file, so that it has an order: {self.path}"
            )
        return materialize(
            taxonomy_df.withColumn("row_order", F.monotonically_increasing_id())
        )


@dataclass(frozen=True)
class FeedCsv:
    """Source for one day's score feed: a CSV file, or a folder of CSV files with a ``_SUCCESS`` marker.

    Large files are split across tasks. If any value contains a line break, each file is read by a single task.

    Attributes:
        template: Path template with a ``{dt}`` date placeholder. Use ``{dt:%Y%m%d}`` for dates without dashes.
        day: The feed date.
    """

    template: str
    day: date
    encoding: str = LEGACY_ENCODING

    @property
    def path(self) -> str:
        return self.template.format(dt=self.day)

    def load(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.path):
            raise IncompleteFeedError(f"There is no feed at {self.path}")
        if files.is_folder(spark, self.path) and not files.exists(
            spark, f"{self.path}/{_SUCCESS_MARKER}"
        ):
            raise IncompleteFeedError(
                f"The feed at {self.path} is half written: it has no {_SUCCESS_MARKER} marker"
            )
        return _read_csv(
            spark,
            self.path,
            self.encoding,
            multiline=_has_quoted_line_break(spark, self.path),
        )


def feed_path_template(folder: str) -> str:
    """Return the ``FeedCsv`` path template for the feeds that ``write_feeds`` writes to ``folder``."""
    return folder.replace("{", "{{").replace("}", "}}") + "/date={dt}"


def write_feeds(
    df: DataFrame, folder: str, days: Collection[str], encoding: str = LEGACY_ENCODING
) -> None:
    """Write one feed for each of ``days``, partitioning rows by ``dt`` and overwriting existing feeds for those days.

    Days with no rows get a header-only feed, so that consumers can distinguish an empty feed from a missing one.
    """
    spark = df.sparkSession
    feed_df = df.withColumn("date", F.col("dt"))
    replace_partitions(
        feed_df,
        folder,
        days,
        "date",
        file_format="csv",
        options=_get_csv_options(spark, encoding),
    )
    for day in days:
        path = feed_path_template(folder).format(dt=day)
        if files.exists(spark, path):
            files.touch(spark, f"{path}/{_SUCCESS_MARKER}")
        else:
            write_csv(create_empty_df(spark, df.schema), path, encoding)
