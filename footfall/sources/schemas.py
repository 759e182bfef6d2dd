"""Input table schemas and schema validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from footfall.period import COMPACT_DATE_FORMAT, DASHED_DATE_FORMAT


class SchemaError(ValueError):
    """Raised when a source column is missing, ambiguous or cannot be cast losslessly to the expected type."""


@dataclass(frozen=True)
class TableSpec:
    """Specification of an input table.

    Attributes:
        schema: The expected schema.
        day_format: Date format of the ``dt`` column.
        optional: Columns that are filled with null when missing from the source.
    """

    schema: StructType
    day_format: str = DASHED_DATE_FORMAT
    optional: tuple[str, ...] = ()


def _build_schema(*string_cols: str, **typed_cols: DataType) -> StructType:
    column_types = {**dict.fromkeys(string_cols, StringType()), **typed_cols}
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TAXONOMY_LEVELS = ("depth1", "depth2", "depth3", "depth4")
TAXONOMY_STRING_COLUMNS = (
    "code",
    *TAXONOMY_LEVELS,
    *(f"{level}_num_code" for level in TAXONOMY_LEVELS),
)
PAGE_VIEW_STRING_COLUMNS = (
    "dt",
    "zuid",
    "prop_url",
    "access_time",
    "access_host",
    "access_useragent",
    "raw_json",
)
SHOPPING_COLUMNS = (
    "dt",
    "uida",
    "accounts_category_1",
    "accounts_category_2",
    "accounts_category_3",
)

TABLES = {
    "page_views": TableSpec(
        _build_schema(*PAGE_VIEW_STRING_COLUMNS, received_at=TimestampNTZType()),
        optional=("received_at",),
    ),
    "visit_history": TableSpec(_build_schema("zuid", last_visit=DateType())),
    "service_activity": TableSpec(
        _build_schema("dt", "uida", "category4", value=LongType())
    ),
    "ad_events": TableSpec(
        _build_schema("dt", "uida", "event", "prop_adid", "prop_pos")
    ),
    "shopping_logs": TableSpec(
        _build_schema(*SHOPPING_COLUMNS, "log_name"), day_format=COMPACT_DATE_FORMAT
    ),
    "ad_catalog": TableSpec(
        _build_schema("ads_name", "company_name", ads_id=LongType())
    ),
    "campaign_catalog": TableSpec(
        _build_schema("campaign_name", "business_cate_large")
    ),
    "taxonomy": TableSpec(
        _build_schema(*TAXONOMY_STRING_COLUMNS, row_order=LongType())
    ),
    "category_map": TableSpec(_build_schema("raw_category", "category")),
    "excluded_users": TableSpec(_build_schema("uida")),
    "score_feed_a": TableSpec(
        _build_schema(
            "uida", "code", "scoring", "quantile", "type", "click", "pageview", "dt"
        ),
        optional=("quantile", "type", "click", "pageview", "dt"),
    ),
    # "quatile" matches the misspelled header in the upstream feed.
    "score_feed_b": TableSpec(
        _build_schema(
            "uida", "unique_key", "type", "scoring", "quatile", "click", "pageview"
        ),
        optional=("quatile", "type", "click", "pageview"),
    ),
    "events": TableSpec(
        _build_schema("event_type", user_id=LongType(), ts=TimestampNTZType())
    ),
}


def _is_lossless_cast(actual_type: DataType, expected_field: StructField) -> bool:
    if expected_field.dataType == StringType():
        # Partition type inference reads dt as a date or an integer when the table is partitioned by day.
        is_inferred_dt = expected_field.name == "dt" and isinstance(
            actual_type, (DateType, IntegerType)
        )
        return is_inferred_dt or isinstance(actual_type, (StringType, VarcharType))
    if expected_field.dataType == LongType():
        return isinstance(actual_type, IntegralType) or (
            isinstance(actual_type, DecimalType) and actual_type.scale == 0
        )
    return actual_type == expected_field.dataType


def conform_to_schema(
    df: DataFrame, table_name: str, *, strict: bool = False
) -> DataFrame:
    """Select and cast the columns declared for ``table_name``, ignoring their case and order in the source.

    With ``strict``, optional columns are also required.

    Raises:
        SchemaError: If any column is missing, ambiguous or of the wrong type. The message lists all such columns.
    """
    spec = TABLES[table_name]
    columns, errors = [], []
    for expected_field in spec.schema:
        matches = [
            field for field in df.schema if field.name.lower() == expected_field.name
        ]
        if not matches and expected_field.name in spec.optional and not strict:
            columns.append(
                F.lit(None).cast(expected_field.dataType).alias(expected_field.name)
            )
        elif len(matches) != 1:
            errors.append(
                f"column {expected_field.name} is {'ambiguous' if matches else 'missing'}"
            )
        elif matches[0].dataType == expected_field.dataType:
            # Even a no-op cast would prevent predicate pushdown to the database on a VARCHAR column.
            columns.append(F.col(matches[0].name).alias(expected_field.name))
        elif _is_lossless_cast(matches[0].dataType, expected_field):
            columns.append(
                F.col(matches[0].name)
                .cast(expected_field.dataType)
                .alias(expected_field.name)
            )
        else:
            actual_type = matches[0].dataType.simpleString()
            expected_type = expected_field.dataType.simpleString()
            errors.append(
                f"column {expected_field.name} is {actual_type}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Cannot read {table_name}: {'; '.join(errors)}")
    return df.select(columns)
