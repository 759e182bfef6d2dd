"""Shared Spark helpers for the operators: batch UDFs, broadcasts, and joins that avoid shuffling text."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sized

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.arrays import chunk_slices
from footfall.sources.scratch import materialize

# A task's intermediate arrays use about 20 times as much memory as the text chunk being processed.
CHUNK_BYTES = 4 << 20

MAX_BROADCAST_ROWS = 2_000_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``CHUNK_BYTES`` for the rest of the session, unless a limit is already configured.

    Larger batches would be split into chunks anyway, and both the JVM and the worker would hold several copies of each.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, CHUNK_BYTES)


def valid_utf8_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def alias_columns_by_position(docs: DataFrame) -> list[Column]:
    """Alias every column by position to avoid name collisions with temporary columns."""
    return [
        F.col(f"`{name.replace('`', '``')}`").alias(f"aside_{i}")
        for i, name in enumerate(docs.columns)
    ]


def restore_columns(df: DataFrame, docs: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the ``docs`` columns aliased in ``df`` and append ``added_cols``, replacing any with the same name."""
    original_cols = (
        F.col(f"aside_{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    )
    return df.select(*original_cols, *added_cols)


def chunk_array_slices(
    array: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that split a string, binary or list array into chunks of about ``chunk_size`` bytes or items."""
    sizes = (
        pc.list_value_length(array)
        if pa.types.is_nested(array.type)
        else pc.binary_length(array)
    )
    return chunk_slices(sizes.to_numpy(), chunk_size)


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a bounded total ``text`` size. Individual texts are never split."""
    return (
        batch[chunk] for batch in batches for chunk in chunk_array_slices(batch["text"])
    )


def group_batches(batches: Iterable[Sized], target_rows: int) -> Iterator[list]:
    """Group small batches or arrays into lists of about ``target_rows`` rows in total."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield buffer
            buffer, row_count = [], 0
    if buffer:
        yield buffer


def batch_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str | StructType,
    chunk_size: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` in bounded chunks. Inputs must be non-null texts or lists."""

    def apply_in_chunks(array: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(array[chunk]) for chunk in chunk_array_slices(array, chunk_size)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Iterable[pa.Array]],
    schema_ddl: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed from ``text`` by ``func``. Only ``text`` is sent to Python."""
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names
    struct_udf = batch_udf(
        lambda texts: pa.StructArray.from_arrays(func(texts), names), schema, chunk_size
    )
    temp_col = unique_column_name(docs, "derived")
    fields = {name: F.col(temp_col)[name] for name in names}
    return (
        docs.withColumn(temp_col, struct_udf(valid_utf8_text()))
        .withColumns(fields)
        .drop(temp_col)
    )


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where that object's class cannot be imported."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def prepare_join_keys(
    keys: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a table of fixed-width join keys, adding a broadcast hint if its row count is within the limit.

    Broadcasting avoids shuffling the texts. Larger tables fall back to a shuffle join with the same result.
    """
    materialized = materialize(keys)
    return (
        F.broadcast(materialized)
        if materialized.count() <= max_broadcast_rows
        else materialized
    )


def collect_most_frequent(counts: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows of a materialized table by positive ``count_col``; the first column breaks ties.

    Rows are prefiltered with a count threshold taken from a histogram. Otherwise every task would send its own top rows
    to a single node.
    """
    count_bin = F.floor(F.log2(count_col) * 16)
    cumulative_rows, min_bin = 0, 0
    for min_bin, row_count in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + row_count) >= limit:
            break
    return (
        counts.where(count_bin >= min_bin)
        .orderBy(F.desc(count_col), counts.columns[0])
        .limit(limit)
        .toArrow()
    )
