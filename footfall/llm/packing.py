"""Pack many small records into a few binary rows to reduce shuffle size.

One Spark row per word would be several times larger than the corpus itself. Instead, each task serialises all records
for a bucket into one binary value, split into byte planes: the first byte of every record, then the second, and so on.
All-zero planes, such as the high bytes of counts and ids, are omitted, and a bitmap header lists the stored planes.
Planes with little variation form runs that shuffle compression handles well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from footfall.llm.arrays import (
    RaggedArray,
    concat_ranges,
    run_offsets,
    prefix_sums,
    mix64,
)
from footfall.operators.rows import get_shuffle_partitions

PACKED_SCHEMA = "bucket long, records binary"

_RECORDS_PER_BUCKET = 500_000


def bucket_count(spark: SparkSession, num_records: int) -> int:
    """Return enough buckets for each to fit in task memory, and at least one per shuffle partition."""
    return max(-(-num_records // _RECORDS_PER_BUCKET), get_shuffle_partitions(spark))


def bucket_by_hash(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign buckets by the high bits of each hash, so those bits repeat within a bucket and compress well."""
    return ((hashes >> 32) * np.uint64(num_buckets)) >> 32


def bucket_by_id(ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return bucket_by_hash(mix64(ids), num_buckets)


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns. The first must be an array; the others may be scalars."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def pack_records(bucket_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Serialise records into one ``PACKED_SCHEMA`` row per non-empty bucket, preserving order within each bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(bucket_ids[order])
    planes = records.take(order).view(np.uint8).reshape(-1, records.itemsize).T.copy()
    # Always store the first plane so the record count can be derived from the payload length.
    is_stored = np.append(True, planes[1:].any(axis=1))
    header = np.packbits(is_stored)
    counts = np.diff(offsets)
    starts = prefix_sums(len(header) + counts * is_stored.sum())

    payloads = np.empty(starts[-1], np.uint8)
    payloads[starts[:-1, None] + np.arange(len(header))] = header
    position = concat_ranges(starts[:-1] + len(header), counts)
    stride = np.repeat(counts, counts)
    for plane in np.flatnonzero(is_stored):
        payloads[position] = planes[plane]
        position += stride
    non_empty_buckets = bucket_ids[order[offsets[:-1]]].astype(np.int64)
    return pa.record_batch(
        {
            "bucket": non_empty_buckets,
            "records": RaggedArray(payloads, starts).to_binary(),
        }
    )


def unpack_records(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialise values of the packed ``records`` column into one structured array."""
    payloads = RaggedArray.of_bytes(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    header_bytes = -(-dtype.itemsize // 8)
    is_stored = np.unpackbits(
        payloads.values[payloads.offsets[:-1, None] + np.arange(header_bytes)], axis=1
    ).astype(bool)
    counts = (payloads.lengths - header_bytes) // is_stored.sum(axis=1)

    planes = np.zeros((dtype.itemsize, counts.sum()), np.uint8)
    position = concat_ranges(payloads.offsets[:-1] + header_bytes, counts)
    stride = np.repeat(counts, counts)
    for plane in np.flatnonzero(is_stored.any(axis=0)):
        has_plane = (
            slice(None)
            if is_stored[:, plane].all()
            else np.repeat(is_stored[:, plane], counts)
        )
        planes[plane, has_plane] = payloads.values[position[has_plane]]
        position[has_plane] += stride[has_plane]
    return planes.T.flatten().view(dtype)
