"""Exact deduplication using a two-pass Bloom filter.

The first pass finds the filter bits set by more than one row. A row that sets any other bit is unique, so it skips the
shuffle in the second pass. Only the remaining candidates are shuffled and compared by SHA-256 digest.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. The row with the largest
``doc_id`` is kept, and a null ID sorts below all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import RaggedArray
from footfall.llm.frames import (
    batch_udf,
    restore_columns,
    alias_columns_by_position,
    valid_utf8_text,
)
from footfall.llm.packing import (
    PACKED_SCHEMA,
    pack_records,
    build_records,
    unpack_records,
)
from footfall.sources.scratch import materialize

MAX_FILTER_BYTES = 128 << 20

# These settings give a false positive rate of 1 in 400; false positives are shuffled unnecessarily.
_BITS_PER_ROW = 16
_NUM_HASHES = 4

_NUM_SEGMENTS = 256
_HIT_DTYPE = np.dtype([("bit", np.uint32), ("again", bool)])


def _digest() -> Column:
    def sha256(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(text.as_buffer()).digest()
                for text in pc.ascii_lower(texts)
            ],
            pa.binary(),
        )

    return batch_udf(sha256, "binary")(valid_utf8_text()).alias("digest")


def _bloom_bit_positions(digests: pa.Array, num_bits: int) -> np.ndarray:
    """Return each row's Bloom filter bit positions, one per 64-bit word of its digest."""
    return (
        (RaggedArray.of_bytes(digests).values.view("<u8") % np.uint64(num_bits))
        .astype(np.int64)
        .reshape(-1, _NUM_HASHES)
    )


def build_duplicate_filter(
    digests: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Build a predicate that matches every duplicated ``digest``, with few false positives.

    The filter is merged in segments by separate tasks and never exceeds ``max_bytes``. Beyond ``max_bytes / 2`` rows
    the false positive rate rises, which increases shuffle volume but does not affect results.
    """
    filter_bytes = min(digests.count() * _BITS_PER_ROW // 8, max_bytes)
    segment_bits = 8 * max(filter_bytes // _NUM_SEGMENTS, 1)
    num_bits = segment_bits * _NUM_SEGMENTS

    def emit_bit_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, counts = np.unique(
                _bloom_bit_positions(batch["digest"], num_bits), return_counts=True
            )
            yield pack_records(
                positions // segment_bits,
                build_records(_HIT_DTYPE, positions % segment_bits, counts > 1),
            )

    def merge_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen, repeated = np.zeros((2, segment_bits), bool)
        for batch in batches:
            hits = unpack_records(batch["records"], _HIT_DTYPE)
            positions, counts = np.unique(hits["bit"], return_counts=True)
            repeated[positions] |= seen[positions] | (counts > 1)
            repeated[hits["bit"][hits["again"]]] = True
            seen[positions] = True
        yield pa.record_batch(
            {
                "bucket": [key[0].as_py()],
                "twice": [np.packbits(repeated, bitorder="little").tobytes()],
            }
        )

    hits = digests.select("digest").mapInArrow(emit_bit_hits, PACKED_SCHEMA)
    bitmap = np.zeros((_NUM_SEGMENTS, segment_bits // 8), np.uint8)
    for segment, repeated in (
        hits.groupBy("bucket")
        .applyInArrow(merge_segment, "bucket long, twice binary")
        .collect()
    ):
        bitmap[segment] = np.frombuffer(repeated, np.uint8)
    broadcast_bitmap = digests.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def is_candidate(batch: pa.Array) -> pa.Array:
        positions = _bloom_bit_positions(batch, num_bits)
        return pa.array(
            (broadcast_bitmap.value[positions >> 3] >> (positions & 7) & 1).all(axis=1)
        )

    return batch_udf(is_candidate, "boolean")


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows with the same ID and text each count towards ``group_size`` and get the same ``kept`` value. Other columns are
    ignored, texts are never truncated, and empty input returns an empty result.
    """
    digests = materialize(docs.select("doc_id", _digest()))
    is_candidate = build_duplicate_filter(digests, max_filter_bytes)(F.col("digest"))
    unique_rows = digests.where(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    candidates = materialize(digests.where(is_candidate))
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Materialize the aggregate before joining so Spark can split a skewed group across tasks.
    return unique_rows.unionByName(
        candidates.join(materialize(groups), "digest")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep exactly one row per distinct text, preserving all columns regardless of their names.

    Ties on ``doc_id`` are broken by a hash of the whole row. Each task shuffles only its top-ranked row per text, so a
    large duplicate group never ends up in a single partition.
    """
    is_candidate = build_duplicate_filter(
        materialize(docs.select(_digest())), max_filter_bytes
    )(_digest())
    df = docs.select(*alias_columns_by_position(docs), "doc_id", "text")
    row_hash = F.xxhash64(F.struct(df.columns).cast("string"))
    # Rehash the candidates natively in Spark; reusing the Python digest would need a second worker per task.
    digest = F.sha2(
        F.translate(valid_utf8_text(), ascii_uppercase, ascii_lowercase), 256
    )
    dedup_window = Window.partitionBy(digest).orderBy(F.desc("doc_id"), row_hash)
    deduplicated = (
        df.where(is_candidate)
        .withColumn("place", F.row_number().over(dedup_window))
        .where("place = 1")
    )
    return restore_columns(
        df.where(~is_candidate).union(deduplicated.drop("place")), docs
    )
