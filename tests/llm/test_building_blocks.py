"""Tests for word hashing, record packing, size-limited broadcasts and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import components
from footfall.llm.frames import batch_udf, prepare_join_keys, collect_most_frequent
from footfall.llm.packing import pack_records, build_records, unpack_records
from footfall.llm.words import WordSpans
from tests.compare import physical_plan, collect_tuples
from tests.llm.corpus import collect_column, make_documents_from_texts


@settings(max_examples=200)
@given(st.lists(st.text("abAé\0 \t\n\x1f ", max_size=40)))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = WordSpans.between_spaces(pa.array(["skipped", *texts])[1:]).hashes()
    words = [text.encode().lower().split() for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(max_examples=100)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 3, 70_000]),
            st.integers(-(2**63), 2**63 - 1),
            st.booleans(),
        )
    )
)
def test_packing_round_trip_preserves_buckets_and_order(rows):
    dtype = np.dtype([("number", np.int64), ("flag", bool)])
    buckets, numbers, flags = np.array(rows, np.int64).reshape(-1, 3).T
    packed = pack_records(buckets, build_records(dtype, numbers, flags))
    assert packed["bucket"].to_pylist() == sorted(set(buckets))
    assert unpack_records(packed["records"], dtype).tolist() == [
        row[1:] for row in sorted(rows, key=lambda row: row[0])
    ]


def test_unpacks_blobs_with_different_omitted_byte_planes():
    dtype = np.dtype([("number", np.int64)])
    batches = [[0, 0], [1, 2], [-1], [1 << 40, 3]]
    blobs = [
        pack_records(np.zeros(len(batch), int), build_records(dtype, np.array(batch)))[
            "records"
        ]
        for batch in batches
    ]
    assert [len(blob[0].as_py()) for blob in blobs] == [3, 3, 9, 5]
    assert unpack_records(pa.chunked_array(blobs), dtype)["number"].tolist() == sum(
        batches, []
    )


def test_batch_udf_bounds_batch_size_without_splitting_texts(spark):
    batch_bytes_udf = batch_udf(
        lambda texts: pa.array([len("".join(texts.to_pylist()))] * len(texts)),
        "long",
        100,
    )
    docs = make_documents_from_texts(spark, ["x" * 30] * 50).coalesce(1)
    assert set(
        collect_column(docs.withColumn("seen", batch_bytes_udf("text")), "seen")
    ) <= {30, 60, 90, 120}


@pytest.mark.parametrize(("limit", "is_broadcast"), [(5, True), (4, False)])
def test_join_keys_are_broadcast_only_within_limit(
    spark, spark_setting, limit, is_broadcast
):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    unmatched_df = spark.range(8).join(
        prepare_join_keys(spark.range(5), limit), "id", "left_anti"
    )
    assert ("Broadcast" in physical_plan(unmatched_df)) == is_broadcast
    assert collect_tuples(unmatched_df) == [(5,), (6,), (7,)]


@pytest.mark.parametrize("limit", [1, 37, 5000])
def test_collect_most_frequent_is_exact_with_ties(spark, limit):
    counts_df = spark.range(1000).selectExpr("id", "id % 100 * 1000 + 1 as uses")
    expected = sorted(range(1000), key=lambda row_id: -(row_id % 100))[:limit]
    assert collect_most_frequent(counts_df, "uses", limit)["id"].to_pylist() == expected


def test_connected_components_of_chain_and_star_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (7000, 7000),
    ]
    result_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in [*range(501, 800), 999]
    ]
    assert collect_tuples(result_df) == expected
