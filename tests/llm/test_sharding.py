"""Tests that shards are balanced, have contiguous slots and are clustered by metadata."""

import zlib

import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.sharding import assign_shards, document_size, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_extra_columns,
    make_documents_from_texts,
    make_edge_case_documents,
)
from tests.rows import read_rows


def collect_shard_assignments(sharded_df):
    assignments = sharded_df.withColumn("bytes", document_size()).toArrow().to_pandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )
    return assignments


def test_written_shards_are_balanced_and_contain_each_document_once(
    spark, medium_tables, tmp_path
):
    manifest = (
        queries.document_shards(spark, medium_tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_tables, "documents")
    }
    expected = [
        [doc_id, len(text) + 1, zlib.crc32(text)]
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        sorted(manifest[["doc_id", "size", "text_crc32"]].values.tolist()) == expected
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 16
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= manifest["size"].max()
    assert manifest.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest.groupby("shard")["slot"]
    )


def test_partitions_grid_into_quadrants(spark):
    grid_df = make_documents_from_texts(spark, [f"{i:03}" for i in range(64)])
    grid_df = grid_df.withColumns(
        {"x": F.col("doc_id") % 8, "y": F.floor(F.col("doc_id") / 8) * 1000}
    )
    assignments = collect_shard_assignments(
        assign_shards(grid_df, ["x", "y"], shards=4)
    )
    assert (
        assignments["shard"] == (assignments["x"] >= 4) * 2 + (assignments["y"] >= 4000)
    ).all()


def test_spreads_heavily_duplicated_text_across_shards_to_meet_target_bytes(spark):
    docs = make_documents_from_texts(
        spark, ["same text" if i % 2 else f"text {i:04}" for i in range(1000)]
    )
    shard_sizes = (
        collect_shard_assignments(
            assign_shards(docs, ["lang", "source"], target_bytes=2000)
        )
        .groupby("shard")["bytes"]
        .sum()
    )
    assert shard_sizes.index.tolist() == [0, 1, 2, 3, 4]
    assert shard_sizes.between(1880, 2120).all()


def test_assigns_slots_to_all_edge_case_rows(spark):
    sharded_df = assign_shards(
        make_edge_case_documents(spark), ["lang", "source", "doc_id"], shards=4
    )
    assignments = collect_shard_assignments(sharded_df)
    assert (
        len(assignments) == len(EDGE_CASE_ROWS)
        and assignments["shard"].between(0, 3).all()
    )
    assert assignments[assignments["doc_id"] == 6]["shard"].nunique() == 1
    assert preserves_extra_columns(sharded_df, "shard", "slot")


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = assign_shards(make_documents(spark, []), ["lang", "doc_id"], shards=4)
    assert (
        write_shards(sharded_df, str(tmp_path / "shards"))
        .select("shard", "slot")
        .collect()
        == []
    )


def test_shards_and_target_bytes_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="either target_bytes or shards"):
        assign_shards(make_documents(spark, []), ["lang"], shards=4, target_bytes=100)
