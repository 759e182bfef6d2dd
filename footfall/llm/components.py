"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import group_batches
from footfall.sources.scratch import IterationCheckpointer

_EDGES_PER_BATCH = 1_000_000


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Convert each connected component to a star in which all other nodes point directly to the smallest node."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := root[endpoints[:, endpoints[0] != endpoints[1]]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _to_star_edges(pa.Table.from_batches(group))
        for group in group_batches(batches, _EDGES_PER_BATCH)
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Each iteration first contracts edges locally within each partition. Nodes with multiple parents then connect them
    to the smallest one, and pointer jumping redirects every edge to its grandparent, so long chains shrink
    geometrically. Join inputs are checkpointed, which lets Spark split partitions skewed by high-degree nodes.
    """
    stars_ckpt = IterationCheckpointer()
    parents_ckpt = IterationCheckpointer()
    edges_ckpt = IterationCheckpointer()
    while True:
        stars_df = stars_ckpt.advance(
            edges_df.hint("rebalance").mapInArrow(
                _contract_edges, "node long, root long"
            )
        )
        parents_df = parents_ckpt.advance(
            stars_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        is_extra_parent = F.col("root") != F.col("parent")
        updated_edges_df = edges_ckpt.advance(
            stars_df.join(parents_df, "node")
            .join(parents_df.toDF("parent", "grandparent"), "parent", "left")
            .select(
                F.when(is_extra_parent, F.col("root"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.coalesce("grandparent", "parent").alias("root"),
                (is_extra_parent | F.col("grandparent").isNotNull()).alias("changed"),
            )
        )
        if updated_edges_df.where("changed").isEmpty():
            return parents_df.toDF("node", "root")
        edges_df = updated_edges_df.drop("changed")
