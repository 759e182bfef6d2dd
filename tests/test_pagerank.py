"""Tests that compare PageRank with the direct solution of its linear system."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from footfall.operators.pagerank import page_rank
from footfall.plans.traffic.journeys import page_importance
from footfall.plans.traffic.plain_sql import PAGE_SUCCESSORS
from tests.compare import collect_sql_rows, collect_tuples
from tests.rows import make_inputs, view


def compute_stationary_distribution(
    adjacency: np.ndarray, damping: float
) -> np.ndarray:
    damped_transitions = (
        damping * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    )
    weights = np.linalg.solve(
        np.eye(len(adjacency)) - damped_transitions.T, np.ones(len(adjacency))
    )
    return weights / weights.sum()


def test_page_importance(spark, awkward_tables):
    transition_counts = Counter(
        ((row["host"], row["path"]), (row["next_host"], row["next_path"]))
        for row in collect_sql_rows(awkward_tables, PAGE_SUCCESSORS)
    )
    page_index = {
        page: i
        for i, page in enumerate(sorted({page for page, _ in transition_counts}))
    }
    adjacency = np.zeros((len(page_index), len(page_index)))
    for (page, successor), count in transition_counts.items():
        if successor in page_index and successor != page:
            adjacency[page_index[page], page_index[successor]] = count

    result = collect_tuples(page_importance(spark, awkward_tables))
    assert [row[:4] for row in result] == [
        (*page, adjacency[:, i].sum(), adjacency[i].sum())
        for page, i in page_index.items()
    ]
    assert [row[4] for row in result] == pytest.approx(
        compute_stationary_distribution(adjacency, 0.85), rel=1e-7
    )


def test_splitting_high_degree_nodes_preserves_ranks(spark):
    adjacency = np.zeros((12, 12))
    adjacency[0, 1:11] = np.arange(1, 11)
    adjacency[1:6, 0] = 1
    adjacency[11, 2:9] = 2
    origins, targets = adjacency.nonzero()
    nodes_df = spark.createDataFrame(
        pa.table({"node": np.arange(12), "weight_out": adjacency.sum(axis=1)})
    )
    edges_df = spark.createDataFrame(
        pa.table(
            {
                "origin": origins,
                "target": targets,
                "weight": adjacency[origins, targets],
            }
        )
    )

    ranks_df = page_rank(nodes_df, edges_df, damping=0.3, links_per_part=3)
    assert [row[-1] for row in collect_tuples(ranks_df)] == pytest.approx(
        compute_stationary_distribution(adjacency, 0.3), rel=1e-7
    )


def test_pages_without_transitions_have_equal_rank(spark, empty_tables):
    page_views = [view("a", "10:00:00", path="/a"), view("a", "10:30:01", path="/b")]
    assert [
        row[2:]
        for row in collect_tuples(
            page_importance(spark, make_inputs(spark, page_views=page_views))
        )
    ] == [(0, 0, 0.5)] * 2
    assert collect_tuples(page_importance(spark, empty_tables)) == []
