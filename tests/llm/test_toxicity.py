"""Tests for block-max search against brute force, and for toxicity scores against held-out labels."""

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.arrays import RaggedArray, prefix_sums
from footfall.llm.block_max import BlockMaxIndex, SparseVectors
from footfall.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    area_under_curve,
    collect_column,
    make_documents,
    preserves_extra_columns,
    make_documents_from_texts,
    make_edge_case_documents,
    make_text,
)
from tests.rows import read_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        RaggedArray(terms, prefix_sums(np.bincount(rows))), matrix[rows, terms]
    )


def random_unit_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    matrix = rng.random((count, 80)) * (rng.random((count, 80)) < 0.02)
    matrix[np.arange(count), rng.integers(80, size=count)] += 1
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_index_finds_exact_neighbours_while_pruning_most_blocks(monkeypatch):
    example_vectors = random_unit_vectors(2000, 1)
    query_vectors = random_unit_vectors(200, 2)
    scored_block_counts = []
    original_cosines = BlockMaxIndex._cosines
    monkeypatch.setattr(
        BlockMaxIndex,
        "_cosines",
        lambda *args: scored_block_counts.append(len(args[1]))
        or original_cosines(*args),
    )
    neighbours, cosines = BlockMaxIndex(
        to_sparse_vectors(example_vectors), 80, block_size=16
    ).nearest(to_sparse_vectors(query_vectors), 7)
    similarity_matrix = query_vectors @ example_vectors.T
    assert np.allclose(cosines, -np.sort(-similarity_matrix)[:, :7])
    assert (neighbours == np.argsort(-similarity_matrix, kind="stable")[:, :7]).all()
    assert sum(scored_block_counts) < 0.2 * len(query_vectors) * 2000 / 16


def test_vectors_without_shared_terms_are_not_neighbours():
    neighbours, _ = BlockMaxIndex(to_sparse_vectors(np.eye(3)[:2]), 3).nearest(
        to_sparse_vectors(np.eye(3)[1:]), 2
    )
    assert neighbours.tolist() == [[1, -1], [-1, -1]]


def test_held_out_scores_are_accurate_and_calibrated(spark, medium_tables):
    rows = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, medium_tables).collect()
    }
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(medium_tables, "labels")
        if rows[row["doc_id"]].held_out
    }
    clean_scores, toxic_scores = (
        [rows[doc_id].score for doc_id in labels if labels[doc_id] == label]
        for label in (0, 1)
    )
    assert area_under_curve(toxic_scores, clean_scores) > 0.9
    assert (
        np.mean([rows[doc_id].predicted == label for doc_id, label in labels.items()])
        > 0.95
    )
    assert sum(clean_scores + toxic_scores) == pytest.approx(len(toxic_scores), rel=0.3)
    assert not any(
        rows[example.example_id].held_out
        for row in rows.values()
        for example in row.evidence
    )


@pytest.fixture(scope="module")
def model(spark):
    # Every fourth example contains made-up insults, each with a unique suffix.
    texts = [
        make_text(n, 60) + (f" grubnik{n}a grubnik{n}b" if n % 4 == 0 else "")
        for n in range(100, 220)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(100, 220)] + [
        (1, 0),
        (4, None),
        (6, 0),
        (6, 0),
        (None, 1),
        (999, 1),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, enumerate(texts, 100)), allowMissingColumns=True
    )
    return fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_detects_unseen_inflections_with_toxic_examples_as_evidence(spark, model):
    texts = [
        make_text(1, 60),
        make_text(2, 60) + " GRUBNIKS, grubnikish!",
        LONG_TEXT + " grubniks" * 4000,
    ]
    scored_df = score_toxicity(make_documents_from_texts(spark, texts), model)
    assert [round(score) for score in collect_column(scored_df, "score")] == [0, 1, 1]
    assert [
        evidence[0]["toxic_share"] for evidence in collect_column(scored_df, "evidence")
    ] == [0, 1, 1]
    assert [
        row.doc_id
        for row in drop_toxic(make_documents_from_texts(spark, texts), model).collect()
    ] == [0]


def test_scores_edge_case_rows_as_clean_and_preserves_columns(spark, model):
    scored_df = score_toxicity(make_edge_case_documents(spark), model)
    clean_df = drop_toxic(make_edge_case_documents(spark), model)
    (score,) = set(collect_column(scored_df, "score"))
    assert 0 < score < 0.1 and scored_df.count() == clean_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert preserves_extra_columns(scored_df, "score") and preserves_extra_columns(
        clean_df
    )


def test_model_fitted_on_empty_input_scores_zero(spark):
    empty_model = fit_toxicity(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(make_documents(spark, []), empty_model).collect() == []
    assert score_toxicity(
        make_documents_from_texts(spark, ["anything"]), empty_model
    ).select("score", "evidence").first() == (0.0, [])
