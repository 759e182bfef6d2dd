"""Tests for cross-entropy scores against a reference implementation and held-out quality labels."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from footfall.llm import cross_entropy, queries
from footfall.llm.cross_entropy import cross_entropy_difference
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    area_under_curve,
    make_documents,
    make_edge_case_documents,
    make_text,
)


def compute_reference_scores(rows, target_ids, smoothing=500.0):
    """Return each document ID's token count and bits per token under the target and background models."""
    tokenized = [
        (doc_id, (text or "").encode().lower().split()) for doc_id, text, *_ in rows
    ]
    target_counts = Counter(
        word for doc_id, words in tokenized if doc_id in target_ids for word in words
    )
    vocab = {word for word, count in target_counts.items() if count >= 2}
    sequences = [
        (doc_id, ["|", *(word if word in vocab else "?" for word in words), "|"])
        for doc_id, words in tokenized
    ]
    ngram_counts = [
        (doc_id, Counter([*pairwise(tokens), *tokens[1:]]), tokens)
        for doc_id, tokens in sequences
    ]

    n_tokens = Counter()
    bits_by_model = (Counter(), Counter())
    for total_bits, train_ids in zip(
        bits_by_model, (target_ids, {doc_id for doc_id, _ in tokenized})
    ):
        model_counts = sum(
            (
                doc_counts
                for doc_id, doc_counts, _ in ngram_counts
                if doc_id in train_ids
            ),
            Counter(),
        )
        unigram_total = model_counts.total() / 2 + len(vocab) + 2
        for doc_id, doc_counts, tokens in ngram_counts:
            counts = model_counts - doc_counts if doc_id in train_ids else model_counts
            for first, second in pairwise(tokens):
                prob = (
                    counts[first, second]
                    + smoothing * (counts[second] + 1) / unigram_total
                ) / (counts[first] + smoothing)
                total_bits[doc_id] -= math.log2(prob)
                n_tokens[doc_id] += 0.5
    return [
        (key, n_tokens[key], *(bits[key] / n_tokens[key] for bits in bits_by_model))
        for key in sorted(set(n_tokens) - {None})
    ]


def assert_scores(spark, docs, rows, target_ids, **options):
    target_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [*target_ids, *target_ids, None]], "doc_id long"
    )
    actual = collect_tuples(cross_entropy_difference(docs, target_df, **options))
    expected = [
        (*row, row[2] - row[3]) for row in compute_reference_scores(rows, target_ids)
    ]
    assert actual == [pytest.approx(row, abs=1e-4) for row in expected]


@pytest.mark.parametrize("tokens_per_task", [2_000_000, 100])
def test_scores_match_reference_with_and_without_bucket_splitting(
    spark, monkeypatch, tokens_per_task
):
    monkeypatch.setattr(cross_entropy, "_TOKENS_PER_TASK", tokens_per_task)
    rows = [
        (doc_id, make_text(doc_id % 40, doc_id * 3, vocabulary=300))
        for doc_id in range(60)
    ]
    assert_scores(spark, make_documents(spark, rows), rows, set(range(0, 60, 3)))


def test_scores_match_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, spark_setting
):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        (doc_id, make_text(doc_id % 40, doc_id * 3, vocabulary=300))
        for doc_id in range(60)
    ]
    assert_scores(
        spark,
        make_documents(spark, rows),
        rows,
        set(range(0, 60, 3)),
        broadcast_words=20,
    )


@pytest.mark.parametrize("options", [{}, {"broadcast_words": 0}])
def test_scores_edge_case_rows_by_doc_id(spark, options):
    assert_scores(
        spark, make_edge_case_documents(spark), EDGE_CASE_ROWS, {1, 6, 99}, **options
    )


def test_empty_target_and_empty_input(spark):
    rows = [(1, "some words"), (2, "")]
    assert_scores(spark, make_documents(spark, rows), rows, set())
    assert_scores(spark, make_documents(spark, []), [], {1})


def test_held_out_low_quality_documents_score_higher(spark, medium_tables):
    labelled_df = queries.quality_scores(spark, medium_tables).join(
        queries.read_labels(spark, medium_tables), "doc_id"
    )
    rows = labelled_df.where(queries.is_held_out()).collect()
    low_quality_scores, high_quality_scores = (
        [row.score for row in rows if row.quality == label] for label in (0, 1)
    )
    assert area_under_curve(low_quality_scores, high_quality_scores) > 0.75
