"""Tests for the shingle join against reference SQL and a brute-force implementation."""

import math

import pytest

from footfall.llm import plain_sql, queries
from footfall.llm.ngram_join import (
    drop_near_duplicates,
    find_near_duplicates,
    build_shingle_join,
)
from footfall.llm.set_join import SetJoin
from tests.compare import assert_same_rows, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    collect_column,
    make_documents,
    preserves_extra_columns,
    make_documents_from_texts,
    make_edge_case_documents,
    run_documents_sql,
)


def shingle_set(text: str, width: int) -> set:
    words = text.encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def test_job_matches_reference_sql(spark, medium_tables):
    expected = run_documents_sql(medium_tables, plain_sql.NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, medium_tables), expected)


@pytest.mark.parametrize(
    ("words", "threshold", "levels"),
    [(3, 0.9, (2, 4)), (2, 0.8, (1, 1)), (1, 0.45, (4, 5))],
)
def test_finds_all_matches_when_most_join_keys_are_pairs_and_triples(
    spark, words, threshold, levels
):
    texts = brute_force.make_near_duplicate_texts(
        words, 400, [f"w{i}" for i in range(300)]
    )
    shingle_sets = [shingle_set(text, words) for text in texts]
    join = build_shingle_join(
        make_documents_from_texts(spark, texts), words, threshold, levels
    )
    is_first = [
        shingle_sets.index(shingles) == doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected = [
        (a, b)
        for a, b in brute_force.find_similar_pairs(shingle_sets, threshold)
        if is_first[a] and is_first[b]
    ]
    assert len(expected) > 300
    assert collect_tuples(join.pairs().drop("similarity")) == expected
    assert collect_column(
        join.components(), "component_id"
    ) == brute_force.component_ids(shingle_sets, threshold)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    assert collect_column(
        find_near_duplicates(
            make_documents_from_texts(spark, texts), words=1, threshold=0.9
        ),
        "component_id",
    ) == [0, 0, 2, 3]


def test_clusters_large_near_duplicate_group_without_comparing_all_pairs(
    spark, monkeypatch
):
    candidate_dfs, verify = [], SetJoin._verified
    monkeypatch.setattr(
        SetJoin,
        "_verified",
        lambda join, pairs: candidate_dfs.append(pairs) or verify(join, pairs),
    )
    base_words = [f"w{i}" for i in range(120)]
    texts = [
        " ".join([*base_words[: i % 120], f"own{i}", *base_words[i % 120 + 1 :]])
        for i in range(3000)
    ]
    assert set(
        collect_column(
            find_near_duplicates(make_documents_from_texts(spark, texts)),
            "component_id",
        )
    ) == {0}
    assert sum(pairs.distinct().count() for pairs in candidate_dfs) < 0.02 * math.comb(
        len(texts), 2
    )


def test_reports_all_edge_case_rows(spark):
    long_shingle_count = len(shingle_set(LONG_TEXT, 5))
    assert collect_tuples(find_near_duplicates(make_edge_case_documents(spark))) == [
        (-8, long_shingle_count, -8),
        *[(doc_id, 0, doc_id) for doc_id in (1, 2, 3)],
        (4, 1, 4),
        *[(doc_id, 2, doc_id) for doc_id in (5, 6, 6)],
        (7, 2, 6),
        (None, 0, None),
        (None, 1, None),
    ]


def test_doc_id_with_two_texts_has_one_component(spark):
    result_df = find_near_duplicates(
        make_documents(
            spark, [(1, "first"), (2, "second"), (3, "first"), (3, "second")]
        )
    )
    assert collect_column(result_df, "component_id") in ([1, 2, 1, 1], [1, 2, 2, 2])


def test_keeps_smallest_id_per_component_and_preserves_columns(spark):
    deduped_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert [doc_id for (doc_id,) in collect_tuples(deduped_df.select("doc_id"))] == [
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        None,
        None,
    ]
    assert preserves_extra_columns(deduped_df)


def test_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
