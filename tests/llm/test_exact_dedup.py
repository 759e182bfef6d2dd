"""Tests for exact deduplication against reference SQL, and for the duplicate prefilter."""

import pytest
from pyspark.sql import functions as F

from footfall.llm import plain_sql, queries
from footfall.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_filter,
)
from tests.compare import assert_same_rows, physical_plan, collect_tuples
from tests.llm.corpus import (
    make_documents,
    preserves_extra_columns,
    make_documents_from_texts,
    make_edge_case_documents,
    run_documents_sql,
)


def test_job_matches_reference_sql(spark, medium_tables):
    expected = run_documents_sql(medium_tables, plain_sql.EXACT_DUPLICATES)
    assert_same_rows(queries.exact_duplicates(spark, medium_tables), expected)


def test_saturated_filter_does_not_change_results(spark, medium_tables):
    result_df = find_exact_duplicates(
        queries.read_documents(spark, medium_tables), max_filter_bytes=256
    )
    assert_same_rows(
        result_df, run_documents_sql(medium_tables, plain_sql.EXACT_DUPLICATES)
    )


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    value = F.when(F.col("id") < 50, F.floor(F.col("id") / 2) - 100).otherwise(
        F.col("id") % 19_000
    )
    df = spark.range(20_000, numPartitions=4).withColumn(
        "digest", F.unhex(F.sha2(value.cast("string"), 256))
    )
    candidate_ids = {
        row.id for row in df.where(build_duplicate_filter(df)("digest")).collect()
    }
    duplicate_ids = {*range(1000), *range(19_050, 20_000)}
    assert duplicate_ids <= candidate_ids and len(candidate_ids - duplicate_ids) < 180


def test_case_folding_is_ascii_only(spark):
    deduped_df = drop_exact_duplicates(
        make_documents_from_texts(spark, ["Été A", "Été a", "été a", "Été  a"])
    )
    assert collect_tuples(deduped_df.select("doc_id")) == [(1,), (2,), (3,)]
    assert "Partial" in physical_plan(deduped_df)


def test_reports_all_edge_case_rows(spark):
    assert collect_tuples(
        find_exact_duplicates(make_edge_case_documents(spark)).drop("text_sha256")
    ) == [
        (-8, -8, 1, True),
        (1, 2, 3, False),
        (2, 2, 3, True),
        *[(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5)],
        *[(6, 7, 3, False)] * 2,
        (7, 7, 3, True),
        (None, 2, 3, False),
        (None, None, 1, True),
    ]


def test_keeps_one_row_per_text_even_with_identical_rows(spark):
    deduped_df = drop_exact_duplicates(
        make_edge_case_documents(spark).where("doc_id is distinct from 7")
    )
    assert collect_tuples(deduped_df.select("doc_id")) == [
        (-8,),
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
        (None,),
    ]
    assert preserves_extra_columns(deduped_df)


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_input(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []
