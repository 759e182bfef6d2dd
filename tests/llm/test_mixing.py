"""Tests for source mixing: hand-computed targets, sampling rates and deviation from the targets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.mixing import cyclic_weights, plan_mix, apply_mix_plan
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_extra_columns,
    make_edge_case_documents,
)


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight int"
    )


def to_sorted_pandas(plan_df):
    return (
        plan_df.drop("text")
        .toArrow()
        .to_pandas()
        .sort_values("doc_id", ignore_index=True)
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs = make_documents(
        spark, [(0, "", "en", source) for source in ["b", None, "a", "é", "B", "a"]]
    )
    assert collect_tuples(cyclic_weights(docs, [3, 1, 2])) == [
        ("B", 3.0),
        ("a", 1.0),
        ("b", 2.0),
        ("é", 3.0),
        (None, 1.0),
    ]


def test_redistributes_shortfall_until_all_targets_are_feasible(spark):
    # Of 1,500 words, a is allocated 750 but capped at 200; c is then allocated 867 but capped at 800; b supplies the other 500.
    sources = ["a"] * 10 + ["b"] * 50 + ["c"] * 40
    docs = make_documents(
        spark,
        [(doc_id, "word " * 10, "en", source) for doc_id, source in enumerate(sources)],
    )
    plan_df = plan_mix(docs, weights(spark, a=3, b=1, c=2), volume=1.5)
    assert collect_tuples(plan_df.select("source", "target").distinct()) == [
        ("a", 200.0),
        ("b", 500.0),
        ("c", 800.0),
    ]
    mix_df = apply_mix_plan(plan_df)
    assert mix_df.columns == docs.columns
    assert collect_tuples(mix_df.groupBy("source").count()) == [
        ("a", 20),
        ("b", 50),
        ("c", 80),
    ]


def test_adjusts_sampling_rates_to_preserve_language_share(spark):
    rng = random.Random(3)
    french_share = {"a": 0.6, "b": 0.2, "unweighted": 0.4}
    sources = rng.choices(["a", "b", "unweighted"], [5, 5, 1], k=3000)
    rows = [
        (
            doc_id,
            "word " * rng.randrange(1, 40),
            "fr" if rng.random() < french_share[source] else "en",
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    docs = make_documents(spark, rows)
    is_french = F.col("lang") == "fr"
    plan = to_sorted_pandas(plan_mix(docs, weights(spark, a=4, b=1), hold=[is_french]))
    plan = plan.assign(
        expected=plan["size"] * plan["rate"], taken=plan["size"] * plan["copies"]
    )

    french_mask = plan["lang"] == "fr"
    shares = [
        plan[column][french_mask].sum() / plan[column].sum()
        for column in ("expected", "size")
    ]
    unadjusted_words = plan["size"] * plan["target"] / plan["source_size"]
    # Source a has too little English to offset its French, even when every English document is sampled twice.
    assert (
        shares[1]
        < shares[0]
        < unadjusted_words[french_mask].sum() / unadjusted_words.sum() - 0.05
    )
    assert (plan[~french_mask & (plan["source"] == "a")]["rate"] == 2).all()
    assert (
        plan["rate"].max() == 2
        and plan[plan["source"] == "unweighted"]["copies"].max() == 0
    )
    assert ((plan["copies"] - plan["rate"]).abs() < 1).all()
    for _, source in plan.groupby("source"):
        assert source["expected"].sum() == pytest.approx(
            source["target"].max(), rel=1e-6
        )
        assert (
            abs(source["taken"].sum() - source["target"].max())
            <= source["size"].max() / 2
        )

    uncapped_plan = to_sorted_pandas(
        plan_mix(docs, weights(spark, a=4, b=1), max_copies=9, hold=[is_french])
    )
    log_rates = np.log(
        uncapped_plan[uncapped_plan["target"] > 0]
        .groupby(["source", "lang"])["rate"]
        .max()
        .unstack()
    )
    assert (log_rates["en"] - log_rates["fr"])["a"] == pytest.approx(
        (log_rates["en"] - log_rates["fr"])["b"]
    )
    expected_words = uncapped_plan["size"] * uncapped_plan["rate"]
    assert expected_words[french_mask].sum() / expected_words.sum() == pytest.approx(
        shares[1], abs=1e-4
    )


def test_job_meets_targets_and_is_independent_of_partitioning(spark, medium_tables):
    mix = to_sorted_pandas(queries.source_mix(spark, medium_tables))
    source_stats = (
        mix.groupby(["source_size", "target"])
        .agg(taken=("taken", "sum"), largest=("size", "max"))
        .reset_index()
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["largest"] / 2
    ).all()
    assert (mix["taken"] <= 2 * mix["size"]).all()
    repartitioned_mix = to_sorted_pandas(
        queries.plan_training_mix(
            queries.read_documents(spark, medium_tables).repartition(5)
        )
    )
    assert repartitioned_mix["copies"].equals(mix["copies"])


def test_plan_includes_all_edge_case_rows(spark):
    plan_df = queries.plan_training_mix(make_edge_case_documents(spark))
    plan = to_sorted_pandas(plan_df)
    assert len(plan) == len(EDGE_CASE_ROWS) and plan["copies"].between(0, 2).all()
    assert plan["size"].tolist()[:5] == [150_000, 0, 0, 0, 1]
    assert plan[plan["doc_id"] == 6]["copies"].nunique() == 1
    assert plan[plan["source"].isna()]["target"].tolist() == [0, 0]
    assert preserves_extra_columns(plan_df, "size", "copies")


def test_empty_input(spark):
    assert (
        apply_mix_plan(queries.plan_training_mix(make_documents(spark, []))).collect()
        == []
    )
