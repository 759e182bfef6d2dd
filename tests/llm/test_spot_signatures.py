"""Tests for spot signature fingerprinting and matching against a reference implementation."""

import re

import pytest
from pyspark.sql import functions as F

from footfall.llm.spot_signatures import (
    SpotRules,
    fingerprint,
    format_fingerprint,
    jaccard_similarity,
    match_fingerprints,
)
from tests.compare import collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_column,
    make_documents,
    make_documents_from_texts,
    make_edge_case_documents,
)

WORDS = ["the", "The", "is", "a", "der", "été,", "«Été»", *(f"w{i}" for i in range(12))]


def signatures(text: str | None, rules: SpotRules = SpotRules()) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchor_positions = [
        i for i, word in enumerate(words) if word in rules.anchors
    ] or range(len(words))
    signature_set = set()
    for i in anchor_positions:
        content_words = [
            word for word in words[i + 1 : i + 200] if word not in rules.anchors
        ]
        signature_set.add(
            (
                words[i],
                *content_words[rules.spacing - 1 :: rules.spacing][
                    : rules.chain_length
                ],
            )
        )
    return signature_set


def test_chains_skip_anchors_and_ignore_unanchored_words(spark):
    texts = [
        "Login | The cat is a hunter of mice",
        "menu the CAT, is a hunter of birds",
        "the dog is a hunter of",
    ]
    fingerprints = collect_column(
        make_documents_from_texts(spark, texts).withColumn(
            "print", format_fingerprint(fingerprint())
        ),
        "print",
    )
    assert fingerprints[0] == fingerprints[1] and len(fingerprints[0].split()) == 3
    assert len(set(fingerprints[0].split()) & set(fingerprints[2].split())) == 2


@pytest.mark.parametrize(
    "rules", [SpotRules(), SpotRules(("the", "w1"), chain_length=3, spacing=2)]
)
@pytest.mark.parametrize("at_least", [0.0, 0.6])
def test_jaccard_similarity_matches_reference(spark, rules, at_least):
    texts = sorted(
        ["", "", *brute_force.make_near_duplicate_texts(1, 300, WORDS)], key=len
    )
    pairs_df = spark.createDataFrame(
        zip(range(300), texts, texts[1:]), "doc_id long, text string, other string"
    )
    result_df = pairs_df.withColumn(
        "near",
        jaccard_similarity(
            fingerprint("text", rules), fingerprint("other", rules), at_least
        ),
    )
    signature_sets = [signatures(text, rules) for text in texts[:301]]
    for similarity, first, second in zip(
        collect_column(result_df, "near"), signature_sets, signature_sets[1:]
    ):
        min_size, max_size = sorted(map(len, (first, second)))
        exact_similarity = (
            len(first & second) / len(first | second) if max_size else 1.0
        )
        assert similarity == (
            0.0 if max_size and min_size / max_size < at_least else exact_similarity
        )


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_length_partitioning_preserves_all_matches(spark, threshold):
    texts = brute_force.make_near_duplicate_texts(2, 400, WORDS)
    expected = brute_force.component_ids(list(map(signatures, texts)), threshold)
    assert (
        collect_column(
            match_fingerprints(make_documents_from_texts(spark, texts), threshold),
            "component_id",
        )
        == expected
    )


def test_assigns_fingerprints_and_components_to_all_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    for text, count in docs.select("text", F.size(fingerprint())).collect():
        assert count == len(signatures(text))
    assert collect_tuples(
        match_fingerprints(docs).where("doc_id is distinct from component_id")
    ) == [(7, 2, 6)]


def test_empty_input(spark):
    assert match_fingerprints(make_documents(spark, [])).collect() == []
