"""Tests for token counts against the Hugging Face tokenizers library."""

import json

import pytest
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.compare import collect_tuples
from tests.llm.corpus import (
    collect_column,
    make_documents,
    preserves_extra_columns,
    make_documents_from_texts,
    make_edge_case_documents,
    make_tokenizer_edge_cases,
)
from tests.rows import read_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file("byte_bpe_50k.json")


def reference_token_counts(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_job_matches_reference_token_counts(spark, medium_tables, tokenizer_file):
    rows = sorted(read_rows(medium_tables, "documents"), key=lambda row: row["doc_id"])
    counts = reference_token_counts(tokenizer_file, [row["text"] for row in rows])
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row, count in zip(rows, counts)
    ]
    assert collect_tuples(queries.token_counts(spark, medium_tables)) == expected


def test_whitespace_special_strings_and_rare_characters(spark, tokenizer_file):
    texts = [*make_tokenizer_edge_cases(3000), "x" * 100_000, " " * 5000]
    counts_df = count_tokens(make_documents_from_texts(spark, texts), tokenizer_file)
    assert collect_column(counts_df, "n_tokens") == reference_token_counts(
        tokenizer_file, texts
    )


def test_single_token_fast_path_excludes_tokens_unreachable_by_merges(
    spark, tokenizer_file, tmp_path
):
    # In this synthetic vocabulary "bc" is merged first, so "abc" cannot be built from "ab" and "c".
    config = json.loads(Tokenizer.from_file(tokenizer_file).to_str())
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    config["model"] |= {
        "vocab": vocabulary,
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    path = tmp_path / "tiny.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    assert find_single_token_strings(Tokenizer.from_file(str(path))) == set(
        vocabulary
    ) - {"abc"}
    assert collect_column(
        count_tokens(make_documents_from_texts(spark, ["abc", "ab"]), str(path)),
        "n_tokens",
    ) == [2, 1]


def test_counts_tokens_for_all_edge_case_rows(spark, tokenizer_file):
    counts_df = count_tokens(make_edge_case_documents(spark), tokenizer_file)
    texts, counts = zip(*counts_df.select("text", "n_tokens").collect())
    assert list(counts) == reference_token_counts(tokenizer_file, texts)
    assert preserves_extra_columns(counts_df, "n_tokens")


def test_empty_input_and_null_or_empty_text(spark, tokenizer_file):
    assert count_tokens(make_documents(spark, []), tokenizer_file).collect() == []
    assert collect_column(
        count_tokens(make_documents_from_texts(spark, [None, ""]), tokenizer_file),
        "n_tokens",
    ) == [0, 0]


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="byte-level BPE"):
        TokenCounter(queries.tokenizer_file("word_bpe_49k.json"))
