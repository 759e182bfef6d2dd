"""Tests for encoding and decoding against the SentencePiece library, including round trips."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from footfall.llm import queries
from footfall.llm.sentence_pieces import decode_pieces, encode_pieces, load_codec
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
def model_file():
    return queries.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture
def model(model_file):
    return ModelProto.FromString(Path(model_file).read_bytes())


def save_model(model, directory) -> str:
    (directory / "changed.model").write_bytes(model.SerializeToString())
    return str(directory / "changed.model")


def test_job_matches_reference_piece_ids(spark, medium_tables, library):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(medium_tables, "documents")
    }
    rows = queries.piece_encodings(spark, medium_tables).toArrow().to_pylist()
    assert {row["doc_id"]: row["piece_ids"] for row in rows} == {
        doc_id: library.encode(texts[doc_id]) for doc_id in texts
    }
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )


def test_tied_merges_long_words_and_byte_fallback_round_trip(
    spark, model_file, library
):
    dna_sequence = "".join(random.Random(1).choices("acgt", k=3000))
    texts = [
        *make_tokenizer_edge_cases(3000),
        *(" " * count + "x" for count in range(70)),
        "a" * 200_001,
        "=" * 999,
        dna_sequence,
    ]
    encoded_df = encode_pieces(make_documents_from_texts(spark, texts), model_file)
    assert collect_column(encoded_df, "piece_ids") == library.encode(texts)
    assert (
        collect_column(decode_pieces(encoded_df.drop("text"), model_file), "text")
        == texts
    )


def test_unigram_model_selects_most_probable_segmentation(
    spark, small_tables, model, tmp_path
):
    # Reuse the BPE vocabulary with random log probabilities.
    model.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(2)
    for piece in model.pieces:
        piece.score = -rng.randrange(256, 768) / 64
    texts = [row["text"][:300] for row in read_rows(small_tables, "documents")] + [
        "ab" * 1500
    ]
    processor = SentencePieceProcessor(model_file=save_model(model, tmp_path))
    actual = collect_column(
        encode_pieces(
            make_documents_from_texts(spark, texts), save_model(model, tmp_path)
        ),
        "piece_ids",
    )
    assert processor.decode(actual) == texts
    assert [sum(map(processor.get_score, ids)) for ids in actual] == [
        sum(map(processor.get_score, ids)) for ids in processor.encode(texts)
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, model_file, library):
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(rng.randrange(6))]
        for _ in range(2000)
    ]
    df = spark.createDataFrame(
        list(enumerate([*id_lists, None, [None, 272]])),
        "doc_id long, piece_ids array<int>",
    )
    assert collect_column(decode_pieces(df, model_file), "text") == [
        *(library.decode(ids) or "" for ids in id_lists),
        "",
        "the",
    ]


def test_rejects_out_of_range_piece_ids(spark, model_file):
    with pytest.raises(PythonException, match="between 0 and 31999"):
        decode_pieces(
            spark.sql("select array(32000) as piece_ids"), model_file
        ).collect()


def test_literal_space_marker_is_flagged_as_failed_round_trip(spark, model_file):
    assert collect_column(
        encode_pieces(make_documents_from_texts(spark, ["a b", "a▁b"]), model_file),
        "round_trip",
    ) == [True, False]


def test_encodes_all_edge_case_rows(spark, model_file, library):
    encoded_df = encode_pieces(make_edge_case_documents(spark), model_file)
    for row in (
        encoded_df.select("text", "piece_ids", "round_trip").toArrow().to_pylist()
    ):
        assert (
            row["piece_ids"] == library.encode(row["text"] or "") and row["round_trip"]
        )
    assert preserves_extra_columns(encoded_df, "piece_ids")


def test_empty_input_and_null_or_empty_text(spark, model_file):
    assert encode_pieces(make_documents(spark, []), model_file).collect() == []
    assert collect_column(
        encode_pieces(make_documents_from_texts(spark, [None, ""]), model_file),
        "piece_ids",
    ) == [[], []]


def test_rejects_model_that_normalises_text(model, tmp_path):
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalises text"):
        load_codec(save_model(model, tmp_path))
