"""Tests for the pipeline stages on synthetic documents, edge-case rows and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from footfall.llm import queries
from footfall.sources.scratch import materialize
from tests.llm.corpus import (
    SCHEMA,
    make_documents,
    preserves_extra_columns,
    make_edge_case_documents,
    make_text,
)

# Every fifth document has a made-up insult. IDs 300-302 are a duplicate, a near-duplicate and a partial match of clean ones.
TEXTS = {n: make_text(n, 150) + " grubnik" * 3 * (n % 5 == 0) for n in range(100, 300)}
TEXTS |= {
    300: TEXTS[101].upper(),
    301: TEXTS[102] + " and more",
    302: TEXTS[103] + " " + make_text(1, 150),
}
ROWS = [(doc_id, text, "en", f"source {doc_id % 3}") for doc_id, text in TEXTS.items()]
CLEAN_DOC_IDS = {doc_id for doc_id, text in TEXTS.items() if "grubnik" not in text}


def write_documents(directory, rows) -> str:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    pq.write_table(table, directory / "documents.parquet")
    labels = {
        "doc_id": range(100, 220),
        "toxic": [int(doc_id not in CLEAN_DOC_IDS) for doc_id in range(100, 220)],
    }
    pq.write_table(pa.table(labels), directory / "labels.parquet")
    return str(directory)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    input_dir = write_documents(tmp_path, ROWS)
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, ROWS), allowMissingColumns=True
    )
    ids_by_stage, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir))
        ids_by_stage[name] = [row.doc_id for row in docs.select("doc_id").collect()]
        assert docs.columns == columns and preserves_extra_columns(
            docs.where("doc_id < 100")
        )

    assert set(ids_by_stage["toxicity"]) == CLEAN_DOC_IDS | {
        None,
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    }
    assert set(ids_by_stage["toxicity"]) - set(ids_by_stage["exact_dedup"]) == {
        1,
        6,
        101,
    }
    assert set(ids_by_stage["exact_dedup"]) - set(
        ids_by_stage["ngram_jaccard_join"]
    ) == {301}
    assert set(ids_by_stage["source_mixing"]) <= set(ids_by_stage["ngram_jaccard_join"])
    assert corpus_pipeline.encode(spark, docs, input_dir).where(
        "round_trip"
    ).count() == len(ids_by_stage["source_mixing"])


def test_output_decodes_to_mix_of_clean_deduplicated_documents(spark, tmp_path):
    rows = corpus_pipeline.run(spark, write_documents(tmp_path, ROWS)).collect()
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_file("piece_bpe_32k.model")
    )
    assert all(processor.decode(row.piece_ids) == TEXTS[row.doc_id] for row in rows)
    assert {row.doc_id for row in rows} <= CLEAN_DOC_IDS - {101, 301}
    assert len(rows) == pytest.approx(1.5 * (len(CLEAN_DOC_IDS) - 2), abs=3)


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
