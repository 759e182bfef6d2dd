"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except the last
preserve the input columns, including any extra ones. Null text is treated as empty, text is never truncated, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import exact_dedup, mixing, ngram_join, queries, toxicity
from footfall.llm.frames import (
    limit_arrow_batch_size,
    restore_columns,
    alias_columns_by_position,
)
from footfall.sources.scratch import IterationCheckpointer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labels in ``sf_dir``. Keep all rows if there are no labels."""
    limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, queries.training_labels(spark, sf_dir))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Identical rows are also deduplicated."""
    limit_arrow_batch_size(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by five-word shingle similarity, keeping the smallest id in each cluster.

    Rows with no words or a null id are kept.
    """
    limit_arrow_batch_size(spark)
    return ngram_join.drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the source weights. Upsampled rows keep their original id."""
    aliased_df = docs.select(
        "doc_id", "text", "source", *alias_columns_by_position(docs)
    )
    return restore_columns(
        mixing.apply_mix_plan(queries.plan_training_mix(aliased_df)), docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, duplicates included, into ``doc_id``, ``piece_ids``, ``n_pieces`` and a round-trip flag."""
    limit_arrow_batch_size(spark)
    return queries.encode_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared directory and deleted once the next one is written.
    """
    docs = queries.read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
