"""Jobs that run each operator with its production parameters on a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    exact_dedup,
    mixing,
    ngram_join,
    personal_data,
    sentence_pieces,
    sharding,
    toxicity,
)
from footfall.llm.cross_entropy import cross_entropy_difference
from footfall.llm.frames import limit_arrow_batch_size
from footfall.llm.spot_signatures import match_fingerprints
from footfall.llm.token_counts import count_tokens
from footfall.sources.scratch import resolve_output_folder

SHARDS = 16
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (3, 1, 2)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table. Every job starts here, so this also limits the session's Arrow batch size for text."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_labels(spark, folder).where(~is_held_out())


def document_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 16 shards of similar byte size and return a manifest with a checksum per text.

    Shards are partitioned by language and length. Source is excluded because it would split duplicates across shards.
    """
    dimensions = ["lang", F.log(sharding.document_size())]
    sharded_docs = sharding.assign_shards(
        read_documents(spark, folder), dimensions, shards=SHARDS
    )
    return sharding.write_shards(
        sharded_docs, f"{resolve_output_folder(spark, output)}/shards"
    ).select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32(F.ifnull("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, return the copy retained by exact deduplication and the size of its duplicate group."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose three-word shingles have Jaccard similarity >= 0.9."""
    return ngram_join.find_near_duplicates(
        read_documents(spark, folder), words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at a 0.5 threshold, and supporting labelled examples."""
    docs = read_documents(spark, folder)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, folder))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with 1.5x the word count and at most two copies per document, preserving mean log document length."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        docs, weights, volume=1.5, max_copies=2, hold=[F.log1p("size")]
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = plan_training_mix(read_documents(spark, folder))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Every document's bytes and byte-level BPE tokens, and whether it overflows a context of 1,024 tokens."""
    return count_tokens(
        read_documents(spark, folder),
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with near-duplicate body text, ignoring the surrounding boilerplate."""
    return match_fingerprints(read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference between a model of those labelled high quality and a corpus model."""
    high_quality_labels = training_labels(spark, folder).where("quality = 1")
    return cross_entropy_difference(read_documents(spark, folder), high_quality_labels)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, its spans as ``kind:start:end``, and a digest of its sanitised text.

    Uses ``min_texts=1`` because a word unique to one text could be used to search for the unmasked original.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [kind.name for kind in personal_data.PII_TYPES]
    return personal_data.sanitise(
        read_documents(spark, folder).select("doc_id", "text"), min_texts=1
    ).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def encode_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    encoded = sentence_pieces.encode_pieces(
        docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def piece_encodings(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_for_training(read_documents(spark, folder), tokenizer_dir)
