"""Score documents by cross-entropy difference between a target and a background language model.

Both are bigram models with the same vocabulary and smoothing, so only their counts differ:

    P(w | v) = (count(v, w) + smoothing * P(w)) / (count(v) + smoothing),  P(w) = (count(w) + 1) / (tokens + symbols)

Every text starts and ends with a boundary symbol. Scoring is leave-one-out: a document's own counts of v, w and (v, w)
are excluded, so membership in the target set gives it no advantage.

Both the vocabulary and the bigram counts grow with the corpus. The most frequent words are broadcast, and rare words
are joined to the texts that contain them. Bigram counts stay distributed, partitioned into buckets. Each document's
bigrams are shuffled to their buckets, and only aggregated losses are shuffled back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import RaggedArray, run_offsets, mix64
from footfall.llm.frames import (
    batch_udf,
    chunk_array_slices,
    document_id,
    group_batches,
    prepare_join_keys,
    collect_most_frequent,
    broadcast_object,
    chunk_text_batches,
    valid_utf8_text,
)
from footfall.llm.packing import (
    PACKED_SCHEMA,
    bucket_count,
    bucket_by_id,
    pack_records,
    build_records,
    unpack_records,
)
from footfall.llm.words import WordSpans
from footfall.operators.rows import rank_rows
from footfall.sources.scratch import materialize

_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_MODELS = ("target", "background")
_BIGRAM_POSITIONS = ("first", "second")

# Losses are summed as fixed-point integers so that scores do not depend on partitioning.
_UNITS_PER_BIT = 1 << 16

# A bigram ID is split into a bucket and a quotient (``rest``); only the quotient is shuffled with each record.
# Records also carry the unigram counts of rare words. For common words these fields are 0, which packing omits.
_COUNT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("rest", *_MODELS)]
    + [
        (f"{model}_{position}", np.int64)
        for model in _MODELS
        for position in _BIGRAM_POSITIONS
    ]
)
_OCCURRENCE_DTYPE = np.dtype(
    [("rest", np.int64), ("doc", np.int64), ("in_target", bool)]
    + [(name, np.uint32) for name in ("uses", "uses_of_first", "uses_of_second")]
)
_LOSS_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("n_tokens", np.int64),
        ("target", np.int64),
        ("background", np.int64),
    ]
)

_TOKENS_PER_TASK = 2_000_000
_SPLIT_BUCKETS = 1_000_000
_RECORDS_PER_BATCH = 250_000


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast part of a vocabulary of ``size`` symbols, numbered by descending frequency.

    ``common`` holds the hashes of the most frequent words. For each model, ``counts`` holds the counts of the special
    symbols and common words, followed by a 0 placeholder for all rare words, and ``tokens`` holds the total token count.
    """

    size: int
    common: pd.Index
    counts: dict[str, np.ndarray]
    tokens: dict[str, int]

    def bigrams(self, batch: pa.RecordBatch) -> RaggedArray:
        """Return each text's bigram IDs, encoded as ``first * size + second``."""
        words = WordSpans.between_spaces(batch["text"]).hashes()
        symbols = self.common.get_indexer(words.values) + _FIRST_WORD
        is_uncommon = symbols == _UNKNOWN
        rare_symbols = _extract_rare_words(batch, "word")["symbol"]
        symbols[is_uncommon] = rare_symbols.reindex(
            words.values[is_uncommon].view(np.int64), fill_value=_UNKNOWN
        )
        symbols = np.insert(symbols, words.offsets, _BOUNDARY)
        return RaggedArray(
            symbols[:-1] * self.size + symbols[1:],
            words.offsets + np.arange(len(words) + 1),
        )


def _extract_rare_words(batch: pa.RecordBatch, key: str) -> pd.DataFrame:
    """Return the batch's distinct rare words, indexed by ``key`` (``word`` or ``symbol``)."""
    words = pa.RecordBatch.from_struct_array(batch["rare_words"].flatten())
    return words.to_pandas().drop_duplicates(key).set_index(key)


def _sum_by_key(records: np.ndarray, fields: Sequence[str]) -> np.ndarray:
    """Group records by their first field and sum ``fields``. The result is sorted by key."""
    keys = records[records.dtype.names[0]]
    order = np.argsort(keys)
    group_offsets = run_offsets(keys[order])
    sums = records.take(order[group_offsets[:-1]])
    for name in fields:
        sums[name] = RaggedArray(records[name][order], group_offsets).sums()
    return sums


def _hash_offsets(values: np.ndarray) -> np.ndarray:
    """Hash each value to a non-negative offset."""
    return (mix64(values) >> 32).view(np.int64)


def _bucketize_bigrams(records: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the bigram IDs in ``rest`` with their quotients in place, and return their buckets."""
    records["rest"], remainder = np.divmod(records["rest"], num_buckets)
    return (remainder + _hash_offsets(records["rest"])) % num_buckets


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` per model. A null word represents the boundary symbol, counted once per document."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            words = WordSpans.between_spaces(batch["text"]).hashes()
            in_target = np.asarray(batch["in_target"])
            codes, unique_words = pd.factorize(words.values)
            target_counts = np.bincount(
                codes[np.repeat(in_target, words.lengths)], minlength=len(unique_words)
            )
            yield pa.record_batch(
                [unique_words.view(np.int64), target_counts, np.bincount(codes)],
                ["word", *_MODELS],
            )
            yield pa.record_batch(
                [pa.nulls(1, pa.int64()), [in_target.sum()], [len(batch)]],
                ["word", *_MODELS],
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word long, target long, background long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(
            *(F.sum(model).alias(model) for model in _MODELS)
        )
    )


def _build_vocabulary(
    texts: DataFrame, min_count: int, broadcast_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary to broadcast and a rare-word table with ``word``, ``symbol`` and per-model counts."""
    kind = F.when(F.isnull("word"), _BOUNDARY).when(
        F.col("target") < max(min_count, 1), _UNKNOWN
    )
    counts = _count_words(texts).withColumn("kind", kind.otherwise(_FIRST_WORD))
    by_kind = counts.groupBy("kind").agg(
        F.count("*").alias("words"), *(F.sum(model).alias(model) for model in _MODELS)
    )
    totals = (
        by_kind.toArrow()
        .to_pandas()
        .set_index("kind")
        .reindex([_BOUNDARY, _UNKNOWN, _FIRST_WORD], fill_value=0)
    )

    ranked_words = rank_rows(
        counts.where(F.col("kind") == _FIRST_WORD),
        ["kind"],
        [F.desc("background"), "word"],
    )
    is_common = F.col("rank") < broadcast_words
    common = (
        ranked_words.where(is_common)
        .select("rank", "word", *_MODELS)
        .toArrow()
        .sort_by("rank")
    )
    vocabulary = Vocabulary(
        size=_FIRST_WORD + int(totals["words"][_FIRST_WORD]),
        common=pd.Index(common["word"].to_numpy().view(np.uint64)),
        counts={
            model: np.concatenate(
                [totals[model].iloc[:_FIRST_WORD], common[model], [0]]
            )
            for model in _MODELS
        },
        tokens={model: int(totals[model].sum()) for model in _MODELS},
    )
    symbol = (F.col("rank") + _FIRST_WORD).alias("symbol")
    return vocabulary, materialize(
        ranked_words.where(~is_common).select("word", symbol, *_MODELS)
    )


def _with_rare_words(
    texts: DataFrame, vocabulary: Broadcast, rare_words: DataFrame
) -> DataFrame:
    """Add a ``rare_words`` column to each text. The joins use materialized tables so Spark can split skewed keys."""

    def find_uncommon_words(batch: pa.Array) -> pa.Array:
        words = WordSpans.between_spaces(batch).hashes()
        uncommon = words.where(vocabulary.value.common.get_indexer(words.values) < 0)
        return uncommon.holding(uncommon.values.view(np.int64)).distinct().to_arrow()

    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    word = F.explode_outer(batch_udf(find_uncommon_words, "array<long>")("text")).alias(
        "word"
    )
    matches = texts.select("text_hash", word).join(rare_words, "word")
    words_by_text = matches.groupBy("text_hash").agg(
        F.collect_set(F.struct(rare_words.columns)).alias("rare_words")
    )
    return texts.join(materialize(words_by_text), "text_hash", "left").drop("text_hash")


def _count_bigrams(
    texts: DataFrame, vocabulary: Broadcast, num_buckets: int
) -> DataFrame:
    """Return one row per bucket, with packed bigram counts in ``records`` and their total in ``tokens``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            bigrams, rare_words = vocabulary.value.bigrams(batch), _extract_rare_words(
                batch, "symbol"
            )
            unique_ids, inverse, background_counts = np.unique(
                bigrams.values, return_inverse=True, return_counts=True
            )
            target_counts = np.bincount(
                inverse, np.repeat(batch["in_target"], bigrams.lengths)
            )
            symbols = np.divmod(unique_ids, vocabulary.value.size)
            word_counts = (
                rare_words[model].reindex(symbol, fill_value=0)
                for model in _MODELS
                for symbol in symbols
            )
            counts = build_records(
                _COUNT_DTYPE, unique_ids, target_counts, background_counts, *word_counts
            )
            yield pack_records(_bucketize_bigrams(counts, num_buckets), counts)

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.empty(0, _COUNT_DTYPE)
        for batch in batches:
            counts = _sum_by_key(
                np.concatenate(
                    [counts, unpack_records(batch["records"], _COUNT_DTYPE)]
                ),
                _MODELS,
            )
        yield pack_records(np.full(len(counts), key[0].as_py()), counts).append_column(
            "tokens", [counts["background"].sum()]
        )

    return (
        texts.mapInArrow(count_partition, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_counts, f"{PACKED_SCHEMA}, tokens long")
    )


def _count_doc_bigrams(batch: pa.RecordBatch, vocabulary: Vocabulary) -> np.ndarray:
    """Return one record per document and distinct bigram, with its in-document bigram and unigram counts."""
    bigrams, bigram_counts = vocabulary.bigrams(batch).counted()
    row_idx = bigrams.rows
    word_counts = []
    for symbol in np.divmod(bigrams.values, vocabulary.size):
        group_ids, _ = pd.factorize(row_idx * vocabulary.size + symbol)
        word_counts.append(np.bincount(group_ids, bigram_counts)[group_ids])
    doc_ids = batch["doc_id"].to_numpy()
    in_target = np.asarray(batch["in_target"])
    return build_records(
        _OCCURRENCE_DTYPE,
        bigrams.values,
        doc_ids[row_idx],
        in_target[row_idx],
        bigram_counts,
        *word_counts,
    )


def _colocate_occurrences_and_counts(
    texts: DataFrame, model: DataFrame, vocabulary: Broadcast, num_buckets: int
) -> DataFrame:
    """Partition bigram occurrences by bucket, sorting each bucket's model counts before its occurrences.

    Skewed buckets are salted by document across several tasks, and their counts are replicated to each task.
    """
    model = model.withColumn("tasks", F.ceil(F.col("tokens") / _TOKENS_PER_TASK))
    skewed_buckets = collect_most_frequent(
        model.where("tasks > 1").select("bucket", "tasks"), "tasks", _SPLIT_BUCKETS
    )
    tasks_by_bucket = texts.sparkSession.sparkContext.broadcast(
        skewed_buckets.to_pandas().set_index("bucket")["tasks"]
    )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            occurrences = _count_doc_bigrams(batch, vocabulary.value)
            bucket = _bucketize_bigrams(occurrences, num_buckets)
            num_tasks = tasks_by_bucket.value.reindex(bucket, fill_value=1).to_numpy()
            yield pack_records(
                bucket + num_buckets * (_hash_offsets(occurrences["doc"]) % num_tasks),
                occurrences,
            )

    salted_bucket = F.explode(
        F.sequence("bucket", F.col("tasks") * num_buckets - 1, F.lit(num_buckets))
    )
    counts = model.select(
        salted_bucket.alias("bucket"), "records", F.lit(False).alias("is_use")
    )
    occurrences = texts.mapInArrow(emit_occurrences, PACKED_SCHEMA).withColumn(
        "is_use", F.lit(True)
    )
    return (
        counts.union(occurrences)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "is_use")
    )


def _iter_occurrences_with_counts(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (occurrences, bigram IDs, counts) chunks from a partition of ``_colocate_occurrences_and_counts``."""
    for batch in batches:
        bucket = batch["bucket"].to_numpy()
        is_occurrence = np.asarray(batch["is_use"])
        for start, stop in pairwise(run_offsets(bucket, is_occurrence)):
            packed = batch["records"][start:stop]
            if not is_occurrence[start]:
                counts = unpack_records(packed, _COUNT_DTYPE)
                quotient_index = pd.Index(counts["rest"])
                bigrams = (
                    counts["rest"] * num_buckets
                    + (bucket[start] - _hash_offsets(counts["rest"])) % num_buckets
                )
                continue
            for chunk in chunk_array_slices(packed):
                occurrences = unpack_records(packed[chunk], _OCCURRENCE_DTYPE)
                indices = quotient_index.get_indexer(occurrences["rest"])
                yield occurrences, bigrams[indices], counts.take(indices)


def _compute_losses(
    occurrences: np.ndarray,
    bigrams: np.ndarray,
    counts: np.ndarray,
    vocabulary: Vocabulary,
    smoothing: float,
) -> np.ndarray:
    """Compute per-document losses for a chunk of ``occurrences``, given their bigram IDs and corpus ``counts``."""
    symbols = np.divmod(bigrams, vocabulary.size)
    losses = []
    for model, is_member in zip(_MODELS, (occurrences["in_target"], True)):
        first_count, second_count = (
            vocabulary.counts[model].take(symbol, mode="clip")
            + counts[f"{model}_{position}"]
            - is_member * occurrences[f"uses_of_{position}"]
            for position, symbol in zip(_BIGRAM_POSITIONS, symbols)
        )
        unigram_prob = (second_count + 1) / (vocabulary.tokens[model] + vocabulary.size)
        bigram_prob = (
            counts[model] - is_member * occurrences["uses"] + smoothing * unigram_prob
        ) / (first_count + smoothing)
        losses.append(
            np.rint(-np.log2(bigram_prob) * _UNITS_PER_BIT) * occurrences["uses"]
        )
    return _sum_by_key(
        build_records(_LOSS_DTYPE, occurrences["doc"], occurrences["uses"], *losses),
        _LOSS_DTYPE.names[1:],
    )


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    min_count: int = 2,
    smoothing: float = 500.0,
    broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Return ``n_tokens``, per-token ``target_bits`` and ``background_bits``, and ``score`` for each ``doc_id``.

    ``score`` is ``target_bits - background_bits``; lower means more similar to the target set, the documents whose
    ``doc_id`` is in ``target_ids``. The background set is all documents. The vocabulary contains every word that occurs
    at least ``min_count`` times in the target set. All other words map to a single unknown token, which is counted and
    scored like any other. ``broadcast_words`` affects performance only.

    A null or wordless text has one token, the end boundary, and long texts are not truncated. Rows with the same ID are
    aggregated into one result, and rows with a null ID only contribute to the background model. Other columns are
    ignored. Empty input returns an empty result, and an empty target set produces an untrained target model.
    """
    spark = docs.sparkSession
    target_keys = prepare_join_keys(
        target_ids.select(document_id()).distinct().withColumn("in_target", F.lit(True))
    )
    texts = (
        docs.select(document_id(), valid_utf8_text().alias("text"))
        .join(target_keys, "doc_id", "left")
        .fillna(False)
    )
    local_vocabulary, rare_words = _build_vocabulary(texts, min_count, broadcast_words)
    vocabulary = broadcast_object(spark, local_vocabulary)
    num_buckets = bucket_count(spark, local_vocabulary.tokens["background"])
    texts = _with_rare_words(texts, vocabulary, rare_words)
    model = materialize(_count_bigrams(texts, vocabulary, num_buckets))
    colocated = _colocate_occurrences_and_counts(
        texts.where("doc_id is not null"), model, vocabulary, num_buckets
    )

    def compute_partial_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses = (
            _compute_losses(*chunk, vocabulary.value, smoothing)
            for chunk in _iter_occurrences_with_counts(batches, num_buckets)
        )
        for loss_chunks in group_batches(losses, _RECORDS_PER_BATCH):
            sums = _sum_by_key(np.concatenate(loss_chunks), _LOSS_DTYPE.names[1:])
            yield pack_records(bucket_by_id(sums["doc_id"], num_buckets), sums)

    def sum_losses(bucket: pa.Table) -> pa.Table:
        sums = _sum_by_key(
            unpack_records(bucket["records"], _LOSS_DTYPE), _LOSS_DTYPE.names[1:]
        )
        return pa.table({name: sums[name] for name in _LOSS_DTYPE.names})

    grouped_losses = colocated.mapInArrow(
        compute_partial_losses, PACKED_SCHEMA
    ).groupBy("bucket")
    totals = grouped_losses.applyInArrow(
        sum_losses, "doc_id long, n_tokens long, target long, background long"
    )
    bits_per_token = [
        (F.col(name) / F.col("n_tokens") / _UNITS_PER_BIT).alias(f"{name}_bits")
        for name in _MODELS
    ]
    return totals.select("doc_id", "n_tokens", *bits_per_token).withColumn(
        "score", F.expr("target_bits - background_bits")
    )
