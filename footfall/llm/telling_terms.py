"""Feature selection: find the terms that discriminate between toxic and clean examples.

Cosine similarity over all words would match documents by topic, as abuse is only a small part of a toxic text.
A term is a whole word or a short byte prefix, so that rare inflections of the same stem are counted together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import RaggedArray, concat_ranges
from footfall.llm.frames import chunk_text_batches, with_text_columns
from footfall.llm.words import WordSpans, shingles
from footfall.operators.rows import top_n_per_group
from footfall.sources.scratch import materialize

_PREFIX_BYTE_LENGTHS = (4, 5, 6, 7)
# A term is prominent in a text if it occurs at least twice and matches at least this fraction of the words.
_PROMINENT_SHARE = 0.005
# G-test critical values for p = 0.001 and p = 0.0001. Presence uses the stricter one, as far more terms are tested.
_LEAST_G, _LEAST_G_OF_PRESENCE = 10.83, 15.14
_NOMINATIONS = 8
_MAX_CANDIDATES = 200_000


def first_matching_term(words: WordSpans, terms: pd.Index) -> RaggedArray:
    """Return the index of the first term matching each word exactly or by prefix, or ``len(terms)`` if none does."""
    word_hashes = words.hashes()
    first_match = np.full(len(word_hashes.values), len(terms))
    for term_hashes in (
        word_hashes.values,
        *map(words.beginnings, _PREFIX_BYTE_LENGTHS),
    ):
        position = terms.get_indexer(term_hashes)
        np.minimum(first_match, position, out=first_match, where=position >= 0)
    return word_hashes.holding(first_match)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash.

    Near-duplicates usually share that hash, and would otherwise make all their words look discriminative.
    """

    def compute_min_hashes(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = shingles(WordSpans.alphanumeric(texts).hashes(), 3)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, shingle_sets.rows, shingle_sets.values.view(np.int64))
        return [pa.array(min_hashes)]

    hashed_examples = with_text_columns(examples, compute_min_hashes, "family long")
    return materialize(
        top_n_per_group(hashed_examples, ["family", "toxic"], ["doc_id"], 1).select(
            "text", "toxic"
        )
    )


def _count_candidate_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        words = WordSpans.alphanumeric(batch["text"])
        labels = batch["toxic"].to_numpy()
        word_hashes = words.hashes()
        for term_hashes in (
            word_hashes.values,
            *map(words.beginnings, _PREFIX_BYTE_LENGTHS),
        ):
            terms, frequencies = (
                word_hashes.holding(term_hashes).where(term_hashes != 0).counted()
            )
            is_toxic = labels[terms.rows] == 1
            is_prominent = frequencies >= np.maximum(
                2, _PROMINENT_SHARE * word_hashes.lengths[terms.rows]
            )
            term_ids, unique_terms = pd.factorize(terms.values)
            subsets = (
                term_ids,
                term_ids[is_toxic],
                term_ids[is_prominent],
                term_ids[is_prominent & is_toxic],
            )
            counts = [
                np.bincount(subset, minlength=len(unique_terms)) for subset in subsets
            ]
            names = ["term", "present", "present_toxic", "prominent", "prominent_toxic"]
            yield pa.record_batch([unique_terms.view(np.int64), *counts], names)


def _g_statistic(count_col: str, num_examples: int, num_toxic: int) -> Column:
    """Return the G statistic of a term's 2 x 2 contingency table, or 0 unless it more than triples the toxic odds."""
    num_clean = num_examples - num_toxic
    doc_freq = F.col(count_col)
    toxic_freq = F.col(f"{count_col}_toxic")
    clean_freq = doc_freq - toxic_freq

    def sum_x_log_x(*counts: Column) -> Column:
        return sum(F.zeroifnull(count * F.log(count)) for count in counts)

    cells = sum_x_log_x(
        toxic_freq,
        clean_freq,
        num_toxic - toxic_freq,
        num_clean - clean_freq,
        F.lit(num_examples),
    )
    margins = sum_x_log_x(
        doc_freq, num_examples - doc_freq, F.lit(num_toxic), F.lit(num_clean)
    )
    return F.when(
        toxic_freq * num_clean > 3 * clean_freq * num_toxic, 2 * (cells - margins)
    ).otherwise(0.0)


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select up to ``max_terms`` terms, strongest first, from examples with ``doc_id``, ``text`` and ``toxic``.

    A term must be significantly associated with the label. It must also rank among the strongest terms in at least half
    of its supporting toxic examples, which drops terms that merely co-occur with stronger ones.
    """
    examples = _deduplicate_examples(examples)
    totals = examples.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    schema = "term long, present long, present_toxic long, prominent long, prominent_toxic long"
    counts = examples.mapInArrow(_count_candidate_terms, schema)
    presence_score = _g_statistic("present", *totals) - _LEAST_G_OF_PRESENCE
    prominence_score = _g_statistic("prominent", *totals) - _LEAST_G
    support = F.when(
        presence_score >= prominence_score, F.col("present_toxic")
    ).otherwise(F.col("prominent_toxic"))
    candidates = (
        counts.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
        .select(
            "term",
            F.greatest(presence_score, prominence_score).alias("strength"),
            support.alias("support"),
        )
        .where("strength >= 0")
        .orderBy(F.desc("strength"), "term")
        .limit(_MAX_CANDIDATES)
        .toArrow()
    )
    terms = candidates["term"].to_numpy().view(np.uint64)
    broadcast_terms = examples.sparkSession.sparkContext.broadcast(pd.Index(terms))

    def extract_top_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            matches = first_matching_term(
                WordSpans.alphanumeric(batch["text"]), broadcast_terms.value
            ).distinct()
            yield pa.record_batch(
                {
                    "position": matches.values[
                        concat_ranges(0, matches.lengths) < _NOMINATIONS
                    ]
                }
            )

    top_terms = (
        examples.where("toxic = 1")
        .mapInArrow(extract_top_terms, "position long")
        .groupBy("position")
        .count()
        .toArrow()
    )
    top_term_counts = np.bincount(
        top_terms["position"].to_numpy(), top_terms["count"].to_numpy(), len(terms) + 1
    )[:-1]
    return terms[2 * top_term_counts >= candidates["support"].to_numpy()][:max_terms]
