"""Document fingerprinting with spot signatures (SpotSigs).

Stop words are frequent in prose but rare in menus, tables and ads, so they serve as anchors. A signature is an anchor
plus the chain of content words after it, and a fingerprint is the set of a text's signatures. Fingerprints are compared
by Jaccard similarity, for which the ratio of their lengths is an upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    concat_ranges,
    prefix_sums,
    mix64,
)
from footfall.llm.frames import batch_udf, valid_utf8_text
from footfall.llm.set_join import (
    IndexKeys,
    OrderedSets,
    SetJoin,
    min_overlap,
    size_bands,
)
from footfall.llm.words import WordSpans

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = (
    *(
        "a",
        "an",
        "the",
        "am",
        "is",
        "are",
        "was",
        "were",
        "be",
        "been",
        "has",
        "have",
        "had",
    ),
    *(
        "der",
        "die",
        "das",
        "den",
        "dem",
        "des",
        "ein",
        "eine",
        "ist",
        "sind",
        "war",
        "hat",
        "haben",
    ),
    *("le", "la", "les", "un", "une", "du", "est", "sont", "était", "ont"),
    *("el", "los", "las", "una", "es", "son", "era", "ha", "han"),
)


@dataclass(frozen=True)
class SpotRules:
    """Signature settings: a chain is every ``spacing``-th content word after an anchor, up to ``chain_length``."""

    anchors: tuple[str, ...] = ANCHORS
    chain_length: int = 2
    spacing: int = 1

    def signatures(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct signatures as sorted hashes.

        Chains are truncated at the end of the text. If a text has no anchors, every word starts a chain.
        """
        words = WordSpans.alphanumeric(texts).hashes()
        is_anchor = pd.Index(words.values).isin(
            WordSpans.alphanumeric(pa.array(self.anchors, pa.string())).hashes().values
        )
        lacks_anchor = words.holding(is_anchor).sums() == 0
        chain_starts = words.holding(np.arange(len(is_anchor))).where(
            is_anchor | np.repeat(lacks_anchor, words.lengths)
        )

        content = words.where(~is_anchor)
        next_content = prefix_sums(~is_anchor)[chain_starts.values + 1]
        end = content.offsets[chain_starts.rows + 1]
        padded_content = np.append(content.values, np.uint64(0))
        chain_hashes = words.values[chain_starts.values]
        for step in range(1, self.chain_length + 1):
            position = next_content + step * self.spacing - 1
            chain_hashes = (
                chain_hashes * HASH_MULTIPLIER
                + padded_content[np.where(position < end, position, -1)]
            )
        return chain_starts.holding(mix64(chain_hashes)).distinct()


def fingerprint(text: Column | str = "text", rules: SpotRules = SpotRules()) -> Column:
    """Compute the fingerprint of the full text as an array of hashes, ignoring case and punctuation.

    A text that is null or has no words gets an empty fingerprint. The expression uses no other column or row.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = rules.signatures(texts)
        return signatures.holding(signatures.values.view(np.int64)).to_arrow()

    return batch_udf(compute_signatures, "array<long>")(valid_utf8_text(text))


def format_fingerprint(signatures: Column | str) -> Column:
    """Format a fingerprint as space-separated hexadecimal numbers."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Pairs whose length ratio is below ``min_similarity`` cannot reach it, so they skip the comparison and get 0.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    overlap = F.size(F.array_intersect(left, right))
    jaccard = overlap / (min_size + max_size - overlap)
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size / max_size < min_similarity, 0.0)
        .otherwise(jaccard)
    )


def length_partitions(threshold: Fraction, max_length: int) -> np.ndarray:
    """Return the lower bounds of the narrowest length partitions that keep similar sets at most one partition apart."""
    starts = [1]
    while starts[-1] <= max_length:
        starts.append(max(int(starts[-1] / threshold), starts[-1] + 1))
    return np.array(starts)


def partition_keys(sets: OrderedSets, threshold: Fraction) -> Iterator[IndexKeys]:
    """Yield inverted index keys per length partition, using prefix filtering.

    Only each set's rarest signatures are indexed, because similar sets must share at least one of them.
    """
    starts = length_partitions(threshold, int(sets.sizes.max(initial=0)))
    rows, partition = size_bands(sets.sizes, threshold, starts)
    token_counts = sets.tokens.lengths[rows]
    prefix_lengths = token_counts - min_overlap(sets.sizes[rows], threshold) + 1
    signatures = sets.tokens.values[
        concat_ranges(sets.tokens.offsets[rows], prefix_lengths)
    ]
    keys = signatures + np.repeat(mix64(partition), prefix_lengths)
    yield IndexKeys(
        np.repeat(rows, prefix_lengths),
        keys,
        np.repeat(token_counts, prefix_lengths) - concat_ranges(0, prefix_lengths),
    )


def match_fingerprints(
    docs: DataFrame, threshold: float = 0.8, rules: SpotRules = SpotRules()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``component_id`` for each input row.

    Documents match if the Jaccard similarity of their fingerprints is at least ``threshold``, with no false negatives.
    ``component_id`` is the smallest id in the connected component. Empty fingerprints and rows with a null id match
    nothing, and rows with the same id share a component. Other columns are ignored. Empty input produces empty output.
    """
    join = SetJoin(docs, rules.signatures, partition_keys, threshold)
    return join.components().withColumnRenamed("size", "n_signatures")
