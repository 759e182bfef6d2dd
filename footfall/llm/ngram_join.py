"""Near-duplicate detection by exact Jaccard similarity of word shingles, indexed by combinations of prefix tokens.

A rare shingle is a selective join key on its own, whereas frequent shingles are only selective in pairs or triples.
Shingles are therefore assigned to frequency classes, and each class is indexed by all k-combinations of its tokens. To
limit the number of keys, each class is hashed into groups (more for larger sets) and tokens are combined only within a
group.

Two sets with no key in common can still share k - 1 tokens per group. The first k - 1 tokens of each group therefore do
not count towards the required prefix length, and the prefix is extended until it contains enough tokens that do.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    RaggedArray,
    concat_ranges,
    run_offsets,
    prefix_sums,
    mix64,
)
from footfall.llm.frames import prepare_join_keys
from footfall.llm.set_join import (
    IndexKeys,
    OrderedSets,
    SetJoin,
    min_overlap,
    size_bands,
)
from footfall.llm.words import WordSpans, shingles

# Shingles with a document frequency of at least 2**5 are indexed in pairs, and from 2**10 upwards in triples.
CLASS_LEVELS = (5, 10)

_BAND_EDGES = 1 << np.arange(40)


def combination_keys(
    sets: OrderedSets, threshold: Fraction, class_levels: tuple[int, ...] = CLASS_LEVELS
) -> Iterator[IndexKeys]:
    rows, band = size_bands(sets.sizes, threshold, _BAND_EDGES)
    tokens = sets.tokens.take(rows)
    set_idx, sizes = tokens.rows, sets.sizes[rows]

    # Use as many groups as possible while keeping the number of uncounted tokens below the minimum overlap.
    uncounted_per_group = sum(range(len(class_levels) + 1))
    num_groups = (
        (min_overlap(_BAND_EDGES[band], threshold) - 1) // uncounted_per_group
    )[set_idx]
    levels = sets.tokens.holding(sets.levels).take(rows).values
    k = np.where(num_groups > 0, np.searchsorted(class_levels, levels) + 1, 1)
    group_ids = (tokens.values & 0xFFFFFFFF).astype(np.int64) % np.maximum(
        num_groups, 1
    )

    group_order = np.lexsort([group_ids, k, set_idx])
    group_offsets = run_offsets(
        set_idx[group_order], k[group_order], group_ids[group_order]
    )
    rank_in_group, sorted_pos = np.empty((2, len(set_idx)), np.int64)
    rank_in_group[group_order], sorted_pos[group_order] = concat_ranges(
        0, np.diff(group_offsets)
    ), np.arange(len(set_idx))

    is_counted = rank_in_group >= k - 1
    cumulative_counts = prefix_sums(is_counted)
    max_overlap = tokens.lengths[set_idx] - (
        cumulative_counts[:-1] - cumulative_counts[tokens.offsets[set_idx]]
    )
    in_prefix = is_counted & (max_overlap >= min_overlap(sizes, threshold)[set_idx])

    for key_size in range(1, len(class_levels) + 2):
        end_indices = np.flatnonzero(in_prefix & (k == key_size))
        for lags in combinations(
            range(1, rank_in_group[end_indices].max(initial=0) + 1), key_size - 1
        ):
            last_idx = end_indices[rank_in_group[end_indices] >= max(lags, default=0)]
            key = sum(
                (
                    tokens.values[group_order[sorted_pos[last_idx] - lag]]
                    for lag in lags
                ),
                tokens.values[last_idx],
            )
            yield IndexKeys(rows[set_idx[last_idx]], mix64(key), max_overlap[last_idx])


def build_shingle_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    class_levels: tuple[int, ...] = CLASS_LEVELS,
) -> SetJoin:
    """Index the documents for a similarity join that exposes matching ``pairs()`` and connected ``components()``.

    Each document is represented by its distinct shingles of ``words`` words, after splitting on ASCII whitespace and
    ASCII lowercasing. A shorter text produces a single shingle. Two documents match if their Jaccard similarity is at
    least ``threshold``. ``class_levels`` affects performance only.
    """

    def build_shingle_sets(texts: pa.Array) -> RaggedArray:
        return shingles(WordSpans.between_spaces(texts).hashes(), words).distinct()

    return SetJoin(
        docs,
        build_shingle_sets,
        lambda sets, min_similarity: combination_keys(
            sets, min_similarity, class_levels
        ),
        threshold,
    )


def find_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's smallest ID) per input row.

    There are no false negatives, regardless of text length. Null or wordless texts match nothing. Rows with a null ID
    also match nothing and get a null component. Rows with the same ID share a component. Other columns are ignored, and
    empty input returns an empty result.
    """
    return (
        build_shingle_join(docs, words, threshold)
        .components()
        .withColumnRenamed("size", "n_shingles")
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep, unchanged, the rows with a null ID or the smallest ID in their ``find_near_duplicates`` component."""
    duplicate_ids = (
        find_near_duplicates(docs, words, threshold)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    duplicate_ids = prepare_join_keys(duplicate_ids)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
