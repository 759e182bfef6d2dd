"""Brute-force reference implementations of Jaccard similarity joins."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations


def find_similar_pairs(sets: list[set], threshold: float) -> list[tuple[int, int]]:
    min_similarity = Fraction(str(threshold))
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and len(set_a & set_b) >= min_similarity * len(set_a | set_b)
    ]


def component_ids(sets: list[set], threshold: float) -> list[int]:
    ids = list(range(len(sets)))
    for a, b in find_similar_pairs(sets, threshold):
        min_id, max_id = sorted((ids[a], ids[b]))
        ids = (
            [min_id if component_id == max_id else component_id for component_id in ids]
            if min_id != max_id
            else ids
        )
    return ids


def make_near_duplicate_texts(
    seed: int, num_texts: int, vocabulary: list[str]
) -> list[str]:
    """Generate synthetic near-duplicates by lightly editing earlier texts, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    token_lists = [
        rng.choices(vocabulary, k=length)
        for length in (1, 3, 5, 9, 17, 33, 64, 70, 130)
    ]
    while len(token_lists) < num_texts:
        tokens = list(rng.choice(token_lists))
        for _ in range(rng.randrange(4)):
            position = rng.choice([0, len(tokens), rng.randrange(len(tokens) + 1)])
            tokens[position : position + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        token_lists.append(tokens)
    rng.shuffle(token_lists)
    return [" ".join(tokens) for tokens in token_lists]
