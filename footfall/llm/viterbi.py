"""Vectorized Viterbi segmentation over batches of words.

Words of equal length form a matrix and are processed one character per step. Every substring ending at that step is
looked up by hash in the sorted piece keys, and the best-scoring piece for each word is stored as the backpointer.

Under a unigram model the best path has the highest sum of scores. A BPE model's scores are only merge priorities, so
their sum is meaningless. However, a path is the BPE encoding if and only if BPE would leave every pair of adjacent
pieces unchanged, so BPE uses the same search with all other transitions forbidden.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from footfall.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    chunk_slices,
    concat_ranges,
    prefix_sums,
)

NO_PIECE = -1

_SLOT_BITS = 20
_CHARACTERS_PER_MATRIX = 1 << 17
# Longer words are rare, so their lengths are rounded up to powers of two to batch them together.
_EXACT_LENGTHS = 32
_MAX_BATCHED_WORD_LENGTH = 2048


def code_points(texts: Sequence[str]) -> RaggedArray:
    characters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return RaggedArray(
        characters, prefix_sums(np.fromiter(map(len, texts), np.int64, len(texts)))
    )


def _extend_hashes(
    hashes: np.ndarray | np.uint64, characters: np.ndarray
) -> np.ndarray:
    """Extend each rolling hash by one character."""
    return (hashes + characters + np.uint64(1)) * HASH_MULTIPLIER


def _hash_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class MergeOrder:
    """Determines which pieces can be adjacent in a BPE encoding.

    Records how BPE builds each piece in isolation: the score of each merge, and the first and last parts before it.
    Two pieces remain separate unless a merge across their boundary takes priority while both are being built.
    """

    def __init__(self, vocab: Mapping[str, int], scores: Sequence[float]) -> None:
        shape = len(scores), max(map(len, vocab))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first_part, self._last_part = np.zeros((2, *shape), np.int32)
        self.is_reachable = np.zeros(len(scores), bool)
        piece_scores = {piece: scores[piece_id] for piece, piece_id in vocab.items()}
        for piece, piece_id in vocab.items():
            parts = list(piece)
            for step in range(len(piece)):
                self._first_part[piece_id, step], self._last_part[piece_id, step] = (
                    vocab[parts[0]],
                    vocab[parts[-1]],
                )
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                self._next_score[piece_id, step] = best_score = max(
                    merge_scores, default=-np.inf
                )
                if best_score == -np.inf:
                    break
                pos = merge_scores.index(best_score)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self.is_reachable[piece_id] = len(parts) == 1

        splits = (
            (piece[:pos], piece[pos:])
            for piece in vocab
            for pos in range(1, len(piece))
        )
        merges = {
            vocab[a] << 32 | vocab[b]: piece_scores[a + b]
            for a, b in splits
            if a in vocab and b in vocab
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_score = np.array([*merges.values(), -np.inf], np.float32)
        self._recent_pair = np.full(1 << _SLOT_BITS, -1)
        self._recent_answer = np.zeros(1 << _SLOT_BITS, bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid_pair = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            boundary_pair = _pack_pair(
                self._last_part[left, left_step], self._first_part[right, right_step]
            )
            boundary_score = self._merge_score[self._merges.get_indexer(boundary_pair)]
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            # Ties are broken in favour of the leftmost merge.
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            advance_left = left_score >= right_score
            is_valid_pair[pending[merges_across]] = False
            is_active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
        return is_valid_pair

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = _pack_pair(left, right)
        slot = _hash_slot(pair.view(np.uint64) * HASH_MULTIPLIER)
        is_valid_pair = self._recent_answer[slot]
        misses = np.flatnonzero(self._recent_pair[slot] != pair)
        if len(misses):
            is_valid_pair[misses] = self._replay(left[misses], right[misses])
            misses = misses[np.unique(slot[misses], return_index=True)[1]]
            self._recent_pair[slot[misses]], self._recent_answer[slot[misses]] = (
                pair[misses],
                is_valid_pair[misses],
            )
        return is_valid_pair


class Segmenter:
    """Splits words into pieces from ``vocab``. Every character of a piece must itself be a piece."""

    def __init__(
        self, vocab: Mapping[str, int], scores: Sequence[float], *, is_bpe: bool
    ) -> None:
        self._merge_order = MergeOrder(vocab, scores) if is_bpe else None
        piece_chars = code_points(list(vocab))
        is_same_piece = piece_chars.rows[1:] == piece_chars.rows[:-1]
        self._inner_pairs = pd.Index(
            np.unique(
                _pack_pair(piece_chars.values[:-1], piece_chars.values[1:])[
                    is_same_piece
                ]
            )
        )

        piece_ids = np.fromiter(vocab.values(), np.int32)
        self._longest = int(piece_chars.lengths.max())
        keys = np.zeros(len(vocab), np.uint64)
        for pos in range(self._longest):
            has_char = piece_chars.lengths > pos
            keys[has_char] = _extend_hashes(
                keys[has_char],
                piece_chars.values[piece_chars.offsets[:-1][has_char] + pos],
            )
        order = np.argsort(keys)
        order = (
            order[self._merge_order.is_reachable[piece_ids[order]]] if is_bpe else order
        )
        self._keys = keys[order]
        self._numbers = piece_ids[order]
        self._is_used_slot = (
            np.bincount(_hash_slot(keys), minlength=1 << _SLOT_BITS) > 0
        )

        # The extra trailing entries are sentinels for NO_PIECE (index -1).
        self._score = np.array([*scores, -np.inf])
        self._length = np.ones(len(scores) + 1, np.int64)
        self._length[piece_ids] = piece_chars.lengths

    def words(self, texts: RaggedArray) -> RaggedArray:
        """Split the texts between any two characters that are never adjacent within a piece, e.g. before a space."""
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = (
            self._inner_pairs.get_indexer(
                _pack_pair(texts.values[:-1], texts.values[1:])
            )
            < 0
        )
        is_boundary[texts.offsets] = True
        return RaggedArray(texts.values, np.flatnonzero(is_boundary))

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        piece_ids = np.full(hashes.shape, NO_PIECE, np.int32)
        is_candidate = self._is_used_slot[_hash_slot(hashes)]
        candidates = hashes[is_candidate]
        pos = np.searchsorted(self._keys[:-1], candidates)
        piece_ids[is_candidate] = np.where(
            self._keys[pos] == candidates, self._numbers[pos], NO_PIECE
        )
        return piece_ids

    def _last_pieces(self, characters: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path to every position, given a matrix with one word per column."""
        length, num_words = characters.shape
        word_idx = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), NO_PIECE, np.int32)
        hashes = np.zeros((self._longest + 1, num_words), np.uint64)
        for end in range(1, length + 1):
            # Row k of `pieces` and `previous` corresponds to the substring of k + 1 characters ending at `end`.
            lookback = min(end, self._longest)
            hashes[1 : lookback + 1] = _extend_hashes(
                hashes[:lookback], characters[end - 1]
            )
            pieces = self._probe(hashes[1 : lookback + 1])
            if self._merge_order:
                previous = backpointers[end - lookback : end][::-1]
                has_pair = (pieces != NO_PIECE) & (previous != NO_PIECE)
                candidates = pieces[has_pair]
                pieces[has_pair] = np.where(
                    self._merge_order.stay_apart(previous[has_pair], candidates),
                    candidates,
                    NO_PIECE,
                )
            path_scores = best_scores[end - lookback : end] + self._score[pieces[::-1]]
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_idx, word_idx],
                pieces[lookback - 1 - best_idx, word_idx],
            )
        return backpointers

    def _forbidden_pairs(self, lattice: np.ndarray) -> set[tuple[int, int]]:
        """Return the adjacent piece pairs in a word's lattice that cannot occur in a BPE encoding."""
        forbidden = set()
        for size in range(1, self._longest + 1):
            ends = np.flatnonzero(lattice[:, -size] != NO_PIECE)
            for previous in lattice[ends - size].T:
                left, right = np.divmod(
                    pd.unique(
                        _pack_pair(previous, lattice[ends, -size])[previous != NO_PIECE]
                    ),
                    1 << 32,
                )
                would_merge = ~self._merge_order.stay_apart(left, right)
                forbidden.update(
                    zip(left[would_merge].tolist(), right[would_merge].tolist())
                )
        return forbidden

    def _last_pieces_alone(self, characters: np.ndarray) -> list[int]:
        """Compute ``_last_pieces`` for one very long word, where no batch amortizes the per-step NumPy overhead."""
        lattice = np.full((len(characters) + 1, self._longest), NO_PIECE, np.int32)
        hashes = np.uint64(0)
        for size in range(1, self._longest + 1):
            hashes = _extend_hashes(hashes, characters[size - 1 :])
            lattice[size:, -size], hashes = self._probe(hashes), hashes[:-1]

        best_scores = [0.0] + [-np.inf] * len(characters)
        backpointers = [NO_PIECE] * len(lattice)
        scores = self._score.tolist()
        forbidden = self._forbidden_pairs(lattice) if self._merge_order else set()
        for end, pieces in enumerate(lattice):
            for start, piece in enumerate(pieces.tolist(), end - self._longest):
                is_better = (
                    piece != NO_PIECE
                    and best_scores[start] + scores[piece] > best_scores[end]
                )
                if is_better and (backpointers[start], piece) not in forbidden:
                    best_scores[end], backpointers[end] = (
                        best_scores[start] + scores[piece],
                        piece,
                    )
        return backpointers

    def segment(self, words: RaggedArray) -> RaggedArray:
        """Return each word's piece ids. An out-of-vocabulary character forms its own word and gets ``NO_PIECE``."""
        lengths = words.lengths
        widths = np.where(
            lengths <= _EXACT_LENGTHS, lengths, 1 << np.frexp(lengths - 1)[1]
        )
        piece_ids = np.empty(len(words.values), np.int32)
        is_start = np.zeros(len(words.values), bool)
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            for chunk in chunk_slices(widths[bucket], _CHARACTERS_PER_MATRIX):
                starts = words.offsets[bucket[chunk]]
                end = lengths[bucket[chunk]]
                matrix = words.values.take(
                    concat_ranges(starts, widths[bucket[chunk]]), mode="clip"
                ).reshape(-1, width)
                if width <= _MAX_BATCHED_WORD_LENGTH:
                    backpointers = self._last_pieces(matrix.T.copy())
                else:
                    backpointers = np.column_stack(
                        [self._last_pieces_alone(row) for row in matrix]
                    )
                word_idx = np.arange(len(starts))
                while len(word_idx):
                    piece = backpointers[end, word_idx]
                    end = end - self._length[piece]
                    (
                        piece_ids[starts[word_idx] + end],
                        is_start[starts[word_idx] + end],
                    ) = (piece, True)
                    word_idx, end = word_idx[end > 0], end[end > 0]
        return words.holding(piece_ids).where(is_start)
