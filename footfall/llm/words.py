"""Tokenize batches of texts and compute 64-bit hashes of their words and shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    concat_ranges,
    prefix_sums,
    mix64,
)

# Lookup tables that flag which byte values can be part of a word.
_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class WordSpans:
    """UTF-8 byte offsets and lengths of the words in a batch of texts."""

    def __init__(self, texts: pa.Array, word_byte_table: bytes) -> None:
        text_bytes = RaggedArray.of_bytes(texts)
        data = text_bytes.values.tobytes()
        in_word = np.frombuffer(b"\0" + data.translate(word_byte_table) + b"\0", bool)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_bytes.offsets] = True
        self._starts = np.flatnonzero(is_boundary & in_word[1:])
        self._eight_bytes_at = np.ndarray(
            len(data), "<u8", data + bytes(8), strides=(1,)
        )
        self._sizes = np.flatnonzero(is_boundary & in_word[:-1]) - self._starts
        self._offsets = np.searchsorted(self._starts, text_bytes.offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Lowercase ASCII letters and tokenize on ASCII whitespace."""
        return cls(pc.ascii_lower(texts), _NOT_SPACE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> WordSpans:
        """Lowercase and tokenize into runs of Unicode letters, marks and digits."""
        return cls(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
            ),
            _ALPHANUMERIC,
        )

    def beginnings(self, num_bytes: int) -> np.ndarray:
        """Return each word's prefix of ``num_bytes`` bytes (at most 8) as an integer, or 0 for shorter words."""
        return (self._eight_bytes_at[self._starts] << 8 * (8 - num_bytes)) * (
            self._sizes >= num_bytes
        )

    def hashes(self) -> RaggedArray:
        """Return the hash of each word, grouped by text."""
        sizes = self._sizes
        block_counts = (sizes + 7) >> 3
        offsets = prefix_sums(block_counts)
        block_indices = concat_ranges(0, block_counts)
        blocks = self._eight_bytes_at[
            np.repeat(self._starts, block_counts) + 8 * block_indices
        ]
        blocks[offsets[1:] - 1] <<= (8 * (-sizes & 7)).astype(np.uint64)
        block_hashes = mix64(
            mix64(blocks) + block_indices.view(np.uint64) * HASH_MULTIPLIER
        )
        return RaggedArray(
            mix64(RaggedArray(block_hashes, offsets).sums() + sizes.view(np.uint64)),
            self._offsets,
        )


def shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash every n-gram of ``width`` words. A shorter text yields one shingle, and a text without words yields none."""
    lengths = word_hashes.lengths
    shingle_counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padded_offsets = prefix_sums(lengths + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes.values
    shingle_starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    hashes = padded[shingle_starts]
    for offset in range(1, width):
        hashes = hashes * HASH_MULTIPLIER + padded[shingle_starts + offset]
    return RaggedArray(mix64(hashes), prefix_sums(shingle_counts))
