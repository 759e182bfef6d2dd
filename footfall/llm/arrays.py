"""NumPy building blocks with which a task handles a whole batch of documents at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier for polynomial hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map on 64 bits in which every input bit affects every output bit."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, ... n values. Of lengths, these are the offsets."""
    return np.cumulative_sum(values, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every range, one range after the other."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def chunk_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that weigh at most ``limit`` plus one row."""
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(prefix_sums(weights)[:-1] // limit))
    )


@dataclass(frozen=True)
class RaggedArray:
    """One list per row, laid end to end: row i holds ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array) -> RaggedArray:
        """The bytes of an Arrow string or binary array without nulls."""
        _, offsets, data = (wide := array.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_arrow(cls, array: pa.Array) -> RaggedArray:
        """The items of an Arrow list array without nulls."""
        return cls(
            array.flatten().to_numpy(), prefix_sums(array.value_lengths().to_numpy())
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Lists of the same lengths with other values."""
        return RaggedArray(values, self.offsets)

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            prefix_sums(lengths),
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[keep], prefix_sums(keep)[self.offsets])

    def joined(self, offsets: np.ndarray) -> RaggedArray:
        """Rows ``offsets[i]`` up to ``offsets[i + 1]`` concatenated into row i."""
        return RaggedArray(self.values, self.offsets[offsets])

    def sums(self) -> np.ndarray:
        """The sum of each row's integers, wrapping at 64 bits."""
        return np.diff(prefix_sums(self.values)[self.offsets])

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Each row's distinct values in ascending order, and how often each of them occurs in its row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        runs = run_offsets(self.rows, values)
        return RaggedArray(
            values[runs[:-1]], np.searchsorted(runs, self.offsets)
        ), np.diff(runs)

    def distinct(self) -> RaggedArray:
        return self.counted()[0]

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """The raw bytes of each row's values."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )
