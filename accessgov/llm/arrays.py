"""NumPy and Arrow utilities for text, sparse vectors and hashing, shared by the operators."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def splitmix64(seeds: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    bits = seeds + _GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= _FIRST_MULTIPLIER
    bits ^= bits >> 27
    bits *= _SECOND_MULTIPLIER
    bits ^= bits >> 31
    return bits


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, np.fromiter(map(len, texts), np.int64, len(texts))


def normalize_letters(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep combining marks and replace every other character with a space."""
    counts = np.bincount(code_points)
    lookup_table = np.full(len(counts), SPACE, np.uint32)
    for char in map(chr, np.flatnonzero(counts)):
        if unicodedata.category(char)[0] in "LM":
            lookup_table[ord(char)] = ord(char.lower()[0])
    return lookup_table.take(code_points)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: row i is the slice ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, flat_indices: np.ndarray, num_rows: int, num_cols: int
    ) -> "SparseRows":
        """Build a count matrix from indices encoded as ``row * num_cols + column``. Sorts ``flat_indices`` in place."""
        flat_indices.sort()
        is_boundary = np.ones(len(flat_indices) + 1, bool)
        is_boundary[1:-1] = flat_indices[1:] != flat_indices[:-1]
        starts = np.flatnonzero(is_boundary)
        distinct = flat_indices[starts[:-1]]
        row_starts = np.searchsorted(
            distinct, np.arange(num_rows, dtype=flat_indices.dtype) * num_cols
        )
        return cls(
            np.append(row_starts, len(distinct)),
            (distinct % num_cols).astype(np.int64),
            np.diff(starts),
        )

    @classmethod
    def from_lists(cls, columns: pa.ListArray, values: pa.ListArray) -> "SparseRows":
        """Build a matrix from two Spark array columns holding each row's column indices and values."""
        offsets = lengths_to_offsets(columns.value_lengths().to_numpy())
        return cls(offsets, columns.flatten().to_numpy(), values.flatten().to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[row], self.offsets[row + 1])
        return self.columns[entries], self.values[entries]

    @property
    def lengths(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = self.lengths[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which has one value per stored entry, by row."""
        sums = np.zeros(len(self), entry_values.dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        sums[nonempty_rows] = np.add.reduceat(entry_values, self.offsets[nonempty_rows])
        return sums

    def lists(self, entry_values: np.ndarray | pa.Array) -> pa.ListArray:
        """Group ``entry_values``, which has one value per stored entry, into one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), entry_values)

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert term frequencies to L2-normalised TF-IDF vectors."""
        weights = self.values.astype(idf.dtype) * idf.take(self.columns)
        weights /= np.repeat(np.sqrt(self.row_sums(weights * weights)), self.lengths)
        return SparseRows(self.offsets, self.columns, weights)
