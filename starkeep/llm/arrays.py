"""Ragged arrays backed by flat numpy arrays, and vectorized hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive entries that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Ragged:
    """A ragged array: row i is `values[offsets[i]:offsets[i + 1]]`. The rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(cls, lengths: np.ndarray, starts: np.ndarray | int = 0) -> "Ragged":
        """Build rows of consecutive integers with the given lengths, beginning at `starts`."""
        offsets = lengths_to_offsets(lengths)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    @classmethod
    def from_strings(cls, strings: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array, which must have no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from Arrow lists of numbers. A null list becomes an empty row."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return Ragged.counting(self.lengths()).values

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def sums(self) -> np.ndarray:
        is_nonempty = self.lengths() > 0
        totals = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        sums = np.zeros(len(self), totals.dtype)
        sums[is_nonempty] = totals
        return sums

    def padded(
        self, fill_value: int, before: int = 0, after: np.ndarray | int = 0
    ) -> "Ragged":
        """Pad each row with `before` leading and `after` trailing copies of `fill_value`."""
        indices = np.r_[
            np.repeat(self.offsets[:-1], before), np.repeat(self.offsets[1:], after)
        ]
        offsets = lengths_to_offsets(self.lengths() + before + after)
        return Ragged(np.insert(self.values, indices, fill_value), offsets)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binaries(self) -> pa.BinaryArray:
        """Return an Arrow binary array with the raw in-memory bytes of each row."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )
