"""Ragged arrays stored as flat NumPy values and offsets, for vectorized processing of text batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets span 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]]) -> "Ragged":
        """Create a ragged array from Python lists of 32-bit integers."""
        offsets = lengths_to_offsets([len(row) for row in rows])
        return cls(
            np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of an Arrow string or binary array, which must not contain nulls."""
        if not len(strings):
            return cls(np.empty(0, np.uint8), lengths_to_offsets([]))
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> "Ragged":
        """Create rows of consecutive integers with the given ``starts`` and ``lengths``."""
        offsets = lengths_to_offsets(lengths)
        values = np.repeat(starts - offsets[:-1], lengths)
        values += np.arange(len(values))
        return cls(values, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each item of ``per_row`` by its row's length, so that the result aligns with ``values``."""
        return np.repeat(per_row, self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        selected = pa.LargeListArray.from_arrays(self.offsets, self.values).take(
            indices
        )
        return Ragged(selected.values.to_numpy(), selected.offsets.to_numpy())

    def joined(self, groups: "Ragged") -> "Ragged":
        """For each group of row indices, concatenate those rows into one."""
        selected = self.take(groups.values)
        return Ragged(selected.values, selected.offsets[groups.offsets])

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Return a new ragged array with the rows of ``other`` appended."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def sums(self) -> np.ndarray:
        """Sum each row independently, so that other rows cannot affect its result."""
        totals = np.zeros(
            len(self),
            {"f": np.float64, "u": np.uint64}.get(self.values.dtype.kind, np.int64),
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def sorted_rows(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        ordered = self.with_values(self.values.copy())
        for row in np.flatnonzero(self.lengths > 1):
            ordered[row].sort()
        return ordered

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        ordered = self.sorted_rows()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_run_start[self.offsets] = True
        return ordered.where(is_run_start[:-1])

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )

    def to_strings(self) -> pa.StringArray:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        return self.to_binary().view(pa.string())
