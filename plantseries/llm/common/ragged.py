"""Ragged arrays: variable-length rows stored as a flat NumPy array plus row offsets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# LEB128 continuation bit.
_MORE = 128


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: DTypeLike) -> "Ragged":
        """View a binary or string column as rows of packed ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.ListArray) -> "Ragged":
        """Build a ragged array from a numeric list column. Nulls become empty rows."""
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def of_varints(cls, column: pa.Array) -> "Ragged":
        """Decode a column encoded by :meth:`to_varints`. Nulls become empty rows."""
        encoded = cls.of_binary(column, np.uint8)
        ends = np.flatnonzero(encoded.values < _MORE)
        values = encoded.values[ends].astype(np.int64)
        pending = np.flatnonzero(encoded.values[ends - 1] >= _MORE)
        for lookback in count(1):
            if not len(pending):
                return cls(values, np.searchsorted(ends, encoded.offsets))
            values[pending] = (
                values[pending] * _MORE
                + encoded.values[ends[pending] - lookback] % _MORE
            )
            pending = pending[encoded.values[ends[pending] - lookback - 1] >= _MORE]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def to_binary(self) -> pa.Array:
        """Return a binary column containing the packed values of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_varints(self) -> pa.Array:
        """Encode rows of non-negative integers as a LEB128 binary column. Values below 128 take one byte."""
        multibyte = np.flatnonzero(self.values >= _MORE)
        shifted = self.values[multibyte, None] >> np.arange(
            0, int(self.values.max(initial=0)).bit_length(), 7
        )
        leading = shifted[shifted >= _MORE]
        positions = np.repeat(multibyte, (shifted >= _MORE).sum(axis=1))
        last_bytes = self.values.astype(np.uint8)
        last_bytes[multibyte] = shifted[(shifted > 0) & (shifted < _MORE)]
        data = np.insert(last_bytes, positions, leading.astype(np.uint8) | _MORE)
        return Ragged(
            data, self.offsets + np.searchsorted(positions, self.offsets)
        ).to_binary()

    def to_lists(self) -> pa.ListArray:
        """Convert to a numeric list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of unsigned 64-bit hashes, several times faster than NumPy's.

    The low bits of each hash are replaced with its index, so a plain sort does nearly all of the work.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= index_mask
    order = sort_keys.view(np.int64)
    presorted = hashes[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def find_key_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)
