"""Ragged arrays (variable-length rows in one flat array) and their conversion to and from Arrow."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """Ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, dtype: type = np.int64) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(self.n_rows, dtype=dtype), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at the given positions."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce an array aligned with ``self.values`` row by row. Empty rows reduce to 0."""
        non_empty = self.lengths > 0
        reduced = np.zeros(self.n_rows, values.dtype)
        reduced[non_empty] = ufunc.reduceat(values, self.bounds[:-1][non_empty])
        return reduced

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.array(self.bounds, pa.int32()).buffers()[1],
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), self.n_rows, buffers)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Build a ragged array with the row ``range(start, start + length)`` for each input pair."""
    bounds = lengths_to_bounds(lengths)
    return Ragged(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths), bounds
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which every column is constant."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def list_bounds(lists: pa.Array) -> np.ndarray:
    """Return the row offsets of an Arrow list array, treating null lists as empty."""
    return lengths_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy())


def from_lists(lists: pa.Array) -> Ragged:
    return Ragged(lists.flatten().to_numpy(), list_bounds(lists))


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of a string or binary array. Values must be non-null."""
    if not len(texts):
        return Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each string. Strings must be non-null, valid UTF-8."""
    utf32 = utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"), lengths_to_bounds(pc.utf8_length(texts).to_numpy())
    )
