"""Content-defined chunking into overlapping passages, so that identical windows share a key."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from starcast.llm.kernels.hashing import GOLDEN_GAMMA, uint64_windows
from starcast.llm.kernels.ragged import Ragged, run_bounds, run_starts

# Text with a short repeat period never changes anchor, so split it after about this many windows.
_MAX_WINDOWS = 1024

_LOW_32_MASK = np.uint64(2**32 - 1)


class Passages(NamedTuple):
    """Each passage's text index, byte range and anchor, and whether the anchor recurs within it."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 29)) * GOLDEN_GAMMA


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _gram_hashes(data: np.ndarray, n_bytes: int) -> np.ndarray:
    width = min(n_bytes, 8)
    hashes = _mix_bits(
        uint64_windows(data)[: max(len(data) - width + 1, 0)] << (64 - 8 * width)
    )
    return _mix_bits(
        _widen_windows(
            hashes, width, n_bytes, lambda left, right: _mix_bits(left) + right
        )
    )


def split_passages(texts: Ragged, width: int, anchor_bytes: int) -> Passages:
    """Group consecutive sliding windows of ``width`` bytes that share an anchor into passages.

    A window's anchor is its minimizer: the minimum hash over its ``anchor_bytes``-byte substrings.
    Identical windows have the same anchor regardless of position, and adjacent windows usually do.
    """
    hashes = _gram_hashes(texts.values, anchor_bytes)
    sort_keys = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_windows(sort_keys, 1, width - anchor_bytes + 1, np.minimum)
    window_ends = np.maximum(texts.bounds[1:] - width + 1, texts.bounds[:-1])
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[: len(minimizers)] = run_starts(minimizers)
    is_boundary[texts.bounds] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = boundaries[:-1] < window_ends[texts.owner_of(boundaries[:-1])]
    flat_starts = boundaries[:-1][in_bounds]
    n_windows = np.diff(boundaries)[in_bounds]
    row_ids = texts.owner_of(flat_starts)
    starts = flat_starts - texts.bounds[row_ids]
    anchors = hashes[minimizers[flat_starts] & _LOW_32_MASK]
    passage_bounds = run_bounds(row_ids, anchors, starts // _MAX_WINDOWS)
    first_runs = passage_bounds[:-1]
    lengths = np.add.reduceat(n_windows, first_runs) + width - 1
    anchor_recurs = np.diff(passage_bounds) > 1
    return Passages(
        row_ids[first_runs],
        starts[first_runs],
        lengths,
        anchors[first_runs].view(np.int64),
        anchor_recurs,
    )
