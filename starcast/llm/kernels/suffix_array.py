"""Two-stage suffix array construction and duplicate substring detection."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.kernels.ragged import Ragged, lengths_to_bounds, run_bounds

_COMPARE_BATCH_SIZE = 4096


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a zero-padded ``[position, byte]`` view of each suffix's first ``depth`` bytes."""
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which are lexicographically smaller than the next one."""
    runs = run_bounds(data)
    symbols = data[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(runs))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes are sorted directly. They fill the tail of the bucket for their first byte.
    L-type suffixes are placed by induced sorting: each is larger than its successor, so an
    ascending scan reaches the successor first and can insert the suffix at the head of its bucket.
    """
    suffixes = np.empty(len(data), np.int64)
    if not len(data):
        return suffixes
    s_mask = _is_s_type(data)
    s_suffixes = np.flatnonzero(s_mask)
    s_suffixes = s_suffixes[
        _prefixes(data, depth)[s_suffixes]
        .view(f"S{depth}")
        .ravel()
        .argsort(kind="stable")
    ]
    buckets = lengths_to_bounds(np.bincount(data, minlength=256))
    cum_l_counts = buckets[1:] - np.cumsum(np.bincount(data[s_suffixes], minlength=256))
    suffixes[np.arange(len(s_suffixes)) + cum_l_counts[data[s_suffixes]]] = s_suffixes
    _induce_sort(data, s_mask, buckets, suffixes)
    return suffixes


def _induce_sort(
    data: np.ndarray, s_mask: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    heads = buckets[:-1].copy()
    follows_l_type = np.append(False, ~s_mask)

    def place_predecessors(positions: np.ndarray) -> None:
        l_suffixes = positions[follows_l_type[positions]] - 1
        l_suffixes = l_suffixes[data[l_suffixes].argsort(kind="stable")]
        counts = np.bincount(data[l_suffixes], minlength=256)
        heads[:] += counts
        suffixes[
            np.arange(len(l_suffixes)) + np.repeat(heads - counts.cumsum(), counts)
        ] = l_suffixes

    place_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(buckets)):
        cursor = buckets[byte]
        while cursor < heads[byte]:
            pending = suffixes[cursor : heads[byte]]
            cursor = heads[byte]
            place_predecessors(pending)
        place_predecessors(suffixes[cursor : buckets[byte + 1]])


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    prefixes = _prefixes(data, depth + 1)
    lcp = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _COMPARE_BATCH_SIZE):
        batch = prefixes[suffixes[start - 1 : start + _COMPARE_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _COMPARE_BATCH_SIZE] = mismatches.argmax(axis=1)
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(suffixes[1:], suffixes[:-1]))
    return lcp


def find_duplicate_windows(
    passages: Ragged, doc_ids: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find windows of ``width`` bytes that duplicate an earlier window in ``passages``.

    ``doc_ids`` and ``starts`` give each passage's document and offset. Windows never cross passage
    boundaries. Returns the document id and the start and end byte offsets of each run of
    consecutive duplicate windows.
    """
    passage_ids = passages.owners()
    data = passages.values
    is_window = np.arange(len(data)) + width <= passages.bounds[1:][passage_ids]
    suffixes = suffix_array(data, width)
    windows = suffixes[is_window[suffixes]]
    group_bounds = np.append(
        np.flatnonzero(compute_lcp_array(data, windows, width) < width), len(windows)
    )
    passage_ranks = np.lexsort((starts, doc_ids)).argsort()
    sort_keys = passage_ranks[passage_ids[windows]] * len(data) + windows
    min_keys = np.repeat(
        np.minimum.reduceat(sort_keys, group_bounds[:-1]), np.diff(group_bounds)
    )
    duplicates = np.sort(windows[sort_keys > min_keys])
    runs = run_bounds(duplicates - np.arange(len(duplicates)), passage_ids[duplicates])
    run_offsets = duplicates[runs[:-1]]
    run_passages = passage_ids[duplicates[runs[:-1]]]
    span_starts = starts[run_passages] + run_offsets - passages.bounds[run_passages]
    return doc_ids[run_passages], span_starts, span_starts + np.diff(runs) + width - 1
