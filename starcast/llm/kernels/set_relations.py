"""Jaccard join kernels that exploit relations between sets.

Similar sets are delta-encoded as a group: one pivot set, plus each member's differences from it.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from starcast.llm.kernels.ragged import Ragged, lengths_to_bounds, ranges, run_starts

# These batch sizes bound the size of temporary arrays. They do not affect results.
_PROBE_BATCH_SIZE = 256
_TOKEN_BATCH_SIZE = 2048


class SetGroup(NamedTuple):
    """Delta-encoded sets. Member ``i`` is the symmetric difference ``pivot ^ changes.row(i)``."""

    set_ids: np.ndarray
    n_copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    change_tokens: np.ndarray
    change_bounds: np.ndarray

    @property
    def changes(self) -> Ragged:
        return Ragged(self.change_tokens, self.change_bounds)

    def signs(self) -> np.ndarray:
        """Return 1 for each change that adds a token and -1 for each that removes one."""
        return np.where(_contains(self.pivot, self.change_tokens), -1, 1)


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's minimum overlap with any match, which is also a match's minimum size."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _min_pair_overlap(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the overlap two sets need to meet the threshold, given the sum of their sizes."""
    return min_overlap(size_sums, threshold / (1 + threshold))


def _contains(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_tokens, tokens, "right") > np.searchsorted(
        sorted_tokens, tokens
    )


def build_set_group(
    set_ids: np.ndarray, n_copies: np.ndarray, sets: Sequence[np.ndarray]
) -> SetGroup:
    """Delta-encode sorted token arrays against their medoid, the set closest to all the others."""
    sizes = np.array([len(tokens) for tokens in sets])
    all_tokens = np.concatenate(sets)
    _, token_ids, token_counts = np.unique(
        all_tokens, return_inverse=True, return_counts=True
    )
    pivot_scores = np.add.reduceat(
        2 * token_counts[token_ids] - len(sets), lengths_to_bounds(sizes)[:-1]
    )
    pivot = sets[pivot_scores.argmax()]
    changes = [np.setxor1d(pivot, tokens, assume_unique=True) for tokens in sets]
    change_bounds = lengths_to_bounds(np.array([len(tokens) for tokens in changes]))
    return SetGroup(
        set_ids, n_copies, sizes, pivot, np.concatenate(changes), change_bounds
    )


def prefix_entries(
    group: SetGroup, shared_tokens: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the group's prefix index entries as ``(token, set size, earliest position)`` rows.

    ``shared_tokens`` lists the tokens that also occur in other groups, in global token order. All
    other tokens sort first and need no entry, so a set whose prefix has only those is not indexed.
    """
    entries = [np.zeros((0, 3), np.int64)]
    prefix_lengths = group.sizes - min_overlap(group.sizes, threshold) + 1
    in_pivot = _contains(group.pivot, shared_tokens)
    for changes, size, prefix_length in zip(
        group.changes.rows(), group.sizes, prefix_lengths
    ):
        member_tokens = shared_tokens[in_pivot ^ _contains(changes, shared_tokens)]
        positions = np.arange(size - len(member_tokens), prefix_length)
        tokens = member_tokens[: len(positions)]
        entries.append(
            np.stack([tokens, np.full_like(tokens, size), positions], axis=1)
        )
    all_entries = np.concatenate(entries)
    sorted_entries = all_entries[np.lexsort(all_entries.T[::-1])]
    return sorted_entries[run_starts(sorted_entries[:, 0], sorted_entries[:, 1])]


def scan_posting_lists(
    list_ids: np.ndarray, sizes: np.ndarray, positions: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate entry pairs whose token may be the first common token of two similar sets.

    Entries must be sorted by list, size and position. Those with the same list and size form a
    block. Each entry probes the preceding blocks of its list that pass the length filter. It stops
    at the first position with too few tokens left for the overlap and skips the rest of the block.
    """
    list_keys = np.cumsum(run_starts(list_ids)) << 32
    is_block_start = run_starts(list_ids, sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start) - 1
    entry_keys = block_ids << 32 | positions
    min_size_keys = list_keys | min_overlap(sizes, threshold)
    first_block = np.searchsorted((list_keys | sizes)[block_starts], min_size_keys)
    eligible_probes = np.flatnonzero(
        block_starts[first_block] < np.arange(len(list_ids))
    )
    for offset in range(0, len(eligible_probes), _PROBE_BATCH_SIZE):
        probes = eligible_probes[offset : offset + _PROBE_BATCH_SIZE]
        blocks = ranges(
            first_block[probes], block_ids[probes] - first_block[probes] + 1
        )
        probe = probes[blocks.owners()]
        start = block_starts[blocks.values]
        required_overlap = _min_pair_overlap(sizes[probe] + sizes[start], threshold)
        stop = np.searchsorted(
            entry_keys, blocks.values << 32 | sizes[start] - required_overlap, "right"
        )
        passes_position_filter = sizes[probe] - positions[probe] >= required_overlap
        candidates = ranges(
            start, (np.minimum(stop, probe) - start) * passes_position_filter
        )
        yield probe[candidates.owners()], candidates.values


def compute_overlaps(left: SetGroup, right: SetGroup) -> np.ndarray:
    """Return a matrix whose ``[i, j]`` is the intersection size of left ``i`` and right ``j``.

    Only the two pivots are intersected in full. The left pivot's overlaps are derived from that
    result, and each member's from the pivot's, by counting only the tokens that differ.
    """
    left_signs = left.signs()
    right_signs = right.signs()
    pivot_overlap = _contains(left.pivot, right.pivot).sum()
    right_deltas = right_signs * _contains(left.pivot, right.change_tokens)
    left_pivot_overlaps = pivot_overlap + right.changes.reduce(np.add, right_deltas)
    left_deltas = left_signs * _contains(right.pivot, left.change_tokens)
    overlaps = left_pivot_overlaps + left.changes.reduce(np.add, left_deltas)[:, None]
    common_changes = np.intersect1d(left.change_tokens, right.change_tokens)
    for offset in range(0, len(common_changes), _TOKEN_BATCH_SIZE):
        tokens = common_changes[offset : offset + _TOKEN_BATCH_SIZE]
        corrections = (
            _build_sign_matrix(left, left_signs, tokens)
            @ _build_sign_matrix(right, right_signs, tokens).T
        )
        overlaps += corrections.astype(np.int64)
    return overlaps


def _build_sign_matrix(
    group: SetGroup, signs: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Build a ``[member, token]`` matrix of change signs, with 0 for unchanged tokens."""
    mask = _contains(tokens, group.change_tokens)
    matrix = np.zeros((len(group.sizes), len(tokens)), np.float32)
    columns = np.searchsorted(tokens, group.change_tokens[mask])
    matrix[group.changes.owners()[mask], columns] = signs[mask]
    return matrix


def summarize_links(
    left: SetGroup, right: SetGroup | None, threshold: Fraction
) -> np.ndarray:
    """Aggregate the links between two groups, or within one, without emitting individual pairs.

    Returns one row per linked set: its id, the number of documents it links to, and the minimum
    set id reachable through these links.
    """
    other = left if right is None else right
    adjacency = compute_overlaps(left, other) >= _min_pair_overlap(
        left.sizes[:, None] + other.sizes, threshold
    )
    left_roots, right_roots = _propagate_min_labels(
        adjacency, left.set_ids, other.set_ids
    )
    if right is None:
        columns = [
            [left.set_ids, adjacency @ left.n_copies - left.n_copies, left_roots]
        ]
    else:
        columns = [
            [left.set_ids, adjacency @ right.n_copies, left_roots],
            [right.set_ids, left.n_copies @ adjacency, right_roots],
        ]
    summary = np.hstack(columns).T
    return summary[summary[:, 1] > 0]


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        new_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(new_left, left):
            return left, right
        left = new_left
