"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA".
Arcs are labelled with tokens. Labels 0 to 255 are single bytes, and label ``256 + r`` is the
result of merge ``r``. Every byte string corresponds to exactly one path, which is its encoding.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starcast.llm.kernels.ragged import Ragged, lengths_to_bounds

N_BYTES = 256

_START_STATE = 0
_NONE = -1


class Automaton(NamedTuple):
    """DFA transition tables, plus a trie for finding the labels that match at a text position.

    All arcs with the same label lead to the same state, ``targets[label]``. A state has arcs for
    nearly all labels, so only missing arcs are stored: ``gaps`` holds the sorted starts and ends of
    the intervals of ``state * n_labels + columns[label]`` that have no arc.
    """

    targets: np.ndarray
    columns: np.ndarray
    gaps: np.ndarray
    label_lengths: np.ndarray
    shorter_labels: np.ndarray
    node_labels: np.ndarray
    node_bytes: np.ndarray
    node_bounds: np.ndarray
    children: np.ndarray

    def has_arc(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        cells = states.astype(np.int64) * len(self.targets) + self.columns[labels]
        return (
            np.searchsorted(self.gaps, cells.astype(self.gaps.dtype), "right") % 2 == 0
        )


def decode_labels(merges: Sequence[tuple[int, int]]) -> list[bytes]:
    """Return the token bytes for every label."""
    tokens = [bytes([byte]) for byte in range(N_BYTES)]
    for left, right in merges:
        tokens.append(tokens[left] + tokens[right])
    return tokens


def compile_merges(merges: Sequence[tuple[int, int]]) -> Automaton:
    """Build the DFA by applying each merge in order to a single state that accepts all bytes.

    Merge ``(u, v)`` adds an arc ``uv`` parallel to every path ``u, v``. It then redirects the ``u``
    arcs to a copy of their target that has no ``v`` arc, so the unmerged pair is rejected.
    Without ``v``, the copy also never gets the arcs that later merges derive from ``v``.
    """
    columns, n_columns = _lay_out_columns(merges)
    state_gaps: list[tuple[int, ...]] = [()]
    targets = [_START_STATE] * N_BYTES
    reachable = [True] * N_BYTES
    for label, (left, right) in enumerate(merges, N_BYTES):
        left_gaps = state_gaps[targets[left]]
        column = columns[right]
        reachable.append(
            reachable[left]
            and reachable[right]
            and bisect_right(left_gaps, column) % 2 == 0
        )
        targets.append(targets[right])
        targets[left] = len(state_gaps)
        state_gaps.append(
            _insert_interval(left_gaps, column, column + n_columns[right])
        )
        n_columns[left] -= n_columns[label]
    states, state_ids = np.unique([_START_STATE, *targets], return_inverse=True)
    n_cells = len(states) * len(targets)
    rows = [
        np.array(state_gaps[state], np.min_scalar_type(n_cells)) for state in states
    ]
    gaps = np.concatenate(
        [row + state_id * len(targets) for state_id, row in enumerate(rows)]
    )
    trie = _build_trie(decode_labels(merges), reachable)
    return Automaton(
        state_ids[1:].astype(np.int32), np.array(columns, np.int32), gaps, *trie
    )


def _lay_out_columns(merges: Sequence[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Return each label's column index and its column count, including all right extensions.

    Extensions follow their label in reverse merge order, so those created after any given merge
    occupy a contiguous range.
    """
    n_columns = [1] * (N_BYTES + len(merges))
    for label in reversed(range(N_BYTES, len(n_columns))):
        n_columns[merges[label - N_BYTES][0]] += n_columns[label]
    ends = np.cumsum(n_columns[:N_BYTES]).tolist()
    columns = [end - width for end, width in zip(ends, n_columns)]
    for label, (left, _) in enumerate(merges, N_BYTES):
        ends.append(ends[left])
        ends[left] -= n_columns[label]
        columns.append(ends[left])
    return columns, n_columns


def _insert_interval(bounds: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
    """Merge an interval into the sorted starts and ends of disjoint intervals."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    new_start = () if lo % 2 else (start,)
    new_end = () if hi % 2 else (end,)
    return bounds[:lo] + new_start + new_end + bounds[hi:]


def _build_trie(
    tokens: Sequence[bytes], reachable: Sequence[bool]
) -> tuple[np.ndarray, ...]:
    """Build the trie tables for the reachable tokens.

    A node's children are stored in a slice indexed from its smallest child byte. Its label is the
    longest token on the path from the root.
    """
    labels = {token: label for label, token in enumerate(tokens) if reachable[label]}
    prefixes = sorted(
        {token[:end] for token in labels for end in range(len(token) + 1)}
    )
    nodes = {prefix: node for node, prefix in enumerate(prefixes)}
    parents = np.array([nodes[prefix[:-1]] for prefix in prefixes[1:]])
    last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
    node_labels = [_NONE]
    for prefix, parent in zip(prefixes[1:], parents.tolist()):
        node_labels.append(labels.get(prefix, node_labels[parent]))
    byte_starts = np.full(len(nodes), N_BYTES)
    byte_ends = np.zeros(len(nodes), np.int64)
    np.minimum.at(byte_starts, parents, last_bytes)
    np.maximum.at(byte_ends, parents, last_bytes + 1)
    bounds = lengths_to_bounds(np.maximum(byte_ends - byte_starts, 0))
    children = np.full(bounds[-1], _NONE)
    children[bounds[parents] + last_bytes - byte_starts[parents]] = np.arange(
        1, len(nodes)
    )
    lengths = [len(token) for token in tokens]
    shorter_labels = [node_labels[nodes.get(token[:-1], 0)] for token in tokens]
    tables = lengths, shorter_labels, node_labels, byte_starts, bounds, children
    return tuple(np.array(table, np.int32) for table in tables)


def _find_longest_matches(automaton: Automaton, words: Ragged) -> np.ndarray:
    """Return the label of the longest token that matches at each position within its word."""
    longest = np.empty(len(words.values), np.int32)
    starts = cursors = np.arange(len(words.values))
    ends = np.repeat(words.bounds[1:], words.lengths)
    nodes = np.zeros(len(starts), np.int32)
    while len(starts):
        slot_starts = automaton.node_bounds[nodes]
        slot_ends = automaton.node_bounds[nodes + 1]
        slots = (
            slot_starts
            + words.values.take(cursors, mode="clip")
            - automaton.node_bytes[nodes]
        )
        nodes = automaton.children.take(slots, mode="clip")
        has_child = (slots >= slot_starts) & (slots < slot_ends) & (nodes != _NONE)
        active = np.flatnonzero(has_child & (cursors < ends))
        starts = starts[active]
        cursors = cursors[active] + 1
        ends = ends[active]
        nodes = nodes[active]
        longest[starts] = automaton.node_labels[nodes]
    return longest


def find_paths(automaton: Automaton, words: Ragged) -> Ragged:
    """Return the labels on each word's DFA path. Words must be non-empty.

    The search is vectorized across words. It greedily takes the longest label that the current
    state has an arc for, and backtracks to the next shorter label at a dead end. Only one path
    leads to each position, so no position is explored twice.
    """
    candidates = _find_longest_matches(automaton, words)
    states = np.full(len(candidates), _START_STATE, np.int32)
    backpointers = np.zeros(len(candidates), np.int64)
    on_path = np.zeros(len(candidates), bool)
    pos, ends = words.bounds[:-1], words.bounds[1:]
    while len(pos):
        labels = candidates[pos]
        exhausted = labels == _NONE
        on_path[pos] = valid = automaton.has_arc(states[pos], labels) & ~exhausted
        next_pos = np.where(
            exhausted, backpointers[pos], pos + automaton.label_lengths[labels] * valid
        )
        retry_pos = next_pos[~valid]
        candidates[retry_pos] = automaton.shorter_labels[candidates[retry_pos]]
        active = next_pos < ends
        advanced = valid & active
        states[next_pos[advanced]] = automaton.targets[labels[advanced]]
        backpointers[next_pos[advanced]] = pos[advanced]
        pos, ends = next_pos[active], ends[active]
    return Ragged(candidates, words.bounds).keep(on_path)
