"""Word-level edit distance search, using pigeonhole filtering and Myers' algorithm."""

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.kernels.hashing import mix, sequence_hashes, word_hashes
from starcast.llm.kernels.ragged import (
    Ragged,
    lengths_to_bounds,
    ranges,
    run_bounds,
    run_starts,
)

# Byte lookup table: true for ASCII letters and digits, and for bytes of non-ASCII characters.
_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

# Slots per piece in the Bloom filter that rejects most positions before the binary search.
_FLAGS_PER_PIECE = 32

# Slots per item word in the Bloom filter that rejects most spurious hits before verification.
_FLAGS_PER_WORD = 4

# Chunk size for expanding hits or their surrounding words. Does not affect results.
_AT_ONCE = 2**16


def hash_normalized_words(texts: pa.Array) -> Ragged:
    """Lowercase each text, tokenize it into alphanumeric words and hash them.

    In scripts written without spaces, each character is treated as a word.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return word_hashes(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 "), _WORD_BYTES
    )


class PieceIndex(NamedTuple):
    """Search index of items, their maximum edit distances and their pieces, sorted by hash."""

    item_words: np.ndarray
    item_bounds: np.ndarray
    budgets: np.ndarray
    piece_hashes: np.ndarray
    piece_items: np.ndarray
    piece_offsets: np.ndarray
    piece_lengths: np.ndarray
    piece_filter: np.ndarray
    word_filter: np.ndarray

    @property
    def items(self) -> Ragged:
        return Ragged(self.item_words, self.item_bounds)


def index_pieces(items: Ragged, max_edits: np.ndarray) -> PieceIndex:
    """Index each item as ``max_edits + 1`` pieces, so that every match contains an unedited piece.

    An item whose ``max_edits`` is -1 has no pieces and never matches.
    """
    piece_numbers = ranges(0, max_edits + 1)
    item_ids = piece_numbers.owners()
    n_words = items.lengths[item_ids]
    n_pieces = max_edits[item_ids] + 1
    offsets = piece_numbers.values * n_words // n_pieces
    lengths = (piece_numbers.values + 1) * n_words // n_pieces - offsets
    starts = items.bounds[item_ids] + offsets
    hashes = np.zeros(len(item_ids), np.uint64)
    for length in np.unique(lengths):
        hashes[lengths == length] = sequence_hashes(items.values, length)[
            starts[lengths == length]
        ]
    order = hashes.argsort()
    pieces = hashes[order], item_ids[order], offsets[order], np.unique(lengths)
    word_filter = _build_hash_filter(
        _word_keys(items.owners(), items.values), _FLAGS_PER_WORD
    )
    return PieceIndex(
        *items,
        max_edits,
        *pieces,
        _build_hash_filter(hashes, _FLAGS_PER_PIECE),
        word_filter
    )


def _word_keys(item_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(words + item_ids.astype(np.uint64))


def _build_hash_filter(hashes: np.ndarray, slots_per_hash: int) -> np.ndarray:
    bloom_filter = np.zeros(2 ** (slots_per_hash * len(hashes)).bit_length(), bool)
    bloom_filter[_filter_slots(bloom_filter, hashes)] = True
    return bloom_filter


def _filter_slots(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(bloom_filter) - 1)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    return bloom_filter[_filter_slots(bloom_filter, hashes)]


def _chunk_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Return slices whose sizes sum to at most ``_AT_ONCE``, not counting their last element."""
    return starmap(
        slice, pairwise(run_bounds(lengths_to_bounds(sizes)[:-1] // _AT_ONCE))
    )


def _find_piece_hits(
    index: PieceIndex, words: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word positions and piece indices of exact piece matches.

    Output is chunked because a phrase shared by many items produces a hit for each of them.
    """
    hits_by_length = [np.zeros((3, 0), np.int64)]
    for length in index.piece_lengths:
        hashes = sequence_hashes(words, length)
        positions = np.flatnonzero(_might_contain(index.piece_filter, hashes))
        first_piece = np.searchsorted(index.piece_hashes, hashes[positions])
        n_matches = (
            np.searchsorted(index.piece_hashes, hashes[positions], "right")
            - first_piece
        )
        hits_by_length.append(
            np.stack([positions, first_piece, n_matches])[:, n_matches > 0]
        )
    hits = np.hstack(hits_by_length)
    positions, first_piece, n_matches = hits[:, hits[0].argsort()]
    for chunk in _chunk_by_size(n_matches):
        yield np.repeat(positions[chunk], n_matches[chunk]), ranges(
            first_piece[chunk], n_matches[chunk]
        ).values


def _merge_hit_spans(
    index: PieceIndex, texts: Ragged, positions: np.ndarray, piece_ids: np.ndarray
) -> np.ndarray:
    """Merge hits into disjoint candidate spans, as ``(text, item, start, end)`` rows."""
    row_ids = texts.owner_of(positions)
    item_ids = index.piece_items[piece_ids]
    aligned_starts = positions - index.piece_offsets[piece_ids]
    order = np.lexsort((aligned_starts, item_ids, row_ids))
    row_ids = row_ids[order]
    item_ids = item_ids[order]
    aligned_starts = aligned_starts[order]
    max_edits = index.budgets[item_ids]
    n_words = index.item_bounds[item_ids + 1] - index.item_bounds[item_ids]
    starts = np.maximum(aligned_starts - max_edits, texts.bounds[row_ids])
    ends = np.minimum(aligned_starts + n_words + max_edits, texts.bounds[row_ids + 1])
    is_start = run_starts(row_ids, item_ids)
    is_start[1:] |= starts[1:] > ends[:-1]
    is_end = np.roll(is_start, -1)
    return np.stack(
        [row_ids[is_start], item_ids[is_start], starts[is_start], ends[is_end]], axis=1
    )


def _find_candidate_spans(index: PieceIndex, texts: Ragged) -> Iterator[list[int]]:
    """Yield spans that may contain enough of their item's words to match within its edit limit."""
    for hits in _find_piece_hits(index, texts.values):
        spans = _merge_hit_spans(index, texts, *hits)
        _, item_ids, starts, ends = spans.T
        min_shared = (
            index.item_bounds[item_ids + 1]
            - index.item_bounds[item_ids]
            - index.budgets[item_ids]
        )
        for chunk in _chunk_by_size(ends - starts):
            positions = ranges(starts[chunk], ends[chunk] - starts[chunk])
            keys = _word_keys(
                np.repeat(item_ids[chunk], positions.lengths),
                texts.values[positions.values],
            )
            n_shared = positions.reduce(
                np.add, _might_contain(index.word_filter, keys).astype(np.int64)
            )
            yield from spans[chunk][n_shared >= min_shared[chunk]].tolist()


def closest_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of a pattern within a text.

    Uses Myers' bit-parallel algorithm, which encodes each column of the distance matrix as two bit
    vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def find_items(index: PieceIndex, texts: Ragged) -> Iterator[tuple[int, ...]]:
    """Find the first best match of each item in each text, within the item's maximum edit distance.

    Returns ``(text, item, distance, start, end)`` tuples.
    """
    best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
    for row_id, item_id, start, end in _find_candidate_spans(index, texts):
        pattern = index.items.row(item_id).tolist()
        words = texts.values[start:end].tolist()
        distance, end_in_span = closest_end(pattern, words)
        end_in_text = start + end_in_span - texts.bounds[row_id]
        best_distance, _, best_end = best_matches.get(
            (row_id, item_id), (index.budgets[item_id] + 1, 0, 0)
        )
        if (distance, end_in_text) < (best_distance, best_end):
            _, length = closest_end(pattern[::-1], words[:end_in_span][::-1])
            best_matches[row_id, item_id] = distance, end_in_text - length, end_in_text
    return (pair + match for pair, match in best_matches.items())
