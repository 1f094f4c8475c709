"""Vectorized 64-bit hashing of words and word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.kernels.ragged import Ragged, ranges, run_starts, utf8_bytes

# 2**64 divided by the golden ratio: an odd multiplier that spreads small numbers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Byte lookup table: true for everything except ASCII whitespace.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    chunks = ranges(0, (ends - starts + 7) // 8)
    range_ids = chunks.owners()
    positions = starts[range_ids] + 8 * chunks.values
    n_remaining = (ends[range_ids] - positions).astype(np.uint64)
    chunk_data = uint64_windows(data)[positions] << (
        64 - 8 * np.minimum(n_remaining, 8)
    )
    return np.add.reduceat(
        mix(chunk_data + n_remaining * GOLDEN_GAMMA), chunks.bounds[:-1]
    )


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Ragged:
    """Hash the words of each text. A word is a maximal run of bytes flagged in ``word_bytes``."""
    data, bounds = utf8_bytes(texts)
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Ragged(_hash_ranges(data, starts, ends), np.searchsorted(starts, bounds))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each full sliding window of ``length`` consecutive hashes."""
    n_windows = max(len(hashes) - length + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix(combined)


def shingle_hashes(texts: pa.Array, n_words: int) -> Ragged:
    """Hash each shingle of ``n_words`` words, after ASCII lowercasing.

    A text with fewer words forms a single shingle. A text with no words has no shingles.
    """
    words = word_hashes(pc.ascii_lower(texts))
    starts = words.bounds[:-1] + np.arange(words.n_rows) * (n_words - 1)
    padded = np.zeros(len(words.values) + words.n_rows * (n_words - 1), np.uint64)
    padded[ranges(starts, words.lengths).values] = words.values
    positions = ranges(
        starts, np.maximum(words.lengths - n_words + 1, words.lengths > 0)
    )
    return Ragged(sequence_hashes(padded, n_words)[positions.values], positions.bounds)


def shingle_sets(texts: pa.Array, n_words: int) -> Ragged:
    """Return the distinct shingle hashes of each text as signed integers in ascending order."""
    hashes, bounds = shingle_hashes(texts, n_words)
    shingles = Ragged(hashes.view(np.int64), bounds)
    for row in shingles.rows():
        row.sort()
    return shingles.keep(run_starts(shingles.values, shingles.owners()))
