"""Sparse counts of hashed character and word n-grams, used as features by both text classifiers."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.kernels.hashing import word_hashes
from starcast.llm.kernels.ragged import Ragged, code_points, run_bounds, run_starts

# Parallel arrays holding each feature's row index and 32-bit hash.
Features = tuple[np.ndarray, np.ndarray]

# 2**32 divided by the golden ratio, rounded to a prime.
_MULTIPLIER = np.uint32(0x9E3779B1)

# Hashes of two special tokens, marking the end of a text and a consecutively repeated word.
_END_MARK = np.uint32(0x40000000)
_REPEAT_MARK = np.uint32(0x80000000)

# Upweight the repeat token so that the repeated word's n-grams don't dominate it.
REPEAT_WEIGHT = 8


class SparseCounts(NamedTuple):
    """Sparse matrix with one row per text, storing its distinct hash buckets and their counts."""

    buckets: Ragged
    counts: np.ndarray

    def totals(self) -> np.ndarray:
        return self.buckets.reduce(np.add, self.counts)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by ``weights[class, bucket]`` and return a ``[text, class]`` matrix."""
        products = (row.take(self.buckets.values) * self.counts for row in weights)
        return np.stack(
            [self.buckets.reduce(np.add, terms) for terms in products], axis=1
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _count_features(
    features: Sequence[Features], n_rows: int, bucket_bits: int
) -> SparseCounts:
    key_type = np.uint32 if n_rows << bucket_bits < 2**32 else np.uint64
    row_ids, hashes = map(np.concatenate, zip(*features))
    keys = row_ids.astype(key_type, copy=False) << bucket_bits | hashes >> (
        32 - bucket_bits
    )
    keys.sort()
    key_bounds = run_bounds(keys)
    distinct_keys = keys[key_bounds[:-1]].astype(np.int64)
    row_bounds = np.searchsorted(distinct_keys, np.arange(n_rows + 1) << bucket_bits)
    return SparseCounts(
        Ragged(distinct_keys & (2**bucket_bits - 1), row_bounds), np.diff(key_bounds)
    )


def _hash_character_ngrams(
    texts: pa.Array, orders: Sequence[int], within_words: bool
) -> Iterator[Features]:
    characters = code_points(texts)
    symbols = np.maximum(characters.values, ord(" "))
    row_ids = characters.owners(np.uint32)
    hashes = symbols * _MULTIPLIER
    no_word_break = np.ones(len(symbols), bool)
    for order in range(1, max(orders) + 1):
        if order in orders:
            is_valid = no_word_break & (row_ids[: len(hashes)] == row_ids[order - 1 :])
            yield row_ids[order - 1 :][is_valid], hashes[is_valid]
        hashes = ((hashes ^ (hashes >> 15))[:-1] + symbols[order:]) * _MULTIPLIER
        no_word_break = no_word_break[:-1]
        if within_words and order > 1:
            no_word_break = no_word_break & (symbols[order - 1 : -1] != ord(" "))


def count_character_ngrams(
    texts: pa.Array, orders: Sequence[int], bucket_bits: int
) -> SparseCounts:
    """Count the character n-grams of the lowercased texts."""
    ngrams = _hash_character_ngrams(pc.utf8_lower(texts), orders, within_words=False)
    return _count_features(list(ngrams), len(texts), bucket_bits)


def count_subword_features(
    texts: pa.Array, orders: Sequence[int], bucket_bits: int
) -> SparseCounts:
    """Count words and the character n-grams of each word, padded with a space on either side.

    Every text gets an end token, so no feature vector is empty. A word equal to the previous one
    adds a repeat token, which lets a model detect repetition even for out-of-vocabulary words.
    """
    words = word_hashes(texts)
    row_ids = words.owners(np.uint32)
    repeat_row_ids = row_ids[~run_starts(words.values, row_ids)].repeat(REPEAT_WEIGHT)
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, empty)
    features = [
        (row_ids, (words.values >> 32).astype(np.uint32)),
        (repeat_row_ids, np.full(len(repeat_row_ids), _REPEAT_MARK)),
        (np.arange(len(texts), dtype=np.uint32), np.full(len(texts), _END_MARK)),
        *_hash_character_ngrams(padded, orders, within_words=True),
    ]
    return _count_features(features, len(texts), bucket_bits)
