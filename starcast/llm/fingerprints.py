"""Compact document fingerprints and similarity estimation using one-permutation MinHash."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    conv,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    shiftright,
    transform,
    when,
    zip_with,
)

from starcast.llm.corpus import sanitize_text
from starcast.llm.kernels.batches import slice_array
from starcast.llm.kernels.hashing import GOLDEN_GAMMA, mix, shingle_hashes
from starcast.llm.kernels.ragged import Ragged

_EMPTY_BIN = np.iinfo(np.uint64).max

# Fingerprints are compared in chunks of this many bits.
_PIECE_BITS = 32


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``n_bins * bits`` bits over shingles of ``n_words``."""

    n_bins: int = 256
    bits: int = 4
    n_words: int = 5

    def __post_init__(self) -> None:
        n_bits = self.n_bins * self.bits
        if self.bits not in (1, 2, 4, 8) or n_bits < 1 or n_bits % _PIECE_BITS:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and n_bins * bits a multiple of 32"
            )

    def fingerprint(self, column: str = "text") -> Column:
        """Compute the binary fingerprint of a text column. The result depends only on the text.

        Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than
        ``n_words`` words forms one shingle. Null texts and texts without words produce all zeros.
        """
        n_bins = self.n_bins
        bits = self.bits
        n_words = self.n_words

        @arrow_udf("binary")
        def minhash(texts: pa.Array) -> pa.Array:
            probe_ranks = _compute_probe_ranks(n_bins)
            fingerprints = [
                _pack_sketches(
                    _compute_minhash_sketches(chunk, n_words, probe_ranks), bits
                )
                for chunk in slice_array(texts)
            ]
            return pa.chunked_array(fingerprints, pa.binary()).combine_chunks()

        return minhash(sanitize_text(column))

    def likeness(self, left: str, right: str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprint columns.

        The estimate is corrected for random bin collisions, which have probability ``2**-bits``.
        Two texts without words have similarity 1. Returns null if either fingerprint is null.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, _PIECE_BITS, self.bits))

        def to_chunks(column: str) -> Column:
            hex_chunks = regexp_extract_all(
                F.hex(column), lit(f".{{{_PIECE_BITS // 4}}}"), 0
            )
            return transform(
                hex_chunks, lambda chunk: conv(chunk, 16, 10).cast("bigint")
            )

        def add_mismatched_bins(acc: Column, xor_chunk: Column) -> Column:
            mismatch_bits = xor_chunk
            for shift in range(1, self.bits):
                mismatch_bits = mismatch_bits.bitwiseOR(shiftright(xor_chunk, shift))
            return acc + bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        xor_chunks = zip_with(
            to_chunks(left), to_chunks(right), lambda a, b: a.bitwiseXOR(b)
        )
        n_mismatches = aggregate(xor_chunks, lit(0), add_mismatched_bins)
        similarity = 1 - n_mismatches / (self.n_bins * (1 - 2.0**-self.bits))
        return when(isnotnull(left) & isnotnull(right), greatest(similarity, lit(0.0)))


def _compute_probe_ranks(n_bins: int) -> np.ndarray:
    """Return a ``[bin, source_bin]`` matrix of each source bin's rank in the bin's probe sequence.

    With independent uniform probes, the order of first visits is a random permutation of the bins.
    """
    hashes = mix(np.arange(1, n_bins**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    return (
        hashes.reshape(n_bins, n_bins)
        .argsort(axis=1)
        .astype(np.min_scalar_type(n_bins - 1))
    )


def _compute_minhash_sketches(
    texts: pa.Array, n_words: int, probe_ranks: np.ndarray
) -> np.ndarray:
    """Return a ``[text, bin]`` matrix of the minimum hash per bin, after optimal densification."""
    shingles = shingle_hashes(texts, n_words)
    n_bins = len(probe_ranks)
    bins = ((shingles.values >> 32) * n_bins >> 32).astype(np.int64)
    min_hashes = np.full(len(texts) * n_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(min_hashes, shingles.owners() * n_bins + bins, shingles.values)
    sketches = min_hashes.reshape(len(texts), n_bins)
    sketches[shingles.lengths == 0] = 0
    is_empty = sketches == _EMPTY_BIN
    source_bins = np.zeros(sketches.shape, np.int64)
    for row in np.flatnonzero(is_empty.any(axis=1)):
        empty_bins = is_empty[row].nonzero()[0]
        filled_bins = (~is_empty[row]).nonzero()[0]
        source_bins[row, empty_bins] = filled_bins[
            probe_ranks.take(empty_bins, axis=0)
            .take(filled_bins, axis=1)
            .argmin(axis=1)
        ]
    # Rehash with a per-bin salt so bins filled from the same source collide independently.
    salts = np.arange(n_bins, dtype=np.uint64) * GOLDEN_GAMMA
    return np.where(
        is_empty,
        mix(np.take_along_axis(sketches, source_bins, axis=1) + salts),
        sketches,
    )


def _pack_sketches(sketches: np.ndarray, bits: int) -> pa.Array:
    low_bits = (sketches & (2**bits - 1)).astype(np.uint8).reshape(-1, 8 // bits)
    packed = low_bits @ (1 << np.arange(0, 8, bits)).astype(np.uint8)
    n_bytes = sketches.shape[1] * bits // 8
    return Ragged(packed, np.arange(len(sketches) + 1) * n_bytes).to_binary()
