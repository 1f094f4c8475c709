"""Vectorized pre-tokenization (word splitting) for byte-level BPE.

A word is an English contraction suffix; a run of letters, digits or other symbols, with an optional
leading space; or a run of whitespace, excluding its last character if non-whitespace follows.
"""

import re
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from starcast.llm.kernels.ragged import code_points, run_starts, utf8_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes, without the leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Regex engines support different Unicode versions, so characters are classified with the
    ``tokenizers`` engine, which tokenizer files are written for.
    """
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    classes = np.full(len(points), _OTHER, np.uint8)
    for plane in points.reshape(-1, 2**16):
        plane_chars = plane.tobytes().decode("utf-32-le", "ignore")
        for class_id, complement in {
            _LETTER: r"\P{L}+",
            _NUMBER: r"\P{N}+",
            _SPACE: r"\S+",
        }.items():
            class_chars = Replace(Regex(complement), "").normalize_str(plane_chars)
            classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = class_id
    return classes


def word_starts(
    texts: pa.Array, classes: np.ndarray, special_tokens: Sequence[str]
) -> np.ndarray:
    """Return a byte mask of word starts. Each special token is one word and splits the text."""
    chars, bounds = code_points(texts)
    special_spans = _find_special_tokens(texts, bounds, special_tokens)
    is_boundary = np.zeros(len(chars) + 1, bool)
    is_boundary[bounds] = is_boundary[special_spans] = True
    class_ids = classes.take(chars)
    is_start = np.append(run_starts(class_ids), True) | is_boundary
    is_last_space = (
        (class_ids[:-1] == _SPACE) & (class_ids[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[1:-1] &= ~(is_last_space & (chars[:-1] == ord(" ")))
    is_start[:-2] |= is_last_space
    _mark_contractions(chars, is_boundary, is_start)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    byte_mask = utf8_bytes(texts).values & 0xC0 != 0x80
    byte_mask[byte_mask] = is_start[:-1]
    return byte_mask


def _find_special_tokens(
    texts: pa.Array, bounds: np.ndarray, special_tokens: Sequence[str]
) -> np.ndarray:
    """Return ``(start, end)`` character offsets of special tokens, preferring the longest match."""
    joined = utf8_bytes(texts).values.tobytes().decode()
    present = sorted(
        (token for token in special_tokens if token in joined), key=len, reverse=True
    )
    spans = []
    if present:
        pattern = re.compile("|".join(map(re.escape, present)))
        spans = [
            match.span()
            for text_span in pairwise(bounds)
            for match in pattern.finditer(joined, *text_span)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _mark_contractions(
    chars: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((chars == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[chars[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
