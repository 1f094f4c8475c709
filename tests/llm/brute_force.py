"""Brute-force reference implementations of the corpus operators, over id-to-text dictionaries."""

import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations, groupby

Texts = Mapping[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, n_words: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    if len(words) < n_words:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n_words]) for i in range(len(words) - n_words + 1)}


def jaccard(left: set, right: set) -> Fraction:
    overlap = len(left & right)
    return (
        Fraction(overlap, len(left) + len(right) - overlap) if overlap else Fraction(0)
    )


def components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def jaccard_join(
    texts: Texts, threshold: float, n_words: int
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, component id and degree in the similarity graph."""
    sets = {i: shingles(text, n_words) for i, text in texts.items()}
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if jaccard(sets[a], sets[b]) >= min_jaccard
    ]
    component_ids = components(list(sets), edges)
    return {
        i: (len(sets[i]), component_ids[i], sum(i in edge for edge in edges))
        for i in sets
    }


def find_duplicate_spans(
    sequences: Mapping[int, Sequence], width: int, is_eligible=bool
) -> dict[int, list]:
    """Return each document's ``(start, end)`` spans covered by previously seen eligible windows."""
    seen, spans = set(), {}
    for doc_id, items in sorted(sequences.items()):
        covered = [False] * len(items)
        for start in range(len(items) - width + 1):
            window = items[start : start + width]
            if window in seen and is_eligible(window):
                covered[start : start + width] = [True] * width
            seen.add(window)
        runs = groupby(range(len(items)), covered.__getitem__)
        duplicate_runs = (list(run) for is_duplicate, run in runs if is_duplicate)
        spans[doc_id] = [(run[0], run[-1] + 1) for run in duplicate_runs]
    return spans


def remove_spans(items: Sequence, spans: Sequence[tuple[int, int]]) -> list:
    removed_positions = {
        position for start, end in spans for position in range(start, end)
    }
    return [
        item for position, item in enumerate(items) if position not in removed_positions
    ]


def closest_end(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance to any substring and the first best match's end offset."""
    column = list(range(len(pattern) + 1))
    candidates = [(column[-1], 0)]
    for end, text_symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != text_symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        candidates.append((column[-1], end))
    return min(candidates)
