"""Test the NumPy kernels against reference implementations on generated input."""

import os
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.kernels.batches import (
    slice_batches_by_key,
    slice_batches,
    rebatch_by_key,
)
from starcast.llm.kernels.edit_search import (
    closest_end,
    find_items,
    index_pieces,
    hash_normalized_words,
)
from starcast.llm.kernels.hashing import shingle_sets
from starcast.llm.kernels.ngrams import (
    REPEAT_WEIGHT,
    count_character_ngrams,
    count_subword_features,
)
from starcast.llm.kernels.passages import split_passages
from starcast.llm.kernels.ragged import utf8_bytes
from starcast.llm.kernels.set_relations import (
    build_set_group,
    compute_overlaps,
    scan_posting_lists,
)
from starcast.llm.kernels.suffix_array import (
    compute_lcp_array,
    find_duplicate_windows,
    suffix_array,
)
from starcast.llm.kernels.token_automaton import (
    compile_merges,
    find_paths,
    decode_labels,
)
from tests.llm import brute_force

hypothesis_settings = settings(
    max_examples=120, deadline=None, derandomize=True, database=None
)
short_byte_strings = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=60).map(bytes)
token_sets = st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=5)
sentences = st.lists(
    st.lists(st.sampled_from("abc"), max_size=14), min_size=1, max_size=4
)


def test_slice_batches_preserves_rows_and_bounds_size():
    texts = ["x" * size for size in (0, 900, 5, 70, 70, 70, 0, 300)]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist() for chunk in slice_batches([batch], n_bytes=200)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) <= 200 for chunk in chunks)


def test_key_groups_are_not_split_across_batches():
    keys = [[1, 1], [], [1, 2, 2], [2], [3, 4, 4]]
    schema = pa.schema({"key": pa.int64(), "text": pa.string()})
    batches = [pa.record_batch([chunk, ["ab"] * len(chunk)], schema) for chunk in keys]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4, 4],
    ]
    assert [
        len(batch) for batch in slice_batches_by_key(batches, "key", "text", 1)
    ] == [3, 3, 1, 2]


@hypothesis_settings
@given(
    st.lists(st.text("aAbÉé\0 \n\x0b\xa0", max_size=40), min_size=2), st.integers(1, 4)
)
def test_hashed_shingles_preserve_intersection_sizes(texts, n_words):
    hashed = [row.tolist() for row in shingle_sets(pa.array(texts), n_words).rows()]
    unhashed = [brute_force.shingles(text, n_words) for text in texts]
    assert all(row == sorted(set(row)) for row in hashed)
    for a, b in product(range(len(texts)), repeat=2):
        assert len(set(hashed[a]) & set(hashed[b])) == len(unhashed[a] & unhashed[b])


@hypothesis_settings
@given(st.lists(st.text("aBb é😀", max_size=12), min_size=1, max_size=5))
def test_ngrams_are_counted_per_text(texts):
    ngram_counts = count_character_ngrams(pa.array(texts), (1, 3), 31)
    subword_counts = count_subword_features(pa.array(texts), (3, 4), 18)
    for row, text in enumerate(texts):
        ngrams = [
            text.lower()[i : i + n] for n in (1, 3) for i in range(len(text) - n + 1)
        ]
        assert (ngram_counts.totals()[row], ngram_counts.buckets.lengths[row]) == (
            len(ngrams),
            len(set(ngrams)),
        )
        words = text.split()
        n_markers = 1 + REPEAT_WEIGHT * sum(a == b for a, b in zip(words, words[1:]))
        assert subword_counts.totals()[row] == n_markers + sum(
            2 * len(word) for word in words
        )


@hypothesis_settings
@given(short_byte_strings, st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    order = suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(data)))
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        compute_lcp_array(np.frombuffer(data, np.uint8), order, depth).tolist()
        == expected_lcp
    )


@hypothesis_settings
@given(st.lists(short_byte_strings, min_size=1, max_size=4), st.integers(1, 5))
def test_duplicate_windows_match_brute_force_spans(texts, width):
    doc_ids = -np.arange(len(texts))
    spans = find_duplicate_windows(
        utf8_bytes(pa.array(texts)), doc_ids, np.zeros_like(doc_ids), width
    )
    expected_spans = brute_force.find_duplicate_spans(dict(zip(doc_ids, texts)), width)
    expected = {
        (i, pos)
        for i in expected_spans
        for start, end in expected_spans[i]
        for pos in range(start, end)
    }
    assert {
        (i, pos) for i, start, end in zip(*spans) for pos in range(start, end)
    } == expected


@hypothesis_settings
@given(
    st.lists(short_byte_strings, min_size=1, max_size=3),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_passages_partition_windows_and_equal_windows_share_an_anchor(
    texts, anchor_bytes, extra_bytes
):
    texts, width = [*texts, b"ab" + texts[0] * 2], anchor_bytes + extra_bytes
    passages = split_passages(utf8_bytes(pa.array(texts)), width, anchor_bytes)
    positions, anchors = [], {}
    for row, start, length, anchor, may_repeat in zip(*passages):
        starts = range(start, start + length - width + 1)
        windows = {texts[row][pos : pos + width] for pos in starts}
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(windows) == len(starts)
        positions += [(row, pos) for pos in starts]
    assert positions == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - width + 1)
    ]


@hypothesis_settings
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=90))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert closest_end(pattern, text) == brute_force.closest_end(pattern, text)


@hypothesis_settings
@given(sentences, sentences)
def test_pigeonhole_search_finds_all_matches(items, texts):
    patterns, words = (
        hash_normalized_words(pa.array(map(" ".join, rows))) for rows in (items, texts)
    )
    max_edits = np.where(patterns.lengths > 0, patterns.lengths // 3, -1)
    matches = find_items(index_pieces(patterns, max_edits), words)
    best_matches = {
        (row, item): brute_force.closest_end(items[item], texts[row])
        for row, item in product(range(len(texts)), range(len(items)))
    }
    expected = {
        pair: best
        for pair, best in best_matches.items()
        if best[0] <= max_edits[pair[1]]
    }
    assert {
        (row, item): (distance, end) for row, item, distance, _, end in matches
    } == expected


@hypothesis_settings
@given(token_sets, token_sets)
def test_pivot_based_overlaps_are_exact(left, right):
    def make_set_group(sets):
        ids = np.arange(len(sets))
        return build_set_group(ids, ids, [np.array(sorted(tokens)) for tokens in sets])

    expected = [[len(a & b) for b in right] for a in left]
    assert (
        compute_overlaps(make_set_group(left), make_set_group(right)).tolist()
        == expected
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(15, 24), st.integers(0, 3)), min_size=1
    )
)
def test_block_skipping_matches_pairwise_positional_filter(entries):
    entries, threshold = sorted(entries), Fraction(4, 5)

    def passes_positional_filter(a, b):
        max_overlap = min(a[1] - a[2], b[1] - b[2])
        return a[0] == b[0] and max_overlap >= threshold * (a[1] + b[1] - max_overlap)

    candidates = scan_posting_lists(*np.array(entries).T, threshold)
    actual = sorted(
        pair for probes, matches in candidates for pair in zip(matches, probes)
    )
    pairs = combinations(range(len(entries)), 2)
    assert actual == [
        (a, b) for a, b in pairs if passes_positional_filter(entries[a], entries[b])
    ]


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=30), min_size=1, max_size=8),
)
def test_automaton_matches_sequential_bpe_merges(index_pairs, words):
    labels, merges = list(b"ab"), []
    for pair in index_pairs:
        merge = tuple(labels[index % len(labels)] for index in pair)
        *vocab, new_token = decode_labels([*merges, merge])
        if new_token not in vocab:
            merges.append(merge)
            labels.append(len(vocab))
    paths = find_paths(compile_merges(merges), utf8_bytes(pa.array(words)))
    for word, path in zip(words, paths.rows()):
        for label, merge in enumerate(merges, 256):
            word = word.replace("".join(map(chr, merge)), chr(label))
        assert path.tolist() == list(map(ord, word))
