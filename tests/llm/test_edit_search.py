import random
from unittest import mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.kernels import edit_search
from tests.llm import brute_force

PHRASES = st.lists(
    st.lists(st.sampled_from("abcd"), max_size=24), min_size=1, max_size=5
)


def matches(items, texts):
    """Return ``(text, item, distance, start, end)`` matches, allowing one edit per three item words."""
    item_words = edit_search.hash_normalized_words(pa.array(map(" ".join, items)))
    index = edit_search.index_pieces(
        item_words, item_words.lengths // 3 - (item_words.lengths == 0)
    )
    text_words = edit_search.hash_normalized_words(pa.array(map(" ".join, texts)))
    return sorted(edit_search.find_items(index, text_words))


@settings(max_examples=200, deadline=None)
@given(PHRASES, PHRASES, st.sampled_from([1, 7, 50]))
def test_first_best_matches_equal_brute_force_for_any_batch_size(
    items, texts, batch_size
):
    expected = [
        (row, item_id, *best_match)
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item
        and (best_match := brute_force.closest_end(item, text))[0] <= len(item) // 3
    ]
    actual = matches(items, texts)
    assert [
        (row, item, distance, end) for row, item, distance, _, end in actual
    ] == expected
    with mock.patch.object(edit_search, "_AT_ONCE", batch_size):
        assert matches(items, texts) == actual


def test_common_prefix_does_not_trigger_verification_of_every_item():
    # Synthetic benchmark questions.
    rng = random.Random(3)
    prefix = "which of the following".split()
    items = [
        prefix + [f"w{rng.randrange(10**6)}" for _ in range(26)] for _ in range(1000)
    ]
    filler = [f"x{i}" for i in range(60)]
    texts = [filler + prefix + filler, filler + items[17]]
    with mock.patch.object(
        edit_search, "closest_end", wraps=edit_search.closest_end
    ) as verify_spy:
        assert matches(items, texts) == [(1, 17, 0, 60, 90)]
    assert verify_spy.call_count < 100
