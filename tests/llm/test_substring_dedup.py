import random

from starcast.llm import substring_dedup
from starcast.llm.substring_dedup import dedup_substrings
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    generate_text,
    make_dirty_documents,
)


def make_overlapping_texts() -> dict[int, str]:
    """Generate texts that embed variable-length substrings of a shared passage in random words."""
    rng = random.Random(5)
    passage, texts = generate_text(rng, 30, "ol"), {}
    for doc_id in rng.sample(range(100, 1000), 90):
        start = rng.randrange(40)
        substring = passage[start : start + rng.randint(20, 160)]
        texts[doc_id] = (
            generate_text(rng, rng.randint(0, 20))
            + substring
            + generate_text(rng, rng.randint(0, 20))
        )
    return texts


def assert_dedup_matches_brute_force(docs, texts, min_bytes):
    encoded = {i: (text or "").encode() for i, text in texts.items()}
    expected_spans = brute_force.find_duplicate_spans(encoded, min_bytes)
    actual = collect_by_doc_id(dedup_substrings(docs, min_bytes))
    assert actual.keys() == texts.keys()
    for i, row in actual.items():
        assert list(map(tuple, row.spans)) == expected_spans[i]
        assert row.kept == bytes(
            brute_force.remove_spans(encoded[i], expected_spans[i])
        )
        assert row.n_bytes == len(encoded[i]) == row.n_removed + len(row.kept)


def test_spans_and_deduplicated_text_match_brute_force(spark):
    texts = make_edge_case_texts() | make_overlapping_texts()
    assert_dedup_matches_brute_force(make_dirty_documents(spark, texts), texts, 100)


def test_splitting_skewed_anchors_preserves_results(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(substring_dedup, "CROWD", 3)
    texts = make_overlapping_texts() | {1: "ab" * 4000, 2: "b" + "ab" * 3000}
    assert_dedup_matches_brute_force(make_documents(spark, texts), texts, 30)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    passage = generate_text(random.Random(6), 30)[:100]
    halves = {1: passage[:50], 2: passage[50:]}
    texts = halves | {3: passage, 4: f"[{passage[:99]}]", 5: f"<{passage}>"}
    actual = collect_by_doc_id(dedup_substrings(make_documents(spark, texts)))
    assert [actual[i].n_removed for i in texts] == [0, 0, 0, 0, 100] and actual[
        5
    ].kept == b"<>"


def test_empty_input_returns_no_rows(no_documents):
    assert dedup_substrings(no_documents).collect() == []
