import random
from itertools import pairwise

import pytest

from starcast.llm import jaccard_join as join
from starcast.llm.components import connected_components
from starcast.operators.frames import local_table
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    generate_text,
    apply_random_edits,
    make_dirty_documents,
)


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate near-threshold clusters, a chain of cumulative edits, and texts sharing a long prefix."""
    rng, texts = random.Random(2), []
    for n_words in (12, 30, 60, 150):
        original = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(25)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = generate_text(rng, 70)
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 14))}" for _ in range(30)]
    texts += [generate_text(rng, 40) for _ in range(10)]
    return dict(zip(rng.sample(range(100, 10_000), len(texts)), texts))


def assert_join_matches_brute_force(docs, texts, threshold, n_words):
    rows = collect_by_doc_id(join.jaccard_join(docs, threshold, n_words))
    actual = {i: tuple(row[1:]) for i, row in rows.items()}
    assert actual == brute_force.jaccard_join(texts, threshold, n_words)


def test_sizes_components_and_edges_match_brute_force(spark):
    texts = make_edge_case_texts() | make_near_duplicate_texts()
    assert_join_matches_brute_force(make_dirty_documents(spark, texts), texts, 0.9, 3)


def test_splitting_set_groups_and_posting_lists_preserves_results(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(join, "FAMILY_SETS", 3)
    monkeypatch.setattr(join, "LIST_ENTRIES", 4)
    texts = make_near_duplicate_texts()
    assert_join_matches_brute_force(make_documents(spark, texts), texts, 0.8, 5)


def test_threshold_is_inclusive(spark):
    texts = {1: "a b c d e f g h i j", 2: "a b c d e f g h i", 3: "b c d e f g h j"}
    actual = collect_by_doc_id(
        join.jaccard_join(make_documents(spark, texts), threshold=0.9, n_words=1)
    )
    assert [actual[i].component_id for i in texts] == [1, 1, 3]


def test_empty_input_returns_no_rows(no_documents):
    assert join.jaccard_join(no_documents).collect() == []


def test_rejects_zero_threshold(no_documents):
    with pytest.raises(ValueError, match="threshold"):
        join.jaccard_join(no_documents, threshold=0)


def test_connected_components_of_chains_stars_and_self_loops(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
        (-1, -2),
    ]
    roots = connected_components(local_table(spark, edges, "a bigint, b bigint"))
    expected = brute_force.components(sum(edges, ()), edges)
    assert dict(roots.frame.collect()) == {
        n: root for n, root in expected.items() if n != root
    }
