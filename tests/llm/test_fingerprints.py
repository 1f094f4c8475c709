import random

import numpy as np
import pytest

from starcast.llm.fingerprints import Fingerprinter
from starcast.operators.frames import local_table
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_texts,
    generate_text,
    apply_random_edits,
    make_dirty_documents,
)


def compute_similarities(spark, fingerprinter, pairs):
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = local_table(spark, indexed_pairs, "i int, a string, b string")
    hashed_df = pairs_df.withColumns(
        {name: fingerprinter.fingerprint(name) for name in "ab"}
    )
    # "a" and "b" must resolve to the fingerprint columns, not the lateral column aliases.
    similarity_df = hashed_df.select(
        hashed_df.i.alias("a"), hashed_df.i.alias("b"), fingerprinter.likeness("a", "b")
    )
    return np.array([row[2] for row in sorted(similarity_df.collect())])


@pytest.mark.parametrize(("bits", "n_words"), [(4, 20), (4, 600), (1, 60), (8, 60)])
def test_similarity_is_an_unbiased_jaccard_estimate(spark, bits, n_words):
    rng = random.Random(11)
    texts = [generate_text(rng, n_words, per_line=999) for _ in range(150)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, n_words // 4)))
        for text in texts
    ]
    exact = [
        brute_force.jaccard(*(brute_force.shingles(t, 5) for t in pair))
        for pair in pairs
    ]
    errors = compute_similarities(spark, Fingerprinter(bits=bits), pairs) - np.array(
        exact, float
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < (0.07 if bits == 1 else 0.045)


def test_empty_and_short_texts_match_only_equivalent_texts(spark):
    equivalent_pairs = [(None, ""), (" \n", ""), ("One  two", "one\ttwo")]
    dissimilar_pairs = [("", "one"), *((f"word{i}", f"other{i}") for i in range(60))]
    scores = compute_similarities(
        spark, Fingerprinter(), equivalent_pairs + dissimilar_pairs
    )
    assert (
        scores[:3].tolist() == [1, 1, 1]
        and 0 <= scores[3:].min()
        and scores[3:].max() < 0.1
    )


def test_fingerprint_depends_only_on_text(spark, no_documents):
    docs = make_dirty_documents(spark, make_edge_case_texts())
    fingerprint = Fingerprinter().fingerprint()
    partitioned_dfs = docs.coalesce(1), docs.repartition(7)
    coalesced, repartitioned = (
        df.select("text", fingerprint).collect() for df in partitioned_dfs
    )
    assert len(coalesced) == docs.count() and set(coalesced) == set(repartitioned)
    assert len(set(coalesced)) == len(dict(coalesced)) and {
        len(row[1]) for row in coalesced
    } == {128}
    assert no_documents.select(fingerprint).collect() == []


def test_rejects_unsupported_bit_width():
    with pytest.raises(ValueError, match="bits"):
        Fingerprinter(bits=3)
