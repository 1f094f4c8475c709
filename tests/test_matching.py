import numpy as np
import pytest

from starcast.operators import matching
from starcast.operators.frames import local_table
from starcast.operators.matching import top_k_by_dot_product, first_unseen_ranks
from starcast.plans.recommendations import find_nearest_movies
from starcast.sources.sized import measure_size
from tests.support import collect_sorted


def make_vector_table(spark, vectors, id_col, vector_col="vector"):
    rows = [(i, [float(x) for x in vector]) for i, vector in enumerate(vectors)]
    return measure_size(
        local_table(spark, rows, f"{id_col} bigint, {vector_col} array<double>")
    )


@pytest.mark.parametrize(
    ("n_queries", "n_candidates", "per_tile"), [(30, 40, 7), (400, 20_000, 50_000)]
)
def test_top_k_matches_brute_force_ranking(
    spark, monkeypatch, n_queries, n_candidates, per_tile
):
    monkeypatch.setattr(matching, "CANDIDATES_PER_TILE", per_tile)
    rng = np.random.default_rng(5)
    # Use small integers to produce many exact ties.
    queries, candidates = (
        rng.integers(-2, 3, (n, 3)) for n in (n_queries, n_candidates)
    )
    scores = queries @ candidates.T
    is_excluded = (rng.random(scores.shape) < 0.5) & (np.arange(n_candidates) < 100)
    is_excluded[0], is_excluded[1, 2:] = True, True
    excluded_pairs = [*np.argwhere(is_excluded).tolist(), (0, 0), (2, -1), (-1, 2)]

    actual_df = top_k_by_dot_product(
        make_vector_table(spark, queries, "query_id"),
        make_vector_table(spark, candidates, "candidate_id"),
        local_table(spark, excluded_pairs, "query_id bigint, candidate_id bigint"),
        length=5,
    )

    expected = []
    for query in range(n_queries):
        ranking = np.argsort(-scores[query], kind="stable")
        for rank, candidate in enumerate(
            ranking[~is_excluded[query, ranking]][:5], start=1
        ):
            expected.append((query, rank, candidate, scores[query, candidate]))
    assert (
        collect_sorted(actual_df.select("query_id", "place", "candidate_id", "score"))
        == expected
    )


def test_cosine_similarity_ignores_magnitude_and_is_zero_for_zero_vectors(spark):
    vectors = [(1, 1, 1), (3, 3, 3), (0, 0, 0), (-2, -2, -2)]
    actual_df = find_nearest_movies(
        make_vector_table(spark, vectors, "movie_id", "factors"), length=2
    )
    assert collect_sorted(actual_df) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 0.0),
        (1, 1, 0, 1.0),
        (1, 2, 2, 0.0),
        (2, 1, 0, 0.0),
        (2, 2, 1, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 0, -1.0),
    ]


def test_first_unseen_ranks_searches_entire_ranking(spark):
    n_ranks = 200
    seen_ranks = {
        1: [],
        2: [0, 0, 2, 63, 199],
        3: range(127),
        4: range(198),
        5: range(n_ranks),
    }
    pairs = [(user, rank) for user, ranks in seen_ranks.items() for rank in ranks]
    counts = [(user, len(ranks)) for user, ranks in seen_ranks.items()]
    actual_df = first_unseen_ranks(
        local_table(spark, pairs, "user_id bigint, rank bigint"),
        local_table(spark, counts, "user_id bigint, n_ratings bigint"),
        n_ranks,
        length=3,
    )
    expected = {1: [0, 1, 2], 2: [1, 3, 4], 3: [127, 128, 129], 4: [198, 199]}
    assert collect_sorted(actual_df) == [
        (user, rank, position)
        for user, ranks in expected.items()
        for position, rank in enumerate(ranks, start=1)
    ]
