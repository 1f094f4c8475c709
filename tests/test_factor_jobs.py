"""Test the matrix factorization jobs on unseen data with their default settings."""

import numpy as np
import pandas as pd
import pytest

from starcast.models.effects_sql import TEST, build_effect_ctes
from starcast.models.factors import FactorModel
from starcast.plans import recommendations
from tests.support import read_valid_ratings


def read_matrix_ratings(data_dir):
    return read_valid_ratings(data_dir, "ratings").dropna(
        subset=["user_id", "movie_id"]
    )


def collect_vectors(table):
    return {
        entity_id: np.array(factors) for entity_id, _, factors in table.frame.collect()
    }


def assert_top_k_matches_full_sort(rows, scores_by_query):
    """Assert that ``(query_id, rank, item, score)`` rows match each query's brute-force top 10."""
    expected = []
    for query_id, scores in sorted(scores_by_query.items()):
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:10]
        for rank, item in enumerate(top_items, start=1):
            expected.append(
                (query_id, rank, item, pytest.approx(scores[item], abs=1e-12))
            )
    assert sorted(map(tuple, rows)) == expected


def test_recommends_top_unrated_catalog_movies(spark, odd_dir, tmp_path):
    actual = recommendations.recommend_by_factors(
        spark, odd_dir, str(tmp_path)
    ).collect()
    model = FactorModel.load(spark, str(tmp_path))
    ratings_pdf = read_matrix_ratings(odd_dir)
    user_vectors = collect_vectors(model.users)
    movie_vectors = collect_vectors(model.movies)
    catalog_ids = movie_vectors.keys() & set(
        pd.read_parquet(f"{odd_dir}/movies.parquet")["movie_id"]
    )
    rated_pairs = set(zip(ratings_pdf["user_id"], ratings_pdf["movie_id"]))
    scores = {
        user: {
            movie: vector @ movie_vectors[movie]
            for movie in catalog_ids
            if (user, movie) not in rated_pairs
        }
        for user, vector in user_vectors.items()
    }
    assert_top_k_matches_full_sort(actual, scores)


def test_similar_movies_are_ranked_by_cosine_similarity(spark, odd_dir, tmp_path):
    actual = recommendations.similar_movies(spark, odd_dir, str(tmp_path)).collect()
    movie_vectors = collect_vectors(FactorModel.load(spark, str(tmp_path)).movies)
    normalized = {
        movie: vector / np.linalg.norm(vector)
        for movie, vector in movie_vectors.items()
    }
    similarities = {
        a: {b: normalized[a] @ normalized[b] for b in normalized if b != a}
        for a in normalized
    }
    assert_top_k_matches_full_sort(actual, similarities)
