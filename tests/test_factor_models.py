"""Test the distributed solver against a local alternating least squares (ALS) reference."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starcast.functions.ratings import random_fold
from starcast.models.factors import (
    FactorSettings,
    cross_validate,
    filter_matrix_ratings,
    train_factors,
    training_curve,
)
from starcast.models.least_squares import merge_partial_equations, init_user_vectors
from starcast.models.spectrum import compute_spectrum
from starcast.operators.frames import local_table
from starcast.plans.inputs import RatingData
from starcast.sources.scratch import checkpoint
from starcast.sources.tables import RATING_SCHEMA
from tests.support import (
    read_valid_ratings,
    recorded_plans,
    root_mean_square,
    settings,
    collect_sorted,
)

SETTINGS = FactorSettings(dim=3, user_penalty=0.05, movie_penalty=0.2)
SEED = 11


def refit_factors(ratings_pdf, id_col, fixed_id_col, fixed_vectors, penalty):
    vectors = {}
    for entity_id, group in ratings_pdf.groupby(id_col):
        design = np.array(
            [fixed_vectors[fixed_id] for fixed_id in group[fixed_id_col]], dtype=float
        )
        ridge = penalty * len(group) * np.eye(design.shape[1])
        vectors[entity_id] = np.linalg.solve(
            design.T @ design + ridge, design.T @ group["rating"]
        )
    return vectors


def reference_als(ratings_pdf, params, n_iterations):
    user_ids = ratings_pdf["user_id"].unique()
    user_vectors = dict(zip(user_ids, init_user_vectors(user_ids, params, SEED)))
    for _ in range(n_iterations):
        movie_vectors = refit_factors(
            ratings_pdf, "movie_id", "user_id", user_vectors, params.movie_penalty
        )
        user_vectors = refit_factors(
            ratings_pdf, "user_id", "movie_id", movie_vectors, params.user_penalty
        )
    return user_vectors, movie_vectors


def predict(ratings_pdf, users, movies):
    pairs = zip(ratings_pdf["user_id"], ratings_pdf["movie_id"])
    preds = [
        users[u] @ movies[m] if u in users and m in movies else np.nan for u, m in pairs
    ]
    return pd.Series(preds, ratings_pdf.index)


@pytest.fixture
def train(spark, odd_dir):
    return filter_matrix_ratings(RatingData(spark, odd_dir).train)


def test_merges_large_batch_of_partial_equations_with_low_peak_memory():
    n_movies, width = 7000, 100
    partials = pa.record_batch(
        {
            "movie_id": np.repeat(np.arange(n_movies), 3),
            "n_ratings": np.ones(3 * n_movies, int),
            "tasks": [[0], [1], [2]] * n_movies,
            "equations": [np.ones(width, np.float32).tobytes()] * 3 * n_movies,
        }
    )
    tracemalloc.start()
    n_merged = sum(map(len, merge_partial_equations([partials])))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_merged == n_movies and peak_bytes < partials.nbytes / 4
    merged = [
        tuple(row.values())
        for batch in merge_partial_equations([partials])
        for row in batch.to_pylist()
    ]
    expected_sum = np.full(width, 3, np.float32).tobytes()
    assert merged == [(movie, 3, [0, 1, 2], expected_sum) for movie in range(n_movies)]


def test_null_and_unseen_ids_fall_back_to_training_mean(spark):
    ratings_df = local_table(spark, [(0, 0, 2.0, 0), (1, 0, 5.0, 0)], RATING_SCHEMA)
    query_pairs = [(0, 0), (None, 0), (0, None), (9, 0), (0, 9)]
    model = train_factors(ratings_df, SETTINGS, n_iterations=1)
    scored_df = model.predict(
        local_table(spark, query_pairs, "user_id bigint, movie_id bigint")
    )
    for row in scored_df.collect():
        assert row.is_cold == ((row.user_id, row.movie_id) != (0, 0))
        assert (row.pred == 3.5) == row.is_cold


def test_cross_validation_scores_without_joining_user_vectors(train):
    with recorded_plans() as plans:
        (actual,) = cross_validate(train, [SETTINGS], 1, SEED).collect()
    assert actual.cv_rmse > 0 and not any("Join" in plan for plan in plans)


def test_held_out_rows_with_unseen_ids_fall_back_to_mean_of_training_folds(spark):
    cold_start_df = local_table(
        spark, [(i, i, i % 6 * 1.0, 0) for i in range(60)], RATING_SCHEMA
    )
    ratings_pdf = cold_start_df.withColumn("fold", random_fold(3, SEED)).toPandas()
    fold_rmses = [
        root_mean_square(
            held_out["rating"]
            - ratings_pdf["rating"][ratings_pdf["fold"] != fold].mean()
        )
        for fold, held_out in ratings_pdf.groupby("fold")
    ]
    (actual,) = cross_validate(cold_start_df, [SETTINGS], 1, SEED, n_folds=3).collect()
    assert actual.cv_rmse == pytest.approx(np.mean(fold_rmses))


def test_training_curve_matches_reference_als_at_each_iteration(spark, train, odd_dir):
    test = filter_matrix_ratings(RatingData(spark, odd_dir).test)
    curve = (
        training_curve(train, test, SETTINGS, 3, SEED).orderBy("iteration").collect()
    )

    train, test = train.toPandas(), test.toPandas()
    assert [point.iteration for point in curve] == [1, 2, 3]
    for point in curve:
        vectors = reference_als(train, SETTINGS, point.iteration)
        errors = [
            (pdf["rating"] - predict(pdf, *vectors)).dropna() for pdf in (train, test)
        ]
        assert point.n_train == len(train) and point.n_test == len(errors[1]) < len(
            test
        )
        expected = list(map(root_mean_square, errors))
        assert [point.train_rmse, point.test_rmse] == pytest.approx(expected, abs=1e-4)


def test_training_curve_scores_without_joining_user_vectors(train):
    with recorded_plans() as plans:
        (point,) = training_curve(train, train, SETTINGS, 1, SEED).collect()
    assert point.test_rmse == pytest.approx(point.train_rmse, abs=1e-9)
    assert not any("Join" in plan for plan in plans)


def test_singular_values_of_wide_matrix_match_numpy(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(6, 2)) * [3, 1] @ rng.normal(size=(2, 3000))
    entries = [(user, movie, value) for (user, movie), value in np.ndenumerate(matrix)]
    matrix_df = local_table(
        spark, entries, "user_id bigint, movie_id bigint, value double"
    )
    actual = compute_spectrum(matrix_df, count=3).largest
    assert actual == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:3], rel=1e-6, abs=1e-3
    )
