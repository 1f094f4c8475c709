"""Check reports on a tiny dataset against hand-computed values.

The training mean is 3. Without shrinkage, the effects are +1 for movie 1, -1 for movie 2, +0.5 for
user 1 and -0.5 for user 2, leaving no residual for other effects. With lambda = 2, movie effects
are +-0.5, user and genre effects are +-0.25, and calendar effects are zero.
"""

import math

import pytest

from starcast.models.effects import EffectModel
from starcast.plans import evaluation, exploration, features, predictions, tuning
from starcast.sources.outputs import read_output
from tests.support import collect_sorted, write_tables

DAY = 86_400
MOVIES = [(1, "One", "Drama"), (2, "Two", "Comedy")]
TRAIN = [(1, 1, 4.5, 0), (2, 1, 3.5, 0), (1, 2, 2.5, 0), (2, 2, 1.5, 0)]
EVAL_RATINGS = [(1, 1, 5.0, 0), (2, 2, 2.0, 0), (9, 1, 1.0, DAY)]


def approx(*values):
    return pytest.approx(values, abs=1e-12)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "ratings": TRAIN,
        "test_ratings": EVAL_RATINGS,
        "holdout_ratings": EVAL_RATINGS,
        "movies": MOVIES,
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), **tables)


def test_holdout_metrics_are_published_with_predictions(spark, data_dir, tmp_path):
    # The predictions are 4 and 2, and their mean is imputed for the unseen user.
    predictions.holdout_regularized_predictions(spark, data_dir, str(tmp_path), lam=2)
    output = read_output(spark, str(tmp_path))
    assert [row[4:] for row in collect_sorted(output.table("predictions"))] == [
        (4, 0),
        (2, 0),
        (3, 1),
    ]
    assert output.summary == pytest.approx({"n_imputed": 1, "rmse": math.sqrt(5 / 3)})


def test_error_by_genres(spark, data_dir):
    assert collect_sorted(evaluation.error_by_genres(spark, data_dir, lam=2)) == [
        approx("Comedy", 1, 0, 0, 0),
        approx("Drama", 2, 1, (1 - 2) / 2, math.sqrt((1 + 4) / 2)),
    ]


def test_error_by_support(spark, data_dir):
    # The errors are 0.5, 0.5 and -3 without shrinkage, and 1.25, -0.25 and -2.5 with it.
    assert collect_sorted(evaluation.error_by_support(spark, data_dir, lam=2)) == [
        approx("movie", 1, 3, math.sqrt(9.5 / 3), math.sqrt(7.875 / 3)),
        approx("user", 0, 1, 3, 2.5),
        approx("user", 1, 2, 0.5, math.sqrt(1.625 / 2)),
    ]


def test_paired_model_comparison(spark, data_dir):
    # Squared errors for the two rows with known keys go from (4, 1) to (1, 0) to (0.25, 0.25).
    actual = {
        row[0]: row[1:]
        for row in collect_sorted(evaluation.paired_model_comparison(spark, data_dir))
    }
    assert actual.pop("movie") == approx(2, 2, 1) and actual.pop("user") == approx(
        2, 0.25, 0.5
    )
    assert list(actual.values()) == [approx(2, 0, 0)] * 4


def test_effect_ablation(spark, data_dir):
    # Each model predicts 3 + d and 3 - d for ratings 5 and 2. Dropping the movie effect doubles the
    # genre effect, so d is 0.75 when the movie, user or genre effect is dropped, and 1 otherwise.
    full_rmse = math.sqrt(1 / 2)
    ablated_rmse = math.sqrt((1.25**2 + 0.25**2) / 2)
    actual = {
        row[0]: row[1:]
        for row in collect_sorted(tuning.effect_ablation(spark, data_dir, lam=2))
    }
    assert actual == {
        **dict.fromkeys(["none", "year", "week", "weekday"], approx(2, full_rmse, 0)),
        **dict.fromkeys(
            ["movie", "user", "genres"],
            approx(2, ablated_rmse, ablated_rmse - full_rmse),
        ),
    }


def test_cold_start_coverage(spark, data_dir):
    # The unseen user rated on a Friday, which shares its week key (nearest Sunday) with Thursday.
    unseen_counts = {"user": (1, 1), "weekday": (1, 1), "any": (1, None)}
    actual = collect_sorted(exploration.cold_start_coverage(spark, data_dir))
    assert len(actual) == 14 and all(
        row[2:] == (3, *unseen_counts.get(row[1], (0, 0))) for row in actual
    )


def test_tenure_effect_trial(spark, tmp_path):
    # User 1 starts on day 0 and user 2 on day 1. The mean is 3 and weekday effects are -1, 0 and 1.
    # The residuals are 0 and -1 on the users' first days, and 1 and 0 on their second days.
    train_rows = [
        (1, 1, 2.0, 0),
        (1, 1, 4.0, DAY),
        (2, 1, 2.0, DAY),
        (2, 1, 4.0, 2 * DAY),
    ]
    test_rows = [(1, 1, 4.0, DAY), (2, 1, 1.0, 0)]
    data_dir = write_tables(
        tmp_path, ratings=train_rows, test_ratings=test_rows, movies=MOVIES
    )
    assert collect_sorted(evaluation.tenure_effect_trial(spark, data_dir)) == [
        approx(2, 0, 1, 0.5)
    ]


def test_refit_on_pool_saves_model_fitted_on_pooled_ratings(spark, data_dir, tmp_path):
    evaluation.refit_on_pool(spark, data_dir, str(tmp_path), lam=1)
    saved_model = EffectModel.load(spark, str(tmp_path))
    mu = 20 / 7
    assert (saved_model.mu, saved_model.n_ratings, len(saved_model.tables)) == approx(
        mu, 7, 6
    )
    expected_effects = [approx(1, 4, (14 - 4 * mu) / 5), approx(2, 3, (6 - 3 * mu) / 4)]
    assert collect_sorted(saved_model.tables["movie"].frame) == expected_effects


def test_rating_matrix_is_published_with_both_id_mappings(spark, tmp_path):
    ratings = [(2**40, 5, 1.0, 0), (-7, 9, 2.0, 0), (-7, 5, 3.0, 0), (None, 1, 4.0, 0)]
    data_dir = write_tables(tmp_path, ratings=ratings)
    features.rating_matrix_triples(spark, data_dir, f"{tmp_path}/out")
    output = read_output(spark, f"{tmp_path}/out")
    assert collect_sorted(output.table("users")) == [(0, -7), (1, 2**40)]
    assert collect_sorted(output.table("movies")) == [(0, 5), (1, 9)]
    assert [row[:2] for row in collect_sorted(output.table("triples"))] == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]
