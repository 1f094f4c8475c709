"""Approximate jobs must stay within their documented error bounds."""

import math

import numpy as np
import pytest

from starcast.models.effects_sql import CALENDAR_COLUMNS
from starcast.plans import evaluation, exploration, predictions, predictions_sql
from tests.support import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_audience_counts_are_within_five_percent(spark, data_dir):
    expected = run_sql(
        f"""SELECT rating_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
                   count(DISTINCT movie_id) AS n_movies
            FROM (SELECT *, {CALENDAR_COLUMNS} FROM ratings) GROUP BY 1""",
        data_dir,
    )
    actual = {
        row[0]: row
        for row in exploration.approx_audience_counts(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for exact_row in expected.to_pylist():
        _, n_ratings, *approx_counts = actual[exact_row["rating_year"]]
        assert n_ratings == exact_row["n_ratings"]
        assert approx_counts == pytest.approx(
            [exact_row["n_users"], exact_row["n_movies"]], rel=0.05, abs=2
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    preds = run_sql(predictions_sql.PREDICT_MOVIE_USER, data_dir)["pred"]
    values = np.sort(preds.drop_null().to_numpy())
    (actual,) = predictions.approx_prediction_summary(spark, data_dir).collect()

    assert (actual.n_rows, actual.n_missing) == (len(preds), preds.null_count)
    expected = [values[0], values.mean(), values[-1]]
    assert [actual.pred_min, actual.pred_mean, actual.pred_max] == pytest.approx(
        expected, abs=1e-9
    )
    quartiles = {0.25: actual.pred_q1, 0.5: actual.pred_median, 0.75: actual.pred_q3}
    for probability, quartile in quartiles.items():
        rank = probability * len(values)
        tolerance = 0.001 * len(values) + 1
        low = values[math.floor(rank - tolerance) - 1]
        high = values[math.ceil(rank + tolerance) - 1]
        assert low - 1e-9 <= quartile <= high + 1e-9


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    scored_pdf = run_sql(
        predictions_sql.HOLDOUT_REGULARIZED_PREDICTIONS, data_dir
    ).to_pandas()
    squared_errors = (scored_pdf["rating"] - scored_pdf["pred"]) ** 2
    rmse = math.sqrt(squared_errors.mean())
    standard_error = squared_errors.std() / (2 * rmse * math.sqrt(len(scored_pdf)))
    (actual,) = evaluation.rmse_bootstrap_interval(spark, data_dir).collect()

    assert (actual.n_rows, actual.rmse) == (
        len(scored_pdf),
        pytest.approx(rmse, abs=1e-9),
    )
    expected = [rmse - 1.96 * standard_error, rmse + 1.96 * standard_error]
    assert [actual.rmse_low, actual.rmse_high] == pytest.approx(
        expected, abs=standard_error
    )
