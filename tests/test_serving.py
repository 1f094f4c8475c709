"""Test the inputs, published outputs and promotion decisions of the model serving jobs."""

import shutil

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starcast.models import neighbours
from starcast.models.effects_sql import (
    SIX_EFFECT_NAMES,
    TEST,
    build_effect_ctes,
    impute_predictions,
    score_rows,
)
from starcast.models.factors import FactorSettings
from starcast.plans import (
    neighbourhood,
    neighbourhood_sql,
    serving,
    serving_sql,
)
from starcast.sources.outputs import Draft, read_output
from starcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_valid_ratings,
    root_mean_square,
    run_sql,
    list_shuffle_ids,
    collect_sorted,
)

SAVED_MODEL_TABLES = ("saved_effects", "saved_user_factors", "saved_movie_factors")
REGULARIZED_ON_TEST = f"WITH {build_effect_ctes(SIX_EFFECT_NAMES, 5.25)} FROM {impute_predictions(score_rows(TEST, SIX_EFFECT_NAMES))}"


def copy_without_table(data_dir, table, tmp_path):
    ignored = shutil.ignore_patterns(f"{table}.parquet")
    return str(shutil.copytree(data_dir, tmp_path / "data", ignore=ignored))


def expected_rmse(sql, data_dir, column="pred"):
    pdf = run_sql(sql, data_dir).to_pandas()
    return pytest.approx(root_mean_square(pdf["rating"] - pdf[column]), abs=1e-9)


@pytest.mark.parametrize(
    "job", [serving.predict_from_saved_effects, serving.predict_from_saved_factors]
)
def test_saved_models_predict_without_training_table(job, spark, odd_dir, tmp_path):
    job(spark, copy_without_table(odd_dir, "ratings", tmp_path), str(tmp_path / "out"))
    predictions_df = read_output(spark, str(tmp_path / "out")).table("predictions")
    assert_same_rows(
        predictions_df, run_sql(getattr(serving_sql, job.__name__.upper()), odd_dir)
    )


def test_scoring_does_not_require_rating_column(spark, odd_dir, tmp_path):
    rows_path = str(tmp_path / "rows")
    out_dir = str(tmp_path / "out")
    unrated_df = read_table(spark, odd_dir, "holdout_ratings").drop("rating")
    unrated_df.withColumns({"genres": lit("own"), "pred": lit(7)}).write.parquet(
        rows_path
    )
    serving.score_unrated_rows(spark, odd_dir, out_dir, rows_path=rows_path)

    output = read_output(spark, out_dir)
    expected = run_sql(serving_sql.SCORE_UNRATED_ROWS, odd_dir)
    passthrough_df = output.table("predictions").where("genres = 'own' AND pred = 7")
    assert_same_rows(
        passthrough_df.drop("genres", "pred"), expected.drop_columns("rating")
    )
    pdf = expected.to_pandas()
    after, before = output.table("summary").orderBy("stage").collect()
    assert (before.n_missing, after.n_missing) == (pdf["imputed"].sum(), 0)
    assert before.pred_q1 == pytest.approx(
        pdf["pred_effects"][~pdf["imputed"]].quantile(0.25)
    )
    assert after.pred_q1 == pytest.approx(pdf["pred_effects"].quantile(0.25))


def test_fold_in_adds_ridge_factors_for_new_users_idempotently(
    spark, odd_dir, tmp_path
):
    user_factors, movie_factors = (
        dict(
            zip(
                *run_sql(f"FROM {serving_sql.saved_vectors_sql(side)}", odd_dir)
                .to_pydict()
                .values()
            )
        )
        for side in ("user", "movie")
    )
    events = read_valid_ratings(odd_dir, "rating_feed").drop_duplicates("event_id")
    expected = {}
    for user, user_events in events[
        events["movie_id"].isin(list(movie_factors))
    ].groupby("user_id"):
        if user not in user_factors:
            design_matrix = np.array(
                [movie_factors[movie] for movie in user_events["movie_id"]]
            )
            regularized_gram = design_matrix.T @ design_matrix + 0.1 * len(
                user_events
            ) * np.eye(10)
            expected[user] = len(user_events), np.linalg.solve(
                regularized_gram, design_matrix.T @ user_events["rating"]
            )

    for _ in range(2):
        assert expected and collect_sorted(
            serving.fold_in_user_factors(spark, odd_dir, str(tmp_path))
        ) == [
            (user, factor_index, n_ratings, pytest.approx(factor, abs=1e-9))
            for user, (n_ratings, vector) in expected.items()
            for factor_index, factor in enumerate(vector, start=1)
        ]
    written = read_output(spark, str(tmp_path)).table("user_factors").collect()
    assert (
        len(written) == len(dict(written))
        and user_factors.items() <= dict(written).items()
    )
    assert all(
        dict(written)[user] == pytest.approx(expected[user][1]) for user in expected
    )


def test_retraining_promotes_better_models_without_reading_holdout(
    spark, small_dir, tmp_path
):
    decisions_df = serving.retrain_and_promote(
        spark, copy_without_table(small_dir, "holdout_ratings", tmp_path)
    )
    factors, effects = decisions_df.orderBy("model").collect()
    assert effects.rmse_saved == expected_rmse(
        serving_sql.PREDICT_FROM_SAVED_EFFECTS, small_dir
    )
    assert factors.rmse_saved == expected_rmse(
        serving_sql.PREDICT_FROM_SAVED_FACTORS, small_dir
    )
    assert effects.rmse_new == expected_rmse(REGULARIZED_ON_TEST, small_dir)
    assert effects.promoted == (effects.rmse_new < effects.rmse_saved)
    assert factors.promoted and factors.rmse_new <= 0.9 * factors.rmse_saved
    train_pdf, test_pdf = (
        read_valid_ratings(small_dir, name) for name in ("ratings", "test_ratings")
    )
    assert effects[1:3] == (len(train_pdf), len(test_pdf))
    assert factors[1:3] == (
        len(train_pdf.dropna(subset=["user_id", "movie_id"])),
        len(test_pdf),
    )


def test_best_models_are_published_and_survive_interrupted_retraining(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = [
        read_table(spark, odd_dir, n)
        for n in ("ratings", "test_ratings", "movies", *SAVED_MODEL_TABLES)
    ]
    model_dir = str(tmp_path)
    underfit_settings = FactorSettings(2, 1000.0, 1000.0)
    decisions_df = serving.run_retraining(
        *tables, model_dir, settings=underfit_settings, n_iterations=1
    )
    factors, effects = decisions_df.orderBy("model").collect()
    assert effects.promoted and not factors.promoted

    def failing_commit(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "commit", failing_commit)
        serving.run_retraining(*tables, model_dir, lam=50.0, n_iterations=1)
    jobs = serving.predict_from_saved_effects, serving.predict_from_saved_factors
    predictions = (job(spark, odd_dir, model_dir=model_dir).toPandas() for job in jobs)
    rmses = [root_mean_square(pdf["rating"] - pdf["pred"]) for pdf in predictions]
    assert rmses == pytest.approx([effects.rmse_new, factors.rmse_saved])


def test_neighbour_predictions_are_independent_of_partitioning(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELLS_PER_STRIP", 80)
    monkeypatch.setattr(neighbours, "RATINGS_PER_PART", 70)
    sql = neighbourhood_sql.PREDICT_BY_NEIGHBOURS
    predictions_df = neighbourhood.predict_by_neighbours(spark, odd_dir, str(tmp_path))
    assert_same_rows(predictions_df, run_sql(sql, odd_dir))
    expected_metrics = {
        "base_rmse": expected_rmse(sql, odd_dir, "base_pred"),
        "rmse": expected_rmse(sql, odd_dir),
    }
    assert read_output(spark, str(tmp_path)).summary == expected_metrics


def test_shuffle_files_are_cleaned_up_between_similarity_blocks(spark, monkeypatch):
    n_users = 3 * spark.sparkContext.defaultParallelism
    residuals_df = spark.range(4 * n_users).selectExpr(
        "id DIV 4 AS user_id", "id % 4 AS movie_id", "1D AS residual"
    )
    monkeypatch.setattr(neighbours, "CELLS_PER_STRIP", 6)
    monkeypatch.setattr(neighbours, "RATINGS_PER_PART", 12)
    original_similarities = neighbours._similarities
    shuffle_snapshots = []

    def similarities_spy(*args):
        shuffle_snapshots.append(list_shuffle_ids(spark))
        return original_similarities(*args)

    monkeypatch.setattr(neighbours, "_similarities", similarities_spy)
    adjustments_df = neighbours.compute_neighbour_adjustments(
        residuals_df, residuals_df, 2, 1.0
    ).frame
    assert (
        collect_sorted(adjustments_df.select("n_neighbours", "shift"))
        == [(2, 1.0)] * 4 * n_users
    )
    assert len(shuffle_snapshots) == 3 and shuffle_snapshots[2] <= shuffle_snapshots[0]
