import numpy as np
import pandas as pd
import pytest

from starcast.models import effects_sql
from starcast.models.effect_fitting import fit_effects
from starcast.models.effects import EFFECT_KEYS, ID_EFFECTS, MAIN_EFFECTS, EffectModel
from starcast.models.joint_effects import ConvergenceError
from starcast.operators.frames import local_table
from starcast.plans import effects, evaluation, predictions, serving, tuning, tuning_sql
from starcast.plans.inputs import RatingData
from starcast.sources.outputs import read_output
from starcast.sources.sized import BROADCAST_BYTES_KEY, materialize
from starcast.sources.tables import RATING_SCHEMA
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_valid_ratings,
    recorded_plans,
    root_mean_square,
    run_sql,
    settings,
    collect_sorted,
    write_tables,
)

NEW_YEAR_2020 = 1_577_836_800


@pytest.mark.parametrize(("lam", "size"), [(0, 1.0), (2, 0.5)])
def test_regularization_shrinks_effects_towards_zero(spark, lam, size):
    rows = [(1, 1, 4.0, 0), (2, 1, 4.0, 0), (1, 2, 2.0, 0), (2, 2, 2.0, 0)]
    model = fit_effects(local_table(spark, rows, RATING_SCHEMA), ["movie"], lam)
    assert (model.mu, model.n_ratings) == (3.0, 4)
    assert collect_sorted(model.tables["movie"].frame) == [(1, 2, size), (2, 2, -size)]


@pytest.mark.parametrize(
    ("names", "lam", "complaint"),
    [(["movie"], -1, "negative"), (["genres"], 0, "catalog"), (["mood"], 0, "unknown")],
)
def test_fit_effects_rejects_invalid_arguments(spark, names, lam, complaint):
    with pytest.raises(ValueError, match=complaint):
        fit_effects(local_table(spark, [], RATING_SCHEMA), names, lam)


def test_effects_can_be_fitted_in_any_order(spark, odd_dir):
    effect_order = ["weekday", "genres", "movie", "year", "user", "week"]
    expected_sql = f"""
        WITH {effects_sql.build_effect_ctes(effect_order, 3)}
        SELECT k AS rating_week, n AS n_ratings, b AS effect FROM week_effect"""
    model = RatingData(spark, odd_dir).fit(effect_order, lam=3)
    assert_same_rows(model.tables["week"].frame, run_sql(expected_sql, odd_dir))


def test_cross_validation_matches_sql_when_user_effects_exceed_broadcast_limit(
    spark, odd_dir
):
    expected_sql = f"""
        SELECT lam, n_rows, cv_rmse FROM ({tuning_sql.CROSS_VALIDATED_LAMBDA})
        WHERE lam IN (0, 7)"""
    with settings(spark, {BROADCAST_BYTES_KEY: "5000"}):
        actual_df = tuning.cross_validated_lambda(spark, odd_dir, lams=[0, 7]).drop(
            "is_best"
        )
        assert_same_rows(actual_df, run_sql(expected_sql, odd_dir))


def cross_validation_by_sql(data_dir):
    query = f"SELECT lam, n_rows, cv_rmse FROM ({tuning_sql.CROSS_VALIDATED_LAMBDA})"
    return run_sql(f"{query} WHERE lam IN (0, 7)", data_dir)


def test_cross_validation_does_not_replicate_ratings_per_fold(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("starcast.operators.joins._PROBE_SHARE", 1.0)
    monkeypatch.setattr("starcast.operators.joins._HOT_PROBE_ROWS", 20)
    monkeypatch.setattr("starcast.models.fold_sums._RATINGS_PER_BLOCK", 5)
    monkeypatch.setattr("starcast.models.fold_sums._CELLS_PER_TASK", 12)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    with settings(spark, small_batch_conf), recorded_plans() as plans:
        actual_df = tuning.cross_validated_lambda(spark, odd_dir, lams=[0, 7]).drop(
            "is_best"
        )
    assert not any("Generate" in plan or "Expand" in plan for plan in plans)
    assert_same_rows(actual_df, cross_validation_by_sql(odd_dir))


def test_cross_validation_matches_sql_when_movie_effects_exceed_broadcast_limit(
    spark, tmp_path
):
    rows = [(i % 7 or None, i % 23, i % 11 / 2, NEW_YEAR_2020 + i) for i in range(200)]
    data_dir = write_tables(tmp_path, ratings=rows, movies=[(1, "One", "Drama")])
    with settings(spark, {BROADCAST_BYTES_KEY: "2000"}):
        actual_df = tuning.cross_validated_lambda(spark, data_dir, lams=[0, 7]).drop(
            "is_best"
        )
        assert_same_rows(actual_df, cross_validation_by_sql(data_dir))


def test_scoring_prunes_columns_and_avoids_shuffle(spark, small_dir):
    plan = get_physical_plan(
        predictions.predict_movie_user(spark, small_dir).select("pred")
    )
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "GreaterThanOrEqual(rating,0.0)" in plan
    assert "hashpartitioning" not in plan


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write sparse, noisy synthetic ratings whose optimal lambda is 0.5**2 / 0.25**2 = 4."""
    rng = np.random.default_rng(3)
    user_effects, movie_effects = rng.normal(0, 0.25, (2, 1000))

    def generate_ratings(n_rows):
        user_ids, movie_ids = rng.integers(1000, size=(2, n_rows))
        ratings = (
            2.5
            + user_effects[user_ids]
            + movie_effects[movie_ids]
            + rng.normal(0, 0.5, n_rows)
        )
        return zip(
            user_ids.tolist(), movie_ids.tolist(), ratings.tolist(), [0] * n_rows
        )

    folder = tmp_path_factory.mktemp("planted")
    return write_tables(
        folder, ratings=generate_ratings(8000), test_ratings=generate_ratings(8000)
    )


def test_lambda_search_recovers_optimal_lambda_and_saves_best_model(
    spark, planted_dir, tmp_path
):
    (best,) = (
        tuning.lambda_search(spark, planted_dir, str(tmp_path))
        .where("is_best")
        .collect()
    )
    assert 3 <= best.lam <= 6
    assert EffectModel.load(spark, str(tmp_path)).lam == best.lam
    rescored_df = serving.predict_from_saved_effects(
        spark, planted_dir, model_dir=str(tmp_path)
    )
    known_pdf = rescored_df.where("NOT imputed").toPandas()
    assert root_mean_square(known_pdf["rating"] - known_pdf["pred"]) == pytest.approx(
        best.rmse, abs=1e-12
    )


def test_lambda_search_breaks_ties_by_smallest_lambda(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ratings=[(1, 1, 3.0, 0)], test_ratings=[(1, 1, 4.0, 0)]
    )
    curve_df = tuning.lambda_search(spark, data_dir, lams=[2, 0.5, 1]).select(
        "lam", "is_best"
    )
    assert collect_sorted(curve_df) == [(0.5, True), (1.0, False), (2.0, False)]


def test_known_week_in_unseen_year_yields_no_best_lambda(spark, tmp_path):
    train_rows = [
        (1, 1, 3.0, NEW_YEAR_2020 - 1),
        (1, 1, 4.0, NEW_YEAR_2020 - 7 * 86_400),
    ]
    data_dir = write_tables(
        tmp_path, ratings=train_rows, test_ratings=[(1, 1, 4.0, NEW_YEAR_2020)]
    )
    curve_df = tuning.lambda_search(spark, data_dir, str(tmp_path / "out"), lams=[0, 1])
    assert collect_sorted(curve_df) == [
        (0.0, 1, 1, None, False),
        (1.0, 1, 1, None, False),
    ]
    assert read_output(spark, str(tmp_path / "out")).summary["lam"] is None


def test_reports_handle_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    scoreboard_df = evaluation.effect_model_scoreboard(spark, data_dir).select(
        "n_rows", "rmse"
    )
    grid_df = tuning.separate_lambda_grid(spark, data_dir).select(
        "n_rows", "rmse", "is_best"
    )
    assert collect_sorted(scoreboard_df) == [(0, None)] * 9
    assert collect_sorted(grid_df) == [(0, None, False)] * 121
    assert tuning.lambda_coarse_to_fine(spark, data_dir).isEmpty()
    assert evaluation.yearly_backtest(spark, data_dir).isEmpty()


def test_joint_effects_match_closed_form_ridge_solution(spark, odd_dir, tmp_path):
    effects_df = effects.converged_movie_user_effects(
        spark, odd_dir, str(tmp_path), tolerance=1e-7
    )
    entities = effects_df.collect()
    ratings_pdf = read_valid_ratings(odd_dir, "ratings")

    def build_indicator(side, entity_id):
        ids = ratings_pdf[f"{side}_id"]
        return (
            ids.isna() if entity_id is None else ids.eq(entity_id).fillna(False)
        ).astype(float)

    design = np.column_stack(
        [build_indicator(entity.side, entity.entity_id) for entity in entities]
    )
    centered = ratings_pdf["rating"] - ratings_pdf["rating"].mean()
    expected = np.linalg.solve(
        design.T @ design + 5.25 * np.eye(len(entities)), design.T @ centered
    )
    assert (design.sum(axis=1) == 2).all()
    assert [entity.n_ratings for entity in entities] == design.sum(axis=0).tolist()
    assert [entity.effect for entity in entities] == pytest.approx(expected, abs=1e-5)
    assert 0 < read_output(spark, str(tmp_path)).summary["n_sweeps"] < 15


def test_joint_effects_sweep_does_not_shuffle_by_user(spark, odd_dir, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df).partition("InMemoryRelation")[0])
        return materialize(df)

    monkeypatch.setattr(
        "starcast.models.joint_effects.materialize", record_plan_and_materialize
    )
    effects.converged_movie_user_effects(spark, odd_dir, tolerance=0.1)
    assert len(plans) > 2 and not any(
        "hashpartitioning(user_id" in plan for plan in plans
    )


def test_joint_effects_raise_when_not_converged(spark, odd_dir):
    with pytest.raises(ConvergenceError):
        effects.converged_movie_user_effects(
            spark, odd_dir, tolerance=1e-12, max_sweeps=1
        )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_forward_selection_matches_pandas_reference(request, spark, data):
    data_dir = request.getfixturevalue(data)
    keys_sql = ", ".join(
        f"coalesce('=' || {EFFECT_KEYS[name]}, '') AS {name}" for name in MAIN_EFFECTS
    )
    train, test = (
        run_sql(f"SELECT rating, {keys_sql} FROM {source}", data_dir).to_pandas()
        for source in (
            effects_sql.TRAIN,
            effects_sql.filter_known_keys(effects_sql.TEST, MAIN_EFFECTS),
        )
    )
    residuals, errors = (
        pdf["rating"] - train["rating"].mean() for pdf in (train, test)
    )
    step_rmses = {"mean": root_mean_square(errors)}
    while candidates := [name for name in MAIN_EFFECTS if name not in step_rmses]:
        groups = {name: residuals.groupby(train[name]) for name in candidates}
        fits = {
            name: group.sum() / (group.size() + 5.25) for name, group in groups.items()
        }
        candidate_rmses = {
            name: root_mean_square(errors - test[name].map(fits[name]))
            for name in candidates
        }
        best = min(candidate_rmses, key=candidate_rmses.get)
        if root_mean_square(errors) - candidate_rmses[best] <= 1e-6:
            break
        residuals, errors = residuals - train[best].map(fits[best]), errors - test[
            best
        ].map(fits[best])
        step_rmses[best] = candidate_rmses[best]

    actual_pdf = (
        tuning.forward_effect_selection(spark, data_dir).orderBy("step").toPandas()
    )
    assert actual_pdf["effect_name"].tolist() == list(step_rmses)
    assert actual_pdf["rmse"].tolist() == pytest.approx(
        list(step_rmses.values()), abs=1e-9
    )
    assert actual_pdf["improvement"].tolist() == pytest.approx(
        list(-pd.Series(step_rmses).diff().fillna(0))
    )


def test_save_and_load_preserves_predictions(spark, odd_dir, tmp_path):
    data = RatingData(spark, odd_dir)
    fitted = data.fit(ID_EFFECTS, lam=2)
    fitted.save(spark, str(tmp_path))
    loaded = EffectModel.load(spark, str(tmp_path))
    assert (loaded.mu, loaded.lam, tuple(loaded.tables)) == (fitted.mu, 2, ID_EFFECTS)
    assert_same_rows(loaded.predict(data.test), fitted.predict(data.test), tolerance=0)
