import math

import numpy as np
import pytest

from starcast.functions.ratings import RATING_COLUMNS
from starcast.models.effects import EffectModel
from starcast.models.effects_sql import (
    HOLDOUT,
    SIX_EFFECT_NAMES,
    build_effect_ctes,
    impute_predictions,
    score_rows,
)
from starcast.models.factors import FactorModel, FactorSettings
from starcast.plans import (
    evaluation_sql,
    predictions_sql,
    preparation,
    study,
    tuning_sql,
)
from starcast.plans.inputs import RatingData
from starcast.sources.outputs import read_output
from tests.support import (
    assert_same_rows,
    root_mean_square,
    run_sql,
    list_scratch_tables,
    collect_sorted,
    write_lines,
    write_tables,
)

STAGES = (
    "datasets",
    "effects",
    "regularized",
    "factorization/tuning",
    "factorization/model",
)


def read_raw_lines(data_dir, table):
    return run_sql(f"SELECT raw_line FROM {table} ORDER BY line_no", data_dir)[
        0
    ].to_pylist()


@pytest.fixture(scope="module")
def text_files(medium_dir, tmp_path_factory):
    text_dir = tmp_path_factory.mktemp("text")
    tables = ("rating_lines", "movie_lines")
    return [
        write_lines(text_dir / f"{table}.dat", read_raw_lines(medium_dir, table))
        for table in tables
    ]


@pytest.fixture(scope="module")
def finished_study(spark, text_files, tmp_path_factory):
    """Interrupt a study before its last stage, resume it, and return its directory and scoreboard."""

    def failing_stage(*_):
        raise InterruptedError

    study_dir = str(tmp_path_factory.mktemp("study"))
    grid = [FactorSettings(10, 0.1, 0.1)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "_judge_finalists", failing_stage)
        study.full_study(spark, *text_files, study_dir, grid=grid)
    return study_dir, study.full_study(spark, *text_files, study_dir, grid=grid)


def assert_stratified(pdf, is_sampled, one_in):
    edges = np.unique(np.quantile(pdf["rating"], [0, 0.25, 0.5, 0.75, 1]))
    strata = np.maximum(1, np.searchsorted(edges, pdf["rating"]))
    for _, mask in is_sampled.groupby(strata):
        assert mask.sum() == math.ceil(len(mask) / one_in)


def test_preparation_ignores_line_order_but_detects_changed_files(
    spark, small_dir, tmp_path
):
    lines = read_raw_lines(small_dir, "rating_lines")
    out_dir = str(tmp_path / "out")
    movies_path = write_lines(
        tmp_path / "movies.dat", read_raw_lines(small_dir, "movie_lines")
    )
    original_df, reversed_df = (
        preparation.prepare_datasets(
            spark, write_lines(tmp_path / "r.dat", input_lines), movies_path, out_dir
        )
        for input_lines in (lines, lines[::-1])
    )
    assert read_output(spark, out_dir).version == 2
    assert_same_rows(reversed_df, original_df)


def test_preparation_accepts_custom_split_fractions_and_cleans_up_scratch_tables(
    spark, text_files
):
    tables_before = list_scratch_tables(spark)
    fractions = {"holdout_share": 0.25, "test_share": 0.5}
    pdf = preparation.prepare_datasets(spark, *text_files, **fractions).toPandas()
    pool_pdf = pdf[pdf["subset"] != "holdout"]
    assert (
        0.74 < len(pool_pdf) / len(pdf) < 0.76
        and list_scratch_tables(spark) == tables_before
    )
    assert_stratified(pool_pdf, pool_pdf["subset"] != "train", one_in=2)


def test_restarted_study_skips_completed_stages(spark, finished_study):
    study_dir, _ = finished_study
    assert [read_output(spark, f"{study_dir}/{stage}").version for stage in STAGES] == [
        1
    ] * 5
    diagnostics = read_output(spark, f"{study_dir}/effects")
    expected_counts = {
        "histograms": 7 * 30,
        "prediction_summary": 6,
        "imputation_summary": 2,
    }
    assert {
        name: diagnostics.count(name) for name in expected_counts
    } == expected_counts


def test_study_metrics_match_published_datasets(spark, finished_study, tmp_path):
    study_dir, scoreboard_df = finished_study
    datasets = read_output(spark, f"{study_dir}/datasets")
    split_by_table = {
        "ratings": "train",
        "test_ratings": "test",
        "holdout_ratings": "holdout",
    }
    rows_by_table = {
        table: collect_sorted(datasets.table(name).select(*RATING_COLUMNS))
        for table, name in split_by_table.items()
    }
    data_dir = write_tables(
        tmp_path, movies=collect_sorted(datasets.table("movies")), **rows_by_table
    )

    unregularized = run_sql(evaluation_sql.EFFECT_MODEL_SCOREBOARD, data_dir)
    columns = ["step", "model", "rmse", "improvement"]
    assert_same_rows(
        scoreboard_df.where("step <= 9").select(columns), unregularized.select(columns)
    )
    regularized = scoreboard_df.where("step = 10").first()
    (best,) = run_sql(
        f"FROM ({tuning_sql.LAMBDA_SEARCH}) WHERE is_best", data_dir
    ).to_pylist()
    predictions_query = f"WITH {build_effect_ctes(SIX_EFFECT_NAMES, best['lam'])} FROM {impute_predictions(score_rows(HOLDOUT, SIX_EFFECT_NAMES))}"
    holdout_pdf = run_sql(predictions_query, data_dir).to_pandas()
    expected = [
        best["rmse"],
        root_mean_square(holdout_pdf["rating"] - holdout_pdf["pred"]),
    ]
    assert [regularized.rmse, regularized.rmse_holdout] == pytest.approx(
        expected, abs=1e-9
    )
    after, before = (
        read_output(spark, study_dir)
        .table("holdout_summary")
        .orderBy("stage")
        .collect()
    )
    assert (before.n_missing, after.n_missing) == (holdout_pdf["imputed"].sum(), 0)
    assert after.pred_median == pytest.approx(holdout_pdf["pred"].median(), abs=1e-9)


def test_each_study_step_is_measured_against_its_baseline(finished_study):
    steps = {row.step: row for row in finished_study[1].collect()}
    assert [row.baseline_step for row in steps.values()] == [
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        10,
    ]
    for row in steps.values():
        assert row.improvement == steps[row.baseline_step].rmse - row.rmse
        assert row.comparison == (
            row.rmse - row.rmse_holdout if row.step >= 10 else None
        )
    assert (
        steps[11].rmse < steps[10].rmse < steps[8].rmse < steps[2].rmse < steps[1].rmse
    )


def test_factorization_outperforms_effect_model_on_holdout(spark, medium_dir):
    factors, effects = (
        study.holdout_comparison(spark, medium_dir).orderBy("model").collect()
    )
    test_pdf = run_sql(predictions_sql.PREDICT_REGULARIZED, medium_dir).to_pandas()
    holdout_pdf = run_sql(
        predictions_sql.HOLDOUT_REGULARIZED_PREDICTIONS, medium_dir
    ).to_pandas()
    expected = [
        root_mean_square(pdf["rating"] - pdf["pred"]) for pdf in (test_pdf, holdout_pdf)
    ]

    assert [effects.rmse_test, effects.rmse_holdout] == pytest.approx(
        expected, abs=1e-9
    )
    assert (
        factors.rmse_test < effects.rmse_test
        and factors.rmse_holdout < effects.rmse_holdout
    )
    for row in (factors, effects):
        assert (row.n_test, row.n_holdout) == (len(test_pdf), len(holdout_pdf))
        assert row.comparison == row.rmse_test - row.rmse_holdout
        assert row.meets_target == (row.rmse_holdout < 0.8649)


def test_blend_weights_match_least_squares_fit_on_test_set(spark, small_dir, tmp_path):
    blended_pdf = study.blend_finalists(spark, small_dir, str(tmp_path)).toPandas()
    data = RatingData(spark, small_dir)
    effect_model, factor_model = (
        model.load(spark, str(tmp_path)) for model in (EffectModel, FactorModel)
    )
    test_df = factor_model.predict(effect_model.attach(data.keyed(data.test)))
    test_matrix = (
        test_df.select(effect_model.lenient_prediction(), "pred", "rating")
        .toPandas()
        .to_numpy()
    )
    design_matrix = np.column_stack([np.ones(len(test_matrix)), test_matrix[:, :2]])
    weights = np.linalg.lstsq(design_matrix, test_matrix[:, 2])[0]

    assert np.allclose(blended_pdf[["w_constant", "w_effects", "w_factors"]], weights)
    base_predictions = blended_pdf[["pred_effects", "pred_factors"]]
    assert np.allclose(blended_pdf["pred"], weights[0] + base_predictions @ weights[1:])
    best_base_rmse = min(
        root_mean_square(blended_pdf["rating"] - base_predictions[name])
        for name in base_predictions
    )
    assert (
        root_mean_square(blended_pdf["rating"] - blended_pdf["pred"])
        <= 1.01 * best_base_rmse
    )
