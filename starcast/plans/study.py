"""The end-to-end study and its two final models: regularized effects and matrix factorization."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from starcast import defaults
from starcast.functions import metrics
from starcast.functions.ratings import RATING_COLUMNS
from starcast.models.blend import fit_blend
from starcast.models.effects import TEST_FILTER_EFFECTS, EffectModel, has_effects
from starcast.models.factors import (
    STANDARD_GRID,
    FactorModel,
    FactorSettings,
    filter_matrix_ratings,
    train_factors,
)
from starcast.models.reports import summarize_imputation
from starcast.operators.features import with_calendar
from starcast.operators.frames import aggregate_rows, local_table, union_all
from starcast.operators.summaries import impute_with_mean
from starcast.plans.evaluation import write_effect_study
from starcast.plans.factorization import publish_factorization_study
from starcast.plans.inputs import RatingData
from starcast.plans.preparation import run_preparation
from starcast.plans.tuning import write_lambda_search
from starcast.session import run_concurrently
from starcast.sources.outputs import (
    Draft,
    OutputSnapshot,
    begin_transaction,
    resolve_output_folder,
    publish,
    publish_idempotently,
)
from starcast.sources.scratch import releasing_spills

# The rating count effect (step 9) is not carried forward: regularization (step 10) extends step 8.
_REGULARIZED_STEP = 10
_REGULARIZED_BASELINE = 8
_FACTORIZATION_STEP = 11


def _train_final_models(
    data: RatingData, lam: float
) -> tuple[EffectModel, FactorModel]:
    effects, factors = run_concurrently(
        data.spark,
        lambda: data.fit(lam=lam),
        lambda: train_factors(filter_matrix_ratings(data.train)),
    )
    return effects, factors


def _predict_with_both_models(
    effects: EffectModel | None, factors: FactorModel, df: DataFrame
) -> DataFrame:
    """Add ``pred`` and ``pred_factors``, sharing the parameter joins between both models."""
    joined = factors.attach(df, effects.entries() if effects else ())
    pred = effects.prediction() if effects else lit(None).cast("double")
    return joined.withColumns({"pred": pred, "pred_factors": factors.prediction()})


def _compare_on_holdout(test_scores: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each final model's holdout RMSE to its ``n_test`` and ``rmse_test``."""
    rmse_by_model = {
        "regularized": metrics.imputed_rmse(col("pred")),
        "factorization": metrics.rmse(col("pred_factors")),
    }
    holdout_scores = aggregate_rows(
        predictions,
        (
            {"model": name, "n_holdout": metrics.count_rows(), "rmse_holdout": rmse}
            for name, rmse in rmse_by_model.items()
        ),
    )
    return test_scores.join(holdout_scores, "model").selectExpr(
        "model",
        "n_test",
        "n_holdout",
        "rmse_test",
        "rmse_holdout",
        "rmse_test - rmse_holdout AS comparison",
        f"rmse_holdout < {defaults.TARGET_RMSE}D AS meets_target",
    )


@releasing_spills()
def holdout_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Compare each final model's holdout RMSE with its test RMSE and with the target."""
    data = RatingData(spark, data_dir)
    effects, factors = _train_final_models(data, lam)
    test, holdout = (
        _predict_with_both_models(effects, factors, data.keyed(df))
        for df in (data.test, data.holdout)
    )
    predictions = {"regularized": col("pred"), "factorization": col("pred_factors")}
    test_scores = aggregate_rows(
        test.where(has_effects(TEST_FILTER_EFFECTS)),
        (
            {
                "model": name,
                "n_test": metrics.count_rows(),
                "rmse_test": metrics.rmse(pred),
            }
            for name, pred in predictions.items()
        ),
    )
    comparison = _compare_on_holdout(test_scores, holdout)
    return publish(spark, out_dir, comparison=comparison).table("comparison")


def blend_finalists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Fit blend weights for the two final models on the test set, then predict the holdout set."""
    data = RatingData(spark, data_dir)
    effects, factors = _train_final_models(data, lam)

    def predict_with_both(df: DataFrame) -> DataFrame:
        return factors.attach(data.keyed(df), effects.entries()).select(
            *RATING_COLUMNS,
            effects.lenient_prediction().alias("pred_effects"),
            factors.prediction().alias("pred_factors"),
        )

    blend = fit_blend(predict_with_both(data.test), ["pred_effects", "pred_factors"])
    txn = factors.write_to(effects.write_to(begin_transaction(spark, out_dir)))
    txn.report(blend=asdict(blend)).commit()
    return predict_with_both(data.holdout).withColumns(
        {
            "w_constant": lit(blend.constant),
            "w_effects": lit(blend.weights["pred_effects"]),
            "w_factors": lit(blend.weights["pred_factors"]),
            "pred": blend.prediction(),
        }
    )


def full_study(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    out_dir: str | None = None,
    holdout_seed: int = defaults.HOLDOUT_SEED,
    test_seed: int = defaults.TEST_SEED,
    factor_seed: int = defaults.FACTOR_SEED,
    lams: Sequence[float] = defaults.LAMBDA_GRID,
    grid: Sequence[FactorSettings] = STANDARD_GRID,
    holdout_share: Fraction = defaults.HOLDOUT_FRACTION,
    test_share: Fraction = defaults.TEST_FRACTION,
    tuning_iterations: int = defaults.TUNING_ITERATIONS,
    n_iterations: int = defaults.TRAINING_ITERATIONS,
) -> DataFrame:
    """Run the study end to end, from the two raw text files to the scoreboard of eleven models.

    The stages publish to the subfolders ``datasets``, ``effects``, ``regularized`` and
    ``factorization``. The root folder holds the ``scoreboard``, the holdout ``comparison`` and
    ``holdout_summary``, which summarizes the regularized predictions before and after imputation.
    The holdout is read only after all tuning and training. A rerun skips completed stages.
    """
    folder = resolve_output_folder(spark, out_dir)
    split_args = holdout_seed, test_seed, holdout_share, test_share
    datasets = run_preparation(
        spark, ratings_path, movies_path, f"{folder}/datasets", *split_args
    )
    iteration_counts = tuning_iterations, n_iterations
    train, test, movies = map(datasets.table, ("train", "test", "movies"))

    def run_stage(
        path: str, write_fn: Callable[[Draft], object], **settings: object
    ) -> OutputSnapshot:
        return publish_idempotently(
            spark, path, {"datasets": datasets.summary["inputs"], **settings}, write_fn
        )

    unregularized, regularized, factorization = run_concurrently(
        spark,
        lambda: run_stage(
            f"{folder}/effects",
            lambda txn: write_effect_study(txn, train, test, movies, diagnostics=True),
        ),
        lambda: run_stage(
            f"{folder}/regularized",
            lambda txn: write_lambda_search(txn, train, test, movies, lams),
            lams=list(lams),
        ),
        lambda: publish_factorization_study(
            train, test, f"{folder}/factorization", grid, factor_seed, *iteration_counts
        ),
    )

    def write_evaluation(txn: Draft) -> None:
        txn.write(**_judge_finalists(datasets, regularized, factorization))
        scoreboard = _build_full_scoreboard(
            unregularized.table("scoreboard"), txn.table("comparison")
        )
        txn.write(scoreboard=scoreboard)

    model_inputs = [regularized.summary["inputs"], factorization.summary["inputs"]]
    return (
        run_stage(folder, write_evaluation, finalists=model_inputs)
        .table("scoreboard")
        .orderBy("step")
    )


def _judge_finalists(
    datasets: OutputSnapshot, regularized: OutputSnapshot, factorization: OutputSnapshot
) -> dict[str, DataFrame]:
    """Evaluate the saved final models and return the ``comparison`` and ``holdout_summary``."""
    spark = datasets.spark
    factor_scores = factorization.table("scores").first()
    test_scores = local_table(
        spark,
        [
            ("regularized", regularized.summary["n_test"], regularized.summary["rmse"]),
            ("factorization", factor_scores.n_test, factor_scores.rmse),
        ],
        "model string, n_test bigint, rmse_test double",
    )
    effects = (
        None
        if regularized.summary["lam"] is None
        else EffectModel.read_from(regularized)
    )
    factors = FactorModel.load(spark, f"{factorization.folder}/model")
    predictions = _predict_with_both_models(
        effects, factors, with_calendar(datasets.table("holdout"))
    )
    imputed = impute_with_mean(predictions.select("rating", "pred", "pred_factors"))
    return {
        "comparison": _compare_on_holdout(test_scores, imputed),
        "holdout_summary": summarize_imputation(imputed),
    }


def _build_full_scoreboard(
    effect_scores: DataFrame, comparison: DataFrame
) -> DataFrame:
    """Return all eleven steps, each with its RMSE improvement over its baseline step."""
    step = col("step")
    is_regularized = col("model") == "regularized"
    final_scores = comparison.select(
        when(is_regularized, _REGULARIZED_STEP)
        .otherwise(_FACTORIZATION_STEP)
        .alias("step"),
        "model",
        col("rmse_test").alias("rmse"),
        "rmse_holdout",
        "comparison",
    )
    scoreboard = union_all(
        [effect_scores.select("step", "model", "rmse"), final_scores]
    )
    baselines = scoreboard.selectExpr("step AS baseline_step", "rmse AS baseline_rmse")
    previous_step = greatest(step - 1, lit(1))
    with_baseline_step = scoreboard.withColumn(
        "baseline_step",
        when(is_regularized, _REGULARIZED_BASELINE).otherwise(previous_step),
    )
    return with_baseline_step.join(baselines, "baseline_step").selectExpr(
        "step",
        "model",
        "baseline_step",
        "rmse",
        "baseline_rmse - rmse AS improvement",
        "rmse_holdout",
        "comparison",
    )
