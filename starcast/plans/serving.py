"""Model serving: batch scoring, fold-in of new users, and retraining with model promotion.

Models are loaded from the data directory's ``saved_effects``, ``saved_user_factors`` and
``saved_movie_factors`` tables. Given a ``model_dir``, the scoring jobs instead use the models
published there, e.g. by ``retrain_and_promote``. Predictions aren't clipped to the rating scale.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from starcast import defaults
from starcast.functions import metrics
from starcast.functions.ratings import ID_COLUMNS, RATING_COLUMNS, is_valid_rating
from starcast.models.effect_fitting import fit_effects
from starcast.models.effects import MAIN_EFFECTS, EffectModel
from starcast.models.factors import (
    STANDARD_SETTINGS,
    FactorModel,
    FactorSettings,
    filter_matrix_ratings,
    train_factors,
)
from starcast.models.fold_in import fit_user_vectors
from starcast.models.reports import summarize_imputation
from starcast.models.saved import (
    effects_from_entries,
    factors_from_vectors,
    filter_valid_vectors,
)
from starcast.operators.features import with_effect_keys
from starcast.operators.frames import local_table, union_all
from starcast.operators.joins import lookup, lookup_distinct
from starcast.operators.summaries import impute_with_mean
from starcast.plans.inputs import RatingData, genres_catalog
from starcast.session import map_concurrently, run_concurrently
from starcast.sources.outputs import begin_transaction, publish
from starcast.sources.scratch import releasing_spills, spill
from starcast.sources.sized import materialize
from starcast.sources.tables import read_table

_SAVED_TABLES = ("saved_effects", "saved_user_factors", "saved_movie_factors")


@releasing_spills()
def predict_from_saved_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the test ratings with the saved six-effect model. The training table isn't read.

    Rows with a missing effect get the mean of the non-null predictions and are flagged ``imputed``.
    """
    data = RatingData(spark, data_dir)
    predictions = data.saved_effects(model_dir).predict(data.keyed(data.test))
    imputed = impute_with_mean(predictions.select(*RATING_COLUMNS, "pred"))
    return publish(spark, out_dir, predictions=imputed).table("predictions")


@releasing_spills()
def predict_from_saved_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the test ratings with the saved factor vectors. The training table isn't read.

    Rows missing a valid user or movie vector get the saved training mean and are flagged ``is_cold``.
    """
    data = RatingData(spark, data_dir)
    predictions = data.saved_factors(model_dir).predict(data.test)
    return publish(spark, out_dir, predictions=predictions).table("predictions")


@releasing_spills()
def score_rows(
    effects: EffectModel,
    factors: FactorModel,
    movies: DataFrame,
    rows: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """Score any table that has ``user_id``, ``movie_id`` and ``rated_at`` with both models.

    Preserves all input rows and columns, adding ``pred_effects``, ``imputed``, ``pred_factors`` and
    ``is_cold``. Any ``rating`` column is ignored for scoring. Publishes these ``predictions`` and a
    ``summary`` of the effect model's predictions before and after imputation.
    """
    keys = rows.select(*ID_COLUMNS, "rated_at", struct("*").alias("row"))
    joined = factors.attach(
        with_effect_keys(keys, genres_catalog(movies)), effects.entries()
    )
    imputed = impute_with_mean(
        joined.select("row", "affinity", effects.prediction().alias("pred"))
    )
    scored_struct = (
        col("row")
        .withField("pred_effects", col("pred"))
        .withField("imputed", col("imputed"))
        .withField("pred_factors", factors.prediction())
        .withField("is_cold", isnull("affinity"))
    )
    unrated = imputed.select(
        "pred", "imputed", lit(None).cast("double").alias("rating")
    )
    tables = {
        "predictions": imputed.select(scored_struct.alias("scored")).select("scored.*"),
        "summary": summarize_imputation(unrated).drop("rmse"),
    }
    return publish(rows.sparkSession, out_dir, **tables).table("predictions")


def score_unrated_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    rows_path: str | None = None,
) -> DataFrame:
    """Score every input row with both saved models, whether or not it has a rating.

    Reads the Parquet table at ``rows_path`` or, by default, the unfiltered holdout table.
    """
    data = RatingData(spark, data_dir)
    if rows_path:
        rows = spark.read.parquet(rows_path)
    else:
        rows = read_table(spark, data_dir, "holdout_ratings")
    models = data.saved_effects(model_dir), data.saved_factors(model_dir)
    return score_rows(*models, data.movies, rows, out_dir)


@releasing_spills()
def fold_in_user_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit factor vectors for feed users who have no valid saved vector, without retraining.

    Deduplicates the events, upserts the new vectors into the saved table (replacing these users'
    invalid ones) and publishes the result as ``user_factors``. Returns one row per factor of each
    new vector.
    """
    saved_users, saved_movies = (
        read_table(spark, data_dir, name) for name in _SAVED_TABLES[1:]
    )
    events = filter_matrix_ratings(read_table(spark, data_dir, "rating_feed"))
    cold_start_events = lookup(
        events, filter_valid_vectors(saved_users, "user_id"), ["user_id"], "left_anti"
    )
    deduplicated = spill(
        cold_start_events.select("event_id", *ID_COLUMNS, "rating").distinct()
    )
    ratings = lookup(
        deduplicated,
        filter_valid_vectors(saved_movies, "movie_id"),
        ["movie_id"],
        "inner",
    )
    new_vectors = materialize(fit_user_vectors(ratings, STANDARD_SETTINGS))
    unchanged = lookup_distinct(saved_users, new_vectors, ["user_id"], "left_anti")
    publish(
        spark,
        out_dir,
        user_factors=union_all([unchanged, new_vectors.frame.drop("n_ratings")]),
    )
    exploded = new_vectors.frame.selectExpr(
        "*", "posexplode(factors) AS (position, factor)"
    )
    return exploded.selectExpr(
        "user_id", "position + 1 AS factor_no", "n_ratings", "factor"
    )


@releasing_spills()
def run_retraining(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    saved_effects: DataFrame,
    saved_user_factors: DataFrame,
    saved_movie_factors: DataFrame,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
    settings: FactorSettings = STANDARD_SETTINGS,
    n_iterations: int = defaults.TRAINING_ITERATIONS,
    seed: int = defaults.FACTOR_SEED,
) -> DataFrame:
    """Retrain the effect and factor models, and publish the better of each saved/new pair.

    A new model is ``promoted`` if its RMSE on all test rows is lower, or only the saved model's RMSE
    is null. Both selected models and the ``decisions`` table are committed atomically as one
    version, so an interrupted run never leaves a partial update.
    """
    spark = train.sparkSession
    catalog = genres_catalog(movies)
    train, test = (
        df.where(is_valid_rating()).select(*RATING_COLUMNS) for df in (train, test)
    )
    old_effects = effects_from_entries(saved_effects)
    old_models = old_effects, factors_from_vectors(
        saved_user_factors, saved_movie_factors, old_effects.mu
    )
    new_models = run_concurrently(
        spark,
        lambda: fit_effects(train, MAIN_EFFECTS, lam, catalog),
        lambda: train_factors(
            filter_matrix_ratings(train), settings, n_iterations, seed
        ),
    )
    keyed_test = with_effect_keys(test, catalog)
    old_scores, new_scores = map_concurrently(
        spark,
        lambda models: _evaluate_models(*models, keyed_test),
        [old_models, new_models],
    )
    txn = begin_transaction(spark, out_dir)
    decisions = []
    for name, old_model, new_model in zip(
        ("regularized", "factorization"), old_models, new_models
    ):
        old_rmse = old_scores[name]
        new_rmse = new_scores[name]
        promoted = new_rmse is not None and (old_rmse is None or new_rmse < old_rmse)
        (new_model if promoted else old_model).write_to(txn)
        decisions.append(
            (name, new_model.n_ratings, new_scores.n_test, old_rmse, new_rmse, promoted)
        )
    schema = (
        "model string, n_train bigint, n_test bigint, rmse_saved double, rmse_new double, "
        "promoted boolean"
    )
    return (
        txn.write(decisions=local_table(spark, decisions, schema))
        .commit()
        .table("decisions")
    )


def _evaluate_models(
    effects: EffectModel, factors: FactorModel, test: DataFrame
) -> Row:
    scores = factors.attach(test, effects.entries()).agg(
        metrics.count_rows().alias("n_test"),
        metrics.imputed_rmse(effects.prediction()).alias("regularized"),
        metrics.rmse(factors.prediction()).alias("factorization"),
    )
    return scores.first()


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain both models, and promote each only if it beats the saved model on the test set."""
    names = ("ratings", "test_ratings", "movies", *_SAVED_TABLES)
    return run_retraining(
        *(read_table(spark, data_dir, name) for name in names), out_dir
    )
