"""Jobs that evaluate effect models: error metrics, breakdowns and uncertainty estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    lit,
    percentile,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from starcast import defaults
from starcast.functions import metrics
from starcast.functions.ratings import ID_COLUMNS, RATING_COLUMNS, is_valid_rating
from starcast.models import reports
from starcast.models.backtest import attach_prior_year_effects
from starcast.models.effect_fitting import add_effect, fit_effects, fit_grid
from starcast.models.effect_grid import shared_shrinkage
from starcast.models.effects import (
    ID_EFFECTS,
    MAIN_EFFECTS,
    STUDIED_EFFECTS,
    EffectModel,
    has_effects,
)
from starcast.operators import features
from starcast.operators.frames import aggregate_rows, union_all
from starcast.operators.joins import filter_known_keys, lookup_all
from starcast.operators.resampling import bootstrap_rmse
from starcast.plans.inputs import RatingData, genres_catalog
from starcast.session import map_concurrently
from starcast.sources.outputs import Draft, begin_transaction
from starcast.sources.scratch import releasing_spills
from starcast.sources.sized import materialize


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the two naive baselines: the rating scale midpoint and the training mean."""
    data = RatingData(spark, data_dir)
    mu = data.train.agg(avg("rating")).first()[0]
    baselines = {
        "constant": lit(defaults.CONSTANT_PREDICTION),
        "mean": lit(mu).cast("double"),
    }
    records = (
        {
            "model": name,
            "pred": pred,
            "n_rows": metrics.count_rows(),
            "rmse": metrics.rmse(pred),
        }
        for name, pred in baselines.items()
    )
    return aggregate_rows(filter_known_keys(data.test, data.train, ID_COLUMNS), records)


def write_effect_study(
    txn: Draft,
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    diagnostics: bool = False,
) -> Draft:
    """Fit the seven-effect model and write it and its ``scoreboard`` to an output transaction.

    If ``diagnostics`` is set, also write effect ``histograms`` and summaries of every stage.
    """
    catalog = genres_catalog(movies)
    train, test = (
        df.where(is_valid_rating()).select(*RATING_COLUMNS) for df in (train, test)
    )
    model = fit_effects(train, STUDIED_EFFECTS, catalog=catalog)
    scored = reports.attach_with_rating_count(
        model, features.with_effect_keys(test, catalog)
    )
    tables = {"scoreboard": reports.effect_scoreboard(model, scored)}
    if diagnostics:
        tables["histograms"] = reports.effect_histograms(model)
        tables["prediction_summary"] = reports.summarize_stages(
            model.only(MAIN_EFFECTS), scored
        )
        predictions = reports.predict_with_rating_count(model, scored)
        tables["imputation_summary"] = reports.summarize_imputation(predictions)
    return model.write_to(txn).write(**tables)


@releasing_spills()
def run_effect_study(
    train: DataFrame, test: DataFrame, movies: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Train nine nested models on the given DataFrames and publish their effects and scoreboard."""
    txn = begin_transaction(train.sparkSession, out_dir)
    return write_effect_study(txn, train, test, movies).commit().table("scoreboard")


def effect_model_scoreboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the test RMSE of nine nested effect models and the improvement at each step."""
    data = RatingData(spark, data_dir)
    return run_effect_study(data.train, data.test, data.movies, out_dir).orderBy("step")


def tenure_effect_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the time since a user's first rating improves the six-effect model."""
    data = RatingData(spark, data_dir)
    activity = materialize(features.user_activity(data.train))
    base_model = data.fit()
    tables = [*base_model.entries(), (activity, ["user_id"])]

    def add_features(df: DataFrame, counted_by: str | None = None) -> DataFrame:
        return lookup_all(data.keyed(df), tables, counted_by).select(
            "*", features.tenure_band()
        )

    model = add_effect(
        base_model, add_features(data.train, counted_by="n_ratings"), "tenure"
    )
    matched = add_features(data.test).where(has_effects(MAIN_EFFECTS))
    scored = (
        model.only(["tenure"]).attach(matched).withColumn("pred", model.prediction())
    )
    return scored.agg(
        metrics.count_rows().alias("n_rows"),
        metrics.count_missing(col("pred")).alias("n_missing"),
        metrics.rmse(model.prediction(MAIN_EFFECTS)).alias("rmse_before"),
        metrics.imputed_rmse(col("pred")).alias("rmse_after"),
    )


def error_by_genres(
    spark: SparkSession, data_dir: str, lam: float = defaults.LAMBDA
) -> DataFrame:
    """Break the regularized model's holdout error down by genres string."""
    predictions = RatingData(spark, data_dir).predict_holdout(lam, "genres", "rating")
    return predictions.groupBy("genres").agg(
        metrics.count_rows().alias("n_rows"),
        count_if("imputed").alias("n_imputed"),
        avg(col("rating") - col("pred")).alias("mean_error"),
        metrics.rmse(col("pred")).alias("rmse"),
    )


def error_by_support(
    spark: SparkSession, data_dir: str, lam: float = defaults.LAMBDA
) -> DataFrame:
    """Compare RMSE with and without regularization by user or movie training rating count.

    ``support`` is that count rounded down to a power of ten, or 0. Missing effects default to 0.
    """
    data = RatingData(spark, data_dir)
    grid = fit_grid(data.train, shared_shrinkage(ID_EFFECTS, [0, lam]))
    scored = grid.attach(data.test).select(
        "rating",
        grid.lenient_prediction(0).alias("plain"),
        grid.lenient_prediction(1).alias("regularized"),
        *(col(f"n_{side}").alias(side) for side in ID_EFFECTS),
    )
    by_side = scored.unpivot(
        ["rating", "plain", "regularized"], ID_EFFECTS, "side", "n"
    )
    support = expr("coalesce(bigint(rpad('1', length(string(n)), '0')), 0) AS support")
    return by_side.groupBy("side", support).agg(
        metrics.count_rows().alias("n_rows"),
        metrics.rmse(col("plain")).alias("rmse_plain"),
        metrics.rmse(col("regularized")).alias("rmse_regularized"),
    )


def yearly_backtest(
    spark: SparkSession, data_dir: str, lam: float = defaults.LAMBDA
) -> DataFrame:
    """Backtest the movie and user model, scoring each year with effects fitted on earlier years.

    Missing effects default to 0.
    """
    df = features.with_calendar(RatingData(spark, data_dir).train).where(
        "rated_at IS NOT NULL"
    )
    pred = col("mu") + zeroifnull("b_movie") + zeroifnull("b_user")
    by_year = attach_prior_year_effects(df, lam).groupBy("rating_year", "n_train")
    return by_year.agg(
        metrics.count_rows().alias("n_rows"),
        count_if(~has_effects(ID_EFFECTS)).alias("n_missing"),
        metrics.rmse(col("mu")).alias("mean_rmse"),
        metrics.rmse(pred).alias("rmse"),
    )


def refit_on_pool(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Refit on train plus test, save the model, and compare holdout RMSE to the train-only fit."""
    data = RatingData(spark, data_dir)
    holdout = data.keyed(data.holdout)
    pred = col("pred")
    train_model, pool_model = map_concurrently(
        spark,
        lambda df: fit_effects(df, MAIN_EFFECTS, lam, data.catalog),
        [data.train, data.train.unionByName(data.test)],
    )

    def score(trained_on: str, model: EffectModel) -> DataFrame:
        return model.predict(holdout).agg(
            lit(trained_on).alias("trained_on"),
            lit(model.n_ratings).cast("long").alias("n_train"),
            metrics.count_rows().alias("n_rows"),
            metrics.count_missing(pred).alias("n_imputed"),
            metrics.imputed_rmse(pred).alias("rmse"),
        )

    return union_all(
        [score("train", train_model), score("pool", pool_model.save(spark, out_dir))]
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard error of each effect's per-row reduction in squared error."""
    data = RatingData(spark, data_dir)
    model = data.fit()
    records, prev_pred = [], model.mean
    for effect, pred in model.stage_predictions().items():
        gain = metrics.squared_error(prev_pred) - metrics.squared_error(pred)
        records.append(
            {
                "effect_name": effect,
                "n_rows": metrics.count_rows(),
                "mean_gain": avg(gain),
                "std_error": try_divide(stddev_samp(gain), sqrt(metrics.count_rows())),
            }
        )
        prev_pred = pred
    scored = model.attach(data.keyed(data.test)).where(has_effects(MAIN_EFFECTS))
    return aggregate_rows(scored, records)


def rmse_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    lam: float = defaults.LAMBDA,
    n_resamples: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the regularized model's holdout RMSE."""
    predictions = RatingData(spark, data_dir).predict_holdout(lam, "rating")
    resamples = bootstrap_rmse(
        predictions, col("rating") - col("pred"), n_resamples, seed
    )
    is_original = col("resample") == 0
    rmse = col("rmse")
    return resamples.agg(
        zeroifnull(F.max(when(is_original, col("n_rows")))).alias("n_rows"),
        F.max(when(is_original, rmse)).alias("rmse"),
        percentile(when(~is_original, rmse), 0.025).alias("rmse_low"),
        percentile(when(~is_original, rmse), 0.975).alias("rmse_high"),
    )
