"""Test and holdout predictions from effect models. Predictions aren't clipped to the rating scale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, percentile_approx

from starcast import defaults
from starcast.functions import metrics
from starcast.functions.ratings import RATING_COLUMNS
from starcast.models import reports
from starcast.models.effects import (
    ID_EFFECTS,
    STUDIED_EFFECTS,
    TEST_FILTER_EFFECTS,
    EffectModel,
    has_effects,
)
from starcast.operators.frames import aggregate_rows
from starcast.operators.quantiles import QUARTILES
from starcast.operators.summaries import prediction_summary_aggs
from starcast.plans.inputs import RatingData
from starcast.sources.outputs import begin_transaction, resolve_output_folder, publish
from starcast.sources.scratch import releasing_spills

# The relative rank error of the approximate quartiles is at most 1 / accuracy.
_QUARTILE_ACCURACY = 10_000


def predict_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings as the global mean plus movie and user effects; null for unknown IDs."""
    data = RatingData(spark, data_dir)
    predictions = data.fit(ID_EFFECTS).predict(data.test)
    return predictions.select(*RATING_COLUMNS, "b_movie", "b_user", "pred")


def predict_effect_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction after each stage for test ratings with a known user and movie."""
    data = RatingData(spark, data_dir)
    model = data.fit()
    stages = (
        pred.alias(f"pred_{effect}")
        for effect, pred in model.stage_predictions().items()
    )
    scored = model.attach(data.keyed(data.test)).where(has_effects(ID_EFFECTS))
    return scored.select(*RATING_COLUMNS, *stages)


def predict_rating_count_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with a seventh effect for the movie's rating count, mean-imputing null predictions."""
    data = RatingData(spark, data_dir)
    model = data.fit(STUDIED_EFFECTS)
    scored = reports.attach_with_rating_count(model, data.keyed(data.test))
    return reports.predict_with_rating_count(model, scored)


@releasing_spills()
def predict_regularized(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Train and save the regularized model, then reload it to predict the test ratings."""
    data = RatingData(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    data.fit(lam=lam).save(spark, f"{folder}/model")
    predictions = (
        EffectModel.load(spark, f"{folder}/model")
        .predict(data.keyed(data.test))
        .where(has_effects(TEST_FILTER_EFFECTS))
        .select(
            *RATING_COLUMNS, "pred", (col("rating") - col("pred")).alias("residual")
        )
    )
    return publish(spark, folder, predictions=predictions).table("predictions")


@releasing_spills()
def holdout_regularized_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Predict the holdout with the regularized model, imputing nulls with the mean prediction."""
    predictions = RatingData(spark, data_dir).predict_holdout(lam, *RATING_COLUMNS)
    txn = begin_transaction(spark, out_dir).write(predictions=predictions)
    summary = txn.table("predictions").agg(
        count_if("imputed").alias("n_imputed"), metrics.rmse(col("pred")).alias("rmse")
    )
    return txn.report(**summary.first().asDict()).commit().table("predictions")


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stage's test predictions by range, exact quartiles, mean and null count."""
    data = RatingData(spark, data_dir)
    model = data.fit()
    return reports.summarize_stages(model, model.attach(data.keyed(data.test)))


def approx_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the movie and user model's predictions in one pass, with approximate quartiles."""
    data = RatingData(spark, data_dir)
    quartiles = percentile_approx("pred", QUARTILES, _QUARTILE_ACCURACY)
    predictions = data.fit(ID_EFFECTS).predict(data.test)
    return aggregate_rows(
        predictions, [prediction_summary_aggs(col("pred"), quartiles)]
    )


def imputation_report(
    spark: SparkSession, data_dir: str, lam: float = defaults.LAMBDA
) -> DataFrame:
    """Compare the distribution and RMSE of holdout predictions before and after imputation."""
    return reports.summarize_imputation(
        RatingData(spark, data_dir).predict_holdout(lam, "rating")
    )


def rating_count_imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the many nulls the rating count effect causes and how imputing them hurts accuracy."""
    return reports.summarize_imputation(predict_rating_count_imputed(spark, data_dir))
