"""Rating prediction with item-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, zeroifnull

from starcast import defaults
from starcast.functions.metrics import rmse
from starcast.functions.ratings import ID_COLUMNS, RATING_COLUMNS, is_valid_rating
from starcast.models.effect_fitting import fit_effects
from starcast.models.effects import ID_EFFECTS
from starcast.models.factors import filter_matrix_ratings
from starcast.models.neighbours import compute_neighbour_adjustments
from starcast.operators.joins import lookup_all
from starcast.plans.inputs import RatingData
from starcast.sources.outputs import begin_transaction
from starcast.sources.scratch import releasing_spills


@releasing_spills()
def run_neighbour_model(
    train: DataFrame,
    test: DataFrame,
    out_dir: str | None = None,
    n_neighbours: int = defaults.N_NEIGHBOURS,
    lam: float = defaults.LAMBDA,
    similarity_shrinkage: float = defaults.SIMILARITY_SHRINKAGE,
) -> DataFrame:
    """Fit the neighbourhood model, publish its test ``predictions`` and report their RMSE.

    ``base_pred`` comes from the regularized movie and user model, treating missing effects as zero.
    ``pred`` adjusts it by that model's residuals on the user's ratings of the most similar movies.
    """
    train = filter_matrix_ratings(train).select(*RATING_COLUMNS)
    test = test.where(is_valid_rating()).select(*RATING_COLUMNS)
    baseline = fit_effects(train, ID_EFFECTS, lam)
    residual = avg(col("rating") - baseline.prediction()).alias("residual")
    residuals = baseline.attach(train).groupBy(*ID_COLUMNS).agg(residual)
    adjustments = compute_neighbour_adjustments(
        residuals, filter_matrix_ratings(test), n_neighbours, similarity_shrinkage
    )
    predictions = lookup_all(
        test, [*baseline.entries(), (adjustments, ID_COLUMNS)]
    ).select(
        *RATING_COLUMNS,
        baseline.lenient_prediction().alias("base_pred"),
        zeroifnull("n_neighbours").alias("n_neighbours"),
        (baseline.lenient_prediction() + zeroifnull("shift")).alias("pred"),
    )
    txn = begin_transaction(train.sparkSession, out_dir).write(predictions=predictions)
    error_metrics = txn.table("predictions").agg(
        rmse(col("base_pred")).alias("base_rmse"), rmse(col("pred")).alias("rmse")
    )
    return txn.report(**error_metrics.first().asDict()).commit().table("predictions")


def predict_by_neighbours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each test rating from the user's ratings of the most similarly rated movies."""
    data = RatingData(spark, data_dir)
    return run_neighbour_model(data.train, data.test, out_dir)
