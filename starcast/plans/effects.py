"""Jobs that fit and inspect effect models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast import defaults
from starcast.functions.ratings import RATING_COLUMNS
from starcast.models import reports
from starcast.models.effects import (
    CALENDAR_EFFECTS,
    ID_EFFECTS,
    MAIN_EFFECTS,
    STUDIED_EFFECTS,
    effect_column,
)
from starcast.models.joint_effects import fit_joint_effects
from starcast.operators.frames import local_table, union_with_label
from starcast.plans.inputs import RatingData
from starcast.sources.outputs import begin_transaction


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's effect as its mean deviation from the global mean rating."""
    model = RatingData(spark, data_dir).fit(["movie"])
    movies = model.tables["movie"].frame
    return movies.select("movie_id", "n_ratings", model.mean.alias("mu"), "effect")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's rating bias after adjusting for movie effects."""
    return RatingData(spark, data_dir).fit(ID_EFFECTS).tables["user"].frame


def genre_effects(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """Estimate the effect of each full genres string after adjusting for movie and user effects.

    Only strings with at least ``min_count`` ratings are returned.
    """
    model = RatingData(spark, data_dir).fit([*ID_EFFECTS, "genres"])
    return model.tables["genres"].frame.where(col("n_ratings") >= min_count)


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate year, week and weekday effects after adjusting for movie, user and genres."""
    return RatingData(spark, data_dir).fit().listing(CALENDAR_EFFECTS)


def rating_count_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of a movie's rating count after adjusting for the six main effects."""
    return RatingData(spark, data_dir).fit(STUDIED_EFFECTS).tables["rating_count"].frame


def regularized_effect_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Train and save the regularized six-effect model, and return its global mean and effects."""
    model = RatingData(spark, data_dir).fit(lam=lam).save(spark, out_dir)
    effects = model.listing(MAIN_EFFECTS)
    schema = effects.schema.toNullable().toDDL()
    return local_table(spark, [("mu", None, model.n_ratings, model.mu)], schema).union(
        effects
    )


def training_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each training rating into the global mean, six effects and a residual."""
    data = RatingData(spark, data_dir)
    model = data.fit()
    return model.attach(data.keyed(data.train)).select(
        *RATING_COLUMNS,
        model.mean.alias("mu"),
        *map(effect_column, MAIN_EFFECTS),
        (col("rating") - model.prediction()).alias("residual"),
    )


def effect_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = defaults.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of the per-group estimates for each of the seven effects."""
    return reports.effect_histograms(
        RatingData(spark, data_dir).fit(STUDIED_EFFECTS), n_bins
    )


def converged_movie_user_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
    tolerance: float = 0.0005,
    max_sweeps: int = 100,
) -> DataFrame:
    """Jointly fit and save regularized movie and user effects, failing if they don't converge."""
    fit = fit_joint_effects(
        RatingData(spark, data_dir).train, lam, tolerance, max_sweeps
    )
    fit.model.write_to(begin_transaction(spark, out_dir)).report(
        n_sweeps=fit.n_sweeps
    ).commit()
    columns = ("entity_id", "n_ratings", "effect")
    tables = fit.model.tables.items()
    return union_with_label(
        "side", {side: table.frame.toDF(*columns) for side, table in tables}
    )
