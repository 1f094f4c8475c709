"""Movie effects fitted from per-movie counts and sums, which can be updated incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starcast.models.effects import EffectModel
from starcast.sources.sized import materialize


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return each movie's rating count (``n_ratings``) and rating sum (``total``)."""
    return ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )


def merge_movie_totals(totals: DataFrame) -> DataFrame:
    """Sum the unioned totals of several rating batches by movie."""
    return totals.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("total").alias("total")
    )


def fit_movie_effects(totals: DataFrame, lam: float) -> EffectModel:
    """Fit the movie effect from the unioned totals of several rating batches."""
    merged = materialize(merge_movie_totals(totals))
    n, total = col("n_ratings"), col("total")
    mu, n_ratings = merged.frame.agg(F.sum(total) / F.sum(n), F.sum(n)).first()
    effect = (total - n * lit(mu).cast("double")) / (n + lam)
    table = merged.select("movie_id", n, effect.alias("effect"))
    return EffectModel(mu, n_ratings or 0, lam, {"movie": table})


def recover_movie_totals(model: EffectModel) -> DataFrame:
    """Reconstruct the training totals of a model whose first effect is the movie effect."""
    n = col("n_ratings")
    total = col("effect") * (n + model.lam) + n * model.mean
    return model.tables["movie"].frame.select("movie_id", n, total.alias("total"))
