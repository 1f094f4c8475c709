"""Fit movie and user effects jointly, so the result doesn't depend on fitting order."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from starcast.models.effects import EffectModel
from starcast.operators.joins import lookup, lookup_distinct
from starcast.operators.pairs import partition_by_user, aggregate_rating_pairs
from starcast.sources.scratch import cached
from starcast.sources.sized import SizedTable, materialize

log = logging.getLogger(__name__)


class ConvergenceError(RuntimeError):
    """Raised when the effects don't converge within the maximum number of sweeps."""


@dataclass(frozen=True)
class JointFit:
    """A converged model and the number of sweeps (passes over the ratings) it took to fit."""

    model: EffectModel
    n_sweeps: int


def fit_joint_effects(
    df: DataFrame, lam: float, tolerance: float, max_sweeps: int
) -> JointFit:
    """Minimize the squared residuals plus ``lam`` times the squared effects.

    Given the movie effects, the optimal user effects are regularized means. What remains is a
    linear system in the movie effects, solved by preconditioned conjugate gradients. Alternating
    updates would converge slowly when one user accounts for most of a movie's ratings. The fit has
    converged when refitting the movie effects would change none by more than ``tolerance``.

    Ratings are aggregated to one row per (user, movie) pair and partitioned by user once. Each
    sweep then shuffles only per-movie sums.
    """
    n_ratings, mu = df.agg(count("*"), avg("rating")).first()
    centered = col("rating") - lit(mu).cast("double")
    by_user = partition_by_user(aggregate_rating_pairs(df).drop("spread"), n_ratings)
    with cached(by_user.sortWithinPartitions("user_id")) as pairs:
        movies, n_sweeps = _solve_movies(pairs, centered, lam, tolerance, max_sweeps)
        user_effect = _weighted_sum(centered - col("effect")) / (
            F.sum("n_ratings") + lam
        )
        users = materialize(
            lookup(pairs, movies.select("movie_id", "effect"), ["movie_id"])
            .groupBy("user_id")
            .agg(F.sum("n_ratings").alias("n_ratings"), user_effect.alias("effect"))
        )
    log.info("movie and user effects settled after %d sweeps", n_sweeps)
    model = EffectModel(mu, n_ratings, lam, {"movie": movies, "user": users})
    return JointFit(model, n_sweeps)


def _solve_movies(
    pairs: DataFrame, centered: Column, lam: float, tolerance: float, max_sweeps: int
) -> tuple[SizedTable, int]:
    """Solve for the movie effects by preconditioned conjugate gradients.

    Tracks each movie's ``effect``, negative loss gradient (``slope``) and search ``direction``.
    """
    initial = _sum_residuals_by_movie(pairs, centered, lam).withColumnRenamed(
        "total", "slope"
    )
    movies = materialize(
        initial.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    )
    delta = col("slope") / (col("n_ratings") + lam)
    n_sweeps, prev_sq_norm = 0, float("inf")
    while True:
        max_delta, sq_norm = movies.frame.agg(
            F.max(F.abs(delta)), F.sum(col("slope") * delta)
        ).first()
        if (max_delta or 0.0) <= tolerance:
            return movies.select("movie_id", "n_ratings", "effect"), n_sweeps
        if n_sweeps == max_sweeps:
            raise ConvergenceError(
                f"an effect still moves by {max_delta:g} after {n_sweeps} sweeps"
            )
        direction = (delta + sq_norm / prev_sq_norm * col("direction")).alias(
            "direction"
        )
        state = movies.select("movie_id", "n_ratings", "effect", "slope", direction)
        movies = _line_search_step(pairs, state, lam)
        n_sweeps = n_sweeps + 1
        prev_sq_norm = sq_norm


def _line_search_step(pairs: DataFrame, movies: SizedTable, lam: float) -> SizedTable:
    """Update the effects along ``direction`` by the step size that minimizes the loss."""
    direction = col("direction")
    joined = lookup(pairs, movies.select("movie_id", direction), ["movie_id"])
    movie_totals = _sum_residuals_by_movie(joined, direction, lam).select(
        "movie_id", "total"
    )
    curvature = col("total") + lam * direction
    metrics = Observation()
    materialized = materialize(
        lookup_distinct(movie_totals, movies, ["movie_id"]).observe(
            metrics,
            (F.sum(direction * col("slope")) / F.sum(direction * curvature)).alias(
                "at"
            ),
        )
    )
    step_size = metrics.get["at"]
    return materialized.select(
        "movie_id",
        "n_ratings",
        direction,
        (col("effect") + step_size * direction).alias("effect"),
        (col("slope") - step_size * curvature).alias("slope"),
    )


def _weighted_sum(value: Column) -> Column:
    """Sum a value over (user, movie) pairs, weighted by each pair's rating count."""
    return F.sum(col("n_ratings") * value)


def _sum_residuals_by_movie(pairs: DataFrame, value: Column, lam: float) -> DataFrame:
    """Return per-movie ``n_ratings`` and ``total`` of ``value`` minus its regularized user mean."""
    user_window = Window.partitionBy("user_id")
    user_mean = _weighted_sum(value).over(user_window) / (
        F.sum("n_ratings").over(user_window) + lam
    )
    return (
        pairs.withColumn("rest", value - user_mean)
        .groupBy("movie_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            _weighted_sum(col("rest")).alias("total"),
        )
    )
