"""Expanding-window backtest of the movie and user model, as of the start of each year.

All years are fitted in two passes without replicating any ratings: each effect is an array with
one value per year, and a rating contributes to the values of all subsequent years.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit

from starcast.operators.joins import lookup, lookup_all
from starcast.sources.scratch import checkpoint
from starcast.sources.sized import SizedTable, materialize


def attach_prior_year_effects(ratings: DataFrame, lam: float) -> DataFrame:
    """Join each rating to the model fitted on all prior years, dropping the first ``rating_year``.

    Returns ``rating_year`` and ``rating`` with ``n_train``, ``mu``, ``b_movie`` and ``b_user``. An
    effect is null if the movie or user has no ratings in prior years.
    """
    per_rating = ratings.selectExpr(
        "user_id", "movie_id", "rating_year", "1 AS n", "rating AS total"
    )
    sums = [F.sum(name).alias(name) for name in ("n", "total")]
    by_movie_year = checkpoint(per_rating.groupBy("movie_id", "rating_year").agg(*sums))
    # Safe to collect: 32-bit timestamps span at most 138 years.
    by_year = sorted(by_movie_year.groupBy("rating_year").agg(*sums).collect())
    years = [row.rating_year for row in by_year[1:]]
    counts = list(accumulate(row.n for row in by_year[:-1]))
    means = [
        total / n for total, n in zip(accumulate(row.total for row in by_year), counts)
    ]

    def fit_effect(source: DataFrame, entity: str, offset_sql: str) -> SizedTable:
        effects_sql = ", ".join(
            f"sum(if(rating_year < {year}, total - n * ({mu!r}D + {offset_sql.format(i=i)}), null))"
            f" / (sum(if(rating_year < {year}, n, null)) + double('{lam}'))"
            for i, (year, mu) in enumerate(zip(years, means))
        )
        yearly_effects = (
            expr(f"array({effects_sql})").cast("array<double>").alias(f"b_{entity}")
        )
        return materialize(source.groupBy(f"{entity}_id").agg(yearly_effects))

    movies = fit_effect(by_movie_year, "movie", offset_sql="0")
    users = fit_effect(
        lookup(per_rating, movies, ["movie_id"]), "user", offset_sql="get(b_movie, {i})"
    )
    targets = ratings.select("user_id", "movie_id", "rating_year", "rating")
    tables = [(movies, ["movie_id"]), (users, ["user_id"])]
    year_idx = (
        array_position(lit(years).cast("array<int>"), col("rating_year")).cast("int")
        - 1
    )
    yearly_arrays = {
        "n_train": lit(counts).cast("array<bigint>"),
        "mu": lit(means).cast("array<double>"),
        "b_movie": col("b_movie"),
        "b_user": col("b_user"),
    }
    model_columns = (
        get(values, year_idx).alias(name) for name, values in yearly_arrays.items()
    )
    return lookup_all(targets.where(year_idx >= 0), tables).select(
        "rating_year", "rating", *model_columns
    )
