"""Feature columns that models use as grouping keys for ratings.

Per-movie and per-user features are aggregated and joined back. A window would sort all the rows
of a popular movie or a shared account in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, sqrt, when, year

from starcast.functions import calendar
from starcast.operators.joins import lookup
from starcast.sources.sized import SizedTable, materialize


def with_movies(df: DataFrame, catalog: SizedTable) -> DataFrame:
    """Left-join the movie catalog; its columns are null for unmatched movies."""
    return lookup(df, catalog, ["movie_id"])


def calendar_keys(epoch_seconds: Column) -> dict[str, Column]:
    """Derive ``rating_year``, ``rating_week`` and ``day_of_week``; null for a null timestamp."""
    return {
        "rating_year": year(calendar.utc_date(epoch_seconds)),
        "rating_week": calendar.nearest_sunday(epoch_seconds),
        "day_of_week": calendar.weekday_name(epoch_seconds),
    }


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the calendar keys derived from ``rated_at``."""
    return df.withColumns(calendar_keys(col("rated_at")))


def with_effect_keys(df: DataFrame, catalog: SizedTable) -> DataFrame:
    """Add the genre and calendar join keys needed by the six main effects."""
    return with_calendar(with_movies(df, catalog.select("movie_id", "genres")))


def with_rating_count(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Add ``rating_count``: the movie's number of rows, filtered by ``condition`` if given."""
    filtered = df if condition is None else df.where(condition)
    counts = filtered.groupBy("movie_id").agg(count("*").alias("rating_count"))
    return lookup(df, materialize(counts), ["movie_id"])


def user_activity(df: DataFrame) -> DataFrame:
    """Return each user's ``n_ratings``, ``first_rated_at`` and ``last_rated_at``."""
    return df.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def sqrt_tenure() -> Column:
    """Return the square root of the seconds from first to last rating in ``user_activity``."""
    seconds = calendar.seconds_between(col("first_rated_at"), col("last_rated_at"))
    return sqrt(seconds).alias("sqrt_tenure")


def with_sqrt_tenure(df: DataFrame) -> DataFrame:
    """Add ``sqrt_tenure``, which is the same for all rows of a user."""
    tenures = user_activity(df).select("user_id", sqrt_tenure())
    return lookup(df, materialize(tenures), ["user_id"])


def tenure_band() -> Column:
    """Return the floored square root of the days from ``first_rated_at`` to ``rated_at``.

    The result is 0 before the user's first rating, and null if either timestamp is null.
    """
    seconds = calendar.seconds_between(col("first_rated_at"), col("rated_at"))
    band = when(seconds < 0, 0).otherwise(
        floor(sqrt(seconds / calendar.SECONDS_PER_DAY))
    )
    return band.alias("tenure_band")
