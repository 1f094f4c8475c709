"""Feature engineering jobs that add derived columns to ratings, one output row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from starcast.models.factors import filter_matrix_ratings
from starcast.operators import features
from starcast.operators.frames import union_with_label
from starcast.operators.joins import lookup_all
from starcast.operators.numbering import add_row_index
from starcast.session import map_concurrently
from starcast.sources.outputs import publish
from starcast.sources.scratch import releasing_spills
from starcast.sources.sized import SizedTable, measure_size
from starcast.sources.tables import read_table

_MAX_INDEXED_IDS = 2**31


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating with its movie's title and genres."""
    catalog = measure_size(read_table(spark, data_dir, "movies"))
    return features.with_movies(read_table(spark, data_dir, "ratings"), catalog)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the timestamp, year, nearest week and weekday of each rating, in UTC."""
    ratings = read_table(spark, data_dir, "ratings")
    return features.with_calendar(
        ratings.withColumn("rated_time", timestamp_seconds("rated_at"))
    )


def rating_count_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie's rating count to each rating, computed separately for train and test."""
    train, test = (
        features.with_rating_count(read_table(spark, data_dir, name))
        for name in ("ratings", "test_ratings")
    )
    return union_with_label("side", {"train": train, "test": test})


def user_tenure_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the square root of user tenure (seconds from first to last rating) to each rating."""
    return features.with_sqrt_tenure(read_table(spark, data_dir, "ratings"))


@releasing_spills()
def rating_matrix_triples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the sparse rating matrix, with zero-based user and movie indices in id order."""
    ratings = filter_matrix_ratings(read_table(spark, data_dir, "ratings"))

    def build_index(side: str) -> SizedTable:
        id_col, index_col = f"{side}_id", f"{side}_index"
        indexed = add_row_index(ratings.select(id_col).distinct(), [id_col], index_col)
        if indexed.n_rows > _MAX_INDEXED_IDS:
            raise OverflowError(
                f"{indexed.n_rows} {side} ids are too many for a 32-bit index"
            )
        return indexed.select(col(index_col).cast("int"), id_col)

    users, movies = map_concurrently(spark, build_index, ("user", "movie"))
    triples = lookup_all(
        ratings, [(users, ["user_id"]), (movies, ["movie_id"])]
    ).select("user_index", "movie_index", "user_id", "movie_id", "rating")
    output = publish(
        spark, out_dir, triples=triples, users=users.frame, movies=movies.frame
    )
    return output.table("triples")
