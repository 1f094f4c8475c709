"""Readers and explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.ratings import is_valid_rating

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at int"
LINE_SCHEMA = "line_no bigint, raw_line string"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "test_ratings": RATING_SCHEMA,
    "holdout_ratings": RATING_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "rating_feed": f"event_id bigint, {RATING_SCHEMA}, logged_at timestamp_ntz",
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "saved_effects": (
        "entry_id bigint, effect_name string, user_id bigint, movie_id bigint, effect_key string, "
        "effect double"
    ),
    "saved_user_factors": "user_id bigint, factors array<double>",
    "saved_movie_factors": "movie_id bigint, factors array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_valid_ratings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, keeping only rows with a valid rating."""
    return read_table(spark, data_dir, name).where(is_valid_rating())


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added to it."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The braces make the path a glob, which unlike a plain path may also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
