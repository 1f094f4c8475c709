"""Jobs for exploratory analysis and data profiling before model fitting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from starcast import defaults
from starcast.functions.ratings import (
    ID_COLUMNS,
    RATING_COLUMNS,
    all_not_null,
    is_valid_rating,
)
from starcast.models.effects import EFFECT_KEYS, MAIN_EFFECTS
from starcast.operators.features import with_calendar, with_movies
from starcast.operators.frames import aggregate_rows, union_with_label
from starcast.operators.joins import flag_known_keys
from starcast.plans.inputs import RatingData
from starcast.sources.sized import measure_size
from starcast.sources.tables import read_table

# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def preview_ratings(
    spark: SparkSession, data_dir: str, n_rows: int = defaults.PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` ratings by user, movie and time, with titles and genres."""
    order_by = [
        asc_nulls_last(name) for name in ("user_id", "movie_id", "rated_at", "rating")
    ]
    preview = read_table(spark, data_dir, "ratings").orderBy(*order_by).limit(n_rows)
    ranked = preview.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
    return with_movies(ranked, measure_size(read_table(spark, data_dir, "movies")))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, users, movies, incomplete rows and duplicates in train, test and holdout."""
    names = ("ratings", "test_ratings", "holdout_ratings")
    return union_with_label(
        "dataset",
        {name: _profile_ratings(read_table(spark, data_dir, name)) for name in names},
    )


def _profile_ratings(ratings: DataFrame) -> DataFrame:
    n_copies = col("count")
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .count()
        .agg(
            zeroifnull(F.sum(n_copies)).alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("movie_id").alias("n_movies"),
            zeroifnull(F.sum(when(~all_not_null(RATING_COLUMNS), n_copies))).alias(
                "n_incomplete"
            ),
            zeroifnull(F.sum(when(is_valid_rating(), n_copies))).alias("n_usable"),
            zeroifnull(F.sum(n_copies - 1)).alias("n_repeats"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies per year, for sizing the effect and factor tables."""
    users, movies = (
        hll_sketch_estimate(hll_sketch_agg(key, _SKETCH_BITS)) for key in ID_COLUMNS
    )
    by_year = with_calendar(read_table(spark, data_dir, "ratings")).groupBy(
        "rating_year"
    )
    return by_year.agg(
        count("*").alias("n_ratings"),
        users.alias("approx_users"),
        movies.alias("approx_movies"),
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test and holdout rows with keys unseen in training, to explain missing predictions."""
    data = RatingData(spark, data_dir)
    datasets = {"test_ratings": data.test, "holdout_ratings": data.holdout}
    keys = {effect: EFFECT_KEYS[effect] for effect in MAIN_EFFECTS}
    eval_ratings = data.keyed(union_with_label("dataset", datasets))
    flagged = flag_known_keys(eval_ratings, data.keyed(data.train), list(keys.values()))

    # Each row counts once under "all", once per unseen key, and under "any" if any key is unseen.
    checks = [
        _violation_struct(name, ~col(f"known_{key}"), col(key))
        for name, key in keys.items()
    ]
    checks += [
        _violation_struct("any", ~col("known")),
        _violation_struct("all", lit(True)),
    ]
    value_counts = (
        flagged.select("dataset", inline(array(*checks)))
        .where("key_name IS NOT NULL")
        .groupBy("dataset", "key_name", "value")
        .count()
    )

    def get_count(dataset: str, key_name: str) -> Column:
        return expr(
            f"if(dataset = '{dataset}' AND key_name = '{key_name}', count, null)"
        )

    records = (
        {
            "dataset": dataset,
            "key_name": name,
            "n_rows": zeroifnull(F.sum(get_count(dataset, "all"))),
            "n_unseen_rows": zeroifnull(F.sum(get_count(dataset, name))),
            "n_unseen_keys": count(get_count(dataset, name)) if name in keys else None,
        }
        for dataset in datasets
        for name in (*keys, "any")
    )
    return aggregate_rows(value_counts, records)


def _violation_struct(
    key_name: str, condition: Column, value: Column | None = None
) -> Column:
    value_str = lit(value).cast("string")
    return when(
        condition, struct(lit(key_name).alias("key_name"), value_str.alias("value"))
    )
