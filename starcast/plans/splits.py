"""Train, test and holdout splits of the ratings, and filters for keys unseen in training."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from starcast import defaults
from starcast.functions.ratings import (
    ID_COLUMNS,
    MAX_SAMPLING_HASH,
    RATING_COLUMNS,
    random_fold,
    sampling_hash,
)
from starcast.operators.features import with_calendar, with_movies
from starcast.operators.frames import union_all
from starcast.operators.joins import flag_known_keys, filter_known_keys
from starcast.operators.numbering import number_duplicates
from starcast.operators.sampling import (
    HOLDOUT_SUBSETS,
    TEST_SUBSETS,
    find_strata,
    split_on_known_ids,
)
from starcast.sources.outputs import begin_transaction
from starcast.sources.scratch import releasing_spills
from starcast.sources.sized import measure_size
from starcast.sources.tables import read_table, read_valid_ratings


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating stratum with its bounds, row count, and 10% and 20% sample sizes."""
    strata = find_strata(read_valid_ratings(spark, data_dir, "ratings"))
    edges = lit(strata.edges).cast("array<double>")
    stratum = col("stratum")

    def sample_size(share: Fraction) -> Column:
        numerator, denominator = share.as_integer_ratio()
        return expr(f"(n_rows * {numerator} + {denominator - 1}) DIV {denominator}")

    return strata.sizes.select(
        stratum,
        get(edges, stratum - 1).alias("low_edge"),
        get(edges, stratum).alias("high_edge"),
        "n_rows",
        sample_size(defaults.HOLDOUT_FRACTION).alias("quota_10"),
        sample_size(defaults.TEST_FRACTION).alias("quota_20"),
    )


@releasing_spills()
def holdout_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: Fraction = defaults.HOLDOUT_FRACTION,
    seed: int = defaults.HOLDOUT_SEED,
) -> DataFrame:
    """Split off a stratified holdout set. Rows with an unseen user or movie return to the pool."""
    ratings = number_duplicates(read_valid_ratings(spark, data_dir, "ratings"))
    split = split_on_known_ids(ratings, share, seed, HOLDOUT_SUBSETS).drop("copy_no")
    labeled = split.withColumn(
        "part", expr("if(subset = 'holdout', 'holdout', 'pool')")
    )
    return _publish_splits(labeled, ("pool", "holdout"), out_dir)


@releasing_spills()
def train_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: Fraction = defaults.TEST_FRACTION,
    seed: int = defaults.TEST_SEED,
) -> DataFrame:
    """Split off a stratified test set. Rows with an unseen user or movie are marked as dropped."""
    ratings = number_duplicates(read_valid_ratings(spark, data_dir, "ratings"))
    split = split_on_known_ids(ratings, share, seed, TEST_SUBSETS).drop("copy_no")
    return _publish_splits(
        split.withColumn("part", col("subset")), TEST_SUBSETS, out_dir
    )


def _publish_splits(
    df: DataFrame, parts: Sequence[str], out_dir: str | None
) -> DataFrame:
    """Publish one table per ``part`` and return their union."""
    table_columns = dict.fromkeys(parts, df.drop("part").columns)
    output = (
        begin_transaction(df.sparkSession, out_dir)
        .distribute(df, "part", table_columns)
        .commit()
    )
    return union_all(map(output.table, parts))


def approx_stratified_split(
    spark: SparkSession,
    data_dir: str,
    share: Fraction = defaults.TEST_FRACTION,
    seed: int = defaults.TEST_SEED,
) -> DataFrame:
    """Flag roughly ``share`` of each stratum as test rows. Flags stay stable as data is added.

    Each flag depends only on the row's hash, so there is no shuffle, but sizes are approximate.
    """
    is_test = sampling_hash(seed) <= int(MAX_SAMPLING_HASH * share)
    return read_valid_ratings(spark, data_dir, "ratings").withColumn("is_test", is_test)


def cross_validation_folds(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = defaults.N_FOLDS,
    seed: int = defaults.FACTOR_SEED,
) -> DataFrame:
    """Assign each training rating to the same random fold that factorization tuning uses."""
    return read_valid_ratings(spark, data_dir, "ratings").withColumn(
        "fold", random_fold(n_folds, seed)
    )


def known_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows whose user and movie both appear in the training data."""
    test, train = (
        read_table(spark, data_dir, name) for name in ("test_ratings", "ratings")
    )
    return filter_known_keys(test, train, ID_COLUMNS)


def known_calendar_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows whose week and weekday both appear in the training data."""
    test, train = (
        read_table(spark, data_dir, name) for name in ("test_ratings", "ratings")
    )
    keys = ("rating_week", "day_of_week")
    matched = filter_known_keys(with_calendar(test), with_calendar(train), keys)
    return matched.select(*RATING_COLUMNS, *keys)


def _flag_known_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout, pool = (
        read_table(spark, data_dir, name) for name in ("holdout_ratings", "ratings")
    )
    return flag_known_keys(holdout, pool, ID_COLUMNS).select(*RATING_COLUMNS, "known")


def holdout_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout rows whose user or movie is unseen in training, with title and genres.

    Duplicate rows get the same flag, so this is equivalent to subtracting the retained rows.
    """
    rejected = (
        _flag_known_holdout_rows(spark, data_dir).where("NOT known").drop("known")
    )
    return with_movies(rejected, measure_size(read_table(spark, data_dir, "movies")))


@releasing_spills()
def return_rejected_to_pool(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move holdout rows with an unseen user or movie into the pool, so that no rating is lost."""
    flagged_holdout = _flag_known_holdout_rows(spark, data_dir).selectExpr(
        *RATING_COLUMNS, "NOT known AS returned", "if(known, 'holdout', 'pool') AS part"
    )
    pool = read_table(spark, data_dir, "ratings")
    ratings = pool.selectExpr("*", "false AS returned", "'pool' AS part").unionByName(
        flagged_holdout
    )
    table_columns = {"pool": [*RATING_COLUMNS, "returned"], "holdout": RATING_COLUMNS}
    return (
        begin_transaction(spark, out_dir)
        .distribute(ratings, "part", table_columns)
        .commit()
        .table("pool")
    )
