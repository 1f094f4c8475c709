"""End-to-end preparation of train, test and holdout tables from rating and movie text files."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast import defaults
from starcast.functions.ratings import RATING_COLUMNS
from starcast.operators.features import with_movies
from starcast.operators.frames import fingerprint, union_all
from starcast.operators.numbering import number_duplicates
from starcast.operators.sampling import (
    HOLDOUT_SUBSETS,
    TEST_SUBSETS,
    split_on_known_ids,
)
from starcast.plans.ingest import sort_out_lines
from starcast.sources import text
from starcast.sources.outputs import (
    Draft,
    OutputSnapshot,
    resolve_output_folder,
    publish_idempotently,
)

SUBSETS = ("train", "test", "dropped", "holdout")


def run_preparation(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    out_dir: str,
    holdout_seed: int = defaults.HOLDOUT_SEED,
    test_seed: int = defaults.TEST_SEED,
    holdout_share: Fraction = defaults.HOLDOUT_FRACTION,
    test_share: Fraction = defaults.TEST_FRACTION,
) -> OutputSnapshot:
    """Publish the four subsets, plus ``movies``, all valid ``ratings`` and the ``quarantine``.

    This is a no-op if ``out_dir`` already holds the output for the same files, seeds and fractions.
    """

    def write_datasets(txn: Draft) -> None:
        txn.write(movies=text.parse_catalog(text.read_lines(spark, movies_path)))
        sort_out_lines(txn, text.read_lines(spark, ratings_path))
        split_params = (holdout_share, holdout_seed), (test_share, test_seed)
        labelled = _assign_splits(txn.table("ratings"), *split_params)
        enriched = with_movies(labelled, txn.sized("movies"))
        columns = enriched.drop("subset").columns
        txn.distribute(enriched, "subset", dict.fromkeys(SUBSETS, columns))
        row_counts = {f"n_{name}": txn.count(name) for name in SUBSETS}
        txn.report(n_pool=sum(map(txn.count, TEST_SUBSETS)), **row_counts)

    inputs = {
        "ratings": fingerprint(text.list_files(spark, ratings_path)),
        "movies": fingerprint(text.list_files(spark, movies_path)),
        "seeds": [holdout_seed, test_seed],
        "shares": [float(holdout_share), float(test_share)],
    }
    return publish_idempotently(spark, out_dir, inputs, write_datasets)


def _assign_splits(
    ratings: DataFrame,
    holdout_params: tuple[Fraction, int],
    test_params: tuple[Fraction, int],
) -> DataFrame:
    """Sample the holdout set from all ratings, then the test set from the remaining pool."""
    holdout_split = split_on_known_ids(
        number_duplicates(ratings), *holdout_params, HOLDOUT_SUBSETS
    )
    is_holdout = col("subset") == HOLDOUT_SUBSETS.picked
    pool = holdout_split.where(~is_holdout).drop("stratum", "subset")
    test_split = split_on_known_ids(pool, *test_params, TEST_SUBSETS)
    return union_all([holdout_split.where(is_holdout), test_split]).select(
        *RATING_COLUMNS, "subset"
    )


def prepare_datasets(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    out_dir: str | None = None,
    holdout_seed: int = defaults.HOLDOUT_SEED,
    test_seed: int = defaults.TEST_SEED,
    holdout_share: Fraction = defaults.HOLDOUT_FRACTION,
    test_share: Fraction = defaults.TEST_FRACTION,
) -> DataFrame:
    """Split the valid lines of a ratings file into train, test and holdout tables.

    By default the holdout is a stratified 10% sample and the test set is 20% of the rest. Holdout
    rows with an unknown user or movie return to the train/test pool, while such test rows are
    labelled ``dropped``. Returns every enriched rating with its ``subset``.
    """
    folder = resolve_output_folder(spark, out_dir)
    snapshot = run_preparation(
        spark,
        ratings_path,
        movies_path,
        folder,
        holdout_seed,
        test_seed,
        holdout_share,
        test_share,
    )
    return union_all(
        snapshot.table(name).withColumn("subset", lit(name)) for name in SUBSETS
    )
