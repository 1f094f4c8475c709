"""Matrix factorization model: a rating is predicted by the user and movie vectors' dot product."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, product
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    isnull,
    lit,
    sort_array,
    struct,
)

from starcast import defaults
from starcast.functions.ratings import (
    ID_COLUMNS,
    all_not_null,
    is_valid_rating,
    random_fold,
)
from starcast.models.alternation import (
    Alternation,
    MatrixSize,
    alternate,
    group_settings,
)
from starcast.models.least_squares import FactorSettings
from starcast.operators.frames import local_table, union_with_label, union_all
from starcast.operators.joins import KeyedTable, lookup_all
from starcast.operators.pairs import aggregate_rating_pairs
from starcast.session import map_concurrently
from starcast.sources.outputs import (
    Draft,
    OutputSnapshot,
    begin_transaction,
    read_output,
)
from starcast.sources.scratch import checkpoint
from starcast.sources.sized import SizedTable, materialize, measure_size

STANDARD_SETTINGS = FactorSettings(dim=10, user_penalty=0.1, movie_penalty=0.1)
STANDARD_GRID = tuple(
    FactorSettings(dim, *penalties)
    for dim in defaults.FACTOR_DIMS
    for penalties in product(defaults.FACTOR_PENALTIES, repeat=2)
)


@dataclass(frozen=True)
class FactorModel:
    """Trained latent factors. ``users`` and ``movies`` have the id, ``n_ratings`` and ``factors``.

    A model imported from plain tables has no training metadata.
    """

    mu: float | None
    n_ratings: int | None
    settings: FactorSettings
    n_iterations: int | None
    seed: int | None
    users: SizedTable
    movies: SizedTable

    @property
    def mean(self) -> Column:
        return lit(self.mu).cast("double")

    def attach(
        self, df: DataFrame, extra_tables: Sequence[KeyedTable] = ()
    ) -> DataFrame:
        """Add ``affinity``, the dot product; it is null for a null or unseen user or movie.

        Also joins ``extra_tables``, combining lookups that require a shuffle into the same joins.
        """
        joined = lookup_all(
            df, [*extra_tables, *_vector_lookup_tables(self.users, self.movies)]
        )
        affinity = _dot_product(self.settings.dim)
        return joined.withColumn("affinity", affinity).drop("of_user", "of_movie")

    def prediction(self) -> Column:
        """Return ``affinity``, falling back to the training mean where it is null."""
        return coalesce("affinity", self.mean)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred``, and ``is_cold`` to flag cold-start rows that get the training mean."""
        new_columns = {"is_cold": isnull("affinity"), "pred": self.prediction()}
        return self.attach(df).withColumns(new_columns).drop("affinity")

    def write_to(self, txn: Draft) -> Draft:
        """Write the model to an open output transaction."""
        metadata = {
            "mu": self.mu,
            "n_ratings": self.n_ratings,
            "n_iterations": self.n_iterations,
            "seed": self.seed,
        }
        txn.write(user_factors=self.users.frame, movie_factors=self.movies.frame)
        return txn.report(
            factor_training=metadata, factor_settings=self.settings._asdict()
        )

    @classmethod
    def read_from(cls, output: OutputSnapshot) -> FactorModel:
        """Read the model from an output snapshot."""
        return cls(
            settings=FactorSettings(**output.summary["factor_settings"]),
            users=output.sized("user_factors"),
            movies=output.sized("movie_factors"),
            **output.summary["factor_training"],
        )

    def save(self, spark: SparkSession, folder: str | None) -> FactorModel:
        """Save the model and return the saved copy. The prior version is readable until commit."""
        return self.read_from(self.write_to(begin_transaction(spark, folder)).commit())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FactorModel:
        """Load the latest model saved to ``folder``."""
        return cls.read_from(read_output(spark, folder))


def filter_matrix_ratings(df: DataFrame) -> DataFrame:
    """Keep the rows usable in the rating matrix: those with a valid rating and non-null ids."""
    return df.where(is_valid_rating() & all_not_null(ID_COLUMNS))


def train_factors(
    df: DataFrame,
    settings: FactorSettings = STANDARD_SETTINGS,
    n_iterations: int = defaults.TRAINING_ITERATIONS,
    seed: int = defaults.FACTOR_SEED,
) -> FactorModel:
    """Train a model on rows that have both ids and a ``rating``, which may be any number."""
    size = MatrixSize.of(df)
    pairs = aggregate_rating_pairs(df).withColumn("fold", lit(1))
    factors = col("factors").cast("array<double>")
    with alternate(pairs, size, [settings], seed) as run:
        movie_factors = run.advance(None, n_iterations)
        users = materialize(
            run.users(movie_factors).select("user_id", "n_ratings", factors)
        )
    movies = measure_size(movie_factors.select("movie_id", "n_ratings", factors))
    return FactorModel(
        size.mu, size.n_ratings, settings, n_iterations, seed, users, movies
    )


def cross_validate(
    df: DataFrame,
    grid: Sequence[FactorSettings],
    n_iterations: int = defaults.TUNING_ITERATIONS,
    seed: int = defaults.FACTOR_SEED,
    n_folds: int = defaults.N_FOLDS,
) -> DataFrame:
    """Cross-validate a grid of settings on shared random folds, returning one row per entry.

    ``cv_rmse`` is the mean RMSE of the held-out folds, where cold-start users and movies get the
    mean rating of the other folds. ``is_best`` marks the lowest RMSE; ties go to the first entry.
    """
    size = MatrixSize.of(df)
    pairs = aggregate_rating_pairs(
        df.withColumn("fold", random_fold(n_folds, seed)), "fold"
    )
    training_size = replace(size, n_ratings=size.n_ratings * (n_folds - 1) // n_folds)

    distinct_settings = list(
        {_equivalence_key(settings): settings for settings in grid}.values()
    )
    evaluate = partial(_held_out_errors, n_iterations=n_iterations)
    fold_errors = defaultdict(list)
    with alternate(
        pairs, training_size, distinct_settings, seed, n_folds, col("fold")
    ) as run:
        for group in group_settings(distinct_settings, size):
            runs = run.divide(group, n_folds)
            results = map_concurrently(
                df.sparkSession, evaluate, runs, at_once=runs[0].n_abreast
            )
            for settings, error in chain.from_iterable(results):
                fold_errors[_equivalence_key(settings)].append(error)
    mean_errors = {key: fmean(errors) for key, errors in fold_errors.items()}
    errors = [mean_errors.get(_equivalence_key(settings)) for settings in grid]
    best_idx = None if None in errors else errors.index(min(errors))
    return local_table(
        df.sparkSession,
        [
            (*settings, size.n_ratings, errors[i], i == best_idx)
            for i, settings in enumerate(grid)
        ],
        "dim int, user_penalty double, movie_penalty double, "
        "n_rows bigint, cv_rmse double, is_best boolean",
    )


def _held_out_errors(
    run: Alternation, n_iterations: int
) -> list[tuple[FactorSettings, float]]:
    """Train a run's models and return each setting's RMSE on every fold that can be scored."""
    by_fold = run.errors(run.advance(None, n_iterations)).groupBy("model", "fold")
    train_filter = "FILTER (WHERE NOT is_held_out)"
    sums = by_fold.agg(
        expr(f"sum(total) {train_filter} / sum(n) {train_filter} AS mu"),
        expr("sum(n) FILTER (WHERE is_held_out) AS n"),
        expr("sum(squares) FILTER (WHERE is_held_out) AS squares"),
        expr("sum(if(is_cold, n, 0)) AS n_cold"),
        expr("sum(if(is_cold, total, 0)) AS cold_total"),
    )
    # Adjust the squared error so cold-start ratings are predicted as the training mean, not 0.
    squared_error = "abs(squares - 2 * mu * cold_total + n_cold * mu * mu)"
    errors = sums.selectExpr("model", f"sqrt({squared_error} / n)").collect()
    return [
        (run.settings[model_idx], error)
        for model_idx, error in errors
        if error is not None
    ]


def _equivalence_key(settings: FactorSettings) -> tuple[int, float]:
    """Return a key for deduplicating settings that make the same predictions.

    Doubling all user vectors and halving all movie vectors changes no dot product, but moves a
    factor of four from one penalty to the other. Hence only the product of the penalties matters.
    """
    return settings.dim, settings.user_penalty * settings.movie_penalty


def training_curve(
    train: DataFrame,
    test: DataFrame,
    settings: FactorSettings = STANDARD_SETTINGS,
    n_iterations: int = defaults.TRAINING_ITERATIONS,
    seed: int = defaults.FACTOR_SEED,
) -> DataFrame:
    """Return the train and test RMSE after each iteration of one run, excluding cold-start rows.

    The movie vectors of every iteration are kept, then scored together as separate models.
    """
    pairs = aggregate_rating_pairs(
        union_with_label("side", {"train": train, "test": test}), "side"
    )
    held_out_by = expr("if(side = 'test', 1, 0)")
    model_settings = [settings] * n_iterations
    with alternate(
        pairs, MatrixSize.of(train), [settings], seed, 1, held_out_by
    ) as run:
        history, movie_factors = [], None
        for iteration in range(n_iterations):
            movie_factors = run.advance(movie_factors, 1)
            history.append(movie_factors.withColumn("iteration", lit(iteration)))
        sorted_history = sort_array(collect_list(struct("iteration", "factors")))
        by_movie = union_all(history).groupBy("movie_id", "n_ratings", "tasks")
        movies = by_movie.agg(flatten(sorted_history["factors"]).alias("factors"))
        sums = checkpoint(
            replace(run, settings=model_settings).errors(movies, training_too=True)
        )

    return (
        sums.where("NOT is_cold")
        .groupBy(expr("model + 1 AS iteration"), "is_held_out")
        .agg(expr("sum(n) AS n"), expr("sqrt(sum(squares) / sum(n)) AS rmse"))
        .groupBy("iteration")
        .agg(
            expr("sum(if(is_held_out, 0, n)) AS n_train"),
            expr("sum(if(is_held_out, n, 0)) AS n_test"),
            expr("max(if(is_held_out, null, rmse)) AS train_rmse"),
            expr("max(if(is_held_out, rmse, null)) AS test_rmse"),
        )
    )


def _vector_lookup_tables(users: SizedTable, movies: SizedTable) -> list[KeyedTable]:
    """Return lookup tables keyed by id, with ``factors`` aliased to ``of_user`` or ``of_movie``."""
    tables = []
    for entity, table in (("user", users), ("movie", movies)):
        key = f"{entity}_id"
        tables.append((table.select(key, col("factors").alias(f"of_{entity}")), [key]))
    return tables


def _dot_product(dim: int) -> Column:
    """Return the dot product of the joined user and movie vectors."""
    return expr(
        " + ".join(f"get(of_user, {i}) * get(of_movie, {i})" for i in range(dim))
    )
