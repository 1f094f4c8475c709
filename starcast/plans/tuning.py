"""Regularization tuning and feature selection for the effect model. Never reads the holdout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    zeroifnull,
)

from starcast import defaults
from starcast.functions.ratings import RATING_COLUMNS, is_valid_rating
from starcast.models.effect_fitting import fit_grid
from starcast.models.effect_grid import EXCLUDED_LAMBDA, Scope, shared_shrinkage
from starcast.models.effect_selection import select_effects
from starcast.models.effects import (
    EFFECT_KEYS,
    ID_EFFECTS,
    MAIN_EFFECTS,
    TEST_FILTER_EFFECTS,
    has_effects,
)
from starcast.operators.features import with_effect_keys
from starcast.operators.frames import local_table, union_all
from starcast.operators.joins import filter_known_keys
from starcast.plans.inputs import RatingData, genres_catalog
from starcast.sources.outputs import Draft, begin_transaction
from starcast.sources.scratch import checkpoint, releasing_spills, spill


def _value_for_variant(values: Sequence) -> Column:
    """Return the element of ``values`` at each scored row's ``variant`` index."""
    return lit(list(values))[col("variant")]


def _sort_lambdas(lams: Sequence[float]) -> list[float]:
    """Deduplicate and sort the lambdas, so that ties resolve to the smallest one."""
    return sorted(set(map(float, lams)))


def write_lambda_search(
    txn: Draft,
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    lams: Sequence[float],
) -> Draft:
    """Write the ``error_curve`` to a transaction, plus the best model if any scored every row."""
    catalog = genres_catalog(movies)
    lams = _sort_lambdas(lams)
    train, test = (
        df.where(is_valid_rating()).select(*RATING_COLUMNS) for df in (train, test)
    )
    grid = fit_grid(train, shared_shrinkage(MAIN_EFFECTS, lams), catalog)
    error_curve = grid.score(
        with_effect_keys(test, catalog), TEST_FILTER_EFFECTS
    ).select(
        _value_for_variant(lams).alias("lam"), "n_rows", "n_missing", "rmse", "is_best"
    )
    best = (
        txn.write(error_curve=error_curve)
        .table("error_curve")
        .orderBy(desc("is_best"))
        .first()
    )
    txn.report(n_test=best.n_rows, rmse=best.rmse, lam=None)
    return grid.model(lams.index(best.lam)).write_to(txn) if best.is_best else txn


@releasing_spills()
def run_lambda_search(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    out_dir: str | None = None,
    lams: Sequence[float] = defaults.LAMBDA_GRID,
) -> DataFrame:
    """Grid search lambda on the given DataFrames, and publish the error curve and best model."""
    txn = begin_transaction(train.sparkSession, out_dir)
    return (
        write_lambda_search(txn, train, test, movies, lams)
        .commit()
        .table("error_curve")
    )


def lambda_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lams: Sequence[float] = defaults.LAMBDA_GRID,
) -> DataFrame:
    """Tune lambda for the six-effect model on the test set, and save the best model."""
    data = RatingData(spark, data_dir)
    return run_lambda_search(data.train, data.test, data.movies, out_dir, lams)


def lambda_coarse_to_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune lambda over an unknown range: a coarse sweep, then a fine one around the best value."""
    data = RatingData(spark, data_dir)

    def run_sweep(name: str, lams: Sequence[float]) -> DataFrame:
        grid = fit_grid(data.train, shared_shrinkage(MAIN_EFFECTS, lams), data.catalog)
        scores = grid.score(data.keyed(data.test)).where("n_rows > 0")
        lam = _value_for_variant(lams).alias("lam")
        return scores.select(lit(name).alias("sweep"), lam, "rmse", "is_best")

    coarse_scores = checkpoint(run_sweep("coarse", defaults.COARSE_LAMBDA_GRID))
    best = coarse_scores.where("is_best").first()
    if best is None:
        return coarse_scores
    radius = int(defaults.COARSE_LAMBDA_STEP / defaults.LAMBDA_STEP)
    fine_lams = (
        best.lam + step * defaults.LAMBDA_STEP for step in range(-radius, radius + 1)
    )
    return coarse_scores.unionByName(
        run_sweep("fine", [lam for lam in fine_lams if lam >= 0])
    )


def cross_validated_lambda(
    spark: SparkSession,
    data_dir: str,
    lams: Sequence[float] = defaults.LAMBDA_GRID,
    n_folds: int = defaults.N_FOLDS,
) -> DataFrame:
    """Tune lambda by cross-validation, leaving the test set unused.

    A rating's fold is its timestamp modulo ``n_folds``. All folds and lambdas share the same
    passes over the data.
    """
    data = RatingData(spark, data_dir)
    lams = _sort_lambdas(lams)
    fold = zeroifnull(pmod("rated_at", lit(n_folds)))
    scope = Scope("held_out_fold", list(range(n_folds)))
    train = data.train.withColumn(scope.column, fold)
    grid = fit_grid(train, shared_shrinkage(MAIN_EFFECTS, lams), data.catalog, scope)
    return grid.score(data.keyed(train)).select(
        _value_for_variant(lams).alias("lam"),
        "n_rows",
        col("rmse").alias("cv_rmse"),
        "is_best",
    )


def separate_lambda_grid(
    spark: SparkSession, data_dir: str, lams: Sequence[float] = tuple(range(11))
) -> DataFrame:
    """Grid search separate movie and user lambdas over all pairs of ``lams``.

    Only the movie lambdas need fitting. The user lambda just scales the unregularized user effect
    by ``n / (n + lam_user)``, so the errors can be derived from three sums per rating count ``n``.
    """
    data, lams = RatingData(spark, data_dir), _sort_lambdas(lams)
    grid = fit_grid(data.train, [{"movie": lam, "user": 0.0} for lam in lams])
    partial_sums = (
        grid.attach(data.test)
        .where(has_effects(ID_EFFECTS))
        .withColumn("centered", col("rating") - grid.mean)
        .selectExpr(
            "n_user", "centered", "b_user", "posexplode(b_movie) AS (variant, b)"
        )
        .selectExpr(
            "variant", "n_user", "centered - b AS rest", "b_user[variant] AS plain"
        )
        .groupBy("variant", "n_user")
        .agg(
            expr("count(*) AS n"),
            expr("sum(rest * rest) AS rests"),
            expr("sum(rest * plain) AS products"),
            expr("sum(plain * plain) AS plains"),
        )
    )
    # Placeholder rows keep every lambda pair in the result even if no test row can be scored.
    placeholders = spark.range(len(lams)).selectExpr("int(id) AS variant", "0L AS n")
    sse_sql = "abs(sum(rests - 2 * scale * products + scale * scale * plains))"
    scores = (
        union_all([partial_sums, placeholders])
        .withColumn("lam_user", explode(lit(lams)))
        .withColumn("scale", expr("n_user / (n_user + lam_user)"))
        .groupBy(_value_for_variant(lams).alias("lam_movie"), "lam_user")
        .agg(
            expr("sum(n) AS n_rows"),
            expr(f"sqrt(try_divide({sse_sql}, sum(n))) AS rmse"),
        )
    )
    rank_window = Window.orderBy(asc_nulls_last("rmse"), "lam_movie", "lam_user")
    return scores.withColumn(
        "is_best", (row_number().over(rank_window) == 1) & isnotnull("rmse")
    )


def effect_ablation(
    spark: SparkSession, data_dir: str, lam: float = defaults.LAMBDA
) -> DataFrame:
    """Retrain the regularized model without each of the six effects and report the RMSE change."""
    data = RatingData(spark, data_dir)
    base_lams = dict.fromkeys(MAIN_EFFECTS, lam)
    variants = {
        "none": base_lams,
        **{effect: {**base_lams, effect: EXCLUDED_LAMBDA} for effect in MAIN_EFFECTS},
    }
    grid = fit_grid(data.train, list(variants.values()), data.catalog)
    return grid.score(data.keyed(data.test)).select(
        _value_for_variant(list(variants)).alias("left_out"),
        "n_rows",
        "rmse",
        (col("rmse") - col("rmse_first")).alias("loss"),
    )


@releasing_spills()
def forward_effect_selection(
    spark: SparkSession,
    data_dir: str,
    lam: float = defaults.LAMBDA,
    min_gain: float = 1e-6,
) -> DataFrame:
    """Greedily add the effect that reduces RMSE the most, until none improves it enough."""
    data = RatingData(spark, data_dir)
    train = data.keyed(data.train)
    keys = [EFFECT_KEYS[effect] for effect in MAIN_EFFECTS]
    test = spill(
        filter_known_keys(data.keyed(data.test), train, keys).select("rating", *keys)
    )
    steps = select_effects(train, test, MAIN_EFFECTS, lam, min_gain)
    return local_table(
        spark,
        [
            (step, name, rmse, steps[step - 1][1] - rmse if step else 0.0)
            for step, (name, rmse) in enumerate(steps)
        ],
        "step int, effect_name string, rmse double, improvement double",
    )
