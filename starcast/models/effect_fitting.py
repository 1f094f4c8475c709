"""Sequential fitting of additive, regularized effects.

Each effect is fitted once, in order. A group's effect is the sum of its residuals (ratings minus
the mean and all earlier effects), divided by its rating count plus the shrinkage ``lam``.

Every effect key is derived from a rating's movie, user or half-day bucket, which is the key's
*grain*. Consecutive effects with the same grain share one aggregation pass, which subtracts the
effects of other grains and sums the residuals per *cell* (one value of the grain). The effects are
then fitted on these aggregates. As a result, ratings are only joined and grouped on integer keys,
and are partially aggregated before the shuffle. The six main effects take four passes. Every table
is checkpointed to truncate its lineage.

In cross-validation, a rating is in the training set of all folds but one. Joining one copy per fold
would be slow, so those passes instead scan compressed blocks of users that all folds share.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import groupby

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    expr,
    get,
    zip_with,
)

from starcast.functions.calendar import SECONDS_PER_DAY
from starcast.models import fold_sums
from starcast.models.effect_grid import (
    EffectGrid,
    Scope,
    Variant,
    per_variant,
    shared_shrinkage,
)
from starcast.models.effects import EFFECT_KEYS, EffectModel, effect_column
from starcast.models.fold_sums import (
    FoldValues,
    AggregationPass,
    UserFit,
    to_fold_values,
    pack_blocks,
    sum_blocks,
)
from starcast.operators.features import calendar_keys
from starcast.operators.joins import lookup, lookup_distinct, sample_hot_keys
from starcast.operators.pairs import partition_by_user
from starcast.sources.scratch import checkpoint_and_release
from starcast.sources.sized import (
    SizedTable,
    aggregate_by_each_key,
    get_broadcast_threshold,
    materialize,
)

# Pickle fold_sums by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(fold_sums)

# Weeks change at noon, and years and weekdays at midnight, so a half day determines all three.
_HALF_DAY_SECONDS = SECONDS_PER_DAY // 2
_GRAINS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "movie_id",
    "year": "half_day",
    "week": "half_day",
    "weekday": "half_day",
    "rating_count": "movie_id",
}


def fit_effects(
    train_df: DataFrame,
    effects: Sequence[str],
    lam: float = 0.0,
    catalog: SizedTable | None = None,
) -> EffectModel:
    """Fit the effects in the given order. With ``lam=0``, each is its group's mean residual."""
    return fit_grid(train_df, shared_shrinkage(effects, [lam]), catalog).model(0)


def add_effect(model: EffectModel, train_df: DataFrame, effect: str) -> EffectModel:
    """Fit an additional effect on any key, from training rows already joined with the model."""
    effect_expr = F.sum(col("rating") - model.prediction()) / (count("*") + model.lam)
    grouped = train_df.groupBy(EFFECT_KEYS[effect])
    table = materialize(
        grouped.agg(count("*").alias("n_ratings"), effect_expr.alias("effect"))
    )
    return replace(model, tables={**model.tables, effect: table})


def fit_grid(
    train_df: DataFrame,
    variants: Sequence[Variant],
    catalog: SizedTable | None = None,
    scope: Scope | None = None,
) -> EffectGrid:
    """Fit all variants on ratings within the rating scale. The genres effect requires ``catalog``.

    If ``scope`` is given, its column identifies the one fold that holds out each row.
    """
    if not variants or not all(
        lam >= 0 for variant in variants for lam in variant.values()
    ):
        raise ValueError("at least one shrinkage is needed, and none may be negative")
    if unknown := variants[0].keys() - _GRAINS.keys():
        raise ValueError(f"unknown effects: {sorted(unknown)}")
    if "genres" in variants[0] and catalog is None:
        raise ValueError("the genres effect needs the catalog")

    unfitted_grid = EffectGrid(variants, scope, [], [], {})
    fitter = (_FoldChainFitter if scope else _ChainFitter)(
        train_df, unfitted_grid, catalog
    )
    passes = [
        (grain, list(effects)) for grain, effects in groupby(variants[0], _GRAINS.get)
    ]
    for index, (grain, effects) in enumerate(passes):
        cells = fitter.sum_per_cell(grain, effects)
        for effect in effects:
            fitter.fit_on_cells(cells, grain, effect)
        if later_grains := {later_grain for later_grain, _ in passes[index + 1 :]} - {
            grain
        }:
            fitter.hand_on(cells, grain, sorted(later_grains))
    return fitter.grid


class _ChainFitter:
    """Fits effects in order, tracking the partial ``grid`` and what later passes must subtract."""

    def __init__(
        self, train_df: DataFrame, grid: EffectGrid, catalog: SizedTable | None
    ) -> None:
        self.rows = train_df.withColumn(
            "half_day", expr(f"floor(rated_at / {_HALF_DAY_SECONDS})")
        )
        self.grid, self.catalog = grid, catalog
        self._per_rating: dict[str, SizedTable] = {}
        self._per_cell: dict[str, dict[str, SizedTable]] = {}

    def sum_per_cell(self, grain: str, effects: Sequence[str]) -> SizedTable:
        """Return each cell's keys, ``n_ratings``, and ``totals`` minus other grains' effects."""
        self._per_rating.pop(grain, None)
        self._per_cell.pop(grain, None)
        cells_df = self._sum_ratings(grain)
        keys = self.grid.keys(grain)
        for effect_sums in self._per_cell.values():
            residual_totals = self._each("get(totals, {i}) - {added}", ["taken"])
            joined_df = lookup_distinct(cells_df, effect_sums[grain], keys)
            cells_df = joined_df.withColumn("totals", residual_totals).drop("taken")
        cells_df = self._with_keys(cells_df, [*self._fitted_on(grain), *effects])
        return (
            materialize(cells_df)
            if self.grid.tables
            else self._store_and_learn_means(cells_df)
        )

    def fit_on_cells(self, cells: SizedTable, grain: str, effect: str) -> None:
        """Aggregate the cells by the effect's key, if needed, and apply shrinkage to the sums."""
        grid, groups = self.grid, cells
        keys = grid.keys(EFFECT_KEYS[effect])
        if EFFECT_KEYS[effect] != grain or self._fitted_on(grain):
            joined_df, effect_cols = self._with_own_effects(cells, grain)
            totals = self._each(
                "sum(get(totals, {i}) - n_ratings * {added})", effect_cols
            )
            agg_exprs = (expr("sum(n_ratings) AS n_ratings"), totals.alias("totals"))
            groups = materialize(joined_df.groupBy(*keys).agg(*agg_exprs))
        lams = ", ".join(f"double('{variant[effect]}')" for variant in grid.variants)
        n = col("n_ratings")
        effects = zip_with(
            "totals",
            expr(f"array({lams})"),
            lambda sum_, lam: (sum_ - n * grid.mean) / (n + lam),
        )
        # Make the effects non-nullable so that a join's null check doesn't recompute them.
        table = groups.select(
            *keys, "n_ratings", coalesce(effects, array()).alias("effects")
        )
        self.grid = replace(grid, tables={**grid.tables, effect: table})

    def hand_on(
        self, cells: SizedTable, grain: str, later_grains: Sequence[str]
    ) -> None:
        """Register the sum of this grain's fitted effects for later passes to subtract.

        If the table can be broadcast, later passes join it to the ratings. Otherwise, it is
        shuffle-joined to the ratings once, here, and pre-aggregated per cell of each later grain.
        """
        keys = self.grid.keys(grain)
        effects = self._fitted_on(grain)
        col_name = f"by_{grain}"
        if [EFFECT_KEYS[effect] for effect in effects] == [grain]:
            table = self.grid.tables[effects[0]].select(
                *keys, col("effects").alias(col_name)
            )
        else:
            joined_df, effect_cols = self._with_own_effects(cells, grain)
            combined_effects = self._each("{added}", effect_cols).alias(col_name)
            table = replace(cells, frame=joined_df.select(*keys, combined_effects))
        if table.broadcastable:
            self._per_rating[grain] = table
        else:
            effect_sums = self._each("sum({added})", [col_name]).alias("taken")
            df = lookup(self.rows, table, keys)
            self._per_cell[grain] = aggregate_by_each_key(
                df, later_grains, [effect_sums], within=keys[:-1]
            )

    def _sum_ratings(self, grain: str) -> DataFrame:
        """Sum the ratings per cell after subtracting the broadcast effects."""
        df, keys = self.rows, self.grid.keys(grain)
        for other, table in self._per_rating.items():
            df = lookup(df, table, self.grid.keys(other))
        totals = self._each(
            "sum(rating - {added})", [f"by_{other}" for other in self._per_rating]
        )
        return df.groupBy(*keys).agg(
            expr("count(*) AS n_ratings"), totals.alias("totals")
        )

    def _each(self, template: str, array_cols: Sequence[str]) -> Column:
        return per_variant(template, array_cols, len(self.grid.variants))

    def _fitted_on(self, grain: str) -> list[str]:
        return [effect for effect in self.grid.tables if _GRAINS[effect] == grain]

    def _with_own_effects(
        self, cells: SizedTable, grain: str
    ) -> tuple[DataFrame, list[str]]:
        """Return the cells joined with this grain's fitted effects, and the effect column names."""
        joined_df = cells.frame
        effects = self._fitted_on(grain)
        for effect in effects:
            joined_df = lookup_distinct(joined_df, *self.grid.entries(effect))
        return joined_df, [effect_column(effect) for effect in effects]

    def _with_keys(self, df: DataFrame, effects: Sequence[str]) -> DataFrame:
        if "half_day" in df.columns:
            df = df.withColumns(calendar_keys(col("half_day") * _HALF_DAY_SECONDS))
        if "genres" in effects:
            df = lookup_distinct(
                df, self.catalog.select("movie_id", "genres"), ["movie_id"]
            )
        if "rating_count" in effects:
            df = df.withColumn("rating_count", col("n_ratings"))
        return df

    def _store_and_learn_means(self, cells_df: DataFrame) -> SizedTable:
        """Materialize the first pass's cells, observing the training mean to avoid another pass."""
        scope = self.grid.scope
        observation = Observation()
        conditions = (
            [f"{scope.column} = {value}" for value in scope.values]
            if scope
            else ["true"]
        )
        counts = ", ".join(
            f"coalesce(sum(if({cond}, n_ratings, null)), 0)" for cond in conditions
        )
        totals = ", ".join(f"sum(if({cond}, totals[0], null))" for cond in conditions)
        metrics = expr(f"array({counts}) AS counts"), expr(f"array({totals}) AS totals")
        table = materialize(cells_df.observe(observation, *metrics))
        observed = observation.get
        means = [
            t / n if n else None for t, n in zip(observed["totals"], observed["counts"])
        ]
        self.grid = replace(self.grid, means=means, counts=observed["counts"])
        return table


class _FoldChainFitter(_ChainFitter):
    """Fits all folds of a scope, shuffling the ratings once without replicating them per fold.

    Hot users' ratings stay in their input partitions. Every other user's ratings are in a single
    block, so later passes only need the hot users' effects. Movie or time effects that are too
    large to broadcast are still joined to ``self.rows``, which repeats each rating per training set.
    """

    def __init__(
        self, train_df: DataFrame, grid: EffectGrid, catalog: SizedTable | None
    ) -> None:
        super().__init__(
            train_df.withColumnRenamed(grid.scope.column, "held_out_by"), grid, catalog
        )
        ratings_df = self.rows.select(
            "user_id", "movie_id", "half_day", "rating", "held_out_by"
        )
        self.rows = grid.scope.copy_to_all(ratings_df).where(
            f"{grid.scope.column} != held_out_by"
        )
        self._users: UserFit | None = None

        bytes_per_user = 8 * len(grid.scope.values) * len(grid.variants)
        max_hot_users = get_broadcast_threshold(train_df.sparkSession) // bytes_per_user
        self._hot = sample_hot_keys(ratings_df, ["user_id"], max_hot_users)
        hot_df = lookup(ratings_df, self._hot, ["user_id"], "left_semi")
        non_hot_df = lookup(ratings_df, self._hot, ["user_id"], "left_anti")
        by_user_df = partition_by_user(
            non_hot_df, ratings_df.count()
        ).sortWithinPartitions("user_id")
        self._blocks = _pack_ratings(by_user_df, is_hot=False)
        self._hot_blocks = _pack_ratings(hot_df, is_hot=True)

    def hand_on(
        self, cells: SizedTable, grain: str, later_grains: Sequence[str]
    ) -> None:
        """Have later passes recompute user effects if all required effects can be broadcast."""
        if grain != "user_id" or self._per_cell:
            return super().hand_on(cells, grain, later_grains)
        effects_df = self.grid.tables["user"].frame.drop("n_ratings")
        hot_effects = self._entries(
            lookup_distinct(effects_df, self._hot, [grain], "left_semi")
        )
        lams = [variant["user"] for variant in self.grid.variants]
        self._users = UserFit(self._taken(), self.grid.means, lams, hot_effects)

    def _sum_ratings(self, grain: str) -> DataFrame:
        scope = self.grid.scope
        key_type = dict(self.rows.dtypes)[grain]
        n_variants = len(self.grid.variants)
        variants_share_totals = not (self._per_rating or self._users)
        agg_pass = AggregationPass(
            grain,
            scope.values,
            1 if variants_share_totals else n_variants,
            self._taken(),
            self._users,
        )
        schema = f"fold int, {grain} {key_type}, n_ratings bigint, totals array<double>"
        # Each task emits all of its cells, so coalesce the small hot blocks into a few tasks.
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        sums_df, hot_sums_df = (
            blocks_df.mapInArrow(lambda batches: sum_blocks(batches, agg_pass), schema)
            for blocks_df in (self._blocks, self._hot_blocks.coalesce(n_cores))
        )
        if grain == "user_id":
            cells_df = sums_df.unionByName(_merge_partial_sums(hot_sums_df, agg_pass))
        else:
            cells_df = _merge_partial_sums(sums_df.unionByName(hot_sums_df), agg_pass)
        if variants_share_totals:
            cells_df = cells_df.withColumn(
                "totals", array_repeat(get("totals", 0), n_variants)
            )
        return cells_df.withColumnRenamed("fold", scope.column)

    def _taken(self) -> dict[str, FoldValues]:
        return {
            grain: self._entries(table.frame)
            for grain, table in self._per_rating.items()
        }

    def _entries(self, effects_df: DataFrame) -> FoldValues:
        """Collect a table within the broadcast threshold as ``FoldValues`` to send to tasks."""
        return to_fold_values(
            effects_df.toArrow(), self.grid.scope.values, len(self.grid.variants)
        )


def _merge_partial_sums(sums_df: DataFrame, agg_pass: AggregationPass) -> DataFrame:
    totals = per_variant("sum({added})", ["totals"], agg_pass.n_variants).alias(
        "totals"
    )
    return sums_df.groupBy("fold", agg_pass.grain).agg(
        expr("sum(n_ratings) AS n_ratings"), totals
    )


def _pack_ratings(ratings_df: DataFrame, is_hot: bool) -> DataFrame:
    schema = "is_hot boolean, ratings binary"
    blocks_df = ratings_df.mapInArrow(
        lambda batches: pack_blocks(batches, is_hot), schema
    )
    return checkpoint_and_release(blocks_df)
