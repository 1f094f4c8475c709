"""A hyperparameter grid of effect model variants, stored and scored together.

Each effect is an array with one value per variant, so 41 variants need the same joins and passes as
one. Keep a grid below about 100 variants; beyond that, Spark stops using code generation for it.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    zeroifnull,
)

from starcast.models.effects import EFFECT_KEYS, EffectModel, effect_column, has_effects
from starcast.operators.joins import lookup_all
from starcast.sources.sized import SizedTable

# Maps each effect to its shrinkage, in fitting order.
Variant = Mapping[str, float]

# Infinite shrinkage excludes an effect from a variant.
EXCLUDED_LAMBDA = float("inf")


def shared_shrinkage(effects: Sequence[str], lams: Iterable[float]) -> list[Variant]:
    """Build one variant per value in ``lams``, using that shrinkage for all effects."""
    return [dict.fromkeys(effects, float(lam)) for lam in lams]


def per_variant(template: str, array_columns: Iterable[str], n_variants: int) -> Column:
    """Build an array column by expanding the SQL ``template`` for each variant index ``{i}``.

    ``{added}`` expands to the sum of that variant's elements of ``array_columns``. Unrolling keeps
    the arithmetic in generated code, whereas higher-order array functions would be interpreted.
    """
    array_columns, elements = list(array_columns), []
    for i in range(n_variants):
        sum_sql = " + ".join(f"get({column}, {i})" for column in array_columns) or "0"
        elements.append(template.format(i=i, added=f"({sum_sql})"))
    return expr(f"array({', '.join(elements)})")


@dataclass(frozen=True)
class Scope:
    """A low-cardinality column whose ``values`` identify independently fitted training sets."""

    column: str
    values: list[int]

    def copy_to_all(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per training set. The caller is responsible for filtering."""
        return df.withColumn(self.column, explode(lit(self.values).cast("array<int>")))

    def choose(self, choices: list) -> Column:
        """Select the element of ``choices`` that corresponds to the row's training set."""
        by_value = map_from_arrays(lit(self.values).cast("array<int>"), lit(choices))
        return by_value[col(self.column)]


@dataclass(frozen=True)
class EffectGrid:
    """Fitted variants of an effect model.

    ``means`` and ``counts`` summarize the ratings of each training set; without a scope there is
    only one. Each of the ``tables`` has the effect's ``keys``, ``n_ratings`` and ``effects`` array.
    """

    variants: Sequence[Variant]
    scope: Scope | None
    means: list[float | None]
    counts: list[int]
    tables: Mapping[str, SizedTable]

    @property
    def mean(self) -> Column:
        """The mean rating of the row's training set."""
        return self._of_training_set(self.means).cast("double")

    @property
    def n_ratings(self) -> Column:
        """The number of ratings in the row's training set."""
        return self._of_training_set(self.counts).cast("long")

    def _of_training_set(self, values: list) -> Column:
        return self.scope.choose(values) if self.scope else lit(values[0])

    def keys(self, column: str) -> list[str]:
        """Return the key columns: the scope column, if any, followed by ``column``."""
        return [self.scope.column, column] if self.scope else [column]

    def entries(self, effect: str) -> tuple[SizedTable, list[str]]:
        """Return an effect's lookup table, with columns aliased for joining, and its join keys."""
        keys = self.keys(EFFECT_KEYS[effect])
        columns = (f"n_ratings AS n_{effect}", f"effects AS {effect_column(effect)}")
        return self.tables[effect].select(*keys, *map(expr, columns)), keys

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each group's size ``n_<effect>`` and array ``b_<effect>``; null if it is unseen."""
        return lookup_all(df, [self.entries(effect) for effect in self.tables])

    def lenient_prediction(self, variant: int) -> Column:
        """Return the mean plus a variant's joined effects, treating missing effects as zero."""
        effects = (get(effect_column(effect), variant) for effect in self.tables)
        return sum(map(zeroifnull, effects), self.mean)

    def score(self, df: DataFrame, required: Iterable[str] | None = None) -> DataFrame:
        """Score every variant in one pass over rows with the ``required`` effects (default: all).

        Returns one row per ``variant``, indexed from 0, with ``n_rows``, ``n_missing``, ``rmse``
        (null if any scored row lacks an effect), ``rmse_first`` (the RMSE of variant 0) and
        ``is_best`` (true for the first variant with the lowest RMSE).
        """
        scored = self.attach(df).where(has_effects(required or self.tables))
        effect_columns = map(effect_column, self.tables)
        sse = per_variant(
            "sum(pow(centered - {added}, 2))", effect_columns, len(self.variants)
        )
        totals = scored.withColumn("centered", col("rating") - self.mean).agg(
            count("*").alias("n_rows"),
            count_if(~has_effects(self.tables)).alias("n_missing"),
            sse.alias("squares"),
        )
        rmses = (
            "transform(squares, total -> if(n_missing = 0, sqrt(total / n_rows), null))"
        )
        return (
            totals.withColumn("rmses", expr(rmses))
            .selectExpr("*", "posexplode(rmses) AS (variant, rmse)")
            .selectExpr(
                "variant",
                "n_rows",
                "n_missing",
                "rmse",
                "rmses[0] AS rmse_first",
                "variant + 1 <=> array_position(rmses, array_min(rmses)) AS is_best",
            )
        )

    def model(self, variant: int) -> EffectModel:
        """Extract a variant as a model. Requires no scope and equal shrinkage for all effects."""
        (mu,), (n_ratings,) = self.means, self.counts
        (lam,) = set(self.variants[variant].values())
        estimate = expr(f"effects[{variant}] AS effect")
        tables = {
            effect: table.select(EFFECT_KEYS[effect], "n_ratings", estimate)
            for effect, table in self.tables.items()
        }
        return EffectModel(mu, n_ratings, lam, tables)
