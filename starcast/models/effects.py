"""The effect model: the mean rating plus one offset for each group that a rating belongs to."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from starcast.functions.ratings import all_not_null
from starcast.operators.frames import union_all
from starcast.operators.joins import KeyedTable, lookup_all
from starcast.sources.outputs import (
    Draft,
    OutputSnapshot,
    begin_transaction,
    read_output,
)
from starcast.sources.sized import SizedTable

# Maps each effect to its grouping key column.
EFFECT_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "rating_year",
    "week": "rating_week",
    "weekday": "day_of_week",
    "rating_count": "rating_count",
    "tenure": "tenure_band",
}
ID_EFFECTS = ("movie", "user")
CALENDAR_EFFECTS = ("year", "week", "weekday")
MAIN_EFFECTS = (*ID_EFFECTS, "genres", *CALENDAR_EFFECTS)
STUDIED_EFFECTS = (*MAIN_EFFECTS, "rating_count")

# Final models are compared on the test rows whose keys for these effects occur in training.
TEST_FILTER_EFFECTS = (*ID_EFFECTS, "week", "weekday")


def effect_column(effect: str) -> str:
    """Return the name of the column that holds a joined effect."""
    return f"b_{effect}"


def has_effects(effects: Iterable[str]) -> Column:
    """Check that all given effects are non-null, i.e. the row's keys were seen in training."""
    return all_not_null([effect_column(effect) for effect in effects])


@dataclass(frozen=True)
class EffectModel:
    """A fitted sequence of additive effects.

    ``tables`` is in fitting order. Each has the effect's key, ``n_ratings`` and ``effect``.
    ``mu`` is the mean of the ``n_ratings`` training ratings, or None if there were none.
    ``n_ratings`` and ``lam`` are None for a model imported from plain tables.
    """

    mu: float | None
    n_ratings: int | None
    lam: float | None
    tables: Mapping[str, SizedTable]

    @property
    def mean(self) -> Column:
        return lit(self.mu).cast("double")

    def only(self, effects: Iterable[str]) -> EffectModel:
        """Return a copy of the model with only the given effects, without refitting."""
        return replace(self, tables={effect: self.tables[effect] for effect in effects})

    def entries(self) -> list[KeyedTable]:
        """Return each effect's lookup table and join keys, for combining with other lookups."""
        tables = []
        for effect, table in self.tables.items():
            key = EFFECT_KEYS[effect]
            tables.append(
                (table.select(key, col("effect").alias(effect_column(effect))), [key])
            )
        return tables

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``b_<effect>`` for every effect; it is null for keys not seen in training."""
        return lookup_all(df, self.entries())

    def prediction(self, effects: Iterable[str] | None = None) -> Column:
        """Return the mean plus the given effects (all by default), or null if any is missing."""
        selected = self.tables if effects is None else effects
        return sum((col(effect_column(effect)) for effect in selected), self.mean)

    def lenient_prediction(self) -> Column:
        """Return the mean plus the joined effects, treating missing effects as zero."""
        return sum(
            (zeroifnull(effect_column(effect)) for effect in self.tables), self.mean
        )

    def stage_predictions(self) -> dict[str, Column]:
        """Return the cumulative prediction up to and including each effect."""
        effects = list(self.tables)
        return {
            effect: self.prediction(effects[: i + 1])
            for i, effect in enumerate(effects)
        }

    def predict(self, df: DataFrame) -> DataFrame:
        """Join the effects and add ``pred``, which is null if any effect is missing."""
        return self.attach(df).withColumn("pred", self.prediction())

    def listing(self, effects: Iterable[str]) -> DataFrame:
        """Union the tables of the given effects, casting their keys to strings."""
        return union_all(
            self.tables[effect].frame.select(
                lit(effect).alias("effect_name"),
                col(EFFECT_KEYS[effect]).cast("string").alias("effect_key"),
                "n_ratings",
                "effect",
            )
            for effect in effects
        )

    def write_to(self, txn: Draft) -> Draft:
        """Write the model to an open output transaction."""
        txn.write(
            **{
                f"{effect}_effects": table.frame
                for effect, table in self.tables.items()
            }
        )
        return txn.report(
            mu=self.mu,
            n_ratings=self.n_ratings,
            lam=self.lam,
            effects=list(self.tables),
        )

    @classmethod
    def read_from(cls, output: OutputSnapshot) -> EffectModel:
        """Read the model from an output snapshot."""
        summary = output.summary
        tables = {
            effect: output.sized(f"{effect}_effects") for effect in summary["effects"]
        }
        return cls(summary["mu"], summary["n_ratings"], summary["lam"], tables)

    def save(self, spark: SparkSession, folder: str | None) -> EffectModel:
        """Save the model and return the saved copy. The prior version is readable until commit."""
        return self.read_from(self.write_to(begin_transaction(spark, folder)).commit())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> EffectModel:
        """Load the latest model saved to ``folder``."""
        return cls.read_from(read_output(spark, folder))
