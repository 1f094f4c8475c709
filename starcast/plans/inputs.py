"""Access to a data directory's input tables and saved models for modelling jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starcast.models.effect_fitting import fit_effects
from starcast.models.effects import MAIN_EFFECTS, EffectModel
from starcast.models.factors import FactorModel
from starcast.models.saved import effects_from_entries, factors_from_vectors, saved_mean
from starcast.operators.features import with_effect_keys
from starcast.operators.summaries import impute_with_mean
from starcast.sources.outputs import open_output
from starcast.sources.sized import SizedTable, measure_size
from starcast.sources.tables import read_table, read_valid_ratings


def genres_catalog(movies: DataFrame) -> SizedTable:
    """Return the movie-to-genres lookup table used by effect models."""
    return measure_size(movies.select("movie_id", "genres"))


@dataclass
class RatingData:
    """Training, test and holdout ratings filtered to the valid range, plus the movie catalog."""

    spark: SparkSession
    data_dir: str

    @property
    def train(self) -> DataFrame:
        return read_valid_ratings(self.spark, self.data_dir, "ratings")

    @property
    def test(self) -> DataFrame:
        return read_valid_ratings(self.spark, self.data_dir, "test_ratings")

    @property
    def holdout(self) -> DataFrame:
        return read_valid_ratings(self.spark, self.data_dir, "holdout_ratings")

    @property
    def movies(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "movies")

    @cached_property
    def catalog(self) -> SizedTable:
        return genres_catalog(self.movies)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the join keys for the six main effects."""
        return with_effect_keys(df, self.catalog)

    def fit(
        self, effects: Sequence[str] = MAIN_EFFECTS, lam: float = 0.0
    ) -> EffectModel:
        """Fit the effects sequentially on the training ratings."""
        return fit_effects(
            self.train, effects, lam, self.catalog if "genres" in effects else None
        )

    def predict_holdout(self, lam: float, *columns: str) -> DataFrame:
        """Return holdout ``columns``, the mean-imputed six-effect ``pred`` and an ``imputed`` flag."""
        predictions = self.fit(lam=lam).predict(self.keyed(self.holdout))
        return impute_with_mean(predictions.select(*columns, "pred"))

    def saved_effects(self, model_dir: str | None = None) -> EffectModel:
        """Load the effect model from ``model_dir`` or, by default, from the saved tables."""
        if model_dir:
            return EffectModel.load(self.spark, model_dir)
        return effects_from_entries(
            read_table(self.spark, self.data_dir, "saved_effects")
        )

    def saved_factors(self, model_dir: str | None = None) -> FactorModel:
        """Load the factor model from ``model_dir`` or, by default, from the saved tables."""
        if model_dir:
            return FactorModel.load(self.spark, model_dir)
        names = ("saved_user_factors", "saved_movie_factors", "saved_effects")
        users, movies, entries = (
            read_table(self.spark, self.data_dir, name) for name in names
        )
        return factors_from_vectors(users, movies, saved_mean(entries))

    def load_or_fit(
        self, model_dir: str, effects: Sequence[str], lam: float
    ) -> EffectModel:
        """Load the model from ``model_dir``, or fit and save one if none exists.

        Raises ``ValueError`` if the saved model has different effects or a different ``lam``.
        """
        snapshot = open_output(self.spark, model_dir)
        if not snapshot.version:
            return self.fit(effects, lam).save(self.spark, model_dir)
        model = EffectModel.read_from(snapshot)
        if (list(model.tables), model.lam) != (list(effects), lam):
            raise ValueError(
                f"{model_dir} holds the effects {list(model.tables)} with lam {model.lam},"
                f" not {list(effects)} with lam {lam}; use another folder"
            )
        return model
