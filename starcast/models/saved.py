"""Load models from exported tables, which may contain corrections and malformed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, forall, isnotnull, lit, max_by

from starcast.models.effects import EFFECT_KEYS, MAIN_EFFECTS, EffectModel
from starcast.models.factors import STANDARD_SETTINGS, FactorModel
from starcast.sources.sized import SizedTable, materialize_parts, measure_size

# Effects whose keys are exported as strings, mapped to the type to cast them back to.
_TEXT_KEY_TYPES = {
    "genres": "string",
    "year": "int",
    "week": "date",
    "weekday": "string",
}


def _null_rating_count() -> Column:
    return lit(None).cast("bigint").alias("n_ratings")


def saved_mean(entries: DataFrame) -> float | None:
    """Return the training mean from the latest ``mu`` entry, or None if there is no such entry."""
    return (
        entries.where("effect_name = 'mu'").agg(max_by("effect", "entry_id")).first()[0]
    )


def effects_from_entries(entries: DataFrame) -> EffectModel:
    """Build the six-effect model from a changelog, keeping the highest ``entry_id`` per key.

    String keys that don't round-trip through their type can't match any rating and are dropped.
    The changelog doesn't record the shrinkage or the rating counts.
    """
    key_columns = (
        "CASE effect_name WHEN 'movie' THEN movie_id WHEN 'user' THEN user_id END AS id",
        "if(effect_name IN ('movie', 'user'), null, effect_key) AS text",
    )
    by_key = entries.groupBy("effect_name", *map(expr, key_columns))
    latest = by_key.agg(max_by("effect", "entry_id").alias("effect"))
    tables = {}
    for effect, table in materialize_parts(latest, "effect_name", MAIN_EFFECTS).items():
        key = col("id")
        if effect in _TEXT_KEY_TYPES:
            key = col("text").try_cast(_TEXT_KEY_TYPES[effect])
            table = table.where(key.cast("string").eqNullSafe(col("text")))
        tables[effect] = table.select(
            key.alias(EFFECT_KEYS[effect]), _null_rating_count(), "effect"
        )
    return EffectModel(saved_mean(entries), None, None, tables)


def filter_valid_vectors(vectors: DataFrame, key: str) -> SizedTable:
    """Keep rows with a non-null id and finite ``factors`` of the standard dimension."""
    has_expected_dim = array_size("factors") == STANDARD_SETTINGS.dim
    is_finite = forall("factors", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_df = vectors.where(isnotnull(key) & has_expected_dim & is_finite)
    return measure_size(valid_df.select(key, _null_rating_count(), "factors"))


def factors_from_vectors(
    users: DataFrame, movies: DataFrame, mu: float | None
) -> FactorModel:
    """Build a factor model from user and movie vectors, treating invalid vectors as missing."""
    tables = filter_valid_vectors(users, "user_id"), filter_valid_vectors(
        movies, "movie_id"
    )
    return FactorModel(mu, None, STANDARD_SETTINGS, None, None, *tables)
