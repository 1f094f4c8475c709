"""Predictions from the saved models in DuckDB SQL."""

from starcast.models.effects_sql import CALENDAR_COLUMNS

_ROW = "user_id, movie_id, rating, rated_at"

# The join key on the ratings side for each effect.
_KEYS = {
    "movie": "r.movie_id",
    "user": "r.user_id",
    "genres": "genres",
    "year": "rating_year",
    "week": "rating_week",
    "weekday": "day_of_week",
}

SAVED_MEAN = (
    "(SELECT arg_max(effect, entry_id) FROM saved_effects WHERE effect_name = 'mu')"
)
USABLE_TEST = "(FROM test_ratings WHERE rating BETWEEN 0 AND 5)"


def saved_effect_sql(name: str) -> str:
    """Build a subquery returning an effect's latest value ``b`` for each string key ``k``."""
    key = f"{name}_id" if name in ("movie", "user") else "effect_key"
    return f"""(
        SELECT {key}::VARCHAR AS k, arg_max(effect, entry_id) AS b
        FROM saved_effects WHERE effect_name = '{name}' GROUP BY 1)"""


def saved_vectors_sql(entity: str) -> str:
    """Build a subquery returning valid user or movie vectors as ``of_user`` or ``of_movie``."""
    return f"""(
        SELECT {entity}_id, factors AS of_{entity} FROM saved_{entity}_factors
        WHERE len(factors) = 10 AND len([x FOR x IN factors IF isfinite(x)]) = 10)"""


def predicted(relation: str) -> str:
    """Build a subquery adding ``pred_effects``, ``imputed``, ``pred_factors`` and ``is_cold``."""
    joins = "\n".join(
        f"LEFT JOIN {saved_effect_sql(name)} e_{name} ON e_{name}.k IS NOT DISTINCT FROM {key}::VARCHAR"
        for name, key in _KEYS.items()
    )
    return f"""(
        SELECT {_ROW}, coalesce(total, favg(total) OVER ()) AS pred_effects,
               total IS NULL AS imputed,
               coalesce(product, {SAVED_MEAN}) AS pred_factors, product IS NULL AS is_cold
        FROM (
            SELECT r.*, {SAVED_MEAN} + {" + ".join(f"e_{name}.b" for name in _KEYS)} AS total,
                   list_dot_product(of_user, of_movie) AS product
            FROM (SELECT *, {CALENDAR_COLUMNS} FROM {relation} LEFT JOIN movies USING (movie_id)) r
            LEFT JOIN {saved_vectors_sql("user")} USING (user_id)
            LEFT JOIN {saved_vectors_sql("movie")} USING (movie_id)
            {joins}))"""


PREDICT_FROM_SAVED_EFFECTS = f"""
SELECT {_ROW}, pred_effects AS pred, imputed FROM {predicted(USABLE_TEST)}
"""

PREDICT_FROM_SAVED_FACTORS = f"""
SELECT {_ROW}, is_cold, pred_factors AS pred FROM {predicted(USABLE_TEST)}
"""

SCORE_UNRATED_ROWS = f"FROM {predicted('holdout_ratings')}"
