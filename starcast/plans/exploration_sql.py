"""DuckDB reference queries for the exploratory analysis jobs."""

from starcast.models.effects_sql import (
    KEYS,
    SIX_EFFECT_NAMES,
    TRAIN,
    keyed,
    filter_known_keys,
)

PREVIEW_RATINGS = """
SELECT row_number() OVER (ORDER BY user_id NULLS LAST, movie_id NULLS LAST,
                                   rated_at NULLS LAST, rating NULLS LAST)::INT AS place,
       user_id, movie_id, rating, rated_at, title, genres
FROM ratings LEFT JOIN movies USING (movie_id)
QUALIFY place <= 6
"""

DATASET_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS dataset, count(*) AS n_rows,
           count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           count(*) FILTER (user_id IS NULL OR movie_id IS NULL
                            OR rating IS NULL OR rated_at IS NULL) AS n_incomplete,
           count(*) FILTER (rating BETWEEN 0 AND 5) AS n_usable,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeats,
           min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
    FROM {table}""" for table in ("ratings", "test_ratings", "holdout_ratings"))


def _coverage_sql(table: str, name: str) -> str:
    n_known = f"(SELECT count(*) FROM {filter_known_keys(keyed(table), SIX_EFFECT_NAMES if name == 'any' else [name])})"
    n_unseen_keys = "NULL::BIGINT"
    if name != "any":
        unseen = f"SELECT {KEYS[name]} FROM {keyed(table)} EXCEPT SELECT {KEYS[name]} FROM {TRAIN}"
        n_unseen_keys = f"(SELECT count(*) FROM ({unseen}))"
    return f"""
        SELECT '{table}' AS dataset, '{name}' AS key_name, count(*) AS n_rows,
               count(*) - {n_known} AS n_unseen_rows, {n_unseen_keys} AS n_unseen_keys
        FROM {keyed(table)}"""


COLD_START_COVERAGE = " UNION ALL ".join(
    _coverage_sql(table, name)
    for table in ("test_ratings", "holdout_ratings")
    for name in (*SIX_EFFECT_NAMES, "any")
)
