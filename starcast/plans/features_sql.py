"""DuckDB reference queries for the feature engineering jobs."""

from starcast.models.effects_sql import CALENDAR_COLUMNS, RATED_AT_TIMESTAMP

ENRICH_RATINGS = (
    "SELECT r.*, title, genres FROM ratings r LEFT JOIN movies USING (movie_id)"
)

CALENDAR_FEATURES = (
    f"SELECT *, {RATED_AT_TIMESTAMP} AS rated_time, {CALENDAR_COLUMNS} FROM ratings"
)

RATING_COUNT_FEATURE = """
SELECT *, count(*) OVER (PARTITION BY side, movie_id) AS rating_count
FROM (SELECT 'train' AS side, * FROM ratings UNION ALL SELECT 'test', * FROM test_ratings)
"""

USER_TENURE_FEATURE = """
SELECT *, sqrt(max(rated_at::BIGINT) OVER own - min(rated_at) OVER own) AS sqrt_tenure
FROM ratings WINDOW own AS (PARTITION BY user_id)
"""

RATING_MATRIX_TRIPLES = """
SELECT (dense_rank() OVER (ORDER BY user_id) - 1)::INT AS user_index,
       (dense_rank() OVER (ORDER BY movie_id) - 1)::INT AS movie_index,
       user_id, movie_id, rating
FROM ratings
WHERE rating BETWEEN 0 AND 5 AND user_id IS NOT NULL AND movie_id IS NOT NULL
"""
