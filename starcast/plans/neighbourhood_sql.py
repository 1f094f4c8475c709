"""The neighbourhood model in DuckDB SQL, using a self-join to pair each user's movies."""

from starcast.models.effects_sql import (
    TEST,
    TRAIN,
    TWO_EFFECT_NAMES,
    build_effect_ctes,
    score_rows,
    cross_join_trials,
)

_MATRIX_RATINGS = f"(FROM {TRAIN} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"

PREDICT_BY_NEIGHBOURS = f"""
WITH {build_effect_ctes(TWO_EFFECT_NAMES, 5.25, cross_join_trials(_MATRIX_RATINGS, "[0]"))},
cells AS (SELECT user_id, movie_id, favg(residual) AS value FROM after_user GROUP BY ALL),
alike AS (
    SELECT a.movie_id, b.movie_id AS other,
           fsum(a.value * b.value) / sqrt(fsum(a.value ** 2) * fsum(b.value ** 2))
               * count(*) / (count(*) + 100) AS similarity
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
    HAVING sqrt(least(fsum(a.value ** 2), fsum(b.value ** 2))) >= 1e-9),
nearest AS (
    SELECT t.user_id, t.movie_id, similarity, value
    FROM (SELECT DISTINCT user_id, movie_id FROM {TEST}) t
    JOIN cells c ON c.user_id = t.user_id
    JOIN alike s ON s.movie_id = t.movie_id AND s.other = c.movie_id
    WHERE round(similarity, 9) > 0
    QUALIFY row_number() OVER (
        PARTITION BY t.user_id, t.movie_id ORDER BY round(similarity, 9) DESC, other) <= 20),
shifts AS (
    SELECT user_id, movie_id, count(*) AS n, fsum(similarity * value) / fsum(similarity) AS shift
    FROM nearest GROUP BY ALL)
SELECT user_id, movie_id, rating, rated_at, lenient_pred AS base_pred,
       coalesce(n, 0)::INT AS n_neighbours, lenient_pred + coalesce(shift, 0) AS pred
FROM {score_rows(TEST, TWO_EFFECT_NAMES)} LEFT JOIN shifts USING (user_id, movie_id)
"""
