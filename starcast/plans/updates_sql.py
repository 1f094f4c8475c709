"""DuckDB SQL that computes the result of each incremental update as a full recompute."""

from starcast.models.effects_sql import (
    EVENTS,
    TEST,
    TRAIN,
    TWO_EFFECT_NAMES,
    build_effect_ctes,
    filter_known_keys,
    rmse,
    score_rows,
    cross_join_trials,
)


def latest_per_pair_sql(table: str, tie_breaker: str) -> str:
    """Build a subquery for the latest valid rating per user and movie, skipping incomplete rows."""
    return f"""(
        FROM {table}
        WHERE rating BETWEEN 0 AND 5
          AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC, {tie_breaker} DESC) = 1)"""


def _movie_effects_sql(source: str) -> str:
    return f"(WITH {build_effect_ctes(['movie'], 5.25, cross_join_trials(source, '[0]'))} FROM movie_effect)"


MERGE_RATING_FEED = f"""
SELECT user_id, movie_id,
       if(outcome = 'kept', old_rating, new_rating) AS rating,
       if(outcome = 'kept', old_time, new_time) AS rated_at,
       outcome
FROM (
    SELECT user_id, movie_id, s.rating AS old_rating, e.rating AS new_rating,
           s.rated_at AS old_time, e.rated_at AS new_time,
           CASE WHEN old_time IS NULL THEN 'inserted'
                WHEN new_time >= old_time THEN 'updated' ELSE 'kept' END AS outcome
    FROM {latest_per_pair_sql("ratings", "rating")} s
    FULL JOIN {latest_per_pair_sql("rating_feed", "event_id")} e USING (user_id, movie_id))
"""

REFRESH_MOVIE_EFFECTS = f"""
SELECT a.k AS movie_id, coalesce(p.n, 0) AS n_before, p.b AS effect_before,
       a.n AS n_after, a.b AS effect_after
FROM {_movie_effects_sql(f"({TRAIN} UNION ALL BY NAME {EVENTS})")} a
LEFT JOIN {_movie_effects_sql(TRAIN)} p ON a.k IS NOT DISTINCT FROM p.k
"""

FOLD_IN_NEW_USERS = f"""
WITH {build_effect_ctes(["movie"], 5.25)}
SELECT user_id, count(*) AS n_ratings, fsum(rating - lenient_pred) / (count(*) + 5.25) AS effect
FROM {score_rows(EVENTS, ["movie"])} ANTI JOIN training USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY 1
"""

SCOREBOARD_UPSERT = f"""
WITH {build_effect_ctes(TWO_EFFECT_NAMES, "trial", cross_join_trials(TRAIN, "[0, 5.25]"))},
plain AS {score_rows(filter_known_keys(TEST, TWO_EFFECT_NAMES), TWO_EFFECT_NAMES, "[0]")},
shrunken AS {score_rows(filter_known_keys(TEST, TWO_EFFECT_NAMES), TWO_EFFECT_NAMES, "[5.25]")}
SELECT 'constant' AS model, 1 AS run_no, NULL::DOUBLE AS lam, {rmse("2.5")} AS rmse FROM plain
UNION ALL SELECT 'mean', 1, NULL, {rmse("mu")} FROM plain
UNION ALL SELECT 'movie', 2, 5.25, {rmse("(mu + b_movie)")} FROM shrunken
UNION ALL SELECT 'user', 2, 5.25, {rmse()} FROM shrunken
"""
