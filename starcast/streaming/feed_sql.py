"""DuckDB reference queries for each streaming job's output after processing the whole feed."""

from starcast.models.effects_sql import (
    EVENTS,
    SIX_EFFECT_NAMES,
    TWO_EFFECT_NAMES,
    build_effect_ctes,
    rmse,
    score_rows,
)
from starcast.plans.updates_sql import latest_per_pair_sql

STREAM_SCORE_RATINGS = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES, 5.25)}
SELECT event_id, user_id, movie_id, rating, rated_at, lenient_pred AS pred,
       {" + ".join(f"(b_{effect} IS NULL)::INT" for effect in SIX_EFFECT_NAMES)} AS missing_effects
FROM {score_rows(EVENTS, SIX_EFFECT_NAMES)}
"""

STREAM_WEEKLY_RMSE = f"""
WITH {build_effect_ctes(TWO_EFFECT_NAMES, 5.25)}
SELECT *, rmse < 0.8649 AS meets_target FROM (
    SELECT rating_week, count(*) AS n_events, {rmse("lenient_pred")} AS rmse
    FROM {score_rows(EVENTS, TWO_EFFECT_NAMES)} GROUP BY 1)
"""

STREAM_MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n_ratings, favg(excess) AS effect,
       fsum(excess) / (count(*) + 5.25) AS shrunk_effect
FROM (SELECT movie_id, rating - favg(rating) OVER () AS excess FROM {EVENTS})
GROUP BY 1
"""

STREAM_LATEST_RATINGS = f"""
SELECT user_id, movie_id, event_id, rating, rated_at
FROM {latest_per_pair_sql("rating_feed", "event_id")}
"""

STREAM_USER_TENURE = f"""
SELECT user_id, count(*) AS n_ratings, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at, sqrt(max(rated_at)::BIGINT - min(rated_at)) AS sqrt_tenure
FROM {EVENTS}
GROUP BY 1
"""
