"""DuckDB reference queries for the effect-fitting jobs."""

from starcast.models.effects_sql import (
    SEVEN_EFFECT_NAMES,
    SEVEN_EFFECT_CTES,
    SIX_EFFECT_NAMES,
    TWO_EFFECT_NAMES,
    build_effect_ctes,
)


def _union_effects_sql(effects: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{effect}' AS effect_name, k::VARCHAR AS effect_key, n AS n_ratings, b AS effect"
        f" FROM {effect}_effect"
        for effect in effects
    )


MOVIE_EFFECTS = f"""
WITH {build_effect_ctes(["movie"])}
SELECT k AS movie_id, n AS n_ratings, mu, b AS effect FROM movie_effect JOIN means USING (trial)
"""

USER_EFFECTS = f"""
WITH {build_effect_ctes(TWO_EFFECT_NAMES)}
SELECT k AS user_id, n AS n_ratings, b AS effect FROM user_effect
"""

GENRE_EFFECTS = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES[:3])}
SELECT k AS genres, n AS n_ratings, b AS effect FROM genres_effect
"""

CALENDAR_EFFECTS = f"WITH {build_effect_ctes(SIX_EFFECT_NAMES)} {_union_effects_sql(SIX_EFFECT_NAMES[3:])}"

RATING_COUNT_EFFECTS = f"""
WITH {SEVEN_EFFECT_CTES}
SELECT k AS rating_count, n AS n_ratings, b AS effect FROM rating_count_effect
"""

REGULARIZED_EFFECT_MODEL = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES, 5.25)}
{_union_effects_sql(SIX_EFFECT_NAMES)} UNION ALL SELECT 'mu', NULL, count(*), favg(rating) FROM training
"""

TRAINING_RESIDUALS = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES)}
SELECT user_id, movie_id, rating, rated_at, mu,
       b_movie, b_user, b_genres, b_year, b_week, b_weekday, residual
FROM after_weekday
"""

EFFECT_HISTOGRAMS = f"""
WITH {SEVEN_EFFECT_CTES},
effects AS ({_union_effects_sql(SEVEN_EFFECT_NAMES)}),
ranges AS (
    SELECT effect_name, min(effect) AS low, max(effect) - min(effect) AS span,
           unnest(range(30))::INT AS bin
    FROM effects GROUP BY 1),
bins AS (
    SELECT *, low + span * bin / 30 AS low_edge, low + span * (bin + 1) / 30 AS high_edge
    FROM ranges)
SELECT effect_name, bin, low_edge, high_edge,
       count(*) FILTER (CASE WHEN span < 1e-7 THEN bin = 0
           ELSE effect >= low_edge - 1e-9 AND (effect < high_edge - 1e-9 OR bin = 29)
           END) AS n_groups
FROM bins JOIN effects USING (effect_name)
GROUP BY 1, 2, 3, 4
"""
