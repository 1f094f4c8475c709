"""Top-N recommendations and ranking metrics in DuckDB SQL, computed by ranking every candidate."""

from starcast.models.effects_sql import TWO_EFFECT_NAMES, build_effect_ctes
from starcast.plans.serving_sql import saved_effect_sql, saved_vectors_sql

TOP_MOVIES_BY_GENRES = f"""
WITH {build_effect_ctes(["movie"], 5.25)},
rated AS (
    SELECT movie_id, count(*) AS n_ratings, favg(rating) AS mean_rating, max(mu + b_movie) AS score
    FROM after_movie GROUP BY 1)
SELECT genres,
       row_number() OVER (
           PARTITION BY genres ORDER BY round(score, 9) DESC, movie_id)::INT AS place,
       movie_id, title, n_ratings, mean_rating, score
FROM rated JOIN movies USING (movie_id)
QUALIFY place <= 10
"""

RECOMMEND_BY_EFFECTS = f"""
WITH {build_effect_ctes(TWO_EFFECT_NAMES, 5.25)},
listed AS (SELECT movie_id, b AS b_movie FROM movie_effect JOIN movies ON k = movie_id),
offers AS (
    SELECT k AS user_id, mu + b AS base, unnest((SELECT list(movie_id) FROM listed)) AS movie_id
    FROM user_effect JOIN means USING (trial) WHERE k IS NOT NULL)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(b_movie, 9) DESC, movie_id)::INT AS place,
       movie_id, base + b_movie AS pred
FROM offers JOIN listed USING (movie_id) ANTI JOIN training USING (user_id, movie_id)
QUALIFY place <= 10
"""

_VALID_RATING_FILTER = (
    "rating BETWEEN 0 AND 5 AND user_id IS NOT NULL AND movie_id IS NOT NULL"
)
_RECOMMENDERS = "unnest(['popular', 'effects', 'factors']) AS recommender"

RECOMMENDATION_QUALITY = f"""
WITH rated AS (FROM ratings WHERE {_VALID_RATING_FILTER}),
liked AS (SELECT DISTINCT user_id, movie_id FROM test_ratings WHERE {_VALID_RATING_FILTER} AND rating >= 4),
judged AS (
    FROM (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY 1)
    JOIN {saved_vectors_sql("user")} USING (user_id)),
candidates AS (
    SELECT movie_id, of_movie, coalesce(n, 0) AS n, coalesce(b, 0) AS b
    FROM movies JOIN {saved_vectors_sql("movie")} USING (movie_id)
    LEFT JOIN (SELECT movie_id, count(*) AS n FROM rated GROUP BY 1) USING (movie_id)
    LEFT JOIN {saved_effect_sql("movie")} ON k = movie_id::VARCHAR),
offers AS (
    SELECT user_id, movie_id, {_RECOMMENDERS},
           unnest([n, b, list_dot_product(of_user, of_movie)]) AS score
    FROM (SELECT *, unnest((SELECT list(movie_id) FROM candidates)) AS movie_id FROM judged)
    JOIN candidates USING (movie_id) ANTI JOIN rated USING (user_id, movie_id)),
lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY recommender, user_id ORDER BY round(score, 9) DESC, movie_id) AS place
    FROM offers QUALIFY place <= 10),
hits AS (
    SELECT recommender, user_id, count(*) AS n_hits, sum(1 / log2(place + 1)) AS gain
    FROM lists SEMI JOIN liked USING (user_id, movie_id) GROUP BY ALL),
ideal AS (
    SELECT user_id, n_liked, {_RECOMMENDERS},
           list_sum([1 / log2(i + 2) FOR i IN range(least(n_liked, 10))]) AS best_gain
    FROM judged)
SELECT recommender, count(user_id) AS n_users,
       avg(coalesce(n_hits, 0) / 10) FILTER (user_id IS NOT NULL) AS mean_precision,
       avg(coalesce(n_hits, 0) / n_liked) AS mean_recall,
       avg(coalesce(gain, 0) / best_gain) AS mean_ndcg,
       (SELECT count(DISTINCT movie_id) FROM lists WHERE recommender = r.recommender) AS n_movies
FROM (SELECT {_RECOMMENDERS}) r
LEFT JOIN ideal USING (recommender) LEFT JOIN hits USING (recommender, user_id)
GROUP BY r.recommender
"""
