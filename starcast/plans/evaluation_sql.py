"""DuckDB reference queries for the model evaluation jobs."""

from starcast.models.effects_sql import (
    COUNTED_TEST,
    HOLDOUT,
    SEVEN_EFFECT_NAMES,
    SEVEN_EFFECT_CTES,
    SIX_EFFECT_NAMES,
    TEST,
    TRAIN,
    TWO_EFFECT_NAMES,
    build_effect_ctes,
    outer_join_trials,
    impute_predictions,
    filter_known_keys,
    prediction,
    rmse,
    score_rows,
    cross_join_trials,
)


def _scoreboard_step_sql(step: int, model: str, pred: str, relation: str) -> str:
    return f"""
        SELECT {step} AS step, '{model}' AS model, count(*) AS n_rows,
               count(*) - count({pred}) AS n_missing, {rmse(pred)} AS rmse
        FROM {relation}"""


def _with_tenure(relation: str) -> str:
    return f"""(
        SELECT r.*, CASE WHEN rated_at < joined_at THEN 0
                    ELSE floor(sqrt((rated_at::BIGINT - joined_at) / 86400)) END AS tenure
        FROM {relation} r
        LEFT JOIN (SELECT user_id AS member, min(rated_at) AS joined_at FROM {TRAIN} GROUP BY 1)
        ON user_id IS NOT DISTINCT FROM member)"""


def _effect_gain_sql(position: int) -> str:
    prev_pred = prediction(SIX_EFFECT_NAMES[:position])
    pred = prediction(SIX_EFFECT_NAMES[: position + 1])
    return f"""
        SELECT '{SIX_EFFECT_NAMES[position]}' AS effect_name, count(*) AS n_rows, favg(gain) AS mean_gain,
               stddev_samp(gain) / sqrt(count(*)) AS std_error
        FROM (SELECT (rating - {prev_pred}) ** 2 - (rating - {pred}) ** 2 AS gain FROM predicted)"""


BASELINE_SCORES = f"""
WITH guesses (model, pred) AS (
    SELECT 'constant', 2.5::DOUBLE UNION ALL SELECT 'mean', favg(rating) FROM {TRAIN})
SELECT model, pred, count(rating) AS n_rows, sqrt(favg((rating - pred) ** 2)) AS rmse
FROM guesses LEFT JOIN {cross_join_trials(filter_known_keys(TEST, TWO_EFFECT_NAMES), "['constant', 'mean']")} ON trial = model
GROUP BY 1, 2
"""

EFFECT_MODEL_SCOREBOARD = f"""
WITH {SEVEN_EFFECT_CTES},
early AS {score_rows(filter_known_keys(TEST, TWO_EFFECT_NAMES), SIX_EFFECT_NAMES)},
late AS {score_rows(COUNTED_TEST, SEVEN_EFFECT_NAMES)},
steps AS (
    {_scoreboard_step_sql(1, "constant", "2.5", "early")} UNION ALL
    {_scoreboard_step_sql(2, "mean", "mu", "early")} UNION ALL
    {_scoreboard_step_sql(3, "movie", prediction(SIX_EFFECT_NAMES[:1]), "early")} UNION ALL
    {_scoreboard_step_sql(4, "user", prediction(SIX_EFFECT_NAMES[:2]), "early")} UNION ALL
    {_scoreboard_step_sql(5, "genres", prediction(SIX_EFFECT_NAMES[:3]), "early")} UNION ALL
    {_scoreboard_step_sql(6, "year", prediction(SIX_EFFECT_NAMES[:4]), "early")} UNION ALL
    {_scoreboard_step_sql(7, "week", prediction(SIX_EFFECT_NAMES[:5]), "late")} UNION ALL
    {_scoreboard_step_sql(8, "weekday", prediction(SIX_EFFECT_NAMES), "late")} UNION ALL
    SELECT 9, 'rating_count', count(*), count(*) FILTER (imputed), {rmse()} FROM {impute_predictions("late")})
SELECT *, if(step = 1, 0, lag(rmse) OVER (ORDER BY step) - rmse) AS improvement FROM steps
"""

TENURE_EFFECT_TRIAL = f"""
WITH {build_effect_ctes([*SIX_EFFECT_NAMES, "tenure"], train=cross_join_trials(_with_tenure(TRAIN), "[0]"))}
SELECT count(*) AS n_rows, count(*) FILTER (imputed) AS n_missing,
       {rmse(prediction(SIX_EFFECT_NAMES))} AS rmse_before, {rmse()} AS rmse_after
FROM {impute_predictions(score_rows(_with_tenure(filter_known_keys(TEST, SIX_EFFECT_NAMES)), [*SIX_EFFECT_NAMES, "tenure"]))}
"""

ERROR_BY_GENRES = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES, 5.25)}
SELECT genres, count(*) AS n_rows, count(*) FILTER (imputed) AS n_imputed,
       favg(rating - pred) AS mean_error, {rmse()} AS rmse
FROM {impute_predictions(score_rows(HOLDOUT, SIX_EFFECT_NAMES))}
GROUP BY 1
"""

ERROR_BY_SUPPORT = f"""
WITH {build_effect_ctes(TWO_EFFECT_NAMES, "trial", cross_join_trials(TRAIN, "[0, 5.25]"))},
sides AS (
    SELECT trial, (rating - lenient_pred) ** 2 AS squared,
           unnest(['movie', 'user']) AS side, unnest([n_movie, n_user]) AS n
    FROM {score_rows(TEST, TWO_EFFECT_NAMES, "[0, 5.25]")})
SELECT side, coalesce(10 ** floor(log10(n + 0.5)), 0)::BIGINT AS support,
       count(*) FILTER (trial = 0) AS n_rows,
       sqrt(favg(squared) FILTER (trial = 0)) AS rmse_plain,
       sqrt(favg(squared) FILTER (trial > 0)) AS rmse_regularized
FROM sides GROUP BY 1, 2
"""

YEARLY_BACKTEST = f"""
WITH {build_effect_ctes(TWO_EFFECT_NAMES, 5.25, cross_join_trials(TRAIN, "range(rating_year + 1, 2039)"))}
SELECT rating_year, n_train, count(*) AS n_rows, count(*) - count(pred) AS n_missing,
       {rmse("mu")} AS mean_rmse, {rmse("lenient_pred")} AS rmse
FROM {score_rows(TRAIN, TWO_EFFECT_NAMES, "[rating_year]")}
WHERE n_train > 0
GROUP BY 1, 2
"""

_TRAINING_SET_NAMES = "['train', 'pool']"
_TRAIN_AND_POOL = f"({cross_join_trials(TRAIN, _TRAINING_SET_NAMES)} UNION ALL SELECT *, 'pool' FROM {TEST})"

REFIT_ON_POOL = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES, 5.25, _TRAIN_AND_POOL)}
SELECT trial AS trained_on, (SELECT count(*) FROM training t WHERE t.trial = s.trial) AS n_train,
       count(rating) AS n_rows, count(*) FILTER (imputed) AS n_imputed, {rmse()} AS rmse
FROM (FROM {impute_predictions(score_rows(HOLDOUT, SIX_EFFECT_NAMES, _TRAINING_SET_NAMES))} {outer_join_trials(_TRAINING_SET_NAMES)}) s
GROUP BY trial
"""

PAIRED_MODEL_COMPARISON = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES)}, predicted AS {score_rows(filter_known_keys(TEST, SIX_EFFECT_NAMES), SIX_EFFECT_NAMES)}
{" UNION ALL ".join(map(_effect_gain_sql, range(6)))}
"""
