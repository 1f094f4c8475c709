"""DuckDB SQL for the lambda searches, with the rows replicated once per trial."""

from starcast.models.effects_sql import (
    COMPARABLE_TEST,
    SIX_EFFECT_NAMES,
    TEST,
    TRAIN,
    TWO_EFFECT_NAMES,
    build_effect_ctes,
    outer_join_trials,
    filter_known_keys,
    rmse,
    score_rows,
    cross_join_trials,
)


def _is_best_sql(metric: str, tie_breaker: str) -> str:
    return f"{metric} IS NOT NULL AND row_number() OVER (ORDER BY {metric} NULLS LAST, {tie_breaker}) = 1"


def _sweep_sql(name: str, lams: str) -> str:
    return f"""(
        WITH {build_effect_ctes(SIX_EFFECT_NAMES, "trial", cross_join_trials(TRAIN, lams))}
        SELECT *, {_is_best_sql("rmse", "lam")} AS is_best FROM (
            SELECT '{name}' AS sweep, trial::DOUBLE AS lam, {rmse()} AS rmse
            FROM {score_rows(filter_known_keys(TEST, SIX_EFFECT_NAMES), SIX_EFFECT_NAMES, lams)} GROUP BY trial))"""


LAMBDA_SEARCH = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES, "trial / 4", cross_join_trials(TRAIN, "range(41)"))}
SELECT *, {_is_best_sql("rmse", "lam")} AS is_best FROM (
    SELECT trial / 4 AS lam, count(rating) AS n_rows, count(rating) - count(pred) AS n_missing,
           {rmse()} AS rmse
    FROM {score_rows(COMPARABLE_TEST, SIX_EFFECT_NAMES, "range(41)")} {outer_join_trials("range(41)")} GROUP BY trial)
"""

LAMBDA_COARSE_TO_FINE = f"""
WITH coarse AS MATERIALIZED {_sweep_sql("coarse", "range(0, 101, 2)")},
nearby AS (SELECT lam + unnest(range(-8, 9)) / 4 AS near FROM coarse WHERE is_best)
FROM coarse UNION ALL {_sweep_sql("fine", "(SELECT list(near) FROM nearby WHERE near >= 0)")}
"""

# The trial ID is 41 * fold + 4 * lam, where fold is the held-out fold.
_FOLD = "coalesce((rated_at % 5 + 5) % 5, 0)"
_TRAINING_FOLDS = (
    f"(FROM {cross_join_trials(TRAIN, 'range(205)')} WHERE trial // 41 <> {_FOLD})"
)
_VALIDATION_TRIALS = f"range(41 * {_FOLD}, 41 * {_FOLD} + 41)"

CROSS_VALIDATED_LAMBDA = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES, "trial % 41 / 4", _TRAINING_FOLDS)}
SELECT *, {_is_best_sql("cv_rmse", "lam")} AS is_best FROM (
    SELECT trial % 41 / 4 AS lam, count(pred) AS n_rows, sqrt(favg((rating - pred) ** 2)) AS cv_rmse
    FROM {score_rows(TRAIN, SIX_EFFECT_NAMES, _VALIDATION_TRIALS)} {outer_join_trials("range(205)")} GROUP BY 1)
"""

# The trial ID is 11 * lam_movie + lam_user.
_PER_EFFECT_LAMBDA = "if('{effect}' = 'movie', trial // 11, trial % 11)"

SEPARATE_LAMBDA_GRID = f"""
WITH {build_effect_ctes(TWO_EFFECT_NAMES, _PER_EFFECT_LAMBDA, cross_join_trials(TRAIN, "range(121)"))}
SELECT *, {_is_best_sql("rmse", "lam_movie, lam_user")} AS is_best FROM (
    SELECT (trial // 11)::DOUBLE AS lam_movie, (trial % 11)::DOUBLE AS lam_user,
           count(rating) AS n_rows, {rmse()} AS rmse
    FROM {score_rows(filter_known_keys(TEST, TWO_EFFECT_NAMES), TWO_EFFECT_NAMES, "range(121)")} {outer_join_trials("range(121)")} GROUP BY trial)
"""

_ABLATED_EFFECTS = str(["none", *SIX_EFFECT_NAMES])
_ABLATION_LAMBDA = "if(trial = '{effect}', 'inf'::DOUBLE, 5.25)"

EFFECT_ABLATION = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES, _ABLATION_LAMBDA, cross_join_trials(TRAIN, _ABLATED_EFFECTS))}
SELECT *, rmse - max(rmse) FILTER (left_out = 'none') OVER () AS loss FROM (
    SELECT trial AS left_out, count(rating) AS n_rows, {rmse()} AS rmse
    FROM {score_rows(filter_known_keys(TEST, SIX_EFFECT_NAMES), SIX_EFFECT_NAMES, _ABLATED_EFFECTS)} {outer_join_trials(_ABLATED_EFFECTS)} GROUP BY trial)
"""
