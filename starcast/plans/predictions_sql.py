"""Effect model predictions in DuckDB SQL."""

from starcast.models.effects_sql import (
    COMPARABLE_TEST,
    COUNTED_TEST,
    HOLDOUT,
    SEVEN_EFFECT_NAMES,
    SEVEN_EFFECT_CTES,
    SIX_EFFECT_NAMES,
    TEST,
    TWO_EFFECT_NAMES,
    build_effect_ctes,
    impute_predictions,
    filter_known_keys,
    prediction,
    rmse,
    score_rows,
)

_RATING_COLUMNS = "user_id, movie_id, rating, rated_at"
_STAGE_PREDICTIONS = {
    effect: prediction(SIX_EFFECT_NAMES[: i + 1])
    for i, effect in enumerate(SIX_EFFECT_NAMES)
}


def _summary_sql(pred: str) -> str:
    return f"""
        count(*) AS n_rows, count(*) - count({pred}) AS n_missing, min({pred}) AS pred_min,
        quantile_cont({pred}, 0.25) AS pred_q1, quantile_cont({pred}, 0.5) AS pred_median,
        favg({pred}) AS pred_mean, quantile_cont({pred}, 0.75) AS pred_q3,
        max({pred}) AS pred_max"""


PREDICT_MOVIE_USER = f"""
WITH {build_effect_ctes(TWO_EFFECT_NAMES)}
SELECT {_RATING_COLUMNS}, b_movie, b_user, pred FROM {score_rows(TEST, TWO_EFFECT_NAMES)}
"""

PREDICT_EFFECT_CHAIN = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES)}
SELECT {_RATING_COLUMNS}, {", ".join(f"{pred} AS pred_{effect}" for effect, pred in _STAGE_PREDICTIONS.items())}
FROM {score_rows(filter_known_keys(TEST, TWO_EFFECT_NAMES), SIX_EFFECT_NAMES)}
"""

PREDICT_RATING_COUNT_IMPUTED = f"""
WITH {SEVEN_EFFECT_CTES}
SELECT {_RATING_COLUMNS}, rating_count, pred, imputed FROM {impute_predictions(score_rows(COUNTED_TEST, SEVEN_EFFECT_NAMES))}
"""

PREDICT_REGULARIZED = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES, 5.25)}
SELECT {_RATING_COLUMNS}, pred, rating - pred AS residual FROM {score_rows(COMPARABLE_TEST, SIX_EFFECT_NAMES)}
"""

HOLDOUT_REGULARIZED_PREDICTIONS = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES, 5.25)}
SELECT {_RATING_COLUMNS}, pred, imputed FROM {impute_predictions(score_rows(HOLDOUT, SIX_EFFECT_NAMES))}
"""

PREDICTION_SUMMARY = (
    f"WITH {build_effect_ctes(SIX_EFFECT_NAMES)}, predicted AS {score_rows(filter_known_keys(TEST, TWO_EFFECT_NAMES), SIX_EFFECT_NAMES)}"
    + (
        " UNION ALL ".join(
            f"SELECT '{effect}' AS model, {_summary_sql(pred)} FROM predicted"
            for effect, pred in _STAGE_PREDICTIONS.items()
        )
    )
)

_IMPUTATION_COMPARISON = f"""
SELECT 'before' AS stage, {_summary_sql("pred")}, {rmse()} AS rmse FROM predicted
UNION ALL
SELECT 'after', {_summary_sql("pred")}, {rmse()} FROM {impute_predictions("predicted")}
"""

IMPUTATION_REPORT = f"""
WITH {build_effect_ctes(SIX_EFFECT_NAMES, 5.25)}, predicted AS {score_rows(HOLDOUT, SIX_EFFECT_NAMES)} {_IMPUTATION_COMPARISON}
"""

RATING_COUNT_IMPUTATION_REPORT = f"""
WITH {SEVEN_EFFECT_CTES}, predicted AS {score_rows(COUNTED_TEST, SEVEN_EFFECT_NAMES)} {_IMPUTATION_COMPARISON}
"""
