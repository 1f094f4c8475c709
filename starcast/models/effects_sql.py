"""DuckDB SQL builders for an unoptimized, row-level implementation of the effect models."""

from collections.abc import Sequence

KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "rating_year",
    "week": "rating_week",
    "weekday": "day_of_week",
    "rating_count": "rating_count",
    "tenure": "tenure",
}
TWO_EFFECT_NAMES = ("movie", "user")
SIX_EFFECT_NAMES = ("movie", "user", "genres", "year", "week", "weekday")
SEVEN_EFFECT_NAMES = (*SIX_EFFECT_NAMES, "rating_count")

RATED_AT_TIMESTAMP = "make_timestamp(rated_at::BIGINT * 1000000)"
CALENDAR_COLUMNS = f"""
    year({RATED_AT_TIMESTAMP})::INT AS rating_year,
    (date_trunc('week', {RATED_AT_TIMESTAMP} + INTERVAL 108 HOUR) - INTERVAL 1 DAY)::DATE AS rating_week,
    dayname({RATED_AT_TIMESTAMP}) AS day_of_week"""


def keyed(table: str) -> str:
    """Build a subquery that selects a table's valid ratings and adds genres and calendar keys."""
    return f"""(
        SELECT r.*, genres, {CALENDAR_COLUMNS}
        FROM {table} r LEFT JOIN movies USING (movie_id)
        WHERE rating BETWEEN 0 AND 5)"""


TRAIN = keyed("ratings")
TEST = keyed("test_ratings")
HOLDOUT = keyed("holdout_ratings")
EVENTS = keyed("(SELECT DISTINCT * FROM rating_feed)")
COUNTED_TRAIN = (
    f"(SELECT *, count(*) OVER (PARTITION BY movie_id) AS rating_count FROM {TRAIN})"
)


def cross_join_trials(relation: str, trials: str) -> str:
    """Build a subquery that repeats every row for each ``trial`` in the SQL list ``trials``."""
    return f"(SELECT *, unnest({trials}) AS trial FROM {relation})"


def build_effect_ctes(
    effects: Sequence[str],
    lam: object = 0,
    train: str = cross_join_trials(TRAIN, "[0]"),
) -> str:
    """Build the ``means``, ``<effect>_effect`` and ``after_<effect>`` CTEs, fitted per ``trial``.

    ``lam`` is a SQL expression that may reference ``trial`` and use an ``{effect}`` placeholder.
    """
    ctes = [
        f"training AS (FROM {train})",
        "means AS (SELECT trial, count(*) AS n_train, favg(rating) AS mu FROM training GROUP BY 1)",
        "after_mean AS (SELECT *, rating - mu AS residual FROM training JOIN means USING (trial))",
    ]
    for previous, effect in zip(["mean", *effects], effects):
        shrinkage = str(lam).format(effect=effect)
        ctes.append(f"""{effect}_effect AS MATERIALIZED (
            SELECT trial, {KEYS[effect]} AS k, count(*) AS n,
                   fsum(residual) / (count(*) + {shrinkage}) AS b
            FROM after_{previous} GROUP BY 1, 2)""")
        ctes.append(f"""after_{effect} AS (
            SELECT r.* REPLACE (residual - b AS residual), b AS b_{effect}
            FROM after_{previous} r JOIN {effect}_effect e
            ON r.trial = e.trial AND r.{KEYS[effect]} IS NOT DISTINCT FROM e.k)""")
    return ",\n".join(ctes)


def prediction(effects: Sequence[str]) -> str:
    """Build an expression for the mean plus the effects; it is null if any effect is missing."""
    return f"({' + '.join(['mu', *(f'b_{effect}' for effect in effects)])})"


def score_rows(relation: str, effects: Sequence[str], trials: str = "[0]") -> str:
    """Add ``mu``, each ``b_<effect>`` and ``n_<effect>``, ``pred`` and ``lenient_pred``."""
    columns = ", ".join(
        f"{e}_effect.b AS b_{e}, {e}_effect.n AS n_{e}" for e in effects
    )
    lenient_sum = " + ".join(f"coalesce(b_{effect}, 0)" for effect in effects)
    joins = "\n".join(
        f"LEFT JOIN {e}_effect ON r.trial = {e}_effect.trial"
        f" AND r.{KEYS[e]} IS NOT DISTINCT FROM {e}_effect.k"
        for e in effects
    )
    return f"""(
        SELECT r.*, mu, n_train, {columns},
               {prediction(effects)} AS pred, mu + {lenient_sum} AS lenient_pred
        FROM {cross_join_trials(relation, trials)} r LEFT JOIN means ON r.trial = means.trial {joins})"""


def filter_known_keys(relation: str, effects: Sequence[str], train: str = TRAIN) -> str:
    """Build a subquery that keeps rows whose key for each given effect occurs in ``train``."""
    conditions = " AND ".join(
        f"EXISTS (FROM {train} t WHERE t.{KEYS[e]} IS NOT DISTINCT FROM r.{KEYS[e]})"
        for e in effects
    )
    return f"(FROM {relation} r WHERE {conditions})"


def impute_predictions(relation: str) -> str:
    """Fill a null ``pred`` with the trial's mean prediction and flag the row as ``imputed``."""
    return f"""(
        SELECT * REPLACE (coalesce(pred, favg(pred) OVER (PARTITION BY trial)) AS pred),
               pred IS NULL AS imputed
        FROM {relation})"""


def rmse(pred: str = "pred") -> str:
    """Build a root mean squared error expression; it is null if any prediction is missing."""
    return f"CASE WHEN count({pred}) = count(rating) THEN sqrt(favg((rating - {pred}) ** 2)) END"


def outer_join_trials(trials: str) -> str:
    """Build a right join that keeps every trial, with a null ``rating`` for those without rows."""
    return f"RIGHT JOIN (SELECT unnest({trials}) AS trial) USING (trial)"


COMPARABLE_TEST = filter_known_keys(TEST, ("movie", "user", "week", "weekday"))
COUNTED_TEST = f"(SELECT *, count(*) OVER (PARTITION BY movie_id) AS rating_count FROM {COMPARABLE_TEST})"
SEVEN_EFFECT_CTES = build_effect_ctes(
    SEVEN_EFFECT_NAMES, train=cross_join_trials(COUNTED_TRAIN, "[0]")
)
