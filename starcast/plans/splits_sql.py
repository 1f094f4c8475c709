"""DuckDB SQL for the rating strata and the known-key filters."""

from starcast.models.effects_sql import (
    CALENDAR_COLUMNS,
    TWO_EFFECT_NAMES,
    filter_known_keys,
)

RATING_STRATA = """
WITH usable AS (FROM ratings WHERE rating BETWEEN 0 AND 5),
cuts AS (
    SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS low_edge FROM usable),
strata AS (
    SELECT row_number() OVER upwards::INT AS stratum, low_edge,
           lead(low_edge, 1, low_edge) OVER upwards AS high_edge
    FROM cuts WINDOW upwards AS (ORDER BY low_edge))
SELECT stratum, low_edge, high_edge, count(*) AS n_rows,
       ceil(count(*) / 10)::BIGINT AS quota_10, ceil(count(*) / 5)::BIGINT AS quota_20
FROM strata JOIN usable ON rating <= high_edge AND (rating > low_edge OR stratum = 1)
GROUP BY 1, 2, 3
"""

KNOWN_KEY_FILTER = (
    f"SELECT * FROM {filter_known_keys('test_ratings', TWO_EFFECT_NAMES, 'ratings')}"
)

_DATED_TRAIN = f"(SELECT *, {CALENDAR_COLUMNS} FROM ratings)"
_DATED_TEST = f"(SELECT *, {CALENDAR_COLUMNS} FROM test_ratings)"

KNOWN_CALENDAR_FILTER = f"""
SELECT * EXCLUDE (rating_year) FROM {filter_known_keys(_DATED_TEST, ("week", "weekday"), _DATED_TRAIN)}
"""

_REJECTED = f"(FROM holdout_ratings EXCEPT ALL {filter_known_keys('holdout_ratings', TWO_EFFECT_NAMES, 'ratings')})"

HOLDOUT_REJECTED_ROWS = f"""
SELECT r.*, title, genres FROM {_REJECTED} r LEFT JOIN movies USING (movie_id)
"""

RETURN_REJECTED_TO_POOL = f"""
SELECT *, false AS returned FROM ratings UNION ALL SELECT *, true FROM {_REJECTED}
"""
